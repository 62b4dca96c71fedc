"""Approximate aggregates against exact DuckDB answers; PageRank against a dense solve."""

import math

import numpy as np
import pyarrow.parquet as pq

from duck import connect
from storefront.jobs import analysis, audits
from storefront.operators import graph, sketches


def test_distinct_users_within_five_percent(spark, sf001):
    got = {r.utm_source: r.users_estimate for r in analysis.approx_distinct_users_by_source(spark, sf001).collect()}
    want = dict(connect(sf001).execute(sketches.EXACT_DISTINCT_USERS_SQL).fetchall())
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_depth_quantiles_within_one_percent_of_rank(spark, sf001):
    depths = {}
    for device, depth in connect(sf001).execute(sketches.EXACT_SESSION_DEPTHS_SQL).fetchall():
        depths.setdefault(device, []).append(depth)
    rows = analysis.approx_session_depth_quantiles(spark, sf001).collect()
    assert {r.device_type for r in rows} == set(depths)
    for r in rows:
        values = sorted(depths[r.device_type])
        size = len(values)
        assert r.sessions == size
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * size)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * size)


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.pageview_url: r.pageviews_estimate for r in analysis.approx_top_urls(spark, sf001).collect()}
    exact = connect(sf001).execute(sketches.EXACT_URL_COUNTS_SQL).fetchall()
    total = exact[0][2]
    for url, n, _ in exact:
        if n >= 0.01 * total:
            assert url in got
        if n < 0.009 * total:
            assert url not in got
        if url in got:
            assert abs(got[url] - n) <= 0.001 * total


def test_sampled_bucket_shares_close_to_exact(spark, sf001):
    exact = {r.bucket_id: r.pct for r in audits.bucket_distribution(spark, sf001).collect()
             if r.table_name == "website_pageviews"}
    outside = 0
    for seed in range(12, 20):
        sampled = audits.sampled_bucket_shares(spark, sf001, seed=seed).collect()
        assert {r.bucket_id for r in sampled} == {0, 1}
        tolerance = max(1.0, 150 / sum(r.sampled_rows for r in sampled) ** 0.5)
        outside += any(abs(r.pct_estimate - exact[r.bucket_id]) > tolerance for r in sampled)
    assert outside <= 1  # the bound holds for 99 samples of 100, not for each


def _dense_rank(pageviews, damping=0.85):
    rows = [r for r in pageviews if r["website_session_id"] is not None and r["created_at"] is not None
            and r["pageview_url"] is not None]
    rows = list({(r["website_pageview_id"], r["created_at"], r["website_session_id"], r["pageview_url"]) for r in rows})
    rows.sort(key=lambda r: (r[2], r[1], r[0]))
    urls = sorted({r[3] for r in rows})
    index = {u: i for i, u in enumerate(urls)}
    n = len(urls)
    w = np.zeros((n, n))
    for a, b in zip(rows, rows[1:]):
        if a[2] == b[2]:
            w[index[a[3]], index[b[3]]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        if out[i] > 0:
            m[:, i] = w[i] / out[i]
    dangling = (out == 0).astype(float)
    # rank = (1-d)/N + d * (M rank + (dangling . rank)/N), solved directly.
    a = np.eye(n) - damping * (m + np.outer(np.ones(n), dangling) / n)
    rank = np.linalg.solve(a, np.full(n, (1 - damping) / n))
    return dict(zip(urls, rank))


def test_page_rank_matches_dense_solve(spark, sf0001):
    pv = pq.read_table(f"{sf0001}/website_pageviews.parquet").to_pylist()
    want = _dense_rank(pv)
    got = {r.pageview_url: r.rank for r in analysis.page_transition_rank(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for u, v in want.items():
        assert math.isclose(got[u], v, rel_tol=1e-7, abs_tol=1e-12)


def test_transitions_cross_slice_boundaries(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    # Made-up pageviews: one long session split over many slices, plus a short one.
    rows = [(i, t0 + dt.timedelta(minutes=i), 1, f"/p{i % 3}") for i in range(40)]
    rows += [(100, t0, 2, "/a"), (101, t0, 2, "/b"), (101, t0, 2, "/b")]
    df = spark.createDataFrame(rows, "website_pageview_id bigint, created_at timestamp_ntz, "
                                     "website_session_id bigint, pageview_url string")
    edges = {(r.src, r.dst): r.weight for r in graph.transitions(df, slices=7).collect()}
    want = {}
    for a, b in zip(rows[:39], rows[1:40]):
        want[(a[3], b[3])] = want.get((a[3], b[3]), 0) + 1
    want[("/a", "/b")] = 1
    assert edges == want
