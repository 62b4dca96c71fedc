"""Hand-made cases that pin down report semantics and rounding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storefront.functions.ratios import rounded_ratio
from storefront.functions.values import url_host
from storefront.operators import audit
from storefront.plans import conversion, sales, traffic

T0 = dt.datetime(2024, 1, 1)


def _sessions(spark, rows):
    return spark.createDataFrame(
        [(i, T0, None, 0, src, None, None, dev, None) for i, src, dev in rows],
        "website_session_id bigint, created_at timestamp_ntz, user_id bigint, is_repeat_session int, "
        "utm_source string, utm_campaign string, utm_content string, device_type string, http_referer string")


def _orders(spark, rows):
    return spark.createDataFrame([(o, T0, s, None, 1, 1, None, None) for o, s in rows],
                                 "order_id bigint, created_at timestamp_ntz, website_session_id bigint, user_id bigint, "
                                 "primary_product_id bigint, items_purchased int, price_usd decimal(10,2), "
                                 "cogs_usd decimal(10,2)")


def _pageviews(spark, rows):
    return spark.createDataFrame([(p, T0, s, "/x") for p, s in rows],
                                 "website_pageview_id bigint, created_at timestamp_ntz, website_session_id bigint, "
                                 "pageview_url string")


def test_golden_conversion_pageviews_revenue(spark):
    # Made-up shop rows for the test: repeats, NULLs, the text 'NULL', orphans.
    sessions = _sessions(spark, [(1, "gsearch", "desktop"), (2, "gsearch", "mobile"), (3, "gsearch", "desktop"),
                                 (4, "bsearch", "mobile"), (5, None, "desktop"), (6, "NULL", None)])
    orders = _orders(spark, [(10, 1), (11, 1), (12, 5), (13, 99)])
    q1 = {tuple(r) for r in conversion.conversion_by_source(sessions, orders).collect()}
    assert q1 == {("gsearch", 3, 2, Decimal("66.67")), ("NULL", 1, 0, Decimal("0.00")),
                  ("bsearch", 1, 0, Decimal("0.00"))}

    pageviews = _pageviews(spark, [(1, 1), (2, 1), (3, 2), (4, 4), (5, 5), (6, 5), (7, 6), (8, 99)])
    q2 = {tuple(r) for r in traffic.pageviews_by_device(sessions, pageviews).collect()}
    assert q2 == {("desktop", 4, 2, Decimal("2.00")), ("mobile", 2, 2, Decimal("1.00")), (None, 1, 1, Decimal("1.00"))}

    products = spark.createDataFrame([(1, T0, "bear"), (2, T0, "panda"), (3, T0, "panda"), (4, T0, "unsold")],
                                     "product_id bigint, created_at timestamp_ntz, product_name string")
    items = spark.createDataFrame(
        [(100, T0, 10, 1, 1, Decimal("49.99"), None), (101, T0, 10, 2, 0, Decimal("29.99"), None),
         (102, T0, 11, 3, 1, Decimal("45.99"), None), (103, T0, 12, 1, 1, Decimal("49.99"), None),
         (104, T0, 13, 9, 1, Decimal("10.00"), None)],
        "order_item_id bigint, created_at timestamp_ntz, order_id bigint, product_id bigint, is_primary_item int, "
        "price_usd decimal(10,2), cogs_usd decimal(10,2)")
    refunds = spark.createDataFrame(
        [(1, T0, 100, 10, Decimal("20.00")), (2, T0, 100, 10, Decimal("29.99")), (3, T0, 101, 11, Decimal("29.99"))],
        "order_item_refund_id bigint, created_at timestamp_ntz, order_item_id bigint, order_id bigint, "
        "refund_amount_usd decimal(10,2)")
    q3 = [tuple(r) for r in sales.revenue_by_product(items, products, refunds).collect()]
    assert q3 == [("bear", 3, Decimal("149.97"), Decimal("49.99")), ("panda", 2, Decimal("75.98"), Decimal("0.00"))]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(201, 200), (10252, 10201), (23, 160), (-23, 160), (5, 0), (0, 7)], "n long, d long")
    got = df.select(rounded_ratio("n", "d").alias("r"), rounded_ratio("n", "d", percent=True).alias("p")).collect()
    assert [r.r for r in got[:2]] == [Decimal("1.01"), Decimal("1.00")]
    assert got[2].p == Decimal("14.38") and got[3].p == Decimal("-14.38")
    assert got[4].r is None and got[5].p == Decimal("0.00")


def test_url_host(spark):
    df = spark.createDataFrame([("https://WWW.A.example/x?y",), ("http://b.example?q=1",), ("c.example/x",),
                                (None,), ("ftp://h#frag",), ("x://y://z/",)], "u string")
    assert [r.h for r in df.select(url_host("u").alias("h")).collect()] == \
        ["www.a.example", "b.example", None, None, "h", "y:"]


def test_published_skews_and_edge_cases(spark):
    # Per-bucket counts fed straight to the audits; the last two are made up.
    cases = [(1, 3), (236511, 236360), (593999, 594125), (16166, 16147), (19955, 20070), (831, 900), (55, 45),
             (100, None)]
    rows = []
    for i, (b0, b1) in enumerate(cases):
        rows += [(f"t{i}", 0, b0)] + ([(f"t{i}", 1, b1)] if b1 is not None else [])
    counts = spark.createDataFrame(rows, "table_name string, bucket_id int, row_count bigint")
    policies = {f"t{i}": "hash(k)" for i in range(len(cases))}
    policies["empty"] = "hash(k)"
    skew = {r.table_name: r for r in audit.skew_report(spark, counts, policies, 2).collect()}
    verdict = {r.table_name: r for r in audit.balance_verdict(counts, 2).collect()}
    want = [(50.0, "SKEW!"), (0.0, "OK"), (0.0, "OK"), (0.1, "OK"), (0.3, "OK"), (4.0, "OK"), (10.0, "SKEW!"),
            (0.0, "SKEW!")]
    for i, (pct, label) in enumerate(want):
        assert round(skew[f"t{i}"].skew_pct, 1) == pct
        assert verdict[f"t{i}"].balance == label
    assert skew["empty"].total_rows == 0 and skew["empty"].skew_pct == 0.0
    assert "empty" not in verdict


def test_orders_count_in_every_source_of_a_session(spark):
    # A session id listed under two sources counts in both; repeats change nothing.
    sessions = _sessions(spark, [(1, "a", "d"), (1, "b", "d"), (1, "a", "d"), (2, "a", "d")])
    orders = _orders(spark, [(10, 1), (10, 1), (11, 2), (12, None)])
    got = {r.utm_source: (r.sessions, r.orders) for r in conversion.conversion_by_source(sessions, orders).collect()}
    assert got == {"a": (2, 2), "b": (1, 1)}
