"""Streams fed in several files, out of time order, stopped and resumed."""

import os

import pyarrow.parquet as pq

from duck import connect, same_rows
from storefront.streaming import pipelines


def _split_into_files(spark, source_file, target, parts=3):
    """Write the table as ``parts`` files, the last rows first, so later files
    hold earlier times than files already processed."""
    table = pq.read_table(source_file)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    os.makedirs(target, exist_ok=True)
    names = []
    for k, (a, b) in enumerate(reversed(list(zip(bounds, bounds[1:])))):
        name = os.path.join(target, f"part-{k}.parquet")
        pq.write_table(table.slice(a, b - a), name)
        names.append(name)
    return names


def _stage(files, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for f in files[:upto]:
        dest = os.path.join(landing, os.path.basename(f))
        if not os.path.exists(dest):
            os.link(f, dest)


def test_pageview_streams_resume_to_the_batch_answer(spark, sf001, tmp_path):
    files = _split_into_files(spark, f"{sf001}/website_pageviews.parquet", str(tmp_path / "parts"))
    landing = str(tmp_path / "landing")
    con = connect(sf001)
    for step in (1, 3):
        _stage(files, landing, step)
        hourly = pipelines.pageviews_per_hour(spark, landing, str(tmp_path / "h"), str(tmp_path / "hc"))
        dedup = pipelines.dedup_pageviews(spark, landing, str(tmp_path / "d"), str(tmp_path / "dc"))
        bursts = pipelines.activity_bursts(spark, landing, str(tmp_path / "b"), str(tmp_path / "bc"))
    assert same_rows(hourly.collect(), con.execute(pipelines.PAGEVIEWS_PER_HOUR_SQL).fetchall())
    assert same_rows(dedup.collect(), con.execute(pipelines.DEDUP_PAGEVIEWS_SQL).fetchall())
    assert same_rows(bursts.collect(), con.execute(pipelines.ACTIVITY_BURSTS_SQL).fetchall())


def test_conversion_stream_matches_batch_with_orders_before_sessions(spark, sf001, tmp_path):
    from storefront.plans.conversion import CONVERSION_BY_SOURCE_SQL, conversion_by_source

    sessions = _split_into_files(spark, f"{sf001}/website_sessions.parquet", str(tmp_path / "sp"))
    orders = _split_into_files(spark, f"{sf001}/shop_orders.parquet", str(tmp_path / "op"))
    s_land, o_land = str(tmp_path / "s"), str(tmp_path / "o")
    _stage(orders, o_land, 3)  # every order arrives before most of its sessions
    for step in (1, 3):
        _stage(sessions, s_land, step)
        pairs, matched = pipelines.conversion_inputs(spark, s_land, o_land, str(tmp_path / "sink"),
                                                     str(tmp_path / "ck"))
    got = conversion_by_source(pairs, matched).collect()
    assert same_rows(got, connect(sf001).execute(CONVERSION_BY_SOURCE_SQL).fetchall())


def test_bursts_split_only_beyond_thirty_minutes(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 12, 0)
    # Made-up pageviews: gaps of exactly 30 minutes continue a burst, 30 min + 1 s starts one.
    rows = [(1, t, 7, "/a"), (2, t + dt.timedelta(minutes=30), 7, "/b"),
            (3, t + dt.timedelta(minutes=60, seconds=1), 7, "/c"), (3, t + dt.timedelta(minutes=60, seconds=1), 7, "/c")]
    src = str(tmp_path / "src")
    spark.createDataFrame(rows, "website_pageview_id bigint, created_at timestamp_ntz, website_session_id bigint, "
                                "pageview_url string").write.parquet(src)
    got = sorted((r.burst_start, r.burst_end, r.pageviews)
                 for r in pipelines.activity_bursts(spark, src, str(tmp_path / "o"), str(tmp_path / "c")).collect())
    assert got == [(t, t + dt.timedelta(minutes=30), 2),
                   (t + dt.timedelta(minutes=60, seconds=1), t + dt.timedelta(minutes=60, seconds=1), 1)]


def _micro_batches(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "commits")))


def test_small_files_share_a_micro_batch_of_pageviews(spark, sf0001, tmp_path):
    source, sink, checkpoint = str(tmp_path / "parts"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _split_into_files(spark, f"{sf0001}/website_pageviews.parquet", source)
    pipelines.dedup_pageviews(spark, source, sink, checkpoint)
    assert _micro_batches(checkpoint) == 1


def test_small_files_share_a_micro_batch_of_conversion(spark, sf0001, tmp_path):
    source, sink, checkpoint = str(tmp_path / "parts"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _split_into_files(spark, f"{sf0001}/website_sessions.parquet", source)
    pipelines.conversion_inputs(spark, source, f"{sf0001}/shop_orders.parquet", sink, checkpoint)
    assert _micro_batches(f"{checkpoint}/session_sources") == 1


def test_small_files_share_a_micro_batch_of_revenue(spark, sf0001, tmp_path):
    source, sink, checkpoint = str(tmp_path / "parts"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _split_into_files(spark, f"{sf0001}/order_items.parquet", source)
    pipelines.revenue_by_product(spark, source, spark.read.parquet(f"{sf0001}/products.parquet"), sink, checkpoint)
    assert _micro_batches(checkpoint) == 1


def test_small_files_share_a_micro_batch_of_bursts(spark, sf0001, tmp_path):
    source, sink, checkpoint = str(tmp_path / "parts"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _split_into_files(spark, f"{sf0001}/website_pageviews.parquet", source)
    pipelines.activity_bursts(spark, source, sink, checkpoint)
    assert _micro_batches(checkpoint) == 1


def test_small_files_share_a_micro_batch_of_hours(spark, sf0001, tmp_path):
    source, sink, checkpoint = str(tmp_path / "parts"), str(tmp_path / "sink"), str(tmp_path / "ck")
    _split_into_files(spark, f"{sf0001}/website_pageviews.parquet", source)
    pipelines.pageviews_per_hour(spark, source, sink, checkpoint)
    assert _micro_batches(f"{checkpoint}/pageviews") == 1
    assert _micro_batches(f"{checkpoint}/sessions") == 1


def _state_partitions(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "state", "0")))


def test_state_of_a_small_source_has_few_partitions_of_hours(spark, sf0001, tmp_path):
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "ck")
    pipelines.pageviews_per_hour(spark, f"{sf0001}/website_pageviews.parquet", sink, checkpoint)
    assert _state_partitions(f"{checkpoint}/pageviews") == spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_state_of_a_small_source_has_few_partitions_conversion(spark, sf0001, tmp_path):
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "ck")
    pipelines.conversion_inputs(spark, f"{sf0001}/website_sessions.parquet", f"{sf0001}/shop_orders.parquet", sink, checkpoint)
    assert _state_partitions(f"{checkpoint}/session_sources") == spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_state_of_a_small_source_has_few_partitions_revenue(spark, sf0001, tmp_path):
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "ck")
    pipelines.revenue_by_product(spark, f"{sf0001}/order_items.parquet", spark.read.parquet(f"{sf0001}/products.parquet"), sink, checkpoint)
    assert _state_partitions(checkpoint) == spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_state_of_a_small_source_has_few_partitions_bursts(spark, sf0001, tmp_path):
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "ck")
    pipelines.activity_bursts(spark, f"{sf0001}/website_pageviews.parquet", sink, checkpoint)
    assert _state_partitions(checkpoint) == spark.sparkContext.defaultParallelism < int(spark.conf.get("spark.sql.shuffle.partitions"))
