"""Stored layouts: bucket placement, plans without exchanges, re-keying, appends."""

import re

import pytest
from pyspark.sql import functions as F

from storefront.functions.buckets import bucket_id
from storefront.jobs.common import shop_frames
from storefront.model import SPECS, Layout
from storefront.operators.layout import Warehouse
from storefront.plans import conversion, sales, traffic


def _wh(spark, tmp_path, name, buckets=2):
    return Warehouse(spark, name, location=str(tmp_path / name), buckets=buckets)


def test_stored_rows_sit_in_the_bucket_their_key_hashes_to(spark, sf001, tmp_path):
    wh = _wh(spark, tmp_path, "placement_db", 4)
    pv = shop_frames(spark, sf001, ("website_pageviews",))["website_pageviews"]
    stored = wh.write(pv, "website_pageviews", Layout("hash", "website_session_id"))
    file_bucket = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})(\.c\d+)?\.", 1).cast("int")
    mismatched = stored.select(file_bucket.alias("f"), bucket_id("website_session_id", 4).alias("b")) \
        .where(F.col("f") != F.col("b")).count()
    assert mismatched == 0
    assert stored.count() == pv.count()
    assert wh.layout("website_pageviews") == Layout("hash", "website_session_id")


def _exchanges_under_join(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    joins = plan.split("SortMergeJoin")
    return sum(part.count("Exchange hashpartitioning") for part in joins[1:])


def test_bucketed_joins_move_no_rows(spark, sf001, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        wh = _wh(spark, tmp_path, "colocated_db", 4)
        t = shop_frames(spark, sf001)
        for name in ("website_sessions", "shop_orders", "website_pageviews", "order_items", "order_item_refunds"):
            wh.write(t[name], name, SPECS[name].layout)
        wh.write(t["products"], "products", Layout("replicated"))
        q1 = conversion.conversion_by_source(wh.table("website_sessions"), wh.table("shop_orders"))
        q2 = traffic.pageviews_by_device(wh.table("website_sessions"), wh.table("website_pageviews"))
        q3 = sales.revenue_by_product(wh.table("order_items"), wh.replicated("products"), wh.table("order_item_refunds"))
        for q in (q1, q2, q3):
            assert _exchanges_under_join(q) == 0
        assert "BroadcastHashJoin" in q3._jdf.queryExecution().executedPlan().toString()
        before = sorted(map(repr, q1.collect()))
        wh.redistribute("shop_orders", Layout("hash", "order_id"))
        rekeyed = conversion.conversion_by_source(wh.table("website_sessions"), wh.table("shop_orders"))
        assert _exchanges_under_join(rekeyed) == 1
        assert sorted(map(repr, rekeyed.collect())) == before
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_redistribute_keeps_rows_and_name(spark, sf001, tmp_path):
    wh = _wh(spark, tmp_path, "rekey_db")
    orders = shop_frames(spark, sf001, ("shop_orders",))["shop_orders"]
    wh.write(orders, "shop_orders", Layout("hash", "website_session_id"))
    after = wh.redistribute("shop_orders", Layout("hash", "order_id"))
    assert wh.layout("shop_orders") == Layout("hash", "order_id")
    assert after.exceptAll(orders).count() == 0 and orders.exceptAll(after).count() == 0
    assert not wh.exists("shop_orders__relayout")


def test_append_keeps_buckets_and_adds_every_row(spark, sf001, tmp_path):
    wh = _wh(spark, tmp_path, "append_db")
    orders = shop_frames(spark, sf001, ("shop_orders",))["shop_orders"]
    wh.write(orders, "shop_orders", Layout("hash", "website_session_id"))
    wh.append(orders, "shop_orders")
    wh.append(orders, "shop_orders")
    assert wh.table("shop_orders").count() == 3 * orders.count()
    assert wh.bucket_count("shop_orders") == 2
    file_bucket = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})(\.c\d+)?\.", 1).cast("int")
    assert wh.table("shop_orders").where(file_bucket != bucket_id("website_session_id")).count() == 0


def test_replicated_table_is_broadcast_only_when_small(spark, sf001, tmp_path):
    wh = _wh(spark, tmp_path, "replicated_db")
    wh.write(shop_frames(spark, sf001, ("products",))["products"], "products", Layout("replicated"))
    small = wh.replicated("products")
    large = wh.replicated("products", max_bytes=1)
    def plan(df):
        return df._jdf.queryExecution().logical().toString()

    assert re.search(r"Hint.*broadcast", plan(small), re.S)
    assert "broadcast" not in plan(large)


def test_redistribute_finishes_a_swap_that_stopped_half_way(spark, sf001, tmp_path):
    wh = _wh(spark, tmp_path, "swap_db")
    orders = shop_frames(spark, sf001, ("shop_orders",))["shop_orders"]
    # The state a stopped run leaves: the complete new copy exists, the old table is gone.
    wh.write(orders, "shop_orders__relayout", Layout("hash", "order_id"))
    after = wh.redistribute("shop_orders", Layout("hash", "website_session_id"))
    assert wh.layout("shop_orders") == Layout("hash", "website_session_id")
    assert after.exceptAll(orders).count() == 0 and orders.exceptAll(after).count() == 0


def test_catalog_statistics_of_orders(spark, sf001):
    from duck import connect
    from storefront.jobs import warehouse

    got = {r.column_name: r for r in warehouse.analyze_table_stats(spark, sf001).collect()}
    con = connect(sf001)
    for column in ("order_id", "created_at", "website_session_id", "user_id", "primary_product_id",
                   "items_purchased", "price_usd", "cogs_usd"):
        rows, nulls, lo, hi, distinct = con.execute(
            f"SELECT COUNT(*), COUNT(*) - COUNT({column}), CAST(MIN({column}) AS VARCHAR), "
            f"CAST(MAX({column}) AS VARCHAR), COUNT(DISTINCT {column}) FROM shop_orders").fetchone()
        r = got[column]
        assert (r.rows, r.nulls, r.min_value, r.max_value) == (rows, nulls, lo, hi)
        assert abs(r.distinct_estimate - distinct) <= 0.1 * distinct


def test_buckets_split_over_several_writers_keep_placement(spark, sf001, tmp_path):
    wh = _wh(spark, tmp_path, "salted_db", 4)
    pv = shop_frames(spark, sf001, ("website_pageviews",))["website_pageviews"]
    stored = wh.write(pv, "website_pageviews", Layout("hash", "website_session_id"))
    file_bucket = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})(\.c\d+)?\.", 1).cast("int")
    assert stored.where(file_bucket != bucket_id("website_session_id", 4)).count() == 0
    assert stored.exceptAll(pv).count() == 0 and pv.exceptAll(stored).count() == 0


def test_a_hot_key_is_written_by_many_tasks(spark, sf001, tmp_path):
    wh = _wh(spark, tmp_path, "hot_db", 4)
    pv = shop_frames(spark, sf001, ("website_pageviews",))["website_pageviews"]
    # Made-up skew for the test: half of all rows moved onto one session id.
    hot = pv.withColumn("website_session_id", F.when(F.xxhash64("website_pageview_id") % 2 == 0, F.lit(1).cast("bigint")).otherwise(F.col("website_session_id")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small ranges would be merged
    try:
        stored = wh.write(hot, "skewed", Layout("hash", "website_session_id"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    task = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1)
    rows = [r["count"] for r in stored.groupBy(task.alias("task")).count().collect()]
    assert max(rows) <= 2 * sum(rows) / 8


def test_a_killed_write_leaves_nothing_in_the_way(spark, sf001, tmp_path):
    wh = _wh(spark, tmp_path, "killed_db", 2)
    orders = shop_frames(spark, sf001, ("shop_orders",))["shop_orders"]
    broken = orders.withColumn("order_id", F.raise_error(F.lit("stopped")).cast("bigint"))
    wh.write(orders, "shop_orders", Layout("hash", "order_id"))
    with pytest.raises(Exception, match="stopped"):
        wh.write(broken, "shop_orders", Layout("hash", "order_id"))
    assert wh.table("shop_orders").count() == orders.count()
    wh.write(orders, "shop_orders", Layout("hash", "order_id"))
    assert wh.table("shop_orders").count() == orders.count()
