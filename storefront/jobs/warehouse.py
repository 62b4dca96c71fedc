"""Warehouse layout and load jobs over a folder of shop tables.

Jobs that change tables work in a warehouse database private to the job, so a
re-key or a refresh never disturbs the tables other reports read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions.buckets import DEFAULT_BUCKETS, bucket_id
from storefront.jobs.common import REPORT_BUCKETS, session_warehouse, shop_frames, source_stats
from storefront.model import SPECS, Layout
from storefront.operators import loads, quality
from storefront.operators.clean_load import clean_load
from storefront.sources.tables import table_path

SHOP = tuple(SPECS)


def with_bucket_id(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every pageview with the bucket that holds it when hashed by session."""
    pv = shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"]
    return pv.withColumn("bucket_id", bucket_id("website_session_id", buckets))


def distribute_by_hash(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store pageviews hashed by session id, sorted by it in each bucket; read back."""
    wh = session_warehouse(spark, "hash", buckets)
    pv = shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"]
    return wh.write(pv, "website_pageviews", Layout("hash", "website_session_id"))


def distribute_randomly(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Store the product catalog spread over ``buckets`` files with no key; read back."""
    wh = session_warehouse(spark, "random", buckets)
    return wh.write(shop_frames(spark, folder, ("products",))["products"], "products", Layout("random"))


def distribute_replicated(spark: SparkSession, folder: str) -> DataFrame:
    """Store the catalog once, marked replicated; read back as joins read it
    (a broadcast, after checking its size)."""
    wh = session_warehouse(spark, "replicated", 1)
    wh.write(shop_frames(spark, folder, ("products",))["products"], "products", Layout("replicated"))
    return wh.replicated("products")


def redistribute_table(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Load orders hashed by session id, then re-key the stored table by order id."""
    wh = session_warehouse(spark, "redistribute", buckets)
    wh.write(shop_frames(spark, folder, ("shop_orders",))["shop_orders"], "shop_orders",
             Layout("hash", "website_session_id"))
    return wh.redistribute("shop_orders", Layout("hash", "order_id"))


def analyze_table_stats(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per-column statistics of the stored orders table.

    Row, NULL and distinct counts come from the statistics ``ANALYZE`` stores in
    the catalog (the distinct count is the catalog's estimate); minimum and
    maximum are exact, as text in the column's standard string form.
    """
    wh = session_warehouse(spark, "analyze", buckets)
    wh.write(shop_frames(spark, folder, ("shop_orders",))["shop_orders"], "shop_orders",
             Layout("hash", "website_session_id"))
    wh.analyze("shop_orders")
    table = wh.table("shop_orders")
    rows = wh.row_count_statistic("shop_orders")
    catalog = []
    for c in table.columns:
        st = wh.column_statistics("shop_orders", c)
        catalog.append((c, rows, int(st["num_nulls"]), int(st["distinct_count"])))
    stats = spark.createDataFrame(catalog, "column_name string, rows bigint, nulls bigint, distinct_estimate bigint")
    typed = table.agg(*[F.min(c).cast("string").alias(f"min_{c}") for c in table.columns],
                      *[F.max(c).cast("string").alias(f"max_{c}") for c in table.columns])
    stacked = typed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"min_{c}").alias("min_value"), F.col(f"max_{c}").alias("max_value"))
        for c in table.columns])).alias("x")).select("x.*")
    return stats.join(stacked, "column_name").select(
        "column_name", "rows", "nulls", "min_value", "max_value", "distinct_estimate")


def transfer_to_warehouse(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Full refresh of the six shop tables into their layouts; counts read back."""
    wh = session_warehouse(spark, "transfer", buckets)
    return loads.transfer(wh, shop_frames(spark, folder))


def refresh_warehouse(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS,
                      label: str = "refresh") -> DataFrame:
    """Restartable load of the six shop tables: after it, every warehouse table
    equals its source as a multiset, whatever an earlier stopped run left."""
    wh = session_warehouse(spark, label, buckets)
    frames = shop_frames(spark, folder)
    stats = source_stats(spark, folder, tuple(frames))
    stamps = {n: f"{table_path(folder, n)}#{stats[n][1]}" for n in frames}
    result = loads.refresh(wh, frames, stamps)
    return spark.createDataFrame(result, "table_name string, rows bigint, equal_to_source boolean")


def table_replace(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS, runs: int = 2) -> DataFrame:
    """Drop and recreate the orders table from its source ``runs`` times,
    dropping the scratch view each run makes; the table read back."""
    wh = session_warehouse(spark, "replace", buckets)
    for _ in range(runs):
        shop_frames(spark, folder, ("shop_orders",))["shop_orders"].createOrReplaceTempView("shop_orders_incoming")
        try:
            wh.write(spark.table("shop_orders_incoming"), "shop_orders", Layout("hash", "website_session_id"))
        finally:
            spark.catalog.dropTempView("shop_orders_incoming")
    return wh.table("shop_orders")


def filtered_load(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Sessions with a traffic source, written hashed by session and by user."""
    wh = session_warehouse(spark, "filtered", buckets)
    sessions = shop_frames(spark, folder, ("website_sessions",))["website_sessions"]
    return loads.filtered_load(wh, sessions, {"sessions_by_session": "website_session_id",
                                              "sessions_by_user": "user_id"})


def dedup_exact_rows(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Pageviews with exact copies removed, written as a table and read back."""
    wh = session_warehouse(spark, "dedup", buckets)
    pv = shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"]
    return wh.write(quality.dedup_exact_rows(pv), "website_pageviews_dedup", Layout("hash", "website_session_id"))


def clean_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """The shop tables loaded under the staging rules, with what was dropped, set aside and loaded per table."""
    return clean_load(session_warehouse(spark, "clean", REPORT_BUCKETS), shop_frames(spark, folder))
