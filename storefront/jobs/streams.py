"""Streaming jobs over a folder of shop tables.

Each job streams a table's Parquet file(s) through its pipeline to completion
(``availableNow``), with sinks and progress in fresh folders under the
checkpoint folder, and returns the sink as it stands afterwards. Running a
pipeline again on the same folders resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.jobs.common import shop_frames
from storefront.plans.conversion import conversion_by_source
from storefront.session import new_scratch_path
from storefront.sources.tables import table_path
from storefront.streaming import pipelines


def _paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_scratch_path(spark, label)
    return f"{root}/sink", f"{root}/checkpoint"


def streaming_pageviews_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _paths(spark, "pageviews-per-hour")
    return pipelines.pageviews_per_hour(spark, table_path(folder, "website_pageviews"), sink, ck)


def streaming_dedup_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _paths(spark, "dedup-pageviews")
    return pipelines.dedup_pageviews(spark, table_path(folder, "website_pageviews"), sink, ck)


def streaming_conversion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _paths(spark, "conversion")
    pairs, orders = pipelines.conversion_inputs(
        spark, table_path(folder, "website_sessions"), table_path(folder, "shop_orders"), sink, ck)
    return conversion_by_source(pairs, orders)


def streaming_revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _paths(spark, "revenue")
    products = shop_frames(spark, folder, ("products",))["products"]
    return pipelines.revenue_by_product(spark, table_path(folder, "order_items"), products, sink, ck)


def streaming_activity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    sink, ck = _paths(spark, "bursts")
    return pipelines.activity_bursts(spark, table_path(folder, "website_pageviews"), sink, ck)
