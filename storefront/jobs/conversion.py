"""Conversion report jobs over a folder of shop tables.

Each job copies the tables it reads into the session warehouse, hashed by
``website_session_id`` with one bucket count, and runs the report over the
bucketed copies, so the session/order join runs inside buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.jobs.common import loaded_warehouse, session_warehouse
from storefront.model import Layout
from storefront.plans import conversion as plan

TABLES = ("website_sessions", "shop_orders")


def _tables(spark: SparkSession, folder: str):
    wh = loaded_warehouse(spark, folder, TABLES)
    return wh.table("website_sessions"), wh.table("shop_orders")


def conversion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return plan.conversion_by_source(*_tables(spark, folder))


def conversion_by_source_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return plan.conversion_by_source_campaign(*_tables(spark, folder))


def conversion_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return plan.conversion_by_device(*_tables(spark, folder))


def repeat_session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return plan.repeat_session_conversion(*_tables(spark, folder))


def monthly_conversion_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return plan.monthly_conversion_by_source(*_tables(spark, folder))


def conversion_after_rekey(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Re-lay orders by ``order_id``, refresh statistics, rerun conversion by
    source, then restore the ``website_session_id`` layout and statistics.

    Works on a warehouse private to this job so other reports never see the
    temporary layout. The report is written to a table before the key is
    restored and read back from it.
    """
    wh = loaded_warehouse(spark, folder, TABLES, label="rekey", buckets=buckets)
    wh.redistribute("shop_orders", Layout("hash", "order_id"))
    wh.analyze("shop_orders")
    report = plan.conversion_by_source(wh.table("website_sessions"), wh.table("shop_orders"))
    result = wh.write(report, "conversion_after_rekey", Layout("random"), buckets=1)
    wh.redistribute("shop_orders", Layout("hash", "website_session_id"))
    wh.analyze("shop_orders")
    return result.orderBy(result.sessions.desc(), result.utm_source)


__all__ = [
    "conversion_by_source", "conversion_by_source_campaign", "conversion_by_device",
    "repeat_session_conversion", "monthly_conversion_by_source", "conversion_after_rekey",
    "session_warehouse",
]
