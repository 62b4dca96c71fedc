"""Single-operator jobs over the shop tables.

Each job applies one building block of the reports to the full tables, so the
block can be run, inspected (``explain``) and checked on its own: projection,
NULL filtering, the join forms (inner, left, composite left, broadcast,
co-located, redistributed), counts, decimal sums, min/max/total, ordering and
the CSV value parsers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions import values as V
from storefront.jobs.common import loaded_warehouse, shop_frames
from storefront.jobs.exports import assembled_records, export_lines
from storefront.model import WEBSITE_SESSIONS, Layout
from storefront.sources import csv_exports as X

SID = "website_session_id"


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored, bucketed sessions table read whole."""
    return loaded_warehouse(spark, folder, ("website_sessions", "shop_orders")).table("website_sessions")


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Columns, aliased expressions and a literal label."""
    s = shop_frames(spark, folder, ("website_sessions",))["website_sessions"]
    return s.select(SID, F.col("utm_source").alias("source"), (F.col("is_repeat_session") + 1).alias("visit_kind"),
                    F.lit("web").alias("channel"))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with a traffic source; the filter reaches the Parquet scan."""
    s = shop_frames(spark, folder, ("website_sessions",))["website_sessions"]
    return s.where(F.col("utm_source").isNotNull())


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with every session row of its session (NULL keys never match)."""
    t = shop_frames(spark, folder, ("website_sessions", "shop_orders"))
    return (t["shop_orders"].select("order_id", SID)
            .join(t["website_sessions"].select(SID, "utm_source"), SID, "inner"))


def join_left(spark: SparkSession, folder: str) -> DataFrame:
    """Every session row, with its orders or a NULL order."""
    t = shop_frames(spark, folder, ("website_sessions", "shop_orders"))
    return (t["website_sessions"].select(SID, "utm_source")
            .join(t["shop_orders"].select(SID, "order_id"), SID, "left"))


def join_left_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Items of catalog products, each with its refunds matched on both keys."""
    wh = loaded_warehouse(spark, folder, ("products", "order_items", "order_item_refunds"))
    return (wh.table("order_items").join(wh.replicated("products"), "product_id")
            .join(wh.table("order_item_refunds").select("order_id", "order_item_id", "order_item_refund_id"),
                  ["order_id", "order_item_id"], "left")
            .select("order_item_id", "order_id", "product_name", "order_item_refund_id"))


def join_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Items joined to the catalog through a size-checked broadcast."""
    wh = loaded_warehouse(spark, folder, ("products", "order_items"))
    return (wh.table("order_items").join(wh.replicated("products"), "product_id")
            .select("order_item_id", "order_id", "product_id", "product_name"))


def join_colocated(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions with their pageviews, both bucketed by session id: no exchange."""
    wh = loaded_warehouse(spark, folder, ("website_sessions", "website_pageviews"))
    return (wh.table("website_sessions").select(SID, "device_type")
            .join(wh.table("website_pageviews").select(SID, "website_pageview_id"), SID))


def join_redistributed(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Orders with their sessions after orders were re-keyed by order_id: only
    the orders side is exchanged."""
    wh = loaded_warehouse(spark, folder, ("website_sessions", "shop_orders"), label="redistributed",
                          buckets=buckets)
    if wh.layout("shop_orders") != Layout("hash", "order_id"):
        wh.redistribute("shop_orders", Layout("hash", "order_id"))
    return (wh.table("shop_orders").select("order_id", SID)
            .join(wh.table("website_sessions").select(SID, "utm_source"), SID))


def count_all(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the pageview table."""
    pv = shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"]
    return pv.agg(F.count("*").alias("rows"))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and non-NULL sources per device type (NULL is its own group)."""
    s = shop_frames(spark, folder, ("website_sessions",))["website_sessions"]
    return s.groupBy("device_type").agg(F.count("*").alias("rows"), F.count("utm_source").alias("with_source"))


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct sessions and users per traffic source."""
    s = shop_frames(spark, folder, ("website_sessions",))["website_sessions"]
    return s.groupBy("utm_source").agg(F.countDistinct(SID).alias("sessions"),
                                       F.countDistinct("user_id").alias("users"))


def sum_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Exact money sums per product (NULL when every price is NULL)."""
    items = shop_frames(spark, folder, ("order_items",))["order_items"]
    return items.groupBy("product_id").agg(F.sum("price_usd").alias("revenue"), F.sum("cogs_usd").alias("cogs"))


def min_max_total(spark: SparkSession, folder: str, buckets: int = 2) -> DataFrame:
    """Smallest, largest and total bucket row count of each hash-laid table."""
    from storefront.jobs.audits import _audited

    counts, _ = _audited(spark, folder, buckets)
    return counts.groupBy("table_name").agg(F.min("row_count").alias("smallest"),
                                            F.max("row_count").alias("largest"),
                                            F.sum("row_count").alias("total"))


def order_by(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per device type, most first, NULL device last among ties."""
    s = shop_frames(spark, folder, ("website_sessions",))["website_sessions"]
    return (s.groupBy("device_type").agg(F.count("*").alias("rows"))
            .orderBy(F.desc("rows"), F.asc_nulls_last("device_type")))


def parse_session_values(spark: SparkSession, folder: str) -> DataFrame:
    """The session export records' user id, flag and start time as text and as
    typed values: empty text is NULL, numbers and times that do not parse are
    NULL with their text kept."""
    records = assembled_records(spark, export_lines(spark, folder))
    fields = X.split_fields(records.where(~F.col("is_header") & (F.col("table_name") == WEBSITE_SESSIONS.name)),
                            WEBSITE_SESSIONS).where(F.col("fields") == len(WEBSITE_SESSIONS.columns))
    text = {name: V.empty_to_null(F.when(F.col(f"c{i}") == X.UNQUOTED_EMPTY, None).otherwise(F.col(f"c{i}")))
            for i, name in enumerate(WEBSITE_SESSIONS.columns)}
    return fields.select(
        "file_name", "first_line",
        text["user_id"].alias("user_id_text"), V.parse_long(text["user_id"]).alias("user_id"),
        text["is_repeat_session"].alias("flag_text"), V.parse_int(text["is_repeat_session"]).alias("flag"),
        text["created_at"].alias("created_at_text"), V.parse_timestamp(text["created_at"]).alias("created_at"))


# Reference queries in DuckDB SQL for the jobs above.
TABLE_SCAN_SQL = "SELECT * FROM website_sessions"
PROJECT_ALIAS_SQL = ("SELECT website_session_id, utm_source AS source, is_repeat_session + 1 AS visit_kind, "
                     "'web' AS channel FROM website_sessions")
FILTER_NOT_NULL_SQL = "SELECT * FROM website_sessions WHERE utm_source IS NOT NULL"
JOIN_INNER_SQL = """
SELECT o.website_session_id, o.order_id, s.utm_source FROM shop_orders o
JOIN website_sessions s ON o.website_session_id = s.website_session_id"""
JOIN_LEFT_SQL = """
SELECT s.website_session_id, s.utm_source, o.order_id FROM website_sessions s
LEFT JOIN shop_orders o ON s.website_session_id = o.website_session_id"""
JOIN_LEFT_COMPOSITE_SQL = """
SELECT i.order_item_id, i.order_id, p.product_name, r.order_item_refund_id FROM order_items i
JOIN products p ON i.product_id = p.product_id
LEFT JOIN order_item_refunds r ON i.order_id = r.order_id AND i.order_item_id = r.order_item_id"""
JOIN_BROADCAST_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, p.product_name FROM order_items i
JOIN products p ON i.product_id = p.product_id"""
JOIN_COLOCATED_SQL = """
SELECT s.website_session_id, s.device_type, p.website_pageview_id FROM website_sessions s
JOIN website_pageviews p ON s.website_session_id = p.website_session_id"""
COUNT_ALL_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS rows FROM website_pageviews"
GROUP_COUNT_SQL = ("SELECT device_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(utm_source) AS BIGINT) "
                   "AS with_source FROM website_sessions GROUP BY device_type")
COUNT_DISTINCT_SQL = ("SELECT utm_source, CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS sessions, "
                      "CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users FROM website_sessions GROUP BY utm_source")
SUM_DECIMAL_SQL = ("SELECT product_id, CAST(SUM(price_usd) AS DECIMAL(20,2)) AS revenue, "
                   "CAST(SUM(cogs_usd) AS DECIMAL(20,2)) AS cogs FROM order_items GROUP BY product_id")
ORDER_BY_SQL = ("SELECT device_type, CAST(COUNT(*) AS BIGINT) AS rows FROM website_sessions GROUP BY device_type "
                "ORDER BY rows DESC, device_type NULLS LAST")


def _min_max_total_sql() -> str:
    from storefront.operators.audit import AUDITED_KEYS, _bucket_counts_sql

    return (f"WITH c AS ({_bucket_counts_sql(AUDITED_KEYS, 2)}) SELECT table_name, "
            "CAST(MIN(row_count) AS BIGINT) AS smallest, CAST(MAX(row_count) AS BIGINT) AS largest, "
            "CAST(SUM(row_count) AS BIGINT) AS total FROM c GROUP BY table_name")


MIN_MAX_TOTAL_SQL = _min_max_total_sql()
