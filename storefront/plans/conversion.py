"""Session-to-order conversion reports.

Every report here counts, per group of session attributes, the distinct
sessions and the distinct orders placed in them. The plan is built so that on
tables hashed by ``website_session_id`` with equal bucket counts no session or
order row crosses the network:

1. distinct (group, session) pairs and distinct (session, order) pairs, each
   computed inside its bucket;
2. a left join on the session id, inside matching buckets;
3. orders per (group, session), still inside the bucket;
4. one shuffle of partial per-group sums, a handful of rows per task.

Step 3 sums distinct orders over distinct sessions. That equals the distinct
orders of the group because rows sharing an ``order_id`` are copies of one
order, which names one session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.ratios import rounded_ratio, rounded_ratio_sql, sorted_summary

SID = "website_session_id"


def conversion_by(sessions: DataFrame, orders: DataFrame, group: list[Column | str],
                  where: Column | None = None) -> DataFrame:
    """Sessions, orders and conversion rate per ``group`` of session columns.

    ``group`` entries are column names or named expressions of session columns;
    NULL values form their own group. ``where`` filters session rows first.
    """
    if where is not None:
        sessions = sessions.where(where)
    group_cols = [F.col(g) if isinstance(g, str) else g for g in group]
    keys = sessions.where(F.col(SID).isNotNull()).select(*group_cols, SID).distinct()
    names = [c for c in keys.columns if c != SID]
    matched = (
        orders.where(F.col(SID).isNotNull() & F.col("order_id").isNotNull())
        .select(SID, "order_id").distinct()
    )
    per_session = (
        keys.join(matched, SID, "left")
        .groupBy(*names, SID).agg(F.count("order_id").alias("n_orders"))
    )
    return (
        per_session.groupBy(*names)
        .agg(F.count("*").alias("sessions"), F.sum("n_orders").cast("bigint").alias("orders"))
        .withColumn("conv_rate", rounded_ratio("orders", "sessions", percent=True))
    )


def conversion_by_source(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per traffic source, most sessions first. NULL sources (direct traffic) are
    dropped; the text 'NULL' and case or space variants are separate sources."""
    return (
        sorted_summary(conversion_by(sessions, orders, ["utm_source"], where=F.col("utm_source").isNotNull()),
                       F.desc("sessions"), F.asc("utm_source"))
    )


def conversion_by_source_campaign(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (source, campaign); NULL sources dropped, a NULL campaign is a group."""
    return conversion_by(sessions, orders, ["utm_source", "utm_campaign"],
                         where=F.col("utm_source").isNotNull())


def conversion_by_device(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per device type over all sessions, direct traffic included."""
    return conversion_by(sessions, orders, ["device_type"])


def repeat_session_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """First-time (0) against repeat (1) sessions; NULL is its own group."""
    return conversion_by(sessions, orders, ["is_repeat_session"])


def monthly_conversion_by_source(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar month of the session's start and source; orders count
    whatever their own time. Ordered by month, then sessions descending."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return (
        conversion_by(sessions, orders, [month, "utm_source"],
                      where=F.col("utm_source").isNotNull() & F.col("created_at").isNotNull())
        .select("month", "utm_source", "sessions", "orders", "conv_rate")
    ).transform(lambda df: sorted_summary(df, "month", F.desc("sessions"), "utm_source"))


def _reference_sql(group: str, where: str, select: str | None = None) -> str:
    select = select or group
    return f"""
WITH s AS (
  SELECT DISTINCT {select}, website_session_id FROM website_sessions
  WHERE website_session_id IS NOT NULL {where}
), o AS (
  SELECT DISTINCT website_session_id, order_id FROM shop_orders
  WHERE website_session_id IS NOT NULL AND order_id IS NOT NULL
), g AS (
  SELECT {group}, COUNT(DISTINCT s.website_session_id) AS sessions, COUNT(DISTINCT o.order_id) AS orders
  FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
  GROUP BY {group}
)
SELECT {group}, CAST(sessions AS BIGINT) AS sessions, CAST(orders AS BIGINT) AS orders,
       {rounded_ratio_sql('orders', 'sessions', percent=True)} AS conv_rate
FROM g"""


# Reference queries in DuckDB SQL over tables named as the shop tables.
CONVERSION_BY_SOURCE_SQL = _reference_sql("utm_source", "AND utm_source IS NOT NULL") + " ORDER BY sessions DESC"
CONVERSION_BY_SOURCE_CAMPAIGN_SQL = _reference_sql("utm_source, utm_campaign", "AND utm_source IS NOT NULL")
CONVERSION_BY_DEVICE_SQL = _reference_sql("device_type", "")
REPEAT_SESSION_CONVERSION_SQL = _reference_sql("is_repeat_session", "")
MONTHLY_CONVERSION_BY_SOURCE_SQL = _reference_sql(
    "month, utm_source", "AND utm_source IS NOT NULL AND created_at IS NOT NULL",
    select="CAST(date_trunc('month', created_at) AS DATE) AS month, utm_source",
) + " ORDER BY month, sessions DESC"
