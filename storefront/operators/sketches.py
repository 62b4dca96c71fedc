"""Approximate aggregates that stay cheap on very large tables.

- distinct users: HyperLogLog++ (``approx_count_distinct``), a fixed-size
  sketch per group merged across tasks;
- depth quantiles: Greenwald-Khanna summaries (``percentile_approx``), whose
  rank error is 1/accuracy of the group size;
- heavy hitters: per-URL counts with map-side partial aggregation, kept when
  they reach the threshold share. Counts are exact, which is within any
  error bound, and the shuffle carries one partial row per URL per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SID = "website_session_id"
PVID = "website_pageview_id"


def approx_distinct_users_by_source(sessions: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL users per traffic source (NULL a group)."""
    return sessions.groupBy("utm_source").agg(
        F.approx_count_distinct("user_id", rsd=relative_error).cast("double").alias("users_estimate"))


def approx_session_depth_quantiles(sessions: DataFrame, pageviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of distinct pages per session, per device type.

    Sessions without pageviews are left out; each distinct (device, session)
    contributes its depth. Depths are computed with a partially aggregated
    distinct count, so a hot session is split before the shuffle.
    """
    depth = (pageviews.where(F.col(SID).isNotNull()).groupBy(SID)
             .agg(F.countDistinct(PVID).alias("depth")))
    pairs = sessions.where(F.col(SID).isNotNull()).select("device_type", SID).distinct()
    q = F.percentile_approx("depth", [0.5, 0.9, 0.99], accuracy)
    return (pairs.join(depth, SID).groupBy("device_type")
            .agg(F.count("*").alias("sessions"), q.alias("q"))
            .select("device_type", "sessions", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def heavy_hitter_urls(pageviews: DataFrame, min_share: float = 0.01) -> DataFrame:
    """URLs holding at least ``min_share`` of the rows with a URL, with their counts."""
    urls = pageviews.where(F.col("pageview_url").isNotNull())
    total = urls.count()
    counts = urls.groupBy("pageview_url").agg(F.count("*").alias("pageviews_estimate"))
    return counts.where(F.col("pageviews_estimate") >= F.lit(min_share * total))


# Exact counterparts in DuckDB SQL, to test the estimates against.
EXACT_DISTINCT_USERS_SQL = """
SELECT utm_source, CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS users FROM website_sessions GROUP BY utm_source"""

EXACT_SESSION_DEPTHS_SQL = """
WITH d AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS depth FROM website_pageviews
           WHERE website_session_id IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT device_type, website_session_id FROM website_sessions WHERE website_session_id IS NOT NULL)
SELECT p.device_type, d.depth FROM p JOIN d ON p.website_session_id = d.website_session_id"""

EXACT_URL_COUNTS_SQL = """
SELECT pageview_url, COUNT(*) AS n, SUM(COUNT(*)) OVER () AS total FROM website_pageviews
WHERE pageview_url IS NOT NULL GROUP BY pageview_url"""
