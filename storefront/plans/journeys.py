"""Customer journeys: one wide row per session, and order revenue credited to the visits before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MONEY_SUM = "decimal(20,2)"


def session_facts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per session id: start, source, device, pages, landing page, orders, revenue and refunds.

    Repeated rows change nothing. Where rows of a session differ, source and device come together from one of them. The
    landing page is the earliest pageview's URL, ties by smallest id. Empty sums are 0.00. Pageviews collapse by session
    and id before they are counted per session, so a session with very many of them is shared by many tasks.
    """
    visits = sessions.groupBy("website_session_id").agg(
        F.min("created_at").alias("started_at"), F.min(F.struct("utm_source", "device_type")).alias("origin"))
    pages = (
        pageviews.where("website_session_id is not null")
        .groupBy("website_session_id", "website_pageview_id")
        .agg(F.min(F.struct("created_at", "pageview_url")).alias("page"))
        .groupBy("website_session_id")
        .agg(F.count("*").alias("pageviews"),
             F.min_by("page.pageview_url", F.when(F.col("page.created_at").isNotNull(), F.struct("page.created_at", "website_pageview_id")))
             .alias("landing_page"))
    )
    refunded = (refunds.select("order_item_refund_id", "order_id", "refund_amount_usd").distinct()
                .groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refunded")))
    sales = (
        orders.where("website_session_id is not null").select("order_id", "website_session_id", "price_usd").distinct()
        .join(refunded, "order_id", "left")
        .groupBy("website_session_id")
        .agg(F.count("order_id").alias("orders"), F.sum("price_usd").alias("revenue"), F.sum("refunded").alias("refunds"))
    )
    joined = visits.join(pages, "website_session_id", "left").join(sales, "website_session_id", "left")
    return joined.select(
        "website_session_id", "started_at", "origin.utm_source", "origin.device_type",
        F.coalesce("pageviews", F.lit(0)).cast("bigint").alias("pageviews"), "landing_page",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("revenue", "refunds")])


# Source and device are left out: which row they come from is open where rows of a session differ.
SESSION_FACTS_SQL = """
WITH pages AS (SELECT DISTINCT website_session_id, website_pageview_id, created_at, pageview_url FROM website_pageviews),
landings AS (
  SELECT website_session_id, pageview_url FROM pages WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id) = 1),
views AS (SELECT website_session_id, COUNT(DISTINCT website_pageview_id) AS n FROM pages GROUP BY 1),
bought AS (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders),
sales AS (SELECT website_session_id, COUNT(*) AS n, SUM(price_usd) AS revenue FROM bought GROUP BY 1),
returned AS (
  SELECT b.website_session_id, SUM(r.refund_amount_usd) AS refunds FROM bought b
  JOIN (SELECT DISTINCT order_item_refund_id, order_id, refund_amount_usd FROM order_item_refunds) r USING (order_id) GROUP BY 1)
SELECT s.website_session_id, s.started_at, COALESCE(v.n, 0) AS pageviews, l.pageview_url AS landing_page,
       COALESCE(o.n, 0) AS orders, COALESCE(o.revenue, 0) AS revenue, COALESCE(r.refunds, 0) AS refunds
FROM (SELECT website_session_id, MIN(created_at) AS started_at FROM website_sessions GROUP BY 1) s
LEFT JOIN views v USING (website_session_id) LEFT JOIN landings l USING (website_session_id)
LEFT JOIN sales o USING (website_session_id) LEFT JOIN returned r USING (website_session_id)"""


def channel_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Order revenue per traffic source, credited to the first, the last and every visit of the customer before the order.

    A customer's visits and orders are put on one time line, and running sums along it give each visit its credit. So no
    order is paired with its visits, however many a customer has.
    """
    visits = (sessions.where("user_id is not null and created_at is not null")
              .select("user_id", "website_session_id", "created_at", "utm_source").distinct()
              .groupBy("user_id", "created_at", "utm_source").agg(F.count("*").alias("visits")))
    bought = (orders.where("user_id is not null and created_at is not null and price_usd is not null")
              .select("order_id", "user_id", "created_at", "price_usd").distinct()
              .groupBy("user_id", "created_at").agg(F.count("*").alias("orders"), F.sum("price_usd").cast("double").alias("paid")))
    line = visits.unionByName(bought, allowMissingColumns=True)
    until_now = Window.partitionBy("user_id").orderBy("created_at")  # rows of the same time included
    from_now = Window.partitionBy("user_id").orderBy(F.desc("created_at"))
    is_visit = F.col("visits").isNotNull()
    line = (
        line.withColumn("visits_so_far", F.sum("visits").over(until_now))
        .withColumn("first_at", F.min(F.when(is_visit, F.col("created_at"))).over(until_now))
        .withColumn("last_at", F.max(F.when(is_visit, F.col("created_at"))).over(until_now))
        .where("visits_so_far > 0")
    )
    since_visit = Window.partitionBy("user_id", "last_at")
    credited = (
        line.withColumn("orders_after", F.sum("orders").over(from_now))
        .withColumn("paid_after", F.sum("paid").over(from_now))
        .withColumn("share_after", F.sum(F.col("paid") / F.col("visits_so_far")).over(from_now))
        .withColumn("paid_next", F.sum("paid").over(since_visit) / F.sum("visits").over(since_visit))
        .where(is_visit & (F.col("orders_after") > 0))
    )
    first = F.when(F.col("created_at") == F.col("first_at"), F.col("paid_after") * F.col("visits") / F.col("visits_so_far"))
    per_user = credited.groupBy("user_id", "utm_source").agg(
        F.max("orders_after").alias("orders"), F.sum(first).alias("first_visit"),
        F.sum(F.col("paid_next") * F.col("visits")).alias("last_visit"), F.sum(F.col("share_after") * F.col("visits")).alias("every_visit"))
    return per_user.groupBy("utm_source").agg(
        F.sum("orders").alias("orders"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("first_visit", "last_visit", "every_visit")])


CHANNEL_ATTRIBUTION_SQL = """
WITH pairs AS (
  SELECT o.order_id, CAST(o.price_usd AS DOUBLE) AS price, s.created_at, s.utm_source
  FROM (SELECT DISTINCT order_id, user_id, created_at, price_usd FROM shop_orders WHERE price_usd IS NOT NULL) o
  JOIN (SELECT DISTINCT user_id, website_session_id, created_at, utm_source FROM website_sessions) s
    ON s.user_id = o.user_id AND s.created_at <= o.created_at),
ranked AS (
  SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS n, COUNT(*) OVER (PARTITION BY order_id, created_at) AS tied,
         MIN(created_at) OVER (PARTITION BY order_id) AS first_at, MAX(created_at) OVER (PARTITION BY order_id) AS last_at
  FROM pairs)
SELECT utm_source, COUNT(DISTINCT order_id) AS orders,
       SUM(CASE WHEN created_at = first_at THEN price / tied ELSE 0 END) AS first_visit,
       SUM(CASE WHEN created_at = last_at THEN price / tied ELSE 0 END) AS last_visit,
       SUM(price / n) AS every_visit
FROM ranked GROUP BY utm_source"""
