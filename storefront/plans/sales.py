"""Sales, margin and refund reports over orders, items, refunds and products.

Items and refunds are hashed by ``order_id`` in the warehouse, so joins between
them on ``(order_id, order_item_id)`` and per-item aggregations run inside
buckets. ``products`` is a small catalog joined through a broadcast. Reports
that collapse exact repeats do so with ``distinct`` on columns that include
``order_id``, which the bucketing already satisfies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.ratios import rounded_ratio, rounded_ratio_sql, sorted_summary

MONEY_SUM = "decimal(20,2)"


def _zero() -> F.Column:
    return F.lit(0).cast(MONEY_SUM)


def revenue_by_product(items: DataFrame, products: DataFrame, refunds: DataFrame) -> DataFrame:
    """Items sold, gross revenue and refunds per product name.

    Refunds are joined before aggregating, matching both ``order_id`` and
    ``order_item_id``, so an item with k refunds counts k times in
    ``items_sold`` and ``revenue``; repeated rows multiply likewise. Products
    sharing a name merge. Highest revenue first (NULL first), ties by name.
    """
    joined = (
        items.join(products.select("product_id", "product_name"), "product_id", "inner")
        .join(refunds.select("order_id", "order_item_id", "refund_amount_usd"),
              ["order_id", "order_item_id"], "left")
    )
    summary = joined.groupBy("product_name").agg(
        F.count("order_item_id").alias("items_sold"),
        F.sum("price_usd").cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum("refund_amount_usd"), _zero()).cast(MONEY_SUM).alias("refunds"),
    )
    return sorted_summary(summary, F.desc_nulls_first("revenue"), F.asc("product_name"))


REVENUE_BY_PRODUCT_SQL = """
SELECT p.product_name, CAST(COUNT(i.order_item_id) AS BIGINT) AS items_sold,
       CAST(SUM(i.price_usd) AS DECIMAL(20,2)) AS revenue,
       CAST(COALESCE(SUM(r.refund_amount_usd), 0) AS DECIMAL(20,2)) AS refunds
FROM order_items i
JOIN products p ON i.product_id = p.product_id
LEFT JOIN order_item_refunds r ON i.order_id = r.order_id AND i.order_item_id = r.order_item_id
GROUP BY p.product_name
ORDER BY revenue DESC NULLS FIRST, product_name"""


def product_refund_rate(items: DataFrame, refunds: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: distinct items sold, items refunded at least once, refunded
    amount (each refund once) and the refunded share of items."""
    sold = items.where(F.col("product_id").isNotNull()).select("order_item_id", "order_id", "product_id").distinct()
    refund_rows = refunds.select("order_item_refund_id", "order_item_id", "order_id", "refund_amount_usd").distinct()
    per_item = (
        sold.join(refund_rows, ["order_id", "order_item_id"], "left")
        .groupBy("product_id", "order_id", "order_item_id")
        .agg(F.count("order_item_refund_id").alias("n_refunds"), F.sum("refund_amount_usd").alias("amount"))
    )
    per_product = per_item.groupBy("product_id").agg(
        F.count("*").alias("items_sold"),
        F.count(F.when(F.col("n_refunds") > 0, 1)).alias("items_refunded"),
        F.coalesce(F.sum("amount"), _zero()).cast(MONEY_SUM).alias("refund_amount"),
    )
    return (
        per_product.join(products.select("product_id", "product_name"), "product_id", "left")
        .select("product_id", "product_name", "items_sold", "items_refunded", "refund_amount",
                rounded_ratio("items_refunded", "items_sold", percent=True).alias("refund_rate"))
    )


PRODUCT_REFUND_RATE_SQL = f"""
WITH i AS (SELECT DISTINCT order_item_id, order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
r AS (SELECT DISTINCT order_item_refund_id, order_item_id, order_id, refund_amount_usd FROM order_item_refunds),
g AS (
  SELECT i.product_id, COUNT(DISTINCT i.order_item_id) AS items_sold,
         COUNT(DISTINCT CASE WHEN r.order_item_refund_id IS NOT NULL THEN i.order_item_id END) AS items_refunded,
         COALESCE(SUM(r.refund_amount_usd), 0) AS refund_amount
  FROM i LEFT JOIN r ON i.order_item_id = r.order_item_id AND i.order_id = r.order_id
  GROUP BY i.product_id)
SELECT g.product_id, p.product_name, CAST(items_sold AS BIGINT) AS items_sold,
       CAST(items_refunded AS BIGINT) AS items_refunded, CAST(refund_amount AS DECIMAL(20,2)) AS refund_amount,
       {rounded_ratio_sql('items_refunded', 'items_sold', percent=True)} AS refund_rate
FROM g LEFT JOIN products p ON g.product_id = p.product_id"""


def gross_margin_by_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per sold product: distinct items, revenue, cost of goods and margin,
    exact repeats collapsed. Highest margin first, ties by product id."""
    rows = (
        items.where(F.col("product_id").isNotNull())
        .select("order_item_id", "order_id", "product_id", "price_usd", "cogs_usd").distinct()
    )
    agg = rows.groupBy("product_id").agg(
        F.countDistinct("order_item_id").alias("items"),
        F.coalesce(F.sum("price_usd"), _zero()).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum("cogs_usd"), _zero()).cast(MONEY_SUM).alias("cogs"),
    )
    return (
        agg.join(products.select("product_id", "product_name"), "product_id", "left")
        .select("product_id", "product_name", "items", "revenue", "cogs",
                (F.col("revenue") - F.col("cogs")).cast(MONEY_SUM).alias("margin"))
    ).transform(lambda df: sorted_summary(df, F.desc("margin"), F.asc("product_id")))


GROSS_MARGIN_BY_PRODUCT_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, order_id, product_id, price_usd, cogs_usd FROM order_items
           WHERE product_id IS NOT NULL),
g AS (SELECT product_id, COUNT(DISTINCT order_item_id) AS items, COALESCE(SUM(price_usd), 0) AS revenue,
             COALESCE(SUM(cogs_usd), 0) AS cogs FROM i GROUP BY product_id)
SELECT g.product_id, p.product_name, CAST(items AS BIGINT) AS items, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(cogs AS DECIMAL(20,2)) AS cogs, CAST(revenue - cogs AS DECIMAL(20,2)) AS margin
FROM g LEFT JOIN products p ON g.product_id = p.product_id
ORDER BY margin DESC, product_id"""


def daily_sessions_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar day: distinct sessions started, distinct orders placed and
    their revenue (each order once). Days with neither are absent."""
    day = F.to_date("created_at").alias("day")
    s = (sessions.where(F.col("created_at").isNotNull() & F.col("website_session_id").isNotNull())
         .select(day, "website_session_id").distinct()
         .groupBy("day").agg(F.count("*").alias("sessions")))
    o = (orders.where(F.col("created_at").isNotNull() & F.col("order_id").isNotNull())
         .select(day, "order_id", "price_usd").distinct()
         .groupBy("day").agg(F.count("order_id").alias("orders"), F.sum("price_usd").alias("revenue")))
    return (
        s.join(o, "day", "full")
        .select("day", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                F.coalesce("revenue", _zero()).cast(MONEY_SUM).alias("revenue"))
    ).transform(lambda df: sorted_summary(df, "day"))


DAILY_SESSIONS_ORDERS_SQL = """
WITH s AS (SELECT CAST(created_at AS DATE) AS day, COUNT(DISTINCT website_session_id) AS sessions
           FROM website_sessions WHERE created_at IS NOT NULL GROUP BY 1),
o1 AS (SELECT DISTINCT CAST(created_at AS DATE) AS day, order_id, price_usd FROM shop_orders WHERE created_at IS NOT NULL),
o AS (SELECT day, COUNT(DISTINCT order_id) AS orders, SUM(price_usd) AS revenue FROM o1 GROUP BY day)
SELECT COALESCE(s.day, o.day) AS day, CAST(COALESCE(sessions, 0) AS BIGINT) AS sessions,
       CAST(COALESCE(orders, 0) AS BIGINT) AS orders, CAST(COALESCE(revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM s FULL JOIN o ON s.day = o.day ORDER BY day"""


def monthly_revenue_margin(orders: DataFrame) -> DataFrame:
    """Per calendar month: distinct orders, revenue, cost of goods, margin and
    margin as a percentage of revenue (NULL when revenue is 0)."""
    rows = orders.where(F.col("created_at").isNotNull()).distinct()
    agg = rows.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("price_usd"), _zero()).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum("cogs_usd"), _zero()).cast(MONEY_SUM).alias("cogs"),
    )
    margin = (F.col("revenue") - F.col("cogs")).cast(MONEY_SUM)
    return (
        agg.select("month", "orders", "revenue", "cogs", margin.alias("margin"))
        .withColumn("margin_pct", rounded_ratio("margin", "revenue", percent=True, unit_scale=2))
    ).transform(lambda df: sorted_summary(df, "month"))


MONTHLY_REVENUE_MARGIN_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders WHERE created_at IS NOT NULL),
g AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(DISTINCT order_id) AS orders,
             COALESCE(SUM(price_usd), 0) AS revenue, COALESCE(SUM(cogs_usd), 0) AS cogs FROM o GROUP BY 1)
SELECT month, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(cogs AS DECIMAL(20,2)) AS cogs, CAST(revenue - cogs AS DECIMAL(20,2)) AS margin,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(sign(revenue - cogs) *
            ((20000 * abs(CAST((revenue - cogs) * 100 AS HUGEINT)) + CAST(revenue * 100 AS HUGEINT))
             // (2 * CAST(revenue * 100 AS HUGEINT))) AS DECIMAL(38,0)) / 100 END::DECIMAL(18,2) AS margin_pct
FROM g ORDER BY month"""


def user_lifetime_value(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per customer: distinct orders, revenue, refunds on those orders, net."""
    o = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "price_usd").distinct()
    r = (refunds.select("order_item_refund_id", "order_id", "refund_amount_usd").distinct()
         .groupBy("order_id").agg(F.sum("refund_amount_usd").alias("refunded")))
    agg = o.join(r, "order_id", "left").groupBy("user_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("price_usd"), _zero()).cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum("refunded"), _zero()).cast(MONEY_SUM).alias("refunds"),
    )
    return agg.withColumn("net", (F.col("revenue") - F.col("refunds")).cast(MONEY_SUM))


USER_LIFETIME_VALUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, price_usd FROM shop_orders WHERE user_id IS NOT NULL),
r1 AS (SELECT DISTINCT order_item_refund_id, order_id, refund_amount_usd FROM order_item_refunds),
r AS (SELECT order_id, SUM(refund_amount_usd) AS refunded FROM r1 GROUP BY order_id),
g AS (SELECT user_id, COUNT(DISTINCT o.order_id) AS orders, COALESCE(SUM(price_usd), 0) AS revenue,
             COALESCE(SUM(refunded), 0) AS refunds FROM o LEFT JOIN r ON o.order_id = r.order_id GROUP BY user_id)
SELECT user_id, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(refunds AS DECIMAL(20,2)) AS refunds, CAST(revenue - refunds AS DECIMAL(20,2)) AS net FROM g"""


def repeat_customer_orders(orders: DataFrame) -> DataFrame:
    """How many customers placed 1, 2, 3, ... orders and the revenue of each group."""
    per_user = (
        orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id", "price_usd").distinct()
        .groupBy("user_id").agg(F.countDistinct("order_id").alias("order_count"),
                                F.sum("price_usd").alias("revenue"))
    )
    return (
        per_user.groupBy("order_count")
        .agg(F.count("*").alias("users"), F.coalesce(F.sum("revenue"), _zero()).cast(MONEY_SUM).alias("revenue"))
    ).transform(lambda df: sorted_summary(df, "order_count"))


REPEAT_CUSTOMER_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, price_usd FROM shop_orders WHERE user_id IS NOT NULL),
u AS (SELECT user_id, COUNT(DISTINCT order_id) AS order_count, SUM(price_usd) AS revenue FROM o GROUP BY user_id)
SELECT CAST(order_count AS BIGINT) AS order_count, CAST(COUNT(*) AS BIGINT) AS users,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM u GROUP BY order_count ORDER BY order_count"""


def product_monthly_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items and revenue per product and calendar month, with whole months
    since the product's launch month (NULL for products not in the catalog)."""
    month = F.trunc(F.to_date("created_at"), "month")
    rows = (
        items.where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull()).distinct()
        .select("order_item_id", "product_id", "price_usd", month.alias("month"))
    )
    agg = rows.groupBy("product_id", "month").agg(
        F.countDistinct("order_item_id").alias("items"),
        F.coalesce(F.sum("price_usd"), _zero()).cast(MONEY_SUM).alias("revenue"),
    )
    launch = products.select("product_id", F.trunc(F.to_date("created_at"), "month").alias("launch"))
    since = ((F.year("month") * 12 + F.month("month")) - (F.year("launch") * 12 + F.month("launch"))).cast("int")
    return (agg.join(launch, "product_id", "left")
            .select("product_id", "month", "items", "revenue", since.alias("months_since_launch")))


PRODUCT_MONTHLY_SALES_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT product_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
             COUNT(DISTINCT order_item_id) AS items, COALESCE(SUM(price_usd), 0) AS revenue FROM i GROUP BY 1, 2)
SELECT g.product_id, g.month, CAST(items AS BIGINT) AS items, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST((year(g.month) * 12 + month(g.month)) - (year(p.created_at) * 12 + month(p.created_at)) AS INTEGER)
         AS months_since_launch
FROM g LEFT JOIN products p ON g.product_id = p.product_id"""


def cross_sell_pairs(items: DataFrame) -> DataFrame:
    """How often each add-on product is bought with each primary product.

    Items are first reduced to distinct (order, product, flag), so the pairs
    built per order are bounded by the catalog size squared, however many item
    rows an order holds. Both sides are bucketed by ``order_id``.
    """
    base = (items.where(F.col("product_id").isNotNull())
            .select("order_id", "product_id", "is_primary_item").distinct())
    primary = base.where(F.col("is_primary_item") == 1).select(
        "order_id", F.col("product_id").alias("primary_product_id"))
    cross = base.where(F.col("is_primary_item") == 0).select(
        "order_id", F.col("product_id").alias("cross_product_id"))
    pairs = (
        primary.join(cross, "order_id")
        .where(F.col("primary_product_id") != F.col("cross_product_id"))
        .groupBy("primary_product_id", "cross_product_id").agg(F.countDistinct("order_id").alias("orders"))
    )
    primary_orders = primary.groupBy("primary_product_id").agg(F.countDistinct("order_id").alias("primary_orders"))
    return (
        pairs.join(primary_orders, "primary_product_id")
        .select("primary_product_id", "cross_product_id", "orders", "primary_orders",
                rounded_ratio("orders", "primary_orders", percent=True).alias("attach_rate"))
    )


CROSS_SELL_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id, is_primary_item FROM order_items WHERE product_id IS NOT NULL),
p AS (SELECT order_id, product_id AS primary_product_id FROM b WHERE is_primary_item = 1),
c AS (SELECT order_id, product_id AS cross_product_id FROM b WHERE is_primary_item = 0),
pr AS (SELECT p.primary_product_id, c.cross_product_id, COUNT(DISTINCT p.order_id) AS orders
       FROM p JOIN c ON p.order_id = c.order_id WHERE p.primary_product_id <> c.cross_product_id GROUP BY 1, 2),
po AS (SELECT primary_product_id, COUNT(DISTINCT order_id) AS primary_orders FROM p GROUP BY 1)
SELECT pr.primary_product_id, cross_product_id, CAST(orders AS BIGINT) AS orders,
       CAST(primary_orders AS BIGINT) AS primary_orders,
       {rounded_ratio_sql('orders', 'primary_orders', percent=True)} AS attach_rate
FROM pr JOIN po ON pr.primary_product_id = po.primary_product_id"""


def refund_lag(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product: refunds paid and mean days from sale to refund.

    An item's sale time is the earliest non-NULL time of its rows; a refund
    matches the item with equal ``order_item_id`` and ``order_id``.
    """
    sold = (items.select("order_item_id", "order_id", "product_id", "created_at").distinct()
            .groupBy("order_id", "order_item_id", "product_id").agg(F.min("created_at").alias("sold_at")))
    r = refunds.select("order_item_refund_id", "order_item_id", "order_id", "created_at").distinct()
    lag_days = F.timestamp_diff("MICROSECOND", F.col("sold_at"), F.col("created_at")) / F.lit(86400e6)
    return (
        sold.join(r, ["order_id", "order_item_id"])
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.countDistinct("order_item_refund_id").alias("refunds"), F.avg(lag_days).alias("avg_days"))
    )


REFUND_LAG_SQL = """
WITH i AS (SELECT order_id, order_item_id, product_id, MIN(created_at) AS sold_at
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2, 3),
r AS (SELECT DISTINCT order_item_refund_id, order_item_id, order_id, created_at FROM order_item_refunds)
SELECT i.product_id, CAST(COUNT(DISTINCT r.order_item_refund_id) AS BIGINT) AS refunds,
       AVG(date_diff('microsecond', i.sold_at, r.created_at) / 86400e6) AS avg_days
FROM i JOIN r ON i.order_item_id = r.order_item_id AND i.order_id = r.order_id
WHERE i.product_id IS NOT NULL GROUP BY i.product_id"""


def order_item_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header disagrees with their items on item count or price.

    A NULL header price or any NULL item price counts as a disagreement.
    """
    per_order = (
        items.select("order_item_id", "order_id", "price_usd").distinct()
        .groupBy("order_id")
        .agg(F.countDistinct("order_item_id").alias("item_count"),
             F.sum("price_usd").cast(MONEY_SUM).alias("item_price_sum"),
             F.count(F.when(F.col("price_usd").isNull(), 1)).alias("null_prices"))
    )
    headers = orders.select("order_id", "items_purchased", "price_usd").distinct()
    differs = (
        ~F.col("items_purchased").eqNullSafe(F.col("item_count"))
        | F.col("price_usd").isNull() | (F.col("null_prices") > 0)
        | (F.col("price_usd") != F.col("item_price_sum"))
    )
    return (headers.join(per_order, "order_id").where(differs)
            .select("order_id", "items_purchased", "item_count", "price_usd", "item_price_sum"))


ORDER_ITEM_RECONCILIATION_SQL = """
WITH i AS (SELECT DISTINCT order_item_id, order_id, price_usd FROM order_items),
g AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS item_count, SUM(price_usd) AS item_price_sum,
             COUNT(*) FILTER (WHERE price_usd IS NULL) AS null_prices FROM i GROUP BY order_id),
o AS (SELECT DISTINCT order_id, items_purchased, price_usd FROM shop_orders)
SELECT o.order_id, o.items_purchased, CAST(item_count AS BIGINT) AS item_count, o.price_usd,
       CAST(item_price_sum AS DECIMAL(20,2)) AS item_price_sum
FROM o JOIN g ON o.order_id = g.order_id
WHERE o.items_purchased IS DISTINCT FROM g.item_count OR o.price_usd IS NULL OR null_prices > 0
   OR o.price_usd <> g.item_price_sum"""


def time_to_order(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per traffic source: orders and mean minutes from session start to order.

    A session starts at the earliest non-NULL time of its rows. Each distinct
    (session, order) pair counts under every source its session rows carry.
    All steps but the last stay inside buckets of ``website_session_id``.
    """
    sid = "website_session_id"
    starts = (sessions.where(F.col(sid).isNotNull()).groupBy(sid)
              .agg(F.min("created_at").alias("started_at")).where(F.col("started_at").isNotNull()))
    sources = sessions.where(F.col(sid).isNotNull()).select(sid, "utm_source").distinct()
    placed = (orders.where(F.col(sid).isNotNull() & F.col("order_id").isNotNull() & F.col("created_at").isNotNull())
              .select(sid, "order_id", "created_at").distinct())
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("created_at")) / F.lit(60e6)
    pairs = placed.join(starts, sid).select(sid, "order_id", minutes.alias("minutes"))
    return (pairs.join(sources, sid).groupBy("utm_source")
            .agg(F.countDistinct("order_id").alias("orders"), F.avg("minutes").alias("avg_minutes")))


TIME_TO_ORDER_SQL = """
WITH st AS (SELECT website_session_id, MIN(created_at) AS started_at FROM website_sessions
            WHERE website_session_id IS NOT NULL GROUP BY 1 HAVING MIN(created_at) IS NOT NULL),
src AS (SELECT DISTINCT website_session_id, utm_source FROM website_sessions WHERE website_session_id IS NOT NULL),
p AS (SELECT DISTINCT o.website_session_id, o.order_id,
             date_diff('microsecond', st.started_at, o.created_at) / 60e6 AS minutes
      FROM shop_orders o JOIN st ON o.website_session_id = st.website_session_id
      WHERE o.created_at IS NOT NULL AND o.order_id IS NOT NULL)
SELECT utm_source, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, AVG(minutes) AS avg_minutes
FROM p JOIN src ON p.website_session_id = src.website_session_id GROUP BY utm_source"""
