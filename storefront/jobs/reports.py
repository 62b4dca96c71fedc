"""Report jobs over a folder of shop tables.

Reports that join tables on a shared key read the session warehouse's bucketed
copies, so the join runs inside buckets: sessions with orders and pageviews by
``website_session_id``, items with refunds by ``order_id``, and ``products``
through a size-checked broadcast. Single-table reports and reports over the
skewed pageview table read the source folder directly, where Spark's partial
aggregation splits hot sessions before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.jobs.common import REPORT_BUCKETS, loaded_warehouse, session_warehouse, shop_frames
from storefront.model import Layout
from storefront.plans import demand, journeys, sales, traffic


def _warehouse(spark: SparkSession, folder: str, *names: str):
    return loaded_warehouse(spark, folder, names)


def pageviews_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Pageviews per session by device.

    Pageviews are read as plain file splits and counted per session in each
    split; only those counts move to the sessions' buckets. A session that holds
    a large share of all pageviews is thus counted by many tasks.
    """
    wh = _warehouse(spark, folder, "website_sessions", "website_pageviews")
    return traffic.pageviews_by_device(wh.table("website_sessions"), wh.files("website_pageviews"))


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "products", "order_items", "order_item_refunds")
    return sales.revenue_by_product(wh.table("order_items"), wh.replicated("products"),
                                    wh.table("order_item_refunds"))


def product_refund_rate(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "products", "order_items", "order_item_refunds")
    return sales.product_refund_rate(wh.table("order_items"), wh.table("order_item_refunds"),
                                     wh.replicated("products"))


def gross_margin_by_product(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "products", "order_items")
    return sales.gross_margin_by_product(wh.table("order_items"), wh.replicated("products"))


def product_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "products", "order_items")
    return sales.product_monthly_sales(wh.table("order_items"), wh.replicated("products"))


def cross_sell_pairs(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "order_items")
    return sales.cross_sell_pairs(wh.table("order_items"))


def refund_lag(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "order_items", "order_item_refunds")
    return sales.refund_lag(wh.table("order_items"), wh.table("order_item_refunds"))


def daily_sessions_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_frames(spark, folder, ("website_sessions", "shop_orders"))
    return sales.daily_sessions_orders(t["website_sessions"], t["shop_orders"])


def monthly_revenue_margin(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue_margin(shop_frames(spark, folder, ("shop_orders",))["shop_orders"])


def user_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_frames(spark, folder, ("shop_orders", "order_item_refunds"))
    return sales.user_lifetime_value(t["shop_orders"], t["order_item_refunds"])


def repeat_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    return sales.repeat_customer_orders(shop_frames(spark, folder, ("shop_orders",))["shop_orders"])


def order_item_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_frames(spark, folder, ("shop_orders", "order_items"))
    return sales.order_item_reconciliation(t["shop_orders"], t["order_items"])


def time_to_order(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "website_sessions", "shop_orders")
    return sales.time_to_order(wh.table("website_sessions"), wh.table("shop_orders"))


def referer_host_sessions(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "website_sessions", "shop_orders")
    return traffic.referer_host_sessions(wh.table("website_sessions"), wh.table("shop_orders"))


def session_depth_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_frames(spark, folder, ("website_sessions", "website_pageviews"))
    return traffic.session_depth_histogram(t["website_sessions"], t["website_pageviews"])


def landing_page_performance(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.landing_page_performance(shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"])


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.checkout_funnel(spark, shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"])


def top_sessions_by_pageviews(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_sessions_by_pageviews(shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"])


def top_pageview_urls(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.top_pageview_urls(shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"])


def late_pageview_report(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_frames(spark, folder, ("website_sessions", "website_pageviews"))
    return traffic.late_pageview_report(t["website_sessions"], t["website_pageviews"])


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return traffic.cohort_retention(shop_frames(spark, folder, ("website_sessions",))["website_sessions"])


def funnel_by_source(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_frames(spark, folder, ("website_sessions", "website_pageviews"))
    return traffic.funnel_by_source(t["website_sessions"], t["website_pageviews"])


def session_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The wide session table, stored in the warehouse by session id."""
    names = ("website_sessions", "website_pageviews", "shop_orders", "order_item_refunds")
    facts = journeys.session_facts(*shop_frames(spark, folder, names).values())
    return session_warehouse(spark, "facts", REPORT_BUCKETS).write(facts, "session_facts", Layout("hash", "website_session_id"))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.channel_attribution(*shop_frames(spark, folder, ("website_sessions", "shop_orders")).values())


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return demand.demand_forecast(shop_frames(spark, folder, ("order_items",))["order_items"])
