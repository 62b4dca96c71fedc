"""Approximate, graph and model jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.jobs.common import shop_frames
from storefront.operators import graph, sketches


def approx_distinct_users_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_users_by_source(shop_frames(spark, folder, ("website_sessions",))["website_sessions"])


def approx_session_depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = shop_frames(spark, folder, ("website_sessions", "website_pageviews"))
    return sketches.approx_session_depth_quantiles(t["website_sessions"], t["website_pageviews"])


def approx_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_urls(shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"])


def page_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.page_transition_rank(shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"])


def conversion_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    from storefront.plans import models
    from storefront.session import checkpoint_dir

    checkpoint_dir(spark)
    t = shop_frames(spark, folder, ("website_sessions", "website_pageviews", "shop_orders"))
    return models.conversion_propensity(t["website_sessions"], t["website_pageviews"], t["shop_orders"])


def refund_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    from storefront.plans import models
    from storefront.session import checkpoint_dir

    checkpoint_dir(spark)
    t = shop_frames(spark, folder, ("order_items", "shop_orders", "website_sessions", "order_item_refunds"))
    return models.refund_risk(t["order_items"], t["shop_orders"], t["website_sessions"], t["order_item_refunds"])
