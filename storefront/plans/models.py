"""Predictive models: session conversion propensity and item refund risk.

Both are Spark ML pipelines (hashed features, logistic regression) trained and applied on executors; no data passes through
the driver. Features are built with joins and aggregations keyed by session or
order, and each entity is reduced to one row first, so repeated or corrected
rows do not weigh twice.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SID = "website_session_id"
HASHED_FEATURES = 1 << 14


def _pipeline(categorical: list[str], numeric: list[str]) -> Pipeline:
    """Logistic regression over hashed features: its size doesn't grow with the number of distinct URLs or campaigns."""
    return Pipeline(stages=[
        FeatureHasher(inputCols=categorical + numeric, outputCol="features", numFeatures=HASHED_FEATURES),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _text(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c)


def session_features(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session id: source, campaign, device, repeat flag, landing
    page and whether the session ordered (label)."""
    latest = F.max(F.struct("created_at", "utm_source", "utm_campaign", "device_type", "is_repeat_session"))
    s = (sessions.where(F.col(SID).isNotNull()).groupBy(SID).agg(latest.alias("s"))
         .select(SID, "s.utm_source", "s.utm_campaign", "s.device_type", "s.is_repeat_session"))
    landing = (pageviews.where(F.col(SID).isNotNull() & F.col("created_at").isNotNull()).groupBy(SID)
               .agg(F.min_by("pageview_url", F.struct("created_at", "website_pageview_id")).alias("landing_page")))
    ordered = orders.where(F.col(SID).isNotNull()).select(SID).distinct().withColumn("ordered", F.lit(1.0))
    return (s.join(landing, SID, "left").join(ordered, SID, "left")
            .select(SID, _text("utm_source"), _text("utm_campaign"), _text("device_type"),
                    _text("is_repeat_session"), _text("landing_page"),
                    F.coalesce("ordered", F.lit(0.0)).alias("label")))


SESSION_CATEGORIES = ["utm_source", "utm_campaign", "device_type", "is_repeat_session", "landing_page"]


def fit_conversion_model(features: DataFrame) -> PipelineModel:
    return _pipeline(SESSION_CATEGORIES, []).fit(features)


def score(model: PipelineModel, features: DataFrame, key: list[str], name: str) -> DataFrame:
    scored = model.transform(features)
    return scored.select(*key, "label", vector_to_array("probability")[1].alias(name))


def conversion_propensity(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Every session with its chance of ordering, from a model fit on all sessions."""
    features = session_features(sessions, pageviews, orders).checkpoint()
    model = fit_conversion_model(features)
    return score(model, features, [SID], "p_order").withColumnRenamed("label", "ordered")


def item_features(items: DataFrame, orders: DataFrame, sessions: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per sold item: product, price, order size, traffic source and
    whether it was refunded (label)."""
    it = (items.select("order_item_id", "order_id", "product_id", "price_usd").distinct()
          .groupBy("order_item_id", "order_id")
          .agg(F.max("product_id").alias("product_id"), F.max("price_usd").alias("price_usd")))
    size = items.select("order_item_id", "order_id").distinct().groupBy("order_id").agg(F.count("*").alias("order_size"))
    source = (orders.select("order_id", SID).distinct()
              .join(sessions.where(F.col("utm_source").isNotNull()).groupBy(SID)
                    .agg(F.max("utm_source").alias("utm_source")), SID, "left")
              .groupBy("order_id").agg(F.max("utm_source").alias("utm_source")))
    refunded = (refunds.select("order_item_id", "order_id").distinct().withColumn("refunded", F.lit(1.0)))
    return (it.join(size, "order_id", "left").join(source, "order_id", "left")
            .join(refunded, ["order_item_id", "order_id"], "left")
            .select("order_item_id", "order_id", _text("product_id"), _text("utm_source"),
                    F.coalesce(F.col("price_usd").cast("double"), F.lit(0.0)).alias("price"),
                    F.coalesce(F.col("order_size").cast("double"), F.lit(1.0)).alias("order_size"),
                    F.coalesce("refunded", F.lit(0.0)).alias("label")))


def refund_risk(items: DataFrame, orders: DataFrame, sessions: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every sold item with its chance of being refunded."""
    features = item_features(items, orders, sessions, refunds).checkpoint()
    model = _pipeline(["product_id", "utm_source"], ["price", "order_size"]).fit(features)
    return score(model, features, ["order_item_id", "order_id"], "p_refund").withColumnRenamed("label", "refunded")


def area_under_roc(scored: DataFrame, label: str, probability: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(label).cast("double").alias(label), F.col(probability).cast("double")))
