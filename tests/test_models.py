"""Models are judged on rows they were not fit on."""

from pyspark.sql import functions as F

from storefront.jobs import analysis
from storefront.jobs.common import shop_frames
from storefront.plans import models


def _held_out(df, key):
    fold = F.pmod(F.xxhash64(key), F.lit(5))
    return df.where(fold != 0), df.where(fold == 0)


def test_conversion_model_beats_chance_on_held_out_sessions(spark, sf001):
    t = shop_frames(spark, sf001)
    features = models.session_features(t["website_sessions"], t["website_pageviews"], t["shop_orders"]).checkpoint()
    train, test = _held_out(features, "website_session_id")
    model = models.fit_conversion_model(train)
    assert models.area_under_roc(models.score(model, test, ["website_session_id"], "p"), "label", "p") > 0.55


def test_refund_model_beats_chance_on_held_out_items(spark, sf001):
    t = shop_frames(spark, sf001)
    features = models.item_features(t["order_items"], t["shop_orders"], t["website_sessions"],
                                    t["order_item_refunds"]).checkpoint()
    train, test = _held_out(features, "order_item_id")
    model = models._pipeline(["product_id", "utm_source"], ["price", "order_size"]).fit(train)
    assert models.area_under_roc(models.score(model, test, ["order_item_id"], "p"), "label", "p") > 0.55


def test_every_session_and_item_scored_once(spark, sf001):
    t = shop_frames(spark, sf001)
    scored = analysis.conversion_propensity_model(spark, sf001)
    assert scored.count() == t["website_sessions"].select("website_session_id").distinct().count()
    assert scored.where((F.col("p_order") < 0) | (F.col("p_order") > 1)).count() == 0
    items = analysis.refund_risk_model(spark, sf001)
    assert items.count() == t["order_items"].select("order_item_id", "order_id").distinct().count()
