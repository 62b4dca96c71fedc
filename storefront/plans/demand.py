"""Daily demand per product: a four-week forecast with a back-test on the last four weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 28


def demand_forecast(items: DataFrame) -> DataFrame:
    """Items sold per product and day over the last 28 days and the next 28, with a forecast for each.

    A forecast is the product's daily mean over the 28 days before the forecast starts: those before the last four weeks
    for the back-test, the last four weeks themselves for the days to come. Whole weeks keep weekdays in balance, and a
    short span follows growth. Products first sold within the last four weeks have no back-test and are left out.
    """
    sold = (items.where("product_id is not null and created_at is not null")
            .select("order_item_id", "product_id", F.to_date("created_at").alias("day")).distinct()
            .groupBy("product_id", "day").agg(F.count("*").alias("items_actual")))
    last = F.lit(sold.agg(F.max("day")).first()[0]).cast("date")
    ago = F.datediff(last, "day")
    means = sold.groupBy("product_id").agg(
        F.max(ago).alias("oldest"),
        *[F.coalesce(F.sum(F.when(ago.between(a, a + SPAN - 1), F.col("items_actual"))) / SPAN, F.lit(0.0)).alias(name)
          for name, a in (("tested", SPAN), ("coming", 0))]).where(F.col("oldest") >= SPAN)
    days = means.withColumn("day", F.explode(F.sequence(F.date_sub(last, SPAN - 1), F.date_add(last, SPAN))))
    past = F.col("day") <= last
    return days.join(sold, ["product_id", "day"], "left").select(
        "product_id", "day", F.when(past, F.coalesce("items_actual", F.lit(0))).cast("bigint").alias("items_actual"),
        F.when(past, F.col("tested")).otherwise(F.col("coming")).alias("items_forecast"))
