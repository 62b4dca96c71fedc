"""Releases of the lasting warehouse: all tables at once, completed after a stop, read by later applications."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from duck import data_folder
from pyspark.sql import functions as F

from storefront.jobs import conversion, releases
from storefront.jobs.common import lasting_warehouse
from storefront.model import PRODUCTS, SHOP_ORDERS, SPECS
from storefront.operators.releases import LastingWarehouse


def frames(spark, names):
    """Made-up tables: one product and one order per name."""
    t = dt.datetime(2024, 1, 1)
    products = spark.createDataFrame([(i, t, n) for i, n in enumerate(names)], PRODUCTS.schema)
    orders = spark.createDataFrame([(i, t, i, i, i, 1, None, None) for i, _ in enumerate(names)], SHOP_ORDERS.schema)
    return {"products": (products, " ".join(names)), "shop_orders": (orders, " ".join(names))}


def names(warehouse):
    return sorted(r.product_name for r in warehouse.table("products").collect()), warehouse.table("shop_orders").count()


def test_a_release_is_published_whole_or_not(spark, tmp_path, monkeypatch):
    lasting = LastingWarehouse(spark, str(tmp_path / "shop"), buckets=2)
    with pytest.raises(ValueError, match="nothing is published"):
        lasting.live()
    assert lasting.publish("a", lambda: frames(spark, ["bear"])) == 1
    reader = lasting.open()

    def stops():  # the second table fails after the first is written
        made = frames(spark, ["bear", "fox"])
        return {**made, "shop_orders": (made["shop_orders"][0].withColumn("order_id", F.raise_error(F.lit("stopped")).cast("long")), "b")}

    with pytest.raises(Exception, match="stopped"):
        lasting.publish("b", stops)
    assert (lasting.releases(), lasting.live(), names(lasting.open())) == ([1], 1, (["bear"], 1))

    with monkeypatch.context() as patch:  # stops between the release and its going live
        patch.setattr(LastingWarehouse, "make_live", lambda self, number: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            lasting.publish("b", lambda: frames(spark, ["bear", "fox"]))
    assert (lasting.releases(), lasting.live()) == ([1, 2], 1)
    assert lasting.publish("b", lambda: pytest.fail("written again")) == 2
    assert (lasting.live(), names(lasting.open()), names(reader)) == (2, (["bear", "fox"], 2), (["bear"], 1))
    assert lasting.open().layout("shop_orders") == SHOP_ORDERS.layout and lasting.open().bucket_count("shop_orders") == 2

    lasting.make_live(1)
    assert lasting.publish("b", lambda: pytest.fail("written again")) == 2
    assert (lasting.live(), names(lasting.open())) == (1, (["bear"], 1))
    with pytest.raises(ValueError, match="no release 7"):
        lasting.make_live(7)


def test_shop_releases(spark):
    folder = data_folder("sf0.001")
    got = {(r.release, r.table_name): (r.rows, r.live) for r in releases.warehouse_releases(spark, folder).collect()}
    assert set(got) == {(n, t) for n in (1, 2) for t in SPECS}
    for name in SPECS:
        assert got[1, name] == (spark.read.parquet(f"{folder}/{name}.parquet").count(), False)
        assert got[2, name][1] and got[2, name][0] >= got[1, name][0]
    actions = releases.merge_delta_exports(spark, folder)
    added = {r.table_name: r["count"] for r in actions.where("action = 'inserted'").groupBy("table_name").count().collect()}
    merged = lasting_warehouse(spark, folder).open()
    for name, spec in SPECS.items():
        keys = lambda df: df.select(spec.key).distinct().count()
        assert keys(merged.table(name)) == keys(lasting_warehouse(spark, folder).open(1).table(name)) + added.get(name, 0)
    assert releases.warehouse_releases(spark, folder).count() == 2 * len(SPECS)


LATER = """
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
from storefront.jobs.common import lasting_warehouse
from storefront.jobs.conversion import conversion_by_source
before = len(lasting_warehouse(spark, sys.argv[2]).files.names("copies"))
rows = sorted((str(r.utm_source), r.sessions, r.orders) for r in conversion_by_source(spark, sys.argv[2]).collect())
opened = lasting_warehouse(spark, sys.argv[2]).open()
spark.sql(f"USE {opened.database}")
print("RESULT", (before == len(lasting_warehouse(spark, sys.argv[2]).files.names("copies")), spark.sql("SELECT COUNT(*) FROM products").first()[0], rows))
"""


def test_a_later_application_reports_without_copying(spark):
    folder = data_folder("sf0.001")
    releases.publish_shop(spark, folder)
    here = sorted((str(r.utm_source), r.sessions, r.orders) for r in conversion.conversion_by_source(spark, folder).collect())
    run = subprocess.run([sys.executable, "-c", LATER, spark.conf.get("spark.checkpoint.dir"), folder], capture_output=True, text=True, timeout=300,
                         env={**os.environ, "PYTHONPATH": ":".join(sys.path)})
    assert f"RESULT {(True, 8, here)}" in run.stdout, run.stderr[-2000:]
