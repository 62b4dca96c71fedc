"""Session facts, revenue attribution, demand forecast, loads under the staging rules and load latency."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from duck import connect, same_rows
from storefront.jobs import exports, releases, reports, warehouse
from storefront.jobs.common import lasting_warehouse, session_warehouse
from storefront.model import PRODUCTS, SPECS
from storefront.operators.clean_load import ConstraintViolation, clean_load, require_clean
from storefront.plans import journeys

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def folder_of(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@SCALES
def test_session_facts(spark, scale):
    con = connect(folder_of(scale))
    got = reports.session_facts(spark, folder_of(scale))
    assert same_rows([tuple(r) for r in got.drop("utm_source", "device_type").collect()], con.execute(journeys.SESSION_FACTS_SQL).fetchall())
    origins = set(con.execute("SELECT DISTINCT website_session_id, utm_source, device_type FROM website_sessions").fetchall())
    assert {tuple(r) for r in got.select("website_session_id", "utm_source", "device_type").collect()} <= origins


@SCALES
def test_channel_attribution(spark, scale):
    got = [tuple(r) for r in reports.channel_attribution(spark, folder_of(scale)).collect()]
    assert same_rows(got, connect(folder_of(scale)).execute(journeys.CHANNEL_ATTRIBUTION_SQL).fetchall())
    totals = [sum(r[i] for r in got) for i in (2, 3, 4)]
    assert totals == pytest.approx([totals[0]] * 3)


def test_attribution_shares_ties(spark):
    # Made-up visits and orders of one customer: two visits tie for the first, one follows the first order.
    at = [dt.datetime(2024, 1, day) for day in range(1, 6)]
    visits = spark.createDataFrame([(1, at[0], 7, "a"), (2, at[0], 7, "b"), (3, at[2], 7, "b"), (4, at[4], 7, "late")],
                                   "website_session_id long, created_at timestamp_ntz, user_id long, utm_source string")
    orders = spark.createDataFrame([(1, at[1], 7, 10.0), (2, at[2], 7, 30.0), (2, at[2], 7, 30.0), (3, at[2], 8, 5.0)],
                                   "order_id long, created_at timestamp_ntz, user_id long, price_usd double")
    got = {r.utm_source: tuple(r)[1:] for r in journeys.channel_attribution(visits, orders).collect()}
    assert got == {"a": (2, 20.0, 5.0, pytest.approx(15.0)), "b": (2, 20.0, 35.0, pytest.approx(25.0))}


@SCALES
def test_forecast_is_no_worse_than_the_daily_mean(spark, scale):
    rows = reports.demand_forecast(spark, folder_of(scale)).collect()
    con = connect(folder_of(scale))
    sold = Counter(dict(con.execute("""SELECT (product_id, CAST(created_at AS DATE))::VARCHAR, COUNT(DISTINCT order_item_id) FROM order_items
        WHERE product_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL""").fetchall()))
    last = con.execute("SELECT MAX(created_at)::DATE FROM order_items WHERE product_id IS NOT NULL").fetchone()[0]
    first = con.execute("SELECT product_id, MIN(created_at)::DATE FROM order_items WHERE product_id IS NOT NULL GROUP BY 1").fetchall()
    assert {(r.product_id, r.day) for r in rows} == {(p, last + dt.timedelta(d)) for p, day in first if day < last - dt.timedelta(27)
                                                    for d in range(-27, 29)}
    error = mean_error = 0
    for r in rows:
        assert r.items_forecast >= 0
        assert r.items_actual == (None if r.day > last else sold[f"({r.product_id}, {r.day})"])
        if r.day <= last:
            mean = sum(sold[f"({r.product_id}, {last - dt.timedelta(d)})"] for d in range(28, 56)) / 28
            error += (r.items_forecast - r.items_actual) ** 2
            mean_error += (mean - r.items_actual) ** 2
    assert error <= 1.05 * mean_error


@SCALES
def test_clean_load_keeps_only_valid_rows(spark, scale):
    con = connect(folder_of(scale))
    wanted = {}
    for name in SPECS:
        rows, distinct = con.execute(f"SELECT (SELECT COUNT(*) FROM {name}), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}))").fetchone()
        wanted[name] = (rows, rows - distinct)
    got = warehouse.clean_warehouse_load(spark, folder_of(scale)).collect()
    assert {r.table_name: (r.source_rows, r.repeats_dropped) for r in got} == wanted
    stored = session_warehouse(spark, "clean", 16)
    for r in got:
        assert r.source_rows == r.repeats_dropped + r.quarantined + r.loaded
        require_clean(stored.table(r.table_name), SPECS[r.table_name])
        aside = stored.table(f"{r.table_name}_quarantine")
        assert aside.count() == r.quarantined and aside.where(F.size("broken_rules") == 0).isEmpty()


def test_clean_load_names_broken_rules_and_checks_before_writing(spark):
    # Made-up catalog rows: a repeat, two rows that share a key, a name that is too long.
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(1, t, "bear"), (1, t, "bear"), (2, t, "panda"), (2, t, "Panda"), (3, t, "x" * 201), (None, t, "fox")], PRODUCTS.schema)
    with pytest.raises(ConstraintViolation, match="1 rows break null_key, 4 rows break duplicate_key, 1 rows break length"):
        require_clean(rows, PRODUCTS)
    stored = session_warehouse(spark, "clean_small")
    assert [tuple(r) for r in clean_load(stored, {"products": rows}).collect()] == [("products", 6, 1, 4, 1)]
    rules = {(r.product_id, tuple(r.broken_rules)) for r in stored.table("products_quarantine").collect()}
    assert rules == {(2, ("duplicate_key",)), (3, ("length",)), (None, ("null_key",))}


def test_load_latency(spark, tmp_path):
    # Made-up exports: one batch that loads, one with an unreadable id, one never logged.
    head = "product_id,created_at,product_name"
    full = [("b1/products.csv", [head, "1,2024-01-01 10:00:00,bear", '2,2024-01-02 10:00:00,"two', 'lines"']),
            ("b2/products.csv", [head, "zz,2024-01-01 10:00:00,bear", "2,2024-01-01 10:00:00,fox"])]
    delta = [("b3/products.csv", [head, "5,,owl"])]
    for name, files in (("export_lines", full), ("delta_lines", delta)):
        rows = [(f, i + 1, line) for f, lines in files for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/{name}.parquet")
    at = dt.datetime(2024, 1, 2, 10, 0, 1, 500000)
    log = [(1, "b1", None), (2, "b1", at), (3, "b1", at + dt.timedelta(1)), (4, "b2", at), (5, "gone", at)]
    spark.createDataFrame(log, "load_id long, batch string, loaded_at timestamp_ntz").write.parquet(f"{tmp_path}/batch_loads.parquet")
    got = {tuple(r) for r in exports.load_latency_by_batch(spark, str(tmp_path)).collect()}
    assert got == {("b1", 2, 0, dt.datetime(2024, 1, 2, 10), at, 1.5), ("b2", 0, 2, None, at, None), ("b3", 1, 0, None, None, None)}


@SCALES
def test_merge_of_delta_exports(spark, scale):
    got = releases.merge_delta_exports(spark, folder_of(scale)).collect()
    stored = lasting_warehouse(spark, folder_of(scale)).open()
    assert len({(r.table_name, r.record_key) for r in got}) == len(got) > 0
    con = connect(folder_of(scale))
    for name in {r.table_name for r in got}:
        key = SPECS[name].key
        before = Counter(k for k, in con.execute(f"SELECT {key} FROM {name}").fetchall())
        changed = {r.record_key: r.action for r in got if r.table_name == name}
        assert changed == {k: "updated" if k in before else "inserted" for k in changed}
        after = Counter(r[0] for r in stored.table(name).select(key).collect())
        assert after == Counter({**before, **dict.fromkeys(changed, 1)})
        assert stored.layout(name) == SPECS[name].layout
