"""Histories against the tables that merging leaves, and differing rows against plain counting."""

from collections import Counter

import pytest
from duck import data_folder

from storefront.jobs import exports, releases
from storefront.jobs.common import session_warehouse
from storefront.operators.differences import differing_rows
from storefront.operators.history import as_of, extend_history, start_history
from storefront.sources.tables import read_table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_history_in_steps(spark):
    # Made-up rows: key 1 is stored twice and corrected twice, key 2 once, key 3 is new.
    table = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, None), (4, "")], "id long, name string")
    changes = spark.createDataFrame([("d1", 1, "c"), ("d3", 1, "c"), ("d2", 2, "x"), ("d2", 3, None)], "batch string, id long, name string")
    whole = extend_history(start_history(table), changes, "id")
    assert rows(whole) == Counter([(1, "a", None, "d1"), (1, "b", None, "d1"), (1, "c", "d1", "d3"), (1, "c", "d3", None), (2, None, None, "d2"),
                                   (2, "x", "d2", None), (3, None, "d2", None), (4, "", None, None)])
    steps = start_history(table)
    for last in ("d1", "d2", "d2", "d3"):  # one batch is given twice
        steps = extend_history(steps, changes.where(f"batch <= '{last}'"), "id")
    assert rows(steps) == rows(whole)
    assert rows(as_of(whole, None)) == rows(table.distinct())
    assert rows(as_of(whole, "d2")) == Counter([(1, "c"), (2, "x"), (3, None), (4, "")])


def test_differing_rows(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "x"), (4, "y"), (5, "é")], "a long, b string")
    right = spark.createDataFrame([(1, None), (2, None), (3, "X"), (4, "y"), (5, "é"), (5, "é")], "a long, b string").repartition(3)
    for parts in (1, 4096):
        assert rows(differing_rows(left, right, "l", "r", parts)) == Counter([(1, None, 2, 1), (2, "", 1, 0), (2, None, 0, 1), (3, "x", 1, 0), (3, "X", 0, 1), (5, "é", 1, 2)])
    assert differing_rows(left, left.repartition(2), "l", "r").isEmpty()
    with pytest.raises(ValueError, match="columns differ"):
        differing_rows(left, right.select("b", "a"), "l", "r")


def test_load_path_differences(spark):
    got = exports.load_path_differences(spark, data_folder("odd"))
    loaded = session_warehouse(spark, "load_paths", 16)
    direct, staged = rows(loaded.table("sessions_direct")), rows(loaded.table("sessions_staged"))
    assert {tuple(r) for r in got.collect()} == {(*r, direct[r], staged[r]) for r in direct | staged if direct[r] != staged[r]}
    assert direct != staged
