"""References between tables: what is counted, and how the keys are dealt out."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from storefront.operators.quality import KEYS_PER_TASK, orphans


def test_repeated_and_null_keys(spark):
    child = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (None, 1), (3, None), (4, 4), (4, 4)], "a long, b long")
    parent = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (3, None), (5, 5)], "a long, b long")
    assert [tuple(r) for r in orphans(child, ["a", "b"], parent, ["a", "b"], 12).collect()] == [(7, 2, 3)]
    assert [tuple(r) for r in orphans(child, ["a"], parent, ["a"], 12).collect()] == [(7, 1, 2)]
    assert [tuple(r) for r in orphans(child.limit(0), ["a"], parent, ["a"], 5).collect()] == [(0, 0, 0)]


def test_partitions_grow_with_the_rows(spark, capsys):
    ids = spark.range(4 * KEYS_PER_TASK).select((F.col("id") + 1).alias("id"))
    counted = orphans(ids, ["id"], spark.range(4 * KEYS_PER_TASK), ["id"], 8 * KEYS_PER_TASK)
    assert [tuple(r) for r in counted.collect()] == [(4 * KEYS_PER_TASK, 0, 1)]
    counted.explain()
    assert set(re.findall(r"hashpartitioning\(_k0#\w+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)) == {"10"}
