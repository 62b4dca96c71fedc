"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, most: int, by: str) -> DataFrame:
    """About ``most`` rows, all if there are fewer, picked by a hash of column ``by``: the same rows in every run."""
    count = rows.count()
    return rows if count <= most else rows.where(F.expr(f"pmod(xxhash64({by}, 'sample'), 1000000)") < int(1_000_000 * most / count))
