"""Every version of a table's rows, with the batches between which it held.

A history has the table's columns, ``valid_from`` (the batch that brought the version; NULL for rows that were there before all
batches) and ``valid_to`` (the batch that ended it; NULL while it holds). Batches follow each other by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def start_history(table: DataFrame) -> DataFrame:
    """The history of a table before any batch: its distinct rows."""
    return table.distinct().select("*", F.lit(None).cast("string").alias("valid_from"), F.lit(None).cast("string").alias("valid_to"))


def extend_history(history: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``history`` with the records of later batches; ``changes`` has the table's columns and ``batch``.

    Records of batches that the history has reached already are left out, so a repeated run adds nothing. Only the changes
    are sorted per key; the history is joined with one row per changed key.
    """
    reached = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    new = changes.where(F.col("batch") > reached) if reached is not None else changes
    following = new.select(key, "batch").distinct().withColumn("valid_to", F.lead("batch").over(Window.partitionBy(key).orderBy("batch")))
    columns = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    added = new.join(following, [key, "batch"]).select(*columns, F.col("batch").alias("valid_from"), "valid_to")
    ended = new.groupBy(key).agg(F.min("batch").alias("_ended"))
    kept = history.join(ended, key, "left").select(*columns, "valid_from", F.coalesce("valid_to", "_ended").alias("valid_to"))
    return kept.unionByName(added)


def as_of(history: DataFrame, batch: str | None) -> DataFrame:
    """The distinct rows of the table after ``batch``, or before all batches if it is None."""
    if batch is None:
        return history.where("valid_from is null").drop("valid_from", "valid_to")
    began, ended = F.coalesce(F.col("valid_from") <= batch, F.lit(True)), F.coalesce(F.col("valid_to") <= batch, F.lit(False))
    return history.where(began & ~ended).drop("valid_from", "valid_to").distinct()
