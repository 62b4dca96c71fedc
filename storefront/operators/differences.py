"""Rows in which two tables with the same columns differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_rows(left: DataFrame, right: DataFrame, left_count: str, right_count: str, parts: int = 4096) -> DataFrame:
    """Each distinct row that the tables hold a different number of times, with both numbers.

    NULL equals NULL and nothing else; text is compared exactly; order and layout don't matter.

    Both tables are dealt into ``parts`` by a hash of the whole row, and each part gets a checksum. Only rows of parts whose
    checksums differ are grouped and compared, so two nearly equal tables are read twice but hardly shuffled.
    """
    if left.columns != right.columns:
        raise ValueError(f"columns differ: {left.columns} and {right.columns}")
    # The hash skips NULLs; the flags keep their places apart.
    values = [x for c in left.columns for x in (F.col(c), F.col(c).isNull())]
    side = lambda df, n: df.select("*", F.pmod(F.xxhash64(*values), F.lit(parts)).alias("_part"), F.lit(n).alias("_left"))
    both = side(left, 1).unionByName(side(right, 0))
    sign = F.when(F.col("_left") == 1, 1).otherwise(-1)
    check = F.xxhash64(F.lit("check"), *values).cast("decimal(38,0)")
    differing = (both.groupBy("_part").agg(F.sum(sign).alias("rows"), F.sum(check * sign).alias("check"))
                 .where("rows <> 0 or check <> 0").select("_part"))
    return (both.join(F.broadcast(differing), "_part", "left_semi")  # at most ``parts`` numbers
            .groupBy(*left.columns).agg(F.sum("_left").alias(left_count), F.sum(1 - F.col("_left")).alias(right_count))
            .where(F.col(left_count) != F.col(right_count)))
