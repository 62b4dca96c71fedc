"""Embedding vectors as numpy matrices, and rows of equal vectors as one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.words import run_starts

# Not null, no null or non-finite component, not all zero.
USABLE = ("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) "
          "and exists(embedding, x -> x != 0)")


def matrix(column: pa.Array) -> np.ndarray:
    """A matrix of doubles from a column of lists of equal length."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(1))


def in_blocks(rows: DataFrame, key: str, order: list[str], columns: list[str], size: int, partitions: int) -> DataFrame:
    """Rows with equal ``key`` packed into blocks of at most ``size``: ``key, block``, and a list per column of ``columns``.

    Rows are range-partitioned by ``key`` and ``order``, so a key with very many rows is spread over many tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                k = b[key].to_numpy()
                starts = run_starts(k, np.arange(len(k)) // size)
                offsets = pa.array(np.append(starts, len(k)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, b[c]) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array(k[starts]), *lists], [key, *columns])

    kinds = ", ".join(f"{c} array<{rows.schema[c].dataType.simpleString()}>" for c in columns)
    sorted_rows = rows.repartitionByRange(partitions, key, *order).sortWithinPartitions(key, *order)
    return sorted_rows.mapInArrow(run, f"{key} long, {kinds}").withColumn("block", F.monotonically_increasing_id())


