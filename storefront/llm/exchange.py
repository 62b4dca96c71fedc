"""Moving large numbers of 64-bit keys between tasks as packed arrays.

Counting shingles or word windows of a whole corpus moves billions of small keys. Here a task sorts its keys into one
slot per shuffle partition and sends each slot as one row of binary arrays, so Spark shuffles few rows and the counting
runs in numpy. A key's slot depends on the key alone: all copies of a key meet in one partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.words import mix, run_starts

def slots(spark: SparkSession) -> int:
    """One slot per shuffle partition, so that a larger cluster deals out smaller slots."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slot_of(keys: np.ndarray, n: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(n)).astype(np.int32)


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per run ``values[bounds[i]:bounds[i+1]]``."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def pack(slot: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per slot in use, holding that slot's values of each column in their order."""
    order = np.argsort(slot, kind="stable")
    slot = slot[order]
    starts = run_starts(slot)
    bounds = np.append(starts, len(slot))
    rows = [pa.array(slot[starts], pa.int32())] + [binary_rows(c[order], bounds) for c in columns.values()]
    return pa.RecordBatch.from_arrays(rows, ["slot", *columns])


def unpack(column: pa.Array, kind: type) -> np.ndarray:
    """All values of a packed column, one row after another."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind) if data is not None and data.size else np.zeros(0, kind)


def to_slots(packed: DataFrame) -> DataFrame:
    """Deal packed rows out so that partition ``i`` holds slot ``i``."""
    return packed.repartitionById(slots(packed.sparkSession), F.col("slot"))


def send_keys(keys: np.ndarray, docs: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
    """Packed rows for ``shared_keys``: from each batch, at most two copies of a key go to the key's slot.

    Two copies prove that the key is shared. Further ones need no counting; they are marked ``sure`` and go to a slot
    picked by document, so that a key that very many documents hold does not fill one partition.
    """
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    nth = np.empty(len(keys), np.int64)
    nth[order] = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
    for sure, rows in ((False, nth < 2), (True, nth >= 2)):
        if rows.any():
            to = slot_of(mix(docs[rows].astype(np.uint64)) if sure else keys[rows], n)
            batch = pack(to, keys=keys[rows], docs=docs[rows])
            yield batch.append_column("sure", pa.array(np.full(batch.num_rows, sure)))


SENT_SCHEMA = "slot int, keys binary, docs binary, sure boolean"


def shared_keys(sent: DataFrame) -> DataFrame:
    """``doc_key, shared``: those of a document's keys that were sent at least twice in all, packed in one binary value.

    ``sent`` holds rows of ``send_keys``. Documents without a shared key have no row.
    """
    n = slots(sent.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, docs = [], []
        for b in batches:
            for sure in (False, True):
                rows = b.filter(pa.compute.equal(b["sure"], sure))
                k, d = unpack(rows["keys"], np.uint64), unpack(rows["docs"], np.int64)
                if sure and len(k):
                    yield to_documents(k, d, n)
                elif len(k):
                    keys.append(k.copy())
                    docs.append(d.copy())
        if keys:
            k, d = np.concatenate(keys), np.concatenate(docs)
            del keys, docs
            order = np.argsort(k, kind="stable")
            starts = run_starts(k[order])
            copies = np.diff(np.append(starts, len(k)))
            several = order[np.repeat(copies > 1, copies)]
            yield to_documents(k[several], d[several], n)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(unpack(b["keys"], np.uint64).copy(), unpack(b["docs"], np.int64).copy()) for b in batches]
        if parts:
            keys, docs = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(docs, kind="stable")
            starts = run_starts(docs[order])
            yield pa.RecordBatch.from_arrays([pa.array(docs[order][starts]), binary_rows(keys[order], np.append(starts, len(docs)))], ["doc_key", "shared"])

    found = to_slots(sent).mapInArrow(count, "slot int, keys binary, docs binary")
    return to_slots(found).mapInArrow(gather, "doc_key long, shared binary")


def to_documents(keys: np.ndarray, docs: np.ndarray, n: int) -> pa.RecordBatch:
    """Packed rows that send each key to the slot of its document."""
    order = np.argsort(docs, kind="stable")  # equal neighbours take little room once compressed
    return pack(slot_of(mix(docs[order].astype(np.uint64)), n), keys=keys[order], docs=docs[order])


def with_shared_keys(docs: DataFrame, send: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], source: DataFrame) -> DataFrame:
    """``docs`` with a column ``shared``: the keys that ``send`` sent for the row's ``doc_key`` and that are shared.

    ``send`` maps batches of ``source`` to rows of ``send_keys``.
    """
    return docs.join(shared_keys(source.mapInArrow(send, SENT_SCHEMA)), "doc_key", "left")
