"""Packing documents into training sequences of fixed length as a cutting-stock problem.

Each document is cut into whole sequences and one rest. The rests are the orders, a sequence is the stock: column
generation over the histogram of rest lengths finds the patterns (how many rests of which lengths share a sequence) that
need the fewest sequences. The linear program's size depends on the sequence length alone, not on the corpus. Short rests
of equal length are ordered in bundles, which waste less than one rest in a place of rounded width. Documents are then
ranked within their length by Spark, and a document's rank decides its sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storefront.llm.byte_bpe import Merges, by_parts, part_encoder, ship
from storefront.llm.exchange import slots
from storefront.llm.words import small_batches
from storefront.session import checkpoint_dir, ship_with_tasks

UNIT = 16  # orders are planned as if rounded up to a multiple of this many tokens
TOLERANCE = 2e-3  # column generation ends this close to the optimum


def best_pattern(worth: np.ndarray, widths: np.ndarray, stock: int) -> tuple[float, np.ndarray]:
    """The pattern that fits ``stock`` and whose pieces are worth most (a knapsack), by dynamic programming."""
    best, chosen = np.zeros(stock + 1), np.full(stock + 1, -1)
    for room in range(1, stock + 1):
        fits = int(np.searchsorted(widths, room, "right"))
        best[room] = best[room - 1]
        if fits:
            values = best[room - widths[:fits]] + worth[:fits]
            k = int(values.argmax())
            if values[k] > best[room]:
                best[room], chosen[room] = values[k], k
    pattern, room = np.zeros(len(widths), np.int64), stock
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= widths[chosen[room]]
    return float(best[stock]), pattern


def cutting_patterns(widths: np.ndarray, demand: np.ndarray, stock: int) -> list[tuple[np.ndarray, int]]:
    """Patterns over the ascending ``widths`` and how often to use each, so that all ``demand`` is met exactly once."""
    left, used = demand.astype(np.int64).copy(), []
    if len(widths):
        basis = np.diag((stock // widths).astype(float))
        inverse, amounts = np.diag(1.0 / (stock // widths)), demand / (stock // widths)
        least, idle = np.inf, 0
        while idle < 50:  # at a corner that several bases share, columns may be exchanged for nothing forever
            idle = 0 if amounts.sum() < least * (1 - 1e-6) else idle + 1
            least = min(least, amounts.sum())
            value, pattern = best_pattern(np.maximum(inverse.sum(0), 0), widths, stock)
            if value <= 1 + TOLERANCE:
                break
            change = inverse @ pattern
            steps = np.where(change > 1e-9, amounts / np.maximum(change, 1e-9), np.inf)
            out = int(steps.argmin())
            amounts = np.maximum(amounts - steps[out] * change, 0)
            amounts[out] = steps[out]
            basis[:, out] = pattern
            inverse[out] /= change[out]
            others = np.arange(len(widths)) != out
            inverse[others] -= np.outer(change[others], inverse[out])
        for column, amount in zip(basis.T.round().astype(np.int64), np.floor(amounts + 1e-6).astype(np.int64)):
            amount = min([int(amount), *(left[column > 0] // column[column > 0]).tolist()])
            if amount > 0:
                left -= amount * column
                used.append((column, amount))
    # What rounding down has left over, at most a few pieces for each pattern: largest first, into the first gap that fits.
    room: list[int] = []
    filled: list[np.ndarray] = []
    for k in np.repeat(np.arange(len(widths)), left)[::-1]:
        at = next((i for i, free in enumerate(room) if free >= widths[k]), len(room))
        if at == len(room):
            room.append(stock)
            filled.append(np.zeros(len(widths), np.int64))
        room[at] -= int(widths[k])
        filled[at][k] += 1
    return used + [(pattern, 1) for pattern in filled]


def orders(lengths: np.ndarray, counts: np.ndarray, stock: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``length, first rank, rests in an order, width, first number``, by length and rank, and the orders of each width.

    ``width`` is in units; an order's number counts the orders of its width. As many rests as possible are bundled to fill
    a sequence, then 16 units, wherever that fills the width at least as well as one order after another of the least width.
    """
    rows, number = [], np.zeros(stock + 1, np.int64)
    for length, n in zip(lengths.tolist(), counts.tolist()):
        least, rank = -(-length // UNIT), 0
        for width in [w for w in (stock, 16) if least < w <= stock] + [least]:
            each = width * UNIT // length
            times = -(-(n - rank) // each) if width == least else (n - rank) // each
            if times and each * least >= width * (least * UNIT // length):
                rows.append((length, rank, each, width, number[width]))
                number[width] += times
                rank += times * each
    return np.array(rows, np.int64).reshape(-1, 5), number


def assignment(patterns: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Rows ``class, first number, orders of the class in the pattern, first sequence``, by class and number."""
    rows, sequence = [], 0
    reached = np.zeros(len(patterns[0][0]) if patterns else 0, np.int64)
    for pattern, times in patterns:
        for k in np.flatnonzero(pattern):
            rows.append((k, reached[k], pattern[k], sequence))
            reached[k] += pattern[k] * times
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_documents(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int]], end_id: int, length: int) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens``; a document's last id is ``end_id``."""
    end = np.uint32(end_id).astype("<u4").tobytes()
    merges, special = Merges(vocabulary[0]), vocabulary[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = by_parts(part_encoder(merges, special))
        for b in small_batches(batches, most_bytes=1_000_000):
            rows = []
            for doc, ids in zip(b["doc_id"].to_pylist(), encode(b["text"].fill_null("").to_pylist())):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at : at + 4 * length]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, vocabulary: tuple[dict[bytes, int], dict[str, int]], end_id: int = 1, length: int = 2048) -> DataFrame:
    """Place the tokens of all ``docs`` (``doc_id, text``) in sequences of at most ``length`` tokens.

    ``vocabulary`` comes from ``byte_bpe.read_vocabulary``. Returns one row per piece: ``doc_id``; ``start``, the number of
    its document's tokens before it; ``length``; ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers;
    ``doc_tokens``; ``sequence_id``; ``offset`` in the sequence, without gaps from 0. A null or empty text is ``end_id``
    alone. Rows with an equal or null ``doc_id`` are packed as separate documents.
    """
    ship()
    ship_with_tasks(__name__)
    checkpoint_dir(docs.sparkSession)
    n = slots(docs.sparkSession)
    pieces = cut_documents(docs, vocabulary, end_id, length).withColumn("salt", F.expr(f"cast(pmod(xxhash64(doc_id, start, ids_crc32), {n}) as int)")).checkpoint()

    histogram = pieces.groupBy("length").count().orderBy("length").toPandas()  # at most ``length`` rows
    ordered, demand = orders(histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), length // UNIT)
    widths = np.flatnonzero(demand)
    plan = assignment(cutting_patterns(widths, demand[widths], length // UNIT))

    # Ranks within a length: a place among the rows with the same salt, after all rows with smaller ones.
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    earlier = pieces.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "start", "ids_crc32")
    ranked = pieces.withColumn("place", F.row_number().over(within)).join(earlier, ["length", "salt"])
    ranked = ranked.select(*[c for c in pieces.columns if c != "salt"], (F.col("earlier") + F.col("place") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = lambda rows, kind, rank: rows[np.searchsorted(rows[:, 0] << 48 | rows[:, 1], kind << 48 | rank, "right") - 1]
        for b in batches:
            rank = b["rank"].to_numpy()
            own = last(ordered, b["length"].to_numpy(), rank)
            number = own[:, 4] + (rank - own[:, 1]) // own[:, 2]
            use = last(plan, np.searchsorted(widths, own[:, 3]), number)
            sequence = use[:, 3] + (number - use[:, 1]) // use[:, 2]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([*(b[c] for c in names), pa.array(sequence)], [*names, "sequence_id"])

    placed = ranked.mapInArrow(place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long")
    so_far = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(so_far), F.lit(0)))
