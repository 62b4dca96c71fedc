"""Removing long byte strings that occur more than once, by sorting suffixes in buckets.

Suffixes that begin with the same ``window`` bytes lie next to each other in a suffix array. Only these buckets of equal
beginnings are needed here, so suffixes are never sorted further.

1. Every window is filed under one of its grams of 32 bytes, the one with the smallest name. Equal windows are filed alike.
   Neighbouring windows mostly share their gram and travel together, as one stretch of text.
2. Grams are counted over the corpus. A stretch alone with its gram is dropped, unless it holds the gram twice; Spark brings the
   others of each gram together.
3. In each bucket, suffixes begin with the names of their grams as bucket identifiers. Sorting them by their own identifier
   and that of a later offset splits the buckets and doubles the length they agree on; the next round sorts by the new
   identifiers. A suffix alone in its bucket is settled and is not sorted again.
4. Bytes covered by windows that share their last bucket are removed.

Grams found in very many documents name a window only where it has no other: a line that a third of all documents hold does
not bring these documents to one task. They are looked up in a sample, on which only the balance of work depends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.exchange import send_keys, slots, with_shared_keys
from storefront.llm.repeats import member
from storefront.llm.sampling import bounded_sample
from storefront.llm.words import mix, run_starts, small_batches, text_bytes
from storefront.session import ship_with_tasks

GRAM = 32
# Documents searched for common grams, and in how many of them a gram is common. Only names in the lowest sixteenth are
# counted: nearly every window has one, and no other can be the smallest.
SAMPLED, COMMON, LOWEST = 100_000, 10, np.uint64(1 << 59)
SPAN = "begin long, end long"


def gram_names(data: np.ndarray) -> np.ndarray:
    """A 63-bit name of the 32 bytes from each place; places too near to the end have none."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    names = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    for step in (8, 16):
        names ^= names >> np.uint64(32)
        names = names[:-step] * np.uint64(0xD6E8FEB86659FD93) + names[step:]
    return mix(names) >> np.uint64(1)


def smallest(names: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` names from each place."""
    done = 1
    while done < width and len(names):
        step = min(done, width - done)
        names = np.minimum(names[:-step], names[step:])
        done += step
    return names


def starts_within(bounds: np.ndarray, length: int) -> np.ndarray:
    """Places from which ``length`` bytes lie in one text."""
    room = np.maximum(np.diff(bounds) - length + 1, 0)
    return np.repeat(bounds[:-1] - np.append(0, np.cumsum(room)[:-1]), room) + np.arange(room.sum())


def sorted_into_buckets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key a number that equal keys share, and whether any other key is equal."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    sizes = np.diff(np.append(starts, len(keys)))
    bucket, several = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    bucket[order], several[order] = np.repeat(starts, sizes), np.repeat(sizes > 1, sizes)
    return bucket, several


def repeated_windows(data: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Places of ``data`` at which a window starts that also starts elsewhere; windows lie within one text."""
    names = gram_names(data)
    bucket, shared = np.arange(len(data) + 1), np.zeros(len(data) + 1, bool)
    places = starts_within(bounds, GRAM)
    bucket[places], shared[places] = sorted_into_buckets(names[places])
    stop, depth = np.repeat(bounds[1:], np.diff(bounds)), GRAM
    while depth < window:
        step = min(depth, window - depth)
        places = places[shared[places]]
        places = places[places + depth + step <= stop[places]]
        places = places[shared[places + step]]
        numbers, several = sorted_into_buckets(bucket[places] << 32 | bucket[places + step])
        shared = np.zeros(len(shared), bool)
        bucket[places], shared[places] = numbers, several
        depth += step
    return places[shared[places]]


def common_grams(docs: DataFrame) -> np.ndarray:
    """Names of grams that occur often in a sample of about ``SAMPLED`` documents, sorted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            data, bounds = text_bytes(b["text"])
            names = gram_names(data)[starts_within(bounds, GRAM)]
            names, copies = np.unique(names[names < LOWEST], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(copies)], ["gram", "copies"])

    found = bounded_sample(docs.select("doc_id", "text"), SAMPLED, "doc_id, text").select("text").mapInArrow(count, "gram long, copies long")
    common = found.groupBy("gram").agg(F.sum("copies").alias("copies")).where(F.col("copies") >= COMMON).select("gram").toArrow()
    return np.sort(common["gram"].to_numpy()).astype(np.uint64)


def ranked_names(data: np.ndarray, common: np.ndarray) -> np.ndarray:
    """``gram_names``, with common grams after all others."""
    names = gram_names(data)
    if len(common):
        low = np.flatnonzero(names < LOWEST)
        low = low[common[np.minimum(np.searchsorted(common, names[low]), len(common) - 1)] == names[low]]
        names[low] |= np.uint64(1 << 63)
    return names


class Stretches:
    """The texts of a column cut into stretches: neighbouring windows that are filed under one gram."""

    def __init__(self, texts: pa.Array, common: np.ndarray, window: int):
        data, self.bounds = text_bytes(texts)
        self.data, starts = data.tobytes(), starts_within(self.bounds, window)
        self.names, self.width = ranked_names(data, common), window - GRAM + 1
        grams = smallest(self.names, self.width)[starts] if len(starts) else self.names[:0]
        text = np.searchsorted(self.bounds, starts, "right") - 1
        first = run_starts(grams, text)
        last = np.append(first[1:], len(starts))[: len(first)] - 1
        self.gram, self.text, self.begin, self.end = grams[first], text[first], starts[first], starts[last] + window

    def hold_gram_twice(self) -> np.ndarray:
        """Only such a stretch can hold two equal windows."""
        if not len(self.begin):
            return np.zeros(0, bool)
        at = (self.begin + np.lib.stride_tricks.sliding_window_view(self.names, self.width)[self.begin].argmin(1)).tolist()
        return np.array([self.data.find(self.data[i : i + GRAM], i + 1, end) > 0 for i, end in zip(at, self.end.tolist())])


def remove_repeated_bytes(docs: DataFrame, window: int = 200) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts elsewhere in the corpus.

    Texts are taken as UTF-8; matches lie within one text, and elsewhere may be in the same one. Strings are judged on the
    given texts, not on what is left of them. Returns all rows and columns of ``docs`` but ``text``, with ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (binary, as a cut may split a character) added or replaced. A
    null text counts as empty. Rows given twice are two places, so a long text given twice is removed from both.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} bytes")
    for module in ("storefront.llm.words", "storefront.llm.exchange", "storefront.llm.repeats", __name__):
        ship_with_tasks(module)
    n, added = slots(docs.sparkSession), ["n_bytes", "n_removed", "n_spans", "kept"]
    # Rows equal in id and text lose the same bytes, so a hash of both can name a row.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc_key"), "text", F.struct(*[c for c in docs.columns if c not in ("text", *added)]).alias("others"))
    common = docs.sparkSession.sparkContext.broadcast(common_grams(docs))  # at most SAMPLED documents' bytes / 16 / COMMON

    def send_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            found = Stretches(b["text"], common.value, window)
            yield from send_keys(found.gram, b["doc_key"].to_numpy()[found.text], n)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for b in small_batches(batches, most_bytes=1_000_000):
            found = Stretches(b["text"], common.value, window)
            twice = found.hold_gram_twice()
            rows = np.flatnonzero(twice | member(found.gram, found.text, b["shared"]))
            text, begin, end = found.text[rows], found.begin[rows], found.end[rows]
            parts = [found.data[x:y] for x, y in zip(begin.tolist(), end.tolist())]
            # Two copies prove that a stretch repeats; further ones of a task need not meet the others.
            sure = np.zeros(len(parts), bool)
            for i, name in enumerate(map(hash, parts)):
                copies = seen.get(name, 0)
                if copies == 2:
                    sure[i], parts[i] = True, None
                else:
                    seen[name] = copies + 1
            keys, offset = b["doc_key"].to_numpy()[text], found.bounds[text]
            gram = np.where(sure, mix(keys.view(np.uint64) + begin.astype(np.uint64)), found.gram[rows]).view(np.int64)
            columns = [*map(pa.array, (gram, keys, begin - offset, end - offset)), pa.array(parts, pa.binary()), pa.array(twice[rows])]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "doc_key", "begin", "end", "stretch", "twice"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches):
            codes = t["stretch"].dictionary_encode()
            index = codes.indices.fill_null(-1).to_numpy()
            copies = np.bincount(index[index >= 0], minlength=len(codes.dictionary))
            entire = (index < 0) | (copies[index] > 1 if len(copies) else False)
            begin, end = t["begin"].to_numpy(), t["end"].to_numpy()
            # Equal stretches are settled. Where different ones share a gram, or one holds it twice, windows are sorted.
            row_of = np.zeros(len(copies), np.int64)
            row_of[index[index >= 0]] = np.flatnonzero(index >= 0)
            _, several = sorted_into_buckets(t["gram"].to_numpy()[row_of])
            several = np.flatnonzero(several | t["twice"].to_numpy(zero_copy_only=False)[row_of])
            data, bounds = text_bytes(codes.dictionary.take(pa.array(several)))
            found = repeated_windows(data, bounds, window)
            text = np.searchsorted(bounds, found, "right") - 1
            rows = row_of[several[text]]
            found, rows, text = (x[~entire[rows]] for x in (found, rows, text))
            first = run_starts(found - np.arange(len(found)), text)
            last = np.append(first[1:], len(found))[: len(first)] - 1
            from_row = begin[rows[first]] - bounds[text[first]]
            rows = np.append(np.flatnonzero(entire), rows[first])
            spans = [np.append(begin[entire], found[first] + from_row), np.append(end[entire], found[last] + from_row + window)]
            yield pa.RecordBatch.from_arrays([t["doc_key"].take(pa.array(rows)), *map(pa.array, spans)], ["doc_key", "begin", "end"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            data, bounds = text_bytes(b["text"])
            spans, sizes = b["spans"].flatten(), pa.compute.list_value_length(b["spans"]).fill_null(0).to_numpy()
            offset = np.repeat(bounds[:-1], sizes)
            edge = np.bincount(spans.field("begin").to_numpy() + offset, minlength=len(data) + 1)
            edge -= np.bincount(spans.field("end").to_numpy() + offset, minlength=len(data) + 1)
            gone = np.cumsum(edge[:-1]) > 0
            new = gone.copy()
            new[1:] &= ~gone[:-1]
            heads = bounds[:-1][np.diff(bounds) > 0]
            new[heads] = gone[heads]
            removed, runs = (np.append(0, np.cumsum(x))[bounds] for x in (gone, new))
            left = pa.Array.from_buffers(pa.large_binary(), b.num_rows, [None, pa.py_buffer(bounds - removed), pa.py_buffer(np.ascontiguousarray(data[~gone]))])
            yield pa.RecordBatch.from_arrays([b["others"], *(pa.array(np.diff(x)) for x in (bounds, removed, runs)), left.cast(pa.binary())], ["others", *added])

    shared = with_shared_keys(rows, send_grams, rows.select("doc_key", "text"))  # both joins can read one shuffle of the texts
    sent = shared.mapInArrow(stretches, f"gram long, doc_key long, {SPAN}, stretch binary, twice boolean")
    met = sent.repartition(n, "gram").sortWithinPartitions("gram")
    spans = met.mapInArrow(repeats, f"doc_key long, {SPAN}").groupBy("doc_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    kind = f"others {rows.schema['others'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return rows.join(spans, "doc_key", "left").mapInArrow(cut, kind).select("others.*", *added)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by ``gram``, cut anew so that no gram is divided between two of them."""
    held: list[pa.RecordBatch] = []
    for b in batches:
        if b.num_rows:
            grams = b["gram"].to_numpy()
            if held and held[0]["gram"][0].as_py() == grams[-1]:
                held.append(b)
            else:
                cut = int(np.searchsorted(grams, grams[-1]))
                yield pa.concat_batches([*held, b.slice(0, cut)])
                held = [b.slice(cut)]
    if held:
        yield pa.concat_batches(held)
