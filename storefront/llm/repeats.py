"""Removing long passages that occur more than once in a corpus, by recompression.

Recompression rewrites a sequence of words in rounds. In each round a run of equal neighbours gets a new name, then each
pair whose left symbol is on the left side and whose right symbol is on the right side gets a new name. Names and sides
are hashes of content, so every task gives equal passages the same names without asking another. After a few rounds a
symbol stands for a few words, and the inside of a passage is written with the same symbols wherever it occurs.

1. Each window of ``window`` words picks the smallest symbol whose making depends on words of that window alone: its
   anchor. Equal windows pick equal anchors. Anchors are far fewer than windows; Spark counts them over the corpus.
2. Only windows whose anchor occurs twice (and the few without an anchor) can repeat. Their own hashes are counted.
3. The words that a repeated window covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.exchange import send_keys, slots, unpack, with_shared_keys
from storefront.llm.words import SPACES, Words, mix, run_starts, small_batches, split_words
from storefront.session import ship_with_tasks

ROUNDS = 3


def recompress(names: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all texts after ``rounds``: name, and the words ``low:high`` that decide that it forms there.

    ``names`` are word hashes; text ``d`` has words ``first[d]:first[d+1]``. A symbol that depends on where its text
    starts or ends gets a range that reaches over that end.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    low, high = np.arange(len(names)), np.arange(len(names)) + 1
    for number in range(rounds):
        # Runs. A run's name leaves out its length: a window may hold only a part of it.
        head = run_starts(names, text)
        tail = np.append(head[1:], len(names)) - 1
        run = tail > head
        before, after = left_of(low, text, first), right_of(high, text, first)
        names, low, high, text = np.where(run, mix(names[head] + np.uint64(2 * number + 1)), names[head]), before[head], after[tail], text[head]
        # Pairs. A pair needs nothing outside it; a symbol left alone depends on the neighbour it could have joined.
        right = (mix(names + np.uint64(0x1234567 * (number + 1))) >> np.uint64(63)).astype(bool)
        joins = np.zeros(len(names), bool)
        joins[:-1] = ~right[:-1] & right[1:] & (text[:-1] == text[1:])
        second = np.zeros(len(names), bool)
        second[1:] = joins[:-1]
        before, after = left_of(low, text, first), right_of(high, text, first)
        low = np.where(right & ~second, before, low)
        high = np.where(~right & ~joins, after, high)
        pair = np.flatnonzero(joins)
        names = names.copy()
        names[pair] = mix(names[pair] * np.uint64(0x9E3779B97F4A7C15) + mix(names[pair + 1]))
        high[pair] = high[pair + 1]
        names, low, high, text = names[~second], low[~second], high[~second], text[~second]
    return names, low, high


def left_of(low: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``low`` of the left neighbour; before a text's first symbol, a place outside the text."""
    out = np.empty_like(low)
    out[1:] = low[:-1]
    new = run_starts(text)
    out[new] = first[text[new]] - 1
    return out


def right_of(high: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    out = np.empty_like(high)
    out[:-1] = high[1:]
    last = np.append(run_starts(text)[1:], len(text))[: len(text)] - 1
    out[last] = first[text[last] + 1] + 1
    return out


def window_starts(w: Words, window: int) -> np.ndarray:
    """Words at which a whole window of one text starts."""
    at = np.arange(len(w.start))
    return at[at + window <= np.repeat(w.first[1:], np.diff(w.first))]


def anchors(names: np.ndarray, low: np.ndarray, high: np.ndarray, starts: np.ndarray, window: int, n_words: int) -> np.ndarray:
    """For each window, the symbol with the smallest name that it decides alone, the leftmost of equal ones; -1: none."""
    if not len(starts):
        return starts
    # Symbols from..to have low >= start and high <= start + window; both grow along the text.
    below = np.cumsum(np.bincount(low + 1, minlength=n_words + 3))
    within = np.cumsum(np.bincount(high, minlength=n_words + 3))
    start, stop = below[starts], within[starts + window] - 1
    levels = [np.arange(len(names))]
    while 2 ** len(levels) <= window:
        a = levels[-1]
        b = a[np.minimum(np.arange(len(names)) + 2 ** (len(levels) - 1), len(names) - 1)]
        levels.append(np.where(names[b] < names[a], b, a))
    best, length = np.full(len(starts), -1), stop - start + 1
    level = np.frexp(np.maximum(length, 1))[1] - 1
    for k in range(len(levels)):
        rows = np.flatnonzero((level == k) & (length > 0))
        a, b = levels[k][start[rows]], levels[k][stop[rows] - 2**k + 1]
        best[rows] = np.where(names[b] < names[a], b, a)
    return best


def window_hashes(hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A hash of the ``window`` words from each start, from hashes of 2, 4, 8, ... words."""
    size, step = 1, hashes
    while 2 * size <= window:
        step = mix(step[:-size] * np.uint64(0xD6E8FEB86659FD93) + mix(step[size:])) if len(step) > size else step[:0]
        size *= 2
    return mix(step[starts] * np.uint64(0xA0761D6478BD642F) + mix(step[starts + window - size])) if len(starts) else hashes[:0]


def member(keys: np.ndarray, rows: np.ndarray, shared: pa.Array) -> np.ndarray:
    """Whether ``keys[i]`` is among the keys packed in ``shared[rows[i]]``."""
    known = unpack(shared, np.uint64)
    if not len(known) or not len(keys):
        return np.zeros(len(keys), bool)
    sizes = np.diff(np.frombuffer(shared.buffers()[1], np.int32)[shared.offset : shared.offset + len(shared) + 1]) // 8
    lists = np.repeat(np.arange(len(shared)), sizes)
    known = np.sort(mix(known) + lists.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    sought = mix(keys) + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    at = np.minimum(np.searchsorted(known, sought), len(known) - 1)
    return known[at] == sought


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``window`` words whose sequence also starts elsewhere in the corpus.

    Elsewhere may be in the same text. Windows are judged on the given texts, not on what is left of them. Returns all
    rows and columns of ``docs``; ``text`` becomes the words kept, joined by one space, with ``n_words`` and
    ``n_removed`` (long) added or replaced. A null text has no words and stays null. Rows with an equal or null ``doc_id`` are
    separate places, so a row given twice loses its long passages in both.
    """
    for module in ("storefront.llm.words", "storefront.llm.exchange", __name__):
        ship_with_tasks(module)
    n = slots(docs.sparkSession)
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_key"), "text", F.struct(*others).alias("others"))
    texts = rows.select("doc_key", "text")

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            w = split_words(b["text"])
            names, low, high = recompress(w.hashes(), w.first)
            best = anchors(names, low, high, window_starts(w, window), window, len(w.start))
            used = np.unique(best[best >= 0])
            yield from send_keys(names[used], b["doc_key"].to_numpy()[w.text_of_word()[low[used]]], n)

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            w = split_words(b["text"])
            hashes, text = w.hashes(), w.text_of_word()
            names, low, high = recompress(hashes, w.first)
            starts = window_starts(w, window)
            best = anchors(names, low, high, starts, window, len(w.start))
            used = np.unique(best[best >= 0])
            ask = np.zeros(len(names) + 1, bool)  # the last place, read by -1, is for windows without an anchor
            ask[-1] = True
            ask[used] = member(names[used], text[low[used]], b["shared"])
            starts = starts[ask[best]]
            yield from send_keys(window_hashes(hashes, starts, window), b["doc_key"].to_numpy()[text[starts]], n)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            w = split_words(b["text"])
            text, starts = w.text_of_word(), window_starts(w, window)
            starts = starts[member(window_hashes(w.hashes(), starts, window), text[starts], b["shared"])]
            covered = np.zeros(len(w.start) + 1, np.int32)
            covered[: len(w.start)] += np.bincount(starts, minlength=len(w.start)).astype(np.int32)
            covered -= np.bincount(starts + window, minlength=len(w.start) + 1).astype(np.int32)
            gone = np.cumsum(covered)[:-1] > 0
            out = [b["others"], kept_text(w, ~gone, b["text"].is_null()), pa.array(np.diff(w.first)), pa.array(np.diff(np.append(0, np.cumsum(gone))[w.first]))]
            yield pa.RecordBatch.from_arrays(out, ["others", "text", "n_words", "n_removed"])

    candidates = with_shared_keys(rows, send_anchors, texts)  # both joins can read one shuffle of the texts
    found = with_shared_keys(rows, send_windows, candidates)
    kept = found.mapInArrow(cut, f"others {rows.schema['others'].dataType.simpleString()}, text string, n_words long, n_removed long")
    return kept.select(*[kept.text if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")


def kept_text(w: Words, keep: np.ndarray, null: pa.Array) -> pa.Array:
    """The kept words of each text, joined by one space; null where ``null``."""
    stop = np.minimum(w.end + 1, np.repeat(w.bounds[1:], np.diff(w.first)))  # with the byte after the word, if any
    edge = np.zeros(len(w.data) + 1, np.int8)
    edge[w.start[keep]] += 1
    edge[stop[keep]] -= 1
    taken = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
    data = np.where(SPACES[w.data], np.uint8(32), w.data)[taken]
    bounds = np.append(0, np.cumsum(taken))[w.bounds]
    # A space after a text's last word goes.
    last = bounds[1:][(np.diff(bounds) > 0)] - 1
    drop = np.zeros(len(data), bool)
    drop[last] = data[last] == 32
    bounds = np.append(0, np.cumsum(~drop))[bounds]
    data = data[~drop]
    valid = pa.array(~null.to_numpy(zero_copy_only=False)).buffers()[1]
    return pa.Array.from_buffers(pa.large_string(), len(w.bounds) - 1, [valid, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.string())
