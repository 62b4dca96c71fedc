"""Byte-level BPE encoding and decoding, many pieces at a time in numpy.

A text is cut at white space, then each new part by the split pattern; parts seen before are looked up. Pieces not seen
before are bucketed by length into padded matrices. In each round every row merges its leftmost pair of minimum rank;
pairs are found in a hash table, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.exchange import binary_rows, unpack
from storefront.llm.words import small_batches
from storefront.session import ship_with_tasks

# How the public rank files split a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# White space and the text up to the next: no piece reaches beyond such a part.
PART = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
NONE = np.int32(2**31 - 1)
KNOWN_PARTS = 400_000  # how many parts an encoder remembers, and as many again that it used before


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The byte tokens and the special tokens of a tokenizer file in JSON, each with its id.

    Such a file writes bytes as printable characters: printable Latin-1 ones stand for themselves, the other bytes in
    their order for the characters from 256.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    of_character = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {bytes(map(of_character.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}, special


class Merges:
    """Ranks of all mergeable pairs in an open-addressed hash table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        a, b, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        self.bits = max(8, int(4 * len(a)).bit_length())
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE, np.int32)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        keys, left = a << 32 | b, np.arange(len(a))
        place = self.place(keys)
        while len(left):  # pairs that find their place taken try the next one
            free = self.keys[place[left]] == -1
            self.keys[place[left[free]]] = keys[left[free]]
            placed = self.keys[place[left]] == keys[left]
            self.ranks[place[left[placed]]] = rank[left[placed]]
            left = left[~placed]
            place[left] = place[left] + 1 & len(self.keys) - 1

    def place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NONE`` where it doesn't merge."""
        keys = a.astype(np.int64) << 32 | b
        place = self.place(keys)
        out = np.where(self.keys[place] == keys, self.ranks[place], NONE)
        left = np.flatnonzero((self.keys[place] != keys) & (self.keys[place] != -1))
        while len(left):
            place[left] = place[left] + 1 & len(self.keys) - 1
            found = self.keys[place[left]] == keys[left]
            out[left[found]] = self.ranks[place[left[found]]]
            left = left[~found & (self.keys[place[left]] != -1)]
        return out

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces])
        order = np.argsort(sizes, kind="stable")
        order = order[np.searchsorted(sizes[order], 1) :]
        at = 0
        while at < len(order):
            # A bucket: lengths up to a quarter above its shortest, and a bounded matrix.
            shortest = sizes[order[at]]
            to = min(int(np.searchsorted(sizes[order], shortest + shortest // 4, "right")), at + max(1, 2_000_000 // int(shortest)))
            rows = order[at:to]
            self.encode_bucket([pieces[i] for i in rows], rows, out)
            at = to
        return out

    def encode_bucket(self, pieces: list[bytes], rows: np.ndarray, out: list[bytes]) -> None:
        sizes, width = np.array([len(p) for p in pieces]), max(map(len, pieces))
        inside = np.arange(width + 1) < sizes[:, None]
        ids = np.full(inside.shape, -1, np.int32)
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full(inside.shape, NONE, np.int32)
        pairs = inside[:, 1:]
        rank[:, :-1][pairs] = self.rank(ids[:, :-1][pairs], ids[:, 1:][pairs])
        after = np.broadcast_to(np.arange(1, width + 2, dtype=np.int32), ids.shape).copy()
        before = after - 2
        while len(rows):
            every = np.arange(len(rows))
            best = rank.argmin(1)
            merged = rank[every, best]
            done = merged == NONE
            if done.any():
                alive = ids[done] >= 0
                flat, bounds = ids[done][alive].astype("<u4").tobytes(), 4 * np.append(0, np.cumsum(alive.sum(1)))
                for row, a, b in zip(rows[done].tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    out[row] = flat[a:b]
                rows, ids, rank, after, before, best, merged = (x[~done] for x in (rows, ids, rank, after, before, best, merged))
                every = np.arange(len(rows))
                if not len(rows):
                    break
            gone = after[every, best]
            following = np.minimum(after[every, gone], width)
            ids[every, best], ids[every, gone], rank[every, gone] = merged, -1, NONE
            after[every, best], before[every, following] = following, best
            right = ids[every, following]
            rank[every, best] = np.where(right >= 0, self.rank(merged, np.maximum(right, 0)), NONE)
            left = before[every, best]
            some = np.flatnonzero(left >= 0)
            rank[some, left[some]] = self.rank(ids[some, left[some]], merged[some])


class Remembered:
    """Values computed for keys, kept for those used lately: at most about twice ``most`` keys."""

    def __init__(self, compute: Callable[[list], list[bytes]], most: int):
        self.compute, self.most = compute, most
        self.recent: dict = {}
        self.older: dict = {}

    def values(self, keys: set) -> dict:
        """A dictionary that holds at least ``keys``."""
        if len(self.recent) > self.most:
            self.recent, self.older = {}, self.recent
        new = keys.difference(self.recent)
        self.recent.update({k: self.older[k] for k in new if k in self.older})
        new = list(new.difference(self.recent))
        self.recent.update(zip(new, self.compute(new)))
        return self.recent


def by_parts(encode_parts: Callable[[list[str]], list[bytes]]) -> Callable[[list[str]], list[bytes]]:
    """An encoder of texts from one of parts, which remembers the parts it has seen lately."""
    known = Remembered(encode_parts, KNOWN_PARTS)

    def learn(texts: list[str]) -> list[bytes]:
        parts = [PART.findall(t) for t in texts]
        ids = known.values(set().union(*parts))
        return [b"".join(map(ids.__getitem__, p)) for p in parts]

    return learn


def part_encoder(merges: Merges, special: dict[str, int] | None = None) -> Callable[[list[str]], list[bytes]]:
    """An encoder of parts. Strings of ``special``, which hold no white space, become their own ids."""
    import regex

    plain = regex.compile(SPLIT_PATTERN).findall
    found = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
    fixed = {text: np.uint32(i).astype("<u4").tobytes() for text, i in (special or {}).items()}

    def encode_pieces(pieces: list[str]) -> list[bytes]:
        return [fixed.get(p, ids) for p, ids in zip(pieces, merges.encode([p.encode() for p in pieces]))]

    # Many parts differ only in the signs after a word: the word's ids are looked up.
    known = Remembered(encode_pieces, KNOWN_PARTS // 2)

    def encode(parts: list[str]) -> list[bytes]:
        if found and found.search("\n".join(parts)):
            pieces = [[p for i, own in enumerate(found.split(part)) for p in ([own] if i % 2 else plain(own))] for part in parts]
        else:
            pieces = list(map(plain, parts))
        ids = known.values(set().union(*pieces))
        return [ids[own[0]] if len(own) == 1 else b"".join(map(ids.__getitem__, own)) for own in pieces]

    return encode


def add_column(df: DataFrame, column: str, kind: str, make: Callable[[], Callable[[pa.RecordBatch], pa.Array]], source: str) -> DataFrame:
    """``df`` with ``column`` computed from ``source`` in bounded batches; ``make`` runs once per task."""
    rows = df.select(F.struct(*[c for c in df.columns if c != column]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for b in batches:
            with_source = pa.RecordBatch.from_arrays([b["row"], b["row"].field(source)], ["row", "source"])
            for part in small_batches([with_source], "source", most_bytes=1_000_000):
                yield pa.RecordBatch.from_arrays([part["row"], compute(part["source"])], ["row", "out"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, out {kind}").select("row.*", F.col("out").alias(column))


def packed(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``ids``: the token ids of ``text``, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Special tokens are ordinary text. An ``ids`` column in ``docs`` is replaced.
    """
    ship()
    merges = Merges(ranks)

    def make():
        learn = by_parts(part_encoder(merges))
        return lambda texts: packed(learn(texts.fill_null("").to_pylist()))

    return add_column(docs, "ids", "binary", make, "text")


def decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``decoded``: the bytes that the packed ``ids`` stand for; null ids give no bytes."""
    ship()

    def make():
        tokens = sorted(ranks, key=ranks.get)
        at = np.zeros(max(ranks.values()) + 2, np.int64)
        at[np.array([ranks[t] for t in tokens]) + 1] = [len(t) for t in tokens]
        at, data = np.cumsum(at), np.frombuffer(b"".join(tokens), np.uint8)

        def compute(column: pa.Array) -> pa.Array:
            column = column.fill_null(b"")
            ids = unpack(column, np.uint32)
            sizes = at[ids + np.uint32(1)] - at[ids]
            ends = np.append(0, np.cumsum(sizes))
            out = data[np.repeat(at[ids] - ends[:-1], sizes) + np.arange(ends[-1])]
            offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
            return binary_rows(out, ends[(offsets - offsets[0]) // 4])

        return compute

    return add_column(docs, "decoded", "binary", make, "ids")


def ship() -> None:
    for module in ("storefront.llm.words", "storefront.llm.exchange", __name__):
        ship_with_tasks(module)
