"""How the tokens of two tokenizers lie over each other in the same text.

Both libraries give each token's place in characters. Where a token ends with a character, that place is a sure cut. Tokens
that split a character (parts of a byte-level token, byte fallback) have no place of their own there; their decoded bytes
divide the stretch between two sure cuts. A group is the smallest stretch that ends with a token in both tokenizers; two
tokens are linked when their bytes overlap.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.words import small_batches, text_bytes
from storefront.session import new_scratch_path, ship_with_tasks

# Ids of a link's two tokens stand in one integer.
SHIFT = 32
BATCH_BYTES = 1_000_000
# Parts of texts that a task remembers at least, and how many new ones are aligned at once.
RECENT_PARTS, NEW_PARTS = 240_000, 2_000


def byte_level_alphabet() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes: printable Latin-1 ones for themselves, and
    those from 256 for the other bytes in their order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    """What a piece stands for: ``▁`` is a space, ``<0xHH>`` a byte."""
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def byte_ends(spans: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Where each token ends in bytes.

    ``spans``: first character and the one after the last, per token; ``sizes``: decoded bytes; ``places``: where each
    character starts in bytes. A token has a sure cut if it spans characters and the next token starts behind them.
    """
    decoded = np.cumsum(sizes)
    sure = spans[:, 1] > spans[:, 0]
    sure[:-1] &= spans[1:, 0] >= spans[:-1, 1]
    last = np.maximum.accumulate(np.where(sure, np.arange(len(sizes)), -1))
    known = np.where(last >= 0, places[spans[last, 1]], 0)
    return known + decoded - np.where(last >= 0, decoded[last], 0)


# Parts of a text: white space and the word behind it, without punctuation after its last letter. Raised and lowered digits
# are no letters; pieces may join punctuation with a carriage return.
PARTS = re.compile(r"\s*[^\W\d_²³¹\u2070-\u209f]+(?=[\s!-/:-@\[-`{-~])|\s*\S+(?:\r\s*\S*)*|\s+")
# A part's tokens on both sides, its groups, the groups as text, and its links.
Part = tuple[int, int, int, str, bytes]


class Aligner:
    """Both tokenizers, from the contents of their files, and the parts of texts aligned so far.

    No token of either side reaches from one part to the next, which is checked for the pieces. Most parts have been seen before.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer

        alphabet = byte_level_alphabet()
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.a.model._resize_cache(0)  # parts come once, and each thread's cache would outlast the tokenizer in a worker used again
        model = sentencepiece_model_pb2.ModelProto.FromString(pieces)
        model.normalizer_spec.add_dummy_prefix = False  # texts come with their space
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.words = ([bytes(map(alphabet.__getitem__, t)) if alphabet.keys() >= set(t) else t.encode() for t in names],
                      [piece_bytes(self.b.IdToPiece(i)) for i in range(self.b.GetPieceSize())])
        joined = any(len(PARTS.findall(t.decode(errors="ignore"))) > 1 for i, t in enumerate(self.words[1]) if not (self.b.IsControl(i) or self.b.IsUnknown(i)))
        self.parts = (lambda text: [text]) if joined else PARTS.findall
        self.sizes = [np.array([len(t) for t in words]) for words in self.words]
        # Written ids with what may follow them: a comma, or the end of one side of a group.
        self.written = [f"{i}{end}" for words, ends in zip(self.words, (",|", ",;")) for end in ends for i in range(len(words))]
        self.recent: dict[str, Part | None] = {}
        self.older: dict[str, Part | None] = {}

    def align(self, texts: list[str]) -> list[Part | None]:
        """The alignment of each text after a space; None where a tokenizer changes the text."""
        cut = [self.parts(" " + t) for t in texts]
        used = set().union(*cut).difference(self.recent)
        known = {p: self.older[p] for p in used if p in self.older}
        new = list(used.difference(known))
        for i in range(0, len(new), NEW_PARTS):
            known.update(zip(new[i : i + NEW_PARTS], self.learn(new[i : i + NEW_PARTS])))
        if len(self.recent) + len(known) > RECENT_PARTS:  # parts not used again are forgotten with the older ones
            self.older, self.recent = self.recent, {}
            known.update((p, self.older[p]) for p in set().union(*cut).difference(known))
        self.recent.update(known)
        out: list[Part | None] = []
        for parts in cut:
            found = [self.recent[p] for p in parts]
            if None in found:
                out.append(None)
            else:
                n_a, n_b, n_groups, groups, links = zip(*found)
                out.append((sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links)))
        return out

    def learn(self, parts: list[str]) -> list[Part | None]:
        """Align new parts, all at once: they are laid end to end, and every part ends with a token on both sides."""
        if not parts:
            return []
        first = self.a.encode_batch(parts, add_special_tokens=False)
        second = self.b.encode(parts, return_type="offset_mapping", num_threads=1)
        ids = [e.ids for e in first], [e["ids"] for e in second]
        whole = "".join(parts).encode()
        places = np.append(np.flatnonzero((np.frombuffer(whole, np.uint8) & 0xC0) != 0x80), len(whole))
        start = np.cumsum([0, *map(len, parts)])
        flat, ends, bounds = [], [], []
        for side, offsets in enumerate(([e.offsets for e in first], [e["offsets"] for e in second])):
            bounds.append(np.cumsum([0, *map(len, ids[side])]))
            flat.append(np.fromiter(chain.from_iterable(ids[side]), np.int64, bounds[side][-1]))
            sizes, words = self.sizes[side][flat[side]], self.words[side]
            if (np.append(0, np.cumsum(sizes))[bounds[side]] != places[start]).any() or b"".join(map(words.__getitem__, flat[side].tolist())) != whole:
                same = [b"".join(map(words.__getitem__, i)) == p.encode() for i, p in zip(ids[side], parts)]
                rest = iter(self.learn([p for p, s in zip(parts, same) if s]))
                return [next(rest) if s else None for s in same]
            spans = np.fromiter(chain.from_iterable(chain.from_iterable(offsets)), np.int64, 2 * len(sizes)).reshape(-1, 2)
            ends.append(byte_ends(spans + np.repeat(start[:-1], np.diff(bounds[side]))[:, None], sizes, places))
        return self.grouped(*flat, *ends, *bounds, places[start])

    def grouped(self, ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, bounds_a: np.ndarray, bounds_b: np.ndarray,
                bounds: np.ndarray) -> list[Part]:
        """Groups and links of parts whose tokens, token ends and own bounds are given."""
        common_a, common_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        n_a, n_b = map(len, self.words)
        codes = np.concatenate([ids_a + n_a * common_a, 2 * n_a + ids_b + n_b * common_b])
        group = np.concatenate([2 * (np.cumsum(common_a) - common_a), 2 * (np.cumsum(common_b) - common_b) + 1])
        written = list(map(self.written.__getitem__, codes[np.argsort(group, kind="stable")].tolist()))
        # Each stretch between two ends of either side is the overlap of one pair.
        ends = np.concatenate([ends_a, ends_b[~common_b]])
        ends.sort()
        links = (ids_a[np.searchsorted(ends_a, ends)] << SHIFT | ids_b[np.searchsorted(ends_b, ends)]).tobytes()
        groups = np.append(0, np.cumsum(common_a))[bounds_a]
        tokens, link = (bounds_a + bounds_b).tolist(), (8 * np.searchsorted(ends, bounds, "right")).tolist()
        texts = ["".join(written[x:y])[:-1] for x, y in pairwise(tokens)]
        return list(zip(*(np.diff(x).tolist() for x in (bounds_a, bounds_b, groups)), texts, [links[x:y] for x, y in pairwise(link)]))


ALIGNED = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups": pa.string(), "links": pa.binary()}
ALIGNED_SCHEMA = "n_a long, n_b long, n_groups long, groups string"


def aligned(batches: Iterator[pa.RecordBatch], files: tuple[bytes, bytes], groups_as: Callable[[str], str] | None = None) -> Iterator[pa.RecordBatch]:
    """Batches of ``row, text`` with the columns of ``ALIGNED`` in place of ``text``."""
    aligner = Aligner(*files)
    gc.disable()  # millions of small values without cycles
    try:
        for b in small_batches(batches, most_bytes=BATCH_BYTES):
            texts = b["text"].to_pylist()
            found = iter(aligner.align([t for t in texts if t]))
            *numbers, groups, links = zip(*[(next(found) if t else None) or (0, 0, 0, "", b"") for t in texts])
            columns = [*numbers, list(map(groups_as, groups)) if groups_as else groups, links]
            yield pa.RecordBatch.from_arrays([b["row"], *map(pa.array, columns, ALIGNED.values())], ["row", *ALIGNED])
    finally:
        gc.enable()


def rows_and_texts(docs: DataFrame, added: list[str]) -> tuple[DataFrame, str]:
    """``row, text`` of ``docs``, where ``row`` holds all columns that ``added`` won't replace, and the type of ``row``."""
    for module in ("storefront.llm.words", __name__):
        ship_with_tasks(module)
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("row"), "text")
    return rows, rows.schema["row"].dataType.simpleString()


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Encode every text after a space by a byte-level vocabulary (a) and by sentence pieces (b), and align the tokens.

    ``byte_level`` is the path of a tokenizer file in JSON, ``pieces`` that of a sentence-piece model. Strings of special tokens
    in a text are ordinary text. Returns all rows and columns of ``docs`` with ``n_a``, ``n_b``, ``n_groups`` (long), ``groups``
    (``a1,a2|b1;a3|b2``: ids in order) and ``links`` (binary: per link one 64-bit integer, a's id << 32 | b's id) added or
    replaced. Texts that are null or empty, or that a tokenizer changes, have zeros, an empty text and no links.
    """
    files = docs.sparkSession.sparkContext.broadcast(tuple(Path(p).read_bytes() for p in (byte_level, pieces)))
    rows, kind = rows_and_texts(docs, list(ALIGNED))
    return rows.mapInArrow(lambda batches: aligned(batches, files.value), f"row {kind}, {ALIGNED_SCHEMA}, links binary").select("row.*", *ALIGNED)


def pack_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block per batch of ``aligned``: its rows, its distinct pairs, and which of these each link is (compressed, all
    first bytes before all second ones, as it travels as one value)."""
    block = TaskContext.get().partitionId() << 32
    for b in batches:
        data, bounds = text_bytes(b["links"])
        pairs, used, copies = np.unique(data.view(np.int64) if len(data) else np.zeros(0, np.int64), return_inverse=True, return_counts=True)
        order = np.lexsort((pairs, -copies))  # frequent pairs get small numbers, which compress well
        number = np.empty(len(pairs), np.int64)
        number[order] = np.arange(len(pairs))
        pairs, copies, used = pairs[order], copies[order], number[used]
        named = pa.StructArray.from_arrays([pa.array(pairs), pa.array(copies)], ["pair", "copies"])
        rows = pa.StructArray.from_arrays([b[c] for c in b.schema.names if c != "links"], [c for c in b.schema.names if c != "links"])
        packed = [np.diff(bounds // 8).astype("<i8").tobytes(), pa.compress(used.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)]
        columns = [pa.array([block]), pa.ListArray.from_arrays([0, b.num_rows], rows), *(pa.array([x], pa.binary()) for x in packed),
                   pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), named)]
        yield pa.RecordBatch.from_arrays(columns, ["block", "rows", "sizes", "used", "pairs"])
        block += 1


def add_up(blocks: pa.Table, counts: pa.Table) -> pa.Table:
    """The rows of one block with sums over their links, from ``number, best, count`` of the block's pairs."""
    block = blocks.combine_chunks().to_batches()[0]
    sizes = np.frombuffer(block["sizes"][0].as_py(), "<i8")
    planes = np.frombuffer(pa.decompress(block["used"][0].as_py(), 4 * int(sizes.sum()), "zstd"), np.uint8).reshape(4, -1)
    used = np.ascontiguousarray(planes.T).view("<u4")[:, 0]
    order = np.argsort(counts["number"].to_numpy())
    bounds = np.append(0, np.cumsum(sizes))
    sums = [np.diff(np.append(0, np.cumsum(counts[c].to_numpy().astype(np.int64)[order][used]))[bounds]) for c in ("best", "count")]
    return pa.table([block["rows"].flatten(), pa.array(sizes), *map(pa.array, sums)], ["rows", "n_links", "n_best", "count_sum"])


def align_and_count(docs: DataFrame, byte_level: str, pieces: str, groups_as: Callable[[str], str] | None = None) -> DataFrame:
    """``align`` with what the whole corpus says about each row's links: ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``
    and ``text``.

    A pair of ids counts as often as links hold it in all rows. ``n_best`` are the row's links whose pair is the most
    frequent one of its b id, ties included; ``count_sum`` adds up the counts over the row's links. ``groups_as`` turns
    ``groups``, which is several times as long as the text, into what is kept of it, such as a digest.

    Rows travel in blocks. A block names its distinct pairs once, so only these are counted and joined, not every link.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast(tuple(Path(p).read_bytes() for p in (byte_level, pieces)))
    added = [*ALIGNED, "n_links", "n_best", "count_sum"]
    rows, kind = rows_and_texts(docs, ["text", *added])
    fields = f"row: {kind}, " + ALIGNED_SCHEMA.replace(" ", ": ").replace(",:", ",")
    packed = rows.mapInArrow(lambda batches: pack_links(aligned(batches, files.value, groups_as)),
                             f"block long, rows array<struct<{fields}>>, sizes binary, used binary, pairs array<struct<pair: long, copies: long>>")
    path = new_scratch_path(spark, "links")
    packed.write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    uses = blocks.select("block", F.posexplode("pairs").alias("number", "use")).select("block", "number", "use.*")
    counts = uses.groupBy("pair").agg(F.sum("copies").alias("count")).withColumn("b", F.expr(f"pair & {(1 << SHIFT) - 1}"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    judged = counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    # Blocks meet their counts as sorted rows, one block at a time: gathered into arrays, those of a whole partition would fill the memory.
    answers = uses.join(judged, "pair").select(F.col("block").alias("of_block"), "number", "best", "count")
    summed = (blocks.select("block", "rows", "sizes", "used").groupBy("block").cogroup(answers.groupBy("of_block"))
              .applyInArrow(add_up, f"rows struct<{fields}>, n_links long, n_best long, count_sum long"))
    return summed.select("rows.*", "n_links", "n_best", "count_sum").select("row.*", *[c for c in added if c != "links"])
