"""Documents rearranged for fill-in-the-middle training.

A text is cut into a prefix, a middle and a suffix at ends of units (a word with the white space before it, or white space
that ends the text). The classes of all bytes of a batch stand in one wavelet matrix. Ranks in it, added up, count the units
or the characters before any place; a cut is found by bisection on these counts. No list of units is ever made.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.words import SPACES, small_batches, text_bytes
from storefront.session import ship_with_tasks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Classes of bytes: the first byte of a character or a later one, and whether a unit ends with it.
FIRST, LATER, FIRST_ENDS, LATER_ENDS = range(4)


class WaveletMatrix:
    """Counts of each of ``2 ** levels`` symbols before any place of a sequence, from a few bits per place."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            one = (symbols >> level & 1).astype(bool)
            words = np.packbits(np.append(one, np.zeros(64 - len(one) % 64, bool)), bitorder="little").view("<u8")
            ones_before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((level, words, ones_before, len(one) - int(ones_before[-1])))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of ``places``."""
        ends = np.append(0, places)
        for level, words, ones_before, zeros in self.levels:
            word, bit = ends >> 6, (ends & 63).astype(np.uint64)
            ones = ones_before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            ends = zeros + ones if symbol >> level & 1 else ends - ones
        return ends[1:] - ends[0]


class Units:
    """Where units end in the texts of a column."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = text_bytes(texts)
        white = SPACES[self.data]
        last = np.zeros(len(self.data), bool)
        last[self.bounds[1:][np.diff(self.bounds) > 0] - 1] = True
        ends = last | (~white & np.append(white[1:], True)[: len(white)])
        self.matrix = WaveletMatrix(((self.data & 0xC0) == 0x80) + 2 * ends.astype(np.uint8), 2)

    def units(self, places: np.ndarray) -> np.ndarray:
        return self.matrix.rank(FIRST_ENDS, places) + self.matrix.rank(LATER_ENDS, places)

    def characters(self, places: np.ndarray) -> np.ndarray:
        return self.matrix.rank(FIRST, places) + self.matrix.rank(FIRST_ENDS, places)

    def after(self, n: np.ndarray) -> np.ndarray:
        """The place after the first ``n[d]`` units of each text ``d``."""
        low, high = self.bounds[:-1].copy(), self.bounds[1:].copy()
        sought = self.units(low) + n
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.units(middle) >= sought
            high = np.where(enough, middle, high)
            low = np.where(enough | (low == high), low, middle + 1)
        return high


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of 100 texts as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).

    Which texts, which form and which cuts follow from a digest of ``seed`` and ``doc_id`` alone, so a rerun gives the same.
    Texts that are null or empty, or hold one of the markers, stay as they are (``plain``). Returns all rows and columns of
    ``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and ``arranged`` added or
    replaced. Rows with equal ids get the same draws; a null id counts as an empty one.
    """
    for module in ("storefront.llm.words", __name__):
        ship_with_tasks(module)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = F.coalesce(F.length("text") == 0, F.lit(True)) | marked | (draw(2) % 100 >= percent)
    form = F.when(plain, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm")
    added = ["n_units", "form", "prefix_chars", "middle_chars", "arranged"]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("text").alias("source"), draw(0).alias("one"), draw(1).alias("two"), form.alias("form"))

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        markers = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
        for b in small_batches(batches, "source"):
            texts = Units(b["source"])
            before = texts.units(texts.bounds)
            n = np.diff(before)
            cuts = np.stack([b["one"].to_numpy() % (n + 1), b["two"].to_numpy() % (n + 1)])
            first, second = texts.after(cuts.min(0)), texts.after(cuts.max(0))
            characters = [texts.characters(p) for p in (texts.bounds[:-1], first, second)]
            plain = b["form"].to_numpy(zero_copy_only=False) == "plain"
            out, data = [], texts.data.tobytes()
            for kind, a, p, q, z in zip(b["form"].to_pylist(), *(x.tolist() for x in (texts.bounds[:-1], first, second, texts.bounds[1:]))):
                if kind == "plain":
                    out.append(data[a:z])
                elif kind == "psm":
                    out.append(b"".join((markers[0], data[a:p], markers[1], data[q:z], markers[2], data[p:q])))
                else:
                    out.append(b"".join((markers[1], data[q:z], markers[0], data[a:p], markers[2], data[p:q])))
            lengths = [pa.array(np.diff(pair, axis=0)[0], pa.int64(), mask=plain) for pair in (characters[:2], characters[1:])]
            yield pa.RecordBatch.from_arrays([b["row"], pa.array(n), b["form"], *lengths, pa.array(out, pa.binary()).cast(pa.string())], ["row", *added])

    kind = f"row {rows.schema['row'].dataType.simpleString()}, n_units long, form string, prefix_chars long, middle_chars long, arranged string"
    return rows.mapInArrow(arrange, kind).select("row.*", *added)


def restored(arranged: Column | str, form: Column | str) -> Column:
    """The original text of a rearranged one. Each marker stands in it once, since texts that hold one stay plain."""
    arranged, form = (F.col(c) if isinstance(c, str) else c for c in (arranged, form))
    parts = F.split(arranged, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(arranged))
