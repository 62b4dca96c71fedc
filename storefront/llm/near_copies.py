"""Texts that share nearly all their word shingles: an exact Jaccard join that never lists the pairs of a group.

Every text is the set of its distinct shingles; texts with equal sets count as one. Two sets can only reach the
similarity if each holds few shingles that the other lacks, so filters come before any comparison:

1. Shingles are counted over the corpus. A set with more private shingles than the similarity allows links with nothing.
2. The rest are put in a global order, rare shingles first. Two similar sets share a shingle of their prefixes. Sets that meet
   at such a shingle are compared by signatures, one bit for the parity of many shingles: two signatures never differ in
   more bits than the sets do in shingles, so no link is lost, and sets that only share a passage part here. Sets with
   near signatures, directly or through others, form a family.
3. Within a family, blocks of sets are compared by matrix products, which give exact sizes of all intersections; a block
   yields one row per linked set, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storefront.llm.components import connected_components
from storefront.llm.exchange import binary_rows, pack, slot_of, slots, to_slots, unpack
from storefront.llm.words import mix, run_starts, small_batches, split_words
from storefront.session import checkpoint_dir, ship_with_tasks

BLOCK = 2048
FILTER_WORDS = 1 << 16


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, where each text's start, and a hash of each set (0: empty).

    A text with fewer than ``size`` words has one shingle, its whole word sequence.
    """
    w = split_words(texts, lower=True)
    counts = np.diff(w.first)
    hashes, text = w.hashes(), w.text_of_word()
    left = np.repeat(w.first[1:], counts) - np.arange(len(hashes))  # words from here to the end of the text
    shingle = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        here = np.flatnonzero(left > k)
        shingle[here] = mix(shingle[here] * np.uint64(0x9E3779B97F4A7C15) + hashes[here + k])
    whole = np.zeros(len(hashes), bool)
    whole[w.first[:-1][counts > 0]] = True
    use = (left >= size) | whole
    shingle, text = shingle[use], text[use]
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = run_starts(shingle, text)
    shingle, text = shingle[new], text[new]
    first = np.searchsorted(text, np.arange(len(texts) + 1))
    sums = np.append(np.uint64(0), np.cumsum(mix(shingle)))
    key = mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
    return shingle, first, np.where(np.diff(first) > 0, np.maximum(key, np.uint64(1)), np.uint64(0))


def add_sets(docs: DataFrame, size: int = 3) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``set_key``, a hash that stands for the text's shingle set (null: no words)."""
    kept = [c for c in docs.columns if c not in ("n_shingles", "set_key")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            _, first, key = shingle_sets(b["text"], size)
            yield pa.RecordBatch.from_arrays([b["row"], pa.array(np.diff(first)), pa.array(key.view(np.int64), mask=key == 0)], ["row", "n_shingles", "set_key"])

    rows = docs.select(F.struct(*kept).alias("row"), "text")
    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, n_shingles long, set_key long")
    return out.select("row.*", "n_shingles", "set_key")


def possible_sets(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``set_key`` of the sets that hold few enough shingles of their own to be similar to another set."""
    n = slots(texts.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            shingle, first, key = shingle_sets(b["text"], size)
            once = np.unique(key, return_index=True)[1]  # copies in a batch go once
            once = once[key[once] > 0]
            use = np.repeat(np.isin(np.arange(len(key)), once), np.diff(first))
            shingle, owner = shingle[use], np.repeat(np.arange(len(key)), np.diff(first))[use]
            slot = slot_of(shingle, n)
            order = np.argsort(slot, kind="stable")
            starts = run_starts(slot[order], owner[order])
            if len(shingle):
                # The slot fixes a part of the hash; 32 more bits tell shingles apart well enough for a filter.
                keys = pack(slot, short=shingle.astype(np.uint32))
                runs = owner[order][starts]
                sizes = np.zeros(len(runs), np.int32)
                first_run = np.unique(runs, return_index=True)[1]  # a set's size goes once, to the first slot that it has a shingle in
                sizes[first_run] = np.diff(first)[runs[first_run]]
                sets = pack(slot[order][starts], sets=key[runs], lengths=np.diff(np.append(starts, len(order))).astype(np.int32), sizes=sizes)
                yield pa.RecordBatch.from_arrays([*keys.columns, *sets.columns[1:]], ["slot", "short", "sets", "lengths", "sizes"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(unpack(b["short"], np.uint32).copy(), *(unpack(b[c], kind).copy() for c, kind in (("sets", np.uint64), ("lengths", np.int32), ("sizes", np.int32)))) for b in batches]
        if not parts:
            return
        short, sets, lengths, sizes = (np.concatenate(x) for x in zip(*parts))
        del parts
        known, number, sent = np.unique(sets, return_inverse=True, return_counts=True)
        sizes = np.bincount(number, weights=sizes, minlength=len(known)).astype(np.int64) // sent  # a set that several batches sent counts once
        owner = np.repeat(number.astype(np.int32), lengths)
        order = np.argsort(short, kind="stable")
        short, owner = short[order], owner[order]
        starts = run_starts(short)
        low, high = np.minimum.reduceat(owner, starts), np.maximum.reduceat(owner, starts)
        several = np.repeat(low != high, np.diff(np.append(starts, len(short))))
        shared = np.bincount(owner[several], minlength=len(known)) // sent
        use = (shared > 0) | (sizes > 0)  # most sets share nothing here: they need no row
        yield pack(slot_of(mix(known[use]), n), sets=known[use], shared=shared[use].astype(np.int32), sizes=sizes[use].astype(np.int32))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(unpack(b["sets"], np.uint64).copy(), unpack(b["shared"], np.int32).copy(), unpack(b["sizes"], np.int32).copy()) for b in batches]
        if parts:
            sets, shared, sizes = (np.concatenate(x) for x in zip(*parts))
            known, number = np.unique(sets, return_inverse=True)
            sums = [pa.array(np.bincount(number, weights=x).astype(np.int64)) for x in (shared, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), *sums], ["set_key", "shared", "n"])

    sent = texts.select("text").mapInArrow(send, "slot int, short binary, sets binary, lengths binary, sizes binary")
    counts = to_slots(sent).mapInArrow(count, "slot int, sets binary, shared binary, sizes binary")
    counts = to_slots(counts).mapInArrow(total, "set_key long, shared long, n long")
    return counts.where(F.col("shared") >= F.expr(f"(n * {percent} + 99) div 100")).select("set_key")


def filter_bits(keys: DataFrame) -> np.ndarray:
    """A bitmap of fixed size (4 million bits) that has the bit of every key; other keys may have theirs set too."""
    place = F.expr(f"pmod(set_key, {64 * FILTER_WORDS})")
    words = keys.groupBy(F.floor(place / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(set_key, 64) as int))")).alias("bits")).toPandas()
    out = np.zeros(FILTER_WORDS, np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def members(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``set_key, shingles`` of each wanted set, once."""
    bits = filter_bits(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            shingle, first, key = shingle_sets(b["text"], size)
            place = np.mod(key.view(np.int64), 64 * FILTER_WORDS)
            hit = (bits[place // 64] >> (place % 64).astype(np.uint64) & np.uint64(1)).astype(bool) & (key > 0)
            once = np.zeros(len(key), bool)
            once[np.unique(key, return_index=True)[1]] = True
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingle.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), lists], ["set_key", "shingles"]).filter(pa.array(hit & once))

    found = texts.select("text").mapInArrow(run, "set_key long, shingles array<long>")
    return found.join(wanted, "set_key", "left_semi").dropDuplicates(["set_key"])


def signatures(sets: DataFrame, percent: int) -> DataFrame:
    """``set_key, n, band, signature`` of each set, in every band in which it can meet a similar set.

    Band ``b`` is for pairs whose larger set has ``2 ** b`` shingles or more, but not twice as many. Its signatures have about
    two to four bits a shingle; a bit tells whether an odd number of the set's shingles fall on it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n = b["shingles"].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            shingle, owner = mix(b["shingles"].flatten().to_numpy().view(np.uint64)), np.repeat(np.arange(len(n)), n)
            low, high = (np.frexp(x.astype(float))[1] - 1 for x in (n, n * 100 // percent))
            for band in range(int(low.min(initial=99)), int(high.max(initial=0)) + 1):
                rows = np.flatnonzero((low <= band) & (band <= high))
                width, place = max(64, 4 << band), np.full(len(n), -1)
                place[rows] = np.arange(len(rows))
                use = place[owner] >= 0
                bits = np.bincount(place[owner[use]] * width + (shingle[use] % np.uint64(width)).astype(np.int64), minlength=len(rows) * width)
                packed = np.packbits((bits & 1).astype(bool))
                columns = [b["set_key"].take(pa.array(rows)), pa.array(n[rows]), pa.array(np.full(len(rows), band, np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, binary_rows(packed, np.arange(len(rows) + 1) * (width // 8))], ["set_key", "n", "band", "signature"])

    return sets.select("set_key", "shingles").mapInArrow(run, "set_key long, n long, band int, signature binary")


def near_signatures(first: np.ndarray, n: np.ndarray, signature: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that join all rows of a group whose signatures allow the similarity, directly or through others.

    Group ``i`` has the rows from ``first[i]`` to ``first[i + 1]``.
    """
    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        apart = np.bitwise_count(signature[a] ^ signature[b]).sum(1, dtype=np.int64)
        return np.maximum(apart, np.abs(n[a] - n[b])) * (100 + percent) <= (n[a] + n[b]) * (100 - percent)

    left, right, sizes = [], [], np.diff(first)
    stop = np.repeat(np.where(sizes <= 16, first[1:], 0), sizes)
    for step in range(1, 16):  # small groups: all pairs
        a = np.flatnonzero(np.arange(len(n)) + step < stop)
        a = a[near(a, a + step)]
        left.append(a)
        right.append(a + step)
    for group in np.flatnonzero(sizes > 16):
        rest = np.arange(first[group], first[group + 1])
        found: list[int] = []
        while len(rest):
            if not found:
                found, rest = [rest[0]], rest[1:]
            at = np.array([found.pop()])
            hit = near(at, rest)
            left.append(np.repeat(at, hit.sum()))
            right.append(rest[hit])
            found.extend(rest[hit])
            rest = rest[~hit]
    return np.concatenate(left), np.concatenate(right)


def meetings(prefix: DataFrame) -> DataFrame:
    """``meeting, set_key``: the sets that meet at a shingle in one pair of blocks.

    Copies with small changes meet at most shingles of their prefixes. Sets that meet several times are listed once, so
    their signatures travel once.
    """
    pairs = prefix.groupBy("shingle", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    keys = pairs.agg(F.sort_array(F.collect_list("set_key")).alias("keys")).where("size(keys) > 1").select("keys").distinct()
    return keys.select(F.xxhash64("keys").alias("meeting"), F.explode("keys").alias("set_key"))


def families(sets: DataFrame, percent: int) -> DataFrame:
    """``set_key, family``: sets that can be linked, directly or through others, have the same family."""
    tokens = sets.select("set_key", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = tokens.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    shared = tokens.join(common, "shingle")
    # Private shingles come first in the order and match nothing: they only use up places of the prefix.
    places = Window.partitionBy("set_key")
    ranked = shared.withColumn("places", F.expr(f"n - (n * {percent} + 99) div 100 + 1") - (F.col("n") - F.count("*").over(places)))
    ranked = ranked.withColumn("rank", F.row_number().over(places.orderBy("df", F.xxhash64("shingle"))))
    prefix = ranked.where("rank <= places").select("set_key", "shingle", F.expr(f"(df + {BLOCK - 1}) div {BLOCK}").alias("blocks"))
    # Sets that meet at a very frequent shingle are dealt into blocks; each pair of blocks is compared by itself.
    prefix = prefix.withColumn("block", F.expr("pmod(xxhash64(set_key), blocks)")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    met = meetings(prefix).join(signatures(sets, percent), "set_key").groupBy("meeting", "band").agg(
        F.collect_list("set_key").alias("keys"), F.collect_list("n").alias("n"), F.collect_list("signature").alias("signatures")).where("size(keys) > 1")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bands = b["band"].to_numpy()
            for band in np.unique(bands):
                rows = b.filter(pa.array(bands == band))
                first = np.append(0, np.cumsum(rows["keys"].value_lengths().to_numpy(zero_copy_only=False)))
                keys, n = rows["keys"].flatten().to_numpy(), rows["n"].flatten().to_numpy()
                signature = unpack(rows["signatures"].flatten(), np.uint8).copy().view(np.uint64).reshape(len(keys), -1)
                left, right = near_signatures(first, n, signature, percent)
                yield pa.RecordBatch.from_arrays([pa.array(keys[left]), pa.array(keys[right])], ["a", "b"])

    near = met.select("band", "keys", "n", "signatures").mapInArrow(compare, "a long, b long")
    return connected_components(near).toDF("set_key", "family")


def linked(shingles: np.ndarray, owner: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """For each of the sets with sizes ``n``, the smallest index it reaches by links among them."""
    _, column, copies = np.unique(shingles, return_inverse=True, return_counts=True)
    use = copies[column] > 1
    column, owner = (np.cumsum(copies > 1) - 1)[column[use]], owner[use]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(n), len(n)), np.int64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK):
        a, b = np.searchsorted(column, [at, at + BLOCK])
        part = np.zeros((len(n), BLOCK), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        common += (part @ part.T).astype(np.int64)
    link = common * (100 + percent) >= percent * (n[:, None] + n[None, :])
    np.fill_diagonal(link, True)
    root = np.arange(len(n))
    while True:
        new = np.array([root[row].min() for row in link])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def set_links(sets: DataFrame, family: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` that join all sets linked with each other, directly or through others."""
    blocks = family.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = sets.join(family, "set_key").join(blocks, "family").withColumn("block", F.expr("pmod(xxhash64(set_key), blocks)"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_key", "shingles")

    def compare(group: pa.Table) -> pa.Table:
        lists = group["shingles"].combine_chunks()
        n = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        root = linked(lists.flatten().to_numpy(), np.repeat(np.arange(len(n)), n), n, percent)
        keys = group["set_key"].to_numpy()
        joined = root != np.arange(len(n))
        return pa.table({"a": keys[joined], "b": keys[root[joined]]})

    return pairs.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def set_groups(texts: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """``set_key, component`` (both set keys) of every shingle set that is linked with a different set."""
    for module in ("storefront.llm.words", "storefront.llm.exchange", __name__):
        ship_with_tasks(module)
    checkpoint_dir(texts.sparkSession)
    possible = possible_sets(texts, size, percent).checkpoint()
    sets = members(texts, possible, size).checkpoint()
    return connected_components(set_links(sets, families(sets, percent), percent)).toDF("set_key", "component")


def near_copies(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` % of their union, directly or through others.

    Returns ``doc_id, n_shingles, component_id`` for every row of ``docs``. ``component_id`` is the smallest ``doc_id`` of
    the group, the row's own included. Words are lower-cased (A-Z). Texts without words, null ones included, are in no
    group but their own. Rows with equal ``doc_id`` are grouped by their texts; null ids never name a group that has others.
    """
    groups = set_groups(docs, size, percent)
    rows = add_sets(docs.select("doc_id", "text"), size).select("doc_id", "n_shingles", "set_key").checkpoint()  # read twice below
    least = rows.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    named = least.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    roots = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = named.join(roots, "component").select("set_key", "component_id")
    return rows.join(names, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Keep one row of each group of ``near_copies``, the one with the smallest ``doc_id``, with all its columns.

    Rows whose text has no words are kept. Of rows with equal ``doc_id`` and the same words, one stays.
    """
    groups = set_groups(docs, size, percent)
    rows = add_sets(docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "text"), size)
    first = rows.where("set_key is not null").groupBy("set_key").agg(F.min_by("doc", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("doc"))
    ids = rows.where("set_key is not null").groupBy("set_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("id"))
    best = ids.join(groups, "set_key").groupBy("component").agg(F.min(F.struct("id", "set_key")).alias("best"))
    gone = groups.join(best, "component").where("set_key != best.set_key").select("set_key")
    return first.join(gone, "set_key", "left_anti").select("doc.*").unionByName(docs.where(F.col("text").isNull() | ~F.col("text").rlike(r"[^\x20\x09-\x0D]")))
