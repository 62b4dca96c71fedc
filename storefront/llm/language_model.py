"""A hashed maximum-entropy language model of words, trained and applied over a whole corpus.

Words are the leaves of a tree of classes: a class has 16 subclasses, and these have 16 leaves each. Each frequent word has a
leaf of its own; all others share leaves by how they end. The probability of a leaf is the product of three softmaxes, of the
class, the subclass and the leaf in it, and a word's is that times its share of the leaf. Each softmax sums weights of hashed
features: the previous word, the one before it (a skip), and both together. Leaves that follow the same words are put in the
same class.

Weights are trained by gradient. Spark deals the texts into groups of a fixed number of tokens by a hash of the document, so
that the result does not depend on how the input is partitioned. Each group starts from the words' frequencies and takes steps
in mini-batches; the changes are averaged, each row of weights by how often a group saw it.

Word counts are exact and stay distributed: frequent words, of which there is a bounded number, go to every task; requests
for the counts of all others travel to the partition that holds them, and sums per text travel back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.exchange import pack, slot_of, slots, to_slots, unpack
from storefront.llm.words import mix, run_starts, small_batches, split_words
from storefront.session import checkpoint_dir, ship_with_tasks

WAYS = 16
LEAVES, ENDINGS = WAYS**3, 256  # so many of the leaves are shared, by ending
FREQUENT = 50_000  # a word is frequent if it is at least one in so many tokens: there are at most so many of them
END = np.uint64(0x656E64)  # stands for the end of a text, which is a token
STEP, BATCH = 1.5, 1 << 15
GROUP = 16_000_000  # tokens that one task trains on, about 100 MB of text
LEAST_ROWS, MOST_ROWS = 1 << 14, 1 << 20  # rows of weights grow with the corpus within these bounds; the upper one takes 64 MB
PROFILE = 64  # groups of previous words by which leaves are compared
SLICES = 16
COUNTS = "slot int, keys binary, counts binary, endings binary"


@dataclass
class WordModel:
    """``keys``, ``counts``: frequent words; ``tokens``, ``types``: of the training texts.

    ``own``: words with leaves of their own. ``leaf``: the leaves of these and of each ending; ``mass``: of each leaf.
    """

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    own: np.ndarray
    leaf: np.ndarray
    mass: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((LEAST_ROWS, WAYS), np.float32))

    def arranged(self, order: np.ndarray) -> WordModel:
        """The same model, with the leaves in another order."""
        place = np.empty(LEAVES, np.int64)
        place[order] = np.arange(LEAVES)
        return WordModel(**(vars(self) | {"leaf": place[self.leaf], "mass": self.mass[order]}))

    def priors(self) -> np.ndarray:
        """Log shares of the 16 branches of every node: the root, then classes, then subclasses."""
        levels = [self.mass.reshape(WAYS**k, WAYS, -1).sum(2) for k in range(3)]
        return np.log(np.concatenate([x / x.sum(1, keepdims=True) for x in levels])).astype(np.float32)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all tokens, ends included: hash, class by ending (0 to ``ENDINGS`` - 1), and text."""
    w = split_words(texts, lower=True)
    last = w.data[w.end - 1].astype(np.uint64) << np.uint64(8) | w.data[np.maximum(w.end - 2, w.start)]
    place = w.first[1:]  # an end goes after its text's last word
    n = np.arange(len(texts))
    return np.insert(w.hashes(), place, END), np.insert((mix(last) % np.uint64(ENDINGS)).astype(np.uint8), place, 0), np.insert(w.text_of_word(), place, n)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in ``sorted_keys``, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def look_up(sorted_keys: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count of each key, 0 where it is not in ``sorted_keys``, and whether it is there."""
    at, there = find(sorted_keys, keys)
    out = np.zeros(len(keys), np.int64)
    out[there] = counts[at[there]]
    return out, there


def leaves(model: WordModel, keys: np.ndarray, endings: np.ndarray) -> np.ndarray:
    at, known = find(model.own, keys)
    return model.leaf[np.where(known, at, endings.astype(np.int64) + LEAVES - ENDINGS)]


def previous(keys: np.ndarray, text: np.ndarray, back: int = 1) -> np.ndarray:
    """The key so many tokens before each one; before a text's start stands 0."""
    out = np.zeros_like(keys)
    out[back:] = np.where(text[back:] == text[:-back], keys[:-back], 0)
    return out


def contexts(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of the three features of each token's context."""
    one, two = previous(keys, text), previous(keys, text, 2)
    return np.stack([mix(one + np.uint64(1)), mix(two + np.uint64(2)), mix(one * np.uint64(3) + mix(two + np.uint64(3)))])


def branches(model: WordModel, priors: np.ndarray, context: np.ndarray, leaf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the three steps from the root to ``leaf``: rows of weights, branch taken, and probabilities of all branches."""
    for first, node, way in ((0, leaf * 0, leaf // WAYS**2), (1, leaf // WAYS**2, leaf // WAYS % WAYS), (1 + WAYS, leaf // WAYS, leaf % WAYS)):
        node = node + first
        rows = ((context ^ node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.int64) & len(model.weights) - 1
        x = priors.take(node, 0)
        for r in rows:
            x += model.weights.take(r, 0)
        np.exp(np.clip(x, -60, 60, out=x), out=x)
        x /= (x @ np.ones(WAYS, np.float32))[:, None]
        yield rows, way, x


def log_shares(model: WordModel, priors: np.ndarray, context: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's leaf in its context."""
    out = np.zeros(len(leaf))
    for at in range(0, len(leaf), BATCH):
        part = slice(at, at + BATCH)
        for _, way, x in branches(model, priors, context[:, part], leaf[part]):
            out[part] += np.log10(np.maximum(x[np.arange(len(way)), way], 1e-30))
    return out


def train_on(model: WordModel, priors: np.ndarray, seen: np.ndarray, context: np.ndarray, leaf: np.ndarray) -> None:
    """Mini-batch gradient steps that change ``model.weights``; ``seen`` counts the uses of each row."""
    whole = model.weights.view(f"V{4 * WAYS}")[:, 0]
    for at in range(0, len(leaf), BATCH):
        part = slice(at, at + BATCH)
        for rows, way, x in branches(model, priors, context[:, part], leaf[part]):
            np.negative(x, out=x)
            x[np.arange(len(way)), way] += 1
            for r in rows:
                row, order = np.divmod(np.sort(r * BATCH + np.arange(len(r))), BATCH)
                starts = run_starts(row)
                n = np.diff(np.append(starts, len(row)))
                change = x.take(order[starts], 0)
                several = np.repeat(n > 1, n)  # most rows are used once and need no sum
                if several.any():
                    change[n > 1] = np.add.reduceat(x.take(order[several], 0), run_starts(row[several]), axis=0)
                row = row[starts]
                seen[row] += n
                change *= (STEP / (n + 2 + np.sqrt(seen[row]))).astype(np.float32)[:, None]
                change += model.weights.take(row, 0)
                whole[row] = change.view(whole.dtype)[:, 0]


def count_words(texts: DataFrame) -> DataFrame:
    """Exact counts of all tokens, each with its ending; one packed row per slot."""
    n = slots(texts.sparkSession)

    def merge(keys, counts, endings):
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys[order])
        return keys[order][starts], np.add.reduceat(counts[order], starts) if len(starts) else counts, endings[order][starts]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint8))
        for b in small_batches(batches):
            keys, endings = tokens(b["text"])[:2]
            new = merge(keys, np.ones(len(keys), np.int64), endings)
            held = merge(*(np.concatenate(x) for x in zip(held, new)))
            if len(held[0]) > 2_000_000:
                yield pack(slot_of(held[0], n), keys=held[0], counts=held[1], endings=held[2])
                held = tuple(x[:0] for x in held)
        yield pack(slot_of(held[0], n), keys=held[0], counts=held[1], endings=held[2])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, slot = [], 0
        for b in batches:
            slot = b["slot"][0].as_py() if b.num_rows else slot
            parts.append((unpack(b["keys"], np.uint64).copy(), unpack(b["counts"], np.int64).copy(), unpack(b["endings"], np.uint8).copy()))
        if parts:
            keys, counts, endings = merge(*(np.concatenate(x) for x in zip(*parts)))
            yield pack(np.full(len(keys), slot, np.int32), keys=keys, counts=counts, endings=endings)

    return to_slots(texts.select("text").mapInArrow(send, COUNTS)).mapInArrow(total, COUNTS)


def frequent(counts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``keys, counts, endings`` of the keys that are at least one in ``FREQUENT`` of ``n`` tokens, by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            k, c, e = unpack(b["keys"], np.uint64), unpack(b["counts"], np.int64), unpack(b["endings"], np.uint8)
            use = c * FREQUENT >= n
            yield pa.RecordBatch.from_arrays([pa.array(x[use]) for x in (k.view(np.int64), c, e.astype(np.int64))], ["k", "c", "e"])

    head = counts.mapInArrow(run, "k long, c long, e long").toPandas()
    keys = head["k"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], head["c"].to_numpy(np.int64)[order], head["e"].to_numpy(np.int64)[order]


def summarise(counts: DataFrame) -> WordModel:
    """Totals and the frequent words."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            c, e = unpack(b["counts"], np.int64), unpack(b["endings"], np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([int(c.sum())]), pa.array([len(c)]), pa.array([np.bincount(e, weights=c + 1, minlength=ENDINGS).tolist()], pa.list_(pa.float64()))], ["n", "v", "mass"])

    ending = [F.sum(F.col("mass")[k]) for k in range(ENDINGS)]
    n, v, *mass = [x or 0 for x in counts.mapInArrow(totals, "n long, v long, mass array<double>").agg(F.sum("n"), F.sum("v"), *ending).first()]

    keys, count, ending = frequent(counts, n)
    own = np.lexsort((keys, -count))[: LEAVES - ENDINGS]
    own = own[np.argsort(keys[own])]
    # Each shared leaf also keeps room for one word never seen.
    mass = np.array(mass, float) - np.bincount(ending[own], weights=count[own] + 1, minlength=ENDINGS)
    single = np.append(count[own] + 1.0, np.full(LEAVES - ENDINGS - len(own), 1e-9))
    return WordModel(keys, count, int(n), int(v), keys[own], np.arange(LEAVES), np.append(single, mass + 1))


def similar_order(profile: np.ndarray) -> np.ndarray:
    """An order of the rows in which each half, quarter and so on, down to 16 rows, holds similar ones."""
    if len(profile) <= WAYS:
        return np.arange(len(profile))
    centred = profile - profile.mean(0)
    order = np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")
    return np.concatenate([half[similar_order(profile[half])] for half in np.split(order, 2)])


def summed(parts: DataFrame, kind: type) -> np.ndarray:
    """The sum of packed arrays that all tasks sent as rows ``slot, part``, one row per slot."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for slot, part in zip(b["slot"].to_pylist(), b["part"]):
                sums[slot] = sums.get(slot, 0) + np.frombuffer(part.as_buffer(), kind)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["slot", "part"])

    found = parts.repartitionById(SLICES, F.col("slot")).mapInArrow(add, "slot int, part binary").collect()
    return np.concatenate([np.frombuffer(r.part, kind) for r in sorted(found, key=lambda r: r.slot)] or [np.zeros(0, kind)])


def sliced(array: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(SLICES), pa.int32()), pa.array([x.tobytes() for x in np.split(array, SLICES)], pa.binary())], ["slot", "part"])


def count_profiles(column: pa.Array, model: WordModel) -> np.ndarray:
    """How often each leaf follows each group of words."""
    keys, endings, text = tokens(column)
    group = (mix(previous(keys, text) + np.uint64(5)) % np.uint64(PROFILE)).astype(np.int64)
    return np.bincount(leaves(model, keys, endings) * PROFILE + group, minlength=LEAVES * PROFILE)


def arrange(texts: DataFrame, model: WordModel) -> WordModel:
    """Put leaves that follow the same words into the same classes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield sliced(sum((count_profiles(b["text"], model) for b in small_batches(batches)), np.zeros(LEAVES * PROFILE, np.int64)))

    profile = summed(texts.select("text").mapInArrow(run, "slot int, part binary"), np.int64).reshape(-1, PROFILE)
    return model.arranged(class_order(profile)) if len(profile) else model


def class_order(profile: np.ndarray) -> np.ndarray:
    return similar_order(np.sqrt((profile + profile.sum(0) / profile.sum().clip(1)) / (profile.sum(1, keepdims=True) + 1)))


def train_weights(training: DataFrame, model: WordModel) -> np.ndarray:
    """One pass over the texts of all of ``training``, in groups that depend on the documents alone."""
    rows = int(np.clip(1 << int(max(model.tokens, 1) / 4).bit_length(), LEAST_ROWS, MOST_ROWS))
    groups, priors = 1 + model.tokens // GROUP, model.priors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local, seen = WordModel(**(vars(model) | {"weights": np.zeros((rows, WAYS), np.float32)})), np.zeros(rows, np.int64)
        for b in small_batches(batches):
            keys, endings, text = tokens(b["text"])
            train_on(local, priors, seen, contexts(keys, text), leaves(local, keys, endings))
        for slot, own in enumerate(np.split(np.arange(rows), SLICES)):
            own = own[seen[own] > 0]
            if len(own):
                # Sums of such rounded values are exact, in whatever order they arrive.
                yield pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (own.astype(np.int32), seen[own].astype(np.int32), local.weights[own].astype(np.float16)))], ["slot", "rows", "seen", "change"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for slot, *parts in zip(b["slot"].to_pylist(), b["rows"], b["seen"], b["change"]):
                own, seen, change = (np.frombuffer(x.as_buffer(), t) for x, t in zip(parts, (np.int32, np.int32, np.float16)))
                total = sums.setdefault(slot, np.zeros((rows // SLICES, WAYS + 1)))
                total[own - slot * (rows // SLICES)] += np.column_stack([change.reshape(-1, WAYS).astype(float) * seen[:, None], seen])
        means = [(x[:, :-1] / np.maximum(x[:, -1:], 1)).astype(np.float16).tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], ["slot", "weights"])

    document = F.xxhash64("doc_id", "text")
    dealt = training.select(F.pmod(document, F.lit(groups)).cast("int").alias("group"), document.alias("document"), "text")
    dealt = dealt.repartitionById(groups, F.col("group")).sortWithinPartitions("document").select("text")
    changes = dealt.mapInArrow(run, "slot int, rows binary, seen binary, change binary").repartitionById(SLICES, F.col("slot"))
    weights = np.zeros((SLICES, rows // SLICES, WAYS), np.float16)  # every task gets a copy
    for r in changes.mapInArrow(average, "slot int, weights binary").collect():  # at most MOST_ROWS rows in all
        weights[r.slot] = np.frombuffer(r.weights, np.float16).reshape(-1, WAYS)
    return weights.reshape(rows, WAYS)


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of the ``text`` of all ``docs`` under models learned from the ``text`` of ``training``.

    ``training`` also has ``doc_id``. Returns ``doc_id``; ``n_tokens``, words and one end; ``n_known``, tokens that occur in training; ``train_tokens``;
    ``base_score``, under word frequencies with one added to each; ``score``, under the maximum-entropy model. Null and empty
    texts are an end alone. Equal rows each get a row.
    """
    for module in ("storefront.llm.words", "storefront.llm.exchange", __name__):
        ship_with_tasks(module)
    checkpoint_dir(docs.sparkSession)
    n = slots(docs.sparkSession)
    counts = count_words(training).checkpoint()
    model = arrange(training, summarise(counts))
    model.weights = train_weights(training, model)
    priors = model.priors()
    total = np.log10(model.tokens + model.types + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a task can tell of its texts (kind 0), and requests for the counts of rarer words (kind 1)."""
        local = WordModel(**(vars(model) | {"weights": model.weights.astype(np.float32)}))
        for b in small_batches(batches):
            keys, endings, text = tokens(b["text"])
            leaf = leaves(model, keys, endings)
            share = log_shares(local, priors, contexts(keys, text), leaf) - np.log10(model.mass)[leaf]
            place, head = find(model.keys, keys)
            per_text = lambda x: np.bincount(text, weights=x, minlength=b.num_rows)
            known = np.zeros(len(keys))
            known[head] = np.log10(model.counts[place[head]] + 1.0)
            # Equal rows have equal keys; each brings all of its sums, and they share them out again.
            first = run_starts(text)
            content = np.add.reduceat(mix(keys + mix(np.arange(len(keys)).astype(np.uint64) - np.repeat(first, np.diff(np.append(first, len(keys)))).astype(np.uint64))), first)
            ids, valid = b["doc_id"].fill_null(0).to_numpy(), ~b["doc_id"].is_null().to_numpy(zero_copy_only=False)
            row = mix(content + mix(ids.astype(np.uint64) * np.uint64(2) + valid.astype(np.uint64)))
            facts = np.stack([per_text(np.ones(len(keys))), per_text(head), per_text(known), per_text(share)], 1)
            packed = pack(slot_of(row, n), rows=row, facts=np.ascontiguousarray(facts).view("V32")[:, 0], ids=ids, valid=valid)
            yield pa.RecordBatch.from_arrays([packed["slot"], pa.array(np.zeros(packed.num_rows, np.int32)), *packed.columns[1:]], ["slot", "kind", "a", "b", "c", "d"])
            tail = ~head
            packed = pack(slot_of(keys[tail], n), keys=keys[tail], rows=row[text[tail]])
            nothing = pa.nulls(packed.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([packed["slot"], pa.array(np.ones(packed.num_rows, np.int32)), *packed.columns[1:], nothing, nothing], ["slot", "kind", "a", "b", "c", "d"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's rarer words, from the counts of this slot (kind 2). Rows of kind 0 pass through."""
        kinds = {1: (np.uint64, np.uint64), 2: (np.uint64, np.int64)}
        parts = {kind: [[np.zeros(0, t) for t in types]] for kind, types in kinds.items()}
        for b in batches:
            yield b.filter(pa.compute.equal(b["kind"], 0))
            for kind, types in kinds.items():
                own = b.filter(pa.compute.equal(b["kind"], kind))
                if own.num_rows:
                    parts[kind].append([unpack(own[c], t).copy() for c, t in zip("ab", types)])
        words, counts = ([np.concatenate(x) for x in zip(*parts.pop(kind))] for kind in (1, 2))
        count, known = look_up(*counts, words[0])
        row, number = np.unique(words[1], return_inverse=True)
        if len(row):
            per_row = lambda x: np.bincount(number, weights=x, minlength=len(row))
            sums = np.stack([per_row(known), per_row(np.log10(count + 1.0))], 1)
            packed = pack(slot_of(row, n), rows=row, facts=np.ascontiguousarray(sums).view("V16")[:, 0])
            nothing = pa.nulls(packed.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([packed["slot"], pa.array(np.full(packed.num_rows, 2, np.int32)), *packed.columns[1:], nothing, nothing], ["slot", "kind", "a", "b", "c", "d"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, more = [], []
        for b in batches:
            x, y = b.filter(pa.compute.equal(b["kind"], 0)), b.filter(pa.compute.equal(b["kind"], 2))
            if x.num_rows:
                own.append((unpack(x["a"], np.uint64).copy(), unpack(x["b"], float).reshape(-1, 4).copy(), unpack(x["c"], np.int64).copy(), unpack(x["d"], bool).copy()))
            if y.num_rows:
                more.append((unpack(y["a"], np.uint64).copy(), unpack(y["b"], float).reshape(-1, 2).copy()))
        if own:
            rows, facts, ids, valid = (np.concatenate(x) for x in zip(*own))
            _, number, copies = np.unique(rows, return_inverse=True, return_counts=True)
            known, value, share = facts[:, 1].copy(), facts[:, 2].copy(), facts[:, 3]
            if more:
                asked, sums = (np.concatenate(x) for x in zip(*more))
                at = np.searchsorted(np.unique(rows), asked)
                known += (np.bincount(at, weights=sums[:, 0], minlength=len(copies)) / copies)[number]
                value += (np.bincount(at, weights=sums[:, 1], minlength=len(copies)) / copies)[number]
            out = [pa.array(ids, mask=~valid), pa.array(facts[:, 0].astype(np.int64)), pa.array(known.round().astype(np.int64)), pa.array(np.full(len(ids), model.tokens)),
                   pa.array(value - facts[:, 0] * total), pa.array(value + share)]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kinds = "slot int, kind int, a binary, b binary, c binary, d binary"
    sent = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, kinds)
    nothing = F.lit(None).cast("binary")
    known = counts.select("slot", F.lit(2).alias("kind"), F.col("keys").alias("a"), F.col("counts").alias("b"), nothing.alias("c"), nothing.alias("d"))
    answers = to_slots(sent.union(known)).mapInArrow(answer, kinds)
    return to_slots(answers).mapInArrow(gather, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
