"""Language of texts that may mix languages: scripts narrow the candidates, then Viterbi decoding labels spans of words.

Each word gets a score per language from its byte trigrams; a language that does not use the word's script is out. The
best labelling of a text's words pays a penalty for each switch of language, so a foreign word alone changes nothing and
a foreign passage becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.sampling import bounded_sample
from storefront.llm.words import LOWER, SPACES, Words, run_starts, small_batches, split_words
from storefront.session import ship_with_tasks

UNKNOWN = "und"
BUCKETS = 1 << 16
# The first UTF-8 byte of a letter tells its script. First and last such byte, by script; 0 is no letter or any script.
SCRIPT_RANGES = [
    (1, 0x41, 0x5A), (1, 0x61, 0x7A), (1, 0xC3, 0xCA),  # Latin
    (2, 0xCD, 0xCF),  # Greek
    (3, 0xD0, 0xD3),  # Cyrillic
    (4, 0xD4, 0xD5),  # Armenian
    (5, 0xD6, 0xD7),  # Hebrew
    (6, 0xD8, 0xDB),  # Arabic
    (7, 0xE0, 0xE0),  # Indic, Thai, Lao
    (8, 0xE3, 0xE9),  # Kana and Han
    (9, 0xEA, 0xED),  # Hangul
]
SCRIPTS = np.zeros(256, np.int8)
for script, low, high in SCRIPT_RANGES:
    SCRIPTS[low : high + 1] = script
N_SCRIPTS = 10
OUT = -1e4  # a word's score for a language that does not use its script


@dataclass
class LanguageModel:
    """``scores[bucket, language]``: log probability of a trigram; ``uses[script, language]``: whether it writes so."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def trigrams(w: Words) -> np.ndarray:
    """The bucket of the trigram around each byte; ``BUCKETS`` for white space, which has none."""
    data = np.where(SPACES[w.data], np.uint8(32), LOWER[w.data])
    edge = np.full(len(data) + 2, 32, np.uint32)
    edge[1:-1] = data
    before, after = edge[:-2].copy(), edge[2:].copy()
    inner = w.bounds[(w.bounds > 0) & (w.bounds < len(data))]
    before[inner], after[inner - 1] = 32, 32
    code = (before << 16 | edge[1:-1] << 8 | after) * np.uint32(2654435761)
    return np.where(data == 32, BUCKETS, code >> np.uint32(16)).astype(np.int32)


def train(labelled: DataFrame, most: int = 20_000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``most`` rows; rows without a language teach nothing."""
    ship()
    rows = bounded_sample(labelled.where("lang is not null and text is not null").select("text", "lang"), most, "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in small_batches(batches):
            for lang in b["lang"].unique().to_pylist():
                w = split_words(b.filter(pa.compute.equal(b["lang"], lang))["text"])
                found = np.append(np.bincount(trigrams(w), minlength=BUCKETS + 1)[:BUCKETS], np.bincount(SCRIPTS[w.data], minlength=N_SCRIPTS))
                sums[lang] = sums.get(lang, 0) + found
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.astype(np.int64).tobytes() for s in sums.values()], pa.binary())], ["lang", "counts"])

    found: dict[str, np.ndarray] = {}
    for r in rows.repartition(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():  # 8 rows a language
        found[r.lang] = found.get(r.lang, 0) + np.frombuffer(r.counts, np.int64)
    languages = sorted(found)
    counts = np.array([found[x] for x in languages], float).reshape(len(languages), BUCKETS + N_SCRIPTS).T
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    scripts[0] = 0
    uses = scripts >= 0.01 * scripts.sum(0, keepdims=True)
    uses[0] = True
    return LanguageModel(languages, np.vstack([np.log(grams / grams.sum(0)), np.zeros((1, len(languages)))]).astype(np.float32), uses)


def word_scores(w: Words, model: LanguageModel) -> np.ndarray:
    """A score per word and language."""
    scores = np.add.reduceat(model.scores[trigrams(w)], w.start, axis=0)
    script = np.maximum.reduceat(SCRIPTS[w.data], w.start)
    allowed = model.uses[script]
    allowed[~allowed.any(1)] = True
    return np.where(allowed, scores, scores + np.float32(OUT))


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The labelling of each text's words with the highest sum of scores, less ``penalty`` for each switch.

    All texts advance by one word at a time, longest first, so that those at their end drop off the back.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    at, running = first[:-1][order], np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), "right")
    stays, best_before = np.ones(scores.shape, bool), np.zeros(len(scores), np.int32)
    total = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t, n in enumerate(running.tolist()):
        now, rows = total[:n], at[:n] + t
        if t:
            top = now.argmax(1)
            switch = now[np.arange(n), top][:, None] - penalty
            stays[rows], best_before[rows] = now >= switch, top
            np.maximum(now, switch, out=now)
        now += scores[rows]
    labels = np.zeros(len(scores), np.int32)
    current = total.argmax(1)
    for t in range(len(running) - 1, -1, -1):
        n = int(running[t])
        rows, now = at[:n] + t, current[:n]
        labels[rows] = now
        current[:n] = np.where(stays[rows, now], now, best_before[rows])
    return labels


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``.

    ``lang_spans`` lists spans of words in one language: ``first_word``, ``words``, ``lang``. ``lang_pred`` is the language
    with most bytes in its spans and ``lang_score`` its share of them. A text that is null or has no letter is ``und`` with
    score 0 and no spans. Columns of these names in ``docs`` are replaced.
    """
    ship()
    added = ["lang_pred", "lang_score", "lang_spans"]
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in added]).alias("row"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    span = "struct<first_word:int,words:int,lang:string>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN])
        for b in small_batches(batches):
            w = split_words(b["text"])
            n, k = b.num_rows, len(model.languages)
            known = (np.diff(w.first) > 0) & (k > 0)
            sizes, spans = np.zeros((n, k + 1)), pa.array([[]] * n, pa.list_(pa.struct([("first_word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())])))
            if known.any():
                labels, text = best_labels(word_scores(w, model), w.first, penalty), w.text_of_word()
                sizes = np.bincount(text * (k + 1) + labels, weights=w.end - w.start, minlength=n * (k + 1)).reshape(n, k + 1)
                new = run_starts(text, labels)
                fields = [pa.array((new - w.first[text[new]]).astype(np.int32)), pa.array(np.diff(np.append(new, len(text))).astype(np.int32)), names.take(pa.array(labels[new]))]
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[new], np.arange(n + 1)).astype(np.int32)), pa.StructArray.from_arrays(fields, ["first_word", "words", "lang"]))
            best = np.where(known, sizes.argmax(1), k)
            score = np.where(known, sizes.max(1) / np.maximum(sizes.sum(1), 1), 0.0)
            yield pa.RecordBatch.from_arrays([b["row"], names.take(pa.array(best)), pa.array(score), spans], ["row", *added])

    out = rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, lang_score double, lang_spans array<{span}>")
    return out.select("row.*", *added)


def ship() -> None:
    for module in ("storefront.llm.words", __name__):
        ship_with_tasks(module)
