"""Language identification: held-out accuracy, spans of mixed text, and decoding against all labellings."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from storefront.llm.language import best_labels, identify, train

# Invented texts: words of each made-up language come from its own syllables.
SYLLABLES = {"aa": "ka ti mo ru", "bb": "sch ein ung keit", "cc": "eau oui tion ç", "ru": "при вет как да"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(n))


def test_best_labels_equal_search():
    rng = np.random.default_rng(1)
    for _ in range(20):
        counts = rng.integers(0, 6, 4)
        first = np.append(0, np.cumsum(counts))
        scores = rng.normal(size=(first[-1], 3)).astype(np.float32)
        labels = best_labels(scores, first, 0.7)
        value = lambda s, path: sum(s[i, x] for i, x in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
        for a, b in zip(first, first[1:]):
            assert value(scores[a:b], labels[a:b]) >= max(value(scores[a:b], p) for p in itertools.product(range(3), repeat=b - a)) - 1e-5


def test_held_out_and_mixed_texts(spark):
    rng = random.Random(4)
    rows = [(i, text(rng, lang, rng.randrange(1, 60)), lang) for i in range(400) for lang in [rng.choice(list(SYLLABLES))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(docs.where("doc_id < 250"))
    assert identify(docs.where("doc_id >= 250"), model).where("lang != lang_pred").count() <= 2
    mixed = [(1, text(rng, "aa", 30) + "\n" + text(rng, "ru", 20), 9), (2, None, 9), (3, " 12 ?!", 9), (3, "", None), (4, "", 9), (5, "東", 9)]
    got = [r.asDict() for r in identify(spark.createDataFrame(mixed, "doc_id long, text string, lang_score int"), model).orderBy("doc_id").collect()]
    assert [(s.first_word, s.words, s.lang) for s in got[0]["lang_spans"]] == [(0, 30, "aa"), (30, 20, "ru")]
    assert [(r["lang_pred"], r["lang_score"], r["lang_spans"]) for r in got[1:5]] == [("und", 0.0, [])] * 4
    assert identify(docs.limit(0), model).count() == 0
    empty = train(docs.where(F.lit(False)))
    assert {r.lang_pred for r in identify(docs, empty).select("lang_pred").collect()} == {"und"}


def test_two_hundred_languages(spark):
    # Made-up languages, each with one word of its own.
    words = ["".join(p) for p in itertools.islice(itertools.product("bdfgklmn", "aeiou", "prstvz", "aeiou"), 0, 1200, 6)]
    docs = spark.createDataFrame([(f"{w} " * 40, f"x{i:03d}") for i, w in enumerate(words)], "text string, lang string")
    assert identify(docs, train(docs)).where("lang != lang_pred").count() == 0
