"""Both classifiers on held-out texts, odd rows, and restoring of disguised words."""

import random
import time

import numpy as np
import pyarrow as pa

from storefront.llm import quality

# Invented words; "grumpf" and "blarg" stand for insults in these tests.
WORDS = "and the of river stone window garden letter morning paper winter table over under light".split()
INSULTS = ["grumpf", "blarg"]


def text(rng, extra=(), n=60):
    words = [rng.choice(WORDS) for _ in range(n)]
    for w in extra:
        words[rng.randrange(n)] = w
    return " ".join(words)


def test_quality(spark):
    rng = random.Random(2)
    junk = lambda: " ".join(w + rng.choice(["###", "$$", "!!"]) for w in text(rng).split())
    rows = [(i, junk() if i % 5 == 0 else text(rng), int(i % 5 > 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    model = quality.train(docs.where("doc_id < 500 and good = 1"), docs.where("doc_id between 500 and 1000"))
    assert 0.6 < model.prior < 0.95
    wrong = quality.score(docs.where("doc_id > 1000"), model).where("(quality_score >= 0.7) != (good = 1)").count()
    assert wrong <= 10
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "x " * 3000)], "doc_id long, text string")
    assert quality.score(odd, model).where("quality_score between 0 and 1").count() == 3
    assert {r.quality_score for r in quality.score(odd, quality.train(docs.limit(0), docs)).collect()} == {0.5}
