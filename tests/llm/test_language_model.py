"""Base scores against plain counting; the model must beat them on held-out texts and be a probability."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from storefront.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def made_up_text(rng):
    """Invented text in one of two made-up languages."""
    a, b = rng.choice([("a", "en"), ("o", "ing")])
    return " ".join(rng.choice([f"The{a}", f"{a}nd", f"{a}{rng.randrange(200)}{b}"]) for _ in range(rng.randrange(1, 80)))


def test_scores(spark):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng)) for i in range(600)] + [(601, None), (602, ""), (603, "same text"), (603, "same text"), (603, "other"), (None, "same text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    training = docs.where("doc_id < 400")
    counts = Counter(w for i, t in rows if i is not None and i < 400 for w in words(t))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((str(i), len(words(t)), sum(w in counts for w in words(t)), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(t)), 6)) for i, t in rows)
    got = lm.score(docs, training).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert {r.train_tokens for r in got} == {n}
    held_out = [r for r in got if r.doc_id and 400 <= r.doc_id < 600]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) * 0.95
    scores = lambda rows: [r.score for r in sorted(rows, key=lambda r: (str(r.doc_id), r.n_tokens, r.base_score))]
    for parts in (1, 16):
        again = docs.repartition(parts)
        assert np.allclose(scores(lm.score(again, again.where("doc_id < 400")).collect()), scores(got), rtol=1e-6)
    assert lm.score(docs.limit(0), training).count() == 0
    assert {r.n_known for r in lm.score(docs, docs.limit(0)).collect()} == {0}


def test_words_of_a_class_depend_on_the_previous_word(spark):
    # Made-up text: 200 words with one ending, each always followed by a partner of its own, which also share an ending.
    rng = random.Random(8)
    pairs = [f"w{i}xx w{i}yy" for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(pairs, k=60))) for i in range(600)], "doc_id long, text string")
    swapped = spark.createDataFrame([(1, " ".join(pairs)), (2, " ".join(f"w{i}xx w{(i + 1) % 200}yy" for i in range(200)))], "doc_id long, text string")
    right, wrong = [r.score for r in lm.score(swapped, docs).orderBy("doc_id").collect()]
    assert right > wrong + 100


def test_probabilities_of_all_words_sum_to_one():
    rng = np.random.default_rng(4)
    texts = pa.array([" ".join(f"w{i}" for i in rng.zipf(1.3, 200) % 6000) for _ in range(300)])
    keys, endings, text = lm.tokens(texts)
    known, first, counts = np.unique(keys, return_index=True, return_counts=True)
    own = np.sort(np.lexsort((known, -counts))[:1000])
    shared = np.setdiff1d(np.arange(len(known)), own)
    mass = np.bincount(endings[first[shared]], weights=counts[shared] + 1, minlength=lm.ENDINGS) + 1
    single = np.append(counts[own] + 1.0, np.full(lm.LEAVES - lm.ENDINGS - len(own), 1e-9))
    model = lm.WordModel(known, counts, len(keys), len(known), known[own], np.arange(lm.LEAVES), np.append(single, mass))
    model = model.arranged(lm.class_order(lm.count_profiles(texts, model).reshape(lm.LEAVES, -1)))
    leaf, context, priors = lm.leaves(model, keys, endings), lm.contexts(keys, text), model.priors()
    before = lm.log_shares(model, priors, context, leaf).sum()
    lm.train_on(model, priors, np.zeros(len(model.weights), np.int64), context, leaf)
    assert lm.log_shares(model, priors, context, leaf).sum() > before
    every = lm.leaves(model, known, endings[first])
    for at in (0, 77, 5000):
        share = 10 ** lm.log_shares(model, priors, np.repeat(context[:, at : at + 1], len(known), 1), every) / model.mass[every]
        unseen = 10 ** lm.log_shares(model, priors, np.repeat(context[:, at : at + 1], lm.ENDINGS, 1), model.leaf[-lm.ENDINGS:]) / model.mass[model.leaf[-lm.ENDINGS:]]
        assert abs(share @ (counts + 1) + unseen.sum() - 1) < 1e-3
