"""Removal of repeated passages against a plain search over all windows."""

import random
import re
from collections import Counter

from storefront.llm.repeats import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, window):
    """For each text, its words and which of them a repeated window covers."""
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        out.append((w, gone))
    return out


def made_up_texts(seed):
    """Invented texts: shared passages, copies, runs of one word, periodic text, odd spaces, empty and null texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "the", "straße", "naïve", "x" * 40]) if rng.random() < 0.5 else f"w{rng.randrange(400)}"
    passages = [[word() for _ in range(rng.randrange(20, 90))] for _ in range(6)]
    texts = [None, "", "   \n\t", "one"]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            kind = rng.random()
            if kind < 0.35:
                p = rng.choice(passages)
                a = rng.randrange(len(p) // 2)
                parts += p[a : a + rng.randrange(10, 90)]
            elif kind < 0.42:
                parts += ["run"] * rng.randrange(20, 60)
            elif kind < 0.5:
                parts += ["tick", "tock", "tack"][: rng.randrange(2, 4)] * rng.randrange(10, 30)
            else:
                parts += [word() for _ in range(rng.randrange(5, 60))]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "  ", "\t"]) for w in parts)[: rng.choice([None, -1])])
    return texts + texts[10:14] + [texts[20]] * 5


def test_equals_plain_search(spark):
    for seed, window in ((1, 35), (2, 35), (3, 20)):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string").repartition(5)
        got = {r.doc_id: r for r in remove_repeats(docs, window).collect()}
        assert len(got) == len(texts)
        for i, (words, gone) in enumerate(plain(texts, window)):
            assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone)), i
            assert got[i].text == (None if texts[i] is None else " ".join(w for w, g in zip(words, gone) if not g)), i


def test_odd_rows(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, passage, 7), (1, passage, 7), (None, "x " + passage, None), (None, None, 3), (5, "clean text", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted((r.doc_id or 0, r.text or "", r.n_words, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(0, "", 0, 0), (0, "x", 41, 40), (1, "", 40, 40), (1, "", 40, 40), (5, "clean text", 2, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
