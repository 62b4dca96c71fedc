"""Removed bytes against a count of every string, for several window lengths."""

import random
from collections import Counter

import pytest

from storefront.llm import suffixes


def expected(texts, window):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if counts[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        spans = sum(bool(g) and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone) if not g)))
    return out


def texts(rng):
    """Made-up texts: random words, shared passages of many lengths, copies, repetition and odd cases."""
    words = lambda n: " ".join("".join(rng.choices("abcdefgé東", k=rng.randrange(1, 9))) for _ in range(n))
    passages = [words(rng.randrange(5, 60)) for _ in range(12)]
    line = "a line that very many documents hold in the middle of other text, as it is"
    out = [words(rng.randrange(40)) + rng.choice(passages)[rng.randrange(9) :] + words(rng.randrange(30)) for _ in range(80)]
    out += [words(30) + line + words(30) for _ in range(120)]
    return out + out[:5] * 4 + [None, "", "a", "ab" * 400, "b" * 700, "é" * 100, "é" * 99 + "x", words(2000) + passages[0]]


@pytest.mark.parametrize("window", [32, 50, 200])
def test_documents(spark, window):
    made = texts(random.Random(window))
    rows = [(i if i % 40 else None, t, "x", 5) for i, t in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, gram int").repartition(5)
    got = suffixes.remove_repeated_bytes(docs, window).collect()
    assert sorted((str(r.doc_id), r.gram, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == \
        sorted((str(i), 5, *n) for (i, *_), n in zip(rows, expected(made, window)))
    assert suffixes.remove_repeated_bytes(docs.limit(0), window).count() == 0


def test_common_grams_do_not_change_the_result(spark, monkeypatch):
    made = texts(random.Random(1))
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(3)
    removed = lambda: sorted((r.doc_id, r.n_removed) for r in suffixes.remove_repeated_bytes(docs, 60).collect())
    monkeypatch.setattr(suffixes, "COMMON", 2)
    few = removed()
    assert len(suffixes.common_grams(docs)) > 100
    monkeypatch.setattr(suffixes, "COMMON", 10**9)
    assert removed() == few == [(i, n[1]) for i, n in enumerate(expected(made, 60))]
