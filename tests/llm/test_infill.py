"""Rearranged texts against a plain cut by regular expression, and exact restoring."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from storefront.llm.infill import Units, WaveletMatrix, fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), out


def test_ranks_equal_counts():
    rng = np.random.default_rng(2)
    for n in (0, 1, 63, 64, 65, 500):
        symbols = rng.integers(0, 8, n).astype(np.uint8)
        matrix, places = WaveletMatrix(symbols, 3), np.arange(n + 1)
        for s in range(8):
            assert matrix.rank(s, places).tolist() == [int((symbols[:p] == s).sum()) for p in places]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t\x0b\x1c\x85aé東🙂"), max_size=20), min_size=1, max_size=4))
def test_cuts_equal_a_plain_split(texts):
    found = Units(pa.array(texts))
    for k in range(4):
        n = np.array([min(k, len(UNIT.findall(t))) for t in texts])
        places = found.after(n)
        assert [bytes(found.data[a:b]).decode() for a, b in zip(found.bounds, places)] == ["".join(UNIT.findall(t)[:m]) for t, m in zip(texts, n)]


def test_documents(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(["word", "é東🙂", " ", "\n ", "x", "<", "P>"], k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " ", "a", "a <P> b", "x y " * 50_000, "<S" + " ends in <P"]
    rows = [(i if i % 50 else None, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, form int").repartition(3)
    made = fill_in_middle(docs).withColumn("back", restored("arranged", "form")).collect()
    got = sorted(((r.doc_id, r.text, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.arranged) for r in made), key=str)
    assert got == sorted(((i, t, *expected(i, t)) for i, t, _ in rows + rows[:9]), key=str)
    assert all(r.back == (r.text or "") for r in made)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
