"""Groups of near copies against a comparison of all pairs."""

import random
import re

import numpy as np

from storefront.llm.near_copies import drop_near_copies, families, linked, meetings, members, near_copies, possible_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain(texts, size, percent):
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return [len(s) for s in sets], root


def made_up_texts(seed):
    """Invented texts: chains of small edits, exact copies in other case and spacing, shared lines, very short texts."""
    rng = random.Random(seed)
    line = " ".join(f"common{i}" for i in range(30))
    texts = [None, "", " \n", "One", "one", "one two", "one  TWO", "É one", "é one"]
    for _ in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(8, 150))]
        if rng.random() < 0.5:
            words += line.split()
        for _ in range(rng.randrange(1, 14)):
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
            for _ in range(rng.randrange(0, 3)):
                words[rng.randrange(len(words))] = f"e{rng.randrange(3000)}"
    return texts + [t.upper() for t in texts[20:24]]


def test_equals_comparison_of_all_pairs(spark):
    for seed, size, percent in ((1, 3, 90), (2, 3, 90), (3, 5, 80)):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
        sizes, root = plain(texts, size, percent)
        assert len(set(root)) < len(texts) - 20
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, size, percent).collect()}
        assert got == {i: (sizes[i], root[i]) for i in range(len(texts))}


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [(4, long, None), (3, long + " more", 1), (3, long + " more", 1), (None, long, 2), (7, None, 3), (7, None, 3), (9, "alone", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_key int")
    got = sorted((r.doc_id, r.text, r.set_key) for r in drop_near_copies(docs).collect())
    assert got == [(3, long + " more", 1), (7, None, 3), (7, None, 3), (9, "alone", 4)]
    assert drop_near_copies(docs.limit(0)).count() == 0 and near_copies(docs.limit(0)).count() == 0


def test_links_of_very_long_texts_are_exact():
    shared = 176_607  # exactly 90 % of a union of 196,230
    for common, root in ((shared, [0, 0]), (shared - 1, [0, 1])):
        sets = [np.arange(common + 9_000), np.append(np.arange(common), np.arange(200_000, 210_623))]
        n = np.array([len(x) for x in sets])
        assert linked(np.concatenate(sets), np.repeat([0, 1], n), n, 90).tolist() == root


def test_texts_that_only_share_passages_are_no_family(spark):
    # Invented texts in a ring: each shares one half with the text before it and the other half with the next one.
    half = [" ".join(f"p{i}w{k}" for k in range(60)) for i in range(40)]
    texts = [f"{half[i]} {half[(i + 1) % 40]}" for i in range(40)]
    texts += [texts[0] + " more", texts[7] + " more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    possible = possible_sets(docs, 3, 90)
    assert possible.count() == 42
    sizes = families(members(docs, possible, 3), 90).groupBy("family").count().collect()
    assert [r["count"] for r in sizes] == [2, 2]
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == {i: {40: 0, 41: 7}.get(i, i) for i in range(42)}


def test_sets_at_a_frequent_shingle_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("storefront.llm.near_copies.BLOCK", 8)
    test_equals_comparison_of_all_pairs(spark)


def test_sets_that_meet_often_are_listed_once(spark):
    rows = [(key, shingle, 0, 0) for shingle in range(40) for key in (7, 3)] + [(key, 50, 0, 0) for key in (3, 7, 9)] + [(9, 60, 0, 0)]
    met = meetings(spark.createDataFrame(rows, "set_key long, shingle long, block long, other long")).collect()
    groups = {m.meeting: sorted(r.set_key for r in met if r.meeting == m.meeting) for m in met}
    assert sorted(groups.values()) == [[3, 7], [3, 7, 9]]
