"""Groups, links and counts against a plain comparison of all byte ranges."""

import ctypes
import gc
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from storefront.llm.alignment import Aligner, align, align_and_count

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_alignment(text, a, b, byte_of):
    """Ids of both sides, groups as text, and linked id pairs; None for texts that a tokenizer changes."""
    whole = (" " + text).encode()
    left = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(p[3:5], 16)]) if b.IsByte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.IdToPiece(i)]]
    if not text or b"".join(t for _, t in left) != whole or b"".join(t for _, t in right) != whole:
        return [], [], "", []
    spans = []
    for side in (left, right):
        at, own = 0, []
        for i, t in side:
            own.append((i, at, at + len(t)))
            at += len(t)
        spans.append(own)
    cuts = sorted({z for *_, z in spans[0]} & {z for *_, z in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, z in own if low < z <= high) for own in spans) for low, high in zip([0, *cuts], cuts)]
    return left, right, ";".join(groups), [(i, j) for i, p, q in spans[0] for j, r, s in spans[1] if p < s and r < q]


def test_documents(spark):
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(x): x for x in printable} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in printable)}
    rng = random.Random(4)
    parts = ["the ", ";\r\n", "x\r", ")\r ", "², ", "tokenizers", " überall", "東京", "🙂", "𓀀", "\n\n", "  ", "don't", "1234", "\t", "<s>", "<|endoftext|>", "é", ".", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(150)] + [None, "", " ", "a▁b", "\r\n", "x" * 3000, "𓀀𓀁", "ﬁ ½ é"]
    rows = [(i % 90 or None, t, 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:4], "doc_id long, text string, n_a int").repartition(4)
    plain = {t: plain_alignment(t or "", a, b, byte_of) for t in texts}
    counts = Counter(link for _, t, _ in rows + rows[:4] for link in plain[t][3])
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    got = align(docs, A, B)
    for r in got.collect():
        left, right, groups, links = plain[r.text]
        assert (r.n_a, r.n_b, r.groups, r.n_groups) == (len(left), len(right), groups, groups.count(";") + bool(groups))
        assert sorted(np.frombuffer(r.links, np.int64).tolist()) == sorted(i << 32 | j for i, j in links)
    counted = align_and_count(docs.withColumn("source", docs.text), A, B, lambda groups: groups[::-1])
    for r in counted.collect():
        links = plain[r.source][3]
        assert r.groups == plain[r.source][2][::-1]
        assert (r.n_links, r.n_best, r.count_sum) == (len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
    assert len(got.collect()) == counted.count() == len(rows) + 4
    assert align_and_count(docs.limit(0), A, B).count() == 0


def test_memory_returns_with_each_aligner():
    files = Path(A).read_bytes(), Path(B).read_bytes()
    words = [f"{random.Random(i).getrandbits(60):x}" for i in range(60_000)]
    held = []
    for _ in range(5):
        Aligner(*files).learn(words)
        gc.collect()
        ctypes.CDLL(None).malloc_trim(0)  # else what is freed still counts
        held.append(int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6)
    assert held[-1] - held[1] < 30, held
