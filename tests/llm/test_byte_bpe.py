"""Encoding against the tiktoken library, and exact round trips."""

import os
import random

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from storefront.llm import byte_bpe

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
REFERENCE = tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
ENCODE = byte_bpe.by_parts(byte_bpe.part_encoder(byte_bpe.Merges(RANKS)))


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t\x0b\x1c\x85 'stremdl019é東")), max_size=60))
def test_ids_equal_the_reference(text):
    assert np.frombuffer(ENCODE([text])[0], "<u4").tolist() == REFERENCE.encode_ordinary(text)


def test_documents(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a" * 5000, "ab" * 3000 + "  \n\n x", "don't  we'll\r\n\r\nI've", "<|endoftext|>", "Ünïcödé 東京 🙂🙂"]
    texts += [" ".join("".join(rng.choices("abcdeth", k=rng.randrange(1, 14))) for _ in range(300)) for _ in range(20)]
    docs = spark.createDataFrame([(i % 25, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    rows = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == REFERENCE.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode(docs.limit(0), RANKS).count() == 0


def test_forgotten_parts_are_encoded_again():
    asked = []
    known = byte_bpe.Remembered(lambda keys: asked.extend(keys) or [k.encode() for k in keys], 2)
    for keys in ("abc", "ad", "ef", "gh", "a", "b"):
        found = known.values(set(keys))
        assert all(found[k] == k.encode() for k in keys)
    assert sorted(asked) == sorted("abcdefgh" + "b") and len(known.recent) + len(known.older) <= 8
