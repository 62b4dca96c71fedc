"""Packing: each token in exactly one piece, sequences without gaps, little padding, ids equal to the library's."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from storefront.llm.byte_bpe import read_vocabulary
from storefront.llm.packing import cutting_patterns, pack_documents
from storefront.llm.queries import token_sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_patterns_meet_demand():
    rng = np.random.default_rng(5)
    for most in (2, 3, 10, 400, 100_000):
        widths = np.sort(rng.choice(np.arange(1, 65), 20, replace=False))
        demand = rng.integers(1, most, 20)
        patterns = cutting_patterns(widths, demand, 64)
        assert all(p @ widths <= 64 for p, _ in patterns)
        assert (sum(p * times for p, times in patterns) == demand).all()
        assert sum(times for _, times in patterns) <= 1.03 * demand @ widths / 64 + (2 * demand[widths > 32]).sum() / 2 + 20
    assert cutting_patterns(np.zeros(0, int), np.zeros(0, int), 64) == []


def test_every_token_in_one_piece(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeth", k=rng.randrange(1, 9)))
    texts = [None, "", "a <|endoftext|>b", "same words here"] + [" ".join(word() for _ in range(int(2 ** rng.uniform(0, 12)))) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "same words here"), (None, "no id"), (5, "another text with an id used before")]
    library = Tokenizer.from_file(FILE)
    expected = defaultdict(list)
    for doc, text in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for at in range(0, len(ids), 2048):
            expected[doc].append((at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes()), len(ids)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    pieces = pack_documents(docs, read_vocabulary(FILE)).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        got[p.doc_id].append((p.start, p.length, p.ids_crc32, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
    for own in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(own)]).tolist()]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) * 2048 < 1.05 * sum(p.length for p in pieces) + 2048
    assert pack_documents(docs.limit(0), read_vocabulary(FILE)).count() == 0


def test_short_documents_fill_sequences(spark):
    vocabulary = read_vocabulary(FILE)
    for words in (0, 16, 32, 64):
        docs = spark.range(3000).selectExpr("id as doc_id", f"repeat(' the', {words}) as text")
        pieces = pack_documents(docs, vocabulary).groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
        assert pieces.sum() == 3000 * (words + 1) and pieces.max() <= 2048
        assert pieces.sum() >= 0.95 * 2048 * (len(pieces) - 1)


def test_long_texts_are_read_a_few_at_a_time(spark, tmp_path):
    spark.range(3).selectExpr("id AS doc_id", "repeat('word ', 20000) AS text").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_sequences(spark, str(tmp_path)).count() == 3 * -(-(100_000 // 5 + 1) // 2048)
    assert int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")) * 100_000 < 32_000_000
