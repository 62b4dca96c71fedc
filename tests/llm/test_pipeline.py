"""The corpus pipeline over the small sample tables."""

import os

import corpus_pipeline


def test_stages_over_sample_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder)
    packed, sequences, tokens = pieces.selectExpr("count(distinct doc_id)", "count(distinct sequence_id)", "sum(length)").first()
    assert 0.6 * docs.count() < packed < docs.count()
    assert tokens <= 2048 * sequences <= 1.05 * tokens + 2048
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
