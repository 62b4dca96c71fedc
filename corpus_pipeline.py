"""From raw documents to training sequences, stage by stage.

``run(spark, folder)`` reads ``<folder>/documents.parquet`` and ``<folder>/labels.parquet``, applies ``STAGES`` in order and
returns the packed pieces. Each stage's result is written to the shared checkpoint folder before the next one starts, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import language, near_copies, queries, quality, repeats
from storefront.session import new_scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than not; those without text go."""
    scored = quality.score(docs, queries.quality_model(spark, folder))
    return scored.where("quality_score >= 0.5 and text is not null").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are mostly in one known language, learned from the documents' own language marks."""
    labelled = queries.table(spark, folder, "documents")
    found = language.identify(docs, language.train(labelled))
    return found.where(F.col("lang_pred") != language.UNKNOWN).where("lang_score >= 0.5").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles."""
    return near_copies.drop_near_copies(docs, size=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere."""
    cut = repeats.remove_repeats(docs, window=35).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, placed in sequences of 2048 tokens."""
    return queries.packed(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
