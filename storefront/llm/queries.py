"""Each corpus operator over a folder of ``<table>.parquet`` tables, with the settings for production."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import (alignment, byte_bpe, infill, language, language_model, near_copies, near_vectors, nearest, packing, quality,
                            repeats, suffixes)


# Texts reach Python in batches of about this size; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20
# Rows that the Parquet reader decodes at once: thousands of long texts would be arrays of tens of megabytes in the heap.
READ_ROWS = 256


def bound_batches(spark: SparkSession) -> None:
    """Keep the memory of executors and their Python workers small, however long the documents are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", READ_ROWS)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their 3-word shingles."""
    return near_copies.near_copies(table(spark, folder, "documents"), size=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere, as a digest."""
    kept = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def packed(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``docs`` packed into sequences of 2048 tokens. ``tokenizers``: the folder of tokenizer files (default: TOKENIZER_DIR)."""
    bound_batches(docs.sparkSession)
    vocabulary = byte_bpe.read_vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = packing.pack_documents(docs, vocabulary, end_id=1, length=2048)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks).select("doc_id", "ids")
    coded = byte_bpe.decode(ids, ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def fold(share: int) -> Column:
    """The fold (0 to ``share`` - 1) of a document, by the CRC-32 of its id as text; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % share, F.lit(0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two folds of three."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(3) == 1)
    model = language.train(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, quality, toxic`` of labelled documents outside the held-out fold."""
    return table(spark, folder, "labels").where(fold(4) != 2).select("doc_id", "quality", "toxic")


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    labels = training_labels(spark, folder).where("quality = 1").select("doc_id")
    trusted = table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id")
    return quality.train(trusted, table(spark, folder, "documents").where(fold(4) != 2))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from good documents of three folds and unlabelled ones; 0.7 and more counts as good."""
    docs = table(spark, folder, "documents").select("doc_id", (fold(4) == 2).alias("held_out"), "text")
    scored = quality.score(docs, quality_model(spark, folder))
    return scored.select("doc_id", "held_out", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of every document under language models learned from six folds of seven."""
    docs = table(spark, folder, "documents")
    scores = language_model.score(docs, docs.where(fold(7) != 2))
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"), threshold=0.98)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest.nearest(table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests of the new text and of the one restored from it."""
    made = infill.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"), seed=42, percent=50, spm_percent=80)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", digest(F.col("arranged")).alias("output_sha256"),
                       digest(infill.restored("arranged", "form")).alias("restored_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual these meetings are in the corpus."""
    path = tokenizers or os.environ["TOKENIZER_DIR"]
    counted = alignment.align_and_count(table(spark, folder, "documents").select("doc_id", "text"), os.path.join(path, "byte_bpe_50k.json"),
                                        os.path.join(path, "piece_bpe_32k.model"), lambda groups: groups and sha256(groups.encode()).hexdigest())
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere, as a digest."""
    kept = suffixes.remove_repeated_bytes(table(spark, folder, "documents").select("doc_id", "text"), window=200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
