"""Audit jobs: bucket balance, key choice, row counts and data quality.

Distribution audits load the five hash-laid tables into a warehouse with the
audited bucket count, read each table's layout back from the catalog, and
count rows per bucket of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.functions.buckets import DEFAULT_BUCKETS
from storefront.jobs.common import loaded_warehouse, shop_frames
from storefront.model import HASHED_TABLES, SPECS
from storefront.operators import audit, quality

HASHED = tuple(s.name for s in HASHED_TABLES)


def _audited(spark: SparkSession, folder: str, buckets: int):
    """Per-bucket counts of the stored tables and their catalog policies."""
    wh = loaded_warehouse(spark, folder, HASHED, label="audit", buckets=buckets)
    layouts = {name: wh.layout(name) for name in HASHED}
    counts = audit.bucket_counts({name: (wh.table(name), layouts[name].key) for name in HASHED}, buckets)
    return counts, {name: layouts[name].describe() for name in HASHED}


def bucket_distribution(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    counts, _ = _audited(spark, folder, buckets)
    return audit.bucket_distribution(counts)


def skew_report(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    counts, policies = _audited(spark, folder, buckets)
    return audit.skew_report(spark, counts, policies, buckets)


def balance_verdict(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS,
                    threshold: float = audit.DEFAULT_THRESHOLD) -> DataFrame:
    counts, _ = _audited(spark, folder, buckets)
    return audit.balance_verdict(counts, buckets, threshold)


def distribution_audit(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS,
                       threshold: float = audit.DEFAULT_THRESHOLD) -> DataFrame:
    counts, policies = _audited(spark, folder, buckets)
    return audit.distribution_audit(spark, counts, policies, buckets, threshold)


def key_profile(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS,
                candidates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Profile candidate keys; by default every BIGINT id column of the five
    hash-laid tables."""
    candidates = candidates or [(s.name, c) for s in HASHED_TABLES for c in s.id_columns]
    names = tuple(dict.fromkeys(t for t, _ in candidates))
    frames = shop_frames(spark, folder, names)
    grouped: dict[str, list[str]] = {}
    for t, c in candidates:
        grouped.setdefault(t, []).append(c)
    return audit.key_profile({t: (frames[t], cols) for t, cols in grouped.items()}, buckets)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audit.table_row_counts(shop_frames(spark, folder))


def sampled_bucket_shares(spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS,
                          fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bucket shares of pageviews from a sample that keeps each row with probability ``fraction``.

    Without a ``seed`` every run draws a new sample.
    """
    pv = shop_frames(spark, folder, ("website_pageviews",))["website_pageviews"]
    return audit.sampled_bucket_shares(pv, "website_session_id", buckets, fraction, seed)


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_check(shop_frames(spark, folder))


def referential_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_orphans(shop_frames(spark, folder))


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(shop_frames(spark, folder, tuple(SPECS)))


def bucket_count_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket balance of each hash-laid table at bucket counts 2 to 1024."""
    frames = shop_frames(spark, folder, HASHED)
    return audit.bucket_count_profile({s.name: (frames[s.name], s.layout.key) for s in HASHED_TABLES})
