"""Distribution audits: how evenly tables spread over buckets.

Every audit starts from per-bucket row counts, a tiny table (tables x buckets
rows) produced by one partially aggregated pass over each table. Skew figures
are then arithmetic on that small table.

- ``skew_pct`` looks only at non-empty buckets and is 0 with fewer than two;
  a table held entirely in one bucket therefore reads 0.
- ``gap_pct`` counts missing buckets as empty, so the same table reads 100 and
  is flagged. Treat the verdict built on ``gap_pct`` as the alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.functions.buckets import DEFAULT_BUCKETS, bucket_id
from storefront.functions.values import threshold_label

DEFAULT_THRESHOLD = 10.0


def bucket_counts(tables: dict[str, tuple[DataFrame, str]], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows per (table_name, bucket_id) for tables given as name -> (frame, key).

    Empty buckets have no row.
    """
    parts = [
        df.groupBy(bucket_id(key, buckets).alias("bucket_id")).agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "bucket_id", "row_count")
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bucket_distribution(counts: DataFrame) -> DataFrame:
    """Each non-empty bucket's rows and percentage of its table (unrounded)."""
    total = F.sum("row_count").over(Window.partitionBy("table_name"))
    return counts.select("table_name", "bucket_id", "row_count",
                         (F.lit(100.0) * F.col("row_count") / total).alias("pct"))


def _spread(counts: DataFrame, buckets: int) -> DataFrame:
    return counts.groupBy("table_name").agg(
        F.sum("row_count").alias("total_rows"),
        F.max("row_count").alias("largest"),
        F.min("row_count").alias("smallest"),
        F.count("*").alias("non_empty"),
    ).withColumn("smallest_all", F.when(F.col("non_empty") < buckets, F.lit(0)).otherwise(F.col("smallest")))


def skew_report(spark: SparkSession, counts: DataFrame, policies: dict[str, str], buckets: int) -> DataFrame:
    """Per table: policy, total rows and the spread of non-empty buckets.

    ``policies`` maps every audited table to its layout as the catalog records
    it; tables with no rows still get a row, with skew 0.
    """
    names = spark.createDataFrame(list(policies.items()), "table_name string, policy string")
    s = _spread(counts, buckets)
    skew = F.when(F.col("non_empty") >= 2,
                  F.lit(100.0) * (F.col("largest") - F.col("smallest")) / F.col("total_rows")).otherwise(F.lit(0.0))
    return (names.join(F.broadcast(s), "table_name", "left")
            .select("table_name", "policy", F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                    F.coalesce(skew, F.lit(0.0)).cast("double").alias("skew_pct")))


def balance_verdict(counts: DataFrame, buckets: int, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per non-empty table: gap between fullest and emptiest of all buckets
    (missing buckets count 0) and 'OK' below ``threshold`` points, else 'SKEW!'."""
    s = _spread(counts, buckets)
    gap = F.lit(100.0) * (F.col("largest") - F.col("smallest_all")) / F.col("total_rows")
    return s.select("table_name", gap.alias("gap_pct")).withColumn("balance", threshold_label("gap_pct", threshold))


def distribution_audit(spark: SparkSession, counts: DataFrame, policies: dict[str, str], buckets: int,
                       threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Size, policy, skew and verdict per non-empty table."""
    skew = skew_report(spark, counts, policies, buckets)
    verdict = balance_verdict(counts, buckets, threshold)
    return (skew.join(verdict, "table_name")
            .select("table_name", "policy", "total_rows", "skew_pct", "gap_pct", "balance"))


def key_profile(tables: dict[str, tuple[DataFrame, list[str]]], buckets: int = DEFAULT_BUCKETS,
                threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Score candidate distribution keys of each table.

    For every (table, column) candidate: distinct non-NULL values, NULL rows,
    the share of rows holding the most frequent value, and the bucket gap and
    verdict if the table were hashed by that column. All candidates of a table
    are profiled in one pass: rows are unpivoted to (column, value) and counted
    with partial aggregation, so a hot value costs one partial row per task.
    """
    frames = []
    for name, (df, cols) in tables.items():
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("v")) for c in cols
        ])).alias("p")).select(F.lit(name).alias("table_name"), "p.column_name", "p.v")
        frames.append(pairs)
    values = frames[0]
    for f in frames[1:]:
        values = values.unionByName(f)
    per_value = values.groupBy("table_name", "column_name", "v").agg(F.count("*").alias("c"))
    keys = ["table_name", "column_name"]
    stats = per_value.groupBy(*keys).agg(
        F.count("v").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.max(F.when(F.col("v").isNotNull(), F.col("c"))).alias("top_rows"),
        F.sum("c").alias("total"),
    )
    per_bucket = (per_value.groupBy(*keys, bucket_id("v", buckets).alias("bucket_id"))
                  .agg(F.sum("c").alias("row_count")))
    spread = per_bucket.groupBy(*keys).agg(
        F.max("row_count").alias("largest"), F.min("row_count").alias("smallest"), F.count("*").alias("non_empty"))
    smallest_all = F.when(F.col("non_empty") < buckets, F.lit(0)).otherwise(F.col("smallest"))
    return (
        stats.join(spread, keys)
        .select(*keys, "distinct_values", "null_rows",
                (F.lit(100.0) * F.coalesce("top_rows", F.lit(0)) / F.col("total")).alias("top_share"),
                (F.lit(100.0) * (F.col("largest") - smallest_all) / F.col("total")).alias("gap_pct"))
        .withColumn("balance", threshold_label("gap_pct", threshold))
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, sorted by table name."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def sampled_bucket_shares(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS, fraction: float = 0.01,
                          seed: int | None = None) -> DataFrame:
    """Estimate each bucket's share of rows from a Bernoulli sample.

    Each row is kept independently with probability ``fraction``; every bucket
    0..n-1 gets a row, with 0 when the sample holds none of it. The standard
    error of a share is at most 50 / sqrt(sample size) points.
    """
    spark = df.sparkSession
    sampled = (df.sample(withReplacement=False, fraction=fraction, seed=seed)
               .groupBy(bucket_id(key, buckets).alias("bucket_id")).agg(F.count("*").alias("sampled_rows")))
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket_id"))
    counted = all_buckets.join(F.broadcast(sampled), "bucket_id", "left").select(
        "bucket_id", F.coalesce("sampled_rows", F.lit(0)).cast("bigint").alias("sampled_rows"))
    size = F.sum("sampled_rows").over(Window.partitionBy())  # n rows: one per bucket
    return counted.select("bucket_id", "sampled_rows",
                          F.when(size > 0, F.lit(100.0) * F.col("sampled_rows") / size)
                          .alias("pct_estimate"))


def _bucket_counts_sql(tables: list[tuple[str, str]], buckets: int) -> str:
    from storefront.functions.buckets import bucket_id_sql

    parts = [
        f"SELECT '{t}' AS table_name, bucket_id, COUNT(*) AS row_count FROM ({bucket_id_sql(t, k, buckets)}) GROUP BY bucket_id"
        for t, k in tables
    ]
    return " UNION ALL ".join(parts)


# Hash-laid shop tables and their keys, as the reference queries below audit them.
AUDITED_KEYS = [
    ("website_sessions", "website_session_id"), ("website_pageviews", "website_session_id"),
    ("shop_orders", "website_session_id"), ("order_items", "order_id"), ("order_item_refunds", "order_id"),
]

BUCKET_DISTRIBUTION_SQL = f"""
WITH c AS ({_bucket_counts_sql(AUDITED_KEYS, DEFAULT_BUCKETS)})
SELECT table_name, bucket_id, CAST(row_count AS BIGINT) AS row_count,
       100.0 * row_count / SUM(row_count) OVER (PARTITION BY table_name) AS pct FROM c"""

_SPREAD_SQL = f"""
WITH c AS ({_bucket_counts_sql(AUDITED_KEYS, DEFAULT_BUCKETS)}),
s AS (SELECT table_name, SUM(row_count) AS total_rows, MAX(row_count) AS largest, MIN(row_count) AS smallest,
             COUNT(*) AS non_empty FROM c GROUP BY table_name),
v AS (SELECT *, CASE WHEN non_empty >= 2 THEN 100.0 * (largest - smallest) / total_rows ELSE 0.0 END AS skew_pct,
             100.0 * (largest - CASE WHEN non_empty < {DEFAULT_BUCKETS} THEN 0 ELSE smallest END) / total_rows AS gap_pct
      FROM s)"""

SKEW_REPORT_SQL = _SPREAD_SQL + """
SELECT table_name, 'hash(' || CASE WHEN table_name IN ('order_items', 'order_item_refunds') THEN 'order_id'
       ELSE 'website_session_id' END || ')' AS policy, CAST(total_rows AS BIGINT) AS total_rows, skew_pct FROM v"""

BALANCE_VERDICT_SQL = _SPREAD_SQL + """
SELECT table_name, gap_pct, CASE WHEN gap_pct < 10 THEN 'OK' ELSE 'SKEW!' END AS balance FROM v"""

DISTRIBUTION_AUDIT_SQL = _SPREAD_SQL + """
SELECT table_name, 'hash(' || CASE WHEN table_name IN ('order_items', 'order_item_refunds') THEN 'order_id'
       ELSE 'website_session_id' END || ')' AS policy, CAST(total_rows AS BIGINT) AS total_rows, skew_pct, gap_pct,
       CASE WHEN gap_pct < 10 THEN 'OK' ELSE 'SKEW!' END AS balance FROM v"""

TABLE_ROW_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'order_item_refunds' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM order_item_refunds UNION ALL
  SELECT 'order_items', COUNT(*) FROM order_items UNION ALL
  SELECT 'products', COUNT(*) FROM products UNION ALL
  SELECT 'shop_orders', COUNT(*) FROM shop_orders UNION ALL
  SELECT 'website_pageviews', COUNT(*) FROM website_pageviews UNION ALL
  SELECT 'website_sessions', COUNT(*) FROM website_sessions) ORDER BY table_name"""


def _key_profile_sql(candidates: list[tuple[str, str]], buckets: int) -> str:
    from storefront.functions.buckets import bucket_id_sql

    parts = []
    for t, c in candidates:
        per_value = f"(SELECT {c} AS v, COUNT(*) AS n FROM {t} GROUP BY 1)"
        per_bucket = (f"(SELECT bucket_id, SUM(n) AS n FROM ({bucket_id_sql(per_value, 'v', buckets)}) "
                      f"GROUP BY bucket_id)")
        parts.append(f"""
SELECT '{t}' AS table_name, '{c}' AS column_name,
  (SELECT CAST(COUNT(v) AS BIGINT) FROM {per_value}) AS distinct_values,
  (SELECT CAST(COALESCE(SUM(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) FROM {per_value}) AS null_rows,
  (SELECT 100.0 * COALESCE(MAX(n) FILTER (WHERE v IS NOT NULL), 0) / SUM(n) FROM {per_value}) AS top_share,
  (SELECT 100.0 * (MAX(n) - CASE WHEN COUNT(*) < {buckets} THEN 0 ELSE MIN(n) END) / SUM(n) FROM {per_bucket}) AS gap_pct""")
    body = " UNION ALL ".join(parts)
    return f"SELECT *, CASE WHEN gap_pct < 10 THEN 'OK' ELSE 'SKEW!' END AS balance FROM ({body})"


def _default_candidates() -> list[tuple[str, str]]:
    from storefront.model import HASHED_TABLES

    return [(s.name, c) for s in HASHED_TABLES for c in s.id_columns]


KEY_PROFILE_SQL = _key_profile_sql(_default_candidates(), DEFAULT_BUCKETS)


# Bucket counts the profile tries: powers of two up to 1024.
CANDIDATE_BUCKETS = tuple(2**i for i in range(1, 11))


def bucket_count_profile(tables: dict[str, tuple[DataFrame, str]], candidates: tuple[int, ...] = CANDIDATE_BUCKETS,
                         threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """For each table and candidate bucket count: the fullest and emptiest
    bucket (missing buckets count 0), their gap in points of the table, and
    the verdict.

    Every candidate divides the largest one, so a row's bucket under any
    candidate follows from its bucket under the largest: rows are counted per
    bucket of the largest candidate only (at most that many groups per table,
    aggregated before any shuffle), and those counts are folded into each
    candidate. A key holding a large share of the rows keeps the gap high at
    every bucket count, which tells that another key or a split is needed.
    """
    base = max(candidates)
    if any(base % n for n in candidates):
        raise ValueError("every candidate bucket count must divide the largest")
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(bucket_id(key, base).alias("h")).agg(F.count("*").alias("c"))
        parts.append(per_key.select(F.lit(name).alias("table_name"), "h", "c"))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    placed = keys.select("table_name", "h", "c",
                         F.explode(F.array(*[F.lit(int(n)) for n in candidates])).alias("buckets"))
    per_bucket = (placed.groupBy("table_name", "buckets", F.pmod(F.col("h"), F.col("buckets")).alias("bucket_id"))
                  .agg(F.sum("c").alias("rows")))
    spread = per_bucket.groupBy("table_name", "buckets").agg(
        F.sum("rows").alias("total"), F.max("rows").alias("largest_rows"),
        F.min("rows").alias("smallest"), F.count("*").alias("non_empty"))
    smallest = F.when(F.col("non_empty") < F.col("buckets"), F.lit(0)).otherwise(F.col("smallest"))
    return (spread.select("table_name", F.col("buckets").cast("int").alias("buckets"),
                          F.col("largest_rows").cast("bigint").alias("largest_rows"),
                          smallest.cast("bigint").alias("smallest_rows"),
                          (F.lit(100.0) * (F.col("largest_rows") - smallest) / F.col("total")).alias("gap_pct"))
            .withColumn("balance", threshold_label("gap_pct", threshold)))


def _bucket_count_profile_sql(tables: list[tuple[str, str]], candidates: tuple[int, ...]) -> str:
    from storefront.functions.buckets import hash_sql

    keys = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, key_hash, COUNT(*) AS c FROM ({hash_sql(t, k)}) GROUP BY key_hash"
        for t, k in tables)
    values = ", ".join(f"({n})" for n in candidates)
    return f"""
WITH k AS ({keys}),
n(buckets) AS (VALUES {values}),
b AS (SELECT table_name, buckets, ((key_hash % buckets) + buckets) % buckets AS bucket_id, SUM(c) AS rows
      FROM k, n GROUP BY 1, 2, 3),
s AS (SELECT table_name, buckets, SUM(rows) AS total, MAX(rows) AS largest, MIN(rows) AS smallest,
             COUNT(*) AS non_empty FROM b GROUP BY 1, 2)
SELECT table_name, CAST(buckets AS INTEGER) AS buckets, CAST(largest AS BIGINT) AS largest_rows,
       CAST(CASE WHEN non_empty < buckets THEN 0 ELSE smallest END AS BIGINT) AS smallest_rows,
       100.0 * (largest - CASE WHEN non_empty < buckets THEN 0 ELSE smallest END) / total AS gap_pct,
       CASE WHEN 100.0 * (largest - CASE WHEN non_empty < buckets THEN 0 ELSE smallest END) / total < 10
            THEN 'OK' ELSE 'SKEW!' END AS balance
FROM s"""


BUCKET_COUNT_PROFILE_SQL = _bucket_count_profile_sql(AUDITED_KEYS, CANDIDATE_BUCKETS)
