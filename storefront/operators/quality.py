"""Data quality checks: staging constraints, orphans, repeated keys, exact copies.

Each check is one aggregation per table, keyed so that partial aggregation runs
before the shuffle; results are small tables of counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.model import SPECS, TableSpec

MONEY_LIMIT = 10**8


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rules_for(spec: TableSpec) -> list[str]:
    """Staging rules that apply to a table's columns, in report order."""
    rules = ["null_key", "duplicate_key"]
    if spec.max_length:
        rules.append("length")
    if spec.money:
        rules.append("money_range")
    if spec.flags:
        rules.append("flag_digits")
    return rules


def rule_flags(spec: TableSpec) -> dict[str, F.Column]:
    """Per-row 0/1 flags for the value rules (NULL values break none of them)."""
    flags = {}
    if spec.max_length:
        over = [F.char_length(F.col(c)) > F.lit(n) for c, n in spec.max_length.items()]
        flags["length"] = F.coalesce(F.greatest(*[o.cast("int") for o in over]) if len(over) > 1
                                     else over[0].cast("int"), F.lit(0))
    if spec.money:
        over = [F.abs(F.col(c)) >= F.lit(MONEY_LIMIT) for c in spec.money]
        flags["money_range"] = F.coalesce(F.greatest(*[o.cast("int") for o in over]) if len(over) > 1
                                          else over[0].cast("int"), F.lit(0))
    if spec.flags:
        bad = [(F.col(c) < -9) | (F.col(c) > 9) for c in spec.flags]
        flags["flag_digits"] = F.coalesce(F.greatest(*[b.cast("int") for b in bad]) if len(bad) > 1
                                          else bad[0].cast("int"), F.lit(0))
    return flags


def constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows per staging rule that a constrained staging table would reject.

    One pass: rows are grouped by key with the value-rule flags summed, then the
    per-key counts are folded into one row per rule. A key held by several rows
    makes every one of them a ``duplicate_key`` violation.
    """
    key = F.col(spec.key)
    flags = rule_flags(spec)
    per_key = df.groupBy(key.alias("k")).agg(
        F.count("*").alias("n"), *[F.sum(expr).alias(rule) for rule, expr in flags.items()])
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .alias("duplicate_key"),
        *[F.coalesce(F.sum(rule), F.lit(0)).alias(rule) for rule in flags],
    )
    rules = rules_for(spec)
    stacked = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
                                  for r in rules]))
    return totals.select(stacked.alias("r")).select(F.lit(spec.name).alias("table_name"), "r.rule", "r.violations")


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and staging rule, zero counts included."""
    return _union([constraint_violations(df, SPECS[name]) for name, df in tables.items()])


# Relations of the shop schema: name, child table, child columns, parent table, parent columns.
RELATIONS = [
    ("pageviews_sessions", "website_pageviews", ["website_session_id"], "website_sessions", ["website_session_id"]),
    ("orders_sessions", "shop_orders", ["website_session_id"], "website_sessions", ["website_session_id"]),
    ("items_orders", "order_items", ["order_id"], "shop_orders", ["order_id"]),
    ("items_products", "order_items", ["product_id"], "products", ["product_id"]),
    ("orders_products", "shop_orders", ["primary_product_id"], "products", ["product_id"]),
    ("refunds_items", "order_item_refunds", ["order_item_id"], "order_items", ["order_item_id"]),
    ("refunds_item_order", "order_item_refunds", ["order_item_id", "order_id"], "order_items",
     ["order_item_id", "order_id"]),
]

# Rows whose keys one task compares in memory.
KEYS_PER_TASK = 1_000_000


def _any_null(names: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])


def orphans(child: DataFrame, child_cols: list[str], parent: DataFrame, parent_cols: list[str], rows: int) -> DataFrame:
    """child_rows, null_refs and orphan_rows of one child -> parent reference; ``rows`` is about how many rows both have.

    References and parent keys meet in one aggregation by key, so a hot key takes no more memory than any other. The
    number of partitions follows from ``rows``: ids compress so well that partitions merged by their size in bytes
    would hold tens of millions of them. There are two at least, since one task takes all relations of a single partition.
    """
    keys = [f"_k{i}" for i in range(len(child_cols))]
    refs = child.select(*[F.col(c).cast("bigint").alias(k) for c, k in zip(child_cols, keys)], F.lit(1).alias("_refs"))
    parent_keys = (parent.select(*[F.col(p).cast("bigint").alias(k) for p, k in zip(parent_cols, keys)], F.lit(0).alias("_refs"))
                   .where(~_any_null(keys)))
    per_key = (refs.unionByName(parent_keys).repartition(rows // KEYS_PER_TASK + 2, *keys)
               .groupBy(*keys).agg(F.sum("_refs").alias("_refs"), F.min("_refs").alias("_least")))
    has_null = _any_null(keys)
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    return per_key.agg(
        total(F.col("_refs")).alias("child_rows"),
        total(F.when(has_null, F.col("_refs"))).alias("null_refs"),
        total(F.when(~has_null & (F.col("_least") == 1), F.col("_refs"))).alias("orphan_rows"),
    )


def referential_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per relation of the shop schema."""
    rows = {name: tables[name].count() for name in {t for _, c, _, p, _ in RELATIONS for t in (c, p)}}
    return _union([
        orphans(tables[c], ccols, tables[p], pcols, rows[c] + rows[p]).select(F.lit(name).alias("relation"), "*")
        for name, c, ccols, p, pcols in RELATIONS
    ])


def duplicate_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct keys, keys repeated as exact copies, keys with differing
    rows, and rows beyond the distinct ones, for a table keyed by its first column."""
    key = df.columns[0]
    variants = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    per_key = variants.groupBy(key).agg(F.count("*").alias("variants"), F.sum("copies").alias("rows"))
    return per_key.agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(key).alias("distinct_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("variants") == 1) & (F.col("rows") > 1), 1))
        .alias("exact_repeat_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("variants") > 1), 1)).alias("conflicting_keys"),
        (F.sum("rows") - F.sum("variants")).cast("bigint").alias("extra_rows"),
    ).select(F.lit(table_name).alias("table_name"), "*").fillna(0, subset=["rows", "extra_rows"])


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_keys(df, name) for name, df in tables.items()])


def dedup_exact_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal, text compares exactly."""
    return df.distinct()


def _constraint_sql(spec: TableSpec) -> str:
    cases = {}
    if spec.max_length:
        cases["length"] = " OR ".join(f"length({c}) > {n}" for c, n in spec.max_length.items())
    if spec.money:
        cases["money_range"] = " OR ".join(f"abs({c}) >= {MONEY_LIMIT}" for c in spec.money)
    if spec.flags:
        cases["flag_digits"] = " OR ".join(f"({c} < -9 OR {c} > 9)" for c in spec.flags)
    k = spec.key
    rows = [
        f"SELECT '{spec.name}' AS table_name, 'null_key' AS rule, CAST(COUNT(*) FILTER (WHERE {k} IS NULL) AS BIGINT) AS violations FROM {spec.name}",
        f"SELECT '{spec.name}', 'duplicate_key', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM "
        f"(SELECT {k}, COUNT(*) AS n FROM {spec.name} WHERE {k} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)",
    ]
    for rule, cond in cases.items():
        rows.append(f"SELECT '{spec.name}', '{rule}', CAST(COUNT(*) FILTER (WHERE COALESCE({cond}, false)) AS BIGINT) FROM {spec.name}")
    return " UNION ALL ".join(rows)


def _orphans_sql() -> str:
    parts = []
    for name, child, ccols, parent, pcols in RELATIONS:
        any_null = " OR ".join(f"c.{c} IS NULL" for c in ccols)
        match = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in zip(ccols, pcols))
        parts.append(
            f"SELECT '{name}' AS relation, CAST(COUNT(*) AS BIGINT) AS child_rows, "
            f"CAST(COUNT(*) FILTER (WHERE {any_null}) AS BIGINT) AS null_refs, "
            f"CAST(COUNT(*) FILTER (WHERE NOT ({any_null}) AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {match})) AS BIGINT) "
            f"AS orphan_rows FROM {child} c")
    return " UNION ALL ".join(parts)


def _duplicate_sql(spec: TableSpec) -> str:
    k = spec.key
    return f"""SELECT '{spec.name}' AS table_name,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM {spec.name}) AS rows,
  (SELECT CAST(COUNT(DISTINCT {k}) AS BIGINT) FROM {spec.name}) AS distinct_keys,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT {k} FROM {spec.name} WHERE {k} IS NOT NULL GROUP BY {k}
     HAVING COUNT(*) > 1 AND COUNT(DISTINCT {spec.name}) = 1)) AS exact_repeat_keys,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT {k} FROM {spec.name} WHERE {k} IS NOT NULL GROUP BY {k}
     HAVING COUNT(DISTINCT {spec.name}) > 1)) AS conflicting_keys,
  (SELECT CAST(COUNT(*) AS BIGINT) FROM {spec.name}) - (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {spec.name})) AS extra_rows"""


CONSTRAINT_CHECK_SQL = " UNION ALL ".join(_constraint_sql(s) for s in SPECS.values())
REFERENTIAL_ORPHANS_SQL = _orphans_sql()
DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(_duplicate_sql(s) for s in SPECS.values())
DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM website_pageviews"
