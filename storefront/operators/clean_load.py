"""Loads under the staging rules: repeats collapse, rows that break a rule are set aside, the rest is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.model import SPECS, Layout, TableSpec
from storefront.operators.layout import Warehouse
from storefront.operators.quality import constraint_violations, rule_flags
from storefront.session import checkpoint_dir


class ConstraintViolation(ValueError):
    """Rows that break a staging rule were about to be written."""


def require_clean(df: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintViolation`` if any row of ``df`` breaks a staging rule of its table."""
    found = constraint_violations(df, spec).where("violations > 0").collect()  # one row per rule at most
    if found:
        raise ConstraintViolation(f"{spec.name}: " + ", ".join(f"{r.violations} rows break {r.rule}" for r in found))


def with_broken_rules(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` with ``broken_rules``, the names of the staging rules each row breaks."""
    repeated = rows.groupBy(spec.key).count().where(F.col("count") > 1).select(spec.key, F.lit(True).alias("is_repeated"))
    rules = {"null_key": F.col(spec.key).isNull(), "duplicate_key": F.col("is_repeated"),
             **{rule: flag == 1 for rule, flag in rule_flags(spec).items()}}
    names = F.filter(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]), lambda x: x.isNotNull())
    return rows.join(repeated, spec.key, "left").select(*rows.columns, names.alias("broken_rules"))


def clean_load(wh: Warehouse, frames: dict[str, DataFrame]) -> DataFrame:
    """Load ``frames`` into ``wh`` without the rows that break a staging rule; one row of counts per table.

    Exact repeats collapse to one row first. Rows that break a rule go to ``<table>_quarantine`` with the names of the
    rules. Every table is checked again before anything is written, and a remaining violation stops the whole load.
    """
    checkpoint_dir(wh.spark)
    judged = {name: with_broken_rules(df.distinct(), SPECS[name]).checkpoint() for name, df in frames.items()}
    clean = {name: df.where(F.size("broken_rules") == 0).drop("broken_rules") for name, df in judged.items()}
    for name, df in clean.items():
        require_clean(df, SPECS[name])
    counts = []
    for name, df in frames.items():
        quarantined = wh.write(judged[name].where(F.size("broken_rules") > 0), f"{name}_quarantine", Layout("random")).count()
        loaded = wh.write(clean[name], name, SPECS[name].layout).count()
        rows = df.count()
        counts.append((name, rows, rows - quarantined - loaded, quarantined, loaded))
    return wh.spark.createDataFrame(counts, "table_name string, source_rows bigint, repeats_dropped bigint, quarantined bigint, loaded bigint")
