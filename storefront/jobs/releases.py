"""Jobs that publish the shop's tables as releases of its lasting warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.jobs.common import REPORT_BUCKETS, folder_stamp, lasting_warehouse, session_warehouse, shop_frames, source_stamps, source_stats
from storefront.jobs.exports import assembled_records, batch_of_file, checked_exports, file_outcomes, stage_records
from storefront.model import PRODUCTS, SHOP_TABLES, SPECS, WEBSITE_SESSIONS, TableSpec
from storefront.operators.history import extend_history, start_history
from storefront.operators.layout import Warehouse
from storefront.operators.loads import merge_newest
from storefront.operators.releases import LastingWarehouse
from storefront.sources import csv_exports as X
from storefront.sources.csv_files import read_lines
from storefront.sources.tables import table_path

# The catalog has no delta exports.
CHANGING = tuple(s for s in SHOP_TABLES if s.name != PRODUCTS.name)


def publish_shop(spark: SparkSession, folder: str) -> tuple[LastingWarehouse, int]:
    """The release with the six tables of ``folder`` as they stand."""
    lasting = lasting_warehouse(spark, folder)
    stamps = source_stamps(folder, source_stats(spark, folder, tuple(SPECS)))
    number = lasting.publish(" ".join(stamps.values()), lambda: {n: (df, stamps[n]) for n, df in shop_frames(spark, folder).items()})
    return lasting, number


def delta_changes(spark: SparkSession, folder: str, specs: tuple[TableSpec, ...] = CHANGING) -> dict[str, DataFrame]:
    """Per table, the records of passing delta exports with their ``batch``. Files with a bad record change nothing."""
    records = assembled_records(spark, spark.read.parquet(table_path(folder, "delta_lines")).select("file_name", "line_no", "line"))
    checked = checked_exports(records, specs)
    records = records.where(F.col("table_name").isin([s.name for s in specs]))
    passing = file_outcomes(records, checked).where(F.col("status") == "loaded").select("file_name").checkpoint()
    return {s.name: checked[s.name].join(passing, "file_name", "left_semi").select(batch_of_file(), *X.staged_columns(s)) for s in specs}


def merged_tables(spark: SparkSession, folder: str, base: Warehouse) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each changing table of ``base`` with the delta exports applied, and what happened to each exported key."""
    return {name: merge_newest(base.table(name), changes, name) for name, changes in delta_changes(spark, folder).items()}


def publish_deltas(spark: SparkSession, folder: str, merged: dict[str, tuple[DataFrame, DataFrame]] | None = None) -> tuple[LastingWarehouse, int]:
    """The release with the delta exports applied to the tables of ``folder``; all merged tables are written before it goes live."""
    lasting, source = publish_shop(spark, folder)
    stamp = " ".join(source_stamps(folder, source_stats(spark, folder, (*SPECS, "delta_lines"))).values())

    def tables() -> dict[str, tuple[DataFrame, str]]:
        base = lasting.open(source)
        frames = {name: df for name, (df, _) in (merged or merged_tables(spark, folder, base)).items()}
        return {name: (frames.get(name, base.table(name)), stamp) for name in SPECS}

    return lasting, lasting.publish(stamp, tables)


def merge_delta_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse brought up to date from delta exports, with what happened to each exported key.

    The merged tables go live together. If the job fails before, the old ones stay.
    """
    lasting, source = publish_shop(spark, folder)
    merged = merged_tables(spark, folder, lasting.open(source))
    publish_deltas(spark, folder, merged)
    return reduce(DataFrame.unionByName, [actions for _, actions in merged.values()])


def session_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each session with the delta batches between which it held, stored as a warehouse table."""
    changes = delta_changes(spark, folder, (WEBSITE_SESSIONS,))[WEBSITE_SESSIONS.name]
    sessions = shop_frames(spark, folder, (WEBSITE_SESSIONS.name,))[WEBSITE_SESSIONS.name]
    history = extend_history(start_history(sessions), changes, WEBSITE_SESSIONS.key)
    return session_warehouse(spark, "history", REPORT_BUCKETS).write(history, "session_history", WEBSITE_SESSIONS.layout)


def release_counts(lasting: LastingWarehouse) -> DataFrame:
    """Rows of every table in every release, counted from storage, and which release is live."""
    live = lasting.live()
    parts = []
    for number in lasting.releases():
        opened = lasting.open(number)
        parts += [opened.table(name).agg(F.count("*").alias("rows")).select(F.lit(number).alias("release"), F.lit(name).alias("table_name"), "rows",
                                                                            F.lit(number == live).alias("live")) for name in SPECS]
    return reduce(DataFrame.unionByName, parts).orderBy("release", "table_name")


def warehouse_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables as they stand, then with the delta exports applied; what each release holds, as a later session reads it."""
    lasting, _ = publish_deltas(spark, folder)
    return release_counts(LastingWarehouse(spark, lasting.root, lasting.buckets))


def load_csv_folder(spark: SparkSession, source: str) -> DataFrame:
    """Load the CSV files under ``source`` through checked staging into the lasting warehouse of that folder.

    One row per table that has a file: files_passed, files_failed, records (good or bad), rows_staged, rows_loaded. A file that
    breaks a staging rule loads nothing. The loaded tables go live together and replace the earlier ones.
    """
    lasting = lasting_warehouse(spark, source)
    staging = Warehouse(spark, f"{lasting.database}_staging", f"{lasting.root}/staging", lasting.buckets)
    stamp = folder_stamp(spark, source)
    records = assembled_records(spark, read_lines(spark, source))
    outcomes = stage_records(records, staging)
    lasting.publish(stamp, lambda: {name: (staging.table(name), stamp) for name in SPECS})
    live = lasting.open()
    count = lambda wh, column: reduce(DataFrame.unionByName, [wh.table(n).agg(F.count("*").alias(column)).select(F.lit(n).alias("table_name"), column) for n in SPECS])
    passed = F.col("status") == "loaded"
    files = outcomes.groupBy("table_name").agg(F.count_if(passed).alias("files_passed"), F.count_if(~passed).alias("files_failed"))
    sent = records.groupBy("table_name").agg(F.count_if(~F.col("is_header")).alias("records"))
    return (files.join(sent, "table_name").join(count(staging, "rows_staged"), "table_name").join(count(live, "rows_loaded"), "table_name")
            .select("table_name", "files_passed", "files_failed", "records", "rows_staged", "rows_loaded"))
