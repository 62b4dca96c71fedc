"""Jobs that load the shop's CSV exports.

The exports are read from the ``export_lines`` table of a folder (one row per
physical line). Record assembly is the expensive step, so each job assembles
records once and cuts the lineage with a reliable checkpoint in the cluster's
checkpoint folder before reusing them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.jobs.common import REPORT_BUCKETS, session_warehouse, shop_frames
from storefront.model import SHOP_TABLES, SPECS, WEBSITE_SESSIONS, Layout, TableSpec
from storefront.operators import loads
from storefront.operators.differences import differing_rows
from storefront.operators.layout import Warehouse
from storefront.session import checkpoint_dir, configure, new_scratch_path
from storefront.sources import csv_exports as X
from storefront.sources.tables import table_path


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(folder, "export_lines")).select("file_name", "line_no", "line")


def assembled_records(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Records of every export file, checkpointed so later steps reuse them."""
    checkpoint_dir(spark)
    return X.export_records(lines).checkpoint()


def checked_exports(records: DataFrame, specs: tuple[TableSpec, ...] = SHOP_TABLES) -> dict[str, DataFrame]:
    """Per table: its records with typed columns and the first broken rule."""
    headers = X.header_field_counts(records)
    return {s.name: X.check_records(X.parse_records(records, s, headers), s) for s in specs}


def file_outcomes(records: DataFrame, checked: dict[str, DataFrame]) -> DataFrame:
    """file_name, table_name, status ('loaded' or 'failed'), rows written."""
    reasons = None
    for df in checked.values():
        part = df.select("file_name", "reason")
        reasons = part if reasons is None else reasons.unionByName(part)
    per_file = reasons.groupBy("file_name").agg(F.count("*").alias("records"), F.count("reason").alias("rejected"))
    files = records.select("file_name", "table_name").distinct()
    return (files.join(per_file, "file_name", "left")
            .select("file_name", "table_name",
                    F.when(F.coalesce("rejected", F.lit(0)) > 0, F.lit("failed")).otherwise(F.lit("loaded")).alias("status"),
                    F.when(F.coalesce("rejected", F.lit(0)) > 0, F.lit(0))
                    .otherwise(F.coalesce("records", F.lit(0))).cast("bigint").alias("rows")))


def staged_records(checked: dict[str, DataFrame], outcomes: DataFrame, name: str) -> DataFrame:
    """Records of ``name`` from files that loaded, in staging types."""
    loaded = outcomes.where(F.col("status") == "loaded").select("file_name")
    return checked[name].join(loaded, "file_name", "left_semi").select(*X.staged_columns(SPECS[name]))


def stage_exports(spark: SparkSession, lines: DataFrame, staging: Warehouse) -> DataFrame:
    """Check every export file, write one staging table per table from its
    loaded files (replacing earlier content), and return each file's outcome."""
    return stage_records(assembled_records(spark, lines), staging)


def stage_records(records: DataFrame, staging: Warehouse) -> DataFrame:
    """``stage_exports`` from records that are assembled already."""
    checked = {name: df.persist() for name, df in checked_exports(records).items()}
    outcomes = file_outcomes(records, checked).checkpoint()
    for spec in SHOP_TABLES:
        staging.write(staged_records(checked, outcomes, spec.name), spec.name, Layout("random"))
    for df in checked.values():
        df.unpersist()
    return outcomes


def stage_csv_exports(spark: SparkSession, folder: str, records: DataFrame | None = None) -> DataFrame:
    """Stage the folder's exports; ``records`` are theirs if assembled already."""
    staging = session_warehouse(spark, "staging", 2)
    if records is None:
        records = assembled_records(spark, export_lines(spark, folder))
    return stage_records(records, staging).orderBy("file_name")


def csv_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that cannot be staged, with the first rule it breaks,
    written to a quarantine table and read back."""
    records = assembled_records(spark, export_lines(spark, folder))
    checked = checked_exports(records)
    rejects = None
    for df in checked.values():
        part = df.where(F.col("reason").isNotNull()).select("file_name", "first_line", "reason")
        rejects = part if rejects is None else rejects.unionByName(part)
    quarantine = session_warehouse(spark, "quarantine", 2)
    return quarantine.write(rejects, "csv_rejects", Layout("random"))


def _session_files(records: DataFrame) -> DataFrame:
    return records.where(F.col("table_name") == WEBSITE_SESSIONS.name)


def parsed_sessions(records: DataFrame, quoted_empty_is_null: bool = True) -> DataFrame:
    """Session records of files whose records all have the right field count
    and readable values; key and length rules are not applied."""
    sessions = _session_files(records)
    parsed = X.parse_records(sessions, WEBSITE_SESSIONS, X.header_field_counts(sessions),
                             quoted_empty_is_null=quoted_empty_is_null)
    bad_files = parsed.where(F.col("bad").isNotNull()).select("file_name").distinct()
    return parsed.join(bad_files, "file_name", "left_anti")


def csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed session rows of the exported session files that parse cleanly."""
    records = assembled_records(spark, export_lines(spark, folder))
    return parsed_sessions(records).select("file_name", *X.staged_columns(WEBSITE_SESSIONS))


# Session files as raw text columns, in file order.
_RAW_SESSION_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in WEBSITE_SESSIONS.schema.fields])


def external_view(spark: SparkSession, location: str, view: str, spec: TableSpec = WEBSITE_SESSIONS) -> DataFrame:
    """Register ``view`` over the CSV files at ``location``, re-read on every query.

    An external table (schema and location, storing nothing) holds the raw
    text columns; the view types them in SQL. Both are resolved again on each
    query, so files added or removed at ``location`` are seen. Files are read
    in parallel, one task per file, under the declared schema, never inferred.
    Quoted empty fields stay empty strings, unquoted ones are NULL. A record
    with the wrong field count or a value its type cannot hold makes every query
    of the view fail, also one that reads other columns or only counts.
    """
    raw_table = f"{view}_files"
    columns = ", ".join(f"`{f.name}` STRING" for f in spec.schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS `{raw_table}`")
    spark.sql(
        f"CREATE TABLE `{raw_table}` ({columns}) USING csv OPTIONS (header 'false', multiLine 'true', "
        f"mode 'FAILFAST', columnPruning 'false', quote '\\\"', escape '\\\"', nullValue '\\u0001') LOCATION '{location}'")
    typed, unreadable = [], []
    for f in spec.schema.fields:
        c = f"`{f.name}`"
        if not isinstance(f.dataType, T.StringType):
            value = (f"try_to_timestamp({c}, 'y-M-d H:m:s')" if isinstance(f.dataType, T.TimestampNTZType)
                     else f"try_cast(trim({c}) AS {f.dataType.simpleString()})")
            unreadable.append(f"({c} <> '' AND {value} IS NULL)")
        if isinstance(f.dataType, T.StringType):
            typed.append(c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            typed.append(f"CASE WHEN {c} = '' THEN NULL ELSE to_timestamp_ntz({c}, 'y-M-d H:m:s') END AS {c}")
        else:
            typed.append(f"CASE WHEN {c} = '' THEN NULL ELSE CAST(trim({c}) AS {f.dataType.simpleString()}) END AS {c}")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW `{view}` AS SELECT {', '.join(typed)} FROM `{raw_table}` "
              f"WHERE CASE WHEN {' OR '.join(unreadable)} THEN raise_error('unreadable value in {view}') ELSE true END")
    return read_external_view(spark, view)


def read_external_view(spark: SparkSession, view: str) -> DataFrame:
    """Query an external view, listing its files anew first.

    Spark caches the file listing of catalog tables; refreshing the external
    table before the query makes files added or removed since the last query
    visible, so every query reads the folder as it is now.
    """
    spark.sql(f"REFRESH TABLE `{view}_files`")
    return spark.table(view)


def write_session_files(spark: SparkSession, records: DataFrame, location: str) -> None:
    """Write the session export files that parse cleanly as CSV text at
    ``location``, whole records only, so each part file is valid on its own."""
    good = parsed_sessions(records, quoted_empty_is_null=False).select("file_name").distinct()
    text = _session_files(records).where(~F.col("is_header")).join(good, "file_name", "left_semi")
    (text.repartitionByRange("file_name", "first_line").sortWithinPartitions("file_name", "first_line")
     .select("text").write.mode("errorifexists").text(location))


def csv_external_view(spark: SparkSession, folder: str) -> DataFrame:
    """The exported session files as a queryable view over CSV files."""
    records = assembled_records(spark, export_lines(spark, folder))
    location = new_scratch_path(spark, "sessions-csv")
    write_session_files(spark, records, location)
    return external_view(spark, location, "website_sessions_csv")


def load_sessions_both_ways(spark: SparkSession, records: DataFrame, wh: Warehouse) -> None:
    """Load the exported sessions into ``sessions_direct``, straight from CSV, and ``sessions_staged``, through the staging
    rules; both hashed by session id."""
    location = new_scratch_path(spark, "sessions-csv")
    write_session_files(spark, records, location)
    view = "sessions_direct_source"
    direct = external_view(spark, location, view)
    layout = Layout("hash", "website_session_id")
    wh.write(direct.limit(0), "sessions_direct", layout)
    wh.append(read_external_view(spark, view), "sessions_direct")

    checked = checked_exports(records, (WEBSITE_SESSIONS,))
    outcomes = file_outcomes(_session_files(records), checked)
    wh.write(staged_records(checked, outcomes, WEBSITE_SESSIONS.name), "sessions_staged", layout)
    spark.catalog.dropTempView(view)
    spark.sql(f"DROP TABLE IF EXISTS `{view}_files`")


def direct_csv_load_reconcile(spark: SparkSession, folder: str, buckets: int = 2, records: DataFrame | None = None) -> DataFrame:
    """Load exported sessions directly from CSV and through staging, each into
    a table hashed by session id, and compare both with the source record count.
    ``records`` are those of the folder's exports if assembled already."""
    if records is None:
        records = assembled_records(spark, export_lines(spark, folder))
    wh = session_warehouse(spark, "reconcile", buckets)
    load_sessions_both_ways(spark, records, wh)
    original = _session_files(records).where(~F.col("is_header"))
    counts = [
        ("direct", wh.table("sessions_direct").count()),
        ("staged", wh.table("sessions_staged").count()),
        ("original", original.count()),
    ]
    return spark.createDataFrame(counts, "method string, rows bigint")


def load_path_differences(spark: SparkSession, folder: str) -> DataFrame:
    """The session rows, of full and delta exports, that a direct load and one through staging hold a different number of times."""
    configure(spark)
    lines = [spark.read.parquet(table_path(folder, t)).select("file_name", "line_no", "line") for t in ("export_lines", "delta_lines")]
    wh = session_warehouse(spark, "load_paths", REPORT_BUCKETS)
    load_sessions_both_ways(spark, assembled_records(spark, lines[0].unionByName(lines[1])), wh)
    return differing_rows(wh.table("sessions_direct"), wh.table("sessions_staged"), "direct_rows", "staged_rows")


def union_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the loaded tables stacked with record counts of the exports."""
    tables = shop_frames(spark, folder)
    loaded = None
    for name, df in tables.items():
        part = df.agg(F.count("*").alias("rows")).select(F.lit("table").alias("source"), F.lit(name).alias("table_name"), "rows")
        loaded = part if loaded is None else loaded.unionByName(part)
    records = X.export_records(export_lines(spark, folder))
    exported = (records.where(~F.col("is_header")).groupBy("table_name").agg(F.count("*").alias("rows"))
                .select(F.lit("export").alias("source"), "table_name", "rows"))
    return loaded.unionByName(exported).orderBy("table_name", "source")


def append_export_batch(spark: SparkSession, folder: str, buckets: int = 2) -> DataFrame:
    """Append staged export records to the warehouse tables by position.

    The warehouse is first loaded as the transfer writes it; each table with at
    least one loaded export file then gets those records appended, placed by
    its hash key. Counts are read from storage before and after.
    """
    wh = session_warehouse(spark, "append", buckets)
    loads.transfer(wh, shop_frames(spark, folder))
    records = assembled_records(spark, export_lines(spark, folder))
    checked = checked_exports(records)
    outcomes = file_outcomes(records, checked).checkpoint()
    loaded_tables = {r["table_name"] for r in outcomes.where(F.col("status") == "loaded")
                     .select("table_name").distinct().collect()}
    rows = []
    for spec in SHOP_TABLES:
        if spec.name not in loaded_tables:
            continue
        before = wh.table(spec.name).count()
        batch = staged_records(checked, outcomes, spec.name).checkpoint()
        appended = batch.count()
        wh.append(batch, spec.name)
        rows.append((spec.name, before, appended, wh.table(spec.name).count()))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_appended bigint, rows_after bigint")


def batch_of_file() -> Column:
    """The export batch a file belongs to: the folder part of its name."""
    return F.regexp_extract("file_name", "^(.*)/[^/]*$", 1).alias("batch")


def load_latency_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per export batch: records staged and rejected, and how long after its newest record it was first loaded.

    A file with a bad record is rejected whole. A batch is the folder of its files; full and delta exports both count.
    """
    configure(spark)
    full, delta, log = (spark.read.parquet(table_path(folder, t)) for t in ("export_lines", "delta_lines", "batch_loads"))
    lines = full.select("file_name", "line_no", "line").unionByName(delta.select("file_name", "line_no", "line"))
    parts = [df.select("file_name", "reason", *[c for c, f in zip(X.staged_columns(SPECS[name]), SPECS[name].columns) if f == "created_at"])
             for name, df in checked_exports(assembled_records(spark, lines)).items()]
    per_file = reduce(DataFrame.unionByName, parts).groupBy("file_name").agg(
        F.count("*").alias("records"), (F.count("reason") == 0).alias("passes"), F.max("created_at").alias("newest"))
    per_batch = lines.select("file_name").distinct().join(per_file, "file_name", "left").groupBy(batch_of_file()).agg(
        F.coalesce(F.sum(F.when(F.col("passes"), F.col("records"))), F.lit(0)).alias("rows_staged"),
        F.coalesce(F.sum(F.when(~F.col("passes"), F.col("records"))), F.lit(0)).alias("rows_rejected"),
        F.max(F.when(F.col("passes"), F.col("newest"))).alias("newest_record_at"))
    loads = log.groupBy("batch").agg(F.min("loaded_at").alias("loaded_at"))
    micros = [F.unix_micros(F.col(c).cast("timestamp_ltz")) for c in ("loaded_at", "newest_record_at")]
    return per_batch.join(loads, "batch", "left").withColumn("delay_seconds", (micros[0] - micros[1]) / 1e6)
