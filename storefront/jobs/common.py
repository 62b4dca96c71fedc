"""Shared setup of jobs: the session's warehouse, loaded from a folder of tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.model import SPECS
from storefront.operators.layout import SOURCE_PROPERTY, Warehouse, is_current
from storefront.operators.releases import LastingWarehouse
from storefront.session import checkpoint_dir, configure, lasting_folder, run_tag
from storefront.sources.tables import read_table, table_path

# Buckets of the tables that reports join; pass another number for a larger cluster.
REPORT_BUCKETS = 16


def source_stats(spark: SparkSession, folder: str, names: tuple[str, ...]) -> dict[str, tuple[int, str]]:
    """Per table: total bytes and a digest of its files, sizes and modification
    times. One metadata-only listing job for all tables (file content is never
    read); the per-table digest tells whether a stored copy is still current."""
    paths = [table_path(folder, n) for n in names]
    table = F.coalesce(*[F.when(F.col("path").contains(f"/{n}.parquet"), F.lit(n)) for n in names])
    rows = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            .select(table.alias("t"), "length",
                    F.xxhash64("path", "length", F.col("modificationTime").cast("long")).alias("h"))
            .groupBy("t").agg(F.sum("length").alias("bytes"), F.count("*").alias("n"),
                              F.sum(F.col("h").cast("decimal(38,0)")).alias("s"))
            .collect())
    found = {r["t"]: (int(r["bytes"]), f"{r['n']}:{r['s']}") for r in rows}
    missing = [n for n in names if n not in found]
    if missing:
        raise FileNotFoundError(f"no files for {missing} under {folder}")
    return found


def folder_stamp(spark: SparkSession, folder: str) -> str:
    """A digest of the paths, sizes and modification times of all files under ``folder``; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    row = files.select(F.xxhash64("path", "length", F.col("modificationTime").cast("long")).cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first()
    return f"{folder}#{row[0]}:{row[1]}"


def session_warehouse(spark: SparkSession, label: str = "wh", buckets: int = 2) -> Warehouse:
    """A warehouse database private to this application and ``label``.

    It lives in the shared checkpoint folder, so nothing is written to a
    machine-local path, and separate labels never see each other's tables.
    """
    configure(spark)
    tag = f"{run_tag(spark)}_{label}_b{buckets}"
    return Warehouse(spark, f"sf_{tag}", location=f"{checkpoint_dir(spark)}/storefront/{tag}", buckets=buckets)


def source_stamps(folder: str, stats: dict[str, tuple[int, str]]) -> dict[str, str]:
    """What each table was loaded from: its path and the digest of its files."""
    return {name: f"{table_path(folder, name)}#{digest}" for name, (_, digest) in stats.items()}


def lasting_warehouse(spark: SparkSession, source: str, buckets: int = REPORT_BUCKETS) -> LastingWarehouse:
    """The warehouse loaded from ``source``, the same one for every session that names the same shared folders."""
    return LastingWarehouse(spark, f"{lasting_folder(spark)}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}", buckets)


def loaded_warehouse(spark: SparkSession, folder: str, names: tuple[str, ...], *, label: str = "wh",
                     buckets: int | None = None) -> Warehouse:
    """The session warehouse holding ``names`` as they stand in ``folder``.

    Their files belong to the folder's lasting warehouse. Tables loaded from
    unchanged source files, by this application or an earlier one, are
    attached and not copied again.
    """
    configure(spark)
    stats = source_stats(spark, folder, names)
    wh = session_warehouse(spark, label, buckets or REPORT_BUCKETS)
    lasting = lasting_warehouse(spark, folder, wh.buckets)
    for name, stamp in source_stamps(folder, stats).items():
        layout = SPECS[name].layout
        if not is_current(wh, name, layout, stamp):
            stored = lasting.keep(read_table(spark, folder, name), name, layout, stamp)
            wh.attach(name, stored, {SOURCE_PROPERTY: stamp})
    return wh


def shop_frames(spark: SparkSession, folder: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    configure(spark)
    return {n: read_table(spark, folder, n) for n in (names or tuple(SPECS))}
