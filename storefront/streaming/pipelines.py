"""Incremental versions of the reports and loads, on Structured Streaming.

Every pipeline reads its source as a file stream (in file order, a bounded
amount of data per micro-batch), keeps its progress and state in a checkpoint
folder, and writes a sink that a restart never duplicates:

- append sinks are Spark file sinks, whose commit log makes each micro-batch
  land exactly once;
- running totals are complete-mode aggregates whose every micro-batch
  overwrites the result folder, so a replayed batch rewrites the same result.

No pipeline uses a watermark: late rows are never dropped, and state keeps
every key seen (the RocksDB state store keeps it on disk). Exact repeats are
removed with streaming deduplication on the row's id, whose copies are equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storefront.model import ORDER_ITEMS, SHOP_ORDERS, WEBSITE_PAGEVIEWS, WEBSITE_SESSIONS
from storefront.session import configure, ship_with_tasks

ship_with_tasks(__name__)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SID = "website_session_id"
PVID = "website_pageview_id"
# A burst continues while the gap to the previous pageview is at most 30 minutes.
BURST_GAP = "30 minutes"
# Each micro-batch opens and saves every partition of the state, however few rows it brings, so small files share one.
BATCH_BYTES = 1 << 30
# Saving a partition of the state takes a fixed time, mostly file operations, so each should hold the keys of so much input.
STATE_BYTES = 64 << 20


def prepare(spark: SparkSession) -> None:
    configure(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) as a stream. A micro-batch takes
    ``files_per_batch`` files or, by default, files of ``BATCH_BYTES`` in all (one
    file, if it is larger). A single file is streamed from its folder, filtered
    to its name, since file streams watch folders."""
    prepare(spark)
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").rsplit("/", 1)[-1]) \
            and path.rstrip("/").endswith(".parquet"):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries that run side by side; raise the error of one that failed and stop the others."""
    try:
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
    finally:
        for query in queries:
            query.stop()


def state_partitions(spark: SparkSession, source: str) -> int:
    """Partitions for the state of a new stream over ``source``: one per ``STATE_BYTES`` of the files that it starts with,
    at least one per core, and at most ``spark.sql.shuffle.partitions``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    size = files.agg(F.sum("length")).first()[0] or 0
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")),
               max(spark.sparkContext.defaultParallelism, -(-size // STATE_BYTES)))


def start(writer: DataStreamWriter, spark: SparkSession, source: str, checkpoint: str) -> StreamingQuery:
    """Start a stateful query over what has arrived in ``source``. A resumed query keeps the partitions that it began with."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", state_partitions(spark, source))
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", configured)


def _overwrite_each_batch(result: DataFrame, sink: str) -> DataStreamWriter:
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return result.writeStream.outputMode("complete").foreachBatch(write)


def _append(rows: DataFrame, sink: str) -> DataStreamWriter:
    return rows.writeStream.format("parquet").outputMode("append").option("path", sink)


def pageviews_per_hour(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Hourly distinct pageviews and distinct sessions, updated per micro-batch.

    Two stateful queries: pageviews deduplicated by id and counted per hour,
    and (hour, session) pairs deduplicated and counted per hour. The result is
    their per-hour join, read from the two result folders.
    """
    hour = F.date_trunc("hour", F.col("created_at")).alias("window_start")
    rows = read_stream(spark, source, WEBSITE_PAGEVIEWS.schema).where(F.col("created_at").isNotNull())
    views = (rows.dropDuplicates([PVID]).groupBy(hour).agg(F.count("*").alias("pageviews")))
    sessions = (rows.where(F.col(SID).isNotNull()).select(hour, SID).dropDuplicates(["window_start", SID])
                .groupBy("window_start").agg(F.count("*").alias("sessions")))
    run(*[start(_overwrite_each_batch(counts, f"{sink}/{name}"), spark, source, f"{checkpoint}/{name}")
          for name, counts in (("pageviews", views), ("sessions", sessions))])
    return hourly_result(spark, sink)


def hourly_result(spark: SparkSession, sink: str) -> DataFrame:
    v = spark.read.parquet(f"{sink}/pageviews")
    s = spark.read.parquet(f"{sink}/sessions")
    return (v.join(s, "window_start", "left")
            .select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "pageviews",
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions")))


def dedup_pageviews(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Each pageview id emitted once, appended to a Parquet table at ``sink``."""
    rows = read_stream(spark, source, WEBSITE_PAGEVIEWS.schema).dropDuplicates([PVID])
    run(start(_append(rows, sink), spark, source, checkpoint))
    return spark.read.parquet(sink)


def conversion_inputs(spark: SparkSession, sessions_source: str, orders_source: str, sink: str,
                      checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Keep the distinct (source, session) and (session, order) pairs current.

    Each stream is deduplicated on its pair and appended to its own table, so
    an order may arrive before or long after its session; the report joins the
    two tables when read.
    """
    s = (read_stream(spark, sessions_source, WEBSITE_SESSIONS.schema)
         .where(F.col("utm_source").isNotNull() & F.col(SID).isNotNull())
         .select("utm_source", SID).dropDuplicates(["utm_source", SID]))
    o = (read_stream(spark, orders_source, SHOP_ORDERS.schema)
         .where(F.col(SID).isNotNull() & F.col("order_id").isNotNull())
         .select(SID, "order_id").dropDuplicates([SID, "order_id"]))
    run(*[start(_append(pairs, f"{sink}/{name}"), spark, source, f"{checkpoint}/{name}")
          for name, pairs, source in (("session_sources", s, sessions_source), ("session_orders", o, orders_source))])
    return spark.read.parquet(f"{sink}/session_sources"), spark.read.parquet(f"{sink}/session_orders")


def revenue_by_product(spark: SparkSession, items_source: str, products: DataFrame, sink: str,
                       checkpoint: str) -> DataFrame:
    """Running distinct items and revenue per catalog product."""
    items = read_stream(spark, items_source, ORDER_ITEMS.schema).dropDuplicates(["order_item_id"])
    totals = (items.join(products.select("product_id", "product_name"), "product_id")
              .groupBy("product_id", "product_name")
              .agg(F.count("*").alias("items"), F.sum("price_usd").cast("decimal(20,2)").alias("revenue")))
    run(start(_overwrite_each_batch(totals, sink), spark, items_source, checkpoint))
    return spark.read.parquet(sink)


def activity_bursts(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Bursts of each session's pageviews separated by more than 30 idle minutes.

    Session windows with a 30-minute gap (a gap of exactly 30 minutes
    continues the burst); state holds one entry per burst, not per pageview,
    so a crawler session costs as many entries as it has bursts. Late rows
    extend or merge bursts, and every micro-batch rewrites the result.
    """
    rows = (read_stream(spark, source, WEBSITE_PAGEVIEWS.schema)
            .where(F.col(SID).isNotNull() & F.col("created_at").isNotNull())
            .dropDuplicates([PVID]))
    bursts = (rows.groupBy(SID, F.session_window("created_at", BURST_GAP).alias("w"))
              .agg(F.min("created_at").alias("burst_start"), F.max("created_at").alias("burst_end"),
                   F.count("*").alias("pageviews"))
              .select(SID, "burst_start", "burst_end", "pageviews"))
    run(start(_overwrite_each_batch(bursts, sink), spark, source, checkpoint))
    return spark.read.parquet(sink)


def ingest_export_files(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                        files_per_batch: int = 64) -> DataFrame:
    """Stage export files as they land, each exactly once, surviving restarts.

    ``landing`` receives Parquet files of export lines (file_name, line_no,
    line), each holding whole export files; a micro-batch takes up to
    ``files_per_batch`` of the files that have landed. Every micro-batch parses, checks
    and stages its files exactly as the batch staging does; records of loaded
    files are appended under ``staging/<table>`` and each file's outcome under
    ``staging/_outcomes``. Both are written to folders named by the batch id,
    so a batch replayed after a failure replaces its own output and nothing is
    staged twice; a failed file writes no records.
    """
    from storefront.jobs.exports import checked_exports, file_outcomes, staged_records
    from storefront.model import SHOP_TABLES
    from storefront.sources.csv_exports import export_records

    def stage(batch: DataFrame, epoch: int) -> None:
        records = export_records(batch).persist()
        checked = {name: df.persist() for name, df in checked_exports(records).items()}
        outcomes = file_outcomes(records, checked).persist()
        for spec in SHOP_TABLES:
            (staged_records(checked, outcomes, spec.name).write.mode("overwrite")
             .parquet(f"{staging}/{spec.name}/batch={epoch}"))
        outcomes.write.mode("overwrite").parquet(f"{staging}/_outcomes/batch={epoch}")
        for df in (outcomes, records, *checked.values()):
            df.unpersist()

    lines = read_stream(spark, landing, "file_name string, line_no bigint, line string", files_per_batch)
    run(lines.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start())
    return spark.read.parquet(f"{staging}/_outcomes").drop("batch")


def staged_table(spark: SparkSession, staging: str, name: str) -> DataFrame:
    """Records staged so far for one table, across all micro-batches."""
    return spark.read.parquet(f"{staging}/{name}").drop("batch")


# Reference queries in DuckDB SQL: what each stream holds once its whole source has arrived.
PAGEVIEWS_PER_HOUR_SQL = """
SELECT date_trunc('hour', created_at) AS window_start, CAST(COUNT(DISTINCT website_pageview_id) AS BIGINT) AS pageviews,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS sessions
FROM website_pageviews WHERE created_at IS NOT NULL GROUP BY 1"""

DEDUP_PAGEVIEWS_SQL = "SELECT DISTINCT * FROM website_pageviews"

REVENUE_BY_PRODUCT_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_id, p.product_name, CAST(COUNT(DISTINCT i.order_item_id) AS BIGINT) AS items,
       CAST(SUM(i.price_usd) AS DECIMAL(20,2)) AS revenue
FROM i JOIN products p ON i.product_id = p.product_id GROUP BY 1, 2"""

ACTIVITY_BURSTS_SQL = """
WITH p AS (SELECT DISTINCT website_pageview_id, created_at, website_session_id FROM website_pageviews
           WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                      OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_burst
      FROM p WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id)),
b AS (SELECT *, SUM(new_burst) OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id
                                     ROWS UNBOUNDED PRECEDING) AS burst FROM g)
SELECT website_session_id, MIN(created_at) AS burst_start, MAX(created_at) AS burst_end,
       CAST(COUNT(DISTINCT website_pageview_id) AS BIGINT) AS pageviews
FROM b GROUP BY website_session_id, burst"""
