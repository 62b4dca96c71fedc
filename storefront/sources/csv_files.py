"""CSV export files in a folder, read as numbered lines.

Large files are read in splits by several tasks, although a record may span lines and a quote may open in one split and close
in the next: lines are only numbered here, and ``csv_exports`` finds the records from the numbered lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of every ``<batch>/<table>.csv`` under ``folder``; ``file_name`` is the path from there.

    Lines end in a line feed; a carriage return before it stays part of the line. Line numbers count from 1 in each file: the
    lines of one split are numbered in the order in which its task reads them, after those of all earlier splits of the file.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").option("lineSep", "\n").text(folder)
             .select(F.regexp_extract(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), "([^/]+/[^/]+)$", 1).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_name", "split").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
              .select("file_name", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return lines.join(splits, ["file_name", "split"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")
