"""CSV exports: records, typed values and the staging rules they must pass.

Exports arrive as physical lines: ``(file_name, line_no, line)``. A file is its
lines in ``line_no`` order; line 1 is a header, may start with a byte-order
mark, and every line may end in a carriage return. Quoted fields may hold
commas, doubled quotes and line breaks, so a record can span lines.

Record boundaries are found without gathering a file in one task. A line
starts a new record exactly when the lines before it in the file hold an even
number of quote characters. That prefix parity is computed per chunk of at
most ``chunk_lines`` lines (a window over the chunk), and chunks are linked by
a running parity over the small table of per-chunk totals. The first line of
each record is found the same way with a running maximum. Lines are then
grouped per record (a record's own lines only) and joined with line breaks.

Each record is split into fields with Spark's CSV parser (``from_csv``) and
converted by the expressions in ``storefront.functions.values``. A record gets
the first rule it breaks, in this order:

1. ``field_count``: fields other than the header's count;
2. ``parse``: a value not readable as its declared type;
3. ``null_key``: empty first column;
4. ``duplicate_key``: first column equal to that of an earlier record of the file;
5. ``length``: text over its staging limit;
6. ``range``: money of 10^8 or more, a flag of two digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.functions import values as V
from storefront.model import SPEC_BY_EXPORT_FILE, TableSpec
from storefront.operators.quality import MONEY_LIMIT

# Marks an unquoted empty field while parsing, so it can be told from a quoted
# empty field. A control character that no text export contains.
UNQUOTED_EMPTY = "\u0001"
DEFAULT_CHUNK_LINES = 1_000_000

REASONS = ("field_count", "parse", "null_key", "duplicate_key", "length", "range")


def table_of_file(file_name: Column) -> Column:
    """Shop table a file holds, from its base name (``orders.csv`` holds ``shop_orders``)."""
    base = F.regexp_extract(file_name, r"([^/]+)$", 1)
    mapping = F.create_map(*[x for k, s in SPEC_BY_EXPORT_FILE.items() for x in (F.lit(k), F.lit(s.name))])
    return mapping[base]


def _quote_parity(line: Column) -> Column:
    return ((F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2).cast("int")


def export_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row per CSV record: file_name, table_name, first_line, text, is_header.

    Blank lines outside quotes are dropped; the header record is kept and
    flagged so callers can count or check it.

    Lines are shuffled twice: once into chunks (file, line_no div chunk_lines)
    sorted by line number, and once into records. Within a chunk, each line's
    quote parity and the last record start so far are computed for both
    possible parities entering the chunk; the small table of per-chunk totals
    then settles the real entering parity and the last start carried in from
    earlier chunks, and is joined back to the lines.
    """
    clean = F.regexp_replace(F.col("line"), "\r$", "")
    clean = F.when(F.col("line_no") == 1, F.regexp_replace(clean, "^\ufeff", "")).otherwise(clean)
    base = lines.select(
        "file_name", "line_no", clean.alias("line"),
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("chunk"),
    ).withColumn("q", _quote_parity(F.col("line")))

    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    even_start = (F.coalesce(F.sum("q").over(before), F.lit(0)) % 2) == 0
    local = base.select(
        "file_name", "chunk", "line_no", "line", "q",
        # the line starts a record if the chunk is entered outside (even) / inside (odd) quotes
        even_start.alias("starts_even"), (~even_start).alias("starts_odd"),
    ).select(
        "*",
        F.max(F.when(F.col("starts_even"), F.col("line_no"))).over(upto).alias("last_even"),
        F.max(F.when(F.col("starts_odd"), F.col("line_no"))).over(upto).alias("last_odd"),
    )

    chunks = local.groupBy("file_name", "chunk").agg(
        F.sum("q").alias("q_total"), F.max("last_even").alias("end_even"), F.max("last_odd").alias("end_odd"))
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("odd_in", (F.coalesce(F.sum("q_total").over(earlier), F.lit(0)) % 2) == 1)
    chunks = chunks.withColumn("end", F.when(F.col("odd_in"), F.col("end_odd")).otherwise(F.col("end_even")))
    chunks = chunks.select("file_name", "chunk", "odd_in", F.max("end").over(earlier).alias("start_carry"))

    located = local.join(chunks, ["file_name", "chunk"]).select(
        "file_name", "line_no", "line",
        F.coalesce(F.when(F.col("odd_in"), F.col("last_odd")).otherwise(F.col("last_even")),
                   F.col("start_carry")).alias("first_line"))

    records = located.groupBy("file_name", "first_line").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
                     "\n").alias("text"),
        F.count("*").alias("n_lines"))
    return (records.where(~((F.col("n_lines") == 1) & (F.col("text") == "")))
            .select("file_name", table_of_file(F.col("file_name")).alias("table_name"), "first_line", "text",
                    (F.col("first_line") == 1).alias("is_header")))


def field_count(text: Column) -> Column:
    """Fields of a CSV record: 1 + commas outside quotes (segments between
    quote characters alternate between outside and inside)."""
    segments = F.split(text, '"', -1)
    commas = F.transform(segments, lambda s, i: F.when(i % 2 == 0, F.length(s) - F.length(F.replace(s, F.lit(","), F.lit(""))))
                         .otherwise(F.lit(0)))
    return F.aggregate(commas, F.lit(0), lambda acc, x: acc + x) + 1


def _unterminated(text: Column) -> Column:
    return _quote_parity(text) == 1


def split_fields(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw text fields c0..cN-1 of each record of one table, with field count.

    Unquoted empty fields are NULL, quoted empty fields the empty string.
    """
    n = len(spec.columns)
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(n)])
    # A small input buffer: the parser allocates one per record, and longer
    # records are read in several refills.
    options = {"mode": "PERMISSIVE", "quote": '"', "escape": '"', "nullValue": UNQUOTED_EMPTY,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "inputBufferSize": "4096"}
    return records.select(
        "file_name", "table_name", "first_line",
        field_count(F.col("text")).alias("fields"),
        _unterminated(F.col("text")).alias("unterminated"),
        F.from_csv(F.col("text"), schema.simpleString(), options).alias("f"),
    ).select("file_name", "table_name", "first_line", "fields", "unterminated", "f.*")


def typed_value(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return V.parse_long(raw)
    if isinstance(dtype, T.IntegerType):
        return V.parse_int(raw)
    if isinstance(dtype, T.DecimalType):
        return V.parse_decimal(raw, "decimal(38,2)")
    if isinstance(dtype, T.TimestampNTZType):
        return V.parse_timestamp(raw)
    return raw


def parse_records(records: DataFrame, spec: TableSpec, header_fields: DataFrame | None = None,
                  quoted_empty_is_null: bool = True) -> DataFrame:
    """Typed records of one table with the first structural failure.

    Returns file_name, table_name, first_line, ``bad`` ('field_count', 'parse'
    or NULL) and the table's columns with their declared types. Money columns
    stay decimal(38,2) here so range checks see the full value.
    """
    n = len(spec.columns)
    raw = split_fields(records.where(~F.col("is_header") & (F.col("table_name") == spec.name)), spec)
    if header_fields is not None:
        raw = raw.join(header_fields, "file_name", "left")
        expected = F.coalesce(F.col("header_fields"), F.lit(n))
    else:
        expected = F.lit(n)
    cols, failures = [], []
    for i, f in enumerate(spec.schema.fields):
        text = F.col(f"c{i}")
        text = F.when(text == UNQUOTED_EMPTY, F.lit(None)).otherwise(text)
        if quoted_empty_is_null:
            text = V.empty_to_null(text)
        value = typed_value(text, f.dataType)
        if not isinstance(f.dataType, T.StringType):
            failures.append(text.isNotNull() & (text != "") & value.isNull())
            value = F.when(text == "", F.lit(None)).otherwise(value)
        cols.append(value.alias(f.name))
    parse_bad = reduce(lambda a, b: a | b, failures) if failures else F.lit(False)
    bad = (F.when((F.col("fields") != expected) | (F.col("fields") != F.lit(n)), F.lit("field_count"))
           .when(F.col("unterminated") | F.coalesce(parse_bad, F.lit(False)), F.lit("parse")))
    return raw.select("file_name", "table_name", "first_line", bad.alias("bad"), *cols)


def header_field_counts(records: DataFrame) -> DataFrame:
    """Fields of each file's header record."""
    return records.where(F.col("is_header")).select("file_name", field_count(F.col("text")).alias("header_fields"))


def check_records(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``reason``: the first staging rule each record breaks, NULL if none.

    Duplicate keys are found by the earliest line of each (file, key), an
    aggregation that a hot key reduces map-side, joined back on the key.
    """
    key = spec.key
    first_seen = (parsed.where(F.col(key).isNotNull()).groupBy("file_name", key)
                  .agg(F.min("first_line").alias("key_first_line")))
    checked = parsed.join(first_seen, ["file_name", key], "left")
    over_length = [F.char_length(F.col(c)) > F.lit(n) for c, n in spec.max_length.items()]
    out_of_range = ([F.abs(F.col(c)) >= F.lit(MONEY_LIMIT) for c in spec.money]
                    + [(F.col(c) < -9) | (F.col(c) > 9) for c in spec.flags])

    def any_of(conds):
        return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False)) if conds else F.lit(False)

    reason = (F.when(F.col("bad").isNotNull(), F.col("bad"))
              .when(F.col(key).isNull(), F.lit("null_key"))
              .when(F.col("first_line") > F.col("key_first_line"), F.lit("duplicate_key"))
              .when(any_of(over_length), F.lit("length"))
              .when(any_of(out_of_range), F.lit("range")))
    return checked.withColumn("reason", reason).drop("key_first_line", "bad")


def staged_columns(spec: TableSpec) -> list[Column]:
    """Checked records cast to the staging types of the table."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]


# Records per shop table over all export files, in DuckDB SQL: a line starts a
# record when the lines before it in its file hold an even number of quotes;
# header lines and blank lines outside quotes are not records.
EXPORT_RECORD_COUNTS_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM export_lines),
q AS (SELECT *, (length(line) - length(replace(line, '"', ''))) % 2 AS q FROM l),
p AS (SELECT *, COALESCE(SUM(q) OVER (PARTITION BY file_name ORDER BY line_no
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 AS inside FROM q),
f AS (SELECT regexp_extract(file_name, '([^/]+)$', 1) AS base FROM p WHERE inside = 0 AND line_no > 1 AND line <> '')
SELECT CASE WHEN base = 'orders.csv' THEN 'shop_orders' ELSE replace(base, '.csv', '') END AS table_name,
       CAST(COUNT(*) AS BIGINT) AS rows FROM f GROUP BY 1"""
