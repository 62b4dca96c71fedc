"""CSV export records against a brute-force reference built on Python's csv module."""

import csv
import io
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.jobs import exports
from storefront.model import SPEC_BY_EXPORT_FILE
from storefront.operators.layout import Warehouse
from storefront.sources import csv_exports as X

INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
DEC = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
TS = re.compile(r"^([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")
WEBSITE_TS = T.TimestampNTZType()


def _readable(value, dtype):
    name = dtype.simpleString()
    if value == "" or name == "string":
        return True
    if name in ("bigint", "int"):
        if not INT.match(value):
            return False
        v = int(value)
        return -(2**63) <= v < 2**63 if name == "bigint" else -(2**31) <= v < 2**31
    if name.startswith("decimal"):
        if not DEC.match(value):
            return False
        try:
            Decimal(value.strip())
            return True
        except InvalidOperation:
            return False
    if name == "timestamp_ntz":
        m = TS.match(value)
        if not m:
            return False
        import datetime as dt
        try:
            dt.datetime(*[int(g) for g in m.groups()])
            return True
        except ValueError:
            return False
    raise AssertionError(name)


def reference_reasons(files: dict[str, list[str]]) -> dict[tuple[str, int], str | None]:
    """(file, first_line) -> first broken rule or None, by reading each file whole."""
    out = {}
    for name, lines in files.items():
        spec = SPEC_BY_EXPORT_FILE[name.rsplit("/", 1)[-1]]
        text = "\n".join(l[:-1] if l.endswith("\r") else l for l in lines)
        text = text.lstrip("﻿")
        reader = csv.reader(io.StringIO(text, newline=""))
        header = next(reader)
        last = reader.line_num
        seen = set()
        for row in reader:
            first = last + 1
            last = reader.line_num
            if not row:
                continue
            fields = spec.schema.fields
            if len(row) != len(header) or len(row) != len(fields):
                reason = "field_count"
            elif not all(_readable(v, f.dataType) for v, f in zip(row, fields)):
                reason = "parse"
            elif row[0] == "":
                reason = "null_key"
            elif int(row[0]) in seen:
                reason = "duplicate_key"
            elif any(len(row[spec.columns.index(c)]) > n for c, n in spec.max_length.items()):
                reason = "length"
            elif (any(row[spec.columns.index(c)] != "" and abs(Decimal(row[spec.columns.index(c)].strip())) >= 10**8
                      for c in spec.money)
                  or any(row[spec.columns.index(c)] != "" and not -9 <= int(row[spec.columns.index(c)]) <= 9
                         for c in spec.flags)):
                reason = "range"
            else:
                reason = None
            if len(row) == len(fields) and INT.match(row[0] or "x"):
                seen.add(int(row[0]))
            out[(name, first)] = reason
    return out


def spark_reasons(spark, lines_df):
    records = X.export_records(lines_df, chunk_lines=3)
    checked = exports.checked_exports(records)
    rows = []
    for df in checked.values():
        rows += df.select("file_name", "first_line", "reason").collect()
    return {(r.file_name, r.first_line): r.reason for r in rows}


# Made-up export files for the test: every legal quirk and every rule broken once.
SESSIONS_HEADER = ("﻿website_session_id,created_at,user_id,is_repeat_session,utm_source,utm_campaign,"
                   "utm_content,device_type,http_referer")
HAND_MADE = {
    "batch_0001/website_sessions.csv": [
        SESSIONS_HEADER,
        '1,2024-5-2 9:30:00, 7 ,0,NULL,brand,"a,""b""",mobile,https://x.example/a',
        '2,2024-05-02 10:00:00,8,1," ",,"line one',
        'line two",desktop,',
        "",
        '3,2024-05-02 11:00:00,9,0,qsearch,"","",tablet,',
        "4,2024-05-02,9,0,qsearch,,,tablet,",
        "5,2024-05-02 11:00:00,zz,0,qsearch,,,tablet,",
        "6,2024-05-02 11:00:00,9,0,qsearch,,,tablet,,extra",
        "7,2024-05-02 11:00:00,9,0,qsearch,,,tablet",
        ",2024-05-02 11:00:00,9,0,qsearch,,,tablet,",
        "1,2024-05-02 11:00:00,9,0,qsearch,,,tablet,",
        "8,2024-05-02 11:00:00,9,0," + "u" * 101 + ",,,tablet,",
        "9,2024-05-02 11:00:00,9,12,qsearch,,,tablet,",
        "10,2024-05-02 11:00:00,9,1.0,qsearch,,,tablet,",
    ],
    "batch_0001/orders.csv": [
        "﻿order_id,created_at,website_session_id,user_id,primary_product_id,items_purchased,price_usd,cogs_usd",
        "1,2024-05-02 11:00:00,1,7,1,1,49.99,20.00",
        '2,2024-05-02 11:00:00,1,7,1,1,"12,5",20.00',
        "3,2024-05-02 11:00:00,1,7,1,1,100000000.00,20.00",
    ],
    "batch_0001/products.csv": [
        "product_id,created_at,product_name\r",
        "1,2022-01-01 09:00:00,Plush Otter\r",
        "2,2022-01-01 09:00:00,Wooden Rocket Kit\r",
    ],
}


def _lines_frame(spark, files):
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_hand_made_exports_match_reference(spark):
    got = spark_reasons(spark, _lines_frame(spark, HAND_MADE))
    want = reference_reasons(HAND_MADE)
    assert got == want
    assert want[("batch_0001/website_sessions.csv", 3)] is None  # record spanning two lines
    assert want[("batch_0001/website_sessions.csv", 12)] == "duplicate_key"
    assert want[("batch_0001/website_sessions.csv", 13)] == "length"


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_real_exports_match_reference(spark, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = pq.read_table(f"{folder}/export_lines.parquet").to_pylist()
    files = {}
    for r in sorted(table, key=lambda r: (r["file_name"], r["line_no"])):
        files.setdefault(r["file_name"], []).append(r["line"])
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    assert spark_reasons(spark, lines) == reference_reasons(files)


def test_values_are_typed_as_written(spark):
    records = X.export_records(_lines_frame(spark, HAND_MADE))
    checked = exports.checked_exports(records)["website_sessions"]
    row = checked.where(F.col("first_line") == 2).first()
    assert row.user_id == 7 and row.utm_source == "NULL" and row.utm_content == 'a,"b"'
    assert str(row.created_at) == "2024-05-02 09:30:00"
    two = checked.where(F.col("first_line") == 3).first()
    assert two.utm_source == " " and two.utm_campaign is None and two.utm_content == "line one\nline two"
    three = checked.where(F.col("first_line") == 6).first()
    assert three.utm_campaign is None and three.utm_content is None  # quoted empties are NULL when staged


def test_stage_writes_only_loaded_files(spark, tmp_path):
    staging = Warehouse(spark, "stage_test_db", location=str(tmp_path / "wh"))
    outcomes = {r.file_name: (r.status, r.rows)
                for r in exports.stage_exports(spark, _lines_frame(spark, HAND_MADE), staging).collect()}
    assert outcomes["batch_0001/website_sessions.csv"] == ("failed", 0)
    assert outcomes["batch_0001/orders.csv"] == ("failed", 0)
    assert outcomes["batch_0001/products.csv"] == ("loaded", 2)
    assert staging.table("products").count() == 2
    assert staging.table("website_sessions").count() == 0


def test_external_view_keeps_quoted_empty_and_fails_on_bad_files(spark, tmp_path):
    good = {"batch_0002/website_sessions.csv": [
        SESSIONS_HEADER,
        '1,2024-5-2 9:30:00, 7 ,0,NULL,"",,mobile,',
        '2,2024-05-02 10:00:00,8,1,qsearch,,"x\ny",desktop,',
    ]}
    records = X.export_records(_lines_frame(spark, good))
    location = str(tmp_path / "csv")
    exports.write_session_files(spark, records, location)
    rows = sorted(exports.external_view(spark, location, "v_sessions").collect())
    assert rows[0].utm_campaign == "" and rows[0].utm_content is None and rows[0].user_id == 7
    assert rows[1].utm_content == "x\ny"
    with open(f"{location}/bad.csv", "w") as f:
        f.write("3,not a time,1,0,a,b,c,d,e\n")
    with pytest.raises(Exception):
        exports.read_external_view(spark, "v_sessions").collect()


def test_session_values_parse_as_written(spark, sf001):
    from storefront.jobs import operators

    rows = operators.parse_session_values(spark, sf001).collect()
    assert rows
    for r in rows:
        if r.user_id_text is None:
            assert r.user_id is None
        if r.user_id is not None:
            assert int(r.user_id_text) == r.user_id
        if r.created_at is not None:
            m = TS.match(r.created_at_text)
            assert m and tuple(int(g) for g in m.groups()) == (
                r.created_at.year, r.created_at.month, r.created_at.day,
                r.created_at.hour, r.created_at.minute, r.created_at.second)
        elif r.created_at_text is not None:
            assert not _readable(r.created_at_text, WEBSITE_TS)


@pytest.mark.parametrize("record,readable", [('3,2024-1-2 3:04:05, 7 ,1,"",,,mobile,', True), ("3,soon,7,1,,,,mobile,", False),
                                             ("3,2024-01-02 03:04:05,seven,1,,,,mobile,", False), ("3,2024-01-02 03:04:05,7,1", False)])
def test_external_view_fails_on_any_bad_record(spark, tmp_path, record, readable):
    # Made-up session records, the second one good or bad.
    (tmp_path / "sessions.csv").write_text(f"1,2024-01-02 03:04:05,7,0,qsearch,,,desktop,\n{record}\n")
    exports.external_view(spark, str(tmp_path), "checked_sessions")
    for query in ("SELECT COUNT(*) FROM checked_sessions", "SELECT COUNT(device_type) FROM checked_sessions"):
        if readable:
            assert spark.sql(query).first()[0] == 2
        else:
            with pytest.raises(Exception, match="unreadable value|MALFORMED"):
                spark.sql(query).collect()
