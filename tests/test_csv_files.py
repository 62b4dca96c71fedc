"""Real CSV files read in splits against the same lines in a table, and a folder load with known answers."""

from duck import data_folder
from pyspark.sql import functions as F

from storefront.jobs.common import lasting_warehouse
from storefront.jobs.releases import load_csv_folder
from storefront.sources.csv_exports import export_records
from storefront.sources.csv_files import read_lines


def write_files(root, files):
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes("\n".join(lines).encode())


def test_lines_of_split_files(spark, tmp_path):
    table = spark.read.parquet(f"{data_folder('sf0.001')}/export_lines.parquet")
    files = {}
    for r in table.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.line)
    # A made-up file: each record spans three lines, so that most splits begin or end inside quotes.
    files["batch 9+/products.csv"] = ["id,at,name", *(x for i in range(300) for x in (f'{i},2024-01-01 10:00:00,"a', "", 'b""c"\r'))]
    write_files(tmp_path, files)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines = read_lines(spark, str(tmp_path)).checkpoint()
        assert spark.read.text(f"{tmp_path}/batch 9+").rdd.getNumPartitions() > 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = {(r.file_name, r.line_no): r.line.removeprefix("\ufeff") for r in lines.collect()}
    assert got == {(name, i): line.removeprefix("\ufeff") for name, own in files.items() for i, line in enumerate(own, 1) if line or i < len(own)}
    records = export_records(lines).where(F.col("file_name").startswith("batch 9+")).collect()
    assert sorted(r.first_line for r in records) == [1, *range(2, 902, 3)]


def test_folder_load(spark, tmp_path):
    # Made-up exports: one good catalog file with a name over two lines, one with a bad id, and orders.
    head = "product_id,created_at,product_name"
    write_files(tmp_path, {
        "b1/products.csv": ["﻿" + head, "1,2024-01-01 10:00:00,bear", '2,2024-1-2 9:30:00,"two', 'lines"', ""],
        "b2/products.csv": [head, "zz,2024-01-01 10:00:00,fox", "4,2024-01-01 10:00:00,owl"],
        "b1/orders.csv": ["a,b,c,d,e,f,g,h\r", "7,2024-01-01 10:00:00,5,6,1,1,9.99,3.50\r"],
    })
    wanted = {("products", 1, 1, 4, 2, 2), ("shop_orders", 1, 0, 1, 1, 1)}
    for _ in range(2):
        assert {tuple(r) for r in load_csv_folder(spark, str(tmp_path)).collect()} == wanted
    live = lasting_warehouse(spark, str(tmp_path))
    assert live.releases() == [1]
    assert {(r.product_id, r.product_name) for r in live.open().table("products").collect()} == {(1, "bear"), (2, "two\nlines")}
    write_files(tmp_path, {"b2/products.csv": [head, "4,2024-01-01 10:00:00,owl"]})
    assert ("products", 2, 0, 3, 3, 3) in {tuple(r) for r in load_csv_folder(spark, str(tmp_path)).collect()}
    assert live.open().table("products").count() == 3 and live.open(1).table("products").count() == 2
