"""Helpers to run reference SQL in DuckDB and compare rows with Spark's."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SHOP = ("products", "website_sessions", "website_pageviews", "shop_orders", "order_items",
        "order_item_refunds", "export_lines", "delta_lines", "batch_loads")


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect(folder: str | None = None, frames: dict | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SHOP:
        if folder and os.path.exists(os.path.join(folder, f"{t}.parquet")):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    for name, pdf in (frames or {}).items():
        con.register(name, pdf)
    return con


def _norm(v):
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def same_rows(got, want, rel=1e-9) -> bool:
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=repr)
    if len(g) != len(w):
        return False
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if x[0] != y[0]:
                return False
            if x[0] == "n" and not math.isclose(x[1], y[1], rel_tol=rel, abs_tol=1e-9):
                return False
            if x[0] != "n" and x != y:
                return False
    return True
