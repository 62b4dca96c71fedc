"""Warehouse tables and their layout.

A ``Warehouse`` is one catalog database of Parquet tables. Each table has a
layout recorded in the catalog:

- hash: ``bucketBy(n, key)`` sorted by the key, so rows with equal keys share a
  bucket and joins or aggregations on the key between tables with the same
  bucket count run without an exchange;
- random: rows spread over ``n`` files with no key;
- replicated: stored once and read through a broadcast, after a size check, by
  every task that joins it.

Writes are full refreshes (drop, then write), appends go in by column position
and keep the bucketing, and a change of key writes a complete new copy before
the old one is dropped and the new one renamed into its place.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions.buckets import DEFAULT_BUCKETS, bucket_id
from storefront.model import SPECS, Layout
from storefront.session import configure

POLICY_PROPERTY = "storefront.policy"
SOURCE_PROPERTY = "storefront.source"
# Largest replicated table read through a broadcast; bigger ones are joined by shuffle.
DEFAULT_REPLICATED_MAX_BYTES = 64 * 1024 * 1024


def _ident(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


@dataclass(frozen=True)
class StoredTable:
    """Files of a laid-out table, described so that any later session can read them."""

    path: str
    columns: str
    policy: str
    key: str | None
    buckets: int


class Warehouse:
    """One catalog database of laid-out tables.

    ``location`` is the shared folder holding the database; when None, Spark's
    warehouse folder is used. ``buckets`` is the bucket count of hash-laid
    tables; size it to the data (rows per bucket should fit one task).
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None,
                 buckets: int = DEFAULT_BUCKETS):
        self.spark = configure(spark)
        self.database = database
        self.buckets = int(buckets)
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{where}")

    # -- names -------------------------------------------------------------
    def fq(self, name: str) -> str:
        return f"{_ident(self.database)}.{_ident(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.fq(name))

    def location(self, name: str) -> str:
        return self._describe(name)["Location"]

    def files(self, name: str) -> DataFrame:
        """The table's files read without its bucket spec: plain file splits,
        so a hot bucket is read by many tasks instead of one."""
        return self.spark.read.schema(self.table(name).schema).parquet(self.location(name))

    # -- writing -----------------------------------------------------------
    def _spread(self, df: DataFrame, key: str, buckets: int) -> DataFrame:
        """Sort rows into ranges of (bucket, key, whole row). Ranges end anywhere,
        so a bucket or a single key with very many rows is written by many
        tasks; small neighbouring ranges are merged at run time."""
        return df.repartitionByRange(bucket_id(F.col(key), buckets), F.col(key), F.xxhash64(*df.columns))

    def _writer(self, df: DataFrame, layout: Layout, buckets: int):
        if layout.policy == "hash":
            return self._spread(df, layout.key, buckets).write.bucketBy(buckets, layout.key).sortBy(layout.key)
        if layout.policy == "random":
            return df.hint("rebalance").write
        if layout.policy == "replicated":
            return df.coalesce(1).write
        raise ValueError(f"unknown layout policy {layout.policy!r}")

    def write(self, df: DataFrame, name: str, layout: Layout, *, buckets: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
        """Full refresh: write ``df`` in ``layout`` and put it in the place of ``name``.

        The new table is complete before the old one goes. Each write has a name
        and folder of its own, so what a killed write left behind is not in the way.
        """
        buckets = buckets or self.buckets
        fresh = f"{name}__{uuid.uuid4().hex[:8]}"
        self._writer(df, layout, buckets).format("parquet").saveAsTable(self.fq(fresh))
        self._set_properties(fresh, {POLICY_PROPERTY: layout.describe(), **(properties or {})})
        self.spark.sql(f"DROP TABLE IF EXISTS {self.fq(name)}")
        self.spark.sql(f"ALTER TABLE {self.fq(fresh)} RENAME TO {self.fq(name)}")
        return self.table(name)

    def write_files(self, df: DataFrame, path: str, layout: Layout, *, buckets: int | None = None) -> StoredTable:
        """Write ``df`` in ``layout`` to the new folder ``path``. The files belong to no table until one is attached to them."""
        buckets = buckets or self.buckets
        passing = f"files__{uuid.uuid4().hex[:8]}"
        self._writer(df, layout, buckets).format("parquet").option("path", path).saveAsTable(self.fq(passing))
        self.drop(passing)
        columns = ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
        return StoredTable(path, columns, layout.policy, layout.key, buckets)

    def attach(self, name: str, stored: StoredTable, properties: dict[str, str] | None = None) -> DataFrame:
        """Make ``name`` a table over files that ``write_files`` wrote, in this application or another. Nothing is copied, and
        dropping or replacing the table leaves the files alone."""
        layout = Layout(stored.policy, stored.key)
        key = _ident(stored.key) if stored.key else None
        clustered = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {stored.buckets} BUCKETS " if key else ""
        self.drop(name)
        self.spark.sql(f"CREATE TABLE {self.fq(name)} ({stored.columns}) USING parquet {clustered}LOCATION '{stored.path}'")
        self._set_properties(name, {POLICY_PROPERTY: layout.describe(), **(properties or {})})
        return self.table(name)

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows by column position; bucketed tables keep their buckets."""
        layout = self.layout(name)
        target_cols = self.table(name).columns
        if len(df.columns) != len(target_cols):
            raise ValueError(f"{name}: {len(df.columns)} columns given, table has {len(target_cols)}")
        if layout.policy == "hash":
            df = self._spread(df, df.columns[target_cols.index(layout.key)], self.bucket_count(name))
        df.write.insertInto(self.fq(name))

    def redistribute(self, name: str, layout: Layout, *, buckets: int | None = None) -> DataFrame:
        """Change the layout of a stored table, keeping its rows and its name.

        A complete copy is written under a scratch name first; only then is the
        old table dropped and the copy renamed into its place.
        """
        scratch = f"{name}__relayout"
        if not self.exists(name) and self.exists(scratch):
            # An earlier run stopped after dropping the old table: its complete
            # copy is the table now, so finish that swap first.
            self.spark.sql(f"ALTER TABLE {self.fq(scratch)} RENAME TO {self.fq(name)}")
        properties = {k: v for k, v in self.properties(name).items() if k != POLICY_PROPERTY}
        self.write(self.table(name), scratch, layout, buckets=buckets, properties=properties)
        self.spark.sql(f"DROP TABLE {self.fq(name)}")
        self.spark.sql(f"ALTER TABLE {self.fq(scratch)} RENAME TO {self.fq(name)}")
        return self.table(name)

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.fq(name)}")

    # -- catalog -----------------------------------------------------------
    def _set_properties(self, name: str, props: dict[str, str]) -> None:
        body = ", ".join(f"'{k}' = '{v.replace(chr(39), '')}'" for k, v in props.items())
        self.spark.sql(f"ALTER TABLE {self.fq(name)} SET TBLPROPERTIES ({body})")

    def properties(self, name: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.fq(name)}").collect()}

    def _describe(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.fq(name)}").collect()
        return {r["col_name"]: r["data_type"] for r in rows}

    def bucket_count(self, name: str) -> int | None:
        value = self._describe(name).get("Num Buckets")
        return int(value) if value and int(value) > 0 else None

    def layout(self, name: str) -> Layout:
        """The layout recorded in the catalog; hash keys come from the bucket spec."""
        info = self._describe(name)
        cols = info.get("Bucket Columns")
        if cols:
            return Layout("hash", re.findall(r"`([^`]+)`", cols)[0])
        policy = self.properties(name).get(POLICY_PROPERTY)
        if policy is None:
            raise ValueError(f"{self.fq(name)} has no recorded layout")
        return Layout(policy)

    def size_in_bytes(self, name: str) -> int | None:
        stats = self._describe(name).get("Statistics")
        if not stats:
            return None
        m = re.match(r"(\d+) bytes", stats)
        return int(m.group(1)) if m else None

    def row_count_statistic(self, name: str) -> int | None:
        """Rows recorded in the catalog by the last ``ANALYZE``."""
        stats = self._describe(name).get("Statistics") or ""
        m = re.search(r"(\d+) rows", stats)
        return int(m.group(1)) if m else None

    def analyze(self, name: str) -> None:
        """Collect table and per-column statistics into the catalog."""
        self.spark.sql(f"ANALYZE TABLE {self.fq(name)} COMPUTE STATISTICS FOR ALL COLUMNS")

    def column_statistics(self, name: str, column: str) -> dict[str, str]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.fq(name)} {_ident(column)}").collect()
        return {r["info_name"]: r["info_value"] for r in rows}

    def replicated(self, name: str, max_bytes: int = DEFAULT_REPLICATED_MAX_BYTES) -> DataFrame:
        """Read a table for joining as a replicated copy.

        Broadcast when the catalog's size statistic (collected if missing) is at
        most ``max_bytes``; otherwise the plain table, which Spark joins by shuffle.
        """
        size = self.size_in_bytes(name)
        if size is None:
            self.spark.sql(f"ANALYZE TABLE {self.fq(name)} COMPUTE STATISTICS")
            size = self.size_in_bytes(name)
        df = self.table(name)
        return F.broadcast(df) if size is not None and size <= max_bytes else df


def is_current(warehouse: Warehouse, name: str, layout: Layout, stamp: str) -> bool:
    """Whether ``name`` was written from the source that ``stamp`` names, in ``layout`` and with the warehouse's bucket count."""
    if not warehouse.exists(name):
        return False
    props = warehouse.properties(name)
    return (props.get(SOURCE_PROPERTY) == stamp and props.get(POLICY_PROPERTY) == layout.describe()
            and (layout.policy != "hash" or warehouse.bucket_count(name) == warehouse.buckets))
