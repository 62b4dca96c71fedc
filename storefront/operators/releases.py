"""A warehouse that outlasts the session which loads it, published in releases.

Tables are files in a shared folder, each copy in a folder of its own that is never changed. A release is one small file that
names a copy of every table; it appears complete or not at all. Which release is live is told by the newest of a row of
markers, so one new marker switches all tables together, forwards or back. A run that stops leaves at most files that no
release names: the next run finds no release and writes it, or finds one that never went live and completes that.

``open`` puts a release into the session's catalog as a database with bucketed tables. Nothing is copied, and a reader keeps
the release it opened while others are published.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from storefront.functions.buckets import DEFAULT_BUCKETS
from storefront.model import SPECS, Layout
from storefront.operators.layout import StoredTable, Warehouse
from storefront.session import configure


class SharedFiles:
    """Small files in a folder that Spark can reach, each created once and never changed."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm, self.root = spark._jvm, root
        self.store = self.path("").getFileSystem(spark._jsc.hadoopConfiguration())

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def names(self, folder: str) -> list[str]:
        """Files of ``folder`` in order of name; drafts are left out."""
        if not self.store.exists(self.path(folder)):
            return []
        return sorted(n for n in (s.getPath().getName() for s in self.store.listStatus(self.path(folder))) if "." not in n)

    def read(self, name: str) -> dict | None:
        if not self.store.exists(self.path(name)):
            return None
        stream = self.store.open(self.path(name))
        try:
            return json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def create(self, name: str, content: dict) -> bool:
        """Write ``content`` whole and then give it its name; False if there is such a file already."""
        draft = self.path(f"{name}.{uuid.uuid4().hex}")
        stream = self.store.create(draft, False)
        stream.write(bytearray(json.dumps(content), "utf-8"))
        stream.close()
        if not self.store.exists(self.path(name)) and self.store.rename(draft, self.path(name)):
            return True
        self.store.delete(draft, False)
        return False


class LastingWarehouse:
    """Releases of a set of tables under ``root``, which must be a folder shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.root, self.buckets = configure(spark), root.rstrip("/"), buckets
        self.files = SharedFiles(spark, self.root)
        self.database = "lasting_" + hashlib.sha256(f"{self.root} {buckets}".encode()).hexdigest()[:12]

    def _database(self, suffix: str) -> Warehouse:
        return Warehouse(self.spark, f"{self.database}_{suffix}", f"{self.root}/catalog/{suffix}", self.buckets)

    def keep(self, df: DataFrame, name: str, layout: Layout, stamp: str) -> StoredTable:
        """A copy of ``df`` in ``layout``. The one made earlier from the source that ``stamp`` names is used again."""
        copy = "copies/" + hashlib.sha256(f"{name} {layout.describe()} {self.buckets} {stamp}".encode()).hexdigest()[:24]
        if self.files.read(copy) is None:
            path = f"{self.root}/tables/{name}/{uuid.uuid4().hex}"
            self.files.create(copy, asdict(self._database("writing").write_files(df, path, layout)))
        return StoredTable(**self.files.read(copy))

    def releases(self) -> list[int]:
        return [int(n) for n in self.files.names("releases")]

    def publish(self, stamp: str, tables: Callable[[], dict[str, tuple[DataFrame, str]]]) -> int:
        """The release made from the source that ``stamp`` names; published, with all its tables at once, if there is none.

        ``tables`` gives each table with the stamp of its own source and is called only for a new release. A release whose
        publication stopped before it went live goes live now.
        """
        ever_live = {self.files.read(f"live/{n}")["release"] for n in self.files.names("live")}
        for number in self.releases():
            if self.files.read(f"releases/{number:06d}")["stamp"] == stamp:
                if number not in ever_live:
                    self.make_live(number)
                return number
        stored = {name: asdict(self.keep(df, name, SPECS[name].layout, own)) for name, (df, own) in tables().items()}
        number = max(self.releases(), default=0) + 1
        while not self.files.create(f"releases/{number:06d}", {"stamp": stamp, "tables": stored}):
            number += 1
        self.make_live(number)
        return number

    def make_live(self, number: int) -> None:
        """Switch all readers that open the warehouse from now on to release ``number``."""
        if number not in self.releases():
            raise ValueError(f"no release {number} in {self.root}")
        switch = len(self.files.names("live")) + 1
        while not self.files.create(f"live/{switch:08d}", {"release": number}):
            switch += 1

    def live(self) -> int:
        switches = self.files.names("live")
        if not switches:
            raise ValueError(f"nothing is published in {self.root}")
        return self.files.read(f"live/{switches[-1]}")["release"]

    def open(self, number: int | None = None) -> Warehouse:
        """The tables of release ``number`` (default: the live one) as one database of this session."""
        number = number or self.live()
        release = self.files.read(f"releases/{number:06d}")
        if release is None:
            raise ValueError(f"no release {number} in {self.root}")
        opened = self._database(f"r{number}")
        for name, stored in release["tables"].items():
            if not opened.exists(name):
                opened.attach(name, StoredTable(**stored))
        return opened
