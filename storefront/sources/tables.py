"""Shop tables stored as Parquet, one file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.model import SPECS, TableSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table under its declared schema, columns in declared order.

    Columns are projected by name, so the scan reads only what later steps use
    and filters reach the Parquet reader.
    """
    df = spark.read.parquet(table_path(folder, name))
    spec: TableSpec | None = SPECS.get(name)
    if spec is None:
        return df
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{name} at {folder} lacks columns {missing}")
    return df.select(*[
        F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for f in spec.schema.fields
    ])
