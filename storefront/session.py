"""Session settings shared by every job.

The jobs run inside a session owned by the caller. ``configure`` sets only the
options whose value changes results or plans; everything else (memory, shuffle
partitions, AQE thresholds) stays as the cluster configures it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Options that results or plans depend on.
REQUIRED_CONF = {
    # Times are wall-clock values with no zone; keep every conversion neutral.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # Casts and arithmetic fail loudly instead of producing NULLs.
    "spark.sql.ansi.enabled": "true",
    # Runtime re-planning: coalesces small shuffles, splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Distinct counts in column statistics stay well within 10 %.
    "spark.sql.statistics.ndv.maxError": "0.02",
    # Bucketed tables must keep their layout when read back.
    "spark.sql.sources.bucketing.enabled": "true",
    # A join on (order_item_id, order_id) of two tables bucketed by order_id
    # stays co-located instead of shuffling both sides.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the options in ``REQUIRED_CONF`` to ``spark`` and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put their scratch tables, streaming progress and lineage cuts here.
    Without the setting, the folder given to ``SparkContext.setCheckpointDir``
    counts. A local session that has neither gets a new temporary folder; on a
    cluster that is an error, since executors share no such folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="storefront-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def lasting_folder(spark: SparkSession) -> str:
    """The shared folder of warehouses that outlast a session: ``spark.storefront.warehouse``, or a part of the checkpoint folder."""
    return spark.conf.get("spark.storefront.warehouse", None) or f"{checkpoint_dir(spark)}/storefront/warehouse"


def run_tag(spark: SparkSession) -> str:
    """A short identifier of this Spark application, safe in table names."""
    return re.sub(r"[^0-9a-zA-Z]", "_", spark.sparkContext.applicationId).lower()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/storefront/{run_tag(spark)}/{label}-{uuid.uuid4().hex[:10]}"


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to executors.

    Functions that run inside tasks (pandas batch functions, stream state
    functions) then work on executors that do not have this package
    installed, with no files to distribute.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
