"""The warehouse refresh: every load, audit and report in order.

Steps run one after another and each is materialized before the next starts;
the first failing step stops the run, and the error is raised with the status
of every step so far.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from storefront.jobs import audits, conversion, exports, reports, warehouse

STEPS = [
    ("stage", exports.stage_csv_exports),
    ("transfer", warehouse.transfer_to_warehouse),
    ("constraints", audits.constraint_check),
    ("audit", audits.distribution_audit),
    ("conversion_by_source", conversion.conversion_by_source),
    ("pageviews_by_device", reports.pageviews_by_device),
    ("revenue_by_product", reports.revenue_by_product),
    ("direct_load", exports.direct_csv_load_reconcile),
]

# Steps that work on the records of the CSV exports, which a run assembles once.
FROM_RECORDS = (exports.stage_csv_exports, exports.direct_csv_load_reconcile)


class RefreshFailed(RuntimeError):
    pass


def warehouse_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh steps in order; one row per step with its status, the
    rows it produced and its duration in seconds."""
    done, records = [], []

    def run(step) -> DataFrame:
        if step not in FROM_RECORDS:
            return step(spark, folder)
        if not records:
            records.append(exports.assembled_records(spark, exports.export_lines(spark, folder)))
        return step(spark, folder, records=records[0])

    for number, (name, step) in enumerate(STEPS, start=1):
        started = time.monotonic()
        try:
            rows = run(step).count()
        except Exception as error:
            done.append((number, name, "failed", None, time.monotonic() - started))
            skipped = [(n, s, "skipped", None, None) for n, (s, _) in enumerate(STEPS, start=1) if n > number]
            summary = "; ".join(f"{n}:{s}:{st}" for n, s, st, _, _ in done + skipped)
            raise RefreshFailed(f"refresh stopped at step {number} ({name}): {error} [{summary}]") from error
        done.append((number, name, "done", rows, round(time.monotonic() - started, 3)))
    return spark.createDataFrame(done, "step_no int, step string, status string, rows bigint, seconds double")
