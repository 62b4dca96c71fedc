"""Runnable jobs: each is a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds one Parquet file or folder per shop table. Jobs configure the
session options they rely on, copy the tables they join into the session's
bucketed warehouse when the plan profits from co-location, and leave all
work to Spark.
"""
