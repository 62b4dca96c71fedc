"""storefront: a PySpark analytics warehouse for web-shop and clickstream data.

The library loads shop tables (sessions, pageviews, orders, items, refunds,
products) from Parquet, CSV exports or a JDBC staging database into bucketed
warehouse tables, lays them out so the common joins need no shuffle, audits the
layout for skew, and reports conversion, traffic, sales and refund figures.

Modules:

- ``storefront.session``: session settings every job relies on.
- ``storefront.model``: one declared schema, key, limit set and layout per table.
- ``storefront.functions``: column expressions (exact ratios, bucket ids, CSV
  value parsers, URL host extraction).
- ``storefront.sources``: Parquet folders, CSV exports and JDBC staging.
- ``storefront.operators``: warehouse layout, audits, data quality checks,
  sketches and graph ranking.
- ``storefront.plans``: the analytic reports, as functions of DataFrames.
- ``storefront.streaming``: incremental versions of the reports and loads.
- ``storefront.jobs``: runnable jobs of ``(spark, folder)`` that read a folder
  of shop tables and return a DataFrame.
"""

__all__ = ["session", "model"]
