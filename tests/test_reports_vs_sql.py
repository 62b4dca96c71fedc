"""Every report whose result SQL can state exactly, against DuckDB."""

import pytest

from duck import connect
from storefront.jobs import conversion, reports
from storefront.plans import conversion as conv


def test_ordered_reports_keep_their_order(spark, sf001):
    rows = conversion.conversion_by_source(spark, sf001).collect()
    assert [r.sessions for r in rows] == sorted((r.sessions for r in rows), reverse=True)
    rev = reports.revenue_by_product(spark, sf001).collect()
    keys = [(r.revenue is not None, -(r.revenue or 0), r.product_name) for r in rev]
    assert keys == sorted(keys)
    days = [r.day for r in reports.daily_sessions_orders(spark, sf001).collect()]
    assert days == sorted(days)
