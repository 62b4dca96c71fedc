"""The refresh run stops at the first failing step and says where."""

import pytest

from storefront.jobs import exports, refresh


def test_refresh_stops_at_first_failure(spark, sf0001, monkeypatch):
    calls = []

    def ok(spark, folder):
        calls.append("ok")
        return spark.range(3)

    def broken(spark, folder):
        calls.append("broken")
        raise ValueError("table cannot be read")

    def never(spark, folder):
        calls.append("never")
        return spark.range(1)

    monkeypatch.setattr(refresh, "STEPS", [("first", ok), ("second", broken), ("third", never)])
    with pytest.raises(refresh.RefreshFailed) as info:
        refresh.warehouse_refresh_run(spark, sf0001)
    assert calls == ["ok", "broken"]
    assert "step 2 (second)" in str(info.value) and "3:third:skipped" in str(info.value)


def test_refresh_reports_every_step(spark, sf0001, monkeypatch):
    monkeypatch.setattr(refresh, "STEPS", [("a", lambda s, f: s.range(2)), ("b", lambda s, f: s.range(5))])
    rows = refresh.warehouse_refresh_run(spark, sf0001).collect()
    assert [(r.step, r.status, r.rows) for r in rows] == [("a", "done", 2), ("b", "done", 5)]


def test_refresh_assembles_export_records_once(spark, sf0001, monkeypatch):
    calls, assemble = [], exports.assembled_records
    monkeypatch.setattr(exports, "assembled_records", lambda *a: calls.append(a) or assemble(*a))
    monkeypatch.setattr(refresh, "STEPS", [s for s in refresh.STEPS if s[0] in ("stage", "direct_load")])
    rows = refresh.warehouse_refresh_run(spark, sf0001).collect()
    assert [(r.step, r.status) for r in rows] == [("stage", "done"), ("direct_load", "done")] and rows[1].rows == 3
    assert len(calls) == 1
