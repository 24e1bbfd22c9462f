"""Jobs that write: run reports, backfills, records set aside, and runs on raw cells."""

from __future__ import annotations

import os

import pytest

from binwatch.operators import binning, sampling
from binwatch.operators.catalog import active_monitors, catalog_issues, monitor_bins
from binwatch.operators.profiling import score_log_quarantine
from binwatch.plans import audit
from binwatch.sources.tables import read_catalog


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_a_run_report_adds_up(spark, tables):
    catalog = read_catalog(spark, tables)
    rows = {r.monitor_id: r for r in audit.run_audit_job(spark, tables).collect()}
    assert rows.keys() == {r.monitor_id for r in active_monitors(catalog).collect()}
    gate = {r.monitor_id: r for r in sampling.sample_gate_job(spark, tables).collect()}
    live = {r.monitor_id: r["count"] for r in monitor_bins(catalog).groupBy("monitor_id").count().collect()}
    bad: dict[str, int] = {}
    for r in binning.sample_value_errors_job(spark, tables).collect():
        bad[r.monitor_id] = bad.get(r.monitor_id, 0) + r.bad_values
    for monitor, r in rows.items():
        g = gate.get(monitor)
        expected = "invalid" if g is None else "done" if g.passes else "too_few"
        assert r.outcome == expected and r.skipped_values == bad.get(monitor, 0)
        assert (r.window_records, r.sampled) == ((g.window_records, g.sampled) if g else (None, None))
        if expected == "done":
            assert r.result_rows + r.skipped_bins == live.get(monitor, 0)
        else:
            assert r.result_rows == 0
    assert {r.outcome for r in rows.values()} == {"invalid", "done", "too_few"}
    issues = catalog_issues(catalog).where("item_kind = 'bin'").select("item_id").distinct().count()
    assert sum(r.skipped_bins for r in rows.values()) == issues
