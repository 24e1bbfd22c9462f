"""Outages, moved shares and late records, on small tables worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from builders import log, one_monitor
from binwatch.operators.profiling import scoring_gaps
from binwatch.operators.sampling import sample_audit
from binwatch.functions.times import to_epoch_ms
from binwatch.plans.monitoring import late_data_impact

HOUR = 3_600_000


def test_gaps_longer_than_the_threshold(spark):
    times = {"A": ["05-01 00:00", "05-01 06:00", "05-01 12:00:01", "05-31 20:00"], "B": ["05-31 23:00", "06-02 00:00"],
             None: ["05-31 17:00", "05-31 17:00"]}
    rows = [(f"{m}{i}", m, f"2025-{t}" + ":00" * (t.count(":") == 1), {}, {}) for m, ts_ in times.items()
            for i, t in enumerate(ts_)]
    got = {(r["model_id"], r["gap_ms"], r["ongoing"]) for r in scoring_gaps(log(spark, rows)).collect()}
    long = to_epoch_ms("2025-05-31 20:00:00") - to_epoch_ms("2025-05-01 12:00:01")
    assert got == {("A", 6 * HOUR + 1000, False), ("A", long, False), (None, 7 * HOUR, True)}


def test_late_records_change_a_past_run(spark):
    catalog = one_monitor(spark, "2", ["[0,1)", "[1,2)"], "2025-05-01 00:00:00")
    as_of = "2025-05-10 00:00:00"
    base = to_epoch_ms(as_of)
    arrivals = [(base - 3 * HOUR, "0.5"), (base - 2 * HOUR, "0.6"), (base + HOUR, "1.5")]
    rows = [(f"{ms:013d}000000000", "A", "2025-05-09 10:00:00", {}, {"score": x}) for ms, x in arrivals]
    got = {r["bin_id"]: tuple(r)[1:] for r in late_data_impact(catalog, log(spark, rows), as_of).collect()}
    assert got == {"b01": (2, 1, 1), "b02": (0, 1, 1)}


def test_audit_of_an_output(spark):
    rows = [(f"k{i}", "A", "2025-05-09 10:00:00", {"p": "in"}, {"p": f" {i}"}) for i in range(4)]
    got = sample_audit(log(spark, rows), "A", "2025-05-01", "2025-05-10", 2, "p", direction="2").collect()
    assert {(r["row_key"], r["value"]) for r in got} == {("k3", " 3"), ("k2", " 2")}
