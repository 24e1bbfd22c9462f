"""Window bounds, sample choice and the gate on made-up records around an hour boundary."""

from __future__ import annotations

from builders import catalog, log

from binwatch.operators.sampling import latest_sample, plan_run, sample_gate

ROWS = [
    ("r1", "A", "2024-01-02 10:00:00.000", {}, {"score": "1"}),  # on the floored start: out
    ("r2", "A", "2024-01-02 10:00:00.001", {}, {"score": "1"}),  # just after it: in
    ("r3", "A", "2024-01-02 11:30:00.000", {}, {"score": "1"}),
    ("r4", "B", "2024-01-02 11:45:00.000", {}, {"score": "1"}),  # another model
    ("r5", "A", "2024-01-02 12:59:59.999", {}, {"score": "1"}),
    ("r6", "A", "2024-01-02 13:00:00.000", {}, {"score": "1"}),  # on the floored end: out
    ("r7", None, "2024-01-02 11:00:00.000", {}, {"score": "1"}),
    ("r8", "A", None, {}, {"score": "1"}),
]


def _catalog(spark, n: str, second_monitor: bool = False):
    monitors = [("m1", "A", "score", "2", "1", "1", "3")]
    uses = [("m1", "2024-01-02 10:45:00")]
    versions = [("A", "P")]
    if second_monitor:
        monitors.append(("m2", "B", "score", "2", "1", "1", "3"))
        uses.append(("m2", "2024-01-02 10:45:00"))
        versions.append(("B", "P"))
    return catalog(spark, [("P", "2", n)], versions, monitors, uses,
                   [("b1", "m1", 1, "[0,10)", "2", "score", "0")])


def _sample(spark, n: str) -> list[str]:
    run = plan_run(_catalog(spark, n), "2024-01-02 13:20:00")
    rows = latest_sample(run, log(spark, ROWS)).orderBy("rank").collect()
    return [r["row_key"] for r in rows]


def test_window_is_strict_and_floored(spark):
    assert _sample(spark, "10") == ["r5", "r3", "r2"]


def test_sample_takes_greatest_keys(spark):
    assert _sample(spark, "2") == ["r5", "r3"]
    assert _sample(spark, "3") == ["r5", "r3", "r2"]


def test_gate(spark):
    for n, passes in (("3", True), ("4", False)):
        run = plan_run(_catalog(spark, n), "2024-01-02 13:20:00")
        row = sample_gate(run, log(spark, ROWS)).collect()[0]
        assert row["window_records"] == 3 and row["passes"] is passes


def test_first_scan_model_reads_the_first_monitors_model(spark):
    cat = _catalog(spark, "1", second_monitor=True)
    own = plan_run(cat, "2024-01-02 13:20:00")
    first = plan_run(cat, "2024-01-02 13:20:00", scan_model="first")
    rows = log(spark, ROWS)
    by_own = {r["monitor_id"]: r["row_key"] for r in latest_sample(own, rows).collect()}
    by_first = {r["monitor_id"]: r["row_key"] for r in latest_sample(first, rows).collect()}
    assert by_own == {"m1": "r5", "m2": "r4"}
    assert by_first == {"m1": "r5", "m2": "r5"}
