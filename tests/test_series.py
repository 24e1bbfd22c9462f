"""Series of runs: the same rows as single runs, from one count of each record."""

from __future__ import annotations

from builders import log, one_monitor

from binwatch.functions.times import to_epoch_ms
from binwatch.plans.monitoring import bin_monitor_backfill, day_range

LABELS = ["(-inf,50]", "(50,inf)"]


def made_log(spark, days: int):
    """Made-up records, four a day: one late, one at midnight, one as a copy, some without a number."""
    rows = []
    for d in range(1, days + 1):
        day = f"2025-03-{d:02d}"
        for n, (hour, arrives) in enumerate([("00:00:00", d), ("05:30:00", d + 3), ("12:00:00", d), ("23:59:59", d)]):
            value = "none" if (d + n) % 7 == 0 else str((d * 37 + n * 11) % 100)
            rows.append((f"17407{arrives:02d}{n}00000-{d:02d}", "A", f"{day} {hour}", {}, {"score": value}))
    return log(spark, rows + rows[2::4])


def test_a_series_counts_the_newest_records_of_every_run(spark):
    catalog, records = one_monitor(spark, "6", LABELS, "2025-03-02 00:10:00"), made_log(spark, 12)
    series = bin_monitor_backfill(catalog, records, "2025-03-02", "2025-03-15").collect()
    begin, found = to_epoch_ms("2025-03-02"), {r["row_key"]: r for r in records.collect()}
    expected = {}
    for end in day_range("2025-03-02", "2025-03-15"):
        window = sorted(k for k, r in found.items() if begin < r["create_time_ms"] < end)
        if len(window) >= 6:
            texts = [found[k]["outputs"]["score"] for k in window[-6:]]
            low = [float(t) <= 50 for t in texts if t != "none"]
            expected |= {("b01", end): sum(low), ("b02", end): len(low) - sum(low)}
    assert len(series) == len(expected) == 24
    assert {(r["bin_id"], round(r["created_at"].timestamp() * 1000)): r["bin_count"]
            for r in series} == expected
    assert {r["baseline"] for r in series} == {6}
