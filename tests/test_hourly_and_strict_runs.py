"""Hourly runs over arriving records, and runs that write all rows or none."""

from __future__ import annotations

import random

import pytest
from builders import one_monitor
from pyspark.sql import functions as F
from test_plans import final_plan

from binwatch import schemas
from binwatch.functions.times import HOUR_MS, to_epoch_ms
from binwatch.operators import sampling
from binwatch.operators.sampling import latest_sample, plan_run
from binwatch.operators.skew import top_n_per_group
from binwatch.plans.incremental import IncrementalMonitoring, copied_keys, count_records
from binwatch.plans.monitoring import bin_monitor, run_strict

START = to_epoch_ms("2025-03-02 00:00:00")
LABELS = ["[0,5)", "(-inf,3]", "7", "[5,+inf)"]


def arriving(count: int) -> list[tuple]:
    """Made-up records: on time, late, scored after they arrive, on the hour, and copies."""
    dice, rows = random.Random(4), []
    for i in range(count):
        arrival = START - HOUR_MS + dice.randrange(30) * HOUR_MS + dice.choice([0, 1, dice.randrange(HOUR_MS)])
        scored = arrival + dice.choice([0, -5, -HOUR_MS, -9 * HOUR_MS, 3 * HOUR_MS])
        rows.append((f"{arrival}{i:09d}", dice.choice("AAB"), scored, str(dice.choice([1, 3, 5, 7, "", "x", "NaN"]))))
    return rows + rows[: count // 5]


def as_log(spark, rows):
    return spark.createDataFrame([(k, m, ms, None, {}, {"score": v}) for k, m, ms, v in rows], schemas.SCORE_LOG)


def by_hand(rows: list[tuple], now: int, size: int) -> tuple | None:
    known = {k: v for k, m, ms, v in rows if m == "A" and int(k[:13]) < now and START < ms < now}
    sample = [known[k] for k in sorted(known)[-size:]]
    xs = [float(v) for v in sample if v not in ("", "x", "NaN")]
    tests = (lambda x: 0 <= x < 5, lambda x: x <= 3, lambda x: x == 7, lambda x: x >= 5)
    return tuple(sum(map(t, xs)) for t in tests) if len(known) >= size else None


def test_hourly_runs_equal_fresh_ones_however_they_are_split(spark, tmp_path):
    rows, size = arriving(300), 25
    log, catalog = as_log(spark, rows), one_monitor(spark, str(size), LABELS, "2025-03-02 00:30:00")
    first, last = START, START + 36 * HOUR_MS
    expected = {now: counts for now in range(first, last + 1, HOUR_MS) if (counts := by_hand(rows, now, size))}
    assert 5 < len(expected) < 36
    IncrementalMonitoring(spark, f"{tmp_path}/runs", catalog).advance(log, first, first + 16 * HOUR_MS, together=7)
    series = IncrementalMonitoring(spark, f"{tmp_path}/runs", catalog)  # resumes where the first one ended
    series.advance(log, first, last, together=40)
    series.advance(log, first, last)
    got: dict[int, dict] = {}
    for r in series.results.read().select("*", F.unix_millis("created_at").alias("ms")).collect():
        assert r.baseline == size and r.bin_id not in got.setdefault(r.ms, {})
        got[r.ms][r.bin_id] = r.bin_count
    assert {ms: tuple(counts[b] for b in sorted(counts)) for ms, counts in got.items()} == expected


def test_only_records_with_copies_are_told_apart_to_be_counted(spark):
    once = spark.range(1000).selectExpr("cast(id as string) as row_key", "id % 2 as due_ms")
    rows = once.union(once.where("cast(row_key as int) < 20"))
    counts = count_records(rows, ["due_ms"], copied_keys(rows)).collect()
    assert len(counts) == 20 + 2
    assert [sum(r.records for r in counts if r.due_ms == due) for due in (0, 1)] == [500, 500]


CLEAN = [(f"{START + i * 60_000}{i:09d}", "A", START + i * 60_000, str(i % 9)) for i in range(1, 50)]


def test_bins_that_no_run_reads_stop_no_strict_run(spark, tmp_path):
    catalog = one_monitor(spark, "1000", ["web"], "2025-03-02 00:00:00")
    assert run_strict(spark, catalog, as_log(spark, CLEAN), f"{tmp_path}/results", "2025-03-03").count() == 0


def test_samples_read_the_log_from_a_row_key_on(spark, tmp_path, monkeypatch):
    """Most records of the newest stretch are copies, so that the search has to go further back."""
    rows = [(f"{START + i * HOUR_MS}{i:09d}", "A", START + i * HOUR_MS, "1") for i in range(1, 400)]
    as_log(spark, rows + rows[-1:] * 300).write.parquet(f"{tmp_path}/log")
    log, plans = spark.read.parquet(f"{tmp_path}/log"), []

    def seen(records, *args, **options):
        plans.append("\n".join(final_plan(records)))
        return top_n_per_group(records, *args, **options)

    monkeypatch.setattr(sampling, "top_n_per_group", seen)
    run = plan_run(one_monitor(spark, "30", LABELS, "2025-03-02 00:00:00"), "2025-04-01")
    sample = latest_sample(run, log).collect()
    assert {(r.row_key, r["rank"]) for r in sample} == {(r[0], i) for i, r in enumerate(rows[:-31:-1], 1)}
    assert len(plans) > 1 and all("GreaterThanOrEqual(row_key," in plan for plan in plans)
