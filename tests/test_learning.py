"""Learned views: brute-force baselines, robust scores, monotone fits and held-out drift."""

from __future__ import annotations

import math
import os
import statistics
from collections import defaultdict

import pytest
from builders import log

from binwatch.functions.isotonic import pav
from binwatch.functions.labels import number_text
from binwatch.plans import learning
from binwatch.sources.tables import read_log


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_volume_baseline_matches_brute_force(spark, tables):
    rows = read_log(spark, tables).dropDuplicates(["row_key"]).collect()
    hourly = defaultdict(int)
    for r in rows:
        if r["model_id"] is not None and r["create_time_ms"] is not None:
            hourly[(r["model_id"], r["create_time_ms"] // 3_600_000)] += 1
    got = {(r["model_id"], int(r["hour"].timestamp()) // 3600): r
           for r in learning.volume_anomalies(read_log(spark, tables)).collect()}
    models = {m for m, _ in hourly}
    for model in sorted(models)[:3]:
        hours = [h for m, h in hourly if m == model]
        span = range(min(hours), max(hours) + 1)
        for h in list(span)[::97]:
            slot = [x for x in span if x % 168 == h % 168 and x != h]
            counts = [hourly.get((model, x), 0) for x in slot]
            row = got[(model, h)]
            assert row["records"] == hourly.get((model, h), 0)
            if counts:
                assert row["expected"] == pytest.approx(statistics.mean(counts))
            if len(counts) > 1:
                assert row["stddev"] == pytest.approx(statistics.stdev(counts), abs=1e-9)


def test_outlier_scores_match_brute_force(spark, tables):
    rows = read_log(spark, tables).dropDuplicates(["row_key"]).collect()
    per_var = defaultdict(list)
    for r in rows:
        for name, raw in (r["inputs"] or {}).items():
            x = number_text(raw) if raw is not None else None
            if x is not None and math.isfinite(x):
                per_var[(r["model_id"], name)].append(x)
    got = {r["row_key"]: r for r in learning.record_outliers(read_log(spark, tables)).collect()}
    checked = 0
    for r in rows[:200]:
        best = None
        for name, raw in (r["inputs"] or {}).items():
            x = number_text(raw) if raw is not None else None
            if x is None or not math.isfinite(x):
                continue
            xs = sorted(per_var[(r["model_id"], name)])
            med = xs[(len(xs) - 1) // 2]
            mad = sorted(abs(v - med) for v in xs)[(len(xs) - 1) // 2]
            mean_off = statistics.fmean(abs(v - med) for v in xs)
            scale = 1.4826 * mad if mad > 0 else 1.2533 * mean_off
            z = abs(x - med) / scale if x != med else 0.0
            best = z if best is None else max(best, z)
        if best is not None:
            assert got[r["row_key"]]["score"] == pytest.approx(best, rel=1e-9), r["row_key"]
            checked += 1
        else:
            assert got[r["row_key"]]["score"] is None and got[r["row_key"]]["variables_scored"] == 0
    assert checked > 50
    assert len(got) == len(rows)
    assert all(r["score"] is None or math.isfinite(r["score"]) for r in got.values())


def test_volume_jump_over_a_constant_baseline_is_flagged(spark):
    # Made-up records: two an hour at noon on Mondays, and thirty on the last one.
    rows = []
    mondays = {"03-03": 2, "03-10": 2, "03-17": 2, "03-24": 2, "03-31": 2, "04-07": 30}
    for day, count in mondays.items():
        rows += [(f"{day}-{i}", "M", f"2025-{day} 12:00:00", {}, {}) for i in range(count)]
    got = learning.volume_anomalies(log(spark, rows)).where("records > 0").orderBy("hour").collect()
    assert [r["records"] for r in got] == [2, 2, 2, 2, 2, 30]
    assert [r["anomaly"] for r in got] == [False] * 5 + [True]
    assert got[-1]["stddev"] == 0 and got[-1]["z"] == pytest.approx(28 / 2**0.5)


def test_pav_is_monotone_and_least_squares():
    values, weights = [0.9, 0.7, 0.8, 0.4, 0.5], [1, 2, 1, 1, 3]
    fit = pav(values, weights, increasing=False)
    assert all(a >= b for a, b in zip(fit, fit[1:]))
    assert fit == pytest.approx([0.9, 0.7333333333, 0.7333333333, 0.475, 0.475])


def test_calibration_bands_are_monotone(spark, data_root):
    rows = learning.score_band_calibration(
        read_log(spark, os.path.join(data_root, "sf0.01"))).collect()
    per_model = defaultdict(list)
    for r in rows:
        per_model[r["model_id"]].append(r)
    assert per_model
    for model, bands in per_model.items():
        bands.sort(key=lambda b: b["band"])
        fitted = [b["calibrated_rate"] for b in bands]
        if bands[0]["direction"] == "increasing":
            assert all(a <= b + 1e-12 for a, b in zip(fitted, fitted[1:]))
        else:
            assert all(a >= b - 1e-12 for a, b in zip(fitted, fitted[1:]))


def test_drift_classifier_detects_a_made_up_shift(spark):
    # Made-up records: model S shifts its input between the periods, model F does not.
    rows = []
    for i in range(400):
        day = 1 + i % 28
        for model, shift in (("S", 20.0), ("F", 0.0)):
            x = (i * 37 % 100) / 10.0
            rows.append((f"{model}r{i:04d}", model, f"2025-03-{day:02d} 10:00:00",
                         {"a": str(x)}, {}))
            rows.append((f"{model}c{i:04d}", model, f"2025-05-{day:02d} 10:00:00",
                         {"a": str(x + shift)}, {}))
    got = {r["model_id"]: r for r in learning.drift_classifiers(log(spark, rows)).collect()}
    # Separate ranges [0, 10) and [20, 30): a held-out AUC near 1.
    assert got["S"]["drift_score"] > 0.95
    assert got["F"]["drift_score"] < 0.3
