"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from oracle import duck

from pyspark.sql import functions as F

from binwatch.functions.sql_text import kind, num
from binwatch.functions.values import number_value
from binwatch.operators import profiling, suggest
from binwatch.operators.sampling import WINDOW_COLS, plan_run, slot_value, window_records
from binwatch.plans import monitoring
from binwatch.sources.tables import read_catalog, read_log

EXACT_VALUES = f"""
WITH dlog AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY row_key) = 1),
vr AS (
  SELECT row_key, model_id, '1' AS direction, unnest(map_keys(inputs)) AS variable,
         unnest(map_values(inputs)) AS raw FROM dlog
  UNION ALL
  SELECT row_key, model_id, '2', unnest(map_keys(outputs)), unnest(map_values(outputs)) FROM dlog
)
SELECT model_id, direction, variable, raw, {kind('raw')} AS kind, {num('raw')} AS x FROM vr"""


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def exact(tables):
    groups = defaultdict(list)
    for m, d, v, raw, k, x in duck(tables).execute(EXACT_VALUES).fetchall():
        groups[(m, d, v)].append((raw, k, x))
    return groups


def _finite(values):
    return sorted(x for _, k, x in values if k == "number" and math.isfinite(x))


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_quantiles_meet_the_rank_rule(spark, tables, exact):
    rows = profiling.variable_quantiles_approx(read_log(spark, tables)).collect()
    assert rows
    for r in rows:
        values = _finite(exact[(r["model_id"], r["direction"], r["variable"])])
        assert _rank_ok(values, r["value"], r["q"]), (r, len(values))


def test_distinct_counts_within_five_percent(spark, tables, exact):
    for r in profiling.distinct_values_approx(read_log(spark, tables)).collect():
        truth = len({raw for raw, _, _ in exact[(r["model_id"], r["direction"], r["variable"])]
                     if raw is not None})
        assert abs(r["approx_distinct"] - truth) <= 0.05 * truth, (r, truth)


def test_heavy_hitters_complete_and_close(spark, tables, exact):
    got = defaultdict(dict)
    for r in profiling.heavy_hitters(read_log(spark, tables)).collect():
        got[(r["model_id"], r["direction"], r["variable"])][r["value"]] = r["est_records"]
    for key, values in exact.items():
        present = [raw for raw, _, _ in values if raw is not None]
        counts = defaultdict(int)
        for raw in present:
            counts[raw] += 1
        for raw, c in counts.items():
            share = c / len(present)
            if share >= 0.01:
                assert abs(got[key].get(raw, -10**9) - c) <= 0.001 * len(present), (key, raw)
            if share < 0.009:
                assert raw not in got[key], (key, raw)


def test_suggested_edges_meet_the_rank_rule(spark, tables):
    run = plan_run(read_catalog(spark, tables), "2025-05-20 12:34:56")
    log = read_log(spark, tables)
    values = defaultdict(list)
    for r in suggest.monitor_values(run, log).collect():
        values[r["monitor_id"]].append(r["x"])
    rows = suggest.suggested_bin_edges(run, log).orderBy("monitor_id", "position").collect()
    by_monitor = defaultdict(list)
    for r in rows:
        by_monitor[r["monitor_id"]].append(r)
    assert by_monitor
    for monitor, bins in by_monitor.items():
        xs = sorted(values[monitor])
        edges = [b["hi"] for b in bins[:-1]]
        assert bins[0]["lo"] is None and bins[-1]["hi"] is None
        assert edges == sorted(set(edges))
        assert bins[0]["label"].startswith("(-inf,") and bins[-1]["label"].endswith(",inf)")
        for edge in edges:
            assert any(_rank_ok(xs, edge, q / 10) for q in range(1, 10)), (monitor, edge)


def test_sampled_shares_within_bound(spark, tables):
    catalog, log = read_catalog(spark, tables), read_log(spark, tables)
    run = plan_run(catalog, "2025-05-20 12:34:56")
    exact = {
        r["bin_id"]: r for r in monitoring.bin_monitor_full_window(catalog, log).collect()
    }
    usable = {}
    joined = window_records(log, run, dedupe=True).join(run.monitor_bins(F.col("valid")),
                                                        WINDOW_COLS)
    x = number_value(slot_value())
    for r in joined.groupBy("bin_id").agg(
            F.count_if(x.isNotNull() & ~F.isnan(x)).alias("u")).collect():
        usable[r["bin_id"]] = r["u"]
    rows = suggest.sampled_bin_shares(run, log, fraction=0.2).collect()
    assert rows
    for r in rows:
        if r["m"] == 0:
            assert r["est_share"] is None
            continue
        truth = exact[r["bin_id"]]["bin_count"] / usable[r["bin_id"]]
        assert abs(r["est_share"] - truth) <= 3 * math.sqrt(0.25 / r["m"]) + 0.001, r
