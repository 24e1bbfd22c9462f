"""PSI, merged bins, backfills, run deltas and value clusters against brute-force versions."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from binwatch.functions.kmeans1d import optimal_groups
from binwatch.functions.labels import compile_label_text, number_text
from binwatch.functions.merging import merge_min_share
from binwatch.functions.times import to_epoch_ms
from binwatch.operators import suggest
from binwatch.operators.catalog import active_monitors
from binwatch.operators.sampling import plan_run
from binwatch.plans import monitoring
from binwatch.sources.tables import read_catalog, read_log


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _in(x, lo, hi, lo_closed, hi_closed):
    if x is None or math.isnan(x):
        return False
    low = lo is None or x > lo or (lo_closed and x == lo)
    high = hi is None or x < hi or (hi_closed and x == hi)
    return low and high


def psi_by_hand(catalog, log, ref, currents):
    """(psi, bins_used, ref records, current records) by (monitor, start of the current period)."""
    records = {r["row_key"]: r for r in log.where("create_time_ms is not null").collect()}.values()
    monitors = {r["monitor_id"]: r["model_id"] for r in
                active_monitors(catalog).where("psi_flag = '1'").collect()}
    bins = [r for r in catalog.bins.collect()
            if r["monitor_id"] in monitors and r["status"] not in (None, "1")
            and r["direction"] is not None and r["variable"] is not None
            and compile_label_text(r["label"])[-1]]
    of_model = defaultdict(list)
    for r in records:
        of_model[r["model_id"]].append(r)
    found = {}
    for monitor, model in monitors.items():
        periods = {p: [r for r in of_model[model] if p[0] <= r["create_time_ms"] < p[1]]
                   for p in (ref, *currents)}
        shares = defaultdict(dict)
        for b in (b for b in bins if b["monitor_id"] == monitor):
            lo, hi, lc, hc, _, _ = compile_label_text(b["label"])
            side = "inputs" if b["direction"] == "1" else "outputs"
            for p, rs in periods.items():
                xs = [number_text((r[side] or {}).get(b["variable"]) or "") for r in rs]
                usable = [x for x in xs if x is not None and not math.isnan(x)]
                hits = sum(_in(x, lo, hi, lc, hc) for x in usable)
                shares[b["bin_id"]][p] = hits / len(usable) if usable else None
        for p in currents:
            both = [(s[ref], s[p]) for s in shares.values() if s[ref] and s[p]]
            psi = sum((c - r) * math.log(c / r) for r, c in both) if both else None
            found[monitor, p[0]] = (psi, len(both), len(shares) - len(both), len(periods[ref]), len(periods[p]))
    return found


def assert_psi(got, expected):
    assert got.keys() == expected.keys()
    for key, (psi, *numbers) in expected.items():
        assert got[key][1:] == tuple(numbers), key
        assert got[key][0] == (psi if psi is None else pytest.approx(psi, rel=1e-9, abs=1e-12)), key


def day(text: str) -> int:
    return to_epoch_ms(text)


def test_merge_min_share_brute_force():
    bins = [
        {"lo": None, "hi": 10.0, "lo_closed": False, "hi_closed": False, "bin_count": 1},
        {"lo": 10.0, "hi": 20.0, "lo_closed": True, "hi_closed": False, "bin_count": 50},
        {"lo": 20.0, "hi": 30.0, "lo_closed": True, "hi_closed": False, "bin_count": 2},
        {"lo": 30.0, "hi": None, "lo_closed": True, "hi_closed": False, "bin_count": 47},
    ]
    merged = merge_min_share(bins, 0.05)
    assert [(m["lo"], m["hi"], m["bin_count"], m["source_bins"]) for m in merged] == [
        (None, 20.0, 51, 2), (20.0, None, 49, 2)]


def test_backfill_and_delta_equal_single_runs(spark, tables):
    catalog, log = read_catalog(spark, tables), read_log(spark, tables)
    days = monitoring.bin_monitor_backfill(catalog, log, "2025-05-01", "2025-05-03").collect()
    expected = []
    for day in ("2025-05-01", "2025-05-02", "2025-05-03"):
        expected += monitoring.bin_monitor(catalog, log, f"{day} 00:00:00").collect()
    assert sorted(map(tuple, days)) == sorted(map(tuple, expected))
    delta = {r["bin_id"]: r for r in monitoring.bin_count_delta(catalog, log).collect()}
    first = {r["bin_id"]: r["bin_count"]
             for r in monitoring.bin_monitor(catalog, log, "2025-05-01 00:00:00").collect()}
    second = {r["bin_id"]: r["bin_count"] for r in monitoring.bin_monitor(catalog, log).collect()}
    assert set(delta) == set(first) | set(second)
    for bin_id, r in delta.items():
        assert r["count_1"] == first.get(bin_id) and r["count_2"] == second.get(bin_id)


def _optimal_sse(xs, k):
    """Exact one-dimensional k-means cost by dynamic programming (small inputs only)."""
    xs = sorted(xs)
    n = len(xs)
    pre, pre2 = [0.0], [0.0]
    for x in xs:
        pre.append(pre[-1] + x)
        pre2.append(pre2[-1] + x * x)

    def cost(i, j):
        s, s2, m = pre[j] - pre[i], pre2[j] - pre2[i], j - i
        return s2 - s * s / m

    best = [[math.inf] * (n + 1) for _ in range(k + 1)]
    best[0][0] = 0.0
    for c in range(1, k + 1):
        for j in range(c, n + 1):
            best[c][j] = min(best[c - 1][i] + cost(i, j) for i in range(c - 1, j))
    return min(best[c][n] for c in range(1, k + 1))


def test_value_clusters_close_to_optimal(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    catalog, log = read_catalog(spark, tables), read_log(spark, tables)
    run = plan_run(catalog, "2025-05-20 12:34:56")
    values = defaultdict(list)
    for r in suggest.monitor_values(run, log).collect():
        values[r["monitor_id"]].append(r["x"])
    clusters = suggest.value_clusters(run, log, k=3)
    sse = defaultdict(float)
    for r in clusters.collect():
        sse[r["monitor_id"]] += r["sse"]
    checked = 0
    for monitor, xs in values.items():
        if 3 < len(xs) <= 120:
            best = _optimal_sse(xs, 3)
            assert best * (1 - 1e-6) - 1e-6 <= sse[monitor] <= 1.05 * best + 1e-6, monitor
            checked += 1
    assert checked


def test_value_clusters_of_many_values_keep_to_the_tolerance(spark, data_root):
    """Monitors with over 500 different values, among them ones with a few huge values."""
    tables = os.path.join(data_root, "sf0.01")
    run = plan_run(read_catalog(spark, tables), "2025-05-20 12:34:56")
    values = suggest.monitor_values(run, read_log(spark, tables)).select("monitor_id", "x").toPandas()
    sse = suggest.cluster_values(spark.createDataFrame(values), k=5).toPandas().groupby("monitor_id").sse.sum()
    checked = 0
    for monitor, own in values.groupby("monitor_id"):
        points = own.x.value_counts().sort_index()
        x, n = points.index.to_numpy(float), points.to_numpy(float)
        if len(x) > 500:
            best = 0.0
            for a, b in optimal_groups(n, n * x, n * x * x, 5):
                mean = (n[a:b] * x[a:b]).sum() / n[a:b].sum()
                best += (n[a:b] * (x[a:b] - mean) ** 2).sum()
            assert best * (1 - 1e-6) <= sse[monitor] <= 1.05 * best, monitor
            checked += 1
    assert checked > 5
