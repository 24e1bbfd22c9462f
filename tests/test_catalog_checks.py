"""Bin tiling checks against a brute-force version, and the watermark's late-record cut."""

from __future__ import annotations

import itertools
import math
import os
import tempfile
from collections import defaultdict

from builders import log

from binwatch.functions.labels import compile_label_text
from binwatch.operators.catalog import active_monitors, bin_tiling_check
from binwatch.sources.tables import read_catalog
from binwatch.streaming import jobs


def _real_set(lo, hi, lo_closed, hi_closed):
    """(start, end) keys of the real numbers in a bin, or None when it holds none."""
    start = (0, 0.0, 0) if lo is None or lo == -math.inf else (1, lo, 0 if lo_closed else 1)
    end = (2, 0.0, 0) if hi is None or hi == math.inf else (1, hi, 0 if hi_closed else -1)
    if (lo is not None and lo == math.inf) or (hi is not None and hi == -math.inf):
        return None
    return (start, end) if start <= end else None


def _covers_all(spans):
    spans = sorted(spans)
    if not spans or spans[0][0][0] != 0:
        return False
    reach = spans[0][1]
    for start, end in spans[1:]:
        if reach[0] == 2:
            return True
        gap = reach[1] < start[1] or (reach[1] == start[1] and reach[2] < 0 and start[2] > 0)
        if start[0] != 0 and gap:
            return False
        reach = max(reach, end)
    return reach[0] == 2


def test_tiling_matches_brute_force(spark, data_root):
    catalog = read_catalog(spark, os.path.join(data_root, "sf0.01"))
    active = {r["monitor_id"] for r in active_monitors(catalog).collect()}
    bins = defaultdict(list)
    for b in catalog.bins.collect():
        if b["monitor_id"] in active and b["status"] is not None and b["status"] != "1":
            bins[b["monitor_id"]].append(b)
    got = {r["monitor_id"]: r for r in bin_tiling_check(catalog).collect()}
    assert set(got) == set(bins)
    for monitor, rows in bins.items():
        usable = [compile_label_text(b["label"]) for b in rows
                  if compile_label_text(b["label"])[-1] and b["direction"] is not None
                  and b["variable"] is not None]
        spans = [s for s in (_real_set(*c[:4]) for c in usable) if s is not None]
        pairs = sum(1 for a, b in itertools.combinations(spans, 2)
                    if max(a[0], b[0]) <= min(a[1], b[1]))
        row = got[monitor]
        assert row["live_bins"] == len(rows)
        assert row["invalid_bins"] == len(rows) - len(usable)
        assert row["overlapping_pairs"] == pairs, monitor
        assert row["covers_all"] == _covers_all(spans), monitor


def test_watermark_drops_records_scored_too_late(spark):
    # Made-up arrivals: hour 10 fills up, then the stream moves to hour 13, then a record
    # scored at 10:30 arrives and is more than one hour behind: it is dropped.
    landing = tempfile.mkdtemp(prefix="run-")
    batches = [
        [("a1", "A", "2025-05-01 10:05:00", {}, {}), ("a2", "A", "2025-05-01 10:10:00", {}, {})],
        [("a3", "A", "2025-05-01 13:00:00", {}, {})],
        [("a4", "A", "2025-05-01 10:30:00", {}, {}), ("a5", "A", "2025-05-01 15:00:00", {}, {})],
    ]
    root = tempfile.mkdtemp(prefix="run-")
    for i, rows in enumerate(batches):
        log(spark, rows).coalesce(1).write.parquet(f"{landing}/part{i}")
        src = [f for f in os.listdir(f"{landing}/part{i}") if f.endswith(".parquet")][0]
        os.link(f"{landing}/part{i}/{src}", f"{landing}/score_log-{i}.parquet")
        jobs._finish(jobs.watermarked_hourly_counts(
            jobs.log_stream(spark, landing), jobs.StreamRun(root)))
    counts = {str(r["hour"]): r["records"] for r in spark.read.parquet(f"{root}/counts").collect()}
    assert counts.get("2025-05-01 10:00:00") == 2
