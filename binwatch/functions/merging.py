"""Merging adjacent interval bins until each holds a minimum share of the counted values.

This runs on one monitor's bins and counts at a time, a handful of rows that the bin catalog
bounds, after Spark has done the counting.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle

# Ship this module's code with the tasks that use it, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MERGED_SCHEMA = (
    "monitor_id string, position int, lo double, hi double, lo_closed boolean, "
    "hi_closed boolean, bin_count long, source_bins long"
)


def _start_key(lo, lo_closed):
    if lo is None or (isinstance(lo, float) and math.isnan(lo)) or lo == -math.inf:
        return (0, 0.0, 0)
    return (1, float(lo), 0 if lo_closed else 1)


def _end_key(hi, hi_closed):
    if hi is None or (isinstance(hi, float) and math.isnan(hi)) or hi == math.inf:
        return (2, 0.0, 0)
    return (1, float(hi), 0 if hi_closed else -1)


def _is_empty(lo, hi, lo_closed, hi_closed) -> bool:
    if lo is not None and not math.isnan(lo) and lo == math.inf:
        return True
    if hi is not None and not math.isnan(hi) and hi == -math.inf:
        return True
    return _start_key(lo, lo_closed) > _end_key(hi, hi_closed)


def pairwise_disjoint(bins: list[dict]) -> bool:
    """True when no two bins, as sets of real numbers, share a number."""
    spans = sorted(
        (_start_key(b["lo"], b["lo_closed"]), _end_key(b["hi"], b["hi_closed"]))
        for b in bins
        if not _is_empty(b["lo"], b["hi"], b["lo_closed"], b["hi_closed"])
    )
    for (_, prev_end), (start, _) in zip(spans, spans[1:]):
        if start <= prev_end:
            return False
    return True


def merge_min_share(bins: list[dict], min_share: float) -> list[dict]:
    """Merge the smallest bin into its smaller neighbour until every bin holds min_share.

    Bins are ordered by lower bound, unbounded first. Ties pick the leftmost smallest bin
    and, between neighbours of equal count, the left one.
    """
    def order(b):
        return (_start_key(b["lo"], b["lo_closed"]), _end_key(b["hi"], b["hi_closed"]))

    cur = [dict(b, source_bins=1) for b in sorted(bins, key=order)]
    total = sum(b["bin_count"] for b in cur)
    while len(cur) > 1:
        smallest = min(range(len(cur)), key=lambda i: (cur[i]["bin_count"], i))
        if not cur[smallest]["bin_count"] < min_share * total:
            break
        if smallest == 0:
            other = 1
        elif smallest == len(cur) - 1:
            other = smallest - 1
        else:
            left, right = smallest - 1, smallest + 1
            other = left if cur[left]["bin_count"] <= cur[right]["bin_count"] else right
        a, b = sorted((smallest, other))
        left_bin, right_bin = cur[a], cur[b]
        merged = {
            "lo": left_bin["lo"],
            "lo_closed": left_bin["lo_closed"],
            "hi": right_bin["hi"],
            "hi_closed": right_bin["hi_closed"],
            "bin_count": left_bin["bin_count"] + right_bin["bin_count"],
            "source_bins": left_bin["source_bins"] + right_bin["source_bins"],
        }
        cur[a:b + 1] = [merged]
    return cur


def merge_group(min_share: float):
    """A grouped-map function: one monitor's counted bins in, its merged bins out."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        columns = ["monitor_id", "position", "lo", "hi", "lo_closed", "hi_closed",
                   "bin_count", "source_bins"]
        bins = [
            {
                "lo": None if pd.isna(r.lo) else float(r.lo),
                "hi": None if pd.isna(r.hi) else float(r.hi),
                "lo_closed": bool(r.lo_closed),
                "hi_closed": bool(r.hi_closed),
                "bin_count": int(r.bin_count),
            }
            for r in frame.itertuples()
        ]
        eligible = (
            len(bins) > 0
            and not frame["is_point"].any()
            and frame[["direction", "variable"]].drop_duplicates().shape[0] == 1
            and pairwise_disjoint(bins)
        )
        if not eligible:
            return pd.DataFrame(columns=columns)
        merged = merge_min_share(bins, min_share)
        monitor = frame["monitor_id"].iloc[0]
        return pd.DataFrame(
            [
                (monitor, i + 1, m["lo"], m["hi"], m["lo_closed"], m["hi_closed"],
                 m["bin_count"], m["source_bins"])
                for i, m in enumerate(merged)
            ],
            columns=columns,
        )

    return run
