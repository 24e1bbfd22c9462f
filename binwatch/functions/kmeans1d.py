"""Optimal one-dimensional k-means over weighted points, by dynamic programming.

In one dimension the best groups are runs of consecutive values, so the least total squared
deviation over k groups is a shortest-path problem over the sorted points. Each layer is
solved with the divide-and-conquer rule that the best split point only moves right as the
end point does, so a layer costs O(n log n). The points are a monitor's value buckets, whose
number Spark has already bounded, each with its count, sum and sum of squares.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Ship this module's code with the tasks that use it, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLUSTERS_SCHEMA = (
    "monitor_id string, cluster int, lo double, hi double, mean double, records long, "
    "sse double"
)


def optimal_groups(w: np.ndarray, s: np.ndarray, q: np.ndarray, k: int) -> list[tuple[int, int]]:
    """Split points 0..n into at most k runs [a, b) of least squared deviation."""
    n = len(w)
    k = max(1, min(k, n))
    cw, cs, cq = (np.concatenate([[0.0], np.cumsum(a)]) for a in (w, s, q))

    def cost(i: np.ndarray, j: int) -> np.ndarray:
        weight = cw[j] - cw[i]
        total = cs[j] - cs[i]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(weight > 0, (cq[j] - cq[i]) - total * total / weight, 0.0)

    prev = np.full(n + 1, np.inf)
    prev[0] = 0.0
    choices = []
    for _ in range(k):
        cur = np.full(n + 1, np.inf)
        arg = np.zeros(n + 1, dtype=np.int64)
        stack = [(1, n, 0, n - 1)]
        while stack:
            jlo, jhi, ilo, ihi = stack.pop()
            if jlo > jhi:
                continue
            mid = (jlo + jhi) // 2
            i = np.arange(ilo, min(ihi, mid - 1) + 1)
            values = prev[i] + cost(i, mid)
            best = int(np.argmin(values))
            cur[mid], arg[mid] = values[best], i[best]
            stack.append((jlo, mid - 1, ilo, int(arg[mid])))
            stack.append((mid + 1, jhi, int(arg[mid]), ihi))
        choices.append(arg)
        prev = cur
    runs, end = [], n
    for arg in reversed(choices):
        if end == 0:
            break
        start = int(arg[end])
        runs.append((start, end))
        end = start
    return [r for r in reversed(runs) if r[1] > r[0]]


def cluster_group(k: int):
    """A grouped-map function: one monitor's value buckets in, its k groups out."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("lo")
        w, s, q = (frame[c].to_numpy(dtype=float) for c in ("w", "s", "q"))
        lo, hi = frame["lo"].to_numpy(dtype=float), frame["hi"].to_numpy(dtype=float)
        rows = []
        for n, (a, b) in enumerate(optimal_groups(w, s, q, k), start=1):
            weight, total = w[a:b].sum(), s[a:b].sum()
            sse = max(q[a:b].sum() - total * total / weight, 0.0)
            rows.append((frame["monitor_id"].iloc[0], n, lo[a], hi[b - 1], total / weight,
                         int(weight), sse))
        return pd.DataFrame(rows, columns=["monitor_id", "cluster", "lo", "hi", "mean",
                                           "records", "sse"])

    return run
