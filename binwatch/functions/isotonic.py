"""Pool-adjacent-violators fit of a monotone step function to a few weighted points.

Used per model on its score bands (ten or so points), after Spark has aggregated the log.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

# Ship this module's code with the tasks that use it, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND_SCHEMA = (
    "model_id string, band int, lo double, hi double, records long, rate double, "
    "calibrated_rate double, direction string"
)


def pav(values: list[float], weights: list[float], increasing: bool = True) -> list[float]:
    """Weighted least-squares monotone fit of `values`, in their order."""
    sign = 1.0 if increasing else -1.0
    blocks: list[list[float]] = []  # [mean, weight, length]
    for v, w in zip(values, weights):
        blocks.append([sign * v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            m2, w2, n2 = blocks.pop()
            m1, w1, n1 = blocks.pop()
            total = w1 + w2
            mean = (m1 * w1 + m2 * w2) / total if total > 0 else (m1 + m2) / 2
            blocks.append([mean, total, n1 + n2])
    fitted: list[float] = []
    for mean, _, n in blocks:
        fitted.extend([sign * mean] * n)
    return fitted


def _sse(values, weights, fitted) -> float:
    return sum(w * (v - f) ** 2 for v, w, f in zip(values, weights, fitted))


def calibrate_bands(frame: pd.DataFrame) -> pd.DataFrame:
    """Grouped-map function: one model's bands in, with the better monotone fit added."""
    frame = frame.sort_values("band")
    rates = frame["rate"].astype(float).tolist()
    weights = frame["records"].astype(float).tolist()
    up, down = pav(rates, weights, True), pav(rates, weights, False)
    best, direction = (up, "increasing") if _sse(rates, weights, up) <= _sse(
        rates, weights, down) else (down, "decreasing")
    out = frame[["model_id", "band", "lo", "hi", "records", "rate"]].copy()
    out["calibrated_rate"] = best
    out["direction"] = direction
    return out
