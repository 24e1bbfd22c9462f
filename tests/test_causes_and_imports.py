"""What moved an output bin, runs of equal values, and merged partial counts, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from functools import cache
from itertools import groupby

import pytest
from builders import log as made_log
from oracle import spark_rows
from binwatch.functions.labels import number_text
from binwatch.operators.catalog import  monitor_bins
from binwatch.operators.frozen import frozen_values


read_number = cache(number_text)


def held_by(b, record) -> bool:
    if b.direction is None or b.variable is None:
        return False
    raw = ((record.inputs if b.direction == "1" else record.outputs) or {}).get(b.variable)
    if raw is None:
        return False
    if b.is_text:
        return raw.strip(" ") == b.label.strip(" ")
    x = read_number(raw)
    if not b.valid or x is None or x != x:
        return False
    above = b.lo is None or x > b.lo or (b.lo_closed and x == b.lo)
    return above and (b.hi is None or x < b.hi or (b.hi_closed and x == b.hi))


@pytest.mark.parametrize("min_records", [1, 3])
def test_runs_of_equal_values_over_and_within_spans_of_time(spark, min_records):
    """Keys are made up: many share a beginning, so that runs end inside a span of time and at its edges."""
    draw = random.Random(5)
    rows = []
    for k in range(400):
        value = draw.choice(["1", "1.0", "", None]) if k % 50 > 20 else "7"
        outputs = {} if draw.random() < 0.2 else {"score": value}
        rows.append((f"{k // 9:07d}-{k:05d}", draw.choice(["a", None]), None, None, outputs))
    expected = Counter()
    for model in ("a", None):
        held = [(r[0], r[4]["score"]) for r in rows if r[1] == model and r[4].get("score") is not None]
        for value, run in groupby(held, key=lambda r: r[1]):
            keys = [key for key, _ in run]
            if len(keys) >= min_records:
                expected[model, "2", "score", keys[0], keys[-1], value, len(keys)] += 1
    draw.shuffle(rows)
    assert spark_rows(frozen_values(made_log(spark, rows + rows[:50]), min_records)) == expected
