"""Counts by segments of the number line against a test of every value with every bin."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from binwatch.functions.labels import compile_label_text, number_text
from binwatch.operators.segments import SegmentIndex, bin_sums

LABELS = [
    "[0,10)", "[5,15]", "(10,20)", "[10,10]", "10", "(-inf,0)", "(-inf,+inf)", "[15,inf)", "(20,20)",
    "[20,5]", "(-0.0,1)", "[-5,-0.0]", "(5,Infinity]", "(5,Infinity)", "[-Infinity,3)", "0.1", "1e3",
]
VALUES = ["-7", "-0", "0", "0.1", "0.5", "5", " 10 ", "10.0", "12", "15", "15.5", "20", "999", "1e3", "inf",
          "-inf", "NaN", "", "x", None]


def test_sums_equal_a_test_of_every_value_with_every_bin(spark):
    """Bins overlap, are open, single points, reversed or empty; made-up values and copies of rows."""
    bins = [(f"{slot}-{i}", "m", "A", slot, *compile_label_text(label)[:4]) for slot in (1, 2)
            for i, label in enumerate(LABELS) if slot == 1 or i % 3 == 0]
    bins.append(("none", "m", "A", None, *compile_label_text("[0,1]")[:4]))
    table = spark.createDataFrame(
        bins, "bin_id string, monitor_id string, model_id string, var_index int, lo double, hi double, "
              "lo_closed boolean, hi_closed boolean"
    )
    rows = [(f"k{i}", "A", [v, VALUES[-i]], i % 2) for i, v in enumerate(VALUES)] * 2
    log = spark.createDataFrame(rows, "row_key string, model_id string, vals array<string>, half int")
    index = SegmentIndex(table)
    counts = index.count(log, 1, half=F.col("half"))
    got = {(r.bin_id, r.half): (r.hits, r.usable, r.records)
           for r in bin_sums(counts, index.lookups(), ["bin_id", "half"]).collect()}
    for bin_id, _, _, slot, lo, hi, lo_closed, hi_closed in bins:
        for half in (0, 1):
            held = {key: vals for key, _, vals, h in rows if h == half}.values()
            xs = [number_text(v[slot - 1] or "") for v in held] if slot else []
            xs = [x for x in xs if x is not None and not math.isnan(x)]
            hits = sum((lo is None or x > lo or (lo_closed and x == lo))
                       and (hi is None or x < hi or (hi_closed and x == hi)) for x in xs)
            assert got[bin_id, half] == (hits, len(xs), len(held)), bin_id


def test_records_of_models_without_bins_are_counted(spark):
    log = spark.createDataFrame([("k", "B", ["1"])], "row_key string, model_id string, vals array<string>")
    none = spark.createDataFrame([], "bin_id string, monitor_id string, model_id string, var_index int, "
                                     "lo double, hi double, lo_closed boolean, hi_closed boolean")
    assert [tuple(r) for r in SegmentIndex(none).count(log, 1).collect()] == [("B", -1, 0, 1)]
