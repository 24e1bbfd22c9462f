"""Bin labels, value parsing and membership, on made-up records covering every label form."""

from __future__ import annotations

import math

from builders import log, one_monitor

from binwatch.functions.labels import compile_label_text
from binwatch.plans.monitoring import bin_monitor

# label -> expected count over the eleven values below (None: the label is invalid)
EXPECTED = {
    "[0,1]": 4,
    "[0,1)": 2,
    "(0,1]": 3,
    "(0,1)": 1,
    "[1,inf)": 5,
    "(1,INF)": 3,
    "(-inf,1]": 5,
    "(-inf,1)": 3,
    "1": 2,
    "[0, 2]": 5,
    "(1,Infinity)": 2,
    "[100,200)": 0,
    "[5,1]": 0,
    "(-inf,inf)": 8,
    "[-inf,1]": 5,
    "[1,inf]": 5,
    "(1,+inf)": 3,
    "(1, inf)": 3,
    "]0,1[": None,
    "[0,1,2]": None,
    "[0,NaN]": None,
    "[1]": None,
    "abc": None,
}
VALUES = ["-1", "0", "0.5", "1", "1.0", " 2 ", "10", "NaN", "Infinity", "", None]


def test_every_label_form_counts_as_specified(spark):
    labels = list(EXPECTED)
    cat = one_monitor(spark, "11", labels, "2024-01-02 10:45:00")
    rows = [
        (f"k{i:02d}", "A", f"2024-01-02 11:{i:02d}:00",
         {}, {} if v is None else {"score": v})
        for i, v in enumerate(VALUES)
    ]
    got = {
        r["bin_id"]: r["bin_count"]
        for r in bin_monitor(cat, log(spark, rows), "2024-01-02 13:20:00").collect()
    }
    for i, label in enumerate(labels, start=1):
        expected = EXPECTED[label]
        bin_id = f"b{i:02d}"
        if expected is None:
            assert bin_id not in got, label
        else:
            assert got.get(bin_id) == expected, (label, got.get(bin_id))


def test_label_parser_fields():
    assert compile_label_text("[10,50)") == (10.0, 50.0, True, False, False, True)
    assert compile_label_text(" (-inf, 0.1] ") == (None, 0.1, False, True, False, True)
    lo, hi, lo_c, hi_c, point, valid = compile_label_text("(-Infinity,32]")
    assert lo == -math.inf and hi == 32.0 and not lo_c and hi_c and valid
    assert compile_label_text("24.0") == (24.0, 24.0, True, True, True, True)
    for bad in ("web", "", None, "（0,1]", "[0,NaN]", "NaN", "[,1]"):
        assert compile_label_text(bad)[-1] is False, bad


def test_sample_size_gate_and_skip_of_invalid_catalog_items(spark):
    # Sample size with spaces passes; the run counts the two latest keys only.
    cat = one_monitor(spark, " 2 ", ["[0,10)", "web"], "2024-01-02 10:45:00")
    rows = [
        ("k1", "A", "2024-01-02 11:00:00", {}, {"score": "1"}),
        ("k2", "A", "2024-01-02 11:10:00", {}, {"score": "20"}),
        ("k3", "A", "2024-01-02 11:20:00", {}, {"score": "3"}),
        ("k3", "A", "2024-01-02 11:20:00", {}, {"score": "3"}),
    ]
    got = {r["bin_id"]: (r["bin_count"], r["baseline"])
           for r in bin_monitor(cat, log(spark, rows), "2024-01-02 13:20:00").collect()}
    assert got == {"b01": (1, 2)}
