"""Version comparison, name mismatches and text dates against plain Python over all records."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest
from builders import log as made_log
from pyspark.sql import functions as F

from binwatch.functions.date_patterns import compile_pattern, read_date_ms
from binwatch.functions.labels import number_text
from binwatch.functions.times import to_epoch_ms
from binwatch.operators.catalog import active_monitors
from binwatch.operators.dates import text_date_spans
from binwatch.operators.names import monitor_name_mismatches
from binwatch.operators.skew import running_sums
from binwatch.plans.versions import version_comparison
from binwatch.sources.tables import read_catalog, read_log


def records_of(log) -> dict[str, list]:
    """Distinct records by model."""
    found = defaultdict(list)
    for r in {r["row_key"]: r for r in log.collect()}.values():
        found[r["model_id"]].append(r)
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_compared_by_sorting_all_values(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    catalog, log = read_catalog(spark, tables), read_log(spark, tables)
    start, end = to_epoch_ms("2025-03-15"), to_epoch_ms("2025-05-15")
    values = defaultdict(list)
    for model, records in records_of(log).items():
        for r in records:
            if r["create_time_ms"] is not None and start <= r["create_time_ms"] < end:
                for side, direction in (("inputs", "1"), ("outputs", "2")):
                    for name, raw in (r[side] or {}).items():
                        x = number_text(raw) if raw is not None else None
                        if x is not None and math.isfinite(x):
                            values[model, direction, name].append(x)
    parents = defaultdict(list)
    for r in catalog.model_versions.collect():
        if r["model_key"] is not None:
            parents[r["model_key"]].append(r["model_id"])
    expected = {}
    for key, models in parents.items():
        for a in models:
            for b in (m for m in models if a < m):
                for of, direction, name in [k for k in values if k[0] == a and (b, *k[1:]) in values]:
                    xs, ys = sorted(values[of, direction, name]), sorted(values[b, direction, name])
                    ks = max(abs(sum(x <= v for x in xs) / len(xs) - sum(y <= v for y in ys) / len(ys))
                             for v in {*xs, *ys})
                    expected[key, a, b, direction, name] = (len(xs), len(ys), sum(xs) / len(xs), sum(ys) / len(ys), ks)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in
           version_comparison(catalog.model_versions, log, "2025-03-15", "2025-05-15").collect()}
    assert expected and got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, rel=1e-9), key


def test_running_sums_of_a_group_that_spans_many_ranges(spark):
    rows = [("hot" if i % 10 else f"g{i % 70}", (i * 37) % 2000, i) for i in range(2000)]
    got = running_sums(spark.createDataFrame(rows, "g string, at long, n long"), ["g"], "at", ["n"]).collect()
    sums = defaultdict(int)
    expected = set()
    for g, at, n in sorted(rows):
        sums[g] += n
        expected.add((g, at, sums[g]))
    assert len(got) == 2000 and {tuple(r) for r in got} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_mismatches_equal_those_found_in_all_records(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    catalog, log = read_catalog(spark, tables), read_log(spark, tables)
    records = records_of(log)
    held = {m: {side: {k for r in rs for k, v in (r[side] or {}).items() if v is not None}
                for side in ("inputs", "outputs")} for m, rs in records.items()}
    models = {r["monitor_id"]: r["model_id"] for r in active_monitors(catalog).collect()}
    expected = set()
    for b in catalog.bins.collect():
        if b["monitor_id"] in models and b["status"] not in (None, "1") and None not in (b["direction"], b["variable"]):
            model, name = models[b["monitor_id"]], b["variable"]
            own, other = ("inputs", "outputs") if b["direction"] == "1" else ("outputs", "inputs")
            names = held.get(model, {"inputs": set(), "outputs": set()})
            if name not in names[own]:
                meant = [n for n in names[own] if n.strip(" ").lower() == name.strip(" ").lower()]
                expected.add((b["monitor_id"], b["direction"], name, len(records.get(model, [])),
                              min(meant, default=None), name in names[other]))
    got = monitor_name_mismatches(catalog, log).collect()
    assert len(got) == len(expected) > 0 and {tuple(r) for r in got} == expected


DATES = ["2024-02-29", " 2024-02-29 ", "2023-02-29", "2024-2-29", "2024-12-31", "1969-07-20", "0001-01-01",
         "2024-02-29 ", "2024-02-29\n", "x2024-02-29", "", None, "2024-13-01", "2024-00-10"]


@pytest.mark.parametrize("fmt, python, texts", [
    ("yyyy-MM-dd", "%Y-%m-%d", DATES),
    ("dd.MM.yyyy HH:mm", "%d.%m.%Y %H:%M", ["01.02.2025 23:59", "01.02.2025 24:00", "31.04.2025 00:00", "1.2.2025 01:00"]),
    ("yyyyMMdd'T'HHmmss", "%Y%m%dT%H%M%S", ["20250601T000000", "20250601 000000", "20250601T000060"]),
    ("HH 'o''clock', yyyy/MM/dd", "%H o'clock, %Y/%m/%d", ["07 o'clock, 2025/06/01", "07 oclock, 2025/06/01"]),
])
def test_dates_in_several_forms(spark, fmt, python, texts):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ms for r in table.select("i", read_date_ms(F.col("t"), fmt).alias("ms")).collect()}
    for i, text in enumerate(texts):
        try:
            when = dt.datetime.strptime(text.strip(" "), python)
            exact = when.strftime(python).zfill(len(text.strip(" "))) == text.strip(" ")
        except (ValueError, AttributeError):
            exact = False
        delta = (when - dt.datetime(1970, 1, 1)) if exact else None
        assert got[i] == (delta and delta // dt.timedelta(milliseconds=1)), text


def test_forms_that_cannot_be_read():
    for fmt in ("yyyy-MMM-dd", "yyyyy", "dd/dd", "hh:mm"):
        with pytest.raises(ValueError):
            compile_pattern(fmt)


def test_spans_and_shifted_dates(spark):
    """Made-up display times; the second row is a copy of the first."""
    rows = [("a", "M", "2025-05-30 12:00:00", {}, {})] * 2 + [
        ("b", "M", "2025-06-03 00:00:01", {}, {}), ("c", "M", "2025-02-30 00:00:00", {}, {}), ("d", "M", None, {}, {})]
    log = made_log(spark, [(k, m, None, i, o) for k, m, _, i, o in rows]).drop("create_time_text")
    texts = spark.createDataFrame([(k, t) for k, _, t, _, _ in rows[1:]], "row_key string, create_time_text string")
    got = {r.row_key: tuple(r)[1:] for r in text_date_spans(log.join(texts, "row_key")).collect()}
    assert got == {"a": (2, 1, "2025-06-06 12:00:00"), "b": (-1, 0, "2025-06-10 00:00:01"),
                   "c": (None, None, None), "d": (None, None, None)}
    fixed = text_date_spans(log, "2024-01-31", "2024-03-01", "yyyy-MM-dd", 1).where("row_key = 'a'").collect()
    assert [tuple(r)[1:] for r in fixed] == [(31, 2, "2024-02-01")]
