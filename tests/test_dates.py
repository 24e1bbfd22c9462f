"""Time jobs on made-up display times and epoch values."""

from __future__ import annotations

from builders import log
from pyspark.sql import functions as F

from binwatch.functions.times import to_epoch_ms
from binwatch.operators import dates


def _texts(spark, texts):
    data = [(f"k{i}", "A", None, t, {}, {}) for i, t in enumerate(texts)]
    from binwatch import schemas

    return spark.createDataFrame(data, schemas.SCORE_LOG)


def test_normalize_accepts_the_four_forms_strictly(spark):
    texts = ["2024/01/02 03:04:05", "2024-01-02 03:04:05", "20240102 03:04:05",
             "2024/1/2 3:04:05", " 2024-01-02 03:04:05 ", "2024-01-02T03:04:05.678",
             "2024-01-02T03:04:05.5", "2024-02-30 00:00:00", "2024-01-02 24:00:00",
             "junk", None, "2024-01-02 03:04:05x"]
    got = {r["row_key"]: r for r in dates.normalize_timestamps(_texts(spark, texts)).collect()}
    base = 1704164645000
    for i in range(5):
        assert got[f"k{i}"]["epoch_ms"] == base and got[f"k{i}"]["valid"]
    assert got["k5"]["epoch_ms"] == base + 678 and got["k5"]["epoch_s"] == base // 1000
    assert got["k6"]["epoch_ms"] == base + 500
    assert got["k0"]["text"] == "2024-01-02 03:04:05"
    for i in range(7, 12):
        assert got[f"k{i}"]["valid"] is False and got[f"k{i}"]["epoch_ms"] is None


def test_label_ages_bounds_and_retention(spark):
    rows = log(spark, [
        ("a", "A", "2024-01-02 03:04:05.678", {}, {}),
        ("b", "A", "2024-03-01 15:30:00.250", {}, {}),
        ("c", "A", "2024-01-02 23:59:59", {}, {}),
        ("d", "A", None, {}, {}),
    ])
    labels = {r["row_key"]: r["text"] for r in dates.label_event_times(rows).collect()}
    assert labels["a"] == "2024-01-02 03:04:05" and labels["d"] is None
    bounds = {r["row_key"]: r for r in dates.lookback_bounds(rows, days=1, hours=3).collect()}
    assert str(bounds["b"]["day_end"]) == "2024-02-29 23:59:59.250000"
    assert str(bounds["b"]["hours_before"]) == "2024-03-01 12:30:00.250000"
    assert bounds["b"]["shifted_day_compact"] == "20240302"
    keep = {r["row_key"]: r for r in dates.retention_schedule(rows, days=1).collect()}
    assert keep["c"]["ttl_s"] == 2
    assert keep["b"]["expires_epoch_s"] * 1000 == to_epoch_ms("2024-03-02 00:00:00")
    ages = {r["row_key"]: r for r in dates.record_ages(rows, "2024-01-03 01:00:00").collect()}
    assert ages["c"]["elapsed_days"] == 0 and ages["c"]["inclusive_days"] == 1
    assert ages["d"]["elapsed_days"] == -1 and ages["d"]["inclusive_days"] is None


def test_months_ignore_the_day(spark):
    rows = log(spark, [("a", "A", "2024-01-31 12:00:00", {}, {})])
    got = dates.record_ages(rows, "2024-02-01 00:00:00").select("months").first()[0]
    assert got == 1
    negative = dates.record_ages(rows, "2024-01-30 00:00:00").select(
        F.col("elapsed_days")).first()[0]
    assert negative == -1
