"""Shape of the monitoring plans: one pruned log scan, a per-partition top-N, no pair joins."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from binwatch.operators import sampling
from binwatch.operators.binning import bin_matches, unbinned_values, variable_values
from binwatch.operators.sampling import WINDOW_COLS, plan_run, top_by_size, window_records
from binwatch.plans.monitoring import bin_monitor
from binwatch.sources.tables import read_catalog, read_log


def final_plan(df) -> list[str]:
    """Every line of the plan that ran, those of cached and reused parts included."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def log_scans(lines: list[str]) -> list[str]:
    return [line for line in lines if "score_log.parquet" in line and "FileScan" in line]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return read_catalog(spark, folder), read_log(spark, folder)


def test_records_of_all_windows_take_one_pruned_scan(tables):
    catalog, log = tables
    lines = final_plan(window_records(log, plan_run(catalog)))
    scans = log_scans(lines)
    assert scans and len(set(re.sub(r"#\d+L?|^[ :+*()\d-]+", "", x) for x in scans)) == 1, scans
    assert "PushedFilters" in scans[0] and "create_time_ms" in scans[0] and "In(model_id" in scans[0]


@pytest.mark.parametrize("query", [variable_values, bin_matches, unbinned_values])
def test_later_steps_do_not_read_the_log_again(tables, query):
    catalog, log = tables
    assert not log_scans(final_plan(query(plan_run(catalog), log)))


def test_no_pair_joins_and_no_python_on_the_log(tables, monkeypatch):
    """Samples are written on the way; the plans of what is written count too."""
    written, write = [], sampling.checkpointed
    monkeypatch.setattr(sampling, "checkpointed", lambda df: written.extend(final_plan(df)) or write(df))
    text = "\n".join([*final_plan(bin_monitor(*tables)), *written])
    assert "WindowGroupLimit" in text
    for op in ("BroadcastNestedLoopJoin", "CartesianProduct"):
        assert op not in text


def test_small_windows_are_cut_by_their_own_size(spark, tables):
    """With N of 20 and of 250,000 in one run, each is cut to its own N in every partition."""
    run = plan_run(tables[0])
    run.size_limits[:] = [20, 250_000]
    rows = spark.range(4000).select(
        F.lit("m").alias("scan_model"), F.lit(0).alias("start_ms"), F.lit(1).alias("end_ms"),
        F.when(F.col("id") % 2 == 0, 20).otherwise(250_000).alias("sample_size"),
        F.format_string("%05d", "id").alias("row_key"), F.col("id").alias("create_time_ms"),
    )
    top = top_by_size(rows, WINDOW_COLS, run, "row_key")
    cuts = {int(x) for line in final_plan(top) for x in re.findall(r"WindowGroupLimit .*?, (\d+), Partial", line)}
    assert cuts == {20, 250_000}
    assert {r["sample_size"]: r["count"] for r in top.groupBy("sample_size").count().collect()} == {
        20: 20, 250_000: 2000}
