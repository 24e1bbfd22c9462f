"""The monitoring job on records that may lack a model or a scoring time.

Filters that only reject other values let records pass that have none: such a record is in the window
of every model, or of every period. These records are few in a sound log but may be many in a broken
one, so they are cut to the newest before they are dealt out to windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.functions.times import to_epoch_ms
from binwatch.operators.binning import gated, sample_bin_counts
from binwatch.operators.sampling import (
    DEFAULT_AS_OF,
    WINDOW_COLS,
    MonitorRun,
    plan_run,
    sample_order,
    spread_small_input,
    value_array,
    window_samples,
)
from binwatch.operators.skew import top_n_per_group
from binwatch.plans.monitoring import result_rows
from binwatch.sources.results import ResultsTable
from binwatch.sources.tables import Catalog, checkpointed, new_work_dir, read_catalog, read_log


def incomplete_records(log: DataFrame, run: MonitorRun) -> DataFrame:
    """The windows' newest records among those without a model or a scoring time.

    A window is open to all records scored after it starts. Of the records that are in the same
    windows, only the newest of the run's largest sample size can be in a sample.
    """
    starts = sorted(r["start_ms"] for r in run.windows.select("start_ms").distinct().collect())
    opened = F.array(*map(F.lit, starts)).cast("array<long>")
    model, time = F.col("model_id"), F.col("create_time_ms")
    in_scan = F.lit(True) if run.scan_models is None else model.isin(run.scan_models)
    in_time = (time > F.lit(run.min_start)) & (time < F.lit(run.max_end))
    loose = log.where((model.isNull() & (time.isNull() | in_time)) | (time.isNull() & in_scan)).select(
        "row_key", "model_id", "create_time_ms", value_array(run, F.col("inputs"), F.col("outputs")).alias("vals"),
        F.filter(opened, lambda start: time.isNull() | (start < time)).alias("starts"),
        F.lit(run.max_n).alias("most"),
    ).withColumn("open", F.size("starts"))
    newest = checkpointed(top_n_per_group(
        spread_small_input(loose), ["model_id", "open"], sample_order("row_key"), "row_key", "most",
        max(run.max_n, 1), dedupe=True,
    ).drop("rank", "most", "open"))
    dealt = newest.withColumn("start_ms", F.explode("starts")).drop("starts")
    windows = run.broadcast_windows().select(*WINDOW_COLS)
    columns = [*WINDOW_COLS, "row_key", "create_time_ms", "vals"]
    nameless = dealt.where("model_id is null").join(windows, "start_ms").select(*columns)
    named = dealt.withColumn("scan_model", F.col("model_id")).join(windows, ["scan_model", "start_ms"])
    return nameless.union(named.select(*columns))


def bin_monitor_keep_missing(catalog: Catalog, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Result rows of a run in which records without a model or a scoring time pass the test on it."""
    run = plan_run(catalog, as_of)
    complete = window_samples(log, run).drop("rank")
    both = complete.unionByName(incomplete_records(log, run))
    sample = top_n_per_group(both, WINDOW_COLS, sample_order("row_key"), "row_key", "sample_size", max(run.max_n, 1))
    return result_rows(gated(sample_bin_counts(run, sample)), to_epoch_ms(as_of))


def bin_monitor_keep_missing_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Append the run's rows to a results table and return the table."""
    table = ResultsTable(spark, new_work_dir(spark, "keep-missing"))
    rows = bin_monitor_keep_missing(read_catalog(spark, tables_dir), read_log(spark, tables_dir), as_of)
    table.append(rows, to_epoch_ms(as_of))
    return table.read()
