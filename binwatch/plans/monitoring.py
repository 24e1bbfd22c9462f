"""The monitoring job: for every active monitor, count its latest N window records per bin.

One plan per run:

1. The catalog becomes one row per valid monitor (monitored parent, active status, positive
   sample size, a start time) and the distinct windows they read (model, start, end, N).
2. The log is scanned once, with the windows' model and time bounds pushed to Parquet and
   the value maps trimmed to the variables the bins name, and broadcast-joined to the windows.
3. Each window keeps its N greatest row keys with a salted top-N, so a busy model is cut
   down inside every map partition and never lands whole in one task.
4. The sample meets the bins of every monitor sharing its window; per bin one aggregate
   counts members and sampled records, which gives zero counts and the gate together.

Variants change only the window's model (the parent's first monitor's child), the sample
order (scoring time), the input (raw cells), or drop sampling (the full window).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from binwatch.functions.times import DAY_MS, arrival_ms, lit_timestamp, to_epoch_ms
from binwatch.operators.binning import (
    full_window_counts,
    gated,
    sample_bin_counts,
    value_errors_of,
    values_of,
)
from binwatch.operators.catalog import catalog_issues
from binwatch.operators.sampling import (
    DEFAULT_AS_OF,
    WINDOW_COLS,
    MonitorRun,
    passing,
    plan_run,
    window_samples,
)
from binwatch.operators.series import series_bin_counts
from binwatch.sources.cells import cells_to_records
from binwatch.sources.results import ResultsTable
from binwatch.sources.tables import (
    Catalog,
    checkpointed,
    new_work_dir,
    read_catalog,
    read_cells,
    read_log,
)


def result_rows(counts: DataFrame, created_at_ms: int | None = None) -> DataFrame:
    """Shape gated counts as result rows: bin, count, baseline N and the run time."""
    created = (
        lit_timestamp(created_at_ms) if created_at_ms is not None
        else F.timestamp_millis("end_ms")
    )
    return counts.select(
        "bin_id",
        F.col("bin_count").cast("long").alias("bin_count"),
        F.col("sample_size").cast("int").alias("baseline"),
        created.alias("created_at"),
    )


def monitor_counts(run: MonitorRun, log: DataFrame, by: str = "row_key") -> DataFrame:
    """Gated per-bin counts of a run, with the window columns kept."""
    return gated(sample_bin_counts(run, window_samples(log, run, by)))


def bin_monitor(catalog: Catalog, log: DataFrame, as_of=DEFAULT_AS_OF, by: str = "row_key",
                scan_model: str = "own") -> DataFrame:
    """Result rows of one run at `as_of` (created_at = as_of for every row)."""
    run = plan_run(catalog, as_of, scan_model)
    return result_rows(monitor_counts(run, log, by), to_epoch_ms(as_of))


def bin_monitor_full_window(catalog: Catalog, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per bin of every valid monitor: all distinct window records in the bin, no sample or gate."""
    return full_window_counts(plan_run(catalog, as_of), log)


def bin_shares(catalog: Catalog, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each result count as a share of the sampled values that are numbers other than NaN."""
    run = plan_run(catalog, as_of)
    counts = monitor_counts(run, log)
    return counts.select(
        "bin_id",
        F.col("bin_count").cast("long").alias("bin_count"),
        F.col("usable").cast("long").alias("usable"),
        F.when(F.col("usable") > 0, F.col("bin_count") / F.col("usable")).alias("share"),
    )


def day_range(first_day: str, last_day: str) -> list[int]:
    """Midnight UTC of every day from first_day to last_day inclusive, as epoch ms."""
    start = to_epoch_ms(dt.date.fromisoformat(first_day))
    end = to_epoch_ms(dt.date.fromisoformat(last_day))
    return list(range(start, end + 1, DAY_MS))


def bin_monitor_backfill(catalog: Catalog, log: DataFrame, first_day: str = "2025-03-02",
                         last_day: str = "2025-06-01") -> DataFrame:
    """Result rows for a run at midnight of every day in the range, in one plan.

    Every (monitor, day) pair is its own window. A record is counted once for all the days on
    which it is in a monitor's sample.
    """
    run = plan_run(catalog, day_range(first_day, last_day))
    return result_rows(series_bin_counts(run, log))


def bin_count_delta(catalog: Catalog, log: DataFrame, as_of_1=dt.datetime(2025, 5, 1),
                    as_of_2=DEFAULT_AS_OF) -> DataFrame:
    """Per bin with a result in either run: both counts and their difference."""
    first_ms, second_ms = to_epoch_ms(as_of_1), to_epoch_ms(as_of_2)
    run = plan_run(catalog, [first_ms, second_ms])
    counts = monitor_counts(run, log).select("bin_id", "end_ms", "bin_count")
    ends = {first_ms - first_ms % 3_600_000: "count_1", second_ms - second_ms % 3_600_000: "count_2"}
    per_run = [
        counts.where(F.col("end_ms") == end).select("bin_id", F.col("bin_count").alias(name))
        for end, name in ends.items()
    ]
    if len(per_run) == 1:
        joined = per_run[0].withColumn("count_2", F.col("count_1"))
    else:
        joined = per_run[0].join(per_run[1], "bin_id", "full")
    return joined.select(
        "bin_id",
        F.col("count_1").cast("long"),
        F.col("count_2").cast("long"),
        (F.col("count_2") - F.col("count_1")).cast("long").alias("delta"),
    )


def late_data_impact(catalog: Catalog, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per bin, a run's count as known at its run time and with all records that came since.

    late_sampled is the number of records in the monitor's present sample that arrived at or after
    as_of. A count is NULL where the run has no result for the bin.
    """
    as_of_ms = to_epoch_ms(as_of)
    run = plan_run(catalog, as_of_ms)
    sample = checkpointed(window_samples(log, run))
    now = gated(sample_bin_counts(run, sample)).select(
        "bin_id", F.col("bin_count").alias("count_now"), *WINDOW_COLS
    )
    known = log.where(arrival_ms("row_key") < as_of_ms)
    then = monitor_counts(run, known).select("bin_id", F.col("bin_count").alias("count_then"))
    late = sample.groupBy(*WINDOW_COLS).agg(
        F.count_if(arrival_ms("row_key") >= as_of_ms).alias("late_sampled")
    )
    late_of_bin = run.monitor_bins().select("bin_id", *WINDOW_COLS).join(late, WINDOW_COLS)
    both = now.drop(*WINDOW_COLS).join(then, "bin_id", "full")
    return both.join(late_of_bin.select("bin_id", "late_sampled"), "bin_id", "left").select(
        "bin_id", F.col("count_then").cast("long"), F.col("count_now").cast("long"),
        F.coalesce("late_sampled", F.lit(0)).cast("long").alias("late_sampled"),
    )


# ---------------------------------------------------------------------------------------------
# Runs that write: results, skipped items and value errors
# ---------------------------------------------------------------------------------------------


@dataclass
class RunReport:
    attempt: str
    as_of_ms: int
    issues_path: str
    value_errors_path: str
    resumed_attempts: list[str]


def run_monitoring(spark: SparkSession, catalog: Catalog, log: DataFrame, results_target: str,
                   as_of=DEFAULT_AS_OF) -> RunReport:
    """Run the job at `as_of` and append its rows to the results table in one batch.

    Catalog items that would stop a run are skipped and written beside the results, as are
    the counts of sampled values that are not numbers. An earlier attempt for the same
    as_of that never committed is reported; its rows stay invisible, so the table holds
    this run's rows exactly once.
    """
    as_of_ms = to_epoch_ms(as_of)
    table = ResultsTable(spark, results_target)
    stale = [r["attempt"] for r in table.incomplete_attempts(as_of_ms).collect()]
    run = plan_run(catalog, as_of_ms)
    attempt = table.start(as_of_ms)
    sample = checkpointed(window_samples(log, run))  # serves the counts and the value errors
    table.write_rows(attempt, result_rows(gated(sample_bin_counts(run, sample)), as_of_ms))
    side = f"{results_target}/_reports/attempt={attempt}"
    catalog_issues(catalog).write.mode("errorifexists").parquet(f"{side}/catalog_issues")
    value_errors_of(values_of(run, passing(sample))).write.mode("errorifexists").parquet(f"{side}/value_errors")
    table.commit(attempt, as_of_ms)
    return RunReport(attempt, as_of_ms, f"{side}/catalog_issues", f"{side}/value_errors", stale)


def strict_faults(catalog: Catalog, run: MonitorRun, sample: DataFrame) -> DataFrame:
    """What a strict run stops at: item_kind, item_id, issue and how often it occurs.

    Catalog items that other runs skip, though bins only where a monitor reaches its sample size,
    since no others are read; and monitors whose sample holds values that are not numbers.
    """
    read = passing(sample)
    reading = run.monitors.join(read.select(*WINDOW_COLS).distinct(), WINDOW_COLS, "left_semi")
    bins = catalog.bins.join(reading, "monitor_id", "left_semi").select(F.col("bin_id").alias("item_id"))
    issues = catalog_issues(catalog).withColumn("occurrences", F.lit(1).cast("long"))
    of_bins = issues.where("item_kind = 'bin'").join(bins, "item_id", "left_semi").select(*issues.columns)
    values = value_errors_of(values_of(run, read)).groupBy("monitor_id").agg(F.sum("bad_values").alias("n"))
    bad = values.where("n > 0").select(
        F.lit("monitor"), F.col("monitor_id"), F.lit("bad_values"), F.col("n").cast("long")
    )
    return issues.where("item_kind != 'bin'").union(of_bins).union(bad)


def run_strict(spark: SparkSession, catalog: Catalog, log: DataFrame, results_target: str,
               as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append all of a run's rows if nothing is at fault; otherwise append none.

    Returns the faults, which are also written beside the results; no rows mean that the run
    is committed. They are counted while they are written.
    """
    as_of_ms = to_epoch_ms(as_of)
    table, run = ResultsTable(spark, results_target), plan_run(catalog, as_of_ms)
    attempt = table.start(as_of_ms)
    sample = checkpointed(window_samples(log, run))
    seen, report = Observation("faults"), f"{results_target}/_reports/attempt={attempt}/faults"
    strict_faults(catalog, run, sample).observe(seen, F.count("*").alias("found")).write.parquet(report)
    if not seen.get["found"]:
        table.write_rows(attempt, result_rows(gated(sample_bin_counts(run, sample)), as_of_ms))
        table.commit(attempt, as_of_ms)
    return spark.read.parquet(report)


def run_backfill(spark: SparkSession, catalog: Catalog, log: DataFrame, results_target: str,
                 first_day: str = "2025-03-02", last_day: str = "2025-06-01") -> list[int]:
    """Append one committed run per day; days already committed are not written again."""
    table = ResultsTable(spark, results_target)
    done = {r["as_of_ms"] for r in table.committed_as_of().collect()}
    todo = [d for d in day_range(first_day, last_day) if d not in done]
    if not todo:
        return []
    run = plan_run(catalog, todo)
    rows = result_rows(series_bin_counts(run, log)).withColumn(
        "_as_of_ms", F.unix_millis("created_at")
    )
    staged = checkpointed(rows)
    for day in todo:
        table.append(staged.where(F.col("_as_of_ms") == day).drop("_as_of_ms"), day)
    return todo


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------


def bin_monitor_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return bin_monitor(read_catalog(spark, tables_dir), read_log(spark, tables_dir), as_of)


def bin_monitor_strict_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return run_strict(spark, read_catalog(spark, tables_dir), read_log(spark, tables_dir),
                      new_work_dir(spark, "strict-run"), as_of)


def bin_monitor_by_time_job(spark: SparkSession, tables_dir: str,
                            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return bin_monitor(read_catalog(spark, tables_dir), read_log(spark, tables_dir), as_of,
                       by="time")


def bin_monitor_first_scan_model_job(spark: SparkSession, tables_dir: str,
                                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return bin_monitor(read_catalog(spark, tables_dir), read_log(spark, tables_dir), as_of,
                       scan_model="first")


def bin_monitor_from_cells_job(spark: SparkSession, tables_dir: str,
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    log = checkpointed(cells_to_records(read_cells(spark, tables_dir)))  # decoded once
    return bin_monitor(read_catalog(spark, tables_dir), log, as_of)


def bin_monitor_full_window_job(spark: SparkSession, tables_dir: str,
                                as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return bin_monitor_full_window(read_catalog(spark, tables_dir), read_log(spark, tables_dir),
                                   as_of)


def bin_shares_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return bin_shares(read_catalog(spark, tables_dir), read_log(spark, tables_dir), as_of)


def bin_monitor_backfill_job(spark: SparkSession, tables_dir: str, first_day: str = "2025-03-02",
                             last_day: str = "2025-06-01") -> DataFrame:
    return bin_monitor_backfill(read_catalog(spark, tables_dir), read_log(spark, tables_dir),
                                first_day, last_day)


def late_data_impact_job(spark: SparkSession, tables_dir: str,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return late_data_impact(read_catalog(spark, tables_dir), read_log(spark, tables_dir), as_of)


def bin_count_delta_job(spark: SparkSession, tables_dir: str,
                        as_of_1: str = "2025-05-01 00:00:00",
                        as_of_2: str = DEFAULT_AS_OF) -> DataFrame:
    return bin_count_delta(read_catalog(spark, tables_dir), read_log(spark, tables_dir),
                           as_of_1, as_of_2)
