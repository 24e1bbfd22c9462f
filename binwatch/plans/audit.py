"""What a monitoring run did for each monitor, and what it left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.functions.times import lit_timestamp, to_epoch_ms
from binwatch.operators.binning import gated, sample_bin_counts, value_errors_of, values_of
from binwatch.operators.catalog import active_monitors, catalog_issues
from binwatch.operators.sampling import DEFAULT_AS_OF, passing, plan_run, sample_gate, window_samples
from binwatch.sources.tables import Catalog, new_work_dir, read_catalog, read_log


def run_audit(catalog: Catalog, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row for every active monitor: its window and sample, its result rows and skipped items.

    outcome is 'done', 'too_few' if the window holds fewer records than the sample size, or 'invalid'
    if the monitor has no positive sample size or no start time.
    """
    run = plan_run(catalog, as_of)
    sample = window_samples(log, run)
    gate = sample_gate(run, log).drop("sample_size")
    results = gated(sample_bin_counts(run, sample)).groupBy("monitor_id").agg(F.count("*").alias("result_rows"))
    issues = catalog_issues(catalog).where("item_kind = 'bin'").select(F.col("item_id").alias("bin_id")).distinct()
    bins = catalog.bins.join(issues, "bin_id").groupBy("monitor_id").agg(F.count("*").alias("skipped_bins"))
    values = value_errors_of(values_of(run, passing(sample))).groupBy("monitor_id").agg(
        F.sum("bad_values").alias("skipped_values")
    )
    rows = active_monitors(catalog).select("monitor_id", "sample_size")
    for part in (gate, results, bins, values):
        rows = rows.join(part, "monitor_id", "left")
    outcome = F.when(F.col("passes").isNull(), "invalid").when(F.col("passes"), "done").otherwise("too_few")
    return rows.select(
        lit_timestamp(to_epoch_ms(as_of)).alias("run_time"), "monitor_id", F.col("sample_size").cast("int"),
        outcome.alias("outcome"), "window_records", "sampled",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("result_rows", "skipped_bins", "skipped_values")),
    )


def run_audit_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Append a run's report to an audit table and return the table."""
    target = f"{new_work_dir(spark, 'audit')}/runs"
    run_audit(read_catalog(spark, tables_dir), read_log(spark, tables_dir), as_of).write.mode("append").parquet(target)
    return spark.read.parquet(target)
