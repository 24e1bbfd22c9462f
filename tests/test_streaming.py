"""Streams end with exactly the batch results, also when stopped and restarted midway.

The log is split into export files by arrival order (replayed rows land in later files too);
the stream processes the first files, stops, and is restarted on the same checkpoint after
the remaining files have landed.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from builders import log, one_monitor
from oracle import spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from binwatch import schemas
from binwatch.operators import profiling
from binwatch.operators.sampling import plan_run
from binwatch.functions.times import to_epoch_ms
from binwatch.operators.binning import gated, hourly_bin_counts, sample_bin_counts
from binwatch.plans.monitoring import bin_monitor, result_rows
from binwatch.sources.tables import read_catalog, read_log, read_table
from binwatch.streaming import jobs

PARTS = 4


def _landing(spark, tables: str, name: str, key: str) -> tuple[str, list[str]]:
    """Write the table as PARTS files in arrival order into a staging folder."""
    staging = tempfile.mkdtemp(prefix="run-")
    table = spark.read.parquet(f"{tables}/{name}.parquet")
    bucket = F.ntile(PARTS).over(Window.orderBy(key))
    parts = table.withColumn("_part", bucket)
    files = []
    for i in range(1, PARTS + 1):
        out = f"{staging}/part{i}"
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(out)
        src = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        files.append(os.path.join(out, src))
    return staging, files


def _land(files: list[str], folder: str, name: str, which: range) -> None:
    for i in which:
        os.link(files[i], f"{folder}/{name}-{i}.parquet")


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def _run_twice(spark, tables, name, key, start):
    """Run a stream on half the files, then restart it after the rest have landed."""
    _, files = _landing(spark, tables, name, key)
    landing = tempfile.mkdtemp(prefix="run-")
    root = tempfile.mkdtemp(prefix="run-")
    _land(files, landing, name, range(0, PARTS // 2))
    first = start(landing, jobs.StreamRun(root))
    _land(files, landing, name, range(PARTS // 2, PARTS))
    return start(landing, jobs.StreamRun(root)), first


def test_hourly_volume_stream_equals_batch(spark, tables):
    def start(folder, run):
        query, table = jobs.model_hourly_volume(jobs.log_stream(spark, folder, 1), run)
        jobs._finish(query)
        return table

    table, _ = _run_twice(spark, tables, "score_log", "row_key", start)
    expected = profiling.model_hourly_volume(read_log(spark, tables)).drop("late_records")
    assert spark_rows(table.latest(["model_id", "hour"])) == spark_rows(expected)


def test_ingest_stream_keeps_each_record_once(spark, tables):
    def start(folder, run):
        jobs._finish(jobs.ingest_log(jobs.log_stream(spark, folder, 1), run))
        return run

    run, _ = _run_twice(spark, tables, "score_log", "row_key", start)
    got = spark.read.parquet(run.sink("log")).select(*schemas.LOG_COLUMNS)
    expected = read_log(spark, tables).dropDuplicates(["row_key"])
    assert spark_rows(got) == spark_rows(expected)


def test_ingest_stream_leaves_out_files_with_other_columns(spark, tables):
    folder, run = tempfile.mkdtemp(prefix="run-"), jobs.StreamRun(tempfile.mkdtemp(prefix="run-"))
    spark.range(5).selectExpr("id as other").coalesce(1).write.parquet(f"{folder}/score_log-1.parquet")
    read_log(spark, tables).limit(7).coalesce(1).write.parquet(f"{folder}/score_log-2.parquet")
    stream = spark.readStream.schema(schemas.SCORE_LOG).parquet(f"{folder}/*")
    jobs._finish(jobs.ingest_log(stream, run))
    assert spark.read.parquet(run.sink("log")).where("row_key is null").count() == 0
    assert spark.read.parquet(run.sink("log")).count() == 7


def test_ingest_stream_refuses_a_file_with_one_column_renamed(spark, tables):
    """The same records land again later under the right names and are stored then."""
    folder, run = tempfile.mkdtemp(prefix="run-"), jobs.StreamRun(tempfile.mkdtemp(prefix="run-"))
    log = read_log(spark, tables).dropDuplicates(["row_key"]).limit(50).coalesce(1)
    log.withColumnRenamed("outputs", "results").write.parquet(f"{folder}/score_log 1.parquet")
    jobs._finish(jobs.ingest_log(jobs.log_stream(spark, folder), run))
    assert jobs.ingested_log(spark, run).read().count() == 0
    log.write.parquet(f"{folder}/score_log-2.parquet")
    jobs._finish(jobs.ingest_log(jobs.log_stream(spark, folder), run))
    assert spark_rows(jobs.ingested_log(spark, run).read().select(*schemas.LOG_COLUMNS)) == spark_rows(log)
    refused = jobs.refused_files(spark, run).read().collect()
    assert len(refused) == 1 and "/score_log 1.parquet/" in refused[0].file


def test_quarantine_stream_equals_batch(spark, tables):
    versions = read_table(spark, tables, "model_versions")

    def start(folder, run):
        query, quarantine, clean = jobs.quarantine_stream(
            jobs.log_stream(spark, folder, 1), versions, run)
        jobs._finish(query)
        return quarantine, clean

    (quarantine, clean), _ = _run_twice(spark, tables, "score_log", "row_key", start)
    expected = profiling.score_log_quarantine(read_log(spark, tables), versions)
    assert spark_rows(quarantine.read().drop("batch")) == spark_rows(expected)
    total = read_log(spark, tables).select("row_key").distinct().count()
    routed = quarantine.read().select("row_key").distinct().count() + clean.read().count()
    assert routed == total


def test_bin_monitor_and_hourly_bins_streams_equal_batch(spark, tables):
    catalog = read_catalog(spark, tables)
    as_of = "2025-05-20 12:34:56"
    monitor_run = plan_run(catalog, as_of)

    def start(folder, run):
        stream = jobs.log_stream(spark, folder, 1)
        q1, sample = jobs.sample_stream(stream, monitor_run, jobs.StreamRun(run.root + "/s"))
        jobs._finish(q1)
        q2, hours = jobs.hourly_bin_counts_stream(
            jobs.log_stream(spark, folder, 1), monitor_run, jobs.StreamRun(run.root + "/h"))
        jobs._finish(q2)
        return sample, hours

    (sample, hours), _ = _run_twice(spark, tables, "score_log", "row_key", start)
    rows = result_rows(gated(sample_bin_counts(monitor_run, jobs.current_sample(sample))),
                       to_epoch_ms(as_of))
    assert spark_rows(rows) == spark_rows(bin_monitor(catalog, read_log(spark, tables), as_of))
    expected = hourly_bin_counts(monitor_run, read_log(spark, tables))
    assert spark_rows(hours.latest(["bin_id", "hour"])) == spark_rows(expected)


def test_hourly_bins_stream_keeps_keys_of_window_records_only(spark):
    """Made-up records: three in the window, one of them twice, and others too early, too late or without a place."""
    monitor_run = plan_run(one_monitor(spark, "2", ["[0,5)", "[5,inf)"], "2025-05-01 10:00:00"), "2025-05-02 10:00:00")
    rows = log(spark, [(key, model, time, None, outputs) for key, model, time, outputs in (
        ("1", "A", "2025-05-01 10:30:00", {"score": "1", "other": "2"}), ("2", "A", "2025-05-01 10:40:00", {"score": "7"}),
        ("2", "A", "2025-05-01 10:40:00", {"score": "7"}), ("3", "A", "2025-05-01 11:30:00", None),
        ("4", "A", "2025-05-01 09:30:00", {"score": "1"}), ("5", "A", "2025-05-02 10:30:00", {"score": "1"}),
        ("6", "B", "2025-05-01 10:30:00", {"score": "1"}), ("7", None, "2025-05-01 10:30:00", {"score": "1"}),
        ("8", "A", None, {"score": "1"}),
    )])
    folder = tempfile.mkdtemp(prefix="run-")
    rows.coalesce(1).write.parquet(f"{folder}/score_log.parquet")
    query, hours = jobs.hourly_bin_counts_stream(
        jobs.log_stream(spark, folder), monitor_run, jobs.StreamRun(tempfile.mkdtemp(prefix="run-")))
    jobs._finish(query)
    kept = [op["numRowsTotal"] for op in query.lastProgress["stateOperators"] if op["operatorName"] == "dedupe"]
    assert kept == [3]
    found = hours.latest(["bin_id", "hour"])
    assert sorted((r.bin_id, r.records, r.bin_count) for r in found.collect()) == [
        ("b01", 1, 0), ("b01", 2, 1), ("b02", 1, 0), ("b02", 2, 1)]
    assert spark_rows(found) == spark_rows(hourly_bin_counts(monitor_run, rows))


def test_late_alerts_stream(spark, tables):
    def start(folder, run):
        jobs._finish(jobs.late_alerts(jobs.log_stream(spark, folder, 1), run))
        return run

    run, _ = _run_twice(spark, tables, "score_log", "row_key", start)
    got = spark.read.parquet(run.sink("alerts"))
    log = read_log(spark, tables).dropDuplicates(["row_key"])
    delay = F.substring("row_key", 1, 13).cast("long") - F.col("create_time_ms")
    expected = log.where(delay > 3_600_000).select("row_key", "model_id", "create_time_ms",
                                                    delay.alias("delay_ms"))
    assert spark_rows(got) == spark_rows(expected)


JOBS = [
    jobs.stream_score_log_ingest_job, jobs.stream_late_alerts_job, jobs.stream_watermarked_hourly_counts_job,
    jobs.stream_model_hourly_volume_job, jobs.stream_quarantine_job, jobs.stream_cells_to_records_job,
    jobs.stream_hourly_bin_counts_job, jobs.stream_bin_monitor_job,
]


@pytest.fixture(scope="module")
def folder_tables(spark, tables):
    """The same tables, with the two large ones as folders of part files."""
    root = tempfile.mkdtemp(prefix="run-")
    for name in os.listdir(tables):
        if name in ("score_log.parquet", "score_cells.parquet"):
            spark.read.parquet(f"{tables}/{name}").repartition(3).write.parquet(f"{root}/{name}")
        else:
            os.symlink(f"{tables}/{name}", f"{root}/{name}")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_streams_read_tables_that_are_folders(spark, tables, folder_tables, job):
    expected = spark_rows(job(spark, tables))
    assert expected and spark_rows(job(spark, folder_tables)) == expected
