"""Streaming forms of the log jobs, built on Structured Streaming.

Each job reads export files as they land (`log_stream`), keeps its progress and any state in
a checkpoint folder, and writes to sinks that count every record once across stops and
restarts: Spark's file sink where rows are only appended, and `BatchTable` where a batch
updates rows of a table. Replayed rows are dropped with streaming de-duplication on the row
key, whose state also lives in the checkpoint.

The `*_job(spark, tables_dir)` functions run a stream over a table folder until all files
present are processed (trigger availableNow) and return the final table.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from binwatch import schemas
from binwatch.functions.times import arrival_ms, hour_timestamp, to_epoch_ms, utc_date
from binwatch.functions.values import in_bin, number_value
from binwatch.operators.profiling import quarantine_reasons
from binwatch.operators.sampling import (
    DEFAULT_AS_OF,
    WINDOW_COLS,
    MonitorRun,
    latest_window_sample,
    plan_run,
    scan_for_run,
    slot_value,
)
from binwatch.operators.binning import gated, sample_bin_counts
from binwatch.operators.skew import broadcast_checked
from binwatch.plans.monitoring import result_rows
from binwatch.sources.cells import cells_to_records
from binwatch.sources.export import check_files
from binwatch.sources.results import ResultsTable
from binwatch.sources.tables import checkpointed, new_work_dir, read_catalog, read_table
from binwatch.streaming.batches import BatchTable

DEFAULT_LATE_MS = 3_600_000


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of what lands in `<folder>/<name>*.parquet`, with the declared schema.

    Each of these may be one file or a folder of part files, at any depth.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def log_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    return table_stream(spark, folder, "score_log", max_files_per_trigger)


def distinct_stream(stream: DataFrame) -> DataFrame:
    """Drop replayed rows: streaming de-duplication on row_key, state kept in the checkpoint."""
    return stream.dropDuplicates(["row_key"])


@dataclass
class StreamRun:
    """Where one stream keeps its checkpoint and writes its sinks."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, run: StreamRun, available_now: bool):
    w = df.writeStream.option("checkpointLocation", run.checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


# ---------------------------------------------------------------------------------------------
# Appending streams
# ---------------------------------------------------------------------------------------------


#: Row keys begin with their arrival time; this many characters tell apart stretches of 28 hours.
STRETCH_PREFIX = 5
#: With more stretches than this in one batch, all that is stored is looked through.
MAX_STRETCHES = 1000
INGESTED_LOG = T.StructType([*schemas.SCORE_LOG.fields, T.StructField("stretch", T.StringType())])
REFUSED_FILE = T.StructType([T.StructField("file", T.StringType())])


def key_stretch() -> Column:
    """The stretch of arrival times that a row key falls in, safe as a folder's name."""
    return F.hex(F.substring("row_key", 1, STRETCH_PREFIX))


def stored_near(table: BatchTable, keys: DataFrame) -> DataFrame:
    """Rows of a table in folders by `stretch` that can have one of the `keys` (row_key)."""
    stretches = keys.select(key_stretch().alias("stretch")).distinct().limit(MAX_STRETCHES + 1).collect()
    stored = table.read()
    if len(stretches) <= MAX_STRETCHES:
        stored = stored.where(F.col("stretch").isin([r["stretch"] for r in stretches]))
    return stored.drop("batch", "stretch")


def ingest_log(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append each new record once to the curated log; see `ingested_log` for reading it.

    The stream itself only tells which files have landed. Those with exactly the declared schema are
    read; all others are listed in `refused_files` and none of their rows is stored. The log is stored by
    the time that row keys name, so a batch looks for replayed rows in few folders and
    keeps no state of its own.
    """
    spark = stream.sparkSession
    log, refused = ingested_log(spark, run), refused_files(spark, run)

    def append(batch: DataFrame, batch_id: int) -> None:
        # As many names as one trigger takes files; they come encoded as in a link.
        report = check_files(spark, sorted(unquote(r["file"]) for r in batch.distinct().collect()))
        refused.write_batch(batch_id, spark.createDataFrame([(f,) for f in report.rejected], REFUSED_FILE))
        if not report.accepted:
            return
        landed = spark.read.schema(schemas.SCORE_LOG).parquet(*report.accepted)
        fresh = landed.where("row_key is not null")
        keys = fresh.select("row_key")
        replayed = checkpointed(stored_near(log, keys).select("row_key").join(keys, "row_key", "left_semi"))
        if found := replayed.count():  # mostly few or none, so that the batch itself need not be shuffled for them
            fresh = fresh.join(broadcast_checked(replayed, found), "row_key", "left_anti")
        log.write_batch(batch_id, fresh.withColumn("stretch", key_stretch()))

    files = stream.select(F.col("_metadata.file_path").alias("file"))
    return _writer(files, run, available_now).foreachBatch(append).start()


def ingested_log(spark: SparkSession, run: StreamRun) -> BatchTable:
    return BatchTable(spark, run.sink("log"), INGESTED_LOG, folder_by="stretch", distinct=True)


def refused_files(spark: SparkSession, run: StreamRun) -> BatchTable:
    return BatchTable(spark, run.sink("refused"), REFUSED_FILE)


def late_alerts(stream: DataFrame, run: StreamRun, threshold_ms: int = DEFAULT_LATE_MS,
                available_now: bool = True) -> StreamingQuery:
    """Append one alert per record that arrived more than threshold_ms after scoring."""
    delay = arrival_ms("row_key") - F.col("create_time_ms")
    alerts = (
        stream.where(F.col("create_time_ms").isNotNull() & (delay > threshold_ms))
        .select("row_key", "model_id", "create_time_ms", delay.alias("delay_ms"))
    )
    return (
        _writer(distinct_stream(alerts), run, available_now)
        .format("parquet")
        .outputMode("append")
        .start(run.sink("alerts"))
    )


def watermarked_hourly_counts(stream: DataFrame, run: StreamRun, delay: str = "1 hour",
                              available_now: bool = True) -> StreamingQuery:
    """Per model and scoring hour, counts that close an hour once the watermark passes it.

    Records scored more than `delay` behind the latest scoring time seen are dropped, and
    replays within the watermark are dropped too, so state stays bounded.
    """
    timed = stream.where(F.col("create_time_ms").isNotNull()).withColumn(
        "event_time", F.timestamp_millis("create_time_ms")
    ).withWatermark("event_time", delay)
    counts = (
        timed.dropDuplicatesWithinWatermark(["row_key"])
        .groupBy(F.window("event_time", "1 hour"), "model_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("model_id", F.col("window.start").alias("hour"), "records")
    )
    return (
        _writer(counts, run, available_now)
        .format("parquet")
        .outputMode("append")
        .start(run.sink("counts"))
    )


# ---------------------------------------------------------------------------------------------
# Streams that update tables
# ---------------------------------------------------------------------------------------------

HOURLY_VOLUME = T.StructType(
    [
        T.StructField("model_id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("records", T.LongType()),
    ]
)


def model_hourly_volume(stream: DataFrame, run: StreamRun, available_now: bool = True
                        ) -> tuple[StreamingQuery, BatchTable]:
    """Running record counts per model and scoring hour, late records included."""
    table = BatchTable(stream.sparkSession, run.sink("hourly"), HOURLY_VOLUME)
    counts = (
        distinct_stream(stream.where(F.col("create_time_ms").isNotNull()))
        .groupBy("model_id", hour_timestamp("create_time_ms").alias("hour"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    query = (
        _writer(counts, run, available_now)
        .outputMode("update")
        .foreachBatch(lambda df, batch_id: table.write_batch(batch_id, df))
        .start()
    )
    return query, table


QUARANTINE = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("create_time_ms", T.LongType()),
    ]
)


def quarantine_stream(stream: DataFrame, model_versions: DataFrame, run: StreamRun,
                      available_now: bool = True) -> tuple[StreamingQuery, BatchTable, BatchTable]:
    """Route each new record to the quarantine (with its reasons) or to the clean log."""
    spark = stream.sparkSession
    quarantine = BatchTable(spark, run.sink("quarantine"), QUARANTINE)
    clean = BatchTable(spark, run.sink("clean"), schemas.SCORE_LOG)

    def route(batch: DataFrame, batch_id: int) -> None:
        flagged = quarantine_reasons(batch, model_versions).persist()
        quarantine.write_batch(
            batch_id,
            flagged.select("row_key", F.explode("reasons").alias("reason"), "model_id",
                           "create_time_ms"),
        )
        clean.write_batch(batch_id, flagged.where(F.size("reasons") == 0))
        flagged.unpersist()

    query = (
        _writer(distinct_stream(stream), run, available_now).foreachBatch(route).start()
    )
    return query, quarantine, clean


NEWEST_CELL = T.StructType(
    [
        T.StructField("row_key", T.BinaryType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("cell_ts", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("stretch", T.StringType()),
    ]
)


def cells_stream(cells: DataFrame, run: StreamRun, available_now: bool = True
                 ) -> tuple[StreamingQuery, BatchTable, BatchTable]:
    """Keep the record view of a cell stream: the newest version of every cell wins.

    Each batch stores its newest cells, then rebuilds the records of the row keys it touched
    from all stored cells of those keys and writes them as new record versions; readers take
    the newest version per row key. Older versions arriving late change nothing.

    Cells are stored by the time that their row key names. A batch mostly holds cells of records that
    arrived lately, so it reads back few of these folders, however many cells there are.
    """
    spark = cells.sparkSession
    cell_table = BatchTable(spark, run.sink("cells"), NEWEST_CELL, folder_by="stretch")
    record_table = BatchTable(spark, run.sink("records"), schemas.SCORE_LOG)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("row_key", "family", "qualifier").agg(
            F.max("cell_ts").alias("cell_ts"), F.max_by("value", "cell_ts").alias("value")
        )
        cell_table.write_batch(batch_id, newest.withColumn("stretch", key_stretch()))
        touched = batch.select("row_key").distinct()
        stored = stored_near(cell_table, touched).join(touched, "row_key", "left_semi")
        record_table.write_batch(batch_id, cells_to_records(stored))

    query = _writer(cells, run, available_now).foreachBatch(upsert).start()
    return query, cell_table, record_table


BIN_HOURS = T.StructType(
    [
        T.StructField("bin_id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("bin_count", T.LongType()),
    ]
)


def hourly_bin_counts_stream(stream: DataFrame, monitor_run: MonitorRun, run: StreamRun,
                             available_now: bool = True) -> tuple[StreamingQuery, BatchTable]:
    """Running per-bin, per-hour counts of window records as the log streams in.

    Only records in some window, with the values that bins read, are shuffled to drop replayed ones.
    """
    table = BatchTable(stream.sparkSession, run.sink("bin_hours"), BIN_HOURS)
    scanned = scan_for_run(stream, monitor_run)
    windows = monitor_run.broadcast_windows().select(*WINDOW_COLS)
    cond = (
        (scanned["model_id"] == windows["scan_model"])
        & (scanned["create_time_ms"] > windows["start_ms"])
        & (scanned["create_time_ms"] < windows["end_ms"])
    )
    records = distinct_stream(scanned.join(windows, cond, "left_semi"))
    joined = (
        records.join(windows, cond)
        .join(monitor_run.monitor_bins(F.col("valid")), WINDOW_COLS)
        .withColumn("x", number_value(slot_value()))
    )
    counts = joined.groupBy("bin_id", hour_timestamp("create_time_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(in_bin(F.col("x"))).alias("bin_count")
    )
    query = (
        _writer(counts, run, available_now)
        .outputMode("update")
        .foreachBatch(lambda df, batch_id: table.write_batch(batch_id, df))
        .start()
    )
    return query, table


SAMPLE = T.StructType(
    [
        *(T.StructField(c, t) for c, t in (
            ("scan_model", T.StringType()), ("start_ms", T.LongType()),
            ("end_ms", T.LongType()), ("sample_size", T.IntegerType()),
        )),
        T.StructField("row_key", T.StringType()),
        T.StructField("create_time_ms", T.LongType()),
        T.StructField("vals", T.ArrayType(T.StringType())),
    ]
)


def sample_stream(stream: DataFrame, monitor_run: MonitorRun, run: StreamRun,
                  available_now: bool = True) -> tuple[StreamingQuery, BatchTable]:
    """Maintain every window's latest-N sample as records arrive.

    Each batch merges its window records with the current sample and keeps the top N row
    keys per window, then stores that as the next sample version. The sample depends only on
    row keys, so arrival order does not matter; its size is the sum of N, not the log's.
    """
    spark = stream.sparkSession
    table = BatchTable(spark, run.sink("sample"), SAMPLE)
    windows = monitor_run.broadcast_windows().select(*WINDOW_COLS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        scanned = scan_for_run(batch, monitor_run)
        cond = (
            (scanned["model_id"] == windows["scan_model"])
            & (scanned["create_time_ms"] > windows["start_ms"])
            & (scanned["create_time_ms"] < windows["end_ms"])
        )
        fresh = scanned.join(windows, cond).select(
            *(windows[c] for c in WINDOW_COLS), "row_key", "create_time_ms", "vals"
        )
        current = current_sample(table)
        merged = latest_window_sample(current.unionByName(fresh), monitor_run).drop("rank")
        table.write_batch(batch_id, merged)

    query = _writer(stream, run, available_now).foreachBatch(merge).start()
    return query, table


def current_sample(table: BatchTable) -> DataFrame:
    """The newest committed sample version (one folder; older versions are not read)."""
    return table.newest_batch()


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------


def stream_score_log_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = StreamRun(new_work_dir(spark, "stream-ingest"))
    _finish(ingest_log(log_stream(spark, tables_dir), run))
    return ingested_log(spark, run).read().select(*schemas.LOG_COLUMNS)


def stream_late_alerts_job(spark: SparkSession, tables_dir: str,
                           threshold_ms: int = DEFAULT_LATE_MS) -> DataFrame:
    run = StreamRun(new_work_dir(spark, "stream-late"))
    _finish(late_alerts(log_stream(spark, tables_dir), run, threshold_ms))
    return spark.read.parquet(run.sink("alerts"))


def stream_watermarked_hourly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = StreamRun(new_work_dir(spark, "stream-watermark"))
    _finish(watermarked_hourly_counts(log_stream(spark, tables_dir), run))
    return spark.read.parquet(run.sink("counts"))


def stream_model_hourly_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = StreamRun(new_work_dir(spark, "stream-volume"))
    query, table = model_hourly_volume(log_stream(spark, tables_dir), run)
    _finish(query)
    return table.latest(["model_id", "hour"])


def stream_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = StreamRun(new_work_dir(spark, "stream-quarantine"))
    query, quarantine, _ = quarantine_stream(
        log_stream(spark, tables_dir), read_table(spark, tables_dir, "model_versions"), run
    )
    _finish(query)
    return quarantine.read().drop("batch")


def stream_cells_to_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = StreamRun(new_work_dir(spark, "stream-cells"))
    query, _, records = cells_stream(table_stream(spark, tables_dir, "score_cells"), run)
    _finish(query)
    return records.latest(["row_key"])


def stream_hourly_bin_counts_job(spark: SparkSession, tables_dir: str,
                                 as_of: str = DEFAULT_AS_OF) -> DataFrame:
    monitor_run = plan_run(read_catalog(spark, tables_dir), as_of)
    run = StreamRun(new_work_dir(spark, "stream-bin-hours"))
    query, table = hourly_bin_counts_stream(log_stream(spark, tables_dir), monitor_run, run)
    _finish(query)
    return table.latest(["bin_id", "hour"])


def stream_bin_monitor_job(spark: SparkSession, tables_dir: str,
                           as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Keep samples while the log streams in; at the run time, count and append the results."""
    monitor_run = plan_run(read_catalog(spark, tables_dir), as_of)
    run = StreamRun(new_work_dir(spark, "stream-monitor"))
    query, table = sample_stream(log_stream(spark, tables_dir), monitor_run, run)
    _finish(query)
    counts = gated(sample_bin_counts(monitor_run, current_sample(table)))
    rows = result_rows(counts, to_epoch_ms(as_of))
    results = ResultsTable(spark, run.sink("results"))
    results.append(rows, to_epoch_ms(as_of))
    return results.read()
