"""Time jobs over the scoring log: clean display times, label, age and schedule records.

Each job adds columns to one row per distinct record. Day, hour and month arithmetic is done
on epoch milliseconds and UTC dates, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.functions.date_patterns import read_date_ms
from binwatch.functions.times import (
    DAY_MS,
    DEFAULT_TEXT_FORMAT,
    HOUR_MS,
    epoch_seconds,
    parse_display_ms,
    time_form,
    to_epoch_ms,
    utc_date,
    utc_text,
)
from binwatch.sources.tables import read_log


def _records(log: DataFrame, *cols: str) -> DataFrame:
    """Distinct records narrowed to the columns a job needs (copies are identical)."""
    return log.select("row_key", *cols).distinct()


def with_parsed_text(df: DataFrame, col: str = "create_time_text") -> DataFrame:
    return df.withColumn("_parsed_ms", parse_display_ms(F.col(col)))


def normalize_timestamps(log: DataFrame) -> DataFrame:
    recs = with_parsed_text(_records(log, "create_time_text"))
    ms = F.col("_parsed_ms")
    ts = F.timestamp_millis(ms)
    return recs.select(
        "row_key",
        ts.alias("ts"),
        epoch_seconds(ms).alias("epoch_s"),
        ms.alias("epoch_ms"),
        utc_text(ts).alias("text"),
        ms.isNotNull().alias("valid"),
    )


def label_event_times(log: DataFrame, fmt: str = DEFAULT_TEXT_FORMAT) -> DataFrame:
    recs = _records(log, "create_time_ms")
    return recs.select("row_key", utc_text(F.timestamp_millis("create_time_ms"), fmt).alias("text"))


def record_ages(log: DataFrame, as_of="2025-06-01 00:00:00") -> DataFrame:
    end = to_epoch_ms(as_of)
    recs = _records(log, "create_time_ms")
    start = F.col("create_time_ms")
    span = F.lit(end) - start
    elapsed = ((span - span % DAY_MS) / DAY_MS).cast("long")
    end_day = F.date_from_unix_date(F.lit((end - end % DAY_MS) // DAY_MS).cast("int"))
    start_day = utc_date(start)
    months = 12 * (F.year(end_day) - F.year(start_day)) + F.month(end_day) - F.month(start_day)
    return recs.select(
        "row_key",
        F.coalesce(elapsed, F.lit(-1)).cast("long").alias("elapsed_days"),
        (elapsed + 1).cast("long").alias("inclusive_days"),
        months.cast("int").alias("months"),
    )


def lookback_bounds(log: DataFrame, days: int = 7, hours: int = 3) -> DataFrame:
    recs = _records(log, "create_time_ms")
    ms = F.col("create_time_ms")
    day = utc_date(ms)
    shifted = F.date_add(day, days)
    before_ms = ms - days * DAY_MS
    before_day_start = before_ms - F.pmod(before_ms, F.lit(DAY_MS))
    end_ms = before_day_start + (DAY_MS - 1000) + F.pmod(ms, F.lit(1000))
    return recs.select(
        "row_key",
        F.date_format(shifted, "yyyy-MM-dd").alias("shifted_day"),
        F.date_format(shifted, "yyyyMMdd").alias("shifted_day_compact"),
        F.timestamp_millis(before_ms).alias("days_before"),
        F.timestamp_millis(end_ms).alias("day_end"),
        F.timestamp_millis(ms - hours * HOUR_MS).alias("hours_before"),
    )


def retention_schedule(log: DataFrame, days: int = 30) -> DataFrame:
    recs = _records(log, "create_time_ms")
    ms = F.col("create_time_ms")
    since_midnight_s = (F.pmod(ms, F.lit(DAY_MS)) / 1000).cast("long")
    midnight_s = ((ms - F.pmod(ms, F.lit(DAY_MS))) / 1000).cast("long")
    return recs.select(
        "row_key",
        (F.lit(days * 86400) - since_midnight_s + 1).cast("long").alias("ttl_s"),
        (midnight_s + days * 86400).cast("long").alias("expires_epoch_s"),
    )


def expiry_ms(ms_col, days: int):
    """Epoch ms of midnight UTC, `days` days after the record's scoring date."""
    return ms_col - F.pmod(ms_col, F.lit(DAY_MS)) + days * DAY_MS


def score_time_repair(log: DataFrame) -> DataFrame:
    recs = with_parsed_text(_records(log, "create_time_ms", "create_time_text"))
    ms, parsed = F.col("create_time_ms"), F.col("_parsed_ms")
    event = F.coalesce(ms, parsed)
    source = F.when(ms.isNotNull(), "ms").when(parsed.isNotNull(), "text").otherwise("none")
    return recs.select(
        "row_key",
        event.alias("event_ms"),
        F.timestamp_millis(event).alias("event_time"),
        source.alias("source"),
    )


def time_text_consistency(log: DataFrame) -> DataFrame:
    recs = with_parsed_text(
        _records(log, "create_time_ms", "create_time_text").where(
            F.col("create_time_ms").isNotNull()
        )
    )
    parsed = F.col("_parsed_ms")
    text_s = epoch_seconds(parsed)
    ms_s = F.floor(F.col("create_time_ms") / 1000)
    offset = (text_s - ms_s).cast("long")
    status = F.when(parsed.isNull(), "unparsed").when(offset != 0, "mismatch")
    return recs.select(
        "row_key", status.alias("status"), F.when(parsed.isNotNull(), offset).alias("offset_s")
    ).where(F.col("status").isNotNull())


def time_format_profile(log: DataFrame) -> DataFrame:
    recs = with_parsed_text(_records(log, "create_time_text"))
    return recs.groupBy(
        time_form(F.col("create_time_text")).alias("form"),
        F.col("_parsed_ms").isNotNull().alias("valid"),
    ).agg(F.count(F.lit(1)).alias("records"))


def text_date_spans(log: DataFrame, start: Column | str | None = None,
                    end: Column | str = "2025-06-01 00:00:00", fmt: str = DEFAULT_TEXT_FORMAT,
                    days: int = 7) -> DataFrame:
    """Per record, how far the date text `start` is from `end`, and `start` moved by some days.

    Both are read in the form `fmt`: a column, or a plain string that stands for itself (start: the
    display time). inclusive_days counts whole 24-hour spans, the first day included; months ignores
    the day. Texts that cannot be read give NULL.
    """
    texts = {"start": F.col("create_time_text") if start is None else start, "end": end}
    recs = log.select(
        "row_key", *((F.lit(t) if isinstance(t, str) else t).alias(f"_{n}") for n, t in texts.items())
    ).distinct()
    read = recs.select("row_key", *(read_date_ms(F.col(f"_{n}"), fmt).alias(n) for n in texts))
    first, last = utc_date("start"), utc_date("end")
    return read.select(
        "row_key",
        (F.expr(f"(end - start) div {DAY_MS}") + 1).alias("inclusive_days"),
        (12 * (F.year(last) - F.year(first)) + F.month(last) - F.month(first)).alias("months"),
        utc_text(F.timestamp_millis(F.col("start") + days * DAY_MS), fmt).alias("shifted"),
    )


def _log_job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_log(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


normalize_timestamps_job = _log_job(normalize_timestamps)
label_event_times_job = _log_job(label_event_times)
record_ages_job = _log_job(record_ages)
lookback_bounds_job = _log_job(lookback_bounds)
retention_schedule_job = _log_job(retention_schedule)
time_text_consistency_job = _log_job(time_text_consistency)
time_format_profile_job = _log_job(time_format_profile)
text_date_spans_job = _log_job(text_date_spans)
