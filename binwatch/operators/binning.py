"""Looking values up in sampled records and counting them per bin.

A sampled record is paired with every bin of the monitors that share its window (an
equi-join on the window columns against the catalog-sized bin table, broadcast when small),
and the value is looked up by the bin's own direction and variable. Membership and the
empty-value skip are evaluated inside the aggregate, so bins nobody falls in keep a count of
zero and the gate comes from the same aggregate: a monitor passes when its window sample
holds N records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.functions.times import floor_hour_ms
from binwatch.functions.values import (
    in_bin,
    is_number,
    number_value,
    value_kind,
)
from binwatch.operators.sampling import (
    DEFAULT_AS_OF,
    WINDOW_COLS,
    MonitorRun,
    _run,
    passing_sample,
    scan_for_run,
    slot_value,
    window_samples,
)
from binwatch.operators.segments import SegmentIndex, bin_sums
from binwatch.operators.skew import broadcast_checked



def _valid():
    return F.col("valid")


def _with_value(df: DataFrame) -> DataFrame:
    raw = slot_value()
    return df.withColumn("raw", raw).withColumn("x", number_value(F.col("raw")))


def sample_bin_counts(run: MonitorRun, sample: DataFrame, member=None,
                      bins: DataFrame | None = None) -> DataFrame:
    """Per bin of the run: how many sampled records fall in it, and how many were sampled.

    `member` is the membership test on the joined row (default: the numeric bin test).
    """
    table = run.monitor_bins(_valid()) if bins is None else bins
    joined = _with_value(sample.join(table, WINDOW_COLS))
    test = in_bin(F.col("x")) if member is None else member
    return joined.groupBy("bin_id", "monitor_id", *WINDOW_COLS).agg(
        F.count_if(test).alias("bin_count"),
        F.count(F.lit(1)).alias("sampled"),
        F.count_if(F.col("x").isNotNull() & ~F.isnan("x")).alias("usable"),
    )


def gated(counts: DataFrame) -> DataFrame:
    """Keep the bins of monitors whose sample reached N."""
    return counts.where(F.col("sampled") >= F.col("sample_size"))


def variable_values(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Per passing monitor, each (direction, variable) its live bins name, and each sampled
    record: the raw value, its kind and its number."""
    return values_of(run, passing_sample(run, log))


def values_of(run: MonitorRun, sample: DataFrame) -> DataFrame:
    """The values of variable_values, from a sample of passing windows."""
    pairs = run.monitor_bins().select("monitor_id", "direction", "variable", "var_index",
                                      *WINDOW_COLS)
    pairs = pairs.distinct()
    return (
        sample.join(F.broadcast(pairs) if run.bin_rows <= 200_000 else pairs, WINDOW_COLS)
        .withColumn("raw", slot_value())
        .select(
            "monitor_id",
            "direction",
            "variable",
            "row_key",
            "raw",
            value_kind(F.col("raw")).alias("kind"),
            number_value(F.col("raw")).alias("x"),
        )
    )


def bin_matches(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Each sampled number of a passing monitor matched to every valid bin that holds it."""
    sample = passing_sample(run, log)
    joined = _with_value(sample.join(run.monitor_bins(_valid()), WINDOW_COLS))
    return joined.where(in_bin(F.col("x"))).select("bin_id", "row_key", "x")


def _counts_of(run: MonitorRun, log: DataFrame, where, member=None) -> DataFrame:
    sample = window_samples(log, run)
    counts = sample_bin_counts(run, sample, member, run.monitor_bins(where))
    return gated(counts)


def interval_bin_counts(run: MonitorRun, log: DataFrame) -> DataFrame:
    counts = _counts_of(run, log, _valid() & ~F.col("is_point"))
    return counts.select("bin_id", F.col("bin_count").cast("long"))


def point_bin_counts(run: MonitorRun, log: DataFrame) -> DataFrame:
    counts = _counts_of(run, log, _valid() & F.col("is_point"))
    return counts.select("bin_id", F.col("bin_count").cast("long"))


def is_category_label(label) -> F.Column:
    """A text-category label: non-empty when trimmed, no brackets, and not a number."""
    lab = F.trim(label)
    return (lab != "") & ~lab.rlike(r"[\[\]()]") & ~is_number(lab)


def category_bin_counts(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Sampled raw values equal (trimmed, case-sensitive) to each text-category bin label."""
    where = F.coalesce(is_category_label(F.col("label")), F.lit(False))
    member = F.coalesce(F.trim(F.col("raw")) == F.trim(F.col("label")), F.lit(False))
    counts = _counts_of(run, log, where, member)
    return counts.select("bin_id", F.col("bin_count").cast("long"))


def sample_value_errors(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Per passing monitor and looked-up variable: missing, empty, bad, NaN and numeric values."""
    return value_errors_of(variable_values(run, log))


def value_errors_of(values: DataFrame) -> DataFrame:
    kind = F.col("kind")
    return values.groupBy("monitor_id", "direction", "variable").agg(
        F.count_if(kind == "missing").alias("missing_values"),
        F.count_if(kind == "empty").alias("empty_values"),
        F.count_if(kind == "not_number").alias("bad_values"),
        F.count_if((kind == "number") & F.isnan("x")).alias("nan_values"),
        F.count_if((kind == "number") & ~F.isnan("x")).alias("numbers"),
    )


def unbinned_values(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Per passing monitor and looked-up variable: non-NaN numbers and those in no valid bin."""
    values = variable_values(run, log)
    bins = run.bins.where(_valid()).select("monitor_id", "direction", "variable", "lo", "hi",
                                         "lo_closed", "hi_closed")
    numbers = values.where((F.col("kind") == "number") & ~F.isnan("x"))
    hit = (
        numbers.join(F.broadcast(bins) if run.bin_rows <= 200_000 else bins,
                     ["monitor_id", "direction", "variable"])
        .where(in_bin(F.col("x")))
        .select("monitor_id", "direction", "variable", "row_key")
        .distinct()
        .withColumn("binned", F.lit(True))
    )
    return (
        values.join(hit, ["monitor_id", "direction", "variable", "row_key"], "left")
        .groupBy("monitor_id", "direction", "variable")
        .agg(
            F.count_if((F.col("kind") == "number") & ~F.isnan("x")).alias("numbers"),
            F.count_if((F.col("kind") == "number") & ~F.isnan("x")
                       & F.col("binned").isNull()).alias("unbinned"),
        )
    )


def window_bin_sums(run: MonitorRun, log: DataFrame, *groups: str) -> DataFrame:
    """hits and records of every valid bin's window, by `groups` of bin_id and hour_ms.

    Records are counted per model and hour, apart for those scored at the very start of an hour: a
    window leaves these out of its first hour. Bins then add up counts.
    """
    bins = run.monitor_bins(_valid())
    index = SegmentIndex(bins.withColumn("model_id", F.col("scan_model")))
    start = floor_hour_ms("create_time_ms")
    counts = index.count(
        scan_for_run(log, run), run.window_count,
        hour_ms=start, sharp=F.col("create_time_ms") == start,
    )
    after_start = (F.col("hour_ms") > F.col("start_ms")) | ((F.col("hour_ms") == F.col("start_ms")) & ~F.col("sharp"))
    lookups = broadcast_checked(index.lookups(), 3 * run.bin_rows)
    return bin_sums(counts, lookups, list(groups), after_start & (F.col("hour_ms") < F.col("end_ms")))


def full_window_counts(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Per valid bin: distinct window records in the bin and all distinct window records."""
    sums = window_bin_sums(run, log, "bin_id")
    return run.bins.where(_valid()).select("bin_id").join(sums, "bin_id", "left").select(
        "bin_id",
        F.coalesce("hits", F.lit(0)).cast("long").alias("bin_count"),
        F.coalesce("records", F.lit(0)).cast("long").alias("window_records"),
    )


def hourly_bin_counts(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Per valid bin and UTC scoring hour: window records and those in the bin (no sampling)."""
    return window_bin_sums(run, log, "bin_id", "hour_ms").select(
        "bin_id", F.timestamp_millis("hour_ms").alias("hour"), "records", F.col("hits").alias("bin_count")
    )


def _job(fn):
    def job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        run, log = _run(spark, tables_dir, as_of)
        return fn(run, log)

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


variable_values_job = _job(variable_values)
bin_matches_job = _job(bin_matches)
interval_bin_counts_job = _job(interval_bin_counts)
point_bin_counts_job = _job(point_bin_counts)
category_bin_counts_job = _job(category_bin_counts)
sample_value_errors_job = _job(sample_value_errors)
unbinned_values_job = _job(unbinned_values)
hourly_bin_counts_job = _job(hourly_bin_counts)
