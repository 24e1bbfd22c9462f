"""Profiles of the whole scoring log: traffic, duplicates, lateness and per-variable values.

Every profile counts distinct records: replayed rows share a row key and are identical, so
each aggregate first narrows rows to the few columns it needs and drops copies on those, and
never carries the large value maps through a shuffle. Variables are the map keys found in a
model's records, direction '1' for inputs and '2' for outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwatch.functions.times import arrival_ms, hour_timestamp, to_epoch_ms, utc_date
from binwatch.functions.values import is_finite, number_value, value_kind
from binwatch.operators.catalog import active_monitors
from binwatch.operators.sampling import spread_small_input
from binwatch.operators.skew import broadcast_checked, copied_keys, mark_likely, top_n_per_group
from binwatch.sources.tables import read_catalog, read_log, read_table

VARIABLE_KEY = ["model_id", "direction", "variable"]
DEFAULT_LATE_MS = 3_600_000


def variable_rows(log: DataFrame, with_raw: bool = True, copied: DataFrame | None = None) -> DataFrame:
    """One row per (record row, direction, variable) with the raw value, its kind and number.

    With `copied`, the log's `copied_keys`, a column `likely` is false where a record surely has no copies.
    """
    narrow = spread_small_input(log.select("row_key", "model_id", "inputs", "outputs"))
    marks = []
    if copied is not None:
        narrow = mark_likely(narrow.withColumn("record", F.xxhash64("row_key")), "record", copied)
        marks = ["likely"]

    def side(col: str, direction: str) -> DataFrame:
        return narrow.select(
            "row_key",
            "model_id",
            *marks,
            F.lit(direction).alias("direction"),
            F.explode(col).alias("variable", "raw"),
        )

    rows = side("inputs", "1").unionByName(side("outputs", "2"))
    rows = rows.withColumn("kind", value_kind(F.col("raw"))).withColumn(
        "x", number_value(F.col("raw"))
    )
    return rows if with_raw else rows.drop("raw")


def without_copies(rows: DataFrame) -> DataFrame:
    """Distinct rows, of which only those marked `likely` are shuffled to find copies."""
    alone, rest = rows.where(~F.col("likely")), rows.where("likely").distinct()
    return alone.unionByName(rest).drop("likely")


def present_values(log: DataFrame, *near: Column) -> DataFrame:
    """row_key, model_id, direction, variable and value of all that distinct records hold.

    Rows move once, to drop copies. Records that agree in `near`, columns made from their row key and
    model, then lie in one partition.
    """
    def side(name: str, direction: str) -> Column:
        held = F.filter(F.map_entries(name), lambda e: e["value"].isNotNull())
        listed = F.transform(held, lambda e: F.struct(
            F.lit(direction).alias("direction"), e["key"].alias("variable"), e["value"].alias("value")
        ))
        return F.coalesce(listed, F.array().cast("array<struct<direction:string,variable:string,value:string>>"))

    rows = log.select("row_key", "model_id", "inputs", "outputs", *near)
    extra = rows.columns[4:]
    place = ["model_id", *extra] if extra else []
    return rows.repartition(*(place or ["row_key"])).dropDuplicates(["row_key", *place]).select(
        "row_key", "model_id", *extra, F.inline(F.concat(side("inputs", "1"), side("outputs", "2")))
    )


def distinct_variable_rows(log: DataFrame) -> DataFrame:
    """Variable rows without the raw text, one per (record, direction, variable)."""
    rows = without_copies(variable_rows(log, with_raw=False, copied=copied_keys(log)))
    return rows.withColumn("x", F.col("x") + F.lit(0.0))  # turns -0.0 into 0.0


def model_records(log: DataFrame) -> DataFrame:
    """Distinct records per model (NULL model its own group)."""
    return log.groupBy("model_id").agg(F.count_distinct("row_key").alias("records"))


def variable_quality(log: DataFrame) -> DataFrame:
    rows = distinct_variable_rows(log)
    kind, x = F.col("kind"), F.col("x")
    counts = rows.groupBy(*VARIABLE_KEY).agg(
        F.count_if(kind != "missing").alias("present"),
        F.count_if(kind == "empty").alias("empty"),
        F.count_if(kind == "not_number").alias("not_number"),
        F.count_if((kind == "number") & ~is_finite(x)).alias("non_finite"),
        F.count_if((kind == "number") & is_finite(x)).alias("finite"),
    )
    records = model_records(log)
    return counts.join(records, counts["model_id"].eqNullSafe(records["model_id"])).select(
        counts["model_id"],
        "direction",
        "variable",
        F.col("records").cast("long"),
        *(F.col(c).cast("long").alias(c)
          for c in ("present", "empty", "not_number", "non_finite", "finite")),
    )


def has_finite_number() -> Column:
    return (F.col("kind") == "number") & is_finite(F.col("x"))


def finite_values(log: DataFrame) -> DataFrame:
    """Distinct (model, direction, variable, record) rows whose value is a finite number."""
    return distinct_variable_rows(log).where(has_finite_number()).select(*VARIABLE_KEY, "row_key", "x")


def variable_summary(log: DataFrame) -> DataFrame:
    return finite_values(log).groupBy(*VARIABLE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.mean("x").alias("mean"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
        F.stddev_samp("x").alias("stddev"),
    )


def equal_width_histogram(log: DataFrame, buckets: int = 10) -> DataFrame:
    """Ten equal-width buckets between each variable's minimum and maximum, empty ones kept.

    The per-variable bounds are one row per variable, the same with copies as without; they are
    counted and broadcast back to the values, so the values are bucketed where they are and only
    bucket counts shuffle.
    """
    values = finite_values(log)
    bounds = (
        variable_rows(log, with_raw=False).where(has_finite_number())
        .groupBy(*VARIABLE_KEY)
        .agg(F.min("x").alias("a"), F.max("x").alias("b"))
        .select(*(F.col(c).alias(f"_{c}") for c in VARIABLE_KEY), "a", "b")
        .cache()
    )
    n_bounds = bounds.count()
    width = F.col("b") - F.col("a")
    raw_bucket = F.floor(F.lit(float(buckets)) * (F.col("x") - F.col("a")) / width)
    bucket = F.when(width == 0, F.lit(0)).otherwise(F.least(raw_bucket, F.lit(buckets - 1)))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VARIABLE_KEY]
    counts = (
        values.join(broadcast_checked(bounds, n_bounds), same[0] & same[1] & same[2])
        .groupBy(*(F.col(f"_{c}").alias(f"_{c}") for c in VARIABLE_KEY),
                 bucket.cast("int").alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("values"))
    )
    grid = bounds.select(
        *(F.col(f"_{c}").alias(c) for c in VARIABLE_KEY),
        "a",
        "b",
        F.explode(
            F.when(F.col("a") == F.col("b"), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.lit(buckets - 1))
            )
        ).alias("bucket"),
    )
    i = F.col("bucket").cast("double")
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VARIABLE_KEY]
    joined = grid.join(counts, on[0] & on[1] & on[2] & (F.col("bucket") == F.col("_bucket")),
                       "left")
    return joined.select(
        *VARIABLE_KEY,
        F.col("bucket").cast("int").alias("bucket"),
        (F.col("a") + i * (F.col("b") - F.col("a")) / buckets).alias("lo"),
        F.when(F.col("a") == F.col("b"), F.col("a"))
        .otherwise(F.col("a") + (i + 1) * (F.col("b") - F.col("a")) / buckets)
        .alias("hi"),
        F.coalesce(F.col("values"), F.lit(0)).cast("long").alias("values"),
    )


def value_counts(log: DataFrame) -> DataFrame:
    """Distinct records per raw value text of each variable.

    Most values are counted where they are read, without the keys of their records.
    """
    rows = variable_rows(log, copied=copied_keys(log)).where(F.col("raw").isNotNull())
    held = without_copies(rows.select("row_key", *VARIABLE_KEY, F.col("raw").alias("value"), "likely"))
    return held.groupBy(*VARIABLE_KEY, "value").agg(F.count("row_key").alias("records"))


def top_values(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent raw values per variable; ties by value in code-point order."""
    counts = value_counts(log).withColumn("_k", F.lit(k))
    order = [F.col("records").desc(), F.col("value").asc()]
    top = top_n_per_group(counts, VARIABLE_KEY, order, "value", "_k", k)
    return top.select(
        *VARIABLE_KEY, F.col("rank").cast("int"), "value", F.col("records").cast("long")
    )


def heavy_hitters(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Raw values holding at least `min_share` of a variable's present values (exact counts).

    Records are told apart once, whole, so that values need no row keys beside them to be counted.
    """
    held = present_values(log).groupBy(*VARIABLE_KEY, "value").agg(F.count("*").alias("records"))
    present = held.groupBy(*(F.col(c).alias(f"_{c}") for c in VARIABLE_KEY)).agg(F.sum("records").alias("present"))
    on = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in VARIABLE_KEY]
    # One row for each variable of a model, so it can go to every task.
    return held.join(F.broadcast(present), on[0] & on[1] & on[2]).where(
        F.col("records") >= F.lit(min_share) * F.col("present")
    ).select(*VARIABLE_KEY, "value", F.col("records").cast("long").alias("est_records"))


def distinct_values_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw texts per variable (copies do not matter)."""
    rows = variable_rows(log).where(F.col("raw").isNotNull())
    all_vars = variable_rows(log).select(*VARIABLE_KEY).distinct()
    est = rows.groupBy(*VARIABLE_KEY).agg(
        F.approx_count_distinct("raw", rsd).alias("approx_distinct")
    )
    on = [all_vars[c].eqNullSafe(est[c]) for c in VARIABLE_KEY]
    return all_vars.join(est, on[0] & on[1] & on[2], "left").select(
        *(all_vars[c] for c in VARIABLE_KEY),
        F.coalesce(est["approx_distinct"], F.lit(0)).cast("long").alias("approx_distinct"),
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def variable_quantiles_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles of each variable's finite values, from Spark's mergeable quantile sketch."""
    values = finite_values(log)
    q = values.groupBy(*VARIABLE_KEY).agg(
        F.percentile_approx("x", DECILES, accuracy).alias("_v")
    )
    qs = F.array(*(F.lit(d) for d in DECILES))
    return q.select(
        *VARIABLE_KEY, F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("p")
    ).select(*VARIABLE_KEY, F.col("p.q").alias("q"), F.col("p.value").alias("value"))


# ---------------------------------------------------------------------------------------------
# Traffic and log health
# ---------------------------------------------------------------------------------------------


def daily_model_volume(log: DataFrame) -> DataFrame:
    return (
        log.where(F.col("create_time_ms").isNotNull())
        .groupBy("model_id", utc_date("create_time_ms").alias("day"))
        .agg(F.count_distinct("row_key").alias("records"))
    )


def model_hourly_volume(log: DataFrame, late_ms: int = DEFAULT_LATE_MS) -> DataFrame:
    recs = (
        log.where(F.col("create_time_ms").isNotNull())
        .select("model_id", "row_key", "create_time_ms")
        .distinct()
    )
    late = (arrival_ms("row_key") - F.col("create_time_ms")) > late_ms
    return recs.groupBy("model_id", hour_timestamp("create_time_ms").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_records"),
    )


def duplicate_records(log: DataFrame) -> DataFrame:
    return (
        log.groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_arrivals(log: DataFrame, threshold_ms: int = DEFAULT_LATE_MS) -> DataFrame:
    recs = (
        log.where(F.col("create_time_ms").isNotNull())
        .select("model_id", "row_key", "create_time_ms")
        .distinct()
        .withColumn("delay_ms", arrival_ms("row_key") - F.col("create_time_ms"))
    )
    return recs.groupBy("model_id", utc_date("create_time_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay_ms") > threshold_ms).alias("late_records"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


DEFAULT_GAP_MS = 21_600_000


def scoring_gaps(log: DataFrame, as_of="2025-06-01 00:00:00",
                 threshold_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    """Stretches of more than threshold_ms in which a model scored nothing, up to as_of.

    Times are first reduced to the earliest and the latest in each span of threshold_ms, where no
    gap can lie; so a busy model brings one row for each span to its window, not one per record.
    """
    end = F.lit(to_epoch_ms(as_of))
    time = F.col("create_time_ms")
    spans = log.where(time < end).groupBy("model_id", F.floor(time / threshold_ms).alias("span")).agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("model_id").orderBy("span"))
    gaps = spans.withColumn("next", F.coalesce(following, end)).withColumn("ongoing", following.isNull())
    gap = F.col("next") - F.col("last")
    return gaps.where(gap > threshold_ms).select(
        "model_id",
        F.timestamp_millis("last").alias("gap_start"),
        F.timestamp_millis("next").alias("gap_end"),
        gap.alias("gap_ms"),
        "ongoing",
    )


QUARANTINE_REASONS = ("null_model", "unknown_model", "null_time")


def quarantine_reasons(log: DataFrame, model_versions: DataFrame) -> DataFrame:
    """Records with their quarantine reasons (an array, empty for clean records).

    The known model ids are catalog-sized; they are counted and broadcast when small.
    """
    known = model_versions.select(F.col("model_id").alias("_known")).distinct()
    n_known = known.count()
    recs = log.join(broadcast_checked(known, n_known), log["model_id"] == known["_known"], "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("model_id").isNull(), F.lit("null_model")),
            F.when(F.col("model_id").isNotNull() & F.col("_known").isNull(),
                   F.lit("unknown_model")),
            F.when(F.col("create_time_ms").isNull(), F.lit("null_time")),
        )
    )
    return recs.withColumn("reasons", reasons).drop("_known")


def score_log_quarantine(log: DataFrame, model_versions: DataFrame) -> DataFrame:
    recs = log.select("row_key", "model_id", "create_time_ms").distinct()
    flagged = quarantine_reasons(recs, model_versions)
    return flagged.select(
        "row_key", F.explode("reasons").alias("reason"), "model_id", "create_time_ms"
    )


def unmonitored_traffic(log: DataFrame, catalog) -> DataFrame:
    watched = active_monitors(catalog).select(F.col("model_id").alias("_watched")).distinct()
    n_watched = watched.count()
    recs = log.select("model_id", "row_key", "create_time_ms").distinct()
    rest = recs.join(broadcast_checked(watched, n_watched),
                     recs["model_id"] == watched["_watched"], "left_anti")
    return rest.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.timestamp_millis(F.min("create_time_ms")).alias("first_time"),
        F.timestamp_millis(F.max("create_time_ms")).alias("last_time"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------


def _log_job(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(read_log(spark, tables_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


variable_quality_job = _log_job(variable_quality)
variable_summary_job = _log_job(variable_summary)
equal_width_histogram_job = _log_job(equal_width_histogram)
top_values_job = _log_job(top_values)
distinct_values_approx_job = _log_job(distinct_values_approx)
variable_quantiles_approx_job = _log_job(variable_quantiles_approx)
daily_model_volume_job = _log_job(daily_model_volume)
model_hourly_volume_job = _log_job(model_hourly_volume)
duplicate_records_job = _log_job(duplicate_records)
late_arrivals_job = _log_job(late_arrivals)


def scoring_gaps_job(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-01 00:00:00",
                     threshold_ms: int = DEFAULT_GAP_MS) -> DataFrame:
    return scoring_gaps(read_log(spark, tables_dir), as_of, threshold_ms)


def heavy_hitters_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitters(read_log(spark, tables_dir))


def score_log_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_log_quarantine(read_log(spark, tables_dir),
                                read_table(spark, tables_dir, "model_versions"))


def unmonitored_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmonitored_traffic(read_log(spark, tables_dir), read_catalog(spark, tables_dir))
