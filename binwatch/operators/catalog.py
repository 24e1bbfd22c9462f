"""Catalog jobs: which models, monitors and bins take part in a monitoring run.

The catalog is small next to the scoring log, but every job here is still a DataFrame plan,
so it runs the same way whether the catalog comes from Parquet or from a JDBC source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwatch.functions.times import floor_hour_ms
from binwatch.functions.labels import COMPILED_COLUMNS, compile_labels
from binwatch.functions.values import parse_int
from binwatch.sources.tables import Catalog, read_catalog

MONITORED_FLAG = "2"  # models.monitor_flag of a monitored parent model
ACTIVE_STATUS = "3"  # monitors.status of an active monitor
DELETED_STATUS = "1"  # bins.status of a deleted bin; NULL is not live either
INPUT_DIRECTION = "1"  # bins.direction of a model input; any other value is an output


# ---------------------------------------------------------------------------------------------
# Models and monitors
# ---------------------------------------------------------------------------------------------


def monitored_models(models: DataFrame) -> DataFrame:
    """Parent models flagged '2', with the sample size parsed as an integer and a validity flag."""
    size = parse_int("sample_size")
    return models.where(F.col("monitor_flag") == MONITORED_FLAG).select(
        "model_key",
        size.alias("sample_size"),
        F.coalesce(size > 0, F.lit(False)).alias("valid"),
    )


def active_monitors(catalog: Catalog) -> DataFrame:
    """One row per monitor with status '3' whose child model belongs to a monitored parent."""
    parents = monitored_models(catalog.models).select("model_key", "sample_size")
    monitors = catalog.monitors.where(F.col("status") == ACTIVE_STATUS)
    return (
        monitors.join(catalog.model_versions.select("model_id", "model_key"), "model_id")
        .join(parents, "model_key")
        .select(
            "monitor_id",
            "model_id",
            "variable",
            "direction",
            "bins_flag",
            "psi_flag",
            "model_key",
            "sample_size",
        )
    )


def monitor_start_times(catalog: Catalog) -> DataFrame:
    """One row per monitor with its earliest non-NULL activation time (NULL when none)."""
    first_use = (
        catalog.monitor_uses.where(F.col("use_time").isNotNull())
        .groupBy("monitor_id")
        .agg(F.min("use_time").alias("use_time"))
    )
    return catalog.monitors.select("monitor_id").join(first_use, "monitor_id", "left")


def valid_monitors(catalog: Catalog) -> DataFrame:
    """Active monitors with a positive sample size and a start time.

    Adds `start_ms`, the start time floored to the UTC hour in epoch milliseconds, which is
    the exclusive lower bound of the monitor's window.
    """
    starts = monitor_start_times(catalog)
    return (
        active_monitors(catalog)
        .where(F.col("sample_size") > 0)
        .join(starts.where(F.col("use_time").isNotNull()), "monitor_id")
        .withColumn("start_ms", floor_hour_ms(F.unix_millis("use_time")))
    )


def first_scan_model(catalog: Catalog) -> DataFrame:
    """Per parent with active monitors, the child model of its first monitor by monitor_id text."""
    return (
        active_monitors(catalog)
        .groupBy("model_key")
        .agg(F.min_by("model_id", "monitor_id").alias("model_id"))
    )


def live_bins(bins: DataFrame) -> DataFrame:
    return bins.where(F.col("status").isNotNull() & (F.col("status") != DELETED_STATUS))


def monitor_bins(catalog: Catalog, monitors: DataFrame | None = None) -> DataFrame:
    """Live bins (status not NULL and not '1') of active monitors, all columns unchanged."""
    owners = active_monitors(catalog) if monitors is None else monitors
    return live_bins(catalog.bins).join(
        owners.select("monitor_id"), "monitor_id", "left_semi"
    ).select(*catalog.bins.columns)


# ---------------------------------------------------------------------------------------------
# Bin labels
# ---------------------------------------------------------------------------------------------


def compile_bins(bins: DataFrame, label: str = "label") -> DataFrame:
    """All bins columns plus lo, hi, lo_closed, hi_closed, is_point and valid.

    Labels are parsed by `compile_label_text` in Arrow batches. The bin table is
    catalog-sized, and keeping the parse behind one expression stops the optimizer from
    copying a large regular-expression tree into every filter that reads a bound.
    """
    return bins.withColumn("_c", compile_labels(F.col(label))).select(
        *bins.columns, *(F.col(f"_c.{c}").alias(c) for c in COMPILED_COLUMNS)
    )


def countable_bins(catalog: Catalog, monitors: DataFrame) -> DataFrame:
    """Live bins of the given monitors that a run counts: valid label, direction and variable."""
    return (
        compile_bins(monitor_bins(catalog, monitors))
        .where(F.col("valid") & F.col("direction").isNotNull() & F.col("variable").isNotNull())
    )


# ---------------------------------------------------------------------------------------------
# Catalog checks
# ---------------------------------------------------------------------------------------------


def catalog_issues(catalog: Catalog) -> DataFrame:
    """Catalog items that a monitoring run skips, one row per (kind, id, issue)."""
    models = monitored_models(catalog.models).where(~F.col("valid")).select(
        F.lit("model").alias("item_kind"),
        F.col("model_key").alias("item_id"),
        F.lit("bad_sample_size").alias("issue"),
    )
    active = active_monitors(catalog)
    monitors = (
        active.join(monitor_start_times(catalog), "monitor_id", "left")
        .where(F.col("use_time").isNull())
        .select(
            F.lit("monitor").alias("item_kind"),
            F.col("monitor_id").alias("item_id"),
            F.lit("no_start_time").alias("issue"),
        )
    )
    bins = compile_bins(monitor_bins(catalog, active))
    checks = F.array(
        F.when(F.col("label").isNull(), F.lit("null_label")),
        F.when(F.col("label").isNotNull() & ~F.col("valid"), F.lit("invalid_label")),
        F.when(F.col("direction").isNull(), F.lit("null_direction")),
        F.when(F.col("variable").isNull(), F.lit("null_variable")),
    )
    bin_issues = (
        bins.select("bin_id", F.explode(F.array_compact(checks)).alias("issue"))
        .select(F.lit("bin").alias("item_kind"), F.col("bin_id").alias("item_id"), "issue")
    )
    return models.unionByName(monitors).unionByName(bin_issues)


def catalog_orphans(catalog: Catalog) -> DataFrame:
    """Catalog rows whose reference is NULL or names a row that does not exist."""

    def orphans(child: DataFrame, parent: DataFrame, ref: str, key: str, table: str,
                item: str) -> DataFrame:
        return (
            child.join(parent.select(F.col(key).alias(ref)), ref, "left_anti")
            .select(
                F.lit(table).alias("table_name"),
                F.col(item).alias("item_id"),
                F.lit(ref).alias("missing"),
            )
        )

    versions = orphans(catalog.model_versions, catalog.models, "model_key", "model_key",
                       "model_versions", "model_id")
    monitors = orphans(catalog.monitors, catalog.model_versions, "model_id", "model_id",
                       "monitors", "monitor_id")
    bins = orphans(catalog.bins, catalog.monitors, "monitor_id", "monitor_id", "bins", "bin_id")
    uses = orphans(catalog.monitor_uses, catalog.monitors, "monitor_id", "monitor_id",
                   "monitor_uses", "monitor_id")
    return versions.unionByName(monitors).unionByName(bins).unionByName(uses).distinct()


def model_hierarchy_report(catalog: Catalog) -> DataFrame:
    """Per parent model: flag, parsed sample size, child models, active monitors, live valid bins."""
    children = catalog.model_versions.groupBy("model_key").agg(
        F.count(F.lit(1)).alias("child_models")
    )
    active = active_monitors(catalog)
    monitors = active.groupBy("model_key").agg(F.count(F.lit(1)).alias("active_monitors"))
    bins = (
        compile_bins(monitor_bins(catalog, active))
        .where(F.col("valid"))
        .join(active.select("monitor_id", "model_key"), "monitor_id")
        .groupBy("model_key")
        .agg(F.count(F.lit(1)).alias("live_bins"))
    )
    return (
        catalog.models.select(
            "model_key",
            F.coalesce(F.col("monitor_flag") == MONITORED_FLAG, F.lit(False)).alias("monitored"),
            parse_int("sample_size").alias("sample_size"),
        )
        .join(children, "model_key", "left")
        .join(monitors, "model_key", "left")
        .join(bins, "model_key", "left")
        .select(
            "model_key",
            "monitored",
            "sample_size",
            *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("child_models", "active_monitors", "live_bins")),
        )
    )


def _real_extent(bins: DataFrame) -> DataFrame:
    """Bins as sets of real numbers: ordered start and end keys, empty sets removed.

    A key is (rank, value, tie): rank 0 is minus infinity, 1 a finite value, 2 plus infinity.
    The tie places an open end just below its value and an open start just above it, so two
    sets share a real number exactly when the later start key is not above the earlier end
    key. An infinite double bound behaves like an unbounded side, since it holds no real.
    """
    inf = float("inf")
    lo, hi = F.col("lo"), F.col("hi")
    low_open_ended = lo.isNull() | (lo == -inf)
    high_open_ended = hi.isNull() | (hi == inf)
    start = F.when(low_open_ended, F.struct(F.lit(0).alias("r"), F.lit(0.0).alias("v"),
                                            F.lit(0).alias("t"))).otherwise(
        F.struct(F.lit(1).alias("r"), lo.alias("v"),
                 F.when(F.col("lo_closed"), 0).otherwise(1).alias("t")))
    end = F.when(high_open_ended, F.struct(F.lit(2).alias("r"), F.lit(0.0).alias("v"),
                                           F.lit(0).alias("t"))).otherwise(
        F.struct(F.lit(1).alias("r"), hi.alias("v"),
                 F.when(F.col("hi_closed"), 0).otherwise(-1).alias("t")))
    empty = (lo == inf) | (hi == -inf)
    return (
        bins.where(~F.coalesce(empty, F.lit(False)))
        .withColumn("start_key", start)
        .withColumn("end_key", end)
        .where(F.col("start_key") <= F.col("end_key"))
    )


def bin_tiling_check(catalog: Catalog) -> DataFrame:
    """Per active monitor with live bins: invalid bins, overlapping pairs and full coverage.

    Pairs are counted with a sweep over start and end events ordered per monitor, so no pair
    of bins is ever materialised.
    """
    active = active_monitors(catalog)
    bins = compile_bins(monitor_bins(catalog, active))
    usable = F.col("valid") & F.col("direction").isNotNull() & F.col("variable").isNotNull()
    totals = bins.groupBy("monitor_id").agg(
        F.count(F.lit(1)).alias("live_bins"),
        F.count_if(~usable).alias("invalid_bins"),
    )
    extents = _real_extent(bins.where(usable)).select("monitor_id", "bin_id", "start_key",
                                                       "end_key")
    # Sweep: a start event sees every earlier-started set that has not ended before it.
    events = extents.select(
        "monitor_id", F.col("start_key").alias("key"), F.lit(0).alias("kind"),
        F.lit(1).alias("delta"), "bin_id"
    ).unionByName(
        extents.select(
            "monitor_id", F.col("end_key").alias("key"), F.lit(1).alias("kind"),
            F.lit(-1).alias("delta"), "bin_id"
        )
    )
    order = Window.partitionBy("monitor_id").orderBy("key", "kind", "bin_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    overlaps = (
        events.withColumn("open_before", F.coalesce(F.sum("delta").over(order), F.lit(0)))
        .where(F.col("kind") == 0)
        .groupBy("monitor_id")
        .agg(F.sum("open_before").cast("long").alias("overlapping_pairs"))
    )
    # Coverage: sets ordered by start; a gap lies before a set whose start is above every
    # earlier end by at least one real number.
    by_start = Window.partitionBy("monitor_id").orderBy("start_key", "bin_id")
    reach = by_start.rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        extents.withColumn("prev_end", F.max("end_key").over(reach))
        .withColumn("first", F.row_number().over(by_start) == 1)
        .withColumn(
            "gap_before",
            F.when(F.col("first"), F.col("start_key.r") != 0).otherwise(
                (F.col("prev_end.r") != 2)
                & (F.col("start_key.r") != 0)
                & (
                    (F.col("prev_end.v") < F.col("start_key.v"))
                    | (
                        (F.col("prev_end.v") == F.col("start_key.v"))
                        & (F.col("prev_end.t") < 0)
                        & (F.col("start_key.t") > 0)
                    )
                )
            ),
        )
        .groupBy("monitor_id")
        .agg(
            (~F.bool_or("gap_before") & (F.max("end_key.r") == 2)).alias("covers_all")
        )
    )
    return (
        totals.join(overlaps, "monitor_id", "left")
        .join(covered, "monitor_id", "left")
        .select(
            "monitor_id",
            F.col("live_bins").cast("long"),
            F.col("invalid_bins").cast("long"),
            F.coalesce("overlapping_pairs", F.lit(0)).cast("long").alias("overlapping_pairs"),
            F.coalesce("covers_all", F.lit(False)).alias("covers_all"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------


def monitored_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitored_models(read_catalog(spark, tables_dir).models)


def active_monitors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_monitors(read_catalog(spark, tables_dir))


def monitor_start_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor_start_times(read_catalog(spark, tables_dir))


def first_scan_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_scan_model(read_catalog(spark, tables_dir))


def monitor_bins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor_bins(read_catalog(spark, tables_dir))


def compile_bins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    compiled = compile_bins(read_catalog(spark, tables_dir).bins)
    return compiled.select("bin_id", *COMPILED_COLUMNS)


def catalog_issues_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_issues(read_catalog(spark, tables_dir))


def catalog_orphans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_orphans(read_catalog(spark, tables_dir))


def model_hierarchy_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_hierarchy_report(read_catalog(spark, tables_dir))


def bin_tiling_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bin_tiling_check(read_catalog(spark, tables_dir))
