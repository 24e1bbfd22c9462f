"""Proposing bins from the data: equal-frequency edges, sampled shares and value clusters.

All three read each valid monitor's window through the same single scan as the monitoring
job. Edges come from Spark's mergeable quantile sketch; shares from a hash sample taken at
the scan; clusters from weighted value buckets that Spark aggregates and a per-monitor optimal split
over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.functions.kmeans1d import CLUSTERS_SCHEMA, cluster_group
from binwatch.functions.values import in_bin, is_finite, number_value
from binwatch.operators.profiling import DECILES
from binwatch.operators.sampling import (
    DEFAULT_AS_OF,
    WINDOW_COLS,
    MonitorRun,
    plan_run,
    record_sample,
    slot_value,
    window_records,
)
from binwatch.operators.skew import broadcast_checked
from binwatch.sources.tables import checkpointed, read_catalog, read_log

#: Each cut narrows a bucket to a sixteenth, so this many tell apart any values that differ by more
#: than one part in 2**56 of their range.
MAX_CUTS = 15


def monitor_values(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Finite values of each valid monitor's own direction and variable over its window."""
    records = window_records(log, run, dedupe=True)
    monitors = run.monitors.where(
        F.col("direction").isNotNull() & F.col("variable").isNotNull()
    ).select("monitor_id", "direction", "variable", "var_index", *WINDOW_COLS)
    joined = records.join(broadcast_checked(monitors, run.window_count * 64), WINDOW_COLS)
    x = number_value(slot_value())
    return joined.select("monitor_id", "row_key", x.alias("x")).where(is_finite(F.col("x")))


def number_text(x: Column) -> Column:
    """A double as its shortest decimal text that reads back the same, without an exponent.

    Spark's own text is the shortest but uses exponents for large and small numbers; as a decimal
    it has the same digits written out. Beyond 38 digits the exponent stays.
    """
    short = x.cast("string")
    plain = F.regexp_replace(short.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    plain = F.when(short.contains("E") & (plain.try_cast("double") == x), plain).otherwise(short)
    return F.regexp_replace(plain, r"\.0$", "")


def suggested_bin_edges(run: MonitorRun, log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Ten equal-frequency bins per monitor: '(-inf,e1)', '[ei,ej)' ..., '[e9,inf)'."""
    edges = monitor_values(run, log).groupBy("monitor_id").agg(
        F.array_distinct(F.percentile_approx("x", DECILES, accuracy)).alias("e")
    )
    n = F.size("e")
    bins = edges.select(
        "monitor_id",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), n + 1),
                lambda p: F.struct(
                    p.alias("position"),
                    F.when(p > 1, F.element_at("e", p - 1)).alias("lo"),
                    F.when(p <= n, F.element_at("e", F.least(p, n))).alias("hi"),
                ),
            )
        ).alias("b"),
    ).select("monitor_id", "b.*")
    lo, hi = F.col("lo"), F.col("hi")
    label = F.when(lo.isNull(), F.concat(F.lit("(-inf,"), number_text(hi), F.lit(")"))).when(
        hi.isNull(), F.concat(F.lit("["), number_text(lo), F.lit(",inf)"))
    ).otherwise(F.concat(F.lit("["), number_text(lo), F.lit(","), number_text(hi), F.lit(")")))
    return bins.select("monitor_id", F.col("position").cast("int"), label.alias("label"), lo, hi)


def sampled_bin_shares(run: MonitorRun, log: DataFrame, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """Per valid bin: share of window values inside it, estimated from a record sample."""
    records = window_records(log, run, dedupe=True, keep=record_sample(fraction, seed))
    bins = run.monitor_bins(F.col("valid"))
    joined = records.join(bins, WINDOW_COLS).withColumn(
        "x", number_value(slot_value())
    )
    usable = F.col("x").isNotNull() & ~F.isnan("x")
    counted = joined.groupBy("bin_id").agg(
        F.count_if(usable).alias("m"), F.count_if(in_bin(F.col("x"))).alias("hits")
    )
    return bins.select("bin_id").join(counted, "bin_id", "left").select(
        "bin_id",
        F.coalesce("m", F.lit(0)).cast("long").alias("m"),
        F.when(F.col("m") > 0, F.col("hits") / F.col("m")).alias("est_share"),
    )


def cluster_values(values: DataFrame, k: int = 5, tolerance: float = 1e-4) -> DataFrame:
    """k groups of least within-group squared deviation of the values (monitor_id, x) per monitor.

    Values are gathered in buckets, between which the optimal split is found by dynamic programming.
    Buckets with the largest inner deviation are cut into sixteen parts until the inner deviation of
    a monitor's buckets is at most `tolerance` of the result's. The result then exceeds the
    least possible deviation by less than 5 tolerance**0.5, 5% by default, whatever the number of
    values; where each value has a bucket of its own it is the optimum. Only values of monitors
    that are not yet that close are looked at again.
    """
    open_values = checkpointed(
        values.groupBy("monitor_id", "x").agg(F.count(F.lit(1)).cast("double").alias("n"))
        .withColumn("bucket", F.lit(0).cast("long"))
    )
    done = None
    for last in (False,) * (MAX_CUTS - 1) + (True,):
        x, n = F.col("x"), F.col("n")
        buckets = checkpointed(open_values.groupBy("monitor_id", "bucket").agg(
            F.sum("n").alias("w"), F.sum(n * x).alias("s"), F.sum(n * x * x).alias("q"),
            F.min("x").alias("lo"), F.max("x").alias("hi"),
        ).withColumn("inner", F.when(F.col("lo") < F.col("hi"), F.greatest(
            F.col("q") - F.col("s") * F.col("s") / F.col("w"), F.lit(0.0))).otherwise(0.0)))
        groups = checkpointed(buckets.select("monitor_id", "w", "s", "q", "lo", "hi").groupBy(
            "monitor_id").applyInPandas(cluster_group(k), CLUSTERS_SCHEMA))
        total = groups.groupBy("monitor_id").agg(F.sum("sse").alias("total"))
        size = buckets.groupBy("monitor_id").agg(
            F.sum("inner").alias("within"), F.count(F.lit(1)).alias("buckets")
        )
        allowed = F.col("total") * tolerance
        coarse = size.join(total, "monitor_id").where((F.col("within") > allowed) & F.lit(not last)).select(
            "monitor_id", (allowed / (2 * F.col("buckets"))).alias("least")
        )
        coarse = checkpointed(coarse)
        close = groups.join(coarse, "monitor_id", "left_anti")
        done = close if done is None else done.unionByName(close)
        if coarse.isEmpty():
            break
        wide = buckets.join(coarse, "monitor_id").select(
            "monitor_id", "bucket", "lo", "hi", (F.col("inner") > F.col("least")).alias("cut")
        )
        part = F.least(F.floor((x - F.col("lo")) / (F.col("hi") - F.col("lo")) * 16), F.lit(15))
        open_values = checkpointed(open_values.join(wide, ["monitor_id", "bucket"]).select(
            "monitor_id", "x", "n",
            (F.col("bucket") * 16 + F.when(F.col("cut"), part).otherwise(0)).cast("long").alias("bucket"),
        ))
    return done


def value_clusters(run: MonitorRun, log: DataFrame, k: int = 5, tolerance: float = 1e-4) -> DataFrame:
    """The groups of each monitor's window values, as proposed bins."""
    return cluster_values(monitor_values(run, log).select("monitor_id", "x"), k, tolerance)


def suggested_bin_edges_approx_job(spark: SparkSession, tables_dir: str,
                                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    run = plan_run(read_catalog(spark, tables_dir), as_of)
    return suggested_bin_edges(run, read_log(spark, tables_dir))


def sampled_bin_shares_approx_job(spark: SparkSession, tables_dir: str,
                                  as_of: str = DEFAULT_AS_OF,
                                  fraction: float = 0.01) -> DataFrame:
    run = plan_run(read_catalog(spark, tables_dir), as_of)
    return sampled_bin_shares(run, read_log(spark, tables_dir), fraction)


def optimal_value_clusters_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                               k: int = 5) -> DataFrame:
    run = plan_run(read_catalog(spark, tables_dir), as_of)
    return value_clusters(run, read_log(spark, tables_dir), k)
