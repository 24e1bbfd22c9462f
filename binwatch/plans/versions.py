"""Comparing the values that two versions of a model see and give.

The distance of two samples is the greatest difference between their shares of values up to x, over
all x. The shares come from running sums over counts of distinct values, cut into ranges, so that no
variable is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.functions.times import to_epoch_ms
from binwatch.operators.profiling import finite_values
from binwatch.operators.skew import broadcast_checked, running_sums
from binwatch.sources.tables import read_log, read_table

PAIR = ["model_key", "model_a", "model_b"]


def version_pairs(model_versions: DataFrame) -> DataFrame:
    """Every two child models of one parent, the smaller id first."""
    a = model_versions.select("model_key", F.col("model_id").alias("model_a"))
    b = model_versions.select("model_key", F.col("model_id").alias("model_b"))
    return a.join(b, "model_key").where("model_a < model_b").select(*PAIR)


def version_comparison(model_versions: DataFrame, log: DataFrame, start="2025-03-01",
                       end="2025-06-01") -> DataFrame:
    """Per pair of versions and variable that both have numbers of: counts, means and distance `ks`.

    Only distinct records scored in [start, end) and finite numbers count. ks is 0 for equal
    distributions and 1 for fully separate ones.
    """
    pairs = version_pairs(model_versions).cache()
    sides = pairs.select("*", F.col("model_a").alias("model_id"), F.lit(True).alias("first")).union(
        pairs.select("*", F.col("model_b").alias("model_id"), F.lit(False).alias("first"))
    )
    period = F.col("create_time_ms").between(to_epoch_ms(start), to_epoch_ms(end) - 1)
    compared = broadcast_checked(sides.select("model_id").distinct(), pairs.count())
    values = finite_values(log.where(period).join(compared, "model_id", "left_semi"))
    counts = values.groupBy("model_id", "direction", "variable", "x").agg(F.count("*").alias("n"))

    keys = [*PAIR, "direction", "variable"]
    n_a, n_b = F.when(F.col("first"), F.col("n")), F.when(~F.col("first"), F.col("n"))
    both = counts.join(broadcast_checked(sides, pairs.count()), "model_id").groupBy(*keys, "x").agg(
        F.coalesce(F.sum(n_a), F.lit(0)).alias("below_a"), F.coalesce(F.sum(n_b), F.lit(0)).alias("below_b")
    )
    totals = both.groupBy(*keys).agg(
        F.sum("below_a").alias("n_a"), F.sum("below_b").alias("n_b"),
        F.sum(F.col("below_a") * F.col("x")).alias("sum_a"), F.sum(F.col("below_b") * F.col("x")).alias("sum_b"),
    ).where("n_a > 0 and n_b > 0")
    apart = F.abs(F.col("below_a") / F.col("n_a") - F.col("below_b") / F.col("n_b"))
    distances = running_sums(both, keys, "x", ["below_a", "below_b"]).join(totals, keys).groupBy(*keys).agg(
        F.max(apart).alias("ks")
    )
    return totals.join(distances, keys).select(
        *keys, "n_a", "n_b", (F.col("sum_a") / F.col("n_a")).alias("mean_a"),
        (F.col("sum_b") / F.col("n_b")).alias("mean_b"), "ks",
    )


def version_comparison_job(spark: SparkSession, tables_dir: str, start: str = "2025-03-01",
                           end: str = "2025-06-01") -> DataFrame:
    return version_comparison(read_table(spark, tables_dir, "model_versions"), read_log(spark, tables_dir), start, end)
