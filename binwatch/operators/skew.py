"""Skew-safe building blocks: checked broadcasts and a salted top-N per group.

One model can hold a large share of the log, and so can one monitor's window. The helpers here
keep such a group from landing whole in one task: a top-N is taken first inside each map
partition, then per (group, salt) bucket, and only then per group, so the last step never sees
more than `salt_buckets * N` rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwatch.sources.tables import checkpointed

# Largest catalog-derived table that is broadcast to every task. Rows of such tables are a few
# hundred bytes, so this stays far below executor memory.
MAX_BROADCAST_ROWS = 200_000
# Buckets a group is split into before its final top-N step.
SALT_BUCKETS = 32
# Bits of the filter that is broadcast to find likely partners of a join: half a million rows at most.
FILTER_BITS = 1 << 25
_LIMIT_THRESHOLD_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def broadcast_checked(df: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a side for broadcast only when its counted size is within the bound.

    Above the bound the plan falls back to a shuffled join, where adaptive execution splits
    skewed partitions of the large side.
    """
    return F.broadcast(df) if rows <= max_rows else df


def allow_group_limit(spark: SparkSession, limit: int) -> None:
    """Let the optimizer insert its per-partition top-N (WindowGroupLimit) for this limit."""
    current = int(spark.conf.get(_LIMIT_THRESHOLD_KEY, "1000"))
    if limit > current:
        spark.conf.set(_LIMIT_THRESHOLD_KEY, str(limit))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    identity: str,
    limit_col: str,
    max_limit: int,
    rank_col: str = "rank",
    salt_buckets: int = SALT_BUCKETS,
    dedupe: bool = False,
) -> DataFrame:
    """Keep the rows of each group whose dense rank by `order` is at most `limit_col`.

    Rows that share `identity` are copies of one record and share a rank, so the limit counts
    distinct records. `max_limit` is a literal bound on every group's limit, which lets Spark
    cut each partition to the top rows before any shuffle. The group is first split into
    buckets by a hash of `identity`; the top rows of the whole group are among the top rows of
    its buckets, so the result is exact. With `dedupe`, only one row of each set of copies
    is kept (`identity` must then be the last ordering column).
    """
    spark = df.sparkSession
    allow_group_limit(spark, max_limit)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(identity)), F.lit(salt_buckets)))
    by_bucket = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    bucket_top = salted.withColumn("_r", F.dense_rank().over(by_bucket)).where(
        (F.col("_r") <= F.lit(max_limit)) & (F.col("_r") <= F.col(limit_col))
    )
    by_group = Window.partitionBy(*group_cols).orderBy(*order)
    top = (
        bucket_top.drop("_r", "_salt")
        .withColumn(rank_col, F.dense_rank().over(by_group))
        .where((F.col(rank_col) <= F.lit(max_limit)) & (F.col(rank_col) <= F.col(limit_col)))
    )
    if not dedupe:
        return top
    # Copies arrive next to each other in the same order, so the previous row tells them
    # apart; the window reuses the partitioning and order above, with no shuffle or sort.
    previous = F.lag(F.col(identity)).over(by_group)
    return (
        top.withColumn("_previous", previous)
        .where(F.coalesce(F.col("_previous") != F.col(identity), F.lit(True)))
        .drop("_previous")
    )


def running_sums(
    df: DataFrame, group_cols: Sequence[str], order: str, values: Sequence[str]
) -> DataFrame:
    """Replace `values` by their sums over the rows of a group up to each row, by ascending `order`.

    `order` must differ within a group. Rows are cut into ranges of (group, order), one for each
    task; a range adds the totals of the group's ranges before it, so a group may span many tasks.
    """
    ranged = df.repartitionByRange(*group_cols, order).withColumn("_range", F.spark_partition_id())
    ranged = checkpointed(ranged)  # ranges must not change between the two uses below
    keys = [*group_cols, "_range"]
    totals = ranged.groupBy(*keys).agg(*(F.sum(v).alias(f"_{v}") for v in values))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, *(F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(before, keys).select(
        *(c for c in df.columns if c not in values),
        *((F.col(f"_{v}") + F.sum(v).over(so_far)).alias(v) for v in values),
    )


def copied_keys(log: DataFrame) -> DataFrame:
    """Hashes of the row keys that more than one row has."""
    hashes = log.groupBy(F.xxhash64("row_key").alias("record")).agg(F.count("*").alias("rows"))
    return hashes.where("rows > 1").select("record")


def mark_likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """`rows` with a column `likely`: true wherever `wanted` has the row's `key`, and seldom elsewhere.

    `key` is a column of hashes (long) in both. Each hash sets one of FILTER_BITS bits, and those are
    broadcast, 64 in a row: their number is bounded, however many hashes are wanted.
    """
    place = F.pmod(F.col(key), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6).alias("_word"), (place % 64).cast("int").alias("_bit")
    bits = wanted.select(word, bit).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = rows.select("*", word, bit).join(F.broadcast(bits), "_word", "left")
    return marked.withColumn("likely", F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False))).drop(
        "_word", "_bit", "_bits"
    )


def likely_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Without most of the `rows` that a join with `wanted` by `key` would drop, so that few are shuffled for it."""
    return mark_likely(rows, key, wanted).where("likely").drop("likely")
