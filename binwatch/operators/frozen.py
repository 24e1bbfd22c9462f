"""Stretches in which a model variable keeps one value, as a frozen data feed gives it.

Row keys begin with their arrival time, so they are cut into spans of time. Runs of equal values are
found within each span; only the first and the last run of a span can go on in another, and these few
are then joined up. No variable's records are sorted in one task, however many a model has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwatch.operators.profiling import VARIABLE_KEY, present_values
from binwatch.operators.sampling import KEY_PREFIX
from binwatch.sources.tables import read_log


def numbered(rows: DataFrame, within: list[str], order: str, begins: Column) -> DataFrame:
    """Number the runs of rows, where `begins` tells a run's first row by the row before it."""
    so_far = Window.partitionBy(*within).orderBy(order)
    first = F.coalesce(begins, F.lit(True)).cast("int")
    return rows.withColumn("begins", first).withColumn("run", F.sum("begins").over(so_far)).drop("begins")


def frozen_values(log: DataFrame, min_records: int = 8) -> DataFrame:
    """Runs of at least `min_records` records in which a model variable has the same text.

    Records follow each other by row key. Those without the variable neither end nor lengthen a run.
    """
    span = [*VARIABLE_KEY, "span"]
    rows = present_values(log, F.substring("row_key", 1, KEY_PREFIX).alias("span"))
    before = Window.partitionBy(*span).orderBy("row_key")
    runs = numbered(rows, span, "row_key", F.lag("value").over(before) != F.col("value")).groupBy(*span, "run").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"),
        F.first("value").alias("value"), F.count("*").alias("records"),
    )
    edge = (F.col("run") == 1) | (F.col("run") == F.max("run").over(Window.partitionBy(*span)))
    # Runs inside a span are whole; short ones are of no more interest.
    runs = runs.withColumn("edge", edge).where(F.col("edge") | (F.col("records") >= min_records))
    earlier = Window.partitionBy(*VARIABLE_KEY).orderBy("first_key")
    apart = (F.lag("value").over(earlier) != F.col("value")) | (F.lag("span").over(earlier) == F.col("span"))
    joined = numbered(runs.drop("run"), VARIABLE_KEY, "first_key", apart).groupBy(*VARIABLE_KEY, "run").agg(
        F.min("first_key").alias("first_key"), F.max("last_key").alias("last_key"),
        F.first("value").alias("value"), F.sum("records").alias("records"),
    )
    return joined.where(F.col("records") >= min_records).drop("run")


def frozen_values_job(spark: SparkSession, tables_dir: str, min_records: int = 8) -> DataFrame:
    return frozen_values(read_log(spark, tables_dir), min_records)
