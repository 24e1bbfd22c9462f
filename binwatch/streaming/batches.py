"""A table written one micro-batch at a time, exactly once across stops and restarts.

    <path>/data/batch=<id>/attempt=<a>/part-*.parquet   rows of one attempt of one batch
    <path>/_commits/part-*.parquet                      (batch, attempt) of committed attempts

A batch writes its rows in one job into a fresh attempt folder and then records the commit.
If the stream stops before the commit, the attempt stays invisible and the restarted stream
runs the batch again; if it stops after the commit, the replayed batch sees the commit and
writes nothing. Readers join the data with the commits, so each batch counts once.
Nothing is deleted. A table that holds new versions of rows keyed by some columns reads the
latest version of each key with `latest`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwatch.sources.export import distinct_in_folders

COMMITS = T.StructType(
    [T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class BatchTable:
    """`folder_by` names a column whose values get a folder each, so that a filter on it reads few.

    With `distinct`, copies in a batch, rows with the same row_key, are stored once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, folder_by: str | None = None,
                 distinct: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.folder_by = [folder_by] if folder_by else []
        self.distinct = distinct

    def commits(self) -> DataFrame:
        if not _exists(self.spark, f"{self.path}/_commits"):
            return self.spark.createDataFrame([], COMMITS)
        commits = self.spark.read.schema(COMMITS).parquet(f"{self.path}/_commits")
        return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, batch_id: int) -> bool:
        return self.commits().where(F.col("batch") == batch_id).limit(1).count() > 0

    def write_batch(self, batch_id: int, rows: DataFrame) -> bool:
        """Write and commit one batch's rows unless that batch is already committed."""
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex[:12]
        rows = rows.select(*self.schema.fieldNames())
        if self.distinct:
            rows = distinct_in_folders(rows, self.folder_by)
        elif self.folder_by:  # large folders are written by several tasks, small ones together
            rows = rows.hint("rebalance", *self.folder_by)
        rows.write.mode("errorifexists").partitionBy(*self.folder_by).parquet(
            f"{self.path}/data/batch={batch_id}/attempt={attempt}"
        )
        self.spark.createDataFrame([(batch_id, attempt)], COMMITS).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.path}/_commits")
        return True

    def read(self) -> DataFrame:
        """Committed rows of every batch, with the batch id."""
        if not _exists(self.spark, f"{self.path}/data"):
            return self.spark.createDataFrame([], self.schema).withColumn(
                "batch", F.lit(None).cast("long")
            )
        full = T.StructType(
            [*self.schema.fields, T.StructField("batch", T.LongType()),
             T.StructField("attempt", T.StringType())]
        )
        data = self.spark.read.schema(full).parquet(f"{self.path}/data")
        return data.join(F.broadcast(self.commits()), ["batch", "attempt"], "left_semi").drop(
            "attempt"
        )

    def newest_id(self) -> int | None:
        return self.commits().agg(F.max("batch")).first()[0]

    def newest_batch(self) -> DataFrame:
        """Rows of the newest committed batch only; reads just that batch's folder."""
        return self.read_batch(self.newest_id())

    def read_batch(self, batch_id: int | None) -> DataFrame:
        """Rows of one batch; none if it is not committed."""
        found = self.commits().where(F.col("batch") == F.lit(batch_id)).collect()
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/data/batch={batch_id}/attempt={found[0]['attempt']}"
        )

    def latest(self, key: list[str]) -> DataFrame:
        """The row of the newest committed batch for each key."""
        order = Window.partitionBy(*key).orderBy(F.col("batch").desc())
        return (
            self.read()
            .withColumn("_n", F.row_number().over(order))
            .where(F.col("_n") == 1)
            .drop("_n", "batch")
        )
