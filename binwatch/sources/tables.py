"""Reading the catalog and log tables from a folder of Parquet files.

Each table is `<folder>/<name>.parquet`, read with its declared schema. The log is the only
large input; every job reads it through `read_log` so that the caller's filters and
projections reach the Parquet scan.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from binwatch import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, with the declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_log")


def read_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_cells")


@dataclass(frozen=True)
class Catalog:
    """The five catalog tables of one monitoring deployment."""

    models: DataFrame
    model_versions: DataFrame
    monitors: DataFrame
    monitor_uses: DataFrame
    bins: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "models": self.models,
            "model_versions": self.model_versions,
            "monitors": self.monitors,
            "monitor_uses": self.monitor_uses,
            "bins": self.bins,
        }


def read_catalog(spark: SparkSession, tables_dir: str) -> Catalog:
    return Catalog(*(read_table(spark, tables_dir, n) for n in schemas.CATALOG_TABLES))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs that write intermediate or result tables put them below this folder, which every
    executor can reach, and cut long lineages with checkpoint() into the same place.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh folder here is
        # reachable by its only executor.
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into the shared folder and cut its lineage there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/binwatch-{purpose}-{uuid.uuid4().hex[:12]}"
