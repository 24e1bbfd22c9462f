"""Curating the scoring-log export: load with a fixed schema, merge decoded cells, purge.

Each job returns the curated rows as a DataFrame and, given a target folder, writes them as a
new table there; a curated log is written partitioned by scoring date and model, so later
jobs that filter on time or model read only the folders they need. Jobs never delete: a new
version is written beside the old one and the caller switches readers to it.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwatch import schemas
from binwatch.functions.times import utc_date
from binwatch.operators.dates import expiry_ms
from binwatch.operators.skew import mark_likely

#: Folder names are text, from which a reader may guess another type and in which an empty id is
#: the same as none. So the model's folder has a column of its own, and model_id stays in the rows.
PARTITION_COLUMNS = ["scoring_date", "model_folder"]
CURATED_LOG = T.StructType([*schemas.SCORE_LOG.fields, T.StructField("scoring_date", T.DateType())])
FOOTERS_AT_ONCE = 32
#: Folders with more rows than this are written by several tasks.
ROWS_A_TASK = 250_000


def distinct_in_folders(rows: DataFrame, folders: list[str]) -> DataFrame:
    """One row per row_key, at the task that writes its folder, so that rows move only once.

    Copies are identical and so belong to one folder. A large folder is dealt over several tasks by
    row key.
    """
    folder = F.xxhash64(*folders)
    large = rows.groupBy(folder.alias("_folder")).agg(
        F.ceil(F.count("*") / ROWS_A_TASK).alias("_tasks")
    ).where("_tasks > 1")
    placed = rows.withColumn("_folder", folder).join(F.broadcast(large), "_folder", "left").withColumn(
        "_task", F.pmod(F.xxhash64("row_key"), F.coalesce("_tasks", F.lit(1)))
    )
    dealt = placed.repartition("_folder", "_task").dropDuplicates(["_folder", "_task", "row_key"])
    return dealt.drop("_folder", "_tasks", "_task")


def write_partitioned(df: DataFrame, target: str) -> None:
    """Write by scoring date and model, each folder from as few tasks as its size needs.

    The rebalance hint lets adaptive execution split a busy model's day over several tasks
    and pack small (date, model) folders together, so no task holds a skewed folder alone
    and small folders do not turn into many small files.
    """
    (
        df.withColumn("model_folder", F.col("model_id"))
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("errorifexists")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(target)
    )


def read_curated(spark: SparkSession, target: str) -> DataFrame:
    """A log written by `write_partitioned`, with its values exactly as they were."""
    return spark.read.schema(CURATED_LOG).parquet(target)


def _files(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if fs.getFileStatus(path).isFile():
        return [folder]
    found = []
    it = fs.listFiles(path, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        base = name.rsplit("/", 1)[-1]
        if base.endswith(".parquet") and not base.startswith(("_", ".")):
            found.append(name)
    return found


@dataclass
class LoadReport:
    accepted: list[str]
    rejected: list[str]


def check_files(spark: SparkSession, paths: list[str]) -> LoadReport:
    """Split log files into those with exactly the declared schema and the rest.

    Only Parquet footers are read, many at a time.
    """
    expected = [(f.name, f.dataType) for f in schemas.SCORE_LOG.fields]

    def fits(path: str) -> bool:
        return [(f.name, f.dataType) for f in spark.read.parquet(path).schema.fields] == expected

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        verdicts = list(zip(paths, pool.map(fits, paths), strict=True))
    return LoadReport([p for p, ok in verdicts if ok], [p for p, ok in verdicts if not ok])


def check_export_files(spark: SparkSession, export: str) -> LoadReport:
    return check_files(spark, _files(spark, export))


def curate_log(log: DataFrame) -> DataFrame:
    """One row per row_key, values unchanged, with the UTC scoring date added."""
    return log.dropDuplicates(["row_key"]).withColumn("scoring_date",
                                                      utc_date("create_time_ms"))


def score_log_load(spark: SparkSession, export: str, target: str | None = None
                   ) -> tuple[DataFrame, LoadReport]:
    """Load export files of the declared schema into the curated log; reject the others."""
    report = check_export_files(spark, export)
    if not report.accepted:
        return spark.createDataFrame([], schemas.SCORE_LOG).withColumn(
            "scoring_date", F.lit(None).cast("date")), report
    log = spark.read.schema(schemas.SCORE_LOG).parquet(*report.accepted)
    if target is None:
        return curate_log(log), report
    dated = log.withColumn("scoring_date", utc_date("create_time_ms")).withColumn("model_folder", F.col("model_id"))
    distinct_in_folders(dated, PARTITION_COLUMNS).write.mode("errorifexists").partitionBy(
        *PARTITION_COLUMNS
    ).parquet(target)
    return read_curated(spark, target), report


def upsert_records(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge by row key: update records replace existing ones whole; new keys are inserted.

    Most records stand alone: no other record, old or new, has their key. They stay where they
    are read, and only the others are shuffled to meet. Running the merge again changes nothing.
    """
    key = F.xxhash64("row_key").alias("_key")
    keys = existing.select(key).union(updates.select(key))
    repeated = keys.groupBy("_key").count().where("count > 1")
    marked = mark_likely(existing.withColumn("_key", key), "_key", repeated)
    alone = marked.where(~F.col("likely"))
    current = marked.where("likely").dropDuplicates(["row_key"])
    kept = current.join(updates.select("row_key"), "row_key", "left_anti")
    fresh = updates.dropDuplicates(["row_key"])
    parts = [part.select(*schemas.LOG_COLUMNS) for part in (alone, kept, fresh)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def retained_records(log: DataFrame, as_of_ms: int, days: int = 30) -> DataFrame:
    """Distinct records whose retention has not expired at as_of; records without time stay.

    Copies of a record are identical, so expired rows go before copies are looked for.
    """
    ms = F.col("create_time_ms")
    keep = ms.isNull() | (expiry_ms(ms, days) > F.lit(as_of_ms))
    return log.where(keep).dropDuplicates(["row_key"])


@dataclass
class PurgeReport:
    kept_path: str
    removed: int


def purge_expired(spark: SparkSession, log: DataFrame, as_of_ms: int, target: str,
                  days: int = 30) -> PurgeReport:
    """Write the log without expired records as a new version, and count what was removed."""
    kept = retained_records(log, as_of_ms, days)
    with_date = kept.withColumn("scoring_date", utc_date("create_time_ms"))
    write_partitioned(with_date, target)
    before = log.select("row_key").distinct().count()
    removed = before - read_curated(spark, target).count()
    logging.getLogger(__name__).info("removed %d expired records; kept log: %s", removed, target)
    return PurgeReport(target, removed)
