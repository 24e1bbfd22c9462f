"""Loading, merging, purging and snapshotting tables: exact round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from oracle import spark_rows
from pyspark.sql import functions as F

from binwatch import schemas
from binwatch.functions.times import to_epoch_ms
from binwatch.sources.export import purge_expired, read_curated, score_log_load, upsert_records
from binwatch.sources.jdbc import catalog_snapshot
from binwatch.sources.tables import read_catalog, read_log


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def test_load_rejects_other_schemas_and_drops_replays(spark, tables):
    export = tempfile.mkdtemp(prefix="run-")
    log = read_log(spark, tables)
    log.write.mode("append").parquet(f"{export}/good")
    log.limit(5).withColumn("create_time_ms", F.col("create_time_ms").cast("string")).write.mode(
        "append").parquet(f"{export}/bad")
    curated, report = score_log_load(spark, export, f"{export}-curated")
    assert report.rejected and all("/bad/" in p for p in report.rejected)
    assert curated.count() == log.select("row_key").distinct().count()
    assert curated.where(F.col("scoring_date") != F.to_date(F.timestamp_millis(
        "create_time_ms"))).count() == 0


def test_load_and_purge_keep_model_ids_as_they_are(spark):
    # Made-up ids that a reader of folder names could take for numbers or for nothing.
    ids = ["0012", "", "a ", None, "1e3", "2025-01-01"]
    rows = [(f"{i:022d}", m, 1_746_000_000_000 + i, None, {"x": " 1"}, {}) for i, m in enumerate(ids)]
    export = tempfile.mkdtemp(prefix="run-")
    log = spark.createDataFrame(rows, schemas.SCORE_LOG)
    log.write.parquet(f"{export}/log")
    curated, _ = score_log_load(spark, f"{export}/log", f"{export}/curated")
    assert spark_rows(curated.select(*schemas.LOG_COLUMNS)) == spark_rows(log)
    purge_expired(spark, log, 1_746_000_000_000, f"{export}/kept")
    assert spark_rows(read_curated(spark, f"{export}/kept").select(*schemas.LOG_COLUMNS)) == spark_rows(log)


def test_upsert_moves_only_records_whose_key_repeats(spark):
    def record(key, model="m"):
        return f"{key:022d}", model, 1_746_000_000_000 + key, None, {"x": "1"}, {}

    old = [record(k) for k in range(400)]
    existing = spark.createDataFrame([*old, old[0], old[7]], schemas.SCORE_LOG).repartitionByRange(4, "row_key")
    updates = spark.createDataFrame([record(k, "new") for k in (7, 9, 500)], schemas.SCORE_LOG)
    merged = upsert_records(existing, updates).withColumn("part", F.spark_partition_id()).collect()
    assert sorted(r["row_key"] for r in merged) == [record(k)[0] for k in [*range(400), 500]]
    assert {int(r["row_key"]) for r in merged if r["model_id"] == "new"} == {7, 9, 500}
    alone = [(r["row_key"], r["part"]) for r in merged if int(r["row_key"]) not in (0, 7, 9, 500)]
    parts = [part for _, part in sorted(alone)]
    assert parts == sorted(parts) and len(set(parts)) == 4  # as they lay before


def test_purge_keeps_unexpired_and_untimed(spark, tables):
    log = read_log(spark, tables)
    as_of = to_epoch_ms("2025-05-20 12:34:56")
    target = tempfile.mkdtemp(prefix="run-") + "/kept"
    report = purge_expired(spark, log, as_of, target, 30)
    kept = spark.read.parquet(target)
    day = 86_400_000
    rows = log.dropDuplicates(["row_key"]).collect()
    expected = [r for r in rows if r["create_time_ms"] is None
                or r["create_time_ms"] - r["create_time_ms"] % day + 30 * day > as_of]
    assert kept.count() == len(expected)
    assert report.removed == len(rows) - len(expected)


def test_snapshot_round_trip(spark, tables):
    catalog = read_catalog(spark, tables)
    target = tempfile.mkdtemp(prefix="run-") + "/snap"
    counts = {r["table_name"]: r["row_count"]
              for r in catalog_snapshot(spark, catalog, target).collect()}
    for name, table in catalog.tables().items():
        copy = spark.read.schema(schemas.CATALOG_TABLES[name]).parquet(f"{target}/{name}")
        assert counts[name] == table.count()
        assert spark_rows(copy) == spark_rows(table)
