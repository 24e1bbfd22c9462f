"""Rows written to folders: copies are dropped on the way, and rows are shuffled only once."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from binwatch.sources import export
from binwatch.streaming.batches import BatchTable


def made_rows(spark):
    """Made-up rows: 60 records, each twice, in a large folder, a small one and one without a name."""
    folder = F.when(F.col("id") < 50, "a").when(F.col("id") < 55, "b")
    once = spark.range(60).select(F.format_string("%03d", "id").alias("row_key"), folder.alias("folder"))
    return once.union(once)


def test_copies_are_dropped_where_folders_are_written(spark, monkeypatch):
    monkeypatch.setattr(export, "ROWS_A_TASK", 20)
    rows = export.distinct_in_folders(made_rows(spark), ["folder"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    shuffled = re.findall(r"Exchange hashpartitioning\((.*?)\), (\w+)", plan)
    assert len([how for _, how in shuffled if how == "REPARTITION_BY_COL"]) == 1
    assert not [keys for keys, _ in shuffled if "row_key" in keys]
    found = rows.collect()
    assert sorted(r["row_key"] for r in found) == [f"{n:03d}" for n in range(60)]


def test_a_batch_stores_copies_once(spark, tmp_path):
    schema = made_rows(spark).schema
    table = BatchTable(spark, str(tmp_path / "table"), schema, folder_by="folder", distinct=True)
    table.write_batch(0, made_rows(spark))
    assert table.read().count() == 60
