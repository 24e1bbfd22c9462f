"""The relational catalog: JDBC reads with a fixed fetch size, and lake snapshots.

Catalog tables are small, so one JDBC partition each is enough; reads fetch 200 rows per
round trip and apply the declared schema by casting, whatever types the database reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch import schemas
from binwatch.sources.tables import Catalog

FETCH_SIZE = 200


def catalog_scan(spark: SparkSession, url: str, table_or_query: str,
                 properties: dict[str, str] | None = None, is_query: bool = False) -> DataFrame:
    """One catalog table, or the result of a SQL query, over JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", FETCH_SIZE)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    reader = reader.option("query" if is_query else "dbtable", table_or_query)
    return reader.load()


def with_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of a catalog table, by name."""
    fields = schemas.CATALOG_TABLES[name].fields
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in fields))


def read_catalog_jdbc(spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                      table_names: dict[str, str] | None = None) -> Catalog:
    """The five catalog tables over JDBC, each with its declared schema."""
    names = table_names or {n: n for n in schemas.CATALOG_TABLES}
    tables = {
        n: with_declared_schema(catalog_scan(spark, url, names[n], properties), n)
        for n in schemas.CATALOG_TABLES
    }
    return Catalog(**tables)


def catalog_snapshot(spark: SparkSession, catalog: Catalog, target: str) -> DataFrame:
    """Write each catalog table to `<target>/<name>` as read, and count the written rows."""
    counts = None
    for name, table in catalog.tables().items():
        path = f"{target}/{name}"
        with_declared_schema(table, name).write.mode("errorifexists").parquet(path)
        written = spark.read.schema(schemas.CATALOG_TABLES[name]).parquet(path).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        counts = written if counts is None else counts.unionByName(written)
    return counts
