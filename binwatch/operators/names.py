"""Names of variables that records hold, and bins that look for others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.operators.catalog import INPUT_DIRECTION, active_monitors, monitor_bins, monitored_models
from binwatch.operators.skew import broadcast_checked
from binwatch.sources.tables import Catalog, checkpointed, read_catalog, read_log


def plain_name(column: str) -> Column:
    return F.lower(F.trim(F.col(column)))


def names_of_record() -> Column:
    """(is_input, name) of every input and output that a record has a value for."""
    def named(side: str, is_input: bool) -> Column:
        names = F.map_keys(F.map_filter(side, lambda _, value: value.isNotNull()))
        listed = F.transform(names, lambda n: F.struct(F.lit(is_input).alias("is_input"), n.alias("name")))
        return F.coalesce(listed, F.array().cast("array<struct<is_input:boolean,name:string>>"))

    return F.concat(named("inputs", True), named("outputs", False))


def held_names(log: DataFrame) -> DataFrame:
    """model_id, is_input and name of every input and output that some record has a value for.

    Each task reduces its records to the distinct names before anything is shuffled.
    """
    return log.select("model_id", F.inline(names_of_record())).distinct()


def monitor_name_mismatches(catalog: Catalog, log: DataFrame) -> DataFrame:
    """What active monitors' live bins look up though no record of their model holds it.

    suggestion is a name that the model's records hold on the same side and that differs only in
    case or surrounding spaces; in_other_map tells that the name is an output instead of an input, or
    the other way round.
    """
    owners = active_monitors(catalog).select("monitor_id", "model_id")
    lookups = (
        monitor_bins(catalog, owners).where("direction is not null and variable is not null")
        .select("monitor_id", "direction", "variable").distinct().join(owners, "monitor_id")
        .withColumn("is_input", F.col("direction") == INPUT_DIRECTION)
    ).cache()
    models = lookups.select("model_id").distinct()
    own = log.join(broadcast_checked(models, models.count()), "model_id", "left_semi")
    names = held_names(own)
    same_side = F.col("held") == F.col("is_input")
    matches = (
        lookups.withColumn("plain", plain_name("variable"))
        .join(names.select("model_id", F.col("is_input").alias("held"), "name", plain_name("name").alias("plain")),
              ["model_id", "plain"], "left")
        .groupBy("monitor_id", "model_id", "direction", "variable")
        .agg(
            F.max(F.coalesce(same_side & (F.col("name") == F.col("variable")), F.lit(False))).alias("found"),
            F.min(F.when(same_side, F.col("name"))).alias("suggestion"),
            F.max(F.coalesce(~same_side & (F.col("name") == F.col("variable")), F.lit(False))).alias("in_other_map"),
        )
    )
    records = own.groupBy("model_id").agg(F.count_distinct("row_key").alias("model_records"))
    return matches.where("not found").join(records, "model_id", "left").select(
        "monitor_id", "direction", "variable",
        F.coalesce("model_records", F.lit(0)).cast("long").alias("model_records"), "suggestion", "in_other_map",
    )


def unmonitored_variables(catalog: Catalog, log: DataFrame) -> DataFrame:
    """Variables of monitored models that no active monitor's live bins look up.

    model_records counts the model's distinct records and present those with a value for the variable.
    copy_from is a monitor of another version of the model that looks the variable up, the smallest
    if there are several: its bins could be copied.
    """
    models = catalog.model_versions.join(monitored_models(catalog.models), "model_key", "left_semi").select(
        "model_id", "model_key"
    ).cache()
    owners = active_monitors(catalog).select("monitor_id", "model_id", "model_key")
    watched = (
        monitor_bins(catalog, owners).where("direction is not null and variable is not null")
        .select("monitor_id", (F.col("direction") == INPUT_DIRECTION).alias("is_input"), F.col("variable").alias("name"))
        .distinct().join(owners, "monitor_id")
    ).cache()
    own = log.join(broadcast_checked(models, models.count()), "model_id")
    records = own.select("row_key", "model_id", "model_key", names_of_record().alias("names")).dropDuplicates(["row_key"])
    counts = records.select("model_id", "model_key", F.inline(F.concat(
        "names", F.array(F.struct(F.lit(None).cast("boolean").alias("is_input"), F.lit("").alias("name")))
    ))).groupBy("model_id", "model_key", "is_input", "name").agg(F.count("*").alias("present"))
    counts = checkpointed(counts)  # a row for each variable, and one without a side for all records
    totals = counts.where("is_input is null").select("model_id", F.col("present").alias("model_records"))
    others = watched.select("model_key", "is_input", "name", "monitor_id", F.col("model_id").alias("other"))
    unwatched = counts.where("is_input is not null").join(watched, ["model_id", "is_input", "name"], "left_anti")
    return (
        unwatched.join(others, ["model_key", "is_input", "name"], "left")
        .groupBy("model_id", "is_input", "name", "present").agg(F.min("monitor_id").alias("copy_from"))
        .join(totals, "model_id")
        .select("model_id", F.when(F.col("is_input"), INPUT_DIRECTION).otherwise("2").alias("direction"),
                F.col("name").alias("variable"), "model_records", "present", "copy_from")
    )


def unmonitored_variables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmonitored_variables(read_catalog(spark, tables_dir), read_log(spark, tables_dir))


def monitor_name_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor_name_mismatches(read_catalog(spark, tables_dir), read_log(spark, tables_dir))
