"""Learned views of the log: hourly volume baselines, drift classifiers, outlier scores and
score-to-decision calibration.

The heavy work (hourly counts, per-variable statistics, feature rows, band aggregates) runs
as Spark aggregations over the whole log. Classifiers are Spark ML estimators fitted on
distributed data, one per model; the small per-band fits run grouped by model.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwatch.functions.isotonic import BAND_SCHEMA, calibrate_bands
from binwatch.functions.times import HOUR_MS, to_epoch_ms
from binwatch.functions.values import is_finite, number_value
from binwatch.operators.sampling import distinct_records, spread_small_input
from binwatch.operators.skew import broadcast_checked
from binwatch.sources.tables import checkpointed, new_work_dir, read_log


def finite_number(text: Column) -> Column:
    x = number_value(text)
    return F.when(is_finite(x), x)


def finite_inputs() -> Column:
    """A record's inputs that are finite numbers, by name."""
    numbers = F.transform_values("inputs", lambda k, v: number_value(v))
    return F.map_filter(numbers, lambda k, v: is_finite(v))


# ---------------------------------------------------------------------------------------------
# Hourly volume baseline
# ---------------------------------------------------------------------------------------------


def volume_anomalies(log: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per model and UTC hour: records, the usual volume for that weekday and hour, and a flag.

    Every hour between a model's first and last scored hour is present (empty hours count 0).
    The usual volume of an hour is the mean of the same weekday and hour in the other weeks,
    and its spread their standard deviation; z is the distance in those units. The spread counts as
    no less than the root of the usual volume (at least 1), as counts vary by that much by chance;
    so a jump after hours of constant volume is flagged too.
    """
    recs = (
        log.where(F.col("model_id").isNotNull() & F.col("create_time_ms").isNotNull())
        .select("model_id", "row_key", "create_time_ms")
        .distinct()
    )
    hourly = recs.groupBy("model_id", (F.col("create_time_ms") - F.pmod(
        "create_time_ms", F.lit(HOUR_MS))).alias("hour_ms")).agg(
        F.count(F.lit(1)).alias("records")
    )
    span = hourly.groupBy("model_id").agg(F.min("hour_ms").alias("a"), F.max("hour_ms").alias("b"))
    grid = span.select(
        "model_id", F.explode(F.sequence("a", "b", F.lit(HOUR_MS))).alias("hour_ms")
    )
    filled = grid.join(hourly, ["model_id", "hour_ms"], "left").select(
        "model_id", "hour_ms", F.coalesce("records", F.lit(0)).alias("records")
    )
    hour = F.timestamp_millis("hour_ms")
    # Weekday (0 = Sunday; day 0 of the epoch was a Thursday) and hour of day, in UTC.
    slot = filled.withColumn(
        "hod", (F.pmod("hour_ms", F.lit(86_400_000)) / HOUR_MS).cast("int")
    ).withColumn("dow", F.pmod((F.col("hour_ms") / 86_400_000).cast("long") + 4, F.lit(7)))
    stats = slot.groupBy("model_id", "dow", "hod").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("records").alias("s"),
        F.sum(F.col("records") * F.col("records")).alias("ss"),
    )
    joined = slot.join(stats, ["model_id", "dow", "hod"])
    n_other = F.col("n") - 1
    mean = (F.col("s") - F.col("records")) / n_other
    var = ((F.col("ss") - F.col("records") ** 2) - n_other * mean * mean) / (n_other - 1)
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    z = (F.col("records") - mean) / F.greatest(std, F.sqrt(F.greatest(mean, F.lit(1.0))))
    return joined.select(
        "model_id",
        hour.alias("hour"),
        F.col("records").cast("long"),
        F.when(n_other > 0, mean).alias("expected"),
        F.when(n_other > 1, std).alias("stddev"),
        F.when(n_other > 1, z).alias("z"),
        F.coalesce(F.abs(F.when(n_other > 1, z)) > threshold, F.lit(False)).alias("anomaly"),
    )


# ---------------------------------------------------------------------------------------------
# Drift classifier
# ---------------------------------------------------------------------------------------------


def drift_classifiers(log: DataFrame, ref_start="2025-03-01", ref_end="2025-04-01",
                      cur_start="2025-05-01", cur_end="2025-06-01",
                      test_share: float = 0.3, seed: int = 7, buckets: int = 10_000) -> DataFrame:
    """Per model, how well a classifier tells current-period records from reference ones.

    Features are the model's numeric inputs (missing or non-finite values become 0, with a
    missing flag). One logistic regression is fitted for all models at once on block features:
    each model has its own intercept and weights, and a record only fills its model's block,
    so the fit separates by model. It is trained on a hash split of the records and scored on
    the held-out part; the AUC per model comes from score counts in fine buckets, so no model's
    records are sorted together. drift_score = 2 * AUC - 1, floored at 0: 0 means no
    detectable change, 1 fully separable periods. Both are NULL only where a period has no record,
    in all or among those held out; read scores of few records with their counts.
    """
    spark = log.sparkSession
    periods = [(to_epoch_ms(ref_start), to_epoch_ms(ref_end)),
               (to_epoch_ms(cur_start), to_epoch_ms(cur_end))]
    label = F.lit(None).cast("double")
    for value, (lo, hi) in enumerate(periods):
        inside = (F.col("create_time_ms") >= lo) & (F.col("create_time_ms") < hi)
        label = F.when(inside, F.lit(float(value))).otherwise(label)
    rows = log.where(F.col("model_id").isNotNull()).withColumn("label", label).where(F.col("label").isNotNull())
    eligible = (
        rows.select("model_id", "label", F.explode_outer(F.map_keys("inputs")).alias("variable"))
        .groupBy("model_id", "variable")
        .agg(F.min("label").alias("first"), F.max("label").alias("last"))
        .groupBy("model_id")
        .agg(F.sort_array(F.collect_list("variable")).alias("variables"),
             F.min("first").alias("first"), F.max("last").alias("last"))
        .where("first = 0 and last = 1 and size(variables) > 0")
        .collect()
    )
    # A record keeps one number for each of its model's inputs, in the order of their names, so
    # neither names nor texts travel through the shuffle that drops copies.
    names = spark.createDataFrame([(e["model_id"], e["variables"]) for e in eligible],
                                  "model_id string, variables array<string>")
    recs = checkpointed(distinct_records(spread_small_input(
        rows.join(broadcast_checked(names, len(eligible)), "model_id", "left").select(
            "row_key", "model_id", "label",
            F.transform("variables", lambda name: finite_number(F.try_element_at("inputs", name))).alias("xs"),
        )
    )))
    sizes = recs.groupBy("model_id").agg(
        F.count_if(F.col("label") == 0).alias("ref_records"),
        F.count_if(F.col("label") == 1).alias("cur_records"),
    )
    result_schema = "model_id string, ref_records long, cur_records long, auc double, " \
                    "drift_score double"
    if not eligible:
        return sizes.select("model_id", "ref_records", "cur_records",
                            F.lit(None).cast("double").alias("auc"),
                            F.lit(None).cast("double").alias("drift_score"))
    models = [e["model_id"] for e in eligible]
    parsed = recs.where(F.col("model_id").isin(models))
    blocks = []
    for entry in sorted(eligible, key=lambda e: e["model_id"]):
        mine = F.col("model_id") == entry["model_id"]
        blocks.append(F.when(mine, F.lit(1.0)).otherwise(F.lit(0.0)))
        for place in range(len(entry["variables"])):
            x = F.get("xs", F.lit(place))
            blocks.append(F.when(mine, F.coalesce(x, F.lit(0.0))).otherwise(F.lit(0.0)))
            blocks.append(F.when(mine & x.isNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
    # Nearly all of a record's features are 0; the assembler leaves those out of what is kept.
    table = checkpointed(VectorAssembler(inputCols=["all"], outputCol="features").transform(
        parsed.select("row_key", "model_id", "label", array_to_vector(F.array(*blocks)).alias("all"))
    ).drop("all"))
    held_out = F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(1000)) < int(test_share * 1000)
    fitted = LogisticRegression(maxIter=30, regParam=0.001, fitIntercept=False).fit(
        table.where(~held_out)
    )
    scored = fitted.transform(table.where(held_out)).select(
        "model_id", "label",
        F.least((vector_to_array("probability")[1] * buckets).cast("int"),
                F.lit(buckets - 1)).alias("bucket"),
    )
    counts = scored.groupBy("model_id", "bucket").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )
    below = Window.partitionBy("model_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    auc = (
        counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
        .groupBy("model_id")
        .agg(
            (F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg")))
             / (F.sum("pos") * F.sum("neg"))).alias("auc")
        )
    )
    out = sizes.join(auc, "model_id", "left").select(
        "model_id",
        F.col("ref_records").cast("long"),
        F.col("cur_records").cast("long"),
        "auc",
        F.greatest(F.lit(0.0), 2 * F.col("auc") - 1).alias("drift_score"),
    )
    return out.select(*(F.col(c) for c in spark.createDataFrame([], result_schema).columns))


# ---------------------------------------------------------------------------------------------
# Outlier scores
# ---------------------------------------------------------------------------------------------


def record_outliers(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per record, how far its inputs lie from its model's typical values.

    Each input variable of a model gets a robust center and scale: the median and 1.4826 times the
    median absolute deviation, from Spark's quantile sketch. Where more than half of the values are
    equal that deviation is 0, and 1.2533 times the mean absolute deviation takes its place; both
    estimate a standard deviation. A record's score is its largest distance in these units over
    its finite inputs, with the variable that gives it. Records without finite inputs have no
    score and 0 variables_scored.
    """
    spark, numbers = log.sparkSession, new_work_dir(log.sparkSession, "input-numbers")
    # Texts are read as numbers once; all later steps read the small table of numbers.
    distinct_records(spread_small_input(
        log.select("row_key", "model_id", finite_inputs().alias("xs"))
    )).write.parquet(numbers)
    records = spark.read.parquet(numbers)
    values = records.where("model_id is not null").select("model_id", F.explode("xs").alias("variable", "x"))
    medians = checkpointed(values.groupBy("model_id", "variable").agg(
        F.percentile_approx("x", 0.5, accuracy).alias("median")
    ))
    n_stats = medians.count()
    off = F.abs(F.col("x") - F.col("median"))
    with_median = values.join(broadcast_checked(medians, n_stats), ["model_id", "variable"])
    scales = with_median.groupBy("model_id", "variable").agg(
        F.first("median").alias("median"),
        F.percentile_approx(off, 0.5, accuracy).alias("mad"),
        F.avg(off).alias("mean_off"),
    ).withColumn("scale", F.when(F.col("mad") > 0, 1.4826 * F.col("mad")).otherwise(1.2533 * F.col("mean_off")))
    usual = scales.groupBy("model_id").agg(
        F.map_from_entries(F.collect_list(F.struct("variable", F.struct("median", "scale")))).alias("usual")
    )

    def distance(entry: Column) -> Column:
        of = F.try_element_at("usual", entry["key"])
        far = F.abs(entry["value"] - of["median"])
        return F.struct(F.when(far > 0, far / of["scale"]).otherwise(0.0).alias("z"), entry["key"].alias("variable"))

    scored = records.join(broadcast_checked(usual, n_stats), "model_id", "left").withColumn(
        "top", F.when(F.col("usual").isNotNull(), F.array_max(F.transform(F.map_entries("xs"), distance)))
    )
    return scored.select(
        "row_key", "model_id", F.col("top.z").alias("score"), F.col("top.variable").alias("top_variable"),
        F.when(F.col("top").isNotNull(), F.size("xs")).otherwise(0).cast("long").alias("variables_scored"),
    )


# ---------------------------------------------------------------------------------------------
# Score bands and decision rates
# ---------------------------------------------------------------------------------------------


def score_band_calibration(log: DataFrame, positive: str = "approve", bands: int = 10,
                           score_names: tuple[str, ...] = ("score", "prob")) -> DataFrame:
    """Per model with a score and a decision output: decision rate per score band, and the
    closest monotone (increasing or decreasing) rate curve over the bands.

    The score is the first of `score_names` the record has as a finite number. Bands are
    equal-frequency by the model's score quantiles; the rate is the share of records in the
    band whose decision is `positive`.
    """
    recs = distinct_records(
        log.where(F.col("model_id").isNotNull()).select("row_key", "model_id", "outputs")
    )
    score = F.coalesce(*(F.when(is_finite(number_value(F.try_element_at("outputs", F.lit(n)))),
                                number_value(F.try_element_at("outputs", F.lit(n))))
                         for n in score_names))
    decision = F.trim(F.try_element_at("outputs", F.lit("decision")))
    scored = recs.select(
        "model_id", score.alias("s"), decision.alias("d")
    ).where(F.col("s").isNotNull() & F.col("d").isNotNull() & (F.col("d") != ""))
    qs = [i / bands for i in range(1, bands)]
    cuts = scored.groupBy("model_id").agg(
        F.array_distinct(F.percentile_approx("s", qs, 10_000)).alias("cuts")
    )
    n_cuts = cuts.count()
    banded = scored.join(broadcast_checked(cuts, n_cuts), "model_id").withColumn(
        "band", F.size(F.filter("cuts", lambda c: c < F.col("s"))) + 1
    )
    agg = banded.groupBy("model_id", "band").agg(
        F.min("s").alias("lo"),
        F.max("s").alias("hi"),
        F.count(F.lit(1)).alias("records"),
        F.avg((F.col("d") == positive).cast("double")).alias("rate"),
    )
    return agg.groupBy("model_id").applyInPandas(calibrate_bands, BAND_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------


def volume_anomaly_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_anomalies(read_log(spark, tables_dir))


def drift_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drift_classifiers(read_log(spark, tables_dir))


def record_outlier_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_outliers(read_log(spark, tables_dir))


def score_band_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_band_calibration(read_log(spark, tables_dir))
