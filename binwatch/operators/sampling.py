"""Windows and samples: which log records each monitor looks at.

A monitor's window is its child model's records scored strictly between its start time and
the run time, both floored to the UTC hour. Its sample is the N window records with the
greatest row keys, and it passes the gate when its window holds at least N records.

Monitors with the same model, start, end and N share one window, so the log is joined to the
distinct windows, not to every monitor. The windows table is catalog-sized; it is counted and
broadcast only when small. The log is scanned once, with the model and time bounds of all
windows pushed to the Parquet reader, and each record's value maps become one flat array of
the variables the run reads (`vals`), before any shuffle; bins and monitors carry the slot
of their variable (`var_index`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwatch.functions.times import floor_hour_ms, floor_hour_value, to_epoch_ms
from binwatch.operators.catalog import (
    INPUT_DIRECTION,
    compile_bins,
    first_scan_model,
    live_bins,
    valid_monitors,
)
from binwatch.operators.skew import broadcast_checked, top_n_per_group
from binwatch.sources.tables import Catalog, checkpointed, read_catalog, read_log

DEFAULT_AS_OF = "2025-05-20 12:34:56"
WINDOW_COLS = ["scan_model", "start_ms", "end_ms", "sample_size"]
# Above this many distinct scanned models the model filter is left to the join alone.
MAX_PUSHED_MODELS = 10_000


@dataclass
class Reads:
    """Names of the inputs and outputs whose values a job reads."""

    input_vars: list[str]
    output_vars: list[str]


@dataclass
class MonitorRun:
    """Catalog side of one monitoring run (or of several run times at once).

    monitors: one row per (valid monitor, end time) with the window columns.
    windows: the distinct windows, with the input and output variables their bins read.
    bins: live bins of those monitors with non-NULL direction and variable, compiled.
    """

    monitors: DataFrame
    windows: DataFrame
    bins: DataFrame
    window_count: int
    max_n: int
    size_limits: list[int]  # the largest sample size below 1,000, below 1,000,000 ...
    min_start: int | None
    max_end: int | None
    scan_models: list[str] | None
    input_vars: list[str]
    output_vars: list[str]
    bin_rows: int
    end_list: list[int]

    @property
    def empty(self) -> bool:
        return self.window_count == 0

    def broadcast_windows(self) -> DataFrame:
        return broadcast_checked(self.windows, self.window_count)

    def broadcast_monitors(self) -> DataFrame:
        return broadcast_checked(self.monitors, self.bin_rows + self.window_count)

    def monitor_bins(self, where: Column | None = None) -> DataFrame:
        """Run bins with their monitor's window columns, broadcast when small."""
        bins = self.bins if where is None else self.bins.where(where)
        table = bins.join(self.monitors.select("monitor_id", *WINDOW_COLS), "monitor_id")
        return broadcast_checked(table, self.bin_rows)


def plan_run(catalog: Catalog, as_of: Sequence[int] | int | str = DEFAULT_AS_OF,
             scan_model: str = "own") -> MonitorRun:
    """Build the catalog side of a run for one or more run times.

    scan_model 'own' reads each monitor's own child model; 'first' reads, for all monitors of
    a parent, the child model of the parent's first monitor (the legacy scan order).
    """
    ends = as_of if isinstance(as_of, (list, tuple)) else [as_of]
    end_ms = sorted({floor_hour_value(to_epoch_ms(e)) for e in ends})
    monitors = valid_monitors(catalog)
    if scan_model == "first":
        firsts = first_scan_model(catalog).withColumnRenamed("model_id", "scan_model")
        monitors = monitors.join(firsts, "model_key")
    else:
        monitors = monitors.withColumn("scan_model", F.col("model_id"))
    # Each monitor runs once per run time: one row per (monitor, end time).
    monitors = monitors.withColumn(
        "end_ms", F.explode(F.array(*(F.lit(e).cast("long") for e in end_ms)))
    )
    monitors = monitors.select(
        "monitor_id", "model_id", "model_key", "variable", "direction", "psi_flag",
        *WINDOW_COLS,
    )
    bins = compile_bins(
        live_bins(catalog.bins).where(
            F.col("direction").isNotNull() & F.col("variable").isNotNull()
        )
    ).join(monitors.select("monitor_id").distinct(), "monitor_id", "left_semi")
    # Variables each window must keep: those its monitors' bins name, and the monitors' own.
    reads = bins.select("monitor_id", "direction", "variable").unionByName(
        monitors.where(F.col("direction").isNotNull() & F.col("variable").isNotNull())
        .select("monitor_id", "direction", "variable")
    )
    is_input = F.col("direction") == INPUT_DIRECTION
    per_monitor = reads.groupBy("monitor_id").agg(
        F.collect_set(F.when(is_input, F.col("variable"))).alias("input_vars"),
        F.collect_set(F.when(~is_input, F.col("variable"))).alias("output_vars"),
    )
    windows = (
        monitors.join(per_monitor, "monitor_id", "left")
        .groupBy(*WINDOW_COLS)
        .agg(
            F.array_distinct(F.flatten(F.collect_list(
                F.coalesce("input_vars", F.array().cast("array<string>"))))).alias("input_vars"),
            F.array_distinct(F.flatten(F.collect_list(
                F.coalesce("output_vars", F.array().cast("array<string>"))))).alias("output_vars"),
        )
    )
    monitors, windows, bins = (_materialize(df) for df in (monitors, windows, bins))
    stats = windows.agg(
        F.count(F.lit(1)).alias("n"),
        F.max("sample_size").alias("max_n"),
        F.min("start_ms").alias("min_start"),
        F.max("end_ms").alias("max_end"),
        F.count_distinct("scan_model").alias("models"),
        F.slice(F.collect_set("scan_model"), 1, MAX_PUSHED_MODELS).alias("model_list"),
        F.array_distinct(F.flatten(F.collect_list("input_vars"))).alias("inputs"),
        F.array_distinct(F.flatten(F.collect_list("output_vars"))).alias("outputs"),
    ).first()
    sizes = windows.groupBy(F.floor(F.log10("sample_size") / 3)).agg(
        F.max("sample_size").alias("largest")
    ).collect()
    scan_models = (
        sorted(stats["model_list"]) if stats["models"] <= MAX_PUSHED_MODELS else None
    )
    input_vars = sorted(stats["inputs"] or [])
    output_vars = sorted(stats["outputs"] or [])
    slot = value_slot(input_vars, output_vars)
    bins = bins.withColumn("var_index", slot(F.col("direction"), F.col("variable")))
    monitors = monitors.withColumn("var_index", slot(F.col("direction"), F.col("variable")))
    bin_rows = bins.count() * len(end_ms)
    return MonitorRun(
        monitors=monitors,
        windows=windows,
        bins=bins,
        window_count=int(stats["n"]),
        max_n=int(stats["max_n"] or 0),
        size_limits=sorted(r["largest"] for r in sizes),
        min_start=stats["min_start"],
        max_end=stats["max_end"],
        scan_models=scan_models,
        input_vars=input_vars,
        output_vars=output_vars,
        bin_rows=bin_rows,
        end_list=end_ms,
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Keep a small catalog-derived table in memory for the run, so every use of it reads a
    few cached rows instead of re-running the catalog joins and label parsing. If an
    executor is lost, Spark rebuilds the rows from the catalog."""
    return df.cache()


def value_slot(input_vars: list[str], output_vars: list[str]):
    """A function giving, for a (direction, variable) pair, its 1-based slot in `vals`.

    Slots list the run's input variables, then its output variables; a pair the run does
    not read has no slot (NULL), and its value is missing.
    """
    names = [("i", v) for v in input_vars] + [("o", v) for v in output_vars]
    pairs = [x for i, (side, v) in enumerate(names, start=1)
             for x in (F.lit(f"{side}\u0000{v}"), F.lit(i))]

    def slot(direction: Column, variable: Column) -> Column:
        if not pairs:
            return F.lit(None).cast("int")
        key = F.concat(F.when(direction == INPUT_DIRECTION, F.lit("i")).otherwise(F.lit("o")),
                       F.lit("\u0000"), variable)
        return F.try_element_at(F.create_map(*pairs), key)

    return slot


def value_array(run: MonitorRun | Reads, inputs: Column, outputs: Column) -> Column:
    """The raw texts of the run's variables, one array slot per variable (see value_slot).

    One lookup expression runs over the names. With one for each name, the code that Spark generates
    for the scan can outgrow what the JVM compiles, and every row is then interpreted.
    """

    def texts(values: Column, names: list[str]) -> Column:
        return F.transform(F.array(*map(F.lit, names)), lambda name: F.try_element_at(values, name))

    found = [texts(v, names) for v, names in ((inputs, run.input_vars), (outputs, run.output_vars)) if names]
    return F.concat(*found) if found else F.array().cast("array<string>")


def slot_value(vals: Column | str = "vals", index: Column | str = "var_index") -> Column:
    """The raw text in a record's value array for a variable's slot (NULL when absent)."""
    v = F.col(vals) if isinstance(vals, str) else vals
    i = F.col(index) if isinstance(index, str) else index
    return F.when(i.isNotNull(), F.try_element_at(v, i))


def scan_for_run(log: DataFrame, run: MonitorRun) -> DataFrame:
    """The part of the log any window of the run can use, with only the needed map keys.

    The model and time bounds are literals, so Parquet skips row groups and partitions that
    no window reaches; maps are trimmed before anything is shuffled.
    """
    cond = (F.col("create_time_ms") > F.lit(run.min_start)) & (
        F.col("create_time_ms") < F.lit(run.max_end)
    )
    if run.scan_models is not None:
        cond = cond & F.col("model_id").isin(run.scan_models)
    scanned = log.where(cond).select(
        "row_key",
        "model_id",
        "create_time_ms",
        value_array(run, F.col("inputs"), F.col("outputs")).alias("vals"),
    )
    return spread_small_input(scanned)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input arrives in fewer splits than that.

    A log exported as a few large row groups is read by a few tasks; the narrow rows they
    produce are then redistributed so the window join and the first top-N run everywhere.
    A large log already has many more splits than cores, and is left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per row_key. Rows sharing a key are copies, so any one of them stands for all."""
    return log.dropDuplicates(["row_key"])


def record_sample(fraction: float, seed: int = 42) -> Column:
    """A uniform Bernoulli sample of records by a seeded hash of the row key.

    Copies of a record share their key and are kept or dropped together, so the sample can
    be taken right at the scan, before any shuffle.
    """
    buckets = 1_000_000
    return F.pmod(F.xxhash64(F.col("row_key"), F.lit(seed)), F.lit(buckets)) < int(
        round(fraction * buckets)
    )


def window_records(log: DataFrame, run: MonitorRun, dedupe: bool = False,
                   keep: Column | None = None, windows: DataFrame | None = None) -> DataFrame:
    """Log records joined to every window they fall in: window columns plus the record.

    The window test is an equi-join on the model plus a strict range on the scoring time;
    with the windows broadcast, the log is not shuffled for it. With `dedupe`, replayed copies
    are dropped first, by one shuffle on row_key, which spreads evenly whatever the model mix.
    `windows` replaces the run's own; it may have a column `from_key` or `from_ms`, the least row
    key or scoring time that is still of interest in a window.
    """
    scanned = scan_for_run(log, run)
    if keep is not None:
        scanned = scanned.where(keep)
    if dedupe:
        # Copies are identical and the row holds no maps, so a hash distinct drops them.
        scanned = scanned.distinct()
    if windows is None:
        windows = run.windows.select(*WINDOW_COLS)
    windows = broadcast_checked(windows, run.window_count)
    cond = (
        (scanned["model_id"] == windows["scan_model"])
        & (scanned["create_time_ms"] > windows["start_ms"])
        & (scanned["create_time_ms"] < windows["end_ms"])
    )
    for bound, column in FROM.values():
        if bound in windows.columns:
            cond = cond & (scanned[column] >= windows[bound])
    return scanned.join(windows, cond).select(
        *(windows[c] for c in WINDOW_COLS),
        scanned["row_key"],
        scanned["create_time_ms"],
        scanned["vals"],
    )


def sample_order(by: str) -> list[Column]:
    """'row_key' puts the greatest keys first; 'time' the latest scoring times, ties by key."""
    if by == "row_key":
        return [F.col("row_key").desc()]
    return [F.col("create_time_ms").desc(), F.col("row_key").desc()]


#: By sample order: the column of windows that says where samples begin, and what it bounds.
FROM = {"row_key": ("from_key", "row_key"), "time": ("from_ms", "create_time_ms")}
#: Row keys begin with their arrival time; this many characters tell apart stretches of 17 minutes.
KEY_PREFIX = 7
#: Records to look for at first, as a multiple of N: a few may be copies of others.
SPARE = 1.2
#: Above this many models, one bound for all of them is pushed to the scan.
MAX_MODEL_BOUNDS = 200


def newest_records(log: DataFrame, run: MonitorRun, by: str) -> DataFrame:
    """Samples of the run's windows, read from where each one's newest N records begin.

    A histogram of the order column tells where that is. It counts copies too; if that leaves some
    window short of N though it goes further back, all look back twice as far. The samples are
    written to the shared folder: they are small, and jobs use them more than once.
    """
    bound, _ = FROM[by]
    stretch = F.substring("row_key", 1, KEY_PREFIX) if by == "row_key" else floor_hour_ms("create_time_ms")
    counted = window_records(log, run).groupBy(*WINDOW_COLS, stretch.alias(bound)).agg(
        F.count("*").alias("rows")
    )
    newest = Window.partitionBy(*WINDOW_COLS).orderBy(F.desc(bound))
    counted = checkpointed(counted.withColumn("newer", F.sum("rows").over(newest) - F.col("rows")))
    spare = SPARE
    while True:
        reached = F.col("newer") < F.col("sample_size") * spare
        starts = counted.groupBy(*WINDOW_COLS).agg(
            F.min(F.when(reached, F.col(bound))).alias(bound), F.min(bound).alias("oldest")
        ).cache()
        records = window_records(log.where(from_bounds(starts, by)), run, windows=starts)
        sample = checkpointed(top_n_per_group(
            records, WINDOW_COLS, sample_order(by), "row_key", "sample_size", max(run.max_n, 1), dedupe=True
        ))
        held = sample.groupBy(*WINDOW_COLS).agg(F.count("*").alias("held")).where("held < sample_size")
        if not held.join(starts.where(F.col(bound) > F.col("oldest")), WINDOW_COLS).limit(1).count():
            return sample
        spare *= 2


def from_bounds(starts: DataFrame, by: str) -> Column:
    """The windows' lower bounds as literals for the scan, one for each model if there are few."""
    bound, column = FROM[by]
    least = starts.groupBy("scan_model").agg(F.min(bound).alias("least"))
    found = least.limit(MAX_MODEL_BOUNDS + 1).collect()
    if len(found) > MAX_MODEL_BOUNDS:
        return F.col(column) >= F.lit(least.agg(F.min("least")).first()[0])
    each = [(F.col("model_id") == r.scan_model) & (F.col(column) >= r.least) for r in found]
    return reduce(Column.__or__, each, F.lit(False))


def top_by_size(records: DataFrame, groups: list[str], run: MonitorRun, by: str) -> DataFrame:
    """The first N records of every group, where groups with small and with large N may mix.

    Every map partition is cut to the largest N before rows move. So that a window of ten
    records is not cut as if it had a million, groups with N below 1,000, below 1,000,000 and so on
    are taken apart.
    The records are written to the shared folder first: the log is read once for all of them.
    """
    held = checkpointed(records) if len(run.size_limits) > 1 else records
    smaller, parts = 0, []
    for limit in run.size_limits or [1]:
        rows = held.where((F.col("sample_size") > smaller) & (F.col("sample_size") <= limit))
        parts.append(top_n_per_group(rows, groups, sample_order(by), "row_key", "sample_size",
                                     limit, dedupe=True))
        smaller = limit
    return reduce(DataFrame.unionByName, parts)


def latest_window_sample(records: DataFrame, run: MonitorRun, by: str = "row_key") -> DataFrame:
    """The sample of every window: its N distinct records with the greatest keys.

    by 'row_key' orders by row key; by 'time' orders by scoring time, ties by row key. The
    result has one row per (window, record) with `rank` from 1 for the first record.
    """
    return top_by_size(records, WINDOW_COLS, run, by)


def window_samples(log: DataFrame, run: MonitorRun, by: str = "row_key") -> DataFrame:
    """Samples of every window of the run, from one scan of the log.

    With several run times, a record belongs to every window ending after it, so joining it
    to all of them would copy the log once per later run time. Instead each record gets the
    segment between consecutive run times it falls in; the top N per (window start, segment)
    are the only records that can reach any sample, and only those are spread to the run
    times after their segment before the final top N per window.

    With one run time, only the part of each window that its sample lies in is read with values.
    """
    if len(run.end_list) <= 1:
        return newest_records(log, run, by)
    base_cols = ["scan_model", "start_ms", "sample_size"]
    base = broadcast_checked(run.windows.select(*base_cols).distinct(), run.window_count)
    scanned = scan_for_run(log, run)
    cond = (
        (scanned["model_id"] == base["scan_model"])
        & (scanned["create_time_ms"] > base["start_ms"])
        & (scanned["create_time_ms"] < F.lit(run.max_end))
    )
    ends = F.array(*(F.lit(e).cast("long") for e in run.end_list))
    records = scanned.join(base, cond).select(
        *(base[c] for c in base_cols), "row_key", "create_time_ms", "vals"
    ).withColumn("_seg", F.size(F.filter(ends, lambda e: e <= F.col("create_time_ms"))))
    candidates = top_by_size(records, [*base_cols, "_seg"], run, by).drop("rank")
    spread = candidates.withColumn(
        "_k", F.explode(F.sequence(F.col("_seg"), F.lit(len(run.end_list) - 1)))
    ).withColumn("end_ms", F.element_at(ends, F.col("_k") + 1)).drop("_seg", "_k")
    return top_n_per_group(spread, WINDOW_COLS, sample_order(by), "row_key", "sample_size",
                           max(run.max_n, 1), dedupe=True)


def window_sizes(records: DataFrame) -> DataFrame:
    """Distinct records per window. Spark aggregates (window, row_key) first, so a hot window
    is spread over many tasks before its final count."""
    return records.groupBy(*WINDOW_COLS).agg(F.count_distinct("row_key").alias("window_records"))


def sampled_windows(sample: DataFrame) -> DataFrame:
    """Per window: sampled records and whether the window reached its sample size."""
    return sample.groupBy(*WINDOW_COLS).agg(F.count(F.lit(1)).alias("sampled")).withColumn(
        "passes", F.col("sampled") >= F.col("sample_size")
    )


# ---------------------------------------------------------------------------------------------
# Plain log selections
# ---------------------------------------------------------------------------------------------


def model_records(log: DataFrame, model_id: str) -> DataFrame:
    """One child model's distinct records, matched exactly (case-sensitive, untrimmed)."""
    return distinct_records(log.where(F.col("model_id") == F.lit(model_id)))


def hour_window(log: DataFrame, start, as_of) -> DataFrame:
    """Distinct records of all models scored strictly between two hour-floored times."""
    lo = floor_hour_value(to_epoch_ms(start))
    hi = floor_hour_value(to_epoch_ms(as_of))
    return distinct_records(
        log.where((F.col("create_time_ms") > F.lit(lo)) & (F.col("create_time_ms") < F.lit(hi)))
    )


def sample_audit(log: DataFrame, model_id: str, start, as_of, n: int, variable: str,
                 direction: str = INPUT_DIRECTION) -> DataFrame:
    """The records one window sample would use, with one variable's text, before the gate.

    The variable is an input for direction '1' and an output for any other.
    """
    lo = floor_hour_value(to_epoch_ms(start))
    hi = floor_hour_value(to_epoch_ms(as_of))
    window = log.where(
        (F.col("model_id") == F.lit(model_id))
        & (F.col("create_time_ms") > F.lit(lo))
        & (F.col("create_time_ms") < F.lit(hi))
    ).select(
        "row_key",
        F.try_element_at("inputs" if direction == INPUT_DIRECTION else "outputs", F.lit(variable))
        .alias("value"),
        "model_id",
        "create_time_text",
        F.lit(0).alias("_group"),
        F.lit(n).alias("_n"),
    )
    top = top_n_per_group(window, ["_group"], [F.col("row_key").desc()], "row_key", "_n", n,
                          dedupe=True)
    return top.select("row_key", "value", "model_id", "create_time_text")


# ---------------------------------------------------------------------------------------------
# Per-monitor views
# ---------------------------------------------------------------------------------------------


def monitor_records(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Every valid monitor paired with each distinct record of its window."""
    records = window_records(log, run).select(*WINDOW_COLS, "row_key", "create_time_ms")
    return (
        records.join(run.broadcast_monitors().select("monitor_id", *WINDOW_COLS), WINDOW_COLS)
        .select("monitor_id", "row_key", "create_time_ms")
        .distinct()
    )


def monitor_sample(run: MonitorRun, sample: DataFrame) -> DataFrame:
    """Samples per monitor: the window sample attached to each monitor sharing the window."""
    return sample.join(run.broadcast_monitors().select("monitor_id", *WINDOW_COLS), WINDOW_COLS)


def latest_sample(run: MonitorRun, log: DataFrame, by: str = "row_key") -> DataFrame:
    sample = window_samples(log, run, by)
    return monitor_sample(run, sample).select(
        "monitor_id", "row_key", F.col("rank").cast("int").alias("rank")
    )


def sample_gate(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Per valid monitor: window records, sampled records and whether it passes."""
    sizes = window_sizes(window_records(log, run).select(*WINDOW_COLS, "row_key"))
    return (
        run.monitors.select("monitor_id", *WINDOW_COLS)
        .join(sizes, WINDOW_COLS, "left")
        .select(
            "monitor_id",
            F.col("sample_size").cast("int").alias("sample_size"),
            F.coalesce("window_records", F.lit(0)).cast("long").alias("window_records"),
            F.least(F.coalesce("window_records", F.lit(0)), F.col("sample_size"))
            .cast("long").alias("sampled"),
            (F.coalesce("window_records", F.lit(0)) >= F.col("sample_size")).alias("passes"),
        )
    )


def passing(sample: DataFrame) -> DataFrame:
    """The part of a sample that lies in windows with at least N records.

    The last rank of a window is its number of records; it is taken over the partitioning that
    the sample already has.
    """
    reached = F.max("rank").over(Window.partitionBy(*WINDOW_COLS))
    return sample.withColumn("_reached", reached).where("_reached >= sample_size").drop("_reached")


def passing_sample(run: MonitorRun, log: DataFrame, by: str = "row_key") -> DataFrame:
    """Window samples of the windows that pass their gate, one row per (window, record)."""
    return passing(window_samples(log, run, by))


def sample_freshness(run: MonitorRun, log: DataFrame) -> DataFrame:
    """Per passing monitor: scoring times of its oldest and newest sampled records."""
    sample = passing_sample(run, log)
    per_window = sample.groupBy(*WINDOW_COLS).agg(
        F.min("create_time_ms").alias("oldest"), F.max("create_time_ms").alias("newest")
    )
    return monitor_sample(run, per_window).select(
        "monitor_id",
        F.timestamp_millis("oldest").alias("oldest_time"),
        F.timestamp_millis("newest").alias("newest_time"),
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------


def _run(spark: SparkSession, tables_dir: str, as_of, scan_model: str = "own"):
    return plan_run(read_catalog(spark, tables_dir), as_of, scan_model), read_log(spark, tables_dir)


def model_records_job(spark: SparkSession, tables_dir: str,
                      model_id: str = "fraudtxn_rt_12") -> DataFrame:
    return model_records(read_log(spark, tables_dir), model_id)


def hour_window_job(spark: SparkSession, tables_dir: str, start: str = "2025-04-10 10:45:00",
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return hour_window(read_log(spark, tables_dir), start, as_of)


def sample_audit_job(spark: SparkSession, tables_dir: str, model_id: str = "fraudtxn_rt_12",
                     start: str = "2025-05-01 10:45:00", as_of: str = DEFAULT_AS_OF,
                     n: int = 5000, variable: str = "amount") -> DataFrame:
    return sample_audit(read_log(spark, tables_dir), model_id, start, as_of, n, variable)


def sample_audit_outputs_job(spark: SparkSession, tables_dir: str, model_id: str = "fraudtxn_rt_12",
                             start: str = "2025-05-01 10:45:00", as_of: str = DEFAULT_AS_OF,
                             n: int = 5000, direction: str = "2",
                             variable: str = "prob") -> DataFrame:
    return sample_audit(read_log(spark, tables_dir), model_id, start, as_of, n, variable, direction)


def monitor_records_job(spark: SparkSession, tables_dir: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    run, log = _run(spark, tables_dir, as_of)
    return monitor_records(run, log)


def latest_sample_job(spark: SparkSession, tables_dir: str,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    run, log = _run(spark, tables_dir, as_of)
    return latest_sample(run, log)


def sample_gate_job(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    run, log = _run(spark, tables_dir, as_of)
    return sample_gate(run, log)


def sample_freshness_job(spark: SparkSession, tables_dir: str,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    run, log = _run(spark, tables_dir, as_of)
    return sample_freshness(run, log)

