"""The monitoring job run every hour, each run reading only records that are new.

A record counts from the first full hour after both its arrival and its scoring time. The sample of
a window, its N greatest row keys, then begins at a row key that never falls from one run to the
next, so a record stays in it from the run in which it counts first to the one whose sample begins
after it. Where the samples begin is found from counts of short stretches of arrival and from the
keys of the stretches that they begin in. Each record then adds to the counts of its bins once, in
the run it comes with, and is taken off once, in the run it leaves with.

Between runs the samples are kept, each record with the bins that its values fall in, and records
that have arrived but do not count yet. Several hourly runs are worked out together; the rows of
one such batch and the samples after it are committed before the next begins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwatch import schemas
from binwatch.functions.times import HOUR_MS, arrival_ms, floor_hour_ms, to_epoch_ms
from binwatch.functions.values import in_bin, number_value
from binwatch.operators.sampling import WINDOW_COLS, MonitorRun, plan_run, scan_for_run, slot_value, window_records
from binwatch.operators.skew import broadcast_checked, copied_keys, mark_likely, top_n_per_group
from binwatch.sources.tables import Catalog, checkpointed, new_work_dir, read_catalog, read_log
from binwatch.streaming.batches import BatchTable

#: Hourly runs worked out together.
RUNS_TOGETHER = 30 * 24
#: Windows of a series have no end: what is scored later counts in later runs.
NO_END = "9999-01-01"
#: Row keys begin with their arrival time; this many characters tell apart stretches of 100 seconds.
STRETCH_PREFIX = 8

SAMPLES = T.StructType([
    T.StructField("scan_model", T.StringType()), T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()), T.StructField("sample_size", T.IntegerType()),
    T.StructField("row_key", T.StringType()), T.StructField("due_ms", T.LongType()),
    T.StructField("hits", T.ArrayType(T.BooleanType())),
])
WINDOW_SCHEMA = "scan_model string, start_ms long, end_ms long, sample_size int"
BEGINS = f"{WINDOW_SCHEMA}, run_ms long, stretch string, due_until long, place long"


class IncrementalMonitoring:
    """Hourly runs whose results and samples are kept below `path`."""

    def __init__(self, spark: SparkSession, path: str, catalog: Catalog):
        self.results = BatchTable(spark, f"{path}/results", schemas.RESULTS)
        self.samples = BatchTable(spark, f"{path}/samples", SAMPLES)
        self.run: MonitorRun = plan_run(catalog, NO_END)
        bins = self.run.monitor_bins(F.col("valid"))
        members = F.struct("bin_id", "var_index", "lo", "hi", "lo_closed", "hi_closed")
        #: The bins of each window, in the order of `hits`, and the slots of the values they read;
        #: `at` is the place of a bin's slot among those.
        at = F.transform("bins", lambda b: b.withField("at", F.array_position("slots", b["var_index"]).cast("int")))
        self.bins = checkpointed(bins.groupBy(*WINDOW_COLS).agg(
            F.array_sort(F.collect_list(members)).alias("bins"), F.collect_set("var_index").alias("slots")
        ).withColumn("bins", at))

    def advance(self, log: DataFrame, first_run, last_run, together: int = RUNS_TOGETHER) -> None:
        """Make the runs at every full hour from first_run to last_run that are not yet finished.

        `log` may hold the whole log: only records that arrived since the last finished run are read.
        """
        done = self.results.newest_id()
        last, at = to_epoch_ms(last_run), to_epoch_ms(first_run) if done is None else done + HOUR_MS
        while at <= last:
            until = min(at + (together - 1) * HOUR_MS, last)
            self.make_runs(log, done, at, until)
            done, at = until, until + HOUR_MS

    def make_runs(self, log: DataFrame, done: int | None, first: int, last: int) -> None:
        """Runs at every hour from `first` to `last`; `done` is the last one before, if any."""
        # Row keys begin with the arrival time, so their order as text is that of arrival.
        fresh = log.where(F.col("row_key") < str(last))
        if done is not None:
            fresh = fresh.where(F.col("row_key") >= str(done))
        counts_from = floor_hour_ms(F.greatest(arrival_ms("row_key"), F.col("create_time_ms"))) + HOUR_MS
        records = window_records(fresh, self.run).withColumn("due_ms", F.greatest(counts_from, F.lit(first)))
        held = self.samples.read_batch(done).withColumn("due_ms", F.greatest("due_ms", F.lit(first)))
        copied = checkpointed(copied_keys(scan_for_run(fresh, self.run)))

        keys = [*WINDOW_COLS, "row_key", "due_ms"]
        known = records.select(*keys).union(held.select(*keys)).withColumn(
            "stretch", F.substring("row_key", 1, STRETCH_PREFIX)
        )
        part = [*WINDOW_COLS, "stretch", "due_ms"]
        stretches = checkpointed(
            count_records(known, part, copied).groupBy(*part).agg(F.sum("records").alias("records"))
        )
        begins = self.sample_begins(known, stretches, first, last)

        stays = last + HOUR_MS  # stands for the end of records still in the sample after the last run
        leaving = leaving_runs(stretches, begins, first, stays)
        placed = with_bins(with_end(records, leaving, stays), broadcast_checked(self.bins, self.run.bin_rows))
        spans = [*WINDOW_COLS, "due_ms", "gone_ms", "hits"]
        sampled = placed.select("row_key", *spans).union(
            with_end(held, leaving, stays).select("row_key", *spans)
        )
        counted = checkpointed(count_records(sampled, spans, copied, F.col("gone_ms") == stays))
        self.samples.write_batch(last, counted.where(F.col("gone_ms") == stays))
        self.results.write_batch(last, self.result_rows(counted, begins, first, last))

    def sample_begins(self, known: DataFrame, stretches: DataFrame, first: int, last: int) -> DataFrame:
        """The least row key of every window's sample, for each run that has N records for it."""
        found = checkpointed(stretches.groupBy(*WINDOW_COLS).applyInPandas(find_stretches(first, last), BEGINS))
        part = [*WINDOW_COLS, "stretch", "due_until"]
        wanted = found.groupBy(*part).agg(F.max("place").alias("deepest"))
        near = known.join(broadcast_checked(wanted, found.count()), [*WINDOW_COLS, "stretch"])
        ranked = top_n_per_group(
            near.where("due_ms <= due_until"), part, [F.col("row_key").desc()], "row_key", "deepest",
            max(self.run.max_n, 1), rank_col="place", dedupe=True,
        )
        return checkpointed(found.join(ranked.select(*part, "place", "row_key"), [*part, "place"]).select(
            *WINDOW_COLS, "run_ms", F.col("row_key").alias("begin")
        ))

    def result_rows(self, counted: DataFrame, begins: DataFrame, first: int, last: int) -> DataFrame:
        """Counts per run and bin: running sums of the records that come and go."""
        place = [*WINDOW_COLS, "place"]
        hits = counted.groupBy(*WINDOW_COLS, "due_ms", "gone_ms", "hits").agg(F.sum("records").alias("records"))
        changes = hits.select("*", F.posexplode("hits").alias("place", "hit")).where("hit").select(
            *place, F.inline(F.array(
                F.struct(F.col("due_ms").alias("run_ms"), F.col("records").alias("change")),
                F.struct(F.col("gone_ms").alias("run_ms"), (-F.col("records")).alias("change")),
            ))
        ).groupBy(*place, "run_ms").agg(F.sum("change").alias("change"))
        runs = self.bins.select(*WINDOW_COLS, F.posexplode("bins").alias("place", "bin")).withColumn(
            "run_ms", F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(HOUR_MS)))
        )
        so_far = Window.partitionBy(*place).orderBy("run_ms")
        sums = runs.join(changes, [*place, "run_ms"], "left").withColumn(
            "bin_count", F.coalesce(F.sum("change").over(so_far), F.lit(0))
        )
        return sums.join(begins, [*WINDOW_COLS, "run_ms"], "left_semi").select(
            "bin.bin_id", "bin_count", F.col("sample_size").alias("baseline"),
            F.timestamp_millis("run_ms").alias("created_at"),
        )


def count_records(rows: DataFrame, groups: list[str], copied: DataFrame, named: Column | None = None) -> DataFrame:
    """Distinct records per group. Those that may have copies, and those `named`, get a row each.

    All others are counted before they are shuffled, and have no row_key in the result.
    """
    marked = mark_likely(rows.withColumn("record", F.xxhash64("row_key")), "record", copied)
    apart = F.col("likely") if named is None else F.col("likely") | named
    counts = marked.groupBy(*groups, F.when(apart, F.col("row_key")).alias("row_key")).agg(
        F.count("*").alias("records")
    )
    return counts.withColumn("records", F.when(F.col("row_key").isNull(), F.col("records")).otherwise(F.lit(1)))


def find_stretches(first: int, last: int):
    """For each run of one window, the stretch of arrival in which its sample begins.

    The sample begins with the record at `place`, from the newest, of the stretch's records due until then.
    """

    def find(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        size = int(key[WINDOW_COLS.index("sample_size")])
        cells = cells.sort_values("due_ms")
        names, at = np.unique(cells["stretch"].to_numpy(dtype=str), return_inverse=True)
        due, records = cells["due_ms"].to_numpy(), cells["records"].to_numpy()
        counts, until = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
        runs = np.arange(first, last + 1, HOUR_MS)
        made, found, begin = [], None, 0
        for run, end in zip(runs.tolist(), np.searchsorted(due, runs, "right").tolist(), strict=True):
            if end > begin:
                np.add.at(counts, at[begin:end], records[begin:end])
                np.maximum.at(until, at[begin:end], due[begin:end])
                begin, newest = end, np.cumsum(counts[::-1])
                if newest[-1] >= size:
                    back = int(np.searchsorted(newest, size))
                    i = len(names) - 1 - back
                    found = (names[i], until[i], size - (newest[back] - counts[i]))
            if found:
                made.append((*key, run, *found))
        return pd.DataFrame(made, columns=[*WINDOW_COLS, "run_ms", "stretch", "due_until", "place"])

    return find


def leaving_runs(stretches: DataFrame, begins: DataFrame, first: int, stays: int) -> DataFrame:
    """Per window and hour of arrival: the samples that begin in that hour, each with its first run,
    and the first run whose sample begins in a later hour."""
    hour = [*WINDOW_COLS, "hour_ms"]
    steps = begins.groupBy(*WINDOW_COLS, "begin").agg(F.min("run_ms").alias("run_ms")).groupBy(
        *WINDOW_COLS, floor_hour_ms(arrival_ms("begin")).alias("hour_ms")
    ).agg(F.collect_list(F.struct("begin", "run_ms")).alias("steps"), F.min("run_ms").alias("earliest"))
    arrived = stretches.select(*WINDOW_COLS, floor_hour_ms(arrival_ms(F.rpad("stretch", 13, "0"))).alias("hour_ms"))
    later = Window.partitionBy(*WINDOW_COLS).orderBy("hour_ms").rowsBetween(1, Window.unboundedFollowing)
    return checkpointed(
        arrived.distinct().join(steps, hour, "left")
        .withColumn("later_run", F.coalesce(F.min("earliest").over(later), F.lit(stays)))
        .where(F.col("steps").isNotNull() | (F.col("later_run") > first))
        .select(*hour, "steps", "later_run")
    )


def with_end(records: DataFrame, leaving: DataFrame, stays: int) -> DataFrame:
    """Records that are in some sample, with `gone_ms`, the first run whose sample they have left."""
    passed = F.filter("steps", lambda s: s["begin"] > F.col("row_key"))
    gone = F.coalesce(F.array_min(F.transform(passed, lambda s: s["run_ms"])), F.col("later_run"))
    return records.withColumn("hour_ms", floor_hour_ms(arrival_ms("row_key"))).join(
        broadcast_checked(leaving, leaving.count()), [*WINDOW_COLS, "hour_ms"]
    ).withColumn("gone_ms", gone).where((F.col("due_ms") < F.col("gone_ms")) | (F.col("gone_ms") == stays))


def with_bins(records: DataFrame, bins: DataFrame) -> DataFrame:
    """Records with `hits`: for each bin of their window, whether their value falls in it."""
    numbers = F.transform("slots", lambda slot: number_value(slot_value(index=slot)))

    def hit(b: Column) -> Column:  # as a lambda's argument the number is looked up once, not for each comparison
        number = F.array(F.try_element_at("numbers", b["at"]))
        return F.exists(number, lambda x: in_bin(x, b["lo"], b["hi"], b["lo_closed"], b["hi_closed"]))

    return records.join(bins, WINDOW_COLS).withColumn("numbers", numbers).withColumn("hits", F.transform("bins", hit))


def bin_monitor_incremental_job(spark: SparkSession, tables_dir: str,
                                first_run: str = "2025-03-01 01:00:00",
                                last_run: str = "2025-06-01 00:00:00") -> DataFrame:
    """Result rows of a run at every full hour from first_run to last_run."""
    series = IncrementalMonitoring(spark, new_work_dir(spark, "hourly-runs"), read_catalog(spark, tables_dir))
    series.advance(read_log(spark, tables_dir), first_run, last_run)
    return series.results.read().drop("batch")
