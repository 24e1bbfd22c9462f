"""Counting values per segment of the number line, so that bins need no look at records.

The bounds of all bins of a variable cut the number line into segments: the bounds themselves
and the gaps between them. A value's segment is found by binary search. Counts per segment and
period are small and can be added up: a bin's count in any period is the sum over the segments
between its bounds, whether bins overlap, are open or are single points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwatch.functions.values import number_value
from binwatch.operators.skew import broadcast_checked

#: In place of a variable: the records themselves, whatever their values.
RECORDS = -1
LAST_SEGMENT = 2**31 - 1


def search(bounds: Column, steps: Column, x: Column) -> Column:
    """How many of the ordered `bounds` are below x; `steps` are the powers of two to try."""
    def step(at: Column, size: Column) -> Column:
        return F.when(F.get(bounds, at + size - 1) < x, at + size).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


class SegmentIndex:
    """Where the bounds of `bins` lie. `bins` has bin_id, monitor_id, model_id, var_index, lo, hi,
    lo_closed and hi_closed; var_index is the slot of the bin's variable in a record's `vals`.

    variables: per model an array with the slot and the bounds of each variable its bins name.
    ranges: `bins` with the variable's place in that array and the first and last segment inside.
    """

    def __init__(self, bins: DataFrame):
        finite = F.array_compact(F.array("lo", "hi"))
        per_variable = bins.where("var_index is not null").groupBy("model_id", "var_index").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(finite)))).alias("bounds")
        )
        bits = F.ceil(F.log2(F.size("bounds") + 1)).cast("int")
        powers = F.transform(F.sequence(bits - 1, F.lit(0), F.lit(-1)), lambda b: F.pow(2, b).cast("int"))
        steps = F.when(bits > 0, powers).otherwise(F.array().cast("array<int>"))
        self.variables = per_variable.withColumn("steps", steps).groupBy("model_id").agg(
            F.array_sort(F.collect_list(F.struct("var_index", "bounds", "steps"))).alias("variables")
        ).cache()  # a few rows for each model
        placed = self.variables.select("model_id", F.posexplode("variables").alias("place", "v")).select(
            "model_id", "place", F.col("v.var_index").alias("var_index"), "v.bounds", "v.steps"
        )
        lo, hi = (search(F.col("bounds"), F.col("steps"), F.col(c)) for c in ("lo", "hi"))
        first = F.when(F.col("lo").isNull(), 0).otherwise(2 * lo + F.when(F.col("lo_closed"), 1).otherwise(2))
        last = F.when(F.col("hi").isNull(), LAST_SEGMENT).otherwise(2 * hi + F.col("hi_closed").cast("int"))
        self.ranges = bins.join(placed, ["model_id", "var_index"], "left").withColumns(
            {"first": first, "last": last}
        ).drop("bounds", "steps")

    def segments(self, vals: Column, variables: Column) -> Column:
        """(place, segment) of every number among a record's values, and one entry for the record."""
        numbers = F.transform(F.transform(variables, lambda v: F.try_element_at(vals, v["var_index"])), number_value)
        found = F.transform(
            numbers,
            lambda x, k: F.struct(
                k.alias("place"), x.alias("x"),
                search(F.get(variables, k)["bounds"], F.get(variables, k)["steps"], x).alias("at"),
            ),
        )
        usable = F.filter(found, lambda v: v["x"].isNotNull() & ~F.isnan(v["x"]))
        placed = F.transform(
            usable,
            lambda v: F.struct(
                v["place"].alias("place"),
                (2 * v["at"] + F.coalesce(
                    (F.get(F.get(variables, v["place"])["bounds"], v["at"]) == v["x"]).cast("int"), F.lit(0)
                )).alias("segment"),
            ),
        )
        record = F.array(F.struct(F.lit(RECORDS).alias("place"), F.lit(0).alias("segment")))
        return F.concat(record, F.coalesce(placed, F.array().cast("array<struct<place:int,segment:int>>")))

    def count(self, records: DataFrame, models: int, **periods: Column) -> DataFrame:
        """Records per model, period and segment: model_id, `periods`, place, segment, records.

        `records` has row_key, model_id, vals and what the periods are computed from. Each record is
        reduced to a few numbers before copies are dropped by the only shuffle of records.
        """
        found = records.join(broadcast_checked(self.variables, models), "model_id", "left").select(
            "row_key", "model_id", *(p.alias(name) for name, p in periods.items()),
            self.segments(F.col("vals"), F.col("variables")).alias("found"),
        )
        return found.distinct().select("model_id", *periods, F.inline("found")).groupBy(
            "model_id", *periods, "place", "segment"
        ).agg(F.count("*").alias("records"))

    def lookups(self) -> DataFrame:
        """Three rows for each bin, naming the segments to add up: `wanted` is 'hits' for those in the
        bin, 'usable' for all of its variable, and 'records' for the records."""
        def row(wanted: str, place: Column, first: Column, last: Column) -> Column:
            return F.struct(F.lit(wanted).alias("wanted"), place.alias("place"), first.alias("first"), last.alias("last"))

        rows = F.array(
            row("hits", F.col("place"), F.col("first"), F.col("last")),
            row("usable", F.col("place"), F.lit(0), F.lit(LAST_SEGMENT)),
            row("records", F.lit(RECORDS), F.lit(0), F.lit(0)),
        )
        return self.ranges.withColumn("lookup", F.explode(rows)).drop("place", "first", "last").select("*", "lookup.*").drop("lookup")


def bin_sums(counts: DataFrame, lookups: DataFrame, groups: list[str], during: Column | None = None) -> DataFrame:
    """hits, usable and records of every group: the sums of `counts` over the segments looked up.

    `during` restricts the periods that a lookup adds up.
    """
    inside = F.col("segment").between(F.col("first"), F.col("last"))
    joined = counts.join(lookups, ["model_id", "place"]).where(inside if during is None else inside & during)
    sums = (F.sum(F.when(F.col("wanted") == w, F.col("records")).otherwise(0)).alias(w) for w in ("hits", "usable", "records"))
    return joined.groupBy(*groups).agg(*sums)
