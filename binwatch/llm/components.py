"""Connected components of a graph held in a DataFrame, without bringing links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwatch.sources.tables import checkpointed


#: Links in one partition; a small graph in many partitions costs more in files than in rows.
PART_LINKS = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node in `links` (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours too. Each keeps components connected, never adds
    links and roughly halves distances. Links of a node to itself and repeated links do no harm.
    """
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    held, before = checkpointed(ordered.distinct()), None
    while (state := fingerprint(held)) != before:
        before, parts = state, 1 + state[0] // PART_LINKS
        held = held.coalesce(parts)
        both = held.union(held.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(parts)
        larger = to_smallest(both).where("b < a").select("a", "b").coalesce(parts)
        held = checkpointed(to_smallest(larger).coalesce(parts).distinct().coalesce(parts))
    # Every link now leads from a node to the smallest of its component.
    return held.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        held.select("b", "b").distinct()
    )


def to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's neighbours, and the node itself, to the smallest of them all."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = links.join(least, "a").where("b != least").select(
        F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b")
    )
    own = least.where("a != least").select("a", F.col("least").alias("b"))
    return moved.union(own)


def fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
