"""Near-duplicate documents by an LSH forest of minhash signatures.

A text is the set of its runs of four words, or of another number. Texts with one and the same set become a single
node at once. Each tree of the forest sorts the nodes by its own part of their signatures. Nodes
with a common first value form a region; while a region has many nodes it is taken apart by the
next value, so crowded places are looked at in more depth. All pairs of a region are compared by
estimate. One that stays very large at full depth is joined as a whole instead.

Likely pairs only tell which texts belong to one region. A large region is taken apart by the
rarest elements of its sets, which loses no link. Within what is left every likely pair is
checked on the full sets, unless confirmed links already connect its ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwatch.llm.batches import read_texts, slices
from binwatch.llm.components import connected_components
from binwatch.operators.skew import likely_among
from binwatch.sources.tables import checkpointed

WORDS = 4
HASHES = 64
#: Trees of the forest, and the signature values that nodes of one region share at most.
TREES = 16
DEPTH = 3
#: Nodes up to which a region is compared before full depth, and at full depth.
FEW_NODES = 64
MOST_NODES = 4096
#: Estimated similarity from which on a pair is worth confirming. Two sets that are 80% alike are
#: estimated lower with a chance of 2 in 100 million, and meet in no tree with one of 1 in 100,000.
LIKELY = 0.5
#: Set elements in a block of a region; a task compares two blocks at a time. Each node counts as
#: some elements more, so that a block of short texts stays small too.
BLOCK_ELEMENTS = 500_000
NODE_ELEMENTS = 50

MIX = np.random.default_rng(11).integers(1, 1 << 63, 2 * HASHES + WORDS, np.uint64) | np.uint64(1)


def shingles(text: str | None, run: int = WORDS) -> np.ndarray:
    """The distinct runs of `run` words of a text as sorted 64-bit hashes.

    A-Z count as a-z, and words end at ASCII white space. A text of fewer words has
    them all as its only element; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < run:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    count = len(words) - run + 1
    mixed = hashes[:count] * MIX[-1]
    for place in range(1, run):
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[place : place + count] * MIX[-1 - place]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * MIX[0])


def signature(elements: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), 1024):
        values = elements[at : at + 1024, None] * MIX[:HASHES] + MIX[HASHES : 2 * HASHES]
        np.minimum(least, values.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(">u4")


def node_of(elements: np.ndarray) -> int:
    """A number that equal sets share."""
    return xxhash.xxh3_64_intdigest(elements.tobytes()) - (1 << 63)


def sketches(docs: DataFrame, run: int) -> DataFrame:
    """doc_id, row, n_shingles, node, signature and marks for every row of `docs` (doc_id, row, text).

    The marks are one byte of each signature value, enough to estimate similarity. Texts without
    words have no node.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts, nodes, signatures, marks = [], [], [], []
            for text in part.column("text").to_pylist():
                elements = shingles(text, run)
                counts.append(len(elements))
                nodes.append(node_of(elements) if len(elements) else None)
                least = signature(elements)
                signatures.append(least.tobytes() if len(elements) else None)
                marks.append(least.astype(np.uint8).tobytes() if len(elements) else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(signatures, pa.binary()), pa.array(marks, pa.binary())],
                ["doc_id", "row", "n_shingles", "node", "signature", "marks"],
            )

    return docs.mapInArrow(
        sketch, "doc_id long, row long, n_shingles long, node long, signature binary, marks binary"
    )


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all of `size` items that `near` pairs connect.

    near(one, others) returns those of `others` that are near `one`. It is asked about every pair
    whose ends are not connected yet, so no connection is missed.
    """
    group, links = np.arange(size), []
    for one in range(size - 1):
        others = one + 1 + np.flatnonzero(group[one + 1 :] != group[one])
        if not len(others) or not len(found := near(one, others)):
            continue
        joined, first = np.unique(group[found], return_index=True)
        links += [(one, other) for other in found[first].tolist()]
        if len(links) == size - 1:
            break
        group[np.isin(group, joined)] = group[one]
    return links


def likely(marks: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """Those of `others` whose estimated similarity to `one` makes a full comparison worthwhile."""
    equal = (marks[others] == marks[one]).view(np.uint64).sum(axis=1)  # eight counts, a byte each
    counts = equal.view(np.uint8).reshape(-1, 8).sum(axis=1)
    return others[counts >= LIKELY * HASHES]


def likely_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all likely pairs of `nodes` (node, signature, marks) in a region."""
    trees = nodes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    first, *deeper = (
        F.expr(f"substring(signature, {4 * HASHES // TREES} * tree + {4 * depth + 1}, 4)") for depth in range(DEPTH)
    )
    path = ["top", *(f"value{depth}" for depth in range(1, DEPTH))]
    keyed = trees.select(
        F.xxhash64("tree", first).alias("top"), *(F.hash(v).alias(n) for v, n in zip(deeper, path[1:], strict=True)),
        "node", "marks",
    )
    ordered = keyed.repartition("top").sortWithinPartitions(*path)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last region, which may go on in the next batch
        joined = False  # whether `held` is the first node of a region that is joined as a whole
        for batch in batches:
            if not batch.num_rows:
                continue
            paths = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in path], axis=1)
            marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint8)
            rows = [paths, batch.column("node").to_numpy(), marks.reshape(-1, HASHES)]
            if held:
                rows = [np.concatenate(c) for c in zip(held, rows, strict=True)]
            links = []
            if joined:
                end = int((rows[0] == rows[0][0]).all(axis=1).sum())
                links += star(rows[1][:end])
                if end == len(rows[1]):
                    if links:
                        yield link_batch(links)
                    continue
                rows, joined = [c[end:] for c in rows], False
            last = unfinished(rows[0])
            links += region_links(*(c[:last] for c in rows))
            held = [c[last:] for c in rows]
            if len(held[1]) > MOST_NODES:
                links += star(held[1])
                held, joined = [c[:1] for c in held], True
            if links:
                yield link_batch(links)
        if held and (links := region_links(*held)):
            yield link_batch(links)

    return ordered.mapInArrow(compare, "a long, b long").distinct()


def unfinished(paths: np.ndarray) -> int:
    """Where the region begins that the last of the sorted `paths` is in and that may go on.

    It is the widest of at most MOST_NODES nodes, or else the one at full depth.
    """
    same = np.logical_and.accumulate(paths == paths[-1], axis=1)
    starts = len(paths) - same.sum(axis=0)
    return int(next((s for s in starts if len(paths) - s <= MOST_NODES), starts[-1]))


def star(nodes: np.ndarray) -> list[tuple[int, int]]:
    """Links from the first of `nodes` to all others."""
    return [(int(nodes[0]), other) for other in nodes[1:].tolist()]


def region_links(paths: np.ndarray, nodes: np.ndarray, marks: np.ndarray) -> list[tuple[int, int]]:
    """Links among the nodes of each region; `paths` are sorted."""
    common = np.zeros(len(paths), np.int64)  # values that a path shares with the one before
    common[1:] = np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)
    links = []
    for start, end in regions(common, 0, len(paths), 1):
        if end - start > MOST_NODES:
            links += star(nodes[start:end])
        else:
            near = partial(likely, marks[start:end])
            links += [(int(nodes[start + i]), int(nodes[start + j])) for i, j in spanning_links(end - start, near)]
    return links


def regions(common: np.ndarray, start: int, end: int, depth: int) -> Iterator[tuple[int, int]]:
    """Bounds of the regions of several nodes between two places, `depth` values deep or deeper."""
    bounds = np.concatenate([[start], start + 1 + np.flatnonzero(common[start + 1 : end] < depth), [end]])
    several = np.diff(bounds) > 1
    for first, last in zip(bounds[:-1][several].tolist(), bounds[1:][several].tolist(), strict=True):
        if depth == DEPTH or last - first <= FEW_NODES:
            yield first, last
        else:
            yield from regions(common, first, last, depth + 1)


def link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])


def block_count() -> Column:
    """Blocks that the nodes of a region fill."""
    return F.ceil(F.sum(F.col("n_shingles") + NODE_ELEMENTS) / BLOCK_ELEMENTS)


def split_regions(docs: DataFrame, nodes: DataFrame, regions: DataFrame, percent: int, run: int) -> DataFrame:
    """The `regions` (node, component) with those of several blocks split by their rarest elements.

    Two sets of which `percent` of the union is shared have a common element among the first of
    each, in any order that both follow: 100 - `percent` percent of the set and one more. With the rarest
    elements first, texts that have as many elements of their own beside a template do not meet.
    Nodes that meet no other are left out.
    """
    sized = nodes.select("node", "row", "n_shingles").join(regions, "node")
    large = sized.groupBy("component").agg(block_count().alias("blocks")).where("blocks > 1")
    crowded = checkpointed(sized.join(large, "component").select("component", "node", "row"))
    if crowded.isEmpty():
        return regions

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [shingles(t, run) for t in part.column("text").to_pylist()]
            right = [node_of(s) == n for s, n in zip(sets, part.column("node").to_pylist(), strict=True)]
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))
            columns = [part.column("component"), part.column("node"), lists]
            found = pa.RecordBatch.from_arrays(columns, ["component", "node", "elements"])
            yield found.filter(pa.array(right, pa.bool_()))  # several texts may share a hash

    sets = likely_among(docs, "row", crowded).join(crowded, "row").select("component", "node", "text").mapInArrow(
        elements, "component long, node long, elements array<long>"
    )
    sets = checkpointed(sets.dropDuplicates(["node"]))
    each = sets.select("component", "node", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    common = each.groupBy("component", "element").agg(F.count("*").alias("holders"), F.min("node").alias("least"))
    common = checkpointed(common.where("holders > 1"))  # written, so that a frequent element can be split in the join
    own = Window.partitionBy("node")
    ranked = each.join(common, ["component", "element"]).select(
        "node", "least", "size", F.count("*").over(own).alias("shared"),
        F.row_number().over(own.orderBy("holders", "element")).alias("place"),
    )
    first = ranked.where(f"size - shared + place <= size * {100 - percent} div 100 + 1")
    split = connected_components(first.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return regions.join(crowded, "node", "left_anti").select("node", "component").union(split)


def confirmed_links(docs: DataFrame, nodes: DataFrame, links: DataFrame, percent: int, run: int) -> DataFrame:
    """Links (a, b) that connect all `nodes` of a region whose full sets are similar.

    A region is what the likely `links` connect, taken apart where it is large. Its nodes are dealt
    into blocks of bounded size, and every two blocks meet in one task, so a region that is still
    large is spread over many.
    """
    sized = nodes.join(split_regions(docs, nodes, connected_components(links), percent, run), "node")
    blocks = sized.groupBy("component").agg(block_count().alias("blocks"))
    wanted = checkpointed(sized.join(blocks, "component").select(
        "component", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block"), "node", "marks", "row"
    ))
    kept = ["component", "blocks", "block", "node", "marks"]

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [shingles(t, run) for t in part.column("text").to_pylist()]
            right = [node_of(s) == n for s, n in zip(sets, part.column("node").to_pylist(), strict=True)]
            columns = [*(part.column(c) for c in kept), pa.array([s.tobytes() for s in sets], pa.binary())]
            found = pa.RecordBatch.from_arrays(columns, [*kept, "elements"])
            yield found.filter(pa.array(right, pa.bool_()))  # several texts may share a hash

    sets = likely_among(docs, "row", wanted).join(wanted, "row").select(*kept, "text").mapInArrow(
        elements, "component long, blocks long, block long, node long, marks binary, elements binary"
    )
    met = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
        "node", "block", "marks", "elements",
    )
    place = ["component", "first", "second"]
    ordered = met.repartition(*place).sortWithinPartitions(*place, "node")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []
        for part in slices(batches, "elements"):
            found = []
            for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if row[:3] != at:
                    found += similar_links(held, percent)
                    at, held = row[:3], []
                if not held or held[-1][0] != row[3]:  # repeated rows bring a set again
                    held.append(row[3:])
            if found:
                yield link_batch(found)
        if found := similar_links(held, percent):
            yield link_batch(found)

    return ordered.mapInArrow(confirm, "a long, b long")


def similar_links(rows: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links among rows (node, block, marks, elements) whose sets share `percent` of their union.

    Rows of two blocks are compared across the blocks only.
    """
    if len(rows) < 2:
        return []
    nodes, blocks, marks, elements = zip(*rows, strict=True)
    blocks = np.array(blocks)
    across = blocks.min() != blocks.max()
    marks = np.frombuffer(b"".join(marks), np.uint8).reshape(len(rows), HASHES)
    sizes = np.array([len(e) // 8 for e in elements])
    values, places = np.unique(np.frombuffer(b"".join(elements), np.uint64), return_inverse=True)
    sets = np.split(places, np.cumsum(sizes)[:-1])
    inside = np.zeros(len(values), np.int64)

    def near(one: int, others: np.ndarray) -> np.ndarray:
        if across:
            others = others[blocks[others] != blocks[one]]
        size, theirs = sizes[one], sizes[others]
        others = others[100 * np.minimum(size, theirs) >= percent * np.maximum(size, theirs)]
        others = likely(marks, one, others)
        if not len(others):
            return others
        theirs = sizes[others]
        inside[sets[one]] = 1
        shared = np.add.reduceat(inside[np.concatenate([sets[o] for o in others])], np.cumsum(theirs) - theirs)
        inside[sets[one]] = 0
        return others[100 * shared >= percent * (size + theirs - shared)]

    return [(nodes[i], nodes[j]) for i, j in spanning_links(len(rows), near)]


def near_duplicates(docs: DataFrame, percent: int = 80, run: int = WORDS) -> DataFrame:
    """Groups of documents whose sets of runs of `run` words share at least `percent` of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether it is the document's own) for every row of `docs` (doc_id, text). Documents without
    words or text have an empty set and are linked with nothing. Equal texts always share a
    group. Repeated rows keep a row each; rows that share an id but not a text are linked by
    their texts alone, and so are rows without an id. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    known = checkpointed(sketches(docs, run))
    nodes = known.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row"),
        *(F.first(c).alias(c) for c in ("n_shingles", "signature", "marks")),
    )
    nodes = checkpointed(nodes)
    links = checkpointed(likely_links(nodes))
    groups = connected_components(confirmed_links(docs, nodes, links, percent, run))
    named = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    labelled = named.select("node", "group").join(least, "group").select("node", "component_id")
    found = known.select("doc_id", "n_shingles", "node").join(labelled, "node", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(read_texts(spark, tables_dir))
