"""Hard negatives for contrastive training: the most alike vectors of another label.

A tree of split points is fitted to a bounded sample and every vector is placed in one of its
leaves. An anchor visits only leaves that can hold scores it still looks for, first for its
positives, then for negatives between set shares of each positive's score. The leaves visited are
searched row by row, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwatch.llm.split_tree import SplitTree
from binwatch.sources.tables import checkpointed

#: Vectors to which the tree is fitted; those whose ids have the smallest hashes.
SAMPLE_ROWS = 2048
#: Vectors of a leaf, and anchors that visit it, which are compared in one step.
PART_ROWS = 8192
#: Scores are exact below this, so longer vectors than its root take no part.
MOST_SQUARED = 2.0**53
PLACED = "leaf int, part int, vec_id long, label long, vector binary"


def grid_vectors(rows: DataFrame, scale: float) -> DataFrame:
    """vec_id, label, vector and squared length of the rows that take part, one for each id.

    Components become floor(scale * x), held as four-byte integers.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, squares = [], []
            for values in batch.column("embedding").to_numpy(zero_copy_only=False):
                scaled = np.floor(scale * np.asarray(values, np.float64))
                square = float(scaled @ scaled)
                fits = square < MOST_SQUARED  # also False for null and infinite components
                vectors.append(scaled.astype("<i4").tobytes() if fits else None)
                squares.append(square if fits else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(vectors, pa.binary()),
                 pa.array(squares, pa.float64())], ["vec_id", "label", "vector", "square"]
            )

    known = rows.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")
    ).where("vec_id is not null and label is not null and embedding is not null")
    usable = known.mapInArrow(convert, "vec_id long, label long, vector binary, square double")
    first = F.min(F.struct("label", "vector", "square")).alias("row")
    return usable.where("vector is not null").groupBy("vec_id").agg(first).select("vec_id", "row.*")


def matrix(vectors: pa.Array | pa.ChunkedArray | list[bytes], width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    values = vectors if isinstance(vectors, list) else vectors.to_pylist()
    joined = b"".join(v.ljust(4 * width, b"\0") for v in values)
    return np.frombuffer(joined, "<i4").reshape(len(values), width).astype(np.float64)


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy() if isinstance(column, pa.ChunkedArray) else column.to_numpy(zero_copy_only=False)


def best(scores: np.ndarray, take: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the `take` greatest finite scores of each row; of equals the first."""
    scores, found = scores.copy(), []
    rows = np.arange(len(scores))
    for _ in range(min(take, scores.shape[1])):
        at = scores.argmax(1)
        found.append((rows, at, scores[rows, at]))
        scores[rows, at] = -np.inf
    r, c, v = (np.concatenate(x) for x in zip(*found, strict=True))
    real = np.isfinite(v)
    return r[real], c[real], v[real]


def wanted(scores: np.ndarray, anchors: tuple, others: tuple, same: bool) -> np.ndarray:
    """`scores` with -inf for the anchor itself and for labels that are not looked for."""
    (ids, labels), (other_ids, other_labels) = anchors, others
    fits = (labels[:, None] == other_labels[None, :]) == same
    return np.where(fits & (ids[:, None] != other_ids[None, :]), scores, -np.inf)


class Search:
    """All vectors placed in a tree, to be searched by anchors within windows of scores."""

    def __init__(self, vectors: DataFrame, every: int) -> None:
        facts = vectors.agg(
            F.max("square").alias("longest"), F.max(F.length("vector")).alias("bytes"),
            F.count_if(F.col("vec_id") % every == 0).alias("anchors"),
        ).first()
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
        sample.sort(key=lambda r: r.vec_id)
        self.vectors, self.width = vectors, (facts.bytes or 0) // 4
        self.chunks = 1 + facts.anchors // PART_ROWS
        self.known = matrix([bytes(r.vector) for r in sample], self.width)
        self.known_names = tuple(np.array([r[c] for r in sample], np.int64) for c in ("vec_id", "label"))
        self.tree = SplitTree(self.known, facts.longest or 0.0)
        self.parts = self.take_in()

    def take_in(self) -> np.ndarray:
        """Give the tree the distances of all vectors, and return the number of parts of each leaf."""
        tree, width = self.tree, self.width

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = np.zeros(tree.leaves, np.int64)
            for batch in batches:
                sizes += np.bincount(tree.place(matrix(batch.column("vector"), width)), minlength=tree.leaves)
            near, far = tree.ranges()
            for kind, values in (("near", near), ("far", far), ("rows", sizes.astype(float))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind] * len(values), pa.string()), pa.array(range(len(values)), pa.int32()),
                     pa.array(values, pa.float64())], ["kind", "at", "value"]
                )

        measured = self.vectors.mapInArrow(measure, "kind string, at int, value double")
        # As many rows as the tree has pairs of split points and leaves, whatever the table.
        merged = measured.groupBy("kind", "at").agg(
            F.expr("case kind when 'near' then min(value) when 'far' then max(value) else sum(value) end").alias("value")
        ).collect()
        by_kind = {kind: np.array([r.value for r in sorted(merged, key=lambda r: r["at"]) if r.kind == kind])
                   for kind in ("near", "far", "rows")}
        if len(by_kind["near"]):
            tree.widen(by_kind["near"], by_kind["far"])
        rows = by_kind["rows"] if len(by_kind["rows"]) else np.zeros(tree.leaves)
        return 1 + rows.astype(np.int64) // PART_ROWS

    def placed(self) -> DataFrame:
        tree, width, parts = self.tree, self.width, self.parts

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.place(matrix(batch.column("vector"), width))
                part = numbers(batch.column("mixed")) % parts[leaves]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaves), pa.array(part.astype(np.int32)), *map(batch.column, ("vec_id", "label", "vector"))],
                    ["leaf", "part", "vec_id", "label", "vector"],
                )

        mixed = F.pmod(F.xxhash64("vec_id"), F.lit(2**31)).alias("mixed")
        return self.vectors.select("vec_id", "label", "vector", mixed).mapInArrow(place, PLACED)

    def find(self, anchors: DataFrame, same: bool, take: int) -> DataFrame:
        """For each anchor and window, the `take` rows of greatest score in it (of equals: smallest id).

        `anchors` has vec_id, label, vector and the arrays low and high with the bounds of its
        windows. Returns anchor_id, window (its number), rank, found_id and score.
        """
        tree, width, parts, chunks = self.tree, self.width, self.parts, self.chunks
        known, known_names = self.known, self.known_names

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(at, 1024) for b in batches for at in range(0, b.num_rows, 1024)):
                queries = matrix(batch.column("vector"), width)
                names = tuple(numbers(batch.column(c)) for c in ("vec_id", "label"))
                low, high = (np.array(batch.column(c).to_pylist(), np.float64) for c in ("low", "high"))
                if len(known) >= take:
                    scores = wanted(queries @ known.T, names, known_names, same)
                    for w in range(low.shape[1]):
                        inside = np.where((scores >= low[:, [w]]) & (scores <= high[:, [w]]), scores, -np.inf)
                        # The sample already holds `take` rows that are as good as this.
                        low[:, w] = np.maximum(low[:, w], np.partition(inside, -take, axis=1)[:, -take])
                for leaf, rows in tree.visits(queries, low, high):
                    chosen = batch.take(pa.array(rows))
                    for part in range(parts[leaf]):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), leaf, np.int32)), pa.array(np.full(len(rows), part, np.int32)),
                             *map(chosen.column, ("chunk", "vec_id", "label", "vector", "low", "high"))],
                            ["leaf", "part", "chunk", "vec_id", "label", "vector", "low", "high"],
                        )

        def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
            found: list[tuple] = []
            if rows.num_rows and queries.num_rows:
                rows = rows.sort_by("vec_id")
                ids, labels = (numbers(rows.column(c)) for c in ("vec_id", "label"))
                vectors = matrix(rows.column("vector"), width)
                for at in range(0, queries.num_rows, 256):
                    some = queries.slice(at, 256)
                    names = tuple(numbers(some.column(c)) for c in ("vec_id", "label"))
                    scores = wanted(matrix(some.column("vector"), width) @ vectors.T, names, (ids, labels), same)
                    low, high = (np.array(some.column(c).to_pylist(), np.float64) for c in ("low", "high"))
                    for w in range(low.shape[1]):
                        inside = np.where((scores >= low[:, [w]]) & (scores <= high[:, [w]]), scores, -np.inf)
                        r, c, v = best(inside, take)
                        found.append((names[0][r], np.full(len(r), w), ids[c], v))
            columns = [np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 4
            return pa.table(dict(zip(("anchor_id", "window", "found_id", "score"), columns, strict=True)))

        chunk = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk")
        visits = anchors.select("vec_id", "label", "vector", "low", "high", chunk).mapInArrow(
            visit, "leaf int, part int, chunk int, vec_id long, label long, vector binary, "
                   "low array<double>, high array<double>"
        )
        rows = self.placed().withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        keys = ["leaf", "part", "chunk"]
        found = rows.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(
            compare, "anchor_id long, window long, found_id long, score long"
        )
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def hard_negatives(rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3,
                   shares: tuple[int, int] = (50, 95), scale: float = 256.0) -> DataFrame:
    """Negatives for the anchors among `rows` (vec_id, embedding, label), which are every `every`-th id.

    Scores are inner products of vectors whose components became floor(scale * x). An anchor's
    positives are the `positives` other rows of its label with the greatest scores; a positive's
    negatives are the first `negatives` rows of other labels whose score is between the two `shares`,
    in percent, of the positive's. Of equal scores the smaller id comes first.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Rows with a null id, label or vector, or a null or non-finite component, take no part, nor do
    vectors too long for exact scores (2**26.5 on the grid). Shorter vectors are filled up with zeros.
    Of rows with one id, the smallest by label and vector counts. Anchors without positives or
    negatives have no rows, an empty table gives none, and other columns are ignored.
    """
    vectors = checkpointed(grid_vectors(rows, scale))
    search = Search(vectors, every)
    anchors = vectors.where(F.col("vec_id") % every == 0).select("vec_id", "label", "vector")
    # Every score lies within these bounds.
    anywhere = {"low": F.array(F.lit(-MOST_SQUARED)), "high": F.array(F.lit(MOST_SQUARED))}
    alike = search.find(anchors.withColumns(anywhere), True, positives)

    place = F.struct(F.col("rank"), F.col("found_id").alias("id"), F.col("score"))
    held = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.array_sort(F.collect_list(place)).alias("held"))
    held = checkpointed(held)
    least, most = shares

    def bounds(of_score, without) -> Column:
        """One bound for each of the `positives` windows; an anchor may have fewer positives."""
        return F.transform(
            F.sequence(F.lit(0), F.lit(positives - 1)),
            lambda k: F.coalesce(of_score(F.get("held", k)["score"]).cast("double"), F.lit(without)),
        )

    # In whole numbers: 100 * score >= least * positive, and 100 * score <= most * positive.
    asked = anchors.join(held, "vec_id").select(
        "vec_id", "label", "vector",
        bounds(lambda s: F.ceil(s * least / F.lit(100).cast("decimal(3,0)")), 1.0).alias("low"),
        bounds(lambda s: F.floor(s * most / F.lit(100).cast("decimal(3,0)")), 0.0).alias("high"),
    )
    unlike = search.find(asked, False, negatives)
    positive = F.get("held", F.col("window").cast("int"))
    return unlike.join(held.withColumnRenamed("vec_id", "anchor_id"), "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("found_id").alias("negative_id"), positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
