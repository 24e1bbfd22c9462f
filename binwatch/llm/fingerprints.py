"""SimHash fingerprints: texts with similar terms get fingerprints that differ in few bits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.llm.batches import read_texts, slices
from binwatch.sources.tables import checkpointed, new_work_dir

BITS = 256
ODD = np.random.default_rng(3).integers(1, 1 << 63, BITS // 64 + 2, np.uint64) | np.uint64(1)

#: The place in the order of ids that rows without one take.
NO_ID = -(1 << 63)

#: Text in one range of documents, about; a range is sorted and read by one task.
RANGE_BYTES = 256 << 20


def fingerprint(text: str | None) -> bytes:
    """BITS bits on which the terms of a text vote with their hashes.

    Terms are pairs of neighbouring words; each weighs the square root of its count. A text
    without words has the fingerprint of no votes, all zeros.
    """
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    if not words:
        return bytes(BITS // 8)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = hashes * ODD[0]
    pairs[1:] += hashes[:-1] * ODD[1]  # the first word stands alone
    terms, counts = np.unique(pairs ^ (pairs >> np.uint64(32)), return_counts=True)
    votes = np.zeros(BITS)
    for at in range(0, len(terms), 4096):
        part = terms[at : at + 4096, None] * ODD[2:]
        part = (part ^ (part >> np.uint64(29))) * ODD[0]
        bits = np.unpackbits((part ^ (part >> np.uint64(32))).view(np.uint8), axis=1)
        votes += np.sqrt(counts[at : at + 4096]).astype(np.float32) @ (bits.astype(np.float32) - 0.5)
    return np.packbits(votes > 0).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine similarity of two texts' terms; 1 for equal fingerprints.

    The angle between two texts is the share of differing bits, times pi. A text without words
    is like others without words only.
    """
    if a == b:
        return 1.0
    if not any(a) or not any(b):
        return 0.0
    different = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, float(np.cos(np.pi * different / BITS)))


def edited(text: str, other: str) -> str:
    """`text` with its last half replaced by as much of the beginning of `other`."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def with_next(docs: DataFrame) -> DataFrame:
    """Deal out `docs` (doc_id, text) so that each row is followed by the next smaller doc_id.

    Ranges of ids, about equally full, go to one task each, in falling order. The first rows of
    every range also end the one before it, marked `copy`, and those of the first range end the
    last one. Rows with one id follow each other in the order of their texts; those without an id
    come after the smallest one.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    shares = [k / ranges for k in range(1, ranges)]
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(NO_ID)))
    known = docs.select("place")
    bounds = np.unique(known.approxQuantile("place", shares, 1 / (4 * ranges)) or [0.0]).astype(np.int64)

    def range_of(ids: np.ndarray) -> np.ndarray:
        return len(bounds) - np.searchsorted(bounds, ids, "right")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("place").to_numpy()
            order = np.sort(ids)[::-1]
            _, first = np.unique(range_of(order), return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range_of(order[first])), pa.array(order[first])], ["range", "place"]
            )

    largest = known.mapInArrow(heads, "range long, place long").groupBy("range").agg(F.max("place"))
    first = dict(sorted(map(tuple, largest.collect())))  # a row for each range
    before = dict(zip(first.values(), [*list(first)[-1:], *list(first)[:-1]], strict=True))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("place").to_numpy()
            again = np.flatnonzero(np.isin(ids, list(before)))
            rows = pa.array(np.concatenate([np.arange(len(ids)), again]))
            ranges_ = np.concatenate([range_of(ids), [before[i] for i in ids[again].tolist()]])
            copies = np.arange(len(rows)) >= len(ids)
            taken = batch.take(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges_.astype(np.int64)), pa.array(copies), *taken.columns],
                ["range", "copy", "doc_id", "text", "place"],
            )

    dealt = docs.select("doc_id", "text", "place").mapInArrow(
        deal, "range long, copy boolean, doc_id long, text string, place long"
    )
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", "copy", F.desc("place"), F.desc("doc_id"), "text")


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of `docs` (doc_id, text) and of an edited version of it.

    The edit replaces the last half of the text by the beginning of the next document's, in
    falling order of doc_id; the first follows the last. Returns doc_id, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (hexadecimal), and how like the text's fingerprint is to
    that of the edit (near_edited) and of the next document (near_next), from 0 to 1. A null text
    is empty. Repeated rows keep a row each, and rows without an id come after the smallest one. Other
    columns are ignored.
    """
    names = [
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    ]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    kinds = ["long", "long", *["string"] * 3, *["double"] * 2]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None  # range, doc_id, text and fingerprint of the row before
        for part in slices(batches):
            found = []
            columns = [part.column(c).to_pylist() for c in ("range", "copy", "doc_id", "text")]
            for range_, copy, doc_id, text in zip(*columns, strict=True):
                if copy and last is None:
                    continue
                text = text or ""
                own = fingerprint(text)
                if last is not None:
                    before, id_, earlier, print_ = last
                    if before == range_:
                        changed = edited(earlier, text)
                        other = fingerprint(changed)
                        digest = hashlib.sha256(changed.encode()).hexdigest()
                        found.append((
                            id_, len(earlier), digest, print_.hex(), other.hex(),
                            likeness(print_, other), likeness(print_, own),
                        ))
                last = None if copy else (range_, doc_id, text, own)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names
                )

    schema = ", ".join(f"{n} {t}" for n, t in zip(names, kinds, strict=True))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return with_next(rows).mapInArrow(compare, schema)


def fingerprints_within(queries: DataFrame, known: DataFrame, radius: int = 7) -> DataFrame:
    """All pairs (query, doc_id, distance) of fingerprints that differ in at most `radius` bits.

    Both inputs have doc_id and fingerprint (hexadecimal). Cut into radius + 1 blocks, two such
    fingerprints agree in one block at least, wherever the bits differ; so each block in turn leads
    a table that is looked up by exact match. `queries` is a stated set, looked up against all rows.
    The tables hold a hash of the block and an id only; fingerprints are fetched for what has met.
    """
    digits = BITS // 4
    cuts = [digits * k // (radius + 1) for k in range(radius + 2)]
    blocks = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.xxhash64(F.lit(place), block) for place, block in enumerate(blocks)))
        return rows.select(F.col("doc_id").alias(name), F.explode(keys).alias("key"))

    def prints(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.col("doc_id").alias(name), F.col("fingerprint").alias(f"{name}_print"))

    distance = sum(
        F.bit_count(
            F.conv(F.substring("query_print", at, 8), 16, 10).cast("long").bitwiseXOR(
                F.conv(F.substring("doc_id_print", at, 8), 16, 10).cast("long"))
        )
        for at in range(1, digits, 8)
    )
    met = tables(queries, "query").join(tables(known, "doc_id"), "key").select("query", "doc_id").distinct()
    both = met.join(prints(queries, "query"), "query").join(prints(known, "doc_id"), "doc_id")
    near = both.select("query", "doc_id", distance.alias("distance")).where(F.col("distance") <= radius)
    return near.distinct()


def with_near_documents(found: DataFrame, asked: Column, radius: int = 7) -> DataFrame:
    """Add near_documents to rows with a fingerprint: how many others are within `radius` bits.

    It is counted for the rows that are `asked`, against all rows, and null for the rest. Equal
    fingerprints are looked up once, however many documents share them. `found` is read more than once.
    """
    asked = F.coalesce(asked, F.lit(False))
    prints = found.groupBy("fingerprint").agg(F.count("*").alias("documents"), F.max(asked).alias("asked"))
    prints = checkpointed(prints.withColumn("doc_id", F.monotonically_increasing_id()))
    pairs = fingerprints_within(prints.where("asked"), prints, radius)
    counts = pairs.join(prints.select("doc_id", "documents"), "doc_id").groupBy("query").agg(
        (F.sum("documents") - 1).alias("near_documents")
    )
    near = prints.join(counts, F.col("doc_id") == F.col("query")).select("fingerprint", "near_documents")
    rest = found.where(~asked).withColumn("near_documents", F.lit(None).cast("long"))
    return found.where(asked).join(near, "fingerprint").select(*rest.columns).union(rest)


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents; every 50th id is looked up for documents near it."""
    target = new_work_dir(spark, "fingerprints")
    fingerprints_with_edits(read_texts(spark, tables_dir)).write.parquet(target)
    return with_near_documents(spark.read.parquet(target), F.col("doc_id") % 50 == 0)
