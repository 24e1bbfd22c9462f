"""Packing tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length decides how sequences are filled, and there are no
more lengths than tokens in a sequence. So the fillings are planned from that histogram alone,
and Spark then gives every piece its place by its rank among the pieces of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from binwatch.llm.batches import read_texts, slices, tokenizer_file
from binwatch.llm.piece_encoder import library_encoder
from binwatch.sources.tables import checkpointed

SEQUENCE_TOKENS = 2048
END_OF_TEXT = np.uint32(0).tobytes()


def token_pieces(
    docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS, end: bytes = END_OF_TEXT
) -> DataFrame:
    """Tokenised documents, cut only where they exceed a sequence.

    Returns doc_id, piece, start, length and ids (little-endian uint32) for every piece of every
    row of `docs` (doc_id, text). `end` closes each document. Of a document that is cut, all
    pieces are full but the first. A null text has the closing id alone, like an empty one.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary, "ids")
        for part in slices(batches):
            rows = []
            doc_ids = part.column("doc_id").to_pylist()
            for doc_id, ids in zip(doc_ids, encoder.ids(part.column("text").to_pylist()), strict=True):
                ids += end
                total = len(ids) // 4
                first = total % capacity or capacity
                starts = [0, *range(first, total, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    rows.append((doc_id, piece, a, b - a, ids[4 * a : 4 * b]))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names
            )

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """The combination of available lengths that fills `room` best, as copies per length.

    Bit s of `sums` tells whether a sum s can be made. Lengths are offered from the longest on,
    each as often as it is there, and the search ends as soon as the room can be filled.
    """
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in (np.flatnonzero(counts[: room + 1])[::-1]).tolist():
        copies, block = min(int(counts[length]), room // length), 1
        while copies > 0 and not sums >> room:
            block = min(block, copies)
            steps.append((length, block, sums))
            sums |= (sums << (length * block)) & mask
            copies, block = copies - block, 2 * block
        if sums >> room:
            break
    taken, left = {}, sums.bit_length() - 1
    for length, block, before in reversed(steps):
        if not before >> left & 1:
            taken[length] = taken.get(length, 0) + block
            left -= length * block
    return taken


@dataclass(frozen=True)
class Slots:
    """Places for runs of pieces of equal length, sorted by length and first rank."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    copies: np.ndarray  # pieces of this length in each sequence of the run
    offset: np.ndarray


def plan_sequences(histogram: dict[int, int], capacity: int) -> Slots:
    """Fill sequences by minimum bin slack.

    Each sequence starts with the longest piece left and is completed by the fullest combination
    of the others. A filling is repeated as long as the pieces last, so the work depends on
    the number of lengths, not on the number of pieces.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    used = np.zeros_like(counts)
    slots, sequence = [], 0
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        filling = fullest(counts, capacity - longest) if longest < capacity else {}
        counts[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(int(counts[length]) // copies for length, copies in filling.items())
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            slots.append((length, int(used[length]), sequence, copies, offset))
            used[length] += times * copies
            counts[length] -= times * copies
            offset += length * copies
        sequence += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    return Slots(*table.T)


def with_longs(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([*schema.fields, *(T.StructField(n, T.LongType()) for n in names)])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` with sequence_id and offset: which sequence holds a piece, and where.

    Needs a column `length` from 1 to `capacity`; all other columns stay as they are, but for
    earlier ones named sequence_id or offset, which are replaced. Pieces of a sequence adjoin
    from offset 0 on. An empty table gives no rows.

    The pieces are written to the shared folder first: the ranks rely on each partition giving
    the same rows in the same order again.
    """
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    held = checkpointed(pieces.select(*own))
    numbered = held.withColumn("_part", F.spark_partition_id())
    counted = checkpointed(numbered.groupBy("_part", "length").agg(F.count("*").alias("_count")))
    totals = counted.groupBy("length").agg(F.sum("_count").alias("pieces"))
    histogram = {r["length"]: r["pieces"] for r in totals.collect()}  # at most `capacity` rows
    slots = plan_sequences(histogram, capacity)

    earlier = W.partitionBy("length").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    bases = counted.select(
        "_part", "length", F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_base")
    )

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            ranks = np.empty(len(lengths), np.int64)
            firsts = np.cumsum(counts) - counts
            ranks[order] = np.arange(len(lengths)) - firsts[lengths[order]] + seen[lengths[order]]
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ranks)], [*batch.schema.names, "_rank"]
            )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = int(slots.rank.max(initial=0)) + 1
        keys = slots.length * span + slots.rank
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("_rank").to_numpy()
            at = np.searchsorted(keys, lengths * span + np.minimum(ranks, span - 1), "right") - 1
            turn, copy = np.divmod(ranks - slots.rank[at], slots.copies[at])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in own), pa.array(slots.sequence[at] + turn),
                 pa.array(slots.offset[at] + copy * lengths)],
                [*own, "sequence_id", "offset"],
            )

    ranked = numbered.mapInArrow(rank, with_longs(numbered.schema, "_rank"))
    placed = ranked.join(bases, ["_part", "length"]).withColumn("_rank", F.col("_rank") + F.col("_base"))
    return placed.select(*own, "_rank").mapInArrow(
        place, with_longs(held.schema, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    pieces = token_pieces(docs, vocabulary_file, capacity)
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(summed, capacity)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(read_texts(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
