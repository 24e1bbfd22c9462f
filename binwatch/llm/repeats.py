"""Removing passages that occur more than once in a corpus, byte by byte.

A byte goes if a string of `LENGTH` bytes around it starts at another place too. To let equal
strings meet without sending every string around, each string is filed under one of the
short grams within it: the one with the smallest hash. Equal strings choose the same gram.
Neighbouring strings mostly share theirs, so a text falls into stretches of strings, each
stretch filed under one gram. A gram found once needs no look at all; one whose stretches are all
equal repeats as a whole; only where the stretches of a gram differ are their texts compared.

That comparison builds a suffix array for each shard of stretches by Larsson-Sadakane refinement
and takes common prefixes in text order after Kasai. A gram with too many different stretches
for one shard is spread over several, whose sorted strings are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.llm.batches import read_texts, slices
from binwatch.sources.tables import checkpointed

LENGTH = 200
GRAM = 32
CHOICES = LENGTH - GRAM + 1  # grams in a string
#: String starts looked at together; their number fits into PLACE_BITS.
BLOCK = 1 << 20
PLACE_BITS = np.uint64(21)
SHARD_BYTES = 2 << 20

SPAN = "doc long, start long, stop long"

ODD = np.random.default_rng(5).integers(1, 1 << 63, 12, np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[8]
    return x ^ (x >> np.uint64(29))


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    count = len(data) - GRAM + 1
    eights = np.empty(len(data) - 7, np.uint64)
    for at in range(8):
        eights[at::8] = np.frombuffer(data, "<u8", (len(data) - at) // 8, at)
    total = eights[:count] * ODD[0]
    for part in range(1, GRAM // 8):
        total ^= total >> np.uint64(32)
        total += eights[8 * part : 8 * part + count] * ODD[part]
    return mixed(total)


def string_hashes(grams: np.ndarray, at: np.ndarray, salt: int = 0) -> np.ndarray:
    """A hash of the LENGTH bytes from each of the places `at`."""
    total = np.full(len(at), salt, np.uint64)
    for offset in [*range(0, LENGTH - GRAM, GRAM), LENGTH - GRAM]:
        total = mixed(total * ODD[9] + grams[at + offset])
    return total


def stretches(data: bytes, ends: np.ndarray) -> dict[str, np.ndarray]:
    """Stretches of strings of several texts put together in `data`, each ending at one of `ends`.

    Gives for each the first string's place, the number of strings, the gram's hash and a hash of
    all the bytes that the strings cover.
    """
    out: dict[str, list[np.ndarray]] = {"place": [], "strings": [], "gram": [], "content": []}
    for start in range(0, max(len(data) - LENGTH + 1, 0), BLOCK):
        block = data[start : start + BLOCK + LENGTH - 1]
        grams = gram_hashes(block)
        # The smallest of CHOICES values from each place on; of equal ones the first.
        least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= CHOICES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = CHOICES - width
        least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
        places = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)

        whole = np.ones(len(places) + 1, bool)  # strings within one text
        whole[-1] = False
        for end in ends[np.searchsorted(ends, start, "right") :]:
            if end - start >= len(block):
                break
            whole[max(end - start - LENGTH + 1, 0) : end - start] = False
        begins = whole[:-1] & np.append(True, (places[1:] != places[:-1]) | ~whole[:-2])
        first = np.flatnonzero(begins)
        closes = whole[:-1] & np.append((places[1:] != places[:-1]) | ~whole[1:-1], True)
        last = np.flatnonzero(closes)
        shape = ((last - first) << 8 | (places[first] - first)).astype(np.uint64)
        out["place"].append(first + start)
        out["strings"].append(last - first + 1)
        out["gram"].append(grams[places[first]])
        out["content"].append(
            mixed(string_hashes(grams, first) * ODD[10] + string_hashes(grams, last) * ODD[11] + shape)
        )
    return {k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in out.items()}


def filed_stretches(docs: DataFrame) -> DataFrame:
    """doc, gram, content, start and strings of every stretch of `docs` (doc, text)."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=BLOCK):
            texts = [(t or "").encode() for t in part.column("text").to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            found = stretches(b"".join(texts), ends)
            row = np.searchsorted(ends, found["place"], "right")
            starts = found["place"] - (ends - [len(t) for t in texts])[row]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(pa.array(row)), pa.array(found["gram"].view(np.int64)),
                 pa.array(found["content"].view(np.int64)), pa.array(starts), pa.array(found["strings"])],
                ["doc", "gram", "content", "start", "strings"],
            )

    return docs.select("doc", "text").mapInArrow(
        file, "doc long, gram long, content long, start long, strings long"
    )


def suffix_array(data: np.ndarray, room: np.ndarray) -> np.ndarray:
    """All suffixes in order, equal ones by place.

    `room` is the number of bytes from each place to the end of its stretch, where suffixes end.
    Larsson-Sadakane refinement: sorted by the first h bytes, suffixes are sorted by 2h through the
    ranks of the suffixes h further on, and only groups that are not yet single are touched.
    """
    size = len(data)
    rank = np.unique(data, return_inverse=True)[1].astype(np.int64) + 1
    order = np.argsort(rank, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(rank[order]) != 0))
    rank[order] = np.repeat(starts, np.diff(np.append(starts, size))) + 1
    known = 1
    while known < room.max():
        sorted_ranks = rank[order]
        alone = np.append(True, np.diff(sorted_ranks) != 0) & np.append(np.diff(sorted_ranks) != 0, True)
        at = np.flatnonzero(~alone)
        if not len(at):
            break
        open_ = order[at]
        further = np.where(room[open_] > known, rank[np.minimum(open_ + known, size - 1)], 0)
        # Ranks of a group lie between its first place and its end, so one number holds both.
        key = sorted_ranks[at] * np.int64(size + 1) + further
        by = np.argsort(key, kind="stable")
        order[at], key = open_[by], key[by]
        new = np.append(True, np.diff(key) != 0)
        rank[order[at]] = at[np.flatnonzero(new)][np.cumsum(new) - 1] + 1
        known *= 2
    return order


def common_prefixes(data: np.ndarray, room: np.ndarray, order: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in order, up to LENGTH.

    Kasai's rule: going one place on in the text, the common prefix shrinks by one at most. All
    stretches, beginning at `firsts`, are walked side by side.
    """
    size = len(data)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(size, np.int64)
    at, length = firsts.copy(), np.zeros(len(firsts), np.int64)
    while len(at):
        other = before[at]
        most = np.where(other < 0, 0, np.minimum(np.minimum(room[at], room[other]), LENGTH))
        length = np.minimum(np.maximum(length - 1, 0), most)
        growing = np.flatnonzero(length < most)
        while len(growing):
            same = data[at[growing] + length[growing]] == data[other[growing] + length[growing]]
            growing = growing[same]
            length[growing] += 1
            growing = growing[length[growing] < most[growing]]
        shared[at] = length
        going = room[at] > 1
        at, length = at[going] + 1, length[going]
    return shared


def repeated_strings(
    texts: list[bytes], keep_first: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For stretches put together: which places start a string that another place starts too.

    With `keep_first`, the first place of a string is not among them. Also gives the first place of
    each stretch, and for every string and short suffix the first place that starts it.
    """
    sizes = np.array([len(t) for t in texts])
    firsts = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    room = np.repeat(firsts + sizes, sizes) - np.arange(len(data))
    order = suffix_array(data, room)
    shared = common_prefixes(data, room, order, firsts)[order] >= LENGTH
    starts = np.flatnonzero(~shared)  # of the groups of suffixes that begin with the same string
    one = np.minimum.reduceat(order, starts) if len(order) else order
    twice = np.zeros(len(data), bool)
    twice[order[shared]] = True
    twice[order[np.flatnonzero(shared) - 1]] = True
    if keep_first:
        twice[one] = False
    return twice, firsts, one


def spans(docs: np.ndarray, places: np.ndarray, starts: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    """Runs of repeated strings as byte ranges of their documents.

    Each stretch i of a document docs[i] begins at byte starts[i] there and at places[i] of `twice`.
    """
    at = np.flatnonzero(twice)
    stretch = np.searchsorted(places, at, "right") - 1
    cut = np.append(True, (np.diff(at) != 1) | (np.diff(stretch) != 0))[: len(at)]
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    owner = stretch[first]
    begin = starts[owner] + at[first] - places[owner]
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[owner]), pa.array(begin), pa.array(begin + at[last] - at[first] + LENGTH)],
        ["doc", "start", "stop"],
    )


def differing_spans(docs: DataFrame, differing: DataFrame, keep_first: bool = False) -> DataFrame:
    """Repeats among stretches that share a gram but not all bytes.

    `differing` holds one row (doc, gram, start, strings) for each different stretch.
    """
    sizes = differing.groupBy("gram").agg(
        F.ceil(F.sum(F.col("strings") + LENGTH) / SHARD_BYTES).alias("shards")
    )
    asked = differing.join(sizes, "gram").groupBy("doc").agg(
        F.collect_list(F.struct("gram", "shards", "start", "strings")).alias("asked")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            columns = [part.column(c).to_pylist() for c in ("doc", "text", "asked")]
            for doc, text, wanted in zip(*columns, strict=True):
                data = text.encode()
                for w in wanted:
                    end = w["start"] + w["strings"] + LENGTH - 1
                    shard = doc % w["shards"]
                    rows.append((w["gram"], shard, w["shards"] > 1, doc, w["start"], data[w["start"] : end]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names
            )

    names = ["gram", "shard", "split", "doc", "start", "bytes"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
    texts = docs.join(asked, "doc").select("doc", "text", "asked").mapInArrow(
        cut, "gram long, shard long, split boolean, doc long, start long, bytes binary"
    )
    sharded = texts.repartition("gram", "shard").sortWithinPartitions("gram", "shard", "doc", "start")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in slices(batches, "bytes"):
            for row in zip(*(batch.column(n).to_pylist() for n in names), strict=True):
                if size > SHARD_BYTES and row[:2] != held[-1][:2]:
                    yield from found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield from found(held)

    def found(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if keep_first:  # by gram, document and place, with repeated rows as one
            rows = [r for _, r in sorted({(r[0], r[3], r[4]): r for r in rows}.items())]
        texts = [r[5] for r in rows]
        twice, places, one = repeated_strings(texts, keep_first)
        owners, starts = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
        within = spans(owners, places, starts, twice)
        nothing = pa.nulls(len(within), pa.int64())
        yield pa.RecordBatch.from_arrays([*within.columns, nothing, nothing], columns)
        if any(r[2] for r in rows):  # one of each string of a split gram goes on to the merge
            row = np.searchsorted(places, one, "right") - 1
            step = one - places[row]
            valid = np.array([r[2] * (len(r[5]) - LENGTH + 1) for r in rows])
            one, row, step = (x[step < valid[row]] for x in (one, row, step))
            grams, begin = gram_hashes(b"".join(texts)), starts[row] + step
            strings = [string_hashes(grams, one, salt).view(np.int64) for salt in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (owners[row], begin, begin + LENGTH, *strings)], columns
            )

    columns = ["doc", "start", "stop", "string", "check"]
    compared = checkpointed(sharded.mapInArrow(compare, SPAN + ", string long, check long"))
    apart = compared.where("string is not null").repartition("string")
    merged = apart.mapInArrow(partial(merge_shards, keep_first=keep_first), SPAN)
    return compared.where("string is null").select("doc", "start", "stop").union(merged)


def merge_shards(batches: Iterator[pa.RecordBatch], keep_first: bool = False) -> Iterator[pa.RecordBatch]:
    """Strings that several shards hold. Each shard names a string once, where it stands first.

    With `keep_first`, the first of these places is left out.
    """
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    rows = pa.Table.from_batches(parts)
    strings = mixed(rows["string"].to_numpy().view(np.uint64)) + rows["check"].to_numpy().view(np.uint64)
    if keep_first:
        order = np.lexsort((rows["start"].to_numpy(), rows["doc"].to_numpy(), strings))
        again = np.zeros(len(strings), bool)
        again[order[1:]] = strings[order[1:]] == strings[order[:-1]]
    else:
        order = np.sort(strings)
        again = np.searchsorted(order, strings, "right") - np.searchsorted(order, strings, "left") > 1
    yield from rows.filter(pa.array(again)).select(["doc", "start", "stop"]).to_batches()


def repeated_spans(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """Byte ranges (doc, start, stop) that strings found elsewhere too cover; they may overlap.

    `docs` has doc, a number that rows share only if their texts are equal, and text. With
    `keep_first`, a string counts only where it stood before, by doc and then by place: of
    the places of a passage, the first is left out.
    """
    grams = filed_stretches(docs).groupBy("gram").agg(
        F.count("*").alias("found"), F.min("content").alias("low"), F.max("content").alias("high"),
        *([F.min(F.struct("doc", "start")).alias("first")] if keep_first else []),
    )
    again = checkpointed(
        grams.where("found > 1").select(
            "gram", (F.col("low") != F.col("high")).alias("differ"), *(["first"] if keep_first else [])
        )
    )  # read back, so that the join below is free to split a common gram
    filed = checkpointed(filed_stretches(docs).join(again, "gram"))
    differing = filed.where("differ")
    kinds = checkpointed(
        differing.groupBy("gram", "content").agg(
            F.count("*").alias("found"), F.min(F.struct("doc", "start", "strings")).alias("one")
        )
    )
    equal = differing.drop("first").join(
        kinds.where("found > 1").select("gram", "content", F.col("one").alias("first")), ["gram", "content"]
    )
    whole = filed.where("not differ")
    if keep_first:
        later = F.struct("doc", "start") > F.struct("first.doc", "first.start")
        equal, whole = equal.where(later), whole.where(later)
    stop = (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("stop")
    whole = whole.select("doc", "start", stop).union(equal.select("doc", "start", stop))
    return whole.union(differing_spans(docs, kinds.select("gram", "one.*"), keep_first))


def remove_repeats(docs: DataFrame, whole_characters: bool = False, keep_first: bool = False) -> DataFrame:
    """Each row of `docs` (doc_id, text) without the bytes that repeat anywhere in the corpus.

    Texts count as UTF-8. A byte is removed if it lies in a string of `LENGTH` bytes that also
    starts at another place, in the same text or another one; all such places lose it. With
    `keep_first`, one of them keeps it, so that a passage stays in the corpus once; repeated rows
    then count as one text. Returns
    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the remaining bytes put
    together. A cut may fall inside a character; with `whole_characters`, `kept` then leaves out the
    rest of that character too. A null text is empty. A repeated row
    repeats all its strings, so texts of at least `LENGTH` bytes in repeated rows are emptied.
    Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn(
        "doc", F.xxhash64("doc_id", "text")
    )
    found = repeated_spans(named, keep_first).groupBy("doc").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text, cuts in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                data, kept, end, removed, runs = text.encode(), [], 0, 0, 0
                for start, stop in sorted((c["start"], c["stop"]) for c in cuts or ()):
                    if start > end or not runs:
                        kept.append(data[end:start])
                        runs += 1
                    removed += max(stop - max(start, end), 0)
                    end = max(end, stop)
                kept.append(data[end:])
                if whole_characters:
                    kept = [k.decode(errors="ignore").encode() for k in kept]
                rows.append((len(data), removed, runs, b"".join(kept)))
            n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_bytes), pa.array(n_removed), pa.array(n_spans),
                 pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return named.join(found, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remove_repeats(read_texts(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
