"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that no neighbouring
word extends. Its first two copies begin suffixes that agree for longer than any suffix between
them does. So suffixes are united into classes from the longest common beginning to the shortest;
two positions that become neighbours in a class, no further apart than they agree, seed a run.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwatch.llm.batches import slices

LEAST_WORDS = 6
LEAST_COPIES = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for every word; equal words have equal numbers."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def repeats_window(numbers: np.ndarray, width: int) -> bool:
    """Whether some window of `width` words may occur twice; never False if one does."""
    if len(numbers) <= width:
        return False
    mixed = np.zeros(len(numbers) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed + numbers[k : k + len(mixed)].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many words each shares with the one before it (first: 0).

    Ranks by the first 1, 2, 4, ... words are kept; two suffixes are then compared in as many steps.
    """
    n, width = len(numbers), 1
    ranks = [numbers]
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = ranks[-1][width:] + 1
        keys = ranks[-1] * (n + 1) + after
        order = np.argsort(keys, kind="stable")
        placed = keys[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(placed[1:] != placed[:-1])))
        if rank[order[-1]] == n - 1:
            break
        ranks.append(rank)
        width *= 2
    before, this = order[:-1], order[1:]
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = before + shared, this + shared
        inside = np.flatnonzero(np.maximum(a, b) < n)
        equal = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        shared[equal] += 1 << level
    return order, np.concatenate(([0], shared))


def new_neighbours(order: np.ndarray, shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Positions i < j that become neighbours in a class, and the words their suffixes share.

    Classes are united by decreasing number of shared words, down to `least`. Each holds its
    positions in order; the smaller of two moves into the larger.
    """
    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    classes: dict[int, list[int]] = {}
    for a, b, common in zip(order[links - 1].tolist(), order[links].tolist(), shared[links].tolist(), strict=True):
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        places = [bisect_left(large, x) for x in small]
        for k, (x, at) in enumerate(zip(small, places, strict=True)):
            if at and (k == 0 or places[k - 1] != at):
                yield large[at - 1], x, common
            if at < len(large) and (k + 1 == len(small) or places[k + 1] != at):
                yield x, large[at], common
        for x in small:
            classes[x] = large
        if 16 * len(small) < len(large):
            for x, at in zip(reversed(small), reversed(places), strict=True):
                large.insert(at, x)
        else:
            large += small
            large.sort()  # two ordered stretches, which sorting merges in one pass


def find_runs(numbers: np.ndarray, least_words: int = LEAST_WORDS, copies: int = LEAST_COPIES) -> list[tuple]:
    """(start, length, period) of every run of at least `least_words` words and `copies` periods.

    `copies` must be 3 or more: then neighbours that agree long enough are one smallest period apart.
    """
    # A run shares all but one period with its own suffix one period later.
    least = max(1, -(-least_words * (copies - 1) // copies))
    if not repeats_window(numbers, least):
        return []
    found = set()
    for i, j, common in new_neighbours(*suffixes(numbers), least):
        period = j - i
        begins = i == 0 or numbers[i - 1] != numbers[j - 1]
        if begins and period + common >= max(least_words, copies * period):
            found.add((i, period + common, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple]) -> bytes:
    """The words outside runs and in the first period of each, joined by one space."""
    if not runs:
        return b" ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
    return b" ".join([words[i] for i in kept.tolist()])


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, copies: int = LEAST_COPIES) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its runs, and its text with each run cut to one period.

    Returns doc_id, n_words, runs (start, length, period; by start, then period), strongest (the run
    of greatest length in periods; of equals the first, then the shorter period) and collapsed.
    Words are separated by ASCII white space. A null or empty text has no words, no runs and an
    empty collapsed text. Repeated rows keep a row each, other columns are ignored, an empty table
    gives no rows. A long text is handled whole, in memory proportional to its words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text in part.column("text").to_pylist():
                words = (text or "").encode().split()
                runs = find_runs(word_numbers(words), least_words, copies)
                best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
                rows.append((len(words), runs, best, without_repeats(words, runs).decode()))
            counts, runs, best, texts = zip(*rows, strict=True)
            named = [[dict(zip(RUN.names, r, strict=True)) for r in of_text] for of_text in runs]
            strongest = [b and dict(zip(RUN.names, b, strict=True)) for b in best]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(named, pa.list_(RUN)),
                 pa.array(strongest, RUN), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "runs", "strongest", "collapsed"],
            )

    run = "struct<start:long,length:long,period:long>"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        scan, f"doc_id long, n_words long, runs array<{run}>, strongest {run}, collapsed string"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Columns to compare results of `periodic_runs` by, with its lists and texts as SHA-256."""
    best, line = F.col("strongest"), lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )
