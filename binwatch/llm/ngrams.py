"""Hashed character n-grams of whole texts, and the bounded samples that classifiers learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odd multipliers, one for each place in an n-gram.
PLACES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


def characters(text: str) -> np.ndarray:
    """The text's code points in lower case, between two spaces."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)


def hashed(symbols: np.ndarray, size: int, bits: int) -> np.ndarray:
    """A bucket below 2**bits for each run of `size` symbols."""
    count = len(symbols) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint32)
    mixed = symbols[:count] * PLACES[0] + np.uint32(size)
    for place in range(1, size):
        mixed ^= mixed >> np.uint32(15)
        mixed += symbols[place : place + count] * PLACES[place]
    mixed *= PLACES[1]
    return mixed >> np.uint32(32 - bits)


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo `divisor`: a fixed split of the documents into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def spread_sample(rows: DataFrame, by: str, most: int) -> DataFrame:
    """About `most` rows for each value of `by`, spread over all rows by a hash of doc_id.

    Values with fewer rows give all of theirs. `by` is a label with few values.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(by).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(by) == F.lit(value), min(1.0, most / count)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    return rows.where(place < share)
