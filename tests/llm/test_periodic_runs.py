"""Periodic runs against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

import pytest

from binwatch.llm.periodic_runs import find_runs, periodic_runs, run_digests, word_numbers

from .made_texts import prose


def runs_by_trial(words: list) -> list[tuple]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[q:] == stretch[:-q] for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(dice: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < 50:
        block = [dice.choice("ab" if dice.random() < 0.7 else "abcd") for _ in range(dice.randint(1, 6))]
        words += block * dice.randint(1, 6)
    return words


def test_runs_equal_those_found_by_trial():
    dice = random.Random(11)
    for _ in range(800):
        words = repetitive(dice)
        assert find_runs(word_numbers([w.encode() for w in words])) == runs_by_trial(words), words


@pytest.mark.parametrize("words", [["x"] * 60_000, (["a"] * 7 + ["b"]) * 8_000])
def test_long_texts_of_few_words(words):
    found = find_runs(word_numbers([w.encode() for w in words]))
    assert len(found) == (1 if words[-1] == "x" else 8_001)


def test_texts_and_digests(spark, odd_docs, odd_texts):
    planted = [(100, "so it goes " * 5 + "on"), (101, "a\x0bb a b\ta b a b a b c")]
    rows = odd_docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string"))
    found = {(r.doc_id, r.collapsed): r for r in periodic_runs(rows).collect()}
    assert found[100, "so it goes on"].runs == [(0, 15, 3)]
    assert found[100, "so it goes on"].strongest.asDict() == {"start": 0, "length": 15, "period": 3}
    assert found[101, "a b a b a b a b a b c"].runs == []
    assert found[5, ""].n_words == found[6, ""].n_words == found[7, ""].n_words == 0
    digests = run_digests(periodic_runs(rows)).collect()
    assert len(digests) == len(odd_texts) + 2
    by_id = {r.doc_id: r for r in digests}
    assert by_id[100].runs_sha256 == hashlib.sha256(b"0,15,3\n").hexdigest()
    assert by_id[100].exponent_milli == 5000
    assert by_id[13].exponent_milli == 40_000  # the odd text of 40 equal lines
    assert by_id[5].start is None and by_id[5].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert by_id[14].collapsed_sha256 == hashlib.sha256(" ".join(prose(3, 4000).split()).encode()).hexdigest()


def test_no_rows(no_docs):
    assert periodic_runs(no_docs).count() == 0
