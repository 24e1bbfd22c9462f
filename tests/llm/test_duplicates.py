"""Near duplicates, repeated passages and fingerprints against brute force on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from binwatch.llm import near_duplicates as near, repeats
from binwatch.llm.components import connected_components
from binwatch.llm.fingerprints import edited, fingerprints_with_edits, fingerprints_within, with_near_documents
from binwatch.llm.near_duplicates import DEPTH, HASHES, LIKELY, TREES, likely_links, near_duplicates

from .made_texts import prose


def smallest_reachable(nodes, links) -> dict:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_connected_components(spark):
    dice = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100 + dice.randrange(60), 100 + dice.randrange(60)) for _ in range(35)]
    links += [(500, 500 + i) for i in range(1, 30)] + [(7, 7), (1, 0)]
    expected = smallest_reachable({x for a, b in links if a != b for x in (a, b)}, [x for x in links if x[0] != x[1]])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == expected
    assert len(got) == len(expected)


def word_sets(texts):
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield frozenset(tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def test_near_duplicates_equal_brute_force(spark):
    """Chains of copies with more and more words changed, so that many pairs are near the bound."""
    dice, rows = random.Random(5), []
    for family in range(12):
        words = prose(100 + family, 90).split()
        for _ in range(8):
            for _ in range(dice.randint(0, 3)):
                words[dice.randrange(len(words))] = dice.choice(("changed", "other", "new"))
            rows.append((len(rows) * 7 % 997, " ".join(words)))
    rows += [(2000, None), (2001, ""), (2002, "a b"), (2003, "A  b\n"), (2004, "a b c")]
    assert_equal_to_brute_force(spark, rows)


def assert_equal_to_brute_force(spark, rows):
    sets = dict(zip([i for i, _ in rows], word_sets([t for _, t in rows]), strict=True))
    ids = sorted(sets)
    links = [
        (a, b) for a in ids for b in ids
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(ids, links)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in ids
    }


def template_pairs(pairs: int, shared: int = 1) -> list[tuple[int, str]]:
    """Made-up pairs from one template: 82% alike, and 77% alike with all others.

    The texts of a pair share one word of their own, or more, which makes them less like the others.
    """
    dice, rows = random.Random(1), []
    for _ in range(pairs):
        places = dice.sample(range(4, 244, 4), shared + 6)
        common, places = places[:shared], places[shared:]
        for own in (places[:3], places[3:]):
            words = [f"t{i}" for i in range(250)]
            for at in common:
                words[at] = f"pair{len(rows) // 2}"
            for at in own:
                words[at] = f"text{len(rows)}"
            rows.append((len(rows), " ".join(words)))
    return rows


def test_near_duplicates_among_texts_just_under_the_bound(spark):
    assert_equal_to_brute_force(spark, template_pairs(60))


def test_large_regions_lose_no_link(spark, monkeypatch):
    """Also with trees that join regions as a whole, blocks of a few texts and repeated rows."""
    monkeypatch.setattr(near, "BLOCK_ELEMENTS", 2000)
    monkeypatch.setattr(near, "MOST_NODES", 20)
    monkeypatch.setattr(near, "FEW_NODES", 4)
    rows = template_pairs(60)
    for family in range(6):
        words = prose(400 + family, 60).split()
        for _ in range(12):
            words[random.Random(len(rows)).randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(words)))
    assert_equal_to_brute_force(spark, rows + rows[::9])


def test_a_template_is_taken_apart(spark, monkeypatch):
    """Only the texts of a pair stay together, however many follow the template."""
    monkeypatch.setattr(near, "BLOCK_ELEMENTS", 2000)
    rows = template_pairs(40, shared=12)
    texts = spark.createDataFrame(rows, "row long, text string")
    nodes = [(near.node_of(e), r, len(e)) for r, t in rows for e in [near.shingles(t)]]
    known = spark.createDataFrame(nodes, "node long, row long, n_shingles long")
    whole = known.select("node", F.lit(0).cast("long").alias("component"))
    parts = near.split_regions(texts, known, whole, 80, 4).join(known, "node").collect()
    groups = {}
    for r in parts:
        groups.setdefault(r.component, set()).add(r.row)
    assert sorted(map(sorted, groups.values())) == [[i, i + 1] for i in range(0, 80, 2)]


def test_chance_to_miss_a_pair_at_the_bound():
    low = sum(math.comb(HASHES, k) * 0.8**k * 0.2 ** (HASHES - k) for k in range(math.ceil(LIKELY * HASHES)))
    assert low + (1 - 0.8**DEPTH) ** TREES < 1.1e-5


def test_a_likely_pair_meets_in_a_large_bucket(spark):
    """Made-up signatures that agree in the first band only; the first and the last node are alike."""
    dice = np.random.default_rng(2)
    values = dice.integers(1, 1 << 32, (3000, HASHES), np.uint64).astype(">u4")
    values[:, :3] = 7
    values[0, 3], values[-1, 3] = 0, (1 << 32) - 1
    marks = dice.integers(0, 256, (3000, HASHES), np.uint8)
    marks[-1] = marks[0]
    rows = [(i, bytearray(v.tobytes()), bytearray(m.tobytes())) for i, (v, m) in enumerate(zip(values, marks, strict=True))]
    nodes = spark.createDataFrame(rows, "node long, signature binary, marks binary")
    assert [sorted(r) for r in likely_links(nodes).collect()] == [[0, 2999]]


def test_near_duplicates_of_odd_rows(odd_docs, no_docs, odd_texts):
    rows = near_duplicates(odd_docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in odd_texts)
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[5] == 5 and groups[6] == 6 and groups[7] == 7
    assert groups[9] == groups[-3] == -3
    assert near_duplicates(no_docs).count() == 0


def test_near_duplicates_of_rows_without_an_id(spark):
    copy = prose(1, 120)
    rows = [(None, copy), (None, copy), (8, copy + " More."), (None, prose(2)), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id, r.kept) for r in got))) == sorted(map(str, [
        (None, 8, False), (None, 8, False), (8, 8, True), (None, None, True), (None, None, True),
    ]))


def cut_by_hand(texts: list[str | None]) -> list[tuple]:
    data, size = [(t or "").encode() for t in texts], repeats.LENGTH
    found = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    out = []
    for text in data:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - size + 1):
            if found[text[i : i + size]] > 1:
                gone[i : i + size] = True
        runs = int((gone[:-1] & ~gone[1:]).sum())
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])
        out.append((len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def sharing_passages() -> list[tuple[int, str]]:
    """Texts that share passages just over and under the length, at every kind of place."""
    dice, passage, rows = random.Random(6), prose(77, 200), []
    for i in range(40):
        start, size = dice.randrange(500), dice.choice((150, 199, 200, 201, 260, 700))
        inner = passage[start : start + size]
        rows.append((100 + i, prose(200 + i, dice.randint(0, 60)) + inner + prose(300 + i, dice.randint(0, 60))))
    return [*rows, (300, "ab" * 150)]


@pytest.mark.parametrize("shard_bytes", [repeats.SHARD_BYTES, 2000])
def test_one_place_of_each_passage_is_kept(spark, odd_texts, monkeypatch, shard_bytes):
    """What goes stood before, in the order of the numbers that texts are given."""
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    table = spark.createDataFrame(odd_texts + sharing_passages(), "doc_id long, text string")
    number = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    seen, expected = set(), {}
    for _, doc_id, text in sorted(table.select(number, "doc_id", F.coalesce("text", F.lit(""))).distinct().collect()):
        data, size = text.encode(), repeats.LENGTH
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if data[i : i + size] in seen:
                gone[i : i + size] = True
            seen.add(data[i : i + size])
        expected.setdefault(doc_id, set()).add(bytes(np.frombuffer(data, np.uint8)[~gone]))
    cut = repeats.remove_repeats(table, keep_first=True).collect()
    assert len(cut) == table.count() and all(bytes(r.kept) in expected[r.doc_id] for r in cut)
    assert sum(r.n_removed for r in cut) > 5000


@pytest.mark.parametrize("shard_bytes", [repeats.SHARD_BYTES, 2000])
def test_repeats_equal_brute_force(spark, odd_texts, monkeypatch, shard_bytes):
    """Also over many shards."""
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    rows = odd_texts + sharing_passages()
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in cut)
    expected = cut_by_hand([t for _, t in rows])
    assert got == sorted((i, *e) for (i, _), e in zip(rows, expected, strict=True))


def test_repeats_of_an_empty_table(no_docs):
    assert repeats.remove_repeats(no_docs).count() == 0


def test_fingerprints_follow_the_next_document(odd_docs, no_docs, odd_texts):
    rows = fingerprints_with_edits(odd_docs).collect()
    order = sorted(odd_texts, key=lambda x: (-x[0], x[1] or ""))
    texts = [t or "" for _, t in order]
    expected = sorted(
        (i, len(a), hashlib.sha256(edited(a, b).encode()).hexdigest())
        for (i, _), a, b in zip(order, texts, [*texts[1:], texts[0]], strict=True)
    )
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == expected
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)
    assert len({r.fingerprint for r in rows if r.doc_id in (5, 6, 7)}) == 1
    assert fingerprints_with_edits(no_docs).count() == 0


def test_fingerprints_of_rows_without_an_id(spark):
    order = [(9, prose(1)), (-4, prose(2)), *((None, t) for t in sorted([prose(3), prose(4)]))]
    rows = fingerprints_with_edits(spark.createDataFrame(order[::-1], "doc_id long, text string")).collect()
    expected = [
        (i, hashlib.sha256(edited(a, b).encode()).hexdigest())
        for (i, a), (_, b) in zip(order, order[1:] + order[:1], strict=True)
    ]
    assert sorted(((r.doc_id, r.edited_sha256) for r in rows), key=str) == sorted(expected, key=str)


def test_edits_stay_nearer_than_other_texts(spark):
    rows = fingerprints_with_edits(spark.createDataFrame([(i, prose(i, 300)) for i in range(60)], "doc_id long, text string"))
    assert rows.where("near_edited <= near_next").count() == 0


def test_search_finds_all_fingerprints_within_the_radius(spark):
    dice, known = random.Random(8), []
    for _ in range(20):
        base = dice.getrandbits(256)
        for _ in range(10):
            flipped = base
            for bit in dice.sample(range(256), dice.randint(0, 12)):
                flipped ^= 1 << bit
            known.append((len(known), f"{flipped:064x}"))
    table = spark.createDataFrame(known, "doc_id long, fingerprint string")
    got = {tuple(r) for r in fingerprints_within(table.where("doc_id % 5 = 0"), table, radius=7).collect()}
    expected = {
        (a, b, d) for a, x in known if a % 5 == 0 for b, y in known
        if (d := (int(x, 16) ^ int(y, 16)).bit_count()) <= 7
    }
    assert got == expected


def test_near_documents_are_counted_for_the_rows_asked_about(spark):
    dice, rows = random.Random(9), [(None, "0" * 64), (100, "0" * 64)]
    for i in range(200):
        flipped = sum(1 << b for b in dice.sample(range(256), dice.randint(0, 9))) ^ (i % 3 << 200)
        rows += [(i, f"{flipped:064x}")] * (1 + (i % 7 == 0))  # some rows are repeated
    table = spark.createDataFrame(rows, "doc_id long, fingerprint string")
    got = Counter(map(tuple, with_near_documents(table, F.col("doc_id") % 10 == 0).collect()))
    assert got == Counter(
        (i, x, sum((int(x, 16) ^ int(y, 16)).bit_count() <= 7 for _, y in rows) - 1 if i is not None and i % 10 == 0 else None)
        for i, x in rows
    )
