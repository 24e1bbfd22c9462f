"""Hard negatives against a sort of all rows for every anchor, and the tree against all distances."""

from __future__ import annotations

import numpy as np
import pytest

from binwatch.llm import hard_negatives as job
from binwatch.llm.split_tree import SplitTree, distances

SCHEMA = "vec_id long, embedding array<float>, label int, score string, leaf string"


def by_sorting(rows: list[tuple]) -> set[tuple]:
    usable = {i: (label, np.floor(256 * np.array(v, float))) for i, v, label in rows
              if label is not None and v is not None and None not in v and np.isfinite(v).all()}
    found = set()
    for anchor in [i for i in usable if i % 50 == 0]:
        label, query = usable[anchor]
        scores = {i: int(query[: len(v)] @ v[: len(query)]) for i, (_, v) in usable.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if usable[i][0] == label][:5]:
            fits = [i for i in order if usable[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:3], 1)}
    return found


def vectors(count: int, seed: int) -> list[tuple]:
    """Groups of near copies, exact copies that fill a third of the rows, and vectors without kin."""
    dice = np.random.default_rng(seed)
    centres, rows = dice.normal(size=(12, 8)), []
    for i in range(count):
        if i % 3 == 0:
            v = centres[0]
        else:
            v = centres[dice.integers(12)] + dice.normal(size=8) * dice.choice([0.02, 0.4, 2])
        rows.append((i * 5, np.float32(v / np.linalg.norm(v)).tolist(), int(dice.integers(4))))
    return rows


ODD = [  # made up: rows that take no part, other lengths, far too long vectors
    (10_000, None, 1), (10_050, [0.1] * 8, None), (10_100, [None] + [0.5] * 7, 1), (10_150, [float("nan")] * 8, 1),
    (10_200, [float("inf")] + [0.0] * 7, 2), (10_250, [0.5, -0.25], 1), (10_300, [0.0] * 8, 1), (10_350, [], 2),
]


@pytest.mark.parametrize("part_rows", [job.PART_ROWS, 40])
def test_negatives_equal_those_found_by_sorting(spark, monkeypatch, part_rows):
    monkeypatch.setattr(job, "PART_ROWS", part_rows)  # with 40, leaves and anchors are split
    monkeypatch.setattr(job, "SAMPLE_ROWS", 300)
    rows = vectors(900, 2) + ODD
    table = spark.createDataFrame([(*r, "clash", "clash") for r in [*rows, rows[0], (10_400, [1e30] * 8, 1)]], SCHEMA)
    got = [tuple(r) for r in job.hard_negatives(table).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == by_sorting(rows)


def test_few_or_no_rows(spark):
    assert job.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.6, 0.5], 2)]
    table = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    assert {tuple(r) for r in job.hard_negatives(table).collect()} == by_sorting(rows)


def test_tree_visits_every_leaf_with_a_score_in_the_window_and_leaves_others_out():
    dice = np.random.default_rng(5)
    centres = dice.integers(-200, 200, (20, 6))
    rows = (centres[dice.integers(20, size=4000)] + dice.integers(-6, 6, (4000, 6))).astype(float)
    tree = SplitTree(rows[:500], (rows * rows).sum(1).max())
    leaves = tree.place(rows)
    queries = rows[:40]
    scores = queries @ rows.T
    low = np.quantile(scores, [0.99, 0.5], axis=1).T
    high = np.stack([scores.max(1), low[:, 1] + 50], axis=1)
    seen = {(leaf, q) for leaf, found in tree.visits(queries, low, high) for q in found.tolist()}
    for q in range(40):
        inside = ((scores[q] >= low[q][:, None]) & (scores[q] <= high[q][:, None])).any(0)
        assert {(leaf, q) for leaf in set(leaves[inside].tolist())} <= seen
    assert len(seen) < 0.8 * 40 * tree.leaves
    assert np.allclose(distances(rows[:3], rows[:3]).diagonal(), 0, atol=1e-3)
