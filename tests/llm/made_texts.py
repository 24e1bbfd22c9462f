"""Sentences made up for the tests."""

from __future__ import annotations

import random

WORDS = "river stone lamp quiet garden window paper north silver morning cloud road bread letter hill".split()


def prose(seed: int, words: int = 60) -> str:
    dice = random.Random(seed)
    made = ["".join(dice.sample(WORDS, 2)) if dice.random() < 0.5 else dice.choice(WORDS) for _ in range(words)]
    return ". ".join(" ".join(made[i : i + 9]).capitalize() for i in range(0, words, 9)) + "."
