"""Small tables for the text jobs. Their sentences are made up for the tests."""

from __future__ import annotations

import os

import pytest

from .made_texts import prose

@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Nulls, empty and blank texts, repeated rows and ids, one long word, odd characters."""
    copy = prose(1, 120)
    return [
        (5, None), (6, ""), (7, " \n\t "), (8, copy), (8, copy), (8, prose(2)), (9, copy + " More."),
        (10, "x" * 5000), (11, "é́ Σίσυφος ﬁ \x1c\x1f  \U0001f600 <|endoftext|> it's"), (12, "one"),
        (13, "same line\n" * 40), (14, prose(3, 4000)), (-3, copy.upper()), (2**40, "1 2 3 4 5 6 7 8 9 10 11"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts among columns whose names the jobs use for their own."""
    names = ["n_tokens", "ids", "length", "component_id", "node", "range", "copy", "kept", "score", "doc", "lang"]
    rows = [(i, t, *["clash"] * len(names)) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]
