"""Language identification by sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.llm.batches import slices
from binwatch.llm.ngrams import characters, hashed, remainder, spread_sample
from binwatch.sources.tables import table_path

BITS = 14
UNKNOWN = "und"


def term_counts(text: str) -> np.ndarray:
    """How often each bucket of 1- to 3-character n-grams occurs in the whole text."""
    symbols = characters(text)
    found = np.concatenate([hashed(symbols, size, BITS) for size in (1, 2, 3)])
    return np.bincount(found, minlength=1 << BITS)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # buckets x languages, mostly zeros
    bias: np.ndarray
    temperature: float

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = term_counts(text)
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / max(float(np.linalg.norm(values)), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        at, values = self.features(text)
        shares = softmax((values @ self.weights[at] + self.bias) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents in `docs`, and in how many of them each n-gram bucket occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(1 << BITS, np.int64), 0
        for part in slices(batches):
            for text in part.column("text").to_pylist():
                found += term_counts(text) > 0
                total += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *at.tolist()]), pa.array([total, *found[at].tolist()])], ["bucket", "docs"]
        )

    rows = docs.select("text").mapInArrow(count, "bucket long, docs long")
    sums = rows.groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()  # 2**BITS rows at most
    frequencies = np.zeros(1 << BITS, np.int64)
    known = sums[sums.bucket >= 0]
    frequencies[known.bucket.to_numpy()] = known.docs.to_numpy()
    return int(sums.loc[sums.bucket < 0, "docs"].sum()), frequencies


def follow_the_leader(
    model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int,
    rate: float = 4.0, smooth: float = 1.0, l1: float = 2e-3, l2: float = 1e-4,
) -> None:
    """Fit weights by follow-the-regularised-leader with an elastic-net penalty.

    Each weight is the minimiser of all gradients seen so far plus the penalty, so weights
    without enough evidence stay exactly zero.
    """
    shape = model.weights.shape
    pull, squares = np.zeros(shape), np.zeros(shape)
    bias_squares = np.full(shape[1], 1e-6)

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) > l1, shrunk / ((smooth + np.sqrt(n)) / rate + l2), 0.0)

    for _ in range(passes):
        for at, values, label in rows:
            z, n = pull[at], squares[at]
            weights = solve(z, n)
            error = softmax(values @ weights + model.bias)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n + gradient**2
            pull[at] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * weights
            squares[at] = grown
            bias_squares += error**2
            model.bias -= 0.5 * error / np.sqrt(1 + bias_squares)
    model.weights[:] = solve(pull, squares)


def calibrate(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """Choose the temperature under which rows kept out of the fit are likeliest."""
    if not rows:
        return
    logits = np.array([values @ model.weights[at] + model.bias for at, values, _ in rows])
    labels = np.array([label for *_, label in rows])

    def loss(temperature: float) -> float:
        shares = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -float(np.log(np.maximum(shares, 1e-12)).mean())

    model.temperature = min(np.geomspace(0.05, 20, 121).tolist(), key=loss)


def fit_language_model(
    labelled: DataFrame, most_per_language: int = 1000, passes: int = 3, seed: int = 7
) -> LanguageModel:
    """Learn from `labelled` (doc_id, text, lang), whose texts and languages are not null.

    Document frequencies cover all of its rows. Weights are fitted on the driver from about
    `most_per_language` whole texts of each language, a fifth of which set the temperature.
    """
    total, frequencies = document_frequencies(labelled)
    sample: pd.DataFrame = (
        spread_sample(labelled, "lang", most_per_language).select("doc_id", "text", "lang").toPandas()
    )
    sample = sample.sort_values(["doc_id", "text"], ignore_index=True)
    languages = sorted(sample.lang.unique())
    model = LanguageModel(
        languages,
        np.log((1 + total) / (1 + frequencies)) + 1,
        np.zeros((1 << BITS, len(languages))),
        np.zeros(len(languages)),
        1.0,
    )
    rows = [
        (*model.features(text), languages.index(lang))
        for text, lang in zip(sample.text, sample.lang, strict=True)
    ]
    order = np.random.default_rng(seed).permutation(len(rows)).tolist()
    kept_out = len(rows) // 5
    follow_the_leader(model, [rows[i] for i in order[kept_out:]], passes)
    calibrate(model, [rows[i] for i in order[:kept_out]])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every row of `docs` (doc_id, text).

    A null text, or one without a letter, is `und` with score 0; so is every text if the model
    knows no language. Repeated rows keep a row each; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [model.predict(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from three of four folds of the labelled ones."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labelled = docs.where(remainder("doc_id", 4) != 2).dropna(subset=["text", "lang"])
    model = fit_language_model(labelled.select("doc_id", "text", "lang"))
    found = identify_languages(docs, model)
    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
