"""A text quality classifier: naive Bayes features under a linear support vector machine.

Every n-gram that occurs in a text is scaled by how much likelier it is in good texts than in
poor ones (its log-count ratio); a linear hinge-loss model over these values decides. N-grams
come from three views of a text: its characters, the kinds of its characters with runs
taken together (which sees layout and shouting whatever the words), and the distances at
which its words recur (which sees copied words and sentences).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.llm.batches import slices
from binwatch.llm.ngrams import characters, hashed, remainder, spread_sample
from binwatch.sources.tables import table_path

BITS = 15
#: Shares of all words, from which on a share is noted.
LEVELS = (0.02, 0.05, 0.1, 0.2, 0.4, 0.8)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For each code point up to U+FFFF a kind: small or capital letter, digit, space, or itself."""
    kinds = np.arange(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        c = chr(code)
        if c.isspace():
            kinds[code] = 1
        elif c.isalpha():
            kinds[code] = 3 if c.isupper() else 2
        elif c.isdigit():
            kinds[code] = 4
    return kinds


def kind_runs(text: str) -> np.ndarray:
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_kinds()[np.minimum(codes, 0xFFFF)]
    return kinds[np.append(True, kinds[1:] != kinds[:-1])]


def recurrences(text: str) -> list[int]:
    """Levels reached by the shares of words that repeat a passage or the word before them."""
    words = np.fromiter(map(hash, text.split()), np.int64)
    if len(words) < 4:
        return [0]
    order = np.argsort(words, kind="stable")
    back = np.zeros(len(words), np.int64)
    same = words[order[1:]] == words[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    copied = (back[3:] > 0) & (back[3:] == back[2:-1]) & (back[3:] == back[1:-2]) & (back[3:] == back[:-3])
    shares = copied.mean(), (back == 1).mean()
    return [
        0,
        *(100 * kind + level for kind, share in enumerate(shares, 1)
          for level, least in enumerate(LEVELS) if share >= least),
    ]


def indicators(text: str | None) -> np.ndarray:
    """The distinct n-gram buckets of a whole text, in order."""
    symbols, runs = characters(text or ""), kind_runs(text or "")
    found = [hashed(symbols, 3, BITS)]
    found += [hashed(runs + np.uint32(1 << 20), size, BITS) for size in (2, 3, 4)]
    found.append(hashed(np.array(recurrences(text or ""), np.uint32) + np.uint32(1 << 21), 1, BITS))
    return np.flatnonzero(np.bincount(np.concatenate(found), minlength=1 << BITS))


@dataclass
class QualityModel:
    weights: np.ndarray  # one for each bucket, the log-count ratio included
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, at: np.ndarray) -> float:
        return float(self.weights[at].sum() / np.sqrt(max(len(at), 1)) + self.bias)

    def score(self, text: str | None) -> float:
        """The probability of label 1."""
        return sigmoid(self.slope * self.margin(indicators(text)) + self.intercept)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -40, 40))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    counts = np.full((2, 1 << BITS), smooth)
    for at, label in zip(rows, labels.tolist(), strict=True):
        counts[label, at] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray,
    penalty: float = 1.0, passes: int = 12, seed: int = 7,
) -> QualityModel:
    """Minimise hinge loss plus half the squared norm, one row's dual variable at a time.

    Rows of the rarer label weigh more, so that both labels weigh the same together.
    """
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.maximum(np.bincount(labels, minlength=2) / len(labels), 1e-9)
    upper = penalty * 0.5 / share[labels]
    values = [ratios[at] / np.sqrt(max(len(at), 1)) for at in rows]
    norms = np.array([float(v @ v) + 1.0 for v in values])
    weights, bias, dual = np.zeros(1 << BITS), 0.0, np.zeros(len(rows))
    generator = np.random.default_rng(seed)
    for _ in range(passes):
        for i in generator.permutation(len(rows)).tolist():
            at, x = rows[i], values[i]
            slack = signs[i] * (float(weights[at] @ x) + bias) - 1
            changed = min(max(dual[i] - slack / norms[i], 0.0), upper[i])
            step = (changed - dual[i]) * signs[i]
            dual[i] = changed
            if step:
                weights[at] += step * x
                bias += step
    return QualityModel(weights * ratios, bias)


def calibrate(model: QualityModel, rows: list[np.ndarray], labels: np.ndarray) -> None:
    """Turn margins into probabilities by a logistic fit on rows kept out of the training."""
    margins = np.array([model.margin(at) for at in rows])
    table = np.column_stack([margins, np.ones(len(margins))])
    found = np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps, with a small pull to the start that keeps them finite
        shares = 1 / (1 + np.exp(-np.clip(table @ found, -40, 40)))
        slope = table.T @ (labels - shares) - 1e-2 * (found - [1.0, 0.0])
        curve = (table * (shares * (1 - shares))[:, None]).T @ table + 1e-2 * np.eye(2)
        found = found + np.clip(np.linalg.solve(curve, slope), -2, 2)
    model.slope, model.intercept = max(float(found[0]), 1e-3), float(found[1])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, most_per_label: int = 3000, seed: int = 7
) -> QualityModel:
    """Learn from `docs` (doc_id, text) what `labels` (doc_id, quality of 0 or 1) says of them.

    The model is fitted on the driver from about `most_per_label` whole texts of each label,
    spread over all labelled rows; a fifth of them calibrates the score. A null text counts as
    empty, and rows with another label or none are left out. With one label only, every score
    is that label's; with none it is 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = spread_sample(known, "quality", most_per_label)
    sample: pd.DataFrame = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "text", "quality"], ignore_index=True)
    marks = sample.quality.to_numpy(np.int64)
    if len(np.unique(marks)) < 2:
        sure = 40.0 * (2 * marks[0] - 1) if len(marks) else 0.0
        return QualityModel(np.zeros(1 << BITS), 0.0, intercept=sure)
    rows = [indicators(text) for text in sample.text]
    order = np.random.default_rng(seed).permutation(len(rows))
    out, fit = order[: len(rows) // 5], order[len(rows) // 5 :]
    if len(np.unique(marks[fit])) < 2:
        fit = order
    chosen = [rows[i] for i in fit]
    model = dual_coordinate_descent(chosen, marks[fit], log_count_ratios(chosen, marks[fit]))
    calibrate(model, [rows[i] for i in out], marks[out])
    # The sample holds both marks in equal parts where it can; the score is to hold for all rows.
    shares = known.groupBy("quality").count().toPandas().set_index("quality")["count"]
    taken = np.bincount(marks, minlength=2)
    model.intercept += float(np.log(shares[1] / shares[0]) - np.log(taken[1] / taken[0]))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, from 0 to 1, of every row of `docs` (doc_id, text).

    A null text scores like an empty one. Repeated rows keep a row each; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            scores = [model.score(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, score double")


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on the labelled documents, leaving out the fold kept for tests."""
    learned = labels.where(remainder("doc_id", 5) != 0).select("doc_id", "quality")
    return fit_quality_model(docs, learned)


def quality_scores_job(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """Quality scores of all documents; `predicted` is 1 from a score of `least` on."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = learn_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )
