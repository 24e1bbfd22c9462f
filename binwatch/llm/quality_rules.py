"""Quality rules combined by weak supervision.

Simple rules over counts of a text vote for good or poor, or abstain. No rule is trusted by
itself: expectation-maximisation estimates, from how the rules agree over the whole corpus,
how often each votes either way on good and on poor texts, and with that the probability
that a text is good given all its votes. Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binwatch.llm.batches import read_texts
from binwatch.sources.tables import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5


def let(value: Column, use) -> Column:
    """`use(value)` with `value` computed once, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window of five words found twice or more in `words`."""
    last = F.size(words) - WINDOW

    def marked(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))),
        )
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    def covered(windows: Column) -> Column:
        """Words in repeated windows: sort to bring equal ones together, then add up the gaps."""
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            again = F.filter(
                s,
                lambda x, k: (x["h"] == F.get(s, k + 1)["h"]).eqNullSafe(F.lit(True))
                | (x["h"] == F.get(s, k - 1)["h"]).eqNullSafe(F.lit(True)),
            )
            return F.array_sort(F.transform(again, lambda x: x["i"]))

        def words_under(at: Column) -> Column:
            gaps = F.transform(
                at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))
            )
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return let(let(placed, places), words_under)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(last < 1, 0).otherwise(let(hashes, marked))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts that the rules look at, for every row of `docs` (doc_id, text).

    Words are runs of characters other than ASCII white space; word_chars their code points;
    n_symbols the characters of `#*$%&|<>`; n_dup_lines the lines with a word that equal an
    earlier line; n_repeat_words the words in five-word windows found twice or more; n_shouted,
    n_exclaimed and n_ends the capital letters A-Z, exclamation marks and marks that end a
    sentence; n_kinds the different words. A null text has no words, like an empty one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"),
        F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)).alias("words"),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    joined = F.array_join("words", "")
    found = words.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.length(joined).alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_shouted"),
        F.length(F.regexp_replace("text", "[^!]+", "")).alias("n_exclaimed"),
        F.length(F.regexp_replace("text", "[^.?!]+", "")).alias("n_ends"),
        F.size(F.array_distinct("words")).alias("n_kinds"),
    )
    return found.select("doc_id", *(F.col(c).cast("long") for c in found.columns[1:]))


@dataclass(frozen=True)
class Rule:
    """Votes poor where `poor` holds, otherwise good where `good` holds, and else abstains."""

    name: str
    poor: str = "false"
    good: str = "false"


RULES = (
    Rule("symbol_share", poor="n_symbols > 0.05 * word_chars"),
    Rule("symbols_per_word", poor="n_symbols > 0.3 * n_words"),
    Rule("shouting", poor="n_shouted > 0.3 * word_chars"),
    Rule("exclamations", poor="n_exclaimed > 0.2 * n_words"),
    Rule("repeated_windows", poor="n_repeat_words > 0.12 * n_words"),
    Rule("repeated_lines", poor="n_dup_lines > 3 and n_dup_lines > 0.02 * n_words"),
    Rule("few_words", poor="n_kinds < 0.3 * n_words and n_kinds < 3 * sqrt(n_words)"),
    Rule("sentences", good="n_ends between 0.03 * n_words and 0.4 * n_words"),
)
POOR, GOOD, NONE = range(3)


def cells(rules: tuple[Rule, ...]) -> Column:
    """A text's votes: for rule k the number 3k for poor, 3k + 1 for good, 3k + 2 for none."""
    return F.array(
        *(
            F.when(F.expr(rule.poor), 3 * k + POOR).when(F.expr(rule.good), 3 * k + GOOD)
            .otherwise(3 * k + NONE)
            for k, rule in enumerate(rules)
        )
    )


def probability(votes: Column, weights: Column) -> Column:
    """Probability that a text with these votes is good. The last weight belongs to no vote."""
    odds = F.aggregate(votes, F.element_at(weights, -1), lambda sum_, cell: sum_ + F.get(weights, cell))
    return 1 / (1 + F.exp(-odds))


#: Chances of a poor, a good and no vote on a poor and on a good text, before any are seen.
BELIEF = {"poor": (0.4, 0.2, 0.4), "good": (0.01, 0.5, 0.49)}


def learn_weights(counted: DataFrame, n_rules: int, rounds: int = 40, trust: float = 0.05) -> list[float]:
    """How much each vote speaks for a good text, as log odds; the last is for no votes at all.

    Expectation-maximisation runs as one expression over the distinct combinations of votes,
    of which there are at most 3**n_rules whatever the corpus. `BELIEF` counts like `trust` times
    the corpus; it settles which of the two kinds of text is the good one.
    """
    patterns = counted.groupBy("votes").agg(F.count("*").cast("double").alias("n"))
    table = patterns.agg(
        F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("patterns"), F.sum("n").alias("total")
    )
    start = [
        math.log(on_good / on_poor)
        for _ in range(n_rules)
        for on_poor, on_good in zip(BELIEF["poor"], BELIEF["good"], strict=True)
    ]

    def improved(weights: Column) -> Column:
        shared = F.transform(
            "patterns",
            lambda p: F.struct(
                p["votes"].alias("votes"), p["n"].alias("n"),
                (p["n"] * probability(p["votes"], weights)).alias("good"),
            ),
        )
        return let(shared, maximised)

    def maximised(shared: Column) -> Column:
        def held(kind: str, rows: Column) -> Column:
            part = (lambda p: p["good"]) if kind == "good" else (lambda p: p["n"] - p["good"])
            return F.aggregate(rows, F.lit(0.0), lambda sum_, p: sum_ + part(p))

        def chance(kind: str, rows: Column, cell: Column) -> Column:
            belief = F.get(F.array(*map(F.lit, BELIEF[kind])), cell % 3)
            prior = trust * F.col("total")
            return (held(kind, rows) + prior * belief) / (held(kind, shared) + prior)

        def weight(cell: Column) -> Column:
            voted = F.filter(shared, lambda p: F.array_contains(p["votes"], cell))
            return let(voted, lambda v: F.log(chance("good", v, cell) / chance("poor", v, cell)))

        prior = trust * F.col("total")
        odds = F.log((held("good", shared) + 9 * prior) / (held("poor", shared) + prior))
        every = F.sequence(F.lit(0), F.lit(3 * n_rules - 1))
        return F.concat(F.transform(every, weight), F.array(odds))

    first = F.array(*map(F.lit, [*start, math.log(9)]))
    learned = F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), first, lambda weights, _: improved(weights))
    found = table.where("total > 0").select(learned.alias("weights")).first()
    return list(found["weights"]) if found else [*start, math.log(9)]


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, least: float = 0.5) -> DataFrame:
    """Counts, votes and the verdict for every row of `docs` (doc_id, text).

    base_failed marks texts of fewer than 10 words and those with more than a fifth of their
    words in repeated windows. Others are kept if the probability of being good is at least
    `least`. Repeated rows keep a row each; other columns are ignored; an empty table gives none.

    The counts are written to the shared folder, so that the texts are read once.
    """
    counted = checkpointed(text_counts(docs).withColumn("votes", cells(rules)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    weights = F.array(*map(F.lit, learn_weights(counted, len(rules))))
    judged = counted.withColumns({"base_failed": failed, "quality": probability(F.col("votes"), weights)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge_quality(read_texts(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality",
    )
