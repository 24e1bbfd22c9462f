"""Quality rules and the two classifiers: exact counts, and accuracy on texts kept out of the fit."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from binwatch.llm.language import fit_language_model, identify_languages, identify_languages_job
from binwatch.llm.quality_model import fit_quality_model, quality_scores_job, score_quality
from binwatch.llm.quality_rules import judge_quality, text_counts

from .made_texts import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    )


def test_counts_equal_those_by_hand(spark, odd_docs, odd_texts):
    dice = random.Random(1)
    few = [(i, " ".join(dice.choice(("a", "b", "c|", "d\n")) for _ in range(dice.randint(0, 60)))) for i in range(100, 300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(few, "doc_id long, text string"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = sorted(map(tuple, text_counts(docs).select("doc_id", *names).collect()))
    assert got == sorted((i, *counted(t)) for i, t in [*odd_texts, *few])


def test_rules_find_poor_texts_without_labels(spark):
    good = [(i, prose(i, 80)) for i in range(170)]
    shouted = [(1000 + i, prose(i, 80).upper().replace(" ", "!! ")) for i in range(10)]
    littered = [(2000 + i, prose(i, 80).replace(" ", "%%% ")) for i in range(10)]
    copied = [(3000 + i, prose(i, 12) * 12) for i in range(10)]
    docs = spark.createDataFrame(good + shouted + littered + copied, "doc_id long, text string")
    kept = {r.doc_id for r in judge_quality(docs).where("kept").collect()}
    assert kept == {i for i, _ in good}


def test_rules_on_odd_rows(odd_docs, no_docs, odd_texts):
    rows = judge_quality(odd_docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(i for i, _ in odd_texts)
    assert all(r.kept is False for r in rows if r.n_words < 10)
    assert judge_quality(no_docs).count() == 0


def test_languages_of_documents_kept_out(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = identify_languages_job(spark, tables).where("held_out")
    known = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("doc_id", "lang")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_language_of_odd_rows(spark, odd_docs, no_docs, odd_texts):
    table = [(i, prose(i, 40), "en") for i in range(30)] + [(100 + i, "ж" + prose(i, 40)[::-1], "xx") for i in range(30)]
    model = fit_language_model(spark.createDataFrame(table, "doc_id long, text string, lang string"))
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(odd_texts)
    assert {r.lang_pred for r in rows if r.doc_id in (5, 6, 7, 2**40)} == {"und"}
    assert {r.lang_pred for r in rows} <= {"en", "xx", "und"}
    assert (model.weights == 0).mean() > 0.5
    nothing = fit_language_model(no_docs.select("doc_id", "text", "lang"))
    assert {r.lang_pred for r in identify_languages(odd_docs, nothing).collect()} == {"und"}


def test_quality_of_documents_kept_out(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = quality_scores_job(spark, tables).where("held_out")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    rows = found.join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, poor = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > p for g in good for p in poor) > 0.97 * len(good) * len(poor)
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)


def test_quality_with_one_label_or_none(spark, odd_docs, no_docs, odd_texts):
    one = spark.createDataFrame([(8, 1), (9, 1), (10, None)], "doc_id long, quality int")
    sure = score_quality(odd_docs, fit_quality_model(odd_docs, one)).collect()
    assert len(sure) == len(odd_texts) and min(r.score for r in sure) > 0.99
    unsure = score_quality(odd_docs, fit_quality_model(odd_docs, one.limit(0))).collect()
    assert {r.score for r in unsure} == {0.5}
    assert score_quality(no_docs, fit_quality_model(odd_docs, one)).count() == 0
