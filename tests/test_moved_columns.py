"""What jobs over the whole log move between tasks: each record once, and no more of it than needed."""

from __future__ import annotations

import re

from builders import log

from binwatch.operators.frozen import frozen_values
from binwatch.operators.profiling import equal_width_histogram, heavy_hitters, top_values, variable_summary
from binwatch.plans import learning

# Made-up records of one model; the second comes twice.
ROWS = [(f"{1_740_787_712_099 + i}000000000", "A", "2025-03-01 10:00:00", {"a": str(i)}, {"o": "1"}) for i in (0, 1, 1, 2)]


def moved(df, capsys) -> list[list[str]]:
    """The columns of each shuffle in the plan, without those that are used again."""
    capsys.readouterr()
    df.explain("formatted")
    found = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    return [re.sub(r"#\d+L?", "", columns).split(", ") for columns in found]


def moved_rows(df, column: str) -> int:
    """How many rows with this column the plan moved when it ran."""
    df.collect()
    plans, rows = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        else:
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
        if kind == "ShuffleExchangeExec" and f"{column}#" in plan.output().toString():
            rows += plan.metrics().apply("shuffleRecordsWritten").value()
    return rows


def test_frozen_values_move_no_row_for_each_value(spark, capsys):
    found = frozen_values(log(spark, ROWS), 3)
    assert not [c for c in moved(found, capsys) if "row_key" in c and "value" in c]
    assert [(r.variable, r.value, r.records) for r in found.collect()] == [("o", "1", 3)]


def test_frequent_values_are_counted_without_row_keys(spark, capsys):
    found = heavy_hitters(log(spark, ROWS), 0.5)
    assert not [c for c in moved(found, capsys) if "row_key" in c and {"raw", "value"} & set(c)]
    assert [(r.variable, r.value, r.est_records) for r in found.collect()] == [("o", "1", 3)]


# Made-up records of one model with three different values; the first comes twice.
MANY = [(f"{i:04d}", "A", "2025-03-01 10:00:00", {"a": str(i % 3)}, {"o": "1"}) for i in [0, *range(300)]]


def test_top_values_move_row_keys_only_of_copies(spark):
    found = top_values(log(spark, MANY))
    assert 0 < moved_rows(found, "row_key") < 20
    assert sorted((r.variable, r["rank"], r.value, r.records) for r in found.collect()) == [
        ("a", 1, "0", 100), ("a", 2, "1", 100), ("a", 3, "2", 100), ("o", 1, "1", 300),
    ]


def test_top_values_of_odd_records(spark):
    """Made-up records: copies, one key with two contents, no model, no maps, missing and empty values."""
    rows = [(key, model, None, inputs, None) for key, model, inputs in (
        ("1", "A", {"a": "x"}), ("1", "A", {"a": "x"}), ("2", "A", {"a": "x"}), ("3", "A", {"a": "y"}),
        ("3", "A", {"a": "z"}), ("4", None, {"a": "x"}), ("5", "A", {"a": None, "b": ""}), ("6", "A", None),
    )]
    found = {(r.model_id, r.variable, r["rank"], r.value, r.records) for r in top_values(log(spark, rows)).collect()}
    assert found == {("A", "a", 1, "x", 2), ("A", "a", 2, "y", 1), ("A", "a", 3, "z", 1), ("A", "b", 1, "", 1),
                     (None, "a", 1, "x", 1)}
    assert top_values(log(spark, [])).count() == 0


def test_histograms_move_row_keys_only_of_copies(spark):
    found = equal_width_histogram(log(spark, MANY), 2)
    assert 0 < moved_rows(found, "row_key") < 20
    assert sorted((r.variable, r.bucket, r.lo, r.hi, r["values"]) for r in found.collect()) == [
        ("a", 0, 0.0, 1.0, 100), ("a", 1, 1.0, 2.0, 200), ("o", 0, 1.0, 1.0, 300),
    ]


def test_numbers_of_odd_records(spark):
    """Made-up records: copies, one key with two contents, no model, no maps, no numbers and a negative zero."""
    rows = [(key, model, None, inputs, None) for key, model, inputs in (
        ("1", "A", {"a": "-0"}), ("1", "A", {"a": "-0"}), ("2", "A", {"a": "4"}), ("3", "A", {"a": "1"}),
        ("3", "A", {"a": "2"}), ("4", None, {"a": "7"}), ("5", "A", {"a": None, "b": ""}), ("6", "A", None),
        ("7", "A", {"a": "nan", "b": "x"}),
    )]
    found = {(r.model_id, r.bucket, r["values"]) for r in equal_width_histogram(log(spark, rows), 2).collect()}
    assert found == {("A", 0, 2), ("A", 1, 2), (None, 0, 1)}
    found = {(r.model_id, r.variable, r.n, str(r.min_value)) for r in variable_summary(log(spark, rows)).collect()}
    assert found == {("A", "a", 4, "0.0"), (None, "a", 1, "7.0")}
    assert equal_width_histogram(log(spark, []), 2).count() == 0


def test_drift_features_keep_only_what_a_record_has(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(learning, "checkpointed", lambda df: kept.append(df.checkpoint()) or kept[-1])
    # Made-up records of twenty models, in both periods.
    rows = [(f"{m:02d}{p}{i}", f"M{m}", f"2025-0{p}-02 10:00:00", {"a": str(i + 1)}, {})
            for m in range(20) for p in (3, 5) for i in range(9)]
    assert learning.drift_classifiers(log(spark, rows)).count() == 20
    features = [r.features for df in kept if "features" in df.columns for r in df.collect()]
    assert len(features) == 360 and max(len(getattr(f, "indices", f)) for f in features) <= 3
def test_outlier_scores_are_given_where_records_lie(spark, capsys):
    scores = learning.record_outliers(log(spark, ROWS))
    assert not [c for c in moved(scores, capsys) if "row_key" in c]
    assert sorted((r.score > 0, r.variables_scored) for r in scores.collect()) == [(False, 1), (True, 1), (True, 1)]
