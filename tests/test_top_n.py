"""The salted top-N equals a brute-force top-N, with one hot group, copies and ties."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from binwatch.operators.skew import likely_among, top_n_per_group

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),  # one group holds most rows
        st.integers(min_value=0, max_value=60).map(lambda i: f"k{i:03d}"),
    ),
    min_size=1,
    max_size=120,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, limits=st.tuples(st.integers(1, 30), st.integers(1, 5)))
def test_salted_top_n_matches_brute_force(spark, rows, limits):
    hot_limit, other_limit = limits
    data = [(g, k, hot_limit if g == "hot" else other_limit) for g, k in rows]
    df = spark.createDataFrame(data, "g string, k string, n int")
    got = top_n_per_group(df, ["g"], [F.col("k").desc()], "k", "n", 30, salt_buckets=4,
                          dedupe=True)
    result = sorted((r["g"], r["k"], r["rank"]) for r in got.collect())
    expected = []
    for group in sorted({g for g, _ in rows}):
        keys = sorted({k for g, k in rows if g == group}, reverse=True)
        limit = hot_limit if group == "hot" else other_limit
        expected += [(group, k, i + 1) for i, k in enumerate(keys[:limit])]
    assert result == sorted(expected)


def test_likely_partners_hold_all_partners_and_few_others(spark):
    rows = spark.range(-20_000, 20_000).select(F.xxhash64("id").alias("key"), "id")
    wanted = rows.where("id % 50 = 0").select("key")
    found = {r["id"] for r in likely_among(rows, "key", wanted.union(wanted)).collect()}
    assert found >= set(range(-20_000, 20_000, 50))
    assert len(found) < 900
    assert likely_among(rows, "key", wanted.limit(0)).count() == 0
