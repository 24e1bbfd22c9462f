"""Comparing a Spark result with DuckDB SQL run over the same table folder."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "models", "model_versions", "monitors", "monitor_uses", "bins", "score_log", "score_cells",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2:
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def _exact_part(row: tuple) -> tuple:
    return tuple(v for v in row if not isinstance(v, float) or math.isinf(v))


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _tolerant_equal(got: Counter, expected: Counter) -> bool:
    """Equal up to float rounding: rows paired by their non-float fields, floats close."""
    if sum(got.values()) != sum(expected.values()):
        return False
    left = sorted(got.elements(), key=lambda r: repr(_exact_part(r)))
    right = sorted(expected.elements(), key=lambda r: repr(_exact_part(r)))
    return all(_close(a, b) for a, b in zip(left, right))


def compare(df, con, sql: str) -> tuple[bool, str]:
    cols, expected = duck_rows(con, sql)
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df)
    if got == expected or _tolerant_equal(got, expected):
        return True, f"{sum(got.values())} rows"
    missing = expected - got
    extra = got - expected
    return False, (
        f"spark {sum(got.values())} rows, duckdb {sum(expected.values())}; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
