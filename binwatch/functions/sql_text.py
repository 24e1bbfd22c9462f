"""DuckDB SQL fragments that restate the value, label and time rules in plain SQL.

The reference SQL of the queries is built from these fragments, so a second engine states
what each query returns and the tests compare the Spark plans with it.
"""

from __future__ import annotations

# Same rules as binwatch.functions.values, written for DuckDB's full-match regular expressions.
DEC = r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
SPECIAL = r"[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])"
UNBOUNDED = r"[+-]?[iI][nN][fF]"


def is_num(text: str) -> str:
    t = f"trim({text})"
    return f"(regexp_full_match({t}, '{DEC}') OR regexp_full_match({t}, '{SPECIAL}'))"


def num(text: str) -> str:
    t = f"trim({text})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DEC}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match({t}, '{SPECIAL}') THEN "
        f"(CASE WHEN lower({t}) LIKE '%nan%' THEN 'NaN'::DOUBLE "
        f"WHEN {t} LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) END)"
    )


def kind(raw: str) -> str:
    return (
        f"(CASE WHEN {raw} IS NULL THEN 'missing' WHEN {raw} = '' THEN 'empty' "
        f"WHEN {is_num(raw)} THEN 'number' ELSE 'not_number' END)"
    )


def lookup(direction: str, variable: str, inputs: str = "inputs",
           outputs: str = "outputs") -> str:
    return (
        f"(CASE WHEN {direction} = '1' THEN map_extract({inputs}, {variable})[1] "
        f"ELSE map_extract({outputs}, {variable})[1] END)"
    )


def in_bin(x: str, lo: str = "lo", hi: str = "hi", lo_closed: str = "lo_closed",
           hi_closed: str = "hi_closed") -> str:
    return (
        f"COALESCE({x} IS NOT NULL AND NOT isnan({x}) "
        f"AND ({lo} IS NULL OR {x} > {lo} OR ({lo_closed} AND {x} = {lo})) "
        f"AND ({hi} IS NULL OR {x} < {hi} OR ({hi_closed} AND {x} = {hi})), false)"
    )


def sample_size(text: str) -> str:
    return rf"TRY_CAST(NULLIF(regexp_extract({text}, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER)"


def floor_hour(ms: str) -> str:
    return f"(({ms}) - (({ms}) % 3600000))"


COMPILED_BINS_CTE = f"""
compiled_0 AS (
  SELECT *, trim(label) AS lab FROM bins
),
compiled_1 AS (
  SELECT *,
    COALESCE(regexp_full_match(lab, '[\\[(].*[\\])]'), false) AS shaped,
    CASE WHEN length(lab) >= 2 THEN string_split(substring(lab, 2, length(lab) - 2), ',') END
      AS parts
  FROM compiled_0
),
compiled_2 AS (
  SELECT *, trim(parts[1]) AS f1, trim(parts[2]) AS f2 FROM compiled_1
),
compiled_3 AS (
  SELECT *, {num('f1')} AS n1, {num('f2')} AS n2, {num('lab')} AS pv,
    COALESCE(regexp_full_match(f1, '{UNBOUNDED}'), false) AS u1,
    COALESCE(regexp_full_match(f2, '{UNBOUNDED}'), false) AS u2
  FROM compiled_2
),
compiled_4 AS (
  SELECT *,
    COALESCE(shaped AND len(parts) = 2
      AND (u1 OR (n1 IS NOT NULL AND NOT isnan(n1)))
      AND (u2 OR (n2 IS NOT NULL AND NOT isnan(n2))), false) AS is_interval,
    COALESCE(NOT regexp_matches(lab, '[\\[\\]()]') AND pv IS NOT NULL AND NOT isnan(pv), false)
      AS is_pt
  FROM compiled_3
),
compiled AS (
  SELECT bin_id, monitor_id, order_num, label, direction, variable, status,
    CASE WHEN is_interval THEN (CASE WHEN u1 THEN NULL ELSE n1 END) WHEN is_pt THEN pv END AS lo,
    CASE WHEN is_interval THEN (CASE WHEN u2 THEN NULL ELSE n2 END) WHEN is_pt THEN pv END AS hi,
    CASE WHEN is_interval THEN starts_with(lab, '[') AND NOT u1 WHEN is_pt THEN true END
      AS lo_closed,
    CASE WHEN is_interval THEN suffix(lab, ']') AND NOT u2 WHEN is_pt THEN true END AS hi_closed,
    CASE WHEN is_interval THEN false WHEN is_pt THEN true END AS is_point,
    is_interval OR is_pt AS valid
  FROM compiled_4
)"""

CATALOG_CTE = f"""
monitored AS (
  SELECT model_key, {sample_size('sample_size')} AS sample_size
  FROM models WHERE monitor_flag = '2'
),
active AS (
  SELECT m.monitor_id, m.model_id, m.variable, m.direction, m.bins_flag, m.psi_flag,
         v.model_key, p.sample_size
  FROM monitors m
  JOIN model_versions v ON m.model_id = v.model_id
  JOIN monitored p ON v.model_key = p.model_key
  WHERE m.status = '3'
),
starts AS (
  SELECT monitor_id, min(use_time) AS use_time FROM monitor_uses
  WHERE use_time IS NOT NULL GROUP BY monitor_id
),
live AS (
  SELECT b.* FROM bins b
  WHERE b.status IS NOT NULL AND b.status <> '1'
    AND b.monitor_id IN (SELECT monitor_id FROM active)
),
{COMPILED_BINS_CTE.strip()}"""


def monitor_cte(end_ms: int, order: str = "row_key DESC", scan: str = "v.model_id",
                keep_missing: bool = False) -> str:
    """CTEs of one run ending at end_ms (already floored to the hour).

    valid: valid active monitors with start_ms; win: their distinct window records;
    ranked: window records with rank and window size; sample: each monitor's top N;
    passing: monitors whose window holds N records; run_bins: their countable bins;
    looked: every (countable bin, sampled record) of passing monitors with the value x.
    With keep_missing, records without a model or a scoring time pass the test on it.
    """
    model, time = ("l.model_id IS NULL", "l.create_time_ms IS NULL") if keep_missing else ("false", "false")
    return f"""{CATALOG_CTE},
valid AS (
  SELECT a.*, {floor_hour('epoch_ms(s.use_time)')} AS start_ms
  FROM active a JOIN starts s ON a.monitor_id = s.monitor_id
  WHERE a.sample_size > 0
),
scan_models AS (
  SELECT model_key, arg_min(model_id, monitor_id) AS first_model FROM active GROUP BY model_key
),
dlog AS (
  SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY row_key) = 1
),
win AS (
  SELECT v.monitor_id, v.sample_size, l.row_key, l.create_time_ms, l.inputs, l.outputs
  FROM valid v
  JOIN scan_models f ON f.model_key = v.model_key
  JOIN dlog l ON (l.model_id = {scan} OR {model})
   AND (l.create_time_ms > v.start_ms AND l.create_time_ms < {end_ms} OR {time})
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY monitor_id ORDER BY {order}) AS rk,
         count(*) OVER (PARTITION BY monitor_id) AS window_records
  FROM win
),
sample AS (SELECT * FROM ranked WHERE rk <= sample_size),
passing AS (SELECT DISTINCT monitor_id FROM ranked WHERE window_records >= sample_size),
run_bins AS (
  SELECT c.* FROM compiled c
  WHERE c.monitor_id IN (SELECT monitor_id FROM valid)
    AND c.status IS NOT NULL AND c.status <> '1'
    AND c.direction IS NOT NULL AND c.variable IS NOT NULL
),
looked AS (
  SELECT b.bin_id, b.monitor_id, b.direction, b.variable, b.label, b.lo, b.hi, b.lo_closed,
         b.hi_closed, b.is_point, b.valid, s.row_key, s.sample_size,
         {lookup('b.direction', 'b.variable', 's.inputs', 's.outputs')} AS raw,
         {num(lookup('b.direction', 'b.variable', 's.inputs', 's.outputs'))} AS x
  FROM run_bins b JOIN sample s ON b.monitor_id = s.monitor_id
  WHERE b.monitor_id IN (SELECT monitor_id FROM passing)
)"""
