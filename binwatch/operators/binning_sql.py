"""DuckDB reference SQL for value lookups and per-bin counts, at the default run time."""

from __future__ import annotations

from binwatch.functions.sql_text import in_bin, is_num, kind, monitor_cte, num
from binwatch.functions.times import floor_hour_value, to_epoch_ms

END_MS = floor_hour_value(to_epoch_ms("2025-05-20 12:34:56"))
_CTE = monitor_cte(END_MS)

VARIABLE_VALUES_SQL = f"""WITH {_CTE},
pairs AS (
  SELECT DISTINCT monitor_id, direction, variable FROM run_bins
  WHERE monitor_id IN (SELECT monitor_id FROM passing)
),
vals AS (
  SELECT p.monitor_id, p.direction, p.variable, s.row_key,
         CASE WHEN p.direction = '1' THEN map_extract(s.inputs, p.variable)[1]
              ELSE map_extract(s.outputs, p.variable)[1] END AS raw
  FROM pairs p JOIN sample s ON p.monitor_id = s.monitor_id
)
SELECT monitor_id, direction, variable, row_key, raw, {kind('raw')} AS kind,
       CASE WHEN {is_num('raw')} THEN x END AS x
FROM (SELECT *, {num('raw')} AS x
      FROM vals)"""

BIN_MATCHES_SQL = f"""WITH {_CTE}
SELECT bin_id, row_key, x FROM looked WHERE valid AND {in_bin('x')}"""

INTERVAL_BIN_COUNTS_SQL = f"""WITH {_CTE}
SELECT bin_id, CAST(count(*) FILTER (WHERE {in_bin('x')}) AS BIGINT) AS bin_count
FROM looked WHERE valid AND NOT is_point GROUP BY bin_id"""

POINT_BIN_COUNTS_SQL = f"""WITH {_CTE}
SELECT bin_id, CAST(count(*) FILTER (WHERE {in_bin('x')}) AS BIGINT) AS bin_count
FROM looked WHERE valid AND is_point GROUP BY bin_id"""

CATEGORY_BIN_COUNTS_SQL = f"""WITH {_CTE}
SELECT bin_id, CAST(count(*) FILTER (WHERE COALESCE(trim(raw) = trim(label), false)) AS BIGINT)
       AS bin_count
FROM looked
WHERE trim(label) <> '' AND NOT regexp_matches(trim(label), '[\\[\\]()]')
  AND NOT {is_num('label')}
GROUP BY bin_id"""

SAMPLE_VALUE_ERRORS_SQL = f"""WITH vv AS ({VARIABLE_VALUES_SQL})
SELECT monitor_id, direction, variable,
       CAST(count(*) FILTER (WHERE kind = 'missing') AS BIGINT) AS missing_values,
       CAST(count(*) FILTER (WHERE kind = 'empty') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE kind = 'not_number') AS BIGINT) AS bad_values,
       CAST(count(*) FILTER (WHERE kind = 'number' AND isnan(x)) AS BIGINT) AS nan_values,
       CAST(count(*) FILTER (WHERE kind = 'number' AND NOT isnan(x)) AS BIGINT) AS numbers
FROM vv GROUP BY monitor_id, direction, variable"""

_MATCHED = BIN_MATCHES_SQL.replace(
    "SELECT bin_id, row_key, x FROM looked",
    "SELECT bin_id, row_key, x, monitor_id, direction, variable FROM looked",
)

UNBINNED_VALUES_SQL = f"""WITH vv AS ({VARIABLE_VALUES_SQL}),
nums AS (SELECT * FROM vv WHERE kind = 'number' AND NOT isnan(x))
SELECT g.monitor_id, g.direction, g.variable,
       CAST((SELECT count(*) FROM nums n WHERE n.monitor_id = g.monitor_id
             AND n.direction = g.direction AND n.variable = g.variable) AS BIGINT) AS numbers,
       CAST((SELECT count(*) FROM nums n WHERE n.monitor_id = g.monitor_id
             AND n.direction = g.direction AND n.variable = g.variable
             AND n.row_key NOT IN (
               SELECT l.row_key FROM ({_MATCHED}) l
               WHERE l.monitor_id = g.monitor_id AND l.direction = g.direction
                 AND l.variable = g.variable)) AS BIGINT) AS unbinned
FROM (SELECT DISTINCT monitor_id, direction, variable FROM vv) g"""
