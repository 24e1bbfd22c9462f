"""DuckDB reference SQL for the log profiles."""

from __future__ import annotations

from binwatch.functions.sql_text import CATALOG_CTE, kind, num

_DLOG = "dlog AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY row_key) = 1)"
_ROWS = f"""{_DLOG},
vr AS (
  SELECT row_key, model_id, '1' AS direction, unnest(map_keys(inputs)) AS variable,
         unnest(map_values(inputs)) AS raw FROM dlog
  UNION ALL
  SELECT row_key, model_id, '2' AS direction, unnest(map_keys(outputs)) AS variable,
         unnest(map_values(outputs)) AS raw FROM dlog
),
kv AS (SELECT *, {kind('raw')} AS kind, {num('raw')} AS x FROM vr),
fin AS (SELECT * FROM kv WHERE kind = 'number' AND isfinite(x))"""

FROZEN_VALUES_SQL = f"""WITH {_ROWS},
changes AS (
  SELECT *, raw IS DISTINCT FROM lag(raw) OVER w AS changed
  FROM vr WHERE raw IS NOT NULL
  WINDOW w AS (PARTITION BY model_id, direction, variable ORDER BY row_key)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE changed)
    OVER (PARTITION BY model_id, direction, variable ORDER BY row_key) AS stretch
  FROM changes
)
SELECT model_id, direction, variable, min(row_key) AS first_key, max(row_key) AS last_key,
       any_value(raw) AS value, count(*) AS records
FROM numbered GROUP BY model_id, direction, variable, stretch HAVING count(*) >= 8"""

UNMONITORED_VARIABLES_SQL = f"""WITH {CATALOG_CTE},
{_ROWS},
watched AS (
  SELECT DISTINCT a.monitor_id, a.model_id, a.model_key, l.variable,
         CASE WHEN l.direction = '1' THEN '1' ELSE '2' END AS direction
  FROM live l JOIN active a ON l.monitor_id = a.monitor_id
  WHERE l.direction IS NOT NULL AND l.variable IS NOT NULL
),
recs AS (SELECT model_id, count(*) AS records FROM dlog GROUP BY model_id),
held AS (
  SELECT r.model_id, v.model_key, r.direction, r.variable, count(*) AS present
  FROM vr r JOIN model_versions v ON r.model_id = v.model_id
  WHERE r.raw IS NOT NULL AND v.model_key IN (SELECT model_key FROM monitored)
  GROUP BY ALL
)
SELECT h.model_id, h.direction, h.variable, any_value(recs.records) AS model_records,
       any_value(h.present) AS present, min(w.monitor_id) AS copy_from
FROM held h JOIN recs ON h.model_id = recs.model_id
LEFT JOIN watched w
  ON w.model_key = h.model_key AND w.direction = h.direction AND w.variable = h.variable
GROUP BY h.model_id, h.direction, h.variable
HAVING count(*) FILTER (WHERE w.model_id = h.model_id) = 0"""

VARIABLE_QUALITY_SQL = f"""WITH {_ROWS},
recs AS (SELECT model_id, count(*) AS records FROM dlog GROUP BY model_id)
SELECT k.model_id, k.direction, k.variable, CAST(any_value(r.records) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE kind <> 'missing') AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE kind = 'empty') AS BIGINT) AS empty,
       CAST(count(*) FILTER (WHERE kind = 'not_number') AS BIGINT) AS not_number,
       CAST(count(*) FILTER (WHERE kind = 'number' AND NOT isfinite(x)) AS BIGINT) AS non_finite,
       CAST(count(*) FILTER (WHERE kind = 'number' AND isfinite(x)) AS BIGINT) AS finite
FROM kv k JOIN recs r ON k.model_id IS NOT DISTINCT FROM r.model_id
GROUP BY k.model_id, k.direction, k.variable"""

VARIABLE_SUMMARY_SQL = f"""WITH {_ROWS}
SELECT model_id, direction, variable, CAST(count(*) AS BIGINT) AS n, avg(x) AS mean,
       min(x) AS min_value, max(x) AS max_value, stddev_samp(x) AS stddev
FROM fin GROUP BY model_id, direction, variable"""

EQUAL_WIDTH_HISTOGRAM_SQL = f"""WITH {_ROWS},
bounds AS (
  SELECT model_id, direction, variable, min(x) AS a, max(x) AS b
  FROM fin GROUP BY model_id, direction, variable
),
grid AS (
  SELECT g.*, i AS bucket FROM bounds g,
    LATERAL (SELECT unnest(CASE WHEN g.a = g.b THEN [0] ELSE range(10) END) AS i)
),
placed AS (
  SELECT f.model_id, f.direction, f.variable,
         CASE WHEN g.a = g.b THEN 0
              ELSE least(CAST(floor(10.0 * (f.x - g.a) / (g.b - g.a)) AS INTEGER), 9) END
           AS bucket
  FROM fin f JOIN bounds g ON f.model_id IS NOT DISTINCT FROM g.model_id
   AND f.direction = g.direction AND f.variable = g.variable
),
counts AS (
  SELECT model_id, direction, variable, bucket, count(*) AS n
  FROM placed GROUP BY ALL
)
SELECT g.model_id, g.direction, g.variable, CAST(g.bucket AS INTEGER) AS bucket,
       g.a + g.bucket * (g.b - g.a) / 10 AS lo,
       CASE WHEN g.a = g.b THEN g.a ELSE g.a + (g.bucket + 1) * (g.b - g.a) / 10 END AS hi,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS "values"
FROM grid g LEFT JOIN counts c ON g.model_id IS NOT DISTINCT FROM c.model_id
 AND g.direction = c.direction AND g.variable = c.variable AND g.bucket = c.bucket"""

TOP_VALUES_SQL = f"""WITH {_ROWS},
counts AS (
  SELECT model_id, direction, variable, raw AS value, count(*) AS records
  FROM kv WHERE raw IS NOT NULL GROUP BY ALL
)
SELECT model_id, direction, variable, CAST(rk AS INTEGER) AS rank, value,
       CAST(records AS BIGINT) AS records
FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id, direction, variable
                               ORDER BY records DESC, value ASC) AS rk
  FROM counts
) WHERE rk <= 10"""

DAILY_MODEL_VOLUME_SQL = f"""WITH {_DLOG}
SELECT model_id, CAST(make_timestamp(create_time_ms * 1000) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS records
FROM dlog WHERE create_time_ms IS NOT NULL GROUP BY ALL"""

MODEL_HOURLY_VOLUME_SQL = f"""WITH {_DLOG}
SELECT model_id, make_timestamp((create_time_ms - create_time_ms % 3600000) * 1000) AS hour,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE TRY_CAST(substring(row_key, 1, 13) AS BIGINT)
                                   - create_time_ms > 3600000) AS BIGINT) AS late_records
FROM dlog WHERE create_time_ms IS NOT NULL GROUP BY ALL"""

DUPLICATE_RECORDS_SQL = """
SELECT row_key, CAST(count(*) AS BIGINT) AS copies FROM score_log
GROUP BY row_key HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = f"""WITH {_DLOG},
d AS (
  SELECT *, TRY_CAST(substring(row_key, 1, 13) AS BIGINT) - create_time_ms AS delay_ms
  FROM dlog WHERE create_time_ms IS NOT NULL
)
SELECT model_id, CAST(make_timestamp(create_time_ms * 1000) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE delay_ms > 3600000) AS BIGINT) AS late_records,
       max(delay_ms) AS max_delay_ms
FROM d GROUP BY ALL"""

SCORE_LOG_QUARANTINE_SQL = f"""WITH {_DLOG}
SELECT row_key, 'null_model' AS reason, model_id, create_time_ms FROM dlog
WHERE model_id IS NULL
UNION ALL
SELECT row_key, 'unknown_model', model_id, create_time_ms FROM dlog
WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM model_versions)
UNION ALL
SELECT row_key, 'null_time', model_id, create_time_ms FROM dlog WHERE create_time_ms IS NULL"""

UNMONITORED_TRAFFIC_SQL = f"""WITH {_DLOG},
active AS (
  SELECT m.model_id FROM monitors m
  JOIN model_versions v ON m.model_id = v.model_id
  JOIN models p ON v.model_key = p.model_key
  WHERE m.status = '3' AND p.monitor_flag = '2'
)
SELECT model_id, CAST(count(*) AS BIGINT) AS records,
       make_timestamp(min(create_time_ms) * 1000) AS first_time,
       make_timestamp(max(create_time_ms) * 1000) AS last_time
FROM dlog
WHERE model_id IS NULL OR model_id NOT IN (SELECT model_id FROM active)
GROUP BY model_id"""
