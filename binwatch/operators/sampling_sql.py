"""DuckDB reference SQL for windows, samples and the gate, at the default run time."""

from __future__ import annotations

from binwatch.functions.sql_text import monitor_cte
from binwatch.functions.times import floor_hour_value, to_epoch_ms

END_MS = floor_hour_value(to_epoch_ms("2025-05-20 12:34:56"))

MODEL_RECORDS_SQL = """
SELECT * FROM score_log WHERE model_id = 'fraudtxn_rt_12'
QUALIFY row_number() OVER (PARTITION BY row_key) = 1"""

HOUR_WINDOW_SQL = f"""
SELECT * FROM score_log
WHERE create_time_ms > {floor_hour_value(to_epoch_ms("2025-04-10 10:45:00"))}
  AND create_time_ms < {END_MS}
QUALIFY row_number() OVER (PARTITION BY row_key) = 1"""

MONITOR_RECORDS_SQL = f"""WITH {monitor_cte(END_MS)}
SELECT monitor_id, row_key, create_time_ms FROM win"""

LATEST_SAMPLE_SQL = f"""WITH {monitor_cte(END_MS)}
SELECT monitor_id, row_key, CAST(rk AS INTEGER) AS rank FROM sample"""

SAMPLE_GATE_SQL = f"""WITH {monitor_cte(END_MS)}
SELECT v.monitor_id, CAST(v.sample_size AS INTEGER) AS sample_size,
       CAST(COALESCE(w.n, 0) AS BIGINT) AS window_records,
       CAST(least(COALESCE(w.n, 0), v.sample_size) AS BIGINT) AS sampled,
       COALESCE(w.n, 0) >= v.sample_size AS passes
FROM valid v LEFT JOIN (SELECT monitor_id, count(*) AS n FROM win GROUP BY monitor_id) w
  ON v.monitor_id = w.monitor_id"""

SAMPLE_FRESHNESS_SQL = f"""WITH {monitor_cte(END_MS)}
SELECT monitor_id, make_timestamp(min(create_time_ms) * 1000) AS oldest_time,
       make_timestamp(max(create_time_ms) * 1000) AS newest_time
FROM sample WHERE monitor_id IN (SELECT monitor_id FROM passing)
GROUP BY monitor_id"""

SAMPLE_AUDIT_SQL = f"""
SELECT row_key, map_extract(inputs, 'amount')[1] AS value, model_id, create_time_text
FROM (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY row_key) = 1)
WHERE model_id = 'fraudtxn_rt_12'
  AND create_time_ms > {floor_hour_value(to_epoch_ms("2025-05-01 10:45:00"))}
  AND create_time_ms < {END_MS}
ORDER BY row_key DESC LIMIT 5000"""
