"""DuckDB reference SQL for the final tables of the streaming jobs over a whole log."""

from __future__ import annotations

from binwatch.operators.profiling_sql import MODEL_HOURLY_VOLUME_SQL, SCORE_LOG_QUARANTINE_SQL
from binwatch.plans.monitoring_sql import BIN_MONITOR_SQL, HOURLY_BIN_COUNTS_SQL

_DLOG = "dlog AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY row_key) = 1)"

STREAM_SCORE_LOG_INGEST_SQL = f"""WITH {_DLOG}
SELECT row_key, model_id, create_time_ms, create_time_text, inputs, outputs FROM dlog"""

STREAM_MODEL_HOURLY_VOLUME_SQL = f"""
SELECT model_id, hour, records FROM ({MODEL_HOURLY_VOLUME_SQL})"""

STREAM_QUARANTINE_SQL = SCORE_LOG_QUARANTINE_SQL

STREAM_LATE_ALERTS_SQL = f"""WITH {_DLOG}
SELECT row_key, model_id, create_time_ms,
       TRY_CAST(substring(row_key, 1, 13) AS BIGINT) - create_time_ms AS delay_ms
FROM dlog
WHERE create_time_ms IS NOT NULL
  AND TRY_CAST(substring(row_key, 1, 13) AS BIGINT) - create_time_ms > 3600000"""

STREAM_HOURLY_BIN_COUNTS_SQL = HOURLY_BIN_COUNTS_SQL

STREAM_BIN_MONITOR_SQL = BIN_MONITOR_SQL
