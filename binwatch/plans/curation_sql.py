"""DuckDB reference SQL for the curation jobs and the results append."""

from __future__ import annotations

from binwatch.functions.times import to_epoch_ms
from binwatch.plans.monitoring_sql import BIN_MONITOR_SQL

_DLOG = "dlog AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY row_key) = 1)"
_AS_OF_MS = to_epoch_ms("2025-05-20 12:34:56")

CATALOG_SNAPSHOT_SQL = """
SELECT 'models' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM models
UNION ALL SELECT 'model_versions', CAST(count(*) AS BIGINT) FROM model_versions
UNION ALL SELECT 'monitors', CAST(count(*) AS BIGINT) FROM monitors
UNION ALL SELECT 'monitor_uses', CAST(count(*) AS BIGINT) FROM monitor_uses
UNION ALL SELECT 'bins', CAST(count(*) AS BIGINT) FROM bins"""

SCORE_LOG_LOAD_SQL = f"""WITH {_DLOG}
SELECT row_key, model_id, create_time_ms, create_time_text, inputs, outputs,
       CAST(make_timestamp(create_time_ms * 1000) AS DATE) AS scoring_date
FROM dlog"""

SCORE_LOG_RETENTION_PURGE_SQL = f"""WITH {_DLOG}
SELECT row_key, model_id, create_time_ms, create_time_text, inputs, outputs FROM dlog
WHERE create_time_ms IS NULL
   OR create_time_ms - create_time_ms % 86400000 + 2592000000 > {_AS_OF_MS}"""

RESULTS_APPEND_SQL = f"""
SELECT * FROM ({BIN_MONITOR_SQL})
UNION ALL
SELECT * FROM ({BIN_MONITOR_SQL})"""
