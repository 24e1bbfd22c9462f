"""DuckDB reference SQL for the catalog jobs."""

from __future__ import annotations

from binwatch.functions.sql_text import CATALOG_CTE, COMPILED_BINS_CTE, sample_size

MONITORED_MODELS_SQL = f"""
SELECT model_key, {sample_size('sample_size')} AS sample_size,
       COALESCE({sample_size('sample_size')} > 0, false) AS valid
FROM models WHERE monitor_flag = '2'"""

ACTIVE_MONITORS_SQL = f"""WITH {CATALOG_CTE}
SELECT monitor_id, model_id, variable, direction, bins_flag, psi_flag, model_key,
       CAST(sample_size AS INTEGER) AS sample_size
FROM active"""

MONITOR_START_TIMES_SQL = f"""WITH {CATALOG_CTE}
SELECT m.monitor_id, timezone('UTC', s.use_time) AS use_time
FROM monitors m LEFT JOIN starts s ON m.monitor_id = s.monitor_id"""

FIRST_SCAN_MODEL_SQL = f"""WITH {CATALOG_CTE}
SELECT model_key, arg_min(model_id, monitor_id) AS model_id FROM active GROUP BY model_key"""

MONITOR_BINS_SQL = f"""WITH {CATALOG_CTE}
SELECT bin_id, monitor_id, order_num, label, direction, variable, status FROM live"""

COMPILE_BINS_SQL = f"""WITH {COMPILED_BINS_CTE.strip()}
SELECT bin_id, lo, hi, lo_closed, hi_closed, is_point, valid FROM compiled"""

CATALOG_ISSUES_SQL = f"""WITH {CATALOG_CTE},
live_compiled AS (SELECT c.* FROM compiled c WHERE c.bin_id IN (SELECT bin_id FROM live))
SELECT 'model' AS item_kind, model_key AS item_id, 'bad_sample_size' AS issue
FROM monitored WHERE NOT COALESCE(sample_size > 0, false)
UNION ALL
SELECT 'monitor', a.monitor_id, 'no_start_time'
FROM active a LEFT JOIN starts s ON a.monitor_id = s.monitor_id WHERE s.use_time IS NULL
UNION ALL
SELECT 'bin', bin_id, 'null_label' FROM live_compiled WHERE label IS NULL
UNION ALL
SELECT 'bin', bin_id, 'invalid_label' FROM live_compiled WHERE label IS NOT NULL AND NOT valid
UNION ALL
SELECT 'bin', bin_id, 'null_direction' FROM live_compiled WHERE direction IS NULL
UNION ALL
SELECT 'bin', bin_id, 'null_variable' FROM live_compiled WHERE variable IS NULL"""

CATALOG_ORPHANS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'model_versions' AS table_name, model_id AS item_id, 'model_key' AS missing
  FROM model_versions WHERE model_key IS NULL OR model_key NOT IN (SELECT model_key FROM models)
  UNION ALL
  SELECT 'monitors', monitor_id, 'model_id' FROM monitors
  WHERE model_id IS NULL OR model_id NOT IN (SELECT model_id FROM model_versions)
  UNION ALL
  SELECT 'bins', bin_id, 'monitor_id' FROM bins
  WHERE monitor_id IS NULL OR monitor_id NOT IN (SELECT monitor_id FROM monitors)
  UNION ALL
  SELECT 'monitor_uses', monitor_id, 'monitor_id' FROM monitor_uses
  WHERE monitor_id NOT IN (SELECT monitor_id FROM monitors)
)"""

MODEL_HIERARCHY_REPORT_SQL = f"""WITH {CATALOG_CTE}
SELECT m.model_key,
       COALESCE(m.monitor_flag = '2', false) AS monitored,
       {sample_size('m.sample_size')} AS sample_size,
       CAST((SELECT count(*) FROM model_versions v WHERE v.model_key = m.model_key) AS BIGINT)
         AS child_models,
       CAST((SELECT count(*) FROM active a WHERE a.model_key = m.model_key) AS BIGINT)
         AS active_monitors,
       CAST((SELECT count(*) FROM compiled c JOIN active a ON c.monitor_id = a.monitor_id
             WHERE a.model_key = m.model_key AND c.valid
               AND c.bin_id IN (SELECT bin_id FROM live)) AS BIGINT) AS live_bins
FROM models m"""
