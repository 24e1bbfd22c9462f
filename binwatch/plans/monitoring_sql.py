"""DuckDB reference SQL for the monitoring job and its variants, at their default run times."""

from __future__ import annotations

from binwatch.functions.sql_text import in_bin, lookup, monitor_cte, num
from binwatch.functions.times import floor_hour_value, to_epoch_ms

AS_OF = "2025-05-20 12:34:56"
END_MS = floor_hour_value(to_epoch_ms(AS_OF))


def _results(end_ms: int, created_at: str, order: str = "row_key DESC",
             scan: str = "v.model_id", keep_missing: bool = False) -> str:
    return f"""WITH {monitor_cte(end_ms, order, scan, keep_missing)}
SELECT bin_id,
       CAST(count(*) FILTER (WHERE {in_bin('x')}) AS BIGINT) AS bin_count,
       CAST(any_value(sample_size) AS INTEGER) AS baseline,
       TIMESTAMP '{created_at}' AS created_at
FROM looked WHERE valid
GROUP BY bin_id"""


BIN_MONITOR_SQL = _results(END_MS, AS_OF)

BIN_MONITOR_BY_TIME_SQL = _results(END_MS, AS_OF, order="create_time_ms DESC, row_key DESC")

BIN_MONITOR_FIRST_SCAN_MODEL_SQL = _results(END_MS, AS_OF, scan="f.first_model")

BIN_MONITOR_KEEP_MISSING_SQL = _results(END_MS, AS_OF, keep_missing=True)

_USABLE = "x IS NOT NULL AND NOT isnan(x)"

BIN_SHARES_SQL = f"""WITH {monitor_cte(END_MS)}
SELECT bin_id,
       CAST(count(*) FILTER (WHERE {in_bin('x')}) AS BIGINT) AS bin_count,
       CAST(count(*) FILTER (WHERE {_USABLE}) AS BIGINT) AS usable,
       CASE WHEN count(*) FILTER (WHERE {_USABLE}) > 0
            THEN count(*) FILTER (WHERE {in_bin('x')}) / count(*) FILTER (WHERE {_USABLE})
       END AS share
FROM looked WHERE valid
GROUP BY bin_id"""

BIN_MONITOR_FULL_WINDOW_SQL = f"""WITH {monitor_cte(END_MS)},
pairs AS (
  SELECT b.bin_id, b.lo, b.hi, b.lo_closed, b.hi_closed,
         {num(lookup('b.direction', 'b.variable', 'w.inputs', 'w.outputs'))} AS x
  FROM run_bins b JOIN win w ON b.monitor_id = w.monitor_id
  WHERE b.valid
),
hits AS (
  SELECT bin_id, count(*) FILTER (WHERE {in_bin('x')}) AS n FROM pairs GROUP BY bin_id
),
sizes AS (SELECT monitor_id, count(*) AS n FROM win GROUP BY monitor_id)
SELECT b.bin_id,
       CAST(COALESCE(h.n, 0) AS BIGINT) AS bin_count,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS window_records
FROM run_bins b
LEFT JOIN hits h ON h.bin_id = b.bin_id
LEFT JOIN sizes s ON s.monitor_id = b.monitor_id
WHERE b.valid"""

HOURLY_BIN_COUNTS_SQL = f"""WITH {monitor_cte(END_MS)},
pairs AS (
  SELECT b.bin_id, w.create_time_ms - w.create_time_ms % 3600000 AS hour_ms, b.lo, b.hi,
         b.lo_closed, b.hi_closed,
         {num(lookup('b.direction', 'b.variable', 'w.inputs', 'w.outputs'))} AS x
  FROM run_bins b JOIN win w ON b.monitor_id = w.monitor_id
  WHERE b.valid
)
SELECT bin_id, make_timestamp(hour_ms * 1000) AS hour,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE {in_bin('x')}) AS BIGINT) AS bin_count
FROM pairs GROUP BY bin_id, hour_ms"""

FIRST_AS_OF = "2025-05-01 00:00:00"

BIN_COUNT_DELTA_SQL = f"""
SELECT COALESCE(a.bin_id, b.bin_id) AS bin_id, a.bin_count AS count_1, b.bin_count AS count_2,
       b.bin_count - a.bin_count AS delta
FROM ({_results(floor_hour_value(to_epoch_ms(FIRST_AS_OF)), FIRST_AS_OF)}) a
FULL OUTER JOIN ({BIN_MONITOR_SQL}) b ON a.bin_id = b.bin_id"""
