"""DuckDB reference SQL for the time jobs."""

from __future__ import annotations

_DLOG = "dlog AS (SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY row_key) = 1)"

# The four display-time forms, as in binwatch.functions.times.
_FORMS = {
    "slash": r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})()",
    "iso_t": r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"[.]([0-9]{1,3})",
    "dash": r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})()",
    "compact": r"([0-9]{4})([0-9]{2})([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})()",
}


_NAMES = "['y', 'mo', 'd', 'h', 'mi', 's', 'f']"
_EXTRACTS = ",\n    ".join(
    f"regexp_extract(tt, '^{v}$', {_NAMES}) AS p_{k}" for k, v in _FORMS.items()
)
_PICK = " ".join(f"WHEN '{k}' THEN p_{k}" for k in _FORMS)


_PARSED = f"""{_DLOG},
t0 AS (
  SELECT *, trim(create_time_text) AS tt,
    CASE WHEN create_time_text IS NULL THEN 'null'
         WHEN contains(trim(create_time_text), '/') THEN 'slash'
         WHEN contains(trim(create_time_text), 'T') THEN 'iso_t'
         WHEN contains(trim(create_time_text), '-') THEN 'dash'
         ELSE 'compact' END AS form
  FROM dlog
),
t1a AS (
  SELECT *,
    {_EXTRACTS}
  FROM t0
),
t1 AS (SELECT *, CASE form {_PICK} END AS p FROM t1a),
t2 AS (
  SELECT *,
    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(p.y AS INTEGER), TRY_CAST(p.mo AS INTEGER),
                    TRY_CAST(p.d AS INTEGER)) AS DATE) AS dt,
    TRY_CAST(p.h AS INTEGER) AS hh, TRY_CAST(p.mi AS INTEGER) AS mm,
    TRY_CAST(p.s AS INTEGER) AS ss,
    CASE WHEN p.f = '' THEN 0 ELSE TRY_CAST(rpad(p.f, 3, '0') AS INTEGER) END AS fff
  FROM t1
),
parsed AS (
  SELECT *,
    CASE WHEN form <> 'null' AND p.y <> '' AND dt IS NOT NULL AND hh < 24 AND mm < 60 AND ss < 60
         THEN CAST(epoch_ms(CAST(dt AS TIMESTAMP)) AS BIGINT) + hh * 3600000 + mm * 60000
              + ss * 1000 + fff END AS pms
  FROM t2
)"""

NORMALIZE_TIMESTAMPS_SQL = f"""WITH {_PARSED}
SELECT row_key, make_timestamp(pms * 1000) AS ts,
       CAST(trunc(pms / 1000) AS BIGINT) AS epoch_s, pms AS epoch_ms,
       strftime(make_timestamp(pms * 1000), '%Y-%m-%d %H:%M:%S') AS text,
       pms IS NOT NULL AS valid
FROM parsed"""

SCORE_TIME_REPAIR_SQL = f"""WITH {_PARSED}
SELECT row_key, COALESCE(create_time_ms, pms) AS event_ms,
       make_timestamp(COALESCE(create_time_ms, pms) * 1000) AS event_time,
       CASE WHEN create_time_ms IS NOT NULL THEN 'ms' WHEN pms IS NOT NULL THEN 'text'
            ELSE 'none' END AS source
FROM parsed"""

TIME_TEXT_CONSISTENCY_SQL = f"""WITH {_PARSED}
SELECT row_key,
       CASE WHEN pms IS NULL THEN 'unparsed' ELSE 'mismatch' END AS status,
       CASE WHEN pms IS NOT NULL
            THEN CAST(trunc(pms / 1000) AS BIGINT) - CAST(floor(create_time_ms / 1000) AS BIGINT)
       END AS offset_s
FROM parsed
WHERE create_time_ms IS NOT NULL
  AND (pms IS NULL OR CAST(trunc(pms / 1000) AS BIGINT)
                      <> CAST(floor(create_time_ms / 1000) AS BIGINT))"""

TIME_FORMAT_PROFILE_SQL = f"""WITH {_PARSED}
SELECT form, pms IS NOT NULL AS valid, CAST(count(*) AS BIGINT) AS records
FROM parsed GROUP BY ALL"""

LABEL_EVENT_TIMES_SQL = f"""WITH {_DLOG}
SELECT row_key, strftime(make_timestamp(create_time_ms * 1000), '%Y-%m-%d %H:%M:%S') AS text
FROM dlog"""

RECORD_AGES_SQL = f"""WITH {_DLOG},
e AS (SELECT *, epoch_ms(TIMESTAMP '2025-06-01 00:00:00') AS end_ms FROM dlog)
SELECT row_key,
       CAST(COALESCE(trunc((end_ms - create_time_ms) / 86400000), -1) AS BIGINT) AS elapsed_days,
       CAST(trunc((end_ms - create_time_ms) / 86400000) + 1 AS BIGINT) AS inclusive_days,
       CAST(12 * (2025 - year(make_timestamp(create_time_ms * 1000)))
            + 6 - month(make_timestamp(create_time_ms * 1000)) AS INTEGER) AS months
FROM e"""

LOOKBACK_BOUNDS_SQL = f"""WITH {_DLOG}
SELECT row_key,
       strftime(CAST(make_timestamp(create_time_ms * 1000) AS DATE) + 7, '%Y-%m-%d')
         AS shifted_day,
       strftime(CAST(make_timestamp(create_time_ms * 1000) AS DATE) + 7, '%Y%m%d')
         AS shifted_day_compact,
       make_timestamp((create_time_ms - 7 * 86400000) * 1000) AS days_before,
       make_timestamp(((create_time_ms - 7 * 86400000)
                       - (create_time_ms - 7 * 86400000) % 86400000
                       + 86399000 + create_time_ms % 1000) * 1000) AS day_end,
       make_timestamp((create_time_ms - 3 * 3600000) * 1000) AS hours_before
FROM dlog"""

RETENTION_SCHEDULE_SQL = f"""WITH {_DLOG}
SELECT row_key,
       CAST(30 * 86400 - (create_time_ms % 86400000) // 1000 + 1 AS BIGINT) AS ttl_s,
       CAST((create_time_ms - create_time_ms % 86400000) // 1000 + 30 * 86400 AS BIGINT)
         AS expires_epoch_s
FROM dlog"""
