"""Time helpers: run-time parameters, epoch arithmetic and strict display-time parsing.

Scoring times are epoch milliseconds. Hour and day boundaries are computed by integer
arithmetic on them, which is exact in UTC and independent of the session time zone. Only
text output and text parsing go through Spark's calendar functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
DEFAULT_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_epoch_ms(when: str | dt.datetime | dt.date | int) -> int:
    """A run-time parameter as epoch milliseconds. Naive times and texts are read as UTC."""
    if isinstance(when, int):
        return when
    if isinstance(when, str):
        when = dt.datetime.fromisoformat(when.strip().replace(" UTC", "").replace("Z", ""))
    if not isinstance(when, dt.datetime):
        when = dt.datetime(when.year, when.month, when.day)
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    return int(round(when.timestamp() * 1000))


def lit_timestamp(ms: int) -> Column:
    """A literal TIMESTAMP for epoch milliseconds, correct in any session time zone."""
    return F.timestamp_millis(F.lit(ms).cast("long"))


def floor_ms(ms: Column | str, unit_ms: int) -> Column:
    """Round epoch milliseconds down to a whole unit (hour or day) in UTC."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(unit_ms))


def floor_hour_ms(ms: Column | str) -> Column:
    return floor_ms(ms, HOUR_MS)


def floor_hour_value(ms: int) -> int:
    """Python-side hour floor of a run-time parameter."""
    return ms - ms % HOUR_MS


def utc_date(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    days = (floor_ms(ms, DAY_MS) / DAY_MS).cast("int")
    return F.date_from_unix_date(days)


def hour_timestamp(ms: Column | str) -> Column:
    """The start of the UTC hour of epoch milliseconds, as a TIMESTAMP."""
    return F.timestamp_millis(floor_hour_ms(ms))


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


def utc_text(ts: Column | str, fmt: str = DEFAULT_TEXT_FORMAT) -> Column:
    """Format a TIMESTAMP as its UTC wall clock, whatever the session time zone is."""
    t = _col(ts)
    zone = _session_zone()
    if zone in ("UTC", "Z", "GMT", "Etc/UTC", "+00:00"):
        return F.date_format(t, fmt)
    wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), t.cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def arrival_ms(row_key: Column | str = "row_key") -> Column:
    """Arrival time of a record: the first 13 characters of its row key, as epoch ms."""
    return F.substring(_col(row_key), 1, 13).try_cast("long")


# Display-time forms, picked by the first rule that applies to the trimmed text:
# a '/' gives year/month/day hour:minute:second, a 'T' gives
# year-month-dayThour:minute:second.fraction, a '-' gives year-month-day hour:minute:second,
# and anything else yyyyMMdd HH:mm:ss. Years have four digits; the other fields of the first
# three forms one or two; the fraction one to three decimal digits.
TIME_FORMS = {
    "slash": r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})()$",
    "iso_t": r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
    r"[.]([0-9]{1,3})$",
    "dash": r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})()$",
    "compact": r"^([0-9]{4})([0-9]{2})([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})()$",
}


def time_form(text: Column | str) -> Column:
    """Which display-time form a text picks: 'null', 'slash', 'iso_t', 'dash' or 'compact'."""
    t = F.trim(_col(text))
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t.contains("/"), F.lit("slash"))
        .when(t.contains("T"), F.lit("iso_t"))
        .when(t.contains("-"), F.lit("dash"))
        .otherwise(F.lit("compact"))
    )


def parse_display_ms(text: Column | str) -> Column:
    """Strictly parse a display time as UTC epoch milliseconds; NULL when it cannot be read.

    The whole text must match its form and the date and time must exist: no February 30,
    no hour 24, no second 60. A fraction is decimal, so '.5' is 500 ms.
    """
    t = F.trim(_col(text))
    form = time_form(text)

    def field(i: int) -> Column:
        pick = None
        for name, pattern in TIME_FORMS.items():
            part = F.regexp_extract(t, pattern, i)
            pick = F.when(form == name, part) if pick is None else pick.when(form == name, part)
        return pick

    matched = None
    for name, pattern in TIME_FORMS.items():
        ok = (form == name) & t.rlike(pattern)
        matched = ok if matched is None else matched | ok
    year, month, day = (field(i).try_cast("int") for i in (1, 2, 3))
    hour, minute, second = (field(i).try_cast("int") for i in (4, 5, 6))
    frac = field(7)
    millis = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 3, "0").try_cast("int"))
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")
    clock_ok = (hour < 24) & (minute < 60) & (second < 60)
    epoch = (
        F.unix_date(date).cast("long") * DAY_MS
        + hour.cast("long") * HOUR_MS
        + minute.cast("long") * 60_000
        + second.cast("long") * 1000
        + millis.cast("long")
    )
    return F.when(matched & date.isNotNull() & clock_ok, epoch)


def epoch_seconds(ms: Column | str) -> Column:
    """Epoch seconds from epoch milliseconds, truncated toward zero."""
    m = _col(ms)
    return ((m - m % 1000) / 1000).cast("long")
