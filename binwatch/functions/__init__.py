"""Column-level building blocks shared by the jobs: value parsing, bin membership and time."""

from binwatch.functions.times import (
    DAY_MS,
    HOUR_MS,
    arrival_ms,
    epoch_seconds,
    floor_hour_ms,
    floor_hour_value,
    hour_timestamp,
    lit_timestamp,
    parse_display_ms,
    time_form,
    to_epoch_ms,
    utc_date,
    utc_text,
)
from binwatch.functions.values import (
    in_bin,
    is_finite,
    is_number,
    lookup_value,
    number_value,
    parse_int,
    value_kind,
)

__all__ = [
    "DAY_MS",
    "HOUR_MS",
    "arrival_ms",
    "epoch_seconds",
    "floor_hour_ms",
    "floor_hour_value",
    "hour_timestamp",
    "in_bin",
    "is_finite",
    "is_number",
    "lit_timestamp",
    "lookup_value",
    "number_value",
    "parse_display_ms",
    "parse_int",
    "time_form",
    "to_epoch_ms",
    "utc_date",
    "utc_text",
    "value_kind",
]
