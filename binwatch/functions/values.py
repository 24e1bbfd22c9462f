"""Column expressions for reading scoring values and testing bin membership.

All of these are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal or exponent form, as in '7', '-0.5', '.5', '5.' or '1e3'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The special words NaN, inf and Infinity, in any case and with an optional sign.
SPECIAL_PATTERN = r"^[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"
# A field that means "no bound" in an interval label.
UNBOUNDED_PATTERN = r"^[+-]?[iI][nN][fF]$"
# An integer sample size: an optional sign and decimal digits, white space around it.
INTEGER_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"

VALUE_KINDS = ("missing", "empty", "number", "not_number")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: Column | str) -> Column:
    """True when the text, trimmed of spaces, is a number (NaN and infinities included)."""
    t = F.trim(_col(text))
    return t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_PATTERN)


def number_value(text: Column | str) -> Column:
    """The double value of a number text, NULL when the text is not a number."""
    t = F.trim(_col(text))
    low = F.lower(t)
    special = (
        F.when(low.contains("nan"), F.lit(float("nan")))
        .when(low.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")).when(
        t.rlike(SPECIAL_PATTERN), special
    )


def value_kind(raw: Column | str) -> Column:
    """Classify a raw value text: 'missing', 'empty', 'number' or 'not_number'."""
    r = _col(raw)
    return (
        F.when(r.isNull(), F.lit("missing"))
        .when(r == "", F.lit("empty"))
        .when(is_number(r), F.lit("number"))
        .otherwise(F.lit("not_number"))
    )


def is_finite(x: Column | str) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    v = _col(x)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def lookup_value(direction: Column | str, variable: Column | str,
                 inputs: Column | str = "inputs", outputs: Column | str = "outputs") -> Column:
    """The raw text of a variable: from inputs for direction '1', from outputs otherwise."""
    var = _col(variable)
    return F.when(_col(direction) == "1", F.try_element_at(_col(inputs), var)).otherwise(
        F.try_element_at(_col(outputs), var)
    )


def in_bin(x: Column | str, lo: Column | str = "lo", hi: Column | str = "hi",
           lo_closed: Column | str = "lo_closed", hi_closed: Column | str = "hi_closed") -> Column:
    """Membership of a value in a compiled bin.

    The value must be neither NULL nor NaN; on each side the bound is NULL (unbounded), or the
    value is strictly inside it, or that side is closed and the value equals the bound. The
    NaN guard matters because Spark orders NaN above every other double.
    """
    v, a, b = _col(x), _col(lo), _col(hi)
    lower_ok = a.isNull() | (v > a) | (_col(lo_closed) & (v == a))
    upper_ok = b.isNull() | (v < b) | (_col(hi_closed) & (v == b))
    return F.coalesce(v.isNotNull() & ~F.isnan(v) & lower_ok & upper_ok, F.lit(False))


def parse_int(text: Column | str) -> Column:
    """An integer text with surrounding white space, or NULL if it is not one or overflows."""
    digits = F.regexp_extract(_col(text), INTEGER_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))
