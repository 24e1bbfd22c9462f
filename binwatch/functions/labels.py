"""Reading a bin label: an interval such as '[10,50)' or '(-inf,0.1]', or a point such as '24.0'.

An interval begins with '[' or '(', ends with ']' or ')' and holds exactly two comma-separated
fields, each trimmed of spaces. 'inf', '+inf' or '-inf' in any case is an unbounded side (a
NULL bound, open); any other field must be a number other than NaN ('Infinity' stays a
numeric bound). '[' and ']' close their side. A label with none of the four brackets that is
such a number v is the closed point [v, v]. Anything else ('web', ']0,1[', '[0,1,2]', '[1]',
empty or NULL) is invalid. Numbers follow the same rule as scoring values.
"""

from __future__ import annotations

import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwatch.functions.values import DECIMAL_PATTERN, SPECIAL_PATTERN, UNBOUNDED_PATTERN

# Ship this module's code with the tasks that use it, so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECIMAL = re.compile(DECIMAL_PATTERN)
_SPECIAL = re.compile(SPECIAL_PATTERN)
_UNBOUNDED = re.compile(UNBOUNDED_PATTERN)
_INVALID = (None, None, None, None, None, False)


def number_text(text: str) -> float | None:
    """The value of a number text trimmed of spaces, or None if it is not a number."""
    t = text.strip(" ")
    if _DECIMAL.match(t):
        return float(t)
    if _SPECIAL.match(t):
        low = t.lower()
        if "nan" in low:
            return math.nan
        return -math.inf if low.startswith("-") else math.inf
    return None


def _bound(field: str) -> tuple[bool, float | None]:
    """(ok, bound) of one interval field; an unbounded side has bound None."""
    if _UNBOUNDED.match(field):
        return True, None
    value = number_text(field)
    if value is None or math.isnan(value):
        return False, None
    return True, value


def compile_label_text(label: str | None) -> tuple:
    """(lo, hi, lo_closed, hi_closed, is_point, valid) of one label."""
    if label is None:
        return _INVALID
    lab = label.strip(" ")
    if lab[:1] in ("[", "(") and lab[-1:] in ("]", ")") and len(lab) >= 2:
        fields = [f.strip(" ") for f in lab[1:-1].split(",")]
        if len(fields) != 2:
            return _INVALID
        (ok_lo, lo), (ok_hi, hi) = _bound(fields[0]), _bound(fields[1])
        if not (ok_lo and ok_hi):
            return _INVALID
        return (lo, hi, lab[0] == "[" and lo is not None, lab[-1] == "]" and hi is not None,
                False, True)
    if any(b in lab for b in "[]()"):
        return _INVALID
    value = number_text(lab)
    if value is None or math.isnan(value):
        return _INVALID
    return (value, value, True, True, True, True)


COMPILED_COLUMNS = ["lo", "hi", "lo_closed", "hi_closed", "is_point", "valid"]
COMPILED_TYPE = T.StructType(
    [
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("lo_closed", T.BooleanType()),
        T.StructField("hi_closed", T.BooleanType()),
        T.StructField("is_point", T.BooleanType()),
        T.StructField("valid", T.BooleanType()),
    ]
)


@F.pandas_udf(COMPILED_TYPE)
def compile_labels(labels: pd.Series) -> pd.DataFrame:
    """Arrow-batched form of `compile_label_text` for a label column."""
    rows = [compile_label_text(None if v is None or v is pd.NA else v) for v in labels]
    frame = pd.DataFrame(rows, columns=COMPILED_COLUMNS)
    return frame.astype(
        {"lo": "float64", "hi": "float64", "lo_closed": "boolean", "hi_closed": "boolean",
         "is_point": "boolean", "valid": "boolean"}
    )
