"""Reading dates in a given form, strictly, with built-in column expressions only."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from binwatch.functions.times import DAY_MS, HOUR_MS

#: Letters of a form, their largest number of digits, and the field's value where the form lacks it.
FIELDS = {"y": (4, 1970), "M": (2, 1), "d": (2, 1), "H": (2, 0), "m": (2, 0), "s": (2, 0), "S": (3, 0)}


def compile_pattern(fmt: str) -> tuple[str, list[tuple[str, int]]]:
    """A regular expression for a whole text of the form `fmt`, and its fields (letter, digits) in order.

    Each field has exactly as many digits as its letters; text between single quotes and anything
    that is no letter stands for itself, two quotes for one.
    """
    pattern, fields = "", []
    for found in re.finditer(r"'(?P<quoted>(?:[^']|'')*)'|(?P<letters>([A-Za-z])\3*)|(?P<other>.)", fmt, re.DOTALL):
        letters = found["letters"]
        if letters is None:
            plain = found["other"] if found["quoted"] is None else found["quoted"].replace("''", "'") or "'"
            pattern += re.escape(plain)
            continue
        most = FIELDS.get(letters[0], (0,))[0]
        if len(letters) > most or letters[0] in (letter for letter, _ in fields):
            raise ValueError(f"{letters!r} in the date form {fmt!r} is unknown, too long or repeated")
        fields.append((letters[0], len(letters)))
        pattern += f"([0-9]{{{len(letters)}}})"
    return f"^{pattern}\\z", fields


def read_date_ms(text: Column, fmt: str) -> Column:
    """UTC epoch milliseconds of a text of the form `fmt`, spaces around it ignored; else NULL.

    The date and time must exist: no February 30, no hour 24. A fraction is decimal: '5' is 500 ms.
    """
    pattern, fields = compile_pattern(fmt)
    trimmed = F.trim(text)
    value = {letter: F.lit(missing) for letter, (_, missing) in FIELDS.items()}
    for group, (letter, digits) in enumerate(fields, 1):
        part = F.regexp_extract(trimmed, pattern, group)
        if letter == "S":
            part = F.rpad(part, 3, "0")
        elif letter == "y" and digits == 2:
            part = F.concat(F.lit("20"), part)
        value[letter] = part.try_cast("int")
    date = F.try_to_date(F.format_string("%04d-%02d-%02d", *(value[f] for f in "yMd")), "yyyy-MM-dd")
    exists = trimmed.rlike(pattern) & date.isNotNull() & (value["H"] < 24) & (value["m"] < 60) & (value["s"] < 60)
    clock = value["H"] * HOUR_MS + value["m"] * 60_000 + value["s"] * 1000 + value["S"]
    return F.when(exists, F.unix_date(date).cast("long") * DAY_MS + clock)
