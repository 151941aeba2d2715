"""Column expressions for splitting and checking raw text fields.

Export files are plain comma-separated text written by hand-rolled tools, so
the jobs split them the way those tools do: at every delimiter, ignoring
quotes, with trailing empty pieces dropped. Everything here is a built-in
Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as written in the exports: optional sign, ASCII digits, leading
# zeros allowed, no surrounding spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. No spaces, no NaN or Infinity words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Date-time format of OCCURRED_ON_DATE in the exports.
EXPORT_DATETIME_FORMAT = "M/d/yy H:mm"


def split_dropping_trailing(text: Column | str, delimiter: str) -> Column:
    """Split ``text`` at every ``delimiter`` and drop trailing empty pieces.

    The empty string gives one empty piece and a string made only of
    delimiters gives no pieces; leading and inner empty pieces stay. A null
    input gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    quoted = re.escape(delimiter)
    stripped = F.regexp_replace(text, f"(?:{quoted})+$", "")
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted))
    )


def piece(pieces: Column, index: int) -> Column:
    """The 0-based ``index`` piece of an array, null when absent."""
    return F.get(pieces, F.lit(index))


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an integer that fits in 32 bits."""
    return F.coalesce(
        text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull(), F.lit(False)
    )


def is_decimal_text(text: Column) -> Column:
    """True when ``text`` is a plain decimal number."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def to_int(text: Column) -> Column:
    """``text`` as an int when it is an integer, else null."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal, else null."""
    return F.when(is_decimal_text(text), text.try_cast("double"))
