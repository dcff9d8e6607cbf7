"""Text cleaning and parsing expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen;
none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: space, tab, newline, carriage return,
# form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"

# A finite decimal number: optional sign, digits, optional point and
# fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Accepted upload timestamp layout: date, space or T, time, then an optional
# UTC marker.  Every accepted form is UTC.
UTC_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}( UTC|Z|\+00:00)?$"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when NULL or empty after trimming."""
    t = trim_ws(c)
    return t.isNull() | (t == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, NULL when blank."""
    return F.nullif(trim_ws(c), F.lit(""))


def parse_decimal(c: Column | str) -> Column:
    """Parse a trimmed finite decimal number; NULL for anything else.

    ``NaN``, ``inf``, comma decimals and overflowing exponents give NULL.
    A negative zero reads as zero.
    """
    t = trim_ws(c)
    value = t.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_PATTERN) & finite, value + F.lit(0.0))


def parse_utc_timestamp(c: Column | str) -> Column:
    """Parse an upload timestamp in one of the accepted UTC layouts; NULL otherwise."""
    t = trim_ws(c)
    core = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8))
    parsed = F.try_to_timestamp(core, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(t.rlike(UTC_TIMESTAMP_PATTERN), parsed)


def title_words(c: Column | str) -> Column:
    """Underscores become spaces and each word is capitalised, the rest lower case."""
    return F.initcap(F.translate(as_col(c), "_", " "))


def html_escape(c: Column | str) -> Column:
    """Escape the five HTML-special characters ``& < > " '``."""
    x = as_col(c)
    x = F.replace(x, F.lit("&"), F.lit("&amp;"))
    x = F.replace(x, F.lit("<"), F.lit("&lt;"))
    x = F.replace(x, F.lit(">"), F.lit("&gt;"))
    x = F.replace(x, F.lit('"'), F.lit("&quot;"))
    return F.replace(x, F.lit("'"), F.lit("&#x27;"))
