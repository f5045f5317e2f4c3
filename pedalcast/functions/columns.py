"""Scalar rules for trip fields, as Spark column expressions.

The rules follow how the ingest and analytics jobs read text:

* blank: null, empty, or only white space (Java's notion of white space, so a
  tab or an em space is blank while a no-break space is not);
* day: the first 10 characters of ``start_time``, unchecked, or null when the
  text is shorter;
* duration: ``tripduration`` with every comma removed and outer white space
  (control characters and space) trimmed, read as a decimal number with an
  optional sign, exponent and trailing ``d``/``D``/``f``/``F``.  ``NaN``,
  ``Infinity``, hex floats and other text give null, as does an overflow to
  infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any character that is not white space in Java's Character.isWhitespace sense.
_NON_BLANK = r"\P{javaWhitespace}"

# A decimal number as Double.parseDouble reads it, without NaN, Infinity or hex forms.
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?$"

# Leading or trailing characters at or below U+0020, which String.trim() removes.
_OUTER_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"

# One CSV field after a comma: stretches outside quotes without a comma, and quoted
# stretches (the last one may lack its end).  The line is prefixed with a comma so every
# match is non-empty; possessive quantifiers keep the stack flat however long a field is.
_CSV_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_empty(c: Column | str) -> Column:
    """Null text read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def not_blank(c: Column | str) -> Column:
    """True when the text has at least one non-white-space character; never null."""
    return F.coalesce(_col(c).rlike(_NON_BLANK), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or all-white-space text."""
    return ~not_blank(c)


def day_of(start_time: Column | str) -> Column:
    """The trip's day: the first 10 characters of ``start_time``; null if shorter."""
    s = _col(start_time)
    return F.when(F.length(s) >= 10, F.substring(s, 1, 10))


def utc_date(timestamp: Column | str) -> Column:
    """The calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(timestamp)) / F.lit(86_400_000_000)).cast("int"))


def duration_text(tripduration: Column | str) -> Column:
    """``tripduration`` with commas removed and outer control/space characters trimmed."""
    no_commas = F.regexp_replace(_col(tripduration), ",", "")
    return F.regexp_replace(no_commas, _OUTER_CONTROL, "")


def is_decimal_number(text: Column | str) -> Column:
    """True when cleaned duration text is a decimal number; never null."""
    return F.coalesce(_col(text).rlike(DECIMAL_NUMBER), F.lit(False))


def duration_of(tripduration: Column | str) -> Column:
    """Duration in seconds as a finite double, or null when the text is not a
    finite decimal number.  Negative values are kept."""
    text = duration_text(tripduration)
    value = F.regexp_replace(text, "[dDfF]$", "").try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(is_decimal_number(text) & finite, value)


def split_csv_line(line: Column | str) -> Column:
    """Split one CSV line into its text fields.

    Commas inside double quotes do not split; a quoted field loses its enclosing
    quotes and a doubled quote inside it becomes one.  Nothing is trimmed, an empty
    field is ``''`` and the array has as many elements as the line has fields.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
