"""Parsing expressions: strict rules fail the job, lenient rules give NULL.

A strict rule raises only when an action evaluates its column, so a job that
must validate a column has to compute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthwatch.functions.text import strip_text

# A lenient number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, or inf/infinity; case-insensitive.
NUMBER_PATTERN = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)$"

# A strict integer: optional sign and decimal digits.
INTEGER_PATTERN = r"^[+-]?\d+$"

# An ISO instant: date, 'T' or space, time with optional seconds and fraction,
# then 'Z' or a numeric offset.
INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
)

# Formats of mixed date-time text, tried in this order: ISO year-month-day with
# a space or 'T', day-first, then month-first. A date alone means midnight.
ISO_FORMATS = ("yyyy-MM-dd[ HH:mm:ss]", "yyyy-MM-dd'T'HH:mm:ss")
DAY_FIRST_FORMAT = "d/M/yyyy[ H:mm[:ss]]"
MONTH_FIRST_FORMAT = "M/d/yyyy[ H:mm[:ss]]"
MIXED_FORMATS = ISO_FORMATS + (DAY_FIRST_FORMAT, MONTH_FIRST_FORMAT)

WALL_CLOCK_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _fail(what: str, c: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"cannot read {what}: "), F.coalesce(c, F.lit("NULL"))))


def parse_int(c: Column, what: str = "integer") -> Column:
    """Strict 64-bit integer: surrounding white space ignored, optional sign.

    NULL, decimals and any other text fail the job.
    """
    s = strip_text(c)
    v = s.try_cast("long")
    return F.when(s.rlike(INTEGER_PATTERN) & v.isNotNull(), v).otherwise(_fail(what, c))


def parse_number(c: Column) -> Column:
    """Lenient double: a decimal with optional sign, fraction and exponent, or inf.

    Anything else (``'0,27'``, ``'N/A'``, ``'NaN'``, ``'£4'``, empty) is NULL.
    """
    s = strip_text(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_bool(c: Column) -> Column:
    """``true``/``false`` in any case; anything else, padded text included, is NULL."""
    lowered = F.lower(c)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def _first_fit(s: Column, formats: tuple[str, ...]) -> Column:
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(f)) for f in formats])


def parse_mixed_timestamp(c: Column, what: str = "date-time") -> Column:
    """Strict wall-clock time from mixed formats (ISO, else day-first, else month-first).

    Returns ``timestamp_ntz``. NULL stays NULL; text fitting no format, or an
    impossible date, fails the job. The session zone must be UTC.
    """
    s = strip_text(c)
    v = _first_fit(s, MIXED_FORMATS).cast("timestamp_ntz")
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        v.isNotNull(), v
    ).otherwise(_fail(what, c))


def parse_mixed_date(c: Column, what: str = "date") -> Column:
    """As :func:`parse_mixed_timestamp`, cut to the date."""
    return F.to_date(parse_mixed_timestamp(c, what))


def parse_instant(c: Column, what: str = "instant") -> Column:
    """Strict ISO instant with ``Z`` or a numeric offset, converted to UTC.

    NULL stays NULL; any other text fails the job.
    """
    v = c.try_cast("timestamp")
    return F.when(c.isNull(), F.lit(None).cast("timestamp")).when(
        c.rlike(INSTANT_PATTERN) & v.isNotNull(), v
    ).otherwise(_fail(what, c))


def parse_wall_clock(c: Column, what: str = "wall-clock time") -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` wall-clock time as ``timestamp_ntz``."""
    v = F.try_to_timestamp(strip_text(c), F.lit(WALL_CLOCK_FORMAT)).cast("timestamp_ntz")
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        v.isNotNull(), v
    ).otherwise(_fail(what, c))
