"""Time bucketing, calendar parts, fact keys and rounding.

All of them assume a UTC session (see :func:`hearthwatch.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_bucket(ts: Column) -> Column:
    """Truncate an instant to its UTC hour."""
    return F.date_trunc("hour", ts)


def day_bucket(ts: Column) -> Column:
    """The UTC date of an instant."""
    return F.to_date(ts)


def month_start(c: Column) -> Column:
    """First day of the month of a date or time."""
    return F.trunc(F.to_date(c), "month")


def hour_of_day(ts: Column) -> Column:
    """Hour of day, 0-23, as a 64-bit integer."""
    return F.hour(ts).cast("long")


def day_of_week(ts: Column) -> Column:
    """Day of week with Sunday = 0, as a 64-bit integer."""
    return (F.dayofweek(ts) - 1).cast("long")


def calendar_parts(ts: Column) -> tuple[Column, Column]:
    """Hour of day and day of week (Sunday = 0)."""
    return hour_of_day(ts), day_of_week(ts)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch of an instant."""
    return F.unix_seconds(ts)


def fact_key(device_id: Column, hour: Column) -> Column:
    """Hex MD5 of ``device_id``, ``'_'`` and the hour as ``yyyy-MM-dd HH:mm:ss+00``.

    ``concat`` keeps NULL inputs visible: a NULL hour gives a NULL key.
    """
    return F.md5(
        F.concat(device_id, F.lit("_"), F.date_format(hour, "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))
    )


def round_measure(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero, as ``round(x*10^d)/10^d``.

    Scaling first keeps the result equal to rounding the binary value, which
    ``F.round(c, d)`` on the decimal text of a double does not.
    """
    scale = float(10**digits)
    return F.round(c * F.lit(scale)) / F.lit(scale)


def exact_part(c: Column) -> Column:
    """A double as a decimal with twelve places, so that sums don't depend on the order of rows.

    NULL for what has no such decimal: NaN, infinities, and values of 1e16 and
    more, between which a double has no fractions left to lose.
    """
    return c.try_cast("decimal(28,12)")


def rest_part(c: Column) -> Column:
    """What :func:`exact_part` leaves out."""
    return F.when(exact_part(c).isNull(), c)


def total_of_parts(exact: Column, rest: Column) -> Column:
    """The sum, as a double, of values summed up in their two parts."""
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))
