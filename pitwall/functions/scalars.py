"""Scalar column expressions.

Everything here is a composition of built-in functions, so it runs inside
whole-stage code generation with no Python worker.  Patterns are anchored with
``\\A`` and ``\\z`` because Java's ``$`` also matches before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A start time is exactly HH:mm:ss, hour 00-23, minute and second 00-59.
CLOCK_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# Pit-lane durations: seconds with three decimals, or minutes:seconds.fff.
SECONDS_FFF = r"\A([0-9]+)\.([0-9]{3})\z"
MINUTES_SS_FFF = r"\A([0-9]+):([0-9]{2})\.([0-9]{3})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_clock_time(time: Column | str) -> Column:
    """True when the text is a valid ``HH:mm:ss`` clock time (NULL for NULL)."""
    return _col(time).rlike(CLOCK_TIME)


def race_start_timestamp(date: Column | str, time: Column | str) -> Column:
    """The race start as a UTC timestamp, NULL for a missing date or a bad time.

    A malformed time (``\\N``, empty, ``1400``, ``25:10:00`` ...) yields NULL and
    never fails the load.
    """
    d, t = _col(date), _col(time)
    return F.when(
        d.isNotNull() & is_clock_time(t),
        F.make_timestamp(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring(t, 1, 2).cast("int"),
            F.substring(t, 4, 2).cast("int"),
            F.substring(t, 7, 2).cast("decimal(8,6)"),
            F.lit("UTC"),
        ),
    )


def duration_ms(text: Column | str) -> Column:
    """Milliseconds of a pit-lane duration written ``s.fff`` or ``m:ss.fff``."""
    t = _col(text)
    seconds_form = (F.regexp_extract(t, SECONDS_FFF, 1).try_cast("bigint") * 1000
                    + F.regexp_extract(t, SECONDS_FFF, 2).try_cast("bigint"))
    minutes_form = (F.regexp_extract(t, MINUTES_SS_FFF, 1).try_cast("bigint") * 60000
                    + F.regexp_extract(t, MINUTES_SS_FFF, 2).try_cast("bigint") * 1000
                    + F.regexp_extract(t, MINUTES_SS_FFF, 3).try_cast("bigint"))
    return (F.when(t.rlike(SECONDS_FFF), seconds_form)
            .when(t.rlike(MINUTES_SS_FFF), minutes_form))


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """Forename, one space, surname, exactly as delivered; NULL if a part is NULL."""
    return F.concat(_col(forename), F.lit(" "), _col(surname))


def position_points(position: Column | str, base: int = 11) -> Column:
    """Score a finishing position as ``base - position``."""
    return F.lit(base) - _col(position)


def truncate_to_int(value: Column | str) -> Column:
    """Truncate toward zero into an int (12.5 -> 12, -1.5 -> -1)."""
    return _col(value).cast("int")
