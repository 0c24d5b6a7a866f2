"""Strict date and time parsing, ages and age bands.

Dates are accepted only when written ``yyyy-MM-dd`` with a 4-digit year and
2-digit month and day, and only when the day exists.  Voting times are
``yyyy-MM-dd`` then a blank or ``T`` then ``HH:mm:ss`` with an optional fraction
of up to six digits.  Anything else parses to NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotspark.schema import BIRTH_DATE, VOTING_DATE

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]"
                r"([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?$")

# Age bands of the national breakdown, by lower bound.
AGE_BANDS = [("18-29", 18), ("30-44", 30), ("45-64", 45), ("65+", 65)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; NULL for any other form or an
    impossible day such as ``1983-02-30``."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def age_years(voting_date: Column, birth_date: Column) -> Column:
    """Whole days between the dates over 365, truncated toward zero (int).

    This is not a calendar age: leap days make it a year high just before a
    birthday (born 1983-06-12 is 40 on 2023-06-06).
    """
    return (F.datediff(voting_date, birth_date) / F.lit(365)).cast("int")


def voter_age(birth: Column | str = BIRTH_DATE, voting: Column | str = VOTING_DATE) -> Column:
    """Age of a ballot's voter from the raw date strings, NULL if either is unreadable."""
    return age_years(strict_date(voting), strict_date(birth))


def age_band(age: Column | str) -> Column:
    """``18-29``, ``30-44``, ``45-64``, ``65+``; ``unknown`` for NULL or under 18."""
    a = _col(age)
    expr = F.lit("unknown")
    for label, low in AGE_BANDS:
        expr = F.when(a >= low, F.lit(label)).otherwise(expr)
    return F.when(a.isNull(), F.lit("unknown")).otherwise(expr)


def _utc_instant(text: Column | str) -> Column:
    """The voting time read as a UTC instant (TIMESTAMP); NULL when unreadable.

    One pattern check, then one strict parse with an explicit ``+0000`` offset,
    so the session time zone never shifts the wall-clock value.
    """
    t = _col(text)
    normal = F.concat(F.regexp_replace(t, "T", " "), F.lit(" +0000"))
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"))
    return F.when(t.rlike(TIME_PATTERN), parsed)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def voting_timestamp(text: Column | str) -> Column:
    """The wall-clock voting time as TIMESTAMP_NTZ; NULL when unreadable."""
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_utc_instant(text)), epoch)


def utc_micros(text: Column | str) -> Column:
    """Microseconds since the epoch of a voting time read as a UTC time."""
    return F.unix_micros(_utc_instant(text))
