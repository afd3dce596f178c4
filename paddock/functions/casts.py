"""Strict casts that never fail a job.

Spark's own string casts trim white space and accept several date layouts; the race model
wants a value only when the text is exactly an integer or an ISO calendar date, and NULL
otherwise, whatever the ANSI setting of the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_int(c: Column) -> Column:
    """Text (or a number) to int: optional sign and digits within int range, else NULL."""
    text = c.cast("string")
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def strict_date(c: Column) -> Column:
    """Text to date: a real calendar date written yyyy-mm-dd, else NULL ('30/09/1997' gives NULL)."""
    text = c.cast("string")
    return F.when(text.rlike(_ISO_DATE_TEXT), text.try_cast("date"))


def narrow_int(c: Column) -> Column:
    """A bigint to int, NULL when it does not fit."""
    return c.try_cast("int")


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_day_end(day: Column) -> Column:
    """The last microsecond (UTC) of a calendar date."""
    days = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long")
    return F.timestamp_micros((days + 1) * F.lit(_MICROS_PER_DAY) - 1)
