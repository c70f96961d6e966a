"""Clock-time column expressions.

Clock values come as HHMM integers (``830`` is 08:30, ``2400`` midnight) or
as text.  All helpers are native Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def hhmm_hour(c: Column) -> Column:
    """Hour part of an HHMM integer (value div 100)."""
    return F.floor(c / 100).cast("int")


def hhmm_minute(c: Column) -> Column:
    """Minute part of an HHMM integer (value mod 100)."""
    return F.pmod(c, F.lit(100)).cast("int")


def hhmm_to_seconds(c: Column) -> Column:
    """Seconds after midnight of an HHMM integer; 2400 is midnight (0).

    Implicitly zero padded: 5 is 00:05.  Null stays null.
    """
    return (F.pmod(hhmm_hour(c), F.lit(24)) * 3600 + hhmm_minute(c) * 60).cast("int")


def clock_timestamp(date: Column, hhmm: Column) -> Column:
    """Zoneless timestamp of a date plus an HHMM clock value.

    2400 is midnight at the start of the next day: the hour and minute are
    added as an interval, which rolls over the date.
    """
    start = F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date),
                                 F.lit(0), F.lit(0), F.lit(0))
    return start + F.make_dt_interval(F.lit(0), hhmm_hour(hhmm), hhmm_minute(hhmm), F.lit(0))


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight of a timestamp."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))).cast("int")


def weekday(ts: Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(ts)


def strict_hhmm_reason(text: Column) -> Column:
    """First problem of a clock given as text, or null when it is valid.

    The text is trimmed of spaces and tabs, then must be exactly four ASCII
    digits (``bad_format``), with an hour up to 23 (``bad_hour``) and a
    minute up to 59 (``bad_minute``).  ``830`` and ``08ab`` are bad formats,
    ``2400`` a bad hour.
    """
    t = F.btrim(text, F.lit(" \t\r\n"))
    return (F.when(~t.rlike("^[0-9]{4}$"), F.lit("bad_format"))
            .when(F.substring(t, 1, 2).cast("int") > 23, F.lit("bad_hour"))
            .when(F.substring(t, 3, 2).cast("int") > 59, F.lit("bad_minute")))


def strict_hhmm_seconds(text: Column) -> Column:
    """Seconds after midnight of valid four-digit clock text, else null."""
    t = F.btrim(text, F.lit(" \t\r\n"))
    secs = F.substring(t, 1, 2).cast("int") * 3600 + F.substring(t, 3, 2).cast("int") * 60
    return F.when(strict_hhmm_reason(text).isNull() & text.isNotNull(), secs.cast("int"))
