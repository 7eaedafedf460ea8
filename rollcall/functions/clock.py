"""Calendar and clock expressions over zone-less school-local timestamps.

All times are ``TIMESTAMP_NTZ`` already in school-local time (default zone
Asia/Manila), so no expression here shifts zones or depends on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHOOL_ZONE = "Asia/Manila"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

#: English short and long weekday names, Monday first.
DAYS_SHORT = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
DAYS_LONG = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ts)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (floor)."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def second_of_day(ts: Column) -> Column:
    """hour * 3600 + minute * 60 + second."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)).cast("int")


def day_short(d: Column) -> Column:
    """English short weekday name (Mon..Sun) of a date or timestamp."""
    return F.date_format(d, "EEE")


def day_long(d: Column) -> Column:
    """English long weekday name (Monday..Sunday)."""
    return F.date_format(d, "EEEE")


def at_second(date: Column, seconds: Column) -> Column:
    """The zone-less timestamp ``seconds`` after midnight of ``date``."""
    return F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))


def day_clock(seconds: Column) -> Column:
    """``07:30:00`` style for seconds after midnight."""
    parts = [F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60]
    return F.concat_ws(":", *[F.lpad(p.cast("string"), 2, "0") for p in parts])


def plus_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), ts)


def long_clock_label(ts: Column) -> Column:
    """``1:05:09 PM`` style; NULL gives ''."""
    return F.coalesce(F.date_format(ts, "h:mm:ss a"), F.lit(""))


def short_clock_label(ts: Column) -> Column:
    """``1:05 pm`` style; NULL gives ''."""
    return F.coalesce(F.lower(F.date_format(ts, "h:mm a")), F.lit(""))


def flag_time_label(ts: Column) -> Column:
    """``Fri Feb 13, 01:05 PM`` style; NULL stays NULL."""
    return F.date_format(ts, "EEE MMM d, hh:mm a")


#: Local time text ``yyyy-MM-dd HH:mm:ss`` with each part captured.
LOCAL_TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def parse_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a zone-less timestamp; NULL when the
    text has another shape or is not a real time (month 13, Feb 30, 24:00:00).

    Built from the parts, so the result never depends on the session time zone.
    """
    parts = [F.regexp_extract(text, LOCAL_TIME_TEXT, i).try_cast("int") for i in range(1, 7)]
    shaped = F.coalesce(text.rlike(LOCAL_TIME_TEXT), F.lit(False))
    return F.when(shaped & (parts[5] < 60) & (parts[3] < 24),
                  F.try_make_timestamp_ntz(*parts))


def month_start(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}-01"


def month_end(year: int, month: int) -> str:
    import calendar

    return f"{year:04d}-{month:02d}-{calendar.monthrange(year, month)[1]:02d}"
