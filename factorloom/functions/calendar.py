"""Month arithmetic on date and timestamp columns.

Optional date arguments default to the current date. Null column values always produce null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _day(date: Column | str | None) -> Column:
    return F.current_date() if date is None else F.to_date(date)


def month_start(date: Column | str | None = None, offset: int = 0) -> Column:
    """Return the first day of the month ``offset`` months after ``date``."""
    return F.add_months(F.trunc(_day(date), "month"), offset)


def month_end(date: Column | str | None = None, offset: int = 0) -> Column:
    """Return the last day of the month ``offset`` months after ``date``."""
    return F.last_day(F.add_months(_day(date), offset))


def month_key(date: Column | str | None = None, offset: int = 0) -> Column:
    """Return the month ``offset`` months after ``date``, as ``YYYY-MM``."""
    return F.substring_index(F.add_months(_day(date), offset).cast("string"), "-", 2)


def previous_month(date: Column | str | None = None, months: int = 1) -> Column:
    """Subtract ``months`` from ``date`` and format the result as ``YYYY-MM``."""
    return month_key(date, -months)


def next_month(date: Column | str | None = None, months: int = 1) -> Column:
    """Add ``months`` to ``date`` and format the result as ``YYYY-MM``."""
    return month_key(date, months)


def month_number(date: Column | str) -> Column:
    """Return a sequential month index, for window frames measured in months."""
    return F.year(date) * 12 + F.month(date)


def stamp(timestamp: Column | None = None) -> Column:
    """Format a timestamp (default: the current local time) as ``YYYY-MM-DD HH:MM:SS``.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a daylight-saving gap.
    """
    wall_clock = (
        F.localtimestamp() if timestamp is None else timestamp.cast("timestamp_ntz")
    )
    return F.substring_index(wall_clock.cast("string"), ".", 1)


def week_number(timestamp: Column | str) -> Column:
    """Return a sequential index of Monday-to-Sunday weeks, adjusting for the Unix epoch being a Thursday."""
    return F.floor((F.unix_date(F.to_date(timestamp)) + 3) / 7)
