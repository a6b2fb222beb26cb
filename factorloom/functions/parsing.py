"""Parse vendor strings into typed values. Surrounding spaces are trimmed and invalid input yields null by default."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-M-D, YYYY/M/D or YYYYMMDD, optionally followed by a time of day.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}(-\d\d?-\d\d?|/\d\d?/\d\d?|\d{4})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
# A year and month, optionally followed by a hyphen and any suffix.
_MONTH_PATTERN = r"\A[1-9]\d{3}-(0?[1-9]|1[0-2])(-|\z)"
# A decimal number. A plain cast would also accept "NaN", "inf", "1.5d" and hexadecimal.
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"

_MISSING_TIMESTAMP_VALUES = ("", "NaT")


def is_missing_timestamp(text: Column | str) -> Column:
    """Return whether a timestamp string is null, blank or ``NaT``."""
    return F.coalesce(F.trim(text), F.lit("")).isin(*_MISSING_TIMESTAMP_VALUES)


def parse_timestamp(text: Column | str, *, strict: bool = False) -> Column:
    """Parse a string as ``timestamp_ntz``. Out-of-range days and hours never roll over.

    With ``strict``, a non-missing value that cannot be parsed fails the job with an error quoting the value.
    """
    trimmed = F.trim(text)
    hyphenated = F.regexp_replace(
        F.replace(trimmed, F.lit("/"), F.lit("-")), r"\A(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
    )
    timestamp = F.when(
        trimmed.rlike(_TIMESTAMP_PATTERN), hyphenated.try_cast("timestamp_ntz")
    )
    if not strict:
        return timestamp
    parse_error = F.raise_error(F.concat(F.lit("not a date: '"), trimmed, F.lit("'")))
    return F.coalesce(timestamp, F.when(~is_missing_timestamp(text), parse_error))


def parse_month(text: Column | str) -> Column:
    """Parse a string such as ``2021-04``, ``2021-4`` or ``2021-04-15`` into the first day of that month."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_MONTH_PATTERN),
        F.substring_index(trimmed, "-", 2).try_cast("date"),
    )


def parse_number(text: Column | str) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    return F.when(
        trimmed.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )
