"""Text tokenisation. Long texts are never truncated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.sql import quote


def terms_sql(name: str) -> str:
    """Return the SQL expression for ``terms``, for use in saved models."""
    return _extract_all_sql(name, r"[\p{L}\p{N}]+")


def terms(name: str) -> Column:
    """Extract lower-cased Unicode alphanumeric tokens in order. Null text yields an empty array."""
    return F.expr(terms_sql(name))


def words_sql(name: str) -> str:
    """Return SQL that extracts the ``terms`` containing at least one letter."""
    return _extract_all_sql(name, r"(?<!\p{N})\p{N}*+\p{L}[\p{L}\p{N}]*")


def _extract_all_sql(name: str, pattern: str) -> str:
    return f"regexp_extract_all(lower(coalesce({quote(name)}, '')), r'{pattern}', 0)"
