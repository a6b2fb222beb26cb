"""Argument and schema checks that fail before any Spark job starts."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


def require_choice(name: str, value: object, choices: Collection[str]) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"unknown {name} {value!r}; expected one of {', '.join(choices)}"
        )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any columns missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"absent columns: {', '.join(missing_columns)}")


def require_numeric(df: DataFrame, columns: Collection[str]) -> None:
    """Raise ``ValueError`` listing any columns that are missing or non-numeric."""
    if not columns:
        raise ValueError("at least one numeric column is needed")
    require_columns(df, columns)
    data_types = {field.name: field.dataType for field in df.schema}
    non_numeric_columns = [
        name for name in columns if not isinstance(data_types[name], NumericType)
    ]
    if non_numeric_columns:
        details = ", ".join(
            f"{name} ({data_types[name].simpleString()})"
            for name in non_numeric_columns
        )
        raise ValueError(f"columns are not numeric: {details}")
