"""Helpers for building SQL fragments safely.

Expressions repeated for every factor are written as SQL. Each needs a single JVM call, whereas the
Column API needs one per operator, and the SQL can be stored in an MLlib ``SQLTransformer``.
"""

import math
import re
from collections.abc import Sequence

_SAFE_LITERAL_PATTERN = re.compile(r"(?!.*__)[\w .=-]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain Chinese characters or start with a digit."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: float | str | Sequence | None) -> str:
    """Format a double, a string or an array of them as a SQL literal that round-trips exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    if isinstance(value, str):
        # Hex encoding protects data values from escaping rules and placeholder substitution.
        return (
            f"'{value}'"
            if _SAFE_LITERAL_PATTERN.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, Sequence):
        return f"array({', '.join(map(literal, value))})"
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def finite_sql(value: str) -> str:
    """Return SQL that casts ``value`` to double, or null if NaN or infinite. Spark orders NaN above infinity."""
    return f"CASE WHEN abs(double({value})) < double('inf') THEN double({value}) END"
