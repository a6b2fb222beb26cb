"""Missing-value handling and aggregates that are exact on constant input."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.sql import finite_sql, quote


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(finite_sql(quote(name)))


def finite_columns(names: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its ``finite_or_null`` expression, for use with ``withColumns``."""
    return {name: finite_or_null(name) for name in names}


def all_finite(*names: str) -> Column:
    """Return true where all named columns are finite, otherwise false or null. Supports Parquet predicate pushdown."""
    predicates = (
        f"{quote(name)} > double('-inf') AND {quote(name)} < double('inf')"
        for name in names
    )
    return F.expr(" AND ".join(predicates))


def nan_to_null(name: str) -> Column:
    """Cast the column to double, replacing NaN with null. Infinities are preserved."""
    return F.expr(f"nanvl(double({quote(name)}), NULL)")


def varies(name: str) -> Column:
    """Return whether the group has at least two distinct values.

    Variance is unreliable here because merging partial aggregates leaves a rounding error of about 1e-34.
    """
    return F.expr(f"min({quote(name)}) < max({quote(name)})")


def exact_mean(name: str, weight: str | None = None) -> Column:
    """Return the group mean, optionally weighted by a positive ``weight`` column. Exact for constant input."""
    x = quote(name)
    mean = (
        f"sum({quote(weight)} * {x}) / sum({quote(weight)})" if weight else f"avg({x})"
    )
    return F.expr(f"IF(min({x}) = max({x}), min({x}), {mean})")


def sample_stddev(name: str) -> Column:
    """Return the group's sample standard deviation: exactly 0 for equal values and null for fewer than two."""
    x = quote(name)
    return F.expr(f"IF(count({x}) > 1 AND min({x}) = max({x}), 0D, stddev_samp({x}))")
