"""Outlier bounds: fit them on one table, then clip or trim that table or any other.

Bounds are a regular DataFrame with ``factor``, ``lower_bound`` and ``upper_bound``, so they can be saved
and inspected. They are fitted on finite values only, and a null bound means unbounded.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite
from factorloom.functions.sql import quote
from factorloom.operators import quantiles
from factorloom.operators.columnwise import (
    cells_with_statistics,
    column_moments,
    column_name_from_position,
    cell_expression,
    rewrite_columns,
)
from factorloom.runtime import checkpoint
from factorloom.validation import require_choice, require_numeric

METHODS = ("Percentile", "MAD", "Sigma")
BOUND_COLUMNS = ("lower_bound", "upper_bound")

# Templates for rewrite_columns. An unguarded least(greatest(...)) would replace null and NaN with a bound.
CLIP_TEMPLATE = (
    "CASE WHEN isnan({x}) THEN NULL WHEN {x} < {lower_bound} THEN {lower_bound} "
    "WHEN {x} > {upper_bound} THEN {upper_bound} ELSE double({x}) END"
)
CLIP_FINITE_TEMPLATE = "IF(abs(double({x})) < double('inf'), least(greatest({x}, {lower_bound}), {upper_bound}), NULL)"

# Relative tolerance within which a value is treated as equal to a bound.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OutlierRule:
    """Configuration for fitting outlier bounds.

    ``Percentile`` uses the ``lower`` and ``upper`` quantiles, ``MAD`` the median plus and minus ``n_mad``
    unscaled median absolute deviations, and ``Sigma`` the mean plus and minus ``n_sigma`` sample standard
    deviations. If ``rank_error`` is set, quantiles and medians are approximated with sketches in fewer passes.
    """

    method: str = "Percentile"
    lower: float = 0.1
    upper: float = 0.9
    n_mad: float = 5
    n_sigma: float = 3
    rank_error: float | None = None

    def __post_init__(self) -> None:
        require_choice("outlier method", self.method, METHODS)
        if not 0 <= self.lower <= self.upper <= 1:
            raise ValueError(
                f"expected 0 <= lower <= upper <= 1, not {self.lower} and {self.upper}"
            )
        if min(self.n_mad, self.n_sigma) < 0:
            raise ValueError("the number of deviations cannot be negative")

    def fit(
        self, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute bounds for each column, over the whole table or within each ``by`` group."""
        if self.method == "Sigma":
            return sigma_bounds(df, columns, self.n_sigma, by=by)
        if self.method == "MAD":
            return mad_bounds(
                df, columns, self.n_mad, by=by, rank_error=self.rank_error
            )
        return percentile_bounds(
            df, columns, self.lower, self.upper, by=by, rank_error=self.rank_error
        )


DEFAULT_RULE = OutlierRule()


class OutlierResult(NamedTuple):
    """The clipped or trimmed data and the bounds that were applied."""

    data: DataFrame
    bounds: DataFrame


def treat_outliers(
    df: DataFrame,
    columns: Sequence[str],
    rule: OutlierRule = DEFAULT_RULE,
    *,
    fit_on: DataFrame | None = None,
    action: str = "clip",
    by: Sequence[str] = (),
) -> OutlierResult:
    """Fit bounds on ``fit_on`` (``df`` by default) and use them to ``clip`` or ``trim`` ``df``."""
    actions = {"clip": clip, "trim": trim}
    require_choice("action", action, actions)
    require_numeric(df, columns)
    bounds = checkpoint(rule.fit(df if fit_on is None else fit_on, columns, by))
    return OutlierResult(actions[action](df, bounds, columns, by), bounds)


def percentile_bounds(
    df: DataFrame,
    columns: Sequence[str],
    lower: float = 0.05,
    upper: float = 0.95,
    *,
    by: Sequence[str] = (),
    rank_error: float | None = None,
) -> DataFrame:
    """Compute bounds at two quantiles, linearly interpolated or, if ``rank_error`` is set, approximated."""
    if rank_error is None:
        statistics = quantiles.exact_quantiles(df, columns, [lower, upper], by)
    else:
        statistics = quantiles.approximate_quantiles(
            df, columns, [lower, upper], by, rank_error=rank_error
        )
    return _bounds_from_quantiles(statistics)


def expanding_percentile_bounds(
    df: DataFrame,
    columns: Sequence[str],
    step_col: str,
    steps: range,
    lower: float = 0.1,
    upper: float = 0.9,
) -> DataFrame:
    """Compute exact percentile bounds for each of ``steps``, over rows whose ``step_col`` is at most that step."""
    return _bounds_from_quantiles(
        quantiles.expanding_quantiles(df, columns, [lower, upper], step_col, steps)
    )


def mad_bounds(
    df: DataFrame,
    columns: Sequence[str],
    n: float = 5,
    *,
    by: Sequence[str] = (),
    rank_error: float | None = None,
) -> DataFrame:
    """Compute bounds as the median (``centre``) +/- ``n`` unscaled median absolute deviations (``mad``)."""
    if rank_error is None:
        statistics = quantiles.exact_median_deviation(df, columns, by)
    else:
        statistics = quantiles.approximate_median_deviation(
            df, columns, by, rank_error=rank_error
        )
    return _symmetric_bounds(statistics, F.col("mad") * n)


def sigma_bounds(
    df: DataFrame, columns: Sequence[str], n: float = 3, *, by: Sequence[str] = ()
) -> DataFrame:
    """Compute bounds as the mean (``centre``) +/- ``n`` sample standard deviations (``sigma``)."""
    return _symmetric_bounds(column_moments(df, columns, by), F.col("sigma") * n)


def clip(
    df: DataFrame, bounds: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Clip out-of-bounds values, including infinities, to the nearest bound. Null and NaN map to null."""
    return rewrite_columns(df, bounds, columns, CLIP_TEMPLATE, by)


def trim(
    df: DataFrame, bounds: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the values strictly between their bounds.

    Different rows are filtered out for each column, so the result is in long format: ``factor`` and
    ``factor_value`` plus the untreated columns of ``df``. Missing values are dropped, and a column
    without bounds produces no rows.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    inliers = cells_with_bounds(df, bounds, columns, by).where(_is_within_bounds())
    return inliers.select(
        *map(quote, passthrough_cols), "factor", F.col("value").alias("factor_value")
    )


def cells_with_bounds(
    df: DataFrame, bounds: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and ``factor``, with its ``value``, bounds and ``clipped`` value."""
    passthrough_cols = [name for name in df.columns if name not in columns]
    cells = cells_with_statistics(
        df, passthrough_cols, columns, bounds, BOUND_COLUMNS, by
    )
    return cells.select(
        "*",
        column_name_from_position(columns),
        cell_expression(CLIP_TEMPLATE).alias("clipped"),
    )


def count_outliers(
    df: DataFrame,
    bounds: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Count the finite values below, above, inside and on their bounds, and compute their mean after clipping.

    ``by`` lists the grouping keys of the bounds, and ``within`` any additional columns to group the counts by.
    """
    cells = cells_with_bounds(df, bounds, columns, by).where(
        all_finite("value") & F.isnotnull("lower_bound")
    )
    counts = cells.groupBy(*by, *within, "position").agg(
        column_name_from_position(columns),
        *(F.first(bound).alias(bound) for bound in BOUND_COLUMNS),
        F.count("*").alias("n_values"),
        F.count_if(
            F.col("lower_bound") - F.col("value") > _bound_tolerance("lower_bound")
        ).alias("n_below"),
        F.count_if(
            F.col("value") - F.col("upper_bound") > _bound_tolerance("upper_bound")
        ).alias("n_above"),
        F.count_if(_is_within_bounds()).alias("n_inside"),
        F.avg("clipped").alias("clipped_mean"),
    )
    return counts.withColumn(
        "n_on_bound", F.expr("n_values - n_below - n_above - n_inside")
    ).drop("position")


def _bounds_from_quantiles(statistics: DataFrame) -> DataFrame:
    bounds = {
        "lower_bound": F.col("quantiles")[0],
        "upper_bound": F.col("quantiles")[1],
    }
    return statistics.withColumns(bounds).drop("quantiles")


def _symmetric_bounds(statistics: DataFrame, half_width: Column) -> DataFrame:
    centre = F.col("centre")
    return statistics.withColumns(
        {"lower_bound": centre - half_width, "upper_bound": centre + half_width}
    )


def _bound_tolerance(bound: str) -> Column:
    return F.greatest(F.lit(1.0), F.abs(bound)) * _BOUND_TOLERANCE


def _is_within_bounds() -> Column:
    return (
        all_finite("value")
        & (F.col("value") - F.col("lower_bound") > _bound_tolerance("lower_bound"))
        & (F.col("upper_bound") - F.col("value") > _bound_tolerance("upper_bound"))
    )
