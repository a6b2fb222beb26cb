"""Multi-column quantiles and median absolute deviations, computed over finite values.

Spark's exact ``percentile`` holds a whole group in the memory of one task. This module sorts groups in
memory only after checking that they are small enough. Otherwise ``selection`` finds the required
order statistics from histograms, with the same result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.sql import finite_sql, literal, quote
from factorloom.operators.columnwise import (
    cells_with_statistics,
    column_name_from_position,
    unpivot_finite_cells,
    cell_expression,
    rewrite_columns,
    summarise_columns,
    append_null_row,
)
from factorloom.operators.groups import GroupSizes, group_sizes
from factorloom.operators.selection import (
    VALUE_AT_RANK_TEMPLATE,
    StepRange,
    locate_ranks,
)
from factorloom.runtime import checkpoint, max_group_rows
from factorloom.validation import require_numeric

# A task buffers all its groups at once, so cap the total values per task as well as the group size.
_VALUES_PER_TASK = 4_000_000
# A KLL sketch of size k has a rank error within about 3/k at 99% confidence. Exceeding 8/k is extremely unlikely.
_SKETCH_MARGIN = 8
_LARGEST_SKETCH = 65_535


@dataclass(frozen=True)
class _Quantile:
    """SQL expressions for a quantile's position among ``n_values`` sorted values, using exact integer arithmetic."""

    lower: str
    upper: str
    fraction: str

    @classmethod
    def at(cls, probability: float, interpolate: bool) -> "_Quantile":
        numerator, denominator = (
            Fraction(probability).limit_denominator(10**6).as_integer_ratio()
        )
        if not interpolate:
            rank = f"greatest((n_values * {numerator} + {denominator - 1}) DIV {denominator} - 1, 0)"
            return cls(rank, rank, "0D")
        scaled_rank = f"(n_values - 1) * {numerator}"
        return cls(
            lower=f"({scaled_rank}) DIV {denominator}",
            upper=f"({scaled_rank} + {denominator - 1}) DIV {denominator}",
            fraction=f"(({scaled_rank}) % {denominator} / {denominator})",
        )

    def read(self, value_template: str) -> str:
        """Build the SQL for this quantile from a template that looks up the value at ``{rank}``."""
        low = value_template.format(rank=self.lower)
        high = value_template.format(rank=self.upper)
        return f"IF({low} = {high}, {low}, {low} * (1 - {self.fraction}) + {high} * {self.fraction})"


_MEDIAN = _Quantile.at(0.5, interpolate=True)
_ABS_DEVIATION_TEMPLATE = f"abs({finite_sql('{x}')} - {{quantiles}}[0])"
_SORTED_VALUE_TEMPLATE = "get(sorted, int({rank}))"


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    *,
    interpolate: bool = True,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return one row per group and ``factor``, with ``n_values`` and an array of exact ``quantiles``.

    Quantile p is linearly interpolated at zero-based position p*(n-1). If ``interpolate`` is false, it is
    the value at one-based position ceil(p*n). A column without finite values produces nulls. Pass
    precomputed ``sizes`` to avoid counting the groups again.
    """
    require_numeric(df, columns)
    _validate_probabilities(probabilities)
    specs = [_Quantile.at(probability, interpolate) for probability in probabilities]
    sorted_values = _sort_small_groups(df, columns, by, sizes or group_sizes(df, by))
    if sorted_values is None:
        return _select_quantiles(
            unpivot_finite_cells(df, by, columns), columns, specs, by
        )
    return sorted_values.select(
        *by, "factor", "n_values", _quantile_array(specs, _SORTED_VALUE_TEMPLATE)
    )


def expanding_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    step_col: str,
    steps: range,
) -> DataFrame:
    """Compute exact quantiles for consecutive ``steps``, each over the rows whose ``step_col`` is at most that step."""
    require_numeric(df, [step_col])
    clamped = df.withColumn(
        step_col,
        F.when(F.col(step_col) < steps[0], steps[0]).otherwise(F.col(step_col)),
    )
    return rolling_quantiles(
        clamped, columns, probabilities, step_col, steps, span=len(steps)
    )


def rolling_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    step_col: str,
    steps: range,
    span: int,
) -> DataFrame:
    """Like ``expanding_quantiles``, but over a trailing window of ``span`` steps that includes the current step."""
    require_numeric(df, [*columns, step_col])
    _validate_probabilities(probabilities)
    specs = [
        _Quantile.at(probability, interpolate=True) for probability in probabilities
    ]
    first, last = steps[0], steps[-1]
    rows = df.where(F.col(step_col).between(first - span + 1, last)).select(
        step_col, *map(quote, columns)
    )
    for start in steps[::span]:
        rows = append_null_row(rows, **{step_col: start})
    return _select_quantiles(
        unpivot_finite_cells(rows, [step_col], columns),
        columns,
        specs,
        [step_col],
        StepRange(first, last, span),
    )


def cut_points(
    df: DataFrame, columns: Sequence[str], n_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n_bins - 1`` cut points, as ``quantiles``, that split each column into equal-frequency bins."""
    return exact_quantiles(
        df, columns, [k / n_bins for k in range(1, n_bins)], by, interpolate=False
    )


def assign_bins(
    df: DataFrame,
    cuts: DataFrame,
    columns: Sequence[str],
    n_bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace finite values with their bin (1 plus the number of cut points strictly below), and others with null.

    For the rows used to fit the cut points this is 1 + floor(n_bins * k / n), where k of the n values are
    strictly smaller. This gives rank-based bins without a sort and keeps ties in the same bin.
    """
    return rewrite_columns(df, cuts, columns, _bin_template(n_bins), by)


def binned_cells(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    cuts: DataFrame,
    columns: Sequence[str],
    n_bins: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``assign_bins``, but in long format: ``position`` and ``bin`` plus ``passthrough_cols``."""
    cells = cells_with_statistics(
        df, passthrough_cols, columns, cuts, ["quantiles"], by
    )
    return cells.withColumn("bin", cell_expression(_bin_template(n_bins))).drop(
        "value", "quantiles"
    )


def exact_median_deviation(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values``, the median (``centre``) and the unscaled median absolute deviation (``mad``)."""
    require_numeric(df, columns)
    sorted_values = _sort_small_groups(df, columns, by, group_sizes(df, by))
    if sorted_values is None:
        medians = checkpoint(
            _select_quantiles(
                unpivot_finite_cells(df, by, columns), columns, [_MEDIAN], by
            )
        )
        cells = cells_with_statistics(df, by, columns, medians, ["quantiles"], by)
        deviations = cells.withColumn(
            "value", cell_expression(_ABS_DEVIATION_TEMPLATE)
        ).drop("quantiles")
        return _combine_median_and_mad(
            medians, _select_quantiles(deviations, columns, [_MEDIAN], by), by
        )
    # The deviations are never null; coalesce marks them non-nullable so Spark can sort them as primitives.
    median = F.expr(_MEDIAN.read(_SORTED_VALUE_TEMPLATE))
    return (
        sorted_values.withColumn("centre", median)
        .withColumn(
            "sorted",
            F.expr("sort_array(transform(sorted, x -> coalesce(abs(x - centre), 0D)))"),
        )
        .select(*by, "factor", "n_values", "centre", median.alias("mad"))
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    *,
    rank_error: float,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass, with a rank error of at most ``rank_error``."""
    sketches = summarise_columns(
        df,
        columns,
        {"n_values": "count({x})", "sketch": sketch_sql("{x}", rank_error)},
        by,
    )
    return sketches.withColumn(
        "quantiles", sketch_quantiles("sketch", probabilities)
    ).drop("sketch")


def approximate_median_deviation(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), *, rank_error: float
) -> DataFrame:
    """Approximate ``exact_median_deviation`` in two passes, with a rank error of at most ``rank_error`` per median."""
    # Sketches are non-deterministic; checkpoint so the reported centre matches the one used for the deviations.
    medians = checkpoint(
        approximate_quantiles(df, columns, [0.5], by, rank_error=rank_error)
    )
    deviations = rewrite_columns(df, medians, columns, _ABS_DEVIATION_TEMPLATE, by)
    return _combine_median_and_mad(
        medians,
        approximate_quantiles(deviations, columns, [0.5], by, rank_error=rank_error),
        by,
    )


def sketch_sql(value: str, rank_error: float) -> str:
    """Build SQL that aggregates doubles into a KLL sketch within ``rank_error`` (Karnin, Lang and Liberty, 2016)."""
    min_rank_error = _SKETCH_MARGIN / _LARGEST_SKETCH
    if not min_rank_error <= rank_error < 1:
        raise ValueError(
            f"the rank error must be at least {min_rank_error:.5f} and below 1, not {rank_error}"
        )
    return f"kll_sketch_agg_double({value}, {int(_SKETCH_MARGIN / rank_error)})"


def sketch_quantiles(sketch_col: str, probabilities: Sequence[float]) -> Column:
    """Extract an array of quantiles from a sketch column, or an array of nulls if the sketch is empty."""
    _validate_probabilities(probabilities)
    quantiles = (
        f"kll_sketch_get_quantile_double({sketch_col}, {literal(probabilities)})"
    )
    return F.expr(
        f"IF(kll_sketch_get_n_double({sketch_col}) > 0, {quantiles}, {literal([None] * len(probabilities))})"
    )


def _validate_probabilities(probabilities: Sequence[float]) -> None:
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError(
            f"expected probabilities between 0 and 1, not {list(probabilities)}"
        )


def _sort_small_groups(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], sizes: GroupSizes
) -> DataFrame | None:
    """Return the ``sorted`` finite values per group and ``factor``, or ``None`` if any group exceeds the row limit."""
    max_group_size, total_rows = sizes
    if max_group_size > max_group_rows(df.sparkSession):
        return None
    n_partitions = math.ceil(total_rows * len(columns) / _VALUES_PER_TASK)
    if by and n_partitions > 1:
        df = df.repartition(
            max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *by
        )
    sorted_values = summarise_columns(
        df, columns, {"sorted": "sort_array(collect_list({x}))"}, by
    )
    return sorted_values.withColumn("n_values", F.size("sorted").cast("bigint"))


def _quantile_array(specs: Sequence[_Quantile], value_template: str) -> Column:
    return F.expr(
        f"array({', '.join(spec.read(value_template) for spec in specs)})"
    ).alias("quantiles")


def _bin_template(n_bins: int) -> str:
    n_cuts_below = " + ".join(
        f"int({{x}} > {{quantiles}}[{index}])" for index in range(n_bins - 1)
    )
    return f"IF(abs(double({{x}})) < double('inf'), 1 + {n_cuts_below}, NULL)"


def _combine_median_and_mad(
    medians: DataFrame, deviations: DataFrame, by: Sequence[str]
) -> DataFrame:
    median = F.col("quantiles")[0]
    centres = medians.select(*by, "factor", "n_values", median.alias("centre"))
    combined = centres.unionByName(
        deviations.select(*by, "factor", median.alias("mad")), allowMissingColumns=True
    )
    return combined.groupBy(*by, "factor").agg(
        *(F.max(x).alias(x) for x in ("n_values", "centre", "mad"))
    )


def _select_quantiles(
    cells: DataFrame,
    columns: Sequence[str],
    specs: Sequence[_Quantile],
    by: Sequence[str],
    steps: StepRange | None = None,
) -> DataFrame:
    aliases = {name: f"_group_{index}" for index, name in enumerate(by)}
    keys = [*aliases.values(), "position"]
    ranks = sorted({rank for spec in specs for rank in (spec.lower, spec.upper)})
    return (
        locate_ranks(cells.withColumnsRenamed(aliases), keys, ranks, steps)
        .groupBy(*keys, "n_values")
        .agg(_quantile_array(specs, VALUE_AT_RANK_TEMPLATE))
        .select(
            *aliases.values(),
            column_name_from_position(columns),
            "n_values",
            "quantiles",
        )
        .toDF(*by, "factor", "n_values", "quantiles")
    )
