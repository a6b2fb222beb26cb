"""Single-pass covariance computation for many variables.

Each task aggregates its rows into small partial matrices, which Spark then sums. This avoids collecting
a group into a single task or exploding rows into variable pairs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import exact_mean
from factorloom.functions.sql import literal, quote
from factorloom.operators import kernels
from factorloom.operators.columnwise import column_name_from_position, unpivot_to_cells
from factorloom.operators.groups import with_group_aggregates
from factorloom.runtime import checkpoint
from factorloom.validation import require_numeric

_PAIR_MOMENTS = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a linear model. ``covariance`` is the population covariance (divided by ``count``)."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_products(cls, products: Sequence[float]) -> "Moments":
        """Build moments from a ``products`` array returned by ``gram_matrices``, or the sum of several."""
        return cls(*kernels.moments_from_gram_matrix(np.asarray(products)))

    def select(self, indices: Sequence[int]) -> "Moments":
        """Return the moments of the variables at ``indices``."""
        return Moments(
            self.count, self.means[indices], self.covariance[np.ix_(indices, indices)]
        )


def gram_matrices(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Gram matrix X'X for each non-empty group, flattened into the ``products`` array.

    X is an intercept column followed by ``columns``, which must be finite. They should also be roughly
    centred, as model inputs are, or covariances derived from the result lose precision.
    """
    require_numeric(df, columns)
    variables = ["_one", *columns]
    matrix_row = ", ".join(f"sum(value * {quote(name)})" for name in variables)
    return (
        unpivot_to_cells(
            df.withColumn("_one", F.lit(1.0)), [*by, *variables], variables
        )
        .groupBy(*by, "position")
        .agg(F.expr(f"array({matrix_row}) AS sums"))
        .groupBy(*by)
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(position, sums))).sums) AS products"
            )
        )
        .where("size(products) > 0")
    )


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of finite columns over the whole DataFrame, or ``None`` if it is empty."""
    row = gram_matrices(df, columns).first()
    return Moments.from_products(row.products) if row else None


def ridge_by_group(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str],
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression per group on the executors, returning ``factor``, ``n_rows`` and ``coefficient``.

    ``varies`` is false for a feature that is all zeros in its group. Its coefficient of 0 is only a placeholder.
    """
    gram_df = gram_matrices(df, [*features, target], by)
    schema = "position int, n_rows bigint, coefficient double, varies boolean"
    coefficients = _apply_to_sorted_groups(
        gram_df, by, partial(kernels.solve_ridge, penalty), schema
    )
    return coefficients.select(
        *by, column_name_from_position(features), "n_rows", "coefficient", "varies"
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of each column pair over the ``n_rows`` rows where both are finite.

    ``factor_a`` is the name that sorts first. The correlation is null if either column is constant on those rows.
    """
    require_numeric(df, columns)
    names = sorted(columns)
    blocks = _apply_to_sorted_groups(
        df.select(*map(quote, names)), [], kernels.moments_of_columns, _PAIR_MOMENTS
    )
    last_idx = len(names) - 1
    pairs = df.sparkSession.range(0, last_idx, 1, 1).selectExpr(
        "id AS a", f"explode(sequence(id + 1, {last_idx})) AS b"
    )
    return pairs.join(_merge_block_moments(blocks, []), ["a", "b"], "left").selectExpr(
        f"{literal(names)}[int(a)] AS factor_a",
        f"{literal(names)}[int(b)] AS factor_b",
        "coalesce(n, 0) AS n_rows",
        "try_divide(products, sqrt(squares_a) * sqrt(squares_b)) AS correlation",
    )


def pairwise_moments(
    df: DataFrame, variable: str, value: str, observation: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute moments for each variable pair in a long-format table, using pairwise-complete observations.

    ``df`` must have at most one finite ``value`` per group, ``observation`` and integer ``variable``, so the
    variable count bounds the size of an observation. For each pair ``a`` < ``b``, the result has the
    observation count ``n`` and the centred sums ``squares_a``, ``squares_b`` and ``products``.
    """
    entry = F.struct(
        F.col(variable).cast("bigint").alias("labels"), F.col(value).alias("values")
    )
    # Map-side aggregation does not shrink collect_list data, so shuffling the raw rows is cheaper.
    repartitioned_df = df.repartition(*by, observation)
    observations = repartitioned_df.groupBy(*by, observation).agg(
        F.collect_list(entry).alias("entries")
    )
    overlap_df = observations.where("size(entries) > 1").select(
        *by, "entries.labels", "entries.values"
    )
    return _merge_block_moments(
        _apply_to_sorted_groups(
            overlap_df, by, kernels.moments_of_entries, _PAIR_MOMENTS
        ),
        by,
    )


def _apply_to_sorted_groups(
    df: DataFrame, by: Sequence[str], kernel: Callable, schema: str
) -> DataFrame:
    key_fields = [
        f"{quote(name)} {df.schema[name].dataType.simpleString()}" for name in by
    ]
    sorted_df = df.sortWithinPartitions(*by) if by else df
    return sorted_df.mapInArrow(
        partial(kernels.apply_to_runs, kernel, list(by)),
        ", ".join([*key_fields, schema]),
    )


def _merge_block_moments(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial moments by re-centring each block's sums on the overall means (Chan, Golub and LeVeque, 1979)."""
    keys = [*by, "a", "b"]
    overall_means = {
        f"centre_{side}": exact_mean(f"mean_{side}", weight="n") for side in "ab"
    }
    return (
        with_group_aggregates(checkpoint(blocks), keys, **overall_means)
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(squares_a + n * pow(mean_a - centre_a, 2)) AS squares_a"),
            F.expr("sum(squares_b + n * pow(mean_b - centre_b, 2)) AS squares_b"),
            F.expr(
                "sum(products + n * (mean_a - centre_a) * (mean_b - centre_b)) AS products"
            ),
        )
    )
