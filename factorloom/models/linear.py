"""Regularised least squares: ridge and elastic net regression.

Spark aggregates the training data into means and covariances in one pass. Any number of penalties and
targets can then be solved from that small matrix, whereas an estimator would rescan the data for each.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from factorloom.functions.numbers import all_finite, finite_or_null
from factorloom.functions.sql import finite_sql, literal, quote
from factorloom.models.preparation import (
    ROBUST_PROBABILITIES,
    LinearForm,
    Preparation,
    fit_robust_scaling,
    robust_scaling_from_quantiles,
    robust_scaling_sql,
)
from factorloom.operators.covariance import Moments, gram_matrices, table_moments
from factorloom.operators.kernels import ridge_coefficients
from factorloom.operators.quantiles import rolling_quantiles
from factorloom.operators.splits import YearSplit, assign_folds

FORECAST_COL = "y_pred"
PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0)

_MAX_SWEEPS = 100_000
_TOLERANCE = 1e-13


@dataclass(frozen=True)
class TunedForecaster:
    """A model that adds ``y_pred``, its selected penalty, and the validation MSFE of each candidate penalty."""

    model: PipelineModel
    penalty: float
    validation_msfe: dict[float, float | None]


def regression_moments(
    train: DataFrame, preparation: Preparation, target: str
) -> Moments | None:
    """Compute the moments of the inputs and the target (ordered last) over rows with a finite target."""
    return table_moments(
        preparation.apply(train.where(all_finite(target))),
        [*preparation.columns, target],
    )


def moments_per_target(
    train: DataFrame, preparation: Preparation, targets: Sequence[str]
) -> dict[str, Moments]:
    """Compute ``regression_moments`` in a single pass for every target that has finite values.

    Rows are grouped by a bitmask of their finite targets. Each target sums the groups where its bit is set.
    """
    flags = (
        f"IF(isnull({finite_sql(quote(name))}), 0, {1 << bit})"
        for bit, name in enumerate(targets)
    )
    zero_filled = {
        name: F.coalesce(finite_or_null(name), F.lit(0.0)) for name in targets
    }
    df = preparation.apply(train).withColumns(
        {"_known": F.expr(" + ".join(flags)), **zero_filled}
    )
    groups = gram_matrices(df, [*preparation.columns, *targets], ["_known"]).collect()
    n_inputs = len(preparation.columns)
    moments = {}
    for bit, name in enumerate(targets):
        if products := [
            group.products for group in groups if group["_known"] & 1 << bit
        ]:
            combined = Moments.from_products(np.sum(products, axis=0))
            moments[name] = combined.select([*range(n_inputs), n_inputs + bit])
    return moments


def ridge(moments: Moments, penalty: float) -> LinearForm:
    """Minimise the mean squared error plus ``penalty`` * sum(c^2). The intercept is not penalised."""
    return _linear_form_from_moments(
        moments, ridge_coefficients(moments.covariance, penalty)
    )


def elastic_net(moments: Moments, l1: float, l2: float) -> tuple[LinearForm, float]:
    """Minimise MSE / 2 + ``l1`` * sum(|c|) + ``l2`` * sum(c^2) and return the fit and its objective value.

    Uses coordinate descent on the covariances (Friedman, Hastie and Tibshirani, 2010), which yields exact zeros.
    """
    gram = moments.covariance[:-1, :-1]
    target_cov = moments.covariance[:-1, -1]
    weights = np.zeros(len(target_cov))
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for j in np.flatnonzero(gram.diagonal() > 0):
            partial_residual_cov = (
                target_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            )
            weights[j] = (
                partial_residual_cov - np.clip(partial_residual_cov, -l1, l1)
            ) / (gram[j, j] + 2 * l2)
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    mse = (
        moments.covariance[-1, -1] - 2 * weights @ target_cov + weights @ gram @ weights
    )
    objective = mse / 2 + l1 * np.abs(weights).sum() + l2 * weights @ weights
    return _linear_form_from_moments(moments, weights), float(objective)


def tune_ridge_forecaster(
    train: DataFrame,
    valid: DataFrame,
    factors: Sequence[str],
    target: str,
    date: str,
    penalties: Sequence[float] = PENALTIES,
) -> TunedForecaster | None:
    """Fit a ridge model per penalty on ``train`` and select the one with the lowest MSFE on ``valid``.

    Falls back to the middle penalty if there are no validation rows. Returns ``None`` if there are no training rows.
    """
    train = train.where(all_finite(target))
    valid = valid.where(all_finite(target) & F.col(date).isNotNull())
    preparation = fit_robust_scaling(train, factors)
    combined_df = valid.withColumn("_day", F.col(date)).unionByName(
        train, allowMissingColumns=True
    )
    groups = gram_matrices(
        preparation.apply(combined_df), [*preparation.columns, target], ["_day"]
    ).collect()
    return _select_best_penalty(preparation, groups, penalties)


def tune_rolling_forecasters(
    panel: DataFrame,
    fold: YearSplit,
    test_years: Sequence[int],
    factors: Sequence[str],
    target: str,
    date: str,
    penalties: Sequence[float] = PENALTIES,
) -> dict[int, TunedForecaster | None]:
    """Tune as in ``tune_ridge_forecaster``, rolling a ``fold`` with a fixed training window over ``test_years``.

    All folds share the quantile passes and one additional pass for the training and validation moments.
    """
    folds = [replace(fold, test_start_year=year) for year in sorted(test_years)]
    (train_start, train_end), years = folds[0].years("train"), range(
        min(test_years), max(test_years) + 1
    )
    in_range = F.expr(
        f"{quote(date)} >= DATE '{train_start:04d}-01-01' AND {quote(date)} < DATE '{years[-1]:04d}-01-01'"
    )
    df = panel.where(in_range & all_finite(target)).select(
        *map(quote, [date, target, *factors])
    )
    first_fold_df = df.withColumn("test_year", F.year(date) + years[0] - train_end + 1)
    quantiles = rolling_quantiles(
        first_fold_df,
        factors,
        ROBUST_PROBABILITIES,
        "test_year",
        years,
        train_end - train_start,
    )
    quantile_lookup = {
        (row.test_year, row.factor): row.quantiles for row in quantiles.collect()
    }
    quantiles_by_year = {
        year: {name: quantile_lookup[year, name] for name in factors} for year in years
    }

    # Scale the factors as an array to keep the generated code small enough to compile the downstream aggregation.
    quantiles_sql = f"{literal([list(by_factor.values()) for by_factor in quantiles_by_year.values()])}[test_year - {years[0]}]"
    scaled_sql = robust_scaling_sql("x", "q[0]", "q[1]", "q[2]")
    inputs = (
        assign_folds(df, date, folds)
        .where("split != 'test'")
        .withColumn("_day", F.when(F.col("split") == "valid", F.col(date)))
        .withColumn("_raw", F.array(*map(quote, factors)))
        .withColumn(
            "_scaled",
            F.expr(f"zip_with(_raw, {quantiles_sql}, (x, q) -> {scaled_sql})"),
        )
        .withColumns(
            {name: F.col("_scaled")[index] for index, name in enumerate(factors)}
        )
    )
    groups = defaultdict(list)
    for row in gram_matrices(
        inputs, [*factors, target], ["test_year", "_day"]
    ).collect():
        groups[row.test_year].append(row)
    return {
        year: _select_best_penalty(
            robust_scaling_from_quantiles(quantiles_by_year[year]),
            groups[year],
            penalties,
        )
        for year in test_years
    }


def _select_best_penalty(
    preparation: Preparation, groups: Sequence[Row], penalties: Sequence[float]
) -> TunedForecaster | None:
    """Select a ridge model from the Gram matrices of each validation ``_day`` and the training set (null ``_day``).

    A date's MSFE is the variance of its errors, which can be computed from its covariance matrix for any weights.
    """
    moments_by_day = {
        group["_day"]: Moments.from_products(group.products) for group in groups
    }
    if (train_moments := moments_by_day.pop(None, None)) is None:
        return None
    candidates = {penalty: ridge(train_moments, penalty) for penalty in penalties}
    errors = dict.fromkeys(penalties)
    best_penalty = penalties[len(penalties) // 2]
    if moments_by_day:
        covariance = np.mean(
            [moments_by_day[day].covariance for day in sorted(moments_by_day)], axis=0
        )
        contrasts = {
            penalty: np.append(form.weights, -1) for penalty, form in candidates.items()
        }
        errors = {
            penalty: float(contrast @ covariance @ contrast)
            for penalty, contrast in contrasts.items()
        }
        best_penalty = min(errors, key=errors.get)
    return TunedForecaster(
        preparation.linear_model({FORECAST_COL: candidates[best_penalty]}),
        best_penalty,
        errors,
    )


def _linear_form_from_moments(moments: Moments, weights: np.ndarray) -> LinearForm:
    return LinearForm(
        float(moments.means[-1] - moments.means[:-1] @ weights), weights.tolist()
    )
