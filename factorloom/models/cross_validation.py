"""Grouped k-fold cross-validation for L2-regularised logistic regression.

Newton steps are batched across all folds and penalties, including the full-data fits. Each step is one table
scan, so the whole grid search takes about as many scans as a single fit.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.numbers import finite_or_null
from factorloom.functions.sql import finite_sql, literal, quote
from factorloom.models.preparation import LinearForm, Preparation
from factorloom.models.training import MAX_ITERATIONS
from factorloom.operators import kernels
from factorloom.operators.columnwise import column_moments
from factorloom.runtime import checkpoint
from factorloom.validation import require_numeric

_TOLERANCE = 1e-7


class FoldResult(NamedTuple):
    """The mean log loss for one penalty on one held-out fold."""

    penalty: float
    fold: int
    n_rows: int
    log_loss: float


@dataclass(frozen=True)
class CrossValidation:
    """Per-fold results, the overall loss per penalty, the best penalty, and its model that adds ``probability``."""

    trials: list[FoldResult] = field(default_factory=list)
    losses: dict[float, float] = field(default_factory=dict)
    penalty: float | None = None
    model: PipelineModel | None = None


def cross_validate_logistic(
    train: DataFrame,
    columns: Sequence[str],
    outcome: str,
    group: str,
    n_folds: int,
    penalties: Sequence[float],
) -> CrossValidation:
    """Select a penalty by cross-validation, assigning folds by the integer ``group`` modulo ``n_folds``.

    Each fit minimises the mean log loss plus penalty * sum(c^2). Inputs are standardised on that fit's training
    rows, and missing values are mean-imputed. A fold is skipped if it is empty or its training rows lack a class.
    Ties go to the larger penalty.
    """
    require_numeric(train, [*columns, outcome, group])
    if n_folds < 2 or not penalties or min(penalties) <= 0:
        raise ValueError(
            "expected at least two folds and one or more positive penalties"
        )
    fold_col = F.pmod(quote(group), F.lit(n_folds)).cast("int").alias("_fold")
    df = checkpoint(
        train.select(
            fold_col, outcome, *(finite_or_null(name).alias(name) for name in columns)
        )
    )
    counts = np.zeros((n_folds, 2), int)
    for fold_id, label, count in df.groupBy("_fold", outcome).count().collect():
        counts[fold_id, label] = count
    folds = np.flatnonzero(
        counts.any(axis=1) & (counts < counts.sum(axis=0)).all(axis=1)
    ).tolist()
    if not folds:
        return CrossValidation()

    # Fold id n_folds matches no rows, so the last fit trains on the full dataset.
    holdout_folds = [*folds, n_folds]
    centres, scales = _compute_scaling_stats(df, columns, holdout_folds)
    weights, holdout_losses = _fit_all_folds(
        df, holdout_folds, centres, scales, np.array(penalties)
    )
    fold_sizes = counts[folds].sum(axis=1).tolist()
    trials = [
        FoldResult(penalty, fold_id, size, total_loss / size)
        for penalty, fold_losses in zip(
            penalties, holdout_losses[:-1].T.tolist(), strict=True
        )
        for fold_id, size, total_loss in zip(
            folds, fold_sizes, fold_losses, strict=True
        )
    ]
    losses = dict(
        zip(
            penalties,
            (holdout_losses.sum(axis=0) / sum(fold_sizes)).tolist(),
            strict=True,
        )
    )
    best_penalty = min(losses, key=lambda penalty: (losses[penalty], -penalty))
    model = _to_pipeline_model(
        columns,
        centres[-1],
        scales[-1],
        weights[-1, list(penalties).index(best_penalty)],
    )
    return CrossValidation(trials, losses, best_penalty, model)


def _compute_scaling_stats(
    df: DataFrame, columns: Sequence[str], holdout_folds: list[int]
) -> np.ndarray:
    """Return the mean and inverse standard deviation per fit and column; both are 0 if the column has no variance."""
    per_fit_df = df.withColumn("_fit", F.explode(F.lit(holdout_folds))).where(
        "_fit != _fold"
    )
    stats = np.zeros((2, len(holdout_folds), len(columns)))
    for row in (
        column_moments(per_fit_df, columns, ["_fit"]).where("sigma > 0").collect()
    ):
        stats[:, holdout_folds.index(row["_fit"]), list(columns).index(row.factor)] = (
            row.centre,
            1 / row.sigma,
        )
    return stats


def _fit_all_folds(
    df: DataFrame,
    holdout_folds: list[int],
    centres: np.ndarray,
    scales: np.ndarray,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights (intercept last) and total holdout loss for each fit and penalty."""
    n_params = centres.shape[1] + 1
    shape = (len(holdout_folds), len(penalties))
    l2_diag = 2 * np.outer(penalties, np.arange(n_params) < n_params - 1)
    weights = np.zeros((*shape, n_params))
    steps = np.zeros((*shape, n_params))
    best_objective = np.full(shape, np.inf)
    for _ in range(MAX_ITERATIONS):
        candidate_weights = weights - steps
        kernel = partial(
            kernels.logistic_sums, holdout_folds, centres, scales, candidate_weights
        )
        totals = (
            df.mapInArrow(kernel, "position bigint, total double")
            .groupBy("position")
            .sum("total")
        )
        sums = np.array([total for _, total in sorted(totals.collect())]).reshape(
            *shape, -1
        )
        holdout_losses = sums[..., 0]
        means = sums[..., 2:] / sums[..., 1:2]
        objective = (
            means[..., 0]
            + (l2_diag * candidate_weights * candidate_weights).sum(axis=-1) / 2
        )
        gradient = means[..., 1 : n_params + 1] + l2_diag * candidate_weights
        hessian = means[..., n_params + 1 :].reshape(
            *shape, n_params, n_params
        ) + l2_diag[..., None] * np.eye(n_params)

        # Backtracking: halve the step and retry if the objective increased.
        improved = objective <= best_objective + 1e-12
        weights[improved], best_objective[improved] = (
            candidate_weights[improved],
            objective[improved],
        )
        steps = np.where(
            improved[..., None],
            np.linalg.solve(hessian, gradient[..., None])[..., 0],
            steps / 2,
        )
        if np.abs(steps).max() < _TOLERANCE:
            break
    return weights, holdout_losses


def _to_pipeline_model(
    columns: Sequence[str], centres: np.ndarray, scales: np.ndarray, weights: np.ndarray
) -> PipelineModel:
    inputs = {
        name: f"coalesce(({finite_sql(quote(name))} - {literal(centre)}) * {literal(scale)}, 0D)"
        for name, centre, scale in zip(columns, centres, scales, strict=True)
    }
    log_odds = Preparation(inputs).linear_model(
        {"log_odds": LinearForm(weights[-1], weights[:-1].tolist())}
    )
    probability = SQLTransformer(
        statement="SELECT *, 1 / (1 + exp(-log_odds)) AS probability FROM __THIS__"
    )
    return PipelineModel([*log_odds.stages, probability])
