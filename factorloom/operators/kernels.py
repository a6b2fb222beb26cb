"""NumPy kernels that run inside Spark tasks on Arrow data of bounded size.

This module is pickled by value for executors, so it must not import anything else from the package.
"""

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, np.ndarray]

# A variance below this fraction of the raw sum of squares has lost precision to cancellation and is recomputed.
_ILL_CONDITIONED_THRESHOLD = 1e-4


def apply_to_runs(
    step: Callable[[pa.RecordBatch], Columns],
    keys: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to each run of consecutive rows with equal ``keys`` in a batch, and add the keys to its output."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = sorted(
            {batch.num_rows}.union(
                *(pc.run_end_encode(batch[k]).run_ends.to_pylist() for k in keys)
            )
        )
        starts = [0, *ends[:-1]]
        values = batch.drop_columns(keys)
        outputs = [
            step(values.slice(start, end - start))
            for start, end in zip(starts, ends, strict=True)
        ]
        source_rows = np.repeat(
            starts, [len(next(iter(output.values()))) for output in outputs]
        )
        columns = {
            name: np.concatenate([output[name] for output in outputs])
            for name in outputs[0]
        }
        yield pa.record_batch(
            {key: batch[key].take(source_rows) for key in keys} | columns
        )


def distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop duplicate rows within each batch."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def moments_from_gram_matrix(
    flat_gram: np.ndarray,
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and population covariances from a flattened X'X. X's first column must be ones."""
    n_cols = math.isqrt(len(flat_gram))
    raw_moments = flat_gram.reshape(n_cols, n_cols) / flat_gram[0]
    means = raw_moments[0, 1:]
    return int(flat_gram[0]), means, raw_moments[1:, 1:] - np.outer(means, means)


def ridge_coefficients(covariance: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise mean squared error plus ``penalty`` * sum(c^2). The target is the last variable.

    Zero-variance features get a coefficient of exactly 0.
    """
    feature_cov = covariance[:-1, :-1]
    solution = np.linalg.lstsq(
        feature_cov + penalty * np.eye(len(feature_cov)), covariance[:-1, -1]
    )[0]
    return np.where(feature_cov.diagonal() > 0, solution, 0.0)


def solve_ridge(penalty: float, batch: pa.RecordBatch) -> Columns:
    """Compute ridge coefficients for a single group from the Gram matrix in the batch's ``products`` column."""
    n_rows, _, covariance = moments_from_gram_matrix(
        batch["products"].flatten().to_numpy()
    )
    coefficients = ridge_coefficients(covariance, penalty)
    return {
        "position": np.arange(len(coefficients), dtype=np.int32),
        "n_rows": np.full(len(coefficients), n_rows, dtype=np.int64),
        "coefficient": coefficients,
        "varies": covariance.diagonal()[:-1] > 0,
    }


def logistic_sums(
    left_out: list[int],
    centres: np.ndarray,
    scales: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate the sums for a logistic regression Newton step, per held-out fold and weight vector.

    Input columns are the fold, label and features. Each result holds the validation loss, followed by the
    training row count, loss, gradient and Hessian.
    """
    n_weights = weights.shape[-1]
    totals = np.zeros((*weights.shape[:2], 3 + n_weights + n_weights * n_weights))
    for batch in batches:
        matrix = _as_matrix(batch)
        folds = matrix[:, 0]
        labels = matrix[:, 1]
        features = matrix[:, 2:]
        for fit_index, fold in enumerate(left_out):
            design_matrix = np.c_[
                np.nan_to_num((features - centres[fit_index]) * scales[fit_index]),
                np.ones(len(folds)),
            ]
            is_train = folds != fold
            for total, log_odds in zip(
                totals[fit_index], weights[fit_index] @ design_matrix.T, strict=True
            ):
                log_normaliser = np.logaddexp(0, log_odds)
                losses = log_normaliser - labels * log_odds
                probabilities = np.exp(log_odds - log_normaliser)
                gradient = (is_train * (probabilities - labels)) @ design_matrix
                hessian = (
                    design_matrix.T * (is_train * probabilities * (1 - probabilities))
                ) @ design_matrix
                total += np.r_[
                    losses[~is_train].sum(),
                    is_train.sum(),
                    losses[is_train].sum(),
                    gradient,
                    hessian.ravel(),
                ]
    yield pa.record_batch({"position": np.arange(totals.size), "total": totals.ravel()})


def moments_of_columns(batch: pa.RecordBatch) -> Columns:
    """Compute pairwise moments of the batch's columns, labelled by position."""
    return _pair_moments(_as_matrix(batch), np.arange(batch.num_columns))


def moments_of_entries(batch: pa.RecordBatch) -> Columns:
    """Compute pairwise moments from sparse rows, given as parallel lists of ``labels`` and ``values``."""
    labels, col_indices = np.unique(
        batch["labels"].flatten().to_numpy(), return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(batch.num_rows), batch["labels"].value_lengths().to_numpy()
    )
    matrix = np.full((batch.num_rows, len(labels)), np.nan)
    matrix[row_indices, col_indices] = batch["values"].flatten().to_numpy()
    return _pair_moments(matrix, labels)


def rank_correlations(group: pa.Table) -> pa.Table:
    """Compute Spearman correlations for one group. Input columns are the key, a finite target, then the factors."""
    target, *factors = _as_matrix(group.remove_column(0)).T
    target_dense_ranks = np.unique(target, return_inverse=True)[1]
    positions, coefficients = [], []
    for position, values in enumerate(factors):
        is_finite = np.isfinite(values)
        x = _centred_ranks(np.unique(values[is_finite], return_inverse=True)[1])
        y = _centred_ranks(target_dense_ranks[is_finite])
        if x.any() and y.any():
            positions.append(position)
            coefficients.append(x @ y / np.sqrt((x @ x) * (y @ y)))
    return pa.table(
        {
            group.column_names[0]: pa.repeat(group[0][0], len(positions)),
            "position": pa.array(positions, pa.int32()),
            "ic": pa.array(coefficients, pa.float64()),
        }
    )


def rank_exposures(columns: list[str], group: pa.Table) -> pa.Table:
    """Replace finite values in ``columns`` with their centred rank divided by their count, and all others with 0."""
    for name, values in zip(columns, _as_matrix(group.select(columns)).T, strict=True):
        is_finite = np.isfinite(values)
        exposures = np.zeros(len(values))
        exposures[is_finite] = (
            _centred_ranks(np.unique(values[is_finite], return_inverse=True)[1])
            / is_finite.sum()
        )
        group = group.set_column(group.column_names.index(name), name, [exposures])
    return group


def _centred_ranks(dense_ranks: np.ndarray) -> np.ndarray:
    """Rank non-negative integers, averaging ties, and subtract the mean rank."""
    tie_counts = np.bincount(dense_ranks)
    return (tie_counts.cumsum() - (tie_counts + len(dense_ranks)) / 2)[dense_ranks]


def _as_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], dtype=float
    ).T


def _pair_moments(matrix: np.ndarray, labels: np.ndarray) -> Columns:
    """Compute the count, means and centred sums for each column pair, over rows where both are finite."""
    a, b, moments, is_ill_conditioned = _shifted_moments(matrix)
    for pair in np.flatnonzero(is_ill_conditioned):
        pair_values = matrix[:, [a[pair], b[pair]]]
        _, _, recomputed, _ = _shifted_moments(
            pair_values[np.isfinite(pair_values).all(axis=1)]
        )
        for name, value in recomputed.items():
            moments[name][pair] = value[0]
    return {"a": labels[a], "b": labels[b], **moments}


def _shifted_moments(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, Columns, np.ndarray]:
    """Compute all pairwise moments with four matrix products, shifting each column by its first finite value."""
    is_finite = np.isfinite(matrix)
    offsets = matrix[is_finite.argmax(axis=0), np.arange(matrix.shape[1])]
    shifted = np.subtract(matrix, offsets, out=np.zeros_like(matrix), where=is_finite)
    mask = is_finite.astype(float)
    counts = mask.T @ mask
    sums = shifted.T @ mask
    squares = (shifted * shifted).T @ mask
    a, b = np.nonzero(np.triu(counts, 1))
    n = counts[a, b]
    moments = {
        "n": n.astype(np.int64),
        "mean_a": offsets[a] + sums[a, b] / n,
        "mean_b": offsets[b] + sums[b, a] / n,
        "squares_a": squares[a, b] - sums[a, b] ** 2 / n,
        "squares_b": squares[b, a] - sums[b, a] ** 2 / n,
        "products": (shifted.T @ shifted)[a, b] - sums[a, b] * sums[b, a] / n,
    }
    thresholds = squares * _ILL_CONDITIONED_THRESHOLD
    return (
        a,
        b,
        moments,
        (moments["squares_a"] < thresholds[a, b])
        | (moments["squares_b"] < thresholds[b, a]),
    )
