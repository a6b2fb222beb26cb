"""Utilities for fitting MLlib estimators on preprocessed data."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.functions.sql import quote
from factorloom.models.preparation import FEATURES, Preparation
from factorloom.operators.groups import find_skewed_keys, with_salt_count
from factorloom.runtime import checkpoint, max_group_rows

LABEL = "label"
SEED = 7
# Convex solvers stop at their convergence tolerance. This limit only guards against non-convergence.
MAX_ITERATIONS = 1000

# Below this row count, task scheduling overhead exceeds the cost of a cheap training iteration.
_ROWS_PER_TASK = 25_000
# Once the task count reaches this limit, partitions grow instead, up to _MAX_ROWS_PER_TASK.
_MAX_SMALL_TASKS = 256
_MAX_ROWS_PER_TASK = 1_000_000


def repartition_for_training(
    df: DataFrame,
    n_rows: int,
    rows_per_task: int = _ROWS_PER_TASK,
    inputs: Sequence[str] | None = None,
    max_small_tasks: int = _MAX_SMALL_TASKS,
) -> DataFrame:
    """Repartition training data deterministically, based on row count and row content.

    MLlib's random draws depend on row position within a partition, so this keeps seeded fits reproducible
    across clusters and input file layouts. ``inputs`` lists the training columns and defaults to all columns.
    """
    dtypes = df.select(*map(quote, inputs or df.columns)).dtypes
    n_tasks = max(
        min(max_small_tasks, math.ceil(n_rows / rows_per_task)),
        math.ceil(n_rows / _MAX_ROWS_PER_TASK),
        1,
    )
    # Hash doubles as floats, since the low-order digits of scaled inputs depend on summation order.
    row_hash = F.xxhash64(
        *(
            F.expr(f"float({quote(c)})" if dtype == "double" else quote(c))
            for c, dtype in dtypes
        )
    )
    if (
        n_rows > max_group_rows(df.sparkSession)
        and (skewed_keys := find_skewed_keys(df, row_hash)) is not None
    ):
        df = with_salt_count(df, row_hash, skewed_keys)
        row_hash = F.when(
            F.col("_n_salts") > 1, F.xxhash64(row_hash, F.spark_partition_id())
        ).otherwise(row_hash)
    hashed_df = df.withColumn("_place", row_hash).drop("_n_salts")
    return (
        hashed_df.repartition(n_tasks, "_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )


def fit_model(
    estimator: Estimator,
    preparation: Preparation,
    train: DataFrame,
    label: str,
    rows_per_task: int = _ROWS_PER_TASK,
) -> PipelineModel:
    """Fit ``estimator`` and return a pipeline of the preprocessing stages followed by the fitted model."""
    n_rows = train.count()
    if n_rows == 0:
        raise ValueError("there are no rows to train on")
    prepared = preparation.apply(train).select(
        *preparation.columns, F.col(quote(label)).cast("double").alias(LABEL)
    )
    features = array_to_vector(F.array(*preparation.columns)).alias(FEATURES)
    # Checkpoint because estimators scan their input several times before caching it.
    training_df = checkpoint(
        repartition_for_training(prepared, n_rows, rows_per_task).select(
            features, LABEL
        )
    )
    return PipelineModel([*preparation.stages(), estimator.fit(training_df)])
