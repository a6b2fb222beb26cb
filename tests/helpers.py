"""Helpers for building small test tables and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from factorloom.sources.storage import create_small_dataframe
from factorloom.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


@contextmanager
def configured(spark, settings):
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_dataframe(spark, rows, schema):
    """Create a DataFrame with several partitions, so that tests exercise the merging of partial results."""
    return create_small_dataframe(spark, rows, schema).repartition(3)


def collect_rows(df, *order_by):
    """Collect rows as tuples, sorted by ``order_by`` (all columns by default)."""
    return [tuple(row) for row in df.orderBy(*(order_by or df.columns)).collect()]


def collect_column(df, column, order_by):
    return [row[column] for row in df.orderBy(order_by).collect()]


def to_pandas(df):
    return df.toArrow().to_pandas(date_as_object=False)


def load(data_dir, name):
    """Read an input table into a pandas DataFrame."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pandas(
        date_as_object=False
    )


def add_file(data_dir, name, rows):
    """Append a Parquet file to an input table from an Arrow table, a pandas DataFrame or a list of dicts."""
    schema = pa.schema(
        (field.split()[0], _ARROW_TYPES[field.split()[1]])
        for field in SCHEMAS[name].split(", ")
    )
    if isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False).cast(schema)
    elif not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(rows, schema)
    folder = Path(data_dir, f"{name}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, folder / f"part-{len(list(folder.iterdir())):03d}.parquet")


def mask_non_finite(values):
    return values.where(np.isfinite(values))


def standardise(values, fit_data=None, bounds=None):
    """Clip finite values to ``bounds(fit_data)`` and z-score them. Other values and constant columns become 0."""
    values = mask_non_finite(values.astype(float))
    fit_data = values if fit_data is None else mask_non_finite(fit_data.astype(float))
    if bounds:
        lower, upper = bounds(fit_data)
        values = values.clip(lower, upper, axis=1)
        fit_data = fit_data.clip(lower, upper, axis=1)
    return (
        ((values - fit_data.mean()) / fit_data.std().where(fit_data.nunique() > 1))
        .fillna(0)
        .to_numpy()
    )


def deciles(values):
    return values.quantile(0.1), values.quantile(0.9)


def ridge_by_least_squares(features, target, penalty):
    """Return the ridge coefficients followed by the intercept, using a design matrix augmented with penalty rows."""
    n, k = features.shape
    design = np.block(
        [
            [features, np.ones((n, 1))],
            [np.sqrt(n * penalty) * np.eye(k), np.zeros((k, 1))],
        ]
    )
    return np.linalg.lstsq(design, np.concatenate([target, np.zeros(k)]))[0]


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_array_equal(
                actual_col.is_null(),
                expected_col.is_null(),
                err_msg=f"nulls of {field.name}",
            )
            # Scale the tolerance: even a small difference of large numbers inherits their rounding error.
            max_abs = np.abs(expected_col).max(
                where=np.isfinite(expected_col), initial=0
            )
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-9,
                atol=max(1e-10, 1e-14 * max_abs),
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=field.name
            )


def auc(labels, scores):
    """Compute ROC AUC by comparing the scores of every positive-negative pair. Ties count as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (np.sign(score_diffs).mean() + 1) / 2


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_records_read(spark, action):
    """Count the records that Spark tasks read from files while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()
    next_stage = context.dagScheduler().nextStageId
    first_stage = next_stage()
    action()
    context.listenerBus().waitUntilEmpty()
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in range(first_stage, next_stage())
    )
