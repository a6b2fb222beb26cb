"""Declared schemas and batch and streaming readers for the input tables.

A data directory contains one ``<name>.parquet`` per table, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from factorloom.functions.sql import quote
from factorloom.roles import FACTORS, TARGETS
from factorloom.sources import files
from factorloom.sources.deliveries import normalise_delivery, has_delivery_schema

SCHEMAS = {
    "factor_panel": "row_id bigint, trade_date date, instrument string, industry string, "
    + ", ".join(f"{name} double" for name in (*TARGETS, *FACTORS)),
    "panel_feed": "feed_id bigint, sent_at timestamp_ntz, date_text string, month_text string, "
    "instrument string, factor string, value_text string, remark string",
    "price_quotes": "quote_id bigint, instrument string, quote_date date, close_price double, "
    "sent_at timestamp_ntz",
    "model_specs": "model_id bigint, model_name string, family string, test_start_year int, "
    "train_year_span int, valid_year_span int, test_year_span int",
    "forecasts": "forecast_id bigint, model_id bigint, trade_date date, instrument string, "
    "y_true double, y_pred double, weight double, recorded_at timestamp_ntz",
    "horizon_forecasts": "vector_id bigint, model_id bigint, trade_date date, instrument string, "
    "preds array<double>",
    "strategy_returns": "entry_id bigint, strategy_id bigint, period_end date, ret double, "
    "posted_at timestamp_ntz",
    "news_sentences": "sentence_id bigint, instrument string, published_at timestamp_ntz, "
    "sentence string, label int",
    "class_predictions": "run_id bigint, sentence_id bigint, split string, label int, prediction int",
    "run_log_lines": "log_file string, line_no bigint, line_text string",
    "loan_applications": "loan_id bigint, user_id bigint, applied_on date, amount double, "
    "annual_income double, debt_ratio double, utilization double, late_payments int, age int, "
    "bureau_score int, home_status string, purpose string, defaulted int",
    "purchases": "purchase_id bigint, user_id bigint, purchased_at timestamp_ntz, amount_cents bigint",
}

DEFAULT_BATCH_BYTES = 64 << 30

_CASTABLE_TYPE_GROUPS = (NumericType, (DateType, TimestampType, TimestampNTZType))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and enforce its declared schema. A panel with the supplier's schema is normalised first."""
    df = spark.read.parquet(files.join_child_path(data_dir, f"{name}.parquet"))
    return enforce_schema(
        (
            normalise_delivery(df)
            if name == "factor_panel" and has_delivery_schema(df)
            else df
        ),
        name,
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, with up to roughly ``batch_bytes`` per micro-batch."""
    path = files.join_child_path(data_dir, f"{name}.parquet")
    if files.is_file(spark, path):
        # The file source requires a directory or a glob pattern, so pass a single file as a glob.
        path = files.join_child_path(data_dir, f"{{{name}}}.parquet")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` against the schema declared for table ``name``.

    Compatible numeric and date/timestamp columns are cast to the declared type, and extra columns are kept.
    A missing column or an incompatible type raises ``ValueError``.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in StructType.fromDDL(SCHEMAS[name]):
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is absent")
        elif not _is_castable(actual_type, field.dataType):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
        elif actual_type != field.dataType:
            casts[field.name] = df[quote(field.name)].cast(field.dataType)
    if errors:
        raise ValueError(f"{name} does not match its schema: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def _is_castable(actual_type: DataType, expected_type: DataType) -> bool:
    return actual_type.simpleString() == expected_type.simpleString() or any(
        isinstance(actual_type, group) and isinstance(expected_type, group)
        for group in _CASTABLE_TYPE_GROUPS
    )
