"""Normalisation of supplier panels, which are delivered as Parquet files with Chinese headers and no row id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from factorloom.functions.numbers import nan_to_null
from factorloom.functions.parsing import parse_timestamp
from factorloom.operators.groups import lookup_join
from factorloom.operators.panel import to_standard_names
from factorloom.operators.ranking import with_running_totals
from factorloom.roles import (
    CHINESE_FACTORS,
    CHINESE_ROLES,
    FACTORS,
    STANDARD_ROLES,
    TARGETS,
)
from factorloom.validation import require_numeric


def has_delivery_schema(df: DataFrame) -> bool:
    """Return whether a panel uses the supplier's schema, based on its date column name."""
    return STANDARD_ROLES.date not in df.columns and CHINESE_ROLES.date in df.columns


def normalise_delivery(raw_df: DataFrame) -> DataFrame:
    """Convert a raw scan of supplier files to the standard column names and types, replacing NaN with null.

    ``row_id`` is zero-based and ordered by file name, then row position, so a later restatement has a larger id. It is
    the row's index in its file plus the row counts of all preceding files, which avoids shuffling the rows. A missing
    or non-numeric column raises ``ValueError``, and an unparseable date string fails the job.
    """
    metadata = F.col("_metadata")
    df = to_standard_names(raw_df).withColumn(
        "_file", F.struct(metadata.file_name, metadata.file_path)
    )
    require_numeric(raw_df, [*CHINESE_ROLES.targets, *CHINESE_FACTORS])
    df = df.withColumns(
        {"_index": metadata.row_index, "trade_date": _as_date(df, "trade_date")}
    )
    row_counts = with_running_totals(
        df.groupBy("_file").count(), [], ["_file"], {"_end": F.col("count")}
    )
    return lookup_join(
        df, row_counts.selectExpr("_file", "_end - count AS _start"), ["_file"]
    ).select(
        (F.col("_start") + F.col("_index")).alias("row_id"),
        *STANDARD_ROLES.key,
        STANDARD_ROLES.industry,
        *(nan_to_null(name).alias(name) for name in (*TARGETS, *FACTORS)),
    )


def _as_date(df: DataFrame, col_name: str) -> Column:
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, StringType):
        return parse_timestamp(col_name, strict=True).cast("date")
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return F.col(col_name).cast("date")
    raise ValueError(
        f"{CHINESE_ROLES.date} is {data_type.simpleString()}, not a date, a timestamp or date text"
    )
