"""Select the latest version of each row and remove duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.functions.sql import quote
from factorloom.operators import kernels

_MAX_AGGREGATED_COLUMNS = 4


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``version`` per key. Rows with the same key and version must be exact duplicates.

    Duplicates are reduced map-side, before the shuffle. Narrow rows use an aggregation, which needs no sort. That
    buffers a copy of the version per column, so wide rows use Spark's partial window group limit instead.
    """
    non_key_cols = [quote(name) for name in df.columns if name not in keys]
    if len(non_key_cols) > _MAX_AGGREGATED_COLUMNS:
        version_window = Window.partitionBy(*keys).orderBy(
            *(F.desc(quote(name)) for name in version)
        )
        return (
            df.withColumn("_age", F.row_number().over(version_window))
            .where("_age = 1")
            .drop("_age")
        )
    version_sql = (
        quote(version[0])
        if len(version) == 1
        else f"struct({', '.join(map(quote, version))})"
    )
    latest_values = [
        F.expr(f"max_by({name}, {version_sql}) AS {name}") for name in non_key_cols
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*map(quote, df.columns))


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame. Rows with the same ``keys`` must be exact duplicates."""
    if not df.isStreaming:
        return df.distinct()
    # Streaming deduplication has no map-side step, so all duplicates of a hot key would otherwise reach one task.
    return df.mapInArrow(kernels.distinct_rows, df.schema).dropDuplicates(list(keys))
