"""Save and load result tables and fitted models by name within a directory."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.functions.sql import quote
from factorloom.sources import files

# Matches the top-level directory entries created by Spark's table and model writers.
_SAVED_ENTRY_PATTERN = re.compile(r"[_.].*|part-.*|.+=.*|metadata|stages")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters. Uses Arrow to avoid a Python worker per partition."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def save_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output with that name, and return the stored rows."""
    path = _require_overwritable_path(df.sparkSession, folder, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quote, df.columns))
    )


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by ``save_table``."""
    return spark.read.parquet(_require_saved_path(spark, folder, name))


def save_model(
    spark: SparkSession, model: PipelineModel, folder: str, name: str
) -> None:
    """Write a fitted model in MLlib format, overwriting any previous output with that name."""
    model.write().session(spark).overwrite().save(
        _require_overwritable_path(spark, folder, name)
    )


def load_model(spark: SparkSession, folder: str, name: str) -> PipelineModel:
    """Read a model written by ``save_model``."""
    return (
        PipelineModel.read()
        .session(spark)
        .load(_require_saved_path(spark, folder, name))
    )


def publish_model(
    spark: SparkSession, model: PipelineModel, folder: str, name: str
) -> PipelineModel:
    """Save a model and return the reloaded copy, so that the job applies exactly what was persisted."""
    save_model(spark, model, folder, name)
    return load_model(spark, folder, name)


def _require_saved_path(spark: SparkSession, folder: str, name: str) -> str:
    path = files.join_child_path(folder, name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"nothing is saved as {name!r} in {folder}")
    return path


def _require_overwritable_path(spark: SparkSession, folder: str, name: str) -> str:
    path = files.join_child_path(folder, name)
    unexpected_entries = [
        entry
        for entry in files.list_names(spark, path)
        if not _SAVED_ENTRY_PATTERN.fullmatch(entry)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} is not an earlier save and will not be replaced: found {unexpected_entries[0]}"
        )
    return path
