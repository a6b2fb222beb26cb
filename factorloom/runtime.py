"""Runtime helpers for jobs: size limits, shared storage and reliable checkpoints."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

MAX_GROUP_ROWS = "spark.factorloom.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.factorloom.maxBroadcastBytes"
SHARED_FOLDER = "spark.checkpoint.dir"

_MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may process. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "200000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Tables whose measured size exceeds it use a shuffle join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="factorloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    if output_dir:
        return str(output_dir)
    folder = f"{shared_folder(spark)}/factorloom-{uuid.uuid4().hex}"
    logging.getLogger(__name__).warning(
        "No output folder was given; writing to %s", folder
    )
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def collect_aggregates(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute global aggregates in one job and return them as a dict.

    An ``Observation`` would avoid the extra job, but in Spark 4.1 it leaves the session unserialisable, after
    which newly fitted MLlib models can no longer be applied.
    """
    return (
        df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool and return the results in the order of ``items``."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
