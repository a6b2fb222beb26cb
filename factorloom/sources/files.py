"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join_child_path(folder: str, name: str) -> str:
    """Join ``folder`` and ``name``, rejecting names that do not resolve to a direct child."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"{name!r} is not a plain name")
    return f"{str(folder).rstrip('/')}/{name}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never observe a partial write."""
    write_text(spark, path, "")


def append_text(spark: SparkSession, path: str, text: str) -> None:
    """Append ``text`` to a small file, creating the file if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    if not fs.exists(hadoop_path):
        stream = fs.create(hadoop_path, False)
    elif fs.hasPathCapability(hadoop_path, "fs.capability.paths.append"):
        stream = fs.append(hadoop_path)
    else:
        # Object stores do not support append, but they overwrite objects atomically.
        text = read_text(spark, path) + text
        stream = fs.create(hadoop_path, True)
    with closing(stream):
        stream.write(text.encode())
