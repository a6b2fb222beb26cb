"""A merge-on-read Parquet table with one current row per key, for clusters without a table format that supports MERGE.

Each change is written to a new subdirectory and committed by creating an empty marker file.
Readers therefore never see partial writes, and write cost scales with the size of the change rather
than the table. Existing files are never modified or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.operators.groups import Lookup, build_values_filter, lookup_join
from factorloom.operators.latest import latest_per_key
from factorloom.sources import files
from factorloom.sources.storage import create_small_dataframe

_COMMIT_MARKERS_DIR = "_committed"
_DEFINITION_FILE = "_definition.json"
_CHANGE_COLUMN = "_change"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 512}


@dataclass(frozen=True)
class _Part:
    """A subdirectory that holds the changes with sequence numbers ``first`` to ``last``, inclusive."""

    first: int
    last: int
    name: str


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with the DDL ``schema`` and non-null ``keys``.

    Rows are deduplicated by key, keeping the highest ``version`` regardless of write order. Without
    version columns, the last write wins. Small parts are compacted when the part count exceeds ``max_parts``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    max_parts: int = 16

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using its stored schema, keys and version columns."""
        parts = _list_active_parts(spark, path)
        if not parts:
            raise FileNotFoundError(f"there is no keyed table at {path}")
        definition = files.read_text(
            spark,
            files.join_child_path(
                files.join_child_path(path, parts[-1].name), _DEFINITION_FILE
            ),
        )
        return cls(spark, str(path), **json.loads(definition))

    def is_empty(self) -> bool:
        """Return whether the table has no committed writes."""
        return not _list_active_parts(self.spark, self.path)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(_list_active_parts(self.spark, self.path)).drop(
            _CHANGE_COLUMN
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on all of its columns, which must include the first key.

        Files are sorted by the first key and use small Parquet pages, so the scan can skip non-matching pages.
        """
        lookup = Lookup.of(keys_df.distinct())
        parts = _list_active_parts(self.spark, self.path)
        pruned_df = self._scan(parts).where(
            build_values_filter(lookup.table, self.keys[0])
        )
        return self._newest(
            lookup_join(pruned_df, lookup, keys_df.columns, "inner"), len(parts)
        ).drop(_CHANGE_COLUMN)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored.

        The operation is idempotent, so it is safe to retry a step whose outcome is unknown.
        """
        parts = _list_active_parts(self.spark, self.path)
        if (
            parts
            and self.open(self.spark, self.path)._definition() != self._definition()
        ):
            raise ValueError(
                f"the table at {self.path} was written with another schema or key"
            )
        next_seq = parts[-1].last + 1 if parts else 1
        typed_df = df.to(StructType.fromDDL(self.schema))
        parts.append(
            self._write(
                typed_df.withColumn(_CHANGE_COLUMN, F.lit(next_seq).cast("bigint")),
                next_seq,
                next_seq,
            )
        )
        if len(parts) > self.max_parts:
            self._merge_newest(parts)
        return self._scan(parts[-1:]).drop(_CHANGE_COLUMN)

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not already in the table. ``df`` must have unique keys."""
        parts = _list_active_parts(self.spark, self.path)
        self.upsert(
            df.join(self._scan(parts), list(self.keys), "left_anti") if parts else df
        )

    def unused_paths(self) -> list[str]:
        """List markers and directories of superseded or uncommitted parts. Safe to delete while no job is running."""
        active_names = {
            _COMMIT_MARKERS_DIR,
            *(part.name for part in _list_active_parts(self.spark, self.path)),
        }
        return [
            files.join_child_path(folder, name)
            for folder in (
                files.join_child_path(self.path, _COMMIT_MARKERS_DIR),
                self.path,
            )
            for name in files.list_names(self.spark, folder)
            if name not in active_names
        ]

    def _definition(self) -> str:
        return json.dumps(
            {
                "schema": self.schema,
                "keys": list(self.keys),
                "version": list(self.version),
            }
        )

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        schema = f"{self.schema}, {_CHANGE_COLUMN} bigint"
        if not parts:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(files.join_child_path(self.path, part.name) for part in parts)
        )

    def _newest(self, df: DataFrame, n_parts: int) -> DataFrame:
        return (
            latest_per_key(df, self.keys, self.version or [_CHANGE_COLUMN])
            if n_parts > 1
            else df
        )

    def _resolve(self, parts: Sequence[_Part]) -> DataFrame:
        if self.version or len(parts) < 2:
            return self._newest(self._scan(parts), len(parts))
        # The oldest part usually holds most of the table. An anti-join against small changes avoids shuffling it.
        changes_df = self._scan(parts[1:])
        unchanged_df = self._scan(parts[:1]).join(
            changes_df, list(self.keys), "left_anti"
        )
        return self._newest(changes_df, len(parts) - 1).unionByName(unchanged_df)

    def _write(self, df: DataFrame, first_seq: int, last_seq: int) -> _Part:
        part = _Part(
            first_seq,
            last_seq,
            f"{first_seq:08d}-{last_seq:08d}-{uuid.uuid4().hex[:8]}",
        )
        part_dir = files.join_child_path(self.path, part.name)
        df.sortWithinPartitions(self.keys[0]).write.options(
            **_SMALL_PAGE_OPTIONS
        ).parquet(part_dir)
        files.write_text(
            self.spark,
            files.join_child_path(part_dir, _DEFINITION_FILE),
            self._definition(),
        )
        files.create_marker(
            self.spark,
            files.join_child_path(
                files.join_child_path(self.path, _COMMIT_MARKERS_DIR), part.name
            ),
        )
        return part

    def _merge_newest(self, parts: Sequence[_Part]) -> None:
        """Compact the newest parts, including each older part as long as it is no larger than their combined size."""
        sizes = [
            files.get_size_in_bytes(
                self.spark, files.join_child_path(self.path, part.name)
            )
            for part in parts
        ]
        start = len(parts) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_df = self._resolve(parts[start:]).repartitionByRange(*self.keys)
        self._write(compacted_df, parts[start].first, parts[-1].last)


def _list_active_parts(spark: SparkSession, path: str) -> list[_Part]:
    """List the committed parts that have not been superseded by compaction, oldest first."""
    marker_names = files.list_names(
        spark, files.join_child_path(path, _COMMIT_MARKERS_DIR)
    )
    committed_parts = [
        _Part(*map(int, name.split("-")[:2]), name)
        for name in marker_names
        if name[0].isdigit()
    ]
    active_parts: list[_Part] = []
    for part in sorted(committed_parts, key=lambda part: (part.first, -part.last)):
        if not active_parts or part.first > active_parts[-1].last:
            active_parts.append(part)
    return active_parts
