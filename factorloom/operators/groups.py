"""Skew-aware joins to lookup tables and group aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from factorloom.functions.sql import literal, quote
from factorloom.runtime import (
    checkpoint,
    max_broadcast_bytes,
    max_group_rows,
    collect_aggregates,
    shuffle_partitions,
)

# Expected number of rows in the skew detection sample for a key exactly at the group size limit.
_TARGET_SAMPLE_HITS = 100
# Salts are hash partitioned, so several per partition are needed to even out collisions.
_SALTS_PER_PARTITION = 8
_MAX_PUSHDOWN_VALUES = 256


class GroupSizes(NamedTuple):
    """Row counts of the largest group and of the whole table."""

    largest: int
    total: int


def group_sizes(df: DataFrame, by: Sequence[str]) -> GroupSizes:
    """Return the largest group size and the total row count, reading only the ``by`` columns."""
    if not by:
        total = df.count()
        return GroupSizes(total, total)
    largest, total = df.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    return GroupSizes(largest or 0, total or 0)


def has_large_group(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group exceeds the per-task row limit."""
    return group_sizes(df, by).largest > max_group_rows(df.sparkSession)


def find_skewed_keys(df: DataFrame, key: Column) -> DataFrame | None:
    """Estimate which values of a hash ``key`` are skewed and their salt counts. Affects query plans, never results.

    A key is skewed if its row count exceeds both the group limit and the target rows per salt, and it gets enough salts
    to meet that target. The target scales with ``df``, so the result has at most a few rows per shuffle partition.
    """
    row_limit = max_group_rows(df.sparkSession)
    fraction = min(1.0, _TARGET_SAMPLE_HITS / row_limit)
    sample_counts = df.sample(fraction, seed=0).groupBy(key.alias("_heavy_key")).count()
    sample_stats = collect_aggregates(
        sample_counts, total=F.sum("count"), largest=F.max("count")
    )
    rows_per_salt = (sample_stats["total"] or 0) / (
        _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    skew_threshold = max(row_limit * fraction, rows_per_salt)
    if (sample_stats["largest"] or 0) <= skew_threshold:
        return None
    n_rows = F.col("count")
    return checkpoint(
        sample_counts.where(n_rows > skew_threshold).select(
            "_heavy_key", F.ceil(n_rows / rows_per_salt).alias("_n_salts")
        )
    )


def with_salt_count(df: DataFrame, key: Column, skewed_keys: DataFrame) -> DataFrame:
    """Add ``_n_salts`` from the result of ``find_skewed_keys``, defaulting to 1 for all other keys."""
    joined_df = df.join(F.broadcast(skewed_keys), key == F.col("_heavy_key"), "left")
    return joined_df.drop("_heavy_key").fillna(1, ["_n_salts"])


def build_range_filter(df: DataFrame, col_name: str) -> Column:
    """Build a min/max filter for the other side of a join on ``col_name``, using literals for Parquet pushdown."""
    bounds = collect_aggregates(
        df, low=F.min(col_name).cast("string"), high=F.max(col_name).cast("string")
    )
    low, high = (
        F.lit(bounds[bound]).cast(df.schema[col_name].dataType)
        for bound in ("low", "high")
    )
    return F.col(col_name).between(low, high)


def build_values_filter(df: DataFrame, col_name: str) -> Column:
    """Build a filter on the distinct values of ``col_name``, so the scan can also skip data between them.

    Falls back to ``build_range_filter`` if there are too many values. Equality predicates are combined with OR
    because Parquet's page index treats an IN list as a single range.
    """
    values = (
        df.select(F.col(col_name).cast("string"))
        .dropna()
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    )
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return build_range_filter(df, col_name)
    sql_type = df.schema[col_name].dataType.simpleString()
    return F.expr(
        " OR ".join(
            f"{quote(col_name)} = CAST({literal(value)} AS {sql_type})"
            for (value,) in values
        )
        or "false"
    )


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table and its statistics: estimated size in bytes and columns containing nulls."""

    table: DataFrame
    size: int
    nullable: frozenset[str]
    measured: dict[str, Any]

    @classmethod
    def of(cls, df: DataFrame, **aggregates: Column) -> "Lookup":
        """Checkpoint ``df`` and collect its statistics. Extra global ``aggregates`` are stored in ``measured``."""
        row_size_sql = " + ".join(
            _byte_size_sql(quote(field.name), field.dataType) for field in df.schema
        )
        size_bytes = F.expr(f"coalesce(sum(16L + {row_size_sql}), 0)")
        null_flags = F.expr(
            f"array({', '.join(f'bool_or(isnull({quote(name)}))' for name in df.columns)})"
        )
        table = checkpoint(df)
        stats = collect_aggregates(
            table, _size=size_bytes, _nulls=null_flags, **aggregates
        )
        return cls(
            table,
            stats.pop("_size"),
            frozenset(compress(df.columns, stats.pop("_nulls"))),
            stats,
        )

    def where(self, condition: Column | str) -> "Lookup":
        """Filter the table, keeping the original size as an upper bound."""
        return replace(self, table=self.table.where(condition))

    def select(self, *expressions: str) -> "Lookup":
        """Reshape the same values, reusing the statistics. The SQL ``expressions`` must preserve the join keys."""
        return replace(self, table=self.table.selectExpr(*expressions))


def lookup_join(
    df: DataFrame, lookup: DataFrame | Lookup, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe left or inner join to a lookup table with few rows per key.

    ``lookup`` is checkpointed and its size estimated. If it is within the broadcast limit, ``df`` is not
    shuffled. Otherwise both sides are shuffled, and skewed keys in ``df`` are salted across tasks.
    """
    if not isinstance(lookup, Lookup):
        lookup = Lookup.of(lookup)
    table, aliases, join_condition = _prepare_join_keys(
        lookup.table, on, lookup.nullable
    )
    if lookup.size <= max_broadcast_bytes(df.sparkSession):
        joined_df = df.join(F.broadcast(table), join_condition, how)
    else:
        joined_df = _salted_join(df, table, aliases, join_condition, how, by_merge=True)
    return joined_df.drop(*aliases.values())


def large_lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup_join``, but without checkpointing the lookup table or estimating its size.

    Intended for lookup tables that grow with the data. Join keys must be non-null.
    """
    table, aliases, join_condition = _prepare_join_keys(lookup, on, frozenset())
    return _salted_join(df, table, aliases, join_condition, how, by_merge=False).drop(
        *aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row, without shuffling each group to a single task as a window would.

    ``df`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    aggregated_df = df.groupBy(*by).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    if by:
        return lookup_join(df, aggregated_df, by)
    global_aggregates = aggregated_df.first()
    return df.withColumns(
        {
            field.name: F.lit(global_aggregates[field.name]).cast(field.dataType)
            for field in aggregated_df.schema
        }
    )


def _prepare_join_keys(
    table: DataFrame, on: Sequence[str], nullable: frozenset[str]
) -> tuple[DataFrame, dict[str, str], Column]:
    """Return the table with aliased join keys, the alias mapping and the join condition."""
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(on)}
    # Null-safe equality doubles the width of the hash key, so use it only for keys that contain nulls.
    predicates = (
        f"{quote(key)} {'<=>' if key in nullable else '='} {alias}"
        for key, alias in aliases.items()
    )
    return table.withColumnsRenamed(aliases), aliases, F.expr(" AND ".join(predicates))


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    aliases: dict[str, str],
    join_condition: Column,
    how: str,
    by_merge: bool,
) -> DataFrame:
    row_key = F.xxhash64(*aliases)
    if (skewed_keys := find_skewed_keys(df, row_key)) is not None:
        lookup_key = F.xxhash64(
            *(
                F.col(alias).try_cast(df.schema[key].dataType)
                for key, alias in aliases.items()
            )
        )
        # Hashing the partition ID spreads even exact duplicates. Unlike a random salt, this is stable on task retry.
        atomic_cols = (
            quote(field.name)
            for field in df.schema
            if isinstance(field.dataType, AtomicType)
        )
        n_salts = F.col("_n_salts")
        salt = F.when(
            n_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), n_salts)
        ).otherwise(0)
        exploded_salts = F.explode(F.sequence(F.lit(0), (n_salts - 1).cast("int")))
        df = (
            with_salt_count(df, row_key, skewed_keys)
            .withColumn("_salt", salt.cast("int"))
            .drop("_n_salts")
        )
        lookup = (
            with_salt_count(lookup, lookup_key, skewed_keys)
            .withColumn("_lookup_salt", exploded_salts)
            .drop("_n_salts")
        )
        join_condition &= F.col("_salt") == F.col("_lookup_salt")
    return df.join(
        lookup.hint("merge") if by_merge else lookup, join_condition, how
    ).drop("_salt", "_lookup_salt")


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of ``value_sql`` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _byte_size_sql(f"{value_sql}.{quote(field.name)}", field.dataType)
            for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, ArrayType):
        add_item_sql = (
            f"(size, item) -> size + {_byte_size_sql('item', data_type.elementType)}"
        )
        return f"coalesce(aggregate({value_sql}, 16L, {add_item_sql}), 8L)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _byte_size_sql(f"map_entries({value_sql})", ArrayType(entry_type))
    return "8L"
