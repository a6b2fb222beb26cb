"""Running totals and ranks within groups of any size.

A window function sorts each group in one task. When a group is too large for that, the table is instead
range-partitioned into ordered slices. Windows then run within each slice, and a small lookup table with
one row per group and slice provides the offset from the preceding slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.groups import has_large_group, lookup_join
from factorloom.runtime import checkpoint, shuffle_partitions

_SLICE = "_slice"


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its group total as ``<name>_total``.

    ``order_by`` must uniquely order the rows within each group.
    """
    df = checkpoint(df)
    if not has_large_group(df, by):
        totals = {
            f"{name}_total": F.sum(x).over(Window.partitionBy(*by))
            for name, x in measures.items()
        }
        return df.withColumns(_running_sums(by, order_by, measures) | totals)

    partitioned = _range_partition(df, [*by, *order_by])
    slice_totals = partitioned.groupBy(*by, _SLICE).agg(
        *(F.sum(x).alias(name) for name, x in measures.items())
    )
    offsets = slice_totals.select(
        *by,
        _SLICE,
        *(
            _sum_preceding_slices(name, by).alias(f"_before_{name}")
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_total")
            for name in measures
        ),
    )
    local_sums = _running_sums([_SLICE, *by], order_by, measures)
    return (
        _repartition_by_slice(lookup_join(partitioned, offsets, [*by, _SLICE]))
        .withColumns(
            {
                name: local_sum + F.col(f"_before_{name}")
                for name, local_sum in local_sums.items()
            }
        )
        .drop(_SLICE, *(f"_before_{name}" for name in measures))
    )


def with_dense_rank(
    df: DataFrame, by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add the descending dense rank of ``value_col`` within each group, starting at 1. Null values get a null rank."""
    df = checkpoint(df)
    is_not_null = F.col(value_col).isNotNull()
    if not has_large_group(df, by):
        rank = F.dense_rank().over(Window.partitionBy(*by).orderBy(F.desc(value_col)))
        return df.withColumn(rank_col, F.when(is_not_null, rank.cast("bigint")))
    distinct_values = df.where(is_not_null).select(*by, value_col).distinct()
    ranks = with_running_totals(
        distinct_values, by, [F.desc(value_col)], {rank_col: F.lit(1)}
    )
    return lookup_join(df, ranks.select(*by, value_col, rank_col), [*by, value_col])


def with_centred_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, counts: Mapping[str, str]
) -> DataFrame:
    """Add the average rank of each distinct value in ``value_col``, minus the group's mean rank.

    ``counts`` maps each output rank column to the column holding the value's row count.
    """
    totals = with_running_totals(
        df, by, [value_col], {name: F.col(count) for name, count in counts.items()}
    )
    ranks = {
        name: F.expr(f"{name} - ({count} + {name}_total) / 2")
        for name, count in counts.items()
    }
    return totals.withColumns(ranks).drop(*(f"{name}_total" for name in counts))


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    partitioned = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order_by)
    # Range boundaries can change between evaluations; checkpoint to keep them stable.
    return checkpoint(partitioned.withColumn(_SLICE, F.spark_partition_id()))


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice ID. A window's hash partitioning could assign several slices to one task."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), _SLICE)


def _sum_preceding_slices(measure: str, by: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(measure).over(preceding_window), F.lit(0))


def _running_sums(
    by: Sequence[str], order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return {name: F.sum(measure).over(window) for name, measure in measures.items()}
