"""Find the values at given ranks (order statistics) without sorting, for groups of any size.

The first pass counts values in logarithmic buckets. Each later pass subdivides only the buckets that
contain a target rank. Only counts are shuffled, and equal values always share a single bucket. Each
pass narrows a bucket by a factor of thousands, so two or three passes usually give the exact value.

A bucket is a row that summarizes ``size`` values from ``lowest`` to ``highest``. ``below`` is the
number of smaller values in its group, and ``n_values`` is the group's total value count.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.operators.groups import Lookup, lookup_join
from factorloom.runtime import max_group_rows

# SQL aggregate over a group's buckets that returns the value at the zero-based ``{rank}``.
VALUE_AT_RANK_TEMPLATE = (
    "max(IF({rank} BETWEEN below AND below + size - 1, lowest, NULL))"
)

# 32 buckets per unit of ln|x|, under 100,000 for all doubles. Adding 746 makes every logarithm positive.
_MAGNITUDE_BUCKET_SQL = (
    "IF(value = 0, 0, int(sign(value) * (ln(abs(value)) + 746) * 32))"
)
_FEWEST_PARTS, _MOST_PARTS = 4096, 200_000


class StepRange(NamedTuple):
    """Sliding windows numbered ``first`` to ``last``. A cell is in ``span`` consecutive windows, starting at its step."""

    first: int
    last: int
    span: int


def locate_ranks(
    cells: DataFrame,
    keys: Sequence[str],
    ranks: Iterable[str],
    steps: StepRange | None = None,
) -> DataFrame:
    """Return each group's single-valued buckets covering ``ranks``. Query them with ``VALUE_AT_RANK_TEMPLATE``.

    ``cells`` must contain the ``keys`` and a finite or null ``value``. It is scanned once per pass, so it
    must be deterministic. Each rank is a zero-based SQL expression over ``n_values``.

    If ``steps`` is given, the first key is the cell's step. The overlapping windows share each pass, so
    cells are not replicated per window.
    """
    cells = cells.withColumn("magnitude", F.expr(_MAGNITUDE_BUCKET_SQL))
    contains_rank = " OR ".join(
        f"{rank} BETWEEN below AND below + size - 1" for rank in ranks
    )
    max_unresolved_expr = F.expr("coalesce(max(IF(lowest < highest, size, NULL)), 0)")
    max_rows = max_group_rows(cells.sparkSession)

    buckets = _bucket_by_magnitude(cells, keys, steps).where(
        f"n_values = 0 OR {contains_rank}"
    )
    while True:
        lookup = Lookup.of(buckets, largest=max_unresolved_expr)
        buckets = lookup.table
        max_unresolved_size = lookup.measured["largest"]
        if max_unresolved_size > 0:
            candidates = _filter_cells_in_buckets(
                cells, lookup.where("lowest < highest"), keys, steps
            )
            sub_buckets = _split_buckets(candidates, keys, max_rows).where(
                contains_rank
            )
            buckets = buckets.where("lowest <=> highest").unionByName(sub_buckets)
        if max_unresolved_size <= max_rows:
            return buckets


def _bucket_by_magnitude(
    cells: DataFrame, keys: Sequence[str], steps: StepRange | None
) -> DataFrame:
    buckets = _aggregate_buckets(cells, [*keys, "magnitude"])
    if steps:
        step = F.col(keys[0])
        window_ids = F.sequence(
            F.greatest(step, F.lit(steps.first)),
            F.least(step + steps.span - 1, F.lit(steps.last)),
        )
        buckets = (
            buckets.withColumn(keys[0], F.explode(window_ids))
            .groupBy(*keys, "magnitude")
            .agg(
                F.sum("size").alias("size"),
                F.min("lowest").alias("lowest"),
                F.max("highest").alias("highest"),
            )
        )
    n_values = F.sum("size").over(Window.partitionBy(*keys))
    return buckets.withColumns(
        {"below": _count_preceding_values(keys, "magnitude"), "n_values": n_values}
    )


def _filter_cells_in_buckets(
    cells: DataFrame, buckets: Lookup, keys: Sequence[str], steps: StepRange | None
) -> DataFrame:
    if steps:
        step_col, *other_keys = keys
        cells = cells.withColumnRenamed(step_col, "first_step")
        candidates = lookup_join(cells, buckets, [*other_keys, "magnitude"], "inner")
        candidates = candidates.where(
            f"{step_col} - first_step BETWEEN 0 AND {steps.span - 1}"
        )
    else:
        candidates = lookup_join(cells.drop("magnitude"), buckets, keys, "inner")
    return candidates.where("value BETWEEN lowest AND highest")


def _split_buckets(cells: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Split buckets of up to ``max_rows`` values into one sub-bucket per distinct value.

    Larger buckets are split into enough equal-width ranges for each to end up well below ``max_rows``.
    """
    n_parts_sql = (
        f"least(greatest(4 * size / {max_rows}, {_FEWEST_PARTS}), {_MOST_PARTS})"
    )
    part_sql = f"IF(size <= {max_rows}, value, floor((value - lowest) / (highest - lowest) * {n_parts_sql}))"
    parent_keys = [*keys, "magnitude", "n_values", "below"]
    return (
        _aggregate_buckets(
            cells.withColumn("part", F.expr(part_sql)), [*parent_keys, "part"]
        )
        .withColumn(
            "below", F.col("below") + _count_preceding_values(parent_keys, "part")
        )
        .drop("part")
    )


def _aggregate_buckets(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.count("value").alias("size"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def _count_preceding_values(keys: Sequence[str], order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy(*keys).orderBy(order_col)) - F.col(
        "size"
    )
