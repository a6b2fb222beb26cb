"""Source mixing with weights that vary during training, using only native Spark expressions.

A schedule defines a source's weight at evenly spaced times from the start to the end of training, with linear
interpolation in between. Its integral determines the source's share of all words, and its cumulative integral the
number of words scheduled up to a given time. Each source's documents are sorted in a seeded random order that repeats
every epoch. Inverting the cumulative integral at a document's midpoint gives its training time, and its position is
the number of words scheduled across all sources up to that time.

Documents are never split, so each source ends within half a document of its target. Null is treated as a separate
source. Sources without a schedule are excluded, as are null or blank texts, which have no words. Rows with a null id
are dropped, and the rest are deduplicated by id. Ties in position are broken by id.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.corpus import deduplicate_by_id, pack_rows
from factorloom.llm.expressions import WORD_PATTERN, count_matches, let, text_or_empty
from factorloom.operators.groups import Lookup, lookup_join
from factorloom.operators.ranking import with_running_totals
from factorloom.runtime import checkpoint, collect_aggregates, shuffle_partitions
from factorloom.validation import require_columns

Schedule = Sequence[float]

_MIN_SLICES = 64


@dataclass(frozen=True)
class Curriculum:
    """Configuration for a training data mix.

    ``schedules`` is either a mapping from source to schedule or a list assigned round-robin to the sources, sorted by
    code point with null last. The total word budget is ``budget`` times the corpus word count. Each source is capped
    at ``max_epochs`` times its own word count, and any excess is redistributed to the other sources by weight.
    """

    schedules: dict[str | None, Schedule] | Sequence[Schedule]
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 7

    def __post_init__(self):
        if len({len(schedule) for schedule in self.listed}) != 1 or self.n_steps < 1:
            raise ValueError(
                "all schedules need the same number of weights, and at least two"
            )
        if not all(
            0 <= weight < math.inf for schedule in self.listed for weight in schedule
        ):
            raise ValueError("weights must be finite and not negative")
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget must not be negative, and max_epochs must be positive"
            )

    @property
    def listed(self) -> list[Schedule]:
        return list(
            self.schedules.values()
            if isinstance(self.schedules, dict)
            else self.schedules
        )

    @property
    def n_steps(self) -> int:
        return len(self.listed[0]) - 1


def plan_mix(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``positions``.

    ``positions`` has one entry per sampled epoch: the number of words in the mix scheduled before that copy's midpoint.
    """
    require_columns(docs, ["doc_id", "text", "source"])
    return _build_plan(deduplicate_by_id(docs), curriculum)


def mix_sources(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row per sampled copy, range-sorted by ``position``. Adds or overwrites ``position`` and ``epoch``."""
    require_columns(docs, ["doc_id", "text", "source"])
    docs = deduplicate_by_id(docs)
    sampled = (
        _build_plan(docs, curriculum)
        .where(F.size("positions") > 0)
        .select("doc_id", "positions")
    )
    joined = lookup_join(pack_rows(docs, "doc_id"), sampled, ["doc_id"], "inner")
    exploded = joined.select(
        "row", F.posexplode("positions").alias("epoch", "position")
    )
    output_row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("position", F.col("position"))
    )
    return (
        exploded.select(output_row.alias("row"))
        .select("row.*")
        .orderBy("position", "doc_id")
    )


def _build_plan(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    sizes = docs.select(
        "doc_id",
        F.col("source").cast("string"),
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
    )
    # Slices are sort key ranges, so large sources are sorted in parallel and the slice count cannot affect the result.
    slice_bits = (
        max(shuffle_partitions(docs.sparkSession), _MIN_SLICES).bit_length() - 1
    )
    sort_key = F.xxhash64("doc_id", F.lit(curriculum.seed))
    sizes = checkpoint(
        sizes.withColumns(
            {"lot": sort_key, "slice": F.shiftright(sort_key, 64 - slice_bits)}
        )
    )
    slices = checkpoint(
        sizes.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    )
    offsets = slices.select(
        "source", "slice", _preceding_size(["source"], ["slice"]).alias("before_slice")
    )
    midpoint = (
        F.col("before_slice")
        + _preceding_size(["source", "slice"], ["lot", "doc_id"])
        + F.col("size") / 2
    )
    with_midpoints = lookup_join(sizes, offsets, ["source", "slice"]).withColumn(
        "middle", midpoint
    )

    sources = _compute_source_targets(
        slices.groupBy("source").agg(F.sum("size").alias("source_size")), curriculum
    )
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(curriculum.max_epochs) - 1))
    epoch_midpoints = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    sampled = F.filter(
        epoch_midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    total_rates = F.lit([rate or 0.0 for rate in sources.measured["all_rates"]])
    positions = F.transform(
        sampled,
        lambda offset: _position(
            offset, F.col("rates"), total_rates, curriculum.n_steps
        ),
    )
    plan = lookup_join(with_midpoints, sources, ["source"])
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def _preceding_size(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _compute_source_targets(sources: DataFrame, curriculum: Curriculum) -> Lookup:
    """Compute each source's ``target`` and scale its schedule to ``rates`` (words per step) that integrate to it."""
    schedules = F.array(
        *(
            F.lit([float(weight) for weight in schedule])
            for schedule in curriculum.listed
        )
    )
    if isinstance(curriculum.schedules, dict):
        name_matches = F.array(
            *(F.col("source").eqNullSafe(name) for name in curriculum.schedules)
        )
        schedule = F.get(
            schedules, (F.array_position(name_matches, True) - 1).cast("int")
        )
    else:
        sources = with_running_totals(
            sources, [], [F.asc_nulls_last("source")], {"number": F.lit(1)}
        )
        schedule = schedules[
            ((F.col("number") - 1) % len(curriculum.listed)).cast("int")
        ]
    n_steps = curriculum.n_steps
    scheduled = sources.withColumn(
        "schedule", F.coalesce(schedule, F.lit([0.0] * (n_steps + 1)))
    )
    limits = {
        "weight": _integrate_rates(F.col("schedule"), n_steps)[-1],
        "cap": curriculum.max_epochs * F.col("source_size"),
    }
    sources = checkpoint(scheduled.withColumns(limits))

    target = F.least(
        "cap", _words_per_weight(sources, curriculum.budget) * F.col("weight")
    ).cast("double")
    rates = F.transform(
        "schedule",
        lambda weight: F.coalesce(F.try_divide(target * weight, "weight"), F.lit(0.0)),
    )
    total_rates = F.array(*(F.sum(F.col("rates")[step]) for step in range(n_steps + 1)))
    targets = sources.select(
        "source", "source_size", target.alias("target"), rates.alias("rates")
    )
    return Lookup.of(targets, all_rates=total_rates)


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit of weight by water-filling, redistributing the excess from capped to uncapped sources."""
    scale = 0.0
    while True:
        is_capped = scale * F.col("weight") > F.col("cap")
        stats = collect_aggregates(
            sources,
            words=F.sum(
                budget * F.col("source_size")
                - F.when(is_capped, F.col("cap")).otherwise(0)
            ),
            weight=F.sum(F.when(~is_capped, F.col("weight"))),
            next_cap=F.min(F.when(~is_capped, F.try_divide("cap", "weight"))),
        )
        if not stats["weight"]:
            return scale
        previous_scale = scale
        scale = stats["words"] / stats["weight"]
        if scale <= max(stats["next_cap"], previous_scale):
            return scale


def _integrate_rates(rates: Column, n_steps: int) -> list[Column]:
    """Return the cumulative integral of ``rates`` at each schedule point, using the trapezoidal rule."""
    areas = [F.lit(0.0)]
    for step in range(n_steps):
        areas.append(areas[-1] + (rates[step] + rates[step + 1]) / 2)
    return areas


def _position(
    word_offset: Column, rates: Column, total_rates: Column, n_steps: int
) -> Column:
    """Return the word count scheduled across all sources when the source with ``rates`` reaches ``word_offset``."""
    source_offsets, mix_offsets = (
        F.array(*_integrate_rates(schedule, n_steps)[:-1])
        for schedule in (rates, total_rates)
    )

    def interpolate(step: Column) -> Column:
        remaining = word_offset - source_offsets[step]
        rate = rates[step]
        slope = rates[step + 1] - rates[step]
        # Solve rate * t + slope * t ** 2 / 2 = remaining for t, in a form that is also valid when the slope is zero.
        elapsed = F.try_divide(
            2 * remaining,
            rate + F.sqrt(F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0))),
        )
        total_slope = total_rates[step + 1] - total_rates[step]
        return let(
            F.coalesce(elapsed, F.lit(0.0)),
            lambda t: mix_offsets[step] + t * (total_rates[step] + total_slope * t / 2),
        )

    return let(
        F.size(F.filter(source_offsets, lambda offset: offset < word_offset)) - 1,
        interpolate,
    )
