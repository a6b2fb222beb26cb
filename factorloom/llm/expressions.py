"""Row-level Spark expressions over whole texts and their spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the leftmost non-overlapping matches of ``pattern``."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``stop`` (in code points) and ``found``."""

    def build_span(match: Column, stop: Column) -> Column:
        return F.struct(
            (stop - F.length(match)).alias("start"),
            stop.alias("stop"),
            match.alias("found"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        stops = let(lengths, _prefix_sums)
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, stops, build_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def uncovered_spans(starts: Column, stops: Column, length: Column) -> Column:
    """Return the ``start`` and ``stop`` of each gap in ``0:length`` before, between and after the merged spans.

    Spans may overlap and appear in any order. With starts and stops sorted independently, the n-th stop precedes
    the (n + 1)-th start exactly when no span covers the range between them.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(stops), 0),
        F.array_append(F.sort_array(starts), length),
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )

    def drop_empty_inner_gaps(last_index: Column) -> Column:
        return F.filter(
            gaps,
            lambda gap, index: (gap.start < gap.stop)
            | (index == 0)
            | (index == last_index),
        )

    return let(F.size(starts), drop_empty_inner_gaps)


def covered_length(starts: Column, stops: Column, length: Column) -> Column:
    """Count the positions in ``0:length`` covered by at least one span."""
    return F.aggregate(
        uncovered_spans(starts, stops, length),
        length.cast("bigint"),
        lambda acc, gap: acc - gap.stop + gap.start,
    )


def replace_spans(value: Column, spans: Column, replacement: str = "") -> Column:
    """Return ``value`` as a string with ``replacement`` in place of each run of overlapping or adjacent ``spans``.

    The ``start`` and ``stop`` offsets are in code points if ``value`` is a string, and in bytes if it is binary.
    """

    def extract_uncovered_text(text: Column) -> Column:
        gaps = uncovered_spans(spans.start, spans.stop, F.length(text))
        return F.transform(
            gaps, lambda gap: slice_value(text, gap.start, gap.stop).cast("string")
        )

    return F.when(
        F.size(spans) > 0, F.array_join(let(value, extract_uncovered_text), replacement)
    ).otherwise(value.cast("string"))


def slice_value(value: Column, start: Column, stop: Column) -> Column:
    """Return ``value[start:stop]`` for a string or binary column."""
    return F.substring(value, (start + 1).cast("int"), (stop - start).cast("int"))


def _prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an array. Each append copies the array, so sum within and across blocks."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, _SCAN_BLOCK_SIZE),
            )
        )

    block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_BLOCK_SIZE))
    return let(
        F.transform(
            block_starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        ),
        scan_blocks,
    )
