"""Exact substring deduplication with suffix arrays, built by two-stage sorting (Itoh and Tanaka, 1999).

A single task cannot sort the suffixes of a whole corpus, so it is sharded to co-locate identical byte windows:

1. Identical windows have the same minimiser, the minimum hash of their shorter substrings. A window whose minimiser
   appears in no other document cannot be a duplicate and is filtered out.
2. The remaining windows are sharded by ``home``, a hash of the text page where their minimiser first occurs.
   Adjacent windows usually have the same key, so they are shuffled as one byte range.
3. Each shard builds a suffix array and finds identical windows from the longest common prefix (LCP) array.

A skewed ``home`` key with more data than fits in one shard is salted across several. Each of those shards emits its
first occurrence of a window, and a second pass deduplicates these few candidates across shards.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    expand_counts,
    merge_ranges,
    is_run_start,
    runs,
    mix64,
    rolling_min,
)
from factorloom.llm.corpus import Corpus, merge_spans
from factorloom.llm.expressions import (
    covered_length,
    slice_value,
    let,
    replace_spans,
    text_or_empty,
)
from factorloom.llm.parcels import Columns
from factorloom.llm.shared_keys import Entries, Shared, summarise_shared_keys
from factorloom.llm.words import concat_text_bytes, sliding_uint64, sequence_hashes
from factorloom.operators.groups import lookup_join
from factorloom.runtime import checkpoint, collect_aggregates, shuffle_partitions

_PAGE_BITS = 12
_PIECE_BITS = 16
_DUPLICATE_SPAN_SCHEMA = "doc_id bigint, start bigint, stop bigint, undecided binary"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 50, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per document with ``n_bytes``, ``n_removed``, the merged removed ranges as ``spans``, and the
    remaining bytes as ``kept``. ``kept`` is binary because a span may end inside a character. Windows are matched
    against the original input and never cross document boundaries. Duplicates within a single document are kept.
    Null text is treated as empty, rows with a null id are ignored, and rows that share an id count as one document.
    ``shard_bytes`` affects only the execution plan, not the result.
    """
    if window < 8:
        raise ValueError("the window must be at least 8 bytes")
    corpus = Corpus.of(docs)
    exact_duplicates = corpus.exact_copies()
    unique_docs = corpus.originals(exact_duplicates)
    shards = _assign_shards(
        unique_docs,
        _find_candidate_ranges(unique_docs, corpus.n_bytes, window),
        shard_bytes,
    )
    matches = checkpoint(
        shards.groupBy("shard").applyInArrow(
            lambda shard: _find_shard_duplicates(shard, window), _DUPLICATE_SPAN_SCHEMA
        )
    )
    removed = merge_spans(
        matches.where("undecided IS NULL")
        .drop("undecided")
        .union(_find_cross_shard_duplicates(matches))
    )
    spans_by_doc = removed.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs")
    )

    data = text_or_empty().cast("binary")
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    full_span = F.array(
        F.struct(F.lit(0).cast("bigint").alias("start"), n_bytes.alias("stop"))
    )
    is_duplicate = F.col("original_id").isNotNull() & (n_bytes >= window)
    joined = lookup_join(
        lookup_join(corpus.texts, exact_duplicates, ["doc_id"]),
        spans_by_doc,
        ["doc_id"],
    )
    spans = F.col("spans")
    return joined.withColumn(
        "spans", F.coalesce(F.when(is_duplicate, full_span), "runs", F.array())
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        covered_length(spans.start, spans.stop, n_bytes).alias("n_removed"),
        spans,
        replace_spans(data, spans).cast("binary").alias("kept"),
    )


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of non-empty ``data``, ordered by at least the first ``depth`` bytes of each suffix.

    Only S-type suffixes (smaller than their successors) are sorted directly. Within each first-byte bucket, L-type
    (larger) suffixes come first, ordered by their successors, so one scan over the buckets induces their order.
    """
    starts, lengths = runs(data)
    is_s_type = np.repeat(
        np.append(data[starts[:-1]] < data[starts[1:]], False), lengths
    )
    run_lengths = np.repeat(lengths, lengths)
    s_type = np.flatnonzero(is_s_type)
    s_type = s_type[
        np.argsort(
            _prefix_view(data, depth)[s_type].view(f"S{depth}").ravel(), kind="stable"
        )
    ]
    s_type_bounds = np.searchsorted(data[s_type], np.arange(257))

    induced = defaultdict(list, {data[-1]: [np.array([len(data) - 1])]})
    buckets = []
    for byte in np.flatnonzero(np.bincount(data)):
        # Each induced suffix starts at the end of a run of this byte. Walk the runs backwards to induce the rest.
        run_ends = np.concatenate([s_type[:0], *induced.pop(byte, [])])
        run_indices, steps_back = expand_counts(run_lengths[run_ends])
        l_type = (run_ends[run_indices] - steps_back)[
            np.argsort(steps_back, kind="stable")
        ]
        bucket = np.concatenate(
            [l_type, s_type[s_type_bounds[byte] : s_type_bounds[byte + 1]]]
        )
        buckets.append(bucket)

        predecessors = bucket[bucket > 0] - 1
        predecessors = predecessors[data[predecessors] > byte]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for start, length in zip(*runs(data[predecessors]), strict=True):
            induced[data[predecessors[start]]].append(
                predecessors[start : start + length]
            )
    return np.concatenate(buckets)


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: each suffix's common prefix length with the previous one, capped at ``depth`` bytes."""
    prefixes = _prefix_view(data, depth)[suffixes]
    mismatches = np.ones((len(suffixes), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return np.minimum(
        mismatches.argmax(axis=1),
        len(data) - np.maximum(suffixes, np.roll(suffixes, 1)),
    )


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, depth)), depth)


def _anchor_length(window: int) -> int:
    """Return the length of the hashed substrings. Longer ones give fewer chance matches but more minimisers."""
    return max(8, window // 2)


def _extract_minimisers(window: int, texts: pa.Array) -> Entries:
    """Return one entry per run of windows sharing a minimiser, with its start offset and window count bit-packed."""
    data, bounds = concat_text_bytes(texts)
    anchor_length, chunks = _anchor_length(window), sliding_uint64(data).copy()
    chunks ^= chunks >> 29
    n_anchors = max(len(data) - anchor_length + 1, 0)
    hashes = sequence_hashes(
        chunks[i : i + n_anchors]
        for i in [*range(0, anchor_length - 8, 8), anchor_length - 8]
    )
    minima = rolling_min(hashes, window - anchor_length + 1)

    is_start = is_run_start(minima)
    is_start[bounds[bounds < len(is_start)]] = True
    is_start[:: 1 << _PAGE_BITS] = True
    starts = np.flatnonzero(is_start)
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, bounds)))
    n_windows = np.minimum(
        np.diff(starts, append=len(is_start)), bounds[rows + 1] - window + 1 - starts
    )
    in_bounds = n_windows > 0
    packed_ranges = (starts - bounds[rows]) << _PIECE_BITS | n_windows
    return Entries(
        mix64(minima[starts[in_bounds]]), rows[in_bounds], packed_ranges[in_bounds]
    )


def _find_candidate_ranges(texts: DataFrame, n_bytes: int, window: int) -> DataFrame:
    """Return the byte ranges covering all windows with a shared minimiser, each with its shard key ``home``."""

    def build_ranges(shared: Shared) -> Columns:
        starts, n_windows = np.divmod(shared.places, 1 << _PIECE_BITS)
        pages = (shared.first_places >> _PIECE_BITS + _PAGE_BITS).view(np.uint64)
        shard_keys = mix64(mix64(shared.first_ids) + pages).view(np.int64)
        first, last = merge_ranges(
            starts,
            starts + n_windows,
            starts >> _PIECE_BITS,
            shard_keys,
            shared.doc_ids,
        )
        stops = starts[last] + n_windows[last] + window - 1
        return {
            "doc_id": shared.doc_ids[first],
            "home": shard_keys[first],
            "start": starts[first],
            "stop": stops,
        }

    expected_entries = 2 * n_bytes / (window - _anchor_length(window) + 2)
    schema = "doc_id bigint, home bigint, start bigint, stop bigint"
    extract_keys = partial(_extract_minimisers, window)
    return checkpoint(
        summarise_shared_keys(
            texts, extract_keys, expected_entries, build_ranges, schema, short_keys=True
        )
    )


def _assign_shards(texts: DataFrame, ranges: DataFrame, shard_bytes: int) -> DataFrame:
    """Return each range's bytes and ``shard``, with ``split`` set if its key is salted across multiple shards."""
    size = F.sum(F.col("stop") - F.col("start"))
    total_bytes = collect_aggregates(ranges, total=size)["total"] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), shuffle_partitions(texts.sparkSession)
    )
    skewed_keys = (
        ranges.groupBy("home")
        .agg(F.ceil(size / shard_bytes).alias("n_parts"))
        .where("n_parts > 1")
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.coalesce("n_parts", F.lit(1)))
    shard = (F.pmod("home", F.lit(n_shards)) + salt) % n_shards
    span = F.struct(
        "start",
        "stop",
        shard.alias("shard"),
        F.col("n_parts").isNotNull().alias("split"),
    )
    doc_spans = (
        lookup_join(ranges, skewed_keys, ["home"])
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("orders"))
    )

    def slice_spans(data: Column) -> Column:
        return F.transform(
            "orders", lambda x: x.withField("data", slice_value(data, x.start, x.stop))
        )

    # Sort-merge join: most documents have a candidate range, so both sides grow with the corpus (one row per id).
    joined = texts.join(doc_spans.hint("merge"), "doc_id")
    return joined.select(
        "doc_id", F.inline(let(F.col("text").cast("binary"), slice_spans))
    ).drop("stop")


def _find_shard_duplicates(shard: pa.Table, window: int) -> pa.Table:
    """Return ranges that duplicate a smaller id's window, plus ``undecided`` first occurrences for salted keys."""
    buffer, bounds = concat_text_bytes(shard["data"])
    data = np.frombuffer(buffer, np.uint8)
    rows, offsets = expand_counts(np.diff(bounds))
    doc_ids = shard["doc_id"].to_numpy()[rows]
    starts = shard["start"].to_numpy()[rows] + offsets

    suffixes = suffix_array(data, window)
    suffixes = suffixes[suffixes + window <= bounds[rows[suffixes] + 1]]
    groups = np.flatnonzero(common_prefix_lengths(data, suffixes, window) < window)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids[suffixes], groups),
        np.diff(groups, append=len(suffixes)),
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = doc_ids[suffixes] > min_doc_ids

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    candidates = suffixes[
        ~is_duplicate[suffixes] & shard["split"].to_numpy()[rows[suffixes]]
    ]
    first_windows = np.concatenate([run_starts, candidates])
    last_windows = np.concatenate([run_stops - 1, candidates])
    contents = [None] * len(run_starts) + [
        buffer[offset : offset + window] for offset in candidates.tolist()
    ]
    return pa.table(
        {
            "doc_id": doc_ids[first_windows],
            "start": starts[first_windows],
            "stop": starts[last_windows] + window,
            "undecided": pa.array(contents, pa.binary()),
        }
    )


def _find_cross_shard_duplicates(matches: DataFrame) -> DataFrame:
    windows = matches.where("undecided IS NOT NULL")
    id_bounds = windows.groupBy("undecided").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_windows = lookup_join(
        windows,
        id_bounds.where("first_id < last_id").drop("last_id"),
        ["undecided"],
        "inner",
    )
    return shared_windows.where("doc_id > first_id").select("doc_id", "start", "stop")
