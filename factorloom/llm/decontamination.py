"""Detect and remove benchmark contamination in a training corpus.

The benchmark's word windows (n-grams) are hashed and broadcast. Documents are scanned within their partitions, and
each hash match is verified word by word to rule out collisions. The corpus is never shuffled.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. An item shorter than the window
size forms a single window. Items and documents with null text or no words never match. Items sharing an id count
once; an item with a null id still matches but is not listed. Rows are evaluated independently, regardless of id.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import expand_counts, to_list_array, runs
from factorloom.llm.corpus import pack_rows, unpack_with_text
from factorloom.llm.expressions import covered_length, replace_spans
from factorloom.llm.words import ALPHANUMERIC, Words, chunk_batches, window_hashes
from factorloom.runtime import checkpoint, collect_aggregates
from factorloom.validation import require_choice, require_columns

_BLOCK_BYTES = 8 << 20
_ITEM_OVERHEAD = 64
_SLOTS_PER_WINDOW = 16
_CONTAMINATION_SCHEMA = """struct<
    n_words bigint,
    spans array<struct<start bigint, stop bigint, start_word bigint, stop_word bigint>>,
    item_ids array<string>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``n_words``, contaminated word count ``n_hit``, matched ``spans`` and sorted ``item_ids``.

    ``benchmark`` needs ``item_id`` and ``text``. It is sized and broadcast in blocks of about ``block_bytes``, with
    one corpus scan per block. Spans have both UTF-8 byte and word offsets; spans from different blocks may overlap.
    """
    require_columns(docs, ["doc_id", "text"])
    spans = F.col("spans")
    return _scan(
        pack_rows(docs.select("doc_id", "text")), benchmark, window, block_bytes
    ).select(
        "row.doc_id",
        "n_words",
        covered_length(spans.start_word, spans.stop_word, F.col("n_words")).alias(
            "n_hit"
        ),
        F.sort_array(spans).alias("spans"),
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 10,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that contain benchmark text, or remove only the matching text with ``remove="spans"``."""
    require_choice("thing to remove", remove, ("documents", "spans"))
    require_columns(docs, ["text"])
    scanned = _scan(pack_rows(docs), benchmark, window, block_bytes)
    if remove == "documents":
        return scanned.where(F.size("spans") == 0).select("row.*")
    cleaned = scanned.withColumn(
        "cleaned", replace_spans(F.col("row.text").cast("binary"), F.col("spans"))
    )
    return unpack_with_text(cleaned, F.col("cleaned"))


def _scan(
    df: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Add ``n_words``, ``spans`` and ``item_ids`` to packed documents."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        matches = _match_benchmark(df, _Benchmark(items, window))
        if block_index == 0:
            df = df.select("row", matches.alias("found")).select("row", "found.*")
        else:
            # Checkpoint the previous scan so executors hold only one block in memory at a time.
            merged = (
                F.concat(name, f"found.{name}").alias(name)
                for name in ("spans", "item_ids")
            )
            df = (
                checkpoint(df)
                .withColumn("found", matches)
                .select("row", "n_words", *merged)
            )
    return df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    require_columns(benchmark, ["item_id", "text"])
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).where("text != ''")
    size = (
        collect_aggregates(items, size=F.sum(F.octet_length("text") + _ITEM_OVERHEAD))[
            "size"
        ]
        or 1
    )
    n_blocks = math.ceil(size / block_bytes)
    for block in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).distinct().toArrow()


def _match_benchmark(df: DataFrame, benchmark: "_Benchmark") -> Column:
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(benchmark)
    )

    @F.arrow_udf(_CONTAMINATION_SCHEMA)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = cloudpickle.loads(broadcast_index.value)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    index.scan(chunk["text"])
                    for chunk in chunk_batches([pa.record_batch({"text": texts})])
                ]
            )

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it a second time.
    return match.asNondeterministic()(F.col("row.text").cast("string"))


class _WindowIndex(NamedTuple):
    """An index of the distinct windows of one width, sorted by hash."""

    occupied: np.ndarray
    hashes: np.ndarray
    first_words: np.ndarray
    items: pa.ListArray


class _Benchmark:
    """A block of benchmark items with one hash index per window width."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())
        self._words = words = Words(items["text"], ALPHANUMERIC)
        token_ids = (
            words.spelled(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        hashes = words.hashes()
        widths = np.minimum(words.counts, window)
        self._windows = {}
        for width in np.unique(widths[widths > 0]).tolist():
            starts = words.window_starts(width)
            starts = starts[widths[words.rows[starts]] == width]
            ngrams = token_ids[starts[:, None] + np.arange(width)]
            self._windows[width] = self._hash_set(
                starts, window_hashes(hashes, width)[starts], ngrams
            )

    def _hash_set(
        self, starts: np.ndarray, hashes: np.ndarray, ngrams: np.ndarray
    ) -> _WindowIndex:
        _, first_indices, window_ids = np.unique(
            ngrams, axis=0, return_index=True, return_inverse=True
        )
        n_items = len(self._item_ids)
        window_ids, items = np.divmod(
            np.unique(window_ids.ravel() * n_items + self._words.rows[starts]), n_items
        )
        order = np.argsort(hashes[first_indices])
        occupied = np.zeros(
            1 << (_SLOTS_PER_WINDOW * len(first_indices)).bit_length(), bool
        )
        occupied[hashes & (len(occupied) - 1)] = True
        posting_lists = to_list_array(items, np.bincount(window_ids)).take(order)
        return _WindowIndex(
            occupied,
            hashes[first_indices[order]],
            starts[first_indices[order]],
            posting_lists,
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, maximal spans of matched words and matching benchmark item ids."""
        words = Words(texts, ALPHANUMERIC)
        n_items = max(len(self._item_ids), 1)
        hashes = words.hashes()
        hit_mask = np.zeros(len(words), bool)
        pairs = [words.rows[:0]]
        for width, index in self._windows.items():
            starts, window_ids = self._occurrences(
                words, window_hashes(hashes, width), width
            )
            hit_mask[starts[:, None] + np.arange(width)] = True
            rows, window_ids = np.divmod(
                np.unique(words.rows[starts] * len(index.hashes) + window_ids),
                len(index.hashes),
            )
            items = index.items.take(window_ids)
            pairs.append(
                np.repeat(rows, items.value_lengths().to_numpy()) * n_items
                + items.flatten().to_numpy()
            )
        rows, items = np.divmod(np.unique(np.concatenate(pairs)), n_items)
        item_ids = to_list_array(
            self._item_ids.take(items), np.bincount(rows, minlength=len(texts))
        )
        window_ids = {
            "n_words": words.counts,
            "spans": _find_hit_spans(words, hit_mask),
            "item_ids": item_ids,
        }
        return pa.record_batch(window_ids).to_struct_array()

    def _occurrences(
        self, words: Words, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word offset and window id of every match, each verified word by word."""
        index = self._windows[width]
        starts = np.flatnonzero(
            index.occupied[(hashes & (len(index.occupied) - 1)).view(np.int64)]
        )
        starts = starts[words.rows[starts] == words.rows[starts + width - 1]]
        low, high = (
            np.searchsorted(index.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        candidates, offsets = expand_counts(high - low)
        starts, window_ids = starts[candidates], low[candidates] + offsets
        for i in range(width):
            doc_words = words.spelled(starts + i)
            item_words = self._words.spelled(index.first_words[window_ids] + i)
            is_match = pc.equal(doc_words, item_words).to_numpy(zero_copy_only=False)
            starts, window_ids = starts[is_match], window_ids[is_match]
        return starts, window_ids


def _find_hit_spans(words: Words, hit_mask: np.ndarray) -> pa.ListArray:
    """Return the maximal spans of consecutive matched words in each text."""
    hits = np.flatnonzero(hit_mask)
    run_starts, lengths = runs(hits + words.rows[hits] - np.arange(len(hits)))
    first_words = hits[run_starts]
    rows = words.rows[hits[run_starts]]
    spans = {
        "start": words.starts[first_words] - words.byte_bounds[rows],
        "stop": words.stops[first_words + lengths - 1] - words.byte_bounds[rows],
        "start_word": first_words - words.bounds[rows],
        "stop_word": first_words - words.bounds[rows] + lengths,
    }
    return to_list_array(
        pa.record_batch(spans).to_struct_array(),
        np.bincount(rows, minlength=len(words.counts)),
    )
