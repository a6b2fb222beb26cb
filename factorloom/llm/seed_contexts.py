"""Compare text not yet covered by a passage with every earlier document that shares a seed with it.

Every word n-gram is a seed, and a seed outside all known passages is a query seed. A matching window contains several
unedited seeds, so a seed with too few shared neighbours is pruned locally. For the remaining seeds, the surrounding
words (a context) are shuffled by a key derived from the seed's first occurrence in the corpus. This co-locates the
seeds of a frequent line, with one context per occurrence of the line.

After the shuffle, an exact prefix filter on bigrams (Chaudhuri, Ganti and Kaushik, 2006) prunes most context pairs,
and the rest are aligned outwards from their common seeds. To handle skew, the contexts of a hot key are salted into
blocks, and each query block is compared with every other block. Each pair of blocks is a tile.

The contexts can total many times the size of the corpus, so they are extracted from a compact encoding of the texts
and compared in multiple passes of whole tiles. A session that cleans up finished shuffles stores one pass at a time.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    expand_counts,
    to_list_array,
    merge_ranges,
    is_run_start,
    runs,
    mix64,
)
from factorloom.llm.parcels import Columns
from factorloom.llm.shared_keys import Entries, Shared, summarise_shared_keys
from factorloom.llm.words import (
    ALPHANUMERIC,
    Words,
    concat_text_bytes,
    chunk_batches,
    window_hashes,
)
from factorloom.operators.groups import Lookup, lookup_join
from factorloom.runtime import checkpoint, collect_aggregates, shuffle_partitions

# A seed's ``place`` packs its word index above three flag bits. _ASKS marks a query seed. A query seed without _LEADS
# skips sources that also contain the previous seed, which handles them. _NEAR marks seeds in a query seed's context.
_ASKS, _LEADS, _NEAR, _FLAG_BITS = 1, 2, 4, 3
# A seed's ``home`` identifies its first occurrence in the corpus. This many consecutive homes form one key's slots.
_SLOTS_PER_CONTEXT = 16
_BLOCK_ROWS = 1 << 13
_FEW_HOLDERS = 12
# Above this many contexts, filtering out a key with no queries through a lookup is cheaper than shuffling it.
_HOT_KEY_THRESHOLD = 64
_FILTER_HITS = 3
_HIT_BATCH_SIZE = 1 << 19
_PAIR_BATCH_SIZE = 1 << 12
# A posting packs a bigram hash, the ``lead_in`` ID of its context, and a row index.
_GRAM_SHIFT, _ROW_BITS = 36, 18
_UNREACHABLE_COST = np.int16(1 << 13)
_SKETCH_BITS = 12
_SKETCH_BATCH_SIZE = 1 << 9
# Sized so that the contexts of one pass take about as many bytes as the texts. A small corpus needs only one pass.
_WORDS_PER_CONTEXT = 48
_SMALLEST_INSTALMENT = 1 << 19
# Above this word count, seeds are shuffled in two shards.
_FEW_WORDS = 1 << 23

_ENCODED_DOC_SCHEMA = "doc_id bigint, place array<int>, low array<int>, high array<int>, home array<bigint>, codes binary"
# ``origin`` is the word index of slot 0, and ``seeds`` stores the place and byte range of each occupied slot.
_CONTEXT_SCHEMA = (
    "key bigint, asks boolean, doc_id bigint, origin int, seeds binary, context binary"
)
# The first and last word of a window, and the byte range and first word of its enclosing context.
_SIDE_FIELDS = ("id", "first", "last", "low", "high", "origin")
_WINDOW_COLUMNS = [
    f"{side}_{name}" for side in ("own", "source") for name in _SIDE_FIELDS
]

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class WindowConfig:
    """Window criteria: at least ``min_words`` words, matching end words, and an unedited seed of ``width`` words."""

    min_words: int
    min_identity: float
    width: int

    @property
    def edit_rate(self) -> float:
        return 1 - self.min_identity + 1e-9

    @property
    def band(self) -> int:
        """Maximum shift, in words, that insertions and deletions may cause on either side of the seed."""
        return int(self.edit_rate * self.min_words)

    @property
    def reach(self) -> int:
        """Number of context words on each side of the seed."""
        return self.min_words + self.band

    @property
    def min_shared_words(self) -> int:
        """Minimum number of words a window must share with its source."""
        return math.ceil(self.min_words * (1 - self.edit_rate))

    @property
    def min_shared_pairs(self) -> int:
        """Minimum number of bigrams a window must share with its source. An edit breaks at most two."""
        return math.ceil(self.min_words * (1 - 2 * self.edit_rate)) - 1

    @property
    def context_words(self) -> int:
        """Context length in words, allowing for a seed in every slot."""
        return 2 * self.reach + self.width + _SLOTS_PER_CONTEXT - 1


def find_similar_windows(
    texts: DataFrame, n_words: float, known_ranges: DataFrame, windows: WindowConfig
) -> DataFrame:
    """Find windows that match an earlier document, around seeds outside ``known_ranges`` (bytes ``start:stop``).

    Each seed yields the two windows that extend furthest left and right. ``n_words`` is used to size the shuffle.
    """
    docs = texts.join(
        _find_query_positions(texts, n_words, known_ranges, windows).hint("merge"),
        "doc_id",
    )
    docs = checkpoint(
        docs.mapInArrow(partial(_encode_batches, windows), _ENCODED_DOC_SCHEMA)
    )
    keys = docs.drop("low", "high", "codes").mapInArrow(
        _extract_context_keys, "key bigint, asks boolean"
    )
    key_counts = checkpoint(
        keys.groupBy("key").agg(
            F.count("*").alias("count"), F.count_if("asks").alias("n_asking")
        )
    )
    block_counts = key_counts.where(
        f"count > if(n_asking > 0, {_BLOCK_ROWS}, {_HOT_KEY_THRESHOLD})"
    ).selectExpr(
        "*",
        f"int(ceil(count / {_BLOCK_ROWS})) AS n_blocks",
        f"int(ceil(n_asking / {_BLOCK_ROWS})) AS n_asking_blocks",
    )
    n_replicas = F.expr(
        "sum(n_asking * n_blocks + (count - n_asking) * n_asking_blocks - count)"
    )
    hot_keys = Lookup.of(block_counts, n_resent=n_replicas)

    # Partition the keys into shards. A shard that a hot seed makes too large is split further by tile.
    n_total = collect_aggregates(key_counts, n=F.sum("count"))["n"] or 0
    pass_size = max(n_words / _WORDS_PER_CONTEXT, _SMALLEST_INSTALMENT)
    n_shares = max(
        math.ceil((n_total + (hot_keys.measured["n_resent"] or 0)) / pass_size), 1
    )
    replica_counts = dict(
        hot_keys.table.groupBy(F.pmod("key", F.lit(n_shares))).agg(n_replicas).collect()
    )
    schema = ", ".join(f"{name} bigint" for name in _WINDOW_COLUMNS)
    results = []
    for share in range(n_shares):
        tiled = _tiled(
            docs.mapInArrow(
                partial(_extract_contexts, windows, share, n_shares), _CONTEXT_SCHEMA
            ),
            hot_keys,
        )
        n_contexts = n_total / n_shares + replica_counts.get(share, 0)
        n_passes = max(round(n_contexts / pass_size), 1)
        n_buckets = max(
            math.ceil(n_contexts / _BLOCK_ROWS),
            n_passes * shuffle_partitions(texts.sparkSession),
        )
        bucketed = tiled.withColumn("bucket", F.pmod("tile", F.lit(n_buckets)))
        for pass_idx in range(n_passes):
            buckets = bucketed.where(F.col("bucket") % n_passes == pass_idx).groupBy(
                "bucket"
            )
            results.append(
                checkpoint(
                    buckets.applyInArrow(
                        lambda bucket: _compare_bucket(windows, bucket), schema
                    )
                )
            )
    return reduce(DataFrame.union, results)


def _find_query_positions(
    texts: DataFrame, n_words: float, known_ranges: DataFrame, windows: WindowConfig
) -> DataFrame:
    """Return each document's ``places`` and ``homes`` for shared seeds that are near a query seed in any document."""
    covered = known_ranges.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "stop")).alias("covered")
    )
    annotated = lookup_join(texts, covered, ["doc_id"])
    n_shares = 1 if n_words <= _FEW_WORDS else 2
    schema = "doc_id bigint, places array<int>, homes array<bigint>"
    columns = ("text", "covered")
    shards = []
    for share in range(n_shares):
        seed_fn = partial(_extract_seeds, windows, share, n_shares)
        n_entries = n_words / n_shares
        shards.append(
            summarise_shared_keys(
                annotated,
                seed_fn,
                n_entries,
                _group_seeds_by_document,
                schema,
                True,
                columns,
                _NEAR,
            )
        )
    positions = reduce(DataFrame.union, map(checkpoint, shards))
    grouped = positions.groupBy("doc_id").agg(
        F.collect_list(F.struct("places", "homes")).alias("shares")
    )
    return grouped.selectExpr(
        "doc_id", "flatten(shares.places) AS places", "flatten(shares.homes) AS homes"
    )


def _tiled(contexts: DataFrame, common: Lookup) -> DataFrame:
    """Replicate each context to every ``tile`` that pairs its ``block`` with a ``partner`` block.

    Query contexts go to the first blocks, and all other contexts are paired only with those blocks.
    """
    n_own_blocks = "if(asks, n_asking_blocks, n_blocks)"
    n_partner_blocks = "if(asks, n_blocks, n_asking_blocks)"
    return (
        lookup_join(
            contexts, common.select("key", "n_blocks", "n_asking_blocks"), ["key"]
        )
        .fillna(1, ["n_blocks", "n_asking_blocks"])
        .where("n_asking_blocks > 0")
        .withColumn(
            "block", F.expr(f"int(pmod(xxhash64(doc_id, origin), {n_own_blocks}))")
        )
        .withColumn("partner", F.expr(f"explode(sequence(0, {n_partner_blocks} - 1))"))
        .withColumn(
            "tile",
            F.expr("xxhash64(key, least(block, partner), greatest(block, partner))"),
        )
        .drop("key", "n_blocks", "n_asking_blocks")
    )


def _extract_seeds(
    windows: WindowConfig,
    share: int,
    n_shares: int,
    texts: pa.Array,
    covered: pa.ListArray,
) -> Entries:
    """Extract the seeds in key shard ``share`` from all texts that are long enough to be a source."""
    words = Words(texts, ALPHANUMERIC)
    width = windows.width
    doc_starts = words.bounds[:-1]
    seed_stops = words.bounds[1:] - width + 1

    def ranges_to_mask(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        starts, stops = starts[starts < stops], stops[starts < stops]
        first, last = merge_ranges(starts, stops, np.zeros_like(starts))
        sizes = np.diff(
            np.column_stack([starts[first], stops[last]]).ravel(),
            prepend=0,
            append=len(words),
        )
        return np.repeat(np.arange(len(sizes)) % 2 > 0, sizes)

    byte_offsets = np.repeat(
        words.byte_bounds[:-1], covered.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        words.starts.searchsorted(byte_offsets + end.to_numpy())
        for end in covered.flatten().flatten()
    )
    is_query = ranges_to_mask(
        doc_starts, seed_stops * (words.counts >= windows.min_words)
    ) & ~ranges_to_mask(starts, stops - width + 1)
    query_starts, query_stops = (
        np.flatnonzero(np.diff(is_query, prepend=False, append=False)).reshape(-1, 2).T
    )
    near_starts = np.maximum(
        query_starts - windows.reach, doc_starts[words.rows[query_starts]]
    )
    is_near = ranges_to_mask(
        near_starts,
        np.minimum(
            query_stops + windows.reach, seed_stops[words.rows[query_stops - 1]]
        ),
    )
    is_lead, (rows, steps) = np.zeros(len(words), bool), expand_counts(
        -(words.counts // -windows.min_words)
    )
    is_lead[query_starts] = is_lead[doc_starts[rows] + steps * windows.min_words] = True
    flags = (
        is_query * np.uint8(_ASKS)
        | (is_query & is_lead) * np.uint8(_LEADS)
        | is_near * np.uint8(_NEAR)
    )

    keys = window_hashes(words.hashes(), width)
    is_seed = ranges_to_mask(
        doc_starts, seed_stops * (words.counts >= windows.min_words - windows.band)
    )[: len(keys)]
    # Shard on key bits that neither select the bucket nor get shuffled to it.
    shards = (keys.astype(np.uint32) >> 24) * np.uint32(n_shares) >> 8
    positions = np.flatnonzero(is_seed & (shards == share))
    rows = words.rows[positions]
    return Entries(
        keys[positions],
        rows,
        (positions - doc_starts[rows]) << _FLAG_BITS | flags[positions],
    )


def _group_seeds_by_document(shared: Shared) -> Columns:
    """Group seeds by document. Clear the query flags in a seed's first document, where it has no earlier source."""
    ids, places, first_ids, first_places = shared.take(
        np.lexsort((shared.places, shared.doc_ids))
    )
    places = np.where(ids == first_ids, places & ~(_ASKS | _LEADS), places).astype(
        np.int32
    )
    homes, (starts, sizes) = mix64(first_ids).view(np.int64) + (
        first_places >> _FLAG_BITS
    ), runs(ids)
    return {
        "doc_id": ids[starts],
        "places": to_list_array(places, sizes),
        "homes": to_list_array(homes, sizes),
    }


def _among_enough_seeds(
    windows: WindowConfig, rows: np.ndarray, numbers: np.ndarray
) -> np.ndarray:
    """Return a mask of the shared seeds with enough neighbours to be in a window. Seeds must be in text order.

    An edit breaks at most ``width`` seeds, so an n-word window shares ``rate * n - width + 1`` seeds with its source.
    """
    rate = 1 - windows.width * windows.edit_rate
    min_neighbours = math.ceil(rate * windows.min_words) - windows.width
    if min_neighbours <= 0:
        return np.ones(len(rows), bool)
    pos = numbers + rows * math.ceil(
        (numbers.max(initial=0) + windows.context_words) * (1 + 2 / rate)
    )
    surplus = np.arange(len(pos)) - rate * pos
    padding = np.full(min_neighbours, np.inf)
    prefix_min = np.append(padding, np.minimum.accumulate(surplus))
    suffix_max = np.append(np.maximum.accumulate(surplus[::-1])[::-1], -padding)
    is_dense = np.zeros(len(pos), bool)
    for n_before in range(min_neighbours + 1):
        ends = slice(min_neighbours - n_before, min_neighbours - n_before + len(pos))
        is_dense |= (
            suffix_max[ends] - prefix_min[ends] >= windows.width * (rate - 1) - 1e-3
        )
    return is_dense & (
        pos.searchsorted(pos + windows.reach, "right")
        - pos.searchsorted(pos - windows.reach)
        > min_neighbours
    )


def _encode_batches(
    windows: WindowConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as its candidate seeds and a 16-bit code per word, zero-padded at both ends.

    The seeds of a context are contiguous, and the earliest context of each key comes last.
    """
    width, reach = windows.width, windows.reach
    for chunk in chunk_batches(batches):
        places, homes = (
            chunk[name].flatten().to_numpy() for name in ("places", "homes")
        )
        rows = expand_counts(chunk["places"].value_lengths().to_numpy())[0]
        word_indices = places >> _FLAG_BITS
        selected = np.argsort(rows << 32 | word_indices, kind="stable")
        selected = selected[
            _among_enough_seeds(windows, rows[selected], word_indices[selected])
        ]
        if not len(selected):
            continue
        selected = selected[
            np.lexsort((homes[selected] - word_indices[selected], rows[selected]))
        ]
        seed_offsets, n_seeds = runs(rows[selected])
        docs = chunk.select(["doc_id", "text"]).take(rows[selected[seed_offsets]])
        rows = expand_counts(n_seeds)[0]

        words = Words(docs["text"], ALPHANUMERIC)
        positions = words.bounds[rows] + word_indices[selected]
        low = (
            words.starts[np.maximum(positions - reach, words.bounds[rows])]
            - words.byte_bounds[rows]
        )
        high = (
            words.stops[
                np.minimum(positions + width + reach, words.bounds[rows + 1]) - 1
            ]
            - words.byte_bounds[rows]
        )
        seeds = {
            "place": places[selected],
            "low": low.astype(np.int32),
            "high": high.astype(np.int32),
            "home": homes[selected],
        }
        codes, padding = (words.hashes() % 0xFFFE + 2).astype(np.uint16), bytes(
            2 * (reach + _SLOTS_PER_CONTEXT)
        )
        padded = pa.array(
            [
                padding + codes[start:stop].tobytes() + padding
                for start, stop in pairwise(words.bounds)
            ]
        )
        seed_columns = {
            name: to_list_array(values, n_seeds) for name, values in seeds.items()
        }
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], **seed_columns, "codes": padded}
        )


def _locate_contexts(
    docs: pa.RecordBatch,
) -> tuple[Columns, np.ndarray, np.ndarray, np.ndarray]:
    """Return each context's metadata, its document row, and its offset and length in the flattened seed lists."""
    places, homes = (docs[name].flatten().to_numpy() for name in ("place", "home"))
    rows, (keys, slots) = expand_counts(docs["place"].value_lengths().to_numpy())[
        0
    ], np.divmod(homes, _SLOTS_PER_CONTEXT)
    origins = (places >> _FLAG_BITS) - slots.astype(np.int32)
    starts = np.flatnonzero(is_run_start(rows, keys, origins))
    is_query = np.maximum.reduceat(places & _ASKS, starts) > 0
    ids = docs["doc_id"].to_numpy()[rows[starts]]
    metadata = {
        "key": keys[starts],
        "asks": is_query,
        "doc_id": ids,
        "origin": origins[starts],
    }
    return metadata, rows[starts], starts, np.diff(starts, append=len(rows))


def _extract_context_keys(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        yield pa.record_batch(_locate_contexts(docs)[0]).select(["key", "asks"])


def _extract_contexts(
    windows: WindowConfig, share: int, n_shares: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the contexts in key shard ``share``. Words further than ``reach`` from a context's seeds are zeroed."""
    length = windows.context_words
    columns = np.arange(windows.context_words, dtype=np.int32)
    for docs in batches:
        metadata, rows, seed_offsets, n_seeds = _locate_contexts(docs)
        code_bytes, bounds = concat_text_bytes(docs["codes"])
        codes = np.frombuffer(code_bytes, np.uint16)
        metadata_batch = pa.record_batch(metadata)
        seeds = np.column_stack(
            [docs[name].flatten().to_numpy() for name in ("place", "low", "high")]
        )
        starts = (
            (bounds // codes.itemsize)[rows] + metadata["origin"] + _SLOTS_PER_CONTEXT
        )
        low, high = (
            (seeds[end, 0] >> _FLAG_BITS) - metadata["origin"]
            for end in (seed_offsets, seed_offsets + n_seeds - 1)
        )
        selected = np.flatnonzero(metadata["key"] % n_shares == share)
        for offset in range(0, len(selected), _BLOCK_ROWS):
            idx = selected[offset : offset + _BLOCK_ROWS]
            spans = sliding_window_view(codes, length)[starts[idx]]
            spans *= (columns >= low[idx, None]) & (
                columns <= high[idx, None] + length - _SLOTS_PER_CONTEXT
            )
            # Long repetitive runs produce duplicate contexts. Only the earliest is needed as a source.
            is_required = (n_seeds[idx] > 1) | metadata["asks"][idx]
            is_duplicate = ~is_run_start(rows[idx], metadata["key"][idx], low[idx])[
                1:
            ] & (spans[1:] == spans[:-1]).all(axis=1)
            keep = is_required | ~np.append(is_duplicate, False)
            idx, spans = idx[keep], spans[keep]
            context_idx, steps = expand_counts(n_seeds[idx])
            packed_seeds = _to_binary(
                seeds[seed_offsets[idx][context_idx] + steps],
                counts_to_offsets(n_seeds[idx]),
            )
            contexts = _to_binary(spans, np.arange(len(spans) + 1))
            yield metadata_batch.take(idx).append_column(
                "seeds", packed_seeds
            ).append_column("context", contexts)


def _to_binary(table: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Serialise the rows between each pair of consecutive ``bounds`` into one binary value."""
    offsets = (bounds * table[0].nbytes).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, *map(pa.py_buffer, (offsets, table.ravel()))],
    )


def _from_binary(
    column: pa.ChunkedArray, kind: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of ``_to_binary``, returning the rows and each value's row offset."""
    values = column.combine_chunks().cast(pa.large_binary())
    row_bytes = width * np.dtype(kind).itemsize
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    table = np.frombuffer(data[offsets[0] : offsets[-1]], kind).reshape(-1, width)
    return table, (offsets[:-1] - offsets[0]) // row_bytes


def _compare_bucket(windows: WindowConfig, bucket: pa.Table) -> pa.Table:
    """Process a bucket a few tiles at a time, since several full tiles may hash to it.

    Rows after a tile's last query row cannot be a source and are dropped.
    """
    tiles, ids, origins, is_query = (
        bucket[name].to_numpy() for name in ("tile", "doc_id", "origin", "asks")
    )
    order = np.lexsort((origins, ids, tiles))
    row_indices = np.arange(bucket.num_rows)
    starts, sizes = runs(tiles[order])
    last_query = np.maximum.reduceat(row_indices * is_query[order], starts)
    bucket = bucket.take(
        order[
            row_indices
            <= np.repeat(np.where(last_query > starts, last_query, -1), sizes)
        ]
    )
    starts, _ = runs(bucket["tile"].to_numpy())
    batch_ranges = pairwise(
        [*starts[is_run_start(starts // _BLOCK_ROWS)], bucket.num_rows]
    )
    results = [
        _compare_tiles(windows, bucket.slice(start, stop - start))
        for start, stop in batch_ranges
    ]
    return pa.concat_tables(results) if results else _empty_window_table()


def _empty_window_table() -> pa.Table:
    return pa.schema(dict.fromkeys(_WINDOW_COLUMNS, pa.int64())).empty_table()


def _compare_tiles(windows: WindowConfig, bucket: pa.Table) -> pa.Table:
    """Find the widest windows for each query seed in sorted, complete tiles. Ties go to the earliest source."""
    rows = {
        name: bucket[name].to_numpy().astype(np.int64)
        for name in ("tile", "block", "partner", "doc_id", "origin")
    }
    contexts, _ = _from_binary(bucket["context"], np.uint16, windows.context_words)
    seeds, seed_offsets = _from_binary(bucket["seeds"], np.int32, 3)
    rows |= _build_slot_masks(
        windows, contexts, rows["origin"], seeds[:, 0], seed_offsets
    )

    # A seed is identified by the offset of its surrounding words in the flattened contexts.
    seed_contexts = sliding_window_view(
        contexts.ravel(), windows.width + 2 * windows.reach
    )
    candidates = _filter_by_shared_pairs(
        windows, contexts, _generate_candidates(windows, rows, contexts)
    )
    candidates = _filter_by_shared_words(windows, contexts, candidates)
    matches = [np.zeros((4, 0), np.int64)]
    for queries, sources in _rebatch_pairs(
        _find_common_seeds(windows, rows, contexts, candidates)
    ):
        matches.append(
            _select_widest_windows(
                _verify_candidates(windows, seed_contexts, queries, sources)
            )
        )
    queries, sources, *lengths = _select_widest_windows(np.hstack(matches))
    if not len(queries):
        return _empty_window_table()

    source_lengths = np.array(lengths)
    for side, query_lengths in enumerate(lengths):
        for length, edits in enumerate(
            _iter_extension_costs(windows, seed_contexts, queries, sources, side)
        ):
            source_lengths[side, query_lengths == length] += (
                edits[:, query_lengths == length].argmin(axis=0) - windows.band
            )

    def build_side_columns(
        starts: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> list[np.ndarray]:
        idx, slots = np.divmod(starts, windows.context_words)
        places, low, high = seeds[
            seed_offsets[idx] + np.bitwise_count(rows["held"][idx] % (1 << slots))
        ].T.astype(np.int64)
        positions = places >> _FLAG_BITS
        context = low, high, np.maximum(positions - windows.reach, 0)
        return [
            rows["doc_id"][idx],
            positions - left,
            positions + windows.width + right - 1,
            *context,
        ]

    return pa.table(
        build_side_columns(queries, *lengths)
        + build_side_columns(sources, *source_lengths),
        names=_WINDOW_COLUMNS,
    )


def _build_slot_masks(
    windows: WindowConfig,
    contexts: np.ndarray,
    origins: np.ndarray,
    places: np.ndarray,
    seed_offsets: np.ndarray,
) -> Columns:
    """Build each context's bitmasks of occupied (``held``), query (``asks``) and lead (``leads``) slots.

    Also compute the ``lead_in`` hash. Contexts of a key have the same ``lead_in`` if they occupy the same slots, with
    the same word preceding each.
    """
    context_idx, _ = expand_counts(np.diff(seed_offsets, append=len(places)))
    slots = (places >> _FLAG_BITS) - origins[context_idx]
    bits = 1 << slots
    prev_words = contexts[context_idx, slots + windows.reach - 1]
    columns = {
        "held": bits,
        "asks": bits * (places & _ASKS > 0),
        "leads": bits * (places & _LEADS > 0),
    }
    columns["lead_in"] = mix64((slots + 1) << 16 | prev_words)
    return {
        name: np.add.reduceat(values, seed_offsets) for name, values in columns.items()
    }


def _generate_candidates(
    windows: WindowConfig, rows: Columns, contexts: np.ndarray
) -> PairBatches:
    """Yield row index pairs of query contexts and earlier source contexts that could share a window."""
    tiles = rows["tile"]
    ids = rows["doc_id"]
    query_masks = rows["asks"]
    lead_ins = rows["lead_in"]
    starts, sizes = runs(tiles)
    is_hot = np.repeat(sizes > _FEW_HOLDERS, sizes) & (
        windows.min_shared_pairs >= _FILTER_HITS
    )
    cold_rows = np.flatnonzero(~is_hot & (query_masks > 0))
    tile_starts = np.repeat(starts, sizes)[cold_rows]
    unfiltered = (
        (cold_rows[ranges], sources)
        for ranges, sources in _expand_ranges(cold_rows, tile_starts, cold_rows)
    )
    for queries, sources in chain(
        unfiltered, _pair_hot_key_rows(windows, rows, contexts, np.flatnonzero(is_hot))
    ):
        is_partner = (tiles[queries] == tiles[sources]) & (
            rows["partner"][queries] == rows["block"][sources]
        )
        is_new = (rows["leads"][queries] > 0) | (lead_ins[queries] != lead_ins[sources])
        keep = (
            is_partner
            & is_new
            & (ids[sources] < ids[queries])
            & (query_masks[queries] & rows["held"][sources] > 0)
        )
        yield queries[keep], sources[keep]


def _find_common_seeds(
    windows: WindowConfig, rows: Columns, contexts: np.ndarray, candidates: PairBatches
) -> PairBatches:
    """Yield the common seeds to align each context pair from: lead seeds and seeds whose preceding words differ."""
    prev_words = np.ascontiguousarray(
        contexts[:, windows.reach - 1 :][:, :_SLOTS_PER_CONTEXT]
    )
    for queries, sources in candidates:
        diff_masks = np.packbits(
            prev_words[queries] != prev_words[sources], bitorder="little"
        ).view(f"<u{_SLOTS_PER_CONTEXT // 8}")
        seed_masks = (
            rows["asks"][queries]
            & rows["held"][sources]
            & (rows["leads"][queries] | diff_masks)
        )
        bits = np.unpackbits(
            seed_masks.astype(diff_masks.dtype).view(np.uint8), bitorder="little"
        )
        pairs, slots = np.divmod(np.flatnonzero(bits.view(bool)), _SLOTS_PER_CONTEXT)
        yield queries[pairs] * windows.context_words + slots, sources[
            pairs
        ] * windows.context_words + slots


def _rebatch_pairs(pairs: PairBatches) -> PairBatches:
    buffer = np.zeros((2, 0), np.int64)
    for batch in pairs:
        buffer = np.hstack([buffer, batch])
        *full_batches, buffer = np.hsplit(
            buffer, range(_PAIR_BATCH_SIZE, buffer.shape[1], _PAIR_BATCH_SIZE)
        )
        yield from full_batches
    if buffer.size:
        yield buffer


def _pair_hot_key_rows(
    windows: WindowConfig, rows: Columns, contexts: np.ndarray, hot_rows: np.ndarray
) -> PairBatches:
    """Yield candidate pairs among ``hot_rows``, using the appropriate exact filter for each query."""
    rows, contexts = {
        name: values[hot_rows] for name, values in rows.items()
    }, contexts[hot_rows]
    # Deduplicate identical source contexts within a block, keeping the earliest.
    digests = np.einsum("ij,j->i", contexts, mix64(np.arange(1, contexts.shape[1] + 1)))
    distinct = np.zeros(len(hot_rows), bool)
    distinct[
        np.unique(
            digests + mix64(rows["tile"] + rows["block"]) + rows["lead_in"],
            return_index=True,
        )[1]
    ] = True

    queries = np.flatnonzero(rows["asks"])
    repeat_masks = _mark_seed_words(windows, contexts[queries], rows["held"][queries])
    is_short = _is_short_repeat(windows, repeat_masks)
    bigram_candidates = _prefix_filter(
        windows, rows, contexts, distinct, queries[~is_short]
    )
    word_candidates = _short_repeat_filter(
        windows, rows, contexts, distinct, queries[is_short], repeat_masks[is_short]
    )
    for query_idx, source_idx in chain(
        bigram_candidates, word_candidates if is_short.any() else ()
    ):
        yield hot_rows[query_idx], hot_rows[source_idx]


def _prefix_filter(
    windows: WindowConfig,
    rows: Columns,
    contexts: np.ndarray,
    distinct: np.ndarray,
    queries: np.ndarray,
) -> PairBatches:
    """Pair rows by rare bigrams: a source sharing n bigrams must share one outside the n - 1 most frequent."""
    left, right = contexts[:, :-1], contexts[:, 1:]
    index = _InvertedIndex(
        rows,
        (left.astype(np.uint32) << 16 | right) * ((left > 0) & (right > 0)),
        distinct,
    )
    counts = index.count_others(queries)
    can_match = np.count_nonzero(counts, axis=1) >= windows.min_shared_pairs
    queries = queries[can_match]
    counts = counts[can_match]
    n_skipped = max(windows.min_shared_pairs - _FILTER_HITS, 0)
    np.put_along_axis(
        counts, np.argpartition(-counts, n_skipped, axis=1)[:, :n_skipped], 0, axis=1
    )
    yield from index.holders(queries, counts > 0, _FILTER_HITS)


def _mark_seed_words(
    windows: WindowConfig, contexts: np.ndarray, held: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in each context that also occur in its first seed."""
    starts = windows.reach + np.bitwise_count((held & -held) - 1).astype(int)
    repeat_masks = np.zeros(contexts.shape, bool)
    for offset in range(windows.width):
        repeat_masks |= (
            contexts == contexts[np.arange(len(held)), starts + offset, None]
        )
    return repeat_masks


def _is_short_repeat(windows: WindowConfig, repeat_masks: np.ndarray) -> np.ndarray:
    """Check whether each repeat alone is long enough to pass the prefix filter but cannot form a window."""
    is_short = repeat_masks.sum(axis=1) >= windows.min_shared_pairs
    min_words = windows.min_words
    masks = repeat_masks[is_short]
    slack = np.cumsum(windows.edit_rate - ~masks, axis=1)
    start_slack = np.where(masks, slack - windows.edit_rate, np.inf)
    end_slack = np.where(masks, slack, -np.inf)
    (
        start_slack[:, windows.reach + _SLOTS_PER_CONTEXT :],
        end_slack[:, : windows.reach],
    ) = (np.inf, -np.inf)
    min_start_slack = np.minimum.accumulate(start_slack, axis=1)[
        :, : masks.shape[1] - min_words + 1
    ]
    is_short[is_short] = (end_slack[:, min_words - 1 :] < min_start_slack).all(axis=1)
    return is_short


def _short_repeat_filter(
    windows: WindowConfig,
    rows: Columns,
    contexts: np.ndarray,
    distinct: np.ndarray,
    queries: np.ndarray,
    repeat_masks: np.ndarray,
) -> PairBatches:
    """Pair rows by the words outside a short repeat: a source must share one on the same side of the seed."""
    left = np.arange(windows.reach + _SLOTS_PER_CONTEXT)
    right = np.arange(windows.reach, windows.context_words)
    columns = np.append(left, right)
    side_shifts = np.repeat(np.uint32([0, 16]), [len(left), len(right)])
    words = contexts.take(columns, axis=1) << side_shifts
    yield from _InvertedIndex(rows, words, distinct).holders(
        queries, ~repeat_masks[:, columns] & (words[queries] > 0), 1
    )


class _InvertedIndex:
    """Index of the ``distinct`` rows by term, per tile and block. ``terms`` has a row per context; 0 means no term."""

    def __init__(self, rows: Columns, terms: np.ndarray, distinct: np.ndarray):
        self._terms, self._leads = terms, rows["leads"]
        self._salts = mix64(rows["tile"] + rows["partner"])
        self._meets_itself = distinct & (rows["block"] == rows["partner"])
        self._lead_ins = (
            np.unique(rows["lead_in"], return_inverse=True)[1].view(np.uint64)
            << _ROW_BITS
        )
        is_indexed = (terms > 0) & distinct[:, None]
        is_indexed[:, 1:] &= terms[:, 1:] != terms[:, :-1]
        sizes = is_indexed.sum(axis=1)
        labels = self._lead_ins | np.arange(len(terms), dtype=np.uint64)
        postings = _hash_salted_terms(
            terms[is_indexed], mix64(rows["tile"] + rows["block"]).repeat(sizes)
        )
        postings |= labels.repeat(sizes)
        postings.sort()
        self._postings = postings[is_run_start(postings)]

    def count_others(self, queries: np.ndarray) -> np.ndarray:
        """Return, per query term, an upper bound on the number of other rows in the partner block that contain it."""
        n_bits = min(len(self._postings).bit_length() + 2, 64 - _GRAM_SHIFT)
        bins = (self._postings >> 64 - n_bits).view(np.int64)
        histogram, (starts, sizes) = np.zeros(1 << n_bits, np.int16), runs(bins)
        histogram[bins[starts]] = np.minimum(sizes, np.iinfo(np.int16).max)
        terms = self._terms[queries]
        counts = histogram.take(
            (_hash_salted_terms(terms, self._salts[queries, None]) >> 64 - n_bits).view(
                np.int64
            )
        )
        return (counts.astype(np.int32) - self._meets_itself[queries, None]) * (
            terms > 0
        )

    def holders(
        self, queries: np.ndarray, probe_mask: np.ndarray, min_hits: int
    ) -> PairBatches:
        """Pair each query with the rows that contain at least ``min_hits`` of its terms in ``probe_mask``.

        A query with no lead seed skips rows that have the same ``lead_in``.
        """
        payload_mask = np.uint64((1 << _GRAM_SHIFT) - 1)
        row_mask = np.uint64((1 << _ROW_BITS) - 1)
        postings = self._postings
        query_rows = queries.repeat(probe_mask.sum(axis=1))
        probes = _hash_salted_terms(
            self._terms[queries][probe_mask], self._salts[query_rows]
        ) | query_rows.view(np.uint64)
        probes, weights = np.unique(probes, return_counts=True)
        query_rows = (probes & payload_mask).view(np.int64)
        hashes = probes & ~payload_mask
        skip_keys = hashes | self._lead_ins[query_rows]
        skip_from = postings.searchsorted(skip_keys)
        skip_to = postings.searchsorted(skip_keys | row_mask, "right")
        lows = np.column_stack(
            [
                postings.searchsorted(hashes),
                np.where(self._leads[query_rows], skip_from, skip_to),
            ]
        )
        highs = np.column_stack(
            [skip_from, postings.searchsorted(hashes | payload_mask, "right")]
        )
        order = np.sort(query_rows << 32 | np.arange(len(query_rows))) & 0xFFFFFFFF
        query_rows = query_rows[order].repeat(2)
        weights = weights[order].repeat(2)
        labels = query_rows << 2 * _ROW_BITS | weights
        for ranges, hits in _expand_ranges(
            query_rows,
            lows.take(order, axis=0).ravel(),
            highs.take(order, axis=0).ravel(),
        ):
            weighted_hits = np.sort(
                labels[ranges] | (postings[hits] & row_mask).view(np.int64) << _ROW_BITS
            )
            starts = np.flatnonzero(is_run_start(weighted_hits >> _ROW_BITS))
            sums = counts_to_offsets(weighted_hits & int(row_mask))
            pairs = (
                weighted_hits[
                    starts[np.diff(sums[starts], append=sums[-1]) >= min_hits]
                ]
                >> _ROW_BITS
            )
            yield pairs >> _ROW_BITS, pairs & int(row_mask)


def _hash_salted_terms(terms: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash salted terms into the high bits of a posting."""
    hashes = terms + salts
    hashes *= GOLDEN_GAMMA
    hashes &= ~np.uint64((1 << _GRAM_SHIFT) - 1)
    return hashes


def _filter_by_shared_words(
    windows: WindowConfig, contexts: np.ndarray, candidates: PairBatches
) -> PairBatches:
    """Drop candidates whose contexts cannot share ``min_shared_words`` words."""
    return _with_enough_codes(windows.min_shared_words, contexts, candidates)


def _filter_by_shared_pairs(
    windows: WindowConfig, contexts: np.ndarray, candidates: PairBatches
) -> PairBatches:
    """Drop candidates whose contexts cannot share ``min_shared_pairs`` bigrams."""
    left, right = contexts[:, :-1], contexts[:, 1:]
    bigrams = np.maximum(left * np.uint16(GOLDEN_GAMMA >> 48) + right, 1) * (
        (left > 0) & (right > 0)
    )
    return _with_enough_codes(windows.min_shared_pairs, bigrams, candidates)


def _with_enough_codes(
    min_shared: int, contexts: np.ndarray, candidates: PairBatches
) -> PairBatches:
    """Drop candidates that share fewer than ``min_shared`` non-zero codes, counting duplicates.

    Each code sets a bit in its context's sketch. Codes that collide are counted as shared, so the overlap is never
    underestimated.
    """
    sketches = np.zeros((len(contexts), (1 << _SKETCH_BITS) // 64), np.uint64)
    n_collisions = np.full(len(contexts), -1)
    for queries, sources in candidates:
        needed = np.zeros(len(contexts), bool)
        needed[queries] = needed[sources] = True
        for rows in _split_sketch_batches(np.flatnonzero(needed & (n_collisions < 0))):
            sketches[rows] = _build_sketches(contexts[rows])
            n_collisions[rows] = np.count_nonzero(contexts[rows], axis=1) - _popcount(
                sketches[rows]
            )
        pairs = zip(
            _split_sketch_batches(queries), _split_sketch_batches(sources), strict=True
        )
        n_shared = [
            _popcount(sketches.take(left, axis=0) & sketches.take(right, axis=0))
            for left, right in pairs
        ]
        keep = np.concatenate(n_shared) + n_collisions[queries] >= min_shared
        yield queries[keep], sources[keep]


def _build_sketches(contexts: np.ndarray) -> np.ndarray:
    """Build a bitset per context, hashing each occurrence of a repeated code separately."""
    codes = np.sort(contexts.astype(np.uint32))
    positions = np.arange(contexts.shape[1], dtype=np.uint32)
    ranks = positions - np.maximum.accumulate(
        positions * is_run_start(codes.ravel()).reshape(codes.shape), axis=1
    )
    bits = (codes << 16 | ranks) * np.uint32(GOLDEN_GAMMA >> 32) >> 32 - _SKETCH_BITS
    bitmap = np.zeros(len(codes) << _SKETCH_BITS, bool)
    bitmap[(np.arange(len(codes))[:, None] << _SKETCH_BITS | bits)[codes > 0]] = True
    return (
        np.packbits(bitmap)
        .view(np.uint64)
        .reshape(len(codes), (1 << _SKETCH_BITS) // 64)
    )


def _popcount(sketches: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches).sum(axis=1, dtype=np.uint16)


def _split_sketch_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_SKETCH_BATCH_SIZE, len(rows), _SKETCH_BATCH_SIZE))


def _expand_ranges(
    group_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> PairBatches:
    """Expand ``lows:highs`` into batches of (range index, value) pairs, keeping each group in one batch."""
    sizes = highs - lows
    group_starts = runs(group_ids)[0]
    batch_starts = group_starts[
        is_run_start(counts_to_offsets(sizes)[group_starts] // _HIT_BATCH_SIZE)
    ]
    for start, stop in pairwise([*batch_starts, len(group_ids)]):
        ranges, steps = expand_counts(sizes[start:stop])
        yield start + ranges, lows[start + ranges] + steps


def _verify_candidates(
    windows: WindowConfig,
    contexts: np.ndarray,
    queries: np.ndarray,
    sources: np.ndarray,
) -> np.ndarray:
    """Return (query, source, left length, right length) columns for the windows extending furthest left and right."""
    lengths = np.arange(windows.reach + 1)
    side_costs = (
        [
            edits.min(axis=0)
            for edits in _iter_extension_costs(
                windows, contexts, queries, sources, side
            )
        ]
        for side in (0, 1)
    )
    edit_budget = windows.edit_rate * (lengths[:, None] + windows.width / 2)
    slack = [
        edit_budget - _mask_invalid_ends(windows, np.array(edits))
        for edits in side_costs
    ]
    min_other_lengths = np.maximum(windows.min_words - windows.width - lengths, 0)
    matches = []
    for direction in (1, -1):
        side_slack, other_slack = slack[::direction]
        suffix_max = other_slack.copy()
        for length in lengths[-2::-1]:
            np.maximum(
                suffix_max[length], suffix_max[length + 1], out=suffix_max[length]
            )
        within_budget = side_slack + suffix_max[min_other_lengths] >= 0
        valid = np.flatnonzero(within_budget.any(axis=0))
        side_lengths = windows.reach - within_budget[::-1, valid].argmax(axis=0)
        other_lengths = windows.reach - (
            side_slack[side_lengths, valid] + other_slack[::-1, valid] >= 0
        ).argmax(axis=0)
        matches.append(
            [
                queries[valid],
                sources[valid],
                *(side_lengths, other_lengths)[::direction],
            ]
        )
    return np.hstack(matches)


def _mask_invalid_ends(windows: WindowConfig, edits: np.ndarray) -> np.ndarray:
    """Mask ``edits`` (by length and pair) where a window may not end, so that a chance match cannot extend it.

    A window may end in a seed, or after at least as many matching words as edits since the previous valid end.
    """
    masked = (
        edits.astype(np.int16)
        | (edits >= _unreachable_cost(windows)) * _UNREACHABLE_COST
    )
    edits = masked.copy()
    last_score = np.zeros_like(masked[0])
    for length in range(1, len(edits)):
        score = length - 2 * edits[length]
        in_seed = (edits[length] == edits[max(length - windows.width + 1, 0)]) & (
            edits[length] < _UNREACHABLE_COST
        )
        is_valid_end = in_seed | (score >= last_score)
        last_score += is_valid_end * (score - last_score)
        masked[length] |= ~is_valid_end * _UNREACHABLE_COST
    return masked


def _select_widest_windows(matches: np.ndarray) -> np.ndarray:
    queries, sources, left, right = matches
    orders = np.lexsort((sources, -right, -left, queries)), np.lexsort(
        (sources, -left, -right, queries)
    )
    return matches[
        :, np.union1d(*(order[is_run_start(queries[order])] for order in orders))
    ]


def _iter_extension_costs(
    windows: WindowConfig,
    contexts: np.ndarray,
    queries: np.ndarray,
    sources: np.ndarray,
    side: int,
) -> Iterator[np.ndarray]:
    """Yield banded edit distances, by shift and pair, for 0, 1, 2, ... words left (0) or right (1) of the seed.

    Extensions that do not end on a matching word are marked unreachable.
    """
    band, reach = windows.band, windows.reach
    side_words = contexts[:, -reach:] if side else contexts[:, reach - 1 :: -1]
    query_words = np.maximum(side_words[queries].T, 1, order="C")
    source_words = np.zeros((reach + 2 * band, len(sources)), np.uint16)
    source_words[band : band + reach] = side_words[sources].T
    shifts = np.arange(-band, band + 1)[:, None]
    unreachable = _unreachable_cost(windows)
    yield ((shifts != 0) * unreachable).repeat(len(queries), axis=1)
    edits = (
        np.where(shifts < 0, unreachable, shifts)
        .astype(unreachable.dtype)
        .repeat(len(queries), axis=1)
    )
    strides = [1 << power for power in range((2 * band).bit_length())]
    for i, word in enumerate(query_words):
        mismatches = (source_words[i : i + 2 * band + 1] != word).view(np.uint8)
        yield edits | mismatches * unreachable
        insertion_costs = edits[1:] + 1
        edits += mismatches
        np.minimum(edits[:-1], insertion_costs, out=edits[:-1])
        for stride in strides:
            np.minimum(edits[stride:], edits[:-stride] + stride, out=edits[stride:])


def _unreachable_cost(windows: WindowConfig) -> np.integer:
    """Return a single-bit sentinel greater than any extension's edit count, in the narrowest dtype that fits both."""
    return (
        np.uint8(1 << 7)
        if windows.reach + 2 * windows.band < 1 << 7
        else _UNREACHABLE_COST
    )
