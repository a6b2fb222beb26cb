"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. Extract seeds: short word n-grams selected by winnowing (Schleimer, Wilkerson and Aiken, 2003). A shared seed is
   joined only to its first occurrence, so a passage in n documents produces n - 1 document pairs.
2. Merge contiguous seeds into matches, and chain the matches of each pair with a gap penalty.
3. Fetch the text around each chain from both documents, align its gaps and extend its ends.
4. Outside the passages already found, compare every n-gram with all earlier documents that contain it, without
   winnowing or chaining (``seed_contexts``). The n-grams are as short as ``min_identity`` requires.

Words are runs of letters and digits, compared ignoring ASCII case. Two texts share a seed wherever they share
``2 * seed_words - 1`` consecutive words. As the corpus grows, more of these short seeds first occur in an unrelated
document, so a few long seeds (anchors) are also extracted. Two texts share an anchor wherever they share
``min_words`` consecutive words, which resolves most duplicates cheaply. Step 4 finds the rest regardless of where
their n-grams first occur, provided the words around one unedited seed qualify as a passage on their own.

Null and empty texts have no passages, and duplicates within a document are kept. Ties between sources go to the
smallest id. Rows with a null id are ignored, and rows that share an id are treated as one document.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.alignment import (
    Match,
    AlignedSegment,
    align_chain,
    find_collinear_chains,
    extend_exact_matches,
    merge_similar_segments,
)
from factorloom.llm.arrays import (
    counts_to_offsets,
    expand_counts,
    to_list_array,
    merge_ranges,
    is_run_start,
    runs,
    mix64,
    rolling_min,
)
from factorloom.llm.corpus import Corpus
from factorloom.llm.expressions import (
    covered_length,
    slice_value,
    replace_spans,
    text_or_empty,
)
from factorloom.llm.parcels import Columns
from factorloom.llm.seed_contexts import WindowConfig, find_similar_windows
from factorloom.llm.shared_keys import Entries, Shared, summarise_shared_keys
from factorloom.llm.words import (
    ALPHANUMERIC,
    Words,
    sequence_hashes,
    chunk_batches,
    window_hashes,
)
from factorloom.operators.groups import large_lookup_join, lookup_join
from factorloom.runtime import checkpoint, session_defaults

# A seed's position packs its word index (high bits) and byte offset (low bits). The offset's top bit flags an anchor.
_OFFSET_BITS = 32
_ANCHOR_FLAG = 1 << (_OFFSET_BITS - 1)
_BYTES_PER_WORD = 6
_PAIR_BATCH_SIZE = 256
_CHAIN_BATCH_SIZE = 2048
_NEARBY_BYTES = 1 << 13
_LOW_RESOURCE_CONF = {
    # An executor holds several off-heap copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Every step ends in a checkpoint, after which its shuffle files can be deleted.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# A match in word units, plus the byte offsets of its first and last seed in both documents.
_MATCH_FIELDS = (*Match._fields, "own_first", "own_last", "source_first", "source_last")


def _int64_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


# A byte range, plus the byte offset and index of a reference word in it that is used to locate the matches.
_EXCERPT_TYPE = pa.struct(_int64_fields("start", "stop", "offset", "word"))
_CHAIN_SCHEMA = pa.schema(
    [
        *_int64_fields("doc_id", "source_id"),
        ("matches", pa.list_(pa.struct(_int64_fields(*Match._fields)))),
        ("own", _EXCERPT_TYPE),
        ("source", _EXCERPT_TYPE),
    ]
)
_PASSAGE_SCHEMA = pa.schema(
    [
        *_int64_fields(
            "doc_id",
            "start",
            "stop",
            "source_id",
            "source_start",
            "source_stop",
            "n_words",
            "n_edits",
        ),
        ("identity", pa.float64()),
    ]
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. A passage has at least ``min_words`` words and an edit rate of at most 1 - ``min_identity``.

    A chain is penalised ``gap_cost`` per skipped word, split at gaps longer than ``max_gap_words``, and aligned if
    it spans at least ``min_chain_words``. Its ends may then be extended by up to ``flank_bytes``.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    gap_cost: float = 0.1
    max_gap_words: int = 60
    min_chain_words: int = 15
    flank_bytes: int = 1024

    def __post_init__(self):
        if (
            not 0 < self.seed_words <= self.min_chain_words <= self.min_words
            or not 0 < self.min_identity <= 1
        ):
            raise ValueError(
                "expected 0 < seed_words <= min_chain_words <= min_words and an identity in (0, 1]"
            )

    @property
    def anchor_words(self) -> int:
        """Anchor length: 3/5 of ``min_words`` rounded down to one or more whole seeds, leaving room for winnowing."""
        return self.seed_words * max(3 * self.min_words // (5 * self.seed_words), 1)

    @property
    def unedited_words(self) -> int:
        """Exact match length guaranteed in every passage wherever its edits fall, capped at ``seed_words``."""
        min_matching = self.min_words * self.min_identity
        return min(
            math.ceil(min_matching / (self.min_words - min_matching + 1) - 1e-9),
            self.seed_words,
        )

    @property
    def seeds_per_word(self) -> float:
        """Expected seed density. Winnowing with a window of n hashes keeps about 2 / (n + 1) of them."""
        return 2 / (self.seed_words + 1) + 2 / (self.min_words - self.anchor_words + 2)


def find_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage of ``doc_id`` that duplicates a passage of a smaller ``source_id``.

    Each row has the UTF-8 byte ranges in both documents, ``n_words``, ``n_edits`` and ``identity``.
    """
    with session_defaults(docs.sparkSession, _LOW_RESOURCE_CONF):
        return _find_corpus_passages(Corpus.of(docs), search)


def remove_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each document's duplicate ``passages``, ``text`` without them, original ``n_bytes`` and ``n_removed``."""
    corpus = Corpus.of(docs)
    passage_list = F.sort_array(
        F.collect_list(F.struct(*_PASSAGE_SCHEMA.names[1:]))
    ).alias("passages")
    with session_defaults(docs.sparkSession, _LOW_RESOURCE_CONF):
        passages_by_doc = (
            _find_corpus_passages(corpus, search).groupBy("doc_id").agg(passage_list)
        )
    # Both sides have one row per id and scale with the corpus, so skip size checks, salting and broadcasting.
    joined = corpus.texts.join(passages_by_doc.hint("merge"), "doc_id", "left")
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    passages = F.col("passages")
    return joined.withColumn("passages", F.coalesce(passages, F.array())).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        covered_length(passages.start, passages.stop, n_bytes).alias("n_removed"),
        passages,
        replace_spans(F.col("text").cast("binary"), passages).alias("text"),
    )


def _find_corpus_passages(corpus: Corpus, search: PassageSearchConfig) -> DataFrame:
    chains = _find_matches(corpus, search).mapInArrow(
        partial(_chain_batches, search), from_arrow_schema(_CHAIN_SCHEMA)
    )
    first_pass = checkpoint(_align_chains(corpus, search, chains))
    window_config = WindowConfig(
        search.min_words, search.min_identity, search.unedited_words
    )
    windows = find_similar_windows(
        corpus.texts, corpus.n_bytes / _BYTES_PER_WORD, first_pass, window_config
    )
    second_pass = _align_chains(
        corpus,
        search,
        _windows_to_chains(
            search, _drop_nested_ranges(windows, "own_id", "own_first", "own_last")
        ),
    )
    return first_pass.unionByName(
        checkpoint(_drop_nested_ranges(second_pass, "doc_id", "start", "stop"))
    )


def _align_chains(
    corpus: Corpus, search: PassageSearchConfig, chains: DataFrame
) -> DataFrame:
    return _with_excerpts(corpus.texts, chains).mapInArrow(
        partial(_align_batches, search), from_arrow_schema(_PASSAGE_SCHEMA)
    )


def _drop_nested_ranges(
    ranges: DataFrame, id_col: str, start_col: str, stop_col: str
) -> DataFrame:
    """Drop ranges contained in another with the same ``id_col``. For equal ranges, keep the smallest ``source_id``."""
    window = Window.partitionBy(id_col).orderBy(
        start_col, F.desc(stop_col), "source_id", F.struct(*ranges.columns)
    )
    prev_max_stop = F.max(stop_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("reach", prev_max_stop)
        .where(f"reach IS NULL OR reach < {stop_col}")
        .drop("reach")
    )


def _windows_to_chains(search: PassageSearchConfig, windows: DataFrame) -> DataFrame:
    """Convert each window to a chain of two matches: its first and last word."""

    def endpoint_match(endpoint: str) -> Column:
        return F.expr(
            f"struct(own_{endpoint} AS start, source_{endpoint} AS source_start, 1L AS length)"
        )

    def excerpt_range(side: str) -> Column:
        flank = search.flank_bytes
        bounds = f"greatest({side}_low - {flank}, 0) AS start, {side}_high + {flank + 1} AS stop"
        return F.expr(
            f"struct({bounds}, {side}_low AS offset, {side}_origin AS word)"
        ).alias(side)

    matches = F.array(endpoint_match("first"), endpoint_match("last")).alias("matches")
    return windows.select(
        F.col("own_id").alias("doc_id"),
        "source_id",
        matches,
        excerpt_range("own"),
        excerpt_range("source"),
    )


def _extract_seeds(search: PassageSearchConfig, texts: pa.Array) -> Entries:
    """Extract short seeds dense enough to be contiguous in identical text, and an anchor per ``min_words`` window."""
    words = Words(texts, ALPHANUMERIC)
    width = search.seed_words
    seed_hashes = window_hashes(words.hashes(), width)
    n_anchors = max(len(words) - search.anchor_words + 1, 0)
    anchor_hashes = sequence_hashes(
        seed_hashes[i : i + n_anchors] for i in range(0, search.anchor_words, width)
    )
    seeds = _winnow(words, seed_hashes, width, 2 * width - 1)
    anchors = _winnow(words, anchor_hashes, search.anchor_words, search.min_words)
    return Entries(
        *map(np.append, seeds, anchors._replace(places=anchors.places | _ANCHOR_FLAG))
    )


def _winnow(
    words: Words, hashes: np.ndarray, ngram_size: int, window_size: int
) -> Entries:
    """Select the minimum n-gram hash in every window of ``window_size`` consecutive words."""
    indexed_hashes = hashes >> _OFFSET_BITS << _OFFSET_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minima = rolling_min(indexed_hashes, window_size - ngram_size + 1)[
        words.window_starts(window_size)
    ]
    selected = (minima[is_run_start(minima)] % (1 << _OFFSET_BITS)).view(np.int64)
    keys = hashes[selected]
    rows = words.rows[selected]
    positions = (selected - words.bounds[rows]) << _OFFSET_BITS | words.starts[
        selected
    ] - words.byte_bounds[rows]

    # Also key seeds that repeat within a text by occurrence number, so they match the same occurrence in a copy.
    row_keys = keys + rows.view(np.uint64)
    order = np.argsort(row_keys, kind="stable")
    _, occurrences = expand_counts(runs(row_keys[order])[1])
    repeats = order[occurrences > 0]
    occurrences = occurrences[occurrences > 0]
    repeat_keys = mix64(keys[repeats] + occurrences.view(np.uint64))
    return Entries(
        np.append(keys, repeat_keys),
        np.append(rows, rows[repeats]),
        np.append(positions, positions[repeats]),
    )


def _find_matches(corpus: Corpus, search: PassageSearchConfig) -> DataFrame:
    """Collect the ``matches`` of every document pair that could have a chain long enough to align."""
    schema = ", ".join(
        f"{name} bigint" for name in ("doc_id", "source_id", *_MATCH_FIELDS)
    )
    expected_seeds = corpus.n_bytes / _BYTES_PER_WORD * search.seeds_per_word
    extract_fn = partial(_extract_seeds, search)
    merge_fn = partial(_merge_seeds, search)
    match_list = F.sort_array(F.collect_list(F.struct(*_MATCH_FIELDS)))
    return (
        summarise_shared_keys(
            corpus.texts, extract_fn, expected_seeds, merge_fn, schema, short_keys=True
        )
        .groupBy("doc_id", "source_id")
        .agg(match_list.alias("matches"))
    )


def _merge_seeds(search: PassageSearchConfig, shared: Shared) -> Columns:
    """Merge seeds that are contiguous in both documents into matches, and keep the chainable ones."""
    doc_ids, positions, source_ids, source_positions = shared.take(
        shared.doc_ids != shared.first_ids
    )
    starts, offsets = np.divmod(positions & ~_ANCHOR_FLAG, 1 << _OFFSET_BITS)
    source_starts, source_offsets = np.divmod(
        source_positions & ~_ANCHOR_FLAG, 1 << _OFFSET_BITS
    )
    stops = starts + np.where(
        positions & _ANCHOR_FLAG, search.anchor_words, search.seed_words
    )
    first, last = merge_ranges(
        starts, stops, source_starts - starts, source_ids, doc_ids
    )
    chainable = _is_chainable(
        search, starts[first], stops[last], source_ids[first], doc_ids[first]
    )
    first, last = first[chainable], last[chainable]
    word_columns = starts[first], source_starts[first], stops[last] - starts[first]
    byte_columns = (
        offsets[first],
        offsets[last],
        source_offsets[first],
        source_offsets[last],
    )
    pairs = {"doc_id": doc_ids[first], "source_id": source_ids[first]}
    return pairs | dict(zip(_MATCH_FIELDS, word_columns + byte_columns, strict=True))


def _is_chainable(
    search: PassageSearchConfig,
    starts: np.ndarray,
    stops: np.ndarray,
    *pair_keys: np.ndarray,
) -> np.ndarray:
    """Flag matches in a cluster that spans at least ``min_chain_words`` with no gap over ``max_gap_words``.

    The input must be grouped by ``pair_keys``. Most matches are isolated phrases, so this avoids shuffling them.
    """
    pair_offsets = np.cumsum(is_run_start(*pair_keys)) << _OFFSET_BITS
    first, last = merge_ranges(starts, stops + search.max_gap_words, pair_offsets)
    clusters = (pair_offsets + starts)[first].searchsorted(
        pair_offsets + starts, "right"
    ) - 1
    return (stops[last] - starts[first] >= search.min_chain_words)[clusters]


def _iter_match_lists(match_lists: pa.ListArray) -> Iterator[list[Match]]:
    """Yield the matches of each row, converting from Arrow one column at a time."""
    flat = match_lists.flatten()
    matches = list(
        map(Match, *(flat.field(name).to_numpy().tolist() for name in Match._fields))
    )
    for start, stop in pairwise(
        counts_to_offsets(match_lists.value_lengths().to_numpy()).tolist()
    ):
        yield matches[start:stop]


def _chain_batches(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _PAIR_BATCH_SIZE):
            yield _build_chains(search, batch.slice(start, _PAIR_BATCH_SIZE))


def _build_chains(search: PassageSearchConfig, pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Chain the matches of each pair, split the chains at large gaps, and keep those spanning ``min_chain_words``."""
    match_lists = pairs["matches"]
    overlap = search.seed_words - 1
    chains = [
        chain
        for pair_matches in _iter_match_lists(match_lists)
        for chain in find_collinear_chains(pair_matches, search.gap_cost, overlap)
    ]
    n_matches = match_lists.value_lengths().to_numpy()
    rows, _ = expand_counts(n_matches)
    chained = match_lists.flatten().take(
        counts_to_offsets(n_matches)[rows] + np.concatenate(chains)
    )
    starts, source_starts, lengths = (
        chained.field(name).to_numpy() for name in Match._fields
    )

    is_chain_start = expand_counts(np.array([len(chain) for chain in chains]))[1] == 0
    is_chain_start[1:] |= (
        np.maximum(np.diff(starts), np.diff(source_starts)) - lengths[:-1]
        > search.max_gap_words
    )
    first, last = np.flatnonzero(is_chain_start), np.flatnonzero(
        np.roll(is_chain_start, -1)
    )
    long_enough = starts[last] + lengths[last] - starts[first] >= search.min_chain_words
    first, last = first[long_enough], last[long_enough]
    valid_matches = (
        pa.RecordBatch.from_struct_array(chained)
        .select(Match._fields)
        .filter(long_enough[np.cumsum(is_chain_start) - 1])
    )

    def excerpt_ranges(side: str, word_indices: np.ndarray) -> pa.StructArray:
        low = chained.field(f"{side}_first").to_numpy()[first]
        high = chained.field(f"{side}_last").to_numpy()[last]
        bounds = np.maximum(low - search.flank_bytes, 0), high + search.flank_bytes
        return pa.StructArray.from_arrays(
            [*bounds, low, word_indices[first]], fields=list(_EXCERPT_TYPE)
        )

    ids = [pairs[name].take(rows[first]) for name in ("doc_id", "source_id")]
    matches = to_list_array(valid_matches.to_struct_array(), last + 1 - first)
    return pa.record_batch(
        [
            *ids,
            matches,
            excerpt_ranges("own", starts),
            excerpt_ranges("source", source_starts),
        ],
        schema=_CHAIN_SCHEMA,
    )


def _with_excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Group nearby ``chains`` and add the surrounding bytes as ``source_text`` and ``text``.

    Repetitive texts have thousands of adjacent chains, and grouping lets them share excerpts. Only texts that have
    a chain are shuffled.
    """
    sides = ("own", "source")
    buckets = (
        F.expr(f"{side}.start DIV {_NEARBY_BYTES}").alias(f"{side}_cell")
        for side in sides
    )
    ranges = (
        F.expr(f"struct(min({side}.start) AS start, max({side}.stop) AS stop)").alias(
            side
        )
        for side in sides
    )
    chain_list = F.collect_list(F.struct("matches", *sides)).alias("chains")
    grouped = chains.groupBy("doc_id", "source_id", *buckets).agg(chain_list, *ranges)
    chains = checkpoint(grouped.drop("own_cell", "source_cell"))

    def lookup_texts(join_key: str) -> DataFrame:
        full_texts = texts.selectExpr(f"doc_id AS {join_key}", "binary(text) AS whole")
        return lookup_join(
            full_texts, chains.select(join_key).distinct(), [join_key], "inner"
        )

    def slice_excerpt(df: DataFrame, side: str, output_col: str) -> DataFrame:
        return df.withColumn(
            output_col, slice_value(F.col("whole"), F.col(side).start, F.col(side).stop)
        ).drop("whole")

    # Frequently copied sources skew the source_id join key. Chains per doc_id are bounded by document length.
    with_source = slice_excerpt(
        large_lookup_join(chains, lookup_texts("source_id"), ["source_id"], "inner"),
        "source",
        "source_text",
    )
    return slice_excerpt(
        with_source.join(lookup_texts("doc_id"), "doc_id"), "own", "text"
    )


def _locate_excerpts(
    words: Words, rows: np.ndarray, doc_offsets: np.ndarray, ranges: pa.StructArray
) -> np.ndarray:
    """Return the word bounds of each chain's excerpt, and the shift that makes its matches relative to the excerpt.

    Words touching an excerpt boundary may be truncated and are excluded. ``doc_offsets`` gives the position of
    byte 0 of each chain's document relative to ``words``.
    """
    start, stop, offset, word_index = (field.to_numpy() for field in ranges.flatten())
    first = words.starts.searchsorted(
        doc_offsets + start + ((0 < start) & (start < offset))
    )
    end = np.minimum(
        words.stops.searchsorted(doc_offsets + stop), words.bounds[rows + 1]
    )
    return np.column_stack(
        [
            first,
            end,
            words.starts.searchsorted(doc_offsets + offset) - first - word_index,
        ]
    )


def _align_batches(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words(
            pa.concat_arrays([batch["text"], batch["source_text"]]), ALPHANUMERIC
        )
        hashes, chains = words.hashes(), batch["chains"].flatten()
        doc_offsets = words.byte_bounds[:-1] - np.append(
            batch["own"].field("start"), batch["source"].field("start")
        )
        rows = expand_counts(batch["chains"].value_lengths().to_numpy())[0]
        rows_by_side = {"own": rows, "source": rows + batch.num_rows}
        doc_bounds, source_bounds = (
            _locate_excerpts(
                words, text_rows, doc_offsets[text_rows], chains.field(side)
            )
            for side, text_rows in rows_by_side.items()
        )
        chain_indices, start, stop, source_start, source_stop, edits = (
            _compute_segments(search, hashes, chains, doc_bounds, source_bounds).T
        )
        pair_rows = rows[chain_indices]
        doc_base = doc_bounds[chain_indices, 0]
        source_base = source_bounds[chain_indices, 0]
        columns = [
            batch["doc_id"].take(pair_rows),
            *_to_byte_ranges(
                words, doc_base + start, doc_base + stop, doc_offsets[pair_rows]
            ),
        ]
        columns.append(batch["source_id"].take(pair_rows))
        columns += _to_byte_ranges(
            words,
            source_base + source_start,
            source_base + source_stop,
            doc_offsets[pair_rows + batch.num_rows],
        )
        max_length = np.maximum(stop - start, source_stop - source_start)
        yield pa.record_batch(
            [*columns, stop - start, edits, (max_length - edits) / max_length],
            schema=_PASSAGE_SCHEMA,
        )


def _compute_segments(
    search: PassageSearchConfig,
    hashes: np.ndarray,
    chains: pa.StructArray,
    doc_bounds: np.ndarray,
    source_bounds: np.ndarray,
) -> np.ndarray:
    """Return one row per passage, with its chain index and ``AlignedSegment`` fields.

    Most chains are a single exact match that allowing edits would not extend. These take a vectorised fast path.
    """
    match_lists = chains.field("matches")
    exact_segments = []
    n_matches = match_lists.value_lengths().to_numpy()
    is_resolved = np.zeros(len(chains), bool)
    singletons = np.flatnonzero(n_matches == 1)
    matches = np.column_stack(match_lists.flatten().flatten())
    matches = matches[counts_to_offsets(n_matches)[:-1]]
    for chunk in np.split(
        singletons, range(_CHAIN_BATCH_SIZE, len(singletons), _CHAIN_BATCH_SIZE)
    ):
        (starts, ends, shifts), lengths = (
            np.stack([doc_bounds[chunk].T, source_bounds[chunk].T], axis=1),
            matches[chunk, 2],
        )
        pos = matches[chunk, :2].T + shifts
        right, right_done = extend_exact_matches(
            hashes, *(starts + pos), (ends - starts - pos).min(axis=0)
        )
        left, left_done = extend_exact_matches(
            hashes[::-1].copy(), *(len(hashes) - starts - pos), pos.min(axis=0)
        )
        is_resolved[chunk] = left_done & right_done & (right >= lengths)
        columns = [
            chunk,
            pos[0] - left,
            pos[0] + right,
            pos[1] - left,
            pos[1] + right,
            np.zeros_like(chunk),
        ]
        exact_segments.append(
            np.column_stack(columns)[
                is_resolved[chunk] & (left + right >= search.min_words)
            ]
        )

    unresolved = np.flatnonzero(~is_resolved)
    to_align = zip(
        unresolved,
        _iter_match_lists(match_lists.take(unresolved)),
        doc_bounds[unresolved].tolist(),
        source_bounds[unresolved].tolist(),
        strict=True,
    )
    aligned = [
        (index, *segment)
        for index, *chain in to_align
        for segment in _align_excerpts(search, hashes, *chain)
    ]
    return np.vstack(
        [
            *exact_segments,
            np.array(aligned, np.int64).reshape(-1, 1 + len(AlignedSegment._fields)),
        ]
    )


def _to_byte_ranges(
    words: Words, starts: np.ndarray, stops: np.ndarray, doc_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert the word ranges ``starts:stops`` to byte ranges in the full documents."""
    return [words.starts[starts] - doc_offsets, words.stops[stops - 1] - doc_offsets]


def _align_excerpts(
    search: PassageSearchConfig,
    hashes: np.ndarray,
    matches: list[Match],
    doc_bounds: list[int],
    source_bounds: list[int],
) -> list[AlignedSegment]:
    """Align a chain and return its passages as word offsets into the two excerpts from ``_locate_excerpts``."""
    (first, end, shift), (source_first, source_end, source_shift) = (
        doc_bounds,
        source_bounds,
    )
    matches = [
        Match(start + shift, source_start + source_shift, length)
        for start, source_start, length in matches
    ]
    segments = align_chain(
        hashes[first:end].tolist(), hashes[source_first:source_end].tolist(), matches
    )
    thresholds = search.min_words, search.min_identity
    passages = list(merge_similar_segments(segments, *thresholds))
    # A low-identity extension must not disqualify a passage that meets the thresholds without it.
    for unextended in merge_similar_segments(segments[1:-1], *thresholds):
        if not any(
            passage.start <= unextended.start and unextended.stop <= passage.stop
            for passage in passages
        ):
            passages.append(unextended)
    return passages
