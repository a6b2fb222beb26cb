"""Exact Jaccard self-join on word shingles using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets of similar size differ in few elements. The shingle domain is partitioned into enough groups that two
similar sets differ by at most one shingle in some group. Each group has three parts, and every subset of two parts
gives a signature, so the two sets share at least one signature.

Documents that share a signature are grouped under their smallest id (the pivot) and compared on actual shingles.
Candidate pairs are never materialised, and a pivot with many documents is processed in tiles of bounded size.

A document's set is its distinct shingles of whitespace-separated words, with A-Z lower-cased. A text with too few
words is one shingle. A null or blank text has no shingles and matches nothing. The threshold is inclusive. Rows with
a null id are ignored, and rows that share an id are treated as one document (``deduplicate_by_id``).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.arrays import (
    counts_to_offsets,
    expand_counts,
    is_run_start,
    runs,
    mix64,
)
from factorloom.llm.components import connected_components
from factorloom.llm.corpus import Corpus, deduplicate_by_id, pack_rows
from factorloom.llm.expressions import WORD_PATTERN
from factorloom.llm.parcels import Columns
from factorloom.llm.shared_keys import Entries, Shared, summarise_shared_keys
from factorloom.llm.words import (
    NON_SPACE,
    ROW_BITS,
    Words,
    sequence_hashes,
    chunk_batches,
)
from factorloom.operators.groups import Lookup, lookup_join
from factorloom.runtime import checkpoint

_PARTS_PER_GROUP = 3
# 0.5 groups per allowed difference would suffice. The extra groups let a set drop its sparsest signatures.
_GROUPS_PER_DIFFERENCE = 0.6
_HASH_BITS = 64 - ROW_BITS
# Per-document overhead, in shingles, that accounts for a tile's pairwise similarity matrix.
_DOCUMENT_LOAD = 400
_MATRIX_CELLS = 1 << 21
_LINK_SCHEMA = "doc_id bigint, other_id bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents link if their ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    ``block_load`` is the approximate shingle count on one side of a tile. It affects the plan, never the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_load: int = 250_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so it can be applied with integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
    corpus = Corpus.of(docs)
    sizes = corpus.texts.mapInArrow(
        partial(_count_shingles, similarity), "doc_id bigint, n_shingles bigint"
    )
    joined = lookup_join(sizes, _component_links(corpus, similarity), ["doc_id"])
    return joined.select(
        "doc_id", "n_shingles", F.coalesce("other_id", "doc_id").alias("component_id")
    )


def jaccard_links(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return similar pairs as links from ``doc_id`` to a smaller ``other_id``, with their ``jaccard`` similarity.

    Distinct texts link through their smallest ids, and an exact duplicate links only to its original. A cluster of
    n near duplicates has O(n^2) links, so prefer ``jaccard_components`` when only the clusters are needed.
    """
    texts, duplicates, members = _find_candidates(Corpus.of(docs), similarity)
    block_counts = members.groupBy("pivot").agg(
        _n_blocks(similarity).alias("n_stray"), F.lit(0).alias("n_core")
    )
    tiles = _pair_blocks(
        lookup_join(members, block_counts, ["pivot"]).withColumn(
            "in_core", F.lit(False)
        )
    )
    links = _compare_tiles(
        texts,
        tiles,
        partial(_find_all_links, similarity),
        f"{_LINK_SCHEMA}, jaccard double",
    )
    return links.distinct().union(duplicates.table.withColumn("jaccard", F.lit(1.0)))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component."""
    docs = deduplicate_by_id(docs)
    duplicates = _component_links(Corpus.of_unique(docs), similarity)
    return (
        lookup_join(pack_rows(docs, "doc_id"), duplicates, ["doc_id"])
        .where("other_id IS NULL")
        .select("row.*")
    )


def signatures(similarity: SimilarityConfig, texts: pa.Array) -> Entries:
    """Compute the PartEnum signatures of each text, storing its shingle set size in ``places``.

    Band ``b`` covers set sizes with bit length ``b``, and two sets are matched in the band of the larger one. Each
    set therefore emits signatures for its own band and for every higher band that could contain a similar set.
    """
    rows, shingles = _shingle_sets(similarity, texts)
    sizes = np.bincount(rows, minlength=len(texts))
    numerator, denominator = similarity.ratio
    max_match_sizes = sizes * denominator // numerator
    bands, last_bands = (
        np.frexp(size)[1].astype(np.int64) for size in (sizes, max_match_sizes)
    )
    entries = [Entries(shingles[:0], rows[:0], rows[:0])]
    while (is_active := (sizes > 0) & (bands <= last_bands)).any():
        band_max_sizes = (1 << bands) - 1
        band_max_diffs = (
            2 * band_max_sizes * (denominator - numerator) // (denominator + numerator)
        )
        max_diffs = (
            (sizes + np.minimum(max_match_sizes, band_max_sizes))
            * (denominator - numerator)
            // (denominator + numerator)
        )
        n_groups = is_active * np.ceil(
            _GROUPS_PER_DIFFERENCE * (band_max_diffs + 1)
        ).astype(np.int64)
        mask = is_active[rows]
        keys, key_rows = _band_signatures(
            rows[mask], shingles[mask], bands, n_groups, max_diffs
        )
        entries.append(Entries(keys, key_rows, sizes[key_rows]))
        bands += 1
    return Entries(*map(np.concatenate, zip(*entries, strict=True)))


def _band_signatures(
    rows: np.ndarray,
    shingles: np.ndarray,
    bands: np.ndarray,
    n_groups: np.ndarray,
    max_diffs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each text's signatures for one band, keeping enough that ``max_diffs`` differences cannot change all.

    This is a prefix filter. Signatures are ranked by descending shingle count, an order consistent across sets.
    Changing a group's first signature takes one difference and changing all three takes another, so the first
    signature shared with a similar set ranks no later than where the cumulative cost exceeds ``max_diffs``.
    """
    n_parts = _PARTS_PER_GROUP * n_groups
    hash_prefixes = (shingles >> (_HASH_BITS - 31)).view(np.int64)
    parts = counts_to_offsets(n_parts)[rows] + (hash_prefixes * n_parts[rows] >> 31)
    counts = np.bincount(parts, minlength=n_parts.sum()).reshape(-1, _PARTS_PER_GROUP).T
    hash_sums = np.zeros(counts.size, np.uint64)
    np.add.at(hash_sums, parts, mix64(shingles))
    hash_sums = hash_sums.reshape(-1, _PARTS_PER_GROUP).T

    text_rows, groups = expand_counts(n_groups)
    labels = _PARTS_PER_GROUP * groups + np.arange(_PARTS_PER_GROUP)[:, None]
    sparsity = 255 - np.minimum(sum(counts) - counts, 255)
    ranks = text_rows << 48 | sparsity << 40 | labels
    cutoffs = np.sort(np.concatenate([ranks.min(axis=0), ranks.max(axis=0)]))
    in_prefix = (
        ranks <= cutoffs[(2 * counts_to_offsets(n_groups)[:-1] + max_diffs)[text_rows]]
    )
    group_indices, omitted_parts = np.nonzero(in_prefix.T)
    content_hashes = (sum(hash_sums) - hash_sums)[omitted_parts, group_indices]
    text_rows = text_rows[group_indices]
    return (
        mix64(
            content_hashes
            + mix64(bands[text_rows] << 40 | labels[omitted_parts, group_indices])
        ),
        text_rows,
    )


def _shingle_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every distinct shingle in each text."""
    words = Words(texts, NON_SPACE)
    columns = words.shingles(similarity.shingle_words)
    hashes = np.append(words.hashes(), np.uint64(0))
    shingles = sequence_hashes(hashes[column] for column in columns) >> ROW_BITS
    packed = np.sort(words.rows[columns[0]].view(np.uint64) << _HASH_BITS | shingles)
    packed = packed[is_run_start(packed)]
    return (packed >> _HASH_BITS).view(np.int64), packed & ((1 << _HASH_BITS) - 1)


def _count_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        rows, _ = _shingle_sets(similarity, batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.bincount(rows, minlength=batch.num_rows),
            }
        )


def _find_candidates(
    corpus: Corpus, similarity: SimilarityConfig
) -> tuple[DataFrame, Lookup, DataFrame]:
    """Return the distinct non-blank texts, their exact duplicates, and each candidate's ``pivot`` and ``load``."""
    corpus = Corpus(
        corpus.texts.where(F.col("text").rlike(WORD_PATTERN)), corpus.n_bytes
    )
    duplicates = corpus.exact_copies()
    texts = corpus.originals(duplicates)
    expected_signatures = (
        corpus.n_bytes * (1 - similarity.threshold) / similarity.threshold / 3
    )
    schema = "pivot bigint, doc_id bigint, load bigint"
    members = summarise_shared_keys(
        texts,
        partial(signatures, similarity),
        expected_signatures,
        _select_pivots,
        schema,
    )
    return texts, duplicates, checkpoint(members)


def _component_links(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    """Link each document to the smallest id in its connected component, omitting self-links."""
    texts, duplicates, members = _find_candidates(corpus, similarity)
    hot_pivots = Lookup.of(
        members.groupBy("pivot")
        .agg(_n_blocks(similarity).alias("n_blocks"))
        .where("n_blocks > 1")
    )
    link_fn = partial(_find_spanning_links, similarity)
    links = connected_components(
        _compare_tiles(
            texts, _build_block_tiles(members, hot_pivots), link_fn, _LINK_SCHEMA
        )
    )
    if hot_pivots.size:
        hot_members = lookup_join(
            members, hot_pivots.select("pivot"), ["pivot"], "inner"
        )
        cross_block_links = _compare_tiles(
            texts,
            _build_cross_block_tiles(texts, hot_members, links, similarity),
            link_fn,
            _LINK_SCHEMA,
        )
        links = connected_components(links.union(cross_block_links))

    original_links = links.withColumnRenamed("doc_id", "original_id")
    duplicate_links = lookup_join(duplicates.table, original_links, ["original_id"])
    return links.union(
        duplicate_links.select("doc_id", F.coalesce("other_id", "original_id"))
    )


def _select_pivots(shared: Shared) -> Columns:
    """Return the distinct pivots of each document. Near duplicates share many signatures but have few pivots."""
    shared = shared.take(np.lexsort((shared.first_ids, shared.doc_ids)))
    doc_ids, sizes, pivots, _ = shared.take(
        is_run_start(shared.doc_ids, shared.first_ids)
    )
    return {"pivot": pivots, "doc_id": doc_ids, "load": sizes + _DOCUMENT_LOAD}


def _n_blocks(similarity: SimilarityConfig, condition: str = "true") -> Column:
    return F.ceil(F.expr(f"sum(IF({condition}, load, 0))") / similarity.block_load)


def _build_block_tiles(members: DataFrame, hot_pivots: Lookup) -> DataFrame:
    """Hash-partition each pivot's members into blocks, replicating the pivot to each to connect its near duplicates."""
    block_expr = "array(pmod(xxhash64(pivot, doc_id), n_blocks))"
    tiles = F.explode(
        F.expr(f"IF(doc_id = pivot, sequence(0L, n_blocks - 1), {block_expr})")
    )
    with_block_counts = lookup_join(members, hot_pivots, ["pivot"]).fillna(
        1, ["n_blocks"]
    )
    return with_block_counts.select("doc_id", "pivot", tiles.alias("tile"))


def _build_cross_block_tiles(
    texts: DataFrame,
    hot_members: DataFrame,
    links: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles for the pairs that were in different blocks and could still merge two components.

    A pivot's largest component (its core) needs no internal comparisons. Every non-core block is paired with every
    block. A group of near duplicates has few non-core members, and in a group that only shares boilerplate, few
    members pass ``_filter_linkable_members``.
    """
    members = lookup_join(
        hot_members,
        _filter_linkable_members(texts, hot_members, similarity),
        ["doc_id"],
        "inner",
    )
    labelled = lookup_join(members, links, ["doc_id"]).withColumn(
        "component", F.coalesce("other_id", "doc_id")
    )
    components = checkpoint(
        labelled.groupBy("pivot", "component").agg(F.sum("load").alias("load"))
    )
    largest_components = components.groupBy("pivot").agg(
        F.max_by("component", "load").alias("core")
    )
    block_counts = (
        lookup_join(components, largest_components, ["pivot"])
        .groupBy("pivot", "core")
        .agg(
            _n_blocks(similarity, "component != core").alias("n_stray"),
            _n_blocks(similarity, "component = core").alias("n_core"),
        )
        .where("n_stray > 0")
    )
    with_block_counts = lookup_join(labelled, block_counts, ["pivot"], "inner")
    return _pair_blocks(
        with_block_counts.withColumn("in_core", F.col("component") == F.col("core"))
    )


def _pair_blocks(members: DataFrame) -> DataFrame:
    """Hash members into ``n_stray`` non-core and ``n_core`` core blocks, with a ``tile`` per pair except core-core."""
    blocks = members.selectExpr(
        "doc_id",
        "pivot",
        "IF(in_core, n_stray + pmod(xxhash64(doc_id), n_core), pmod(xxhash64(doc_id), n_stray)) AS block",
        "explode(sequence(0L, n_stray + IF(in_core, 0, n_core) - 1)) AS partner",
    )
    tile = F.expr("shiftleft(least(block, partner), 32) + greatest(block, partner)")
    return blocks.select("doc_id", "pivot", tile.alias("tile"))


def _filter_linkable_members(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ids of members that share enough shingles with all others combined to possibly reach the threshold."""

    def extract_shingles(text_batch: pa.Array) -> Entries:
        rows, shingles = _shingle_sets(similarity, text_batch)
        return Entries(mix64(shingles), rows, np.bincount(rows)[rows])

    def filter_by_overlap(shared: Shared) -> Columns:
        doc_ids, first_indices, counts = np.unique(
            shared.doc_ids, return_index=True, return_counts=True
        )
        numerator, denominator = similarity.ratio
        return {
            "doc_id": doc_ids[
                counts * denominator >= shared.places[first_indices] * numerator
            ]
        }

    documents = Lookup.of(
        members.select("doc_id", "load").distinct(), load=F.sum("load")
    )
    member_texts = lookup_join(texts, documents.select("doc_id"), ["doc_id"], "inner")
    return summarise_shared_keys(
        member_texts,
        extract_shingles,
        documents.measured["load"],
        filter_by_overlap,
        "doc_id bigint",
    )


def _compare_tiles(
    texts: DataFrame,
    tiles: DataFrame,
    link_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    tile_texts = lookup_join(texts, tiles, ["doc_id"], "inner")
    return tile_texts.groupBy("pivot", "tile").applyInArrow(
        lambda tile: link_fn(tile.sort_by("doc_id")), schema
    )


def _find_all_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    scores = _jaccard_matrix(similarity, tile["text"])
    rows, cols = np.nonzero(np.tril(scores, -1))
    return pa.table(
        {"doc_id": ids[rows], "other_id": ids[cols], "jaccard": scores[rows, cols]}
    )


def _find_spanning_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return at most one link per document, giving the same connected components as ``_find_all_links``."""
    ids = tile["doc_id"].to_numpy()
    roots = _find_component_roots(_jaccard_matrix(similarity, tile["text"]) > 0)
    non_root = ids != ids[roots]
    return pa.table({"doc_id": ids[non_root], "other_id": ids[roots[non_root]]})


def _jaccard_matrix(similarity: SimilarityConfig, texts: pa.ChunkedArray) -> np.ndarray:
    """Compute a tile's pairwise Jaccard similarities from unhashed shingles. Values below the threshold are 0."""
    words = Words(texts, NON_SPACE)
    n_texts = len(texts)
    columns = words.shingles(similarity.shingle_words)
    shingle_texts = pc.binary_join_element_wise(
        *map(words.spelled, columns), pa.scalar(b" ", pa.large_binary())
    )
    cells = np.sort(
        shingle_texts.dictionary_encode().indices.to_numpy().astype(np.int64) * n_texts
        + words.rows[columns[0]]
    )
    shingles, rows = np.divmod(cells[is_run_start(cells)], n_texts)
    sizes = np.bincount(rows, minlength=n_texts)

    _, doc_freqs = runs(shingles)
    rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = counts_to_offsets(doc_freqs)
    chunk_size = math.ceil(_MATRIX_CELLS / n_texts)
    overlaps = np.zeros((n_texts, n_texts))
    for start in range(0, len(doc_freqs), chunk_size):
        stop = min(start + chunk_size, len(doc_freqs))
        incidence = np.zeros((stop - start, n_texts), np.float32)
        incidence[
            expand_counts(doc_freqs[start:stop])[0],
            rows[offsets[start] : offsets[stop]],
        ] = 1
        overlaps += incidence.T @ incidence
    numerator, denominator = similarity.ratio
    unions = np.add.outer(sizes, sizes) - overlaps
    return np.where(overlaps * denominator >= unions * numerator, overlaps / unions, 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        new_roots = roots.copy()
        np.minimum.at(
            new_roots, roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        new_roots = new_roots[new_roots]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots
