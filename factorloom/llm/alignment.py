"""Executor-side chaining and alignment of matches between two documents."""

import math
import operator
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import compress, count
from typing import NamedTuple

import numpy as np

from factorloom.llm.words import window_hashes

# An extension scores +1 per word and -_EDIT_COST per edit. It stops after too many edits without a new best score.
_EDIT_COST = 3
_MAX_EDITS_WITHOUT_GAIN = 6
_LOOKAHEAD_WORDS = _EDIT_COST * (_MAX_EDITS_WITHOUT_GAIN + 1)
_WORD_BATCH_SIZE = 1 << 15


class Match(NamedTuple):
    """A run of ``length`` matching words at word offset ``start`` in a document and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int


class AlignedSegment(NamedTuple):
    """Word range ``start:stop`` aligned to a source range with ``edits`` insertions, deletions and substitutions."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int

    @property
    def identity(self) -> float:
        max_length = max(self.stop - self.start, self.source_stop - self.source_start)
        return (max_length - self.edits) / max_length


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    def __init__(self, n_slots: int):
        self._nodes = [(-math.inf, -1)] * (n_slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        # Stop at the first node with an equal or better entry, since its ancestors cover its slots too.
        nodes, node = self._nodes, slot + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best(self, n_slots: int) -> tuple[float, int]:
        nodes = self._nodes
        best = nodes[0]
        while n_slots:
            if nodes[n_slots] > best:
                best = nodes[n_slots]
            n_slots &= n_slots - 1
        return best


def find_collinear_chains(
    matches: Sequence[Match], gap_cost: float, overlap: int = 0
) -> list[list[int]]:
    """Partition match indices into chains that advance in both documents, highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either document. The gap penalty
    splits into one term per adjacent match, so the best predecessor is a prefix maximum over source positions
    (Abouelhoda and Ohlebusch, 2005). Consecutive matches may share up to ``overlap`` words.
    """
    if len(matches) == 1:
        return [[0]]
    ends = [
        (m.start + m.length - overlap, m.source_start + m.length - overlap, i)
        for i, m in enumerate(matches)
    ]
    source_ends = sorted({source_end for _, source_end, _ in ends})
    pending = sorted(ends, reverse=True)
    tree = _MaxFenwickTree(len(source_ends))
    scores, predecessors = {}, {}
    for index in sorted(range(len(matches)), key=matches.__getitem__):
        start, source_start, length = matches[index]
        while pending[-1][0] <= start:
            end, source_end, prev = pending.pop()
            tree.offer(
                bisect_left(source_ends, source_end),
                (scores[prev] + gap_cost * (end + source_end), prev),
            )
        prefix_max, prev = tree.best(bisect_right(source_ends, source_start))
        gain = prefix_max - gap_cost * (start + source_start)
        scores[index], predecessors[index] = (
            (length + gain, prev) if gain > 0 else (length, None)
        )

    chains = []
    for index in sorted(scores, key=scores.get, reverse=True):
        chain = []
        while index in predecessors:
            chain.append(index)
            index = predecessors.pop(index)
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: Sequence[int], source: Sequence[int], chain: Sequence[Match]
) -> list[AlignedSegment]:
    """Return contiguous aligned segments for a chain's left extension, matches, gaps and right extension.

    Matches come from fingerprints, so they are also verified word by word.
    """
    pos, source_pos, _ = chain[0]
    extension, source_extension, edits = _extend_alignment(
        words[:pos][::-1], source[:source_pos][::-1]
    )
    segments = [
        AlignedSegment(
            pos - extension, pos, source_pos - source_extension, source_pos, edits
        )
    ]
    for start, source_start, length in chain:
        length = min(length, len(words) - start, len(source) - source_start)
        overlap = max(pos - start, source_pos - source_start, 0)
        if overlap < length:
            match_start = start + overlap
            source_match_start = source_start + overlap
            edits = edit_distance(
                words[pos:match_start], source[source_pos:source_match_start]
            )
            segments.append(
                AlignedSegment(pos, match_start, source_pos, source_match_start, edits)
            )
            pos = start + length
            source_pos = source_start + length
            matched = words[match_start:pos]
            source_matched = source[source_match_start:source_pos]
            mismatches = (
                0
                if matched == source_matched
                else sum(map(operator.ne, matched, source_matched))
            )
            segments.append(
                AlignedSegment(
                    match_start, pos, source_match_start, source_pos, mismatches
                )
            )
    extension, source_extension, edits = _extend_alignment(
        words[pos:], source[source_pos:]
    )
    return [
        *segments,
        AlignedSegment(
            pos, pos + extension, source_pos, source_pos + source_extension, edits
        ),
    ]


def extend_exact_matches(
    hashes: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each offset pair's exact match length, up to its limit, and whether extension definitely ends there."""
    lengths, active = np.zeros_like(limits), np.flatnonzero(limits > 0)
    while len(active):
        offsets = lengths[active, None] + np.arange(
            max(_WORD_BATCH_SIZE // len(active), _EDIT_COST)
        )
        left, right = (
            hashes.take(pos[active, None] + offsets, mode="clip")
            for pos in (starts, source_starts)
        )
        stop_mask = (left != right) | (offsets >= limits[active, None])
        stopped = stop_mask.any(axis=1)
        lengths[active] += np.where(stopped, stop_mask.argmax(axis=1), offsets.shape[1])
        active = active[~stopped]

    offsets = lengths + np.arange(_LOOKAHEAD_WORDS)[:, None]
    left, right = (
        window_hashes(hashes.take(pos + offsets, mode="clip"), _EDIT_COST)
        for pos in (starts, source_starts)
    )
    can_extend = np.any(
        [(left == ngram_hashes).any(axis=0) for ngram_hashes in right], axis=0
    )
    return lengths, ~can_extend | (limits - lengths <= _EDIT_COST)


def merge_similar_segments(
    segments: list[AlignedSegment], min_words: int, min_identity: float
) -> Iterator[AlignedSegment]:
    """Merge adjacent segments. Below ``min_identity``, drop the segment with the most edits and retry each side."""
    pending = [segments]
    while pending:
        parts = pending.pop()
        if not parts or parts[-1].stop - parts[0].start < min_words:
            continue
        edits = [part.edits for part in parts]
        merged = AlignedSegment(
            parts[0].start,
            parts[-1].stop,
            parts[0].source_start,
            parts[-1].source_stop,
            sum(edits),
        )
        if merged.identity >= min_identity:
            yield merged
        else:
            split_index = edits.index(max(edits))
            pending += [parts[split_index + 1 :], parts[:split_index]]


def edit_distance(words: Sequence[int], source: Sequence[int]) -> int:
    """Return the Levenshtein distance between two sequences.

    Two bit vectors encode the +1 and -1 vertical deltas in each column of the distance matrix (Myers, 1999).
    """
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(words):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    v_plus = full_mask = (1 << len(words)) - 1
    v_minus = 0
    for word in source:
        match_mask = match_masks.get(word, 0)
        diag_zero = ((match_mask & v_plus) + v_plus ^ v_plus) | match_mask | v_minus
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & full_mask
        v_minus = h_plus & diag_zero & full_mask
    return len(source) + v_plus.bit_count() - v_minus.bit_count()


def _extend_alignment(
    words: Sequence[int], source: Sequence[int]
) -> tuple[int, int, int]:
    """Return the lengths of the best-aligned prefixes of two sequences, and their edit distance."""
    min_len = min(len(words), len(source))
    prefix_len = next(compress(count(), map(operator.ne, words, source)), min_len)
    if min_len - prefix_len <= _EDIT_COST or not _can_extend(words, source, prefix_len):
        return prefix_len, prefix_len, 0
    words = words[prefix_len:]
    source = source[prefix_len:]
    best_score = 0
    best = (prefix_len, prefix_len, 0)
    for edits, frontier in enumerate(_iter_frontiers(words, source)):
        for diagonal, offset in frontier.items():
            score = min(offset, offset + diagonal) - _EDIT_COST * edits
            if score > best_score:
                best_score = score
                best = (prefix_len + offset, prefix_len + offset + diagonal, edits)
        upper_bound = min_len - prefix_len - _EDIT_COST * (edits + 1)
        if edits - best[2] >= _MAX_EDITS_WITHOUT_GAIN or upper_bound <= best_score:
            break
    return best


def _can_extend(words: Sequence[int], source: Sequence[int], start: int) -> bool:
    """Return whether the lookahead windows share an n-gram long enough to offset the cost of an edit."""
    stop = start + _LOOKAHEAD_WORDS
    words = words[start:stop]
    source = source[start:stop]
    return not set(words).isdisjoint(source) and not set(
        _iter_ngrams(words)
    ).isdisjoint(_iter_ngrams(source))


def _iter_ngrams(words: Sequence[int]) -> Iterator[tuple[int, ...]]:
    return zip(*[words[offset:] for offset in range(_EDIT_COST)], strict=False)


def _iter_frontiers(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest offset in ``words`` reached on each diagonal after 0, 1, 2, ... edits (Ukkonen, 1985)."""
    frontier = {0: 0}
    while True:
        for diagonal, offset in frontier.items():
            end = min(len(words), len(source) - diagonal)
            while offset < end and words[offset] == source[offset + diagonal]:
                offset += 1
            frontier[diagonal] = min(offset, end)
        yield frontier
        diagonals = range(
            max(min(frontier) - 1, -len(words)), min(max(frontier) + 1, len(source)) + 1
        )
        get_offset = frontier.get
        frontier = {
            d: max(
                get_offset(d - 1, -1), get_offset(d, -2) + 1, get_offset(d + 1, -2) + 1
            )
            for d in diagonals
        }
