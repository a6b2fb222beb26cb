"""Vectorised tokenisation, shingling and hashing of text batches, using flat arrays within a task."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, expand_counts, mix64

SPACE = ord(" ")
# Chunk sizes are capped so that a row index within a chunk fits in this many bits.
ROW_BITS = 12

_CHUNK_BYTES = 1 << 19


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lower-cases A-Z and maps ``separators`` to spaces."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


# Translation tables that define the word characters. Non-ASCII characters always count as word characters.
NON_SPACE = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)
ALPHABETIC = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalpha()
)


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks whose ``text`` is small enough for working arrays to fit in cache."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + (
            _CHUNK_BYTES >> ROW_BITS
        )
        starts = np.flatnonzero(
            np.diff(counts_to_offsets(sizes)[:-1] // _CHUNK_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def concat_text_bytes(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes = b""
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, each followed by ``terminator``, and their offsets. Null is treated as empty."""
    parts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + len(terminator)
    return terminator.join([*parts, b""]), counts_to_offsets(sizes)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset of ``data``, zero-padded at the end."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Word ``i`` spans ``starts[i]:stops[i]`` of the concatenated texts and belongs to text ``rows[i]``. Text ``r``
    contains words ``bounds[r]:bounds[r + 1]`` and begins at byte ``byte_bounds[r]``. The index after the last word
    is the padding index.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        buffer, self.byte_bounds = concat_text_bytes(texts, b" ")
        self._folded = buffer.translate(translation_table)
        edges = np.flatnonzero(
            np.diff(np.frombuffer(self._folded, np.uint8) != SPACE, prepend=False)
        )
        self._edges = edges
        self.starts = edges[::2].copy()
        self.stops = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self._folded)
        lengths = self.stops - self.starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                (chunks[starts] << excess_bits)
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        indices, steps = expand_counts((lengths[long_words] - 1) // 8)
        indices = long_words[indices]
        offsets = 8 * (steps + 1)
        np.add.at(
            hashes,
            indices,
            hash_chunks(self.starts[indices] + offsets, lengths[indices] - offsets),
        )
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the normalised bytes of the words at ``indices``. The padding index maps to an empty value."""
        end = len(self._folded)
        offsets = np.append(self._edges, [end, end])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._folded)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(2 * indices)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        last_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(last_rows)] == last_rows)

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return shingle word indices, one array per position. A short non-empty text gives one padded shingle."""
        is_short = (0 < self.counts) & (self.counts < width)
        starts = np.concatenate([self.window_starts(width), self.bounds[:-1][is_short]])
        ends = self.bounds[1:][self.rows[starts]]
        return [
            np.where(starts + offset < ends, starts + offset, len(self))
            for offset in range(width)
        ]


def sequence_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash sequences of word hashes, given as one array per position."""
    first, *rest = columns
    combined = first.copy()
    for column in rest:
        combined *= GOLDEN_GAMMA
        combined += column
    return mix64(combined)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes, indexed by first word and ignoring text boundaries."""
    n_windows = max(len(hashes) - width + 1, 0)
    return sequence_hashes(
        hashes[offset : offset + n_windows] for offset in range(width)
    )
