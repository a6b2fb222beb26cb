"""NumPy helpers shared by executor-side code."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers (Steele, Lea and Flood, 2014)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and position within that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def is_run_start(values: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a run of equal values starts in ``values`` or any of ``others``."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start | is_run_start(*others) if others else is_start


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(is_run_start(values))
    return starts, np.diff(starts, append=len(values))


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray, *by: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges per ``by`` key. Return the bounds as indices into ``starts``, ``stops``."""
    order = np.lexsort((starts, *by))
    is_start = is_run_start(*(column[order] for column in by))
    stop_keys = np.cumsum(is_start) * (stops.max(initial=0) + 1) + stops[order]
    furthest = order[
        np.maximum.accumulate(
            np.arange(len(order)) * (stop_keys == np.maximum.accumulate(stop_keys))
        )
    ]
    is_start[1:] |= starts[order[1:]] > stops[furthest[:-1]]
    return order[is_start], furthest[np.roll(is_start, -1)]


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, computed by doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
