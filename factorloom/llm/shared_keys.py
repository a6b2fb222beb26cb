"""Find the fingerprints that occur in more than one document.

A corpus yields a fingerprint every few words, far too many for one row each, so they are shuffled in packed batches:

1. Each task splits its documents into packs and partitions each pack's entries into buckets by key.
2. Each bucket finds the first document for every key and sends the shared entries back to their packs.
3. Each pack, which contains whole documents, aggregates its shared entries into the few rows the caller needs.

A hot key may occur in a third of all documents. To avoid skew, only its first occurrence in a pack (the leader) goes
to the key's bucket. The rest (its followers) are spread across all buckets and copy their leader's result afterwards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.llm.arrays import is_run_start, runs, mix64
from factorloom.llm.parcels import Columns, Route
from factorloom.llm.words import chunk_batches
from factorloom.runtime import shuffle_partitions

_ENTRIES_PER_PACK = 1 << 20
_ENTRIES_PER_BUCKET = 1 << 19

# ``tie`` links followers to their leader. It is positive for a leader with followers, and odd if one of them is a
# query from another document. Followers store the negated value, and all other entries store 0.
_ENTRY_COLUMN_TYPES = {"doc_id": "bigint", "place": "bigint", "tie": "int"}


class Entries(NamedTuple):
    """Occurrences of uniformly hashed 64-bit keys, each with its text's row index and an encoded position."""

    keys: np.ndarray
    rows: np.ndarray
    places: np.ndarray


class Shared(NamedTuple):
    """Occurrences of keys shared across documents, each with the key's first occurrence in the lowest document ID."""

    doc_ids: np.ndarray
    places: np.ndarray
    first_ids: np.ndarray
    first_places: np.ndarray

    def take(self, selection: np.ndarray) -> "Shared":
        return Shared(*(column[selection] for column in self))


def summarise_shared_keys(
    texts: DataFrame,
    fingerprint: Callable[..., Entries],
    expected_entries: float,
    summarise: Callable[[Shared], Columns],
    schema: str,
    short_keys: bool = False,
    columns: Sequence[str] = ("text",),
    asking: int = 0,
) -> DataFrame:
    """Aggregate the shared entries with ``summarise``, which receives all of a document's shared entries in one call.

    ``fingerprint`` runs on chunks of texts. ``expected_entries`` estimates its total output and sizes the buckets. With
    ``short_keys``, only half of each key is shuffled to its bucket. No shared key is missed, but about one in ten
    thousand collides with another.

    ``columns`` names the columns passed to ``fingerprint``. A key may be omitted unless it has a query entry outside
    its first document. A query entry is one whose ``place`` has all the bits of the ``asking`` mask set.
    """
    n_buckets = max(
        math.ceil(expected_entries / _ENTRIES_PER_BUCKET),
        shuffle_partitions(texts.sparkSession),
    )
    route = Route.to(n_buckets)
    request_schema = route.schema(
        {
            **_ENTRY_COLUMN_TYPES,
            "key": "int" if short_keys else "bigint",
            "pack": "bigint",
        }
    )
    response_schema = route.schema(
        {**_ENTRY_COLUMN_TYPES, "first_id": "bigint", "first_place": "bigint"}
    )
    # Sort so that a retried task builds the same packs regardless of input row order.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    pack = partial(_pack, route, n_buckets, short_keys, asking)
    requests = sorted_texts.mapInArrow(
        partial(_pack_batches, fingerprint, columns, pack), request_schema
    )
    responses = route.deliver(
        requests, partial(_resolve, route, asking), response_schema
    )
    return route.deliver(
        responses, lambda _, entries: pa.table(summarise(_unpack(entries))), schema
    )


def _pack_batches(
    fingerprint: Callable[..., Entries],
    columns: Sequence[str],
    pack: Callable[..., pa.Table],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for chunk in chunk_batches(batches):
        keys, rows, places = fingerprint(*(chunk[name] for name in columns))
        buffer.append((keys.view(np.int64), chunk["doc_id"].to_numpy()[rows], places))
        n_buffered += len(keys)
        if n_buffered >= _ENTRIES_PER_PACK:
            yield from pack(
                *map(np.concatenate, zip(*buffer, strict=True))
            ).to_batches()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from pack(*map(np.concatenate, zip(*buffer, strict=True))).to_batches()


def _pack(
    route: Route,
    n_buckets: int,
    short_keys: bool,
    asking: int,
    keys: np.ndarray,
    ids: np.ndarray,
    places: np.ndarray,
) -> pa.Table:
    duplicates, first_idx = _find_duplicate_keys(keys, ids, places)
    followers = duplicates[duplicates != first_idx]
    leaders = first_idx[duplicates != first_idx]
    links = np.zeros(len(keys), np.int32)
    links[leaders] = 2 * (leaders + 1)
    needs_flag = (ids[followers] != ids[leaders]) | (places[leaders] & asking != asking)
    links[leaders[needs_flag & (places[followers] & asking == asking)]] |= 1
    links[followers] = -links[leaders]

    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    buckets[followers] = mix64(ids[followers]) % n_buckets
    keys = np.where(links < 0, 0, (keys >> 32).astype(np.int32) if short_keys else keys)
    entries = {
        "doc_id": ids,
        "place": places,
        "tie": links,
        "key": keys,
        "pack": np.full_like(ids, ids[0]),
    }
    return route.send(ids[0], buckets, entries)


def _resolve(route: Route, asking: int, bucket: int, entries: Columns) -> pa.Table:
    """Send the leaders of shared keys back to their packs with each key's first occurrence. Pass followers through."""
    ids, places, links, keys, packs = entries.values()
    leaders = np.flatnonzero(links >= 0)
    duplicates, first_idx = _find_duplicate_keys(
        keys[leaders], ids[leaders], places[leaders]
    )
    resolved_idx = np.where((links < 0) | (links & 1), np.arange(len(keys)), -1)
    duplicates = leaders[duplicates]
    first_idx = leaders[first_idx]
    is_queried = np.zeros(len(keys), bool)
    is_queried[
        first_idx[
            (links[duplicates] & 1 == 1)
            | ((duplicates != first_idx) & (places[duplicates] & asking == asking))
        ]
    ] = True
    resolved_idx[duplicates[is_queried[first_idx]]] = first_idx[is_queried[first_idx]]

    selected = np.flatnonzero(resolved_idx >= 0)
    responses = {
        "doc_id": ids[selected],
        "place": places[selected],
        "tie": links[selected],
    }
    responses |= {
        "first_id": ids[resolved_idx[selected]],
        "first_place": places[resolved_idx[selected]],
    }
    return route.send(bucket, packs[selected], responses)


def _unpack(entries: Columns) -> Shared:
    """Propagate each leader's result to its followers. A missing leader means that the key is not shared."""
    ids, places, links, first_ids, first_places = entries.values()
    leaders = np.full(np.abs(links).max() + 1, -1)
    leaders[links[links > 0]] = np.flatnonzero(links > 0)
    result_idx = np.where(links < 0, leaders[np.abs(links)], np.arange(len(links)))
    return Shared(ids, places, first_ids[result_idx], first_places[result_idx]).take(
        result_idx >= 0
    )


def _find_duplicate_keys(
    keys: np.ndarray, ids: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries with duplicate keys and, for each, the index of that key's earliest entry."""
    order = np.argsort(keys)
    is_start = is_run_start(keys[order])
    duplicates = order[~(is_start & np.roll(is_start, -1))]
    starts, sizes = runs(keys[duplicates])
    is_earliest = np.ones(len(duplicates), bool)
    for values in (ids[duplicates], places[duplicates], duplicates):
        candidates = np.where(is_earliest, values, np.iinfo(values.dtype).max)
        group_min = np.repeat(np.minimum.reduceat(candidates, starts), sizes)
        is_earliest &= values == group_min
    return duplicates, group_min
