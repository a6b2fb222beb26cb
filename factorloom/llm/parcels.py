"""Batched shuffle for records that are too small and numerous to shuffle as individual rows.

Each sender packs its records into one parcel (a row of parallel arrays) per destination key. With very many keys,
parcels would hold very few records, so the shuffle runs in two stages through intermediate relay keys. This limits
the fan-out of each stage to the square root of the number of keys.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factorloom.llm.arrays import to_list_array, runs, mix64

Columns = dict[str, np.ndarray]

MAX_DIRECT_ADDRESSES = 8192


@dataclass(frozen=True)
class Route:
    """Hashes keys into ``n_districts`` buckets, each with that many relay keys. One bucket means a direct shuffle."""

    n_districts: int

    @classmethod
    def to(cls, n_keys: int) -> "Route":
        return cls(1 if n_keys <= MAX_DIRECT_ADDRESSES else math.isqrt(n_keys) + 1)

    def schema(self, column_types: Mapping[str, str]) -> str:
        """Return the DDL schema of the parcels that ``send`` produces for the given column types."""
        fields = (
            {**column_types, "address": "bigint"}
            if self.n_districts > 1
            else column_types
        )
        return ", ".join(
            [
                "stop bigint",
                *(f"{name} array<{dtype}>" for name, dtype in fields.items()),
            ]
        )

    def send(self, sender_id: int, keys: np.ndarray, columns: Columns) -> pa.Table:
        """Pack records into parcels within a task. ``sender_id`` must be unique per call and stable across retries."""
        if self.n_districts == 1:
            return _pack_parcels(keys, columns)
        buckets = mix64(np.append(keys, sender_id)) % self.n_districts
        relay_keys = buckets[:-1] * self.n_districts + buckets[-1]
        return _pack_parcels(relay_keys, {**columns, "address": keys.astype(np.int64)})

    def deliver(
        self,
        parcels: DataFrame,
        reducer: Callable[[int, Columns], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle parcels by destination key and apply ``reducer`` to each key and all its records."""
        if self.n_districts > 1:
            parcels = parcels.groupBy("stop").applyInArrow(
                _forward_parcels, parcels.drop("address").schema
            )
        return parcels.groupBy("stop").applyInArrow(
            lambda group: reducer(group["stop"][0].as_py(), _unpack_parcels(group)),
            schema,
        )


def _forward_parcels(parcels: pa.Table) -> pa.Table:
    columns = _unpack_parcels(parcels)
    return _pack_parcels(columns.pop("address"), columns)


def _pack_parcels(keys: np.ndarray, columns: Columns) -> pa.Table:
    # A stable sort keeps each document's records adjacent, which improves shuffle compression.
    order = np.argsort(keys, kind="stable")
    starts, sizes = runs(keys[order])
    list_columns = {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }
    return pa.table({"stop": keys[order[starts]].astype(np.int64), **list_columns})


def _unpack_parcels(parcels: pa.Table) -> Columns:
    return {
        name: pc.list_flatten(parcels[name]).to_numpy()
        for name in parcels.column_names
        if name != "stop"
    }
