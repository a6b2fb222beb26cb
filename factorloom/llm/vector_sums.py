"""Block-wise summation of per-task fixed-length vectors (e.g. counts or weights), avoiding a reducer bottleneck."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.runtime import shuffle_partitions

BLOCK_SCHEMA = "start bigint, numbers binary"

_BLOCK_LENGTH = 1 << 12
# Integer blocks are larger to amortise the per-block compression overhead.
_INTEGER_BLOCK_LENGTH = 1 << 15
_BATCH_LENGTH = 1 << 20
_FAN_IN = 256


def squeezed(array: np.ndarray) -> bytes:
    """Compress an array losslessly with a byte shuffle followed by zstd.

    Signed integers are first downcast to the smallest dtype that fits and zigzag-encoded.
    """
    flat = array.ravel()
    if flat.dtype.kind == "i":
        flat = flat.astype(
            np.min_scalar_type(min(flat.min(initial=0), ~flat.max(initial=0)))
        )
        flat = flat << 1 ^ flat >> 8 * flat.itemsize - 1
    byte_planes = flat.view(np.uint8).reshape(-1, flat.itemsize).T.ravel()
    return (
        flat.itemsize.to_bytes(1)
        + flat.nbytes.to_bytes(7)
        + pa.compress(byte_planes, "zstd", asbytes=True)
    )


def decompress_array(data: bytes, kind: type | np.dtype) -> np.ndarray:
    """Decompress the output of ``squeezed`` into a flat array of dtype ``kind``."""
    itemsize = data[0]
    byte_planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[1:8]), "zstd", asbytes=True),
        np.uint8,
    )
    flat = (
        np.stack(list(byte_planes.reshape(itemsize, -1)), axis=1)
        .ravel()
        .view(f"u{itemsize}")
    )
    if np.dtype(kind).kind != "i":
        return flat.view(kind)
    return (flat >> 1 ^ -(flat & 1)).view(f"i{itemsize}").astype(kind, copy=False)


def to_blocks(
    vector: np.ndarray, kind: type = np.float64, offset: int = 0
) -> pa.RecordBatch:
    """Encode a task's vector, or a slice starting at ``offset``, as one row per block. All-zero blocks are skipped."""
    length = _INTEGER_BLOCK_LENGTH if issubclass(kind, np.integer) else _BLOCK_LENGTH
    blocks = {
        offset + start: vector[start : start + length]
        for start in range(0, len(vector), length)
    }
    return _encode_blocks(
        {start: block for start, block in blocks.items() if block.any()}, kind
    )


def to_block_batches(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Encode a long vector with ``to_blocks`` in small batches, preserving its dtype."""
    for start in range(0, len(vector), _BATCH_LENGTH):
        yield to_blocks(vector[start : start + _BATCH_LENGTH], vector.dtype.type, start)


def sum_blocks(blocks: DataFrame, length: int, kind: type = np.float64) -> np.ndarray:
    """Sum all vectors element-wise, partitioned by block. Large clusters use a salted two-stage aggregation."""
    n_salts = math.ceil(shuffle_partitions(blocks.sparkSession) / _FAN_IN)
    sum_partition = partial(_sum_partition, kind)
    if n_salts > 1:
        salted = blocks.withColumn("salt", F.spark_partition_id() % n_salts)
        blocks = salted.repartition("start", "salt").mapInArrow(
            sum_partition, BLOCK_SCHEMA
        )
    total = np.zeros(length, kind)
    for start, encoded in (
        blocks.repartition("start").mapInArrow(sum_partition, BLOCK_SCHEMA).collect()
    ):
        block = _decode_block(encoded, kind)
        total[start : start + len(block)] = block
    return total


def _sum_partition(
    kind: type, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, encoded in zip(
            batch["start"].to_pylist(), batch["numbers"], strict=True
        ):
            sums[start] = sums.get(start, 0) + _decode_block(encoded.as_py(), kind)
    yield _encode_blocks(sums, kind)


def _decode_block(encoded: bytes, kind: type) -> np.ndarray:
    return (
        decompress_array(encoded, kind)
        if issubclass(kind, np.integer)
        else np.frombuffer(encoded, kind)
    )


def _encode_blocks(blocks: dict[int, np.ndarray], kind: type) -> pa.RecordBatch:
    encode = squeezed if issubclass(kind, np.integer) else np.ndarray.tobytes
    encoded = [encode(block.astype(kind, copy=False)) for block in blocks.values()]
    return pa.record_batch(
        {
            "start": pa.array(blocks.keys(), pa.int64()),
            "numbers": pa.array(encoded, pa.binary()),
        }
    )
