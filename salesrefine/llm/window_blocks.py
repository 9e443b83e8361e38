"""Multi-stage shuffle of word windows, packed into blocks of many windows per row.

The number of addresses (hash buckets) grows with the corpus, so writing one block per address from each task would
produce ever smaller blocks. Instead, a task writes to at most ``FAN_OUT`` address ranges, and each later shuffle
narrows the ranges. Each range is salted with one ``lane`` per address, so no group exceeds the size of one bucket.

Routing depends only on a window's address and sender ID, never on row order, so tasks are safe to retry.
"""

from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesrefine.llm.words import mix64

FAN_OUT = 8192
# A group flushes its buffer once it holds this many windows.
WINDOWS_PER_REGROUPING = 1 << 20

_NUMBERS = ("to", "lane", "size")
_ARRAYS = ("addresses", "keys", "places")
_BLOCK_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(_NUMBERS, pa.int64()) | dict.fromkeys(_ARRAYS, pa.binary())
)
BLOCK_SCHEMA = from_arrow_schema(_BLOCK_ARROW_SCHEMA)


class WindowBlock(NamedTuple):
    """A block of windows, each a (rank, digest, start) column in ``places``. ``addresses`` is None once delivered."""

    lane: int
    addresses: np.ndarray | None
    keys: np.ndarray | None
    places: np.ndarray


def _compress_positions(places: np.ndarray) -> bytes:
    """Compress positions with XOR delta encoding and zstd, since adjacent values differ only in their low bytes."""
    deltas = places.copy(order="C")
    deltas[:, 1:] ^= places[:, :-1]
    return pa.compress(
        deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_positions(packed: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 3 * 8 * size, "zstd"), np.uint8
    ).reshape(8, -1)
    return np.bitwise_xor.accumulate(
        byte_planes.T.copy().view(np.int64).reshape(3, size), axis=1
    )


def _split_by_address_range(block: WindowBlock, range_size: int) -> pa.RecordBatch:
    """Partition a block's windows into one row per range of ``range_size`` addresses."""
    salt, addresses, keys, places = block
    range_ids = addresses // range_size
    order = np.argsort(range_ids, kind="stable")
    groups = list(
        filter(len, np.split(order, np.flatnonzero(np.diff(range_ids[order])) + 1))
    )
    columns = {
        "to": [int(range_ids[indices[0]]) for indices in groups],
        "lane": [salt % range_size] * len(groups),
        "size": list(map(len, groups)),
        "addresses": [
            None if range_size == 1 else addresses[indices].astype(np.uint32).tobytes()
            for indices in groups
        ],
        "keys": [
            None if keys is None else keys[indices].tobytes() for indices in groups
        ],
        "places": [_compress_positions(places[:, indices]) for indices in groups],
    }
    return pa.record_batch(columns, schema=_BLOCK_ARROW_SCHEMA)


def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[WindowBlock]:
    """Deserialize each row into a ``WindowBlock``."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        addresses = row["addresses"] and np.frombuffer(row["addresses"], np.uint32)
        keys = row["keys"] and np.frombuffer(row["keys"], np.uint64)
        yield WindowBlock(
            row["lane"],
            addresses,
            keys,
            _decompress_positions(row["places"], row["size"]),
        )


def _concat_blocks(blocks: list[WindowBlock]) -> WindowBlock:
    salts, *arrays = zip(*blocks)
    return WindowBlock(
        salts[0], *(None if parts[0] is None else np.hstack(parts) for parts in arrays)
    )


def _shuffle_blocks(blocks: DataFrame, range_size: int) -> DataFrame:
    def repartition_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for block in decode_blocks(batches):
            if size >= WINDOWS_PER_REGROUPING:
                yield _split_by_address_range(_concat_blocks(buffer), range_size)
                buffer, size = [], 0
            buffer.append(block)
            size += len(block.addresses)
        yield _split_by_address_range(_concat_blocks(buffer), range_size)

    flagged_blocks = blocks.withColumn("has_keys", F.col("keys").isNotNull())
    return flagged_blocks.groupBy("to", "lane", "has_keys").applyInArrow(
        repartition_group, BLOCK_SCHEMA
    )


class ShufflePlan:
    """Plan for routing windows to ``n_addresses`` buckets. ``spans`` holds the address range size of each shuffle."""

    def __init__(self, n_addresses: int):
        n_shuffles = next(n for n in count(1) if FAN_OUT**n >= n_addresses)
        fan_out = next(
            fan_out for fan_out in count(1) if fan_out**n_shuffles >= n_addresses
        )
        self.n_addresses = n_addresses
        self.spans = [fan_out**remaining for remaining in reversed(range(n_shuffles))]

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a bucket address, using the smallest integer dtype for faster sorting."""
        return (mix64(hashes) % np.uint64(self.n_addresses)).astype(
            np.min_scalar_type(self.n_addresses)
        )

    def send(
        self,
        sender_id: int,
        addresses: np.ndarray,
        places: np.ndarray,
        keys: np.ndarray | None = None,
    ) -> pa.RecordBatch:
        """Pack windows into rows for the first shuffle. Sender IDs set the salt and should be evenly distributed."""
        return _split_by_address_range(
            WindowBlock(sender_id, addresses, keys, places), self.spans[0]
        )

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Apply the intermediate shuffles and group the blocks by destination address."""
        for range_size in self.spans[1:]:
            blocks = _shuffle_blocks(blocks, range_size)
        return blocks.groupBy("to")
