"""Prefiltering that separates out, without a shuffle, rows that a join or grouping by key cannot affect.

Keys are stored in a Bloom filter, represented as a table of 64-bit words. It has no false negatives. False
positives only send more rows through the exact step that follows, so they never affect the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.operators.sizing import estimated_bytes
from salesrefine.session import materialize

# Maximum rows in a Bloom filter table, regardless of key count, so it can always be broadcast.
SCREEN_WORDS = 1 << 20
# Below this size, shuffling the input is faster than building a Bloom filter.
SCREENED_FROM_BYTES = 6 << 20


def should_prefilter(rows: DataFrame) -> bool:
    """Return whether the input is a batch DataFrame whose estimated size justifies building a Bloom filter."""
    return not rows.isStreaming and estimated_bytes(rows) >= SCREENED_FROM_BYTES


def _word(digest: Column) -> Column:
    return F.pmod(digest, F.lit(SCREEN_WORDS))


def _bits(digest: Column) -> Column:
    bit_positions = (
        F.shiftrightunsigned(digest, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52, 58)
    )
    return reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )


@dataclass(frozen=True)
class KeyScreen:
    """A Bloom filter over the ``keys`` columns, including nulls. Rows with the same key get the same result."""

    words: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], repeated_only: bool = False
    ) -> "KeyScreen":
        """Build a Bloom filter of all keys, or of duplicate keys only. Triggers a job over the key columns."""
        digest = F.col("digest")
        digests = rows.select(F.xxhash64(*keys).alias("digest"))
        if repeated_only:
            digests = digests.groupBy(digest).count().filter(F.col("count") > 1)
        words = digests.groupBy(_word(digest).alias("_word")).agg(
            F.bit_or(_bits(digest)).alias("_bits")
        )
        return cls(materialize(words), keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches. Key types must match the filter's."""
        digest = F.xxhash64(*self.keys)
        bitmask = _bits(digest)
        might_contain = (F.col("_word") == _word(digest)) & (
            F.col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return tuple(
            rows.join(F.broadcast(self.words), might_contain, how)
            for how in ("left_semi", "left_anti")
        )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, ...]:
    """Split rows into possible duplicates by key and known unique rows. Small inputs are returned unsplit."""
    if not should_prefilter(rows):
        return (rows,)
    return KeyScreen.of(rows, keys, repeated_only=True).split(rows)


def split_by_keys(rows: DataFrame, lookup_keys: DataFrame) -> tuple[DataFrame, ...]:
    """Split rows into possible ``lookup_keys`` matches and definite non-matches. Small inputs are returned unsplit."""
    if (
        not should_prefilter(rows)
        or rows.select(*lookup_keys.columns).dtypes != lookup_keys.dtypes
    ):
        return (rows,)
    return KeyScreen.of(lookup_keys, lookup_keys.columns).split(rows)
