"""Near-duplicate detection using SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints are deduplicated first. Two fingerprints within Hamming distance d match on at least one of any d + 1
disjoint sets of bits, so distinct fingerprints are grouped by masked bit pattern, and groups that are too large
for a task are split recursively in the same way. No matching pair is lost. Each task searches its groups with
``gray_index`` and emits only a spanning forest of the edges, from which Spark computes the connected components.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salesrefine.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    identity,
    map_texts,
)
from salesrefine.llm.gray_index import find_hamming_pairs, find_component_roots
from salesrefine.llm.words import TokenizedTexts, to_list_array, lengths_to_offsets
from salesrefine.operators.components import connected_components
from salesrefine.operators.joins import join_dimension
from salesrefine.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# A group with more distinct fingerprints than this is split before it is searched.
MAX_GROUP_SIZE = 1 << 15

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and text index. A text shorter than ``shingle_words`` forms a single shingle."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_idx = np.arange(len(words.owners))
    text_start = words.offsets[words.owners]
    text_end = words.offsets[words.owners + 1]
    shingle_starts = np.flatnonzero(
        (word_idx + shingle_words <= text_end) | (word_idx == text_start)
    )
    joined_words = pc.binary_join(
        to_list_array(words.strings().cast(pa.binary()), [0, len(word_idx)]), b" "
    )[0].as_py()
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
    starts = byte_offsets[shingle_starts]
    ends = (
        byte_offsets[
            np.minimum(shingle_starts + shingle_words, text_end[shingle_starts])
        ]
        - 1
    )
    hashes = (
        xxh64_intdigest(joined_words[start:end], SEED)
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return (
        np.fromiter(hashes, np.uint64, len(shingle_starts)),
        words.owners[shingle_starts],
    )


def _compute_simhash(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    hashes, text_indices = _hash_shingles(texts, shingle_words)
    bin_offsets = text_indices.astype(np.int64) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return [np.packbits(majority_bits, axis=1).view(np.int64).ravel()]


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    passthrough_columns: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_columns`` and the 64-bit SimHash ``fingerprint`` as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, after
    ASCII lowercasing. A text with no words has fingerprint zero.
    """
    return map_texts(
        docs,
        partial(_compute_simhash, shingle_words=shingle_words),
        "fingerprint long",
        passthrough_columns,
    )


def _with_gray_rank(df: DataFrame) -> DataFrame:
    """Add each fingerprint's rank in Gray code order: bit i is the parity of bits i and above."""
    df = df.withColumn("gray_rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "gray_rank",
            F.col("gray_rank").bitwiseXOR(F.shiftrightunsigned("gray_rank", shift)),
        )
    return df


def _round_robin_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits round-robin across an array of ``n_masks`` masks."""
    set_bits = F.filter(
        F.expr("transform(sequence(0, 63), at -> shiftleft(1L, at))"),
        lambda b: b.bitwiseAND(bits) != 0,
    )

    def build_mask(mask_idx: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_idx)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_masks - 1)), build_mask)


def _split_into_subgroups(members: DataFrame) -> DataFrame:
    """Assign each member to one subgroup per mask, keyed by its masked fingerprint."""
    masked = members.withColumn("mask", F.explode("masks"))
    group = F.xxhash64("group", "mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return masked.select(group.alias("group"), "fingerprint")


def _build_candidate_groups(
    distinct_fingerprints: DataFrame, max_distance: int, group_size: int
) -> DataFrame:
    """Return ``(group, fingerprint)`` rows where near duplicates share a group and no group exceeds ``group_size``.

    Each split fixes a fraction of the bits that still vary, so the number of splits is bounded for any input.
    """
    n_masks = max_distance + 1
    masks = np.array(
        [sum(1 << bit for bit in range(i, 64, n_masks)) for i in range(n_masks)],
        np.uint64,
    )
    members = _split_into_subgroups(
        distinct_fingerprints.withColumns(
            {"group": F.lit(0), "masks": F.lit(masks.view(np.int64))}
        )
    )
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    final_groups = []
    while True:
        sizes = (
            members.groupBy("group")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter(F.col("size") > group_size)
        )
        oversized = materialize(
            sizes.select(
                "group", _round_robin_masks(F.col("varying"), n_masks).alias("masks")
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, final_groups, members)
        members_with_masks = materialize(
            join_dimension(members, oversized, "group", spread_by=["fingerprint"])
        )
        final_groups.append(
            members_with_masks.filter(F.col("masks").isNull()).select(
                "group", "fingerprint"
            )
        )
        members = _split_into_subgroups(members_with_masks)


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert sorted batches to (group, fingerprint) matrices, keeping each group within a single matrix."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [pending, [batch["group"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _find_spanning_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for groups, members in _rebatch_by_group(batches):
        roots = members[
            find_component_roots(
                len(members),
                find_hamming_pairs(members.view(np.uint64), groups, max_distance),
            )
        ]
        yield pa.record_batch(
            {"fingerprint": members[members != roots], "root": roots[members != roots]}
        )


def cluster_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, group_size: int = MAX_GROUP_SIZE
) -> DataFrame:
    """Add ``cluster``: the minimum fingerprint reachable from ``fingerprint`` in steps of at most ``max_distance`` bits.

    ``df`` is read several times. ``group_size`` limits the size of a task's index and does not affect the result.
    """
    if max_distance < 0 or group_size < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and group_size must be at least 2 ** max_distance."
        )
    groups = _with_gray_rank(
        _build_candidate_groups(
            df.select("fingerprint").distinct(), max_distance, group_size
        )
    )
    sorted_groups = groups.repartition("group").sortWithinPartitions(
        "group", "gray_rank"
    )
    edges = sorted_groups.mapInArrow(
        partial(_find_spanning_edges, max_distance=max_distance),
        "fingerprint long, root long",
    )
    clusters = connected_components(edges).toDF("fingerprint", "cluster")
    clustered = join_dimension(df, clusters, "fingerprint", spread_by=df.columns)
    return clustered.withColumn("cluster", F.coalesce("cluster", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for every row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits; this also
    applies to null texts and texts with no words. ``component_id`` is the component's minimum id, and
    is null only if all of its ids are null. Duplicate rows all count towards ``component_size``.
    """
    clustered = materialize(
        cluster_fingerprints(
            materialize(compute_fingerprints(docs, shingle_words)), max_distance
        )
    )
    components = clustered.groupBy("cluster").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("size")
    )
    duplicate_components = materialize(components.filter(F.col("size") > 1))
    return join_dimension(
        clustered, duplicate_components, "cluster", spread_by=["doc_id"]
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("least", "doc_id").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the minimum id.

    Ties, including duplicate rows, are broken by content, never by input order.
    """
    clustered = cluster_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words, identity())), max_distance
    )
    canonical_keys = (
        clustered.groupBy("cluster")
        .agg(F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first"))
        .select("first.*")
    )
    tiebreak_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
        F.to_json(F.col("row").withField("text", F.lit("")))
    )
    ranked = docs.select(pack_row(), *identity()).withColumn(
        "copy", F.row_number().over(tiebreak_window)
    )
    return (
        ranked.filter(F.col("copy") == 1)
        .join(canonical_keys, DOCUMENT_KEY_COLUMNS)
        .select("row.*")
    )
