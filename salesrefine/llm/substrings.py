"""Deduplicate passages across a corpus using Rabin-Karp hashes of sliding word windows.

There is one window per word, so windows are shuffled in packed blocks. Each task hashes a chunk of documents,
deduplicates its windows locally, and partitions the remainder into hash buckets. This limits skew: even a very
common passage reaches its buckets only once per chunk. Each bucket then sends all but the first occurrence of
each window, again in blocks, to its document's shard, where the windows are merged into maximal word intervals.

A window is identified by two independent hashes: one selects the bucket and the other is its 64-bit key within it.
Bucket size stays constant as the corpus grows, so the false positive rate is about 1 in 10**13 windows at any scale.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesrefine.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    split_batches,
    identity,
    rank,
    unpack_row_with_text,
    sanitized_text,
)
from salesrefine.llm.window_blocks import BLOCK_SCHEMA, ShufflePlan, decode_blocks
from salesrefine.llm.words import (
    OTHER_BASE,
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    rolling_hashes,
    mix64,
    find_window_starts,
)

WINDOW_WORDS = 20
# Target bytes of input text per window bucket and per document shard.
BUCKET_TEXT_BYTES = 4 << 20
# Larger chunks produce fuller blocks and resolve more duplicates before the shuffle.
HASHING_CHUNK_BYTES = 4 << 20
# Number of new windows a bucket buffers between deduplication passes.
WINDOWS_PER_FOLD = 1 << 20

_REMOVED_SPANS_SCHEMA = "removed array<struct<start: long, end: long>>"
_DEDUP_RESULT_SCHEMA = (
    f"n_words long, n_removed long, {_REMOVED_SPANS_SCHEMA}, kept_text string"
)


def _flag_first_and_duplicate_windows(
    keys: np.ndarray, places: np.ndarray, *more_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of first window occurrences and the indices of later duplicates.

    ``places`` holds one ``(rank, digest, word offset)`` position per column. A window from a
    duplicate row can tie with the first occurrence, in which case it appears in neither result.
    """
    sort_order = np.argsort(keys)
    adjacent_matches = np.flatnonzero(np.diff(keys[sort_order]) == 0)
    is_first = np.ones(len(keys), bool)
    is_first[sort_order[adjacent_matches]] = is_first[
        sort_order[adjacent_matches + 1]
    ] = False
    candidates = np.flatnonzero(~is_first)
    candidates = candidates[
        np.lexsort(
            [
                *places[::-1, candidates],
                *(key[candidates] for key in (*more_keys, keys)),
            ]
        )
    ]
    is_group_start = np.ones(len(candidates), bool)
    is_group_start[1:] = np.any(
        [np.diff(key[candidates]) != 0 for key in (keys, *more_keys)], axis=0
    )
    is_first[candidates[is_group_start]] = True
    first_in_group = candidates[is_group_start][np.cumsum(is_group_start) - 1]
    return np.flatnonzero(is_first), np.sort(
        candidates[(places[:, candidates] != places[:, first_in_group]).any(axis=0)]
    )


def _assign_shards(document_keys: np.ndarray, route: ShufflePlan) -> np.ndarray:
    """Return the shard ID for each column of a matrix whose first two rows are rank and digest."""
    return route.addresses((document_keys[0] ^ document_keys[1]).view(np.uint64))


def _get_document_keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch[name].to_numpy() for name in DOCUMENT_KEY_COLUMNS])


def _deduplicate_sorted_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a sorted batch by document key to avoid sending identical positions to the same shard."""
    return batch.filter(np.append(True, np.diff(_get_document_keys(batch)).any(axis=0)))


def _build_window_blocks(
    batches: Iterable[pa.RecordBatch], width: int, route: ShufflePlan
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of hashed windows, partitioned by bucket. Blocks without keys contain known duplicates."""
    for chunk in split_batches(
        map(_deduplicate_sorted_rows, filter(len, batches)), HASHING_CHUNK_BYTES
    ):
        words, document_keys = TokenizedTexts(chunk["text"]), _get_document_keys(chunk)
        token_hashes = words.hashes()
        starts = find_window_starts(words.owners, width)
        keys, doc_indices = (
            rolling_hashes(token_hashes, width)[starts],
            words.owners[starts],
        )
        buckets = route.addresses(
            rolling_hashes(mix64(token_hashes), width, OTHER_BASE)[starts]
        )
        places = np.stack(
            [
                *(values[doc_indices] for values in document_keys),
                starts - words.offsets[doc_indices],
            ]
        )
        first_indices, duplicate_indices = _flag_first_and_duplicate_windows(
            keys, places, buckets
        )
        sender_id = int(_assign_shards(document_keys, route)[0])
        yield route.send(
            sender_id,
            buckets[first_indices],
            places[:, first_indices],
            keys[first_indices],
        )
        yield route.send(
            sender_id,
            _assign_shards(places[:, duplicate_indices], route),
            places[:, duplicate_indices],
        )


def _find_duplicates_in_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield the positions of a bucket's duplicate windows. Memory use scales with the number of distinct windows."""
    buffer = [(np.empty(0, np.uint64), np.empty((3, 0), np.int64))]
    n_pending = 0

    def deduplicate_buffer() -> np.ndarray:
        keys, places = map(np.hstack, zip(*buffer))
        first_indices, duplicate_indices = _flag_first_and_duplicate_windows(
            keys, places
        )
        buffer[:] = [(keys[first_indices], places[:, first_indices])]
        return places[:, duplicate_indices]

    for block in decode_blocks(batches):
        if block.keys is None:
            yield block.places
            continue
        buffer.append((block.keys, block.places))
        n_pending += len(block.keys)
        if n_pending >= WINDOWS_PER_FOLD:
            n_pending = 0
            yield deduplicate_buffer()
    yield deduplicate_buffer()


def _merge_intervals(places: np.ndarray, width: int) -> pa.RecordBatch:
    """Merge overlapping or adjacent windows into intervals for each document in ``places``."""
    ranks, digests, starts = places[:, np.lexsort(places[::-1])]
    is_doc_start = np.append(
        True, (ranks[1:] != ranks[:-1]) | (digests[1:] != digests[:-1])
    )
    is_span_start = is_doc_start | np.append(True, np.diff(starts) > width)
    spans = pa.StructArray.from_arrays(
        [starts[is_span_start], starts[np.roll(is_span_start, -1)] + width],
        ["start", "end"],
    )
    removed = to_list_array(
        spans, np.append(np.flatnonzero(is_doc_start[is_span_start]), len(spans))
    )
    return pa.record_batch(
        [ranks[is_doc_start], digests[is_doc_start], removed],
        [*DOCUMENT_KEY_COLUMNS, "removed"],
    )


def _find_removal_intervals(
    texts_df: DataFrame, width: int, route: ShufflePlan
) -> DataFrame:
    """Return ``(rank, digest, removed)`` for each document that contains a duplicate window."""

    def find_duplicates(
        group_key: tuple[pa.Scalar, ...], bucket_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for places in _find_duplicates_in_bucket(bucket_batches):
            yield route.send(
                group_key[0].as_py(), _assign_shards(places, route), places
            )

    def merge_duplicates(
        shard_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Any number of duplicate rows can emit identical positions, so deduplicate periodically to limit memory use.
        buffer, n_pending = [], 0
        for block in decode_blocks(shard_batches):
            buffer.append(block.places)
            if (n_pending := n_pending + block.places.shape[1]) >= WINDOWS_PER_FOLD:
                buffer = [np.unique(np.hstack(buffer), axis=1)]
                n_pending = 0
        yield _merge_intervals(np.hstack(buffer), width)

    # Sort so that chunks, and therefore blocks, are deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
    windows_df = sorted_df.mapInArrow(
        partial(_build_window_blocks, width=width, route=route), BLOCK_SCHEMA
    )
    duplicates_df = route.deliver(windows_df).applyInArrow(
        find_duplicates, BLOCK_SCHEMA
    )
    return route.deliver(duplicates_df).applyInArrow(
        merge_duplicates, f"rank long, digest long, {_REMOVED_SPANS_SCHEMA}"
    )


def _remove_word_intervals(
    texts: pa.Array, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove word intervals from the texts. Whitespace before an interval is kept unless the interval ends the text."""
    output_texts = texts.cast(pa.binary()).to_pylist()
    data = words.data.data
    doc_indices = words.owners[starts]
    for doc_index, offset, count in zip(
        *np.unique(doc_indices, return_index=True, return_counts=True)
    ):
        first_word, end_word = words.offsets[doc_index : doc_index + 2]
        retained_spans = zip(
            [first_word, *ends[offset : offset + count]],
            [*starts[offset : offset + count], end_word],
        )
        byte_offsets = np.append(
            words.starts[first_word:end_word], words.ends[end_word - 1]
        )
        output_texts[doc_index] = b"".join(
            data[byte_offsets[start - first_word] : byte_offsets[end - first_word]]
            for start, end in retained_spans
        ).rstrip()
    return pa.array(output_texts, pa.binary()).cast(pa.string())


def _apply_removals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        words, spans = TokenizedTexts(chunk["text"]), chunk["removed"].flatten()
        n_spans = chunk["removed"].value_lengths().fill_null(0).to_numpy()
        starts, ends = (
            np.repeat(words.offsets[:-1], n_spans) + bound.to_numpy()
            for bound in spans.flatten()
        )
        columns = {
            "row": chunk["row"],
            "n_words": words.counts,
            "n_removed": np.bincount(
                words.owners[starts], ends - starts, len(chunk)
            ).astype(np.int64),
            "removed": to_list_array(spans, lengths_to_offsets(n_spans)),
            "kept_text": _remove_word_intervals(chunk["text"], words, starts, ends),
        }
        yield pa.record_batch(columns)


def _deduplicate_passages(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``row`` with the ``_DEDUP_RESULT_SCHEMA`` columns, blanking ``row.text`` to avoid shuffling it twice."""
    if width < 1:
        raise ValueError("A window needs at least one word.")
    unique_ids_expr = F.count("*") == F.count_distinct("doc_id")
    n_bytes, has_unique_ids = docs.agg(
        F.sum(F.octet_length(sanitized_text())), unique_ids_expr
    ).first()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    route = ShufflePlan(max(2 * n_partitions, (n_bytes or 0) // BUCKET_TEXT_BYTES))

    # When IDs are unique, a constant digest is sufficient and takes no space in packed blocks.
    keys = (
        [rank(), F.lit(0).cast("long").alias("digest")]
        if has_unique_ids
        else identity()
    )
    row_without_text = (
        pack_row()
        .withField("text", F.left(F.col("text").cast("string"), F.lit(0)))
        .alias("row")
    )
    keyed_df = docs.select(row_without_text, *keys, sanitized_text())
    joined_df = keyed_df.join(
        _find_removal_intervals(keyed_df.drop("row"), width, route),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    output_schema = StructType(
        [keyed_df.schema["row"], *StructType.fromDDL(_DEDUP_RESULT_SCHEMA)]
    )
    return joined_df.select("row", "text", "removed").mapInArrow(
        _apply_removals, output_schema
    )


def find_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_words, n_removed, removed, kept_text)`` for every row.

    A word is removed if it lies in a window of ``window_words`` words that also occurs earlier, either in
    a document with a smaller ID or earlier in the same document. ``removed`` lists the maximal intervals
    as zero-based word positions with exclusive ends. Texts with no removals are returned unchanged, and
    null texts become empty strings. Duplicate rows tie, so neither is earlier and both get the same result.
    Different texts with the same ID are ordered by their hash.
    """
    result_df = _deduplicate_passages(docs.select("doc_id", "text"), window_words)
    return result_df.select("row.doc_id", *result_df.columns[1:])


def drop_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words flagged by ``find_repeated_passages``, dropping rows that lose all their words."""
    is_unchanged = F.col("n_removed") == 0
    retained_df = _deduplicate_passages(docs, window_words).filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    original_text = F.when(
        is_unchanged & F.col("row.text").isNotNull(), F.col("kept_text")
    )
    return unpack_row_with_text(
        retained_df.withColumn("row", F.col("row").withField("text", original_text)),
        F.col("kept_text"),
    )
