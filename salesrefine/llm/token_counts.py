"""Compute exact token counts for every prefix of a text using dynamic programming.

A prefix's count is one more than the count of the prefix preceding its last token. Counts are not monotonic:
appending a character can merge two tokens into one. The resulting table turns truncation and token budget queries
into lookups, without encoding texts to token IDs. No shuffle is required.
"""

from array import array
from collections.abc import Iterator, Sequence
from itertools import tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.llm.documents import map_texts
from salesrefine.llm.pieces import TOKENIZING_CHUNK_BYTES, Parts
from salesrefine.llm.vocabulary import Vocabulary
from salesrefine.llm.words import to_list_array, texts_to_buffers


def _compute_piece_deltas(pieces: Parts, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token count delta at each byte of each distinct piece."""
    deltas = array("i")
    offsets = [0]
    counts = [0]
    path_deltas = array("i")
    lengths = vocabulary.lengths
    specials = vocabulary.specials
    texts, (branches, branches_copy) = pieces.distinct.to_numpy(
        zero_copy_only=False
    ), tee(pieces.trie())
    for piece, (depth, _), last_tokens in zip(
        texts, branches, vocabulary.walk(branches_copy)
    ):
        del counts[depth + 1 :], path_deltas[depth:]
        for token_id in last_tokens[depth + 1 :]:
            count = counts[-lengths[token_id]] + 1
            path_deltas.append(count - counts[-1])
            counts.append(count)
        deltas += path_deltas
        if piece in specials:
            deltas[-1] += 1 - counts[-1]
        offsets.append(len(deltas))
    return to_list_array(np.asarray(deltas, np.int32), offsets)


def _find_unstable_prefixes(
    pieces: list[str], vocabulary: Vocabulary
) -> Iterator[tuple[int, int, str]]:
    """Find prefixes that pre-tokenize differently from the full text and must be counted separately.

    These end inside a contraction or special token, or on the last character of a whitespace run.
    Yields ``(start_byte, end_byte, text)`` for each span that must be pre-tokenized again.
    """
    start = 0
    for prev_piece, piece in zip(["", *pieces], pieces):
        if piece in vocabulary.specials or piece in ("'re", "'ve", "'ll"):
            prefixes = [piece[:end] for end in range(1, len(piece))]
        else:
            prefixes = (
                [piece[0]] if prev_piece[-1:].isspace() and piece[0].isspace() else []
            )
        for prefix in prefixes:
            yield start - len(prev_piece.encode()), start + len(
                prefix.encode()
            ), prev_piece + prefix
        start += len(piece.encode())


def _compute_word_deltas(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the prefix token count delta at each byte of each word, including the word's whitespace."""
    word_pieces = list(map(vocabulary.split, words.to_numpy(zero_copy_only=False)))
    unstable_patterns = [
        r"'[rvl]",
        r"[\pZ\pC]{2}",
        *(rf"\Q{special}\E" for special in vocabulary.specials),
    ]
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(words, "|".join(unstable_patterns))
    ).to_pylist()
    unstable_spans = [
        (i, *span)
        for i in candidate_indices
        for span in _find_unstable_prefixes(word_pieces[i], vocabulary)
    ]
    pieces = Parts.of_lists(
        word_pieces + [vocabulary.split(text) for *_, text in unstable_spans]
    )
    deltas = pieces.assemble(_compute_piece_deltas(pieces, vocabulary))

    offsets = deltas.offsets.to_numpy()
    counts = np.concatenate(
        [np.zeros(1, np.int32), np.cumsum(deltas.values.to_numpy(), dtype=np.int32)]
    )
    word_indices, starts, ends = (
        np.array([location for *location, _ in unstable_spans], np.int64)
        .reshape(-1, 3)
        .T
    )
    counts[offsets[word_indices] + ends] = counts[
        offsets[word_indices] + starts
    ] + np.diff(counts[offsets[len(words) :]])
    return to_list_array(np.diff(counts).astype(np.int16), offsets[: len(words) + 1])


def _compute_prefix_counts(
    texts: pa.Array, vocabulary: Vocabulary
) -> Iterator[np.ndarray]:
    """Yield an array per text with the token counts of its first 0, 1, 2, ... characters."""
    words = Parts.spaced_words(texts)
    deltas = words.assemble(
        _compute_word_deltas(words.distinct, vocabulary)
    ).values.to_numpy()
    data, offsets = texts_to_buffers(texts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        counts = np.zeros(end - start + 1, np.int32)
        is_char_boundary = np.ones(end - start + 1, bool)
        np.cumsum(deltas[start:end], out=counts[1:])
        is_char_boundary[:-1] = data[start:end] & 0xC0 != 0x80
        yield counts[is_char_boundary]


def prefix_token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols`` and ``prefix_tokens``, where element i is the token count of the first i characters.

    Persist the result to query it later with ``count_tokens_in_prefix`` and ``max_prefix_length``. Null and
    empty texts produce ``[0]``.
    """
    schema = "prefix_tokens array<int>"
    return map_texts(
        docs,
        lambda texts: [list(_compute_prefix_counts(texts, vocabulary))],
        schema,
        passthrough_cols,
        TOKENIZING_CHUNK_BYTES,
    )


def count_tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of a text truncated to at most ``n_chars`` characters."""
    return F.get(prefix_tokens, F.least(n_chars.cast("int"), F.size(prefix_tokens) - 1))


def max_prefix_length(prefix_tokens: Column, max_tokens: Column) -> Column:
    """Return the length in characters of the longest prefix with at most ``max_tokens`` tokens."""
    return F.array_max(
        F.transform(
            prefix_tokens, lambda count, n_chars: F.when(count <= max_tokens, n_chars)
        )
    )


def check_token_budget(
    docs: DataFrame,
    vocabulary: Vocabulary,
    limit: int,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Check each text against a token limit without storing prefix counts, retaining ``passthrough_cols``.

    ``n_bytes`` and ``n_tokens`` measure the full text, and ``over_limit`` flags texts with more than ``limit``
    tokens. ``fit_chars`` and ``fit_tokens`` give the size of the longest prefix within the limit.
    Null and empty texts produce zeros.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative.")

    def summarize_counts(prefix_counts: np.ndarray) -> tuple[int, int, int]:
        prefix_length = np.flatnonzero(prefix_counts <= limit)[-1]
        return prefix_counts[-1], prefix_length, prefix_counts[prefix_length]

    def compute_metrics(texts: pa.Array) -> list[np.ndarray]:
        n_tokens, fit_chars, fit_tokens = np.array(
            list(map(summarize_counts, _compute_prefix_counts(texts, vocabulary))),
            np.int64,
        ).T
        return [
            np.diff(texts_to_buffers(texts)[1]),
            n_tokens,
            n_tokens > limit,
            fit_chars,
            fit_tokens,
        ]

    schema = "n_bytes long, n_tokens long, over_limit boolean, fit_chars long, fit_tokens long"
    return map_texts(
        docs, compute_metrics, schema, passthrough_cols, TOKENIZING_CHUNK_BYTES
    )
