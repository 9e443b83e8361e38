"""Split texts into pieces, build a trie of the distinct pieces, and map per-piece results back to the texts."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesrefine.llm.words import (
    to_list_array,
    strings_from_buffers,
    is_space,
    lengths_to_offsets,
    texts_to_buffers,
)

# Tokenization uses larger chunks than other operators, because each distinct piece is processed once per chunk.
TOKENIZING_CHUNK_BYTES = 8 << 20
# Maximum common prefix length to search for. Deeper branches are recomputed, with the same result.
MAX_SHARED_DEPTH = 256

_IS_WHITESPACE_END_BYTE = np.zeros(256, bool)
_IS_WHITESPACE_END_BYTE[
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
] = True


class Parts:
    """Texts split into dictionary-encoded pieces, so that only the ``distinct`` pieces need processing.

    Text i consists of the pieces from ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    def __init__(self, pieces: pa.Array, offsets: np.ndarray):
        encoded = pieces.dictionary_encode()
        order = pc.array_sort_indices(encoded.dictionary).to_numpy()
        self.distinct = encoded.dictionary.take(order)
        self._codes = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
        self._offsets = offsets

    @classmethod
    def of_lists(cls, piece_lists: Sequence[Sequence[str]]) -> "Parts":
        """Build an instance from one list of pieces per text."""
        pieces = pa.array(list(chain.from_iterable(piece_lists)), pa.large_string())
        return cls(pieces, lengths_to_offsets(list(map(len, piece_lists))))

    @classmethod
    def spaced_words(cls, texts: pa.Array) -> "Parts":
        """Split texts into words with their leading whitespace. Tokenizer pieces never cross these boundaries."""
        data, text_offsets = texts_to_buffers(texts)
        spaces = np.flatnonzero(is_space(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[~_IS_WHITESPACE_END_BYTE[data[spaces - 1]]]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            strings_from_buffers(data, boundaries),
            np.searchsorted(boundaries, text_offsets),
        )

    def trie(self) -> Iterator[tuple[int, bytes]]:
        """Return the trie of distinct pieces as one (common prefix length, suffix bytes) pair per piece.

        Pieces are inserted in sorted order, which matches a depth-first traversal.
        """
        data, offsets = texts_to_buffers(self.distinct)
        starts, lengths = offsets[:-1], np.diff(offsets)
        prefix_lengths = np.zeros(len(starts), np.int64)
        matching = np.arange(1, len(starts))
        for depth in range(MAX_SHARED_DEPTH):
            matching = matching[
                np.minimum(lengths[matching], lengths[matching - 1]) > depth
            ]
            matching = matching[
                data[starts[matching] + depth] == data[starts[matching - 1] + depth]
            ]
            prefix_lengths[matching] += 1
        suffix_slices = map(
            slice, (starts + prefix_lengths).tolist(), offsets[1:].tolist()
        )
        return zip(
            prefix_lengths.tolist(), map(data.tobytes().__getitem__, suffix_slices)
        )

    def assemble(self, results: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-piece results for each text. ``results`` has one list per distinct piece."""
        piece_results = results.take(self._codes)
        return to_list_array(
            piece_results.values, piece_results.offsets.to_numpy()[self._offsets]
        )
