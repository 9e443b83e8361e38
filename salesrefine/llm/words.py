"""Vectorized word tokenization and hashing for arrays of texts. Runs on executors."""

import numpy as np
import pyarrow as pa
import xxhash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Odd multipliers with well-mixed bits, for polynomial hashes modulo 2**64.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective, non-linear bit mixer to 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(OTHER_BASE)
    return values ^ (values >> np.uint64(29))


def rolling_hashes(tokens: np.ndarray, width: int, base: int = BASE) -> np.ndarray:
    """Compute the Rabin-Karp hash of every window of ``width`` tokens, in time independent of the width.

    The hash is a polynomial in ``base``. Scaling token i by the modular inverse of ``base**i`` makes each window
    a difference of two prefix sums, and one multiplication then makes the hash position-independent.
    """

    def compute_powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(tokens), factor, np.uint64))

    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(tokens * compute_powers(pow(base, -1, 2**64))),
        ]
    )
    return (prefix_sums[width:] - prefix_sums[:-width]) * compute_powers(base)[
        width - 1 :
    ]


def find_window_starts(text_ids: np.ndarray, width: int) -> np.ndarray:
    """Return start indices of ``width``-token windows within a single text. ``text_ids`` maps tokens to texts."""
    end_text_ids = text_ids[width - 1 :]
    return np.flatnonzero(text_ids[: len(end_text_ids)] == end_text_ids)


class TokenizedTexts:
    """A batch of texts split into words. Word i is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``.

    Text t has ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = texts_to_buffers(texts)
        self._in_word = ~is_space(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)

    def strings(self) -> pa.Array:
        """Return all words in order as an Arrow string array."""
        return strings_from_buffers(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's dictionary index."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        distinct_words, codes = self.distinct()
        return hash_strings(distinct_words)[codes]
