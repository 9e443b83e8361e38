"""Convert texts to templates by replacing numbers, names and units with typed placeholders. Runs on executors."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesrefine.llm.words import (
    TokenizedTexts,
    to_list_array,
    hash_strings,
    lengths_to_offsets,
    rolling_hashes,
    mix64,
    find_window_starts,
)

LITERAL, NUMBER, UNIT, NAME = range(4)
# Minimum literal words per window; with fewer, it would match any numeric table or list of names. A window that
# covers a whole item counts as a match on its own, so it needs a higher threshold.
MIN_LITERALS, MIN_LITERALS_ALONE = 2, 4

# Stripped from both ends of each word.
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—€£¥°。，、！？"
# Digits and separators, optionally followed by an ordinal suffix or a short unit.
NUMERAL = r"^\pN[\pN.,:/-]*\pL{0,3}$"
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency and ratio. COUNTABLE_UNITS also match with a plural "s".
COUNTABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ounce pound
    ton tonne milliliter millilitre liter litre cup pint gallon second minute hour day week month year cent dollar
    euro rupee degree
""".split()
OTHER_UNITS = "mm cm km inch inches foot feet ft mg kg oz lb lbs ml sec min hr mph kph usd eur yen percent".split()
UNITS = [*COUNTABLE_UNITS, *(f"{unit}s" for unit in COUNTABLE_UNITS), *OTHER_UNITS]
# Pronouns change when a name is substituted, so they are all normalized to one token.
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)
# Words that are capitalized because they start a sentence or question. Other capitalized words are treated as names.
SENTENCE_STARTERS = """
    a after an and are as at before but by calculate can compute did do does each every find for from given how i
    if in is it its let of on so solve suppose that the then there these this to was we what when where which while
    who why with you
""".split()


class Windows(NamedTuple):
    """Sliding windows of ``width`` tokens, each with its start index in ``TemplateTokens`` and its hash key."""

    width: int
    starts: np.ndarray
    keys: np.ndarray

    def where(self, mask: np.ndarray) -> "Windows":
        """Return the windows selected by ``mask``."""
        return Windows(self.width, self.starts[mask], self.keys[mask])


class TemplateTokens:
    """Flattened tokens for a batch of texts. Token i has a kind, a value and a word range in text ``owners[i]``."""

    def __init__(self, kinds, values, owners, first_words, end_words):
        self.kinds = kinds
        self.values = values
        self.owners = owners
        self.first_words = first_words
        self.end_words = end_words
        placeholders = hash_strings(pa.array(["", "<number>", "<unit>", "<name>"]))
        self._symbols = np.where(kinds == LITERAL, values, placeholders[kinds])
        self._literals_before = lengths_to_offsets(kinds == LITERAL)

    def windows(self, width: int, min_literals: int = MIN_LITERALS) -> Windows:
        """Return all windows that lie within a single text and have at least ``min_literals`` literal words."""
        starts = find_window_starts(self.owners, width)
        starts = starts[
            (
                self._literals_before[width:] - self._literals_before[:-width]
                >= min_literals
            )[starts]
        ]
        return Windows(
            width, starts, mix64(rolling_hashes(self._symbols, width)[starts])
        )

    def shapes(self, n_texts: int) -> np.ndarray:
        """Return a fingerprint per text that captures its template and which of its slots have equal values."""
        positions = (
            np.arange(len(self.owners)) - np.searchsorted(self.owners, self.owners)
        ).astype(np.uint64)
        text_value_pairs = np.column_stack([self.owners.astype(np.uint64), self.values])
        _, first_indices, inverse = np.unique(
            text_value_pairs, axis=0, return_index=True, return_inverse=True
        )
        fingerprints = np.zeros(n_texts, np.uint64)
        token_hashes = mix64(self._symbols + positions[first_indices[inverse.ravel()]])
        np.add.at(fingerprints, self.owners, mix64(token_hashes + positions))
        return fingerprints.view(np.int64)

    def describe(self, windows: Windows) -> dict[str, np.ndarray | pa.Array]:
        """Return columns with each window's key, token position and word range in its text, and slot values."""
        starts = windows.starts
        token_indices = starts[:, None] + np.arange(windows.width)
        is_slot = self.kinds[token_indices] != LITERAL
        return {
            "key": windows.keys.view(np.int64),
            "position": starts - np.searchsorted(self.owners, self.owners[starts]),
            "first_word": self.first_words[starts],
            "end_word": self.end_words[starts + windows.width - 1],
            "slots": to_list_array(
                self.values[token_indices[is_slot]].view(np.int64),
                lengths_to_offsets(is_slot.sum(axis=1)),
            ),
        }


def _classify_words(words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each word's kind, normalized hash, and flags for non-empty content and trailing punctuation."""
    right_trimmed = pc.utf8_rtrim(words, PUNCTUATION)
    trimmed = pc.utf8_ltrim(right_trimmed, PUNCTUATION)
    lowercased = pc.utf8_lower(trimmed)

    def to_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    def is_in(word_list: list[str]) -> np.ndarray:
        return to_mask(pc.is_in(lowercased, pa.array(word_list, lowercased.type)))

    kind_masks = {
        NUMBER: to_mask(pc.match_substring_regex(lowercased, NUMERAL))
        | is_in(NUMBER_WORDS),
        UNIT: is_in(UNITS),
        NAME: to_mask(pc.utf8_is_title(pc.utf8_slice_codeunits(trimmed, 0, 2)))
        & ~is_in(SENTENCE_STARTERS + PRONOUNS),
    }
    kinds = np.select(list(kind_masks.values()), list(kind_masks), LITERAL).astype(
        np.uint8
    )
    values = np.where(
        is_in(PRONOUNS), hash_strings(pa.array(PRONOUNS[:1])), hash_strings(lowercased)
    )
    return (
        kinds,
        values,
        to_mask(pc.not_equal(trimmed, "")),
        to_mask(pc.not_equal(right_trimmed, words)),
    )


def tokenize_templates(texts: pa.Array) -> Iterator[TemplateTokens]:
    """Yield two tokenizations of the texts: first with placeholder slots, then with every word as a literal.

    A slot covers consecutive words of the same kind with no punctuation between them, such as a first and last
    name, and takes the value of the last word. The literal tokenization catches matches that placeholders miss:
    copies that differ in case or punctuation, and passages that consist almost entirely of slots.
    """
    words = TokenizedTexts(texts)
    distinct_words, codes = words.distinct()
    kinds, values, has_content, has_trailing_punct = _classify_words(distinct_words)
    word_indices = np.flatnonzero(has_content[codes])
    codes = codes[word_indices]
    text_ids = words.owners[word_indices]
    kinds = kinds[codes]
    values = values[codes]
    positions = word_indices - words.offsets[text_ids]

    is_token_end = (kinds == LITERAL) | has_trailing_punct[codes]
    is_token_end[:-1] |= (kinds[1:] != kinds[:-1]) | (text_ids[1:] != text_ids[:-1])
    is_token_end[-1:] = True
    first_idx = np.flatnonzero(np.roll(is_token_end, 1))
    last_idx = np.flatnonzero(is_token_end)
    yield TemplateTokens(
        kinds[last_idx],
        values[last_idx],
        text_ids[last_idx],
        positions[first_idx],
        positions[last_idx] + 1,
    )
    yield TemplateTokens(
        np.full_like(kinds, LITERAL), values, text_ids, positions, positions + 1
    )
