"""Normalize codes, keys and flags that are entered manually or formatted inconsistently across source systems."""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MATERIAL_KEY_WIDTH = 18

# Uppercase aliases for true and false.
BOOLEAN_ALIASES = {True: ("YES", "Y", "TRUE", "1"), False: ("NO", "N", "FALSE", "0")}


def upper_code(text: Column) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return F.upper(F.trim(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only spaces. The result is never null."""
    return text.isNull() | (F.trim(text) == "")


def zero_padded(text: Column, width: int = MATERIAL_KEY_WIDTH) -> Column:
    """Trim a key and left-pad it with zeros. Unlike plain ``lpad``, this never truncates longer keys."""
    key = F.trim(text)
    return F.lpad(key, F.greatest(F.length(key), F.lit(width)), "0")


def map_aliases(text: Column, aliases: Mapping[object, Sequence[str]]) -> Column:
    """Map the trimmed, uppercased string to its canonical value, or null if unmatched. Aliases must be uppercase."""
    pairs = [
        F.lit(part)
        for value, variants in aliases.items()
        for alias in variants
        for part in (alias, value)
    ]
    return F.try_element_at(F.create_map(*pairs), upper_code(text))


def parse_flag(text: Column) -> Column:
    """Parse common yes/no strings as booleans, returning null for anything else."""
    return map_aliases(text, BOOLEAN_ALIASES)


def shape_of(text: Column) -> Column:
    """Return a value's format mask, replacing each ASCII digit with 9 and each ASCII letter with A."""
    return F.translate(
        text,
        string.digits + string.ascii_letters,
        "9" * len(string.digits) + "A" * len(string.ascii_letters),
    )


def has_content(text: Column) -> Column:
    """Return whether the string contains a non-whitespace character."""
    return text.rlike(r"\S")
