"""Parse delimited lines and JSON strings into fields using native Spark expressions.

Spark's CSV reader applies one header to all files and cannot distinguish missing fields from empty ones,
and its JSON reader ignores trailing text after the first value. The bronze layer must detect both cases.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Matches a field's double-quoted prefix, or the rest of the line if the closing quote is missing.
_QUOTED_PART = r'"([^"]*+(?:""[^"]*+)*+)"?'
# Captures everything since the previous number (including complete string literals), then the next number.
_UP_TO_NEXT_JSON_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
)
# Matches numbers in the JSON parser's output that may have been normalized.
_NORMALIZED_NUMBER_PATTERN = r'^(?:0|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity")\z'


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _unquote(field: Column) -> Column:
    pattern = f"(?s)^{_QUOTED_PART}(.*)"
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def split_fields(line: Column, separator: str) -> Column:
    """Split a delimited line into an array of strings.

    Inside a double-quoted field, separators are literal and a doubled quote is an escaped quote.
    Lines without quotes use a plain split.
    """
    escaped_sep = re.escape(separator)
    field_pattern = f"{escaped_sep}((?:{_QUOTED_PART})?[^{escaped_sep}]*+)"
    fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(field_pattern), 1),
        _unquote,
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, escaped_sep))


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless it is exactly one well-formed JSON value.

    The input is wrapped in an object that ends with its checksum, which the parser only reaches after consuming it all.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit('],"seal":'),
        checksum.cast("string"),
        F.lit("}"),
    )

    def extract_single_item(parsed: Column) -> Column:
        is_valid = (
            parsed["corrupt"].isNull()
            & (parsed["seal"] == checksum)
            & (F.size(parsed["items"]) == 1)
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    return _let(
        F.from_json(
            wrapped,
            f"items array<{data_type}>, seal long, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_single_item,
    )


def _preserve_number_literals(text: Column, values: Column) -> Column:
    """Restore number literals that the parser normalized (1.50 to 1.5) by re-parsing with the numbers quoted."""
    quoted = F.from_json(
        F.regexp_replace(text, _UP_TO_NEXT_JSON_NUMBER, '$1"$2"'), "map<string,string>"
    )
    restored = F.zip_with(
        values,
        F.map_values(quoted),
        lambda value, original: F.when(
            value.rlike(_NORMALIZED_NUMBER_PATTERN), original
        ).otherwise(value),
    )
    return F.when(
        F.exists(values, lambda value: value.rlike(_NORMALIZED_NUMBER_PATTERN)),
        restored,
    ).otherwise(values)


def _to_map(keys: Column, values: Column) -> Column:
    """Build a map, keeping the last non-null value for duplicate keys."""
    unique_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        matches = F.filter(
            values, lambda value, index: (keys[index] == key) & value.isNotNull()
        )
        return F.try_element_at(matches, F.lit(-1))

    return F.map_from_arrays(
        unique_keys,
        F.when(F.size(unique_keys) == F.size(keys), values).otherwise(
            F.transform(unique_keys, get_last_value)
        ),
    )


def json_fields(text: Column, lower_keys: bool = False) -> Column:
    """Parse a JSON object's top-level fields into a string map, or null unless the input is exactly one valid object.

    Strings are unescaped, numbers and booleans keep their original text, and nested values remain JSON.
    """

    def build_field_map(record: Column) -> Column:
        keys = (
            F.transform(F.map_keys(record), F.lower)
            if lower_keys
            else F.map_keys(record)
        )
        entries = F.struct(
            keys.alias("names"),
            _preserve_number_literals(text, F.map_values(record)).alias("texts"),
        )
        return F.when(
            record.isNotNull(),
            _let(entries, lambda bound: _to_map(bound["names"], bound["texts"])),
        )

    return _let(parse_strict_json(text, "map<string,string>"), build_field_map)
