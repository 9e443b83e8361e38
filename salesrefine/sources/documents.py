"""Parse the JSON feeds: orders (one object per line) and weather (one object per file).

Unexpected keys are stored in the ``extra_fields`` map. Input that is not a single valid JSON object
produces a row of nulls, with the original text in ``rescued_data``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import pushdown_barrier, alias_columns
from salesrefine.functions.records import json_fields
from salesrefine.functions.text import has_content
from salesrefine.sources.feeds import OBSERVATION_TYPES, ORDERS, WEATHER
from salesrefine.sources.lines import decode_text


def _extra_fields(record: Column, expected_keys: Iterable[str]) -> Column:
    extras = F.map_filter(record, lambda key, _: ~key.isin(list(expected_keys)))
    return F.when(F.size(extras) > 0, extras).alias("extra_fields")


def _rescue_columns(record: Column, text: Column) -> list[Column]:
    is_malformed = record.isNull()
    return alias_columns(
        {
            "rescued_data": F.when(is_malformed, text),
            "rescue_reason": F.when(is_malformed, "BAD_JSON"),
        }
    )


def parse_orders(lines_df: DataFrame) -> DataFrame:
    """Parse JSON lines into raw order rows with one string column per expected key. Keys are case-insensitive.

    ``sent_keys`` maps each key in the line to whether its value is non-null, which distinguishes an explicit
    JSON null from a missing key.
    """
    line, record = F.col("line"), F.col("record")
    return lines_df.withColumn(
        "record", pushdown_barrier(json_fields(line, lower_keys=True))
    ).select(
        *(record[name].alias(column) for name, column in ORDERS.fields.items()),
        _extra_fields(record, ORDERS.fields),
        F.transform_values(record, lambda _, value: value.isNotNull()).alias(
            "sent_keys"
        ),
        "ingest_date",
        "source_file",
        *_rescue_columns(record, line),
    )


def _cast_observation(observation: Column) -> Column:
    def cast_field(name: str, data_type: str) -> Column:
        text = (
            F.regexp_replace(observation[name], r"\.0$", "")
            if data_type == "bigint"
            else observation[name]
        )
        return text.try_cast(data_type).alias(name)

    typed_fields = (
        cast_field(name, data_type) for name, data_type in OBSERVATION_TYPES.items()
    )
    return F.when(
        observation.isNotNull(),
        F.struct(*typed_fields, _extra_fields(observation, OBSERVATION_TYPES)),
    )


def parse_weather(files_df: DataFrame) -> DataFrame:
    """Parse each non-blank file into a raw row. Known readings are cast separately, so only invalid ones become null."""
    text, record = F.col("text"), F.col("record")
    columns = {column: record[name] for name, column in WEATHER.fields.items()}
    elements = F.from_json(columns["observations"], "array<string>")
    observations = F.transform(
        elements, lambda element: F.from_json(element, "map<string,string>")
    )
    columns["observations"] = F.transform(observations, _cast_observation)
    return (
        files_df.select("source_file", decode_text(F.col("content")).alias("text"))
        .filter(has_content(text))
        .withColumn("record", pushdown_barrier(json_fields(text)))
        .select(
            *alias_columns(columns),
            _extra_fields(record, WEATHER.fields),
            "source_file",
            *_rescue_columns(record, text),
        )
    )
