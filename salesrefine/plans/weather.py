"""Flatten monthly weather documents into one observation per station and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.dates import ISO_DATE, parse_date
from salesrefine.operators.dedup import keep_latest

OBSERVATION_KEY = ("stationid", "obs_date")
VERSION_COLUMNS = ("retrievedat", "ingest_timestamp", "place")
READING_COLUMNS = ("temp_max_c", "temp_min_c", "rain_mm", "humidity_pct")
# Value that stations report for a missing reading.
MISSING_READING_SENTINEL = -999


def _clean_reading(name: str) -> Column:
    value = F.col("observation")[name]
    return F.when((value != MISSING_READING_SENTINEL) & ~F.isnan(value), value).alias(
        name
    )


def daily_observations(raw: DataFrame) -> DataFrame:
    """Return the most recently retrieved observation per station and day. Within a document, keep the last entry."""
    exploded = raw.select(
        "*", F.posexplode("observations").alias("place", "observation")
    ).select(
        "stationid",
        parse_date(F.col("observation.obs_date"), [ISO_DATE]).alias("obs_date"),
        F.trim("station").alias("station"),
        *map(_clean_reading, READING_COLUMNS),
        *VERSION_COLUMNS,
    )
    return keep_latest(
        exploded.dropna(subset=OBSERVATION_KEY), OBSERVATION_KEY, VERSION_COLUMNS
    ).drop(*VERSION_COLUMNS)
