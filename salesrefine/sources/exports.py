"""Batch and streaming readers for raw tables that were loaded externally and exported as Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from salesrefine.paths import absolute_path, escape_glob
from salesrefine.sources.feeds import Feed

StreamOptions = Mapping[str, str] | None


def stream_reader(
    spark: SparkSession, options: StreamOptions = None
) -> DataStreamReader:
    """Return a file stream reader. Set ``maxBytesPerTrigger`` in ``options`` to control the micro-batch size.

    Increases ``maxFileAge``: by default Spark skips files a week older than the newest, which can miss late arrivals.
    """
    return spark.readStream.option("maxFileAge", "36500d").options(**(options or {}))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, options: StreamOptions = None
) -> DataFrame:
    """Stream a Parquet folder or file. Uses a glob because the file source does not accept a single file directly."""
    parent, _, name = escape_glob(absolute_path(path)).rpartition("/")
    return stream_reader(spark, options).schema(schema).parquet(f"{parent}/{{{name}}}")


def read_export(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's raw table from the export folder."""
    return spark.read.schema(feed.raw_schema).parquet(
        escape_glob(feed.export_path(folder))
    )


def stream_export(
    spark: SparkSession, folder: str, feed: Feed, options: StreamOptions = None
) -> DataFrame:
    """Stream a feed's raw table from the export folder, picking up new files as they arrive."""
    return stream_parquet(spark, feed.export_path(folder), feed.raw_schema, options)
