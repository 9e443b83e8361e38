"""Inspect landing zone files before ingestion."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.sources.delimited import parse_header
from salesrefine.sources.feeds import DELIMITED_FEEDS
from salesrefine.sources.landing import LandingSource, open_landing


def landing_inventory(spark: SparkSession, source: LandingSource) -> DataFrame:
    """Report file count, total bytes and empty file count for each folder that directly contains files."""
    folder = F.regexp_extract("source_file", "(?s)^(.*)/", 1).alias("folder")
    return (
        open_landing(spark, source)
        .files()
        .sizes()
        .select(folder, "size")
        .groupBy("folder")
        .agg(
            F.substring_index("folder", "/", 1).alias("feed"),
            F.count("*").alias("files"),
            F.sum("size").alias("total_bytes"),
            F.count_if(F.col("size") == 0).alias("empty_files"),
        )
    )


def landing_header_drift(spark: SparkSession, source: LandingSource) -> DataFrame:
    """Report schema drift in the delimited feeds: each distinct header with its missing and extra fields."""
    feed_conditions = [(F.col("feed") == feed.name, feed) for feed in DELIMITED_FEEDS]
    actual = F.coalesce(
        *(
            F.when(cond, parse_header(F.col("header"), feed.separator))
            for cond, feed in feed_conditions
        )
    )
    expected = F.coalesce(
        *(F.when(cond, F.lit(list(feed.fields))) for cond, feed in feed_conditions)
    )
    differences = {
        "missing_fields": ("expected", "sent"),
        "extra_fields": ("sent", "expected"),
    }
    landing = open_landing(spark, source)
    feed_name = F.coalesce(
        *(F.when(landing.holds(feed), feed.name) for feed in DELIMITED_FEEDS)
    )
    return (
        landing.files()
        .where(reduce(or_, map(landing.holds, DELIMITED_FEEDS)))
        .blocks(with_body=False)
        .withColumn("feed", feed_name)
        .groupBy("feed", "header")
        .agg(F.count("*").alias("files"), F.min("source_file").alias("first_file"))
        .withColumns({"sent": actual, "expected": expected})
        .withColumns(
            {
                name: F.array_join(F.sort_array(F.array_except(*pair)), "|")
                for name, pair in differences.items()
            }
        )
        .drop("sent", "expected")
    )
