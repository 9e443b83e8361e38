"""Bronze layer loads. Each returns the stored rows with the expected columns, source file and any rescued data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.jobs.audit import audit_landed_files
from salesrefine.jobs.bronze import load_feed, run_bronze, store_rescued_records
from salesrefine.sinks.lineage import Run
from salesrefine.sources import feeds
from salesrefine.sources.landing import LandingSource
from salesrefine.warehouse import Warehouse


def _load_feed(
    spark: SparkSession, landing: LandingSource, feed: feeds.Feed
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_feed(warehouse, landing, feed, Run())
    return warehouse.raw(feed).read()


def _load_feed_records(
    spark: SparkSession, landing: LandingSource, feed: feeds.Feed, *optional_fields: str
) -> DataFrame:
    """Load a feed. ``optional_fields`` appear only in newer files and are null if no file contains them."""
    df = _load_feed(spark, landing, feed)
    optional_cols = (
        name if name in df.columns else F.lit(None).cast("string").alias(name)
        for name in optional_fields
    )
    return df.select(
        *feed.columns, *optional_cols, *feed.origin_columns, "rescued_data"
    )


def bronze_billing_load(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Load plain or gzipped pipe-delimited billing files, parsing each with its own header."""
    return _load_feed_records(spark, landing, feeds.BILLING)


def bronze_customer_load(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Append the quoted CSV customer extracts."""
    return _load_feed_records(spark, landing, feeds.CUSTOMER)


def bronze_material_load(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Append the quoted CSV material extracts."""
    return _load_feed_records(spark, landing, feeds.MATERIAL)


def bronze_calendar_load(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Append the holiday calendar files, including columns added in newer files."""
    return _load_feed_records(spark, landing, feeds.CALENDAR, "bank_holiday")


def bronze_orders_stream_load(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Stream the JSON Lines order files, ingesting each file once."""
    return _load_feed_records(spark, landing, feeds.ORDERS, "batterypct")


def bronze_distributor_load(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Load the distributor workbooks as raw cell values, preserving row numbers."""
    return _load_feed(spark, landing, feeds.DISTRIBUTOR).select(
        "source_file", "row_num", *feeds.DISTRIBUTOR.columns
    )


def bronze_weather_load(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Append the weather documents with their nested observations."""
    projected_observations = F.transform(
        "observations",
        lambda obs: F.when(
            obs.isNotNull(),
            F.struct(*(obs[name].alias(name) for name in feeds.OBSERVATION_TYPES)),
        ),
    )
    return _load_feed(spark, landing, feeds.WEATHER).select(
        "source_file",
        "stationid",
        "station",
        "retrievedat",
        projected_observations.alias("observations"),
        F.array_size("observations").alias("observation_count"),
        "rescued_data",
    )


def landing_rescued_records(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Store malformed records from all text feeds, with their source file and error reason."""
    warehouse = Warehouse.scratch(spark)
    store_rescued_records(warehouse, landing)
    return warehouse.rescued_records.read()


def bronze_layer_run(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Load all seven feeds and summarise their tables. Use ``run_bronze`` for named schemas and checks."""
    return run_bronze(Warehouse.scratch(spark), landing)


def landing_file_audit(spark: SparkSession, landing: LandingSource) -> DataFrame:
    """Load all feeds and report each landed file's raw row count, or the reason no rows were loaded."""
    warehouse = Warehouse.scratch(spark)
    run_bronze(warehouse, landing)
    audit_landed_files(warehouse, landing)
    return warehouse.file_audit.read()
