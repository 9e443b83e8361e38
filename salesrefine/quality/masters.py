"""Data quality profiles for the customer master, calendar, distributor and weather feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.operators.dedup import count_rows, find_duplicate_rows
from salesrefine.operators.profiling import value_counts
from salesrefine.plans.customers import DELETION_FLAG, lookup_region, standard_region
from salesrefine.plans.distributors import sheet_headers
from salesrefine.plans.holidays import FLAG_FIELDS
from salesrefine.sources.feeds import CALENDAR, CUSTOMER, DISTRIBUTOR, WEATHER


def customer_master_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count total, deleted and active rows and distinct customers in the raw customer master."""
    is_deleted = F.col("loevm").eqNullSafe(DELETION_FLAG)
    raw_df = open_sales_data(spark, source).raw(CUSTOMER)
    return raw_df.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("kunnr").alias("distinct_customers"),
        F.count_if(is_deleted).alias("deleted_customers"),
        F.count_if(~is_deleted).alias("active_customers"),
    )


def customer_duplicate_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw customer master rows with a duplicated customer ID."""
    customers_df = (
        open_sales_data(spark, source)
        .raw(CUSTOMER)
        .select("kunnr", "name1", "erdat", "loevm")
    )
    # Exact duplicates differ only by scan position, which is stable across task retries.
    return find_duplicate_rows(
        customers_df, "kunnr", spread_by=[F.monotonically_increasing_id()]
    )


def customer_region_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count active customer rows per raw region value and show its standardised region."""
    active_df = (
        open_sales_data(spark, source)
        .raw(CUSTOMER)
        .filter(~F.col("loevm").eqNullSafe(DELETION_FLAG))
    )
    raw_region = F.col("regio")
    return count_rows(active_df, ["regio"], "row_count").withColumns(
        {
            "standard_region": standard_region(raw_region),
            "is_mapped": lookup_region(raw_region).isNotNull(),
        }
    )


def calendar_flag_value_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return value counts for the three yes/no flag columns in the raw calendar."""
    return value_counts(
        open_sales_data(spark, source).raw(CALENDAR), list(FLAG_FIELDS.values())
    )


def calendar_day_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count dry days, Poya (full-moon) days and total rows in the date dimension."""

    def count_flagged_days(flag_col: str, alias: str) -> Column:
        return F.sum(F.when(F.col(flag_col), 1).otherwise(0)).alias(alias)

    dates_df = open_sales_data(spark, source).dates
    return dates_df.agg(
        count_flagged_days("is_dry_day", "dry_day_count"),
        count_flagged_days("is_poya_day", "poya_day_count"),
        F.count("*").alias("total_days"),
    )


def dry_days_not_poya(spark: SparkSession, source: Source) -> DataFrame:
    """Return dry days (liquor sales banned) that are not Poya holidays."""
    return open_sales_data(spark, source).dates.filter(
        F.col("is_dry_day") & ~F.col("is_poya_day")
    )


def distributor_sheet_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each workbook's header row, to verify that columns are in the expected positions."""
    return sheet_headers(open_sales_data(spark, source).raw(DISTRIBUTOR))


def distributor_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise fleet size, service levels and contract dates across the distributor dimension."""
    service_level = F.col("service_level_pct")
    return open_sales_data(spark, source).distributors.agg(
        F.count("*").alias("total_distributors"),
        F.count_distinct("region").alias("unique_regions"),
        F.sum("fleet_size").alias("total_fleet_size"),
        F.try_divide(F.sum(service_level), F.count(service_level))
        .cast("decimal(5,4)")
        .alias("avg_service_level"),
        F.min(service_level).alias("min_service_level"),
        F.max(service_level).alias("max_service_level"),
        F.min("contract_signed_date").alias("earliest_contract"),
        F.max("contract_signed_date").alias("latest_contract"),
    )


def weather_ingest_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count documents, stations, nested daily observations and batches in the raw weather table."""
    raw_df = open_sales_data(spark, source).raw(WEATHER)
    return raw_df.agg(
        F.count("*").alias("monthly_records"),
        F.count_distinct("stationid").alias("distinct_stations"),
        F.sum(F.array_size("observations.obs_date")).alias("total_daily_observations"),
        F.count_distinct("batch_id").alias("batch_count"),
    )
