"""Sales by region, brand, outlet, distributor and town.

Master data contains duplicates, so each dimension is deduplicated on its join key before joining to billing lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.functions.dates import month_start
from salesrefine.functions.numbers import percent_of, rounded_ratio, sum_or_zero
from salesrefine.operators.joins import join_dimension
from salesrefine.plans.billing import CREDIT_MEMO, INVOICE, INVOICE_TYPE, LINE_KEY
from salesrefine.plans.customers import UNKNOWN
from salesrefine.plans.distributors import current_distributors
from salesrefine.plans.holidays import with_dry_day_flag
from salesrefine.plans.products import material_attributes
from salesrefine.plans.sales import (
    count_distinct_documents,
    resolve_customers,
    sales_totals,
    rename_to_billing_columns,
    with_outlet_attributes,
)
from salesrefine.plans.weather import daily_observations
from salesrefine.sources.feeds import WEATHER

UNKNOWN_BRAND = "Unknown"


def daily_sales_by_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily sales fact with the billing column names ``customer_id`` and ``transaction_count``."""
    return rename_to_billing_columns(open_sales_data(spark, source).daily_sales)


def monthly_sales_by_region_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by month, standardized region and brand, with each group's share of the monthly total."""
    data = open_sales_data(spark, source)
    brands = material_attributes(data.materials).select("material_id", "brand")
    lines = join_dimension(
        with_outlet_attributes(data.invoices, data.outlets, "region"),
        brands,
        "material_id",
        LINE_KEY,
    )
    monthly_sales = lines.groupBy(
        month_start("billing_date").alias("sales_month"),
        "region",
        F.coalesce("brand", F.lit(UNKNOWN_BRAND)).alias("brand"),
    ).agg(
        *sales_totals(),
        count_distinct_documents(),
        F.count_distinct("customer_id").alias("outlets")
    )
    net_value = F.col("total_net_value")
    with_totals = monthly_sales.withColumn(
        "month_total", F.sum(net_value).over(Window.partitionBy("sales_month"))
    )
    return with_totals.withColumn(
        "pct_of_month", percent_of(net_value, F.col("month_total"), 25)
    ).drop("month_total")


def outlet_net_sales_after_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Compute sales net of credit memos per outlet and month. Credit memo amounts may have either sign."""
    data = open_sales_data(spark, source)
    is_invoice = F.col("billing_type") == INVOICE_TYPE
    return (
        resolve_customers(data.lines(INVOICE, CREDIT_MEMO), data.outlets)
        .groupBy(
            F.col("customer_id").alias("outlet_id"),
            month_start("billing_date").alias("sales_month"),
        )
        .agg(
            F.count_if(is_invoice).alias("invoice_lines"),
            F.count_if(~is_invoice).alias("credit_lines"),
            sum_or_zero(F.when(is_invoice, F.col("net_value"))).alias("invoiced_value"),
            sum_or_zero(F.when(~is_invoice, F.abs("net_value"))).alias(
                "credited_value"
            ),
        )
        .withColumn("net_sales", F.col("invoiced_value") - F.col("credited_value"))
    )


def dry_day_alcohol_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate alcohol sales by date and outlet on dry days, when liquor sales are banned."""
    data = open_sales_data(spark, source)
    alcohol_flags = material_attributes(data.materials).select(
        "material_id", "is_alcoholic"
    )
    dry_day_lines = with_dry_day_flag(data.invoices, data.dates, "billing_date").filter(
        "is_dry_day"
    )
    alcohol_lines = join_dimension(
        dry_day_lines, alcohol_flags, "material_id", LINE_KEY
    ).filter("is_alcoholic")
    return (
        resolve_customers(alcohol_lines, data.outlets)
        .groupBy("billing_date", F.col("customer_id").alias("outlet_id"))
        .agg(
            F.count("*").alias("line_count"),
            count_distinct_documents(),
            *sales_totals()
        )
    )


def distributor_monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly sales per distributor with fleet size and service level. Unmatched vendors map to UNKNOWN."""
    data = open_sales_data(spark, source)
    code = F.col("distributor_code")
    fleet_size = F.col("fleet_size")
    attributes = ("region", "fleet_size", "service_level_pct")
    distributors = current_distributors(data.distributors).filter(code != UNKNOWN)
    return (
        join_dimension(
            data.invoices,
            distributors.select(code.alias("vendor_id"), code, *attributes),
            "vendor_id",
            LINE_KEY,
        )
        .fillna(UNKNOWN, ["distributor_code"])
        .groupBy(code, month_start("billing_date").alias("sales_month"), *attributes)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("net_value").alias("total_net_value"),
        )
        .withColumn(
            "value_per_vehicle",
            F.when(
                fleet_size > 0, rounded_ratio(F.col("total_net_value"), fleet_size, 25)
            ),
        )
    )


def weather_daily_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest observation per station and day, with missing readings as null."""
    return daily_observations(open_sales_data(spark, source).raw(WEATHER))


def town_sales_with_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily sales per town with weather readings averaged across its stations and the dry-day flag."""
    data = open_sales_data(spark, source)
    sales = (
        with_outlet_attributes(
            data.invoices.dropna(subset=["billing_date"]), data.outlets, "city"
        )
        .groupBy(F.upper("city").alias("town"), "billing_date")
        .agg(*sales_totals())
    )
    weather = (
        daily_observations(data.raw(WEATHER))
        .groupBy(
            F.upper("station").alias("town"), F.col("obs_date").alias("billing_date")
        )
        .agg(*(F.avg(reading).alias(reading) for reading in ("temp_max_c", "rain_mm")))
    )
    joined = sales.join(weather, ["town", "billing_date"], "left")
    return with_dry_day_flag(joined, data.dates, "billing_date").select(
        *joined.columns, "is_dry_day"
    )
