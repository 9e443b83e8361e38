"""Data quality profiles for raw and cleaned field orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.functions.dates import has_utc_offset
from salesrefine.functions.numbers import sum_or_zero
from salesrefine.plans.orders import PENDING, SYNCED
from salesrefine.sources.feeds import ORDERS


def orders_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile raw orders for duplicates, sync status and capture timestamps without a numeric UTC offset."""
    status = F.col("syncstatus")
    has_offset = has_utc_offset(F.col("capturedat"))
    raw_df = open_sales_data(spark, source).raw(ORDERS)
    return raw_df.agg(
        F.count_distinct("orderid").alias("unique_orders"),
        F.count("*").alias("total_records"),
        (F.count("*") - F.count_distinct("orderid")).alias("duplicate_count"),
        F.count_if(status == SYNCED).alias("synced_count"),
        F.count_if(status == PENDING).alias("pending_count"),
        F.count_if(~status.isin(SYNCED, PENDING)).alias("other_status_count"),
        F.count_if(has_offset).alias("has_tz_offset"),
        F.count_if(~has_offset).alias("missing_tz_offset"),
    )


def orders_clean_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise cleaned orders: row count, distinct sales reps, assumed time zones and capture time range."""
    return open_sales_data(spark, source).orders.agg(
        F.count("*").alias("total_orders"),
        F.count_distinct("repid").alias("unique_reps"),
        F.count_if("tz_was_assumed").alias("tz_assumed_count"),
        F.min("captured_timestamp").alias("earliest_order"),
        F.max("captured_timestamp").alias("latest_order"),
    )


def orders_with_assumed_zone(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned orders captured without a time zone, with device and app version for troubleshooting."""
    assumed_tz_df = open_sales_data(spark, source).orders.filter("tz_was_assumed")
    return assumed_tz_df.select(
        "orderid",
        "repid",
        "deviceid",
        "appversion",
        "captured_at_raw",
        "captured_timestamp",
    )


def orders_invoice_match(spark: SparkSession, source: Source) -> DataFrame:
    """Count cleaned orders that reference a billing document and how many of them match an invoice."""
    data = open_sales_data(spark, source)
    order_doc = F.col("sapbillingdoc")
    order_count = F.col("orders")
    doc_counts_df = data.orders.groupBy(order_doc).agg(
        F.count("*").alias("orders"), F.count("orderid").alias("ids")
    )
    invoices_df = data.invoices.select("billing_doc").distinct()
    has_doc_count = sum_or_zero(F.when(order_doc.isNotNull(), order_count))
    matched_count = sum_or_zero(F.when(F.col("billing_doc").isNotNull(), F.col("ids")))
    return doc_counts_df.join(
        invoices_df, order_doc == F.col("billing_doc"), "left"
    ).agg(
        sum_or_zero(order_count).alias("total_orders"),
        sum_or_zero(F.when(order_doc.isNull(), order_count)).alias(
            "null_billing_doc_count"
        ),
        has_doc_count.alias("has_billing_doc_count"),
        matched_count.alias("matched_orders"),
        (has_doc_count - matched_count).alias("unmatched_orders"),
    )
