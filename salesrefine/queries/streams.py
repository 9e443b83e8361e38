"""Streaming jobs. Each processes all available data in the exported raw tables and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from salesrefine.datasets import read_without_metadata, open_sales_data
from salesrefine.queries.silver import create_scratch_warehouse
from salesrefine.sources.exports import read_export, stream_export
from salesrefine.sources.feeds import BILLING, ORDERS
from salesrefine.streaming.billing import maintain_plant_sales, watch_load_quality
from salesrefine.streaming.orders import (
    count_hourly_orders,
    raise_unbilled_orders,
    track_order_states,
)
from salesrefine.warehouse import Warehouse


def orders_stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each order and the number of times it was sent."""
    warehouse = create_scratch_warehouse(read_export(spark, folder, ORDERS))
    track_order_states(warehouse, stream_export(spark, folder, ORDERS))
    return warehouse.order_states.read().select(
        "orderid",
        "sapbillingdoc",
        "repid",
        "outlet",
        "paymentterms",
        "syncstatus",
        "captured_timestamp",
        "synced_timestamp",
        "tz_was_assumed",
        "sends",
    )


def orders_stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct orders by local capture hour and channel."""
    warehouse = create_scratch_warehouse(read_export(spark, folder, ORDERS))
    count_hourly_orders(warehouse, stream_export(spark, folder, ORDERS))
    return read_without_metadata(warehouse.hourly_orders)


def orders_stream_unbilled(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with no matching invoice ingested within a week."""
    warehouse = create_scratch_warehouse(read_export(spark, folder, BILLING))
    raise_unbilled_orders(
        warehouse,
        stream_export(spark, folder, ORDERS),
        stream_export(spark, folder, BILLING),
    )
    return read_without_metadata(warehouse.unbilled_orders)


def billing_stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily sales per plant, with corrections replacing earlier versions of each line."""
    warehouse = create_scratch_warehouse(read_export(spark, folder, BILLING))
    maintain_plant_sales(warehouse, stream_export(spark, folder, BILLING))
    return read_without_metadata(warehouse.plant_sales)


def billing_stream_load_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count unparseable, undated, orphaned and late-arriving billing rows per ingest date."""
    warehouse = Warehouse.scratch(spark)
    watch_load_quality(
        warehouse,
        stream_export(spark, folder, BILLING),
        open_sales_data(spark, folder).outlets,
    )
    return read_without_metadata(warehouse.load_quality)
