"""Gold layer jobs. Each returns the stored rows without partition columns or run metadata."""

from pyspark.sql import DataFrame, SparkSession

from salesrefine.datasets import Source, read_without_metadata, open_sales_data
from salesrefine.jobs import gold, silver
from salesrefine.jobs.bronze import import_history
from salesrefine.jobs.refresh import run_all_layers
from salesrefine.queries.silver import attach_exports, create_scratch_warehouse
from salesrefine.session import run_concurrently
from salesrefine.sinks.lineage import Run
from salesrefine.sources.feeds import BILLING, CALENDAR, CUSTOMER, DISTRIBUTOR, MATERIAL
from salesrefine.sources.landing import open_landing
from salesrefine.warehouse import Warehouse, choose_partition_grain


def gold_dim_outlet(spark: SparkSession, source: Source) -> DataFrame:
    """Publish one row per active customer, with standardised regions, plus the UNKNOWN member."""
    warehouse = Warehouse.scratch(spark)
    gold.publish_outlets(warehouse, open_sales_data(spark, source).customers, Run())
    return read_without_metadata(warehouse.dim_outlet)


def gold_dim_outlet_business(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the outlet dimension with business-friendly column names, an active flag and raw region values."""
    warehouse = Warehouse.scratch(spark)
    gold.publish_business_outlets(
        warehouse, open_sales_data(spark, source).customers, Run()
    )
    return read_without_metadata(warehouse.dim_outlet_business)


def gold_dim_product(spark: SparkSession, source: Source) -> DataFrame:
    """Build the product dimension in silver and promote it to gold."""
    warehouse = Warehouse.scratch(spark)
    silver.store_products(
        warehouse, open_sales_data(spark, source).raw(MATERIAL), Run()
    )
    gold.promote(warehouse.products, warehouse.dim_product, Run())
    return read_without_metadata(warehouse.dim_product)


def gold_dim_distributor(spark: SparkSession, source: Source) -> DataFrame:
    """Build the distributor dimension in silver and promote it to gold."""
    warehouse = Warehouse.scratch(spark)
    silver.store_distributors(
        warehouse, open_sales_data(spark, source).raw(DISTRIBUTOR), Run()
    )
    gold.promote(warehouse.distributors, warehouse.dim_distributor, Run())
    return read_without_metadata(warehouse.dim_distributor)


def gold_dim_date(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the date dimension with parsed dates and holiday, Poya (full-moon) and dry-day flags."""
    warehouse = Warehouse.scratch(spark)
    gold.publish_dates(warehouse, open_sales_data(spark, source).raw(CALENDAR), Run())
    return read_without_metadata(warehouse.dim_date)


def gold_fact_sales_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Publish sales aggregated by day, outlet and material, computed directly from raw billing."""
    data = open_sales_data(spark, source)
    warehouse = create_scratch_warehouse(data.raw(BILLING))
    gold.publish_daily_sales(warehouse, data.resolved_invoices, Run())
    return read_without_metadata(warehouse.daily_sales)


def gold_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the required silver tables, then publish and summarise the star schema."""
    data, run = open_sales_data(spark, folder), Run()
    warehouse = attach_exports(
        create_scratch_warehouse(data.raw(BILLING)), folder, CALENDAR
    )
    run_concurrently(
        spark,
        lambda: warehouse.invoices.replace(data.resolved_invoices),
        lambda: silver.store_customers(warehouse, data.raw(CUSTOMER)),
        lambda: silver.store_products(warehouse, data.raw(MATERIAL), run),
        lambda: silver.store_distributors(warehouse, data.raw(DISTRIBUTOR), run),
    )
    return gold.run_gold(warehouse)


def landing_to_gold_run(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the append-mode raw tables from exports, run all layers on the landed files and return daily sales."""
    warehouse = Warehouse.scratch(
        spark,
        choose_partition_grain(
            open_landing(spark, folder).files(BILLING).estimated_bytes()
        ),
    )
    import_history(warehouse, folder)
    run_all_layers(warehouse, folder)
    return read_without_metadata(warehouse.daily_sales)
