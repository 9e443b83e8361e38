"""Silver layer jobs. Each returns the stored rows without partition columns or run metadata."""

from pyspark.sql import DataFrame, SparkSession

from salesrefine.datasets import (
    SalesData,
    Source,
    read_without_metadata,
    open_sales_data,
)
from salesrefine.jobs import silver
from salesrefine.jobs.gold import publish_outlets
from salesrefine.operators.sizing import estimated_bytes
from salesrefine.session import run_concurrently
from salesrefine.sinks.lineage import Run
from salesrefine.sinks.log import Metrics
from salesrefine.sources.feeds import (
    BILLING,
    CUSTOMER,
    DISTRIBUTOR,
    MATERIAL,
    ORDERS,
    Feed,
)
from salesrefine.warehouse import Warehouse, choose_partition_grain


def create_scratch_warehouse(df: DataFrame) -> Warehouse:
    """Create a scratch warehouse for facts built from ``df``, partitioned by day unless that produces small files."""
    return Warehouse.scratch(
        df.sparkSession, choose_partition_grain(estimated_bytes(df))
    )


def attach_exports(warehouse: Warehouse, folder: str, *feeds: Feed) -> Warehouse:
    """Attach the exports in ``folder`` as raw tables for ``feeds`` without copying them, and return the warehouse."""
    for feed in feeds:
        warehouse.raw(feed).attach(feed.raw_schema, feed.export_path(folder))
    return warehouse


def _store_invoices_and_outlets(
    warehouse: Warehouse, data: SalesData, raw_billing_df: DataFrame
) -> Metrics:
    cleaning_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: silver.store_billing(warehouse, raw_billing_df),
        lambda: publish_outlets(warehouse, data.customers, Run()),
    )
    return cleaning_metrics


def build_invoice_warehouse(
    data: SalesData, raw_billing_df: DataFrame, warehouse: Warehouse | None = None
) -> Warehouse:
    """Populate a warehouse (a new one by default) with the outlet dimension and unresolved billing facts."""
    warehouse = warehouse or create_scratch_warehouse(raw_billing_df)
    _store_invoices_and_outlets(warehouse, data, raw_billing_df)
    return warehouse


def billing_typed_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return every raw billing row with typed, normalised values and a parse error flag."""
    return open_sales_data(spark, source).typed_lines


def silver_fact_billing(spark: SparkSession, source: Source) -> DataFrame:
    """Build the invoice fact: deduplicate to the latest version of each line, then keep non-test invoices."""
    raw_df = open_sales_data(spark, source).raw(BILLING)
    warehouse = create_scratch_warehouse(raw_df)
    silver.store_billing(warehouse, raw_df, itemize=True)
    return read_without_metadata(warehouse.invoices)


def silver_fact_credit_memo(spark: SparkSession, source: Source) -> DataFrame:
    """Build the credit memo fact from the same deduplicated billing lines as the invoice fact."""
    raw_df = open_sales_data(spark, source).raw(BILLING)
    warehouse = create_scratch_warehouse(raw_df)
    silver.store_billing(warehouse, raw_df)
    return read_without_metadata(warehouse.credit_memos)


def silver_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the customer extracts to typed columns, keeping every row."""
    warehouse = Warehouse.scratch(spark)
    silver.store_customers(warehouse, open_sales_data(spark, source).raw(CUSTOMER))
    return read_without_metadata(warehouse.customers)


def silver_material(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the material extracts to typed columns, keeping every row."""
    warehouse = Warehouse.scratch(spark)
    silver.store_materials(warehouse, open_sales_data(spark, source).raw(MATERIAL))
    return read_without_metadata(warehouse.materials)


def silver_orders_clean(spark: SparkSession, source: Source) -> DataFrame:
    """Keep the latest accepted record for each order and fill in missing time zones."""
    warehouse = Warehouse.scratch(spark)
    silver.store_orders(warehouse, open_sales_data(spark, source).raw(ORDERS), Run())
    return read_without_metadata(warehouse.orders)


def silver_quarantine_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Copy invoice lines with no matching outlet to quarantine, recording the reason for each."""
    data = open_sales_data(spark, source)
    warehouse = build_invoice_warehouse(data, data.raw(BILLING))
    silver.quarantine_orphans(warehouse, Run())
    return read_without_metadata(warehouse.quarantine)


def silver_resolve_unknown(spark: SparkSession, source: Source) -> DataFrame:
    """Map orphan lines in the stored invoice fact to the UNKNOWN outlet, preserving all totals."""
    data = open_sales_data(spark, source)
    warehouse = create_scratch_warehouse(data.raw(BILLING))
    silver.resolve_invoices(
        warehouse,
        Run(),
        _store_invoices_and_outlets(warehouse, data, data.raw(BILLING)),
    )
    return read_without_metadata(warehouse.invoices)


def silver_layer_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build and summarise all silver tables. Use ``run_silver`` for named schemas and a row count check."""
    warehouse = create_scratch_warehouse(open_sales_data(spark, folder).raw(BILLING))
    return silver.run_silver(
        attach_exports(
            warehouse, folder, BILLING, CUSTOMER, MATERIAL, ORDERS, DISTRIBUTOR
        )
    )
