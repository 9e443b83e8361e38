"""Gold layer: a star schema with the daily sales fact table and four dimensions."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.expectations import expect_rows_after
from salesrefine.operators.merge import Partition
from salesrefine.operators.unions import union_with_labels
from salesrefine.plans.customers import business_outlet_dimension, outlet_dimension
from salesrefine.plans.holidays import date_dimension
from salesrefine.plans.sales import daily_sales, rename_to_billing_columns
from salesrefine.session import run_concurrently
from salesrefine.sinks.lineage import Run
from salesrefine.sinks.log import Metrics
from salesrefine.sinks.tables import Staged, Table
from salesrefine.sources.feeds import CALENDAR
from salesrefine.warehouse import Warehouse

# Table property that stores the batch ID of the table's last full rebuild.
BUILT_BY = "built_by"


def publish_outlets(warehouse: Warehouse, customers: DataFrame, run: Run) -> Metrics:
    """Overwrite the outlet dimension and report its row count and distinct ID count. Null counts as one ID."""
    staged = warehouse.dim_outlet.stage(run.transformed(outlet_dimension(customers)))
    staged.metrics["distinct_outlets"] = (
        staged.read().select("outlet_id").distinct().count()
    )
    return warehouse.dim_outlet.publish(staged, properties={BUILT_BY: run.batch_id})


def publish_business_outlets(
    warehouse: Warehouse, customers: DataFrame, run: Run
) -> Metrics:
    """Overwrite the outlet table that uses business column names."""
    return warehouse.dim_outlet_business.replace(
        run.transformed(business_outlet_dimension(customers))
    )


def publish_dates(warehouse: Warehouse, raw_calendar: DataFrame, run: Run) -> Metrics:
    """Overwrite the date dimension."""
    return warehouse.dim_date.replace(run.transformed(date_dimension(raw_calendar)))


def promote(silver: Table, gold: Table, run: Run) -> Metrics:
    """Overwrite a gold table with a copy of a silver table, adding this run's lineage metadata."""
    return gold.replace(run.transformed(silver.read()))


def publish_staged_sales(
    warehouse: Warehouse,
    staged: Staged,
    replacing: Collection[Partition] | None = None,
    expected_rows: int | None = None,
    by_customer: bool = False,
) -> Metrics:
    """Validate and publish daily sales, plus the copy with billing column names if it exists or is requested."""
    expect_rows_after("gold", expected_rows, warehouse.daily_sales, staged, replacing)
    if by_customer or warehouse.daily_sales_by_customer.exists():
        renamed = warehouse.daily_sales_by_customer.stage(
            rename_to_billing_columns(staged.read()), rebalance=False
        )
        warehouse.daily_sales_by_customer.publish(renamed, replacing)
    return warehouse.daily_sales.publish(staged, replacing)


def publish_daily_sales(
    warehouse: Warehouse,
    resolved_invoices: DataFrame,
    run: Run,
    expected_rows: int | None = None,
    by_customer: bool = False,
) -> Metrics:
    """Overwrite the daily sales fact table, unless it fails the ``expected_rows`` check."""
    staged = warehouse.daily_sales.stage(
        run.transformed(daily_sales(resolved_invoices))
    )
    return publish_staged_sales(warehouse, staged, None, expected_rows, by_customer)


def gold_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table in the star schema, plus the fact table's totals."""
    row_count = F.count("*").alias("row_count")
    dimensions = (
        warehouse.dim_outlet,
        warehouse.dim_product,
        warehouse.dim_distributor,
        warehouse.dim_date,
    )
    totals = (F.sum(name).alias(name) for name in ("total_units", "total_net_value"))
    fact = {
        warehouse.daily_sales.name: warehouse.daily_sales.read().agg(row_count, *totals)
    }
    return union_with_labels(
        "table_name",
        {table.name: table.read().agg(row_count) for table in dimensions} | fact,
    )


def run_gold(
    warehouse: Warehouse,
    expected_rows: int | None = None,
    run: Run | None = None,
    business_names: bool = False,
) -> DataFrame:
    """Publish the star schema from the stored silver tables and the raw calendar, and return ``gold_summary``.

    If the daily sales row count would differ from ``expected_rows``, the run fails and that table is not updated.
    Outlets and daily sales are also published with business and billing column names if ``business_names`` is set
    or those copies already exist. The outlet dimension is skipped if this run's silver job already built it.
    """
    run, invoices, customers = (
        run or Run(),
        warehouse.invoices.read(),
        warehouse.customers.read(),
    )
    jobs = [
        lambda: publish_daily_sales(
            warehouse, invoices, run, expected_rows, business_names
        ),
        lambda: promote(warehouse.products, warehouse.dim_product, run),
        lambda: promote(warehouse.distributors, warehouse.dim_distributor, run),
        lambda: publish_dates(warehouse, warehouse.raw(CALENDAR).read(), run),
    ]
    if warehouse.dim_outlet.properties().get(BUILT_BY) != run.batch_id:
        jobs.append(lambda: publish_outlets(warehouse, customers, run))
    if business_names or warehouse.dim_outlet_business.exists():
        jobs.append(lambda: publish_business_outlets(warehouse, customers, run))
    run_concurrently(warehouse.spark, *jobs)
    return gold_summary(warehouse)
