"""Named datasets for reports, either derived from raw tables on demand or read from a warehouse."""

import os
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from salesrefine.plans import billing, sales
from salesrefine.plans.customers import clean_customers, outlet_dimension
from salesrefine.plans.distributors import distributor_dimension
from salesrefine.plans.holidays import date_dimension
from salesrefine.plans.orders import clean_orders
from salesrefine.plans.products import clean_materials, product_dimension
from salesrefine.sinks.catalog import Schema
from salesrefine.sinks.findings import findings_schema
from salesrefine.sinks.lineage import TRANSFORM_AUDIT_COLUMNS
from salesrefine.sinks.tables import Table
from salesrefine.sources.exports import read_export
from salesrefine.sources.feeds import (
    BILLING,
    CALENDAR,
    CUSTOMER,
    DISTRIBUTOR,
    MATERIAL,
    ORDERS,
    Feed,
)
from salesrefine.warehouse import Warehouse


def read_without_metadata(table: Table) -> DataFrame:
    """Read a table and drop its partition and audit columns."""
    df = table.read()
    audit_columns = (
        TRANSFORM_AUDIT_COLUMNS if "transform_timestamp" in df.columns else ()
    )
    return df.drop(*table.partition_by, *audit_columns, "quarantine_timestamp")


class SalesData:
    """Sales datasets as lazy DataFrames over the raw tables, which ``raw`` returns for each feed.

    Reports write the detail rows behind their metrics to tables in the ``findings`` schema.
    """

    def __init__(self, raw: Callable[[Feed], DataFrame], findings: Schema):
        self.raw, self.findings = raw, findings

    @cached_property
    def typed_lines(self) -> DataFrame:
        """All billing rows with typed columns, including duplicates."""
        return billing.typed_lines(self.raw(BILLING))

    @cached_property
    def typed_parts(self) -> tuple[DataFrame, ...]:
        """Typed billing rows split by ``split_typed_lines``. Large inputs trigger a Spark job over the line keys."""
        return billing.split_typed_lines(self.raw(BILLING))

    def lines(
        self, *routes: str, through: str = "net_value", screened: bool = False
    ) -> DataFrame:
        """Return the latest billing lines matching any of ``routes``, with at least the columns up to ``through``.

        If ``screened`` is true, read from ``typed_parts``, which is more efficient for reports that use many columns.
        """
        parts = self.typed_parts if screened else [self.typed_lines]
        latest_lines = billing.deduplicate_lines(
            *(billing.prune_columns_after(df, through) for df in parts)
        )
        return billing.filter_by_route(latest_lines, *routes)

    @cached_property
    def invoices(self) -> DataFrame:
        """Invoice lines with their original customer IDs."""
        return self.lines(billing.INVOICE)

    @cached_property
    def resolved_invoices(self) -> DataFrame:
        """Invoice lines with UNKNOWN for customer IDs missing from the outlet dimension."""
        return sales.resolve_customers(self.invoices, self.outlets)

    @cached_property
    def daily_sales(self) -> DataFrame:
        """Sales by day, outlet and material."""
        return sales.daily_sales(self.resolved_invoices)

    @cached_property
    def customers(self) -> DataFrame:
        """All customer rows with typed columns."""
        return clean_customers(self.raw(CUSTOMER))

    @cached_property
    def outlets(self) -> DataFrame:
        """The outlet dimension."""
        return outlet_dimension(self.customers)

    @cached_property
    def materials(self) -> DataFrame:
        """All material rows with typed columns."""
        return clean_materials(self.raw(MATERIAL))

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return product_dimension(self.raw(MATERIAL))

    @cached_property
    def distributors(self) -> DataFrame:
        """The distributor dimension."""
        return distributor_dimension(self.raw(DISTRIBUTOR))

    @cached_property
    def dates(self) -> DataFrame:
        """The date dimension."""
        return date_dimension(self.raw(CALENDAR))

    @cached_property
    def orders(self) -> DataFrame:
        """The cleaned field orders."""
        return clean_orders(self.raw(ORDERS))


def _table_property(table_attr: str) -> property:
    return property(
        lambda data: read_without_metadata(getattr(data.warehouse, table_attr))
    )


class StoredSalesData(SalesData):
    """Sales datasets read from warehouse tables instead of being recomputed from raw data."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(lambda feed: warehouse.raw(feed).read(), warehouse.silver)
        self.warehouse = warehouse

    def lines(
        self, *routes: str, through: str = "net_value", screened: bool = False
    ) -> DataFrame:
        return billing.filter_by_route(self.warehouse.billing_lines.read(), *routes)

    resolved_invoices = _table_property("invoices")
    daily_sales = _table_property("daily_sales")
    customers = _table_property("customers")
    outlets = _table_property("dim_outlet")
    materials = _table_property("materials")
    products = _table_property("products")
    distributors = _table_property("distributors")
    dates = _table_property("dim_date")
    orders = _table_property("orders")


Source = SalesData | Warehouse | str | os.PathLike


def open_sales_data(spark: SparkSession, source: Source) -> SalesData:
    """Return the sales datasets for a warehouse or a directory of raw Parquet tables."""
    if isinstance(source, SalesData):
        return source
    if isinstance(source, Warehouse):
        return StoredSalesData(source)
    return SalesData(
        partial(read_export, spark, os.fspath(source)), findings_schema(spark)
    )
