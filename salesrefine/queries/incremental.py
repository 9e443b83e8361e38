"""Incremental jobs. Each builds the baseline tables, applies an incremental update and returns the changes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.functions.columns import alias_columns
from salesrefine.functions.numbers import sum_or_zero
from salesrefine.jobs.bronze import import_history
from salesrefine.jobs.gold import publish_daily_sales, publish_outlets
from salesrefine.jobs.incremental import (
    merge_billing,
    release_quarantine,
    upsert_outlets,
)
from salesrefine.jobs.refresh import run_incremental_load, rollback_billing_batch
from salesrefine.jobs.silver import resolve_invoices, store_billing, store_customers
from salesrefine.operators.unions import union_with_labels
from salesrefine.plans.billing import LINE_KEY
from salesrefine.plans.sales import resolve_customers
from salesrefine.queries.silver import create_scratch_warehouse, build_invoice_warehouse
from salesrefine.session import materialize, run_concurrently
from salesrefine.sinks.lineage import Run
from salesrefine.sources.feeds import BILLING, CUSTOMER
from salesrefine.sources.landing import open_landing
from salesrefine.sources.rows import parse_landed_files
from salesrefine.warehouse import Warehouse

# Billing rows ingested on or after this date are treated as new.
DEFAULT_CUTOFF_DATE = date(2025, 1, 1)


def fact_billing_incremental_merge(
    spark: SparkSession, source: Source, since: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Merge billing ingested on or after ``since`` into the invoice fact and return inserts, updates and deletes."""
    raw_df = open_sales_data(spark, source).raw(BILLING)
    is_new = F.col("ingest_date") >= since
    warehouse = create_scratch_warehouse(raw_df)
    store_billing(warehouse, raw_df.filter(~is_new))
    changes_df = merge_billing(warehouse, raw_df.filter(is_new), Run()).invoice_lines
    exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in ("changed_date", "net_value")
        for side in ("old", "new")
    )
    return changes_df.selectExpr(*LINE_KEY, "change_type", *exprs)


def daily_sales_late_restatement(
    spark: SparkSession, source: Source, since: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Restate daily sales affected by billing ingested on or after ``since`` and return the days that changed."""
    data = open_sales_data(spark, source)
    is_new = F.col("ingest_date") >= since
    warehouse = build_invoice_warehouse(data, data.raw(BILLING).filter(~is_new))
    publish_daily_sales(
        warehouse,
        resolve_customers(warehouse.invoices.read(), warehouse.dim_outlet.read()),
        Run(),
    )
    return merge_billing(
        warehouse, data.raw(BILLING).filter(is_new), Run()
    ).restated_days


def _upsert_landed_customers(warehouse: Warehouse, folder: str) -> DataFrame:
    run = Run()
    files = open_landing(warehouse.spark, folder).files(CUSTOMER)
    return upsert_outlets(
        warehouse, run.loaded(parse_landed_files(files, CUSTOMER)), run
    )


def dim_outlet_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed customer extracts into the outlet dimension and return new and changed outlets."""
    warehouse = Warehouse.scratch(spark)
    publish_outlets(warehouse, open_sales_data(spark, folder).customers, Run())
    output_cols = (
        "outlet_name",
        "city",
        "region",
        "customer_tier",
        "created_date",
        "credit_limit",
    )
    changes_df = _upsert_landed_customers(warehouse, folder)
    return changes_df.select(
        "outlet_id", "change_type", *(f"new.{name}" for name in output_cols)
    )


def quarantine_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release and return quarantined lines whose customers appear in the landed extracts."""
    data = open_sales_data(spark, folder)
    warehouse = build_invoice_warehouse(data, data.raw(BILLING))
    resolve_invoices(warehouse, Run())
    _upsert_landed_customers(warehouse, folder)
    released_df = release_quarantine(warehouse, Run())
    return released_df.selectExpr(
        *LINE_KEY,
        "customer_id AS outlet_id",
        "billing_date",
        "material_id",
        "net_value",
    )


def _build_warehouse_from_exports(spark: SparkSession, folder: str) -> Warehouse:
    """Build a scratch warehouse from exports, with billing and customer tables in all three layers."""
    data, run = open_sales_data(spark, folder), Run()
    warehouse = create_scratch_warehouse(data.raw(BILLING))
    run_concurrently(
        spark,
        lambda: import_history(warehouse, folder, [BILLING, CUSTOMER]),
        lambda: store_customers(warehouse, data.raw(CUSTOMER)),
        lambda: resolve_invoices(
            build_invoice_warehouse(data, data.raw(BILLING), warehouse), run
        ),
    )
    publish_daily_sales(warehouse, warehouse.invoices.read(), run)
    return warehouse


def _daily_totals(warehouse: Warehouse) -> DataFrame:
    """Snapshot the current row count and net value per fact table and billing date."""
    value_exprs = dict.fromkeys(
        (warehouse.invoices, warehouse.credit_memos, warehouse.quarantine), "net_value"
    )
    value_exprs[warehouse.daily_sales] = "total_net_value AS net_value"
    fact_dfs = {
        table.name: table.read().selectExpr("billing_date", expr)
        for table, expr in value_exprs.items()
    }
    aggs = {"rows": F.count("*"), "net_value": F.sum("net_value")}
    return materialize(
        union_with_labels("table_name", fact_dfs)
        .groupBy("table_name", "billing_date")
        .agg(*alias_columns(aggs))
    )


def landing_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed billing and customer files through all layers and return daily fact totals before and after."""
    warehouse = _build_warehouse_from_exports(spark, folder)
    snapshots = {"before": _daily_totals(warehouse)}
    run_incremental_load(warehouse, folder)
    snapshots["after"] = _daily_totals(warehouse)

    def get_metric(side: str, metric: str) -> Column:
        return F.when(F.col("side") == side, F.col(metric))

    row_counts = {
        f"rows_{side}": sum_or_zero(get_metric(side, "rows")) for side in snapshots
    }
    net_values = {
        f"net_value_{side}": F.sum(get_metric(side, "net_value")).cast("decimal(35,2)")
        for side in snapshots
    }
    return (
        union_with_labels("side", snapshots)
        .groupBy("table_name", "billing_date")
        .agg(*alias_columns(row_counts | net_values))
    )


def billing_batch_rollback(
    spark: SparkSession, folder: str, batch_id: str | None = None
) -> DataFrame:
    """Roll back a billing batch (the largest by default) and return removed, restored and reverted invoice lines."""
    warehouse = _build_warehouse_from_exports(spark, folder)
    if batch_id is None:
        batch_counts_df = (
            open_sales_data(spark, folder).raw(BILLING).groupBy("batch_id").count()
        )
        batch_id = next(
            (
                row.batch_id
                for row in batch_counts_df.orderBy(F.desc("count"), "batch_id").take(1)
            ),
            None,
        )
    changes_df = rollback_billing_batch(warehouse, batch_id).changes.invoice_lines
    relabelled_df = changes_df.replace(
        {"DELETE": "REMOVED", "INSERT": "RESTORED", "UPDATE": "REVERTED"},
        subset="change_type",
    )
    output_cols = ("billing_date", "customer_id", "net_value")
    exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in output_cols
        for side in ("old", "new")
    )
    return relabelled_df.selectExpr(*LINE_KEY, "change_type", *exprs)
