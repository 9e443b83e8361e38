"""Silver layer: typed, deduplicated tables in which every invoice line references an outlet."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.expectations import (
    ExpectationFailed,
    expect_resolved,
    expect_row_count,
)
from salesrefine.functions.numbers import sum_or_zero
from salesrefine.jobs.gold import publish_outlets
from salesrefine.operators.dedup import count_copies
from salesrefine.operators.joins import membership_requires_shuffle
from salesrefine.operators.profiling import compute_metrics
from salesrefine.operators.unions import union_with_labels
from salesrefine.plans import billing
from salesrefine.plans.customers import (
    clean_customers,
    is_unknown_member,
    with_unknown_member,
)
from salesrefine.plans.distributors import distributor_dimension, sheet_headers
from salesrefine.plans.orders import clean_orders_with_counts
from salesrefine.plans.products import clean_materials, product_dimension
from salesrefine.plans.sales import (
    to_quarantine_rows,
    billed_totals,
    customer_totals,
    find_orphan_lines,
    resolve_noting_orphans,
)
from salesrefine.session import intermediate_folder, run_concurrently
from salesrefine.sinks.findings import show
from salesrefine.sinks.lineage import Run
from salesrefine.sinks.log import Metrics, report
from salesrefine.sinks.tables import Staged, stage_rows
from salesrefine.sources.feeds import BILLING, CUSTOMER, DISTRIBUTOR, MATERIAL, ORDERS
from salesrefine.warehouse import Warehouse


def store_billing_lines(
    warehouse: Warehouse,
    raw: DataFrame,
    strict: bool = False,
    expected_invoices: int | None = None,
) -> Staged:
    """Clean billing data in one pass and overwrite the latest billing lines and the credit memo fact table.

    The metrics include line counts per route. Nothing is overwritten if the invoice line count check
    fails or, with ``strict``, if any line has an unparseable date or number.
    """
    staged = warehouse.billing_lines.stage(
        billing.deduplicate_lines(*billing.split_typed_lines(raw)),
        **billing.route_counts(),
        invoice_value=billing.invoice_value(),
        test_rows=F.count_if(billing.is_test_row()),
        flagged_lines=F.count_if("has_data_quality_issues"),
    )
    if strict and staged.metrics["flagged_lines"]:
        raise ExpectationFailed(
            f"{staged.metrics['flagged_lines']} billing lines hold unreadable dates or numbers"
        )
    expect_row_count("silver", expected_invoices, staged.metrics["invoices"])
    warehouse.billing_lines.publish(staged)
    warehouse.credit_memos.publish(
        staged.branch(billing.CREDIT_MEMO, rows_written=staged.metrics["credit_memos"])
    )
    return staged


def store_billing(
    warehouse: Warehouse, raw: DataFrame, itemize: bool = False
) -> Metrics:
    """Overwrite the invoice and credit memo fact tables, keeping the original customer ids.

    With ``itemize``, the metrics account for every raw row. A second pass, which shuffles only keys and
    row hashes, distinguishes exact duplicates from older versions.
    """

    def write_facts() -> Metrics:
        staged = store_billing_lines(warehouse, raw)
        warehouse.invoices.publish(
            staged.branch(billing.INVOICE, rows_written=staged.metrics["invoices"])
        )
        return staged.metrics

    if not itemize:
        return write_facts()
    hash_counts = count_copies(
        billing.typed_lines(raw).select(*billing.LINE_KEY, billing.row_hash())
    )
    counts = hash_counts.agg(sum_or_zero("copies"), F.count("*"))
    metrics, (row_count, distinct_count) = run_concurrently(
        warehouse.spark, write_facts, counts.first
    )
    dedup_metrics = {
        "exact_repeats": row_count - distinct_count,
        "older_versions": distinct_count - metrics["rows_written"],
    }
    return metrics | report(
        warehouse.billing_lines.full_name, {"rows_read": row_count, **dedup_metrics}
    )


def store_customers(warehouse: Warehouse, raw: DataFrame) -> Metrics:
    """Overwrite the typed customer table."""
    return warehouse.customers.replace(
        clean_customers(raw), rows_read=F.lit(raw.count())
    )


def store_materials(warehouse: Warehouse, raw: DataFrame) -> Metrics:
    """Overwrite the typed material table."""
    return warehouse.materials.replace(
        clean_materials(raw), rows_read=F.lit(raw.count())
    )


def store_products(warehouse: Warehouse, raw: DataFrame, run: Run) -> Metrics:
    """Overwrite the silver product dimension."""
    return warehouse.products.replace(run.transformed(product_dimension(raw)))


def store_distributors(warehouse: Warehouse, grid: DataFrame, run: Run) -> Metrics:
    """Overwrite the silver distributor dimension and report the sheet headers in ``distributor_sheet_headers``."""
    show(warehouse.silver, "distributor_sheet_headers", sheet_headers(grid))
    return warehouse.distributors.replace(run.transformed(distributor_dimension(grid)))


def store_orders(warehouse: Warehouse, raw: DataFrame, run: Run) -> Metrics:
    """Overwrite the cleaned orders, reporting row counts after each step and the number of assumed time zones."""
    return warehouse.orders.replace(
        run.transformed(clean_orders_with_counts(raw)),
        rows_read=F.lit(raw.count()),
        rows_not_pending=sum_or_zero("_sends"),
        zones_assumed=F.count_if("tz_was_assumed"),
    )


def read_invoices_as_billed(warehouse: Warehouse) -> DataFrame:
    """Read invoice lines with their original customer ids, whether or not the fact table has been resolved."""
    return billing.filter_by_route(warehouse.billing_lines.read(), billing.INVOICE)


def _stage_quarantine(warehouse: Warehouse, orphans: DataFrame, run: Run) -> Staged:
    return warehouse.quarantine.stage(
        orphans.withColumn("quarantine_timestamp", F.lit(run.started))
    )


def quarantine_orphans(warehouse: Warehouse, run: Run) -> Metrics:
    """Overwrite the quarantine table with copies of all orphan lines. The invoice fact table is not modified."""
    orphans = find_orphan_lines(
        read_invoices_as_billed(warehouse), warehouse.dim_outlet.read()
    )
    return warehouse.quarantine.publish(_stage_quarantine(warehouse, orphans, run))


def ensure_unknown_member(warehouse: Warehouse, run: Run) -> None:
    """Repair the stored outlet dimension unless it has exactly one UNKNOWN member."""
    outlets = warehouse.dim_outlet.read()
    if outlets.filter(is_unknown_member()).count() != 1:
        warehouse.dim_outlet.replace(run.transformed(with_unknown_member(outlets)))


def _count_by_customer(lines: DataFrame) -> tuple[DataFrame, Metrics]:
    """Compute invoice line counts per customer and the overall line count and net value in a single pass."""
    metric_exprs = {
        "invoices": sum_or_zero("line_count"),
        "invoice_value": F.sum("net_value"),
    }
    totals = stage_rows(
        billed_totals(lines), intermediate_folder(lines.sparkSession), **metric_exprs
    )
    return totals.read().select("customer_id", "line_count"), totals.metrics


def stage_resolution(
    warehouse: Warehouse, lines: DataFrame, run: Run, cleaning: Metrics | None = None
) -> tuple[Staged, Staged]:
    """Stage the quarantined and resolved rows for stored invoice lines, and validate the staged resolved rows.

    Resolution joins to the outlets once: orphans are flagged in a staged column that the fact table omits.
    Control totals come from ``cleaning``, the metrics of the step that wrote the lines, if provided.
    Otherwise, if the join needs to detect skewed customer keys, one pass computes both key counts and totals.
    """
    ensure_unknown_member(warehouse, run)
    outlets = warehouse.dim_outlet.read().select("outlet_id")
    requires_shuffle = membership_requires_shuffle(outlets)
    counts, totals = (
        _count_by_customer(lines)
        if requires_shuffle and not cleaning
        else (None, cleaning)
    )
    resolved = warehouse.invoices.stage(
        resolve_noting_orphans(lines, outlets, counts), rebalance=requires_shuffle
    )
    staged_rows = resolved.read()
    orphans = staged_rows.filter(F.col("orphan").isNotNull()).withColumn(
        "customer_id", F.col("orphan.customer_id")
    )

    def validate_resolution() -> None:
        expected = (
            totals
            or lines.selectExpr(
                "count(*) AS invoices", "sum(net_value) AS invoice_value"
            ).first()
        )
        expect_resolved(
            customer_totals(staged_rows, outlets),
            expected["invoices"],
            expected["invoice_value"],
        )

    stage_orphans = partial(
        _stage_quarantine, warehouse, to_quarantine_rows(orphans), run
    )
    quarantine, _ = run_concurrently(
        warehouse.spark, stage_orphans, validate_resolution
    )
    return quarantine, resolved.without("orphan")


def resolve_invoices(
    warehouse: Warehouse, run: Run, cleaning: Metrics | None = None
) -> Metrics:
    """Quarantine orphans, then overwrite the invoices with resolved rows. Neither changes if validation fails."""
    quarantine, resolved = stage_resolution(
        warehouse, read_invoices_as_billed(warehouse), run, cleaning
    )
    warehouse.quarantine.publish(quarantine)
    return warehouse.invoices.publish(resolved)


def silver_summary(warehouse: Warehouse) -> DataFrame:
    """Return ``(table_name, metric, value)`` rows for the eight cleaned tables."""
    fact_metrics = {
        "unique_customers": F.count_distinct("customer_id"),
        "unique_materials": F.count_distinct("material_id"),
        "total_net_value": F.sum("net_value"),
    }
    volume_metrics = {
        "distinct_billing_docs": F.count_distinct("billing_doc"),
        "total_units": F.sum("quantity"),
    }
    material_metrics = {
        "unique_brands": F.count_distinct("brand"),
        "unique_categories": F.count_distinct("category"),
    }
    table_metrics = {
        warehouse.invoices: fact_metrics | volume_metrics,
        warehouse.credit_memos: fact_metrics,
        warehouse.customers: {"active_customers": F.count_if("is_active")},
        warehouse.materials: material_metrics,
        warehouse.products: {},
        warehouse.distributors: {},
        warehouse.orders: {},
        warehouse.quarantine: {},
    }
    base_metrics = {"row_count": F.count("*")}
    summaries = {
        table.name: compute_metrics(
            table.read(), base_metrics | metrics, "decimal(28,3)"
        )
        for table, metrics in table_metrics.items()
    }
    return union_with_labels("table_name", summaries)


def run_silver(
    warehouse: Warehouse,
    expected_rows: int | None = None,
    strict: bool = False,
    run: Run | None = None,
) -> DataFrame:
    """Build all cleaned tables from bronze and return ``silver_summary``.

    The outlet dimension is also built here because invoices are resolved against it. If the invoice row
    count would not match ``expected_rows``, the run fails and all billing tables are left unchanged.
    """
    run = run or Run()

    def build_outlets() -> None:
        store_customers(warehouse, warehouse.raw(CUSTOMER).read())
        publish_outlets(warehouse, warehouse.customers.read(), run)

    def build_products() -> None:
        raw = warehouse.raw(MATERIAL).read()
        store_materials(warehouse, raw)
        store_products(warehouse, raw, run)

    staged_billing, *_ = run_concurrently(
        warehouse.spark,
        lambda: store_billing_lines(
            warehouse, warehouse.raw(BILLING).read(), strict, expected_rows
        ),
        build_outlets,
        build_products,
        lambda: store_distributors(warehouse, warehouse.raw(DISTRIBUTOR).read(), run),
        lambda: store_orders(warehouse, warehouse.raw(ORDERS).read(), run),
    )
    resolve_invoices(warehouse, run, staged_billing.metrics)
    return silver_summary(warehouse)
