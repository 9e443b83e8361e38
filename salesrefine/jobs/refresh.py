"""Full rebuilds, incremental loads and rollbacks, from landed files through to the published star schema.

After any of these jobs, silver and gold match a full rebuild from bronze.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.expectations import expect_rows_after
from salesrefine.jobs import gold, silver
from salesrefine.jobs.bronze import load_feed, create_next_run, run_bronze
from salesrefine.jobs.incremental import (
    BillingChanges,
    ExpectedRows,
    merge_billing,
    release_quarantine,
    recompute_billing,
    upsert_outlets,
)
from salesrefine.operators.merge import partition_filter, collect_partitions
from salesrefine.operators.unions import union_all
from salesrefine.plans.customers import clean_customers
from salesrefine.session import materialize, run_concurrently
from salesrefine.sinks.lineage import Run
from salesrefine.sinks.loaded_files import Delivery
from salesrefine.sinks.log import Metrics, report
from salesrefine.sources.feeds import (
    ALL_FEEDS,
    BILLING,
    CALENDAR,
    CUSTOMER,
    MATERIAL,
    Feed,
)
from salesrefine.sources.landing import LandingSource, open_landing
from salesrefine.sources.lines import landing_date
from salesrefine.sources.rows import parse_landed_files
from salesrefine.warehouse import Warehouse


def run_all_layers(
    warehouse: Warehouse,
    landing: LandingSource,
    expected_rows: ExpectedRows = None,
    strict: bool = False,
) -> DataFrame:
    """Build and publish the star schema from landed files, and return the gold summary.

    If a layer fails its ``expected_rows`` check, its main table is left unchanged and the run aborts.
    The call is safe to retry after any failure: appended files are not loaded twice and every other
    table is overwritten.
    """
    run = create_next_run(warehouse, *ALL_FEEDS)
    expected = expected_rows or {}
    run_bronze(warehouse, landing, expected.get("bronze"), run=run)
    silver.run_silver(warehouse, expected.get("silver"), strict, run)
    return gold.run_gold(warehouse, expected.get("gold"), run)


def apply_landed_billing(
    warehouse: Warehouse,
    source: LandingSource,
    since: date | None = None,
    expected_rows: ExpectedRows = None,
    run: Run | None = None,
) -> BillingChanges:
    """Load new or changed billing files into all three layers, preserving all other raw rows.

    A changed file replaces its previously loaded rows, as in a full load. Change detection reads every
    file, so use ``since`` to skip the folders of earlier landing dates.
    """
    table = warehouse.raw(BILLING)
    run = run or create_next_run(warehouse, BILLING)
    existing = table.read()
    files = open_landing(warehouse.spark, source).files(BILLING)
    ingest_date = landing_date(F.col("source_file")).alias("ingest_date")
    files = files.where(~(ingest_date < since).eqNullSafe(True)) if since else files
    delivery = Delivery.compare(table, files.digests(), run)
    partitions = collect_partitions(
        delivery.fresh().select(ingest_date), table.partition_by
    )
    incoming = materialize(
        run.loaded(parse_landed_files(files.among(delivery.fresh()), BILLING))
    )

    outdated = delivery.outdated()
    unchanged, replaced = (
        table.read(partitions).join(outdated, outdated.columns, how)
        for how in ("left_anti", "left_semi")
    )
    staged = table.stage(
        union_all([incoming, unchanged]),
        rows_added=F.count_if(F.col("batch_id") == run.batch_id),
    )
    expect_rows_after(
        "bronze", (expected_rows or {}).get("bronze"), table, staged, partitions
    )
    if delivery.record.metrics["changed"]:
        all_raw_rows = union_all(
            [
                staged.read(),
                existing.filter(~partition_filter(table.partition_by, partitions)),
            ]
        )
        changes = recompute_billing(
            warehouse, union_all([incoming, replaced]), all_raw_rows, run, expected_rows
        )
    else:
        changes = merge_billing(warehouse, incoming, run, expected_rows)
    table.publish(staged, partitions, delivery.properties)
    return changes


def _store_customers(warehouse: Warehouse, raw: DataFrame, run: Run) -> None:
    if warehouse.dim_outlet_business.exists():
        gold.publish_business_outlets(warehouse, clean_customers(raw), run)
    silver.store_customers(warehouse, raw)


def _ingest_customers(warehouse: Warehouse, source: LandingSource, run: Run) -> None:
    """Load and upsert customers. The typed table is overwritten last, so its batch ids act as a checkpoint."""
    load_feed(warehouse, source, CUSTOMER, run)
    raw = warehouse.raw(CUSTOMER).read()
    processed_batches = warehouse.customers.read().select("batch_id").distinct()
    unprocessed = materialize(raw.join(processed_batches, "batch_id", "left_anti"))
    if not unprocessed.isEmpty():
        upsert_outlets(warehouse, unprocessed, run)
        _store_customers(warehouse, raw, run)


def apply_landed_customers(warehouse: Warehouse, source: LandingSource) -> DataFrame:
    """Load new customer extracts, upsert their outlets and return the lines released from quarantine."""
    run = create_next_run(warehouse, CUSTOMER)
    _ingest_customers(warehouse, source, run)
    return release_quarantine(warehouse, run)


def run_incremental_load(
    warehouse: Warehouse,
    landing: LandingSource,
    since: date | None = None,
    expected_rows: ExpectedRows = None,
) -> BillingChanges:
    """Load newly landed customer and billing files into all three layers as one incremental batch.

    Quarantined lines are released if their customer is now known. A failed ``expected_rows`` check leaves
    all billing tables unchanged. The call is safe to retry after any failure.
    """
    run = create_next_run(warehouse, BILLING, CUSTOMER)
    _ingest_customers(warehouse, landing, run)
    return apply_landed_billing(warehouse, landing, since, expected_rows, run)


@dataclass(frozen=True)
class RollbackResult:
    """The number of raw rows removed by a batch rollback, and the resulting downstream changes."""

    rows_removed: int
    changes: BillingChanges


def rollback_billing_batch(
    warehouse: Warehouse, batch_id: str | None
) -> RollbackResult:
    """Remove a billing batch from all three layers, restoring the line versions it superseded.

    An unknown or already rolled-back batch is a no-op. The batch's files stay marked as loaded, so an incremental
    load reloads them only if they change; a full load reloads them as long as they remain in the landing folder.
    """
    table = warehouse.raw(BILLING)
    is_in_batch = F.col("batch_id").eqNullSafe(batch_id)
    batch_rows = materialize(table.read().filter(is_in_batch))
    partitions = collect_partitions(batch_rows, table.partition_by)
    staged = table.stage(table.read(partitions).filter(~is_in_batch), rebalance=False)
    changes = recompute_billing(
        warehouse, batch_rows, table.read().filter(~is_in_batch), Run()
    )
    table.publish(staged, partitions)
    return RollbackResult(
        **report(table.full_name, {"rows_removed": batch_rows.count()}), changes=changes
    )


def refresh_masters(warehouse: Warehouse, landing: LandingSource) -> dict[str, Metrics]:
    """Append the new or changed customer, material and calendar extracts, and rebuild their dimensions.

    Returns ``files_loaded``, ``rows_added``, ``bronze_rows`` and ``dimension_rows`` by feed. If the quarantine
    table exists, lines whose customer is now known are released.
    """
    run = create_next_run(warehouse, CUSTOMER, MATERIAL, CALENDAR)

    def build_outlets(raw: DataFrame) -> Metrics:
        _store_customers(warehouse, raw, run)
        return gold.publish_outlets(warehouse, warehouse.customers.read(), run)

    def build_products(raw: DataFrame) -> Metrics:
        silver.store_materials(warehouse, raw)
        silver.store_products(warehouse, raw, run)
        return gold.promote(warehouse.products, warehouse.dim_product, run)

    builders = {
        CUSTOMER: build_outlets,
        MATERIAL: build_products,
        CALENDAR: partial(gold.publish_dates, warehouse, run=run),
    }

    def refresh_feed(feed: Feed) -> Metrics:
        load_metrics = load_feed(warehouse, landing, feed, run)
        raw = warehouse.raw(feed).read()
        row_counts = {
            "bronze_rows": raw.count(),
            "dimension_rows": builders[feed](raw)["rows_written"],
        }
        return {
            "files_loaded": load_metrics["files_loaded"],
            "rows_added": load_metrics["rows_written"],
            **row_counts,
        }

    feed_metrics = run_concurrently(
        warehouse.spark, *(partial(refresh_feed, feed) for feed in builders)
    )
    if warehouse.quarantine.exists():
        release_quarantine(warehouse, run)
    return {feed.name: metrics for feed, metrics in zip(builders, feed_metrics)}
