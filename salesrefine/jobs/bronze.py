"""Bronze layer: ingest landed files into raw string tables without cleaning or dropping any data."""

import logging
from collections.abc import Collection
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesrefine.expectations import expect_rows_after
from salesrefine.functions.numbers import sum_or_zero
from salesrefine.operators.joins import join_dimension
from salesrefine.operators.unions import union_with_labels, pad_empty_groups
from salesrefine.session import run_concurrently
from salesrefine.sinks.evolution import stage_with_schema_evolution
from salesrefine.sinks.lineage import Run
from salesrefine.sinks.loaded_files import LAST_LOAD, Delivery, loaded_files
from salesrefine.sinks.log import Metrics, report
from salesrefine.sinks.tables import Staged, Table
from salesrefine.sources.exports import read_export
from salesrefine.sources.feeds import ALL_FEEDS, BILLING, DISTRIBUTOR, ORDERS, Feed
from salesrefine.sources.files import LandedFiles
from salesrefine.sources.landing import LandingSource, open_landing
from salesrefine.sources.rows import parse_landed_files
from salesrefine.sources.workbooks import read_sheet_grid, filter_workbooks
from salesrefine.streaming.ingest import ingest_orders
from salesrefine.warehouse import Warehouse

LANDED, HISTORY = "landed", "history"
APPEND_FEEDS = tuple(feed for feed in ALL_FEEDS if feed.appends)
TEXT_FEEDS = tuple(feed for feed in ALL_FEEDS if feed is not DISTRIBUTOR)


def create_next_run(warehouse: Warehouse, *feeds: Feed) -> Run:
    """Create a run timestamped after all previous loads of the feeds, so its rows win ties despite clock skew."""
    last_load_times = filter(
        None, (warehouse.raw(feed).properties().get(LAST_LOAD) for feed in feeds)
    )
    return Run.after(map(datetime.fromisoformat, last_load_times))


def _load_workbooks(table: Table, files: LandedFiles, run: Run) -> Metrics:
    readable = F.col("row_num").isNotNull()
    observation = Observation()
    unreadable = F.sort_array(
        F.collect_set(F.when(~readable, F.col("source_file")))
    ).alias("unreadable_workbooks")
    grid_df = (
        read_sheet_grid(filter_workbooks(files))
        .observe(observation, unreadable)
        .filter(readable)
    )
    metrics = table.replace(run.loaded(grid_df).drop("batch_id"))
    if observation.get["unreadable_workbooks"]:
        report(table.full_name, observation.get, logging.WARNING)
    return metrics | observation.get


def _stage_changed_files(
    table: Table, files: LandedFiles, feed: Feed, run: Run
) -> tuple[Delivery, Staged]:
    """Stage rows from new or changed files. The initial load does not need to wait for the file digests."""
    detect_changes = partial(Delivery.compare, table, files.digests(), run)

    def stage(selected_files: LandedFiles) -> Staged:
        return stage_with_schema_evolution(
            table,
            run.loaded(parse_landed_files(selected_files, feed)),
            rescued_rows=F.count("rescued_data"),
        )

    if loaded_files(table) is None:
        return tuple(
            run_concurrently(table.spark, detect_changes, partial(stage, files))
        )
    delivery = detect_changes()
    return delivery, stage(files.among(delivery.fresh()))


def _stage_all_files(
    table: Table, files: LandedFiles, feed: Feed, run: Run
) -> tuple[Delivery, Staged]:
    """Stage rows from all files, preserving the original ingest timestamp of unchanged files."""
    detect_changes = partial(
        Delivery.compare, table, files.digests(), run, forget_others=True
    )
    stage = partial(table.stage, rebalance=False, rescued_rows=F.count("rescued_data"))
    raw_df = run.loaded(parse_landed_files(files, feed))
    if loaded_files(table) is None:
        return tuple(
            run_concurrently(table.spark, detect_changes, partial(stage, raw_df))
        )
    delivery = detect_changes()
    timestamped_df = join_dimension(
        raw_df.drop("ingest_timestamp"),
        delivery.first_loads(),
        "source_file",
        spread_by=feed.columns,
    )
    return delivery, stage(timestamped_df.selectExpr(*raw_df.columns))


def load_feed(
    warehouse: Warehouse,
    source: LandingSource,
    feed: Feed,
    run: Run,
    expected_rows: int | None = None,
) -> Metrics:
    """Load one feed into its raw table and report ``rows_written``.

    Workbooks overwrite their table, as does billing unless it fails the ``expected_rows`` check. A
    previously loaded, unchanged billing file keeps its ``ingest_timestamp``, so a full reload does not
    revert merged corrections. Orders are streamed. The other feeds append files whose path is new
    or whose content has changed.
    """
    landing = open_landing(warehouse.spark, source)
    table = warehouse.raw(feed)
    if feed is ORDERS:
        return ingest_orders(table, landing, run)
    if feed is DISTRIBUTOR:
        return _load_workbooks(table, landing.files(feed), run)
    if feed.appends:
        delivery, staged = _stage_changed_files(table, landing.files(feed), feed, run)
        return table.append(staged, LANDED, delivery.properties) | {
            "files_loaded": delivery.record.metrics["fresh"]
        }
    delivery, staged = _stage_all_files(table, landing.files(feed), feed, run)
    expect_rows_after("bronze", expected_rows, table, staged)
    return table.publish(staged, properties=delivery.properties)


def import_history(
    warehouse: Warehouse, export_dir: str, feeds: Collection[Feed] = APPEND_FEEDS
) -> None:
    """Seed the feeds' raw tables from a folder of historical exports. Subsequent calls are no-ops.

    The original source files are not marked as loaded, so they must be removed from the landing folder.
    Billing history survives incremental loads, but a full load overwrites it with the landed files.
    """

    def seed_table(feed: Feed) -> None:
        table = warehouse.raw(feed)
        if table.has_load(HISTORY) if feed.appends else table.exists():
            return
        staged = table.stage(
            read_export(warehouse.spark, export_dir, feed),
            last=F.max(F.unix_micros("ingest_timestamp")),
        )
        last_load = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=staged.metrics.pop("last") or 0
        )
        if feed.appends:
            table.append(staged, HISTORY, {LAST_LOAD: last_load.isoformat()})
        else:
            table.publish(staged, properties={LAST_LOAD: last_load.isoformat()})

    run_concurrently(warehouse.spark, *(partial(seed_table, feed) for feed in feeds))


def store_rescued_records(warehouse: Warehouse, source: LandingSource) -> Metrics:
    """Write malformed records from all text feeds to one table for repair, with their source file and reason."""
    landing = open_landing(warehouse.spark, source)
    files = landing.files()

    def get_malformed_records(feed: Feed) -> DataFrame:
        df = parse_landed_files(files.where(landing.holds(feed)), feed).filter(
            F.col("rescue_reason").isNotNull()
        )
        return df.select(
            "source_file", F.col("rescue_reason").alias("reason"), "rescued_data"
        )

    return warehouse.rescued_records.replace(
        union_with_labels(
            "feed", {feed.name: get_malformed_records(feed) for feed in TEXT_FEEDS}
        )
    )


def bronze_summary(warehouse: Warehouse) -> DataFrame:
    """Count the rows, source files, rescued rows and batches in each raw table. Workbook rows have no batch ID."""

    def read_lineage(feed: Feed) -> DataFrame:
        df = warehouse.raw(feed).read()
        return df.select(
            *(
                name
                for name in ("source_file", "batch_id", "rescue_reason")
                if name in df.columns
            )
        )

    file_counts_df = (
        union_with_labels(
            "table_name", {feed.table: read_lineage(feed) for feed in ALL_FEEDS}
        )
        .groupBy("table_name", "source_file", "batch_id")
        .agg(F.count("*").alias("rows"), F.count("rescue_reason").alias("rescued"))
    )
    return (
        pad_empty_groups(
            file_counts_df, "table_name", (feed.table for feed in ALL_FEEDS)
        )
        .groupBy("table_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            F.count_distinct("source_file").alias("source_files"),
            sum_or_zero("rescued").alias("rescued_rows"),
            F.when(
                F.col("table_name") != DISTRIBUTOR.table, F.count_distinct("batch_id")
            ).alias("batch_count"),
        )
    )


def run_bronze(
    warehouse: Warehouse,
    source: LandingSource,
    expected_rows: int | None = None,
    drop: Collection[str] = (),
    run: Run | None = None,
) -> DataFrame:
    """Create the schemas, load all feeds and return ``bronze_summary``.

    The raw tables named in ``drop`` are dropped first, so their feeds are reloaded from scratch.
    If the billing row count would differ from ``expected_rows``, the run fails and that table is not updated.
    """
    if unknown := set(drop).difference(feed.table for feed in ALL_FEEDS):
        raise ValueError(f"Not raw tables: {', '.join(sorted(unknown))}")
    landing, run = open_landing(warehouse.spark, source), run or create_next_run(
        warehouse, *ALL_FEEDS
    )
    for schema in warehouse.schemas:
        schema.create()

    def load(feed: Feed) -> None:
        table = warehouse.raw(feed)
        if feed.table in drop:
            table.drop()
        load_feed(
            warehouse, landing, feed, run, expected_rows if feed is BILLING else None
        )
        report(table.full_name, {"schema": table.read().schema.simpleString()})

    run_concurrently(warehouse.spark, *(partial(load, feed) for feed in ALL_FEEDS))
    return bronze_summary(warehouse)
