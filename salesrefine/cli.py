"""Build and inspect a sales warehouse: raw (bronze), cleaned (silver) and serving (gold) tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from salesrefine.directory import discover_queries, supports_warehouse_source
from salesrefine.expectations import ExpectationFailed
from salesrefine.functions.dates import DAY, GRAINS
from salesrefine.jobs import refresh
from salesrefine.jobs.audit import audit_landed_files
from salesrefine.jobs.bronze import (
    APPEND_FEEDS,
    import_history,
    load_feed,
    create_next_run,
    run_bronze,
    store_rescued_records,
)
from salesrefine.jobs.gold import run_gold
from salesrefine.jobs.housekeeping import stored_totals, unused_folders
from salesrefine.jobs.incremental import BillingChanges, ExpectedRows
from salesrefine.jobs.silver import run_silver
from salesrefine.session import build_session
from salesrefine.sinks.lineage import Run
from salesrefine.sinks.log import logger, report
from salesrefine.sinks.tables import MissingTable
from salesrefine.sources.exports import stream_export
from salesrefine.sources.feeds import ALL_FEEDS, BILLING, ORDERS
from salesrefine.sources.landing import Landing, LandingFolder, open_landing
from salesrefine.sources.rows import parse_landed_files
from salesrefine.streaming.billing import maintain_plant_sales, watch_load_quality
from salesrefine.streaming.orders import (
    count_hourly_orders,
    raise_unbilled_orders,
    track_order_states,
)
from salesrefine.streaming.runner import get_arrivals_folder
from salesrefine.warehouse import LAYERS, Warehouse

FEEDS = {feed.name: feed for feed in ALL_FEEDS}
# Each stream and the feeds it reads.
STREAMS = {
    "order-states": (track_order_states, [ORDERS]),
    "hourly-orders": (count_hourly_orders, [ORDERS]),
    "unbilled-orders": (raise_unbilled_orders, [ORDERS, BILLING]),
    "plant-sales": (maintain_plant_sales, [BILLING]),
    "load-quality": (watch_load_quality, [BILLING]),
}

Arguments = argparse.Namespace


def _open_landing(warehouse: Warehouse, args: Arguments) -> Landing:
    if args.feed:
        return LandingFolder(warehouse.spark, args.landing, dict(args.feed))
    return open_landing(warehouse.spark, args.landing)


def _get_expected_rows(args: Arguments) -> ExpectedRows:
    return {layer: getattr(args, f"expect_{layer}") for layer in LAYERS}


def _run(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Build all three layers from landed files."""
    return refresh.run_all_layers(
        warehouse, _open_landing(warehouse, args), _get_expected_rows(args), args.strict
    )


def _import_history(warehouse: Warehouse, args: Arguments) -> None:
    """Start the appending raw tables with rows that were loaded elsewhere."""
    import_history(warehouse, args.exports, [*APPEND_FEEDS, *[BILLING] * args.billing])


def _bronze(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Load all landed feeds into the raw tables."""
    return run_bronze(
        warehouse, _open_landing(warehouse, args), args.expect_bronze, args.drop
    )


def _silver(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Build the cleaned tables from the raw ones."""
    return run_silver(warehouse, args.expect_silver, args.strict)


def _gold(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Publish the star from the cleaned tables."""
    return run_gold(warehouse, args.expect_gold, business_names=args.business_names)


def _count_by_change_type(changes: BillingChanges) -> DataFrame:
    return changes.invoice_lines.groupBy("change_type").count()


def _increment(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Carry newly landed customers and billing through all three layers."""
    return _count_by_change_type(
        refresh.run_incremental_load(
            warehouse,
            _open_landing(warehouse, args),
            args.since,
            _get_expected_rows(args),
        )
    )


def _merge_billing(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Carry newly landed billing alone through all three layers."""
    return _count_by_change_type(
        refresh.apply_landed_billing(
            warehouse,
            _open_landing(warehouse, args),
            args.since,
            _get_expected_rows(args),
        )
    )


def _withdraw(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Remove a billing load from all three layers."""
    return _count_by_change_type(
        refresh.rollback_billing_batch(warehouse, args.batch_id).changes
    )


def _refresh_masters(warehouse: Warehouse, args: Arguments) -> None:
    """Load new or changed customer, material and calendar extracts, and rebuild their dimensions."""
    for feed, figures in refresh.refresh_masters(
        warehouse, _open_landing(warehouse, args)
    ).items():
        report(feed, figures)


def _load(warehouse: Warehouse, args: Arguments) -> None:
    """Load one feed into its raw table. For the orders this resumes their stream."""
    load_feed(
        warehouse,
        _open_landing(warehouse, args),
        FEEDS[args.name],
        create_next_run(warehouse, FEEDS[args.name]),
    )


def _audit(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Reconcile every landed file with the raw tables."""
    audit_landed_files(warehouse, _open_landing(warehouse, args), args.enforce)
    return warehouse.file_audit.read().groupBy("status").count()


def _drop(warehouse: Warehouse, args: Arguments) -> None:
    """Drop a table, for instance to make its stream start over. Its files stay."""
    tables = {table.full_name: table for table in warehouse.declared_tables()}
    if args.table not in tables:
        raise MissingTable(f"{args.table} is none of: {', '.join(tables)}")
    tables[args.table].drop()


def _update_outlets(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Apply new customer extracts and release the quarantined lines that they resolve."""
    return refresh.apply_landed_customers(warehouse, _open_landing(warehouse, args))


def _rescue(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Collect the malformed records of the landed files in a table."""
    store_rescued_records(warehouse, _open_landing(warehouse, args))
    return warehouse.rescued_records.read().groupBy("feed", "reason").count()


def _stream(warehouse: Warehouse, args: Arguments) -> None:
    """Let a stream process the files that have arrived since its last run."""
    job, feeds = STREAMS[args.name]
    options = (
        {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else None
    )
    if args.exports:
        job(
            warehouse,
            *(
                stream_export(warehouse.spark, args.landing, feed, options)
                for feed in feeds
            ),
        )
    else:
        run = Run()
        landing = _open_landing(warehouse, args)
        files = {
            feed: landing.arriving(
                feed, get_arrivals_folder(warehouse.raw(feed), args.name), options
            )
            for feed in feeds
        }
        job(
            warehouse,
            *(run.loaded(parse_landed_files(files[feed], feed)) for feed in feeds),
        )


def _query(warehouse: Warehouse, args: Arguments) -> DataFrame | None:
    """Run a report on the warehouse, or any query on a folder."""
    result = discover_queries()[args.name](warehouse.spark, args.folder or warehouse)
    return result.write.parquet(args.output) if args.output else result


def _tables(warehouse: Warehouse, args: Arguments) -> DataFrame:
    """Show each table's columns, first rows and totals."""
    for table in warehouse.tables():
        print(table.full_name)
        table.describe().show(1000, truncate=False)
        table.read().show(args.rows)
    return stored_totals(warehouse)


def _unused_folders(warehouse: Warehouse, args: Arguments) -> None:
    """List the folders that no table needs any more. Run it only while no job is writing."""
    for folder in unused_folders(warehouse):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesrefine", description=__doc__)
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}",
            default=layer,
            metavar="SCHEMA",
            help=f"schema of the {layer} layer",
        )
    parser.add_argument(
        "--location",
        help="folder for the schemas' files; by default the catalog chooses",
    )
    parser.add_argument(
        "--grain", choices=GRAINS, default=DAY, help="by what the facts are partitioned"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable, **options) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, **options
        )
        added.set_defaults(action=action)
        return added

    run, history, bronze, silver, gold = map(
        command, (_run, _import_history, _bronze, _silver, _gold)
    )
    merge, update, rescue, stream = map(
        command, (_merge_billing, _update_outlets, _rescue, _stream)
    )
    increment, masters, load, audit = map(
        command, (_increment, _refresh_masters, _load, _audit)
    )
    command(_withdraw).add_argument(
        "batch_id", help="the batch id of the load's raw rows"
    )
    command(_drop).add_argument("table", metavar="SCHEMA.TABLE")
    command(_tables)
    command(_unused_folders)
    stream.add_argument("name", choices=STREAMS)
    load.add_argument("name", choices=FEEDS)
    for loading in (
        run,
        bronze,
        load,
        increment,
        merge,
        update,
        masters,
        audit,
        rescue,
        stream,
    ):
        loading.add_argument("landing", help="the landing folder")
        loading.add_argument(
            "--feed",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="where in it a feed lies",
        )
    for layer, own in zip(LAYERS, (bronze, silver, gold)):
        for building in (run, increment, merge, own):
            building.add_argument(
                f"--expect-{layer}",
                type=int,
                metavar="ROWS",
                help="fail on any other row count",
            )
    for cleaning in (run, silver):
        cleaning.add_argument(
            "--strict",
            action="store_true",
            help="fail on unreadable billing dates or numbers",
        )
    bronze.add_argument(
        "--drop",
        nargs="+",
        default=[],
        choices=[feed.table for feed in ALL_FEEDS],
        metavar="TABLE",
    )
    gold.add_argument(
        "--business-names",
        action="store_true",
        help="also publish the tables with business names",
    )
    for merging in (increment, merge):
        merging.add_argument(
            "--since",
            type=date.fromisoformat,
            help="look at no billing of earlier landing days",
        )
    audit.add_argument(
        "--enforce",
        action="store_true",
        help="fail if a file differs from its raw rows",
    )
    history.add_argument(
        "--billing", action="store_true", help="billing too, to go on with increments"
    )
    history.add_argument("exports", help="folder of raw tables as Parquet")
    stream.add_argument(
        "--exports",
        action="store_true",
        help="read the folder's raw tables, not landed files",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="input per micro-batch; by default all that is waiting",
    )

    queries = discover_queries()
    listing = "\n".join(
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    query = command(
        _query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "folder", nargs="?", help="raw tables as Parquet, or landed files"
    )
    query.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    return parser


def _parse_args(argv: Sequence[str] | None) -> Arguments:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.action is _query
        and not args.folder
        and not supports_warehouse_source(discover_queries()[args.name])
    ):
        parser.error(f"{args.name} needs a folder")
    if unknown := dict(getattr(args, "feed", ())).keys() - FEEDS.keys():
        parser.error(f"no such feed: {', '.join(sorted(unknown))}")
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data fails a check or is not there."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(), args.bronze, args.silver, args.gold, args.location, args.grain
    )
    try:
        result = args.action(warehouse, args)
    except (ExpectationFailed, FileNotFoundError, MissingTable) as failure:
        logger.error("%s", failure)
        return 1
    if result is not None:
        result.show(args.rows, truncate=False)
    return 0
