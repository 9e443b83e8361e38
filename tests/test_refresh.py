"""Test that fact tables match a full rebuild after an incremental load, rollback or master data refresh.

All rows and files are synthetic.
"""

import os
import shutil
import subprocess
import sys
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from salesrefine.datasets import read_without_metadata
from salesrefine.expectations import ExpectationFailed
from salesrefine.jobs.audit import audit_landed_files
from salesrefine.jobs.bronze import run_bronze
from salesrefine.jobs.gold import run_gold
from salesrefine.jobs.refresh import (
    refresh_masters,
    run_all_layers,
    run_incremental_load,
    rollback_billing_batch,
)
from salesrefine.jobs.silver import run_silver
from salesrefine.queries.incremental import (
    billing_batch_rollback,
    landing_incremental_run,
)
from salesrefine.sources.feeds import BILLING, CUSTOMER, ORDERS
from salesrefine.warehouse import Warehouse
from tests import odd_data, plain_readers
from tests.support import (
    LOADED,
    billing_row,
    write_landing_files,
    run_sql_definition,
    stop_at,
    values,
    write_tables,
)

FIRST_DAY = "billing/ingest_date=2025-07-01/a.csv"
SECOND_DAY = "billing/ingest_date=2025-07-02/a.csv"


def make_billing_file(*lines):
    """Build billing file contents from (document, day of June, customer, value) tuples, all with the same change date."""
    rows = (
        f"{doc}|10|F2|202506{day:02}|20250630|{customer}|1|{value},00"
        for doc, day, customer, value in lines
    )
    return "\n".join(
        ["VBELN|POSNR|FKART|FKDAT|AEDAT|KUNNR|FKIMG|NETWR", *rows]
    ).encode()


def get_reconciled_invoice_lines(warehouse):
    """Return the invoice lines after asserting that the quarantine and both daily fact tables match them."""
    lines = values(
        warehouse.invoices.read(),
        "billing_doc",
        "billing_date",
        "customer_id",
        "net_value",
    )
    expected = sorted((line[1:] for line in lines), key=str)
    assert (
        values(
            warehouse.daily_sales.read(), "billing_date", "outlet_id", "total_net_value"
        )
        == expected
    )
    assert (
        values(
            warehouse.daily_sales_by_customer.read(),
            "billing_date",
            "customer_id",
            "total_net_value",
        )
        == expected
    )
    assert values(warehouse.quarantine.read(), "billing_doc") == [
        line[0] for line in lines if line[2] == "UNKNOWN"
    ]
    return {doc: (day.day, customer, int(value)) for doc, day, customer, value in lines}


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    """Return a directory containing a small landing area and the warehouse built from it."""
    base_dir = tmp_path_factory.mktemp("original")
    files = {
        FIRST_DAY: make_billing_file(
            ("A", 1, "C1", 9), ("K", 2, "C1", 1), ("Q", 3, "C2", 4)
        ),
        "customer/KNA1.csv": b"KUNNR\nC1",
        "orders/ingest_date=2025-07-01/a.jsonl": b'{"orderId": "1", "syncStatus": "SYNCED", "batteryPct": 80}',
    }
    warehouse = Warehouse(spark, "raw", "clean", "sales", str(base_dir / "warehouse"))
    run_all_layers(warehouse, write_landing_files(base_dir / "landing", files))
    run_gold(warehouse, business_names=True)
    return base_dir


@pytest.fixture
def copy(spark, original, tmp_path):
    """Return copies of the original warehouse and its landing directory, using schema names new to the catalog.

    Order files are excluded because a streaming checkpoint stores absolute paths and cannot be copied.
    """
    schema_names = [schema.name for schema in Warehouse.scratch(spark).schemas]
    for source_schema, target_schema in zip(("raw", "clean", "sales"), schema_names):
        shutil.copytree(
            original / "warehouse" / source_schema, tmp_path / target_schema
        )
    landing = shutil.copytree(
        original / "landing",
        tmp_path / "landing",
        ignore=shutil.ignore_patterns("orders"),
    )
    return Warehouse(spark, *schema_names, str(tmp_path)), landing


INITIAL_INVOICE_LINES = {"A": (1, "C1", 9), "K": (2, "C1", 1), "Q": (3, "UNKNOWN", 4)}


def test_merged_correction_with_same_change_date_persists_after_rebuild_and_full_run(
    copy,
):
    warehouse, landing = copy
    unchanged_paths = {
        table: table.location(("2025-06-02",))
        for table in (warehouse.invoices, warehouse.daily_sales)
    }
    unchanged_paths[warehouse.raw(BILLING)] = warehouse.raw(BILLING).location(
        ("2025-07-01",)
    )
    run_incremental_load(
        warehouse,
        write_landing_files(
            landing,
            {SECOND_DAY: make_billing_file(("A", 1, "C1", 5), ("B", 4, "C1", 2))},
        ),
    )
    expected = INITIAL_INVOICE_LINES | {"A": (1, "C1", 5), "B": (4, "C1", 2)}
    assert get_reconciled_invoice_lines(warehouse) == expected
    assert all(path in table.folders() for table, path in unchanged_paths.items())
    run_silver(warehouse)
    assert get_reconciled_invoice_lines(warehouse) == expected
    run_all_layers(warehouse, landing)
    assert get_reconciled_invoice_lines(warehouse) == expected
    assert warehouse.raw(ORDERS).read().count() == 1


def test_modified_billing_file_replaces_its_rows_and_rerun_is_noop(spark, copy):
    warehouse, landing = copy
    run_incremental_load(
        warehouse,
        write_landing_files(
            landing,
            {FIRST_DAY: make_billing_file(("A", 1, "C1", 7), ("K", 2, "C1", 1))},
        ),
    )
    assert run_incremental_load(warehouse, landing).invoice_lines.isEmpty()
    assert get_reconciled_invoice_lines(warehouse) == {
        "A": (1, "C1", 7),
        "K": INITIAL_INVOICE_LINES["K"],
    }
    assert warehouse.raw(BILLING).read().count() == 2
    for table in (
        warehouse.raw(BILLING),
        warehouse.billing_lines,
        warehouse.invoices,
        warehouse.daily_sales,
    ):
        assert not list(Path(table.location().removeprefix("file:")).rglob("*.parquet"))


def test_incremental_load_is_exactly_once_after_count_mismatch_or_interruption(copy):
    warehouse, landing = copy
    write_landing_files(
        landing,
        {
            SECOND_DAY: make_billing_file(("B", 4, "C2", 2)),
            "customer/KNA1.csv": b"KUNNR\nC2",
        },
    )
    for layer in ("bronze", "silver", "gold"):
        with pytest.raises(
            ExpectationFailed, match=f"{layer} layer: expected 3 rows, found 4"
        ):
            run_incremental_load(warehouse, landing, expected_rows={layer: 3})
    assert get_reconciled_invoice_lines(warehouse) == INITIAL_INVOICE_LINES
    with stop_at(warehouse.raw(BILLING)):
        run_incremental_load(warehouse, landing)
    run_incremental_load(
        warehouse, landing, expected_rows={"bronze": 4, "silver": 4, "gold": 4}
    )
    assert get_reconciled_invoice_lines(warehouse) == INITIAL_INVOICE_LINES | {
        "B": (4, "C2", 2),
        "Q": (3, "C2", 4),
    }
    assert values(warehouse.raw(CUSTOMER).read(), "kunnr") == ["C1", "C2"]


def test_failed_row_count_check_leaves_each_layer_unchanged(copy):
    warehouse, landing = copy
    write_landing_files(landing, {FIRST_DAY: make_billing_file(("A", 1, "C1", 9))})
    jobs_by_table = {
        warehouse.raw(BILLING): lambda expected_rows: run_bronze(
            warehouse, landing, expected_rows
        ),
        warehouse.invoices: lambda expected_rows: run_silver(warehouse, expected_rows),
        warehouse.daily_sales: lambda expected_rows: run_gold(warehouse, expected_rows),
    }
    for table, run_job in jobs_by_table.items():
        with pytest.raises(ExpectationFailed, match="expected 3 rows, found 1"):
            run_job(3)
        assert table.read().count() == 3
        run_job(1)
        assert table.read().count() == 1


def test_rollback_recovers_from_interruption_and_is_idempotent(copy):
    warehouse, landing = copy
    run_incremental_load(
        warehouse,
        write_landing_files(
            landing,
            {SECOND_DAY: make_billing_file(("A", 5, "C9", 5), ("B", 4, "C1", 2))},
        ),
    )
    batch_id = warehouse.raw(BILLING).read([("2025-07-02",)]).first().batch_id
    with stop_at(warehouse.billing_lines):
        rollback_billing_batch(warehouse, batch_id)
    assert [
        rollback_billing_batch(warehouse, batch_id).rows_removed for _ in range(2)
    ] == [2, 0]
    assert get_reconciled_invoice_lines(warehouse) == INITIAL_INVOICE_LINES
    assert warehouse.raw(BILLING).partitions() == [("2025-07-01",)]


def test_master_refresh_updates_dimensions_and_audit_detects_unloaded_files(copy):
    warehouse, landing = copy
    write_landing_files(
        landing,
        {"customer/KNA1.csv": b"KUNNR\nC1\nC2", "material/MARA.csv": b"MATNR\n7"},
    )
    with pytest.raises(ExpectationFailed, match="2 landed files differ"):
        audit_landed_files(warehouse, landing, enforce=True)
    assert {
        feed: list(metrics.values())
        for feed, metrics in refresh_masters(warehouse, landing).items()
    } == {
        "customer": [1, 2, 3, 3],
        "material": [1, 1, 1, 1],
        "calendar": [0, 0, 0, 0],
    }
    assert get_reconciled_invoice_lines(warehouse) == INITIAL_INVOICE_LINES | {
        "Q": (3, "C2", 4)
    }
    assert audit_landed_files(warehouse, landing, enforce=True) == {
        "rows_written": 3,
        "mismatches": 0,
    }


def test_new_process_resumes_order_stream_and_builds_silver(spark, original, tmp_path):
    warehouse = Warehouse(spark, "raw", "clean", "sales", str(original / "warehouse"))
    landing = original / "landing"
    write_landing_files(
        landing,
        {
            "orders/ingest_date=2025-07-02/b.jsonl": b'{"orderId": "2", "syncStatus": "SYNCED"}'
        },
    )
    options = [
        "--bronze=raw",
        "--silver=clean",
        "--gold=sales",
        f"--location={warehouse.location}",
    ]
    commands = [[*options, "load", "orders", str(landing)], [*options, "silver"]]
    script = f"from salesrefine.cli import main; raise SystemExit(any(map(main, {commands})))"
    checkpoint_dir = Path(
        write_landing_files(tmp_path / "shared", {"of someone else.txt": b"stays"})
    )
    submit_args = f"--master local[2] -c spark.sql.shuffle.partitions=2 -c spark.checkpoint.dir={checkpoint_dir} pyspark-shell"
    env = os.environ | {
        "PYTHONPATH": str(Path(__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": submit_args,
    }
    assert values(read_without_metadata(warehouse.orders), "orderid") == ["1"]
    subprocess.run(
        [sys.executable, "-c", script], check=True, cwd=tmp_path, env=env, timeout=900
    )
    assert values(warehouse.raw(ORDERS).read(), "orderid", "batterypct") == [
        ("1", "80"),
        ("2", None),
    ]
    assert values(read_without_metadata(warehouse.orders), "orderid") == ["1", "2"]
    assert [path.name for path in checkpoint_dir.rglob("*") if path.is_file()] == [
        "of someone else.txt"
    ]


def test_incremental_run_reports_daily_totals_before_and_after(spark, tmp_path):
    tables = odd_data.tables()
    files = odd_data.files()
    future_ts = datetime(2200, 1, 1, tzinfo=UTC)
    tables[BILLING].append(billing_row("N1", netwr="99,00", ingest_timestamp=future_ts))
    folders = [write_tables(tmp_path / "before", tables, files)]
    for feed in (BILLING, CUSTOMER):
        landed_rows = plain_readers.parse_delimited_files(files, feed)
        tables[feed] += [
            row | {"ingest_timestamp": future_ts + timedelta(1)} for row in landed_rows
        ]
    folders.append(write_tables(tmp_path / "after", tables))
    definitions_by_table = {
        "fact_billing": ("silver_resolve_unknown", "net_value"),
        "fact_credit_memo": ("silver_fact_credit_memo", "net_value"),
        "quarantine_unresolved_customer": ("silver_quarantine_customers", "net_value"),
        "fact_sales_daily": ("gold_fact_sales_daily", "total_net_value"),
    }
    expected = set()
    for table, (name, value_column) in definitions_by_table.items():
        sql = (
            f"SELECT billing_date, count(*), sum({value_column}) FROM result GROUP BY 1"
        )
        before, after = (
            {
                day: totals
                for day, *totals in map(
                    dict.values, run_sql_definition(name, folder, sql)
                )
            }
            for folder in folders
        )
        for day in {*before, *after}:
            counts, sums = zip(before.get(day, (0, None)), after.get(day, (0, None)))
            expected.add((table, day, *counts, *sums))
    assert (
        set(map(tuple, landing_incremental_run(spark, folders[0]).collect()))
        == expected
    )


def test_rollback_reports_removed_restored_and_reverted_lines(
    shuffling_spark, tmp_path
):
    bad_batch = {
        "batch_id": "bad",
        "ingest_timestamp": LOADED + timedelta(1),
        "ingest_date": date(2024, 3, 3),
    }
    good_rows = [billing_row(doc) for doc in ("resent", "corrected", "cancelled", None)]
    bad_rows = [
        *[billing_row("resent", **bad_batch)] * 2,
        billing_row(
            " corrected", netwr="99,00", kunnr="C2", fkdat="20240401", **bad_batch
        ),
        billing_row("cancelled", fkart="S1", **bad_batch),
        billing_row("new", **bad_batch),
        billing_row(None, netwr="5,00", **bad_batch),
    ]
    folder = write_tables(
        tmp_path, {BILLING: good_rows + bad_rows, CUSTOMER: [{"kunnr": "C1"}]}
    )
    default_date = date(2024, 3, 1)
    default_value = Decimal(10)
    assert set(
        map(tuple, billing_batch_rollback(shuffling_spark, folder).collect())
    ) == {
        (
            "corrected",
            "10",
            "REVERTED",
            date(2024, 4, 1),
            default_date,
            "UNKNOWN",
            "C1",
            Decimal(99),
            default_value,
        ),
        (
            "cancelled",
            "10",
            "RESTORED",
            None,
            default_date,
            None,
            "C1",
            None,
            default_value,
        ),
        ("new", "10", "REMOVED", default_date, None, "C1", None, default_value, None),
        (
            None,
            "10",
            "REVERTED",
            default_date,
            default_date,
            "C1",
            "C1",
            Decimal(5),
            default_value,
        ),
    }


@pytest.mark.parametrize("query", [landing_incremental_run, billing_batch_rollback])
def test_empty_tables_produce_empty_results(spark, empty, query):
    assert query(spark, empty).isEmpty()
