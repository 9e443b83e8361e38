"""Tests that incremental jobs match a full rebuild and report their net changes from the initial state."""

from collections import defaultdict
from datetime import timedelta

import pytest

from salesrefine.datasets import read_without_metadata, open_sales_data
from salesrefine.jobs.gold import publish_daily_sales
from salesrefine.jobs.incremental import merge_billing, upsert_outlets
from salesrefine.jobs.refresh import apply_landed_customers
from salesrefine.jobs.silver import resolve_invoices, store_customers
from salesrefine.queries import incremental
from salesrefine.queries.silver import build_invoice_warehouse
from salesrefine.sinks.lineage import Run
from salesrefine.sources.feeds import BILLING, CUSTOMER
from salesrefine.warehouse import Warehouse
from tests import odd_data, plain_readers
from tests.support import (
    LOADED,
    assert_same_rows,
    billing_row,
    build_raw_table,
    run_sql_definition,
    stop_at,
    values,
    write_tables,
)

TABLE_BY_QUERY = {
    "silver_resolve_unknown": "invoices",
    "silver_fact_credit_memo": "credit_memos",
    "silver_quarantine_customers": "quarantine",
    "gold_dim_outlet": "dim_outlet",
    "gold_fact_sales_daily": "daily_sales",
}


@pytest.fixture(scope="module")
def earlier(tmp_path_factory):
    """Write the edge-case tables with only the billing rows ingested before the cutoff date."""
    tables = odd_data.tables()
    tables[BILLING] = [
        row
        for row in tables[BILLING]
        if row["ingest_date"] < incremental.DEFAULT_CUTOFF_DATE
    ]
    return write_tables(tmp_path_factory.mktemp("earlier"), tables)


def incoming_customer_rows():
    rows = plain_readers.parse_delimited_files(odd_data.files(), CUSTOMER)
    return [row | {"ingest_timestamp": LOADED + timedelta(days=999)} for row in rows]


@pytest.fixture(scope="module")
def later(tmp_path_factory):
    """Write the edge-case tables with the incoming customer rows appended."""
    tables = odd_data.tables()
    tables[CUSTOMER] += incoming_customer_rows()
    return write_tables(tmp_path_factory.mktemp("later"), tables)


def build_warehouse(spark, data_dir):
    data = open_sales_data(spark, data_dir)
    warehouse = build_invoice_warehouse(
        data, data.raw(BILLING), Warehouse.scratch(spark)
    )
    resolve_invoices(warehouse, Run())
    publish_daily_sales(warehouse, warehouse.invoices.read(), Run("start"))
    return warehouse


def assert_matches_full_rebuild(warehouse, data_dir):
    for query_name, table_name in TABLE_BY_QUERY.items():
        assert_same_rows(
            read_without_metadata(getattr(warehouse, table_name)),
            run_sql_definition(query_name, data_dir),
        )


def changes(start, end, *key_columns):
    """Return ``(old, new)`` for each key whose row changed, using an empty dict for a missing row."""
    old, new = (
        {tuple(row[column] for column in key_columns): row for row in rows}
        for rows in (start, end)
    )
    return [
        (old.get(key, {}), new.get(key, {}))
        for key in {*old, *new}
        if old.get(key) != new.get(key)
    ]


def change_type(old, new):
    return "UPDATE" if old and new else "INSERT" if new else "DELETE"


def test_merge_reports_net_changes(shuffling_spark, earlier, odd):
    business_columns_sql = "SELECT * EXCLUDE (ingest_timestamp, batch_id) FROM result"
    start, end = (
        run_sql_definition("silver_fact_billing", data_dir, business_columns_sql)
        for data_dir in (earlier, odd)
    )
    expected = []
    for old, new in changes(start, end, "billing_doc", "line_item"):
        row = {column: (old or new)[column] for column in ("billing_doc", "line_item")}
        for column in ("changed_date", "net_value"):
            row |= {f"old_{column}": old.get(column), f"new_{column}": new.get(column)}
        expected.append(row | {"change_type": change_type(old, new)})
    assert {row["change_type"] for row in expected} == {"INSERT", "UPDATE", "DELETE"}
    assert_same_rows(
        incremental.fact_billing_incremental_merge(shuffling_spark, odd), expected
    )


def test_restatement_reports_changed_days(spark, earlier, odd):
    snapshots_by_day = defaultdict(lambda: {"before": set(), "after": set()})
    for snapshot, data_dir in (("before", earlier), ("after", odd)):
        for row in run_sql_definition("gold_fact_sales_daily", data_dir):
            snapshots_by_day[row["billing_date"]][snapshot].add(
                (row["total_net_value"], *row.values())
            )
    expected = []
    for day, snapshots in snapshots_by_day.items():
        row = {"billing_date": day}
        for snapshot, rows in snapshots.items():
            amounts = [amount for amount, *_ in rows if amount is not None]
            row |= {
                f"rows_{snapshot}": len(rows),
                f"net_value_{snapshot}": sum(amounts) if amounts else None,
            }
        if snapshots["before"] != snapshots["after"]:
            expected.append(row)
    assert_same_rows(incremental.daily_sales_late_restatement(spark, odd), expected)


def test_interrupted_merge_completes_on_retry(spark, earlier, odd):
    warehouse = build_warehouse(spark, earlier)
    all_billing_df = open_sales_data(spark, odd).raw(BILLING)
    with stop_at(warehouse.daily_sales):
        merge_billing(warehouse, all_billing_df, Run())
    assert_same_rows(
        read_without_metadata(warehouse.daily_sales),
        run_sql_definition("gold_fact_sales_daily", earlier),
    )
    merge_billing(warehouse, all_billing_df, Run())
    folders_before = sorted(warehouse.invoices.folders())
    rerun_result = merge_billing(warehouse, all_billing_df, Run())
    assert rerun_result.invoice_lines.isEmpty() and rerun_result.restated_days.isEmpty()
    assert sorted(warehouse.invoices.folders()) == folders_before
    assert_matches_full_rebuild(warehouse, odd)


def test_corrections_rewrite_only_affected_partitions_and_stale_versions_are_ignored(
    spark, tmp_path
):
    initial_rows = [
        billing_row("other month", fkdat="20240101"),
        billing_row("other day", fkdat="20240305"),
        billing_row("moved"),
        billing_row("cancelled", fkdat="20240201"),
    ]
    corrections = [
        billing_row("moved", fkdat="20240401", aedat="20240402"),
        billing_row("cancelled", fkdat="20240201", fkart="S1", aedat="20240402"),
    ]
    warehouse = build_warehouse(spark, write_tables(tmp_path, {BILLING: initial_rows}))
    fact_tables = (warehouse.invoices, warehouse.quarantine, warehouse.daily_sales)
    unaffected_locations = [table.location(("2024-03-05",)) for table in fact_tables]
    for batch_id, batch_rows in (("correction", corrections), ("resend", initial_rows)):
        merge_billing(
            warehouse,
            spark.createDataFrame(build_raw_table(BILLING, batch_rows)),
            Run(batch_id),
        )
    days = [
        (str(day), batch_id)
        for day, batch_id in values(
            warehouse.daily_sales.read(), "billing_date", "batch_id"
        )
    ]
    assert days == [
        ("2024-01-01", "start"),
        ("2024-03-05", "start"),
        ("2024-04-01", "correction"),
    ]
    assert [
        table.location(("2024-03-05",)) for table in fact_tables
    ] == unaffected_locations
    assert values(warehouse.invoices.read(), "billing_doc") == [
        "moved",
        "other day",
        "other month",
    ]


def test_upsert_reports_new_and_changed_outlets(spark, odd, later):
    result_df = incremental.dim_outlet_upsert(spark, odd)
    outlet_changes = changes(
        run_sql_definition("gold_dim_outlet", odd),
        run_sql_definition("gold_dim_outlet", later),
        "outlet_id",
    )
    expected = [
        new | {"change_type": change_type(old, new)} for old, new in outlet_changes
    ]
    assert_same_rows(
        result_df,
        [{column: row[column] for column in result_df.columns} for row in expected],
    )


def test_quarantine_release_reports_released_lines(spark, odd, later):
    result_df = incremental.quarantine_release(spark, odd)
    start, end = (
        run_sql_definition("silver_quarantine_customers", data_dir)
        for data_dir in (odd, later)
    )
    expected = [
        old | {"outlet_id": old["customer_id"]}
        for old, _ in changes(start, end, "billing_doc", "line_item")
    ]
    assert expected
    assert_same_rows(
        result_df,
        [{column: row[column] for column in result_df.columns} for row in expected],
    )


def test_interrupted_quarantine_release_completes_on_retry(spark, odd, later):
    warehouse = build_warehouse(spark, odd)
    store_customers(warehouse, open_sales_data(spark, odd).raw(CUSTOMER))
    with stop_at(warehouse.quarantine):
        apply_landed_customers(warehouse, odd)
    assert not apply_landed_customers(warehouse, odd).isEmpty()
    assert upsert_outlets(
        warehouse,
        spark.createDataFrame(build_raw_table(CUSTOMER, incoming_customer_rows())),
        Run(),
    ).isEmpty()
    assert_matches_full_rebuild(warehouse, later)


@pytest.mark.parametrize(
    "query", [incremental.daily_sales_late_restatement, incremental.quarantine_release]
)
def test_empty_tables_produce_no_changes(spark, empty, query):
    assert query(spark, empty).isEmpty()
