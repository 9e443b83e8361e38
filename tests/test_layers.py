"""End-to-end tests for layer outputs, data quality checks and failure recovery. Rows written here are synthetic."""

import pytest

from salesrefine.analytics.sales import (
    monthly_sales_by_region_brand,
    town_sales_with_weather,
)
from salesrefine.datasets import read_without_metadata, open_sales_data
from salesrefine.expectations import ExpectationFailed
from salesrefine.jobs import gold, silver
from salesrefine.jobs.bronze import bronze_summary, import_history, run_bronze
from salesrefine.jobs.refresh import run_all_layers
from salesrefine.plans.sales import resolve_noting_orphans
from salesrefine.quality.gates import layer_row_count_gate
from salesrefine.quality.outlets import (
    net_value_preservation_check,
    orphan_outlet_suggestions,
    outlet_join_coverage,
)
from salesrefine.queries.gold import landing_to_gold_run
from salesrefine.queries.silver import build_invoice_warehouse
from salesrefine.sinks.lineage import Run
from salesrefine.sources.feeds import (
    BILLING,
    CUSTOMER,
    DELIMITED_FEEDS,
    ORDERS,
    WEATHER,
)
from salesrefine.warehouse import Warehouse
from tests import odd_data, plain_readers
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    stop_at,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def after_landing(tmp_path_factory):
    """Write the raw tables expected after loading the edge-case files into the edge-case tables."""
    tables = odd_data.tables()
    files = odd_data.files()
    for feed in DELIMITED_FEEDS:
        tables[feed] = tables[
            feed
        ] * feed.appends + plain_readers.parse_delimited_files(files, feed)
    return write_tables(tmp_path_factory.mktemp("loaded"), tables)


@pytest.fixture(scope="module")
def built(spark, odd):
    """Build a warehouse to completion after a failed bronze check and an interrupted silver run."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        import_history(warehouse, odd)
    with pytest.raises(
        ExpectationFailed,
        match="bronze layer: expected 14 rows, found 13, difference -1",
    ):
        run_all_layers(warehouse, odd, {"bronze": 14})
    assert not warehouse.customers.exists() and not warehouse.raw(BILLING).exists()
    with stop_at(warehouse.invoices):
        run_all_layers(warehouse, odd)
    run_all_layers(warehouse, odd, {"bronze": 13, "silver": 2, "gold": 2})
    return warehouse


def test_landing_files_populate_daily_sales_fact(spark, odd, after_landing):
    result_df = landing_to_gold_run(spark, odd)
    assert values(result_df, "outlet_id") == ["NEW", "X1"]
    assert_same_rows(
        result_df, run_sql_definition("gold_fact_sales_daily", after_landing)
    )


def test_empty_landing_folder_builds_empty_tables(warehouse, tmp_path):
    assert (
        dict(values(run_all_layers(warehouse, tmp_path), "table_name", "row_count"))[
            "fact_sales_daily"
        ]
        == 0
    )
    assert values(bronze_summary(warehouse), "row_count", "batch_count") == [
        (0, 0)
    ] * 6 + [(0, None)]


def test_resumed_run_has_no_duplicates(built, after_landing):
    assert_same_rows(
        read_without_metadata(built.daily_sales),
        run_sql_definition("gold_fact_sales_daily", after_landing),
    )
    assert_same_rows(
        read_without_metadata(built.dim_product),
        run_sql_definition("gold_dim_product", after_landing),
    )
    assert_same_rows(
        read_without_metadata(built.dim_date),
        run_sql_definition("gold_dim_date", after_landing),
    )
    assert built.customers.read().count() == len(
        run_sql_definition("silver_customer", after_landing)
    )


def test_tables_from_same_run_share_lineage_metadata(built):
    tables = [
        built.orders,
        *(table for table in built.tables() if table.schema is built.gold),
    ]
    assert (
        len(
            {
                lineage
                for table in tables
                for lineage in values(table.read(), "transform_timestamp", "batch_id")
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    "report",
    [
        layer_row_count_gate,
        monthly_sales_by_region_brand,
        net_value_preservation_check,
        orphan_outlet_suggestions,
        outlet_join_coverage,
        town_sales_with_weather,
    ],
)
def test_reports_accept_warehouse_as_source(spark, built, after_landing, report):
    assert_same_rows(
        report(spark, built), run_sql_definition(report.__name__, after_landing)
    )


def test_row_count_mismatch_fails_run(spark, built):
    with pytest.raises(
        ExpectationFailed, match=r"gold layer: expected 0 rows, found 2, difference \+2"
    ):
        gold.run_gold(built, expected_rows=0)
    with pytest.raises(
        ExpectationFailed, match="silver layer: expected 3 rows, found 2, difference -1"
    ):
        layer_row_count_gate(spark, built, {"bronze": 13, "silver": 3}, enforce=True)


def test_bronze_load_is_idempotent_and_reloads_dropped_tables(warehouse, odd):
    files = odd_data.files()
    rows_by_feed = {
        feed: plain_readers.parse_delimited_files(files, feed)
        for feed in DELIMITED_FEEDS
    }
    rows_by_feed |= {
        ORDERS: plain_readers.parse_order_rows(files),
        WEATHER: plain_readers.parse_weather_rows(files),
    }
    expected = {("distributor_master_raw", 7, 1, 0, None)}
    for feed, feed_rows in rows_by_feed.items():
        rescued_count = sum(row["rescued_data"] is not None for row in feed_rows)
        expected.add(
            (
                feed.table,
                len(feed_rows),
                len({row["source_file"] for row in feed_rows}),
                rescued_count,
                1,
            )
        )
    assert (
        set(map(tuple, run_bronze(warehouse, odd, run=Run("first")).collect()))
        == expected
    )
    assert (
        set(
            map(
                tuple,
                run_bronze(
                    warehouse, odd, drop=["sfa_orders"], run=Run("second")
                ).collect(),
            )
        )
        == expected
    )
    assert [
        warehouse.raw(feed).read().first().batch_id for feed in (CUSTOMER, ORDERS)
    ] == ["first", "second"]


def test_cleaning_metrics_account_for_every_row(spark, warehouse, odd):
    data = open_sales_data(spark, odd)
    funnel = {
        row["step"]: row for row in run_sql_definition("billing_cleaning_funnel", odd)
    }
    metrics = silver.store_billing(warehouse, data.raw(BILLING), itemize=True)
    step_by_metric = {
        "exact_repeats": "exact_dedup",
        "older_versions": "key_dedup",
        "test_rows": "test_exclusion",
    }
    assert all(
        metrics[metric] == funnel[step]["removed"] > 0
        for metric, step in step_by_metric.items()
    )
    assert all(
        metrics[step] == funnel[step]["row_count"]
        for step in ("invoices", "credit_memos", "other_types")
    )
    assert silver.store_orders(warehouse, data.raw(ORDERS), Run()) == {
        "rows_read": len(odd_data.tables()[ORDERS]),
        "rows_not_pending": len(run_sql_definition("accepted_order_sends", odd)),
        "rows_written": len(run_sql_definition("silver_orders_clean", odd)),
        "zones_assumed": len(run_sql_definition("orders_with_assumed_zone", odd)),
    }


def test_strict_cleaning_fails_on_unparseable_values_without_publishing(
    spark, warehouse, odd
):
    with pytest.raises(ExpectationFailed, match="unreadable"):
        silver.store_billing_lines(
            warehouse, open_sales_data(spark, odd).raw(BILLING), strict=True
        )
    assert not warehouse.tables()


def test_resolve_invoices_is_validated_idempotent_and_restores_unknown_member(
    spark, odd, monkeypatch
):
    data = open_sales_data(spark, odd)
    warehouse = build_invoice_warehouse(data, data.raw(BILLING))
    warehouse.dim_outlet.replace(
        warehouse.dim_outlet.read().filter("outlet_id IS DISTINCT FROM 'UNKNOWN'")
    )
    faults = {
        "orphans": lambda df: df.replace("UNKNOWN", "?"),
        "row count": lambda df: df.union(df),
    }
    for error_pattern, inject_fault in faults.items():
        with monkeypatch.context() as patch, pytest.raises(
            ExpectationFailed, match=error_pattern
        ):
            patch.setattr(
                silver,
                "resolve_noting_orphans",
                lambda *args: inject_fault(resolve_noting_orphans(*args)),
            )
            silver.resolve_invoices(warehouse, Run())
    assert_same_rows(
        read_without_metadata(warehouse.invoices),
        run_sql_definition("silver_fact_billing", odd),
    )
    with pytest.raises(ExpectationFailed, match="orphans"):
        outlet_join_coverage(spark, warehouse, enforce=True)
    for _ in range(2):
        silver.resolve_invoices(warehouse, Run())
    assert_same_rows(
        read_without_metadata(warehouse.dim_outlet),
        run_sql_definition("gold_dim_outlet", odd),
    )
    assert_same_rows(
        read_without_metadata(warehouse.invoices),
        run_sql_definition("silver_resolve_unknown", odd),
    )
    assert_same_rows(
        read_without_metadata(warehouse.quarantine),
        run_sql_definition("silver_quarantine_customers", odd),
    )


def test_distinct_outlets_metric_counts_null_once_and_exposes_duplicate_keys(
    spark, warehouse, tmp_path, monkeypatch
):
    customers_df = open_sales_data(
        spark,
        write_tables(tmp_path, {CUSTOMER: [{"kunnr": "C1"}, {"kunnr": None}] * 2}),
    ).customers
    assert gold.publish_outlets(warehouse, customers_df, Run()) == {
        "rows_written": 3,
        "distinct_outlets": 3,
    }
    monkeypatch.setattr(
        gold, "outlet_dimension", lambda df: df.selectExpr("customer_id AS outlet_id")
    )
    assert gold.publish_outlets(warehouse, customers_df, Run()) == {
        "rows_written": 4,
        "distinct_outlets": 2,
    }
