"""Test that invoice resolution computes its control totals without an extra scan. All rows are synthetic."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from salesrefine.datasets import read_without_metadata
from salesrefine.expectations import ExpectationFailed
from salesrefine.jobs import incremental, silver
from salesrefine.jobs.refresh import rollback_billing_batch
from salesrefine.operators import joins
from salesrefine.plans.sales import resolve_noting_orphans
from salesrefine.queries.incremental import _build_warehouse_from_exports
from salesrefine.sinks.lineage import Run
from salesrefine.sources.feeds import BILLING, CUSTOMER
from tests.support import (
    assert_same_rows,
    billing_row,
    run_sql_definition,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Write billing data where most lines have a null customer and batch ``bad`` updates one line and inserts one."""
    rows = [billing_row(str(i), kunnr=None) for i in range(6)]
    rows += [billing_row("twice")] * 2 + [
        billing_row(None, kunnr="C9", netwr=None),
        billing_row("memo", fkart="G2"),
    ]
    rows += [
        billing_row(billing_doc, aedat="20240402", netwr="99,00", batch_id="bad")
        for billing_doc in ("twice", "new")
    ]
    customers = [{"kunnr": "C1"}, {"kunnr": None}]
    return write_tables(
        tmp_path_factory.mktemp("skewed"), {BILLING: rows, CUSTOMER: customers}
    )


def test_detects_hot_customer_keys_without_rescanning_billing_lines(
    shuffling_spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SPLIT", 2)
    with mock.patch.object(joins, "_hot_keys", wraps=joins._hot_keys) as hot_keys_spy:
        warehouse = _build_warehouse_from_exports(shuffling_spark, skewed)
    key_counts_df = hot_keys_spy.call_args.args[0]
    assert key_counts_df.inputFiles() and not any(
        "billing_lines" in path for path in key_counts_df.inputFiles()
    )
    assert values(joins._hot_keys(key_counts_df), "_hot_key", "_splits") == [(None, 3)]
    assert_same_rows(
        read_without_metadata(warehouse.invoices),
        run_sql_definition("silver_resolve_unknown", skewed),
    )
    assert_same_rows(
        read_without_metadata(warehouse.quarantine),
        run_sql_definition("silver_quarantine_customers", skewed),
    )

    staged_writes = silver.stage_resolution(
        warehouse, silver.read_invoices_as_billed(warehouse).limit(0), Run()
    )
    assert [staged.metrics["rows_written"] for staged in staged_writes] == [0, 0]

    def resolve_with_inflated_values(*args):
        return resolve_noting_orphans(*args).withColumn(
            "net_value", F.col("net_value") + 1
        )

    monkeypatch.setattr(silver, "resolve_noting_orphans", resolve_with_inflated_values)
    with pytest.raises(
        ExpectationFailed, match="net_value changed by 8.00 and the row count by 0"
    ):
        silver.resolve_invoices(warehouse, Run())


def test_rollback_is_validated_against_control_totals_of_rewritten_lines(spark, skewed):
    warehouse = _build_warehouse_from_exports(spark, skewed)
    with mock.patch.object(
        incremental, "stage_resolution", wraps=silver.stage_resolution
    ) as stage_resolution_spy:
        assert rollback_billing_batch(warehouse, "bad").rows_removed == 2
    totals = stage_resolution_spy.call_args.args[-1]
    assert (totals["invoices"], totals["invoice_value"]) == (8, 70)
    assert values(
        warehouse.invoices.read().filter("customer_id = 'C1'"),
        "billing_doc",
        "net_value",
    ) == [("twice", 10)]
