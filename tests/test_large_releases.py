"""Tests for quarantine release when the outlet dimension is too large to broadcast. All test data is synthetic."""

from salesrefine.datasets import open_sales_data
from salesrefine.jobs.incremental import release_quarantine, upsert_outlets
from salesrefine.jobs.silver import resolve_invoices
from salesrefine.operators.sizing import estimated_bytes
from salesrefine.queries.silver import build_invoice_warehouse
from salesrefine.sinks.lineage import Run
from salesrefine.sources.feeds import BILLING, CUSTOMER
from tests.support import billing_row, values, write_tables


def test_release_writes_one_file_per_partition_when_outlets_just_exceed_broadcast_threshold(
    spark, tmp_path
):
    session = spark.newSession()
    customer_ids = sorted(f"C{index}" for index in range(40))
    billing_rows = [
        billing_row(customer_id, kunnr=customer_id) for customer_id in customer_ids
    ]
    data = open_sales_data(
        session, write_tables(tmp_path / "start", {BILLING: billing_rows})
    )
    customers_dir = write_tables(
        tmp_path / "later",
        {CUSTOMER: [{"kunnr": customer_id} for customer_id in customer_ids]},
    )
    warehouse = build_invoice_warehouse(data, data.raw(BILLING))
    resolve_invoices(warehouse, Run())
    upsert_outlets(
        warehouse, open_sales_data(session, customers_dir).raw(CUSTOMER), Run()
    )

    outlet_id_bytes = estimated_bytes(warehouse.dim_outlet.read().select("outlet_id"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", outlet_id_bytes)
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert values(release_quarantine(warehouse, Run()), "customer_id") == customer_ids
    assert values(warehouse.invoices.read(), "customer_id") == customer_ids
    assert len(warehouse.invoices.read().inputFiles()) == 1
