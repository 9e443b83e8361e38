"""Tests for cleaning large order batches with few duplicates. All test data is synthetic."""

from unittest import mock

from salesrefine.datasets import read_without_metadata, open_sales_data
from salesrefine.jobs.silver import store_orders
from salesrefine.operators import dedup
from salesrefine.plans import orders
from salesrefine.queries.silver import silver_orders_clean
from salesrefine.sinks.lineage import Run
from salesrefine.sources.feeds import ORDERS
from tests.support import assert_same_rows, run_sql_definition, write_tables


def test_only_rows_with_duplicate_order_ids_are_ranked(
    spark, warehouse, tmp_path, screened
):
    order_ids = [*map(str, range(50)), "resent", "resent", "resent", None, None]
    rows = [
        {
            "orderid": order_id,
            "syncstatus": "SYNCED",
            "syncedat": f"2024-03-01T10:{minute:02d}:00Z",
        }
        for minute, order_id in enumerate(order_ids)
    ]
    data_dir = write_tables(
        tmp_path, {ORDERS: [*rows, {"orderid": "0", "syncstatus": "PENDING"}]}
    )
    with (
        mock.patch.object(
            dedup, "keep_latest", wraps=dedup.keep_latest
        ) as keep_latest_spy,
        mock.patch.object(orders, "keep_latest", keep_latest_spy),
    ):
        metrics = store_orders(
            warehouse, open_sales_data(spark, data_dir).raw(ORDERS), Run()
        )
    assert keep_latest_spy.call_args.args[0].count() == 5
    assert metrics == {
        "rows_read": 56,
        "rows_not_pending": 55,
        "rows_written": 52,
        "zones_assumed": 0,
    }
    assert_same_rows(
        read_without_metadata(warehouse.orders),
        run_sql_definition("silver_orders_clean", data_dir),
    )


def test_key_prefilter_does_not_change_cleaned_orders(spark, odd, screened):
    assert_same_rows(
        silver_orders_clean(spark, odd), run_sql_definition("silver_orders_clean", odd)
    )
