"""Test that updates compare old and new daily sales lazily. All rows and files are synthetic."""

from datetime import date
from unittest import mock

from salesrefine.jobs import incremental
from salesrefine.jobs.refresh import run_incremental_load, rollback_billing_batch
from salesrefine.queries.incremental import _build_warehouse_from_exports
from salesrefine.sinks.tables import Table
from salesrefine.sources.feeds import BILLING
from tests.support import billing_row, values, write_tables


def test_restated_days_are_lazy_cached_and_unaffected_by_later_updates(spark, tmp_path):
    rows = [billing_row("A")] * 2 + [
        billing_row(None, fkdat=None, kunnr=None, netwr=None)
    ]
    rows += [billing_row("resent", fkdat="20240305", matnr=None, batch_id="c")]
    lines = [
        "A|10|F2|20240401|C1|1|7,00",
        "B|10|F2||C1|1|2,00",
        "resent|10|F2|20240305|C1|1|10,00",
    ]
    csv_bytes = "\n".join(
        ["VBELN|POSNR|FKART|FKDAT|KUNNR|FKIMG|NETWR", *lines]
    ).encode()
    folder = write_tables(
        tmp_path, {BILLING: rows}, {"billing/ingest_date=2025-07-01/a.csv": csv_bytes}
    )
    warehouse = _build_warehouse_from_exports(spark, folder)
    with mock.patch.object(
        incremental, "_changed_days", wraps=incremental._changed_days
    ) as changed_days_spy:
        load_changes = run_incremental_load(warehouse, folder)
        rollback_changes = rollback_billing_batch(warehouse, "b").changes
        assert changed_days_spy.call_count == 0
        assert values(
            load_changes.restated_days, *load_changes.restated_days.columns
        ) == [
            (None, 1, 2, None, 2),
            (date(2024, 3, 1), 1, 0, 10, None),
            (date(2024, 4, 1), 0, 1, None, 7),
        ]
        assert values(
            rollback_changes.restated_days, *rollback_changes.restated_days.columns
        ) == [(None, 2, 1, 2, 2)]
        assert changed_days_spy.call_count == 2


def test_snapshot_retains_rows_after_partition_overwrite(spark, warehouse):
    table = Table(warehouse.silver, "parts", ["part"])
    table.replace(spark.range(4).selectExpr("id", "string(id % 2) AS part"))
    snapshot_df = table.snapshot([("1",), ("2",)])
    empty_snapshot_df = table.snapshot([("2",)])
    table.replace(spark.range(7, 9).selectExpr("id", "string(id % 3) AS part"))
    assert snapshot_df.columns == empty_snapshot_df.columns == ["id"]
    assert (values(snapshot_df, "id"), values(empty_snapshot_df, "id")) == ([1, 3], [])
