"""Streams must converge to the batch result regardless of row arrival order or interruptions."""

import json
import os
import random
import time
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from salesrefine.datasets import read_without_metadata, open_sales_data
from salesrefine.sinks.lineage import Run
from salesrefine.sinks.tables import AppendTable
from salesrefine.sources.exports import stream_export
from salesrefine.sources.feeds import BILLING, ORDERS
from salesrefine.sources.landing import LandingFolder
from salesrefine.streaming.billing import maintain_plant_sales, watch_load_quality
from salesrefine.streaming.ingest import ingest_orders, order_field_report
from salesrefine.streaming.orders import (
    count_hourly_orders,
    raise_unbilled_orders,
    track_order_states,
)
from salesrefine.streaming.runner import CHECKPOINT, checkpoint_of
from tests import odd_data
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    billing_row,
    write_landing_files,
    build_raw_table,
    run_sql_definition,
    stop_at,
    values,
)

# Result name -> (job, input feeds, output table). The job publishes this table first.
STREAMS = {
    "orders_stream_latest_state": (track_order_states, [ORDERS], "order_states"),
    "orders_stream_hourly_counts": (count_hourly_orders, [ORDERS], "hourly_orders"),
    "orders_stream_unbilled": (
        raise_unbilled_orders,
        [ORDERS, BILLING],
        "unbilled_orders",
    ),
    "billing_stream_daily_sales": (maintain_plant_sales, [BILLING], "plant_sales"),
    "billing_stream_load_quality": (watch_load_quality, [BILLING], "load_quality"),
}


def deliver(folder, feed, name, rows):
    Path(feed.export_path(folder)).mkdir(exist_ok=True)
    pq.write_table(
        build_raw_table(feed, rows), f"{feed.export_path(folder)}/{name}.parquet"
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, warehouse, odd, tmp_path, name
):
    job, feeds, output_table = STREAMS[name]
    warehouse.dim_outlet.replace(open_sales_data(spark, odd).outlets)
    shuffled = {
        feed: random.Random(0).sample(rows, len(rows))
        for feed, rows in odd_data.tables().items()
    }

    def run_batches(*batch_ids):
        for feed in feeds:
            for batch_id in batch_ids:
                deliver(tmp_path, feed, batch_id, shuffled[feed][batch_id::3])
        job(
            warehouse,
            *(
                stream_export(spark, tmp_path, feed, {"maxFilesPerTrigger": "1"})
                for feed in feeds
            ),
        )

    run_batches(0)
    with stop_at(getattr(warehouse, output_table), after=True):
        run_batches(1)
    run_batches(2)
    run_batches()
    (checkpoint,) = filter(None, map(checkpoint_of, warehouse.tables()))
    assert sorted(
        path.name for path in Path(urlsplit(checkpoint).path).glob("commits/[0-9]")
    ) == ["0", "1", "2"]
    expected = run_sql_definition(name, odd)
    assert_same_rows(
        read_without_metadata(getattr(warehouse, output_table)).select(*expected[0]),
        expected,
    )


@pytest.mark.parametrize("name", list(STREAMS)[1:4])
def test_micro_batch_writes_only_changed_date_partitions(
    spark, warehouse, tmp_path, name
):
    job, feeds, _ = STREAMS[name]
    warehouse_dir = Path(urlsplit(warehouse.location).path)

    def run_and_count_written_rows(batch_name, *days):
        for feed in feeds:
            deliver(tmp_path, feed, batch_name, [make_row(feed, day) for day in days])
        existing_files = set(warehouse_dir.rglob("*.parquet"))
        job(warehouse, *(stream_export(spark, tmp_path, feed) for feed in feeds))
        new_files = set(warehouse_dir.rglob("*.parquet")) - existing_files
        return {
            (file.parent.name.partition("=")[2], pq.read_metadata(file).num_rows)
            for file in new_files
        }

    def make_row(feed, day):
        ingest_date = date(2024, 3, day)
        if feed is BILLING:
            return billing_row(
                f"D{day}", fkdat=str(ingest_date), ingest_date=ingest_date
            )
        sync_fields = {
            "syncstatus": "SYNCED",
            "capturedat": f"{ingest_date}T12:00:00Z",
            "ingest_date": ingest_date,
        }
        return {"orderid": f"O{day}", "sapbillingdoc": "unknown", **sync_fields}

    run_and_count_written_rows("start", 1, 2)
    assert run_and_count_written_rows("one new day", 2, 3) == {("2024-03-03", 1)}
    assert run_and_count_written_rows("nothing new", 1, 3) == set()


def test_invoice_matches_order_within_seven_days_across_months(
    spark, warehouse, tmp_path
):
    ingest_dates = {
        "early": date(2024, 2, 22),
        "first day": date(2024, 2, 23),
        "last day": date(2024, 3, 8),
    }
    ingest_dates["late"] = date(2024, 3, 9)
    order = {"syncstatus": "SYNCED", "ingest_date": date(2024, 3, 1)}
    deliver(
        tmp_path,
        ORDERS,
        "all",
        [order | {"orderid": name, "sapbillingdoc": name} for name in ingest_dates],
    )
    invoices = [
        billing_row(f" {name}", ingest_date=day) for name, day in ingest_dates.items()
    ]
    for batch_id, (rows, unbilled) in enumerate(
        [([], sorted(ingest_dates)), (invoices, ["early", "late"])]
    ):
        deliver(tmp_path, BILLING, batch_id, rows)
        raise_unbilled_orders(
            warehouse,
            *(stream_export(spark, tmp_path, feed) for feed in (ORDERS, BILLING)),
        )
        assert values(warehouse.unbilled_orders.read(), "orderid") == unbilled


def test_dropped_table_is_rebuilt_from_start_of_stream(spark, warehouse, tmp_path):
    deliver(tmp_path, ORDERS, "all", [{"orderid": "O1", "syncstatus": "SYNCED"}] * 2)
    for _ in range(2):
        warehouse.order_states.drop()
        track_order_states(warehouse, stream_export(spark, tmp_path, ORDERS))
    assert values(warehouse.order_states.read(), "orderid", "sends") == [("O1", 2)]


def test_stream_fails_when_checkpoint_is_missing(spark, warehouse, tmp_path):
    deliver(tmp_path, ORDERS, "all", [{"orderid": "O1", "syncstatus": "SYNCED"}])
    track_order_states(warehouse, stream_export(spark, tmp_path, ORDERS))
    warehouse.order_states.set_properties({CHECKPOINT: "lost"})
    with pytest.raises(FileNotFoundError, match="is gone"):
        track_order_states(warehouse, stream_export(spark, tmp_path, ORDERS))


def test_file_with_old_modification_time_is_processed(spark, warehouse, tmp_path):
    for name, age_seconds in (("fresh", 0), ("restored from a backup", 400 * 86_400)):
        deliver(tmp_path, ORDERS, name, [{"orderid": name, "syncstatus": "SYNCED"}])
        os.utime(
            f"{ORDERS.export_path(tmp_path)}/{name}.parquet",
            (0, time.time() - age_seconds),
        )
        track_order_states(warehouse, stream_export(spark, tmp_path, ORDERS))
    assert warehouse.order_states.read().count() == 2


def test_order_files_are_ingested_exactly_once_with_schema_evolution(
    spark, warehouse, tmp_path
):
    table = warehouse.raw(ORDERS)
    original_append = AppendTable.append

    def ingest(day, line):
        landing = LandingFolder(
            spark,
            write_landing_files(
                tmp_path, {f"orders/ingest_date=2025-07-0{day}/a.jsonl": line}
            ),
        )
        return ingest_orders(table, landing, Run())

    def append_then_crash(*args):
        original_append(*args)
        raise SimulatedCrash("stopped by the test")

    ingest(1, b'{"orderId": "1"}')
    with mock.patch.object(AppendTable, "append", append_then_crash), pytest.raises(
        Exception, match="stopped by"
    ):
        ingest(2, b'{"orderId": "2", "batteryPct": 80, "visit": null}')
    assert (
        ingest(3, b'{"orderId": "3", "BATTERYPCT": 7.50, "visit": {"ok": true}}')[
            "rows_written"
        ]
        == 1
    )
    assert values(table.read(), "orderid", "batterypct", "visit") == [
        ("1", None, None),
        ("2", "80", None),
        ("3", "7.50", '{"ok":true}'),
    ]
    assert sorted(map(tuple, order_field_report(table.read()).collect())) == [
        ("batterypct", True, 2, date(2025, 7, 2)),
        ("orderid", False, 3, date(2025, 7, 1)),
        ("visit", True, 1, date(2025, 7, 2)),
    ]


@pytest.mark.parametrize("runs", [[["wide", "narrow"]], [["wide"], ["narrow"]]])
def test_field_report_matches_stored_columns_regardless_of_file_batching(
    spark, warehouse, tmp_path, runs
):
    records = {
        "wide": {f"a{i}": i or None for i in range(250)},
        "narrow": {"batteryPct": 80, "a7": 1},
    }
    table = warehouse.raw(ORDERS)
    for names in runs:
        landing = write_landing_files(
            tmp_path,
            {
                f"orders/{name}.jsonl": json.dumps(records[name]).encode()
                for name in names
            },
        )
        ingest_orders(
            table,
            LandingFolder(spark, landing),
            Run(),
            {"maxFilesPerTrigger": str(len(names))},
        )
    reported = dict(
        values(order_field_report(table.read()), "column_name", "non_null_rows")
    )
    stored_rows = table.read().collect()
    assert reported == {
        key: sum(row[key] is not None for row in stored_rows) for key in reported
    }
    assert (len(reported), reported["batterypct"], reported["a7"], reported["a0"]) == (
        251,
        1,
        2,
        0,
    )
