"""Tests that large micro-batches shuffle rows with unique keys only once. All test data is synthetic."""

from unittest import mock

from salesrefine.datasets import read_without_metadata
from salesrefine.operators import merge
from salesrefine.operators.screening import KeyScreen
from salesrefine.queries.streams import billing_stream_daily_sales
from salesrefine.sinks import tables
from salesrefine.sources.exports import stream_export
from salesrefine.sources.feeds import BILLING
from salesrefine.streaming.billing import maintain_plant_sales
from tests import odd_data
from tests.support import (
    assert_same_rows,
    billing_row,
    run_sql_definition,
    stop_at,
    values,
    write_tables,
)
from tests.test_streams import deliver


def test_first_batch_ranks_only_duplicate_keys_and_shuffles_once(
    spark, screened, tmp_path, capsys
):
    rows = [billing_row(str(index)) for index in range(50)]
    rows += [billing_row("same")] * 3 + [
        billing_row(None),
        billing_row(None, werks=None, aedat="20240402"),
    ]
    data_dir = write_tables(tmp_path, {BILLING: rows})
    with (
        mock.patch.object(
            merge, "keep_latest", wraps=merge.keep_latest
        ) as keep_latest_spy,
        mock.patch.object(KeyScreen, "of", wraps=KeyScreen.of) as prefilter_spy,
        mock.patch.object(
            tables, "stage_rows", wraps=tables.stage_rows
        ) as stage_rows_spy,
    ):
        sales_df = billing_stream_daily_sales(spark, data_dir)
    assert_same_rows(
        sales_df, run_sql_definition("billing_stream_daily_sales", data_dir)
    )
    stage_rows_spy.call_args_list[0].args[0].explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert keep_latest_spy.call_args.args[0].count() == 5
    assert sum(call.args[0].count() for call in prefilter_spy.call_args_list) == len(
        rows
    )


def test_prefiltered_edge_case_stream_matches_batch_result_after_restart(
    spark, screened, warehouse, odd, tmp_path
):
    def process_batch(batch_index):
        deliver(
            tmp_path, BILLING, batch_index, odd_data.tables()[BILLING][batch_index::2]
        )
        maintain_plant_sales(warehouse, stream_export(spark, tmp_path, BILLING))

    process_batch(1)
    with stop_at(warehouse.plant_sales, after=True):
        process_batch(0)
    deliver(tmp_path, BILLING, "empty", [])
    maintain_plant_sales(warehouse, stream_export(spark, tmp_path, BILLING))
    assert_same_rows(
        read_without_metadata(warehouse.plant_sales),
        run_sql_definition("billing_stream_daily_sales", odd),
    )


def test_version_superseded_within_batch_is_summed_without_rewriting_its_partition(
    spark, screened
):
    rows = [(None, 1, "lost", 1), (None, 2, "won", 1), ("alone", 1, "kept", 1)]
    batch_df = spark.createDataFrame(
        rows, "key string, version int, part string, sends long"
    )
    merge_plan = merge.plan_merge(
        batch_df.limit(0), batch_df, ["key"], ["version"], ["part"], summed=["sends"]
    )
    assert merge_plan.partitions == [("kept",), ("won",)]
    assert values(merge_plan.rewritten, *batch_df.columns) == [
        ("alone", 1, "kept", 1),
        (None, 2, "won", 2),
    ]
