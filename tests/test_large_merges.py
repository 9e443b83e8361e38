"""Tests that merges of large batches avoid shuffling unaffected rows. All test data is synthetic."""

from unittest import mock

from salesrefine.jobs.incremental import _changed_days
from salesrefine.operators import dedup, merge
from salesrefine.queries.incremental import daily_sales_late_restatement
from tests.support import assert_same_rows, collect_dicts, values


def test_merge_joins_and_ranks_only_rows_with_conflicting_keys(spark, screened):
    target_df = spark.range(100).selectExpr(
        "nullif(string(id), '99') AS key", "2 AS version", "'a' AS part"
    )
    batch_df = spark.range(97, 200).selectExpr(
        "nullif(string(id), '99') AS key", "int(id - 96) AS version", "'a' AS part"
    )
    with (
        mock.patch.object(
            merge, "join_null_safe", wraps=merge.join_null_safe
        ) as join_spy,
        mock.patch.object(
            dedup, "keep_latest", wraps=dedup.keep_latest
        ) as keep_latest_spy,
    ):
        merge_plan = merge.plan_merge(
            target_df, batch_df, ["key"], ["version"], ["part"]
        )
    assert [
        call.args[0].count()
        for call in (*join_spy.call_args_list, keep_latest_spy.call_args)
    ] == [3, 1, 6]
    assert values(merge_plan.removed, "key", "version") == [(None, 2)]
    expected = [
        (None, 3),
        *((str(key), 2 if key < 99 else key - 96) for key in range(200) if key != 99),
    ]
    assert values(merge_plan.rewritten, "key", "version") == sorted(expected, key=str)


def test_key_prefilter_does_not_change_restatement(spark, odd, request):
    baseline_rows = collect_dicts(daily_sales_late_restatement(spark, odd))
    request.getfixturevalue("screened")
    assert_same_rows(daily_sales_late_restatement(spark, odd), baseline_rows)


def test_changed_day_is_detected_despite_matching_checksum_and_totals(spark):
    schema = "billing_date string, outlet_id string, material_id string, total_net_value long"
    # Spark's hash functions skip nulls, so the two rows with a null date have the same hash.
    before = [
        (None, "x", None, 1),
        ("same", "x", "y", 1),
        ("more", "x", "y", 1),
        ("gone", "x", "y", None),
    ]
    after = [(None, None, "x", 1), ("same", "x", "y", 1), ("more", "x", "y", 2)]
    days_df = _changed_days(
        *(spark.createDataFrame(rows, schema) for rows in (before, after))
    )
    assert values(days_df, *days_df.columns) == [
        ("gone", 1, 0, None, None),
        ("more", 1, 1, 1, 2),
        (None, 1, 1, 1, 1),
    ]
