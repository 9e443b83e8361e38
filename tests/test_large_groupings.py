"""Tests that daily sales aggregation keeps partition sizes bounded as the input grows. All test data is synthetic."""

import re
from datetime import date

import pytest

from salesrefine.operators import sizing
from salesrefine.plans.sales import daily_sales
from salesrefine.queries.gold import gold_fact_sales_daily
from tests.support import assert_same_rows, run_sql_definition, values

SHARE = 2_000


@pytest.fixture(autouse=True)
def small_shares(monkeypatch):
    monkeypatch.setattr(sizing, "BYTES_PER_GROUPING_TASK", SHARE)
    monkeypatch.setattr(sizing, "MOST_SMALL_PARTS", 1)


def test_partition_count_scales_with_input_before_aggregation(spark, warehouse, capsys):
    partition_counts = []
    for count in (4_000, 16_000):
        lines_df = spark.range(count).selectExpr(
            "date '2024-03-01' AS billing_date",
            "'C1' AS customer_id",
            "string(null) AS material_id",
            "md5(string(id div 2)) AS billing_doc",
            "1 AS quantity",
            "2 AS net_value",
        )
        warehouse.invoices.replace(lines_df)
        sales_df = daily_sales(warehouse.invoices.read())
        sales_df.explain()
        pre_aggregation_plan = capsys.readouterr().out.rpartition("HashAggregate")[2]
        partition_counts += map(
            int,
            re.findall(
                r"hashpartitioning\(.*billing_doc#\d+, (\d+)\)", pre_aggregation_plan
            ),
        )
        assert values(sales_df, *sales_df.columns) == [
            (date(2024, 3, 1), "C1", None, count, 2 * count, count // 2)
        ]
    assert len(partition_counts) == 2 and partition_counts[1] >= 3 * partition_counts[0]


def test_repartitioning_does_not_change_daily_sales(spark, odd):
    assert_same_rows(
        gold_fact_sales_daily(spark, odd),
        run_sql_definition("gold_fact_sales_daily", odd),
    )


@pytest.mark.parametrize("asked", [2, 100])
def test_input_size_estimate_covers_all_files_regardless_of_name(
    spark, tmp_path, monkeypatch, asked
):
    monkeypatch.setattr(sizing, "MOST_FILES_ASKED", asked)
    for index in range(5):
        (tmp_path / f"part {index} of 100%.txt").write_text("ten bytes\n")
    assert sizing.estimate_input_bytes(spark.read.text(str(tmp_path))) == 50
    assert sizing.estimate_input_bytes(spark.range(9)) == 0
