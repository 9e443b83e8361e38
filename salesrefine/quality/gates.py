"""Reconcile each layer against the control totals supplied with a delivery."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from salesrefine.datasets import Source, open_sales_data
from salesrefine.expectations import expect_row_count
from salesrefine.operators.reconcile import row_count_report
from salesrefine.session import materialize
from salesrefine.sources.feeds import BILLING

# Signed-off row counts for raw billing, the invoice fact and daily sales. Override for other datasets.
EXPECTED_ROW_COUNTS = {"bronze": 249_340, "silver": 241_096, "gold": 241_050}


def layer_row_count_gate(
    spark: SparkSession,
    source: Source,
    expected: Mapping[str, int] = EXPECTED_ROW_COUNTS,
    enforce: bool = False,
) -> DataFrame:
    """Compare expected and actual row counts of each layer's main table. With ``enforce``, raise on the first mismatch."""
    data = open_sales_data(spark, source)
    tables = {
        "bronze": data.raw(BILLING),
        "silver": data.resolved_invoices,
        "gold": data.daily_sales,
    }
    report = row_count_report(tables, expected, "layer")
    if enforce:
        report = materialize(report)
        actual = dict(report.select("layer", "actual_rows").collect())
        for layer, expected_count in expected.items():
            expect_row_count(layer, expected_count, actual[layer])
    return report
