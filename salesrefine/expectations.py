"""Data quality checks that fail the run before bad data reaches the next layer."""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.numbers import sum_or_zero
from salesrefine.operators.merge import Partition
from salesrefine.operators.reconcile import (
    PASS,
    VALUE_TOLERANCE,
    join_coverage,
    reconcile_totals,
)
from salesrefine.sinks.tables import Staged, Table


class ExpectationFailed(Exception):
    """Raised when a required data quality check fails."""


def expect_row_count(layer: str, expected: int | None, actual: int) -> None:
    """Fail unless a layer's main table has the expected row count. Skipped if ``expected`` is None."""
    if expected is not None and actual != expected:
        raise ExpectationFailed(
            f"{layer} layer: expected {expected} rows, found {actual}, difference {actual - expected:+d}"
        )


def expect_rows_after(
    layer: str,
    expected: int | None,
    table: Table,
    staged: Staged,
    replacing: Collection[Partition] | None = None,
) -> None:
    """Check the row count a table would have after committing ``staged``, so a failure leaves it unchanged."""
    if expected is not None:
        expect_row_count(layer, expected, table.rows_after(staged, replacing))


def expect_preserved(before_df: DataFrame, after_df: DataFrame, measure: str) -> None:
    """Fail if a transformation changed the row count or the total of ``measure``."""
    result = reconcile_totals(before_df, after_df, measure).first()
    if result.validation_status != PASS or result.row_difference:
        raise ExpectationFailed(
            f"{measure} changed by {result[f'{measure}_difference']} and the row count by {result.row_difference}"
        )


def expect_no_orphans(fact_keys: DataFrame, dimension_keys: DataFrame) -> None:
    """Fail if the key of any fact row is missing from the dimension."""
    result = join_coverage(fact_keys, dimension_keys).first()
    if result.validation_status != PASS:
        raise ExpectationFailed(
            f"{result.orphaned_rows} of {result.total_fact_rows} fact rows are orphans"
        )


def expect_resolved(
    totals_df: DataFrame, rows_before: int, value_before: Decimal | None
) -> None:
    """Fail unless ``customer_totals`` after resolution preserves the row count and net value and has no orphans."""
    unmatched_lines = F.when(~F.col("is_known"), F.col("line_count"))
    rows, value, orphans = totals_df.agg(
        *map(sum_or_zero, ("line_count", "net_value", unmatched_lines))
    ).first()
    if rows != rows_before or abs(value - (value_before or 0)) >= VALUE_TOLERANCE:
        raise ExpectationFailed(
            f"net_value changed by {value - (value_before or 0)} and the row count by {rows - rows_before}"
        )
    if orphans:
        raise ExpectationFailed(f"{orphans} of {rows} fact rows are orphans")
