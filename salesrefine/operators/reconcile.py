"""Reconciliation checks between tables: join coverage, totals and row counts.

Each side is aggregated to one row per key, or to a single row, before comparison, so hot keys cause no skew.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import alias_columns
from salesrefine.functions.numbers import percent_of, sum_or_zero
from salesrefine.operators.unions import union_with_labels

PASS, FAIL = "PASS", "FAIL"
VALUE_TOLERANCE = Decimal("0.01")


def _validation_status(passed: Column) -> Column:
    return F.when(passed, PASS).otherwise(FAIL).alias("validation_status")


def key_counts(sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct ``key`` with its row count in each of the single-column ``sides``."""
    keys = union_with_labels(
        "side", {name: df.toDF("key") for name, df in sides.items()}
    )
    return keys.groupBy("key").agg(
        *(F.count_if(F.col("side") == name).alias(name) for name in sides)
    )


def inner_join_row_count(left: str, right: str) -> Column:
    """Build an aggregate over ``key_counts`` that gives the row count of an inner join without running it."""
    return sum_or_zero(F.when(F.col("key").isNotNull(), F.col(left) * F.col(right)))


def join_coverage(fact_keys: DataFrame, dimension_keys: DataFrame) -> DataFrame:
    """Return a one-row summary of matched and orphaned fact rows. The check passes if there are no orphans."""
    is_matched = F.col("key").isNotNull() & (F.col("dimension") > 0)
    totals = key_counts({"fact": fact_keys, "dimension": dimension_keys}).agg(
        sum_or_zero("fact").alias("total_fact_rows"),
        sum_or_zero(F.when(is_matched, F.col("fact"))).alias("matched_rows"),
        sum_or_zero(F.when(~is_matched, F.col("fact"))).alias("orphaned_rows"),
    )
    coverage = percent_of(F.col("matched_rows"), F.col("total_fact_rows"))
    return totals.select(
        "*",
        coverage.alias("join_coverage_pct"),
        _validation_status(F.col("orphaned_rows") == 0),
    )


def reconcile_totals(before: DataFrame, after: DataFrame, measure: str) -> DataFrame:
    """Summarize ``measure`` totals and row counts before and after a step in one row. Passes if the totals agree."""
    combined = union_with_labels(
        "side", {"before": before.select(measure), "after": after.select(measure)}
    )
    is_before = F.col("side") == "before"
    total_before, total_after = (
        sum_or_zero(F.when(side, F.col(measure))) for side in (is_before, ~is_before)
    )
    rows_before = F.count_if(is_before)
    rows_after = F.count_if(~is_before)
    metrics = {
        f"total_{measure}_before": total_before,
        f"total_{measure}_after": total_after,
        f"{measure}_difference": total_after - total_before,
        "total_rows_before": rows_before,
        "total_rows_after": rows_after,
        "row_difference": rows_after - rows_before,
    }
    return combined.agg(
        *alias_columns(metrics),
        _validation_status(F.abs(total_after - total_before) < VALUE_TOLERANCE),
    )


def row_count_report(
    tables: Mapping[str, DataFrame], expected_counts: Mapping[str, int], label_col: str
) -> DataFrame:
    """Report expected and actual row counts for each table in ``expected_counts``, with its name in ``label_col``."""

    def compare_counts(name: str) -> DataFrame:
        expected = F.lit(expected_counts[name]).cast("long")
        actual = F.count("*")
        metrics = {
            "expected_rows": expected,
            "actual_rows": actual,
            "difference": actual - expected,
        }
        return tables[name].agg(
            *alias_columns(metrics), (actual == expected).alias("passed")
        )

    return union_with_labels(
        label_col, {name: compare_counts(name) for name in expected_counts}
    )
