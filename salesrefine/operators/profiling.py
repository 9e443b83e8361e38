"""Data profiling of multiple columns in a single pass over a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import stack_rows, alias_columns
from salesrefine.functions.numbers import percent_of
from salesrefine.functions.text import shape_of
from salesrefine.operators.dedup import count_rows


def null_profile(
    rows: DataFrame, columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the null count and percentage per column. ``extra_aggs`` are computed in the same pass."""
    counts = rows.agg(
        F.count("*").alias("total_rows"),
        *(F.count(name).alias(name) for name in columns),
        *alias_columns(extra_aggs)
    )
    total = F.col("total_rows")
    null_metrics = {
        name: {"total_rows": total, "null_count": total - F.col(name)}
        for name in columns
    }
    profile = counts.select(stack_rows("column_name", null_metrics), *extra_aggs)
    return profile.withColumn("null_pct", percent_of(F.col("null_count"), total))


def sample_matching_rows(
    condition: Column, columns: Sequence[str], max_rows: int = 5
) -> Column:
    """Build an aggregate that samples up to ``max_rows`` rows matching ``condition``, at least one if any match."""
    bucket = F.pmod(F.xxhash64(*columns), F.lit(max_rows))
    row = F.struct(*columns)
    return F.array_compact(
        F.array(
            *(F.min(F.when(condition & (bucket == i), row)) for i in range(max_rows))
        )
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value, including null, in each column."""
    unpivoted = rows.unpivot([], list(columns), "column_name", "value")
    return count_rows(unpivoted, ["column_name", "value"], "row_count")


def shape_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, distinct count and an example (the minimum) per string column and format pattern."""
    return (
        value_counts(rows, columns)
        .groupBy("column_name", shape_of(F.col("value")).alias("shape"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("example"),
        )
    )


def compute_metrics(
    rows: DataFrame, metrics: Mapping[str, Column], value_type: str
) -> DataFrame:
    """Compute table-level aggregates and return them as ``(metric, value)`` rows."""
    aggregated = rows.agg(
        *(metric.cast(value_type).alias(name) for name, metric in metrics.items())
    )
    return aggregated.unpivot([], list(metrics), "metric", "value")


def group_size_histogram(
    rows: DataFrame, keys: Sequence[str], size_col: str, count_col: str
) -> DataFrame:
    """Return the number of keys (``count_col``) for each group size (``size_col``)."""
    return count_rows(count_rows(rows, keys, size_col), [size_col], count_col)
