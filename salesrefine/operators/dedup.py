"""Deduplication by key and duplicate metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import alias_columns
from salesrefine.functions.numbers import sum_or_zero
from salesrefine.operators.joins import join_dimension
from salesrefine.operators.screening import split_duplicate_candidates
from salesrefine.operators.unions import union_all


def keep_latest(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the latest row per key by ``newest_by``, breaking ties on the other columns from left to right.

    Nulls rank lowest, and null keys are grouped like any other. The ordering is total, so the result is
    deterministic regardless of retries and row order. Partial aggregation runs before the shuffle, so a
    hot key emits one row per task. ``totals`` are additional aggregates over all rows of a key; each
    replaces the input column of the same name, which is excluded from the ordering.
    """
    columns = [name for name in rows.columns if name not in totals]
    order_cols = [
        *newest_by,
        *(name for name in columns if name not in keys and name not in newest_by),
    ]
    latest = F.expr(
        f"max(struct({', '.join(f'`{name}`' for name in order_cols)})) AS _latest"
    )
    aggregated = rows.groupBy(*keys).agg(latest, *alias_columns(totals))
    return aggregated.selectExpr(
        *(f"`{name}`" if name in keys else f"_latest.`{name}`" for name in columns),
        *totals,
    )


def keep_latest_screened(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str], **totals: Column
) -> DataFrame:
    """Apply ``keep_latest`` to wide rows, prefiltering by key so that known unique rows skip the sort and shuffle.

    The input is scanned three times. Each aggregate in ``totals`` must leave a single row's value unchanged.
    """
    candidates, *unique_dfs = split_duplicate_candidates(rows, keys)
    return union_all([keep_latest(candidates, keys, newest_by, **totals), *unique_dfs])


def count_rows(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return the row count per key, including null keys, in column ``name``."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def count_copies(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return count_rows(rows, rows.columns, "copies")


def duplicate_summary(
    rows: DataFrame, keys: Sequence[str], *unique_dfs: DataFrame
) -> DataFrame:
    """Return a one-row summary of exact duplicates and duplicate keys.

    ``unique_dfs`` hold additional rows with unique keys, from ``split_duplicate_candidates``. They are only counted.
    """
    per_key = (
        count_copies(rows)
        .groupBy(*keys)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
    )
    unique_counts = (
        df.selectExpr("1L AS copies", "1L AS versions") for df in unique_dfs
    )
    return union_all([per_key.select("copies", "versions"), *unique_counts]).agg(
        sum_or_zero("copies").alias("total_rows"),
        sum_or_zero("versions").alias("unique_rows"),
        sum_or_zero(F.col("copies") - F.col("versions")).alias("exact_duplicates"),
        F.count_if(F.col("copies") > 1).alias("duplicate_keys"),
    )


def find_duplicate_rows(
    rows: DataFrame, key: str, spread_by: Sequence[Column | str]
) -> DataFrame:
    """Return all rows with a duplicated non-null ``key``, with the key's row count in ``copies``."""
    duplicate_keys = count_rows(rows, [key], "copies").filter(F.col("copies") > 1)
    return join_dimension(rows, duplicate_keys, key, spread_by).filter(
        F.col("copies").isNotNull()
    )
