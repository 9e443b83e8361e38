"""Approximate profiling with fixed-size sketches, for loads too large to profile exactly.

Only sketches are shuffled. They are merged in two stages so that no single task receives every partial sketch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.functions.columns import stack_rows
from salesrefine.functions.dates import month_start
from salesrefine.functions.numbers import sum_or_zero
from salesrefine.operators.unions import pad_empty_groups
from salesrefine.plans.billing import INVOICE
from salesrefine.plans.customers import UNKNOWN
from salesrefine.sources.feeds import BILLING

TASKS_PER_MERGE = 500

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

JOIN_KEYS = ("customer_id", "material_id", "vendor_id")
# With this many counters, the count error is below 0.1% of total rows. A 0.75% threshold therefore keeps
# every key with at least 1% of the rows and none with under 0.5%, and fewer than 200 keys can qualify.
TRACKED_KEYS = 4_096
HEAVY_SHARE = 0.0075
MOST_HEAVY_KEYS = 200


def _group_for_partial_merge(
    rows: DataFrame, keys: Sequence[Column | str] = ()
) -> GroupedData:
    """Group by ``keys`` within each bucket of ``TASKS_PER_MERGE`` input partitions."""
    return rows.groupBy(
        *keys, F.expr(f"spark_partition_id() div {TASKS_PER_MERGE}").alias("lot")
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashing them first because the sketch ignores empty strings."""
    return F.expr(
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {HLL_LG_CONFIG_K})"
    )


def _distinct_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(sketch_col, allowDifferentLgConfigK=True)
    )


def approx_billing_cardinalities(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the non-null count and approximate distinct count of each raw billing column in one scan."""
    raw_df = open_sales_data(spark, source).raw(BILLING)
    aggs = {
        column: {"rows": F.count(column), "sketch": _distinct_sketch(column)}
        for column in BILLING.columns
    }
    return (
        pad_empty_groups(
            _group_for_partial_merge(raw_df).agg(stack_rows("column_name", aggs)),
            "column_name",
            aggs,
        )
        .groupBy("column_name")
        .agg(
            sum_or_zero("rows").alias("non_null_rows"),
            _distinct_estimate("sketch").alias("approx_distinct"),
        )
    )


def approx_active_outlets(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct outlets with sales by plant and month, by month and overall by rolling up sketches."""
    resolved_df = open_sales_data(spark, source).resolved_invoices
    lines_df = resolved_df.filter(
        (F.col("customer_id") != UNKNOWN) & F.col("billing_date").isNotNull()
    )
    grain = F.when(F.grouping("sales_month") == 1, "total").when(
        F.grouping("plant") == 1, "month"
    )
    return (
        _group_for_partial_merge(
            lines_df, [month_start("billing_date").alias("sales_month"), "plant"]
        )
        .agg(
            F.count("*").alias("lines"), _distinct_sketch("customer_id").alias("sketch")
        )
        .rollup("sales_month", "plant")
        .agg(
            grain.otherwise("plant_month").alias("grain"),
            F.sum("lines").alias("line_count"),
            _distinct_estimate("sketch").alias("approx_outlets"),
        )
        .select("grain", "sales_month", "plant", "line_count", "approx_outlets")
    )


def approx_net_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the min, max and approximate quantiles of invoice line net value per order channel."""

    def estimate_quantile(probability: float) -> Column:
        merged_sketch = f"kll_merge_agg_bigint(cents, {QUANTILE_SKETCH_SIZE})"
        return F.expr(
            f"kll_sketch_get_quantile_bigint({merged_sketch}, {probability}D) * 0.01"
        ).cast("decimal(15,2)")

    lines_df = (
        open_sales_data(spark, source)
        .lines(INVOICE, through="order_channel")
        .dropna(subset=["net_value"])
    )
    return (
        _group_for_partial_merge(lines_df, ["order_channel"])
        .agg(
            F.count("*").alias("lines"),
            F.min("net_value").alias("least"),
            F.max("net_value").alias("greatest"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(net_value * 100), {QUANTILE_SKETCH_SIZE})"
            ).alias("cents"),
        )
        .groupBy("order_channel")
        .agg(
            F.sum("lines").alias("line_count"),
            F.min("least").alias("min_value"),
            *(
                estimate_quantile(probability).alias(name)
                for name, probability in QUANTILES.items()
            ),
            F.max("greatest").alias("max_value"),
        )
    )


def approx_heavy_join_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find skewed join keys: customers, materials and vendors with roughly 1% or more of billing rows."""
    sketches = {
        key: {"sketch": F.expr(f"approx_top_k_accumulate({key}, {TRACKED_KEYS})")}
        for key in JOIN_KEYS
    }
    top_keys = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_KEYS}), {MOST_HEAVY_KEYS})"
    )
    return (
        _group_for_partial_merge(open_sales_data(spark, source).typed_lines)
        .agg(stack_rows("column_name", sketches), F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(top_keys.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline("leaders").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= HEAVY_SHARE * F.col("total_rows"))
    )
