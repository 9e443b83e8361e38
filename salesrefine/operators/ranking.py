"""Global row numbers and exact quantiles, without sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesrefine.operators.joins import join_null_safe
from salesrefine.session import materialize


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order_by``, which must define a total order.

    Rows are range-partitioned, sorted and numbered within each partition. Only per-partition statistics
    are collected to the driver, which broadcasts one offset per partition.
    """
    id_cols = {
        "_part": F.spark_partition_id(),
        "_number": F.monotonically_increasing_id(),
    }
    numbered = materialize(rows.orderBy(*order_by).withColumns(id_cols))
    partition_stats = sorted(
        numbered.groupBy("_part").agg(F.min("_number"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = pa.table(
        {
            "_part": pa.array(
                [partition_id for partition_id, _, _ in partition_stats], pa.int32()
            ),
            "_shift": pa.array(
                [
                    start - min_id
                    for start, (_, min_id, _) in zip(starts, partition_stats)
                ],
                pa.int64(),
            ),
        }
    )
    with_offsets = numbered.join(
        F.broadcast(rows.sparkSession.createDataFrame(offsets)), "_part"
    )
    return with_offsets.select(
        *rows.columns, (F.col("_number") + F.col("_shift")).alias(name)
    )


def exact_quantiles(
    rows: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the value at rank ceil(p * n / 100) among its n non-null values.

    Values are counted, then bucketed by their square root. A cumulative sum over a key's buckets finds
    the bucket containing each rank, and a second one finds the value within that bucket. Both windows
    grow with the square root of the largest value rather than with the key's row count.
    """
    numeric_value = F.col(value_col).cast("double")
    counts = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_band", F.floor(F.signum(numeric_value) * F.sqrt(F.abs(numeric_value)))
        )
    )
    window = Window.partitionBy(key)
    buckets = (
        counts.groupBy(key, "_band")
        .agg(F.sum("_rows").alias("_size"))
        .withColumns(
            {
                "_end": F.sum("_size").over(window.orderBy("_band")),
                "_total": F.sum("_size").over(window),
            }
        )
    )
    offset = F.col("_end") - F.col("_size")
    ranks = {
        name: F.expr(f"(_total * {percentile:d} + 99) div 100")
        for name, percentile in percentiles.items()
    }
    target_buckets = buckets.filter(
        reduce(
            or_, (rank.between(offset + 1, F.col("_end")) for rank in ranks.values())
        )
    )
    cumulative_count = offset + F.sum("_rows").over(
        Window.partitionBy(key, "_band").orderBy(value_col)
    )
    return (
        join_null_safe(counts, target_buckets, [key, "_band"], "inner")
        .withColumn("_reached", cumulative_count)
        .groupBy(key)
        .agg(
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            )
        )
    )
