"""DataFrame size estimates and the broadcast and partitioning decisions based on them. None of these scan data."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from salesrefine.paths import total_size

# Spark reads Parquet inputs below this size in only a few tasks, although they can hold a million rows.
SMALL_INPUT_BYTES = 16 << 20
# Below this size, parsing the input is faster than shuffling it.
TINY_INPUT_BYTES = 1 << 20
MOST_SMALL_PARTS = 32
# With this much input per core, no single file or split becomes a significant straggler.
BYTES_PER_BUSY_CORE = 256 << 20
# Rows with unique grouping keys take about 20 times their Parquet size in an aggregation hash table.
BYTES_PER_GROUPING_TASK = 2 << 20
# More tasks than this produce tiny shuffle blocks. A higher spark.sql.shuffle.partitions overrides this cap.
MAX_GROUPING_TASKS = 10_000
# Each file size lookup is a storage request, so sample at most this many files and extrapolate from their mean.
MOST_FILES_ASKED = 100


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate total input file size. Unlike the optimizer's estimate, this holds for joins and partitioned tables."""
    if not (files := sorted(rows.inputFiles())):
        return 0
    sampled_files = files[:: -(-len(files) // MOST_FILES_ASKED)]
    return (
        total_size(rows.sparkSession, sampled_files) * len(files) // len(sampled_files)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows pass Spark's own size check, ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across cores before expensive parsing. Large inputs already have enough splits.

    Parquet inputs are partitioned by row index, which avoids the sort that round-robin
    repartitioning needs to be deterministic.
    """
    if (
        rows.isStreaming
        or not TINY_INPUT_BYTES < estimated_bytes(rows) < SMALL_INPUT_BYTES
    ):
        return rows
    n_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, MOST_SMALL_PARTS
    )
    try:
        return rows.repartition(
            n_partitions, rows.metadataColumn("_metadata")["row_index"]
        )
    except AnalysisException:
        return rows.repartition(n_partitions)


def repartition_for_grouping(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before a high-cardinality aggregation, scaling the partition count with input size.

    Otherwise Spark partially aggregates each whole split in memory, which barely reduces it. This shuffle
    replaces the aggregation's own. Small inputs are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    spark = rows.sparkSession
    n_partitions = estimate_input_bytes(rows) // BYTES_PER_GROUPING_TASK
    if n_partitions <= min(spark.sparkContext.defaultParallelism, MOST_SMALL_PARTS):
        return rows
    max_partitions = max(
        MAX_GROUPING_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return rows.repartition(min(n_partitions, max_partitions), *keys)


def rebalance_unpacked(unpacked: DataFrame, packed: DataFrame) -> DataFrame:
    """Repartition rows unpacked from files, unless the input is large enough for file size skew to average out."""
    if packed.isStreaming:
        return unpacked
    n_cores = packed.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(packed)
    if TINY_INPUT_BYTES < n_bytes < n_cores * BYTES_PER_BUSY_CORE:
        return unpacked.repartition(min(n_cores, 4 * n_bytes // TINY_INPUT_BYTES))
    return unpacked


def plan_splits(spark: SparkSession, n_files: int, n_bytes: int) -> tuple[int, int]:
    """Return the split size in bytes and the task count for a file scan, following Spark's built-in readers."""
    open_cost = spark._jconf.filesOpenCostInBytes()
    max_partition_bytes = spark._jconf.filesMaxPartitionBytes()
    total_cost = n_bytes + n_files * open_cost
    split_bytes = min(
        max_partition_bytes,
        max(open_cost, -(-total_cost // spark.sparkContext.defaultParallelism), 1),
    )
    return split_bytes, max(
        min(-(-total_cost // split_bytes), n_files + n_bytes // split_bytes), 1
    )
