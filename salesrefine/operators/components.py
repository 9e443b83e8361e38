"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps grows
with the logarithm of a chain's length, and the number of edges never grows.
"""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesrefine.operators.joins import join_dimension
from salesrefine.session import intermediate_folder


def _with_parent(edges: DataFrame, end: str) -> DataFrame:
    """Add ``parent``: the minimum neighbour of each edge's ``end`` node, or null if no neighbour is smaller."""
    parents = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("parent")
    )
    return join_dimension(
        edges, parents.withColumnRenamed("node", end), end, spread_by=["high", "low"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_parent(edges, "low").select(
        "high",
        F.coalesce("parent", "low").alias("low"),
        F.col("parent").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    is_moved = F.col("low") != F.col("parent")
    return _with_parent(edges, "high").select(
        F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("parent").alias("low"),
        is_moved.alias("moved"),
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an undirected graph given as a two-column edge list.

    A component's ID is its minimum node. That root node is not included in the output.
    """
    endpoint_cols = input_edges.columns
    oriented_edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    # Alternate between two checkpoint directories, so at most two copies of the edges are stored.
    checkpoint_dirs = cycle(
        [intermediate_folder(input_edges.sparkSession) for _ in range(2)]
    )

    def checkpoint(rows: DataFrame) -> DataFrame:
        rows.write.parquet(path := next(checkpoint_dirs), mode="overwrite")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    edges = checkpoint(oriented_edges.filter(F.col("high") != F.col("low")))
    steps = cycle([_large_star, _small_star])
    steps_without_change = 0
    while steps_without_change < 2:
        observation = Observation()
        deduplicated = (
            next(steps)(edges).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        edges = checkpoint(
            deduplicated.observe(observation, F.count_if("moved").alias("moved")).drop(
                "moved"
            )
        )
        steps_without_change = (
            0 if observation.get["moved"] else steps_without_change + 1
        )
    return edges.toDF("node", "component")
