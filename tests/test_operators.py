"""Test the generic operators against pure Python reference results, covering nulls, ties and skewed keys."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesrefine.expectations import (
    ExpectationFailed,
    expect_no_orphans,
    expect_preserved,
)
from salesrefine.operators import joins
from salesrefine.operators.components import connected_components
from salesrefine.operators.dedup import keep_latest
from salesrefine.operators.kmeans import refine_clusters
from salesrefine.operators.merge import plan_merge, diff_rows, key_range_filter
from salesrefine.operators.ranking import exact_quantiles, with_global_row_number
from salesrefine.operators.sizing import repartition_small_input
from salesrefine.session import materialize, empty_dataframe
from tests.support import values


def nulls_first_key(row):
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("partitions", [1, 7])
def test_keep_latest_breaks_version_ties_by_full_row(spark, partitions):
    choice = random.Random(0).choice
    rows = [tuple(choice([None, 1, 2, 3]) for _ in range(4)) for _ in range(200)]
    df = spark.createDataFrame(rows, "a int, key int, version int, b int").repartition(
        partitions
    )
    expected = set()
    for key, row_count in Counter(row[1] for row in rows).items():
        latest = max(
            (row for row in rows if row[1] == key),
            key=lambda row: nulls_first_key((row[2], *row)),
        )
        expected.add((*latest, row_count))
    assert (
        set(
            map(
                tuple,
                keep_latest(df, ["key"], ["version"], copies=F.count("*")).collect(),
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def uncoalesced(spark):
    """Return a session with auto-broadcast joins and AQE partition coalescing disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def test_salted_join_reduces_skew_and_preserves_rows(uncoalesced):
    fact_df = uncoalesced.range(600_000).selectExpr(
        "id", "elt(int(id % 3) + 1, 'hot', NULL, string(id)) AS key"
    )
    dim_df = uncoalesced.range(1_000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS value"
    )
    salted_df = joins.join_dimension(fact_df, dim_df, "key", spread_by=["id"])
    unsalted_df = fact_df.join(dim_df, "key", "left")
    checksum = (
        F.count("*"),
        F.count("value"),
        F.bit_xor(F.xxhash64("id", "key", "value")),
    )
    assert salted_df.agg(*checksum).first() == unsalted_df.agg(*checksum).first()
    max_partition_rows = [
        max(values(df.groupBy(F.spark_partition_id()).count(), "count"))
        for df in (salted_df, unsalted_df)
    ]
    assert max_partition_rows[0] < 150_000 < 200_000 <= max_partition_rows[1]


def test_small_input_is_repartitioned_across_cores(spark):
    df = materialize(
        spark.range(60_000, numPartitions=1).select(
            F.md5(F.col("id").cast("string")).alias("text")
        )
    )
    for source_df in (df, df.union(df)):
        repartitioned_df = repartition_small_input(source_df)
        assert repartitioned_df.rdd.getNumPartitions() == min(
            spark.sparkContext.defaultParallelism, 32
        )
        assert repartitioned_df.count() == source_df.count()


def test_global_row_numbers_are_consecutive_across_partitions(uncoalesced):
    df = uncoalesced.range(5_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 101) AS weight"
    )
    ranked = sorted(
        with_global_row_number(df, [F.desc("weight"), "id"]).collect(),
        key=lambda row: (-row.weight, row.id),
    )
    assert [row.position for row in ranked] == list(range(1, 5_001))


def test_quantiles_are_exact(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", "b", None]), int(rng.gauss(0, 1) ** 5 * 50))
        for _ in range(2_000)
    ]
    rows += [("single", 7), ("pair", 1), ("pair", 10**12), ("no value", None)]
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    groups = defaultdict(list)
    for key, value in sorted(rows[:-1], key=lambda row: row[1]):
        groups[key].append(value)
    expected = {
        (
            key,
            *(
                group[math.ceil(percentile * len(group) / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, group in groups.items()
    }
    quantiles_df = exact_quantiles(
        spark.createDataFrame(rows, "key string, value long"),
        "key",
        "value",
        percentiles,
    )
    assert set(map(tuple, quantiles_df.collect())) == expected


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((2_999, leaf) for leaf in range(1_000, 2_999)),
        (7_000, 7_000),
        (8_001, 8_000),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges * 2, "a int, b int")).collect()
    )
    assert actual == dict.fromkeys(range(1, 150), 0) | dict.fromkeys(
        range(1_001, 3_000), 1_000
    ) | {8_001: 8_000}


@pytest.mark.parametrize(("places", "clusters"), [(3, 3), (2, 2), (1, 1)])
def test_kmeans_reseeds_empty_clusters_while_distinct_points_remain(
    spark, places, clusters
):
    points_df = spark.range(60).selectExpr(f"double(id % {places}) AS x")
    assignments = (
        points_df.select(
            "x", refine_clusters(points_df, ["x"], F.lit(0), 3).alias("cluster")
        )
        .distinct()
        .collect()
    )
    assert (len(assignments), len({row.cluster for row in assignments})) == (
        places,
        clusters,
    )


def test_merge_rewrites_only_changed_partitions(spark):
    schema = "key string, version int, part string"
    target = [
        ("moves", 1, "a"),
        ("stays", 1, "a"),
        ("stale", 5, "b"),
        ("same", 1, "b"),
        (None, 1, "c"),
        ("z", 1, "d"),
    ]
    batch = [
        ("moves", 2, "e"),
        ("moves", 3, "f"),
        ("stale", 4, "g"),
        ("same", 1, "b"),
        (None, 2, "c"),
        ("new", 1, "f"),
    ]
    dfs = (spark.createDataFrame(rows, schema) for rows in (target, batch))
    merge = plan_merge(*dfs, ["key"], ["version"], ["part"])
    assert merge.partitions == [("a",), ("c",), ("f",)]
    assert values(merge.rewritten, "key", "version") == [
        ("moves", 3),
        ("new", 1),
        ("stays", 1),
        (None, 2),
    ]
    changes_df = diff_rows(merge.removed, merge.added, ["key"])
    assert values(changes_df, "key", "change_type") == [
        ("moves", "UPDATE"),
        ("new", "INSERT"),
        (None, "UPDATE"),
    ]


def test_key_range_filter_skips_older_keys_in_each_number_range(spark):
    target_df = materialize(
        spark.range(800, 1_000).selectExpr("nullif(string(id), '800') AS key")
    )
    recent_df = target_df.filter("key IN ('897', '899', '998', '999')")
    assert values(target_df.filter(key_range_filter(recent_df, "key")), "key") == [
        "897",
        "898",
        "899",
        "998",
        "999",
        None,
    ]
    all_prefixes_df = spark.range(2_000).selectExpr("concat(char(id % 256), id) AS key")
    assert (
        materialize(all_prefixes_df)
        .filter(key_range_filter(all_prefixes_df, "key"))
        .count()
        == 2_000
    )


def test_merging_empty_batch_is_noop(spark):
    target_df = spark.range(3).selectExpr("id AS key", "id AS version", "'a' AS part")
    merge = plan_merge(
        target_df,
        empty_dataframe(spark, target_df.schema),
        ["key"],
        ["version"],
        ["part"],
    )
    assert (merge.partitions, merge.rewritten.count()) == ([], 0)


def test_expectations_detect_total_mismatch_missing_row_and_orphans(spark):
    def make_amounts_df(*amounts):
        return spark.createDataFrame(
            [(amount and Decimal(amount),) for amount in amounts], "value decimal(15,2)"
        )

    expect_preserved(make_amounts_df("1", None), make_amounts_df(None, "1"), "value")
    with pytest.raises(ExpectationFailed, match="changed by -0.01"):
        expect_preserved(make_amounts_df("1"), make_amounts_df("0.99"), "value")
    with pytest.raises(ExpectationFailed, match="row count by -1"):
        expect_preserved(make_amounts_df("1", None), make_amounts_df("1"), "value")
    with pytest.raises(ExpectationFailed, match="2 of 3"):
        expect_no_orphans(make_amounts_df("1", "2", None), make_amounts_df("1", None))
