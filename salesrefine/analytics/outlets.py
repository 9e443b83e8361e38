"""Outlet analytics: dimension history, duplicate detection and RFM segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.functions.numbers import sum_or_zero
from salesrefine.operators.components import connected_components
from salesrefine.operators.dedup import count_rows
from salesrefine.operators.joins import join_dimension
from salesrefine.operators.kmeans import refine_clusters
from salesrefine.operators.ranking import with_global_row_number
from salesrefine.plans.customers import UNKNOWN, build_outlet_history
from salesrefine.session import materialize

RFM_COLUMNS = ("recency_days", "invoices", "net_value")


def outlet_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outlet dimension's SCD Type 2 history across loads; current rows have a null ``valid_to``."""
    return build_outlet_history(open_sales_data(spark, source).customers)


def _add_match_keys(outlets: DataFrame) -> DataFrame:
    """Return each outlet with an ``identities`` array of match keys: one for name and city, one for coordinates."""
    name, city, latitude, longitude = map(
        F.col, ("outlet_name", "city", "latitude", "longitude")
    )
    has_coordinates = (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )
    match_keys = F.array(
        F.when(
            (name != "") & (city != ""),
            F.to_json(F.array(F.upper(name), F.upper(city))),
        ),
        F.when(has_coordinates, F.to_json(F.array(latitude, longitude))),
    )
    return outlets.filter(F.col("outlet_id") != UNKNOWN).select(
        "outlet_id", match_keys.alias("identities")
    )


def outlet_duplicate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster duplicate outlets by transitive matches on name and city, or on coordinates.

    Each outlet is linked only to the lowest outlet ID for each match key, so the edge count grows
    linearly rather than quadratically with the number of outlets sharing a key.
    """
    outlets = materialize(_add_match_keys(open_sales_data(spark, source).outlets))
    match_keys = outlets.select(
        "outlet_id", F.explode("identities").alias("identity")
    ).dropna()
    groups = match_keys.groupBy("identity").agg(
        F.min("outlet_id").alias("least"), F.count("*").alias("outlets")
    )
    shared_keys = groups.filter(F.col("outlets") > 1).drop("outlets")
    edges = (
        join_dimension(match_keys, shared_keys, "identity", spread_by=["outlet_id"])
        .select("outlet_id", "least")
        .dropna()
    )
    members = connected_components(edges).toDF("outlet_id", "cluster_id")
    clustered = outlets.join(members, "outlet_id", "left").select(
        "outlet_id", F.coalesce("cluster_id", "outlet_id").alias("cluster_id")
    )
    return join_dimension(
        clustered,
        count_rows(members, ["cluster_id"], "others"),
        "cluster_id",
        ["outlet_id"],
    ).select(
        "outlet_id", "cluster_id", (F.zeroifnull("others") + 1).alias("cluster_size")
    )


def _compute_rfm_metrics(resolved_invoices: DataFrame) -> DataFrame:
    outlets = materialize(
        resolved_invoices.filter(
            (F.col("customer_id") != UNKNOWN) & F.col("billing_date").isNotNull()
        )
        .groupBy(F.col("customer_id").alias("outlet_id"))
        .agg(
            F.unix_date(F.max("billing_date")).alias("last_day"),
            F.count_distinct("billing_doc").alias("invoices"),
            sum_or_zero("net_value").alias("net_value"),
        )
    )
    recency = F.lit(outlets.agg(F.max("last_day")).first()[0]).cast("int") - F.col(
        "last_day"
    )
    return outlets.withColumn("recency_days", recency).select("outlet_id", *RFM_COLUMNS)


def outlet_segments(
    spark: SparkSession, source: Source, num_segments: int = 5
) -> DataFrame:
    """Segment outlets by recency, frequency and monetary value (RFM).

    Runs k-means on the standardized logarithms of the three metrics. Clusters are initialized from equal-sized
    buckets ordered by net value, so lower segment numbers tend to contain lower-spending outlets.
    """
    outlets = _compute_rfm_metrics(open_sales_data(spark, source).resolved_invoices)
    log_rfm = {
        f"{name}_score": F.log1p(F.greatest(F.col(name), F.lit(0)))
        for name in RFM_COLUMNS
    }
    count, *moments = outlets.agg(
        F.count("*"), *(F.array(F.avg(x), F.stddev_pop(x)) for x in log_rfm.values())
    ).first()
    features = {
        name: (log_value - mean) / stddev if stddev else F.lit(0.0)
        for (name, log_value), (mean, stddev) in zip(log_rfm.items(), moments)
    }
    points = materialize(
        with_global_row_number(outlets, ["net_value", "outlet_id"]).withColumns(
            features
        )
    )
    initial_cluster = F.expr(
        f"int({num_segments:d} * (position - 1) div {max(count, 1)})"
    )
    return points.select(
        *outlets.columns,
        refine_clusters(points, list(features), initial_cluster, num_segments).alias(
            "segment"
        ),
    )
