"""Field order reports: sync latency and order-to-invoice reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.functions.dates import SECONDS_PER_DAY
from salesrefine.functions.numbers import sum_or_zero
from salesrefine.operators.joins import join_null_safe, join_dimension
from salesrefine.operators.ranking import exact_quantiles
from salesrefine.operators.unions import union_with_labels
from salesrefine.plans.orders import explode_order_items
from salesrefine.session import materialize


def order_invoice_line_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile ordered and billed quantities per document and material for invoiced orders."""
    data = open_sales_data(spark, source)
    orders = data.orders.select(
        F.col("sapbillingdoc").alias("billing_doc"), "orderlines"
    ).dropna()
    sides = {
        "ordered": explode_order_items(orders, "billing_doc"),
        "billed": data.invoices.select("billing_doc", "material_id", "quantity"),
    }
    is_side = {side: F.col("side") == side for side in sides}
    quantities = materialize(
        union_with_labels("side", sides)
        .groupBy("billing_doc", "material_id")
        .agg(
            *(F.bool_or(is_side[side]).alias(f"is_{side}") for side in sides),
            *(
                sum_or_zero(F.when(is_side[side], F.col("quantity")))
                .try_cast("decimal(25,3)")
                .alias(f"{side}_quantity")
                for side in sides
            ),
        )
    )
    on_both_sides = (F.bool_or("is_ordered") & F.bool_or("is_billed")).alias(
        "on_both_sides"
    )
    matched_docs = (
        quantities.groupBy("billing_doc").agg(on_both_sides).filter("on_both_sides")
    )
    ordered_qty = F.col("ordered_quantity")
    billed_qty = F.col("billed_quantity")
    status = (
        F.when(~F.col("is_billed"), "NOT_BILLED")
        .when(~F.col("is_ordered"), "NOT_ORDERED")
        .when(billed_qty < ordered_qty, "SHORT")
        .when(billed_qty > ordered_qty, "OVER")
        .otherwise("MATCH")
    )
    return (
        join_dimension(
            quantities.dropna(subset=["material_id"]),
            matched_docs,
            "billing_doc",
            spread_by=["material_id"],
        )
        .filter("on_both_sides")
        .select(
            "billing_doc",
            "material_id",
            ordered_qty,
            billed_qty,
            status.alias("status"),
        )
    )


def order_sync_delay_by_rep(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum capture-to-sync delay per sales rep, in seconds.

    Negative delays are caused by clock skew; they are counted but excluded from the percentiles.
    """
    delay_seconds = F.unix_seconds("synced_timestamp") - F.unix_seconds(
        "captured_timestamp"
    )
    orders = materialize(
        open_sales_data(spark, source).orders.select(
            "repid", "tz_was_assumed", delay_seconds.alias("delay")
        )
    )
    delay = F.col("delay")
    counts = orders.groupBy("repid").agg(
        F.count("*").alias("orders"),
        F.count_if("tz_was_assumed").alias("tz_assumed_orders"),
        F.count_if(delay < 0).alias("negative_delays"),
        F.count_if(delay > SECONDS_PER_DAY).alias("late_orders"),
    )
    percentiles = {"median_delay_s": 50, "p95_delay_s": 95, "max_delay_s": 100}
    quantiles = exact_quantiles(
        orders.filter(delay >= 0), "repid", "delay", percentiles
    )
    return join_null_safe(counts, quantiles, ["repid"], "left")
