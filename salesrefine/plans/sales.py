"""Join invoice lines to outlets and aggregate them into daily sales.

A line whose customer matches no outlet is an orphan. It is copied to quarantine and stays in the
fact table under the UNKNOWN member, so that joins to the dimension lose no revenue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.operators.joins import join_dimension, with_membership_flag
from salesrefine.operators.sizing import repartition_for_grouping
from salesrefine.plans.billing import LINE_KEY
from salesrefine.plans.customers import UNKNOWN, UNKNOWN_OUTLET

# Sentinel values that billing sends in place of a customer id.
PLACEHOLDER_CUSTOMER, INVALID_CUSTOMER = "0000000000", "#"

QUARANTINE_COLUMNS = (
    "billing_doc",
    "line_item",
    "billing_date",
    "customer_id",
    "material_id",
    "plant",
    "distribution_channel",
    "division",
    "quantity",
    "net_value",
    "tax_amount",
)


def orphan_reason(customer: Column) -> Column:
    """Return the reason code for a customer id that matches no outlet."""
    return (
        F.when(customer.isNull(), "NULL_CUSTOMER_ID")
        .when(customer == PLACEHOLDER_CUSTOMER, "PLACEHOLDER_CUSTOMER_ID")
        .when(customer == INVALID_CUSTOMER, "INVALID_CUSTOMER_ID")
        .otherwise("CUSTOMER_NOT_IN_MASTER_DATA")
    )


def flag_known_customers(
    lines: DataFrame, outlets: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Add ``is_known``: whether the line's ``customer_id`` exactly matches an outlet id.

    ``counts`` optionally holds precomputed line counts per customer, in the format ``join_dimension`` expects.
    """
    outlet_ids = outlets.select("outlet_id")
    return with_membership_flag(
        lines, outlet_ids, "customer_id", "is_known", spread_by=LINE_KEY, counts=counts
    )


def resolved_customer() -> Column:
    """Return ``customer_id`` if ``is_known``, otherwise UNKNOWN."""
    return F.when(F.col("is_known"), F.col("customer_id")).otherwise(UNKNOWN)


def to_quarantine_rows(orphans: DataFrame) -> DataFrame:
    """Select the quarantine columns and add a ``reason``. Expects lines with their original customer ids."""
    return orphans.select(
        *QUARANTINE_COLUMNS, orphan_reason(F.col("customer_id")).alias("reason")
    )


def find_orphan_lines(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return lines with no matching outlet, in the quarantine schema."""
    return to_quarantine_rows(
        flag_known_customers(lines, outlets).filter(~F.col("is_known"))
    )


def resolve_noting_orphans(
    lines: DataFrame, outlets: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Resolve customers and add an ``orphan`` struct with the original ``customer_id`` (null for matched lines)."""
    orphan = F.when(~F.col("is_known"), F.struct("customer_id"))
    resolved = flag_known_customers(lines, outlets, counts).withColumns(
        {"orphan": orphan, "customer_id": resolved_customer()}
    )
    return resolved.selectExpr(*lines.columns, "orphan")


def resolve_customers(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Replace the ``customer_id`` of orphan lines with UNKNOWN."""
    return resolve_noting_orphans(lines, outlets).drop("orphan")


def with_outlet_attributes(
    lines: DataFrame, outlets: DataFrame, *attributes: str
) -> DataFrame:
    """Resolve customers and add the given outlet attributes in a single join."""
    dimension = outlets.select(
        F.col("outlet_id").alias("customer_id"),
        *attributes,
        F.lit(True).alias("is_known")
    )
    values = {
        name: F.when(F.col("is_known"), F.col(name)).otherwise(UNKNOWN_OUTLET.get(name))
        for name in attributes
    }
    joined = join_dimension(lines, dimension, "customer_id", spread_by=LINE_KEY)
    return joined.withColumns({"customer_id": resolved_customer(), **values}).drop(
        "is_known"
    )


def billed_totals(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``net_value`` by ``customer_id``, including null ids."""
    return lines.groupBy("customer_id").agg(
        F.count("*").alias("line_count"), F.sum("net_value").alias("net_value")
    )


def customer_totals(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return ``line_count``, ``net_value`` and ``is_known`` per billed ``customer_id``, aggregating before the join."""
    totals = billed_totals(lines)
    outlet_ids = outlets.select("outlet_id").distinct()
    joined = totals.join(outlet_ids, F.col("customer_id") == F.col("outlet_id"), "left")
    return joined.withColumn("is_known", F.col("outlet_id").isNotNull()).drop(
        "outlet_id"
    )


def sales_totals() -> list[Column]:
    """Return exact sums of quantity and net value, without unit or currency conversion."""
    return [
        F.sum("quantity").alias("total_units"),
        F.sum("net_value").alias("total_net_value"),
    ]


def count_distinct_documents() -> Column:
    """Count distinct billing documents."""
    return F.count_distinct("billing_doc").alias("distinct_billing_docs")


def daily_sales(resolved_lines: DataFrame) -> DataFrame:
    """Aggregate sales by day, outlet and material. A null day or material forms its own group.

    The repartition key includes the billing document, so a skewed group is aggregated across many tasks.
    """
    lines = repartition_for_grouping(
        resolved_lines, "billing_date", "customer_id", "material_id", "billing_doc"
    )
    grain = ("billing_date", F.col("customer_id").alias("outlet_id"), "material_id")
    return lines.groupBy(*grain).agg(*sales_totals(), count_distinct_documents())


def rename_to_billing_columns(sales: DataFrame) -> DataFrame:
    """Rename daily sales columns to the names billing uses: ``customer_id`` and ``transaction_count``."""
    return sales.withColumnsRenamed(
        {"outlet_id": "customer_id", "distinct_billing_docs": "transaction_count"}
    )
