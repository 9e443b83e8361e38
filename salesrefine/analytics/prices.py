"""Detect invoice lines with parseable but implausible amounts, such as those with a misread decimal separator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.operators.joins import join_dimension
from salesrefine.operators.ranking import exact_quantiles
from salesrefine.plans.billing import INVOICE, LINE_KEY
from salesrefine.session import materialize


def invoice_price_outliers(
    spark: SparkSession, source: Source, factor: int = 10
) -> DataFrame:
    """Return lines whose unit value is more than ``factor`` times above or below their material's exact median."""
    quantity = F.col("quantity")
    net_value = F.col("net_value")
    lines = materialize(
        open_sales_data(spark, source)
        .invoices.filter(
            F.col("material_id").isNotNull() & (quantity > 0) & (net_value > 0)
        )
        .select(
            *LINE_KEY,
            "material_id",
            quantity,
            net_value,
            (net_value / quantity).cast("decimal(20,2)").alias("unit_value")
        )
    )
    medians = materialize(
        exact_quantiles(lines, "material_id", "unit_value", {"median_unit_value": 50})
    )
    unit_value = F.col("unit_value")
    median = F.col("median_unit_value")
    direction = F.when(unit_value > median * factor, "HIGH").when(
        unit_value * factor < median, "LOW"
    )
    return (
        join_dimension(lines, medians, "material_id", spread_by=LINE_KEY)
        .select(*lines.columns, median, direction.alias("direction"))
        .dropna(subset=["direction"])
    )


def invoice_amount_mismatches(
    spark: SparkSession, source: Source, tolerance: int = 1
) -> DataFrame:
    """Return lines whose net value differs from quantity times discounted unit price by more than ``tolerance``."""
    discount_multiplier = (1 - F.zeroifnull("discount_pct") / 100).cast("decimal(6,4)")
    expected_value = (
        F.col("quantity") * F.col("unit_price") * discount_multiplier
    ).cast("decimal(30,2)")
    return (
        open_sales_data(spark, source)
        .lines(INVOICE, through="discount_pct")
        .select(
            *LINE_KEY,
            "material_id",
            "quantity",
            "unit_price",
            "discount_pct",
            "net_value"
        )
        .withColumns(
            {
                "priced_value": expected_value,
                "difference": F.col("net_value") - expected_value,
            }
        )
        .filter(F.abs("difference") > tolerance)
    )
