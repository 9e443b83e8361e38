"""Join coverage between billed materials and the material master. Lines are aggregated by material before joining."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import SalesData, Source, open_sales_data
from salesrefine.functions.columns import stack_rows, alias_columns
from salesrefine.functions.text import MATERIAL_KEY_WIDTH
from salesrefine.operators.ranking import with_global_row_number
from salesrefine.operators.reconcile import key_counts

PRODUCT_LABELS = (
    "product_id",
    "material_code_raw",
    "product_description",
    "brand",
    "category",
)


def product_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice line count, quantity and sales value per product, with zeros for unsold products."""
    data = open_sales_data(spark, source)
    metrics = {
        "sales_transactions": F.count("billing_doc"),
        "total_quantity_sold": F.sum("quantity"),
        "total_sales_value": F.sum("net_value"),
    }
    sales_df = data.invoices.groupBy(F.col("material_id").alias("product_id")).agg(
        *alias_columns(metrics)
    )
    products_df = data.products.select(*PRODUCT_LABELS).distinct()
    return products_df.join(sales_df, "product_id", "left").withColumns(
        {name: F.zeroifnull(name) for name in metrics}
    )


def products_without_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return product rows with no matching invoice lines."""
    data = open_sales_data(spark, source)
    sold_ids_df = data.invoices.select(
        F.col("material_id").alias("product_id")
    ).distinct()
    return data.products.select(*PRODUCT_LABELS, "list_price").join(
        sold_ids_df, "product_id", "left_anti"
    )


def _material_key_counts(data: SalesData) -> DataFrame:
    """Count each material key's occurrences in invoice lines, raw master keys and padded master keys."""
    return key_counts(
        {
            "lines": data.invoices.select("material_id"),
            "raw": data.products.select("material_code_raw"),
            "padded": data.products.select("product_id"),
        }
    )


def product_sales_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count materials with and without sales using raw and padded join keys, to show why padding is required."""
    is_billed = F.col("lines") > 0

    def build_coverage_metrics(key_form: str) -> dict[str, Column]:
        in_master = F.col(key_form) > 0
        return {
            "total_materials": F.count_if(in_master),
            "materials_with_sales": F.count_if(in_master & is_billed),
            "materials_without_sales": F.count_if(in_master & ~is_billed),
            "billed_materials": F.count_if(is_billed),
            "billed_not_in_master": F.count_if(is_billed & ~in_master),
        }

    counts_df = _material_key_counts(open_sales_data(spark, source)).dropna(
        subset=["key"]
    )
    return counts_df.agg(
        stack_rows(
            "key_form",
            {form: build_coverage_metrics(form) for form in ("raw", "padded")},
        )
    )


def material_sales_status(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each product matches invoice lines on its raw key and on its padded key."""
    data = open_sales_data(spark, source)
    sold_ids_df = data.invoices.select("material_id").distinct()
    products_df = data.products.select(*PRODUCT_LABELS).distinct()
    has_sales = F.col("material_id").isNotNull()
    # Invoice keys are always padded, so a raw key can only match if it equals its padded form.
    return products_df.join(
        sold_ids_df, F.col("product_id") == F.col("material_id"), "left"
    ).select(
        *PRODUCT_LABELS,
        (has_sales & (F.col("material_code_raw") == F.col("product_id"))).alias(
            "sold_under_raw_key"
        ),
        has_sales.alias("sold_under_padded_key"),
    )


def material_line_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count invoice lines per material and flag whether it is in the master. Numeric keys rank first, nulls last."""
    billed_df = _material_key_counts(open_sales_data(spark, source)).filter(
        F.col("lines") > 0
    )
    in_master = F.col("key").isNotNull() & (F.col("padded") > 0)
    counts_df = billed_df.select(
        *alias_columns(
            {"material_id": "key", "transaction_count": "lines", "in_master": in_master}
        )
    )
    is_numeric = F.col("material_id").rlike(rf"^[0-9]{{{MATERIAL_KEY_WIDTH}}}\z")
    return with_global_row_number(
        counts_df, [is_numeric.desc_nulls_last(), "material_id"]
    )
