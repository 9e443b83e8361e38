"""Build typed materials and the product dimension from material extracts. Both preserve every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import FieldRules, alias_columns
from salesrefine.functions.dates import parse_date
from salesrefine.functions.numbers import parse_money, parse_rate, parse_whole_number
from salesrefine.functions.text import upper_code, zero_padded
from salesrefine.sinks.lineage import LOAD_AUDIT_COLUMNS

# Product dimension columns mapped to their source fields. Values pass through unchanged.
PRODUCT_FIELDS = {
    "material_code_raw": "matnr",
    "product_description": "maktx",
    "brand": "zzbrand",
    "category": "zzcategory",
    "material_group": "matkl",
    "base_unit_of_measure": "meins",
    "alcohol_by_volume": "zzabv",
    "package_size_ml": "zzpackml",
    "package_type": "zzpacktype",
    "units_per_case": "zzunitscase",
    "list_price": "zzlistprice",
    "launch_date": "zzlaunchdate",
}

RULES = FieldRules(
    material_id=("matnr", F.trim),
    material_description=("maktx", F.trim),
    material_group=("matkl", F.trim),
    base_unit_of_measure=("meins", F.trim),
    brand=("zzbrand", F.trim),
    category=("zzcategory", F.trim),
    abv_percentage=("zzabv", parse_rate),
    pack_ml=("zzpackml", parse_whole_number),
    pack_type=("zzpacktype", upper_code),
    units_per_case=("zzunitscase", parse_whole_number),
    list_price=("zzlistprice", parse_money),
    launch_date=("zzlaunchdate", parse_date),
)


def clean_materials(raw: DataFrame) -> DataFrame:
    """Parse extract rows into typed columns. ``material_id`` is not zero-padded."""
    return raw.select(*RULES.columns, *LOAD_AUDIT_COLUMNS)


def product_dimension(raw: DataFrame) -> DataFrame:
    """Select extract fields under business-facing names, with the zero-padded ``product_id`` used by billing."""
    return raw.select(
        zero_padded(F.col("matnr")).alias("product_id"), *alias_columns(PRODUCT_FIELDS)
    )


def material_attributes(materials: DataFrame) -> DataFrame:
    """Aggregate brand, list price and alcohol flag per zero-padded ``material_id``, so joins to lines cannot fan out."""
    return materials.groupBy(
        zero_padded(F.col("material_id")).alias("material_id")
    ).agg(
        F.min("brand").alias("brand"),
        F.min(F.when(F.col("list_price") > 0, F.col("list_price"))).alias("list_price"),
        F.bool_or(F.col("abv_percentage") > 0).alias("is_alcoholic"),
    )
