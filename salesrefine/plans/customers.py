"""Build the outlet dimension from customer extracts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesrefine.functions.columns import FieldRules, alias_columns
from salesrefine.functions.dates import parse_date
from salesrefine.functions.numbers import (
    parse_coordinate,
    parse_money,
    parse_whole_number,
)
from salesrefine.functions.text import is_blank, map_aliases
from salesrefine.operators.dedup import keep_latest
from salesrefine.sinks.lineage import LOAD_AUDIT_COLUMNS

DELETION_FLAG = "X"
UNKNOWN = "UNKNOWN"
# Default dimension member for customers missing from the master data. Its other columns are null.
UNKNOWN_OUTLET = {
    "outlet_id": UNKNOWN,
    "outlet_name": "Unknown/Unresolved Outlet",
    "city": "Unknown",
    "region": "Unknown",
}

# The nine provinces and their uppercase spelling variants in the source data.
REGION_SPELLINGS = {
    "Central": ("CENTRAL",),
    "Eastern": ("EASTERN",),
    "North Central": ("N CENTRAL", "NORTH CENTRAL", "NORTH-CENTRAL"),
    "North Western": ("N. WESTERN", "NORTH WESTERN", "NORTH-WESTERN", "NORTHWESTERN"),
    "Northern": ("NORTHERN",),
    "Sabaragamuwa": ("SABARAGAMUVA", "SABARAGAMUWA"),
    "Southern": ("SOUTHERN",),
    "Uva": ("UVA", "UWA"),
    "Western": ("WESTERN", "WESTERN PROVINCE", "WESTERN PROV."),
}

# Business-facing aliases for the customer columns.
BUSINESS_NAMES = {
    "outlet_id": "customer_id",
    "outlet_name": "customer_name",
    "address": "street_address",
    "city": "city",
    "region": "region",
    "zone": "account_group",
    "tier": "customer_tier",
    "location_type": "area_type",
    "onboarded_date": "created_date",
    "credit_limit": "credit_limit",
    "active_promos_count": "cooler_count",
    "loyalty_status": "is_exclusive",
    "latitude": "latitude",
    "longitude": "longitude",
    "is_active": "is_active",
}

RULES = FieldRules(
    client=("mandt", F.trim),
    customer_id=("kunnr", F.trim),
    customer_name=("name1", F.trim),
    street_address=("stras", F.trim),
    city=("ort01", F.trim),
    region=("regio", F.trim),
    account_group=("ktokd", F.trim),
    customer_tier=("zztier", F.trim),
    area_type=("zzareatype", F.trim),
    created_date=("erdat", parse_date),
    credit_limit=("klimk", parse_money),
    cooler_count=("zzcoolers", parse_whole_number),
    is_exclusive=("zzexclusive", F.trim),
    latitude=("zzlat", parse_coordinate),
    longitude=("zzlon", parse_coordinate),
    is_active=("loevm", is_blank),
    deletion_flag=("loevm", F.trim),
)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Parse extract rows into typed columns. Any deletion flag makes a customer inactive; only ``X`` deletes it."""
    return raw.select(*RULES.columns, *LOAD_AUDIT_COLUMNS)


def lookup_region(spelling: Column) -> Column:
    """Map a spelling variant to its canonical province name, or null if it is not listed."""
    return map_aliases(spelling, REGION_SPELLINGS)


def standard_region(spelling: Column) -> Column:
    """Return the canonical province name, falling back to the trimmed input."""
    return F.coalesce(lookup_region(spelling), F.trim(spelling))


def current_customers(customers: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest row per customer and ``extra_keys``. Soft-deleted rows are dropped before deduplication."""
    non_deleted = customers.filter(~F.col("deletion_flag").eqNullSafe(DELETION_FLAG))
    return keep_latest(
        non_deleted, ["customer_id", *extra_keys], ["created_date", "ingest_timestamp"]
    )


def is_unknown_member() -> Column:
    """Return whether an outlet dimension row is the UNKNOWN member. Never null."""
    return F.col("outlet_id").eqNullSafe(UNKNOWN)


def with_unknown_member(outlets: DataFrame) -> DataFrame:
    """Add exactly one UNKNOWN member to the outlets, replacing any existing ones."""
    values = alias_columns(
        {column: F.lit(value) for column, value in UNKNOWN_OUTLET.items()}
    )
    unknown_member = outlets.sparkSession.range(1, numPartitions=1).select(*values)
    return outlets.filter(~is_unknown_member()).unionByName(
        unknown_member, allowMissingColumns=True
    )


def _outlet_columns() -> list[Column | str]:
    return [
        *alias_columns({"outlet_id": "customer_id", "outlet_name": "customer_name"}),
        "street_address",
        "city",
        standard_region(F.col("region")).alias("region"),
        "customer_tier",
        "area_type",
        "account_group",
        "created_date",
        "credit_limit",
        "cooler_count",
        "is_exclusive",
        "latitude",
        "longitude",
    ]


def outlet_dimension(customers: DataFrame) -> DataFrame:
    """Return one row per outlet with standardized regions, plus the UNKNOWN member."""
    return with_unknown_member(current_customers(customers).select(*_outlet_columns()))


def build_outlet_history(customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 outlet history, using ingest timestamps for ``valid_from`` and ``valid_to``.

    Each load is first deduplicated to one row per outlet, so window size is bounded by the number of loads.
    """
    versions = current_customers(customers, "ingest_timestamp").select(
        F.struct(*_outlet_columns()).alias("outlet"),
        "customer_id",
        F.col("ingest_timestamp").alias("valid_from"),
    )
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    outlet = F.col("outlet")
    return (
        versions.withColumn(
            "wins",
            outlet["created_date"].eqNullSafe(
                F.max(outlet["created_date"]).over(window)
            ),
        )
        .filter("wins")
        .withColumn("changes", ~outlet.eqNullSafe(F.lag(outlet).over(window)))
        .filter("changes")
        .select(
            "outlet.*",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
        .filter(~is_unknown_member())
    )


def business_outlet_dimension(customers: DataFrame) -> DataFrame:
    """Build the outlet dimension with business-facing column names, the active flag and unstandardized regions."""
    return with_unknown_member(
        current_customers(customers).select(*alias_columns(BUSINESS_NAMES))
    )
