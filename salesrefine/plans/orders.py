"""Clean and deduplicate field sales app submissions to one row per order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import pushdown_barrier, alias_columns
from salesrefine.functions.dates import has_timezone, parse_iso_timestamp
from salesrefine.functions.records import parse_strict_json
from salesrefine.functions.text import zero_padded
from salesrefine.operators.dedup import keep_latest, keep_latest_screened

ORDER_KEY = ("orderid",)
VERSION_COLUMNS = ("synced_timestamp", "ingest_timestamp")

SYNCED, PENDING = "SYNCED", "PENDING"
# Device timestamps without a time zone are in local time; server sync timestamps are in UTC.
LOCAL_OFFSET, LOCAL_OFFSET_MINUTES = "+05:30", 330


def filter_accepted_submissions(raw: DataFrame) -> DataFrame:
    """Keep submissions with a non-null status other than PENDING and parse their timestamps."""
    captured_at = F.col("capturedat")
    synced_at = F.col("syncedat")
    timestamp_columns = {
        "captured_at_raw": captured_at,
        "captured_timestamp": parse_iso_timestamp(captured_at, LOCAL_OFFSET),
        "synced_at_raw": synced_at,
        "synced_timestamp": parse_iso_timestamp(synced_at),
        "tz_was_assumed": captured_at.isNotNull() & ~has_timezone(captured_at),
    }
    return raw.filter(F.col("syncstatus") != PENDING).select(
        "orderid",
        "sapbillingdoc",
        "deviceid",
        "repid",
        "outlet",
        "orderlines",
        "orderchannel",
        "paymentterms",
        "syncstatus",
        *alias_columns(timestamp_columns),
        "appversion",
        "ingest_date",
        "source_file",
        "ingest_timestamp",
    )


def clean_orders(raw: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest accepted submission per order, ranked by parsed timestamp because UTC offsets differ."""
    return keep_latest(
        filter_accepted_submissions(raw), ORDER_KEY, VERSION_COLUMNS, **aggregates
    )


def clean_orders_with_counts(raw: DataFrame) -> DataFrame:
    """Return ``clean_orders`` with each order's accepted submission count in ``_sends``.

    On large inputs this triggers a job over the order ids, so single-submission orders skip the sort and shuffle.
    """
    submissions = filter_accepted_submissions(raw).withColumn(
        "_sends", F.lit(1).cast("long")
    )
    return keep_latest_screened(
        submissions, ORDER_KEY, VERSION_COLUMNS, _sends=F.sum("_sends")
    )


def explode_order_items(orders: DataFrame, *columns: str) -> DataFrame:
    """Explode ``orderlines`` into one row per item, with the given columns, ``material_id`` and ``quantity``.

    Orders whose lines are not a well-formed array of objects are dropped. An empty array
    yields one row with a null material. A quantity that is not a JSON number becomes null.
    """
    items = parse_strict_json(
        F.col("orderlines"), "array<struct<sku: string, qty: variant>>"
    )
    return (
        orders.select(*columns, pushdown_barrier(items).alias("items"))
        .filter(F.forall("items", lambda item: item.isNotNull()))
        .select(*columns, F.inline_outer("items"))
        .select(
            *columns,
            zero_padded(F.col("sku")).alias("material_id"),
            F.to_json("qty").try_cast("decimal(25,3)").alias("quantity"),
        )
    )
