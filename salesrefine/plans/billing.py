"""Transform raw billing data into current invoice and credit memo lines.

Step order matters: lines are deduplicated before test rows are dropped and billing types are routed,
so a line whose latest version is neither an invoice nor a credit memo is excluded entirely.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import FieldRules
from salesrefine.functions.dates import GRAINS, parse_date
from salesrefine.functions.numbers import (
    parse_money,
    parse_quantity,
    parse_rate,
    sum_or_zero,
)
from salesrefine.functions.text import empty_to_null, is_blank, upper_code, zero_padded
from salesrefine.operators.dedup import count_copies, keep_latest
from salesrefine.operators.screening import split_duplicate_candidates, should_prefilter
from salesrefine.operators.sizing import repartition_small_input
from salesrefine.operators.unions import union_all
from salesrefine.sinks.lineage import LOAD_AUDIT_COLUMNS

LINE_KEY = ("billing_doc", "line_item")
VERSION_COLUMNS = ("changed_date", "ingest_timestamp")

# ERP codes: billing types, test row markers, and placeholders for a missing tax amount.
INVOICE_TYPE, CREDIT_MEMO_TYPE = "F2", "G2"
TEST_CUSTOMER, TEST_QUANTITY = "ZZTEST0001", 9999
TAX_PLACEHOLDERS = ("#N/A", "NULL", "-", "n/a")
HOME_CURRENCY, HOME_CURRENCY_SYMBOL = "LKR", "RS."

# Routes assigned to the latest version of each line.
INVOICE = "invoice"
CREDIT_MEMO = "credit_memo"
EXCLUDED = "excluded"

DATE_COLUMNS = ("billing_date", "created_date", "changed_date")
PARSED_COLUMNS = (
    *DATE_COLUMNS,
    "quantity",
    "net_value",
    "tax_amount",
    "unit_price",
    "discount_pct",
)


def _normalize_unit(text: Column) -> Column:
    return empty_to_null(upper_code(text))


def _normalize_currency(text: Column) -> Column:
    code = upper_code(text)
    return F.when(code == HOME_CURRENCY_SYMBOL, HOME_CURRENCY).otherwise(code)


RULES = FieldRules(
    client=("mandt", F.trim),
    billing_doc=("vbeln", F.trim),
    line_item=("posnr", F.trim),
    billing_type=("fkart", F.trim),
    billing_date=("fkdat", parse_date),
    created_date=("erdat", parse_date),
    changed_date=("aedat", parse_date),
    customer_id=("kunnr", F.trim),
    material_id=("matnr", zero_padded),
    plant=("werks", F.trim),
    distribution_channel=("vtweg", F.trim),
    division=("spart", F.trim),
    vendor_id=("lifnr", F.trim),
    quantity=("fkimg", parse_quantity),
    unit_of_measure=("vrkme", _normalize_unit),
    net_value=("netwr", parse_money),
    tax_amount=("mwsbp", parse_money),
    currency=("waerk", _normalize_currency),
    unit_price=("zzunitprice", parse_money),
    discount_pct=("zzdiscpct", parse_rate),
    payment_terms=("zterm", F.trim),
    order_channel=("zzordchan", upper_code),
    loyalty_id=("zzloyalty_id", F.trim),
    promo_code=("zzpromo_code", F.trim),
)
LINE_COLUMNS = (*RULES.fields, "has_data_quality_issues", *LOAD_AUDIT_COLUMNS)


@cache
def unread_text(column: str) -> Column:
    """Return the raw value of a column that parsed to null, unless it is a known placeholder."""
    raw_value = F.col(RULES.fields[column])
    parse_failed = F.col(column).isNull()
    return F.when(
        (
            parse_failed & ~raw_value.isin(*TAX_PLACEHOLDERS)
            if column == "tax_amount"
            else parse_failed
        ),
        raw_value,
    )


def typed_lines(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each raw row into typed columns, followed by the raw ``extra_columns``.

    An unparseable date or number becomes null and sets ``has_data_quality_issues``.
    """
    typed = repartition_small_input(raw).select("*", *RULES.columns)
    has_issues = ~is_blank(F.concat_ws("", *map(unread_text, PARSED_COLUMNS)))
    return typed.withColumn("has_data_quality_issues", has_issues).selectExpr(
        *LINE_COLUMNS, *extra_columns
    )


def with_line_key(raw: DataFrame) -> DataFrame:
    """Add the typed line key to raw rows so they can be filtered before parsing."""
    return raw.select(
        "*",
        *(
            column
            for name, column in zip(RULES.fields, RULES.columns)
            if name in LINE_KEY
        ),
    )


def split_typed_lines(raw: DataFrame) -> tuple[DataFrame, ...]:
    """Apply ``split_duplicate_candidates``, then ``typed_lines`` to each part, so every row is parsed only once."""
    if not should_prefilter(raw):
        return (typed_lines(raw),)
    return tuple(
        typed_lines(part.drop(*LINE_KEY))
        for part in split_duplicate_candidates(with_line_key(raw), LINE_KEY)
    )


def is_test_row() -> Column:
    """Return whether both customer and quantity match the test markers. A null counts as a match."""
    return ~(
        (F.col("customer_id") != TEST_CUSTOMER) | (F.col("quantity") != TEST_QUANTITY)
    ).eqNullSafe(True)


def with_route(lines: DataFrame) -> DataFrame:
    """Add each line's ``route``. Test rows and other billing types are marked as excluded."""
    billing_type = F.col("billing_type")
    route = (
        F.when(is_test_row(), EXCLUDED)
        .when(billing_type == INVOICE_TYPE, INVOICE)
        .when(billing_type == CREDIT_MEMO_TYPE, CREDIT_MEMO)
        .otherwise(EXCLUDED)
    )
    return lines.withColumn("route", route)


def prune_columns_after(typed: DataFrame, last: str) -> DataFrame:
    """Select the columns up to and including ``last``, plus the version columns needed for deduplication.

    Ties are broken by column from left to right, so later columns cannot affect the values of
    earlier ones. Pruning them avoids reading, parsing and shuffling them.
    """
    return typed.selectExpr(
        *dict.fromkeys(
            [*LINE_COLUMNS[: LINE_COLUMNS.index(last) + 1], *VERSION_COLUMNS]
        )
    )


def deduplicate_lines(typed: DataFrame, *unique_parts: DataFrame) -> DataFrame:
    """Return the latest version of each line with its route. The same shuffle removes exact duplicates.

    ``unique_parts`` hold additional typed rows whose line keys are already unique. They skip the sort and shuffle.
    """
    return with_route(
        union_all([keep_latest(typed, LINE_KEY, VERSION_COLUMNS), *unique_parts])
    )


def row_hash() -> Column:
    """Hash each typed row to identify a line's distinct rows without shuffling every column."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in LINE_COLUMNS)}) AS _digest"
    )


def deduplicate_lines_with_counts(typed: DataFrame) -> DataFrame:
    """Return the same routes as ``deduplicate_lines``, with total and distinct row counts per line."""
    pruned = typed.select(*prune_columns_after(typed, "quantity").columns, row_hash())
    counts = {"copies": F.sum("copies"), "_distinct": F.count("*")}
    latest = keep_latest(
        count_copies(pruned).drop("_digest"), LINE_KEY, VERSION_COLUMNS, **counts
    )
    return with_route(latest.withColumnRenamed("copies", "_copies"))


def route_counts() -> dict[str, Column]:
    """Return aggregate expressions that count non-test lines by route."""
    route = F.col("route")
    return {
        "invoices": F.count_if(route == INVOICE),
        "credit_memos": F.count_if(route == CREDIT_MEMO),
        "other_types": F.count_if((route == EXCLUDED) & ~is_test_row()),
    }


def invoice_value() -> Column:
    """Return an aggregate expression for the total net value of lines routed as invoices."""
    return F.sum(F.when(F.col("route") == INVOICE, F.col("net_value")))


def funnel_counts() -> dict[str, Column]:
    """Return aggregates over ``deduplicate_lines_with_counts``: row counts after each cleaning step and by route."""
    return {
        "raw": sum_or_zero("_copies"),
        "exact_dedup": sum_or_zero("_distinct"),
        "key_dedup": F.count("*"),
        "test_exclusion": F.count_if(~is_test_row()),
        **route_counts(),
    }


def filter_by_route(lines: DataFrame, *routes: str) -> DataFrame:
    """Filter lines to the given ``routes``, dropping the route column and any billing period columns."""
    return lines.filter(F.col("route").isin(*routes)).drop(
        "route", *(f"billing_{grain}" for grain in GRAINS)
    )
