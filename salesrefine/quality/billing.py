"""Data quality reports on billing data and the effect of each cleaning step."""

from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import Source, open_sales_data
from salesrefine.functions.columns import stack_rows, alias_columns
from salesrefine.functions.dates import utc_date
from salesrefine.functions.numbers import percent_of, sum_or_zero
from salesrefine.functions.text import is_blank
from salesrefine.operators.dedup import count_copies, duplicate_summary
from salesrefine.operators.profiling import (
    sample_matching_rows,
    group_size_histogram,
    null_profile,
    shape_profile,
)
from salesrefine.operators.ranking import with_global_row_number
from salesrefine.operators.screening import split_duplicate_candidates
from salesrefine.operators.unions import union_with_labels
from salesrefine.plans import billing
from salesrefine.plans.billing import LINE_KEY
from salesrefine.plans.sales import count_distinct_documents, sales_totals
from salesrefine.sinks.findings import show
from salesrefine.sinks.lineage import LOAD_AUDIT_COLUMNS
from salesrefine.sources.feeds import BILLING

FORMATTED_FIELDS = (
    "fkdat",
    "erdat",
    "aedat",
    "matnr",
    "fkimg",
    "netwr",
    "mwsbp",
    "zzunitprice",
    "zzdiscpct",
)
KEY_MEASURES = (
    *billing.DATE_COLUMNS,
    "quantity",
    "net_value",
    "tax_amount",
    "unit_of_measure",
    "currency",
)
FUNNEL_STEPS = ("raw", "exact_dedup", "key_dedup", "test_exclusion")


def billing_ingest_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw billing rows, batches, load dates, landing dates and rows that populate the newer schema fields."""
    count_fields = {
        "total_rows": "*",
        "rows_with_loyalty_id": "zzloyalty_id",
        "rows_with_promo_code": "zzpromo_code",
    }
    load_counts = (
        open_sales_data(spark, source)
        .raw(BILLING)
        .groupBy(
            "batch_id",
            utc_date(F.col("ingest_timestamp")).alias("load_date"),
            "ingest_date",
        )
        .agg(*(F.count(field).alias(name) for name, field in count_fields.items()))
    )
    total_rows, *non_null_counts = (
        sum_or_zero(name).alias(name) for name in count_fields
    )
    return load_counts.agg(
        total_rows,
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_distinct("load_date").alias("ingest_dates"),
        F.count_distinct("ingest_date").alias("landing_dates"),
        *non_null_counts,
    )


def billing_raw_format_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the formats of raw dates, numbers and material keys to inform the cleaning rules."""
    return shape_profile(open_sales_data(spark, source).raw(BILLING), FORMATTED_FIELDS)


def billing_unreadable_values(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the formats of unparseable dates and numbers to explain why lines are flagged."""
    columns = billing.PARSED_COLUMNS
    typed = billing.typed_lines(
        open_sales_data(spark, source).raw(BILLING),
        *map(billing.RULES.fields.get, columns),
    )
    unparsed_values = typed.select(
        *(billing.unread_text(column).alias(column) for column in columns)
    )
    return shape_profile(unparsed_values, columns).filter(~is_blank(F.col("example")))


def billing_cleaning_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Account for every raw billing row: how many each step removes, and where the rest are routed."""
    counts = billing.funnel_counts()
    removed = {
        step: F.col(previous) - F.col(step) for previous, step in pairwise(FUNNEL_STEPS)
    }
    steps = {
        step: {"row_count": step, "removed": removed.get(step, F.lit(None))}
        for step in counts
    }
    return (
        billing.deduplicate_lines_with_counts(
            open_sales_data(spark, source).typed_lines
        )
        .agg(*alias_columns(counts))
        .select(stack_rows("step", steps), "raw")
        .withColumn("removed_pct", percent_of(F.col("removed"), F.col("raw")))
        .drop("raw")
    )


def billing_null_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls in the key dates, amounts and codes of the invoice lines.

    A sample of lines without a billing date is shown in the ``undated_invoice_lines`` table.
    """
    data = open_sales_data(spark, source)
    invoices = data.lines(billing.INVOICE, through="currency")
    undated = sample_matching_rows(
        F.col("billing_date").isNull(),
        [*LINE_KEY, "created_date", "customer_id", "net_value"],
    )
    # Materialize the profile (one row per measure) because it is used twice.
    profile = spark.createDataFrame(
        null_profile(invoices, KEY_MEASURES, undated=undated).toArrow()
    )
    show(
        data.findings,
        "undated_invoice_lines",
        profile.limit(1).select(F.inline("undated")),
    )
    return profile.drop("undated")


def billing_duplicate_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize exact duplicates and duplicate line keys in both the typed rows and the invoice lines."""
    data = open_sales_data(spark, source)
    invoices = data.lines(billing.INVOICE, screened=True)
    stages = {
        "typed": data.typed_parts,
        "invoices": split_duplicate_candidates(invoices, LINE_KEY),
    }
    summaries = {
        stage: duplicate_summary(df, LINE_KEY, *unique_parts)
        for stage, (df, *unique_parts) in stages.items()
    }
    return union_with_labels("stage", summaries)


def _get_top_duplicate_rows(typed: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return the rows of the most duplicated key. Uses a filter, not a join, so only matching rows are parsed."""
    top_key = duplicate_keys.orderBy(F.desc("copies"), *LINE_KEY).first()
    if top_key is None:
        return typed.limit(0)
    return typed.filter(
        reduce(and_, (F.col(name).eqNullSafe(top_key[name]) for name in LINE_KEY))
    )


def billing_most_repeated_line(spark: SparkSession, source: Source) -> DataFrame:
    """Return all typed rows of the most duplicated line, or no rows if there are no duplicates."""
    typed = open_sales_data(spark, source).typed_lines
    return _get_top_duplicate_rows(
        typed, count_copies(typed.select(*LINE_KEY)).filter(F.col("copies") > 1)
    )


def billing_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Rank duplicate line keys by row count, with their version count and change date range.

    All rows of the top-ranked key are shown in the ``most_repeated_billing_line`` table.
    """
    data = open_sales_data(spark, source)
    typed = data.typed_lines
    duplicate_keys = (
        count_copies(typed.drop(*LOAD_AUDIT_COLUMNS))
        .groupBy(*LINE_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("changed_date").alias("first_changed_date"),
            F.max("changed_date").alias("last_changed_date"),
        )
        .filter(F.col("copies") > 1)
    )
    ranked = with_global_row_number(duplicate_keys, [F.desc("copies"), *LINE_KEY])
    show(
        data.findings,
        "most_repeated_billing_line",
        _get_top_duplicate_rows(typed, ranked),
    )
    return ranked


def invoice_lines_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Return a histogram of line counts per invoice."""
    return group_size_histogram(
        open_sales_data(spark, source).invoices,
        ["billing_doc"],
        "line_count",
        "documents",
    )


def invoice_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the invoice fact's control totals for downstream tables: lines, documents, units and net value."""
    return open_sales_data(spark, source).invoices.agg(
        F.count("*").alias("row_count"), count_distinct_documents(), *sales_totals()
    )
