"""Referential integrity checks between invoice lines and the outlet dimension, and reports on orphan handling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.datasets import SalesData, Source, open_sales_data
from salesrefine.expectations import expect_no_orphans
from salesrefine.functions.numbers import percent_of, sum_or_zero
from salesrefine.functions.text import empty_to_null
from salesrefine.operators.joins import join_dimension, with_membership_flag
from salesrefine.operators.reconcile import (
    join_coverage,
    inner_join_row_count,
    key_counts,
    reconcile_totals,
)
from salesrefine.operators.unions import union_with_labels
from salesrefine.plans.billing import INVOICE, LINE_KEY
from salesrefine.plans.customers import UNKNOWN
from salesrefine.plans.sales import (
    customer_totals,
    find_orphan_lines,
    orphan_reason,
    resolved_customer,
)
from salesrefine.sources.feeds import CUSTOMER

KNOWN_OUTLETS = "Known Outlets"
UNRESOLVED = "UNKNOWN (Unresolved)"


def customer_join_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Compare invoice join fan-out for the raw customer master (with duplicate keys) and the outlet dimension."""
    data = open_sales_data(spark, source)
    key_dfs = {
        "lines": data.invoices.select("customer_id"),
        "master": data.raw(CUSTOMER).select("kunnr"),
        "outlets": data.outlets.select("outlet_id"),
    }
    raw_join_count = inner_join_row_count("lines", "master")
    dim_join_count = inner_join_row_count("lines", "outlets")
    return key_counts(key_dfs).agg(
        sum_or_zero("lines").alias("invoice_rows"),
        raw_join_count.alias("raw_join_count"),
        dim_join_count.alias("outlet_join_count"),
        (raw_join_count - dim_join_count).alias("difference"),
    )


def _orphan_totals(data: SalesData) -> DataFrame:
    return customer_totals(data.invoices, data.outlets).filter(~F.col("is_known"))


def orphan_customers_top10(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` orphan customer IDs by invoice line count, with totals across all orphans."""
    rollup_df = (
        _orphan_totals(open_sales_data(spark, source))
        .withColumn("has_id", F.col("customer_id").isNotNull())
        .rollup("customer_id")
        .agg(
            (F.grouping("customer_id") == 1).alias("is_total"),
            F.sum("line_count").alias("billing_row_count"),
            F.sum("net_value").cast("decimal(25,2)").alias("total_net_value"),
            F.count_if("has_id").alias("ids"),
        )
    )
    sort_cols = [(-F.col("billing_row_count")).alias("rank"), "customer_id"]
    customer_struct = F.when(
        ~F.col("is_total"), F.struct(*sort_cols, "billing_row_count", "total_net_value")
    )
    # Aggregate the grand total and the top IDs into one row, so every output row gets the totals without a join.
    top_customers_df = (
        rollup_df.orderBy(F.desc("is_total"), *sort_cols)
        .limit(top_n + 1)
        .agg(
            F.sort_array(F.collect_list(customer_struct)).alias("entries"),
            F.max("billing_row_count").alias("total_orphaned_rows"),
            F.max("ids").alias("unique_orphaned_customers"),
        )
    )
    return top_customers_df.select(F.posexplode("entries"), "*").select(
        (F.col("pos") + 1).alias("position"),
        "col.customer_id",
        "col.billing_row_count",
        "col.total_net_value",
        "total_orphaned_rows",
        "unique_orphaned_customers",
    )


def quarantine_reason_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise line count, distinct customer IDs and net value by quarantine reason."""
    return (
        _orphan_totals(open_sales_data(spark, source))
        .groupBy(orphan_reason(F.col("customer_id")).alias("reason"))
        .agg(
            F.sum("line_count").alias("row_count"),
            F.count("customer_id").alias("unique_customers"),
            F.sum("net_value").cast("decimal(25,2)").alias("total_net_value"),
        )
    )


def net_value_preservation_check(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile independently computed net value and row counts before and after mapping orphans to UNKNOWN."""
    data = open_sales_data(spark, source)
    return reconcile_totals(data.invoices, data.resolved_invoices, "net_value")


def outlet_join_coverage(
    spark: SparkSession, source: Source, enforce: bool = False
) -> DataFrame:
    """Return the share of invoice lines that match an outlet, before and after orphan resolution.

    If ``enforce`` is set, fail when any orphan lines remain after resolution.
    """
    data = open_sales_data(spark, source)
    outlets_df = data.outlets.select("outlet_id")
    stages = {
        "before": data.invoices.select("customer_id"),
        "after": data.resolved_invoices.select("customer_id"),
    }
    if enforce:
        expect_no_orphans(stages["after"], outlets_df)
    return union_with_labels(
        "stage", {stage: join_coverage(df, outlets_df) for stage, df in stages.items()}
    )


def customer_type_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compare known outlets with the UNKNOWN member by customer count, line count, net value and share of lines."""
    data = open_sales_data(spark, source)
    is_outlet = resolved_customer() != UNKNOWN
    type_totals_df = (
        customer_totals(data.invoices, data.outlets)
        .groupBy(
            F.when(is_outlet, KNOWN_OUTLETS)
            .otherwise(UNRESOLVED)
            .alias("customer_type")
        )
        .agg(
            F.greatest(F.count_if(is_outlet), F.lit(1)).alias("unique_customers"),
            F.sum("line_count").alias("billing_rows"),
            F.sum("net_value").cast("decimal(25,2)").alias("total_net_value"),
        )
    )
    summary_df = type_totals_df.agg(
        F.collect_list(F.struct("*")).alias("types"),
        F.sum("billing_rows").alias("all_rows"),
    )
    row_pct = percent_of(F.col("billing_rows"), F.col("all_rows"))
    return (
        summary_df.select(F.inline("types"), "all_rows")
        .withColumn("pct_of_total_rows", row_pct)
        .drop("all_rows")
    )


def orphan_key_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return orphan customer IDs that match exactly one outlet ID, ignoring case and leading zeros."""

    def normalize_key(key_col: str) -> Column:
        return empty_to_null(F.ltrim(F.upper(key_col), F.lit("0"))).alias("bare_id")

    data = open_sales_data(spark, source)
    outlets_df = (
        data.outlets.filter(F.col("outlet_id") != UNKNOWN)
        .groupBy(normalize_key("outlet_id"))
        .agg(F.min("outlet_id").alias("outlet_id"), F.count("*").alias("outlets"))
        .filter(F.col("outlets") == 1)
    )
    return (
        _orphan_totals(data)
        .select("*", normalize_key("customer_id"))
        .join(outlets_df, "bare_id")
        .select(
            "customer_id",
            "outlet_id",
            "line_count",
            F.col("net_value").alias("total_net_value"),
        )
    )


def orphan_outlet_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest an outlet for each quarantined line if its document's field orders reference exactly one known outlet."""
    data = open_sales_data(spark, source)
    orders_df = data.orders.select(
        F.col("sapbillingdoc").alias("billing_doc"), F.trim("outlet").alias("outlet")
    )
    candidates_df = (
        with_membership_flag(
            orders_df.distinct(),
            data.outlets.select("outlet_id"),
            "outlet",
            "is_known",
            ["billing_doc"],
        )
        .filter(F.col("is_known") & (F.col("outlet") != UNKNOWN))
        .groupBy("billing_doc")
        .agg(F.count("*").alias("candidates"), F.min("outlet").alias("outlet"))
    )
    orphans_df = find_orphan_lines(
        data.lines(INVOICE, through="tax_amount"), data.outlets
    )
    return join_dimension(
        orphans_df, candidates_df, "billing_doc", spread_by=LINE_KEY
    ).select(
        *LINE_KEY,
        "customer_id",
        "reason",
        "net_value",
        F.zeroifnull("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("outlet")).alias("suggested_outlet_id"),
    )
