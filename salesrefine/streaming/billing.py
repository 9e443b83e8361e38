"""Streaming aggregations over raw billing rows. Results do not depend on arrival order or batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import alias_columns
from salesrefine.operators.joins import with_membership_flag
from salesrefine.operators.merge import plan_merge
from salesrefine.plans.billing import (
    INVOICE,
    LINE_KEY,
    VERSION_COLUMNS,
    prune_columns_after,
    typed_lines,
    with_route,
)
from salesrefine.plans.sales import sales_totals
from salesrefine.streaming.runner import Progress, update_tables_from_stream
from salesrefine.warehouse import Warehouse

# A row is late if its ingest date is more than this many days after its billing date.
LATE_AFTER_DAYS = 7


def _plant_sales(invoices_df: DataFrame) -> DataFrame:
    return invoices_df.groupBy("billing_date", "plant").agg(
        F.count("*").alias("line_count"), *sales_totals()
    )


def maintain_plant_sales(warehouse: Warehouse, billing: DataFrame) -> None:
    """Maintain daily sales per plant, with corrections replacing earlier versions of a line.

    Each micro-batch is upserted into a state table of the latest billing lines. Changed date partitions
    are then re-aggregated, so a group with no remaining lines is removed.
    """
    lines_table = warehouse.streamed_billing_lines
    sales_table = warehouse.plant_sales

    def upsert_batch(batch_df: DataFrame, progress: Progress) -> None:
        merge_plan = plan_merge(
            lines_table.read(),
            batch_df,
            LINE_KEY,
            VERSION_COLUMNS,
            lines_table.partition_by,
        )
        staged = lines_table.stage(merge_plan.rewritten, rebalance=False)
        sales_table.replace(
            _plant_sales(staged.branch(INVOICE).read()),
            merge_plan.partitions_under(INVOICE),
        )
        lines_table.publish(staged, merge_plan.partitions, progress)

    stream_df = lines_table.placed(
        with_route(prune_columns_after(typed_lines(billing), "net_value"))
    )
    update_tables_from_stream(
        stream_df,
        {sales_table: _plant_sales(stream_df).schema, lines_table: stream_df.schema},
        upsert_batch,
    )


def watch_load_quality(
    warehouse: Warehouse, billing: DataFrame, outlets: DataFrame | None = None
) -> None:
    """Maintain data quality metrics per ingest date: counts of flagged, null-date, orphan and late rows.

    Orphan rows have no match in ``outlets``, which defaults to the warehouse's outlet dimension.
    """
    table = warehouse.load_quality
    outlet_ids_df = (
        warehouse.dim_outlet.read() if outlets is None else outlets
    ).select("outlet_id")
    count_exprs = {
        "row_count": F.count("*"),
        "flagged_rows": F.count_if("has_data_quality_issues"),
        "null_date_rows": F.count_if(F.col("billing_date").isNull()),
        "late_rows": F.count_if(
            F.datediff("ingest_date", "billing_date") > LATE_AFTER_DAYS
        ),
    }
    metric_columns = (
        "row_count",
        "flagged_rows",
        "null_date_rows",
        "orphan_rows",
        "late_rows",
    )

    def accumulate_metrics(batch_df: DataFrame, progress: Progress) -> None:
        customer_counts_df = batch_df.groupBy("ingest_date", "customer_id").agg(
            *alias_columns(count_exprs)
        )
        flagged_df = with_membership_flag(
            customer_counts_df,
            outlet_ids_df,
            "customer_id",
            "is_known",
            spread_by=["ingest_date"],
        )
        batch_metrics_df = flagged_df.withColumn(
            "orphan_rows", F.when(F.col("is_known"), 0).otherwise(F.col("row_count"))
        )
        combined_df = table.read().unionByName(
            batch_metrics_df.select("ingest_date", *metric_columns)
        )
        totals_df = combined_df.groupBy("ingest_date").agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )
        table.publish(table.stage(totals_df), properties=progress)

    typed_df = typed_lines(billing, "ingest_date")
    stream_df = typed_df.select(
        "ingest_date", "customer_id", "billing_date", "has_data_quality_issues"
    )
    update_tables_from_stream(
        stream_df,
        {
            table: ", ".join(
                ["ingest_date date", *(f"{name} long" for name in metric_columns)]
            )
        },
        accumulate_metrics,
    )
