"""Streaming jobs over order submissions. Results do not depend on arrival order or batch boundaries."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.dates import hour_start
from salesrefine.functions.text import upper_code
from salesrefine.operators.dedup import count_rows
from salesrefine.operators.joins import join_null_safe, join_dimension
from salesrefine.operators.merge import partition_filter, plan_merge
from salesrefine.operators.unions import union_all
from salesrefine.plans.billing import INVOICE_TYPE
from salesrefine.plans.orders import (
    LOCAL_OFFSET_MINUTES,
    VERSION_COLUMNS,
    ORDER_KEY,
    filter_accepted_submissions,
)
from salesrefine.session import materialize
from salesrefine.sinks.tables import LOAD_ID, DatePartitionedTable, Staged
from salesrefine.streaming.runner import Progress, update_tables_from_stream
from salesrefine.warehouse import Warehouse

# An invoice matches an order only if their ingest dates are at most this many days apart.
BILLING_WINDOW_DAYS = 7


def _stage_new_rows(table: DatePartitionedTable, df: DataFrame) -> Staged:
    """Stage the rows not already in the table under a new load ID. ``df`` must be materialized and deduplicated."""
    existing_df = table.during(table.periods_of(df)).select(*df.columns)
    new_df = join_null_safe(df, existing_df, df.columns, "left_anti")
    return table.stage(new_df.withColumn(LOAD_ID, F.lit(uuid.uuid4().hex)))


def track_order_states(warehouse: Warehouse, sends: DataFrame) -> None:
    """Upsert the latest accepted submission for each order, counting accepted submissions in the ``sends`` column."""
    table = warehouse.order_states
    stream_df = table.placed(
        filter_accepted_submissions(sends).withColumn("sends", F.lit(1).cast("long"))
    )

    def upsert_batch(batch_df: DataFrame, progress: Progress) -> None:
        merge_plan = plan_merge(
            table.read(),
            batch_df,
            ORDER_KEY,
            VERSION_COLUMNS,
            table.partition_by,
            summed=["sends"],
        )
        table.publish(
            table.stage(merge_plan.rewritten), merge_plan.partitions, progress
        )

    update_tables_from_stream(stream_df, {table: stream_df.schema}, upsert_batch)


def count_hourly_orders(warehouse: Warehouse, sends: DataFrame) -> None:
    """Maintain an exact distinct order count per local capture hour and channel."""
    state_table = warehouse.order_hours
    counts_table = warehouse.hourly_orders
    capture_hour = hour_start(F.col("captured_timestamp"), LOCAL_OFFSET_MINUTES)
    stream_df = (
        filter_accepted_submissions(sends)
        .dropna(subset=["orderid", "captured_timestamp"])
        .select(
            capture_hour.alias("hour_start"),
            upper_code(F.col("orderchannel")).alias("channel"),
            "orderid",
        )
    )

    def count_orders(orders_df: DataFrame) -> DataFrame:
        return count_rows(orders_df, ["hour_start", "channel"], "orders")

    def update_counts(batch_df: DataFrame, progress: Progress) -> None:
        staged = _stage_new_rows(state_table, materialize(batch_df.distinct()))
        changed_periods = [partition[-1:] for partition in staged.partitions]
        counts_table.replace(
            count_orders(
                state_table.during(changed_periods).unionByName(staged.read())
            ),
            changed_periods,
        )
        state_table.publish(staged, (), progress)

    update_tables_from_stream(
        stream_df,
        {counts_table: count_orders(stream_df).schema, state_table: stream_df.schema},
        update_counts,
    )


def _flag_billed_orders(orders_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Add ``is_billed``. An invoice has at most one ingest date per day, so they fit in one row despite resends."""
    invoice_dates_df = invoices_df.groupBy("sapbillingdoc").agg(
        F.collect_set("ingest_date").alias("days")
    )
    is_billed = F.exists(
        "days", lambda day: F.abs(F.datediff(day, "ingest_date")) <= BILLING_WINDOW_DAYS
    )
    joined_df = join_dimension(
        orders_df,
        invoice_dates_df,
        "sapbillingdoc",
        spread_by=["orderid", "ingest_date"],
    )
    return joined_df.select(
        *orders_df.columns, is_billed.eqNullSafe(True).alias("is_billed")
    )


def raise_unbilled_orders(
    warehouse: Warehouse, sends: DataFrame, billing: DataFrame
) -> None:
    """Maintain the table of orders with no invoice ingested within a week of the order.

    An order is inserted on arrival and removed once a matching invoice arrives, so orders at the
    end of the stream are also evaluated.
    """
    invoices_table = warehouse.invoice_landings
    unbilled_table = warehouse.unbilled_orders
    orders_df = filter_accepted_submissions(sends).select(
        "orderid", "sapbillingdoc", "ingest_date"
    )
    invoices_df = billing.filter(F.trim("fkart") == INVOICE_TYPE).selectExpr(
        "trim(vbeln) AS sapbillingdoc", "ingest_date"
    )
    is_order = F.col("orderid").isNotNull()

    def reconcile_batch(batch_df: DataFrame, progress: Progress) -> None:
        batch_df = materialize(batch_df.distinct())
        staged = _stage_new_rows(
            invoices_table, batch_df.filter(~is_order).drop("orderid")
        )
        window_periods = unbilled_table.periods_of(
            batch_df, days_around=BILLING_WINDOW_DAYS
        )
        candidates_df = union_all(
            [
                unbilled_table.read(window_periods).withColumn(
                    "is_listed", F.lit(True)
                ),
                batch_df.filter(is_order),
            ]
        )
        pending_df = candidates_df.groupBy(*orders_df.columns).agg(
            (F.count("is_listed") > 0).alias("is_listed")
        )
        flagged_df = materialize(
            _flag_billed_orders(
                pending_df,
                invoices_table.during(window_periods).unionByName(staged.read()),
            )
        )
        changed_periods = unbilled_table.periods_of(
            flagged_df.filter(F.col("is_listed") == F.col("is_billed"))
        )
        unbilled_df = unbilled_table.placed(
            flagged_df.filter(~F.col("is_billed")).select(*orders_df.columns)
        )
        unbilled_table.replace(
            unbilled_df.filter(
                partition_filter(unbilled_table.partition_by, changed_periods)
            ),
            changed_periods,
        )
        invoices_table.publish(staged, (), progress)

    stream_df = union_all([orders_df.filter(is_order), invoices_df]).dropna(
        subset=["sapbillingdoc"]
    )
    update_tables_from_stream(
        stream_df,
        {unbilled_table: orders_df.schema, invoices_table: invoices_df.schema},
        reconcile_batch,
    )
