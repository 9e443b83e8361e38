"""Streaming ingestion of landed order files into the raw orders table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.operators.sizing import rebalance_unpacked
from salesrefine.session import empty_dataframe
from salesrefine.sinks.evolution import stage_with_schema_evolution
from salesrefine.sinks.lineage import Run
from salesrefine.sinks.log import Metrics
from salesrefine.sinks.tables import AppendTable
from salesrefine.sources.documents import parse_orders
from salesrefine.sources.exports import StreamOptions
from salesrefine.sources.feeds import ORDERS
from salesrefine.sources.landing import Landing
from salesrefine.sources.lines import explode_lines_with_ingest_date
from salesrefine.streaming.runner import (
    Progress,
    get_arrivals_folder,
    run_available_now,
)

STREAMED = "streamed"


def ingest_orders(
    table: AppendTable, landing: Landing, run: Run, options: StreamOptions = None
) -> Metrics:
    """Append each order file that has landed since the last run exactly once, then stop.

    Schema evolution adds new keys from the ordering app as string columns immediately, without a restart.
    """
    metrics = {"rows_written": 0, "rescued_rows": 0}

    def parse_blocks(blocks_df: DataFrame) -> DataFrame:
        return run.loaded(parse_orders(explode_lines_with_ingest_date(blocks_df)))

    def append_batch(blocks_df: DataFrame, progress: Progress) -> None:
        staged = stage_with_schema_evolution(
            table,
            parse_blocks(rebalance_unpacked(blocks_df, blocks_df)),
            rescued_rows=F.count("rescued_data"),
        )
        for name, count in table.append(staged, STREAMED, progress).items():
            metrics[name] += count

    if not table.exists():
        table.create(
            parse_blocks(
                empty_dataframe(table.spark, "source_file string, body string")
            ).schema
        )
    if landing.can_stream(ORDERS):
        files = landing.arriving(ORDERS, get_arrivals_folder(table, "load"), options)
        run_available_now(files.blocks(has_header=False), table, append_batch)
    return metrics


def order_field_report(raw_df: DataFrame) -> DataFrame:
    """Report schema drift per top-level order key: whether it is new, its non-null count and first ingest date."""
    keys_df = raw_df.select(
        "ingest_date", F.explode("sent_keys").alias("column_name", "has_value")
    )
    return keys_df.groupBy("column_name").agg(
        (~F.col("column_name").isin(list(ORDERS.fields))).alias("is_new"),
        F.count_if("has_value").alias("non_null_rows"),
        F.min("ingest_date").alias("first_ingest_date"),
    )
