"""Run streaming queries with exactly-once micro-batch semantics across restarts."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from salesrefine.paths import make_folder, path_exists
from salesrefine.sinks.tables import Table

CHECKPOINT = "stream_checkpoint"
LAST_BATCH = "stream_last_batch"
ARRIVALS_FOLDER = "arrivals"

# Table properties that mark a micro-batch as committed.
Progress = Mapping[str, str]


def get_arrivals_folder(raw_table: Table, stream_name: str) -> str:
    """Return the file manifest folder for a raw table's feed. Each stream has its own, so they can run concurrently."""
    return f"{raw_table.home}/{ARRIVALS_FOLDER}/{stream_name}"


def checkpoint_of(table: Table) -> str | None:
    """Return the checkpoint location of the stream that writes to the table, if any."""
    checkpoint_name = table.properties().get(CHECKPOINT)
    return checkpoint_name and f"{table.home}/{checkpoint_name}"


def _open_checkpoint(table: Table) -> str:
    """Get or create the checkpoint. Raise if it was lost, as batch IDs would restart and new batches be skipped."""
    if checkpoint_path := checkpoint_of(table):
        if not path_exists(table.spark, checkpoint_path):
            raise FileNotFoundError(
                f"The checkpoint {checkpoint_path} is gone; drop {table.full_name} to start over."
            )
        return checkpoint_path
    checkpoint_name = f"checkpoint-{uuid.uuid4().hex}"
    make_folder(table.spark, f"{table.home}/{checkpoint_name}")
    table.set_properties({CHECKPOINT: checkpoint_name})
    return f"{table.home}/{checkpoint_name}"


def run_available_now(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, Progress], None],
) -> None:
    """Call ``process_batch`` on each available micro-batch. It must finish by saving progress as ``table`` properties.

    A batch committed this way is never reprocessed. The checkpoint is also tied to the table, so
    dropping the table replays the stream from the beginning.
    """

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > int(table.properties().get(LAST_BATCH, -1)):
            process_batch(batch_df, {LAST_BATCH: str(batch_id)})

    writer = stream_df.writeStream.foreachBatch(process_if_uncommitted).option(
        "checkpointLocation", _open_checkpoint(table)
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def update_tables_from_stream(
    stream_df: DataFrame,
    table_schemas: Mapping[Table, StructType | str],
    process_batch: Callable[[DataFrame, Progress], None],
) -> None:
    """Incrementally update tables from a stream. If any is missing, all are recreated empty from their schemas.

    Progress is committed to the last table, as in ``run_available_now``. Writes to the others must be idempotent.
    """
    *_, progress_table = table_schemas
    if not all(table.exists() for table in table_schemas):
        progress_table.drop()
        for table, schema in table_schemas.items():
            table.drop()
            table.create(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
    run_available_now(stream_df, progress_table, process_batch)
