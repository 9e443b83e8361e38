"""Save the detail rows behind a job or report metric for manual review."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from salesrefine.session import scratch_folder
from salesrefine.sinks.catalog import Schema
from salesrefine.sinks.tables import Table

# Folder-based reports have no warehouse, so their findings are written to this schema in the shared folder.
FINDINGS = "findings"

# Concurrent reports may publish to the same findings table.
_findings_lock = Lock()


def findings_schema(spark: SparkSession) -> Schema:
    """Return the findings schema for reports that run without a warehouse."""
    return Schema(spark, FINDINGS, scratch_folder(spark, FINDINGS))


def show(schema: Schema, table_name: str, df: DataFrame) -> None:
    """Overwrite ``table_name`` with all rows of ``df``, even if empty, and log the table name and row count."""
    table = Table(schema, table_name)
    staged = table.stage(df)
    with _findings_lock:
        table.publish(staged)
