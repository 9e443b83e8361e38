"""Reconcile landed files with the raw tables, reporting each file's row count or why it produced no rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.expectations import ExpectationFailed
from salesrefine.functions.columns import alias_columns
from salesrefine.functions.numbers import sum_or_zero
from salesrefine.functions.text import has_content
from salesrefine.jobs.bronze import HISTORY
from salesrefine.operators.unions import union_all
from salesrefine.sinks.loaded_files import loaded_files
from salesrefine.sinks.log import Metrics
from salesrefine.sources.feeds import ALL_FEEDS, DISTRIBUTOR, ORDERS, WEATHER, Feed
from salesrefine.sources.files import LandedFiles
from salesrefine.sources.landing import LandingSource, open_landing
from salesrefine.sources.lines import decode_text
from salesrefine.sources.workbooks import read_sheet_grid, filter_workbooks
from salesrefine.warehouse import Warehouse

MISMATCH = "MISMATCH"


def _count_landed_records(files: LandedFiles, feed: Feed) -> DataFrame:
    """Return one or more ``(source_file, landed_records, readable)`` rows for each file that the feed loads.

    Records are counted without parsing them, so parser bugs still show up as mismatches.
    """
    if feed is DISTRIBUTOR:
        workbooks = filter_workbooks(files)
        is_row = F.col("row_num").isNotNull()
        sheet_rows_df = read_sheet_grid(workbooks).select(
            "source_file", is_row.cast("int"), is_row
        )
        counts_df = sheet_rows_df.union(
            workbooks.sizes().select("source_file", F.lit(0), F.lit(True))
        )
    elif feed is WEATHER:
        is_document = has_content(decode_text(F.col("content")))
        counts_df = files.contents().select(
            "source_file", is_document.cast("int"), F.lit(True)
        )
    else:
        line_count = F.size(F.filter(F.split("body", "\n"), has_content))
        counts_df = files.blocks(has_header=feed is not ORDERS).select(
            "source_file", line_count, "readable"
        )
    return counts_df.toDF("source_file", "landed_records", "readable")


def _count_stored_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return ``(source_file, bronze_rows, rescued_rows)``, excluding imported history and superseded file versions."""
    table = warehouse.raw(feed)
    raw_df = (
        table.read().filter(~table.is_load(HISTORY)) if feed.appends else table.read()
    )
    rescued_count = (
        F.count("rescued_data") if "rescued_data" in raw_df.columns else F.lit(0)
    )
    load_keys = ["source_file", "ingest_timestamp"]
    counts_df = raw_df.groupBy(*load_keys).agg(
        *alias_columns({"bronze_rows": F.count("*"), "rescued_rows": rescued_count})
    )
    latest_df = loaded_files(table)
    return (
        counts_df
        if latest_df is None
        else counts_df.join(latest_df, load_keys, "left_semi")
    ).drop("ingest_timestamp")


def audit_landed_files(
    warehouse: Warehouse, source: LandingSource, enforce: bool = False
) -> Metrics:
    """Overwrite the audit table with each landed file's record count, raw table row count and status.

    The status is MISMATCH if the counts differ, IGNORED if no feed loads the file, LOADED if it has rows, and
    otherwise UNREADABLE or EMPTY. With ``enforce``, a mismatch fails the job after the table is written.
    """
    landing = open_landing(warehouse.spark, source)
    files = landing.files()
    landed_counts = (
        _count_landed_records(files.where(landing.holds(feed)), feed)
        for feed in ALL_FEEDS
    )
    stored_counts = map(
        partial(_count_stored_rows, warehouse),
        (feed for feed in ALL_FEEDS if warehouse.raw(feed).exists()),
    )
    listing_df = files.sizes().withColumns(
        {"bronze_rows": F.lit(0), "rescued_rows": F.lit(0)}
    )

    size = F.max("size")
    readable = F.bool_and("readable")
    counts = {
        name: sum_or_zero(name)
        for name in ("landed_records", "bronze_rows", "rescued_rows")
    }
    status = (
        F.when(counts["landed_records"] != counts["bronze_rows"], MISMATCH)
        .when(readable.isNull(), "IGNORED")
        .when(counts["bronze_rows"] > 0, "LOADED")
        .when(~readable & (size > 0), "UNREADABLE")
        .otherwise("EMPTY")
    )
    by_file = union_all([listing_df, *landed_counts, *stored_counts]).groupBy(
        F.col("source_file").alias("file_path")
    )
    audit_df = by_file.agg(
        *alias_columns({"size_bytes": size, **counts, "status": status})
    ).dropna(subset=["size_bytes"])
    metrics = warehouse.file_audit.replace(
        audit_df, mismatches=F.count_if(F.col("status") == MISMATCH)
    )
    if enforce and metrics["mismatches"]:
        raise ExpectationFailed(
            f"{metrics['mismatches']} landed files differ from their raw rows; see {warehouse.file_audit.full_name}"
        )
    return metrics
