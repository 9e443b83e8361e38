"""Helpers for building test input, comparing results and simulating job crashes."""

import io
import zipfile
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesrefine import definitions
from salesrefine.sinks.tables import Table
from salesrefine.sources.feeds import ALL_FEEDS, FEED_ARCHIVE, MASTER_ARCHIVE

LOADED = datetime(2024, 3, 2, tzinfo=UTC)
_DEFAULT_LINEAGE = {
    "source_file": "earlier.csv",
    "ingest_date": date(2024, 3, 2),
    "ingest_timestamp": LOADED,
    "batch_id": "b",
}
_WEATHER_READING_FIELDS = [
    ("temp_max_c", pa.float64()),
    ("temp_min_c", pa.float64()),
    ("rain_mm", pa.float64()),
]
_ARROW_TYPES = {
    "ingest_date": pa.date32(),
    "ingest_timestamp": pa.timestamp("us", "UTC"),
    "row_num": pa.int32(),
    "observations": pa.list_(
        pa.struct(
            [
                ("obs_date", pa.string()),
                *_WEATHER_READING_FIELDS,
                ("humidity_pct", pa.int64()),
            ]
        )
    ),
}


def billing_row(vbeln, **fields):
    """Build a valid invoice line, overriding the defaults with ``fields``."""
    defaults = {
        "posnr": "10",
        "fkart": "F2",
        "fkdat": "20240301",
        "kunnr": "C1",
        "matnr": "12",
        "werks": "P1",
    }
    return {"vbeln": vbeln, "fkimg": "1", "netwr": "10,00", **defaults, **fields}


def build_raw_table(feed, rows):
    """Build an Arrow table from raw row dicts. Missing fields are null and missing lineage columns get defaults."""
    lineage_columns = [column.split()[0] for column in feed.lineage.split(", ")]
    column_names = [*feed.columns, *["ingest_date"] * feed.dated, *lineage_columns]
    schema = pa.schema(
        [(name, _ARROW_TYPES.get(name, pa.string())) for name in column_names]
    )
    return pa.Table.from_pylist([_DEFAULT_LINEAGE | row for row in rows], schema)


def write_tables(folder, tables, files=None):
    """Write every feed's raw table and both landing file archives. Any not provided are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for feed in ALL_FEEDS:
        pq.write_table(
            build_raw_table(feed, tables.get(feed, [])), feed.export_path(folder)
        )
    archive_by_feed = {feed.name: feed.archive for feed in ALL_FEEDS}
    for archive in (FEED_ARCHIVE, MASTER_ARCHIVE):
        paths = [
            path
            for path in files or {}
            if archive_by_feed.get(path.split("/")[0], FEED_ARCHIVE) == archive
        ]
        columns = [
            pa.array(paths, pa.string()),
            pa.array([files[path] for path in paths], pa.binary()),
        ]
        pq.write_table(
            pa.table(columns, ["file_path", "file_bytes"]),
            f"{folder}/{archive}.parquet",
        )
    return str(folder)


def read_archived_files(folder):
    """Return the contents of the landing files in a folder's archives, keyed by path."""
    tables = (
        pq.read_table(f"{folder}/{archive}.parquet")
        for archive in (FEED_ARCHIVE, MASTER_ARCHIVE)
    )
    return {
        row["file_path"]: row["file_bytes"]
        for table in tables
        for row in table.to_pylist()
    }


def write_landing_files(folder, files):
    """Write files into a landing folder."""
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def workbook(sheet_data, shared_strings=()):
    """Return the bytes of an xlsx file whose first sheet contains the given ``<row>`` elements."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets><sheet r:id="b"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
            f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet7.xml"/></Relationships>'
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        "xl/worksheets/sheet7.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((name, _to_hashable(item)) for name, item in sorted(value.items()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def collect_dicts(data):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC. A list is returned unchanged."""
    return data if isinstance(data, list) else data.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of dicts have the same rows, ignoring order but counting duplicates."""
    actual_counts, expected_counts = (
        Counter(map(_to_hashable, collect_dicts(data))) for data in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    collected = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]
    return sorted(collected, key=str)


def run_sql_definition(name, folder, select="SELECT * FROM result"):
    """Run the named SQL definition in DuckDB against the tables in a folder and return the rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return (
            connection.sql(
                f"WITH result AS ({definitions.build_sql_statement(name)}) {select}"
            )
            .to_arrow_table()
            .to_pylist()
        )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at(table, after=False):
    """Inject a crash just before or just after ``table`` is published, and assert that the enclosed job hits it."""
    original_publish = Table.publish

    def publish_or_crash(self, *args, **kwargs):
        if self.full_name != table.full_name:
            return original_publish(self, *args, **kwargs)
        if after:
            original_publish(self, *args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(Table, "publish", publish_or_crash), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
