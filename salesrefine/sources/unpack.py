"""Readers for container formats that Spark SQL cannot open: gzip and xlsx. Runs on executors, one file at a time."""

import codecs
import gzip
import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20
GZIP_SUFFIX = ".gz"
MAX_OFFSET = 2**62

BLOCK_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "header": pa.string(),
        "body": pa.string(),
        "readable": pa.bool_(),
    }
)
SHEET_ROW_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("row_num", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ]
)

# Errors that indicate a corrupt file. Any other read error is a storage error and fails the task, which Spark retries.
_GZIP_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)
_WORKBOOK_ERRORS = (
    *_GZIP_ERRORS,
    zipfile.BadZipFile,
    ElementTree.ParseError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)
# Worksheet size limits of the xlsx format.
_MAX_SHEET_ROWS = 1_048_576
_MAX_SHEET_COLUMNS = 16_384


def _iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, content in zip(batch["source_file"], batch["content"]):
            yield path.as_py(), content.as_py()


def to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema, rows_per_batch: int = 32
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow record batches. The default batch size is small because a row may hold a full block."""
    while chunk := list(islice(rows, rows_per_batch)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def _open_gzip(fileobj: BinaryIO) -> BinaryIO | None:
    """Return a decompressing stream, or None if the file is corrupt. Validation requires a full first pass."""
    stream = gzip.GzipFile(fileobj=fileobj, mode="rb")
    try:
        while stream.read(BLOCK_BYTES):
            pass
    except _GZIP_ERRORS:
        return None
    stream.seek(0)
    return stream


def read_text_blocks(
    path: str,
    fileobj: BinaryIO,
    has_header: bool,
    start: int = 0,
    end: int = MAX_OFFSET,
) -> Iterator[tuple]:
    """Yield the complete lines that begin in the byte range ``[start, end)``, as one or more ``BLOCK_SCHEMA`` rows."""
    if (
        stream := _open_gzip(fileobj) if path.endswith(GZIP_SUFFIX) else fileobj
    ) is None:
        yield path, None, "", False
        return
    if stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        stream.seek(0)
    first_line = stream.readline().decode("utf-8", "replace") if has_header else ""
    header = first_line.removesuffix("\n").removesuffix("\r") if first_line else None
    if start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    while True:
        bytes_to_read = min(BLOCK_BYTES, end - stream.tell())
        body = (
            stream.read(bytes_to_read - 1) + stream.readline()
            if bytes_to_read > 0
            else b""
        )
        yield path, header, body.decode("utf-8", "replace"), True
        if len(body) < BLOCK_BYTES:
            return


def to_text_blocks(
    batches: Iterable[pa.RecordBatch], has_header: bool, end: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``read_text_blocks`` to each file in the Arrow batches."""
    files = ((path, io.BytesIO(content)) for path, content in _iter_files(batches))
    return to_record_batches(
        (
            block
            for file in files
            for block in read_text_blocks(*file, has_header, end=end)
        ),
        BLOCK_SCHEMA,
    )


def _rich_text(element: ElementTree.Element) -> str:
    return "".join(
        part.text or ""
        for part in (*element.findall("{*}t"), *element.findall("{*}r/{*}t"))
    )


def _read_first_sheet(
    workbook: zipfile.ZipFile,
) -> tuple[ElementTree.Element, list[str]]:
    """Return the first sheet in tab order and the workbook's shared strings."""

    def parse_part(target: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            workbook.read(posixpath.normpath(posixpath.join("/xl", target))[1:])
        )

    relationships = {
        rel.attrib["Id"]: rel.attrib for rel in parse_part("_rels/workbook.xml.rels")
    }
    first_sheet = parse_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
    rel_id = [
        value for key, value in first_sheet.attrib.items() if key.endswith("}id")
    ][0]
    string_tables = [
        parse_part(rel["Target"])
        for rel in relationships.values()
        if rel["Type"].endswith("/sharedStrings")
    ]
    return parse_part(relationships[rel_id]["Target"]), [
        _rich_text(item) for table in string_tables for item in table.findall("{*}si")
    ]


def _cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str | None:
    if (inline_string := cell.find("{*}is")) is not None:
        return _rich_text(inline_string)
    value = cell.findtext("{*}v")
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value


def _column_number(address: str) -> int:
    """Return the 1-based column number of a cell address (1 for A7, 27 for AA7), or 0 if it has no letters."""
    letters = address.rstrip("0123456789").upper()
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def read_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Read the first sheet's cells as strings, from row 1 to the last non-empty row."""
    sheet, shared_strings = _read_first_sheet(zipfile.ZipFile(io.BytesIO(content)))
    grid: dict[int, dict[int, str]] = {}
    row_number = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_number, column = int(row.get("r", row_number + 1)), 0
        for cell in row.iterfind("{*}c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if row_number > _MAX_SHEET_ROWS or column > _MAX_SHEET_COLUMNS:
                raise ValueError("cell outside the worksheet")
            if text := _cell_text(cell, shared_strings):
                grid.setdefault(row_number, {})[column] = text
    rows = (grid.get(number, {}) for number in range(1, max(grid, default=0) + 1))
    return [
        [cells.get(column) for column in range(1, max(cells, default=0) + 1)]
        for cells in rows
    ]


def _read_numbered_rows(path: str, content: bytes) -> list[tuple]:
    try:
        return [
            (path, row_number, cells)
            for row_number, cells in enumerate(read_sheet_rows(content), 1)
        ]
    except _WORKBOOK_ERRORS:
        return [(path, None, None)]


def to_sheet_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each workbook into numbered rows. An unreadable workbook yields a single row with a null ``row_num``."""
    rows = (
        row
        for path, content in _iter_files(batches)
        for row in _read_numbered_rows(path, content)
    )
    return to_record_batches(rows, SHEET_ROW_SCHEMA)
