"""Read and write WARC files (ISO 28500) as DataFrames of records.

Each record has a ``header`` (the text from the version line through the last field) and a binary content ``block``.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

BLANK_LINE = b"\r\n\r\n"
# Approximate size at which buffered rows are flushed to Spark.
BATCH_BYTES = 4 << 20

# Spark splits files on this delimiter. Content-Length determines whether a match is a real record boundary.
_RECORD_DELIMITER = b"\nWARC/1."
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*(?:\r|\Z)", re.IGNORECASE
)
# Spark's maximum value size. A larger Content-Length is treated as invalid without reading ahead.
_MAX_VALUE_BYTES = 2**31 - 1
_RECORD_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def get_header_field(name: str, header: Column | str = "header") -> Column:
    """Return the value of the first header field matching ``name`` (case-insensitive), or null if missing."""
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples, converting small slices at a time to limit memory use."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(
                    column.to_numpy(zero_copy_only=False)
                    for column in batch.slice(start, 256)
                )
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow batches of bounded size. The schema must have a ``block`` field."""
    buffer = []
    buffered_bytes = 0
    block_idx = schema.get_field_index("block")
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[block_idx] or b"") + 1024
        if buffered_bytes >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _parse_records(
    chunks: Iterator[bytes], at_file_start: bool
) -> Iterator[tuple[str | None, bytes, str | None]]:
    """Parse consecutive chunks into ``(header, block, problem)``, reassembling blocks that contain the delimiter."""
    pushback_buffer: deque[bytes] = deque()

    def read_chunk() -> bytes | None:
        return pushback_buffer.popleft() if pushback_buffer else next(chunks, None)

    while (chunk := read_chunk()) is not None:
        record = chunk if at_file_start else _RECORD_DELIMITER[1:] + chunk
        at_file_start = False
        raw_header, _, body = record.partition(BLANK_LINE)
        if not (
            raw_header.startswith(b"WARC/")
            and (length_match := _CONTENT_LENGTH.search(raw_header))
        ):
            if record.strip():
                yield None, record, "no record header"
            continue
        content_length = int(length_match[1])
        parts = [body]
        bytes_read = len(body)
        while (
            bytes_read < content_length <= _MAX_VALUE_BYTES
            and (next_chunk := read_chunk()) is not None
        ):
            parts.append(next_chunk)
            bytes_read += len(_RECORD_DELIMITER) + len(next_chunk)
        body = _RECORD_DELIMITER.join(parts)
        header = raw_header.decode("utf-8", "replace")
        if bytes_read >= content_length and not body[content_length:].strip():
            yield header, body[:content_length], None
        else:
            yield header, parts[0], "wrong length"
            pushback_buffer.extendleft(reversed(parts[1:]))


def _read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        (path, *record)
        for (path, offset), rows in groupby(iter_rows(batches), itemgetter(0, 1))
        for record in _parse_records(
            map(itemgetter(2), rows), at_file_start=offset == 0
        )
    )
    return rows_to_batches(records, _RECORD_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed or gzipped WARC files into ``(source_file, header, block, problem)`` rows.

    Files are streamed, and uncompressed files are split across tasks, so only one record must fit in memory.
    Non-record data and records with an incorrect length are returned with ``problem`` set. A record that embeds
    another WARC file is also flagged if it crosses an input split boundary; gzip such files to avoid this.
    """
    chunks = spark.read.text(
        path, lineSep=_RECORD_DELIMITER.decode(), recursiveFileLookup=True
    )
    chunks_with_metadata = chunks.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    return chunks_with_metadata.mapInArrow(
        _read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def write_warc(
    records: DataFrame,
    path: str,
    compression: str = "gzip",
    partition_by: Sequence[str] = (),
) -> None:
    """Write records to a new directory as one WARC file per task, skipping rows with a null ``header``.

    Partitioning derived records by ``warc_type`` writes separate WAT and WET directories in a single pass.
    """
    block = F.coalesce(F.col("block").cast("binary"), F.lit(b""))
    record = (
        F.concat(F.col("header").cast("binary"), F.lit(BLANK_LINE), block)
        .cast("string")
        .alias("record")
    )
    writer = (
        records.filter(F.col("header").isNotNull()).select(record, *partition_by).write
    )
    writer.partitionBy(*partition_by).text(path, compression, BLANK_LINE.decode())
