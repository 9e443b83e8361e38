"""List and read the files in a landing folder. Runs on executors.

Spark's built-in readers skip names that start with a dot or an underscore, and only accept paths from the
driver. Tasks therefore access the folder directly through pyarrow: local mounts, S3, GCS, Azure or HDFS.
"""

import hashlib
import io
import re
import sys
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from salesrefine.sources.unpack import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    to_record_batches,
    read_text_blocks,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = pa.schema({"source_file": pa.string(), "size": pa.int64()})
DIGEST_SCHEMA = pa.schema(
    {"source_file": pa.string(), "start": pa.int64(), "digest": pa.string()}
)
CONTENT_SCHEMA = pa.schema({"source_file": pa.string(), "content": pa.binary()})

# Hadoop URI schemes mapped to their pyarrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class _Folder:
    """A filesystem wrapper rooted at a path or URI. Entry paths are relative to that root."""

    def __init__(self, location: str):
        scheme, authority, path = re.fullmatch(
            r"(?:(\w+):(?://([^/]*))?)?(.*)", location, re.DOTALL
        ).groups("")
        if scheme in ("", "file"):
            self._system = fs.LocalFileSystem()
            self._root = path
        else:
            uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority}{quote(path)}"
            self._system, self._root = fs.FileSystem.from_uri(uri)

    def entries(
        self, path: str, levels: int | None
    ) -> Iterator[tuple[str, int | None]]:
        """Yield the files at or under ``path`` with their sizes. Folders at depth ``levels`` are not expanded and have no size."""
        file_info = self._system.get_file_info(f"{self._root}/{path}".rstrip("/"))
        yield from self._below(file_info, levels)

    def _below(
        self, file_info: fs.FileInfo, levels: int | None
    ) -> Iterator[tuple[str, int | None]]:
        is_folder = file_info.type == fs.FileType.Directory
        if file_info.is_file or (is_folder and levels == 0):
            yield file_info.path[len(self._root) + 1 :], file_info.size
        elif is_folder:
            for child in self._system.get_file_info(
                fs.FileSelector(file_info.path, recursive=levels is None)
            ):
                if child.is_file or levels:
                    yield from self._below(child, levels and levels - 1)

    def open(self, path: str) -> io.BufferedReader:
        return io.BufferedReader(
            self._system.open_input_file(f"{self._root}/{path}"), 1 << 16
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def list_entries(
    batches: Iterable[pa.RecordBatch], location: str, levels: int | None
) -> Iterator[pa.RecordBatch]:
    """Expand each ``ENTRY_SCHEMA`` row with a null size into the entries at its path, if any."""
    folder = _Folder(location)
    listings = (
        folder.entries(path, levels) if size is None else [(path, size)]
        for path, size in _rows(batches)
    )
    return to_record_batches(
        (entry for entries in listings for entry in entries),
        ENTRY_SCHEMA,
        rows_per_batch=4096,
    )


def digest_splits(
    batches: Iterable[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 digest of each ``(source_file, start, end)`` split."""
    folder = _Folder(location)

    def hash_split(path: str, start: int, end: int) -> tuple[str, int, str]:
        hasher = hashlib.sha256()
        with folder.open(path) as stream:
            stream.seek(start)
            while block := stream.read(min(BLOCK_BYTES, end - stream.tell())):
                hasher.update(block)
        return path, start, hasher.hexdigest()

    return to_record_batches(
        (hash_split(*split) for split in _rows(batches)), DIGEST_SCHEMA
    )


def read_contents(
    batches: Iterable[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Read the full content of each ``source_file`` as bytes."""
    folder = _Folder(location)

    def read_file(path: str) -> tuple[str, bytes]:
        with folder.open(path) as stream:
            return path, stream.read()

    return to_record_batches(
        (read_file(path) for path, *_ in _rows(batches)), CONTENT_SCHEMA
    )


def read_blocks(
    batches: Iterable[pa.RecordBatch], location: str, has_header: bool
) -> Iterator[pa.RecordBatch]:
    """Apply ``read_text_blocks`` to each ``(source_file, start, end)`` split."""
    folder = _Folder(location)

    def iter_blocks() -> Iterator[tuple]:
        for path, start, end in _rows(batches):
            with folder.open(path) as stream:
                yield from read_text_blocks(path, stream, has_header, start, end)

    return to_record_batches(iter_blocks(), BLOCK_SCHEMA)
