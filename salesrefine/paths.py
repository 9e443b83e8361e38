"""Path utilities for any file system that Spark can read."""

import os
import re
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def absolute_path(path: str | os.PathLike) -> str:
    """Return an absolute path or URI, independent of the working directory and the catalog's location."""
    path = os.fspath(path)
    return (path if urlsplit(path).scheme else os.path.abspath(path)).rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def total_size(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size in bytes of the files at ``uris``, given in ``DataFrame.inputFiles`` format."""
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    paths = (path_cls(uri_cls(uri)) for uri in uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on exit. Raise if it already exists, to avoid deleting unrelated data."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already.")
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


class SmallFileStore:
    """A directory with a few entries, such as text files that are read and written directly on the driver."""

    def __init__(self, spark: SparkSession, folder: str):
        self._file_system, self._folder = _get_filesystem_and_path(spark, folder)

    def _place(self, name: str):
        return self._folder.suffix(f"/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        entries = (
            self._file_system.listStatus(self._folder)
            if self._file_system.exists(self._folder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def exists(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._file_system.exists(self._place(name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        with closing(self._file_system.open(self._place(name))) as stream:
            return stream.readAllBytes().decode()

    def write(self, name: str, text: str, draft: str) -> None:
        """Write to the temporary file ``draft``, then rename it to ``name``. Existing files are never overwritten."""
        with closing(self._file_system.create(self._place(draft), False)) as stream:
            stream.write(text.encode())
        if self.exists(name) or not self._file_system.rename(
            self._place(draft), self._place(name)
        ):
            raise FileExistsError(
                f"Another writer has created {self._place(name)} in the meantime."
            )
