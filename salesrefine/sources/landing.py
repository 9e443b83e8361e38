"""Landing areas, backed by either a folder or Parquet archives of file paths and bytes.

All files are included, regardless of name, size or content.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from salesrefine.paths import absolute_path, escape_glob, make_folder, path_exists
from salesrefine.session import materialize
from salesrefine.sources import storage
from salesrefine.sources.exports import StreamOptions, stream_parquet, stream_reader
from salesrefine.sources.feeds import FEED_ARCHIVE, MASTER_ARCHIVE, Feed
from salesrefine.sources.files import LandedFiles, ListedFiles, PackedFiles

_ARCHIVE_SCHEMA = "file_path string, file_bytes binary"
_ENTRY_SCHEMA = "source_file string, size long"


class Landing(ABC):
    """Base class for landing areas."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.spark = spark
        self.folder = absolute_path(folder)

    def holds(self, feed: Feed) -> Column:
        """Return a predicate that is true when ``source_file`` belongs to the feed."""
        return F.col("source_file").startswith(f"{feed.name}/")

    @abstractmethod
    def files(self, feed: Feed | None = None) -> LandedFiles:
        """Return the feed's files, or all files if no feed is given."""

    @abstractmethod
    def can_stream(self, feed: Feed) -> bool:
        """Return whether the feed's streaming source path exists."""

    @abstractmethod
    def arriving(
        self, feed: Feed, arrivals_folder: str, options: StreamOptions = None
    ) -> LandedFiles:
        """Stream the feed's files. ``arrivals_folder`` is a persistent location for a file manifest, if needed."""


class LandingArchive(Landing):
    """A landing area backed by Parquet archives of ``(file_path, file_bytes)`` in ``folder``.

    The first component of a file's path identifies its feed.
    """

    def _path(self, archive: str) -> str:
        return f"{self.folder}/{archive}.parquet"

    def exists(self) -> bool:
        """Return whether either archive exists in the folder."""
        return any(
            path_exists(self.spark, self._path(name))
            for name in (FEED_ARCHIVE, MASTER_ARCHIVE)
        )

    def files(self, feed: Feed | None = None) -> LandedFiles:
        archives = [feed.archive] if feed else [FEED_ARCHIVE, MASTER_ARCHIVE]
        archive_df = self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(
            *(escape_glob(self._path(name)) for name in archives)
        )
        files = PackedFiles(archive_df.toDF("source_file", "content"))
        return files.where(self.holds(feed)) if feed else files

    def can_stream(self, feed: Feed) -> bool:
        return path_exists(self.spark, self._path(feed.archive))

    def arriving(
        self, feed: Feed, arrivals_folder: str, options: StreamOptions = None
    ) -> LandedFiles:
        archive_df = stream_parquet(
            self.spark, self._path(feed.archive), _ARCHIVE_SCHEMA, options
        )
        return PackedFiles(archive_df.toDF("source_file", "content")).where(
            self.holds(feed)
        )


class LandingFolder(Landing):
    """A landing area backed by a folder accessible to both the driver and the executors.

    Each feed is read from the subfolder of the same name, unless ``places`` maps it to another subfolder or a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        places: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, folder)
        self.places = dict(places or {})

    def _place(self, feed: Feed) -> str:
        return self.places.get(feed.name, feed.name).strip("/")

    def _require_folder(self) -> None:
        """Raise if the landing folder is missing, so a typo is not mistaken for empty input. Feeds may be absent."""
        if not path_exists(self.spark, self.folder):
            raise FileNotFoundError(f"The landing folder {self.folder} does not exist.")

    def holds(self, feed: Feed) -> Column:
        return F.concat("source_file", F.lit("/")).startswith(f"{self._place(feed)}/")

    def files(self, feed: Feed | None = None) -> LandedFiles:
        """List date or station folders in one task, then list their files in parallel and materialize the result."""
        self._require_folder()
        relative_path, levels = (self._place(feed), 1) if feed else ("", 2)
        root_df = self.spark.range(1, numPartitions=1).select(
            F.lit(relative_path), F.lit(None).cast("long")
        )
        list_entries = partial(storage.list_entries, location=self.folder)
        folders_df = root_df.toDF("source_file", "size").mapInArrow(
            partial(list_entries, levels=levels), _ENTRY_SCHEMA
        )
        repartitioned_df = folders_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        return ListedFiles(
            materialize(
                repartitioned_df.mapInArrow(
                    partial(list_entries, levels=None), _ENTRY_SCHEMA
                )
            ),
            self.folder,
        )

    def can_stream(self, feed: Feed) -> bool:
        self._require_folder()
        return path_exists(self.spark, f"{self.folder}/{self._place(feed)}")

    def arriving(
        self, feed: Feed, arrivals_folder: str, options: StreamOptions = None
    ) -> LandedFiles:
        """Append new files to the manifest in ``arrivals_folder`` and stream the files landed so far from it.

        ``maxFilesPerTrigger`` and ``maxBytesPerTrigger`` set the average micro-batch size, not a hard limit.
        """
        listing_df, manifest_schema, options = (
            self.files(feed).rows,
            "source_file string",
            options or {},
        )
        make_folder(self.spark, arrivals_folder)
        new_files_df = listing_df.join(
            self.spark.read.schema(manifest_schema).parquet(
                escape_glob(arrivals_folder)
            ),
            "source_file",
            "left_anti",
        )
        num_files, num_bytes = new_files_df.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        totals_by_option = {
            "maxFilesPerTrigger": num_files,
            "maxBytesPerTrigger": num_bytes,
        }
        batch_counts = [
            -(-total // int(options[option]))
            for option, total in totals_by_option.items()
            if option in options
        ]
        num_batches = max(min(max(batch_counts, default=1), num_files), 1)
        if num_files:
            manifest_df = (
                new_files_df.repartitionByRange(num_batches, "source_file")
                if batch_counts
                else new_files_df
            )
            manifest_df.select("source_file").write.mode("append").parquet(
                arrivals_folder
            )
        reader = stream_reader(
            self.spark, {"maxFilesPerTrigger": "1"} if batch_counts else None
        )
        stream_df = (
            reader.schema(manifest_schema)
            .parquet(escape_glob(arrivals_folder))
            .join(listing_df, "source_file")
        )
        parallelism = self.spark.sparkContext.defaultParallelism
        return ListedFiles(
            stream_df,
            self.folder,
            expected=(
                max(num_files // num_batches, parallelism),
                num_bytes // num_batches,
            ),
        )


LandingSource = Landing | str | os.PathLike


def open_landing(spark: SparkSession, source: LandingSource) -> Landing:
    """Return the landing area for ``source``, detecting whether it contains archives or feed folders."""
    if isinstance(source, Landing):
        return source
    archive = LandingArchive(spark, source)
    return archive if archive.exists() else LandingFolder(spark, source)
