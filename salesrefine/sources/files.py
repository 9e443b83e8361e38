"""Sets of landed files, as DataFrames with one row per file. File listings are never collected to the driver."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesrefine.operators.sizing import (
    estimated_bytes,
    rebalance_unpacked,
    plan_splits,
)
from salesrefine.sources import storage, unpack
from salesrefine.sources.lines import decode_text, strip_carriage_return

# Larger files are hashed in parts so that tasks can run in parallel. The part digests are concatenated in order.
DIGEST_PART_BYTES = 2 << 30


def _is_gzipped() -> Column:
    return F.col("source_file").endswith(unpack.GZIP_SUFFIX)


@dataclass(frozen=True)
class LandedFiles(ABC):
    """A batch or stream of landed files, keyed by ``source_file``, the path relative to the landing area."""

    rows: DataFrame

    def where(self, condition: Column) -> Self:
        """Filter the files by a condition on ``source_file``."""
        return replace(self, rows=self.rows.filter(condition))

    def among(self, paths_df: DataFrame) -> Self:
        """Return the files whose ``source_file`` appears in ``paths_df``."""
        return replace(self, rows=self.rows.join(paths_df, "source_file", "left_semi"))

    @abstractmethod
    def estimated_bytes(self) -> int:
        """Estimate the total size of the files without reading them."""

    @abstractmethod
    def sizes(self) -> DataFrame:
        """Return ``(source_file, size)``, with each file's stored size in bytes."""

    @abstractmethod
    def digests(self) -> DataFrame:
        """Return ``(source_file, digest)``, with a hash of each file's content."""

    @abstractmethod
    def contents(self) -> DataFrame:
        """Return ``(source_file, content)``, for files that are parsed as a single document."""

    @abstractmethod
    def blocks(self, has_header: bool = True, with_body: bool = True) -> DataFrame:
        """Return ``(source_file, header, body, readable)``: one or more blocks of lines per file, each with its header.

        Files ending in ``.gz`` are decompressed. Any corruption sets ``readable`` to false. Corrupt and empty
        files have a null header and no lines. With ``with_body=False`` there is one row per file.
        """


class PackedFiles(LandedFiles):
    """Files whose bytes are stored inline in the ``content`` column."""

    def estimated_bytes(self) -> int:
        return estimated_bytes(self.rows)

    def sizes(self) -> DataFrame:
        return self.rows.select(
            "source_file", F.octet_length("content").cast("long").alias("size")
        )

    def digests(self) -> DataFrame:
        return self.rows.select("source_file", F.sha2("content", 256).alias("digest"))

    def contents(self) -> DataFrame:
        return self.rows

    def blocks(self, has_header: bool = True, with_body: bool = True) -> DataFrame:
        text = F.col("text")
        header = F.lit(None).cast("string")
        body = F.col("text")
        if has_header:
            first_line = F.substring_index(text, "\n", 1)
            header = F.when(text != "", strip_carriage_return(first_line))
            body = F.substr(text, F.length(first_line) + 2)
        text_df = self.rows.filter(~_is_gzipped()).select(
            "source_file", decode_text(F.col("content")).alias("text")
        )
        uncompressed_df = text_df.select(
            "source_file", header, body if with_body else F.lit(""), F.lit(True)
        )
        gunzip = partial(
            unpack.to_text_blocks,
            has_header=has_header,
            end=unpack.MAX_OFFSET if with_body else 0,
        )
        blocks_df = (
            self.rows.filter(_is_gzipped())
            .mapInArrow(gunzip, from_arrow_schema(unpack.BLOCK_SCHEMA))
            .union(uncompressed_df)
        )
        return rebalance_unpacked(blocks_df, self.rows) if with_body else blocks_df


@dataclass(frozen=True)
class ListedFiles(LandedFiles):
    """Files listed by path and ``size``, which executors read directly from ``folder``.

    Uncompressed files are read in splits and gzipped files incrementally, so file size is not limited. A streaming
    DataFrame cannot be sized up front, so ``expected`` gives the file count and total bytes per micro-batch.
    """

    folder: str
    expected: tuple[int, int] | None = None

    def _extent(self) -> tuple[int, int]:
        return (
            self.expected
            or self.rows.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
        )

    def _splits(
        self,
        splittable: Column,
        split_bytes: int | None = None,
        end: int = unpack.MAX_OFFSET,
    ) -> DataFrame:
        """Return ``(source_file, start, end)`` splits, repartitioned across tasks. A file's last ends at ``end``."""
        default_split_bytes, num_tasks = plan_splits(
            self.rows.sparkSession, *self._extent()
        )
        step = F.lit(split_bytes or default_split_bytes)
        last_byte = F.when(
            splittable, F.greatest(F.col("size") - 1, F.lit(0))
        ).otherwise(0)
        offsets_df = self.rows.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_byte, step))
        )
        end_offset = F.when(
            F.col("start") + step <= last_byte, F.col("start") + step
        ).otherwise(end)
        return offsets_df.select(
            "source_file", "start", end_offset.alias("end")
        ).repartition(num_tasks)

    def _read(
        self, splits_df: DataFrame, reader: Callable, schema: pa.Schema
    ) -> DataFrame:
        return splits_df.mapInArrow(
            partial(reader, location=self.folder), from_arrow_schema(schema)
        )

    def estimated_bytes(self) -> int:
        return self._extent()[1]

    def sizes(self) -> DataFrame:
        return self.rows

    def digests(self) -> DataFrame:
        parts_df = self._read(
            self._splits(F.lit(True), DIGEST_PART_BYTES),
            storage.digest_splits,
            storage.DIGEST_SCHEMA,
        )
        ordered_digests = F.sort_array(F.collect_list(F.struct("start", "digest")))[
            "digest"
        ]
        return parts_df.groupBy("source_file").agg(
            F.concat_ws("", ordered_digests).alias("digest")
        )

    def contents(self) -> DataFrame:
        return self._read(
            self._splits(F.lit(False)), storage.read_contents, storage.CONTENT_SCHEMA
        )

    def blocks(self, has_header: bool = True, with_body: bool = True) -> DataFrame:
        splits_df = (
            self._splits(~_is_gzipped())
            if with_body
            else self._splits(F.lit(False), end=0)
        )
        return self._read(
            splits_df,
            partial(storage.read_blocks, has_header=has_header),
            unpack.BLOCK_SCHEMA,
        )
