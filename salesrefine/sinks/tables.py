"""Crash-safe publishing of Parquet folders as tables.

Data is always staged in a new folder. Once the write completes, the table layout is saved and the catalog is
updated. A table can therefore be rebuilt from its own data and validated before it is published, and a new
process can recover the last committed version from storage alone. Tables are external, so replacing or dropping
one never deletes files. Assumes a single writer per table at a time.
"""

import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property
from threading import RLock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesrefine.functions.columns import alias_columns
from salesrefine.functions.dates import period_label
from salesrefine.operators.merge import Partition, partition_filter, partition_values
from salesrefine.paths import absolute_path, escape_glob, make_folder
from salesrefine.session import default_setting, empty_dataframe
from salesrefine.sinks.catalog import CatalogEntry, Schema
from salesrefine.sinks.layouts import TableLayout, LayoutStore
from salesrefine.sinks.log import Metrics, report

LOAD_ID = "load_id"
# Subfolder of the table root that stores the layout files.
LAYOUT_FOLDER = "layout"
# A task writes up to this many partitions concurrently, then falls back to sorting its remaining rows.
# By default Spark packs at most 32 files into the input of one task.
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 40

Properties = Mapping[str, str] | None


class MissingTable(LookupError):
    """Raised when a table is read before the job that builds it has run."""


@dataclass(frozen=True)
class Staged:
    """Data that is fully written but not yet published to a table."""

    spark: SparkSession
    folder: str
    columns: StructType
    partition_by: Sequence[str]
    partitions: Sequence[Partition]
    metrics: Metrics

    def read(self) -> DataFrame:
        """Read the staged data."""
        if self.partition_by and not self.partitions:
            return empty_dataframe(self.spark, self.columns)
        return self.spark.read.schema(self.columns).parquet(self.folder)

    def locations(self) -> dict[Partition, str]:
        """Return the location of each partition."""
        return {
            partition: "/".join(
                [
                    self.folder,
                    *(
                        f"{name}={value}"
                        for name, value in zip(self.partition_by, partition)
                    ),
                ]
            )
            for partition in self.partitions
        }

    def without(self, *columns: str) -> "Staged":
        """Return a copy with ``columns`` dropped from the schema. The files are unchanged."""
        return replace(
            self,
            columns=StructType(
                [field for field in self.columns if field.name not in columns]
            ),
        )

    def branch(self, value: str, **metrics: int) -> "Staged":
        """Return the subset whose first partition column equals ``value``, so one write can feed several tables."""
        first_column, *remaining_columns = self.partition_by
        return replace(
            self.without(first_column),
            folder=f"{self.folder}/{first_column}={value}",
            partition_by=remaining_columns,
            partitions=[
                partition[1:] for partition in self.partitions if partition[0] == value
            ],
            metrics=metrics,
        )


def stage_rows(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **metrics: Column
) -> Staged:
    """Write rows to a new folder, collecting ``rows_written`` and ``metrics`` in the same pass.

    Columns prefixed with an underscore are available to the metrics but are not written. Partition values
    must be path-safe without escaping. Uses concurrent output writers, because by default Spark buffers all of
    a task's rows in memory to sort them by partition, even if they are already clustered by partition.
    """
    metrics = {"rows_written": F.count("*"), **metrics}
    if partition_by:
        metrics["partitions"] = F.collect_set(partition_values(partition_by))
    observation = Observation()
    output_df = rows.observe(observation, *alias_columns(metrics)).drop(
        *(name for name in rows.columns if name[0] == "_")
    )
    with default_setting(rows.sparkSession, OPEN_FILES_SETTING, str(OPEN_FILES)):
        output_df.write.partitionBy(*partition_by).parquet(folder)
    observed_metrics = observation.get
    partitions = sorted(map(tuple, observed_metrics.pop("partitions", ())))
    return Staged(
        rows.sparkSession,
        folder,
        output_df.schema,
        partition_by,
        partitions,
        observed_metrics,
    )


class Table:
    """A table that supports full and partition-level overwrites, each in a single commit."""

    def __init__(self, schema: Schema, name: str, partition_by: Sequence[str] = ()):
        self.spark = schema.spark
        self.schema = schema
        self.name = name
        self.full_name = f"{schema.name}.{name}"
        self.partition_by = tuple(partition_by)
        self._entry = CatalogEntry(self.spark, self.full_name)
        self._lock = RLock()

    @property
    def home(self) -> str:
        """The table's root folder, which holds the files of the current and all previous versions."""
        return f"{self.schema.folder}/{self.name}"

    def new_folder(self) -> str:
        """A path in ``home`` that does not exist yet."""
        return f"{self.home}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def exists(self) -> bool:
        """Return whether the table exists, registering it from storage if its catalog entry is missing or stale."""
        return self._current() is not None or self._entry.exists()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partitions."""
        if not self.exists():
            raise MissingTable(
                f"Table {self.full_name} does not exist; run the job that builds it first."
            )
        df = self.spark.table(self._entry.identifier)
        return (
            df
            if partitions is None
            else df.filter(partition_filter(self.partition_by, partitions))
        )

    def snapshot(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without partition columns. Unlike ``read``, this is unaffected by later commits."""
        locations = self._layout().locations
        data_schema = self.read().drop(*self.partition_by).schema
        folders = [
            escape_glob(locations[partition])
            for partition in sorted(locations.keys() & partitions)
        ]
        return (
            self.spark.read.schema(data_schema).parquet(*folders)
            if folders
            else empty_dataframe(self.spark, data_schema)
        )

    def partitions(self) -> list[Partition]:
        """Return the table's partitions in sorted order."""
        return sorted(self._layout().locations)

    def location(self, partition: Partition = ()) -> str:
        """Return the location of ``partition``, or of the latest write if no partition is given."""
        return (
            self._layout().locations[partition] if partition else self._layout().folder
        )

    def folders(self) -> list[str]:
        """Return the folders that hold the table's current data."""
        layout = self._layout()
        return (
            list(layout.locations.values()) if layout.partition_by else [layout.folder]
        )

    def describe(self) -> DataFrame:
        """Return the table's column names and types."""
        self._current()
        return self.spark.sql(f"DESCRIBE TABLE {self._entry.identifier}")

    def properties(self) -> dict[str, str]:
        """Return the table properties, which persist until the table is dropped."""
        return dict(layout.properties) if (layout := self._current()) else {}

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Set the given properties, leaving the others unchanged."""
        self._define(replace(self._layout(), properties=properties))

    def create(self, columns: StructType) -> None:
        """Create an empty table if it does not exist. Partition columns not in ``columns`` default to STRING."""
        if not self.exists():
            partition_ddl = [
                f"{name} STRING"
                for name in self.partition_by
                if name not in columns.names
            ]
            make_folder(self.spark, folder := self.new_folder())
            self._define(
                TableLayout(
                    ",".join([columns.toNullable().toDDL(), *partition_ddl]),
                    folder,
                    self.partition_by,
                )
            )

    def attach(self, columns: str, path: str) -> None:
        """Register the existing Parquet files at ``path`` as this table. The files are treated as read-only."""
        self._define(TableLayout(columns, absolute_path(path)))

    def close(self) -> None:
        """Unregister the table from the catalog, as when a session without a metastore ends. Data and layout are kept."""
        self._entry.remove()

    def drop(self) -> None:
        """Drop the table for this and future processes without deleting its files."""
        self._entry.refuse_if_managed()
        with self._lock:
            if self._saved.latest()[1]:
                self._saved.save(None)
            self._entry.remove()

    def stage(
        self, rows: DataFrame, rebalance: bool = True, **metrics: Column
    ) -> Staged:
        """Write rows for this table with ``stage_rows``, without publishing them.

        Rebalancing produces a few evenly sized files per partition, regardless of task count or data
        skew. It is unnecessary if the rows are already clustered by partition.
        """
        rows = (
            rows.hint("rebalance", *self.partition_by)
            if rebalance and self.partition_by
            else rows
        )
        return stage_rows(rows, self.new_folder(), self.partition_by, **metrics)

    def rows_after(
        self, staged: Staged, replacing: Collection[Partition] | None = None
    ) -> int:
        """Return the row count the table would have after calling ``publish`` with these arguments."""
        retained = () if replacing is None else self._kept(replacing)
        return staged.metrics["rows_written"] + (
            self.read(retained).count() if retained else 0
        )

    def publish(
        self,
        staged: Staged,
        replacing: Collection[Partition] | None = None,
        properties: Properties = None,
    ) -> Metrics:
        """Commit staged data, overwriting either the whole table and its schema or the partitions in ``replacing``.

        Partitions in ``replacing`` that have no staged rows are dropped. ``properties`` are committed
        atomically with the data.
        """
        retained = {} if replacing is None else self._kept(replacing)
        if overlap := retained.keys() & staged.partitions:
            raise ValueError(
                f"{self.full_name} would lose the rows of partitions {sorted(overlap)}."
            )
        schema_ddl = staged.columns.toNullable().toDDL()
        if staged.partition_by and not staged.partitions:
            make_folder(self.spark, staged.folder)
        self._define(
            TableLayout(
                schema_ddl,
                staged.folder,
                self.partition_by,
                retained | staged.locations(),
                properties or {},
            )
        )
        return report(self.full_name, staged.metrics) if staged.metrics else {}

    def replace(
        self,
        rows: DataFrame,
        replacing: Collection[Partition] | None = None,
        **metrics: Column,
    ) -> Metrics:
        """Stage and publish ``rows``. Returns ``rows_written`` and the given aggregate metrics."""
        return self.publish(self.stage(rows, **metrics), replacing)

    @cached_property
    def _saved(self) -> LayoutStore:
        return LayoutStore(
            self.spark, f"{self.home}/{LAYOUT_FOLDER}", root=self.schema.folder
        )

    def _current(self) -> TableLayout | None:
        with self._lock:
            version, layout = self._saved.latest()
            if layout:
                self._entry.show(version, layout)
            elif version and self._entry.exists() and self._entry.layout_number():
                self._entry.remove()
            return layout

    def _layout(self) -> TableLayout:
        if (layout := self._current()) is None:
            raise MissingTable(
                f"Table {self.full_name} has no saved layout; run the job that builds it first."
            )
        return layout

    def _kept(self, replacing: Collection[Partition]) -> dict[Partition, str]:
        layout, replacing = self._layout(), set(replacing)
        if layout.partition_by != self.partition_by:
            raise ValueError(
                f"{self.full_name} is not partitioned by {', '.join(self.partition_by)}; rebuild it."
            )
        return {
            partition: folder
            for partition, folder in layout.locations.items()
            if partition not in replacing
        }

    def _define(self, layout: TableLayout) -> None:
        self._entry.refuse_if_managed()
        with self._lock:
            _, previous_layout = self._saved.latest()
            inherited_properties = previous_layout.properties if previous_layout else {}
            self._saved.save(
                replace(
                    layout, properties={**inherited_properties, **layout.properties}
                )
            )
            self._current()


class DatePartitionedTable(Table):
    """A table partitioned by any ``leading_columns``, then by the day or month of a date derived from each row.

    ``date`` is a SQL expression. Staging adds the partition column, ``<prefix>_day`` or ``<prefix>_month``.
    """

    def __init__(
        self,
        schema: Schema,
        name: str,
        prefix: str,
        date: str,
        grain: str,
        leading_columns: Sequence[str] = (),
    ):
        self.period = f"{prefix}_{grain}"
        self._date, self._grain = date, grain
        super().__init__(schema, name, [*leading_columns, self.period])

    def label(self, day: Column | None = None) -> Column:
        """Return the period label for ``day``, which defaults to the table's date expression."""
        return period_label(F.expr(self._date) if day is None else day, self._grain)

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the period partition column."""
        return rows.withColumn(self.period, self.label())

    def periods_of(self, rows: DataFrame, days_around: int = 0) -> list[Partition]:
        """Collect the distinct periods within ``days_around`` days of the rows' dates. Size is bounded by the date range."""
        labels = (
            self.label(F.date_add(F.expr(self._date), offset))
            for offset in range(-days_around, days_around + 1)
        )
        return sorted(
            map(tuple, rows.select(F.explode(F.array(*labels))).distinct().collect())
        )

    def during(self, periods: Iterable[Partition]) -> DataFrame:
        """Read the rows in the given periods."""
        return self.read().filter(partition_filter([self.period], periods))

    def stage(
        self, rows: DataFrame, rebalance: bool = True, **metrics: Column
    ) -> Staged:
        return super().stage(self.placed(rows), rebalance, **metrics)


class AppendTable(Table):
    """A table built from incremental loads. Each load is a single partition, so appends are atomic."""

    def __init__(self, schema: Schema, name: str):
        super().__init__(schema, name, partition_by=[LOAD_ID])

    @staticmethod
    def is_load(load_name: str) -> Column:
        """Return a predicate matching the rows appended by the named load."""
        return F.col(LOAD_ID).startswith(f"{load_name}_")

    def has_load(self, load_name: str) -> bool:
        """Return whether a load with this name appended any rows."""
        return self.exists() and any(
            load_id.startswith(f"{load_name}_") for (load_id,) in self.partitions()
        )

    def stage(
        self, rows: DataFrame, rebalance: bool = True, **metrics: Column
    ) -> Staged:
        return stage_rows(rows, self.new_folder(), **metrics)

    def append(
        self, staged: Staged, load_name: str, properties: Properties = None
    ) -> Metrics:
        """Append the staged rows under ``load_name``. ``properties`` are committed atomically with the data.

        New columns, including nested fields, are merged into the table schema. Existing files are not
        rewritten and return null for the new columns.
        """
        load_id = f"{load_name}_{staged.folder.rpartition('/')[2]}"
        locations = (
            {(load_id,): staged.folder} if staged.metrics["rows_written"] else {}
        )
        df = staged.read().withColumn(LOAD_ID, F.lit(load_id))
        if self.exists():
            df = self.read().unionByName(df, allowMissingColumns=True)
            locations = self._kept(()) | locations
        schema_ddl = df.schema.toNullable().toDDL()
        self._define(
            TableLayout(
                schema_ddl,
                staged.folder,
                self.partition_by,
                locations,
                properties or {},
            )
        )
        return report(self.full_name, staged.metrics)
