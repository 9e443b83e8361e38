"""Manage schemas and external tables in the session catalog. This module never deletes files."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from salesrefine.operators.merge import Partition
from salesrefine.paths import absolute_path
from salesrefine.sinks.layouts import TableLayout

# Table property that records which layout version is registered in the catalog.
LAYOUT_VERSION_PROPERTY = "layout_number"


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_assignments(pairs: Iterable[tuple[str, str]]) -> str:
    return (
        "("
        + ", ".join(
            f"{_quote_identifier(name)} = {_quote_literal(value)}"
            for name, value in pairs
        )
        + ")"
    )


class Schema:
    """A catalog schema, created on first use at ``location`` or the catalog's default location."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        self._location = location and absolute_path(location)

    def create(self) -> None:
        """Create the schema if it does not exist."""
        location_clause = (
            f" LOCATION {_quote_literal(self._location)}" if self._location else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)}{location_clause}"
        )

    @cached_property
    def folder(self) -> str:
        """The schema's storage location. An existing schema keeps its current location."""
        self.create()
        return self.spark.catalog.getDatabase(_quote_identifier(self.name)).locationUri


class CatalogEntry:
    """A table's registration in the catalog."""

    def __init__(self, spark: SparkSession, full_name: str):
        self.spark = spark
        self.identifier = _quote_identifier(full_name)
        self._draft = _quote_identifier(f"{full_name}__next")
        self._shown: tuple[int, TableLayout] | None = None

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier)

    def layout_number(self) -> int:
        """Return the registered layout version, or 0 if the table was created outside this package."""
        return int(
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()).get(
                LAYOUT_VERSION_PROPERTY, 0
            )
        )

    def refuse_if_managed(self) -> None:
        """Raise if the name belongs to a managed table, since dropping it would delete its files."""
        self._is_external(self.identifier)

    def remove(self) -> None:
        """Drop the table from the catalog."""
        self._forget(self.identifier)

    def show(self, version: int, layout: TableLayout) -> None:
        """Sync the catalog with a layout. Readers see the complete old layout, the complete new one, or no table."""
        cached_version, cached_layout = self._shown or (None, None)
        if not self.exists():
            self._define(version, layout)
        elif version != cached_version and version != (
            catalog_version := self.layout_number()
        ):
            if (
                cached_layout
                and catalog_version == cached_version
                and self._only_adds(cached_layout, layout)
            ):
                self._add_partitions(
                    self.identifier,
                    layout,
                    dict(layout.locations.items() - cached_layout.locations.items()),
                )
                self.spark.sql(
                    f"ALTER TABLE {self.identifier} SET {self._marked(version)}"
                )
            else:
                self._define(version, layout)
        self._shown = version, layout

    @staticmethod
    def _only_adds(old: TableLayout, new: TableLayout) -> bool:
        retains_data = (
            old.locations.items() <= new.locations.items()
            if new.partition_by
            else old.folder == new.folder
        )
        return retains_data and (old.columns, old.partition_by) == (
            new.columns,
            new.partition_by,
        )

    @staticmethod
    def _marked(version: int) -> str:
        return f"TBLPROPERTIES {_format_assignments([(LAYOUT_VERSION_PROPERTY, str(version))])}"

    def _is_external(self, table: str) -> bool:
        exists = self.spark.catalog.tableExists(table)
        if exists and self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table, so dropping it would delete its files."
            )
        return exists

    def _forget(self, table: str) -> None:
        if self._is_external(table):
            self.spark.sql(f"DROP TABLE {table}")

    def _add_partitions(
        self, table: str, layout: TableLayout, locations: Mapping[Partition, str]
    ) -> None:
        clauses = (
            f"PARTITION {_format_assignments(zip(layout.partition_by, partition))} LOCATION {_quote_literal(folder)}"
            for partition, folder in locations.items()
        )
        if locations:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")

    def _define(self, version: int, layout: TableLayout) -> None:
        """Recreate the table. Partitions need a second statement, so they are added under a staging name first."""
        table = self._draft if layout.locations else self.identifier
        partition_clause = (
            f"PARTITIONED BY ({', '.join(layout.partition_by)})"
            if layout.partition_by
            else ""
        )
        self._forget(table)
        self.spark.sql(
            f"CREATE TABLE {table} ({layout.columns}) USING parquet "
            f"{partition_clause} LOCATION {_quote_literal(layout.folder)} {self._marked(version)}"
        )
        if layout.locations:
            self._add_partitions(table, layout, layout.locations)
            self.remove()
            self.spark.sql(f"ALTER TABLE {table} RENAME TO {self.identifier}")
