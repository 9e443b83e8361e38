"""Schema evolution: promote new fields in a feed to table columns.

The parsers store unexpected fields by name in ``extra_fields`` maps: one at the top level and one in
each nested array element. New columns are populated from these maps, so files are parsed only once.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from salesrefine.functions.columns import pushdown_barrier, let, alias_columns
from salesrefine.operators.unions import union_with_labels
from salesrefine.sinks.tables import LOAD_ID, AppendTable, Staged

EXTRA_FIELDS = "extra_fields"
TOP_LEVEL = ""

# Added column names, keyed by level: TOP_LEVEL or the name of a nested array.
AddedColumns = Mapping[str, Sequence[str]]


def _columns_by_level(schema: StructType) -> dict[str, list[str]]:
    """Return the field names at the top level and within each array-of-structs column."""
    element_types = {
        field.name: field.dataType.elementType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
    return {
        name: dtype.names
        for name, dtype in {TOP_LEVEL: schema, **element_types}.items()
        if isinstance(dtype, StructType)
    }


def column_name(field: Column, reserved_names: Sequence[str]) -> Column:
    """Return the column name for a source field: its lowercased name, if valid and not in ``reserved_names``.

    Other names are sanitized, since catalogs reject some characters. A hash of the original name is
    appended to avoid collisions and keep the result deterministic across loads.
    """
    name = F.lower(field)
    sanitized = F.btrim(
        F.regexp_replace(F.left(name, F.lit(100)), "[^a-z0-9]+", "_"), F.lit("_")
    )
    fallback = F.concat_ws(
        "_", F.lit("field"), sanitized, F.left(F.sha2(name, 256), F.lit(8))
    )
    return F.when(
        name.rlike(r"^[a-z][a-z0-9_]{0,99}\z") & ~name.isin(list(reserved_names)), name
    ).otherwise(fallback)


class SchemaEvolution:
    """Promotes extra fields to string columns. ``base_schema`` is the parsed schema before any are added."""

    def __init__(self, base_schema: StructType):
        levels = _columns_by_level(base_schema).items()
        self._taken = {
            level: [*names, LOAD_ID] for level, names in levels if EXTRA_FIELDS in names
        }

    def _names(self, level: str, extras: Column) -> Column:
        return F.transform(
            F.map_keys(extras), lambda field: column_name(field, self._taken[level])
        )

    def _values(self, level: str, extras: Column, columns: Sequence[str]) -> Column:
        """Return an array with one value per column. Field names are normalized once, not once per column."""

        def extract_values(names: Column) -> Column:
            def get_value(column: Column) -> Column:
                return F.get(
                    F.map_values(extras),
                    (F.array_position(names, column) - 1).cast("int"),
                )

            return F.transform(F.split(F.lit(" ".join(columns)), " "), get_value)

        return F.when(
            extras.isNotNull(), let(self._names(level, extras), extract_values)
        )

    def added_so_far(self, table_schema: StructType) -> AddedColumns:
        """Return the columns that previous loads added to the table."""
        levels = _columns_by_level(table_schema)
        return {
            level: [name for name in levels.get(level, ()) if name not in reserved]
            for level, reserved in self._taken.items()
        }

    def discover(self, df: DataFrame, added: AddedColumns) -> AddedColumns:
        """Return column names for the extra fields in ``df`` that are not already in ``added``."""

        def select_names(level: str) -> DataFrame:
            extras = (
                F.col(EXTRA_FIELDS)
                if level == TOP_LEVEL
                else F.explode(F.col(level)[EXTRA_FIELDS])
            )
            return df.select(extras.alias("extras")).select(
                F.explode(self._names(level, F.col("extras")))
            )

        observed = (
            union_with_labels(
                "level", {level: select_names(level) for level in self._taken}
            )
            .distinct()
            .collect()
        )
        new_columns: dict[str, list[str]] = {}
        for level, name in sorted(
            set(map(tuple, observed))
            - {(level, name) for level in added for name in added[level]}
        ):
            new_columns.setdefault(level, []).append(name)
        return new_columns

    def widen(self, df: DataFrame, columns: AddedColumns) -> DataFrame:
        """Add the given columns, populated from ``extra_fields`` and null where the field is absent."""
        existing_columns = _columns_by_level(df.schema)

        def add_nested_fields(level: str, element: Column) -> Column:
            def build_struct(values: Column) -> Column:
                fields = {name: element[name] for name in existing_columns[level]}
                return F.struct(
                    *alias_columns(
                        fields
                        | {name: values[i] for i, name in enumerate(columns[level])}
                    )
                )

            values = self._values(level, element[EXTRA_FIELDS], columns[level])
            return F.when(element.isNotNull(), let(values, build_struct))

        for level, names in columns.items():
            if names and level == TOP_LEVEL:
                df = df.withColumn(
                    "_added",
                    pushdown_barrier(self._values(level, F.col(EXTRA_FIELDS), names)),
                )
                df = df.selectExpr(
                    "*", *(f"_added[{i}] AS `{name}`" for i, name in enumerate(names))
                )
            elif names:
                df = df.withColumn(
                    level, F.transform(level, partial(add_nested_fields, level))
                )
        return df.drop("_added")


def stage_with_schema_evolution(
    table: AppendTable, df: DataFrame, **metrics: Column
) -> Staged:
    """Stage parsed rows with a column for every field seen in this or any previous load.

    Added columns persist between runs in the table schema. A load is rewritten only if it introduces
    a new field, so that the new column is populated for that load too.
    """
    evolution = SchemaEvolution(df.schema)
    added = evolution.added_so_far(table.read().schema if table.exists() else df.schema)
    staged = table.stage(evolution.widen(df, added), **metrics)
    if new_columns := evolution.discover(staged.read(), added):
        staged = table.stage(evolution.widen(staged.read(), new_columns), **metrics)
    return staged
