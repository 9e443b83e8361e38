"""Report warehouse totals and orphaned folders left by overwrites or interrupted jobs. Nothing is deleted here."""

from pyspark.sql import DataFrame

from salesrefine.operators.unions import union_with_labels
from salesrefine.paths import SmallFileStore
from salesrefine.sinks.tables import LAYOUT_FOLDER, MissingTable, Table
from salesrefine.streaming.runner import ARRIVALS_FOLDER
from salesrefine.warehouse import LAYERS, Warehouse


def stored_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``(layer, table_name, row_count, total_net_value)`` per table, for reconciliation after a migration."""

    def compute_totals(table: Table) -> DataFrame:
        df = table.read()
        value_col = next(
            (name for name in ("net_value", "total_net_value") if name in df.columns),
            "NULL",
        )
        total_expr = (
            f"CAST(sum(TRY_CAST({value_col} AS decimal(25,2))) AS decimal(35,2))"
        )
        return df.selectExpr(
            "count(*) AS row_count", f"{total_expr} AS total_net_value"
        )

    layers: dict[str, dict[str, DataFrame]] = {}
    for table in warehouse.tables():
        layers.setdefault(LAYERS[warehouse.schemas.index(table.schema)], {})[
            table.name
        ] = compute_totals(table)
    if not layers:
        raise MissingTable("This warehouse has no table.")
    return union_with_labels(
        "layer",
        {
            layer: union_with_labels("table_name", tables)
            for layer, tables in layers.items()
        },
    )


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List data folders that are no longer referenced by any table. Only call this while no job is writing.

    Tables share files and retain partitions from earlier writes, so an old folder may still be in use.
    """
    referenced_paths = set()
    for table in warehouse.tables():
        property_paths = (
            f"{table.home}/{name}" for name in table.properties().values()
        )
        for path in (table.location(), *table.folders(), *property_paths):
            parts = path.split("/")
            referenced_paths.update(
                "/".join(parts[: depth + 1]) for depth in range(len(parts))
            )
    if not referenced_paths:
        raise MissingTable(
            "This warehouse has no table, so it cannot tell which folders are in use."
        )
    return [
        f"{table.home}/{name}"
        for table in warehouse.declared_tables()
        for name in SmallFileStore(warehouse.spark, table.home).names()
        if name not in (LAYOUT_FOLDER, ARRIVALS_FOLDER)
        and f"{table.home}/{name}" not in referenced_paths
    ]
