"""Table definitions for the bronze, silver and gold layers."""

import uuid

from pyspark.sql import SparkSession

from salesrefine.functions.dates import DAY, GRAINS, MONTH
from salesrefine.session import scratch_folder
from salesrefine.sinks.catalog import Schema
from salesrefine.sinks.tables import LOAD_ID, AppendTable, DatePartitionedTable, Table
from salesrefine.sources.feeds import ALL_FEEDS, Feed

LAYERS = ("bronze", "silver", "gold")
# SQL expression for each type of partition date.
_PARTITION_DATE_EXPRESSIONS = {
    "billing": "billing_date",
    "landing": "ingest_date",
    "capture": "date_from_unix_date(int(floor(unix_seconds(hour_start) / 86400)))",
}
# Below this input size, daily partitioning would produce files of a few megabytes at most.
DAILY_PARTITIONS_FROM_BYTES = 1 << 30


def choose_partition_grain(input_bytes: int) -> str:
    """Return the fact table partition grain for the given input size. The grain affects layout only, not rows."""
    return DAY if input_bytes >= DAILY_PARTITIONS_FROM_BYTES else MONTH


class Warehouse:
    """Raw (bronze), cleaned (silver) and serving (gold) tables, in three schemas of the session's catalog.

    Schemas store their files under ``location`` if given, otherwise in the catalog's default location. Tables
    written there by an earlier process are rediscovered, with or without a metastore.

    Fact tables are partitioned by ``grain``, and an update rewrites only the affected partitions. Use ``day`` for
    production volumes and frequent updates, or ``month`` to avoid the small files problem in a small warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        bronze: str = "bronze",
        silver: str = "silver",
        gold: str = "gold",
        location: str | None = None,
        grain: str = DAY,
    ):
        schema_names = (bronze, silver, gold)
        if len({name.lower() for name in schema_names}) < len(schema_names):
            raise ValueError(
                "Each layer needs a schema of its own, because some tables share their names."
            )
        if grain not in GRAINS:
            raise ValueError(f"The grain must be one of: {', '.join(GRAINS)}.")
        self.spark = spark
        self.location = location
        self.grain = grain
        self.schemas = [
            Schema(spark, name, location and f"{location.rstrip('/')}/{name}")
            for name in schema_names
        ]
        self.bronze, self.silver, self.gold = self.schemas
        self._raw: dict[Feed, Table] = {}

        def build_partitioned_table(
            schema: Schema, name: str, date_type: str, *subpartition_cols: str
        ) -> DatePartitionedTable:
            return DatePartitionedTable(
                schema,
                name,
                date_type,
                _PARTITION_DATE_EXPRESSIONS[date_type],
                grain,
                subpartition_cols,
            )

        # The latest version of every billing line, across all billing types, with the customer as originally billed.
        # Until customers are resolved, the two fact tables below share this table's files.
        self.billing_lines = build_partitioned_table(
            self.silver, "billing_lines", "billing", "route"
        )
        self.invoices = build_partitioned_table(self.silver, "fact_billing", "billing")
        self.credit_memos = build_partitioned_table(
            self.silver, "fact_credit_memo", "billing"
        )
        self.quarantine = build_partitioned_table(
            self.silver, "quarantine_unresolved_customer", "billing"
        )
        self.customers = Table(self.silver, "kna1_customer")
        self.materials = Table(self.silver, "mara_material")
        self.products = Table(self.silver, "dim_product")
        self.distributors = Table(self.silver, "dim_distributor")
        self.orders = Table(self.silver, "sfa_orders_clean")
        self.rescued_records = Table(self.bronze, "rescued_records")
        self.file_audit = Table(self.bronze, "landing_file_audit")

        self.dim_outlet = Table(self.gold, "dim_outlet")
        self.dim_outlet_business = Table(self.gold, "dim_outlet_business")
        self.dim_product = Table(self.gold, "dim_product")
        self.dim_distributor = Table(self.gold, "dim_distributor")
        self.dim_date = Table(self.gold, "dim_date")
        self.daily_sales = build_partitioned_table(
            self.gold, "fact_sales_daily", "billing"
        )
        self.daily_sales_by_customer = build_partitioned_table(
            self.gold, "fact_sales_daily_by_customer", "billing"
        )

        # Maintained by the streaming jobs: state tables in silver, output tables in gold.
        self.order_states = build_partitioned_table(
            self.silver, "order_states", "landing"
        )
        self.order_hours = build_partitioned_table(
            self.silver, "order_hours", "capture", LOAD_ID
        )
        self.invoice_landings = build_partitioned_table(
            self.silver, "invoice_landings", "landing", LOAD_ID
        )
        self.streamed_billing_lines = build_partitioned_table(
            self.silver, "streamed_billing_lines", "billing", "route"
        )
        self.hourly_orders = build_partitioned_table(
            self.gold, "hourly_orders", "capture"
        )
        self.unbilled_orders = build_partitioned_table(
            self.gold, "unbilled_orders", "landing"
        )
        self.plant_sales = build_partitioned_table(
            self.gold, "plant_sales_daily", "billing"
        )
        self.load_quality = Table(self.gold, "billing_load_quality")

    @classmethod
    def scratch(cls, spark: SparkSession, grain: str = DAY) -> "Warehouse":
        """Create an empty warehouse with unique schema names, stored in the shared scratch directory."""
        suffix = uuid.uuid4().hex[:12]
        schema_names = (
            f"scratch_{layer}_{suffix}" for layer in ("bronze", "silver", "gold")
        )
        return cls(
            spark,
            *schema_names,
            location=scratch_folder(spark, "warehouse"),
            grain=grain,
        )

    def raw(self, feed: Feed) -> Table:
        """Return a feed's bronze table, partitioned by load for append feeds, otherwise by ingest date if present."""
        partition_cols = ["ingest_date"] if feed.dated else []
        table = (
            AppendTable(self.bronze, feed.table)
            if feed.appends
            else Table(self.bronze, feed.table, partition_cols)
        )
        return self._raw.setdefault(feed, table)

    def declared_tables(self) -> list[Table]:
        """Return all declared tables, whether or not they exist yet."""
        return [
            *map(self.raw, ALL_FEEDS),
            *(attr for attr in vars(self).values() if isinstance(attr, Table)),
        ]

    def tables(self) -> list[Table]:
        """Return the existing tables, registering them in the catalog so SQL can query them by name."""
        return [table for table in self.declared_tables() if table.exists()]
