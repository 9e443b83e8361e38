"""Track the source files loaded into a raw table by path and content digest.

The manifest is a small Parquet table under the raw table's root. A table property points to it, so it commits with the data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesrefine.sinks.lineage import Run
from salesrefine.sinks.tables import Staged, Table, stage_rows

# Raw table properties: the manifest folder and the latest ``ingest_timestamp``.
LOADED_FILES = "loaded_files"
LAST_LOAD = "last_load"


def loaded_files(table: Table) -> DataFrame | None:
    """Read the manifest, if any: each ``source_file``, its latest ``digest`` and that content's first ``ingest_timestamp``."""
    schema = "source_file string, digest string, ingest_timestamp timestamp_ltz"
    folder_name = table.properties().get(LOADED_FILES)
    return (
        table.spark.read.schema(schema).parquet(f"{table.home}/{folder_name}")
        if folder_name
        else None
    )


@dataclass(frozen=True)
class Delivery:
    """A staged file manifest that takes effect when the load of the landed files is committed."""

    record: Staged
    run: Run

    @classmethod
    def compare(
        cls, table: Table, digests_df: DataFrame, run: Run, forget_others: bool = False
    ) -> "Delivery":
        """Compare the ``(source_file, digest)`` of landed files with the table's manifest and stage an updated one.

        A file is fresh if its path is new or its content has changed; size and modification time are ignored.
        """
        if (loaded_df := loaded_files(table)) is None:
            comparison_df = digests_df.selectExpr(
                "*",
                "string(NULL) AS old_digest",
                "CAST(NULL AS timestamp_ltz) AS loaded",
            )
        else:
            loaded_df = loaded_df.toDF("source_file", "old_digest", "loaded")
            comparison_df = digests_df.join(
                loaded_df, "source_file", "left" if forget_others else "full"
            )
        is_fresh = F.col("digest").isNotNull() & ~F.col("digest").eqNullSafe(
            F.col("old_digest")
        )
        manifest_df = comparison_df.select(
            "source_file",
            F.coalesce("digest", "old_digest").alias("digest"),
            F.when(is_fresh, F.lit(run.started))
            .otherwise(F.col("loaded"))
            .alias("ingest_timestamp"),
            is_fresh.alias("is_fresh"),
            F.when(is_fresh, F.col("loaded")).alias("outdates"),
        )
        metrics = {"fresh": F.count_if("is_fresh"), "changed": F.count("outdates")}
        return cls(stage_rows(manifest_df, table.new_folder(), **metrics), run)

    @property
    def properties(self) -> dict[str, str]:
        """The table properties that make this the current manifest."""
        return {
            LOADED_FILES: self.record.folder.rpartition("/")[2],
            LAST_LOAD: self.run.started.isoformat(),
        }

    def fresh(self) -> DataFrame:
        """Return the ``source_file`` of each new or changed file. The count is available in ``record.metrics``."""
        return self.record.read().filter("is_fresh").select("source_file")

    def first_loads(self) -> DataFrame:
        """Return ``(source_file, ingest_timestamp)`` for the first load of each file's current content."""
        return self.record.read().select("source_file", "ingest_timestamp")

    def outdated(self) -> DataFrame:
        """Return ``(source_file, ingest_timestamp)`` for the superseded loads of changed files."""
        return (
            self.record.read()
            .selectExpr("source_file", "outdates AS ingest_timestamp")
            .dropna()
        )
