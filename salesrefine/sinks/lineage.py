"""Audit columns that identify the run that wrote each row."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOAD_AUDIT_COLUMNS = ("ingest_timestamp", "batch_id")
TRANSFORM_AUDIT_COLUMNS = ("transform_timestamp", "batch_id")


@dataclass(frozen=True)
class Run:
    """The batch ID and start time shared by all tables, micro-batches and task retries in a run."""

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started: datetime = field(default_factory=lambda: datetime.now(UTC))

    @classmethod
    def after(cls, timestamps: Iterable[datetime]) -> "Run":
        """Create a run that starts now or just after the latest of ``timestamps``, whichever is later."""
        return cls(
            started=max(
                [
                    datetime.now(UTC),
                    *(ts + timedelta(microseconds=1) for ts in timestamps),
                ]
            )
        )

    def loaded(self, df: DataFrame) -> DataFrame:
        """Add ``ingest_timestamp`` and ``batch_id``."""
        return self._stamp(df, *LOAD_AUDIT_COLUMNS)

    def transformed(self, df: DataFrame) -> DataFrame:
        """Add ``transform_timestamp`` and ``batch_id``, overwriting any values from a previous run."""
        return self._stamp(df, *TRANSFORM_AUDIT_COLUMNS)

    def _stamp(self, df: DataFrame, timestamp_column: str, id_column: str) -> DataFrame:
        return df.withColumns(
            {timestamp_column: F.lit(self.started), id_column: F.lit(self.batch_id)}
        )
