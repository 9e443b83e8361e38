"""Table metadata, stored alongside the data so that any process can open the table without a metastore."""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from salesrefine.operators.merge import Partition
from salesrefine.paths import SmallFileStore


@dataclass(frozen=True)
class TableLayout:
    """Table metadata: ``columns`` as DDL, the ``folder`` of the latest write, and the partition locations."""

    columns: str
    folder: str
    partition_by: Sequence[str] = ()
    locations: Mapping[Partition, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)


class LayoutStore:
    """Stores a table's layout as versioned JSON files. The highest version is current; ``null`` marks a dropped table.

    Paths under ``root`` are stored as relative paths, so tables can be read from a copy of the schema folder.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self._files = SmallFileStore(spark, folder)
        self._root = f"{root}/"
        stems = (name.removesuffix(".json") for name in self._files.names())
        self._number = max(map(int, filter(str.isdecimal, stems)), default=0)
        self._layout = self._load() if self._number else None

    def latest(self) -> tuple[int, TableLayout | None]:
        """Return the latest version and its layout. The version is 0 if no layout has been saved."""
        cached_version = self._number
        while self._files.exists(f"{self._number + 1}.json"):
            self._number += 1
        if self._number != cached_version:
            self._layout = self._load()
        return self._number, self._layout

    def save(self, layout: TableLayout | None) -> None:
        """Atomically write ``layout`` as the next version."""

        def to_relative_path(path: str) -> str:
            return (
                f"./{path.removeprefix(self._root)}"
                if path.startswith(self._root)
                else path
            )

        payload = layout and vars(layout) | {
            "folder": to_relative_path(layout.folder),
            "locations": [
                [*partition, to_relative_path(path)]
                for partition, path in layout.locations.items()
            ],
        }
        self._files.write(
            f"{self._number + 1}.json",
            json.dumps(payload),
            draft=f"{uuid.uuid4().hex}.draft",
        )
        self._number, self._layout = self._number + 1, layout

    def _load(self) -> TableLayout | None:
        def resolve_path(path: str) -> str:
            return self._root + path[2:] if path.startswith("./") else path

        if (payload := json.loads(self._files.read(f"{self._number}.json"))) is None:
            return None
        locations = {
            tuple(partition): resolve_path(path)
            for *partition, path in payload["locations"]
        }
        overrides = {
            "folder": resolve_path(payload["folder"]),
            "partition_by": tuple(payload["partition_by"]),
            "locations": locations,
        }
        return TableLayout(**payload | overrides)
