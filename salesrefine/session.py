"""Utilities for the Spark session, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesrefine.paths import make_temp_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

# Temporary folders, keyed by application ID and shared folder.
_intermediate_folders: dict[tuple[str, str], str] = {}
_folders_lock = Lock()
# Number of active ``default_setting`` contexts, keyed by session and setting.
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Sizing, the catalog and the shared folder come from the cluster config."""
    builder = SparkSession.builder.appName("salesrefine").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            # Jobs run many short queries over the same expressions, so cache and share the generated code.
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless the session already has one. It is unset when the last thread exits."""
    key = spark._jsparkSession.sessionUUID(), name
    with _settings_lock:
        if (
            uses_default := key in _setting_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _setting_ref_counts[key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _settings_lock:
                _setting_ref_counts[key] -= 1
                if not _setting_ref_counts[key]:
                    del _setting_ref_counts[key]
                    spark.conf.unset(name)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path that does not exist yet, inside the shared folder named by ``spark.checkpoint.dir``.

    Only a local session, whose executors share the machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesrefine-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def intermediate_folder(spark: SparkSession) -> str:
    """A path in the shared folder that does not exist yet, and whose files go when the application ends."""
    scratch_path = scratch_folder(spark, "intermediate")
    key = spark.sparkContext.applicationId, scratch_path.rpartition("/")[0]
    with _folders_lock:
        if key not in _intermediate_folders:
            make_temp_folder(spark, scratch_path)
            _intermediate_folders[key] = scratch_path
    return f"{_intermediate_folders[key]}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back, so it is computed only once.

    The result survives executor loss and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    folder = intermediate_folder(spark)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    Waits for all jobs to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
