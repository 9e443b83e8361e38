"""Table publishing must be atomic, regardless of when the job is interrupted."""

from collections import Counter
from itertools import count
from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from salesrefine.session import CHECKPOINT_SETTING, materialize, scratch_folder
from salesrefine.sinks.tables import AppendTable, Table
from salesrefine.warehouse import Warehouse
from tests.support import SimulatedCrash, values


def parts(spark, *rows):
    return spark.sql(
        f"SELECT id, part FROM VALUES {', '.join(map(str, rows))} AS given (id, part)"
    )


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, warehouse):
    table = Table(warehouse.silver, "numbers")
    table.replace(spark.range(3))
    metrics = table.replace(
        table.read().selectExpr("string(2 * id) AS twice", "id AS _id"),
        total=F.sum("_id"),
    )
    assert metrics == {"rows_written": 3, "total": 3}
    assert values(table.describe(), "col_name", "data_type") == [("twice", "string")]
    assert values(spark.table(table.full_name), "twice") == ["0", "2", "4"]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, warehouse):
    table = Table(warehouse.silver, "numbers", ["part"])
    table.replace(parts(spark, (1, "kept"), (2, "changed"), (3, "emptied")))
    unchanged_location = table.location(("kept",))
    table.replace(
        parts(spark, (4, "changed"), (5, "01")),
        replacing=[("changed",), ("emptied",), ("01",)],
    )
    assert values(table.read(), "id", "part") == [
        (1, "kept"),
        (4, "changed"),
        (5, "01"),
    ]
    assert values(table.read([("01",)]), "id") == [5]
    assert unchanged_location in table.folders()
    with pytest.raises(ValueError, match="would lose"):
        table.replace(parts(spark, (6, "kept")), replacing=[("changed",)])


def test_alternating_writers_preserve_each_others_partitions(spark, warehouse):
    first_writer, second_writer = (
        Table(warehouse.silver, "numbers", ["part"]) for _ in range(2)
    )
    first_writer.replace(parts(spark, (1, "a"), (2, "b")))
    second_writer.replace(parts(spark, (3, "a")), replacing=[("a",)])
    first_writer.replace(parts(spark, (4, "b")), replacing=[("b",)])
    assert values(first_writer.read(), "id") == [3, 4]


def test_only_skewed_partition_is_split_across_write_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    table = Table(Warehouse.scratch(session).silver, "numbers", ["part"])
    table.replace(
        session.range(400_000, numPartitions=16).selectExpr(
            "id", "if(id % 1000 = 0, 'a', 'hot') AS part"
        )
    )
    file_counts = Counter(Path(uri).parent.name for uri in table.read().inputFiles())
    assert file_counts["part=hot"] >= 8 and file_counts["part=a"] == 1


@pytest.mark.parametrize("old_rows", [[(1, "a"), (2, "b")], []])
def test_publish_is_atomic_on_crash_at_any_statement(spark, warehouse, old_rows):
    table = Table(warehouse.silver, "numbers", ["part"])
    new_rows = [(1, "b"), (2, "a")]
    original_sql = spark.sql
    staged_old = table.stage(parts(spark, *old_rows or new_rows))
    staged_new = table.stage(parts(spark, *new_rows))
    for max_statements in count():
        table.drop()
        if old_rows:
            table.publish(staged_old)
        remaining_statements = iter(range(max_statements))

        def run_sql_or_crash(statement):
            if next(remaining_statements, None) is None:
                raise SimulatedCrash
            return original_sql(statement)

        try:
            with mock.patch.object(spark, "sql", run_sql_or_crash):
                table.publish(staged_new)
            break
        except SimulatedCrash:
            assert (values(table.read(), "id", "part") if table.exists() else []) in (
                old_rows,
                new_rows,
            )
    assert max_statements >= 3
    assert values(table.read(), "id", "part") == new_rows


def test_drop_and_replace_do_not_delete_data_files(spark, warehouse):
    table = Table(warehouse.silver, "numbers")
    table.replace(spark.range(3))
    files = table.read().inputFiles()
    table.replace(spark.range(1))
    table.drop()
    assert all(Path(urlsplit(uri).path).exists() for uri in files)
    with pytest.raises(LookupError, match="does not exist"):
        table.read()


def test_drop_and_replace_reject_managed_table_with_same_name(spark, warehouse):
    table = Table(warehouse.silver, "numbers")
    warehouse.silver.create()
    spark.range(3).write.saveAsTable(table.full_name)
    for action in (lambda: table.replace(spark.range(1)), table.drop):
        with pytest.raises(ValueError, match="not an external table"):
            action()
    assert spark.table(table.full_name).count() == 3


def test_staged_load_is_not_visible_unless_appended(spark, warehouse):
    table = AppendTable(warehouse.bronze, "numbers")
    table.append(table.stage(spark.range(1)), "first")
    table.set_properties({"note": "it's kept"})
    table.stage(spark.range(100))
    table.append(
        table.stage(spark.range(1, 2).withColumn("added", F.lit("x"))), "second"
    )
    assert values(table.read(), "id", "added") == [(0, None), (1, "x")]
    assert table.has_load("first") and not table.has_load("firs")
    assert table.properties() == {"note": "it's kept"}


def test_table_can_be_reopened_without_catalog_entry_until_dropped(spark, warehouse):
    table = Table(warehouse.silver, "numbers", ["part"])
    table.replace(parts(spark, (1, "a"), (2, "b")))
    table.publish(table.stage(parts(spark, (3, "b"))), [("b",)], {"note": "kept"})
    table.stage(parts(spark, (4, "never published")))
    table.close()
    assert not spark.catalog.tableExists(table.full_name)
    reopened = Table(warehouse.silver, "numbers", ["part"])
    assert (values(reopened.read(), "id"), reopened.properties()) == (
        [1, 3],
        {"note": "kept"},
    )
    reopened.drop()
    assert not table.exists() and not Table(warehouse.silver, "numbers").exists()


def test_partition_overwrite_rejects_mismatched_grain(spark, warehouse):
    df = spark.sql("SELECT DATE '2024-03-01' AS billing_date")
    warehouse.daily_sales.replace(df)
    monthly_warehouse = Warehouse(
        spark, *(schema.name for schema in warehouse.schemas), grain="month"
    )
    with pytest.raises(ValueError, match="rebuild"):
        monthly_warehouse.daily_sales.replace(df, replacing=[("2024-03",)])


def test_schemas_without_location_use_catalog_default(spark):
    warehouse = Warehouse(
        spark, "spark_catalog.plain_raw", "spark_catalog.plain_clean", "plain_serving"
    )
    warehouse.customers.replace(spark.range(2))
    assert spark.table("plain_clean.kna1_customer").count() == 2
    assert warehouse.tables() == [warehouse.customers]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    with mock.patch.object(
        session.conf, "get", {CHECKPOINT_SETTING: str(tmp_path)}.get
    ):
        df = materialize(session.range(3))
    assert all(str(tmp_path) in uri for uri in df.inputFiles())


def test_local_session_without_checkpoint_dir_defaults_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    sc = mock.Mock(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    first, second = (
        Path(scratch_folder(mock.Mock(conf={}, sparkContext=sc), "rows"))
        for _ in range(2)
    )
    assert (
        first != second and first.parent == second.parent and tmp_path in first.parents
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = mock.Mock(
        conf={}, sparkContext=mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "rows")
