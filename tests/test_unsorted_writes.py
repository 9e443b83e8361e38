"""Jobs write partitions without buffering all of a task's rows in memory. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from salesrefine.queries import incremental, silver
from salesrefine.session import default_setting
from salesrefine.sinks.tables import OPEN_FILES, OPEN_FILES_SETTING, Table
from salesrefine.sources.feeds import BILLING
from tests.support import billing_row, values, write_tables

JOBS = [
    incremental.billing_batch_rollback,
    incremental.quarantine_release,
    silver.silver_layer_run,
    silver.silver_resolve_unknown,
]


@pytest.mark.parametrize("job", JOBS)
def test_resolved_invoices_are_written_without_sort(
    spark, warehouse, tmp_path, monkeypatch, job
):
    probe = Table(warehouse.silver, "probe", ["part"])
    original_parquet = DataFrameWriter.parquet
    plans = []
    probe.create(spark.range(1).schema)

    def explain_and_write(writer, path):
        if "/fact_billing/" in path:
            plans.append(
                spark.sql(
                    f"EXPLAIN INSERT INTO {probe.full_name} SELECT id, id FROM range(9)"
                ).first()[0]
            )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    rows = [billing_row("A"), billing_row("B", batch_id="c")]
    job(
        spark,
        write_tables(tmp_path, {BILLING: rows}, {"customer/KNA1.csv": b"KUNNR\nC1"}),
    )
    assert plans and all("WriteFiles" in plan and "Sort" not in plan for plan in plans)
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_task_writes_all_rows_when_partitions_exceed_open_file_limit(spark, warehouse):
    table = Table(warehouse.silver, "scattered", ["part"])
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", f"string(id % {OPEN_FILES + 5}) AS part"
    )
    table.publish(table.stage(df, rebalance=False))
    assert values(table.read(), "id", "part") == values(df, "id", "part")


def test_default_setting_applies_until_last_context_exits_and_respects_session_config(
    spark,
):
    session = spark.newSession()
    with default_setting(session, OPEN_FILES_SETTING, "5"):
        with default_setting(session, OPEN_FILES_SETTING, "5"):
            pass
        assert session.conf.get(OPEN_FILES_SETTING) == "5"
    assert session.conf.get(OPEN_FILES_SETTING, None) is None
    session.conf.set(OPEN_FILES_SETTING, "0")
    with default_setting(session, OPEN_FILES_SETTING, "5"):
        assert session.conf.get(OPEN_FILES_SETTING) == "0"
    assert session.conf.get(OPEN_FILES_SETTING, None) == "0"
