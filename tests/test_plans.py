"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from salesrefine.datasets import open_sales_data
from salesrefine.directory import discover_queries
from salesrefine.jobs.bronze import load_feed
from salesrefine.jobs.silver import store_billing
from salesrefine.operators.dedup import keep_latest
from salesrefine.plans.billing import (
    INVOICE,
    LINE_KEY,
    VERSION_COLUMNS,
    typed_lines,
    with_route,
)
from salesrefine.sinks.lineage import Run
from salesrefine.sources.feeds import BILLING

REPORTS = {
    name: query
    for name, query in discover_queries().items()
    if ".queries." not in query.__module__
}
# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    shuffling_spark, odd, plan, name
):
    physical_plan = plan(REPORTS[name](shuffling_spark, odd))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan
    )


def test_invoices_use_one_shuffle_with_partial_aggregation_and_column_pruning(
    spark, sample, plan
):
    physical_plan = plan(open_sales_data(spark, sample).invoices)
    assert len(re.findall(r"\) Exchange", physical_plan)) == 1
    assert "partial_max" in physical_plan and "zzpromo_code" not in physical_plan


def test_selecting_outlet_ids_reads_only_two_customer_columns(spark, sample, plan):
    assert "ReadSchema: struct<kunnr:string,loevm:string>" in plan(
        open_sales_data(spark, sample).outlets.select("outlet_id")
    )


def test_largest_codegen_stage_stays_below_jit_method_size_limit(spark, sample, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    recent_df = (
        open_sales_data(session, sample)
        .raw(BILLING)
        .filter("ingest_date >= '2025-01-01'")
    )
    batch_df = keep_latest(
        with_route(typed_lines(recent_df)), LINE_KEY, VERSION_COLUMNS
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(batch_df, "codegen"))))
        < MAX_COMPILED_METHOD_BYTES
    )


def test_reading_selected_billing_days_prunes_partitions(spark, warehouse, odd, plan):
    store_billing(warehouse, open_sales_data(spark, odd).raw(BILLING))
    physical_plan = plan(warehouse.billing_lines.read([(INVOICE, "2024-03-01")]))
    assert re.search(
        r"Location: InMemoryFileIndex \[[^,\]]*route=invoice/billing_day=2024-03-01\]",
        physical_plan,
    )


def test_filtering_raw_billing_by_ingest_date_prunes_partitions(warehouse, odd, plan):
    load_feed(warehouse, odd, BILLING, Run())
    physical_plan = plan(
        warehouse.raw(BILLING).read().filter("ingest_date = '2025-07-02'")
    )
    assert re.search(
        r"Location: InMemoryFileIndex \[[^,\]]*ingest_date=2025-07-02\]", physical_plan
    )
