"""Test that duplicate pre-filters reduce shuffle input and preserve results even when saturated."""

from unittest import mock

import pytest

from salesrefine.datasets import read_without_metadata, open_sales_data
from salesrefine.jobs.silver import store_billing
from salesrefine.operators import dedup, screening
from salesrefine.plans import billing
from salesrefine.quality.billing import billing_duplicate_summary
from salesrefine.sources.feeds import BILLING
from tests.support import (
    assert_same_rows,
    billing_row,
    run_sql_definition,
    values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("screened")


@pytest.fixture(scope="module")
def few_repeats(tmp_path_factory):
    """Write synthetic billing data with 50 unique lines and 7 rows that share 3 duplicated line keys."""
    rows = [billing_row(str(i)) for i in range(50)]
    rows += [billing_row("same")] * 3 + [
        billing_row(None),
        billing_row(None, netwr="2,00"),
    ]
    rows += [
        billing_row("credited"),
        billing_row(" credited ", fkart="G2", aedat="20240402"),
    ]
    return write_tables(tmp_path_factory.mktemp("few_repeats"), {BILLING: rows})


@pytest.mark.parametrize(
    ("words", "passed"), [(screening.SCREEN_WORDS, 1_000), (1, 3_000)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, passed
):
    monkeypatch.setattr(screening, "SCREEN_WORDS", words)
    df = spark.range(3_000).selectExpr(
        "id", "nullif(if(id < 1000, id % 500, id), 0) AS key"
    )
    candidate_ids, unique_ids = (
        set(values(split_df, "id"))
        for split_df in screening.split_duplicate_candidates(df, ["key"])
    )
    assert (candidate_ids, unique_ids) == (
        set(range(passed)),
        set(range(passed, 3_000)),
    )


def test_store_billing_deduplicates_only_rows_with_duplicate_keys(
    spark, warehouse, few_repeats
):
    with mock.patch.object(
        billing, "keep_latest", wraps=dedup.keep_latest
    ) as keep_latest_spy:
        store_billing(warehouse, open_sales_data(spark, few_repeats).raw(BILLING))
    assert keep_latest_spy.call_args.args[0].count() == 7
    assert_same_rows(
        read_without_metadata(warehouse.invoices),
        run_sql_definition("silver_fact_billing", few_repeats),
    )
    assert_same_rows(
        read_without_metadata(warehouse.credit_memos),
        run_sql_definition("silver_fact_credit_memo", few_repeats),
    )


def test_duplicate_summary_compares_only_rows_with_duplicate_keys(spark, few_repeats):
    with mock.patch.object(
        dedup, "count_copies", wraps=dedup.count_copies
    ) as count_copies_spy:
        summary_df = billing_duplicate_summary(spark, few_repeats)
    assert [call.args[0].count() for call in count_copies_spy.call_args_list] == [7, 0]
    assert values(summary_df, *summary_df.columns) == [
        ("invoices", 52, 52, 0, 0),
        ("typed", 57, 55, 2, 3),
    ]
