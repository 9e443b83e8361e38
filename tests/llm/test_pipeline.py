"""Tests for the corpus pipeline, including how its stages and queries handle edge-case and empty input."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from salesrefine.llm import queries
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
)
from tests.support import collect_dicts

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def no_documents(spark, small, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("no_documents")
    for table in ("documents", "labels", "pages", "benchmark"):
        queries.read_table(spark, small, table).limit(0).write.parquet(
            str(corpus_dir / f"{table}.parquet")
        )
    return str(corpus_dir)


def test_pipeline_removes_duplicate_low_quality_and_contaminated_text(
    spark, library, tmp_path
):
    long_text = prose(0, 3_000)
    shared_passage = prose(1, 60)
    benchmark_item = prose(2, 18)
    expected_texts = {
        0: long_text,
        1: f"{prose(3)} {shared_passage}",
        2: prose(4),
        3: prose(5),
    }
    dirty_texts = {
        2: f"{prose(4)} {shared_passage}",
        3: f"Home | News\n{prose(5)}",
        4: f"{long_text} More.",
        5: long_text,
        6: "Too short.",
    }
    dirty_texts |= {
        7: " | ".join(prose(6).split()),
        8: f"{prose(7)} {benchmark_item} {prose(8)}",
        9: None,
    }
    documents(spark, list((expected_texts | dirty_texts).items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame(
        [(0, benchmark_item)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    rows_by_id = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    assert {
        doc_id: library.decode(row.token_ids) for doc_id, row in rows_by_id.items()
    } == expected_texts
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in rows_by_id.values()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_column_names(
    shuffling_spark, small, name
):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(0)),
        (50, prose(1)),
        (50, prose(1)),
        (50, prose(2)),
    ]
    extra_cols = {column: F.lit(column) for column in CONFLICTING_COLUMN_NAMES} | {
        "lang": F.lit(None).cast("string")
    }
    docs_df = documents(shuffling_spark, input_rows).withColumns(
        extra_cols | {"n_chars": F.lit(None).cast("long")}
    )
    result_df = STAGES[name](shuffling_spark, docs_df, small)
    result_rows = collect_dicts(result_df)
    if name == "bpe_encoding":
        assert len(result_rows) == len(input_rows) and all(
            row["round_trips"] for row in result_rows
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert {prose(0), prose(1), prose(2)} <= {row["text"] for row in result_rows}
        assert all(
            row[column] == column
            for row in result_rows
            for column in CONFLICTING_COLUMN_NAMES
        )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.simhash_components,
        queries.language_model_scores,
        queries.quality_scores,
        queries.quality_rule_verdicts,
        queries.url_verdicts,
        queries.substring_removals,
        queries.benchmark_leaks,
        queries.bpe_round_trip,
        queries.context_token_counts,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, no_documents, query):
    assert query(spark, no_documents).collect() == []
