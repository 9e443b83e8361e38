"""Tests for the language model: exact counts, normalized probabilities and held-out likelihood."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from salesrefine.llm import language_model
from salesrefine.llm.language_model import score_documents, train_language_model
from salesrefine.llm.maxent import (
    BRANCHING_FACTOR,
    Maxent,
    MaxentConfig,
    Tokens,
    compute_class_boundaries,
)
from salesrefine.llm.queries import language_model_scores
from tests.llm.support import collect_by_id, documents, run_reference_sql

SMALL_SHAPE = MaxentConfig(levels=2, table_bits=12)


def assert_counts_match_reference(rows_by_id, docs_df, training_ids_df):
    expected = run_reference_sql(
        "unigram_scores", documents=docs_df, training_ids=training_ids_df
    )
    assert rows_by_id.keys() == expected.keys()
    for doc_id, row in expected.items():
        assert {name: rows_by_id[doc_id][name] for name in row} == pytest.approx(
            row, rel=1e-11
        )


def test_query_matches_reference_counts_and_beats_baseline_on_held_out_text(
    spark, corpus, corpus_docs
):
    rows_by_id = collect_by_id(language_model_scores(spark, corpus))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, row in rows_by_id.items()
    )
    training_ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id, row in rows_by_id.items() if not row.held_out],
        "doc_id long",
    )
    assert_counts_match_reference(rows_by_id, corpus_docs, training_ids_df)
    assert all(-math.inf < row.score < 0 for row in rows_by_id.values())
    held_out = [
        row for doc_id, row in rows_by_id.items() if row.held_out and doc_id >= 0
    ]
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )


def test_counts_match_reference_when_all_tokens_use_the_join(shuffling_spark):
    docs_df = documents(
        shuffling_spark,
        ["a A b É é", "b c " + "long" * 20, None, "unseen a " + "long" * 20],
    )
    training_df = docs_df.filter("doc_id < 3")
    model = train_language_model(training_df, SMALL_SHAPE, frequent_tokens=0)
    assert model.frequent.num_rows == 0
    scores_df = score_documents(docs_df, model).selectExpr(
        "*", f"{model.n_tokens} AS train_tokens"
    )
    assert_counts_match_reference(
        collect_by_id(scores_df), docs_df, training_df.select("doc_id")
    )


def test_long_frequent_token_within_byte_limit_bypasses_the_join(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_BYTES", 100)
    docs_df = documents(spark, [f"{'=' * 80} rare{i}" for i in range(30)])
    assert train_language_model(docs_df, SMALL_SHAPE).frequent["token"].to_pylist() == [
        "",
        "=" * 80,
    ]


def test_class_probabilities_sum_to_one():
    rng = random.Random(0)
    words = [f"w{i:02}" for i in range(40)]
    class_boundaries = compute_class_boundaries(
        pa.array(words), BRANCHING_FACTOR**SMALL_SHAPE.levels
    )
    model = Maxent(
        SMALL_SHAPE, class_boundaries, np.arange(1.0, len(class_boundaries) + 1)
    )
    model.learn(
        Tokens(pa.array([" ".join(sorted(rng.sample(words, 9))) for _ in range(500)]))
    )
    tokens = Tokens(
        pa.array([f"w03 w07 {word}" for word in ["", "before-all", *words]])
    )
    probabilities = (
        10 ** model.log10_per_count(tokens)[tokens.offsets[:-1] + 2] * model.masses
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and not np.allclose(
        probabilities, model.masses / model.masses.sum()
    )


def test_sharded_training_learns_skip_gram_dependency(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_SHARD", 1_000)
    rng = random.Random(0)
    word_pairs = {"open": "close", "up": "down", "left": "right"}

    def generate_text(pairs):
        return " ".join(
            f"{first} n{rng.randrange(999)} {second}"
            for first, second in rng.choices(pairs, k=50)
        )

    model = train_language_model(
        documents(spark, [generate_text(list(word_pairs.items())) for _ in range(900)]),
        SMALL_SHAPE,
    )
    matched_text = generate_text(list(word_pairs.items()))
    mismatched_text = generate_text(
        [("open", "down"), ("up", "right"), ("left", "close")]
    )
    rows_by_id = collect_by_id(
        score_documents(documents(spark, [matched_text, mismatched_text]), model)
    )
    assert rows_by_id[0].base_score == pytest.approx(rows_by_id[1].base_score, rel=0.02)
    assert rows_by_id[0].score > rows_by_id[1].score + 50


def test_model_trained_on_empty_input_scores_rows_with_duplicate_or_null_ids(spark):
    docs_df = documents(spark, [(1, "a b"), (1, "a b"), (1, None), (None, "c")])
    model = train_language_model(docs_df.limit(0), SMALL_SHAPE)
    conflicting_cols_df = docs_df.selectExpr("*", "'old' AS score", "7 AS number")
    scores_df = score_documents(
        conflicting_cols_df, model, ["doc_id", "score", "number"]
    )
    result_df = scores_df.selectExpr(
        "doc_id",
        "number",
        "n_tokens",
        "n_known",
        "base_score",
        "round(pow(10, score), 4)",
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (1, 7, 1, 0, 0.0, 0.5),
        (1, 7, 3, 0, 0.0, 0.125),
        (1, 7, 3, 0, 0.0, 0.125),
        (None, 7, 2, 0, 0.0, 0.25),
    ]
