"""Tests for the gradient-boosted tree classifier and its features."""

import math
import zlib
from unittest import mock

import numpy as np
import pytest

from salesrefine.llm import classifier
from salesrefine.llm.boosting import BoostingConfig, grow_forest
from salesrefine.llm.queries import quality_scores
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import values

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_recall_is_high_for_both_classes(spark, sample):
    rows_by_id = collect_by_id(quality_scores(spark, sample))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in rows_by_id.values()
    )
    labels = [
        row
        for row in spark.read.parquet(f"{sample}/labels.parquet").collect()
        if rows_by_id[row.doc_id].held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[row.doc_id].predicted == quality
                    for row in labels
                    if row.quality == quality
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_affect_scores(spark, corpus, corpus_docs, tmp_path):
    corpus_docs.repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(f"{corpus}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_by_id(quality_scores(spark, str(tmp_path))) == collect_by_id(
        quality_scores(spark, corpus)
    )


def test_forest_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(0).random((3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    forest = grow_forest(
        features[:2_000], labels[:2_000], BoostingConfig(trees=20, depth=3)
    )
    probabilities = forest.probabilities(features[2_000:])
    assert np.mean((probabilities > 0.5) == labels[2_000:]) > 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    margins = [
        forest.bias + sum(get_leaf_value(tree, row) for tree in range(20))
        for row in features[2_000:2_050]
    ]
    assert probabilities[:50] == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def test_features_are_computed_per_document(spark):
    rows_by_id = collect_by_id(
        classifier.extract_document_features(
            documents(spark, ["Go go go go go. #1!", "go go", *EDGE_CASE_TEXTS], 1)
        )
    )
    features = dict(
        zip(classifier.FEATURE_NAMES, rows_by_id[0].statistics, strict=True)
    )
    expected = {
        "n_words": 6,
        "stutter_share": 2 / 6,
        "distinct_word_share": 4 / 6,
        "top_word_share": 3 / 6,
    }
    expected |= {
        "distinct_trigram_share": 1,
        "sentence_end_share": 1 / 6,
        "noise_byte_share": 2 / 19,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not any(rows_by_id[2].statistics) and all(
        np.isfinite(row.statistics).all() for row in rows_by_id.values()
    )


def test_training_caps_sample_size_and_ignores_invalid_labels(spark):
    docs_df = documents(spark, [*map(prose, range(40)), (0, prose(0)), (None, None)])
    invalid_labels = [(None, 1), (30, None), (31, 5), (32, 0), (32, 1)]
    labels_df = spark.createDataFrame(
        [*((doc_id, doc_id % 2) for doc_id in range(30)), (0, 0), *invalid_labels],
        LABEL_SCHEMA,
    )
    with mock.patch.object(
        classifier, "grow_forest", wraps=grow_forest
    ) as grow_forest_spy:
        for max_samples in (10, 1_000):
            assert (
                classifier.classify_documents(docs_df, labels_df, max_samples).count()
                == 42
            )
    assert [len(call.args[0]) for call in grow_forest_spy.call_args_list] == [10, 30]
    assert set(
        values(
            classifier.classify_documents(
                docs_df, spark.createDataFrame(invalid_labels, LABEL_SCHEMA)
            ),
            "score",
        )
    ) == {0.5}
