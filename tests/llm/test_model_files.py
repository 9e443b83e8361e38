"""Tests that models produce identical scores after being saved and loaded."""

import pytest
from pyspark.errors import AnalysisException

from salesrefine.llm import model_files
from salesrefine.llm.classifier import (
    extract_document_features,
    quality_score,
    train_classifier,
)
from salesrefine.llm.language_model import score_documents, train_language_model
from salesrefine.llm.maxent import MaxentConfig
from salesrefine.llm.queries import read_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose


def test_saved_classifier_preserves_scores_and_is_not_overwritten(
    spark, corpus, corpus_docs, tmp_path
):
    features_df = extract_document_features(corpus_docs)
    model_dir = str(tmp_path / "forest[1]")
    forest = train_classifier(features_df, read_table(spark, corpus, "labels"))
    model_files.save_classifier(spark, forest, model_dir)
    scores_df = features_df.select(
        quality_score(forest),
        quality_score(model_files.load_classifier(spark, model_dir)),
    )
    original_scores, loaded_scores = zip(*scores_df.collect())
    assert original_scores == loaded_scores and min(original_scores) < 0.5 < max(
        original_scores
    )
    with pytest.raises(AnalysisException, match="already exists"):
        model_files.save_classifier(spark, forest, model_dir)


@pytest.mark.parametrize("n_training_rows", [0, 20])
def test_saved_language_model_preserves_scores(spark, tmp_path, n_training_rows):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *(prose(seed % 8) for seed in range(16))]
    )
    model_dir = str(tmp_path / "model")
    training_df = docs_df.filter(docs_df.doc_id < n_training_rows)
    model = train_language_model(
        training_df, MaxentConfig(levels=2, table_bits=12), frequent_tokens=300
    )
    model_files.save_language_model(spark, model, model_dir)
    loaded_model = model_files.load_language_model(spark, model_dir)
    assert collect_by_id(score_documents(docs_df, loaded_model)) == collect_by_id(
        score_documents(docs_df, model)
    )
