"""Tests for line-level quality rules and document metrics. The low-quality lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from salesrefine.llm.line_rules import (
    QualityRules,
    clean_documents,
    evaluate_documents,
    evaluate_lines,
)
from salesrefine.llm.queries import quality_rule_verdicts
from tests.llm.support import collect_by_id, documents, prose, run_reference_sql
from tests.support import assert_same_rows, values

LINES = {
    "A plain sentence, with a comma.": None,
    'They said "stop." and left': None,
    "これは文です。": None,
    "If a > b then the larger one of the two is a.": None,
    "A line that ends in CRLF.\r": None,
    "  ": None,
    f"{prose(0)} A long paragraph may mention a privacy policy.": None,
    "Home | News | Sport | Weather.": "navigation",
    "Start > Shoes > Boots": "navigation",
    "» Read MORE...": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Nobody. All Rights Reserved.": "boilerplate",
    "no sentence ends on this line": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def test_reports_failed_rule_for_each_line(spark):
    lines_df = spark.range(1).select(F.inline(evaluate_lines(F.lit("\n".join(LINES)))))
    assert dict(values(lines_df, "line", "failed")) == LINES


def test_quality_metrics_match_reference_sql(spark, corpus, corpus_docs):
    expected = list(
        run_reference_sql("base_quality_measures", documents=corpus_docs).values()
    )
    result_df = quality_rule_verdicts(spark, corpus)
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert result_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_rule_results_match_labels(spark, sample):
    labelled_df = quality_rule_verdicts(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    assert set(values(labelled_df.filter("NOT base_failed"), "quality", "kept")) == {
        (0, False),
        (1, True),
    }


def test_cleaning_removes_low_quality_lines_and_documents(spark):
    clean_text = prose(1)
    menu = " | ".join(prose(2, 40).split())
    texts = [
        f"Home | About\n{clean_text}\n\nRead more",
        f"{clean_text}\n{menu}",
        clean_text,
        prose(3, 49),
        prose(4, 50),
        clean_text * 3,
        None,
    ]
    docs_df = documents(spark, texts).withColumn("n_chars", F.length("text"))
    expected = [(0, f"{clean_text}\n"), (2, clean_text), (4, prose(4, 50))]
    assert values(clean_documents(docs_df), "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    rows_by_id = collect_by_id(evaluate_documents(docs_df))
    assert (rows_by_id[0].n_navigation_lines, rows_by_id[1].base_failed) == (2, False)
    assert rows_by_id[1].lost_share == pytest.approx((len(menu) + 1) / len(texts[1]))


def test_thresholds_and_phrases_are_configurable(spark):
    rules = QualityRules(
        min_words=1, max_lost_share=0.9, menu_labels=(), notices=("c++ (beta)",)
    )
    docs_df = documents(spark, ["Home.\nTry C++ (BETA) today.\nWe use cookies."])
    assert values(clean_documents(docs_df, rules), "text") == ["Home.\nWe use cookies."]


def test_query_plan_has_no_python_udfs_or_shuffles(spark, small, capsys):
    quality_rule_verdicts(spark, small).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
