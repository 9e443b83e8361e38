import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from salesrefine.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, documents


@pytest.fixture(scope="session")
def small(data_dir):
    """Return the directory of the smallest sample dataset."""
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def corpus(spark, small, tmp_path_factory):
    """Return a directory of the small sample's tables, with the edge-case texts added to its documents."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_case_df = documents(
        spark, [(-i, text) for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    )
    sample_df = spark.read.parquet(f"{small}/documents.parquet")
    sample_df.unionByName(edge_case_df, allowMissingColumns=True).repartition(
        3
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    for table in ("labels", "pages", "benchmark"):
        (corpus_dir / f"{table}.parquet").write_bytes(
            Path(small, f"{table}.parquet").read_bytes()
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def corpus_docs(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


@pytest.fixture(scope="session")
def corpus_texts(corpus_docs):
    return {row.doc_id: row.text for row in corpus_docs.collect()}


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def library():
    """Return the reference tokenizer: the same vocabulary loaded with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))
