"""Convert raw documents to token IDs for training: clean, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. All stages
except the last preserve their input columns, regardless of name, and update ``n_chars`` when the text changes.
Every stage accepts nulls in any column and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.llm import bpe, decontamination, line_rules, simhash, substrings
from salesrefine.llm.documents import sanitized_text
from salesrefine.llm.queries import read_table
from salesrefine.llm.vocabulary import Vocabulary
from salesrefine.session import build_session, materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that lose too much text or are repetitive, short, empty or null."""
    return line_rules.clean_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the row with the lowest ID per group."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus and drop documents left empty as a result."""
    return substrings.drop_repeated_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Other rows are unchanged."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return ``(doc_id, n_tokens, token_ids, round_trips)``.

    ``round_trips`` is true if the IDs decode to the input text. Null text is encoded as an empty string.
    """
    encoded = bpe.encode_and_decode(
        docs,
        Vocabulary.load(),
        ["doc_id", F.xxhash64(sanitized_text()).alias("digest")],
    )
    round_trips = (F.xxhash64("decoded") == F.col("digest")).alias("round_trips")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        round_trips,
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
