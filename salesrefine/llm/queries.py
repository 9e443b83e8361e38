"""Queries that run each operator with its production settings on the full tables in a directory.

The directory contains ``documents``, ``labels``, ``pages`` and ``benchmark`` as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrefine.llm import (
    bpe,
    classifier,
    decontamination,
    line_rules,
    simhash,
    substrings,
    token_counts,
    url_filters,
)
from salesrefine.llm.language_model import score_documents, train_language_model
from salesrefine.llm.vocabulary import Vocabulary
from salesrefine.paths import escape_glob

# One fold of the documents is held out of training for model evaluation.
HELD_OUT_FOLD = 2
LANGUAGE_MODEL_FOLDS, CLASSIFIER_FOLDS = 7, 4
QUALITY_SCORE_THRESHOLD = 0.7
CONTEXT_TOKENS = 1024
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def _is_held_out(n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def hash_token_ids(token_ids: Column) -> Column:
    """Return the SHA-256 of the token ids, formatted as comma-separated decimals."""
    return F.sha2(F.concat_ws(",", token_ids.cast("array<string>")), 256)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate component."""
    components = simhash.find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language model on the training folds and return every document's log10 probability."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model).withColumn("held_out", held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a classifier on the training folds' labels and return every document's probability of good quality."""
    held_out = _is_held_out(CLASSIFIER_FOLDS)
    labels = read_table(spark, sf_dir, "labels").filter(~held_out)
    scores = classifier.classify_documents(
        read_table(spark, sf_dir, "documents"), labels
    )
    predicted = (
        (F.col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, whether it passes the line rules, and its failed line count per rule."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failure_columns = [f"n_{rule}_lines" for rule in line_rules.RULE_NAMES]
    evaluated = line_rules.evaluate_documents(read_table(spark, sf_dir, "documents"))
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "lost_share", *failure_columns
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each page's URL against the site rules and the default patterns."""
    return url_filters.evaluate_urls(
        read_table(spark, sf_dir, "pages"),
        url_filters.build_rule_table(spark, SITE_RULES),
    )


def substring_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier passage, and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    passages = substrings.find_repeated_passages(read_table(spark, sf_dir, "documents"))
    return passages.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, verbatim or with other numbers, names and units."""
    return decontamination.detect_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_table(spark, sf_dir, "documents"), Vocabulary.load()
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        hash_token_ids(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def context_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and how much of it fits in the context window."""
    return token_counts.check_token_budget(
        read_table(spark, sf_dir, "documents"), Vocabulary.load(), CONTEXT_TOKENS
    )
