"""Train the maximum-entropy language model on a corpus and use it to score documents.

The full token counts stay in a DataFrame that grows with the corpus. Only bounded-size data is sent to tasks:
the hashed weights and the counts of the most frequent tokens. Exact counts for rarer tokens come from a join,
so frequent tokens cannot cause join skew.

Training uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010). Each task takes gradient steps on
its shard, Spark averages the deltas for each weight row, weighted by how often each shard used it, and the next
round starts from that average on the next part of the corpus. Each training token is processed once.
"""

import copy
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.llm.documents import split_batches, map_texts, sanitized_text
from salesrefine.llm.maxent import (
    BRANCHING_FACTOR,
    Maxent,
    MaxentConfig,
    Tokens,
    compute_class_boundaries,
    assign_word_classes,
)
from salesrefine.llm.words import to_list_array, lengths_to_offsets
from salesrefine.session import materialize

# Limits on the frequent-token table sent to tasks: number of tokens, bytes per token and total token bytes.
FREQUENT_TOKENS = 1 << 19
FREQUENT_TOKEN_BYTES = 1 << 16
FREQUENT_BYTES = 16 << 20
# A shard should be large enough to justify sending back a copy of the weights. Past MAX_SHARDS, shards grow instead.
TOKENS_PER_SHARD, MAX_SHARDS = 5_000_000, 16_384
ROWS_PER_BLOCK = 2048
COUNTING_CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A model trained on ``n_tokens`` tokens. ``counts`` has ``(token, count)`` for the ``n_distinct`` unique ones."""

    maxent: Maxent
    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, COUNTING_CHUNK_BYTES):
        tokens = Tokens(chunk["text"])
        yield pa.record_batch(
            {
                "token": tokens.distinct.cast(pa.string()),
                "count": np.bincount(tokens.codes),
            }
        )


def _summarise_token_counts(
    counts: DataFrame, max_frequent: int
) -> tuple[pa.Table, int, int]:
    """Return up to ``max_frequent`` tokens by descending frequency, plus the total and distinct token counts.

    The minimum count threshold comes from a logarithmic histogram, which has at most a few hundred rows.
    """
    token_bytes = F.octet_length("token")
    within_size_limit = token_bytes <= FREQUENT_TOKEN_BYTES
    aggregations = (
        F.min("count"),
        F.count("*"),
        F.sum("count"),
        F.sum(F.when(within_size_limit, token_bytes).otherwise(0)),
    )
    histogram = counts.groupBy(F.floor(8 * F.log2("count"))).agg(*aggregations)
    is_frequent = F.lit(False)
    n_distinct = 0
    n_tokens = 0
    n_bytes = 0
    for _, min_count, bin_distinct, bin_tokens, bin_bytes in sorted(
        histogram.collect(), reverse=True
    ):
        n_distinct = n_distinct + bin_distinct
        n_tokens = n_tokens + bin_tokens
        n_bytes = n_bytes + bin_bytes
        if n_distinct <= max_frequent and n_bytes <= FREQUENT_BYTES:
            is_frequent = F.col("count") >= min_count
    frequent = counts.filter(is_frequent & within_size_limit).toArrow()
    return (
        frequent.sort_by([("count", "descending"), ("token", "ascending")]),
        n_tokens,
        n_distinct,
    )


def _compute_smoothed_class_counts(
    counts: DataFrame, class_boundaries: np.ndarray
) -> np.ndarray:
    """Sum the add-one smoothed token counts for each class, adding one more for an unseen token."""

    def sum_by_class(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(class_boundaries), np.int64)
        for batch in batches:
            np.add.at(
                sums,
                assign_word_classes(batch["token"], class_boundaries),
                batch["count"].to_numpy() + 1,
            )
        yield pa.record_batch({"class": np.flatnonzero(sums), "mass": sums[sums > 0]})

    totals = (
        counts.mapInArrow(sum_by_class, "class long, mass long")
        .groupBy("class")
        .agg(F.sum("mass"))
        .toArrow()
    )
    class_counts = np.ones(len(class_boundaries))
    class_counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return class_counts


def _serialize_weight_block(
    first: int, changes: np.ndarray, uses: np.ndarray
) -> pa.RecordBatch:
    """Serialize the weight block starting at row ``first`` as one record. Half precision is enough for deltas."""
    serialized = {
        "changes": changes.astype(np.float16).tobytes(),
        "uses": uses.astype(np.float32).tobytes(),
    }
    return pa.RecordBatch.from_pylist([{"first": first, **serialized}])


def _train_shard(
    batches: Iterable[pa.RecordBatch], start: Maxent
) -> Iterator[pa.RecordBatch]:
    """Train a copy of ``start`` on one shard and yield the weight deltas and row usage counts for each block."""
    model = copy.deepcopy(start)
    for chunk in split_batches(batches):
        model.learn(Tokens(chunk["text"]))
    deltas = model.weights - start.weights
    usage_counts = model.uses - start.uses
    for offset in range(0, len(usage_counts), ROWS_PER_BLOCK):
        block = slice(offset, offset + ROWS_PER_BLOCK)
        if usage_counts[block].any():
            yield _serialize_weight_block(offset, deltas[block], usage_counts[block])


def _average_block_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one block's usage-weighted average deltas and each row's maximum usage count across shards."""
    weighted_sum = total_usage = max_usage = np.float32(0)
    for update in (update for batch in batches for update in batch.to_pylist()):
        usage_counts = np.frombuffer(update["uses"], np.float32)[:, None]
        weighted_sum = weighted_sum + usage_counts * np.frombuffer(
            update["changes"], np.float16
        ).reshape(-1, BRANCHING_FACTOR)
        total_usage = total_usage + usage_counts
        max_usage = np.maximum(max_usage, usage_counts)
    yield _serialize_weight_block(
        update["first"], weighted_sum / np.maximum(total_usage, 1), max_usage
    )


def _train_and_average_shards(model: Maxent, shards: DataFrame) -> None:
    schema = "first long, changes binary, uses binary"
    updates = shards.mapInArrow(partial(_train_shard, start=model), schema)
    for offset, deltas, usage_counts in (
        updates.groupBy("first").applyInArrow(_average_block_updates, schema).collect()
    ):
        model.weights[offset : offset + ROWS_PER_BLOCK] += np.frombuffer(
            deltas, np.float16
        ).reshape(-1, BRANCHING_FACTOR)
        model.uses[offset : offset + ROWS_PER_BLOCK] += np.frombuffer(
            usage_counts, np.float32
        )


def train_language_model(
    docs: DataFrame,
    shape: MaxentConfig = MaxentConfig(),
    n_rounds: int = 2,
    frequent_tokens: int = FREQUENT_TOKENS,
) -> LanguageModel:
    """Train on the full text of every row, split over ``n_rounds`` rounds, averaging shard updates after each.

    Tokens are words with A to Z lowercased, plus one end token per text. Null and empty texts have only the end
    token. Duplicate rows count each time. Empty input gives a model that is uniform over the end token and an
    unknown word. Counts are exact; the weights also depend on row order and partitioning.
    """
    texts = docs.select(sanitized_text())
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    frequent, n_tokens, n_distinct = _summarise_token_counts(counts, frequent_tokens)
    class_boundaries = compute_class_boundaries(
        frequent["token"].combine_chunks(), BRANCHING_FACTOR**shape.levels
    )
    model = Maxent(
        shape,
        class_boundaries,
        _compute_smoothed_class_counts(counts, class_boundaries),
    )
    n_shards = min(n_tokens // (n_rounds * TOKENS_PER_SHARD) + 1, MAX_SHARDS)
    for round_index in range(n_rounds):
        _train_and_average_shards(
            model,
            texts.filter(
                F.pmod(F.xxhash64("text"), F.lit(n_rounds)) == round_index
            ).coalesce(n_shards),
        )
    return LanguageModel(model, counts, frequent, n_tokens, n_distinct)


def _score_texts(texts: pa.Array, model: Maxent, frequent: pa.Table) -> list:
    """Return each text's partial sums that need only frequent-token counts, along with its remaining rare tokens."""
    tokens = Tokens(texts)
    frequent_counts = frequent["count"].take(
        pc.index_in(tokens.distinct.cast(pa.string()), frequent["token"])
    )
    counts = frequent_counts.fill_null(0).to_numpy()
    is_rare = (counts == 0)[tokens.codes]
    n_rare = tokens.sums(is_rare.astype(np.int64))
    return [
        tokens.counts,
        tokens.counts - n_rare,
        tokens.sums(np.log10(counts + 1.0)[tokens.codes]),
        tokens.sums(model.log10_per_count(tokens)),
        to_list_array(
            tokens.distinct.take(tokens.codes[is_rare]).cast(pa.string()),
            lengths_to_offsets(n_rare),
        ),
    ]


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    passthrough_columns: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_columns`` plus ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the model's log10 probability of the full text, including the end token. ``base_score`` is an
    add-one smoothed unigram baseline. ``n_known`` counts the tokens that were seen in training. A null text is
    scored as empty.
    """
    schema = "n_tokens long, n_frequent long, frequent_logs double, context_logs double, rare array<string>"
    score_batch = partial(_score_texts, model=model.maxent, frequent=model.frequent)
    partial_scores = map_texts(
        docs,
        score_batch,
        schema,
        [F.struct(*passthrough_columns).alias("carried")],
        COUNTING_CHUNK_BYTES // 2,
    )
    # Materialize the generated IDs with their rows so they stay stable if an executor is lost.
    indexed_scores = materialize(
        partial_scores.withColumn("number", F.monotonically_increasing_id())
    )
    rare_counts = indexed_scores.select(
        "number", F.explode("rare").alias("token")
    ).join(model.counts, "token")
    rare_log_sum = F.sum(F.log10(F.col("count") + 1)).alias("rare_logs")
    rare_counts = rare_counts.groupBy("number").agg(
        F.count("*").alias("n_rare"), rare_log_sum
    )
    log_count_sum = F.col("frequent_logs") + F.zeroifnull("rare_logs")
    score_columns = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_frequent") + F.zeroifnull("n_rare"),
        "base_score": log_count_sum
        - F.col("n_tokens") * float(np.log10(model.n_tokens + model.n_distinct + 1)),
        "score": log_count_sum + F.col("context_logs"),
    }
    row = F.col("carried")
    for name, value in score_columns.items():
        row = row.withField(name, value)
    return (
        indexed_scores.join(rare_counts, "number", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
