"""Document quality classifier using gradient-boosted trees over text statistics.

Each text is read once to extract a small feature vector. The model is trained on a bounded sample of labelled
rows, and executors score all rows. No feature depends on a word list, so one model works across languages.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.llm.boosting import BoostingConfig, Forest, grow_forest
from salesrefine.llm.documents import map_texts
from salesrefine.llm.words import (
    TokenizedTexts,
    to_list_array,
    rolling_hashes,
    mix64,
    find_window_starts,
)
from salesrefine.session import materialize

MAX_TRAINING_ROWS = 200_000

# Character classes for bytes. Unlisted bytes fall into the first class, "other".
BYTE_CLASSES = {
    "other": "",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t\r",
    "newline": "\n",
    "stop": ".",
    "comma": ",;:",
    "exclamation": "!?",
    "symbol": "#$%&*+<=>@\\^_{|}~",
}
FEATURE_NAMES = (
    "n_bytes",
    "n_words",
    "mean_word_bytes",
    "word_bytes_variance",
    "short_word_share",
    "long_word_share",
    "capitalised_word_share",
    "sentence_end_share",
    "stutter_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "noise_byte_share",
    *(f"{byte_class}_byte_share" for byte_class in BYTE_CLASSES),
)

_BYTE_CLASS_IDS = {
    byte_class: class_id for class_id, byte_class in enumerate(BYTE_CLASSES)
}
_BYTE_TO_CLASS_ID = np.array(
    [
        next(
            (
                _BYTE_CLASS_IDS[byte_class]
                for byte_class, chars in BYTE_CLASSES.items()
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def _compute_diversity_ratios(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    """Return each text's distinct-value ratio and most-frequent-value ratio. Values must fit in 32 bits."""
    packed_keys, counts = np.unique(
        text_indices.astype(np.int64) << 32 | values.astype(np.int64),
        return_counts=True,
    )
    max_counts = np.zeros(n_texts, np.int64)
    totals = np.maximum(np.bincount(text_indices, minlength=n_texts), 1)
    np.maximum.at(max_counts, packed_keys >> 32, counts)
    return [
        np.bincount(packed_keys >> 32, minlength=n_texts) / totals,
        max_counts / totals,
    ]


def _extract_features(texts: pa.Array) -> list[pa.Array]:
    words, n_texts = TokenizedTexts(texts), len(texts)
    n_bytes = np.diff(words.byte_offsets)
    class_ids = _BYTE_TO_CLASS_ID[words.data]
    word_lengths = words.ends - words.starts
    histogram_indices = (
        np.repeat(np.arange(n_texts) * len(_BYTE_CLASS_IDS), n_bytes) + class_ids
    )
    byte_shares = np.bincount(
        histogram_indices, minlength=n_texts * len(_BYTE_CLASS_IDS)
    ).reshape(n_texts, -1).T / np.maximum(n_bytes, 1)
    word_ids = words.distinct()[1]
    bigram_starts = find_window_starts(words.owners, 2)
    trigram_starts = find_window_starts(words.owners, 3)
    is_adjacent_duplicate = np.zeros(len(word_ids), bool)
    is_adjacent_duplicate[bigram_starts] = (
        word_ids[bigram_starts] == word_ids[bigram_starts + 1]
    )
    trigram_ids = np.unique(
        rolling_hashes(mix64(word_ids.astype(np.uint64)), 3)[trigram_starts],
        return_inverse=True,
    )[1]

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, n_texts) / np.maximum(words.counts, 1)

    features = [
        n_bytes,
        words.counts,
        average_over_words(word_lengths),
        average_over_words(word_lengths**2) - average_over_words(word_lengths) ** 2,
        average_over_words(word_lengths <= 3),
        average_over_words(word_lengths > 15),
        average_over_words(class_ids[words.starts] == _BYTE_CLASS_IDS["upper"]),
        average_over_words(class_ids[words.ends - 1] == _BYTE_CLASS_IDS["stop"]),
        average_over_words(is_adjacent_duplicate),
        *_compute_diversity_ratios(words.owners, word_ids, n_texts),
        *_compute_diversity_ratios(words.owners[trigram_starts], trigram_ids, n_texts),
        byte_shares[_BYTE_CLASS_IDS["symbol"]]
        + byte_shares[_BYTE_CLASS_IDS["exclamation"]],
        *byte_shares,
    ]
    return [
        to_list_array(
            np.column_stack(features).ravel(),
            np.arange(n_texts + 1) * len(FEATURE_NAMES),
        )
    ]


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def extract_document_features(
    docs: DataFrame, passthrough_cols: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_cols`` and a ``statistics`` array in ``FEATURE_NAMES`` order (zeros for empty text)."""
    return map_texts(
        docs, _extract_features, "statistics array<double>", passthrough_cols
    )


def train_classifier(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit ``labels.quality`` on ``extract_document_features`` output, using at most ``max_rows`` labelled documents.

    Sampling uses a hash of the id, so it is independent of row order. Labels other than 0 and 1, labels with a
    null id and ids with conflicting labels are ignored. Duplicate rows count once.
    """
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).filter(
        F.col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    sample_key = (F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53).alias(
        "draw"
    )
    labelled = statistics.select("doc_id", "statistics").join(
        consistent_labels, "doc_id"
    )
    examples = materialize(
        labelled.select(sample_key, "label", "statistics").distinct()
    )
    # Downsample first so the final limit does not have to merge the top max_rows rows of every partition.
    downsampled = examples.filter(
        F.col("draw") * examples.count() <= 1.1 * max_rows + 100
    )
    sample = downsampled.orderBy(*examples.columns).limit(max_rows).toArrow()
    return grow_forest(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["label"].to_numpy(),
        settings,
    )


def quality_score(forest: Forest, statistics: Column | str = "statistics") -> Column:
    """Return the predicted probability, from 0 to 1, that a document with these features has label 1."""

    def score(batch: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(_to_feature_matrix(batch)))

    return F.arrow_udf(score, "double")(statistics)


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train a model with ``train_classifier`` and return ``(doc_id, score)`` for every row.

    A score depends only on the text, and null text is treated as empty. If there are no usable labels, all
    scores are 0.5.
    """
    features = materialize(extract_document_features(docs))
    forest = train_classifier(features, labels, max_rows, settings)
    return features.select("doc_id", quality_score(forest).alias("score"))
