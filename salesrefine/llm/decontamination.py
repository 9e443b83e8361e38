"""Detect benchmark items in a corpus, including copies with altered numbers, names and units.

Items and documents are tokenized as templates and split into windows, which are matched with a hash join. Windows
that match one item at the same offset form an alignment. An alignment counts only if its slots are consistent:
slot values must map one-to-one between the item and the document. A window shared by items of different shapes
does not identify a single item, so its slots are checked independently against each equality pattern found in
those items. This prevents one item from masking another and avoids pairing a document with every similar item.

A size-bounded Bloom filter removes nearly all of the corpus before the join. It has no false negatives, so
results are complete for a benchmark of any size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.functions.columns import pushdown_barrier
from salesrefine.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    pack_row,
    split_batches,
    identity,
    sanitized_text,
)
from salesrefine.llm.templates import (
    MIN_LITERALS,
    MIN_LITERALS_ALONE,
    tokenize_templates,
)
from salesrefine.operators.joins import join_dimension
from salesrefine.session import materialize

# Number of 64-bit Bloom filter cells per benchmark window, capped at 32 MB in total.
FILTER_CELLS_PER_WINDOW = 4
MAX_FILTER_CELLS = 1 << 22
# Each key sets three bits in one cell. Their indices are read from the key at these bit offsets.
_BLOOM_FILTER_SHIFTS = (40, 46, 52)

_WINDOW_SCHEMA = (
    "key long, position long, first_word long, end_word long, slots array<long>"
)


@dataclass(frozen=True)
class ContaminationRules:
    """Contamination thresholds: ``min_words`` matched words with at most ``max_gap`` unmatched words among them.

    Words are matched in windows of ``window`` tokens. Items shorter than ``min_words`` tokens must match in
    full, and items shorter than four are indistinguishable from ordinary prose. ``min_consistency`` is the minimum
    ratio of distinct slot values, on either side, to distinct replacements; 1 requires a one-to-one mapping.
    """

    window: int = 8
    min_words: int = 13
    max_gap: int = 4
    min_consistency: float = 1.0

    def __post_init__(self):
        if not MIN_LITERALS_ALONE <= self.window <= self.min_words:
            raise ValueError(
                f"The window must have from {MIN_LITERALS_ALONE} to min_words tokens."
            )


def _extract_benchmark_windows(
    batches: Iterable[pa.RecordBatch], window: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        for tokenized in tokenize_templates(chunk["text"]):
            token_counts = np.bincount(tokenized.owners, minlength=len(chunk))
            widths = np.where(token_counts < min_words, token_counts, window)
            is_whole = token_counts < min_words
            shapes = tokenized.shapes(len(chunk))
            for width, match_whole in set(
                zip(
                    widths[token_counts > 0].tolist(),
                    is_whole[token_counts > 0].tolist(),
                )
            ):
                windows = tokenized.windows(
                    width, MIN_LITERALS_ALONE if match_whole else MIN_LITERALS
                )
                windows = windows.where(
                    ((widths == width) & (is_whole == match_whole))[
                        tokenized.owners[windows.starts]
                    ]
                )
                item_indices = tokenized.owners[windows.starts]
                item_columns = {
                    "item": chunk["item"].take(item_indices),
                    "width": widths[item_indices],
                    "whole": is_whole[item_indices],
                }
                yield pa.record_batch(
                    item_columns
                    | {"shape": shapes[item_indices]}
                    | tokenized.describe(windows)
                )


def _build_benchmark_index(
    benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per distinct window, with one ``sources`` entry per equality pattern of its few slots."""
    items = benchmark.select(
        F.struct("item_id", F.xxhash64(sanitized_text()).alias("digest")).alias("item"),
        sanitized_text(),
    )
    schema = f"item {items.schema['item'].dataType.simpleString()}, width long, whole boolean, shape long, {_WINDOW_SCHEMA}"
    windows = items.mapInArrow(
        partial(
            _extract_benchmark_windows, window=rules.window, min_words=rules.min_words
        ),
        schema,
    )
    source = F.struct(
        (~F.col("whole")).alias("partial"), "item", "position", "slots", "width"
    )
    slot_pattern = F.transform(
        "slots", lambda value: F.array_position("slots", value)
    ).alias("ties")
    origin = F.struct("shape", "position")
    is_shared = (F.min(origin) != F.max(origin)) & (F.max(F.size("slots")) > 0)
    first_sources = windows.groupBy("key", slot_pattern).agg(
        F.min(source).withField("shared", is_shared).alias("source")
    )
    return materialize(
        first_sources.groupBy("key").agg(F.collect_list("source").alias("sources"))
    )


def _build_bloom_filter(index: DataFrame, n_windows: int) -> np.ndarray:
    cells = np.zeros(
        min(1 << (FILTER_CELLS_PER_WINDOW * n_windows).bit_length(), MAX_FILTER_CELLS),
        np.int64,
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    cell_index = F.col("key").bitwiseAND(len(cells) - 1).alias("cell")
    populated_cells = (
        index.groupBy(cell_index).agg(F.bit_or(bitmask).alias("bits")).toArrow()
    )
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(keys: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    key_cells = cells[keys.view(np.int64) & (len(cells) - 1)]
    candidates = np.flatnonzero(key_cells)
    for shift in _BLOOM_FILTER_SHIFTS:
        candidates = candidates[
            (key_cells[candidates] >> ((keys[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates


def _extract_candidate_windows(
    batches: Iterable[pa.RecordBatch], widths: Sequence[int], cells: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        for tokenization_id, tokenized in enumerate(tokenize_templates(chunk["text"])):
            for windows in map(tokenized.windows, widths):
                windows = windows.where(_probe_bloom_filter(windows.keys, cells))
                doc_indices = tokenized.owners[windows.starts]
                doc_keys = {
                    name: chunk[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS
                }
                yield pa.record_batch(
                    doc_keys
                    | {"reading": np.full(len(doc_indices), tokenization_id)}
                    | tokenized.describe(windows)
                )


def _collect_array_union(arrays: Column | str) -> Column:
    """Collect the distinct elements of a group's arrays. The size is bounded because no group spans documents."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _find_consistent_alignments(
    matches: DataFrame, rules: ContaminationRules
) -> DataFrame:
    offset = (F.col("position") - F.col("source.position")).alias("shift")
    shared_position = F.when(F.col("source.shared"), F.col("position")).alias("alone")
    alignments = matches.groupBy(
        *DOCUMENT_KEY_COLUMNS,
        "reading",
        F.col("source.item").alias("item"),
        offset,
        shared_position,
    ).agg(
        _collect_array_union(F.sequence("first_word", F.col("end_word") - 1)).alias(
            "words"
        ),
        _collect_array_union(
            F.arrays_zip(
                F.col("source.slots").alias("old"), F.col("slots").alias("new")
            )
        ).alias("fillings"),
        F.bool_or(~F.col("source.partial")).alias("whole"),
    )
    n_distinct_values = F.least(
        *(F.size(F.array_distinct(f"fillings.{side}")) for side in ("old", "new"))
    )
    return alignments.filter(
        n_distinct_values >= rules.min_consistency * F.size("fillings")
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return one row per contaminated document, keyed by ``DOCUMENT_KEY_COLUMNS``."""
    index = _build_benchmark_index(benchmark, rules)
    n_windows, widths = index.agg(
        F.count("*"), F.collect_set(F.col("sources")[0]["width"])
    ).first()
    extract_candidates = partial(
        _extract_candidate_windows,
        widths=widths,
        cells=_build_bloom_filter(index, n_windows),
    )
    texts = docs.select(*identity(), sanitized_text())
    candidates = materialize(
        texts.mapInArrow(
            extract_candidates,
            f"rank long, digest long, reading long, {_WINDOW_SCHEMA}",
        )
    )
    matches = join_dimension(
        candidates, index, "key", spread_by=DOCUMENT_KEY_COLUMNS
    ).withColumn("source", F.explode("sources"))

    n_changed_slots = F.size(
        F.filter("fillings", lambda slot_pair: slot_pair["old"] != slot_pair["new"])
    ).cast("long")
    doc_matches = (
        _find_consistent_alignments(matches, rules)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
            _collect_array_union("words").alias("words"),
            F.bool_or("whole").alias("whole"),
            F.max(n_changed_slots).alias("n_changed_slots"),
        )
    )
    positions = F.col("ordered")
    max_span = rules.min_words + rules.max_gap
    is_dense = F.transform(
        positions,
        lambda position, i: F.get(positions, i + rules.min_words - 1) - position
        < max_span,
    )
    contaminated = doc_matches.withColumn(
        "ordered", pushdown_barrier(F.sort_array("words"))
    ).filter(F.col("whole") | F.array_contains(is_dense, True))
    n_words = F.size(positions).cast("long").alias("n_leaked_words")
    return materialize(
        contaminated.select(
            *DOCUMENT_KEY_COLUMNS, "item_ids", n_words, "n_changed_slots"
        )
    )


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_leaked_words, n_changed_slots, item_ids)`` for every row.

    ``benchmark`` must have ``item_id`` and ``text``. Case, whitespace and punctuation around words are ignored.
    ``n_changed_slots`` is zero for a verbatim copy. A window shared by several items is attributed to the
    first matching item. Null and empty texts never match, on either side, and duplicate items count once.
    """
    contaminated = _find_contaminated_docs(docs, benchmark, rules)
    return (
        docs.select("doc_id", *identity())
        .join(contaminated, DOCUMENT_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            *(
                F.zeroifnull(name).alias(name)
                for name in ("n_leaked_words", "n_changed_slots")
            ),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``. Other rows, including duplicates, are unchanged."""
    return (
        docs.select(pack_row(), *identity())
        .join(
            _find_contaminated_docs(docs, benchmark, rules),
            DOCUMENT_KEY_COLUMNS,
            "left_anti",
        )
        .select("row.*")
    )
