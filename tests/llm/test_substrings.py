"""Tests for substring deduplication against SQL and brute-force implementations."""

import random

import numpy as np
import pytest

from salesrefine.llm import substrings, window_blocks
from salesrefine.llm.queries import substring_removals
from salesrefine.llm.words import BASE, rolling_hashes
from tests.llm.support import (
    collect_by_id,
    documents,
    prose,
    run_reference_sql,
    words_of,
)
from tests.support import assert_same_rows, values


def reference_removals(texts, width):
    """Return, for each text, the word positions covered by a previously seen window of ``width`` words."""
    seen, removed = set(), []
    for words in map(words_of, texts):
        removed.append(set())
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed[-1].update(range(start, start + width))
            seen.add(window)
    return removed


def test_query_matches_reference_sql(spark, corpus, corpus_docs):
    expected = list(
        run_reference_sql("substring_removals", documents=corpus_docs).values()
    )
    assert any(0 < row["n_removed"] < row["n_words"] for row in expected)
    assert_same_rows(substring_removals(spark, corpus), expected)


@pytest.mark.parametrize("count", [0, 2, 3, 9])
def test_rolling_hashes_match_polynomial_hash_of_each_window(count):
    tokens = [random.Random(seed).getrandbits(64) for seed in range(count)]
    expected = [
        (a * BASE**2 + b * BASE + c) % 2**64
        for a, b, c in zip(tokens, tokens[1:], tokens[2:])
    ]
    assert rolling_hashes(np.array(tokens, np.uint64), 3).tolist() == expected


@pytest.mark.parametrize(
    "n_addresses, shuffles", [(1, 1), (8192, 1), (8193, 2), (25_000_000, 2), (10**9, 3)]
)
def test_block_count_is_bounded_by_fan_out_for_any_address_count(n_addresses, shuffles):
    shuffle_plan = window_blocks.ShufflePlan(n_addresses)
    keys = np.arange(100_000, dtype=np.uint64)
    encoded_blocks = shuffle_plan.send(
        7, shuffle_plan.addresses(keys), np.stack([keys.view(np.int64)] * 3), keys
    )
    assert (
        len(shuffle_plan.spans) == shuffles
        and len(encoded_blocks) <= window_blocks.FAN_OUT
    )
    blocks = list(window_blocks.decode_blocks([encoded_blocks]))
    assert np.array_equal(np.sort(np.hstack([block.keys for block in blocks])), keys)
    assert all((block.places == block.keys).all() for block in blocks)


@pytest.mark.parametrize(
    "width, fan_out",
    [(1, window_blocks.FAN_OUT), (6, window_blocks.FAN_OUT), (1, 4), (6, 3)],
)
def test_removed_intervals_are_maximal_regardless_of_partitioning(
    shuffling_spark, monkeypatch, width, fan_out
):
    monkeypatch.setattr(window_blocks, "FAN_OUT", fan_out)
    monkeypatch.setattr(window_blocks, "WINDOWS_PER_REGROUPING", 20)
    monkeypatch.setattr(substrings, "HASHING_CHUNK_BYTES", 300)
    monkeypatch.setattr(substrings, "WINDOWS_PER_FOLD", 10)
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abcé", k=rng.randrange(60))) for _ in range(60)]
    docs_df = documents(
        shuffling_spark,
        rng.sample([(i - 30, text) for i, text in enumerate(texts)], len(texts)),
    )
    rows_by_id = collect_by_id(substrings.find_repeated_passages(docs_df, width))
    for i, (text, removed) in enumerate(zip(texts, reference_removals(texts, width))):
        row = rows_by_id[i - 30]
        assert [pos for span in row.removed for pos in range(*span)] == sorted(removed)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed, row.removed[1:])
        )
        assert words_of(row.kept_text) == [
            word for pos, word in enumerate(words_of(text)) if pos not in removed
        ]


def test_handles_skew_from_frequently_repeated_passage(spark):
    text_expr = (
        f"concat(id, ' ', if(id % 3 = 1, '{prose(0, 50)}', ''), ' ', -id) AS text"
    )
    result_df = substrings.find_repeated_passages(
        spark.range(9_000).selectExpr("id AS doc_id", text_expr)
    )
    assert values(
        result_df.groupBy("n_removed").min("doc_id"), "n_removed", "min(doc_id)"
    ) == [(0, 0), (50, 4)]


def test_deduplication_preserves_whitespace_and_drops_emptied_documents(spark):
    passage = prose(0, 25)
    unique_text = f"  {prose(1)}\n\n"
    texts = [
        passage,
        f"First line.\n{passage} Second\trow.\n{passage}",
        passage,
        unique_text,
        None,
        "",
    ]
    docs_df = documents(spark, texts).selectExpr("*", "-1L AS n_chars")
    assert values(
        substrings.drop_repeated_passages(docs_df), "doc_id", "text", "n_chars"
    ) == [
        (0, passage, -1),
        (1, "First line.\nSecond\trow.", 23),
        (3, unique_text, -1),
        (4, None, -1),
        (5, "", -1),
    ]


def test_duplicate_rows_rank_equally_and_null_ids_sort_last(spark):
    first_text = prose(0, 30)
    second_text = prose(1, 40)
    docs_df = documents(
        spark,
        [
            (None, first_text),
            (4, first_text),
            (4, first_text),
            (6, f"new {first_text}"),
            (6, second_text),
            (None, second_text),
        ],
    )
    actual = values(
        substrings.find_repeated_passages(docs_df), "doc_id", "n_words", "n_removed"
    )
    assert actual == [
        (4, 30, 0),
        (4, 30, 0),
        (6, 31, 30),
        (6, 40, 0),
        (None, 30, 30),
        (None, 40, 40),
    ]
