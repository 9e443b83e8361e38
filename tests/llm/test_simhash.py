"""Tests for SimHash fingerprints and connected components against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from salesrefine.llm import gray_index, simhash
from salesrefine.llm.queries import simhash_components
from tests.llm.support import collect_by_id, documents, ascii_lowercase, prose, words_of
from tests.support import values


def reference_fingerprint(text):
    words = words_of(ascii_lowercase(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(fingerprints, max_distance=3):
    """Map each key in ``fingerprints`` to the smallest key in its connected component."""
    component_ids = {key: key for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            distance(fingerprints[left], fingerprints[right]) <= max_distance
            and component_ids[left] != component_ids[right]
        ):
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                key: min_id if value == max_id else value
                for key, value in component_ids.items()
            }
    return component_ids


def generate_similar_fingerprints(count, bits):
    """Generate signed fingerprints, each derived from an earlier one by flipping one to five of ``bits``."""
    rng = random.Random(count)
    fingerprints = [0x0123456789ABCDEF]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
        )
    return sorted({value - (value >> 63 << 64) for value in fingerprints})


def test_query_matches_brute_force(spark, corpus, corpus_texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in corpus_texts.items()
    }
    components = reference_components(fingerprints)
    actual = values(
        simhash_components(spark, corpus), "doc_id", "fingerprint", "component_id"
    )
    assert set(actual) == {
        (key, f"{fingerprints[key]:016x}", components[key]) for key in corpus_texts
    }
    assert len(actual) == len(corpus_texts) > len(set(components.values()))


@pytest.mark.parametrize("count", [0, 1, 2, 3, 500])
@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_index_finds_exactly_the_pairs_within_hamming_distance_per_group(
    monkeypatch, count, max_distance
):
    monkeypatch.setattr(gray_index, "PAIRS_PER_STEP", 50)
    fingerprints = generate_similar_fingerprints(600, range(40, 64))[:count]
    group_ids = np.arange(len(fingerprints)) // 170
    batches = gray_index.find_hamming_pairs(
        np.array(fingerprints, np.int64).view(np.uint64), group_ids, max_distance
    )
    expected_pairs = [
        (i, j)
        for i, j in combinations(range(len(fingerprints)), 2)
        if group_ids[i] == group_ids[j]
        and distance(fingerprints[i], fingerprints[j]) <= max_distance
    ]
    assert (
        sorted(pair for left, right in batches for pair in zip(left, right))
        == expected_pairs
    )


def test_splitting_oversized_groups_preserves_connected_components(shuffling_spark):
    fingerprints = generate_similar_fingerprints(
        500, [*range(0, 64, 4), *range(3, 64, 8)]
    )
    fingerprints_df = shuffling_spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    clusters_df = simhash.cluster_fingerprints(fingerprints_df, group_size=120)
    assert dict(values(clusters_df, "fingerprint", "cluster")) == reference_components(
        dict(zip(fingerprints, fingerprints))
    )


def test_keeps_one_row_per_component_despite_duplicate_or_null_ids(spark):
    long_text = prose(0, 3_000)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (None, long_text.upper()),
        (5, prose(1)),
        (5, prose(1)),
        (5, prose(2)),
    ]
    docs_df = documents(spark, [*rows, (None, prose(3)), (9, None), (8, "")])
    expected = {
        (3, long_text + " more"),
        (5, prose(1)),
        (5, prose(2)),
        (None, prose(3)),
        (8, ""),
    }
    assert values(simhash.drop_near_duplicates(docs_df), "doc_id", "text") == sorted(
        expected, key=str
    )
    assert values(
        simhash.find_near_duplicates(docs_df),
        "doc_id",
        "component_id",
        "component_size",
    ) == [
        (3, 3, 3),
        (5, 5, 1),
        (5, 5, 2),
        (5, 5, 2),
        (7, 3, 3),
        (8, 8, 2),
        (9, 8, 2),
        (None, 3, 3),
        (None, None, 1),
    ]


def test_handles_skewed_component_sizes(shuffling_spark):
    docs_df = shuffling_spark.range(36_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', md5(string(id))) AS text"
    )
    duplicates_df = simhash.find_near_duplicates(docs_df).filter("component_size > 1")
    assert values(
        duplicates_df.groupBy("component_id", "component_size").count(),
        "component_id",
        "count",
    ) == [(1, 12_000)]


def test_shingle_length_is_configurable(spark):
    rows_by_id = collect_by_id(
        simhash.compute_fingerprints(
            documents(spark, ["a b c", "c b a"]), shingle_words=1
        )
    )
    assert rows_by_id[0].fingerprint == rows_by_id[1].fingerprint


def test_rejects_group_size_too_small_for_max_distance(spark):
    with pytest.raises(ValueError, match="group_size"):
        simhash.cluster_fingerprints(
            spark.range(1).toDF("fingerprint"), max_distance=3, group_size=7
        )
