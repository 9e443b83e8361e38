"""Tests for BPE encoding, decoding and prefix token counts against the ``tokenizers`` library."""

import base64
import hashlib
import json
import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesrefine.llm import bpe, token_counts
from salesrefine.llm.queries import bpe_round_trip, context_token_counts
from salesrefine.llm.vocabulary import DEFAULT_FILE, PRETOKENIZE_PATTERN, Vocabulary
from tests.llm.support import collect_by_id, documents
from tests.support import values

# Fragments whose boundaries are edge cases for pre-tokenization and BPE merges.
FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u3000'.<|0aé漢🙂à\U00010940",
    "  ",
    "\n\n",
    "re",
    "ll",
    "s",
    "the",
    "ing",
    "aaa",
    "...",
    "====",
    "<|endoftext|>",
    "<|endof",
    "1234",
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_round_trip_query_matches_reference_tokenizer(
    spark, corpus, corpus_texts, library
):
    expected = {
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            corpus_texts, reference_token_ids(library, corpus_texts.values())
        )
    }
    assert set(map(tuple, bpe_round_trip(spark, corpus).collect())) == expected


def test_token_count_query_matches_reference_tokenizer(
    spark, corpus, corpus_texts, library
):
    rows_by_id = collect_by_id(context_token_counts(spark, corpus))
    texts = [text or "" for text in corpus_texts.values()]
    prefix_encodings = reference_token_ids(
        library,
        (
            text[: rows_by_id[doc_id].fit_chars]
            for doc_id, text in zip(corpus_texts, texts)
        ),
    )
    for doc_id, text, ids, prefix_ids in zip(
        corpus_texts, texts, reference_token_ids(library, texts), prefix_encodings
    ):
        row = rows_by_id[doc_id]
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            len(ids),
            len(ids) > 1024,
        )
        assert min(len(ids), 1021) <= row.fit_tokens == len(prefix_ids) <= 1024


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        max_size=8,
    )
)
def test_encoding_matches_reference_tokenizer_for_arbitrary_text(
    vocabulary, library, texts
):
    assert bpe.encode_texts(
        pa.array(texts, pa.string()), vocabulary
    ).to_pylist() == reference_token_ids(library, texts)


def test_prefix_token_counts_match_reencoding_each_prefix(spark, vocabulary, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(600)]
    texts += [f"we{first}{second}x" for first, second in product(FRAGMENTS, repeat=2)]
    rows_by_id = collect_by_id(
        token_counts.prefix_token_counts(documents(spark, texts), vocabulary)
    )
    for doc_id, text in enumerate(texts):
        prefixes = [text[:end] for end in range(len(text) + 1)]
        assert rows_by_id[doc_id].prefix_tokens == list(
            map(len, reference_token_ids(library, prefixes))
        ), repr(text)


def test_precomputed_prefix_counts_support_truncation_lookups(spark, vocabulary):
    prefix_counts_df = token_counts.prefix_token_counts(
        documents(spark, [" international trade", None]), vocabulary
    )
    prefix_counts_col = F.col("prefix_tokens")
    result_df = prefix_counts_df.orderBy("doc_id").select(
        token_counts.max_prefix_length(prefix_counts_col, F.lit(1)),
        token_counts.count_tokens_in_prefix(
            prefix_counts_col, F.lit(len(" internati"))
        ),
        token_counts.count_tokens_in_prefix(prefix_counts_col, F.lit(999)),
    )
    assert list(map(tuple, result_df.collect())) == [
        (len(" international"), 2, 2),
        (0, 0, 0),
    ]


def test_decode_inverts_encode_and_accepts_arbitrary_ids(spark, vocabulary, library):
    docs_df = documents(
        spark,
        [(1, "Grüße <|endoftext|>🙂"), (1, "Grüße <|endoftext|>🙂"), (None, None)],
    )
    encoded_df = bpe.encode(
        docs_df.withColumn("token_ids", F.lit("old")),
        vocabulary,
        ["doc_id", "token_ids"],
    )
    assert encoded_df.columns == ["doc_id", "token_ids"]
    assert values(encoded_df, bpe.decode("token_ids", vocabulary)) == [
        "",
        *["Grüße <|endoftext|>🙂"] * 2,
    ]

    id_sequences = [random.Random(seed).choices(range(300), k=20) for seed in range(50)]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [64, None, -1, 99_999]]],
        "ids array<int>",
    )
    assert values(ids_df, bpe.decode("ids", vocabulary)) == sorted(
        [*map(library.decode, id_sequences), "", "a"]
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encodings_and_counts_match_tiktoken(spark, corpus_texts, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        name, pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [
        *(text or "" for text in corpus_texts.values()),
        *map("".join, product(FRAGMENTS, repeat=2)),
    ]
    expected = list(map(encoding.encode_ordinary, texts))
    vocabulary = Vocabulary.load(path)
    assert bpe.encode_texts(pa.array(texts), vocabulary).to_pylist() == expected
    rows_by_id = collect_by_id(
        token_counts.check_token_budget(documents(spark, texts), vocabulary, limit=10)
    )
    assert [rows_by_id[doc_id].n_tokens for doc_id in range(len(texts))] == list(
        map(len, expected)
    )


def test_rejects_ranks_not_derivable_from_merges():
    with pytest.raises(ValueError, match="lower rank"):
        Vocabulary(
            {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}, None, {}
        )


def test_rejects_unsupported_tokenizers(tmp_path):
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.load(tokenizer_dir / "word_bpe_49k.json")
    spec = json.loads((tokenizer_dir / DEFAULT_FILE).read_bytes())
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="earlier merges"):
        Vocabulary.load(tmp_path / "reversed.json")
