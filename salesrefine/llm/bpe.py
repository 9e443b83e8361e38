"""Trie-based byte-level BPE encoding, and decoding. Neither requires a shuffle.

Each task builds a trie of the distinct pieces in a chunk of texts and traverses it depth first, reusing the last
token of each shared prefix. Pieces are encoded by backtracking along their paths, and texts are assembled by
array gathers.
"""

from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrefine.llm.documents import map_texts
from salesrefine.llm.pieces import TOKENIZING_CHUNK_BYTES, Parts
from salesrefine.llm.vocabulary import Vocabulary
from salesrefine.llm.words import to_list_array, lengths_to_offsets, texts_to_buffers


def _encode_pieces(pieces: Parts, vocabulary: Vocabulary) -> pa.ListArray:
    tokens = array("i")
    offsets = [0]
    token_lengths = vocabulary.lengths
    special_tokens = vocabulary.specials
    for piece, last_tokens in zip(
        pieces.distinct.to_numpy(zero_copy_only=False), vocabulary.walk(pieces.trie())
    ):
        if piece in special_tokens:
            tokens.append(special_tokens[piece])
        else:
            reversed_tokens, depth = [], len(last_tokens) - 1
            while depth:
                reversed_tokens.append(token := last_tokens[depth])
                depth -= token_lengths[token]
            tokens.fromlist(reversed_tokens[::-1])
        offsets.append(len(tokens))
    return to_list_array(np.asarray(tokens, np.int32), offsets)


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids for each text in an Arrow array, which must not contain nulls."""
    words = Parts.spaced_words(texts)
    pieces = Parts.of_lists(
        list(map(vocabulary.split, words.distinct.to_numpy(zero_copy_only=False)))
    )
    return words.assemble(pieces.assemble(_encode_pieces(pieces, vocabulary)))


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    return pa.array([*vocabulary.spellings, b""], pa.large_binary())


def _decode_token_ids(token_ids: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    tokens = token_ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(decode_table) - 1
    data, token_offsets = texts_to_buffers(
        decode_table.take(
            np.where((tokens < 0) | (tokens > unknown_id), unknown_id, tokens)
        )
    )
    text_offsets = token_offsets[
        lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    ].tolist()
    return pa.array(
        [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ],
        pa.string(),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full text and return ``passthrough_cols`` and ``token_ids``.

    No BOS or EOS token is added, but special tokens that appear literally in a text map to their ids. Null
    and empty texts produce an empty array.
    """
    schema = "token_ids array<int>"
    return map_texts(
        docs,
        lambda texts: [encode_texts(texts, vocabulary)],
        schema,
        passthrough_cols,
        TOKENIZING_CHUNK_BYTES,
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    decode_table = _build_decode_table(vocabulary)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return _decode_token_ids(batch, decode_table)

    return F.arrow_udf(decode_batch, "string")(token_ids)


def encode_and_decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Like ``encode``, but add the ``decoded`` text in the same pass so a lossless round trip can be verified."""
    decode_table = _build_decode_table(vocabulary)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        token_ids = encode_texts(texts, vocabulary)
        return [token_ids, _decode_token_ids(token_ids, decode_table)]

    return map_texts(
        docs,
        round_trip,
        "token_ids array<int>, decoded string",
        passthrough_cols,
        TOKENIZING_CHUNK_BYTES,
    )
