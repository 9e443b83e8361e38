"""Byte-level BPE vocabulary that computes the last token of each prefix incrementally from shorter prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of all tokens that are suffixes of a prefix,
exactly one is therefore compatible with the last token before it, so merges never need to be replayed.
"""

import base64
import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import regex

DEFAULT_FILE = "byte_bpe_50k.json"
# Limit the file size because the vocabulary is shipped to every task.
MAX_FILE_BYTES = 64 << 20
# The transition and token pair caches are cleared when their combined size exceeds this limit.
MAX_CACHE_ENTRIES = 500_000

# Byte-level pre-tokenization regex. Splits text into pieces that are encoded independently.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and digits added after Unicode 16, which the tokenizers library treats as symbols.
_NEWER_UNICODE_CHARS = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011df1\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U0003ffff]"
)
# Vocabulary files map these bytes to their own code points, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
_CODEPOINT_TO_BYTE = {256 + i: byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)}

Merge = tuple[bytes, bytes]


def _find_unsupported_features(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config.get("normalizer"),
        "a pre-tokenizer other than ByteLevel": pre_tokenizer.get("type")
        != "ByteLevel",
        "no splitting into pieces": pre_tokenizer.get("use_regex") is False,
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        "added tokens that hold or depend on white space": any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or regex.search(r"\s", token["content"])
            for token in config.get("added_tokens", ())
        ),
        **{option: model.get(option) for option in options},
    }
    return [feature for feature, enabled in checks.items() if enabled]


class Vocabulary:
    """A tokenizer's tokens and merges. ``spellings[id]`` holds a token's bytes and ``lengths[id]`` its byte length.

    If ``merges`` is None, token IDs are treated as ranks and merges are inferred in rank order.
    """

    def __init__(
        self,
        token_to_id: dict[bytes, int],
        merges: Iterable[Merge] | None,
        specials: dict[str, int],
    ):
        self.specials = specials
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        id_to_token |= {token_id: text.encode() for text, token_id in specials.items()}
        self.spellings = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self.lengths = list(map(len, self.spellings))
        self._pieces = regex.compile(PRETOKENIZE_PATTERN)
        self._specials = regex.compile(
            r"(\L<specials>)" if specials else "(?!)",
            specials=specials,
            ignore_unused=True,
        )

        # Only single bytes and tokens reachable through merges can appear in an encoding.
        self._buildable = {
            bytes([byte]): token_to_id[bytes([byte])] for byte in range(256)
        }
        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._origins = [(-1, -1, -1)] * len(self.spellings)
        for rank, (left, right) in enumerate(
            self._merges_by_rank(token_to_id) if merges is None else merges
        ):
            if (
                left not in self._buildable
                or right not in self._buildable
                or left + right in self._buildable
            ):
                raise ValueError(
                    "Each merge must make a new token out of tokens that earlier merges have made."
                )
            pair = token_to_id[left], token_to_id[right]
            if not self._stay_apart(*pair):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} can never take place."
                )
            self._merge_ranks[pair] = rank
            self._buildable[left + right] = token_to_id[left + right]
            self._origins[token_to_id[left + right]] = (rank, *pair)

        # The automaton state is the longest suffix of the input so far that is a prefix of some token.
        self._beginnings = sorted(
            {token[:end] for token in self._buildable for end in range(len(token) + 1)}
        )
        self._states = {prefix: state for state, prefix in enumerate(self._beginnings)}
        self._steps: dict[int, tuple[int, list[tuple[int, int]]]] = {}
        self._neighbours: dict[int, bool] = {}

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "Vocabulary":
        """Load a ``tokenizer.json`` file. Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.

        ``.tiktoken`` rank files are also supported. They define neither special tokens nor a pre-tokenizer, so
        they must have been trained with ``PRETOKENIZE_PATTERN``.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every task.")
        if path.suffix == ".tiktoken":
            entries = filter(None, map(bytes.split, path.read_bytes().splitlines()))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries},
                None,
                {},
            )
        config = json.loads(path.read_bytes())
        if features := _find_unsupported_features(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer: it has {', '.join(features)}."
            )

        def token_to_bytes(token: str) -> bytes:
            return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")

        specials = {
            token["content"]: token["id"] for token in config.get("added_tokens", ())
        }
        token_to_id = {
            token_to_bytes(text): token_id
            for text, token_id in config["model"]["vocab"].items()
            if text not in specials
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            token_to_id,
            ((token_to_bytes(left), token_to_bytes(right)) for left, right in merges),
            specials,
        )

    def split(self, text: str) -> list[str]:
        """Pre-tokenize a text into pieces. Each special token becomes a separate piece."""
        for special in self.specials:
            if special in text:
                parts = enumerate(self._specials.split(text))
                return [
                    piece
                    for i, part in parts
                    for piece in ([part] if i % 2 else self.split(part))
                ]
        if text.isascii() or not _NEWER_UNICODE_CHARS.search(text):
            return self._pieces.findall(text)
        return [
            text[slice(*match.span())]
            for match in self._pieces.finditer(_NEWER_UNICODE_CHARS.sub("?", text))
        ]

    def _merges_by_rank(self, ranks: dict[bytes, int]) -> Iterator[Merge]:
        """Infer each token's merge pair in rank order. The caller must register each merge before reading the next."""
        reachable = self._buildable
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
                if (
                    left in reachable
                    and right in reachable
                    and self._stay_apart(reachable[left], reachable[right])
                ):
                    yield left, right
                    break
            else:
                raise ValueError(f"No two tokens of lower rank merge into {token!r}.")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly that pair.

        Unwinds their merges in reverse rank order. The pair is invalid if, at any step, the subtokens on either
        side of the boundary have a merge that takes priority over the merge that consumed either of them.
        """
        rank_limit = len(self._origins)
        while self._merge_ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def _step(self, state: int, byte: int) -> tuple[int, list[tuple[int, int]]]:
        """Return the state after consuming ``byte`` and each ``(token_id, length)`` ending there, longest first."""
        context = self._beginnings[state] + bytes([byte])
        suffixes = [context[start:] for start in range(len(context))]
        candidates = [
            (self._buildable[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._buildable
        ]
        return (
            next(self._states[suffix] for suffix in suffixes if suffix in self._states),
            candidates,
        )

    def walk(self, branches: Iterable[tuple[int, bytes]]) -> Iterator[list[int]]:
        """Traverse a trie depth-first. Each branch gives the depth to backtrack to and the bytes to append.

        After each branch, yields a list where element i is the last token in the encoding of the path's first
        i bytes. Each node is computed once, however many words share it. The list is reused between yields.
        """
        transition_cache = self._steps
        pair_cache = self._neighbours
        vocab_size = len(self.spellings)
        states, last_tokens = [0], [-1]
        for depth, new_bytes in branches:
            if len(transition_cache) + len(pair_cache) > MAX_CACHE_ENTRIES:
                transition_cache.clear()
                pair_cache.clear()
            del states[depth + 1 :], last_tokens[depth + 1 :]
            state = states[depth]
            for byte in new_bytes:
                if (
                    transition := transition_cache.get(
                        transition_key := state << 8 | byte
                    )
                ) is None:
                    transition = transition_cache[transition_key] = self._step(
                        state, byte
                    )
                state, candidates = transition
                for token_id, length in candidates:
                    if (prev_token_id := last_tokens[-length]) < 0:
                        break
                    if (
                        is_valid_pair := pair_cache.get(
                            pair_key := prev_token_id * vocab_size + token_id
                        )
                    ) is None:
                        is_valid_pair = pair_cache[pair_key] = self._stay_apart(
                            prev_token_id, token_id
                        )
                    if is_valid_pair:
                        break
                states.append(state)
                last_tokens.append(token_id)
            yield last_tokens
