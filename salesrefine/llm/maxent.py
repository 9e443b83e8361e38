"""A hashed maximum-entropy language model with a class-factored softmax. Runs inside tasks.

Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models" (ASRU 2011), and Goodman,
"Classes for Fast Maximum Entropy Training" (ICASSP 2001).

Every possible word belongs to a class, which is a stretch of the alphabet that starts at a frequent word. Classes
are nested eight to a parent, so a word's probability is a product of small softmaxes, one for each level, and of its
share of its class. Each context feature and parent hash to one row of eight weights. With all weights zero the
model is the unigram model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesrefine.llm.words import (
    BASE,
    OTHER_BASE,
    TokenizedTexts,
    hash_strings,
    lengths_to_offsets,
    mix64,
    texts_to_buffers,
)

# The token that ends every text. No word is empty.
END_TOKEN = ""
BRANCHING_FACTOR = 8
# Small enough for a batch's weights to stay in the processor's cache.
BATCH_TOKENS = 2048


@dataclass(frozen=True)
class MaxentConfig:
    """The size and features of a model. It has ``8 ** levels`` classes and ``2 ** table_bits`` rows of weights.

    A feature is given by how far back its tokens lie: (1,) is a bigram, (1, 2) a trigram and (2,) skips a
    word. ``word_features`` look at the words there, and ``class_features`` at their classes.
    """

    levels: int = 3
    table_bits: int = 19
    word_features: Sequence[Sequence[int]] = ((1, 2),)
    class_features: Sequence[Sequence[int]] = ((1,), (2,))
    learning_rate: float = 0.5


class Tokens:
    """The lower-cased words of some texts, each text followed by ``END``. Token i is ``distinct[codes[i]]``."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(pc.ascii_lower(texts))
        distinct, codes = words.distinct()
        self.distinct = pa.concat_arrays(
            [distinct, pa.array([END_TOKEN], distinct.type)]
        )
        self.codes = np.insert(codes, words.offsets[1:], len(distinct))
        self.counts = words.counts + 1
        self.offsets = lengths_to_offsets(self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of one value per token."""
        return np.add.reduceat(values, self.offsets[:-1])


def prefix_sort_keys(words: pa.Array) -> np.ndarray:
    """The first eight bytes of each word, as a number that sorts like them."""
    data, offsets = texts_to_buffers(words)
    heads = np.lib.stride_tricks.sliding_window_view(
        np.append(data, np.zeros(8, np.uint8)), 8
    )[offsets[:-1]]
    return (
        (heads * (np.arange(8) < np.diff(offsets)[:, None]))
        .view(">u8")
        .ravel()
        .astype(np.uint64)
    )


def compute_class_boundaries(frequent_first: pa.Array, n_classes: int) -> np.ndarray:
    """The keys at which classes start: ``END`` has a class to itself, and the most frequent words open the others."""
    keys = np.concatenate(
        [np.array([0, 1], np.uint64), prefix_sort_keys(frequent_first)]
    )
    return np.sort(keys[np.sort(np.unique(keys, return_index=True)[1])[:n_classes]])


def assign_word_classes(words: pa.Array, starts: np.ndarray) -> np.ndarray:
    """The class of each word, whether it has been seen or not."""
    return np.searchsorted(starts, prefix_sort_keys(words), "right") - 1


class Maxent:
    """The weights, with the classes that start at ``starts`` and have the smoothed token counts ``masses``."""

    def __init__(self, shape: MaxentConfig, starts: np.ndarray, masses: np.ndarray):
        self.shape = shape
        self.starts = starts
        self.masses = masses
        self.weights = np.zeros((1 << shape.table_bits, BRANCHING_FACTOR), np.float32)
        # How often each row has been updated, which slows its further updates.
        self.uses = np.zeros(len(self.weights))

        leaves = np.pad(masses, (0, BRANCHING_FACTOR**shape.levels - len(masses)))
        children = np.vstack(
            [
                leaves.reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1).sum(
                    axis=2
                )
                for level in range(shape.levels)
            ]
        )
        self._priors = (
            children / np.maximum(children.sum(axis=1, keepdims=True), 1)
        ).astype(np.float32)
        level = np.arange(shape.levels)[:, None]
        every = np.arange(len(masses))
        self._parents = (BRANCHING_FACTOR**level - 1) // (
            BRANCHING_FACTOR - 1
        ) + every // BRANCHING_FACTOR ** (shape.levels - level)
        self._choices = (
            every // BRANCHING_FACTOR ** (shape.levels - 1 - level) % BRANCHING_FACTOR
        )

    def _contexts(self, tokens: Tokens, classes: np.ndarray) -> np.ndarray:
        """A hash for each feature and token. Before the start of a text there is a padding token."""
        positions = np.arange(len(classes)) - np.repeat(
            tokens.offsets[:-1], tokens.counts
        )
        words = hash_strings(tokens.distinct)[tokens.codes]
        kinds = classes.astype(np.uint64) + np.uint64(1)
        features = [(words, back) for back in self.shape.word_features]
        features += [(kinds, back) for back in self.shape.class_features]
        contexts = np.empty((len(features), len(classes)), np.uint64)
        for number, (values, distances) in enumerate(features):
            contexts[number] = number + 1
            for distance in distances:
                earlier = np.roll(values, distance) * (positions >= distance)
                contexts[number] = mix64(contexts[number] * np.uint64(BASE) + earlier)
        return contexts

    def _predict(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """For each level and token: the weight rows by feature, the choices' odds, their sum, and the true choice.

        The true choices are given as positions in the flattened odds.
        """
        parents = self._parents.take(classes, axis=1)
        mixed = (
            contexts[:, None, :] + parents.view(np.uint64) * np.uint64(OTHER_BASE)
        ) * np.uint64(BASE)
        rows = (
            (mixed >> np.uint64(64 - self.shape.table_bits))
            .view(np.int64)
            .reshape(len(contexts), -1)
        )
        odds = self.weights.take(rows[0], axis=0)
        for own_rows in rows[1:]:
            odds += self.weights.take(own_rows, axis=0)
        np.exp(odds.clip(-30, 30, out=odds), out=odds)
        odds *= self._priors.take(parents.ravel(), axis=0)
        truths = (
            np.arange(0, odds.size, BRANCHING_FACTOR)
            + self._choices.take(classes, axis=1).ravel()
        )
        return rows, odds, np.einsum("ij->i", odds), truths

    def _batches(
        self, tokens: Tokens, interleaved: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        classes = assign_word_classes(tokens.distinct, self.starts)[tokens.codes]
        contexts = self._contexts(tokens, classes)
        count = -(-len(classes) // BATCH_TOKENS)
        for at in range(count):
            part = (
                slice(at, None, count)
                if interleaved
                else slice(at * BATCH_TOKENS, (at + 1) * BATCH_TOKENS)
            )
            yield contexts[:, part], classes[part]

    def learn(self, tokens: Tokens) -> None:
        """Take gradient steps on the log likelihood of the tokens, in batches that mix all the texts.

        A row's step shrinks with its past uses, and with its uses in the batch so that they cannot overshoot.
        """
        # Scattering is paid by the element, so two weights at a time are added as one complex number.
        pairs = self.weights.view(np.complex64).T
        # An array that has been pickled needs its plain type back, or np.add.at takes a far slower path.
        uses = self.uses.view(np.float64)
        for contexts, classes in self._batches(tokens, interleaved=True):
            rows, odds, totals, truths = self._predict(contexts, classes)
            odds.ravel()[truths] -= totals
            gradient = odds.view(np.complex64).T.copy() * (1 / totals)
            before = uses.take(rows)
            np.add.at(uses, rows.ravel(), 1.0)
            after = uses.take(rows)
            damping = np.sqrt(after.astype(np.float32)) / self.shape.learning_rate + (
                after - before
            ).astype(np.float32)
            steps = (-1 / damping).astype(np.complex64)
            for pair, slopes in zip(pairs, gradient):
                np.add.at(pair, rows.ravel(), (steps * slopes).ravel())

    def log10_per_count(self, tokens: Tokens) -> np.ndarray:
        """For each token, the log of its probability divided by its smoothed count, which the caller has to supply."""
        logs = []
        for contexts, classes in self._batches(tokens, interleaved=False):
            _, odds, totals, truths = self._predict(contexts, classes)
            of_class = (
                (odds.take(truths) / totals)
                .reshape(-1, len(classes))
                .prod(axis=0, dtype=np.float64)
            )
            logs.append(np.log10(of_class / self.masses.take(classes)))
        return np.concatenate(logs)
