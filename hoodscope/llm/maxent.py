"""Hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov, 2011).

A word is predicted by a hierarchical softmax, with one ``WIDTH``-way decision per tree node on its path. The first two
decisions, the class and the class member, select one of ``OUTCOMES``. If several words share that outcome, the next
decision selects a frequency band, and the remaining ones select the word within the band. Each context feature is
hashed together with the node to one row of the weight table, so a decision only reads a few rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from hoodscope.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix, concat_ranges

WIDTH = 32
OUTCOMES = WIDTH * WIDTH

_BATCH_SIZE = 2048
_MAX_LOGIT = 40
_PRIOR_VISITS = 64
_ONES = np.ones(WIDTH, np.float32)

# Subtree depth of each frequency band. Frequent words have short paths, and the last band can hold 2^55 words.
_BAND_DEPTHS = np.array([0] * 12 + [1] * 10 + [2] * 4 + [3, 3, 4, 5, 7, 11])
_BAND_BOUNDS = lengths_to_offsets(WIDTH**_BAND_DEPTHS)
_FIRST_BAND_NODE = 1 + WIDTH


class FeatureTemplate(NamedTuple):
    """A context feature definition: the lookback distances of its tokens, and whether it uses word or outcome IDs."""

    distances: tuple[int, ...]
    by_word: bool = False


# Word bigram, outcome bigram (shared by rare words), word trigram and word skip-bigram.
FEATURE_TEMPLATES = (
    FeatureTemplate((1,), by_word=True),
    FeatureTemplate((1,)),
    FeatureTemplate((1, 2), by_word=True),
    FeatureTemplate((2,), by_word=True),
)


@dataclass(frozen=True)
class TokenSequences:
    """Concatenated texts, with each token's word ID, outcome and zero-based position within its text."""

    words: np.ndarray
    outcomes: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class DecisionBatch:
    """A sparse batch of decisions, each with a token index, node bias, target and one weight row per template."""

    tokens: np.ndarray
    bias: np.ndarray
    choices: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class WordTree:
    """Hierarchical softmax tree over word IDs ordered by outcome, then by descending unigram mass.

    Outcome i covers the word IDs in ``[bounds[i], bounds[i + 1])``. Masses are run-length encoded: each word in
    ``[runs[j], runs[j + 1])`` has mass ``masses[j]``, so subtree masses can be computed without the full vocabulary.
    """

    bounds: np.ndarray
    runs: np.ndarray
    masses: np.ndarray

    def sequences(self, words: np.ndarray, positions: np.ndarray) -> TokenSequences:
        return TokenSequences(
            words, np.searchsorted(self.bounds, words, "right") - 1, positions
        )

    def masses_of(self, words: np.ndarray) -> np.ndarray:
        return self.masses[np.searchsorted(self.runs, words, "right") - 1]

    def paths(
        self, sequences: TokenSequences
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the (token, node, choice) decisions for each tree stage, the node hashes and the node biases."""
        tokens, (classes, members) = np.arange(len(sequences.words)), np.divmod(
            sequences.outcomes, WIDTH
        )
        band_tokens = np.flatnonzero((np.diff(self.bounds) > 1)[sequences.outcomes])
        outcomes = sequences.outcomes[band_tokens]
        ranks = sequences.words[band_tokens] - self.bounds[outcomes]
        bands = np.searchsorted(_BAND_BOUNDS, ranks, "right") - 1

        # Within a band, choices are the base-WIDTH digits of the word's offset. Nodes are keyed by (first word, height).
        depths = _BAND_DEPTHS[bands]
        subtree_tokens = np.repeat(band_tokens, depths)
        heights = concat_ranges(0, depths)
        offsets = np.repeat(ranks - _BAND_BOUNDS[bands], depths) & (
            WIDTH ** (heights + 1) - 1
        )
        node_keys, nodes = np.unique(
            (sequences.words[subtree_tokens] - offsets) * WIDTH + heights,
            return_inverse=True,
        )
        starts, node_heights = np.divmod(node_keys[:, None], WIDTH)
        stops = self.bounds[np.searchsorted(self.bounds, starts, "right")]
        subtree_bias = self._bias(
            np.minimum(starts + WIDTH**node_heights * np.arange(WIDTH + 1), stops)
        )

        n_upper_nodes = len(self._upper_bias)
        stages = [
            np.stack([tokens, np.zeros_like(classes), classes]),
            np.stack([tokens, 1 + classes, members]),
            np.stack([band_tokens, _FIRST_BAND_NODE + outcomes, bands]),
            np.stack(
                [subtree_tokens, n_upper_nodes + nodes, offsets // WIDTH**heights]
            ),
        ]
        return (
            stages,
            mix(np.concatenate([np.arange(n_upper_nodes), n_upper_nodes + node_keys])),
            np.vstack([self._upper_bias, subtree_bias]),
        )

    @cached_property
    def _upper_bias(self) -> np.ndarray:
        """Biases of the nodes that select the class, the class member and the frequency band."""
        member_bounds = self.bounds[
            WIDTH * np.arange(WIDTH)[:, None] + np.arange(WIDTH + 1)
        ]
        band_bounds = np.minimum(
            self.bounds[:-1, None] + _BAND_BOUNDS, self.bounds[1:, None]
        )
        return self._bias(np.vstack([self.bounds[::WIDTH], member_bounds, band_bounds]))

    @cached_property
    def _mass_before_runs(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(np.diff(self.runs) * self.masses)])

    def _bias(self, child_bounds: np.ndarray) -> np.ndarray:
        """Return each node's log prior over the word ranges in ``child_bounds``, with -inf for empty ranges."""
        cumulative_mass = np.interp(child_bounds, self.runs, self._mass_before_runs)
        priors = (
            np.diff(cumulative_mass)
            / np.maximum(cumulative_mass[:, -1:] - cumulative_mass[:, :1], 1e-9)
        ).astype(np.float32)
        with np.errstate(divide="ignore"):
            return np.log(priors, out=priors)


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model with unigram priors from ``tree`` and a hashed ``weights`` table of 2^k rows."""

    templates: Sequence[FeatureTemplate]
    tree: WordTree
    weights: np.ndarray

    @classmethod
    def from_tree(
        cls, tree: WordTree, templates: Sequence[FeatureTemplate], table_bits: int
    ) -> "MaxEnt":
        """Create a zero-weight model, which predicts each word in proportion to its mass regardless of context."""
        return cls(templates, tree, np.zeros((1 << table_bits, WIDTH), np.float32))

    @classmethod
    def from_unigrams(
        cls, masses: np.ndarray, templates: Sequence[FeatureTemplate], table_bits: int
    ) -> "MaxEnt":
        """Create a zero-weight model from unigram masses, with one word per outcome."""
        bounds = np.arange(OUTCOMES + 1)
        return cls.from_tree(WordTree(bounds, bounds, masses), templates, table_bits)

    def log10_probabilities(self, sequences: TokenSequences) -> np.ndarray:
        """Return the log10 probability of each word given the preceding tokens in its text."""
        batch_log_probs = []
        for batch in self._batches(sequences):
            exp_logits = self._odds(batch)
            target_probs = exp_logits[np.arange(len(exp_logits)), batch.choices] / (
                exp_logits @ _ONES
            )
            batch_log_probs.append(
                np.bincount(batch.tokens, np.log10(target_probs, dtype=np.float64))
            )
        return np.concatenate(batch_log_probs)

    def learn(
        self, sequences: TokenSequences, visit_counts: np.ndarray, learning_rate: float
    ) -> None:
        """Run stochastic gradient ascent on the log likelihood, updating the weights and ``visit_counts`` in place.

        The gradient is the observed choice minus the model's expectation. The expectation is estimated from a single
        sample, which is unbiased and updates only two weights per row. A row's step size decays with the square root
        of its visit count, and is capped so that repeated updates within one batch cannot overshoot.
        """
        rng = np.random.default_rng(int(sequences.outcomes.sum()))
        for batch in self._batches(sequences):
            cumulative = self._odds(batch).T.copy()
            for choice in range(1, WIDTH):
                cumulative[choice] += cumulative[choice - 1]
            sampled = (
                cumulative < rng.random(len(batch.choices), np.float32) * cumulative[-1]
            ).sum(axis=0, dtype=np.uint8)
            old_counts = visit_counts[batch.rows]
            np.add.at(visit_counts, batch.rows.ravel(), 1.0)
            new_counts = visit_counts[batch.rows]
            step_sizes = (
                np.minimum(
                    learning_rate / np.sqrt(new_counts + _PRIOR_VISITS),
                    2 / (new_counts - old_counts),
                )
                .astype(np.float32)
                .ravel()
            )
            np.add.at(
                self.weights.reshape(-1),
                (batch.rows * WIDTH + batch.choices).ravel(),
                step_sizes,
            )
            np.subtract.at(
                self.weights.reshape(-1),
                (batch.rows * WIDTH + sampled).ravel(),
                step_sizes,
            )

    def _odds(self, batch: DecisionBatch) -> np.ndarray:
        """Return the unnormalized probability of every choice."""
        logits = batch.bias.copy()
        for rows in batch.rows:
            logits += self.weights.take(rows, axis=0)
        return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)

    def _batches(self, sequences: TokenSequences) -> Iterator[DecisionBatch]:
        """Yield all decisions for each batch of consecutive tokens, ordered by tree stage."""
        outcomes = sequences.outcomes
        features = np.empty((len(self.templates), len(outcomes)), np.int64)
        for i, template in enumerate(self.templates):
            features[i], history = i + 1, (
                sequences.words if template.by_word else outcomes
            )
            for distance in template.distances:
                context_ids = np.where(
                    sequences.positions >= distance, np.roll(history, distance), -1
                )
                features[i] = mix(features[i] * GOLDEN_RATIO_64 + context_ids)
        stages, node_hashes, bias = self.tree.paths(sequences)
        for start in range(0, len(outcomes), _BATCH_SIZE):
            stage_slices = [
                stage[
                    :, slice(*np.searchsorted(stage[0], [start, start + _BATCH_SIZE]))
                ]
                for stage in stages
            ]
            tokens, nodes, choices = np.hstack(stage_slices)
            rows = (features.take(tokens, axis=1) + node_hashes[nodes]) & (
                len(self.weights) - 1
            )
            yield DecisionBatch(tokens - start, bias.take(nodes, axis=0), choices, rows)
