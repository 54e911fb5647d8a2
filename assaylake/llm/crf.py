"""A linear-chain conditional random field (Lafferty et al., 2001) over a window of token attributes.

Sequences are stored in one flat array and addressed by start offset and length. Training and
decoding are vectorised across sequences: each time step processes one token from every sequence.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from assaylake.llm import ragged

WINDOW_OFFSETS = (-2, -1, 0, 1, 2)
# Number of padding tokens between sequences, so that a feature window never overlaps the next sequence.
PADDING = 2
_LEARNING_RATE = 0.6
# Score bonus large enough to force the best path through a given state.
_CONSTRAINT_WEIGHT = 1e6


class TokenSequences(NamedTuple):
    """A batch of sequences of token type IDs (``kinds``), with the attribute IDs of each type (``attributes``)."""

    attributes: np.ndarray
    kinds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def steps(self) -> Iterator[np.ndarray]:
        """Yield the token positions for each time step, ordered by descending sequence length."""
        order = np.argsort(-self.lengths, kind="stable")
        starts = self.starts[order]
        neg_lengths = -self.lengths[order]
        for step, count in enumerate(
            np.searchsorted(neg_lengths, -np.arange(self.lengths.max(initial=0)))
        ):
            yield starts[:count] + step


class LinearChainCRF(NamedTuple):
    """CRF parameters: ``weights`` indexed by window position, attribute and state, and state ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, sequences: TokenSequences) -> np.ndarray:
        """Compute the emission score for each token and state."""
        kind_scores = self.weights[:, sequences.attributes].sum(axis=2)
        return sum(
            scores.take(np.roll(sequences.kinds, -offset), axis=0)
            for scores, offset in zip(kind_scores, WINDOW_OFFSETS)
        )

    def decode(self, sequences: TokenSequences, block: int = 512) -> np.ndarray:
        """Return each token's state on the Viterbi path of its sequence. Padding gets state 0.

        Decoding a long sequence directly would take one iteration per token. Instead, it is split into
        blocks, the optimal states at the block boundaries are fixed, and the blocks are decoded as a batch.
        """
        sequence_ids, block_indices = ragged.element_indices(
            -(-sequences.lengths // block)
        )
        lengths = np.minimum(
            sequences.lengths[sequence_ids] - block_indices * block, block
        )
        blocks = sequences._replace(
            starts=sequences.starts[sequence_ids] + block_indices * block,
            lengths=lengths,
        )
        emissions = self.emissions(sequences)
        if (is_split := sequences.lengths[sequence_ids] > block).any():
            split_blocks = blocks._replace(
                starts=blocks.starts[is_split], lengths=blocks.lengths[is_split]
            )
            is_first = block_indices[is_split] == 0
            boundaries = split_blocks.starts[~is_first]
            states = _decode_boundary_states(
                self._crossings(split_blocks, is_first, emissions), is_first
            )[~is_first]
            emissions[boundaries - 1, states] += _CONSTRAINT_WEIGHT
            emissions[boundaries] += self.transitions[states]
        return self._best_paths(blocks, emissions)

    def _crossings(
        self, blocks: TokenSequences, is_first: np.ndarray, emissions: np.ndarray
    ) -> np.ndarray:
        """For each block, compute the best path score from every preceding state to every final state.

        The first block of a sequence, marked by ``is_first``, has no incoming transition.
        """
        order = np.argsort(-blocks.lengths, kind="stable")
        steps = blocks.steps()
        scores = (
            self.transitions[:, :, None] * ~is_first[order] + emissions[next(steps)].T
        )
        for positions in steps:
            candidate_scores = (
                scores[:, :, None, : len(positions)] + self.transitions[:, :, None]
            )
            best_scores = candidate_scores.max(axis=1) + emissions[positions].T
            scores[:, :, : len(positions)] = best_scores - best_scores[0, 0]
        return scores.transpose(2, 0, 1)[np.argsort(order)]

    def _best_paths(
        self, sequences: TokenSequences, emissions: np.ndarray
    ) -> np.ndarray:
        trellis = []
        for positions in sequences.steps():
            best_scores = np.ascontiguousarray(emissions.take(positions, axis=0).T)
            if trellis:
                best_scores += (
                    trellis[-1][1][:, None, : len(positions)]
                    + self.transitions[:, :, None]
                ).max(axis=0)
                best_scores -= best_scores[0].copy()
            trellis.append((positions, best_scores))
        states = np.zeros(len(emissions), np.int64)
        next_states = np.zeros(0, np.int64)
        for positions, best_scores in reversed(trellis):
            best_scores[:, : len(next_states)] += self.transitions[:, next_states]
            states[positions] = next_states = best_scores.argmax(axis=0)
        return states

    def expectations(self, sequences: TokenSequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state marginals and expected transition counts with the forward-backward algorithm."""
        emissions = self.emissions(sequences)
        steps = list(sequences.steps())
        transition_potentials = np.exp(self.transitions)
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        forward = np.zeros_like(potentials)
        backward = np.ones_like(potentials)
        scales = np.ones(len(potentials))
        for step, positions in enumerate(steps):
            unnormalised = potentials[positions] * (
                forward[positions - 1] @ transition_potentials if step else 1.0
            )
            scales[positions] = unnormalised.sum(axis=1)
            forward[positions] = unnormalised / scales[positions, None]
        transition_counts = np.zeros_like(transition_potentials)
        for positions in reversed(steps[1:]):
            weighted_backward = (
                potentials[positions] * backward[positions] / scales[positions, None]
            )
            backward[positions - 1] = weighted_backward @ transition_potentials.T
            transition_counts += (
                forward[positions - 1].T @ weighted_backward * transition_potentials
            )
        return forward * backward, transition_counts


def _decode_boundary_states(
    block_scores: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Return the best path's state just before each block, using Viterbi with one step per block."""
    best_scores, trellis = 0.0, []
    for score_matrix, starts_sequence in zip(block_scores, is_first):
        scores = (
            score_matrix
            if starts_sequence
            else score_matrix + (best_scores - best_scores[0])[:, None]
        )
        best_scores = scores.max(axis=0)
        trellis.append((best_scores, scores.argmax(axis=0)))
    states = np.zeros(len(is_first), np.int64)
    is_last = np.append(is_first[1:], True)
    for block_index in reversed(range(len(is_first))):
        best_scores, backpointers = trellis[block_index]
        states[block_index] = backpointers[
            best_scores.argmax() if is_last[block_index] else states[block_index + 1]
        ]
    return states


def train(
    sequences: TokenSequences,
    labels: np.ndarray,
    num_states: int,
    num_attributes: int,
    l2_penalty: float = 0.1,
    epochs: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``labels``, using AdaGrad from zero weights."""
    model = LinearChainCRF(
        np.zeros((len(WINDOW_OFFSETS), num_attributes, num_states)),
        np.zeros((num_states, num_states)),
    )
    observed_states = np.zeros((len(labels), num_states))
    observed_transitions = np.zeros((num_states, num_states))
    for step, positions in enumerate(sequences.steps()):
        observed_states[positions, labels[positions]] = 1.0
        if step:
            np.add.at(
                observed_transitions, (labels[positions - 1], labels[positions]), 1.0
            )
    has_attribute = np.zeros((num_attributes, len(sequences.attributes)))
    has_attribute[sequences.attributes.T, np.arange(len(sequences.attributes))] = 1.0
    window_kinds = [np.roll(sequences.kinds, -offset) for offset in WINDOW_OFFSETS]
    squared_grad_sums = [np.full_like(params, 1e-8) for params in model]
    for _ in range(epochs):
        expected_states, expected_transitions = model.expectations(sequences)
        residuals = (observed_states - expected_states).T
        kind_residuals = np.array(
            [
                [
                    np.bincount(kinds, row, len(sequences.attributes))
                    for row in residuals
                ]
                for kinds in window_kinds
            ]
        )
        gradients = (
            has_attribute @ kind_residuals.transpose(0, 2, 1),
            observed_transitions - expected_transitions,
        )
        for params, gradient, squared_grad_sum in zip(
            model, gradients, squared_grad_sums
        ):
            gradient = gradient - l2_penalty * params
            squared_grad_sum += gradient**2
            params += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return LinearChainCRF(*(params.astype(np.float32) for params in model))
