"""Segmentation lattices that represent every way to split words into the pieces of a subword vocabulary."""

from __future__ import annotations

import numpy as np
from sentencepiece import SentencePieceProcessor

from paylens.llm.words import TextBuffer

# Piece 0 is the end-of-text token. It is empty, so it never appears in a word's lattice.
END = 0


class Vocabulary:
    """Subword pieces as UTF-8 bytes, with normalised probabilities. A leading space marks the start of a word.

    Every single byte is a piece, so any word can be segmented. Bytes missing from the input get the minimum weight.
    """

    def __init__(self, weights: dict[bytes, float], end_probability: float = 0.001):
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        self.pieces = [b"", *weights]
        normalized_weights = np.array(list(weights.values())) / sum(weights.values())
        self.probabilities = np.concatenate(
            [[end_probability], (1 - end_probability) * normalized_weights]
        )

        # Build a trie rooted at node 0. The transition from ``node`` on ``byte`` has the key 256 * node + byte.
        transitions, node_to_piece = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            node_to_piece[node] = piece_id
        self.step_keys, self.step_targets = np.array(
            sorted(transitions.items())
        ).T.copy()
        self.node_pieces = np.zeros(len(transitions) + 1, np.int32)
        self.node_pieces[list(node_to_piece)] = list(node_to_piece.values())


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a vocabulary from the pieces and scores of a SentencePiece model.

    A unigram model's scores are log probabilities. A BPE model stores ranks instead, which are converted to weights
    using Zipf's law. Pieces that span whitespace are excluded because they cannot occur within a word.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
    pieces = (
        model.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in piece_ids
    )
    return Vocabulary(
        {
            piece: weight
            for piece, weight in zip(pieces, weights.tolist())
            if b" " not in piece[1:]
        }
    )


class Lattice:
    """Lattices for a batch of words. Each word has a node before its leading space and after every byte."""

    def __init__(self, vocabulary: Vocabulary, words: TextBuffer):
        sizes = np.diff(words.bounds) + 1
        data = np.insert(words.data, words.bounds[:-1], ord(" "))
        self._firsts = np.cumsum(sizes + 1) - sizes - 1
        self._lasts = self._firsts + sizes
        self._nodes = len(data) + len(sizes)

        word_ids = np.repeat(np.arange(len(sizes)), sizes)
        remaining_bytes = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(data))
        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            keys = 256 * nodes + data[starts + length]
            transition_ids = np.minimum(
                np.searchsorted(vocabulary.step_keys, keys),
                len(vocabulary.step_keys) - 1,
            )
            has_transition = vocabulary.step_keys[transition_ids] == keys
            length = length + 1
            starts = starts[has_transition]
            nodes = vocabulary.step_targets[transition_ids[has_transition]]
            piece_ids = vocabulary.node_pieces[nodes]
            match_starts = starts[piece_ids != END]
            sources = match_starts + word_ids[match_starts]
            edges.append(
                (
                    sources,
                    sources + length,
                    piece_ids[piece_ids != END],
                    word_ids[match_starts],
                )
            )
            starts, nodes = (
                starts[remaining_bytes[starts] > length],
                nodes[remaining_bytes[starts] > length],
            )
        self._sources, self._targets, self._pieces, self._words = map(
            np.concatenate, zip(*edges)
        )

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, marginalised over all its segmentations."""
        return self._sweep(
            log_probabilities, self._sources, self._targets, self._firsts
        )[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighting segmentations by posterior probability."""
        forward = self._sweep(
            log_probabilities, self._sources, self._targets, self._firsts
        )
        backward = self._sweep(
            log_probabilities, self._targets, self._sources, self._lasts
        )
        edge_log_probs = (
            forward[self._sources]
            + log_probabilities[self._pieces]
            + backward[self._targets]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._lasts][self._words])
            * word_counts[self._words]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _sweep(
        self,
        log_probabilities: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        start_nodes: np.ndarray,
    ) -> np.ndarray:
        """Run a forward or backward pass, advancing one byte per step with a log-sum-exp over incoming edges."""
        distances = np.abs(targets - start_nodes[self._words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        log_totals = np.full(self._nodes, -np.inf)
        exp_sums = np.zeros(self._nodes)
        log_totals[start_nodes] = 0.0
        for edges in np.split(order, np.flatnonzero(np.diff(distances[order])) + 1):
            nodes = targets[edges]
            terms = log_totals[sources[edges]] + log_probabilities[self._pieces[edges]]
            np.maximum.at(log_totals, nodes, terms)
            max_terms = log_totals[nodes]
            np.add.at(exp_sums, nodes, np.exp(terms - max_terms))
            log_totals[nodes] = max_terms + np.log(exp_sums[nodes])
        return log_totals
