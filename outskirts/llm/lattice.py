"""A unigram model over a fixed subword vocabulary, and its word segmentation lattices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

_WORD_START = "▁"
_BYTES_PER_BATCH = 2**17


@dataclass
class Vocabulary:
    """A subword vocabulary stored as a byte trie. A leading space marks the start of a word.

    Node n is reached from ``parents[n]`` by the byte ``labels[n]``, and ``prior[n]`` is the probability of the piece
    that ends there, or 0 if none does. The root, node 0, represents the end-of-text token.
    """

    parents: np.ndarray
    labels: np.ndarray
    prior: np.ndarray

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Vocabulary:
        """Load pieces and scores from a SentencePiece model, keeping those that can occur within a lowercase word.

        Unigram model scores are log-probabilities. BPE model scores are only ranks, so they are converted to
        probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        scored_pieces = zip(
            (
                piece.replace(_WORD_START, " ").encode()
                for piece in model.id_to_piece(ids)
            ),
            scores,
        )
        log_scores = {
            piece: score
            for piece, score in scored_pieces
            if piece == piece.lower() and b" " not in piece[1:]
        }
        return cls.from_scores(log_scores)

    @classmethod
    def from_scores(cls, log_scores: dict[bytes, float]) -> Vocabulary:
        """Build the trie, adding missing single bytes with the lowest score so that any word can be segmented."""
        min_score = min(log_scores.values(), default=0.0)
        children: dict[tuple[int, int], int] = {}
        scores = {0: min_score}
        for piece, score in (
            {bytes([byte]): min_score for byte in range(256)} | log_scores
        ).items():
            node = 0
            for byte in piece:
                node = children.setdefault((node, byte), len(children) + 1)
            scores[node] = score
        prior = np.zeros(len(children) + 1)
        prior[list(scores)] = np.exp(list(scores.values()))
        parents, labels = np.array([(0, 0), *children], np.int32).T
        return cls(parents, labels, prior / prior.sum())

    @cached_property
    def moves(self) -> np.ndarray:
        """Flat transition table: entry ``256 * n + b`` is the child of node n for byte b, or 0 if there is none."""
        transitions = np.zeros(
            256 * len(self.prior), np.min_scalar_type(len(self.prior))
        )
        transitions[256 * self.parents[1:].astype(np.int64) + self.labels[1:]] = (
            np.arange(1, len(self.prior))
        )
        return transitions

    def lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        """Batch a column of words by byte size, and yield the row slice and lattice for each batch."""
        batch_ids = np.cumsum(pc.binary_length(words).to_numpy()) // _BYTES_PER_BATCH
        starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(words)]):
            yield slice(start, stop), Lattice(words[start:stop].to_pylist(), self)


class Lattice:
    """Segmentation lattice for a batch of words, concatenated into one byte string.

    Each piece occurrence is an edge between two byte positions. Edges are grouped by their end offset within the
    word, so the forward and backward passes are vectorised across all words.
    """

    def __init__(self, words: list[bytes], vocabulary: Vocabulary):
        # Each word is followed by a padding byte, which serves as its final lattice position.
        text = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8)
        padded_lengths = np.fromiter(map(len, words), np.int64) + 2
        self.lasts = np.cumsum(padded_lengths) - 1
        self.firsts = self.lasts - padded_lengths + 1
        self.n_positions = len(text)
        is_in_word = np.ones(len(text), bool)
        is_in_word[self.lasts] = False

        edges = []
        starts = ends = np.flatnonzero(is_in_word)
        nodes = np.zeros(len(starts), np.int64)
        while len(starts):
            nodes = vocabulary.moves[256 * nodes + text[ends]].astype(np.int64)
            ends = ends + 1
            matches = np.flatnonzero((nodes > 0) & (vocabulary.prior[nodes] > 0))
            edges.append((starts[matches], ends[matches], nodes[matches]))
            active = np.flatnonzero((nodes > 0) & is_in_word[ends])
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]

        starts, ends, pieces = map(np.concatenate, zip(*edges))
        depths = (np.arange(len(text)) - self.firsts.repeat(padded_lengths)).astype(
            np.min_scalar_type(padded_lengths.max())
        )[ends]
        order = np.argsort(depths, kind="stable")
        self.starts = starts[order]
        self.ends = ends[order]
        self.pieces = pieces[order]
        self.cuts = np.cumsum(np.bincount(depths)).tolist()

    def log_probabilities(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's log-probability, marginalised over all segmentations."""
        return self._forward(log_weights[self.pieces])[self.lasts]

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        edge_weights = log_weights[self.pieces]
        forward = self._forward(edge_weights)
        backward = np.full(self.n_positions, -np.inf)
        backward[self.lasts] = np.log(word_counts) - forward[self.lasts]
        for step in map(slice, self.cuts[-2::-1], self.cuts[::-1]):
            np.logaddexp.at(
                backward,
                self.starts[step],
                backward[self.ends[step]] + edge_weights[step],
            )
        return np.bincount(
            self.pieces,
            np.exp(forward[self.starts] + edge_weights + backward[self.ends]),
            len(log_weights),
        )

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        forward = np.full(self.n_positions, -np.inf)
        forward[self.firsts] = 0
        for step in map(slice, self.cuts, self.cuts[1:]):
            np.logaddexp.at(
                forward,
                self.ends[step],
                forward[self.starts[step]] + edge_weights[step],
            )
        return forward
