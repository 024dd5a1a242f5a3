"""Vectorized lattices that sum over all subword segmentations of a batch of words in log space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from coppice.llm.batches import (
    get_byte_buffers,
    chunk_bounds,
    offsets_to_segment_ids,
    run_offsets,
)
from coppice.llm.vocabularies import get_text_piece_ids

# A lattice uses a few hundred bytes of memory per input byte.
_LATTICE_BYTES = 2**17


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored as a trie over UTF-8 bytes, with their natural log-probabilities.

    ``steps[i]`` is the transition into node ``i + 1``, encoded as ``256 * parent + byte``. ``piece_at[i]`` is the id
    of the piece ending at that node, or -1 if there is none. Every single byte is a piece, so any word can be
    segmented. ``joins[a, b]`` is true if any piece contains byte ``a`` immediately followed by byte ``b``.
    """

    pieces: list[bytes]
    steps: np.ndarray
    piece_at: np.ndarray
    joins: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def from_model(cls, path: str) -> Vocabulary:
        """Load the pieces and scores of a SentencePiece model.

        Unigram model scores are log-probabilities. BPE model scores are integers that only rank the pieces by
        frequency, so they are converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        piece_ids = get_text_piece_ids(processor)
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in piece_ids.values()]
        )
        if np.array_equal(scores, np.round(scores)):
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        return cls.from_scores(dict(zip(piece_ids, scores.tolist())))

    @classmethod
    def from_scores(cls, scores: dict[str, float]) -> Vocabulary:
        """Build a vocabulary from the log-weights of its pieces.

        Pieces with a space after the first character are dropped. Missing single bytes get the minimum weight.
        """
        valid_scores = {
            piece.encode(): score
            for piece, score in scores.items()
            if " " not in piece[1:]
        }
        weights = (
            dict.fromkeys(
                (bytes([byte]) for byte in range(256)), min(valid_scores.values())
            )
            | valid_scores
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(weights)}
        prefixes = {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        transitions = [
            nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix
        ]
        piece_at = [piece_ids.get(prefix, -1) for prefix in nodes if prefix]
        has_bigram = np.zeros((256, 256), bool)
        for pair in {pair for piece in weights for pair in pairwise(piece)}:
            has_bigram[pair] = True
        log_weights = np.array(list(weights.values()))
        log_probs = log_weights - np.logaddexp.reduce(log_weights)
        return cls(
            list(weights),
            np.array(transitions),
            np.array(piece_at),
            has_bigram,
            log_probs,
        )

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the marginal log-likelihood of each space-prefixed word over all its segmentations."""
        totals = np.zeros(len(words))
        for lattice, word_indices in self._lattices(words):
            np.add.at(totals, word_indices, lattice.forward()[lattice.last_nodes])
        return totals

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighting the words by ``counts``."""
        piece_counts = np.zeros(len(self.pieces))
        for lattice, word_indices in self._lattices(words):
            piece_counts += np.bincount(
                lattice.pieces,
                lattice.edge_shares() * counts[word_indices][lattice.stretches],
                len(piece_counts),
            )
        return piece_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[_Lattice, np.ndarray]]:
        """Split words into independent byte spans and yield lattices over them, with each span's word index.

        Every segmentation has a boundary between two bytes that are not adjacent in any piece, so the spans on either
        side are independent. Scripts written without spaces, where a word can be a whole paragraph, are therefore
        no more expensive than others.
        """
        for start_word, stop_word in chunk_bounds(
            pc.binary_length(words).to_numpy() + 1, _LATTICE_BYTES
        ):
            data, offsets = get_byte_buffers(
                pc.binary_replace_slice(words[start_word:stop_word], 0, 0, " ")
            )
            bounds = np.flatnonzero(
                np.concatenate([[True], ~self.joins[data[:-1], data[1:]], [True]])
            )
            for start, stop in chunk_bounds(np.diff(bounds), _LATTICE_BYTES):
                lattice = _Lattice(
                    self,
                    data[bounds[start] : bounds[stop]],
                    bounds[start : stop + 1] - bounds[start],
                )
                yield lattice, start_word + offsets.searchsorted(
                    bounds[start:stop], "right"
                ) - 1


class _Lattice:
    """A segmentation lattice with a node at every byte boundary of each span and an edge for every piece match."""

    def __init__(
        self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
    ) -> None:
        starts, ends, self.pieces = _find_piece_matches(vocabulary, data)
        self.stretches = offsets_to_segment_ids(offsets)[starts]
        self.last_nodes = offsets[1:] + np.arange(len(offsets) - 1)
        self._weights = vocabulary.log_probs[self.pieces]
        self._sources, self._targets = starts + self.stretches, ends + self.stretches
        self._first_nodes = offsets[self.stretches] + self.stretches

    def forward(self) -> np.ndarray:
        """Return each node's forward log-probability, marginalized over all paths from the start of its span."""
        return self._sum_paths(
            self._sources, self._targets, self._targets - self._first_nodes
        )

    def edge_shares(self) -> np.ndarray:
        """Return each edge's posterior probability within its span, using the forward-backward algorithm."""
        forward = self.forward()
        backward = self._sum_paths(
            self._targets, self._sources, self._first_nodes - self._sources
        )
        log_joint = forward[self._sources] + self._weights + backward[self._targets]
        return np.exp(log_joint - forward[self.last_nodes][self.stretches])

    def _sum_paths(
        self, sources: np.ndarray, targets: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Sum the path probabilities into each node in log space, one depth at a time across all spans."""
        totals = np.zeros(self.last_nodes[-1] + 1)
        order = np.argsort(depths * len(totals) + targets)
        sources = sources[order]
        weights = self._weights[order]
        edge_bounds = run_offsets(targets[order])
        first_edges = order[edge_bounds[:-1]]
        nodes = targets[first_edges]
        for start, stop in pairwise(run_offsets(depths[first_edges]).tolist()):
            low, high = edge_bounds[start], edge_bounds[stop]
            path_log_probs = totals[sources[low:high]] + weights[low:high]
            totals[nodes[start:stop]] = np.logaddexp.reduceat(
                path_log_probs, edge_bounds[start:stop] - low
            )
        return totals


def _find_piece_matches(vocabulary: Vocabulary, data: np.ndarray) -> list[np.ndarray]:
    """Return the start, end and piece id of every match, traversing the trie from all positions at once."""
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    matches = []
    data, length = np.append(data, ord(" ")), 0
    while len(starts):
        transitions = nodes * 256 + data[starts + length]
        idx = np.minimum(
            vocabulary.steps.searchsorted(transitions), len(vocabulary.steps) - 1
        )
        exists = vocabulary.steps[idx] == transitions
        starts = starts[exists]
        nodes = idx[exists] + 1
        piece_ids = vocabulary.piece_at[idx[exists]]
        length = length + 1
        matches.append(
            (
                starts[piece_ids >= 0],
                starts[piece_ids >= 0] + length,
                piece_ids[piece_ids >= 0],
            )
        )
    return [np.concatenate(parts) for parts in zip(*matches)]
