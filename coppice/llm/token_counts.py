"""Compute exact token counts for every prefix of a text under a SentencePiece BPE model, using dynamic programming.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding of its own text.
So only one of the pieces ending at a position can follow the last piece of the preceding prefix, and the count at
that position is that prefix's count plus one. A single pass builds a table that answers any truncation or token
budget query without re-encoding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    get,
    least,
    lit,
    nullif,
    reverse,
    size,
    transform,
)
from sentencepiece import SentencePieceProcessor

from coppice.llm.batches import (
    to_binary_array,
    get_byte_buffers,
    iter_chunks,
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
)
from coppice.llm.documents import sanitized_text, with_struct_fields
from coppice.llm.vocabularies import SPACE_MARKER, get_text_piece_ids
from coppice.llm.words import WordCache, EncodedWords

_SEPARATOR = "\0"
_PAIR_CACHE_SIZE = 2**18
_PROBE_TEXT = " Counting  tokens:\tﬁne, Ａ \U0001f9ee\n12 "


def count_tokens(
    docs: DataFrame,
    model_path: str,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars``, the length of the longest prefix within each token budget.

    If ``keep_table`` is set, also add the counts of all prefixes as ``prefix_tokens``, for ``tokens_in_prefix`` and
    ``longest_prefix_within``. Prefixes are measured in code points. BOS and EOS tokens are not counted.

    Every row is counted independently and in full, including long texts, duplicates and rows without an id. Null
    or empty text has 0 tokens. Existing output columns are overwritten and other columns are preserved. Empty
    input returns no rows.
    """
    if min(budgets, default=0) < 0:
        raise ValueError("a budget cannot be negative")
    model = Path(model_path).read_bytes()
    PrefixCounter(model).check_against_library()

    @arrow_udf(
        "n_tokens long, fitting_chars array<long>"
        + ", prefix_tokens array<int>" * keep_table
    )
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or PrefixCounter(model)
            tables = (
                counter.tables(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})], "text")
            )
            yield pa.concat_arrays(
                [
                    _build_result_struct(counts, offsets, budgets, keep_table)
                    for counts, offsets in tables
                ]
            )

    return with_struct_fields(docs, count_tokens_udf(sanitized_text()))


def tokens_in_prefix(n_chars: Column) -> Column:
    """Look up the token count of the first ``n_chars`` code points in ``prefix_tokens``, clamped to the text length."""
    return get("prefix_tokens", least(n_chars, size("prefix_tokens") - 1).cast("int"))


def longest_prefix_within(budget: Column) -> Column:
    """Look up the longest prefix length within ``budget`` in ``prefix_tokens``. A shorter one may have more tokens."""
    within_budget = transform(
        reverse("prefix_tokens"), lambda n_tokens: n_tokens <= budget
    )
    return size("prefix_tokens") - nullif(array_position(within_budget, True), lit(0))


class PrefixCounter:
    """Builds prefix token count tables within a task. Pieces never cross words, so results are cached per word."""

    def __init__(self, model: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model)
        self._scores = {
            piece: self._library.get_score(piece_id)
            for piece, piece_id in get_text_piece_ids(self._library).items()
        }
        self._merged_pieces = ahocorasick.Automaton()
        for piece in self._scores:
            if len(piece) > 1:
                self._merged_pieces.add_word(piece, piece)
        self._merged_pieces.make_automaton()
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: self._merge(left + right) == [left, right]
        )
        self._steps = WordCache(self._count_steps, "i1")

    def check_against_library(self) -> None:
        """Raise ValueError unless the model is BPE with byte fallback, no normalization and no cross-word pieces."""
        expected = [
            len(self._library.encode(_PROBE_TEXT[:end]))
            for end in range(len(_PROBE_TEXT) + 1)
        ]
        has_cross_word_pieces = any(
            " " in piece.lstrip(" ") or _SEPARATOR in piece
            for piece in self._merged_pieces
        )
        if (
            has_cross_word_pieces
            or self.tables(pa.array([_PROBE_TEXT]))[0].tolist() != expected
        ):
            raise ValueError(
                "prefix counts need a BPE model with byte fallback, no normalization and word pieces"
            )

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts for all prefixes, including the empty one, and per-text offsets. Texts must be non-null."""
        normalized_texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        data, offsets = get_byte_buffers(
            pc.binary_replace_slice(normalized_texts, 0, 0, " ")
        )
        is_space = data == ord(" ")
        is_word_start = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        encoded = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        words = EncodedWords(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            word_offsets.searchsorted(offsets),
        )
        deltas, offsets = self._steps.expand(words)
        totals = lengths_to_offsets(deltas)
        counts = (
            totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        # The model prepends a space to every non-empty text. That space's table entry is reused for the empty prefix.
        counts[offsets[:-1]] = 0
        return counts, offsets

    def _count_steps(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the change in prefix token count at each character of each word, and the word lengths."""
        text = _SEPARATOR.join(["", *words])
        last_pieces = list(text)
        resolved_end = -1
        can_follow = self._can_follow
        for end, piece in self._merged_pieces.iter(text):
            if end != resolved_end and can_follow(last_pieces[end - len(piece)], piece):
                last_pieces[end], resolved_end = piece, end
        counts, vocab = [0], self._scores
        for piece in islice(last_pieces, 1, None):
            counts.append(
                counts[-len(piece)] + (1 if piece in vocab else len(piece.encode()))
            )
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return (
            np.delete(np.diff(counts, prepend=0), lengths_to_offsets(lengths + 1)[:-1]),
            lengths,
        )

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, taking the highest-scoring adjacent pair first, leftmost on ties."""
        pieces = list(text)
        while True:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(pieces)
            ]
            best_score = max(scores, default=-math.inf)
            if best_score == -math.inf:
                return pieces
            pos = scores.index(best_score)
            pieces[pos : pos + 2] = [pieces[pos] + pieces[pos + 1]]


def _build_result_struct(
    counts: np.ndarray, offsets: np.ndarray, budgets: Sequence[int], keep_table: bool
) -> pa.StructArray:
    fitting_chars = np.empty((len(offsets) - 1, len(budgets)), np.int64)
    for i, budget in enumerate(budgets):
        fitting_indices = np.flatnonzero(counts <= budget)
        fitting_chars[:, i] = (
            fitting_indices[fitting_indices.searchsorted(offsets[1:]) - 1]
            - offsets[:-1]
        )
    fields = {
        "n_tokens": counts[offsets[1:] - 1].astype(np.int64),
        "fitting_chars": matrix_to_list_array(fitting_chars),
    }
    if keep_table:
        fields["prefix_tokens"] = to_list_array(counts, offsets)
    return pa.record_batch(fields).to_struct_array()
