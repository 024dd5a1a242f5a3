"""Dictionary-encode the words in a batch of texts so that each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.batches import lengths_to_offsets, ranges


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on runs of ASCII whitespace and dictionary-encode the words. Texts must not be null."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    token_offsets = token_lists.offsets.to_numpy()
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = token_offsets - np.searchsorted(np.flatnonzero(~is_word), token_offsets)
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, offsets)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, with equal values sharing a code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


class WordCache:
    """Memory-bounded cache for the numeric results of an expensive per-word function.

    ``compute`` takes a list of words and returns a flat array of their values and the number of values per word.
    A full cache evicts the newest half of its entries, because frequent words tend to be seen first.
    """

    _ENTRY_BYTES = 130

    def __init__(
        self,
        compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        dtype: str,
        max_bytes: int = 80 * 2**20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._entries: dict[str, int] = {}
        self._values = np.empty(0, dtype)
        self._offsets = np.zeros(1, np.int64)

    def expand(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of all words concatenated in order, and each text's offsets into that array."""
        self._make_room()
        entry_ids = self._entries_of(
            words.distinct.to_numpy(zero_copy_only=False).tolist()
        )
        starts = self._offsets[entry_ids]
        lengths = (self._offsets[entry_ids + 1] - starts)[words.codes]
        return (
            self._values[ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _entries_of(self, distinct_words: list[str]) -> np.ndarray:
        entry_ids = np.fromiter(
            map(self._entries.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        miss_indices = np.flatnonzero(entry_ids < 0)
        if len(miss_indices):
            new_words = [distinct_words[i] for i in miss_indices.tolist()]
            values, lengths = self._compute(new_words)
            entry_ids[miss_indices] = len(self._entries) + np.arange(len(new_words))
            self._entries.update(zip(new_words, entry_ids[miss_indices].tolist()))
            self._offsets = np.concatenate(
                [self._offsets[:-1], len(self._values) + lengths_to_offsets(lengths)]
            )
            self._values = np.concatenate(
                [self._values, values.astype(self._values.dtype)]
            )
        return entry_ids

    def _make_room(self) -> None:
        """Evict entries until the cache fits its limit, assuming a long word uses as much memory as its values."""
        while (
            self._ENTRY_BYTES * len(self._entries) + 2 * self._values.nbytes
            > self._max_bytes
        ):
            n_retained = len(self._entries) // 2
            self._entries = dict(islice(self._entries.items(), n_retained))
            self._offsets = self._offsets[: n_retained + 1]
            self._values = self._values[: self._offsets[-1]]
