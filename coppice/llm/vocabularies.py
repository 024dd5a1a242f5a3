"""Locate pretrained tokenizer files and encode batches of texts with them.

Each file is read once on the driver and serialized with the tasks, so executors do not need a local copy.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from coppice.llm.batches import to_binary_array, get_byte_buffers, lengths_to_offsets
from coppice.llm.words import WordCache, split_words

# Storage format of token ids in binary columns.
ID_TYPE = "<u4"
ID_BYTES = 4

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  two\tWords,\n\n3 (more) \r\v\f 's \u0301e ends. "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def get_text_piece_ids(processor: SentencePieceProcessor) -> dict[str, int]:
    """Map a SentencePiece model's literal text pieces to their ids, replacing space markers with plain spaces."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = (
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    )
    return {
        processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
        for piece_id in ids
    }


@dataclass(frozen=True, eq=False)
class DocumentEncoder:
    """Encodes full texts, matching the ``tokenizers`` library without special tokens, and appends ``end_id`` to each."""

    definition: str
    end_id: int
    ends_word: np.ndarray

    @classmethod
    def from_file(cls, path: str, end_id: int) -> DocumentEncoder:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(definition)
        vocab = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        ends_word = np.zeros(max(end_id, *vocab.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return cls(definition, end_id, ends_word)

    @property
    def n_ids(self) -> int:
        return len(self.ends_word)

    def start(
        self, id_type: str = ID_TYPE
    ) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """Create a per-task function that encodes non-null texts into flat token ids and per-text offsets.

        A tokenizer that ignores whitespace and case encodes words independently, so its results are cached per word.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_words = partial(_encode_words, tokenizer, self.ends_word)
        word_cache = (
            WordCache(encode_words, id_type)
            if _supports_word_level_encoding(tokenizer)
            else None
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if word_cache:
                ids, offsets = word_cache.expand(split_words(_normalize_texts(texts)))
            else:
                ids, lengths = _encode_texts(tokenizer, texts.to_pylist())
                ids = ids.astype(id_type)
                offsets = lengths_to_offsets(lengths)
            return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )

        return encode


def _supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens)])
    words = _normalize_texts(pa.array([probe]))[0].as_py().split()
    return np.array_equal(
        _encode_texts(tokenizer, [probe])[0], _encode_texts(tokenizer, words)[0]
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z after a space unless a combining mark may follow, and split trailing periods and commas from letters."""
    data, offsets = get_byte_buffers(texts)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    next_bytes = np.roll(data, -1)
    lowercased = np.where(
        is_letter & (np.roll(data, 1) == ord(" ")) & (next_bytes < 0x80),
        data | 0x20,
        data,
    )
    split_points = (
        np.flatnonzero(
            is_letter & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
        )
        + 1
    )
    return to_binary_array(
        np.insert(lowercased, split_points, ord(" ")),
        offsets + split_points.searchsorted(offsets),
    ).view(pa.string())


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )


def _encode_words(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words. Alphabetic ones are joined in batches, which halves the runtime, then split on end-of-word tokens."""
    is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
    alpha_ids, _ = _encode_texts(
        tokenizer,
        list(map(" ".join, batched(compress(words, is_alpha), _WORDS_PER_CALL))),
    )
    word_ends = np.flatnonzero(ends_word[alpha_ids])
    if len(word_ends) != is_alpha.sum():
        return _encode_texts(tokenizer, words)
    other_ids, other_lengths = _encode_texts(
        tokenizer, list(compress(words, ~is_alpha))
    )
    lengths = np.empty(len(words), np.int64)
    ids = np.empty(len(alpha_ids) + len(other_ids), np.uint32)
    lengths[is_alpha], lengths[~is_alpha] = (
        np.diff(word_ends, prepend=-1),
        other_lengths,
    )
    ids[is_alpha.repeat(lengths)], ids[~is_alpha.repeat(lengths)] = alpha_ids, other_ids
    return ids, lengths
