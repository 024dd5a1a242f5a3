"""Per-text statistics for a batch: character class counts, duplicate lines and repeated n-grams."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.batches import (
    get_byte_buffers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from coppice.llm.words import EncodedWords, factorize

# Character classes. A digit following another digit has its own class, so a multi-digit number can be counted once.
(
    SPACE,
    SYMBOL,
    PLAIN_LOWER,
    UPPER,
    OTHER_LETTER,
    PUNCTUATION,
    OTHER,
    DIGIT,
    FURTHER_DIGIT,
) = CHARACTER_CLASSES = range(9)

# Characters that are frequent in markup and spam, and rare in prose.
SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 3


def character_class(char: str) -> int:
    """Classify a single character, ignoring its context."""
    if char in " \t\n\v\f\r":
        return SPACE
    if char in SYMBOLS:
        return SYMBOL
    if "a" <= char <= "z":
        return PLAIN_LOWER
    category = unicodedata.category(char)
    if category == "Lu":
        return UPPER
    return {"L": OTHER_LETTER, "M": OTHER_LETTER, "N": DIGIT, "P": PUNCTUATION}.get(
        category[0], OTHER
    )


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each character class, returning one row per text."""
    code_points = np.frombuffer(
        get_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    classes = np.bincount(code_points)
    lengths = pc.utf8_length(texts).to_numpy()
    distinct_code_points = np.flatnonzero(classes)
    classes[distinct_code_points] = [
        character_class(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    classes = classes[code_points]
    follows_digit = np.concatenate([[False], classes == DIGIT])
    follows_digit[lengths_to_offsets(lengths)] = False
    classes[follows_digit[:-1] & (classes == DIGIT)] = FURTHER_DIGIT
    return histograms(classes, lengths, len(CHARACTER_CLASSES))


def histograms(bins: np.ndarray, lengths: np.ndarray, n_bins: int) -> np.ndarray:
    """Split ``bins`` into consecutive segments of the given lengths and return one row of bin counts per segment."""
    flat_indices = np.repeat(np.arange(len(lengths)) * n_bins, lengths) + bins
    return np.bincount(flat_indices, minlength=len(lengths) * n_bins).reshape(
        -1, n_bins
    )


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = offsets_to_segment_ids(line_lists.offsets.to_numpy())
    is_duplicate = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    is_duplicate[
        np.unique(factorize(lines) * len(texts) + text_indices, return_index=True)[1]
    ] = False
    return np.bincount(text_indices[is_duplicate], minlength=len(texts))


def count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Count the words in each text covered by an n-gram of ``PHRASE_WORDS`` words that repeats within that text."""
    text_indices = offsets_to_segment_ids(words.offsets)
    starts = np.flatnonzero(
        text_indices[: 1 - PHRASE_WORDS] == text_indices[PHRASE_WORDS - 1 :]
    )
    ngram_ids = text_indices[starts]
    for step in range(PHRASE_WORDS):
        if (int(ngram_ids.max(initial=0)) + 1) * len(words.distinct) >= 2**63:
            ngram_ids = factorize(ngram_ids)
        ngram_ids = ngram_ids * len(words.distinct) + words.codes[starts + step]
    ngram_ids = factorize(ngram_ids)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(text_indices), bool)
    is_covered[repeated_starts[:, None] + np.arange(PHRASE_WORDS)] = True
    return sum_segments(is_covered, words.offsets)
