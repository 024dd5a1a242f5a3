"""Document quality filtering based on distribution divergence.

Each language has two reference distributions, fitted on the whole corpus: one over character classes, and one over
its most frequent words plus a bin for all other words. A document passes if both of its distributions are close to
those of any one language in Jensen-Shannon distance, so a wrong or missing language label is not penalized. Short
texts get looser thresholds to allow for sampling noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, expr, lit, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from coppice.llm import text_profile
from coppice.llm.batches import iter_chunks, offsets_to_segment_ids, ranges
from coppice.llm.documents import sanitized_text, with_struct_fields
from coppice.llm.text_profile import (
    FURTHER_DIGIT,
    SPACE,
    SYMBOL,
    count_character_classes,
    histograms,
)
from coppice.llm.words import EncodedWords, split_words
from coppice.plans.lineage import materialize

UNDETERMINED = "und"

_PUNCTUATION = ".,;:!?\"'()"
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, nearest_lang string, char_distance double, word_distance double"
)

# Each row counts a word's occurrences, all words (null word), or the texts with a given character class share.
_COUNTS_SCHEMA = pa.schema(
    {
        "lang": "string",
        "word": "string",
        "class_no": "int64",
        "share": "double",
        "n": "int64",
    }
)

# An exact median buffers every distinct value, so shares are quantized to multiples of 1 / _SHARE_STEPS.
_SHARE_STEPS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances range from 0 (identical distributions) to 1 (disjoint).

    The base rules reject texts with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of
    their words in repeated phrases. The character test applies to texts of at least ``min_tested_chars`` characters
    and tolerates ``stray_chars`` unusual ones, such as a single address or key. The word test applies to every text
    that passes the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    min_tested_chars: int = 100
    stray_chars: int = 40
    max_word_distance: float = 0.32

    def base_failed(self, n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def char_limit(self, n_chars: np.ndarray) -> np.ndarray:
        """Return the character distance threshold, with a tolerance for ``stray_chars``.

        A small fraction p of characters from a class absent from the reference adds about p / 2 bits of divergence.
        """
        limit = np.sqrt(
            self.max_char_distance**2 + self.stray_chars / (2 * np.maximum(n_chars, 1))
        )
        return np.where(n_chars < self.min_tested_chars, np.inf, limit)

    def word_limit(self, n_words: np.ndarray, n_common: int) -> np.ndarray:
        """Return the word distance threshold, with a tolerance for sampling noise.

        The tolerance is twice the expected divergence of ``n_words`` words sampled from the reference itself.
        """
        return np.sqrt(
            self.max_word_distance**2
            + n_common / (4 * math.log(2) * np.maximum(n_words, 1))
        )


@dataclass(frozen=True)
class LanguageReference:
    """Reference distributions for a language. The last ``word_shares`` entry covers words not in ``common_words``."""

    lang: str
    class_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules(), n_common: int = 32
) -> list[LanguageReference]:
    """Fit a reference for every language in the corpus, ordered by descending word count.

    Uses all documents that pass the base rules. Character class shares are medians across those documents, which
    makes them robust to any remaining low-quality text. A null language maps to ``und``. A language with no passing
    documents gets no reference, and its documents are scored against the other references.
    """
    texts = docs.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang"),
        sanitized_text(),
    )
    # The null-word row holds the language total, so it ranks first. Each class share gets its own window partition.
    frequency_window = Window.partitionBy("lang", "class_no", "share").orderBy(
        desc("n"), "word"
    )
    ranked_counts = materialize(
        texts.mapInArrow(
            partial(_compute_reference_counts, rules), from_arrow_schema(_COUNTS_SCHEMA)
        )
        .groupBy("lang", "word", "class_no", "share")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") <= n_common + 1)
    )
    class_shares = (
        ranked_counts.where("class_no is not null")
        .groupBy("lang", "class_no")
        .agg(expr("percentile(share, 0.5, n) as share"))
        .groupBy("lang")
        .agg(
            expr(
                "sort_array(collect_list(struct(class_no, share))).share as class_shares"
            )
        )
    )
    word_counts = (
        ranked_counts.where("class_no is null")
        .groupBy("lang")
        .agg(
            expr("sort_array(collect_list(struct(rank, word, n))) as counts"),
            F.max("n").alias("n_words"),
        )
    )
    references = []
    for row in (
        class_shares.join(word_counts, "lang")
        .orderBy(desc("n_words"), "lang")
        .collect()
    ):
        top_words = row.counts[1:]
        counts = [
            *(entry.n for entry in top_words),
            row.n_words - sum(entry.n for entry in top_words),
        ]
        shares = [count / row.n_words for count in counts]
        references.append(
            LanguageReference(
                row.lang, row.class_shares, [entry.word for entry in top_words], shares
            )
        )
    return references


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and a pass/fail flag to each document, without a shuffle.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. ``kept`` is
    false if ``base_failed`` is true, or if ``char_distance`` or ``word_distance`` to ``nearest_lang`` exceeds its
    threshold. Those last three columns are null if the document fails the base rules or there are no references.

    Every row is scored independently and without truncation, including duplicates and rows with a null id. Null or
    empty text has no words and fails. Ties between languages go to the earlier reference. Existing columns with
    these names are overwritten, all others are preserved, and empty input returns no rows.
    """

    @arrow_udf(_VERDICT_SCHEMA)
    def assess(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [_assess_texts(chunk["text"], references, rules) for chunk in chunks]
        )

    return with_struct_fields(docs, assess(sanitized_text()))


def jensen_shannon(counts: np.ndarray, reference: Sequence[float]) -> np.ndarray:
    """Return each row's Jensen-Shannon distance from ``reference`` (the square root of the divergence in bits)."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    expected = np.asarray(reference) / (sum(reference) or 1)
    return np.sqrt(
        np.maximum(
            _entropy((observed + expected) / 2)
            - (_entropy(observed) + _entropy(expected)) / 2,
            0,
        )
    )


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _normalize_words(words: EncodedWords) -> pa.Array:
    return pc.ascii_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)


def _compute_reference_counts(
    rules: QualityRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = split_words(chunk["text"])
        langs = chunk["lang"].dictionary_encode()
        passed = ~rules.base_failed(
            np.diff(words.offsets), text_profile.count_repeated_words(words)
        )
        lang_codes = langs.indices.to_numpy().astype(np.int64)
        for counts in (
            _count_class_shares(chunk["text"], lang_codes, passed),
            *_count_words_by_language(words, lang_codes, passed),
        ):
            null_cols = {
                field.name: pa.nulls(len(counts["n"]), field.type)
                for field in _COUNTS_SCHEMA
            }
            yield pa.record_batch(
                null_cols | counts | {"lang": langs.dictionary.take(counts["lang"])},
                _COUNTS_SCHEMA,
            )


def _count_class_shares(
    texts: pa.Array, lang_codes: np.ndarray, passed: np.ndarray
) -> dict:
    counts = count_character_classes(texts)[:, :FURTHER_DIGIT]
    doc_mask = passed & counts.any(axis=1)
    totals = counts[doc_mask].sum(axis=1, keepdims=True)
    quantized = (2 * _SHARE_STEPS * counts[doc_mask] + totals) // (2 * totals)
    return {
        "lang": lang_codes[doc_mask].repeat(FURTHER_DIGIT),
        "class_no": np.tile(np.arange(FURTHER_DIGIT), len(quantized)),
        "share": quantized.ravel() / _SHARE_STEPS,
        "n": np.ones(quantized.size, np.int64),
    }


def _count_words_by_language(
    words: EncodedWords, lang_codes: np.ndarray, passed: np.ndarray
) -> Iterator[dict]:
    doc_idx = offsets_to_segment_ids(words.offsets)
    normalized = _normalize_words(words).dictionary_encode()
    word_mask = passed[doc_idx]
    word_langs = lang_codes[doc_idx[word_mask]]
    packed_keys, n = np.unique(
        word_langs << 32 | normalized.indices.to_numpy()[words.codes[word_mask]],
        return_counts=True,
    )
    yield {
        "lang": packed_keys >> 32,
        "word": normalized.dictionary.take(packed_keys & 0xFFFFFFFF),
        "n": n,
    }
    unique_langs, n = np.unique(word_langs, return_counts=True)
    yield {"lang": unique_langs, "n": n}


def _assess_texts(
    texts: pa.Array, references: Sequence[LanguageReference], rules: QualityRules
) -> pa.StructArray:
    words = split_words(texts)
    class_counts = count_character_classes(texts)
    n_words = np.diff(words.offsets)
    n_repeated = text_profile.count_repeated_words(words)
    failed = rules.base_failed(n_words, n_repeated)
    nearest, distances, distance_ratio = _find_nearest_references(
        words, class_counts[:, :FURTHER_DIGIT], ~failed, references, rules
    )
    unscored = nearest < 0
    langs = pa.array([reference.lang for reference in references], pa.string())
    fields = {
        "n_words": n_words,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, SPACE],
        "n_symbols": class_counts[:, SYMBOL],
        "n_dup_lines": text_profile.count_duplicate_lines(texts),
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "kept": ~failed & (unscored | (distance_ratio <= 1)),
        "nearest_lang": langs.take(pa.array(nearest, mask=unscored)),
        "char_distance": pa.array(distances[0], mask=unscored),
        "word_distance": pa.array(distances[1], mask=unscored),
    }
    return pa.record_batch(fields).to_struct_array()


def _find_nearest_references(
    words: EncodedWords,
    class_counts: np.ndarray,
    eligible: np.ndarray,
    references: Sequence[LanguageReference],
    rules: QualityRules,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's nearest reference index, both distances, and the larger distance-to-threshold ratio."""
    n_words = np.diff(words.offsets)
    normalized = _normalize_words(words)
    char_limit = rules.char_limit(class_counts.sum(axis=1))
    nearest = np.full(len(eligible), -1)
    distances = np.zeros((2, len(eligible)))
    best_ratio = np.full(len(eligible), np.inf)
    for ref_idx, reference in enumerate(references):
        char_dist = jensen_shannon(class_counts, reference.class_shares)
        candidates = np.flatnonzero(eligible & (char_dist / char_limit < best_ratio))
        n_common = len(reference.common_words)
        bins = (
            pc.index_in(normalized, pa.array(reference.common_words, normalized.type))
            .fill_null(n_common)
            .to_numpy()
        )
        word_codes = words.codes[ranges(words.offsets[candidates], n_words[candidates])]
        word_dist = jensen_shannon(
            histograms(bins[word_codes], n_words[candidates], n_common + 1),
            reference.word_shares,
        )
        ratio = np.maximum(
            (char_dist / char_limit)[candidates],
            word_dist / rules.word_limit(n_words[candidates], n_common),
        )
        is_closer = ratio < best_ratio[candidates]
        improved = candidates[is_closer]
        nearest[improved], best_ratio[improved], distances[:, improved] = (
            ref_idx,
            ratio[is_closer],
            (char_dist[improved], word_dist[is_closer]),
        )
    return nearest, distances, best_ratio
