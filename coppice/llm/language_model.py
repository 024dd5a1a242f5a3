"""Score documents by their marginal probability under a subword unigram language model.

Each text is ASCII-lowercased, split into words and terminated with an end-of-sequence (EOS) token. The model samples
subword pieces independently from an existing vocabulary until it samples EOS, and a text's probability is the sum
over all its segmentations. The set of pieces is fixed. Piece probabilities are initialized from the vocabulary's
scores and fitted to the corpus word counts by expectation maximization (EM). A word unigram model with add-one
smoothing provides a baseline score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from coppice.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    to_list_array,
    offsets_to_segment_ids,
    sum_segments,
)
from coppice.llm.documents import sanitized_text
from coppice.llm.lattice import Vocabulary
from coppice.llm.words import split_words
from coppice.plans.balance import spread
from coppice.plans.lineage import materialize_as_parquet

# Size limit for the most frequent words, which are sent to every task so they never become skewed join keys.
COMMON_WORD_BYTES = 8 * 2**20

_ENTRY_BYTES = 20
_TEXT_CHUNK_BYTES = 4 * CHUNK_BYTES
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_words long, log_likelihood double, n_common long, common_mass double, "
    "rare array<struct<word: string, uses: long>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities and the training corpus word counts (columns ``word`` and ``n``).

    ``common_words`` holds a copy of the most frequent words' counts, plus each word's ``log_likelihood``.
    """

    vocabulary: Vocabulary
    log_end: float
    word_counts: DataFrame
    common_words: pa.Table
    n_documents: int
    n_tokens: int
    n_distinct: int


def train_language_model(
    docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2
) -> LanguageModel:
    """Count words across all rows, including duplicates, and fit the piece probabilities to those counts.

    The vocabulary's original scores act as a prior with a total weight of one pseudocount per piece, so no piece
    gets zero probability. Only the prior is used if ``rounds`` is 0 or the input is empty. A null or empty text
    contributes only an EOS token.
    """
    chunk_counts = spread(docs.select(sanitized_text())).mapInArrow(
        _count_words, "word string, n long"
    )
    word_counts = materialize_as_parquet(
        chunk_counts.groupBy("word").agg(F.sum("n").alias("n"))
    )
    n_documents = docs.count()
    frequency_buckets = word_counts.groupBy(length(F.bin("n"))).agg(
        F.min("n").alias("least"),
        count("*").alias("n_distinct"),
        F.sum("n").alias("n_tokens"),
        F.sum(octet_length("word") + _ENTRY_BYTES).alias("n_bytes"),
    )
    frequency_buckets = frequency_buckets.toArrow().sort_by([("least", "descending")])

    prior = np.exp(vocabulary.log_probs) * len(vocabulary.pieces)
    vocabulary, log_end = _normalize_probabilities(vocabulary, prior, 1)
    for _ in range(rounds):
        vocabulary, log_end = _normalize_probabilities(
            vocabulary,
            prior + _compute_expected_counts(word_counts, vocabulary),
            1 + n_documents,
        )

    cutoffs_within_budget = frequency_buckets["least"].to_numpy()[
        np.cumsum(frequency_buckets["n_bytes"].to_numpy()) <= COMMON_WORD_BYTES
    ]
    common = word_counts.filter(
        col("n") >= int(cutoffs_within_budget[-1])
        if len(cutoffs_within_budget)
        else lit(False)
    )
    return LanguageModel(
        vocabulary,
        log_end,
        word_counts,
        common.mapInArrow(
            partial(_score_words, vocabulary),
            "word string, n long, log_likelihood double",
        ).toArrow(),
        n_documents,
        n_tokens=sum(frequency_buckets["n_tokens"].to_pylist()) + n_documents,
        n_distinct=sum(frequency_buckets["n_distinct"].to_pylist()) + (n_documents > 0),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    Both scores are base-10 log probabilities of the whole text, without length normalization. A null or empty text
    is scored as a single EOS token. Duplicate rows and rows with a null ID are each scored, and identical texts get
    identical scores. Other columns are ignored, and an empty input returns no rows.
    """
    score_partition = partial(_score_texts, model.vocabulary, model.common_words)
    texts = spread(docs.select(col("doc_id").cast("long"), sanitized_text()))
    partial_scores = texts.mapInArrow(
        score_partition, _PARTIAL_SCORES_SCHEMA
    ).withColumn("row", monotonically_increasing_id())
    partial_scores = materialize_as_parquet(partial_scores)
    rare_word_scores = (
        partial_scores.select("row", inline("rare"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            F.sum("uses").alias("n_rare"),
            expr(
                "double(sum(cast(uses * log10(n + 1) as decimal(28, 14)))) as rare_mass"
            ),
        )
    )
    n_tokens = col("n_words") + 1
    log_count_sum = (
        col("common_mass") + zeroifnull("rare_mass") + math.log10(model.n_documents + 1)
    )
    return partial_scores.join(rare_word_scores, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_common") + zeroifnull("n_rare") + int(model.n_documents > 0)).alias(
            "n_known"
        ),
        (
            log_count_sum - n_tokens * math.log10(model.n_tokens + model.n_distinct + 1)
        ).alias("base_score"),
        ((col("log_likelihood") + model.log_end) / math.log(10)).alias("score"),
    )


def _normalize_probabilities(
    vocabulary: Vocabulary, uses: np.ndarray, n_end_tokens: int
) -> tuple[Vocabulary, float]:
    total = uses.sum() + n_end_tokens
    return replace(vocabulary, log_probs=np.log(uses / total)), math.log(
        n_end_tokens / total
    )


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(len(vocabulary.pieces))
        for batch in batches:
            expected_counts += vocabulary.expected_uses(
                batch["word"], batch["n"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts > 0],
            }
        )

    partition_counts = spread(word_counts).mapInArrow(
        accumulate_counts, "piece long, uses double"
    )
    totals = (
        partition_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(vocabulary.pieces)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        yield pa.record_batch({"word": words.distinct, "n": np.bincount(words.codes)})


def _score_words(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "log_likelihood", pa.array(vocabulary.log_likelihoods(batch["word"]))
        )


def _score_texts(
    vocabulary: Vocabulary, common: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial scores, along with the rare words whose corpus counts still need to be joined."""
    # Append a sentinel entry (index -1) for words missing from the common-word table.
    log_counts = np.append(np.log10(common["n"].to_numpy() + 1), 0)
    common_log_likelihoods = np.append(common["log_likelihood"].to_numpy(), 0)
    for chunk in iter_chunks(batches, "text", _TEXT_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        common_indices = (
            pc.index_in(words.distinct, common["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        word_log_likelihoods = common_log_likelihoods[common_indices]
        word_log_likelihoods[common_indices < 0] = vocabulary.log_likelihoods(
            words.distinct.filter(common_indices < 0)
        )
        is_rare = (common_indices < 0)[words.codes]
        doc_word_keys, counts = np.unique(
            offsets_to_segment_ids(words.offsets)[is_rare] << 32 | words.codes[is_rare],
            return_counts=True,
        )
        rare_words = pa.record_batch(
            {"word": words.distinct.take(doc_word_keys & 0xFFFFFFFF), "uses": counts}
        ).to_struct_array()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.offsets),
                "log_likelihood": sum_segments(
                    word_log_likelihoods[words.codes], words.offsets
                ),
                "n_common": sum_segments(~is_rare, words.offsets),
                "common_mass": sum_segments(
                    log_counts[common_indices][words.codes], words.offsets
                ),
                "rare": to_list_array(
                    rare_words,
                    (doc_word_keys >> 32).searchsorted(np.arange(chunk.num_rows + 1)),
                ),
            }
        )
