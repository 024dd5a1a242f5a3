import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm import language_model, lattice, queries
from coppice.llm.language_model import score_documents, train_language_model
from coppice.llm.lattice import Vocabulary
from coppice.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    sample_documents,
    with_dirty_data,
    extract_words,
)
from tests.support import assert_same_rows, data_folder

VOCABULARY = Vocabulary.from_model(vocabulary_path(queries.PIECE_VOCABULARY))
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(VOCABULARY.pieces)}


@cache
def segmentations(data: bytes) -> list[list[int]]:
    prefixes = (
        data[:end] for end in range(1, len(data) + 1) if data[:end] in PIECE_IDS
    )
    return (
        [
            [PIECE_IDS[prefix], *rest]
            for prefix in prefixes
            for rest in segmentations(data[len(prefix) :])
        ]
        if data
        else [[]]
    )


def segmentation_probabilities(word: str, vocabulary: Vocabulary) -> np.ndarray:
    return np.exp(
        [
            vocabulary.log_probs[pieces].sum()
            for pieces in segmentations(f" {word}".encode())
        ]
    )


def reference_add_one_scores(train_texts, texts):
    """Yield each text's token count, in-vocabulary token count and add-one smoothed log10 probability."""
    counts = Counter(
        token
        for text in train_texts
        for token in [*extract_words(text, lower=True), None]
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [
            counts[token] for token in [*extract_words(text, lower=True), None]
        ]
        yield len(token_counts), np.count_nonzero(token_counts), math.fsum(
            math.log10((count + 1) / total) for count in token_counts
        )


def test_forward_backward_matches_brute_force():
    words = ["the", "unthinking", "é", "a", "漢\U0001f9ee", "\0x"]
    counts = np.arange(1, 7)
    expected_counts = np.zeros(len(PIECE_IDS))
    for word, count in zip(words, counts):
        weights = segmentation_probabilities(word, VOCABULARY)
        for pieces, weight in zip(segmentations(f" {word}".encode()), weights):
            np.add.at(expected_counts, pieces, count * weight / weights.sum())
    assert np.allclose(
        VOCABULARY.expected_uses(pa.array(words), counts), expected_counts, atol=1e-12
    )
    expected = [
        math.log(segmentation_probabilities(word, VOCABULARY).sum()) for word in words
    ]
    assert VOCABULARY.log_likelihoods(pa.array(words)) == pytest.approx(expected)


def test_word_exceeding_lattice_size_is_processed_in_chunks(monkeypatch):
    words = ["a", "漢字theテキストing0" * 300, "aaaa" * 30]
    counts = np.array([1, 2, 3])
    unchunked_counts = VOCABULARY.expected_uses(pa.array(words), counts)
    monkeypatch.setattr(lattice, "_LATTICE_BYTES", 50)
    for word, actual in zip(words, VOCABULARY.log_likelihoods(pa.array(words))):
        data, forward = f" {word}".encode(), [0.0]
        for end in range(1, len(data) + 1):
            starts = [
                start
                for start in range(max(end - 64, 0), end)
                if data[start:end] in PIECE_IDS
            ]
            path_scores = [
                forward[start] + VOCABULARY.log_probs[PIECE_IDS[data[start:end]]]
                for start in starts
            ]
            forward.append(np.logaddexp.reduce(path_scores))
        assert actual == pytest.approx(forward[-1], rel=1e-12)
    assert np.allclose(
        VOCABULARY.expected_uses(pa.array(words), counts), unchunked_counts
    )


def test_training_improves_held_out_likelihood(spark, chance):
    train_df = make_documents(spark, [generate_text(chance, 2000) for _ in range(30)])
    held_out_df = make_documents(
        spark, [text := generate_text(chance, 200), text[::-1], "The  kalo", None]
    )
    models = [train_language_model(train_df, VOCABULARY, rounds) for rounds in (0, 2)]
    untrained, trained = (
        collect_by_id(score_documents(held_out_df, model)) for model in models
    )
    assert trained[0].score > max(untrained[0].score, trained[1].score)
    end_prob = math.exp(models[1].log_end)
    vocabulary = models[1].vocabulary
    assert np.exp(vocabulary.log_probs).sum() + end_prob == pytest.approx(1)
    marginal = (
        end_prob
        * segmentation_probabilities("the", vocabulary).sum()
        * segmentation_probabilities("kalo", vocabulary).sum()
    )
    assert (trained[2].score, trained[3].score) == pytest.approx(
        (math.log10(marginal), math.log10(end_prob))
    )


@pytest.mark.parametrize("common_bytes", [0, 1000, 2**20])
def test_edge_case_scores_are_independent_of_common_word_limit(
    spark, chance, monkeypatch, common_bytes
):
    monkeypatch.setattr(language_model, "COMMON_WORD_BYTES", common_bytes)
    texts = [generate_text(chance, 50), generate_text(chance, 30_000), *EDGE_CASE_TEXTS]
    model = train_language_model(
        with_dirty_data(make_documents(spark, texts[:8])), VOCABULARY, rounds=0
    )
    expected = [
        (doc_id, *scores)
        for doc_id, scores in enumerate(
            reference_add_one_scores(texts[:8] + texts[:1] * 3, texts)
        )
    ]
    scored_df = score_documents(with_dirty_data(make_documents(spark, texts)), model)
    assert_same_rows(
        scored_df.drop("score"),
        [*expected, *expected[:1] * 2, (None, *expected[0][1:])],
        1e-7,
    )
    assert all(-math.inf < row.score < 0 for row in scored_df.collect())


def test_empty_tables(spark):
    model = train_language_model(make_documents(spark, []), VOCABULARY)
    assert score_documents(make_documents(spark, []), model).count() == 0
    assert score_documents(make_documents(spark, ["new words"]), model).first()[:4] == (
        0,
        3,
        0,
        0.0,
    )


def test_job_trains_on_six_of_seven_folds(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents()}
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    train_texts = [text for doc_id, text in texts.items() if not is_held_out[doc_id]]
    n_train_tokens = sum(len(extract_words(text)) + 1 for text in train_texts)
    scores = zip(
        is_held_out.items(), reference_add_one_scores(train_texts, texts.values())
    )
    expected = [
        (*fold, n_tokens, n_known, n_train_tokens, score)
        for fold, (n_tokens, n_known, score) in scores
    ]
    assert_same_rows(
        queries.lattice_scores(spark, data_folder("sf0.01")).drop("score"),
        expected,
        1e-8,
    )
