import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import queries, suffix_sort
from coppice.llm.repeated_spans import find_repeated_passages, remove_repeated_spans
from coppice.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    sample_documents,
    with_dirty_data,
)
from tests.support import data_folder

repetitive_bytes = st.lists(
    st.builds(
        bytes.__mul__,
        st.sampled_from([b"a", b"ab", b"\0", b"\xff\0", b"abc"]),
        st.integers(1, 90),
    ),
    min_size=1,
).map(b"".join)


def brute_force_spans(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        hash(data[i : i + length])
        for data in encoded
        for i in range(len(data) - length + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if ngram_counts[hash(data[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", mask)], bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


def brute_force_passages(texts, length):
    """Yield the word spans covered by repeated n-grams for each text."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    ngram_counts = Counter(
        hash(words[i : i + length])
        for words in tokenized
        for i in range(len(words) - length + 1)
    )
    for words in tokenized:
        mask = bytearray(len(words))
        for i in range(len(words) - length + 1):
            if ngram_counts[hash(words[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", mask)]


def assert_matches_brute_force(result_df, texts, length):
    results = collect_by_id(result_df)
    assert len(results) == len(texts)
    for doc_id, (spans, remaining_bytes) in enumerate(brute_force_spans(texts, length)):
        assert (results[doc_id].removed, results[doc_id].kept) == (
            spans,
            remaining_bytes,
        )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(repetitive_bytes, st.sampled_from([1, 5, 64, 65, 400, 5000]))
def test_concatenated_buckets_form_suffix_array(data, depth):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "BUCKET_SUFFIXES", 64)
        sorter = SuffixSorter(np.frombuffer(data, np.uint8), depth)
        suffix_array = np.concatenate(list(sorter.sorted_buckets(np.arange(len(data)))))
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


def test_spans_at_length_threshold_and_document_boundaries(spark, chance):
    passage = generate_text(chance, 200)
    other_passage = generate_text(chance, 200)
    long_text = generate_text(chance, 40_000)
    texts = [
        f"<{passage[:400]}>",
        f"{passage[:400]})",
        f"<{other_passage[:399]}>",
        f"({other_passage[:399]}",
        other_passage[399:],
        long_text,
    ]
    texts += [
        apply_random_edits(chance, long_text[90_000:93_000], 4),
        "é" * 201,
        "é" * 200 + "!",
    ]
    texts += [passage[500:], passage[500:], *EDGE_CASE_TEXTS]
    assert_matches_brute_force(
        remove_repeated_spans(with_dirty_data(make_documents(spark, texts))), texts, 400
    )


@pytest.mark.parametrize("length", [1, 12, 50])
def test_splitting_skewed_buckets_preserves_result(spark, chance, length):
    passage = generate_text(chance, 20)
    excerpts = [
        passage[chance.randrange(40) : -chance.randrange(1, 40)] for _ in range(60)
    ]
    texts = [
        generate_text(chance, 3) + excerpt + generate_text(chance, 3)
        for excerpt in excerpts
    ]
    texts += [
        "".join(chance.choices(["ab", "aab", "abababab", "c"], k=60)) for _ in range(40)
    ]
    assert_matches_brute_force(
        remove_repeated_spans(make_documents(spark, texts), length, bucket_bytes=200),
        texts,
        length,
    )


def test_passages_match_brute_force(spark, chance):
    words = generate_text(chance, 40).split()
    excerpts = [
        words[chance.randrange(20) :][: chance.randrange(8, 20)] for _ in range(60)
    ]
    texts = [
        f"{generate_text(chance, 3)} {' '.join(excerpt)}\n{generate_text(chance, 3)}"
        for excerpt in excerpts
    ]
    texts += ["ha " * 12, "ho " * 13, "to and fro " * 300, *EDGE_CASE_TEXTS]
    results = collect_by_id(
        find_repeated_passages(
            with_dirty_data(make_documents(spark, texts)), 12, bucket_bytes=400
        )
    )
    expected = {
        doc_id: spans
        for doc_id, spans in enumerate(brute_force_passages(texts, 12))
        if spans
    }
    assert {doc_id: row.passages for doc_id, row in results.items()} == expected


def test_job_counts_passages_that_are_too_short_to_remove(spark, tmp_path):
    above_threshold = [f"a{i}" for i in range(51)]
    below_threshold = [f"b{i}" for i in range(49)]
    texts = [
        " ".join(["first", *above_threshold]),
        "\n".join([*above_threshold, "last"]),
        " ".join(below_threshold),
        " ".join(below_threshold),
        None,
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.repeated_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.n_removed, row.n_repeated_words) for row in rows] == [
        (0, 51),
        (0, 51),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_empty_table(spark):
    assert remove_repeated_spans(make_documents(spark, [])).count() == 0


def test_empty_table_has_no_passages(spark):
    assert find_repeated_passages(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark):
    docs = sample_documents()
    results = collect_by_id(queries.repeated_spans(spark, data_folder("sf0.01")))
    texts = [doc["text"] for doc in docs]
    for doc, (spans, remaining_bytes), passages in zip(
        docs, brute_force_spans(texts, 400), brute_force_passages(texts, 50)
    ):
        n_bytes = len(doc["text"].encode())
        n_repeated_words = sum(end - start for start, end in passages)
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert results[doc["doc_id"]][1:] == (
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            digest,
            n_repeated_words,
        )
