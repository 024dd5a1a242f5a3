import codecs
import math
from collections import Counter

import numpy as np
import pytest

from coppice.llm import queries
from coppice.llm.quality import (
    QualityRules,
    assess_quality,
    fit_references,
    jensen_shannon,
)
from coppice.llm.text_profile import SPACE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    sample_documents,
    with_dirty_data,
    extract_words,
)
from tests.support import data_folder, read_sample

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_jensen_shannon_for_identical_disjoint_and_overlapping_distributions():
    distances = jensen_shannon(np.array([[4, 0], [0, 4], [2, 2]]), [1, 0])
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])


def test_counts_match_reference_for_edge_case_rows(spark, chance):
    parts = ["a ", "b ", "\n", " \n", "\r\n", "#<"]
    texts = [
        "".join(chance.choices(parts, k=chance.randrange(200))) for _ in range(200)
    ]
    docs = with_dirty_data(
        make_documents(
            spark,
            [*texts, generate_text(chance, 200_000), *EDGE_CASE_TEXTS],
            lang=[None, "en", ""] * 71,
        )
    )
    rows = assess_quality(docs, fit_references(docs)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            row.text
        ) and not (row.base_failed and row.kept)


def test_fit_references_computes_medians_and_word_counts_from_all_passing_texts(
    spark, chance, many_slices
):
    langs = ["en", "de", "en"] * 15
    texts = [
        generate_text(chance, chance.randint(60, 400), lang) for lang in langs[:15]
    ] * 3
    references = fit_references(
        make_documents(spark, [*texts, "too short"], lang=[*langs, "fr"]), n_common=5
    )
    assert [reference.lang for reference in references] == ["en", "de"]
    for reference in references:
        lang_texts = [
            text for text, lang in zip(texts, langs) if lang == reference.lang
        ]
        median_space_ratio = np.median(
            [sum(map(str.isspace, text)) / len(text) for text in lang_texts]
        )
        assert reference.class_shares[SPACE] == pytest.approx(
            median_space_ratio, abs=5e-5
        )
        counts = Counter(
            word.strip(".,") for text in lang_texts for word in extract_words(text)
        )
        assert (
            reference.common_words
            == sorted(counts, key=lambda word: (-counts[word], word))[:5]
        )
        assert reference.word_shares[:5] == [
            counts[word] / counts.total() for word in reference.common_words
        ]


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_label(
    spark, chance
):
    langs = ["en", "de"] * 30
    references = fit_references(
        make_documents(
            spark, [generate_text(chance, 400, lang) for lang in langs], lang=langs
        )
    )
    words = generate_text(chance, 1500).split()
    # Fake card and phone numbers for testing.
    numbers = " 4111111111111111 +1 (555) 555-0100 " * 3
    bilingual = " ".join(words) + generate_text(chance, 1500, "de")
    unknown_lang_text = " ".join(word[::-1] + "x" for word in words)
    high_quality = [
        generate_text(chance, 300, "de"),
        generate_text(chance, 50),
        generate_text(chance, 70) + numbers,
        bilingual,
    ]
    low_quality = [
        "| ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        unknown_lang_text,
    ]
    results = collect_by_id(
        assess_quality(make_documents(spark, high_quality + low_quality), references)
    )
    assert [results[doc_id].kept for doc_id in range(8)] == [True] * 4 + [False] * 4
    assert results[0].nearest_lang == "de" and not any(
        row.base_failed for row in results.values()
    )
    assert (
        assess_quality(
            make_documents(spark, ["#### !!!!"]), references, QualityRules(min_words=1)
        )
        .first()
        .kept
    )


def test_rejects_short_gibberish_by_word_distribution_alone(spark, chance):
    references = fit_references(
        make_documents(
            spark, [generate_text(chance, 200, common_share=0.6) for _ in range(40)]
        )
    )
    high_quality = [
        generate_text(chance, n_words, common_share=0.6) for n_words in range(50, 100)
    ]
    # Synthetic gibberish: ROT13 corrupts every word but preserves the character classes.
    low_quality = [codecs.encode(text, "rot13") for text in high_quality]
    results = collect_by_id(
        assess_quality(make_documents(spark, high_quality + low_quality), references)
    )
    assert not any(row.base_failed for row in results.values())
    assert [results[doc_id].kept for doc_id in range(100)] == [True] * 50 + [False] * 50


def test_fit_references_includes_rarest_of_many_languages(spark, chance):
    # Synthetic language: the same prose mapped to Greek letters.
    rare_text = generate_text(chance, 60).translate(
        {ord("a") + offset: ord("\u03b1") + offset for offset in range(26)}
    )
    langs = ["rare", *(f"lang{i}" for i in range(1100))]
    docs = make_documents(
        spark, [rare_text, *(generate_text(chance, 70) for _ in langs[1:])], lang=langs
    )
    references = fit_references(docs)
    result = assess_quality(docs.filter("doc_id = 0"), references).first()
    assert result.kept and result.nearest_lang == "rare"
    assert sorted(reference.lang for reference in references) == sorted(langs)


def test_empty_table_falls_back_to_base_rules(spark, chance):
    assert (
        fit_references(make_documents(spark, [])) == []
        and assess_quality(make_documents(spark, []), []).count() == 0
    )
    assert assess_quality(
        make_documents(spark, [generate_text(chance, 60)]), []
    ).first()[-4:] == (True, None, None, None)


def test_job_agrees_with_held_out_labels(spark):
    results = collect_by_id(queries.quality_verdicts(spark, data_folder("sf0.01")))
    assert all(
        results[doc["doc_id"]][1:7] == reference_counts(doc["text"])
        for doc in sample_documents()
    )
    labels = [
        label
        for label in read_sample("labels", "sf0.01").to_pylist()
        if not results[label["doc_id"]].base_failed
    ]
    confusion_matrix = Counter(
        (label["quality"], results[label["doc_id"]].kept) for label in labels
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    )
