"""Tests for secret detection and masking. All credentials in this module are fake."""

import hashlib
import re
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col

from coppice.llm import queries
from coppice.llm.randomness import randomness_tests_sql, fdr_cutoff_sql
from coppice.llm.secret_scan import KINDS, find_secrets, mask_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    sample_documents,
    with_dirty_data,
)
from tests.support import data_folder, physical_plan

ALPHABETS = [
    digits + "abcdef",
    ascii_uppercase + "234567",
    ascii_letters + digits,
    ascii_letters + digits + "+/",
]
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NOT_SECRETS = (
    "internationalization Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean getElementsByClassName "
    "/usr/local/lib/python3/site-packages MAX_CONNECTION_RETRY_COUNT state-of-the-art-results 1234567890123456 "
    "abcdefghijklmnopqrstuvwxyz0123456789 A1A1A1A1A1A1A1A1A1A1A1A1 ------------------------ report_2024_final_version2"
)


def find_secrets_with_regex(text):
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: (finding[1], KINDS.index(finding[0])))


def test_pattern_findings_match_reference_regexes(spark, chance):
    parts = ["Token", "API_KEY'", "passwd", "\u017fecret", "=", " : ", '"', "abcde"]
    parts += ["0" * 19, "AKIA", "X" * 15, " ", "\U0001f9ee"]
    texts = ["".join(chance.choices(parts, k=40)) for _ in range(300)] + [
        "\xe9 token=abcdef " * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_dirty_data(make_documents(spark, texts))
    rows = find_secrets(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert [
            finding for finding in row.secrets if finding.kind != "random"
        ] == find_secrets_with_regex(row.text)


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_random_keys_have_standard_normal_statistics_and_are_detected(
    spark, chance, alphabet
):
    keys_df = make_documents(
        spark, ["".join(chance.choices(alphabet, k=40)) for _ in range(1000)]
    )
    z_scores = (
        keys_df.selectExpr(f"inline(array({randomness_tests_sql('text')}))")
        .drop("encoding", "p_text")
        .toPandas()
    )
    assert (z_scores.mean().abs() < 0.15).all() and (
        (z_scores.std() - 1).abs() < 0.15
    ).all()
    assert (
        sum(("random", 0, 40) in row.secrets for row in find_secrets(keys_df).collect())
        > 960
    )


@pytest.mark.parametrize("length", [16, 20, 32])
def test_key_detection_is_unaffected_by_long_words_and_other_encodings(
    spark, chance, length
):
    keys = [
        "".join(chance.choices(ascii_letters + digits + "-_", k=length))
        for _ in range(100)
    ]
    distractors = [
        "internationalization",
        "Donaudampfschifffahrt",
        "state-of-the-art-results",
        "1234567890123456",
    ] * 25
    suffix = "".join(
        f" {generate_text(chance, 10)} {distractor}" for distractor in distractors
    )
    results = collect_by_id(
        find_secrets(make_documents(spark, keys + [key + suffix for key in keys]))
    )
    standalone, in_prose = (
        [results[first_id + i].secrets for i in range(100)] for first_id in (0, 100)
    )
    assert in_prose == standalone and standalone.count([("random", 0, length)]) > 60


def test_words_identifiers_and_patterns_are_not_flagged(spark):
    docs = make_documents(spark, [NOT_SECRETS, *NOT_SECRETS.split()])
    assert [row.text for row in find_secrets(docs).collect() if row.secrets] == []


def test_fdr_cutoff_for_borderline_finding_depends_on_other_p_values(spark):
    p_value_arrays = [
        "array(0.008D)",
        "array(0.008D, 0.9D)",
        "array(0.008D, 1e-9)",
        "array(0.9D, 0.006D, 0.005D)",
    ]
    cutoffs_df = spark.range(1).selectExpr(
        *(fdr_cutoff_sql(p_values, 0.01) for p_values in p_value_arrays)
    )
    assert cutoffs_df.first() == (0.008, None, 0.008, 0.006)


def test_masking_merges_overlaps_and_preserves_other_text(spark):
    texts = [
        f'\U0001f9ee token = "{"ab" * 20}" and AKIA{"Q" * 16}{"f" * 24}.',
        "passwd=hunter22",
        "clean",
        "",
        None,
    ]
    masked_by_id = collect_by_id(
        mask_secrets(find_secrets(make_documents(spark, texts)), "#")
    )
    assert [masked_by_id[doc_id].text for doc_id in range(5)] == [
        '\U0001f9ee #" and #.',
        "#",
        "clean",
        "",
        None,
    ]


def test_masking_preserves_characters_between_many_findings(spark):
    line = "\ufeff\U0001f9ee\x00 {}\ufeff\ufffe \xe9\n"
    masked_df = mask_secrets(
        find_secrets(make_documents(spark, [line.format("token=abcdef") * 50_000])), "#"
    )
    assert masked_df.select("text").first().text == line.format("#") * 50_000


def test_invalid_utf8_does_not_shift_mask_offsets(spark):
    docs = spark.range(1).selectExpr(
        "string(x'f0e0c3') || ' token=abcdef ' || string(x'ff') || ' end' as text"
    )
    assert (
        mask_secrets(find_secrets(docs), "#").first().text
        == "\ufffd\ufffd\ufffd # \ufffd end"
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        mask_secrets(
            find_secrets(spark.range(9).select(col("id").cast("string").alias("text")))
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_empty_table(spark):
    assert mask_secrets(find_secrets(make_documents(spark, []))).count() == 0


def test_job_spans_match_reference_regexes(spark):
    results = collect_by_id(queries.secret_spans(spark, data_folder("sf0.01")))
    for doc in sample_documents():
        row, findings = results[doc["doc_id"]], find_secrets_with_regex(doc["text"])
        spans = ["{}:{}:{}".format(*finding) for finding in findings]
        assert row[1:4] == tuple(
            sum(finding[0] == kind for finding in findings) for kind in RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == spans
        assert findings or not row.spans
