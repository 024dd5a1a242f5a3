import math
from collections import Counter

import pytest

from coppice.llm import queries
from coppice.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sample_documents,
    with_dirty_data,
    extract_words,
)
from tests.support import assert_same_rows, data_folder


def redistribute_targets(sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {source: weights[source] * scale for source in sizes} | capped
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_mix_meets_its_targets(plan_rows, docs):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(extract_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        sizes, {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    )
    expected = [
        (
            d["doc_id"],
            len(extract_words(d["text"])),
            sizes[d["source"]],
            float(targets[d["source"]]),
        )
        for d in docs
    ]
    assert_same_rows([row[:4] for row in plan_rows], expected)
    for row in plan_rows:
        rate = row.target / row.source_size if row.source_size else 0
        assert (
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
            and row.taken == row.copies * row.size
        )
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )


def test_skewed_and_null_sources_with_edge_case_rows(spark, chance, many_slices):
    texts = ["w " * chance.randint(1, 40) for _ in range(900)] + [
        *EDGE_CASE_TEXTS,
        "w " * 300_000,
        None,
    ]
    frequencies = {"hot": 60, "B": 9, "a": 9, "Ａ": 1, "\U0001f9ee": 9, "": 1, None: 9}
    sources = chance.choices(
        list(frequencies), list(frequencies.values()), k=len(texts) - 2
    )
    docs = make_documents(spark, texts, source=[*sources, "hot", "silent"])
    plan_df = plan_mix(with_dirty_data(docs), (1, 2, 3))
    assert_mix_meets_its_targets(plan_df.collect(), docs.collect())
    assert_same_rows(plan_mix(docs.repartition(3), (1, 2, 3)), plan_df)

    mixed_df = apply_mix(with_dirty_data(docs), plan_df)
    assert mixed_df.columns == with_dirty_data(docs).columns
    assert_same_rows(
        mixed_df.groupBy("doc_id").count(),
        plan_df.filter("copies > 0").select("doc_id", "copies"),
    )


def test_named_weights_with_downsampling(spark):
    docs = make_documents(
        spark, ["one two"] * 300, source=["a", None, "unlisted"] * 100
    )
    plan_df = plan_mix(docs, {"a": 4, None: 1}, total_share=0.5)
    assert_same_rows(
        plan_df.groupBy("source").sum("taken"),
        [("a", 240), (None, 60), ("unlisted", 0)],
    )
    with pytest.raises(ValueError, match="weights"):
        plan_mix(docs, {"a": -1})


def test_empty_table(spark):
    assert plan_mix(make_documents(spark, []), (1, 2, 3)).count() == 0


def test_job_meets_source_targets(spark):
    assert_mix_meets_its_targets(
        queries.source_mix(spark, data_folder("sf0.01")).collect(), sample_documents()
    )
