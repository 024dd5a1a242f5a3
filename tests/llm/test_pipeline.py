from collections import Counter

import numpy as np

import corpus_pipeline
from coppice.plans.lineage import materialize_as_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    generate_text,
    with_dirty_data,
)
from tests.support import add_file, assert_same_rows


def run_stages(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs := materialize_as_parquet(stage(spark, docs, "")))


def test_each_stage_processes_previous_stage_output(
    spark, chance, library_ids, tmp_path
):
    texts = [generate_text(chance, 200) for _ in range(40)]
    # Fake password for testing.
    texts[5] += " password=correct-horse"
    texts += [
        texts[1],
        apply_random_edits(chance, texts[2], 2),
        " | ".join(texts[3].split()),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_dirty_data(
        make_documents(
            spark, texts, source=["a", None] * 28, lang=["en", "en", None] * 19
        )
    )
    filtered_df, deduplicated_df, masked_df, mixed_df, packed_df = run_stages(
        spark, docs
    )

    assert all(
        stage_df.dtypes == docs.dtypes
        for stage_df in (filtered_df, deduplicated_df, masked_df, mixed_df)
    )
    assert_same_rows(filtered_df, docs.filter("doc_id is null or doc_id < 42"))
    assert_same_rows(deduplicated_df, docs.filter("doc_id < 40").distinct())
    assert_same_rows(
        masked_df.filter("doc_id != 5"), deduplicated_df.filter("doc_id != 5")
    )
    masked_by_id = collect_by_id(masked_df)
    assert masked_by_id[5].text == texts[5].replace(
        "password=correct-horse", "[SECRET]"
    )
    assert masked_by_id[5].n_chars == len(masked_by_id[5].text)
    assert (
        26 <= mixed_df.filter("source is null").count() <= 27
        and 13 <= mixed_df.filter("source = 'a'").count() <= 14
    )

    sequences = packed_df.collect()
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert Counter(doc_id for row in sequences for doc_id in row.doc_ids) == copy_counts
    for row in sequences:
        expected = [
            token
            for doc_id in row.doc_ids
            for token in [*library_ids(masked_by_id[doc_id].text), 1]
        ]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected

    add_file(tmp_path, "documents", docs.toArrow())
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), packed_df)


def test_all_stages_handle_edge_case_rows(spark, chance):
    docs = with_dirty_data(
        make_documents(
            spark,
            [*EDGE_CASE_TEXTS, generate_text(chance, 100_000)],
            source=[None] * 13,
            lang=[None] * 13,
        )
    )
    counts = [
        len(stage(spark, docs, "").collect()) for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:4] == [1, 12, 16, 13] and counts[4] > 40


def test_all_stages_handle_empty_table(spark):
    assert [
        stage_df.count() for stage_df in run_stages(spark, make_documents(spark, []))
    ] == [0] * 5
