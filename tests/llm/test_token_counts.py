from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from coppice.llm import queries
from coppice.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from coppice.llm.vocabularies import get_text_piece_ids, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_documents,
    with_dirty_data,
)
from tests.support import assert_same_rows, data_folder

MODEL_PATH = vocabulary_path(queries.PIECE_VOCABULARY)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)
PREFIX_COUNTER = PrefixCounter(Path(MODEL_PATH).read_bytes())

fragments = (
    st.sampled_from(list(get_text_piece_ids(REFERENCE_TOKENIZER)))
    | st.text(" ▁\r\n\0-=aé", max_size=20)
    | st.text(max_size=3)
)


def reference_prefix_counts(text):
    return [len(REFERENCE_TOKENIZER.encode(text[:end])) for end in range(len(text) + 1)]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(fragments, max_size=8).map("".join), min_size=1, max_size=3))
def test_prefix_counts_match_reference_tokenizer(texts):
    assert PREFIX_COUNTER.tables(pa.array(texts))[0].tolist() == [
        n for text in texts for n in reference_prefix_counts(text)
    ]


def test_budgets_and_truncation_match_prefix_counts(spark, chance):
    docs = make_documents(
        spark,
        [generate_text(chance, 40), *(text and text[:300] for text in EDGE_CASE_TEXTS)],
    )
    counts_df = count_tokens(docs, MODEL_PATH, budgets=[0, 9, 10**6], keep_table=True)
    for row in counts_df.select(
        "*", tokens_in_prefix(lit(20)), longest_prefix_within(lit(9))
    ).collect():
        prefix_counts = reference_prefix_counts(row.text or "")
        max_prefix_lengths = [
            max(end for end, n in enumerate(prefix_counts) if n <= budget)
            for budget in (0, 9, 10**6)
        ]
        assert row[-5:] == (
            prefix_counts[-1],
            max_prefix_lengths,
            prefix_counts,
            prefix_counts[:21][-1],
            max_prefix_lengths[1],
        )


def test_counts_tokens_in_every_row_without_truncation(spark, chance):
    docs = with_dirty_data(
        make_documents(
            spark,
            [
                generate_text(chance, 9),
                generate_text(chance, 200_000),
                "xy" * 100_000,
                *EDGE_CASE_TEXTS,
            ],
        )
    )
    rows = count_tokens(docs, MODEL_PATH).collect()
    assert len(rows) == docs.count()
    assert all(
        row.n_tokens == len(REFERENCE_TOKENIZER.encode(row.text or ""))
        and row.kept == "extra"
        for row in rows
    )


def test_empty_table(spark):
    assert count_tokens(make_documents(spark, []), MODEL_PATH).count() == 0


def test_job_matches_reference_tokenizer(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in sample_documents()}
    counts = [
        (doc_id, len(text.encode()), len(REFERENCE_TOKENIZER.encode(text)))
        for doc_id, text in texts.items()
    ]
    result_df = queries.token_counts(spark, data_folder("sf0.01")).drop("fitting_chars")
    assert_same_rows(result_df, [(*row, row[2] > 4096) for row in counts])
