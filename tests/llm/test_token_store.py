import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coppice.llm import perfect_hash, queries
from coppice.llm.token_store import TokenStore, write_token_store
from coppice.llm.vocabularies import DocumentEncoder, vocabulary_path
from coppice.llm.words import WordCache, split_words
from coppice.plans.bounded import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_documents,
    with_dirty_data,
)
from tests.support import assert_same_rows, data_folder

fragments = st.sampled_from(
    [*"aJIT.,!' s\n7\u030c\u0307\u03a3\xa0\x1c\x85", "<|endoftext|>"]
) | st.text(max_size=4)


@pytest.fixture(scope="module")
def encode(encoder):
    return encoder.start()


@settings(deadline=None, max_examples=1000)
@given(
    texts=st.lists(
        st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=3
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encode, library_ids, texts):
    texts = [*texts, texts[0].upper()]
    ids, offsets = encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        [*library_ids(text), 1] for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = vocabulary_path("byte_bpe_50k.json")
    text = "Two  words,\n\nand more."
    ids, _ = DocumentEncoder.from_file(path, 0).start()(pa.array([text]))
    assert ids.tolist() == [
        *Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids,
        0,
    ]


def test_word_cache_returns_correct_values_when_full():
    cache = WordCache(
        lambda words: (np.array(words, int), np.ones(len(words), int)),
        "i4",
        max_bytes=2000,
    )
    for start in range(0, 200, 7):
        numbers = [*range(start, start + 20), 0, 1]
        assert (
            cache.expand(split_words(pa.array([" ".join(map(str, numbers))])))[
                0
            ].tolist()
            == numbers
        )


@given(st.sets(st.integers(-(2**63), 2**63 - 1), min_size=1) | st.just(range(30_000)))
@settings(deadline=None)
def test_perfect_hash_is_minimal_and_collision_free(keys):
    keys, n_keys = np.array(list(keys), np.int64), len(keys)
    pilots = perfect_hash.find_pilots(keys)[perfect_hash.compute_buckets(keys, n_keys)]
    assert sorted(perfect_hash.compute_slots(keys, pilots, n_keys)) == list(
        range(n_keys)
    )


def test_round_trip_across_multiple_shards_and_index_partitions(
    spark, chance, encoder, library_ids, tmp_path
):
    texts = [
        *(generate_text(chance, 30) for _ in range(60)),
        generate_text(chance, 200_000),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [0, *chance.sample(range(-(2**60), 2**60), len(texts) - 1)]
    docs = with_dirty_data(make_documents(spark, texts, doc_id=doc_ids))
    write_token_store(
        make_documents(spark, ["an earlier version"]), encoder, str(tmp_path)
    )
    write_token_store(docs, encoder, str(tmp_path), shard_bytes=2000, keys_per_part=2)
    store = TokenStore.open(spark, str(tmp_path))

    token_stream, expected = [], []
    for doc_id, text in sorted(zip(doc_ids, texts)):
        ids = [*library_ids(text), 1]
        assert store.get(doc_id).tolist() == ids
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    shards = sorted(Path(store.folder).glob("shard-*"))
    assert (
        len(shards) > 5
        and np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == token_stream
    )
    keys_df = create_local_dataframe(
        spark, zip([*doc_ids, min(doc_ids), None, *range(1, 300)]), "doc_id long"
    )
    assert_same_rows(store.fetch(keys_df), [*expected, expected[0]])
    assert store.get(1) is None


def test_empty_table(spark, encoder, tmp_path):
    store = write_token_store(make_documents(spark, []), encoder, tmp_path.as_uri())
    assert (
        store.get(0) is None
        and store.fetch(make_documents(spark, ["absent"])).count() == 0
    )


def test_job_matches_reference_tokenizer(spark, library_ids):
    expected, start = [], 0
    for doc in sorted(sample_documents(), key=lambda doc: doc["doc_id"]):
        ids = np.array([*library_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, data_folder("sf0.01")), expected)
