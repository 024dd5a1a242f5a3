from itertools import combinations, pairwise

import numpy as np
import pytest

from coppice.llm import queries
from coppice.llm.components import connected_components
from coppice.llm.minhash import MultiIndex
from coppice.llm.near_duplicates import find_near_duplicates
from coppice.plans.bounded import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents,
    apply_random_edits,
    generate_text,
    sample_documents,
    with_dirty_data,
    extract_words,
)
from tests.support import assert_same_rows, data_folder


def brute_force_clusters(texts: dict) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = extract_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 75 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return [
        (vertex, len(shingles[vertex]), root, vertex == root)
        for vertex, root in brute_force_components(shingles, edges).items()
    ]


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(3, 5, 2), MultiIndex(6, 2, 0)]
)
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(0)
    round_robin = sorted(
        range(index.n_symbols), key=lambda symbol: symbol % index.chunk_symbols
    )
    for order in [round_robin, *(rng.permutation(index.n_symbols) for _ in range(200))]:
        assert any(
            set(order[: index.max_distance]).isdisjoint(key)
            for key in index.key_positions
        )
    assert not any(
        set(round_robin[: index.max_distance + 1]).isdisjoint(key)
        for key in index.key_positions
    )


def test_false_negative_rates_are_within_documented_bounds():
    assert (
        MultiIndex().miss_chance(0.75) < 1 / 60_000
        and MultiIndex().miss_chance(0.8) < 1 / 12_000_000
    )


def test_similarity_threshold_transitive_matches_and_edge_cases(spark, chance):
    words = [f"w{i}" for i in range(400)]
    texts = [
        " ".join(words[:104]),
        " ".join(words[:79]),
        " ".join(words[200:304]),
        " ".join(words[200:278]),
    ]
    texts += [
        " ".join(f"x{i}" for i in range(start, start + 100))
        for start in range(0, 200, 10)
    ]
    long_text = generate_text(chance, 200_000)
    texts += [
        long_text,
        apply_random_edits(chance, long_text, 500).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert [row[2] for row in expected[:26]] == [0, 0, 2, 3, *[4] * 20, 24, 24]
    assert_same_rows(
        find_near_duplicates(with_dirty_data(make_documents(spark, texts))), expected
    )


def test_splits_groups_into_blocks_without_losing_matches(spark, chance, many_slices):
    original = generate_text(chance, 150)
    texts = [
        apply_random_edits(chance, original, chance.randint(1, 8)) for _ in range(250)
    ]
    texts += [apply_random_edits(chance, text, 3) for text in texts[:80]] + [
        texts[3]
    ] * 100
    result_df = find_near_duplicates(make_documents(spark, texts), block_bytes=20_000)
    assert_same_rows(result_df, brute_force_clusters(dict(enumerate(texts))))


def test_salts_hot_keys_without_losing_matches(spark, chance, salted_keys):
    original = generate_text(chance, 150)
    texts = [
        apply_random_edits(chance, original, chance.randint(1, 6)) for _ in range(100)
    ] + [generate_text(chance, 80), None] * 70
    assert_same_rows(
        find_near_duplicates(make_documents(spark, texts)),
        brute_force_clusters(dict(enumerate(texts))),
    )
    assert salted_keys == {"bucket", "leader", "group", "digest"}


def test_empty_table(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark):
    expected = brute_force_clusters(
        {doc["doc_id"]: doc["text"] for doc in sample_documents()}
    )
    assert_same_rows(queries.near_duplicates(spark, data_folder("sf0.01")), expected)


def test_connected_components_across_partitions(spark, chance, many_slices):
    ids = chance.sample(range(-(2**40), 2**40), 900)
    edges = [*pairwise(ids[:400]), *((ids[400], dst) for dst in ids[400:700])]
    edges += [tuple(chance.choices(ids[700:], k=2)) for _ in range(120)] + edges[:50]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "one long, other long")
    )
    assert_same_rows(
        result_df,
        [
            pair
            for pair in brute_force_components(ids, edges).items()
            if pair[0] != pair[1]
        ],
    )
