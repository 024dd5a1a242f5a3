import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from coppice.llm import queries
from coppice.llm.embedding_duplicates import HyperplaneLSH, find_embedding_duplicates
from coppice.plans.bounded import create_local_dataframe
from tests.llm.corpus import brute_force_components, with_dirty_data
from tests.support import as_tuples, assert_same_rows, data_folder, read_sample

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_duplicates(rows):
    normalized = {}
    for vec_id, embedding, label in rows:
        vector = np.array(embedding or [0], np.float32).astype(float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            normalized[vec_id] = (label, len(vector)), vector / np.linalg.norm(vector)
    candidate_pairs = (
        (a, b)
        for a, b in combinations(normalized, 2)
        if normalized[a][0] == normalized[b][0]
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if normalized[a][1] @ normalized[b][1] >= 0.98
    ]
    degrees = Counter(vertex for edge in edges for vertex in edge)
    return [
        (vertex, degrees[vertex], root, vertex == root)
        for vertex, root in brute_force_components([r[0] for r in rows], edges).items()
    ]


@pytest.mark.parametrize("block_rows", [512, 16])
def test_clusters_near_threshold_and_edge_case_vectors(spark, block_rows):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 32))
    noisy_vectors = centres[
        np.r_[np.zeros(150, int), rng.integers(40, size=250)]
    ] + rng.normal(0, 0.13, (400, 32))
    vectors = [(vector.tolist(), i % 7 // 6) for i, vector in enumerate(noisy_vectors)]
    vectors += [vectors[1]] * 50 + [
        ([math.cos(step / 6), math.sin(step / 6)], 0) for step in range(20)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [3e38, 3e38, 1.0],
        [1e-44, 1e-44, 0.0],
    ]
    vectors += 2 * [*((vector, 0) for vector in edge_cases), (vectors[0][0], None)]
    rows = [(vec_id, *vector) for vec_id, vector in enumerate(vectors)]
    result_df = find_embedding_duplicates(
        with_dirty_data(create_local_dataframe(spark, rows, SCHEMA), "vec_id"),
        block_rows=block_rows,
    )
    assert_same_rows(result_df, brute_force_duplicates(rows))


@pytest.mark.parametrize("n_vectors", [0, 10**3, 10**11])
def test_false_negative_rate_is_bounded_at_any_scale(n_vectors):
    lsh = HyperplaneLSH.sized_for(n_vectors, 0.98, 1e-5)
    assert (1 - (1 - math.acos(0.98) / math.pi) ** lsh.n_bits) ** lsh.n_tables <= 1e-5
    assert 2**lsh.n_bits > n_vectors


def test_salts_hot_keys_without_losing_matches(spark, chance, salted_keys):
    vectors = [[1.0, chance.gauss(0, 0.05), chance.gauss(0, 0.05)] for _ in range(90)]
    vectors += [[0.0, 1.0, 2.0], [-0.0, 1.0, 2.0]] * 60
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    assert_same_rows(
        find_embedding_duplicates(create_local_dataframe(spark, rows, SCHEMA)),
        brute_force_duplicates(rows),
    )
    assert salted_keys == {"bucket", "leader", "group", "vector"}


def test_empty_table(spark):
    assert (
        find_embedding_duplicates(create_local_dataframe(spark, [], SCHEMA)).count()
        == 0
    )


def test_job_matches_brute_force(spark):
    expected = brute_force_duplicates(as_tuples(read_sample("embeddings", "sf0.01")))
    assert_same_rows(
        queries.embedding_duplicates(spark, data_folder("sf0.01")), expected
    )
