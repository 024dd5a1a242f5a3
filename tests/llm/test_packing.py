import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from coppice.llm import queries
from coppice.llm.bin_packing import best_fit_decreasing, lower_bound
from coppice.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_documents,
    with_dirty_data,
)
from tests.support import assert_same_rows, data_folder


@cache
def fewest_bins(items: tuple, capacity: int, rooms: tuple = ()) -> int:
    if not items:
        return len(rooms)
    options = [
        (*rooms[:i], remaining - items[0], *rooms[i + 1 :])
        for i, remaining in enumerate([*rooms, capacity])
    ]
    return min(
        fewest_bins(items[1:], capacity, tuple(sorted(option)))
        for option in options
        if min(option) >= 0
    )


def group_and_validate_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=8), st.just(capacity)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(problem):
    lengths = np.array(problem[0], np.int64)
    capacity = problem[1]
    bins = best_fit_decreasing(lengths, capacity)
    assert (np.bincount(bins, lengths) <= capacity).all()
    optimum = fewest_bins(tuple(lengths), capacity)
    assert (
        lengths.sum() / capacity
        <= lower_bound(lengths, capacity)
        <= optimum
        <= len(set(bins))
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert (
        lower_bound(np.full(30, 35), 100) == 15
        and lower_bound(np.repeat([80, 25], 20), 100) == 25
    )


def test_pack_and_assemble_preserve_all_documents(spark, chance, encoder, library_ids):
    docs = with_dirty_data(
        make_documents(
            spark,
            [
                generate_text(chance, 20),
                "a " * 63,
                "a " * 64,
                generate_text(chance, 20_000),
                *EDGE_CASE_TEXTS,
            ],
        )
    )
    packed_df = pack_documents(docs, encoder, capacity=64)
    expected = []
    for doc in docs.collect():
        ids = np.array([*library_ids(doc.text), 1], "<u4")
        expected += [
            (doc.doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        ]
    assert_same_rows(packed_df.select("doc_id", "piece", "start", "ids"), expected)
    expected_sequences = []
    for sequence_id, pieces in group_and_validate_sequences(
        packed_df.collect(), 64
    ).items():
        ids = b"".join(piece.ids for piece in pieces)
        expected_sequences.append(
            (
                sequence_id,
                len(ids) // 4,
                [piece.doc_id for piece in pieces],
                [piece.offset for piece in pieces],
                ids,
            )
        )
    assert_same_rows(assemble_sequences(packed_df), expected_sequences)
    assert_same_rows(
        pack_documents(docs.repartition(3, "text"), encoder, capacity=64), packed_df
    )


def test_exchanging_pieces_between_partitions_reduces_sequence_count(
    spark, chance, encoder
):
    docs = make_documents(spark, ["a " * chance.randint(18, 48) for _ in range(1600)])
    baseline, exchanged = (
        pack_documents(docs, encoder, 100, 25, exchanges).collect()
        for exchanges in (0, 2)
    )
    assert len(group_and_validate_sequences(exchanged, 100)) < len(
        group_and_validate_sequences(baseline, 100)
    )
    sequence_counts = Counter(
        (pieces[0].exchange, pieces[0].partition)
        for pieces in group_and_validate_sequences(exchanged, 100).values()
    )
    assert all(
        p.lower_bound
        <= p.partition_sequences
        == sequence_counts[p.exchange, p.partition]
        for p in exchanged
    )
    assert all(
        p.lower_bound == p.partition_sequences for p in exchanged if p.exchange < 2
    )


def test_empty_table(spark, encoder):
    assert (
        assemble_sequences(pack_documents(make_documents(spark, []), encoder)).count()
        == 0
    )


def test_job_wastes_at_most_one_sequence(spark, library_ids):
    pieces = queries.packed_pieces(spark, data_folder("sf0.01")).collect()
    expected = []
    for doc in sample_documents():
        ids = np.array([*library_ids(doc["text"]), 1], "<u4")
        chunks = enumerate(np.split(ids, range(4096, len(ids), 4096)))
        expected += [
            (doc["doc_id"], i, 4096 * i, len(chunk), zlib.crc32(chunk))
            for i, chunk in chunks
        ]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert (
        len(group_and_validate_sequences(pieces, 4096))
        < sum(piece.length for piece in pieces) / 4096 + 2
    )
