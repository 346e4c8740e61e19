import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.llm import queries
from claimbook.llm.packing import SequenceCapacity, best_fit, pack_documents
from tests.llm.support import EDGE_CASE_TEXTS, corpus, prose, with_conflicting_columns
from tests.support import collect_multiset, collect_tuples


def reference_pieces(doc_id, token_ids, max_tokens):
    starts = [
        0,
        *range((len(token_ids) - 1) % max_tokens + 1, len(token_ids), max_tokens),
    ]
    for piece_index, (start, end) in enumerate(
        zip(starts, [*starts[1:], len(token_ids)])
    ):
        yield doc_id, piece_index, start, end - start, struct.pack(
            f"<{end - start}I", *token_ids[start:end]
        )


def validate_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the piece lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.pieces
        assert (
            len(lengths) == 1
            or sum(length**2 for length in lengths) <= capacity.limits[2]
        )
    return [[length for _, length in pieces] for pieces in sequences.values()]


def pack_and_validate(lengths, capacity):
    return validate_sequences(
        zip(*best_fit(np.array(lengths, int), capacity), lengths), capacity
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), max_size=60), st.integers(1, 6), st.integers(1, 400)
)
def test_packing_respects_capacity_limits(lengths, max_pieces, max_attention):
    sequences = pack_and_validate(
        lengths, SequenceCapacity(20, max_pieces, max_attention)
    )
    assert sorted(sum(sequences, [])) == sorted(lengths)


def test_capacity_limits_and_weights_affect_placement():
    assert pack_and_validate([5, 7, 3], SequenceCapacity(10)) == [[5], [7, 3]]
    assert pack_and_validate([4, 4, 5, 2], SequenceCapacity(10)) == [[4, 4, 2], [5]]
    assert pack_and_validate([4, 4, 5, 2], SequenceCapacity(10, pieces=2)) == [
        [4, 4],
        [5, 2],
    ]
    assert pack_and_validate([5, 7, 3], SequenceCapacity(10, attention=57)) == [
        [5, 3],
        [7],
    ]
    assert pack_and_validate([5, 7, 3], SequenceCapacity(10, attention=58)) == [
        [5],
        [7, 3],
    ]
    assert pack_and_validate([4, 4, 7, 2], SequenceCapacity(10, weights=(0, 0, 1))) == [
        [4, 4],
        [7, 2],
    ]
    assert pack_and_validate([9, 1], SequenceCapacity(10, attention=50)) == [[9], [1]]
    with pytest.raises(ValueError):
        pack_and_validate([11], SequenceCapacity(10))


def test_packs_edge_case_documents_across_multiple_pools(
    spark, tokenizer_path, library_ids
):
    boundary_texts = ["a" + " a" * extra for extra in (61, 62, 63, 126)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, prose(1, 2000)]),
        *[(None, prose(2, 1))] * 30,
        *[(3, "x y")] * 30,
    ]
    capacity = SequenceCapacity(64, pieces=4)
    packed_df = pack_documents(
        with_conflicting_columns(corpus(spark, rows)).coalesce(2),
        tokenizer_path,
        2,
        capacity,
        1000,
    )
    expected = Counter(
        piece
        for doc_id, text in rows
        for piece in reference_pieces(doc_id, [*library_ids(text), 2], 64)
    )
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    validate_sequences(
        collect_tuples(packed_df, "sequence_id", "offset", "length"), capacity
    )


def test_sample_documents_pack_within_one_percent_of_optimal(
    spark, sample_data, sample_texts, library_ids
):
    packed_df = queries.packed_sequences(spark, sample_data)
    expected = Counter(
        (*metadata, zlib.crc32(ids))
        for doc_id, text in sample_texts.items()
        for *metadata, ids in reference_pieces(doc_id, [*library_ids(text), 2], 1024)
    )
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequences = validate_sequences(
        collect_tuples(packed_df, "sequence_id", "offset", "length"), SequenceCapacity()
    )
    assert len(sequences) <= 1.01 * math.ceil(sum(map(sum, sequences)) / 1024)


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert collect_tuples(pack_documents(corpus(spark, []), tokenizer_path, 2)) == []
