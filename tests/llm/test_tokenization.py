import base64
import hashlib
import random
import struct
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from claimbook.llm import queries
from claimbook.llm.batches import slice_by_bytes, to_byte_buffer, from_byte_buffer
from claimbook.llm.bpe import ByteLevelBpe, tokenizer_from_ranks
from claimbook.llm.encoder import (
    BatchEncoder,
    byte_level_alphabet,
    resolve_tokenizer_path,
)
from claimbook.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    get_physical_plan,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_dataframe, collect_tuples

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *" \n\t\r'.,!|<st1éàß語。😀\x00\x1c\x85\xa0\u1680\u180e\u2003\u2029\u3000",
    "  ",
    "'re",
    "<|endoftext|>",
]
TEXTS = [*EDGE_CASE_TEXTS, prose(1, 3000)]


def build_reference_encoder(name=queries.RANKS):
    lines = Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return BatchEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteLevelBpe(spark, resolve_tokenizer_path(queries.RANKS))


@settings(max_examples=1000, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=4
    )
)
def test_splitting_texts_preserves_pre_tokens_and_token_ids(
    encoder, library_ids, texts
):
    def pre_tokenize(parts):
        return [
            token
            for part in parts
            for token, _ in encoder.tokenizer.pre_tokenizer.pre_tokenize_str(part)
        ]

    batch = pa.array(texts, pa.string())
    data, text_offsets = to_byte_buffer(batch)
    assert pre_tokenize(
        from_byte_buffer(data, encoder._cuts(data, text_offsets))
        .cast(pa.string())
        .to_pylist()
    ) == pre_tokenize(texts)
    ids, offsets = encoder.ids(batch)
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


@pytest.mark.parametrize("stretch_bytes", [1, 2, 7, 64])
def test_encoding_is_independent_of_chunk_size(
    tokenizer_path, library_ids, stretch_bytes
):
    rng = random.Random(stretch_bytes)
    texts = [
        "",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 20))) for _ in range(40)),
        "語。" * 9,
        "",
    ]
    encoder = BatchEncoder(
        Path(tokenizer_path).read_text(encoding="utf-8"), stretch_bytes
    )
    ids, offsets = encoder.ids(pa.array(texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))
    assert encoder.lengths(pa.array(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_token_counting_peak_memory_is_below_text_size(tokenizer_path, library_ids):
    passage = prose(1, 100) + "\n"
    texts = pa.array([passage * 500])
    encoder = BatchEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), 100_000)
    tracemalloc.start()
    try:
        lengths, (_, peak_bytes) = (
            encoder.lengths(texts),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert lengths.tolist() == [500 * len(library_ids(passage))]
    assert peak_bytes < texts.nbytes / 2


def test_batches_are_balanced_by_bytes():
    slices = slice_by_bytes(pa.array([4, 6, 1, 50, 0, 5, 5, 1]), 10)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_token_counts_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    counts_df = count_tokens(
        with_conflicting_columns(corpus(spark, TEXTS)).coalesce(2),
        resolve_tokenizer_path(name),
        100,
    )
    assert sorted(collect_tuples(counts_df)) == [
        (
            doc_id,
            len((text or "").encode()),
            len(tokenizer.encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in enumerate(TEXTS)
    ]


def test_sample_document_token_counts(spark, sample_data, sample_texts, library_ids):
    lengths = {doc_id: len(library_ids(text)) for doc_id, text in sample_texts.items()}
    limit = lengths[0]
    counts_df = queries.token_counts(spark, sample_data, limit)
    expected = sorted(
        (doc_id, length, length > limit) for doc_id, length in lengths.items()
    )
    assert (
        sorted(collect_tuples(counts_df, "doc_id", "n_tokens", "over_limit"))
        == expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_byte_level_alphabet_matches_standard():
    characters = byte_level_alphabet()
    assert set(characters) == set(ByteLevel.alphabet())
    assert (characters[ord("a")], characters[ord(" ")], characters[ord("\n")]) == (
        "a",
        "Ġ",
        "Ċ",
    )


@pytest.mark.parametrize("name", [queries.RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_bpe_encoding_matches_reference_and_round_trips(spark, name):
    bpe = ByteLevelBpe(spark, resolve_tokenizer_path(name))
    reference_tokenizer = tokenizer_from_ranks(resolve_tokenizer_path(name))
    encoded_df = bpe.encode(
        with_conflicting_columns(corpus(spark, TEXTS)).coalesce(2), batch_bytes=100
    )
    reference_encode = build_reference_encoder(name)
    rows = sorted(collect_tuples(encoded_df.withColumn("decoded", bpe.decode("ids"))))
    for (_, ids, starts, ends, decoded), text in zip(rows, TEXTS, strict=True):
        assert decoded == (text or "")
        assert ids == reference_encode(decoded)
        assert list(zip(starts, ends)) == reference_tokenizer.encode(decoded).offsets


def test_sample_documents_round_trip(spark, sample_data, sample_texts):
    reference_encode = build_reference_encoder()

    def compute_count_and_digests(text):
        ids = reference_encode(text)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = sorted(
        (doc_id, *compute_count_and_digests(text or ""))
        for doc_id, text in sample_texts.items()
    )
    assert (
        sorted(collect_tuples(queries.bpe_round_trip(spark, sample_data))) == expected
    )


def test_multibyte_character_split_across_tokens(spark, bpe):
    encoded_df = bpe.encode(corpus(spark, ["a😀"]))
    head = F.slice("ids", 1, 2)
    tail = F.slice("ids", 3, 9)
    decoded_df = encoded_df.select(
        "starts", bpe.decode(head), bpe.decode_bytes(head), bpe.decode_bytes(tail)
    )
    [(starts, head_text, head_bytes, tail_bytes)] = collect_tuples(decoded_df)
    assert (starts, head_text, head_bytes + tail_bytes) == (
        [0, 1, 1],
        "a\ufffd",
        "a😀".encode(),
    )


def test_decoding_null_empty_and_unknown_ids(spark, bpe):
    def decode(*arrays):
        return collect_tuples(
            make_dataframe(spark, "ids array<int>", [(ids,) for ids in arrays])
            .coalesce(1)
            .select(bpe.decode("ids"))
        )

    assert decode(None, [], [64]) == [(None,), ("",), ("a",)]
    for unknown_id in (None, 10**6):
        with pytest.raises(PythonException):
            decode([unknown_id])


def test_handles_duplicates_null_ids_and_empty_input(spark, bpe, tokenizer_path):
    documents_df = corpus(spark, [(1, "a b"), (1, "a b"), (None, "a")]).coalesce(1)
    assert collect_multiset(count_tokens(documents_df, tokenizer_path)) == {
        (1, 3, 2): 2,
        (None, 1, 1): 1,
    }
    assert collect_multiset(bpe.encode(documents_df), "doc_id", F.size("ids")) == {
        (1, 2): 2,
        (None, 1): 1,
    }
    assert (
        collect_tuples(count_tokens(corpus(spark, []), tokenizer_path))
        == collect_tuples(bpe.encode(corpus(spark, [])))
        == []
    )
