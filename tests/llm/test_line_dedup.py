import random
from string import whitespace

import pytest
from pyspark.sql import functions as F

from claimbook.llm import queries
from claimbook.llm.line_dedup import (
    Chunking,
    deduplicate_lines,
    line_chunks,
    remove_repeated_chunks,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    NO_BROADCASTS,
    EDGE_CASE_TEXTS,
    corpus,
    get_physical_plan,
    prose,
    sentence,
    with_conflicting_columns,
)
from tests.support import collect_multiset, settings, collect_tuples


def reference_line_dedup(texts, min_lines=2):
    """Scan windows of `min_lines` non-blank lines in order, dropping lines repeated after a window's first occurrence."""
    first_ends, result = {}, {}
    for doc_id, text in sorted(texts.items()):
        lines, dropped = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(whitespace)
        ]
        for start, end in zip(non_blank_indices, non_blank_indices[min_lines - 1 :]):
            first_end = first_ends.setdefault(
                tuple(lines[start : end + 1]), (doc_id, end)
            )
            dropped.update(i for i in range(start, end + 1) if (doc_id, i) > first_end)
        result[doc_id] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in dropped
        )
    return result


@pytest.mark.parametrize(
    "chunking", [Chunking(), Chunking(window=3, min_lines=4, max_lines=64)]
)
def test_chunks_cover_text_without_gaps_or_overlap(spark, chunking):
    text = prose(1, 300)
    chunks = sorted(
        collect_tuples(
            line_chunks(corpus(spark, [text]), chunking),
            "first_line",
            "n_lines",
            "content",
        )
    )
    assert "\n".join(content for *_, content in chunks) == text
    assert all(
        chunking.min_lines <= count <= chunking.max_lines for _, count, _ in chunks
    )


def test_detects_duplicate_passage_at_any_offset(spark):
    passage = prose("shared", 60)
    texts = [
        passage,
        *(
            f"{prose(offset, offset)}\n{passage}\n{prose(-offset, 3)}"
            for offset in range(1, 8)
        ),
    ]
    result = dict(
        collect_tuples(deduplicate_lines(corpus(spark, texts)), "doc_id", "text")
    )
    assert result[0] == passage
    for offset in range(1, 8):
        assert result[offset].startswith(prose(offset, offset)) and result[
            offset
        ].endswith(prose(-offset, 3))
        assert not set(passage.split("\n")[8:-8]) & set(result[offset].split("\n"))


@pytest.mark.parametrize("n_lines", range(2, 7))
def test_short_duplicate_passage_is_fully_removed_regardless_of_context(spark, n_lines):
    passage = "\n".join(sentence(f"shared/{line_no}", 27) for line_no in range(n_lines))
    contexts = [
        (prose(f"before {seed}", 3), prose(f"after {seed}", 3)) for seed in range(20)
    ]
    texts = [f"{prefix}\n{passage}\n{suffix}" for prefix, suffix in contexts]
    result_df = deduplicate_lines(corpus(spark, texts)).orderBy("doc_id")
    expected_deduped = [
        (f"{prefix}\n{suffix}", n_lines, [(3, n_lines, 0)])
        for prefix, suffix in contexts[1:]
    ]
    assert collect_tuples(result_df, "text", "n_removed_lines", "removed") == [
        (texts[0], 0, []),
        *expected_deduped,
    ]


def test_overlapping_duplicates_are_reported_once_with_first_doc_id(spark):
    a, b, c, d = map(sentence, range(4))
    embedded_pair = [prose(1, 5), a, b, prose(2, 5)]
    texts = [
        "\n".join(lines)
        for lines in (
            [a, b],
            [b, c],
            [a, b, c],
            [d, d, d],
            embedded_pair,
            embedded_pair,
        )
    ]
    result_df = (
        deduplicate_lines(corpus(spark, texts))
        .where("n_removed_lines > 0")
        .orderBy("doc_id")
    )
    assert collect_tuples(result_df) == [
        (2, "", 3, [(0, 2, 0), (2, 1, 1)]),
        (3, f"{d}\n{d}", 1, [(2, 1, 3)]),
        (4, f"{prose(1, 5)}\n{prose(2, 5)}", 2, [(5, 2, 0)]),
        (5, "", 12, [(0, 5, 4), (5, 2, 0), (7, 5, 4)]),
    ]


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    xxhash64 = F.xxhash64

    def colliding_hash(*columns):
        return (
            F.lit(0)
            if isinstance(columns[0], str) and columns[0] == "content"
            else xxhash64(*columns)
        )

    monkeypatch.setattr(F, "xxhash64", colliding_hash)
    texts = {
        seed: f"{prose(seed, 3)}\n{prose('shared', 2)}\n{prose(-seed, 3)}"
        for seed in range(1, 6)
    }
    result = dict(
        collect_tuples(
            deduplicate_lines(corpus(spark, texts.items())), "doc_id", "text"
        )
    )
    assert result == reference_line_dedup(texts) != texts


@pytest.mark.parametrize(
    "chunking", [Chunking(), Chunking(window=3, min_lines=4, max_lines=64)]
)
def test_matches_reference_on_heavily_duplicated_corpus(spark, chunking):
    rng = random.Random(0)
    parts = [prose(seed, rng.randint(1, 9)) for seed in range(12)] + [
        "",
        " ",
        "same.\n" * 40,
    ]
    texts = dict(
        enumerate(
            [*("\n".join(rng.choices(parts, k=4)) for _ in range(80)), *EDGE_CASE_TEXTS]
        )
    )
    df = corpus(spark, texts.items())
    with settings(spark, NO_BROADCASTS):
        result = dict(collect_tuples(deduplicate_lines(df, chunking), "doc_id", "text"))
    assert result == reference_line_dedup(texts, chunking.min_lines) != texts


def test_sample_documents_match_reference(spark, sample_data, sample_texts):
    result_df = queries.deduplicated_lines(spark, sample_data)
    expected = reference_line_dedup(sample_texts)
    assert dict(collect_tuples(result_df, "doc_id", "text")) == expected != sample_texts
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


def test_preserves_single_line_duplicates_and_non_identical_chunks(spark):
    pair = prose(1, 2)
    texts = [
        sentence(0),
        sentence(0),
        pair,
        pair.upper(),
        pair + " ",
        pair.replace("\n", "\n\n"),
        pair,
    ]
    result_df = deduplicate_lines(corpus(spark, texts)).orderBy("doc_id")
    assert collect_tuples(result_df, "text", "n_removed_lines") == [
        *((text, 0) for text in texts[:-1]),
        ("", 2),
    ]
    assert collect_tuples(result_df, "removed")[-1] == ([(0, 2, 2)],)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text_a, text_b = prose(1), prose(2)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_a),
        (5, text_b),
        (None, None),
        (8, ""),
    ]
    df = with_conflicting_columns(corpus(spark, rows))
    expected = {(5, text_a): 2, (5, text_b): 1, (None, None): 1, (8, ""): 1}
    assert collect_multiset(deduplicate_lines(df), "doc_id", "text") == expected | {
        (None, ""): 1,
        (7, ""): 1,
    }
    assert collect_multiset(remove_repeated_chunks(df)) == {
        (*row, *CONFLICTING_COLUMNS): count for row, count in expected.items()
    }


def test_removes_duplicate_of_very_long_text(spark):
    text = "\n".join(f"line {line_no}" for line_no in range(100_000))
    assert collect_tuples(remove_repeated_chunks(corpus(spark, [text, text]))) == [
        (0, text)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(deduplicate_lines(corpus(spark, []))) == []


def test_chunking_rejects_min_lines_below_two():
    with pytest.raises(ValueError):
        Chunking(min_lines=1)
