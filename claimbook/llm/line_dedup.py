"""Deduplicate spans of lines that occur more than once in a corpus.

Exact copies and the bulk of long passages are found by content-defined chunking. A rolling hash is computed over a
text's line hashes, and a chunk ends at each local minimum. Boundaries therefore depend on nearby lines only: a
passage is split at the same points wherever it appears, except near its ends.

Those ends, and passages too short to contain a chunk, are found with sliding windows that start at every line. As
windows overlap, they hold several times the bytes of the chunks, so they are compared only where chunk
deduplication left a line.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.columns import (
    nest_document,
    with_columns_once,
    null_to_empty,
    unnest_document,
)
from claimbook.operators.joins import lookup_join
from claimbook.operators.key_filter import split_by_keys
from claimbook.scratch import stage_as_parquet

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Chunking:
    """Content-defined chunking parameters. Blank lines are not counted.

    The rolling hash covers `window` lines. Chunks have at least `min_lines` lines and about twice as many on
    average. A span without a boundary, such as a single line repeated many times, is split every `max_lines`.
    Every repeated span of `min_lines` lines or more is found, regardless of chunk boundaries.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self):
        if self.window < 1 or not 2 <= self.min_lines <= self.max_lines:
            raise ValueError(
                "Chunking needs window >= 1 and 2 <= min_lines <= max_lines"
            )


def deduplicate_lines(
    documents: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_removed_lines` and `removed` for each input row.

    Among byte-identical spans, the first occurrence is kept, ordered by `doc_id` (nulls last) and then by position
    in the text. The others are removed, except for lines that overlap the first. `removed` lists disjoint spans
    with `first_line` (zero-based), `n_lines` and `kept_in`, the document with the first occurrence. That occurrence
    loses a line only if the line is also part of another duplicate. `n_removed_lines` is the total of `n_lines`.

    Null, empty and single-line texts are returned unchanged. Rows with the same id and text are one document and
    share its result; different texts with the same id are separate documents, in a deterministic order. Other
    columns are ignored.
    """
    n_removed_lines = F.aggregate(
        "removed.n_lines", F.lit(0).cast("long"), lambda total, n_lines: total + n_lines
    )
    return _with_removed_spans(documents.select("doc_id", "text"), chunking).select(
        "doc_id",
        F.col("new_text").alias("text"),
        n_removed_lines.alias("n_removed_lines"),
        "removed",
    )


def remove_repeated_chunks(
    documents: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Deduplicate text as in `deduplicate_lines`, preserving all columns and dropping rows that become blank."""
    df = _with_removed_spans(documents, chunking)
    return unnest_document(
        df.where((F.size("removed") == 0) | _is_non_blank(F.col("new_text"))),
        F.col("new_text"),
    )


def line_chunks(documents: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Return one row per chunk: `doc_id`, `text_hash`, `first_line`, `n_lines` and `content`."""
    df = _split_lines(documents, chunking.min_lines)
    df = with_columns_once(
        df,
        hashes=F.transform("filled", lambda index: F.xxhash64(F.get("lines", index))),
    )
    df = with_columns_once(
        df,
        rolling=F.transform(
            "hashes", lambda _, index: _rolling_hash(index, chunking.window)
        ),
    )
    ends = F.transform(
        "rolling",
        lambda _, index: F.when(
            _is_chunk_boundary(index, chunking.min_lines), index + 1
        ),
    )
    df = with_columns_once(df, ends=F.array_compact(ends))

    def build_spans_before(end: Column, boundary_index: Column) -> Column:
        previous_end = F.zeroifnull(F.get("ends", boundary_index - 1))
        starts = F.sequence(
            previous_end, end - chunking.min_lines, F.lit(chunking.max_lines)
        )
        return F.transform(
            starts,
            lambda start: _line_span(start, F.least(start + chunking.max_lines, end)),
        )

    return df.select(
        *_DOCUMENT_KEYS, F.inline(F.flatten(F.transform("ends", build_spans_before)))
    )


def _line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return one row per sliding window of `window_size` non-blank lines, with the schema of `line_chunks`."""
    starts = F.sequence(F.lit(0), F.size("filled") - window_size)
    windows = F.transform(starts, lambda start: _line_span(start, start + window_size))
    return _split_lines(documents, window_size).select(
        *_DOCUMENT_KEYS, F.inline(windows)
    )


def _split_lines(documents: DataFrame, min_non_blank: int) -> DataFrame:
    """Split texts into `lines`, keeping texts with at least `min_non_blank` non-blank lines (indexed by `filled`)."""
    text = null_to_empty("text")
    df = with_columns_once(
        documents.select("doc_id", "text"),
        text_hash=F.xxhash64(text),
        lines=F.split(text, "\n"),
    )
    non_blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(_is_non_blank(line), index))
    )
    return with_columns_once(df, filled=non_blank_indices).where(
        F.size("filled") >= min_non_blank
    )


def _is_non_blank(text: Column) -> Column:
    return text.rlike(r"\S")


def _rolling_hash(index: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash: the XOR of the window's line hashes, each rotated by its lag from `index`."""

    def rotate_line_hash(lag: int) -> Column:
        line_hash = F.zeroifnull(F.get("hashes", index - lag))
        return F.shiftleft(line_hash, lag).bitwiseOR(
            F.shiftrightunsigned(line_hash, 64 - lag)
        )

    return reduce(
        lambda acc, x: acc.bitwiseXOR(x), map(rotate_line_hash, range(window))
    )


def _is_chunk_boundary(index: Column, min_lines: int) -> Column:
    current_hash = F.get("rolling", index)
    last_index = F.size("rolling") - 1
    neighbours = [
        F.get("rolling", index + offset)
        for offset in range(1 - min_lines, min_lines)
        if offset
    ]
    is_local_min = reduce(
        operator.and_, [current_hash < neighbour for neighbour in neighbours]
    )
    return (index == last_index) | (is_local_min & (index + min_lines <= last_index))


def _line_span(start: Column, end: Column) -> Column:
    """Build the span of non-blank lines `start` to `end - 1`, including any blank lines between them."""
    first_line = F.get("filled", start)
    n_lines = F.get("filled", end - 1) - first_line + 1
    content = F.array_join(
        F.transform(F.sequence(first_line, first_line + n_lines - 1), _line_at), "\n"
    )
    return F.struct(
        first_line.alias("first_line"),
        n_lines.alias("n_lines"),
        content.alias("content"),
    )


def _line_at(index: Column) -> Column:
    # Unlike `slice`, this does not unpack the whole array, which would be quadratic in a long text.
    return F.get("lines", index)


def _line_position(line_col: str) -> Column:
    """Build the sort key that determines which occurrence of a line is the first."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        *_DOCUMENT_KEYS,
        F.col(line_col).alias("line")
    )


def _explode_lines(spans: DataFrame) -> DataFrame:
    return spans.drop("content").withColumn(
        "line", F.explode(F.sequence("first_line", "last_line"))
    )


def _find_duplicate_candidates(spans: DataFrame) -> DataFrame:
    """Return a superset of the spans with a duplicate `hash`, adding `last_line`. Only hashes are shuffled."""
    spans = spans.withColumns(
        {
            "hash": F.xxhash64("content"),
            "last_line": F.col("first_line") + F.col("n_lines") - 1,
        }
    )
    duplicate_hashes = spans.groupBy("hash").count().where(F.col("count") > 1)
    return stage_as_parquet(split_by_keys(spans, duplicate_hashes, ["hash"])[0])


def _find_duplicate_lines(spans: DataFrame) -> DataFrame:
    """Return each `line` of a span that sorts after `first`, the end position of the first byte-identical span."""
    first_occurrences = spans.groupBy("content").agg(
        F.min(_line_position("last_line")).alias("first")
    )
    lines = _explode_lines(lookup_join(spans, first_occurrences, ["content"]))
    return lines.where(_line_position("line") > F.col("first")).select(
        *_DOCUMENT_KEYS, "line", "first"
    )


def _find_unresolved_windows(windows: DataFrame, removed_lines: DataFrame) -> DataFrame:
    """Return all windows of each hash for which a later occurrence has a line not in `removed_lines`.

    The result may also include the windows of other hashes (false positives).
    """
    lines = lookup_join(
        _explode_lines(windows),
        removed_lines,
        [*_DOCUMENT_KEYS, "line"],
        match_nulls=True,
    )
    position = _line_position("last_line")
    is_unresolved = F.max(F.when(F.isnull("first"), position)) > F.min(position)
    unresolved_hashes = (
        lines.groupBy("hash").agg(is_unresolved.alias("is_open")).where("is_open")
    )
    return split_by_keys(windows, stage_as_parquet(unresolved_hashes), ["hash"])[0]


def _collect_removed_spans(removed_lines: DataFrame) -> DataFrame:
    """Merge lines into `removed` spans per document. A line in several duplicates is attributed to the earliest."""
    lines = removed_lines.groupBy(*_DOCUMENT_KEYS, "line").agg(
        F.min("first").getField("doc_id").alias("kept_in")
    )
    df = lines.groupBy(_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("line", "kept_in"))).alias("gone")
    )

    def mark_span_start(current: Column, index: Column) -> Column:
        previous = F.get("gone", index - 1)
        continues_span = previous.line.eqNullSafe(
            current.line - 1
        ) & previous.kept_in.eqNullSafe(current.kept_in)
        return F.when(~continues_span, index)

    def build_span(start: Column, span_index: Column) -> Column:
        head = F.get("gone", start)
        end = F.coalesce(F.get("starts", span_index + 1), F.size("gone"))
        return F.struct(
            head.line.alias("first_line"),
            (end - start).alias("n_lines"),
            head.kept_in.alias("kept_in"),
        )

    df = with_columns_once(
        df, starts=F.array_compact(F.transform("gone", mark_span_start))
    )
    return df.select(
        *_DOCUMENT_KEYS, F.transform("starts", build_span).alias("removed")
    )


def _find_repeated_spans(documents: DataFrame, chunking: Chunking) -> DataFrame:
    """Return the `removed` spans of each document that has lines to remove."""
    chunk_duplicates = stage_as_parquet(
        _find_duplicate_lines(
            _find_duplicate_candidates(line_chunks(documents, chunking))
        ).distinct()
    )
    windows = _find_duplicate_candidates(_line_windows(documents, chunking.min_lines))
    return _collect_removed_spans(
        chunk_duplicates.unionByName(
            _find_duplicate_lines(_find_unresolved_windows(windows, chunk_duplicates))
        )
    )


def _with_removed_spans(documents: DataFrame, chunking: Chunking) -> DataFrame:
    repeated_spans = stage_as_parquet(_find_repeated_spans(documents, chunking))
    text = F.col("document.text")
    df = nest_document(documents).select(
        "document",
        "document.doc_id",
        F.xxhash64(null_to_empty(text)).alias("text_hash"),
    )
    candidates, unchanged = split_by_keys(df, repeated_spans, _DOCUMENT_KEYS)
    df = lookup_join(
        candidates, repeated_spans, _DOCUMENT_KEYS, match_nulls=True
    ).unionByName(unchanged, allowMissingColumns=True)

    def get_kept_lines_before(span_index: Column) -> Column:
        previous_span = F.get("removed", span_index - 1)
        next_span = F.get("removed", span_index)
        start = F.zeroifnull(previous_span.first_line + previous_span.n_lines)
        end = F.coalesce(next_span.first_line, F.size("lines"))
        return F.when(
            start < end, F.transform(F.sequence(start, end - 1), _line_at)
        ).otherwise(F.array())

    df = with_columns_once(
        df, lines=F.when(F.isnotnull("removed"), F.split(text, "\n"))
    )
    remaining_text = F.array_join(
        F.flatten(
            F.transform(F.sequence(F.lit(0), F.size("removed")), get_kept_lines_before)
        ),
        "\n",
    )
    df = with_columns_once(
        df, new_text=F.when(F.isnull("removed"), text).otherwise(remaining_text)
    )
    return df.withColumn("removed", F.coalesce("removed", F.array()))
