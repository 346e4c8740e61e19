"""Line-level quality filtering: remove non-prose lines, then drop documents that lose too much text.

Each document is evaluated independently, in a single pass with no shuffle.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.batches import to_byte_buffer, make_text_udf
from claimbook.llm.columns import (
    nest_document,
    with_columns_once,
    null_to_empty,
    unnest_document,
)
from claimbook.llm.ngrams import NGrams

# Site menu link labels, classified as navigation only when they match the whole line.
MENU_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases from legal footers, consent banners and other page boilerplate, matched anywhere in a short line.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = ".!?…。！？؟।"
_MENU_SEPARATOR = " [|>»›·•]"
_REPEATED_PUNCTUATION = "[!?#*$%&]{2,}"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line fails `navigation` if it is a menu label, or has two or more menu separators that are on average at
    most `separator_spacing` characters apart. It fails `boilerplate` if it contains a boilerplate phrase and has
    at most `boilerplate_chars` characters. It fails `punctuation` if runs such as `!!` or `###` reach the same
    density threshold as menu separators, or if more than `max_unfinished_share` of it follows its last sentence
    terminator.
    """

    menu_labels: tuple[str, ...] = MENU_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    separator_spacing: int = 30
    boilerplate_chars: int = 200
    max_unfinished_share: float = 0.5
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, quality metrics, the filter result and `clean_text` for each input row.

    Metrics are computed on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of
    an earlier line) and `n_repeat_words` (words covered by repeated trigrams). `base_failed` flags texts that are
    too short or too repetitive. `n_<rule>_lines` counts the lines removed by each rule, `lost_share` is the
    fraction of characters removed, excluding newlines, and `kept` is true if the document passes.

    Blank lines pass every rule. Null text is treated as empty and fails as too short. Rows with null or
    duplicate ids are evaluated normally, and columns other than `doc_id` and `text` are ignored.
    """
    removed_line_counts = {
        f"n_{rule}_lines": F.size("faults") - F.size(F.array_remove("faults", rule))
        for rule in LINE_RULES
    }
    evaluated = _apply_quality_rules(
        documents.select("doc_id", "text"), rules
    ).withColumns(removed_line_counts)
    non_blank_lines = F.filter("lines", lambda line: _trim_whitespace(line) != "")
    n_dup_lines = (
        F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
    ).cast("long")
    return evaluated.select(
        "document.doc_id",
        "words.n_words",
        "words.word_chars",
        "words.n_symbols",
        n_dup_lines.alias("n_dup_lines"),
        "words.n_repeat_words",
        "base_failed",
        "kept",
        *removed_line_counts,
        "lost_share",
        "clean_text",
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all input columns and failed lines removed from `text`."""
    return unnest_document(
        _apply_quality_rules(documents, rules).where("kept"), F.col("clean_text")
    )


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    text = null_to_empty("document.text")
    metrics_schema = (
        "n_words long, word_chars long, n_symbols long, n_repeat_words long"
    )
    word_metrics_udf = make_text_udf(
        documents.sparkSession, _compute_word_metrics, metrics_schema
    )
    df = with_columns_once(
        nest_document(documents),
        words=word_metrics_udf(text),
        lines=F.split(text, "\n"),
    )
    df = with_columns_once(
        df,
        faults=F.transform(
            "lines", lambda line: _first_failed_rule(_trim_whitespace(line), rules)
        ),
    )
    df = with_columns_once(
        df, passed=F.filter("lines", lambda _, index: F.get("faults", index).isNull())
    )

    n_words = F.col("words.n_words")
    n_repeat_words = F.col("words.n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    total_chars, passed_chars = (
        F.length(F.array_join(column, "")) for column in ("lines", "passed")
    )
    removed_fraction = F.zeroifnull(
        F.try_divide(total_chars - passed_chars, total_chars)
    )
    return df.withColumns(
        {
            "base_failed": base_failed,
            "lost_share": removed_fraction,
            "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
            "clean_text": F.array_join("passed", "\n"),
        }
    )


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE.decode()))


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    length = F.length(line)

    def is_dense(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
            F.lit(2), length / rules.separator_spacing
        )

    is_menu_label = line.rlike(rf"(?iU)^\W*{_phrases_to_regex(rules.menu_labels)}\W*$")
    has_boilerplate = line.rlike(
        rf"(?iU)\b{_phrases_to_regex(rules.boilerplate_phrases)}\b"
    )
    suffix = F.right(line, (length * rules.max_unfinished_share).cast("int") + 1)
    return (
        F.when(length == 0, None)
        .when(is_menu_label | is_dense(_MENU_SEPARATOR), "navigation")
        .when((length <= rules.boilerplate_chars) & has_boilerplate, "boilerplate")
        .when(
            is_dense(_REPEATED_PUNCTUATION) | ~suffix.rlike(f"[{_SENTENCE_ENDS}]"),
            "punctuation",
        )
    )


def _phrases_to_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _compute_word_metrics(texts: pa.Array) -> pa.Array:
    data, bounds = to_byte_buffer(texts)

    def count_chars(characters: bytes) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters))
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), bounds))

    ngrams = NGrams(texts, _REPEAT_WINDOW)
    ngram_ids = ngrams.numbers(per_text=True)
    repeated_indices = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    doc_indices = ngrams.owner[repeated_indices]
    # Count only words not covered by the previous repeated n-gram. Offset texts by one window so they cannot overlap.
    new_word_counts = np.diff(
        repeated_indices + _REPEAT_WINDOW * doc_indices, prepend=-_REPEAT_WINDOW
    ).clip(max=_REPEAT_WINDOW)
    metrics = {
        "n_words": ngrams.n_words,
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(_WHITE_SPACE),
        "n_symbols": count_chars(_SYMBOLS),
        "n_repeat_words": np.bincount(doc_indices, new_word_counts, len(texts)).astype(
            np.int64
        ),
    }
    return pa.record_batch(metrics).to_struct_array()
