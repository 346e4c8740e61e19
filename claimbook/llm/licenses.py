"""Detect licence text in documents using a positional index of rare words.

Each template word is weighted by its inverse document frequency (IDF) in the corpus. The highest-weighted words
become anchors, enough of them that no match can reach the minimum score without one. For each anchor found in a
document, the index gives the candidate templates; their postings are intersected with the words at the same
relative positions, and their key phrases are verified.

The corpus is read twice: once for the frequencies and once for the scan. Only excerpts with an anchor are kept.
"""

import json
import math
import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.columns import ascii_lower, with_columns_once, null_to_empty
from claimbook.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from claimbook.scratch import stage_as_parquet

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_EXCERPT_STRIDE = 256
_INDEX_SCHEMA = (
    "anchor string, anchor_place int, template int, label string, "
    "postings array<struct<word string, weight double>>, phrases array<struct<place int, words array<string>>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.6,
    max_shift: int = 2,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licence `matches`, sorted by position, for each input row.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. A match has `place`, the
    zero-based word position of its first key phrase, the index of its `template`, that template's `label`, and a
    `score`: the fraction of the template's weight that matched, each word within `max_shift` words of its position.

    Null and empty texts have no words and no matches. Rows with null or duplicate ids are scanned like any other,
    and other columns are ignored.
    """
    if not templates:
        raise ValueError("There must be at least one template")
    words = F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )
    tokenized = documents.select("doc_id", words.alias("words"))
    weights = _compute_idf(
        tokenized, {word for template in templates for word in _words(template.text)}
    )
    entries = [
        entry
        for template_id, template in enumerate(templates)
        for entry in _build_index_entries(template_id, template, weights, min_score)
    ]

    overlap = max(len(entry["postings"]) for entry in entries) + 2 * max_shift
    excerpts = _extract_excerpts({entry["anchor"] for entry in entries}, overlap)
    scanned = tokenized.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        excerpts.alias("excerpts"),
    )
    scanned = stage_as_parquet(
        scanned.withColumn("row", F.monotonically_increasing_id())
    )

    index = F.from_json(F.lit(json.dumps(entries)), f"array<struct<{_INDEX_SCHEMA}>>")
    excerpt_words = scanned.select("row", F.inline("excerpts")).select(
        "*", F.posexplode("words").alias("hit_place", "anchor")
    )
    # The index is safe to broadcast: its size depends on the templates, not on the corpus.
    candidates = excerpt_words.join(
        F.broadcast(documents.sparkSession.range(1).select(F.inline(index))), "anchor"
    )
    match = F.struct("place", "template", "label", "score")
    matches = (
        _verify_candidates(candidates, min_score, max_shift)
        .groupBy("row")
        .agg(F.collect_list(match).alias("matches"))
    )
    return scanned.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.sort_array(F.coalesce("matches", F.array())).alias("matches"),
    )


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(tokenized: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each vocabulary word over all documents."""
    # Append an empty string to every document to get the total document count in the same pass.
    terms = F.array_append(
        F.array_distinct(F.filter("words", lambda word: word.isin(vocabulary))), ""
    )
    doc_counts = dict(
        tokenized.select(F.explode(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_counts.get("", 0)) / (1 + doc_counts.get(word, 0)))
        for word in vocabulary
    }


def _build_index_entries(
    template_id: int,
    template: LicenseTemplate,
    weights: Mapping[str, float],
    min_score: float,
) -> list[dict]:
    """Build one index entry for each anchor of a template."""
    words = _words(template.text)
    total_weight = sum(weights[word] for word in words)
    postings = [
        {"word": word, "weight": weights[word] / total_weight} for word in words
    ]
    phrases = [
        _locate_phrase(_words(phrase), words)
        for phrase in template.key_phrases or [template.text]
    ]
    common_fields = {
        "template": template_id,
        "label": template.label,
        "postings": postings,
        "phrases": phrases,
    }

    entries, remaining_weight = [], 1.0
    for position, posting in sorted(
        enumerate(postings), key=lambda entry: -entry[1]["weight"]
    ):
        entries.append(
            {"anchor": posting["word"], "anchor_place": position, **common_fields}
        )
        remaining_weight -= posting["weight"]
        if round(remaining_weight, 6) < min_score:
            break
    return entries


def _locate_phrase(phrase: list[str], words: list[str]) -> dict:
    for position in range(len(words)):
        if phrase and words[position : position + len(phrase)] == phrase:
            return {"place": position, "words": phrase}
    raise ValueError(f"The key phrase '{' '.join(phrase)}' is not part of its template")


def _extract_excerpts(anchors: set[str], overlap: int) -> Column:
    """Extract the excerpts around a text's anchors, each with the position of its `first` word.

    Bounding the excerpt length keeps the cost linear in the size of the text, even when it has many anchors.
    """
    starts = F.transform(
        "words",
        lambda word, position: F.when(
            word.isin(anchors), position - position % _EXCERPT_STRIDE
        ),
    )

    def build_excerpt(start: Column) -> Column:
        first = F.greatest(start - overlap, F.lit(0))
        last = F.least(start + _EXCERPT_STRIDE + overlap, F.size("words")) - 1
        words = F.transform(
            F.sequence(first, last), lambda position: F.get("words", position)
        )
        return F.struct(first.alias("first"), words.alias("words"))

    return F.transform(F.array_distinct(F.array_compact(starts)), build_excerpt)


def _verify_candidates(
    candidates: DataFrame, min_score: float, max_shift: int
) -> DataFrame:
    """Return the best score per row, template and position where all key phrases match and `min_score` is met."""
    start = F.col("hit_place") - F.col("anchor_place")
    shifts = sorted(range(-max_shift, max_shift + 1), key=abs)

    def get_matched_weight(posting: Column, position: Column) -> Column:
        is_matched = reduce(
            operator.or_,
            [
                F.get("words", start + position + shift) == posting.word
                for shift in shifts
            ],
        )
        return F.when(is_matched, posting.weight).otherwise(0.0)

    def find_nearest_position(phrase: Column) -> Column:
        def match_phrase_at(position: Column) -> Column:
            return F.when(
                F.when(
                    position >= 0, F.slice("words", position + 1, F.size(phrase.words))
                )
                == phrase.words,
                position,
            )

        return F.coalesce(
            *[match_phrase_at(start + phrase.place + shift) for shift in shifts]
        )

    score = F.aggregate(
        F.transform("postings", get_matched_weight),
        F.lit(0.0),
        lambda total, weight: total + weight,
    )
    scored = with_columns_once(
        candidates,
        score=F.round(score, 6),
        phrase_places=F.transform("phrases", find_nearest_position),
    )
    match_position = (F.col("first") + F.get("phrase_places", 0)).cast("long")
    return (
        scored.where(
            (F.col("score") >= min_score)
            & F.forall("phrase_places", lambda position: position.isNotNull())
        )
        .groupBy("row", "template", "label", match_position.alias("place"))
        .agg(F.max("score").alias("score"))
    )
