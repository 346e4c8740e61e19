import re
from collections import Counter

from pyspark.sql import functions as F

from claimbook.llm import queries
from claimbook.llm.quality import QualityRules, clean_documents, evaluate_documents
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    corpus,
    get_physical_plan,
    prose,
    sentence,
    with_conflicting_columns,
    words,
)
from tests.support import collect_multiset, collect_tuples, values

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    tokens = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    repetitive_texts = [
        "a b c",
        "a b c",
        "a a a a",
        "a b c x a b c",
        "x.\n \nx.\n \nx. \nx.",
        "a b c d q r b c d a b c",
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, prose(1, 30_000)]
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        sorted(
            collect_tuples(
                evaluate_documents(corpus(spark, texts).coalesce(1)),
                "doc_id",
                *METRIC_COLUMNS,
            )
        )
        == expected
    )


def test_sample_metrics_match_reference_and_verdicts_agree_with_labels(
    spark, sample_data, sample_texts
):
    verdicts_df = queries.quality_verdicts(spark, sample_data)
    expected = Counter(
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in sample_texts.items()
    )
    assert collect_multiset(verdicts_df, "doc_id", *METRIC_COLUMNS) == expected
    assert "Exchange" not in get_physical_plan(verdicts_df)
    labelled_df = verdicts_df.where("n_words >= 50").join(
        spark.read.parquet(f"{sample_data}/labels.parquet"), "doc_id"
    )
    retention_by_label = dict(
        collect_tuples(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert retention_by_label[1] > 0.95 and retention_by_label[0] < 0.3


def test_line_rules_remove_matching_lines_and_preserve_prose(spark):
    # Synthetic navigation, boilerplate and spam lines.
    failing_lines = {
        "Home | News | Sport | Weather": (1, 0, 0),
        "  » Read more  ": (1, 0, 0),
        "© 2020 Example. All Rights Reserved.": (0, 1, 0),
        "BUY!! NOW!! CHEAP!!": (0, 0, 1),
        "win### big$$$ today.": (0, 0, 1),
        "a heading without an end": (0, 0, 1),
    }
    passing_lines = [
        "",
        " \t",
        "He asked: “why?”",
        "Is 3 > 2? Yes!!",
        sentence(1) + " me@example.com",
        "これは文です。",
    ]
    passing_lines.append(sentence(2, 40) + " Their privacy policy was long.")
    cases = failing_lines | dict.fromkeys(passing_lines, (0, 0, 0))
    verdicts_df = evaluate_documents(
        corpus(spark, [f"{prose(3)}\n{line}\n{prose(4)}" for line in cases])
    ).orderBy("doc_id")
    assert collect_tuples(
        verdicts_df, "n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"
    ) == list(cases.values())
    assert values(verdicts_df, "clean_text") == [
        "\n".join([prose(3), *[line] * (line in passing_lines), prose(4)])
        for line in cases
    ]
    assert all(values(verdicts_df, "kept"))


def test_verdicts_at_threshold_boundaries(spark):
    line = sentence(5, 60)
    half_repeated = " ".join(words(6, 15) + words(7, 15) + words(6, 15) + words(8, 15))
    cases = {
        f"{line}\n{'x' * len(line)}": True,
        f"{line}\n{'x' * (len(line) + 1)}": False,
        sentence(9, 50): True,
        sentence(9, 49): False,
        half_repeated + ".": True,
        half_repeated.rpartition(" ")[0] + ".": False,
        "": False,
        None: False,
    }
    assert values(
        evaluate_documents(corpus(spark, cases)).orderBy("doc_id"), "kept"
    ) == list(cases.values())


def test_rules_are_configurable(spark):
    rules = QualityRules(
        menu_labels=(),
        boilerplate_phrases=("c++ rocks",),
        min_words=1,
        max_lost_share=0.9,
    )
    cleaned_df = clean_documents(
        corpus(spark, ["Home.\nC++ rocks.\nAll rights reserved."]), rules
    )
    assert values(cleaned_df, "text") == ["Home.\nAll rights reserved."]


def test_cleaning_preserves_columns_duplicates_and_null_ids(spark):
    text = prose(1)
    documents_df = with_conflicting_columns(
        corpus(spark, [(1, text), (1, text), (None, f"{text}\nmenu"), (2, None)])
    )
    cleaned_df = clean_documents(documents_df)
    assert cleaned_df.columns == documents_df.columns
    assert collect_multiset(cleaned_df) == {
        (1, text, *CONFLICTING_COLUMNS): 2,
        (None, text, *CONFLICTING_COLUMNS): 1,
    }
    assert collect_multiset(evaluate_documents(documents_df), "doc_id", "kept") == {
        (1, True): 2,
        (None, True): 1,
        (2, False): 1,
    }


def test_empty_input(spark):
    assert (
        collect_tuples(evaluate_documents(corpus(spark, [])))
        == collect_tuples(clean_documents(corpus(spark, [])))
        == []
    )
