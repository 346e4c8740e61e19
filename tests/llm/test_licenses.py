import re

import pytest

from claimbook.llm import queries
from claimbook.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from claimbook.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    get_physical_plan,
    prose,
    sentence,
    with_conflicting_columns,
)
from tests.support import collect_multiset, collect_tuples, values

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_license_matches(doc_id, text):
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = {
        position: label
        for label, phrase in phrases.items()
        for position in range(len(tokens))
        if tokens[position : position + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(tokens),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_detects_license_names_at_any_position(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT_LICENSE",
        "mit mit license license mit x mit\nlicense apache",
        "license mit, general public, public license, émit license, mit\u00a0license, mit licenses",
        "Apache-License; GENERAL public (License)",
        *(
            f"{sentence(1, offset)} general public license"
            for offset in range(250, 260)
        ),
        "mit license " * 20_000,
        f"{prose(2, 20_000)} apache license",
    ]
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = queries.license_labels(spark, str(tmp_path))
    assert sorted(collect_tuples(labels_df, *BASE_COLUMNS)) == [
        reference_license_matches(*row) for row in enumerate(texts)
    ]


def test_sample_documents_match_reference(spark, sample_data, sample_texts):
    labels_df = queries.license_labels(spark, sample_data)
    assert sorted(collect_tuples(labels_df, *BASE_COLUMNS)) == sorted(
        reference_license_matches(*row) for row in sample_texts.items()
    )
    assert "Python" not in get_physical_plan(
        labels_df
    ) and "Arrow" not in get_physical_plan(labels_df)
    for row in labels_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert ("cc-by-nc" in row.labels) == (
            "CC BY-NC " in (sample_texts[row.doc_id] or "")
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_every_template_matches_its_own_text(spark):
    templates = NAME_TEMPLATES + NOTICE_TEMPLATES
    texts = [f"{prose(1)}\n# {template.text}\n{prose(2)}" for template in templates]
    scanned_df = scan_licenses(corpus(spark, [*texts, "\n".join(texts)])).orderBy(
        "doc_id"
    )
    *individual, combined = [
        {match.template for match in matches if match.score == 1}
        for matches in values(scanned_df, "matches")
    ]
    assert all(
        template_id in matched_ids for template_id, matched_ids in enumerate(individual)
    )
    assert combined == set(range(len(templates)))


def test_fuzzy_match_allows_small_edits_but_rejects_missing_key_phrases_and_scattered_words(
    spark,
):
    # Synthetic license text.
    template = LicenseTemplate(
        "sample",
        "you may copy and share this work for any peaceful purpose",
        ("may copy", "purpose"),
    )
    cases = {
        "You may copy and share this work for any peaceful purpose.": True,
        "you may copy and share this book for any peaceful purpose": True,
        "you may copy and freely share this little work for any peaceful purpose": True,
        "you may not copy and share this work for any peaceful purpose": False,
        "you may copy and share this work for any peaceful end": False,
        "purpose peaceful any for work this share and may copy you": False,
        "we may copy a b c d e f g purpose": False,
    }
    matches = values(
        scan_licenses(corpus(spark, cases), [template]).orderBy("doc_id"), "matches"
    )
    assert list(map(bool, matches)) == list(cases.values())
    assert matches[0] == [(1, 0, "sample", 1.0)] and 0.6 < matches[1][0].score < 1


def test_rare_words_have_higher_weight_than_common_words(spark):
    texts = ["grant x rare", "grant common x", *["common"] * 30]
    scanned_df = scan_licenses(
        corpus(spark, texts),
        [LicenseTemplate("sample", "grant common rare", ("grant",))],
        min_score=0.3,
    )
    rare_score, common_score = (
        matches[0].score
        for matches in values(scanned_df.orderBy("doc_id"), "matches")[:2]
    )
    assert rare_score > 0.8 > 0.6 > common_score


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    df = with_conflicting_columns(
        corpus(spark, [(1, "MIT License"), (1, "MIT License"), (1, "x"), (None, None)])
    )
    scanned_df = scan_licenses(df).selectExpr("doc_id", "n_words", "size(matches)")
    assert collect_multiset(scanned_df) == {(1, 2, 1): 2, (1, 1, 0): 1, (None, 0, 0): 1}
    assert collect_tuples(scan_licenses(corpus(spark, []))) == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            corpus(spark, []), [LicenseTemplate("sample", "one two", ("three",))]
        )


def test_labels_spdx_tags_copyleft_and_combined_restrictions(spark, tmp_path):
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0",
        "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "SPDX-License-Identifier: LGPL-2.1": "lgpl",
        "SPDX-License-Identifier: AGPL-3.0": "agpl",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: NOASSERTION": "",
        "Shared under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc,cc-by-nc-nd",
        "It is available under the terms of the Eclipse Public License 2.0.": "epl",
    }
    corpus(spark, list(expected)).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = dict(
        collect_tuples(queries.license_labels(spark, str(tmp_path)), "doc_id", "labels")
    )
    assert labels == dict(enumerate(expected.values()))
