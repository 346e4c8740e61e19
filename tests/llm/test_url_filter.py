import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from claimbook.llm import queries
from claimbook.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    MiningConfig,
    classify_urls,
    mine_rules,
    url_tokens,
)
from tests.llm.support import NO_BROADCASTS, with_conflicting_columns
from tests.support import (
    collect_multiset,
    make_dataframe,
    settings,
    collect_tuples,
    values,
)


def pages_frame(spark, urls):
    return make_dataframe(spark, "page_id long, url string", list(enumerate(urls)))


def labelled_urls_frame(spark, rows):
    return make_dataframe(spark, "url string, verdict string", rows)


def generate_labelled_urls(seed, count):
    """Yield synthetic (URL, verdict) pairs, blocking casino hosts and paths containing both `free` and `pills`."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["casino", "news", "shop", "wiki"])
        path = rng.sample(["free", "pills", "sport", "help", "blog"], 2)
        verdict = BLOCK if host == "casino" or set(path) == {"free", "pills"} else ALLOW
        yield f"https://{host}.example.com/{'/'.join(path)}/{rng.getrandbits(40)}", verdict


def reference_mined_rules(examples, min_support, min_confidence, max_tokens):
    rule_support = Counter()
    itemset_support = Counter()
    for tokens, verdict in examples:
        for subset in (
            subset
            for size in range(max_tokens)
            for subset in combinations(sorted(tokens), size + 1)
        ):
            rule_support[subset, verdict] += 1
            itemset_support[subset] += 1
    confidence_by_rule = {
        rule: count / itemset_support[rule[0]]
        for rule, count in rule_support.items()
        if count >= min_support
    }
    return {
        (tokens, verdict, rule_support[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confidence_by_rule.items()
        if confidence >= min_confidence
        and all(
            confidence_by_rule[subset, verdict] < confidence
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
    }


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_rules(labelled_urls_frame(spark, []))


def test_url_list_matching_edge_cases(spark, no_rules):
    cases = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/#/x": ("notexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://example.net": ("example.net", "", None, ALLOW),
        "http://example.net?x=/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://planet/": ("planet", "/", None, ALLOW),
        "x://É.example.com/de/\ny://a.org/fr/": (
            "É.example.com",
            "/de/\ny://a.org/fr/",
            "example.com/de/",
            BLOCK,
        ),
        "://a.org/fr/": ("a.org", "/fr/", "org/fr/", ALLOW),
        "file:///en/": ("", "/en/", None, ALLOW),
        "http://a.net/" + "x/" * 50_000: ("a.net", "/" + "x/" * 50_000, "net/", BLOCK),
        "example.net/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    verdicts_df = classify_urls(
        pages_frame(spark, cases), queries.URL_LIST, no_rules
    ).orderBy("page_id")
    assert collect_tuples(verdicts_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_mined_rules_classify_unseen_urls_without_overriding_url_list(spark):
    rules_df = mine_rules(labelled_urls_frame(spark, generate_labelled_urls(1, 800)))
    block_rules = {
        tuple(tokens)
        for tokens, verdict in collect_tuples(rules_df, "tokens", "verdict")
        if verdict == BLOCK
    }
    assert block_rules == {("host:casino",), ("path:free", "path:pills")}
    holdout = dict(generate_labelled_urls(2, 300)) | {
        "https://casino.example.com/about": ALLOW
    }
    with settings(spark, NO_BROADCASTS):
        verdicts_df = classify_urls(
            pages_frame(spark, holdout),
            [UrlListEntry(ALLOW, "example.com", "/about")],
            rules_df,
        )
        assert values(verdicts_df.orderBy("page_id"), "verdict") == list(
            holdout.values()
        )


def test_mined_rules_match_exhaustive_search_including_long_urls(spark):
    rng = random.Random(3)
    long_suffix = "/".join(f"part{index}" for index in range(22))
    rows = [
        (url, verdict if rng.random() < 0.95 else BLOCK)
        for url, verdict in generate_labelled_urls(4, 200)
    ]
    rows += [
        (f"{url}/{long_suffix}", verdict)
        for url, verdict in generate_labelled_urls(5, 20)
    ]
    invalid_rows = [(None, BLOCK), ("http://a/", None), ("http://a/", "maybe")]
    rules_df = mine_rules(
        labelled_urls_frame(spark, rows + rows[:50] + invalid_rows),
        MiningConfig(min_urls=4, min_confidence=0.8),
    )
    examples = collect_tuples(
        labelled_urls_frame(spark, rows).select(url_tokens(F.col("url")), "verdict")
    )
    actual = {
        (tuple(tokens), *rest)
        for tokens, *rest in collect_tuples(
            rules_df, "tokens", "verdict", "support", "confidence"
        )
    }
    assert actual == reference_mined_rules(examples, 4, 0.8, 3)


def test_handles_duplicates_null_ids_extra_columns_ties_and_empty_input(
    spark, no_rules
):
    pages_df = make_dataframe(
        spark,
        "page_id long, url string",
        [(1, "http://a.b/"), (1, "http://a.b/"), (None, None)],
    )
    pages_df = with_conflicting_columns(pages_df).withColumns(
        dict.fromkeys(["host", "verdict", "entry", "has"], F.lit(1))
    )
    verdicts_df = classify_urls(
        pages_df, [UrlListEntry(ALLOW, "a.b"), UrlListEntry(BLOCK, "a.b")], no_rules
    )
    assert collect_multiset(verdicts_df, "page_id", "verdict") == {
        (1, BLOCK): 2,
        (None, ALLOW): 1,
    }
    assert collect_tuples(classify_urls(pages_frame(spark, []), [], no_rules)) == []


def test_classifies_sample_pages(spark, sample_data):
    classified_pages = queries.url_verdicts(spark, sample_data).collect()
    verdict_by_rule = {
        entry.host + entry.path: entry.verdict for entry in queries.URL_LIST
    }
    assert (
        len(classified_pages)
        == spark.read.parquet(f"{sample_data}/pages.parquet").count()
    )
    assert all(
        page.verdict == verdict_by_rule[page.rule] and not page.mined_rule
        for page in classified_pages
        if page.rule
    )
    assert {page.verdict for page in classified_pages if page.mined_rule} == {
        ALLOW,
        BLOCK,
    }
