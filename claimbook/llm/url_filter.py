"""Filter URLs with a curated allow/block list, falling back to association rules mined from labelled URLs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimbook.llm.columns import ascii_lower, null_to_empty
from claimbook.operators.joins import lookup_join
from claimbook.scratch import stage_as_parquet

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKENS_PER_GROUP = 3


@dataclass(frozen=True)
class UrlListEntry:
    """An allow or block entry for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has at most `max_tokens` tokens. It must correctly classify at least `min_urls` URLs, a `min_support`
    fraction of the distinct labelled URLs, and a `min_confidence` fraction of the URLs it matches.
    """

    min_support: float = 0.01
    min_urls: int = 3
    min_confidence: float = 0.9
    max_tokens: int = 3


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if there is no host."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase tokens, prefixed by component, such as `host:casino` or `path:en`."""

    def tokenize_component(group_index: int, component: str) -> Column:
        text = F.lower(F.regexp_extract(null_to_empty(url), _URL_PARTS, group_index))
        words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_component(1, "host"),
            tokenize_component(2, "path"),
            tokenize_component(3, "query"),
        )
    )


def match_url_list(url: Column, entries: Sequence[UrlListEntry]) -> Column:
    """Return the `rule` (host and path) and `verdict` of the longest matching entry, or null. Block wins ties."""
    dotted_host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    ranked_entries = sorted(
        entries,
        key=lambda entry: (-len(entry.host + entry.path), entry.verdict != BLOCK),
    )
    matches = [
        F.when(
            dotted_host.endswith(f".{entry.host.lower()}")
            & path.startswith(entry.path),
            F.struct(
                F.lit(entry.host + entry.path).alias("rule"),
                F.lit(entry.verdict).alias("verdict"),
            ),
        )
        for entry in ranked_entries
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine association rules from `url` and `verdict` rows using FP-growth.

    Each rule has sorted `tokens`, a `verdict`, `support` (a URL count), `confidence`, and its rarest token as the
    join `key`. A rule is pruned if a rule with a proper subset of its tokens has equal or higher confidence.
    Input rows are deduplicated; rows with a null URL or a verdict other than allow or block are ignored.
    """
    valid_rows = labelled.where(
        F.isnotnull("url") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    examples = stage_as_parquet(
        valid_rows.select("url", "verdict")
        .distinct()
        .withColumn("has", url_tokens(F.col("url")))
    )
    min_count = max(config.min_urls, math.ceil(config.min_support * examples.count()))
    occurrences = examples.select("url", "verdict", F.explode("has").alias("token"))
    frequent_tokens = stage_as_parquet(
        occurrences.groupBy("token").count().where(F.col("count") >= min_count)
    )

    itemsets = _frequent_itemsets(
        lookup_join(occurrences, frequent_tokens, ["token"], "left_semi"),
        min_count,
        config.max_tokens,
    )
    rarest_token = F.min_by("token", F.struct("count", "token")).alias("key")
    itemset_tokens = lookup_join(
        itemsets.withColumn("token", F.explode("tokens")), frequent_tokens, ["token"]
    )
    candidates = stage_as_parquet(
        itemset_tokens.groupBy("tokens", "verdict").agg(rarest_token)
    )

    support = F.count_if(F.col("label") == F.col("verdict"))
    rules = (
        _match_rules(
            examples.select("has", F.col("verdict").alias("label")), candidates
        )
        .groupBy("key", "tokens", "verdict")
        .agg(support.alias("support"), (support / F.count("*")).alias("confidence"))
        .where(
            (F.col("support") >= min_count)
            & (F.col("confidence") >= config.min_confidence)
        )
    )
    return stage_as_parquet(_drop_redundant_rules(stage_as_parquet(rules)))


def classify_urls(
    pages: DataFrame, entries: Sequence[UrlListEntry], rules: DataFrame
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` for each input row.

    A matching list entry takes precedence and is reported in `rule`. Otherwise the highest-confidence mined rule
    applies, with ties broken by support and then in favour of block. Unmatched URLs, including null or malformed
    ones, are allowed. Rows with null or duplicate ids are classified normally, and other columns are ignored.
    """
    url = F.col("url")
    pages = pages.select("page_id", "url", match_url_list(url, entries).alias("entry"))
    unlisted_urls = (
        pages.where(F.isnull("entry"))
        .select("url")
        .distinct()
        .withColumn("has", url_tokens(url))
    )
    best_rule = F.max(F.struct("confidence", "support", "verdict", "tokens"))
    return lookup_join(
        pages,
        _match_rules(unlisted_urls, rules).groupBy("url").agg(best_rule.alias("mined")),
        ["url"],
    ).select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "entry.rule",
        F.coalesce("entry.verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("mined.tokens", " & ").alias("mined_rule"),
        "mined.confidence",
    )


def _frequent_itemsets(
    occurrences: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return a superset of the (`tokens`, `verdict`) combinations that occur in at least `min_count` URLs.

    FP-growth enumerates all subsets of a frequent basket, which is intractable for long URLs. Each URL's tokens
    are therefore split into groups, and each combination of `max_tokens` groups forms a basket; most URLs produce
    only one. Every itemset of up to `max_tokens` tokens is in at least one basket, so support is never undercounted.
    """
    baskets = occurrences.groupBy("url", "verdict").agg(
        F.sort_array(F.collect_list("token")).alias("rest")
    )
    baskets = baskets.select("rest", F.array("verdict").alias("items"))
    for groups_to_select in range(max_tokens, 0, -1):
        max_skipped_groups = F.greatest(
            F.ceil(F.size("rest") / _TOKENS_PER_GROUP).cast("int") - groups_to_select,
            F.lit(0),
        )
        group_start = F.col("skipped") * _TOKENS_PER_GROUP + 1
        baskets = baskets.withColumn(
            "skipped", F.explode(F.sequence(F.lit(0), max_skipped_groups))
        ).select(
            F.slice("rest", group_start + _TOKENS_PER_GROUP, F.size("rest")).alias(
                "rest"
            ),
            F.concat("items", F.slice("rest", group_start, _TOKENS_PER_GROUP)).alias(
                "items"
            ),
        )
    baskets = stage_as_parquet(baskets.select("items"))

    n_baskets = baskets.count()
    if n_baskets >= min_count:
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
        )
    else:
        itemsets = baskets.limit(0)
    verdicts = F.lit([ALLOW, BLOCK])
    return itemsets.select(
        F.sort_array(F.array_except("items", verdicts)).alias("tokens"),
        F.explode(F.array_intersect("items", verdicts)).alias("verdict"),
    ).where(F.size("tokens").between(1, max_tokens))


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose tokens are all in its `has` array. Joining on `key` avoids a cross join."""
    probes = df.withColumn("key", F.explode("has"))
    return probes.join(rules, "key").where(
        F.forall("tokens", lambda token: F.array_contains("has", token))
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    candidates = rules.select(
        F.col("tokens").alias("has"), F.col("confidence").alias("own_confidence")
    )
    is_redundant = (F.size("tokens") < F.size("has")) & (
        F.col("own_confidence") <= F.col("confidence")
    )
    redundant = (
        _match_rules(candidates, rules)
        .where(is_redundant)
        .select("has", "own_confidence")
    )
    return rules.join(
        redundant.toDF("tokens", "confidence"), ["tokens", "confidence"], "left_anti"
    )
