"""Classify URLs with manual site rules, falling back to association rules mined from labelled URLs."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    forall,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from chaintally.llm.frames import flatten_row
from chaintally.scratch import ScratchTables
from chaintally.session import store_with_metrics

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_RULE_SCHEMA = "items array<string>, classes array<array<string>>, token string, support long, confidence double"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name in the output."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and tuning parameters for association rule mining.

    A rule can have any number of tokens. At least `min_confidence` of the URLs it matches must be bad,
    and it must match at least `min_support` of all bad URLs and no fewer than `min_count` of them.

    FP-growth finds itemsets of up to `seed_tokens` tokens, which are then extended into longer ones.
    Because it enumerates every subset of a frequent basket, a URL with many tokens is split into
    baskets of up to `basket` tokens. These two settings bound the work per basket and do not affect
    the resulting rules.
    """

    min_support: float = 0.001
    min_count: int = 8
    min_confidence: float = 0.9
    seed_tokens: int = 3
    basket: int = 10


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group_index)


def _extract_host() -> Column:
    """Extract the text after the first `://` of `url`, up to `/`, `?` or `#`, lowercasing only A-Z."""
    return translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _tokenize_url_part(text: Column) -> Column:
    """Split a URL part into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _tokens() -> Column:
    """Return the distinct tokens of `url`, each prefixed with the name of its URL part."""

    def prefix_tokens(part: str, group_index: int) -> Column:
        return transform(
            _tokenize_url_part(_extract_url_part(group_index)),
            lambda token: concat(lit(f"{part}:"), token),
        )

    return array_distinct(
        concat(
            prefix_tokens("host", 1),
            prefix_tokens("path", 2),
            prefix_tokens("query", 3),
        )
    )


def _join_matching_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `items` are a subset of its `tokens`.

    The rules form an inverted index: each is keyed by its rarest `token`, so it is only checked
    against rows that contain that token.
    """
    exploded = rows.withColumn("token", explode("tokens"))
    return exploded.join(rules, "token").filter(
        forall("items", lambda item: array_contains("tokens", item))
    )


def _counts() -> tuple[Column, Column]:
    return count("*").alias("urls"), count_if("bad").alias("bad_urls")


def _meets_min_confidence(config: MiningConfig) -> Column:
    return col("bad_urls") / col("urls") >= config.min_confidence


def _with_index_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add `token`, the rarest of each itemset's `items`, as its index key."""
    return (
        itemsets.withColumn("token", explode("items"))
        .join(frequent_tokens, "token")
        .groupBy(*itemsets.columns)
        .agg(F.min(struct("urls", "token"))["token"].alias("token"))
    )


def _build_covering_baskets(urls: DataFrame, config: MiningConfig) -> DataFrame:
    """Split each URL's `tokens` into chunks and build a basket from every combination of `seed_tokens` chunks.

    This guarantees that every itemset of up to `seed_tokens` tokens appears in at least one basket.
    """
    chunk_size = max(1, config.basket // config.seed_tokens)
    baskets = urls.selectExpr("tokens", "slice(tokens, 1, 0) AS items", "-1L AS run")
    for remaining in range(config.seed_tokens, 0, -1):
        last_chunk = (
            f"greatest(run + 1, ceil(size(tokens) / {chunk_size}) - {remaining})"
        )
        baskets = baskets.withColumn(
            "run", expr(f"explode(sequence(run + 1, {last_chunk}))")
        )
        baskets = baskets.withColumn(
            "items",
            expr(
                f"concat(items, slice(tokens, int(run) * {chunk_size} + 1, {chunk_size}))"
            ),
        )
    return baskets.select("items")


def _build_baskets(
    examples: DataFrame, frequent_tokens: DataFrame, config: MiningConfig
) -> DataFrame:
    """Build FP-growth baskets (`items`) from the frequent tokens of the bad URLs.

    A token that meets the confidence threshold on its own only needs a singleton basket. Other tokens
    with the same `occurrences` are equivalent, so the alphabetically first represents its class.
    """
    bad_tokens = examples.filter("bad").select(
        "example", explode("tokens").alias("token")
    )
    is_confident = _meets_min_confidence(config)
    singletons = bad_tokens.join(
        frequent_tokens.filter(is_confident), "token", "semi"
    ).select(array("token").alias("items"))
    representatives = (
        frequent_tokens.filter(~is_confident)
        .groupBy("occurrences")
        .agg(F.min("token").alias("token"))
    )
    urls = (
        bad_tokens.join(representatives, "token")
        .groupBy("example")
        .agg(sort_array(collect_list("token")).alias("tokens"))
    )
    return _build_covering_baskets(urls, config).union(singletons)


def _mine_frequent_itemsets(
    examples: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
    config: MiningConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Run FP-growth on the bad URLs and return the seed itemsets (`items`), each keyed by its rarest `token`.

    Baskets from the same URL overlap, so FP-growth may overestimate an itemset's support.
    """
    baskets, metrics = store_with_metrics(
        scratch.store,
        _build_baskets(examples, frequent_tokens, config),
        baskets="count(*)",
    )
    # Subtract 0.5 so that rounding cannot raise the minimum count FP-growth derives from minSupport.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / metrics["baskets"])
        .fit(baskets)
        .freqItemsets
    )
    seeds = itemsets.filter(size("items") <= config.seed_tokens).select(
        sort_array("items").alias("items")
    )
    return scratch.store(_with_index_token(seeds, frequent_tokens))


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    """Return one row per subset (`part`) formed by removing a single token from `items`."""
    return itemsets.withColumn(
        "part", expr("explode(transform(items, item -> array_remove(items, item)))")
    )


def _filter_extensible_itemsets(
    level: DataFrame, previous_level: DataFrame, config: MiningConfig
) -> DataFrame:
    """Keep the itemsets of one size that can be a subset of a longer rule.

    Rules are minimal, so a rule cannot contain an itemset that already meets the confidence threshold
    or that matches the same examples as one of its own subsets.
    """
    redundant = _explode_subsets(level).join(
        previous_level.selectExpr("items AS part", "urls"), ["part", "urls"], "semi"
    )
    return (
        level.filter(~_meets_min_confidence(config))
        .join(redundant, "items", "anti")
        .select("items")
    )


def _generate_candidate_itemsets(extensible: DataFrame) -> DataFrame:
    """Generate the Apriori candidates of size k + 1 whose subsets of size k are all in `extensible`."""
    prefixes = extensible.selectExpr(
        "items",
        "slice(items, 1, size(items) - 1) AS stem",
        "element_at(items, -1) AS last",
    )
    pairs = prefixes.join(prefixes.selectExpr("stem", "last AS added"), "stem").filter(
        "last < added"
    )
    return (
        _explode_subsets(pairs.selectExpr("array_append(items, added) AS items"))
        .join(extensible.selectExpr("items AS part"), "part", "semi")
        .groupBy("items")
        .count()
        .filter(col("count") == size("items"))
        .select("items")
    )


def _mine_confident_itemsets(
    examples: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
    config: MiningConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Find itemsets that meet the support and confidence thresholds.

    Frequent itemsets with too little confidence are extended one token at a time until no candidates remain.
    """

    def filter_by_support(candidates: DataFrame) -> DataFrame:
        counts = (
            _join_matching_rules(examples, candidates)
            .groupBy("token", "items")
            .agg(*_counts())
        )
        return scratch.store(counts.filter(col("bad_urls") >= min_count))

    seeds = filter_by_support(
        _mine_frequent_itemsets(examples, frequent_tokens, min_count, config, scratch)
    )
    levels = [
        seeds.filter(size("items") < config.seed_tokens),
        seeds.filter(size("items") == config.seed_tokens),
    ]
    while True:
        extensible = scratch.store(
            _filter_extensible_itemsets(levels[-1], levels[-2], config)
        )
        candidates = scratch.store(
            _with_index_token(_generate_candidate_itemsets(extensible), frequent_tokens)
        )
        if candidates.isEmpty():
            confident = reduce(DataFrame.union, levels).filter(
                _meets_min_confidence(config)
            )
            return confident.selectExpr(
                "token", "items", "bad_urls AS support", "bad_urls / urls AS confidence"
            )
        levels.append(filter_by_support(candidates))


def _with_equivalence_classes(
    rules: DataFrame, frequent_tokens: DataFrame, config: MiningConfig
) -> DataFrame:
    """Add `classes`, the equivalent tokens that each of a rule's `items` represents.

    All tokens of a class occur together in a URL, which bounds the size of the class.
    """
    members = sort_array(collect_list("token")).alias("members")
    token_classes = (
        frequent_tokens.filter(~_meets_min_confidence(config))
        .groupBy("occurrences")
        .agg(members)
    )
    return (
        rules.withColumn("item", explode("items"))
        .join(token_classes, col("item") == col("members")[0], "left")
        .groupBy(*rules.columns)
        .agg(
            sort_array(collect_list(coalesce("members", array("item")))).alias(
                "classes"
            )
        )
        .select("items", "classes", "token", "support", "confidence")
    )


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine association rules that predict a `url` is `bad`, with `items`, `support`, `confidence` and index `token`.

    Each item represents all tokens that occur in exactly the same examples, as listed in `classes`.
    A rule that is a superset of another is dropped as redundant. Examples with a null label are
    ignored, and duplicates are all counted. The result is empty if there are too few bad examples.
    """
    spark = examples.sparkSession
    with ScratchTables(spark) as scratch:
        tokenized = examples.filter(col("bad").isNotNull()).select(
            monotonically_increasing_id().alias("example"),
            _tokens().alias("tokens"),
            "bad",
        )
        examples, example_metrics = store_with_metrics(
            scratch.store, tokenized, bad_urls="count_if(bad)"
        )
        min_count = max(
            1,
            config.min_count,
            math.ceil(config.min_support * example_metrics["bad_urls"]),
        )
        occurrence_hash = bit_xor(xxhash64("example")).alias("occurrences")
        tokens = (
            examples.withColumn("token", explode("tokens"))
            .groupBy("token")
            .agg(*_counts(), occurrence_hash)
        )
        frequent_tokens, token_metrics = store_with_metrics(
            scratch.store,
            tokens.filter(col("bad_urls") >= min_count),
            tokens="count(*)",
        )
        if not token_metrics["tokens"]:
            return spark.createDataFrame([], _RULE_SCHEMA)

        confident = scratch.store(
            _mine_confident_itemsets(
                examples, frequent_tokens, min_count, config, scratch
            )
        )
        redundant = _join_matching_rules(
            confident.selectExpr("items AS tokens"), confident
        ).filter("items != tokens")
        minimal_rules = scratch.store(
            confident.join(redundant.selectExpr("tokens AS items"), "items", "anti")
        )
        return scratch.result(
            _with_equivalence_classes(minimal_rules, frequent_tokens, config)
        )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched `url` with the tokens that match its highest-confidence rule.

    Each rule is indexed by every token in its rarest equivalence class.
    """
    index_tokens = expr(
        "explode(flatten(filter(classes, members -> array_contains(members, token))))"
    )
    matched_tokens = expr(
        "sort_array(transform(classes, members -> array_min(array_intersect(members, tokens))))"
    )
    best_match = F.min(struct(-col("confidence"), matched_tokens.alias("found")))[
        "found"
    ]
    return (
        urls.withColumn("token", explode("tokens"))
        .join(
            rules.select("classes", "confidence", index_tokens.alias("token")), "token"
        )
        .filter("forall(classes, members -> arrays_overlap(members, tokens))")
        .groupBy("url")
        .agg(array_join(best_match, " ").alias("mined"))
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Add each `url`'s `host`, `path`, site `rule`, `mined_rule` and `verdict`.

    The longest matching site rule takes precedence, with ties broken by list order. If none matches, a URL
    is blocked when it contains a token from every class of a rule from `mine_rules`. `mined_rule` holds
    these tokens for the matching rule with the highest confidence, with ties broken alphabetically.

    A URL that is null or lacks `://` has an empty host and path and is allowed. All rows are preserved,
    and each distinct URL is matched once. Other columns pass through, unless a result column replaces them.
    """
    urls = pages.select("url").distinct().select("url", _tokens().alias("tokens"))
    with ScratchTables(pages.sparkSession) as scratch:
        mined_matches = scratch.result(_match_best_rules(urls, mined_rules))

    host, path = col("host"), col("path")
    site_matches = [
        when(rule.fits(host, path), lit([rule.name, rule.verdict]))
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    classified = (
        pages.select(
            "url",
            _extract_host().alias("host"),
            _extract_url_part(2).alias("path"),
            struct("*").alias("row"),
        )
        .withColumn("site", coalesce(*site_matches, lit(None).cast("array<string>")))
        .join(mined_matches, "url", "left")
    )
    verdict = coalesce(
        col("site")[1], when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
    )
    return flatten_row(
        classified,
        host=host,
        path=path,
        rule=col("site")[0],
        mined_rule=col("mined"),
        verdict=verdict,
    )
