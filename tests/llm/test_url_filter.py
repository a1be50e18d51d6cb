"""Tests for URL filtering and rule mining. All URLs and labels are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from chaintally.llm import queries
from chaintally.llm.queries import SITE_RULES
from chaintally.llm.url_filter import MiningConfig, classify_urls, mine_rules
from tests.chain import make_df
from tests.llm.corpus import clashes_survive, with_conflicting_columns

EXAMPLE_SCHEMA = "url string, bad boolean"


@pytest.fixture(scope="module")
def examples():
    """Return (url, tokens, is_bad) rows. URLs with `scam` or both `free` and `prize` are bad, plus a few at random."""
    rng, rows = random.Random(0), []
    for _ in range(600):
        site, tld, page = map(
            rng.choice,
            (["free", "news", "shop", "scam"], ["net", "io"], ["prize", "help", "faq"]),
        )
        is_bad = (
            site == "scam" or (site, page) == ("free", "prize") or rng.random() < 0.1
        )
        rows.append(
            (
                f"http://{site}.{tld}/{page}",
                {f"host:{site}", f"host:{tld}", f"path:{page}"},
                is_bad,
            )
        )
    return rows


@pytest.fixture(scope="module")
def mined(scattered, examples):
    rows = [(url, is_bad) for url, _, is_bad in examples] + [
        (None, True),
        ("http://news.net/", None),
    ] * 20
    return mine_rules(
        with_conflicting_columns(make_df(scattered, EXAMPLE_SCHEMA, rows))
    )


def brute_force(examples):
    """Return the minimal high-confidence rules with their support and confidence by enumerating frequent itemsets."""
    url_counts, bad_counts = Counter(), Counter()
    stack = [(frozenset(), examples)]
    while stack:
        prefix, rows = stack.pop()
        for token in {
            token
            for _, tokens, _ in rows
            for token in tokens
            if token > max(prefix, default="")
        }:
            itemset, matching_rows = prefix | {token}, [
                row for row in rows if token in row[1]
            ]
            url_counts[itemset], bad_counts[itemset] = len(matching_rows), sum(
                is_bad for *_, is_bad in matching_rows
            )
            if bad_counts[itemset] >= 8:
                stack.append((itemset, matching_rows))
    confident = [
        itemset
        for itemset in url_counts
        if bad_counts[itemset] >= max(8, 0.9 * url_counts[itemset])
    ]
    minimal = [
        itemset
        for itemset in confident
        if not any(other < itemset for other in confident)
    ]
    return sorted(
        (
            sorted(itemset),
            bad_counts[itemset],
            bad_counts[itemset] / url_counts[itemset],
        )
        for itemset in minimal
    )


def test_mined_rules_match_brute_force(examples, mined):
    expected = brute_force(examples)
    assert sorted(mined.select("items", "support", "confidence").collect()) == expected
    assert [itemset for itemset, *_ in expected] == [
        ["host:free", "path:prize"],
        ["host:scam"],
    ]


def test_mines_all_rules_when_token_count_exceeds_basket_size(spark):
    rng, rows = random.Random(1), []
    for _ in range(300):
        words = rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 17))
        is_bad = {"a", "m", "z"} <= set(words) or rng.random() < 0.5
        rows.append(
            (f"file:///{'/'.join(words)}", {f"path:{word}" for word in words}, is_bad)
        )
    rules_df = mine_rules(
        make_df(spark, EXAMPLE_SCHEMA, [(url, is_bad) for url, _, is_bad in rows])
    )
    expected = brute_force(rows)
    assert (
        sorted(rules_df.select("items", "support", "confidence").collect()) == expected
    )
    assert ["path:a", "path:m", "path:z"] in [itemset for itemset, *_ in expected]


def test_always_cooccurring_tokens_share_one_rule_and_match_interchangeably(spark):
    groups = [[f"{letter}{i:02}" for i in range(20)] for letter in "abcd"]
    token_lists = [
        sum((group for group in groups if group is not omitted), [])
        for omitted in [*groups, None]
    ]
    rules_df = mine_rules(
        make_df(
            spark,
            EXAMPLE_SCHEMA,
            [
                ("file:///" + "/".join(tokens), len(tokens) == 80)
                for tokens in token_lists
            ]
            * 10,
        )
    )
    assert [row.classes for row in rules_df.collect()] == [
        [[f"path:{word}" for word in group] for group in groups]
    ]
    pages_df = make_df(
        spark,
        "url string",
        [("file:///a07/b19/c00/d11",), ("file:///a07/b19/c00/c01",)],
    )
    classified_df = classify_urls(pages_df, [], rules_df).select(
        "verdict", "mined_rule"
    )
    assert sorted(classified_df.collect()) == [
        ("allow", None),
        ("block", "path:a07 path:b19 path:c00 path:d11"),
    ]


def test_rules_mined_from_noisy_labels_generalize_to_unlabeled_pages(spark, tmp_path):
    rng = random.Random(2)
    pages = []
    ground_truth = []
    for page_id in range(4000):
        site = f"s{rng.randrange(12)}"
        topic = f"t{rng.randrange(4)}"
        page = rng.randrange(1000)
        pages.append((page_id, f"https://{site}.net/{topic}/{page}"))
        ground_truth.append(
            site == "s3" or (site, topic) in (("s5", "t0"), ("s8", "t2"))
        )
    labels = [
        (page_id, int(ground_truth[page_id] == (rng.random() < 0.02)), 0)
        for page_id in range(3000)
    ]
    make_df(spark, "page_id long, url string", pages).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    blocked = (
        queries.url_verdicts(spark, str(tmp_path))
        .filter("page_id >= 3000 AND verdict = 'block'")
        .collect()
    )
    assert {row.page_id for row in blocked} == {
        page_id for page_id in range(3000, 4000) if ground_truth[page_id]
    }


def test_mines_five_token_rule(spark):
    rows = [
        ("file:///a/b/c/d/e".replace(f"/{omitted}", ""), omitted == "z")
        for omitted in "abcdez"
    ] * 10
    rules_df = mine_rules(make_df(spark, EXAMPLE_SCHEMA, rows)).select(
        "items", "support", "confidence"
    )
    assert rules_df.collect() == [([f"path:{word}" for word in "abcde"], 10, 1.0)]


def test_site_rules_take_precedence_over_mined_rules(scattered, mined):
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://scam.com/fr/": ("scam.com", "/fr/", "com/fr/", "allow"),
        "https://com/de/": ("com", "/de/", "com/de/", "block"),
        "https://scam.org": ("scam.org", "", None, "block"),
        "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "https://FREE.info/big-prize": ("free.info", "/big-prize", None, "block"),
        "https://free.info?prize": ("free.info", "", None, "allow"),
        "x://É.net#a://scam.org/": ("É.net", "", None, "allow"),
        "scam.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_df(scattered, "url string", [(url,) for url in cases] * 2)
    )
    rows = classify_urls(pages_df, SITE_RULES, mined).collect()
    assert len(rows) == 2 * len(cases) and all(map(clashes_survive, rows))
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://long.net/" + "/".join(f"part{i}" for i in range(400))
    rules_df = mine_rules(
        make_df(spark, EXAMPLE_SCHEMA, [(url, True), ("http://long.net/", False)] * 10),
        MiningConfig(basket=6),
    )
    pages_df = make_df(spark, "url string", [(url,), ("http://long.net/other",)])
    assert rules_df.count() == 400
    assert sorted(
        classify_urls(pages_df, [], rules_df).select("verdict").collect()
    ) == [("allow",), ("block",)]


def test_sample_pages_use_longest_matching_rule(spark, sample):
    rows = {row.page_id: row for row in queries.url_verdicts(spark, sample).collect()}
    pages = pq.read_table(
        f"{sample}/pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    assert len(rows) == len(pages)
    for page in pages:
        row, (host, path) = (
            rows[page["page_id"]],
            re.search("://([^/?#]*)([^?#]*)", page["url"]).groups(),
        )
        matching_rules = [
            rule
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule.name), default=None
        )
        verdict = (
            longest_match.verdict
            if longest_match
            else "block" if row.mined_rule else "allow"
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            path,
            longest_match and longest_match.name,
            verdict,
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, EXAMPLE_SCHEMA, [])
    assert classify_urls(empty_df, SITE_RULES, mine_rules(empty_df)).collect() == []
