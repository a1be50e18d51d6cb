"""Test license scanning against a brute-force comparison of all block-template pairs. The texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from chaintally.llm import queries
from chaintally.llm.license_scan import LicenseScanConfig, scan_licenses
from chaintally.llm.license_templates import TEMPLATES, Template, split_into_templates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    with_conflicting_columns,
)


def find_word_matches(text):
    return list(
        re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def tokenize(text):
    return [word[0] for word in find_word_matches(text)]


def reference_findings(text, config):
    word_matches = find_word_matches(text)
    words = tokenize(text)
    phrases = [(label, tokenize(phrase)) for label, phrase in config.phrases]
    phrase_hits = [
        (pos, label)
        for pos in range(len(words))
        for label, tokens in phrases
        if words[pos : pos + len(tokens)] == tokens
    ]
    templates = [
        (label, set(pairwise(tokenize(passage)))) for label, passage in config.templates
    ]
    matches = []
    for start in range(0, len(words), config.block_words // 2):
        block = word_matches[start : start + config.block_words]
        bigrams = set(pairwise(word[0] for word in block))
        for template_id, (label, template_bigrams) in enumerate(templates):
            if (
                containment := Fraction(
                    len(bigrams & template_bigrams), len(template_bigrams)
                )
            ) >= Fraction(str(config.containment)):
                matches.append(
                    (
                        block[0].start(),
                        block[-1].end(),
                        label,
                        template_id,
                        float(containment),
                    )
                )
    return len(words), phrase_hits, sorted(matches)


def assert_findings_match_reference(spark, texts, config=LicenseScanConfig()):
    rows = scan_licenses(
        with_conflicting_columns(documents(spark, enumerate(texts))), config
    ).collect()
    actual = {
        row.doc_id: (
            row.n_words,
            list(map(tuple, row.places)),
            list(map(tuple, row.matches)),
        )
        for row in rows
    }
    assert actual == {
        doc_id: reference_findings(text, config) for doc_id, text in enumerate(texts)
    }
    return sorted(rows)


@pytest.mark.parametrize("containment", [0.3, 0.6, 0.8, 1])
def test_candidate_filters_have_no_false_negatives_among_near_misses(
    scattered, containment
):
    rng = random.Random(0)

    def make_random_text(min_words, max_words):
        return " ".join(
            rng.choices(
                ["a", "B", "c", "é", "9"],
                [9, 5, 3, 2, 1],
                k=rng.randint(min_words, max_words),
            )
        )

    templates = [Template(f"t{i % 7}", make_random_text(2, 8)) for i in range(25)]
    config = LicenseScanConfig(
        templates,
        [Template("p", "a a"), Template("q", "c")],
        containment,
        block_words=16,
    )
    rows = assert_findings_match_reference(
        scattered, [make_random_text(0, 60) for _ in range(200)], config
    )
    assert sum(len(row.matches) for row in rows) > 1000


def test_detects_reworded_notice_at_any_block_offset(spark):
    passage = next(
        text
        for label, text in TEMPLATES
        if label == "mit" and text.startswith("Permission")
    )
    notice = passage.replace("person", "party").upper().replace(" OF ", "\n * of ")
    rows = assert_findings_match_reference(
        spark,
        [
            f"{random_prose(1, offset)} {notice} {random_prose(2, 200)}"
            for offset in range(100, 170)
        ],
    )
    assert all(row.labels == ["mit"] and 0.9 < row.score < 1 for row in rows)


def test_labels_every_template_and_ignores_unrelated_text(spark):
    unrelated_texts = [
        "The public may apply for a general fishing license at MIT.",
        "All seats are reserved; rights vary.",
    ]
    *notices, first, second = assert_findings_match_reference(
        spark, [text for _, text in TEMPLATES] + unrelated_texts
    )
    assert all(
        label in row.labels and row.score == 1
        for (label, _), row in zip(TEMPLATES, notices, strict=True)
    )
    assert [(row.labels, row.score) for row in (first, second)] == [([], 0), ([], 0)]


def test_handles_edge_case_texts_and_phrases_at_boundaries(scattered):
    boundary_texts = [
        "the MIT",
        "license all rights",
        "reserved",
        "mit_license`APACHE@License",
        "mit license",
        "ＭIT license",
    ]
    rows = assert_findings_match_reference(
        scattered,
        [
            *boundary_texts,
            *EDGE_CASE_TEXTS,
            f"{random_prose(3, 60_000)} General Public License",
        ],
    )
    assert [row.labels for row in rows if row.labels] == [["apache", "mit"], ["gpl"]]


def test_preserves_null_ids_and_duplicate_rows(spark):
    input_rows = [
        (None, "CC BY-SA"),
        (None, None),
        (1, "MIT License"),
        (1, "MIT License"),
        (1, "BSD License"),
    ]
    rows = scan_licenses(documents(spark, input_rows)).collect()
    expected = [
        (None, ["cc-by-sa"]),
        (None, []),
        (1, ["mit"]),
        (1, ["mit"]),
        (1, ["bsd"]),
    ]
    assert sorted(repr((row.doc_id, row.labels)) for row in rows) == sorted(
        map(repr, expected)
    )


def test_sample_report_matches_reference(spark, sample, sample_texts):
    rows = queries.license_findings(spark, sample).collect()
    config = LicenseScanConfig()
    assert len(rows) == len(sample_texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        n_words, phrase_hits, matches = reference_findings(
            sample_texts[row.doc_id], config
        )
        starts = [pos for pos, _ in phrase_hits]
        phrase_labels = {label for _, label in phrase_hits}
        assert row[1:5] == (
            n_words,
            len(phrase_hits),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row[5:7] == (
            ",".join(sorted(phrase_labels)),
            ",".join(sorted(phrase_labels | {match[2] for match in matches})),
        )


@pytest.mark.parametrize(
    "settings",
    [{"block_words": 8}, {"containment": 0}, {"templates": [Template("x", "one")]}],
)
def test_rejects_config_that_could_miss_notices(settings):
    with pytest.raises(ValueError):
        LicenseScanConfig(**settings)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_excerpt_from_any_part_of_long_license(spark):
    words = [f"Clause{i}," for i in range(500)]
    config = LicenseScanConfig(split_into_templates("own", " ".join(words)))
    excerpts = [
        " ".join(["filler"] * start + words[start : start + 48])
        for start in (0, 1, 111, 445, 452)
    ]
    texts = [*excerpts, " ".join(words[100:120]), " ".join(reversed(words))]
    assert [
        row.labels for row in assert_findings_match_reference(spark, texts, config)
    ] == [["own"]] * 5 + [[]] * 2
    assert split_into_templates("own", "Use it, freely!") == [
        Template("own", "Use it freely")
    ]
