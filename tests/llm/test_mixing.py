import random
from collections import Counter, defaultdict

import pytest

from chaintally.llm import queries
from chaintally.llm.mixing import MixtureConfig, mix_sources, plan_mix
from chaintally.scratch import ScratchTables
from tests.chain import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    with_conflicting_columns,
    split_words,
)
from tests.llm.pivotal import sequential_copies

SCHEMA = "doc_id long, text string, source string"


def make_corpus(spark, doc_specs):
    return make_df(
        spark,
        SCHEMA,
        [
            (doc_id, "word " * size, source)
            for doc_id, (source, size) in enumerate(doc_specs)
        ],
    )


def assert_sources_meet_their_targets(rows, fan_in=128):
    """Assert that each source is within one short document, or half a long one, of its target.

    Documents may deviate from the source's sampling rate only to compensate for a long document.
    """
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
        assert row.taken == row.copies * row.size
        assert 0 <= row.copies <= 3
    for source_rows in rows_by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        long_docs = [row for row in source_rows if row.size * fan_in > row.source_size]
        tolerance = max(
            row.size / 2 if row in long_docs else row.size for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= tolerance + 1e-6
        )
        for row in (
            [max(long_docs, key=lambda row: row.size)] if long_docs else source_rows
        ):
            assert not row.size or abs(row.copies - row.target / row.source_size) < 1


def test_assigns_weights_in_code_point_order_and_redistributes_excess_over_caps(spark):
    doc_specs = [("Z", 10), ("a", 60), ("é", 430), (None, 500)]
    rows = plan_mix(make_corpus(spark, doc_specs), MixtureConfig((5, 2, 1))).collect()
    # The initial target for "a" is 2/13 of 1000 words. It only hits its cap of 180 once Z's excess is redistributed.
    assert {row.source: row.target for row in rows} == pytest.approx(
        {"Z": 30, "a": 180, "é": 790 / 6, None: 3950 / 6}
    )
    assert {row.source: row.copies for row in rows} == {"Z": 3, "a": 3, "é": 0, None: 1}


def test_deep_sampling_tree_meets_targets_and_is_independent_of_partitioning(
    spark, scattered
):
    rng = random.Random(0)
    config = MixtureConfig((5, 2, 1), fan_in=8)
    doc_specs = [(rng.choice("abbbc"), rng.randint(1, 40)) for _ in range(1500)]
    rows = sorted(plan_mix(make_corpus(spark, doc_specs), config).collect())
    assert_sources_meet_their_targets(rows, config.fan_in)
    assert (
        sorted(
            plan_mix(make_corpus(scattered, doc_specs).repartition(5), config).collect()
        )
        == rows
    )


def test_sampling_is_unbiased_across_document_lengths(spark):
    doc_specs = [(source, size) for source in "ab" for size in (2, 5, 17) * 2000]
    rows = (
        plan_mix(make_corpus(spark, doc_specs), MixtureConfig((13, 7)))
        .groupBy("source", "size")
        .avg("copies")
        .collect()
    )
    assert [mean for *_, mean in sorted(rows)] == pytest.approx(
        [1.3] * 3 + [0.7] * 3, abs=0.03
    )


def test_short_documents_compensate_for_long_document_without_biasing_it(spark):
    doc_specs = [
        (f"{source:03}", size) for source in range(400) for size in [150, *[10] * 60]
    ]
    rows = plan_mix(make_corpus(spark, doc_specs), MixtureConfig((13, 7))).collect()
    assert_sources_meet_their_targets(rows)
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(n_words - target) <= 10 / 2 + 1e-6
        for (_, target), n_words in sampled_words.items()
    )
    copy_counts = Counter(
        (round(row.target / row.source_size, 1), row.copies)
        for row in rows
        if row.size == 150
    )
    assert [copy_counts[1.3, 2] / 200, copy_counts[0.7, 1] / 200] == pytest.approx(
        [0.3, 0.7], abs=0.1
    )


def test_short_documents_get_zero_or_max_copies_when_too_few_to_compensate(spark):
    doc_specs = [
        (f"{source:02}", size) for source in range(40) for size in (1000, 2, 3)
    ]
    rows = plan_mix(make_corpus(spark, doc_specs), MixtureConfig((13, 7))).collect()
    assert_sources_meet_their_targets(rows)
    two_word_copies, three_word_copies = (
        {row.source: row.copies for row in rows if row.size == size} for size in (2, 3)
    )
    assert two_word_copies == three_word_copies and set(two_word_copies.values()) == {
        0,
        3,
    }


def test_tree_sampling_matches_sequential_reference_with_long_and_duplicate_rows(
    scattered,
):
    rng = random.Random(2)
    config = MixtureConfig((5, 2, 1), fan_in=8)
    sizes = [900, 700, 3000, *(rng.randint(1, 30) for _ in range(300))]
    input_rows = [
        (doc_id, "word " * size, rng.choice("abc")) for doc_id, size in enumerate(sizes)
    ]
    input_rows += rng.choices(input_rows[:20], k=60)
    rows = plan_mix(make_df(scattered, SCHEMA, input_rows), config).collect()
    copies = Counter()
    for row in rows:
        copies[row.doc_id] += row.copies
    assert copies == sequential_copies(
        input_rows, {row.source: row.target for row in rows}, config
    )


def test_source_of_identical_rows_is_within_one_row_of_target(scattered):
    input_rows = [(0, "word " * 10, "a")] * 1000 + [
        (doc_id, "word " * 10, "b") for doc_id in range(1, 1001)
    ]
    docs_df = make_df(scattered, SCHEMA, input_rows).repartition(4)
    config = MixtureConfig((5, 2))
    duplicates = plan_mix(docs_df, config).where("source = 'a'").collect()
    sampled_words = sum(row.taken for row in duplicates)
    assert (
        len(duplicates) == 1000
        and {row.copies for row in duplicates} == {1, 2}
        and abs(sampled_words - 20_000 * 5 / 7) < 10
    )
    assert (
        mix_sources(docs_df, config).where("source = 'a'").count() * 10 == sampled_words
    )


def test_oversized_document_is_rounded_so_other_documents_can_compensate(spark):
    doc_specs = [
        (f"{source:02}", size)
        for source in range(20)
        for size in (6000, *range(20, 80))
    ]
    source_totals = (
        plan_mix(make_corpus(spark, doc_specs), MixtureConfig((16, 4)))
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(
        abs(sampled_words - target) < 8970 / 128
        for _, target, sampled_words in source_totals
    )


def test_mixes_sample_corpus_without_python_udfs(
    spark, sample, sample_texts, capsys, monkeypatch
):
    original_store = ScratchTables.store
    monkeypatch.setattr(
        ScratchTables,
        "store",
        lambda scratch, df: df.explain() or original_store(scratch, df),
    )
    rows = queries.source_mix(spark, sample).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(row.size for row in rows)
    )
    assert_sources_meet_their_targets(rows)
    mix_sources(queries.table(spark, sample, "documents"), queries.MIXTURE).explain()
    plans = capsys.readouterr().out
    assert "winners" in plans and not any(
        name in plans for name in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_handles_edge_case_and_duplicate_rows(scattered):
    input_rows = [(doc_id, text, "b") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    input_rows += [
        (10, "two words", None),
        (10, "two words", None),
        (None, "no id", "a"),
        (11, " ", "wordless"),
    ]
    docs_df = with_conflicting_columns(make_df(scattered, SCHEMA, input_rows))
    config = MixtureConfig((1,))
    plan = Counter(
        (row.doc_id, row.copies) for row in plan_mix(docs_df, config).collect()
    )
    # The target for source "b" is 49,993 words. Its long document alone has 50,000, so the short ones are excluded.
    assert plan == Counter(
        [*enumerate([0, 0, 0, 0, 0, 0, 1]), (10, 3), (10, 3), (None, 3), (11, 0)]
    )
    mixed = mix_sources(docs_df, MixtureConfig((1,), share=3)).collect()
    assert Counter(row.doc_id for row in mixed) == {
        3: 3,
        4: 3,
        5: 3,
        6: 3,
        10: 6,
        None: 3,
    }
    assert all(map(clashes_survive, mixed))


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_corpus(spark, []), MixtureConfig((1,))).collect() == []
