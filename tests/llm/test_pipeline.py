from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chaintally.session import scratch_table
from tests.chain import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, clashes_survive, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean_texts(sample, sample_texts):
    """Return three unrelated sample texts with a positive quality label."""
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    good_texts = sorted(
        {sample_texts[row["doc_id"]] for row in labels if row["quality"]},
        key=lambda text: (len(text), text),
    )
    return [good_texts[len(good_texts) * decile // 10] for decile in (4, 6, 8)]


def outputs(spark, df, data_dir):
    """Run each pipeline stage on the previous stage's output and return the collected rows per stage."""
    results = []
    for _, stage in corpus_pipeline.STAGES:
        df = scratch_table(stage(spark, df, data_dir))
        results.append(df.collect())
    return results


def test_each_stage_processes_previous_stage_output(
    spark, sample, clean_texts, plain_ids
):
    short_text, medium_text, long_text = clean_texts
    # The first text is deliberately corrupted, and the duplicates are synthetic.
    texts = [
        medium_text.replace(" ", "$$$ "),
        short_text,
        long_text,
        long_text + " Extra.",
        f"{medium_text}\n{short_text}",
        long_text,
    ]
    rows = [
        (doc_id, text, "en", "a" if doc_id == 1 else "b", len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    *doc_outputs, pieces = filtered, deduplicated, trimmed, mixed, _ = outputs(
        spark, docs_df, sample
    )

    assert all(
        row.__fields__ == docs_df.columns and clashes_survive(row)
        for output in doc_outputs
        for row in output
    )
    assert sorted(row.doc_id for row in filtered) == [1, 2, 3, 4, 5]
    assert sorted(row.doc_id for row in deduplicated) == [1, 2, 4]
    expected_texts = {1: short_text, 2: long_text, 4: medium_text}
    assert {row.doc_id: row.text for row in trimmed} == expected_texts
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert sum(row.doc_id == 1 for row in mixed) == 3
    assert sorted(
        piece.copy for piece in pieces if (piece.doc_id, piece.piece) == (1, 0)
    ) == [1, 2, 3]
    assert len(
        {(piece.doc_id, piece.piece, piece.sequence_id) for piece in pieces}
    ) == len(pieces)
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    copies = Counter(row.doc_id for row in mixed)
    assert token_counts == {
        doc_id: count * (len(plain_ids(expected_texts[doc_id])) + 1)
        for doc_id, count in copies.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, sample, clean_texts, name, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, None, None, None, None), *[(10, clean_texts[0], "en", "a", 0)] * 2]
    row_counts = Counter(
        row.doc_id
        for row in stage(
            spark, with_conflicting_columns(make_df(spark, SCHEMA, rows)), sample
        ).collect()
    )
    assert row_counts[10] == {"minhash_near_dedup": 1, "source_mixing": 6}.get(name, 2)


def test_removes_repeated_passages_without_n_chars_column(spark, sample, clean_texts):
    docs_df = make_df(
        spark,
        "doc_id long, text string",
        [(doc_id, clean_texts[2]) for doc_id in (2, 1)],
    )
    assert corpus_pipeline.remove_repeated_passages(
        spark, docs_df, sample
    ).collect() == [(1, clean_texts[2])]


def test_empty_corpus_returns_no_rows(spark, sample, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample}/{table}").empty_table(), tmp_path / table
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
