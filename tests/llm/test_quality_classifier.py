import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chaintally.llm import boosted_trees, queries
from chaintally.llm.boosted_trees import BoostingParams
from chaintally.llm.quality_classifier import (
    drop_low_quality,
    fit_classifier,
    score_quality,
)
from tests.chain import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    clashes_survive,
    documents,
    random_prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def corrupted_text(seed: int) -> str:
    """Generate synthetic corrupted text."""
    return random_prose(seed, 40).upper().replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def checkerboard():
    """Return a model trained on XOR data, which no single split separates, plus held-out points and labels."""
    points = np.random.default_rng(0).random((4000, 3))
    labels = (points[:, 0] > 0.3) ^ (points[:, 1] > 0.6)
    return (
        boosted_trees.fit(points[:3000], labels[:3000], BoostingParams(trees=30)),
        points[3000:],
        labels[3000:],
    )


def test_boosted_trees_learn_feature_interaction(checkerboard):
    model, points, labels = checkerboard
    assert np.mean((model.probabilities(points) >= 0.5) == labels) > 0.97


def test_vectorized_prediction_matches_recursive_traversal(checkerboard):
    model, points, _ = checkerboard

    def predict_tree(tree, point, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        return predict_tree(
            tree,
            point,
            2 * node
            + 1
            + (point[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    margins = np.array(
        [
            model.prior + sum(predict_tree(tree, point) for tree in range(30))
            for point in points[:50]
        ]
    )
    assert model.probabilities(points[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_held_out_labels_are_predicted_without_leakage(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    rows = {row.doc_id: row for row in queries.quality_scores(spark, sample).collect()}
    assert all(
        rows[row["doc_id"]].held_out == (row["doc_id"] in held_out) for row in labels
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows[doc_id].predicted == quality
                    for doc_id in held_out
                    if held_out[doc_id] == quality
                ]
            )
            > 0.85
        )

    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert {
        row.doc_id: row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
    } == rows


def test_scoring_handles_edge_case_rows_and_labels(scattered):
    examples = [
        (seed, random_prose(seed, 40) if seed % 2 else corrupted_text(seed))
        for seed in range(100, 160)
    ]
    labels = [(seed, seed % 2) for seed, _ in examples] * 2 + [
        (None, 1),
        (1, None),
        (999, 0),
        (100, 1),
    ]
    corpus_df = with_conflicting_columns(
        documents(
            scattered,
            [
                *examples,
                *examples[:3],
                *enumerate(EDGE_CASE_TEXTS),
                (None, corrupted_text(0)),
            ],
        )
    )
    model = fit_classifier(
        corpus_df, with_conflicting_columns(make_df(scattered, LABEL_SCHEMA, labels))
    )
    rows = score_quality(corpus_df, model).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == len(examples) + len(EDGE_CASE_TEXTS) + 4
    assert all(
        0 <= row.score == scores[row.text] <= 1 and clashes_survive(row, "score")
        for row in rows
    )
    assert (
        scores[None] == scores[""]
        and scores[corrupted_text(0)] < 0.5 < scores[random_prose(101, 40)]
    )
    assert drop_low_quality(corpus_df, model).count() == sum(
        row.predicted for row in rows
    )


def test_training_set_is_capped_at_max_examples(spark, monkeypatch):
    monkeypatch.setattr(boosted_trees, "fit", lambda rows, classes, boosting: len(rows))
    corpus_df = documents(spark, [(i % 20, random_prose(i, 5)) for i in range(60)])
    assert (
        fit_classifier(
            corpus_df,
            make_df(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(20)]),
            max_examples=8,
        )
        == 8
    )


def test_empty_training_set_keeps_all_documents_and_empty_input_returns_no_rows(spark):
    model = fit_classifier(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert score_quality(documents(spark, [(1, "text")]), model).collect() == [
        (1, "text", 0.5, 1)
    ]
    assert score_quality(documents(spark, []), model).collect() == []
