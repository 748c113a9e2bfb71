"""Tests for the recurrent toxicity classifier. The "toxic" words in the test corpus are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from sliceload.llm import queries, recurrent
from sliceload.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_empty_docs,
    create_numbered_docs,
    create_edge_case_docs,
    generate_words,
    text,
)
from tests.support import to_multiset, frame, get_plan_text, query_duckdb

LABELS_SCHEMA = "doc_id bigint, toxic int"
QUICK_TRAINING = TrainingConfig(steps=120, words_per_step=1500)


def generate_toxic_text(seed, suffixes="abcdef"):
    words = generate_words(seed, 60)
    for n, position in enumerate((seed % 20, 30, 59)):
        words[position] = "zorvex" + suffixes[(seed + n) % len(suffixes)]
    return " ".join(words)


TEXTS = [generate_toxic_text(i) if i % 4 == 0 else text(i, 60) for i in range(200)]


@pytest.fixture(scope="module")
def model():
    return train(pa.array(TEXTS), (np.arange(200) % 4 == 0).astype(int), QUICK_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = recurrent.init_weights(rng.normal(size=6), width=3, hidden=4, seed=0)
    rows = rng.integers(1, 5, 12)
    features = rng.integers(0, 6, 12)
    inputs = recurrent.EmbeddingInputs(5, rows, features, np.arange(12) > 4)
    windows = recurrent.WindowBatch.covering(
        rng.integers(0, 5, 75), np.array([70, 0, 5])
    )
    bags = np.array([[1, 0, 0], [0, 1, 1], [1, 0, 1]])
    labels = np.array([1, 0, 1])

    def compute_loss(name, delta):
        perturbed = weights | {name: weights[name] + delta}
        scores, _ = recurrent.compute_gradients(
            perturbed, inputs, windows, bags, labels
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in recurrent.compute_gradients(
        weights, inputs, windows, bags, labels
    )[1].items():
        for _ in range(3):
            delta = rng.normal(0, 3e-3, gradient.shape).astype(np.float32)
            central_diff = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
            assert (gradient * delta).sum() == pytest.approx(
                central_diff, rel=0.01, abs=2e-7
            )


def test_overlapping_window_weights_sum_to_one_per_word():
    counts = np.arange(120)
    windows = recurrent.WindowBatch.covering(np.arange(1, counts.sum() + 1), counts)
    weights = np.bincount(windows.rows.ravel(), windows.weight.ravel())
    assert weights.tolist() == [0] + [1] * counts.sum()


def test_character_features_generalize_to_unseen_words(model):
    scores = model.score(
        pa.array([generate_toxic_text(999, "xyz").upper(), text(999, 60)])
    )["score"]
    assert scores[0] > 0.5 > scores[1]


def test_scores_last_window_of_long_text(model):
    result = model.score(
        pa.array([text(5, 20_000), f"{text(5, 20_000)} {generate_toxic_text(7)}"])
    )
    assert result["worst_window_score"][0] < 0.5 < result["worst_window_score"][1]
    assert result["score"][0] < result["score"][1]


def test_deserialized_model_scores_are_independent_of_batching(model):
    restored = ToxicityModel.from_bytes(model.to_bytes())
    unbatched_scores = [
        restored.score(pa.array([doc]))["score"][0] for doc in TEXTS[:5]
    ]
    assert unbatched_scores == pytest.approx(
        model.score(pa.array(TEXTS))["score"][:5], abs=1e-5
    )


def test_held_out_samples_meet_recall_and_specificity_thresholds(spark, samples):
    sample_dir = str(samples / "sf0.01")
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert len(predictions) == 1000
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.5)
    labels = query_duckdb(sample_dir, "SELECT doc_id, toxic FROM labels")
    confusion_matrix = to_multiset(
        (toxic, predictions[i].predicted)
        for i, toxic in labels
        if predictions[i].held_out
    )
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]


def test_fit_ignores_invalid_labels_duplicates_and_partitioning(spark):
    docs = create_numbered_docs(spark, TEXTS)
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    noisy_labels = [(None, 1), (1, None), (2, 7), (999, 1), (0, 0), *labels[:9]]
    config = TrainingConfig(examples_per_label=30, steps=3)
    clean_model = fit_toxicity(docs, frame(spark, labels, LABELS_SCHEMA), config)
    noisy_model = fit_toxicity(
        docs.union(docs).repartition(3),
        frame(spark, labels + noisy_labels, LABELS_SCHEMA),
        config,
    )
    assert all(
        np.array_equal(clean_model.weights[name], noisy_model.weights[name])
        for name in clean_model.weights
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)]])
def test_predicts_non_toxic_when_a_label_class_is_missing(spark, labels):
    fitted = fit_toxicity(
        create_numbered_docs(spark, TEXTS[:2]), frame(spark, labels, LABELS_SCHEMA)
    )
    assert fitted.score(pa.array(TEXTS))["score"].max() < 0.05


def test_scores_edge_case_rows_and_drops_only_toxic_rows(spark, model):
    scores = score_toxicity(create_edge_case_docs(spark), model).collect()
    assert to_multiset(row.doc_id for row in scores) == to_multiset(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(0 <= row.score < 0.5 for row in scores)
    docs = create_edge_case_docs(spark)
    toxic_df = spark.createDataFrame(
        [(9, generate_toxic_text(9), None, None, None, *CONFLICTING_COLUMNS)],
        docs.schema,
    )
    filtered_df = drop_toxic(docs.union(toxic_df), model)
    assert to_multiset(filtered_df) == to_multiset(docs)
    assert "Exchange" not in get_plan_text(filtered_df)
    assert score_toxicity(create_empty_docs(spark), model).collect() == []
