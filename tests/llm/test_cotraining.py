"""Tests for the co-trained quality classifier on held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.conftest import make_edge_case_rows
from tests.support import collect_rows
from tillstream.llm.cotraining import (
    VIEWS,
    co_train,
    extract_features,
    fit_logistic,
    score_quality,
    compute_word_log_odds,
)


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal([5, 0], [1, 10], (20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2, -0.1] - 9)))
    model = fit_logistic(features, labels, np.ones(20_000))
    assert [*model.weights, model.bias] == pytest.approx([2, -0.1, -9], rel=0.06)


def test_scores_unlabelled_documents_and_edge_case_rows(corpus, labels, odd):
    features_df = extract_features(corpus)
    model = co_train(features_df, labels, rounds=2, per_round=40)
    assert model.exchanged == (80, 160)
    scored_rows = collect_rows(
        score_quality(features_df.filter("doc_id >= 200"), model)
    )
    true_labels = np.array([row["doc_id"] % 5 > 0 for row in scored_rows])
    for score_col in "content_score", "page_score", "score":
        assert (
            np.mean(
                (np.array([row[score_col] for row in scored_rows]) - true_labels) ** 2
            )
            < 0.05
        ), score_col
    assert np.mean([row["kept"] for row in scored_rows] == true_labels) > 0.98

    edge_case_rows = collect_rows(score_quality(extract_features(odd), model))
    assert sorted(repr(row["doc_id"]) for row in edge_case_rows) == sorted(
        repr(row[0]) for row in make_edge_case_rows()
    )
    assert all(0 <= row["score"] <= 1 for row in edge_case_rows)


def test_falls_back_to_prior_without_both_classes(odd, nothing, labels):
    features_df = extract_features(odd)
    assert {
        (row["score"], row["kept"])
        for row in collect_rows(
            score_quality(features_df, co_train(features_df, labels.limit(0)))
        )
    } == {(0.5, True)}
    empty_df = extract_features(nothing)
    assert score_quality(empty_df, co_train(empty_df, labels)).count() == 0


@pytest.fixture(scope="module")
def two_views(spark):
    """Generate 3,000 synthetic documents, 30 of them labelled, whose views are independent noisy quality signals."""
    rng = np.random.default_rng(3)
    true_labels = np.arange(3000) % 2
    views = {
        view: rng.normal(0.5 * true_labels[:, None], 1, (3000, 50)) for view in VIEWS
    }
    columns = {
        "doc_id": np.arange(3000),
        **{view: list(features) for view, features in views.items()},
    }
    labels = spark.range(30).selectExpr("id AS doc_id", "id % 2 AS label")
    return spark.createDataFrame(pa.table(columns)), labels, views, true_labels


def test_co_training_beats_supervised_baseline_with_few_labels(two_views):
    features_df, labels, _, true_labels = two_views

    def count_errors(rounds: int) -> int:
        model = co_train(features_df.filter("doc_id < 2000"), labels, rounds=rounds)
        scored_df = score_quality(features_df.filter("doc_id >= 2000"), model)
        return sum(
            row["kept"] != true_labels[row["doc_id"]] for row in collect_rows(scored_df)
        )

    assert count_errors(3) < 0.6 * count_errors(0)


def test_single_round_matches_reference_implementation(two_views):
    features_df, labels, views, true_labels = two_views
    shuffled_ids = [
        row.doc_id for row in labels.orderBy(xxhash64(lit(0), "doc_id")).collect()
    ]
    train_ids = [doc_id for index, doc_id in enumerate(shuffled_ids) if index % 4 != 3]
    model = co_train(features_df, labels, rounds=1, per_round=100)
    for teacher, student in VIEWS, VIEWS[::-1]:
        log_odds = fit_logistic(
            views[teacher][train_ids], true_labels[train_ids], np.ones(len(train_ids))
        )(views[teacher][30:])
        confident_indices = np.roll(np.argsort(log_odds), 50)[:100]
        row_ids = [*train_ids, *confident_indices + 30]
        targets = np.concatenate(
            [true_labels[train_ids], log_odds[confident_indices] > 0]
        )
        expected_weights = fit_logistic(
            views[student][row_ids],
            targets,
            np.repeat([1, 0.25], [len(train_ids), 100]),
        ).weights
        # Calibration scales all weights by the same factor.
        assert model.views[student].weights == pytest.approx(
            expected_weights * model.views[student].weights[0] / expected_weights[0],
            rel=1e-4,
        )


def test_word_log_odds_match_smoothed_positive_rate():
    doc_words = [[0, 1], [0], [], [1, 2], [0, 2]]
    labels = [1, 1, 1, 0, 0]
    weights = [1, 0.25, 1, 1, 0.25]
    log_odds = compute_word_log_odds(
        pa.chunked_array([doc_words]), np.array(labels), np.array(weights)
    )
    prior = (2.25 + 1) / (3.5 + 2)
    for word in range(4):
        matching_docs = [
            (label, weight)
            for words, label, weight in zip(doc_words, labels, weights)
            if word in words
        ]
        positive_rate = (
            sum(label * weight for label, weight in matching_docs) + 8 * prior
        ) / (sum(w for _, w in matching_docs) + 8)
        assert log_odds[word] == pytest.approx(
            math.log(positive_rate / (1 - positive_rate) * (1 - prior) / prior),
            abs=1e-6,
        )


def test_each_view_learns_view_specific_signal(spark):
    """Synthetic junk documents use different vocabulary and come from large sites that have no labels."""
    rng, rows = np.random.default_rng(4), []
    vocabulary = [
        "".join(word) for word in rng.choice(list("abcdefghijklmnop"), (3000, 6))
    ]
    for doc_id in range(1600):
        is_good = doc_id % 2
        text = " ".join(
            vocabulary[index] for index in rng.integers(0, 2000, 40) + 1000 * is_good
        )
        rows.append(
            (doc_id, text, f"site-{is_good}-{doc_id // (8 if is_good else 200)}", "aa")
        )
    features_df = extract_features(
        spark.createDataFrame(
            rows, "doc_id long, text string, source string, lang string"
        )
    )
    model = co_train(
        features_df,
        spark.range(1000).selectExpr("id AS doc_id", "id % 2 AS label"),
        rounds=1,
    )
    scored_rows = collect_rows(
        score_quality(features_df.filter("doc_id >= 1000"), model)
    )
    for score_col in "content_score", "page_score":
        assert (
            np.mean(
                [(row[score_col] > 0.5) == row["doc_id"] % 2 for row in scored_rows]
            )
            > 0.97
        ), score_col
