"""Tests for sketch and sampling error bounds, and for model performance on holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if

from tests import plain
from tests.support import assert_same_rows, group_rows, collect_rows
from tests.test_restarts import LOG_TABLE, StreamHarness
from tillstream.models.forecast import forecast_week
from tillstream.models.fraud import FraudModel
from tillstream.models.segments import FEATURES
from tillstream.operators import bloom
from tillstream.plans import learning, reports, sketches
from tillstream.sources.files import StoragePath
from tillstream.streaming.model_scoring import MODEL_ALERT_TOPIC, start_model_scoring


def get_payments_with_event_time(data) -> list[dict]:
    return [
        row | {"paid": event_time}
        for row in data["processed_transactions"]
        if (event_time := plain.parse_event_time(row["timestamp"]))
    ]


def get_fraud_labels(data) -> dict[str, bool]:
    return {
        row["transaction_id"]: row["confirmed_fraud"]
        for row in data["fraud_labels"]
        if row["confirmed_fraud"] is not None
    }


def compute_labelled_auc(
    rows: list[dict], labels: dict[str, bool], score_col: str
) -> tuple[float, int]:
    """Return the ROC AUC and the minority class count for the labelled rows."""
    pairs = [
        (row[score_col], labels[row["transaction_id"]])
        for row in rows
        if row["transaction_id"] in labels
    ]
    minority_count = min(
        sum(is_fraud for _, is_fraud in pairs),
        sum(not is_fraud for _, is_fraud in pairs),
    )
    return plain.roc_auc(pairs) if minority_count else math.nan, minority_count


def test_approx_distinct_cards(data):
    valid_payments = [
        row
        for row in get_payments_with_event_time(data)
        if row["merchant"] and row["credit_card_num"]
    ]
    payments_by_period = group_rows(
        valid_payments, lambda r: (r["merchant"], f"{r['paid']:%Y-%m}")
    ) | group_rows(valid_payments, lambda r: (r["merchant"], "all"))
    actual = data.run(sketches.approx_distinct_cards)
    assert sorted((row["merchant"], row["period"]) for row in actual) == sorted(
        payments_by_period
    )
    for row in actual:
        period_payments = payments_by_period[row["merchant"], row["period"]]
        exact_count = len({payment["credit_card_num"] for payment in period_payments})
        assert row["payments"] == len(period_payments) and abs(
            row["cards"] - exact_count
        ) <= max(2, 0.05 * exact_count)


def test_approx_amount_quantiles(data):
    payments_by_location = group_rows(
        (
            r
            for r in data["processed_transactions"]
            if r["location"] and plain.is_finite(r["amount"])
        ),
        lambda r: r["location"],
    )
    actual = group_rows(
        data.run(sketches.approx_amount_quantiles), lambda row: row["location"]
    )
    assert actual.keys() == payments_by_location.keys()
    for location, rows in actual.items():
        amounts, size = sorted(
            payment["amount"] for payment in payments_by_location[location]
        ), len(payments_by_location[location])
        assert [(row["quantile"], row["payments"]) for row in rows] == [
            (q, size) for q in (0.5, 0.9, 0.99, 0.999)
        ]
        for row in rows:
            assert (
                bisect_left(amounts, row["amount"])
                <= (row["quantile"] + 0.001) * size + 1
            )
            assert (
                bisect_right(amounts, row["amount"])
                >= (row["quantile"] - 0.001) * size - 1
            )


def test_approx_seen_before(data):
    stored_ids = {row["transaction_id"] for row in data["processed_transactions"]}
    deliveries = Counter(
        row["transaction_id"]
        for row in data[LOG_TABLE]
        if row["transaction_id"] is not None
    )
    actual = data.run(sketches.approx_seen_before)
    assert sorted(
        (row["transaction_id"], row["deliveries"]) for row in actual
    ) == sorted(deliveries.items())
    positive_ids = {row["transaction_id"] for row in actual if row["maybe_stored"]}
    assert positive_ids >= stored_ids & deliveries.keys()
    assert (
        len(positive_ids - stored_ids)
        <= 0.01 * len(deliveries.keys() - stored_ids) + 10
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    keys_df = spark.range(100_000).selectExpr(
        "md5(string(id)) AS key", "id < 50000 AS stored"
    )
    filter_df = bloom.build_filter(keys_df.filter("stored"), "key")
    counts_df = (
        bloom.might_contain(keys_df, "key", filter_df, "maybe")
        .groupBy("stored")
        .agg(count_if("maybe"))
    )
    positives = dict(counts_df.collect())
    assert (
        positives[True] == 50_000
        and positives[False] < 250
        and filter_df.count() <= 50_000 / 16 + 1
    )


def test_review_sample(data):
    def get_stratum(row: dict) -> str:
        return (
            "flagged"
            if row["amount"] > 10000
            else "alert" if row["amount"] > 1000 else "other"
        )

    strata = group_rows(
        (
            row
            for row in data["processed_transactions"]
            if plain.is_finite(row["amount"])
        ),
        get_stratum,
    )
    samples = group_rows(data.run(reports.review_sample), lambda row: row["stratum"])
    for name, sampling_interval in {"flagged": 1, "alert": 10, "other": 100}.items():
        ids, size = {row["transaction_id"] for row in samples[name]}, math.ceil(
            len(strata[name]) / sampling_interval
        )
        sampled_rows = [row for row in strata[name] if row["transaction_id"] in ids]
        assert len(sampled_rows) == size
        stratum_fields = {"stratum": name, "weight": len(strata[name]) / size}
        assert_same_rows(
            samples[name],
            (
                plain.select_fields(row, ["transaction_id", "amount"]) | stratum_fields
                for row in sampled_rows
            ),
        )
        for merchant, count in Counter(
            row["merchant"] for row in strata[name]
        ).most_common(3):
            expected_count = size * count / len(strata[name])
            assert (
                abs(
                    sum(row["merchant"] == merchant for row in sampled_rows)
                    - expected_count
                )
                <= 5 * math.sqrt(expected_count) + 5
            )


def test_sample_depends_on_seed_not_row_order(awkward_data):
    payments_df = awkward_data.frame("processed_transactions")
    cases = [
        (payments_df, 42),
        (payments_df.repartition(5).sortWithinPartitions("amount"), 42),
        (payments_df, 43),
    ]
    baseline, reordered, reseeded = (
        {row.transaction_id for row in reports.draw_stratified_sample(*args).collect()}
        for args in cases
    )
    assert baseline == reordered != reseeded


def test_train_fraud_model_scores_every_holdout_payment(data):
    holdout_payments = [
        row
        for row in get_payments_with_event_time(data)
        if row["paid"] >= learning.HOLDOUT_START
    ]
    actual = data.run(learning.train_fraud_model)
    expected = (
        {
            "transaction_id": r["transaction_id"],
            "is_alert": plain.is_finite(r["amount"]) and r["amount"] > 1000,
        }
        for r in holdout_payments
    )
    assert_same_rows(
        (plain.select_fields(row, ["transaction_id", "is_alert"]) for row in actual),
        expected,
    )
    assert all(0 <= row["score"] <= 1 for row in actual)
    auc, minority_count = compute_labelled_auc(actual, get_fraud_labels(data), "score")
    assert minority_count < 20 or auc >= 0.85


def test_model_outperforms_rules_without_holdout_label_leakage(
    spark, sample_data, tmp_path
):
    payments_df = sample_data.frame("processed_transactions")
    labels_df = sample_data.frame("fraud_labels")
    scores = collect_rows(
        learning.train_and_evaluate(
            payments_df,
            labels_df,
            StoragePath(spark, str(tmp_path / "a")),
            learning.HOLDOUT_START,
        )
    )
    auc_by_scorer = {
        row["scorer"]: row["roc_auc"]
        for row in collect_rows(spark.read.parquet(str(tmp_path / "a" / "quality")))
    }
    assert auc_by_scorer["model"] == pytest.approx(
        compute_labelled_auc(scores, get_fraud_labels(sample_data), "score")[0]
    )
    assert auc_by_scorer["alert_rule"] == pytest.approx(
        compute_labelled_auc(scores, get_fraud_labels(sample_data), "is_alert")[0]
    )
    assert (
        auc_by_scorer["model"]
        > 0.85
        > max(auc_by_scorer["alert_rule"], auc_by_scorer["flag_rule"])
    )

    holdout_ids = {row["transaction_id"] for row in scores} & get_fraud_labels(
        sample_data
    ).keys()
    flipped_labels_df = labels_df.withColumn(
        "confirmed_fraud",
        col("confirmed_fraud") != col("transaction_id").isin(list(holdout_ids)),
    )
    retrained_scores_df = learning.train_and_evaluate(
        payments_df,
        flipped_labels_df,
        StoragePath(spark, str(tmp_path / "b")),
        learning.HOLDOUT_START,
    )
    assert_same_rows(collect_rows(retrained_scores_df), scores)


def test_saved_model_stream_scores_match_batch_scores_across_restarts(
    spark, sample_data, tmp_path
):
    payments_df = sample_data.frame("processed_transactions")
    model_path = StoragePath(spark, str(tmp_path / "model"))
    model = learning.train_model(
        learning.build_model_inputs(payments_df),
        sample_data.frame("fraud_labels"),
        model_path,
    )
    events = sorted(
        get_payments_with_event_time(sample_data), key=lambda row: row["paid"]
    )[-900:]
    harness = StreamHarness(
        spark,
        {LOG_TABLE: [row | {"id": i} for i, row in enumerate(events + events[-5:])]},
        tmp_path,
    )
    scores_table = harness.appended("scores")
    loaded_model = FraudModel.load(model_path)
    harness.feed(
        lambda: start_model_scoring(
            harness.stream(LOG_TABLE),
            loaded_model,
            harness.appended("activity"),
            scores_table,
            harness.topics,
            harness.schedule,
        ),
        LOG_TABLE,
        shuffle=False,
    )

    batch_scores_df = model.score(
        learning.build_model_inputs(
            spark.read.parquet(str(tmp_path / f"{LOG_TABLE}.parquet")).filter(
                "id < 900"
            )
        )
    )
    assert_same_rows(
        collect_rows(scores_table.read().select("transaction_id", "score")),
        collect_rows(batch_scores_df.select("transaction_id", "score")),
    )
    alerts = [
        plain.parse_object(message["msg_value"])
        for message in collect_rows(harness.topics.read(MODEL_ALERT_TOPIC))
    ]
    assert len(alerts) == scores_table.read().filter("score > 0.5").count() > 0
    assert not any("credit_card_num" in alert for alert in alerts)


def test_stream_model_scores(data):
    actual = data.run(learning.stream_model_scores)
    assert {row["transaction_id"] for row in actual} == {
        row["transaction_id"] for row in data[LOG_TABLE]
    } - {None}
    assert len({row["id"] for row in actual}) == len(actual)
    assert all(
        0 <= row["score"] <= 1 and row["is_alert"] == (row["score"] > 0.5)
        for row in actual
    )


def test_stream_scores_outperform_amount_rule_on_unseen_labels(sample_data):
    labels = {
        row["log_id"]: row["confirmed_fraud"] for row in sample_data["log_labels"]
    }
    scored_rows = [
        row
        for row in sample_data.run(learning.stream_model_scores)
        if labels.get(row["id"]) is not None
    ]
    model_auc = plain.roc_auc(
        [(row["score"], labels[row["id"]]) for row in scored_rows]
    )
    rule_auc = plain.roc_auc(
        [((row["amount"] or 0) > 1000, labels[row["id"]]) for row in scored_rows]
    )
    assert model_auc > max(0.7, rule_auc)


def test_anomaly_scores(data):
    actual = data.run(learning.anomaly_scores)
    labels = get_fraud_labels(data)
    expected = (
        {
            "transaction_id": r["transaction_id"],
            "confirmed_fraud": labels.get(r["transaction_id"]),
        }
        for r in data["processed_transactions"]
    )
    assert_same_rows(
        (
            plain.select_fields(row, ["transaction_id", "confirmed_fraud"])
            for row in actual
        ),
        expected,
    )
    assert all(math.isfinite(row["score"]) for row in actual)
    auc, minority_count = compute_labelled_auc(actual, labels, "score")
    assert minority_count < 100 or auc >= 0.8


def test_user_segments(data):
    valid_payments = (
        r
        for r in data["processed_transactions"]
        if r["user_id"] and plain.is_finite(r["amount"]) and r["amount"] > 0
    )
    expected = [
        {
            "user_id": user_id,
            "log_payments": math.log(len(user_payments)),
            "mean_log_amount": sum(math.log(row["amount"]) for row in user_payments)
            / len(user_payments),
            "alert_share": sum(row["amount"] > 1000 for row in user_payments)
            / len(user_payments),
        }
        for user_id, user_payments in group_rows(
            valid_payments, lambda row: row["user_id"]
        ).items()
    ]
    actual = data.run(learning.user_segments)
    assert_same_rows(
        (plain.select_fields(row, ["user_id", *FEATURES]) for row in actual), expected
    )

    points, segments = np.array(
        [[row[name] for name in FEATURES] for row in actual]
    ), np.array([row["segment"] for row in actual])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    squared_distances = np.stack(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(4)
        ],
        axis=1,
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.5 * (points**2).sum()
    )


def test_forecast_daily_volume(data):
    counts = Counter(
        (row["location"], row["paid"].date())
        for row in get_payments_with_event_time(data)
        if row["location"]
    )
    locations = {
        location
        for location, day in counts
        if date(2025, 1, 1) <= day <= date(2025, 2, 21)
    }
    expected = [
        {
            "location": location,
            "day": day,
            "actual": counts[location, day],
            "last_week": counts[location, day - timedelta(days=7)],
        }
        for location in locations
        for day in (date(2025, 2, day_of_month) for day_of_month in range(22, 29))
    ]
    actual = data.run(learning.forecast_daily_volume)
    assert_same_rows(
        (plain.select_fields(row, expected[0]) for row in actual), expected
    )
    assert all(0 <= row["forecast"] < math.inf for row in actual)
    forecast_error, naive_error = (
        sum(abs(row[name] - row["actual"]) for row in actual)
        for name in ("forecast", "last_week")
    )
    assert (
        sum(row["actual"] for row in actual) < 500
        or forecast_error <= 0.95 * naive_error
    )


def test_forecast_ignores_data_in_forecast_horizon(sample_data):
    payments_df = sample_data.frame("processed_transactions")
    training_range = (date(2025, 1, 1), date(2025, 2, 21))
    full_df, truncated_df = (
        forecast_week(df, *training_range)
        for df in (payments_df, payments_df.filter("timestamp < '2025-02-24'"))
    )
    assert_same_rows(
        collect_rows(full_df.drop("actual")), collect_rows(truncated_df.drop("actual"))
    )
