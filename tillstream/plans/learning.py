"""Model training and inference jobs."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tillstream.functions.amounts import is_finite_alert, is_flagged
from tillstream.model import CARD_COL, KEY_COL
from tillstream.models.anomalies import score_anomalies
from tillstream.models.forecast import forecast_week
from tillstream.models.fraud import FraudModel, evaluate_scorers
from tillstream.models.segments import segment_users
from tillstream.operators.features import UserProfiles, with_card_velocity
from tillstream.operators.scoring import filter_with_event_time, with_fraud_labels
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.sources.files import StoragePath
from tillstream.sources.scratch import materialize
from tillstream.streaming.model_scoring import select_card_activity, start_model_scoring

HOLDOUT_START = datetime(2025, 2, 15, tzinfo=timezone.utc)


def build_model_inputs(payments: DataFrame) -> DataFrame:
    """Return the payments that have an event time, with card velocity features added."""
    events = filter_with_event_time(payments).select(
        KEY_COL, CARD_COL, "user_id", "amount", "location", "paid_at", "paid_us"
    )
    return materialize(with_card_velocity(events, with_day=False).drop(CARD_COL))


def train_model(
    inputs: DataFrame,
    labels: DataFrame,
    model_dir: StoragePath,
    before: datetime | None = None,
) -> FraudModel:
    """Fit a model on labeled :func:`build_model_inputs` rows paid ``before`` a cutoff, and save it to ``model_dir``."""
    training_rows = inputs if before is None else inputs.filter(col("paid_at") < before)
    user_profiles = UserProfiles(*map(materialize, UserProfiles.learn(inputs)))
    model = FraudModel.fit(
        with_fraud_labels(training_rows, labels).filter(isnotnull("confirmed_fraud")),
        user_profiles,
    )
    model.save(model_dir)
    return model


def train_and_evaluate(
    payments: DataFrame,
    labels: DataFrame,
    output_dir: StoragePath,
    hold_out_from: datetime,
) -> DataFrame:
    """Train on the payments before ``hold_out_from`` and score the holdout set.

    Writes ``model``, ``scores`` and ``quality`` (holdout metrics for the model and both amount rules) to ``output_dir``.
    A model with insufficient training data is reported as ``constant_prior``.
    """
    inputs = build_model_inputs(payments)
    model = train_model(inputs, labels, output_dir / "model", before=hold_out_from)
    holdout = inputs.filter(col("paid_at") >= hold_out_from)
    scored = model.score(holdout, learned_from_these=True).select(
        KEY_COL, "score", "amount"
    )
    scored = payments.sparkSession.read.schema(scored.schema).parquet(
        output_dir.commit("scores", scored).path
    )
    is_alert = coalesce(is_finite_alert(), lit(False))
    model_name = "constant_prior" if model.is_constant else "model"
    scorers = {
        model_name: col("score"),
        "alert_rule": is_alert,
        "flag_rule": coalesce(is_flagged(), lit(False)),
    }
    output_dir.commit(
        "quality",
        evaluate_scorers(
            with_fraud_labels(scored, labels).filter(isnotnull("confirmed_fraud")),
            scorers,
        ),
    )
    return scored.select(KEY_COL, "score", is_alert.alias("is_alert"))


def train_fraud_model(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a fraud model on earlier labeled payments, save it, and score later payments."""
    workspace = Workspace(spark, data_dir, "fraud-model")
    return train_and_evaluate(
        *dataset.read_payments_and_labels(spark, data_dir),
        workspace.root,
        hold_out_from,
    )


def stream_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the stored payments, load it, and score the arrival log as a stream.

    Return one row per distinct record, with its score and whether it was published as an alert.
    """
    workspace = Workspace(spark, data_dir, "model-scoring")
    payments, labels = dataset.read_payments_and_labels(spark, data_dir)
    train_model(build_model_inputs(payments), labels, workspace.root / "model")
    activity_table = workspace.append_table("card_activity")
    scores_table = workspace.append_table("scores")
    activity_table.append(select_card_activity(payments))
    start_model_scoring(
        workspace.stream(dataset.LOG),
        FraudModel.load(workspace.root / "model"),
        activity_table,
        scores_table,
        workspace.topics,
        workspace.schedule("scoring"),
    ).awaitTermination()
    return scores_table.read()


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each stored payment is for its user and card. Labels are included only for evaluation."""
    payments, labels = dataset.read_payments_and_labels(spark, data_dir)
    return with_fraud_labels(score_anomalies(payments), labels)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four spending segments, and save the cluster centroids."""
    workspace = Workspace(spark, data_dir, "user-segments")
    segments = segment_users(workspace.read(dataset.PAYMENTS))
    workspace.save("segment_centres", segments.centres)
    return segments.users


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 2, 21),
) -> DataFrame:
    """Forecast daily payment volume per location for the week after ``last_day``, as a baseline for alerting."""
    return forecast_week(
        dataset.read_table(spark, data_dir, dataset.PAYMENTS), first_day, last_day
    )
