"""Score streaming payments with a saved fraud model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.common import floor_div, is_non_empty
from tillstream.functions.json_values import to_json_object
from tillstream.functions.messages import log_to_messages, make_message
from tillstream.functions.times import HOUR
from tillstream.model import ALERT_SCHEMA, CARD_COL, KEY_COL
from tillstream.models.fraud import FraudModel
from tillstream.operators.features import with_card_velocity
from tillstream.operators.joins import lookup_join
from tillstream.operators.records import deduplicate_log
from tillstream.operators.scoring import with_event_time
from tillstream.sources.scratch import materialize
from tillstream.sources.tables import AppendTable
from tillstream.sources.topics import Topics
from tillstream.streaming.runner import Schedule, start

MODEL_ALERT_TOPIC = "model_alerts"

_ACTIVITY_COLUMNS = [CARD_COL, KEY_COL, "paid_us"]


def select_card_activity(payments: DataFrame) -> DataFrame:
    """Select each payment's card, transaction id and event time, the only state that velocity features need."""
    return (
        with_event_time(payments)
        .filter(is_non_empty(CARD_COL) & isnotnull("paid_us"))
        .select(*_ACTIVITY_COLUMNS)
    )


def start_model_scoring(
    log: DataFrame,
    model: FraudModel,
    activity: AppendTable,
    scores: AppendTable,
    topics: Topics,
    config: Schedule,
    *,
    threshold: float = 0.5,
    topic: str = MODEL_ALERT_TOPIC,
) -> StreamingQuery:
    """Score each record once, and publish those above ``threshold`` as alerts without card numbers.

    ``activity`` is the state table of :func:`select_card_activity` rows, and may be seeded with
    historical payments. Features are computed with the same code as in training, over the card's
    payments from the preceding hour that have arrived so far.
    """
    records = deduplicate_log(
        log.filter(isnotnull(KEY_COL)).select("id", CARD_COL, *ALERT_SCHEMA.names)
    )

    def write_batch(batch: DataFrame, delivery: str) -> None:
        # Spark disables adaptive query execution for stateful streams. The joins need it to handle
        # skewed keys, so the batch is processed in the job's original session.
        batch = materialize(with_event_time(batch), log.sparkSession)
        batch_activity = batch.filter(
            is_non_empty(CARD_COL) & isnotnull("paid_us")
        ).select(*_ACTIVITY_COLUMNS)
        payments = batch.withColumn("row", col("id").cast("string"))
        if activity.exists():
            recent_activity = _get_recent_activity(
                activity.read(batch_activity.schema), batch_activity
            )
            payments = payments.unionByName(
                recent_activity.withColumn("row", concat_ws("@", KEY_COL, "paid_us")),
                True,
            )
        features = with_card_velocity(payments, "row", with_day=False).filter(
            isnotnull("id")
        )
        scored = model.score(features).select(
            "id", *ALERT_SCHEMA.names, "count_1h", "score"
        )
        scored = scores.append(
            scored.withColumn("is_alert", col("score") > threshold), delivery
        )
        alert = make_message(
            topic, KEY_COL, to_json_object(*ALERT_SCHEMA.names, "score")
        )
        topics.publish(log_to_messages(scored.filter("is_alert"), alert), delivery)
        activity.append(batch_activity, delivery)

    return start(records, write_batch, config)


def _get_recent_activity(activity: DataFrame, batch_activity: DataFrame) -> DataFrame:
    """Return stored activity that may fall in the hour before a row of ``batch_activity``, excluding those rows."""
    min_us, max_us = batch_activity.agg(F.min("paid_us"), F.max("paid_us")).first()
    hour = floor_div("paid_us", HOUR)
    card_hours = batch_activity.select(
        CARD_COL, explode(array(hour, hour - 1)).alias("hour")
    ).distinct()
    # The range predicate lets the scan skip files from older batches.
    in_range = activity.filter(
        col("paid_us").between(lit(min_us).cast("bigint") - HOUR, lit(max_us))
    )
    return (
        lookup_join(
            in_range.withColumn("hour", hour),
            card_hours,
            [CARD_COL, "hour"],
            "left_semi",
        )
        .drop("hour")
        .subtract(batch_activity)
    )
