"""Alert post-processing: sessionization into cases, notification throttling, history enrichment and card blocklists."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    nullif,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.amounts import finite_amount, is_finite_alert
from tillstream.functions.cards import normalize_card_number
from tillstream.functions.common import floor_div, is_non_empty
from tillstream.functions.json_values import to_json_object
from tillstream.functions.messages import log_to_messages, make_message
from tillstream.functions.times import HOUR, MINUTE
from tillstream.model import ALERT_SCHEMA, CARD_COL, KEY_COL
from tillstream.operators.graphs import find_reachable_nodes
from tillstream.operators.joins import lookup_join, small_lookup_join
from tillstream.operators.ordered import OrderedGroups, highest, nearest_non_null
from tillstream.operators.scoring import filter_with_event_time
from tillstream.sources.files import ProgressLog, generate_unique_name
from tillstream.sources.lookups import LookupTable, write_lookup_table
from tillstream.sources.scratch import materialize, scratch_scope
from tillstream.sources.tables import AppendTable, KeyedTable
from tillstream.sources.topics import Topics
from tillstream.streaming.runner import Schedule, cached, start

CASE_KEY = ("user_id", "case_start")
ALERT_KEY = ("user_id", "paid_us", KEY_COL, "amount")
NOTIFICATION_TOPIC = "alert_notifications"

_FIRST_SEEN_FLAGS = {
    CARD_COL: "new_card",
    "merchant": "new_merchant",
    "location": "new_location",
}


def sessionize_alerts(alerts: DataFrame, gap_us: int) -> DataFrame:
    """Group each user's alerts into cases, starting a new case after a gap of more than ``gap_us`` microseconds.

    Alerts in the same time bucket of that length always share a case, so only the buckets are sorted.
    The size of each window partition is therefore bounded by the time range, not the user's alert count.
    """
    bucketed = alerts.withColumn("period", floor_div("paid_us", gap_us))
    periods = bucketed.groupBy("user_id", "period").agg(
        F.min("paid_us").alias("first"), F.max("paid_us").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    continues_case = coalesce(
        col("first") - lag("last").over(user_window) <= gap_us, lit(False)
    )
    case_starts = periods.withColumn(
        "opening", when(~continues_case, col("first"))
    ).select(
        "user_id",
        "period",
        timestamp_micros(F.max("opening").over(user_window)).alias("case_start"),
    )
    return (
        lookup_join(bucketed, case_starts, ["user_id", "period"], "inner")
        .groupBy(*CASE_KEY)
        .agg(
            timestamp_micros(F.max("paid_us")).alias("case_end"),
            count_distinct(KEY_COL).alias("alerts"),
            F.max("amount").alias("max_amount"),
        )
    )


def start_alert_cases(
    log: DataFrame,
    alerts: KeyedTable,
    cases: KeyedTable,
    config: Schedule,
    gap_us: int = 30 * MINUTE,
) -> StreamingQuery:
    """Maintain ``cases``, keyed by :data:`CASE_KEY`, using ``alerts``, keyed by :data:`ALERT_KEY`, as the state table.

    Cases are recomputed for every user in a batch, so an alert that arrives weeks late can
    still change the start of a case or merge two cases.
    """
    alert_stream = filter_with_event_time(
        log.filter(isnotnull(KEY_COL) & is_non_empty("user_id") & is_finite_alert())
    )

    def write_batch(batch: DataFrame, delivery: str) -> None:
        new_alerts = materialize(batch.distinct())
        alerts.upsert(new_alerts, delivery)
        users = new_alerts.select("user_id")
        changes = sessionize_alerts(alerts.read(matching=users), gap_us)
        if cases.exists():
            changes = changes.join(
                cases.read(matching=users).select(*CASE_KEY), list(CASE_KEY), "full"
            )
        cases.upsert(changes, delivery, deleted=isnull("alerts"))

    return start(alert_stream.select(*ALERT_KEY), write_batch, config)


def assign_notification_ids(alerts: DataFrame, cooldown_us: int) -> DataFrame:
    """Add ``notice_id``, the latest notified alert in id order, to rows of ``user_id, id, logged_us``.

    An alert is notified if it comes at least ``cooldown_us`` microseconds after the previous notified one.
    This is computed as graph reachability to avoid a sequential loop over each user's alerts. Only an
    alert later than all preceding ones is a candidate, and one that follows a full cooldown with no
    alerts is always notified. Each candidate links to the first alert after its own cooldown, so the
    remaining notifications are found by following these edges. An alert with a null timestamp is
    never notified.
    """
    logged_us = col("logged_us")
    latest_us = col("latest_us")
    ordered = OrderedGroups.of(alerts, ["user_id"], ["id"]).before(
        latest_us=highest("logged_us")
    )
    candidates = materialize(
        ordered.rows.filter(
            logged_us.isNotNull() & (latest_us.isNull() | (logged_us > latest_us))
        ).select(
            "user_id",
            "id",
            "logged_us",
            (latest_us.isNull() | (logged_us >= latest_us + cooldown_us)).alias(
                "certain"
            ),
        )
    )
    events = array(
        struct((logged_us + cooldown_us).alias("at"), lit(False).alias("is_alert")),
        struct(logged_us.alias("at"), lit(True).alias("is_alert")),
    )
    timeline = OrderedGroups.of(
        candidates.select("*", inline(events)),
        ["user_id"],
        ["at", "is_alert"],
        sized_by=candidates,
    )
    with_next_alert = timeline.after(
        next=nearest_non_null(when(col("is_alert"), struct("id", "certain")))
    ).rows
    edges = with_next_alert.filter("NOT is_alert AND NOT next.certain").select(
        "id", col("next.id").alias("next")
    )
    notifications = find_reachable_nodes(
        candidates.filter("certain"), edges
    ).withColumn("own_notice", col("id"))

    flagged = OrderedGroups.of(
        alerts.join(notifications, "id", "left"), ["user_id"], ["id"], sized_by=alerts
    )
    return flagged.before(covering=nearest_non_null("own_notice")).rows.select(
        *alerts.columns, coalesce("own_notice", "covering").alias("notice_id")
    )


@dataclass(frozen=True)
class AlertThrottler:
    """Rate-limits notifications to at most one per user every ``quiet`` microseconds.

    ``decisions`` records every alert with the id of the notification that covers it. ``last_notices``,
    keyed by user, is the state table. It is written last so that a replayed batch starts from the same state.
    """

    decisions: AppendTable
    last_notices: KeyedTable
    topics: Topics
    quiet: int = HOUR
    topic: str = NOTIFICATION_TOPIC

    def decide(self, alerts: DataFrame, delivery: str, in_order: bool = False) -> None:
        """Throttle a batch of alerts, treating them as later than all previously processed alerts.

        With ``in_order``, raise ``ValueError`` unless each id is above those already seen for its user.
        """
        if self.last_notices.has_delivery(delivery):
            return
        with cached(alerts):
            last_notification = struct("id", "logged_us", "seen_id").alias("last")
            if self.last_notices.exists():
                state = self.last_notices.read(
                    matching=alerts.select("user_id")
                ).select("user_id", last_notification)
                with_state = materialize(lookup_join(alerts, state, ["user_id"]))
                if in_order and not with_state.filter("id <= last.seen_id").isEmpty():
                    raise ValueError(
                        "an alert has arrived after a later one of its user; read the log in id order"
                    )
            else:
                with_state = alerts.withColumn(
                    "last", lit(None).cast("struct<id: bigint, logged_us: bigint>")
                )
            in_cooldown = col("logged_us") < col("last.logged_us") + self.quiet
            time_cols = {
                "true_us": col("logged_us"),
                "logged_us": when(~in_cooldown.eqNullSafe(True), col("logged_us")),
            }
            notification = coalesce("notice_id", "last.id")
            result_cols = {
                "logged_us": col("true_us"),
                "notice_id": notification,
                "notified": col("id") == notification,
            }
            assigned = assign_notification_ids(
                with_state.withColumns(time_cols), self.quiet
            ).withColumns(result_cols)
            decisions_df = self.decisions.append(
                assigned.select(*alerts.columns, "notice_id", "notified"), delivery
            )
        notification = make_message(
            self.topic, "user_id", to_json_object("id", *ALERT_SCHEMA.names)
        )
        self.topics.publish(
            log_to_messages(decisions_df.filter("notified"), notification), delivery
        )
        # Within a batch, notifications increase in both id and time, so the two maxima come from the same row.
        latest_aggs = {
            name: F.max(when(col("notified"), col(name))).alias(name)
            for name in ("id", "logged_us")
        }
        new_state = decisions_df.groupBy("user_id").agg(
            *latest_aggs.values(), F.max("id").alias("seen_id")
        )
        self.last_notices.upsert(
            new_state, delivery, sets={name: isnotnull(name) for name in latest_aggs}
        )

    def work_off(
        self,
        log: DataFrame,
        staging: AppendTable,
        checkpoint: str,
        batch_alerts: int = 10_000_000,
    ) -> None:
        """Throttle the backlog of a possibly unordered log stream, in id ranges of about ``batch_alerts`` alerts.

        Alerts are first written to ``staging`` in bounded micro-batches. The range boundaries are saved before
        any range is processed, so a restart resumes with the same ranges. An alert that only arrives in a later
        call is treated as later than those already processed, since a notification cannot be retracted.
        """

        def stage_batch(batch: DataFrame, delivery: str) -> None:
            with_batch_id = batch.withColumn(
                "batch", lit(int(delivery.rpartition("-")[2]))
            )
            staging.append(with_batch_id.sortWithinPartitions("id"), delivery)

        start(
            _select_alerts_to_throttle(log), stage_batch, Schedule(checkpoint)
        ).awaitTermination()
        last_batch_id = max(
            (int(name.rpartition("-")[2]) for name in staging.root.children()),
            default=-1,
        )
        progress_log = ProgressLog(staging.root / "_notes")
        progress = {"done": -1} | progress_log.read()
        while progress["done"] < last_batch_id:
            pending = staging.read().filter(
                col("batch").between(
                    progress["done"] + 1, progress.get("until", last_batch_id)
                )
            )
            if "until" not in progress:
                num_ranges = -(-pending.count() // batch_alerts)
                quantiles = [index / num_ranges for index in range(1, num_ranges)]
                bounds = (
                    pending.agg(
                        approx_percentile("id", quantiles, 100 * num_ranges)
                    ).first()[0]
                    if quantiles
                    else []
                )
                progress_log.write(
                    **(
                        progress := progress
                        | {
                            "until": last_batch_id,
                            "cuts": bounds,
                            "name": generate_unique_name(),
                        }
                    )
                )
            for index, (low, high) in enumerate(
                pairwise([-(2**63) - 1, *progress["cuts"], 2**63 - 1])
            ):
                with scratch_scope():
                    batch = pending.filter(col("id").between(low + 1, high)).drop(
                        "batch"
                    )
                    self.decide(batch, f"{progress['name']}-{index}")
            progress_log.write(**(progress := {"done": progress["until"]}))


def start_alert_throttle(
    log: DataFrame,
    decisions: AppendTable,
    last_notifications: KeyedTable,
    topics: Topics,
    config: Schedule,
    *,
    cooldown_us: int = HOUR,
    topic: str = NOTIFICATION_TOPIC,
) -> StreamingQuery:
    """Run an :class:`AlertThrottler` on a live log in which each user's alerts arrive in id order.

    An out-of-order batch fails the query before anything is written. For stored files, which may
    be unordered, use :meth:`AlertThrottler.work_off`.
    """
    throttler = AlertThrottler(
        decisions, last_notifications, topics, cooldown_us, topic
    )
    return start(
        _select_alerts_to_throttle(log),
        lambda batch, delivery: throttler.decide(batch, delivery, in_order=True),
        config,
    )


def _select_alerts_to_throttle(log: DataFrame) -> DataFrame:
    alerts = log.filter(is_non_empty("user_id") & is_finite_alert())
    return alerts.select(
        "id", *ALERT_SCHEMA.names, unix_micros("logged_at").alias("logged_us")
    )


def summarize_user_history(payments: DataFrame) -> DataFrame:
    """Aggregate payments per user into a totals row (null ``field``) and one row per card, merchant and location."""
    user_payments = payments.filter(is_non_empty("user_id")).withColumn(
        "everything", lit("")
    )
    return (
        user_payments.unpivot(
            ["user_id", "amount"], ["everything", *_FIRST_SEEN_FLAGS], "field", "value"
        )
        .groupBy("user_id", nullif("field", lit("everything")).alias("field"), "value")
        .agg(
            count("*").alias("history_payments"),
            F.max(finite_amount()).alias("history_max"),
        )
    )


def enrich_with_user_history(alerts: DataFrame, history: DataFrame) -> DataFrame:
    """Add user totals from :func:`summarize_user_history`, and flag first-seen cards, merchants and locations."""
    enriched = lookup_join(
        alerts, history.filter(isnull("field")).drop("field", "value"), ["user_id"]
    )
    for field, flag_col in _FIRST_SEEN_FLAGS.items():
        seen_values = history.filter(col("field") == field).select(
            "user_id", col("value").alias(field), lit(True).alias("seen")
        )
        enriched = (
            lookup_join(enriched, seen_values, ["user_id", field])
            .withColumn(flag_col, when(is_non_empty(field), isnull("seen")))
            .drop("seen")
        )
    payment_count = coalesce("history_payments", lit(0)).alias("history_payments")
    return enriched.select(
        "id",
        KEY_COL,
        "user_id",
        "amount",
        payment_count,
        "history_max",
        *_FIRST_SEEN_FLAGS.values(),
    )


def start_history_enrichment(
    log: DataFrame, payments: DataFrame, output: AppendTable, config: Schedule
) -> StreamingQuery:
    """Append each alert enriched with its user's history. ``payments`` is summarized once, at startup."""
    history = write_lookup_table(
        summarize_user_history(payments), ["user_id", "field", "value"]
    )

    def write_batch(batch: DataFrame, delivery: str) -> None:
        with cached(batch):
            output.append(
                enrich_with_user_history(
                    batch, materialize(history.matching(batch.select("user_id")))
                ),
                delivery,
            )

    return start(
        log.filter(is_finite_alert()).select(
            "id", KEY_COL, "user_id", "amount", *_FIRST_SEEN_FLAGS
        ),
        write_batch,
        config,
    )


def build_blocklist(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each normalized card number with confirmed fraud, with the earliest confirmation as ``blocked_at``."""
    cards = payments.select(
        KEY_COL, normalize_card_number(CARD_COL).alias(CARD_COL)
    ).filter(is_non_empty(CARD_COL))
    frauds = cards.join(
        labels.filter("confirmed_fraud AND reviewed_at IS NOT NULL"), KEY_COL
    )
    return frauds.groupBy(CARD_COL).agg(F.min("reviewed_at").alias("blocked_at"))


def write_blocklist_lookup(blocklist: DataFrame) -> LookupTable:
    """Write a blocklist to shared storage, sorted by card hash so that :func:`match_blocklist` can skip most of it."""
    return write_lookup_table(blocklist.select("*", _truncated_card_hash()), ["page"])


def match_blocklist(rows: DataFrame, blocklist: LookupTable) -> DataFrame:
    """Return the ``rows`` logged after their card was blocked, dropping the card number.

    ``rows`` must have normalized card numbers, and ``blocklist`` comes from :func:`write_blocklist_lookup`.
    Only entries whose hash matches a card in ``rows`` are joined.
    """
    candidates = materialize(blocklist.matching(rows.select(_truncated_card_hash())))
    matches = small_lookup_join(rows, candidates, [CARD_COL], "inner").filter(
        col("logged_at") > col("blocked_at")
    )
    return matches.select("id", *ALERT_SCHEMA.names, "blocked_at")


def _truncated_card_hash() -> Column:
    """Return a 32-bit hash of the card number.

    Filter values appear in query plans and logs, so filters use this hash, which millions of card numbers share.
    """
    return shiftright(xxhash64(CARD_COL), 32).alias("page")


def start_blocklist_check(
    log: DataFrame, blocklist: DataFrame, output: AppendTable, config: Schedule
) -> StreamingQuery:
    """Append each row logged after its card was blocked (see :func:`build_blocklist`), dropping the card number."""
    blocklist = write_blocklist_lookup(blocklist)

    def write_batch(batch: DataFrame, delivery: str) -> None:
        output.append(match_blocklist(batch, blocklist), delivery)

    return start(
        log.withColumn(CARD_COL, normalize_card_number(CARD_COL)), write_batch, config
    )
