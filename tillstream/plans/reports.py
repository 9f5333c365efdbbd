"""Reports on stored payments for rule tuning and alert review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillstream.functions.amounts import (
    canonical_amount,
    is_finite_above,
    is_finite,
    is_finite_alert,
    is_flagged,
    sum_spend,
)
from tillstream.functions.common import (
    ceil_div,
    empty_if_null,
    is_non_empty,
    null_if_empty,
)
from tillstream.functions.times import to_utc_date
from tillstream.model import (
    ALERT_SCHEMA,
    ALERT_THRESHOLD,
    CARD_COL,
    FLAG_THRESHOLD,
    KEY_COL,
)
from tillstream.operators.features import hour_of_day
from tillstream.operators.joins import lookup_join, top_n_per_key
from tillstream.operators.ordered import OrderedGroups, total, value_ranks
from tillstream.operators.sampling import stratified_sample
from tillstream.operators.scoring import (
    filter_with_event_time,
    with_event_time,
    with_fraud_labels,
)
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.sources.scratch import materialize

# Sample one in every N payments from each stratum.
SAMPLING_INTERVALS = {"flagged": 1, "alert": 10, "other": 100}

# Segments are evaluated on the lower bound of the 95% Wilson interval of their fraud rate.
_Z_SCORE_95 = 1.96


def build_daily_rollup(payments: DataFrame) -> DataFrame:
    """Aggregate payment counts, rule hits and spend by day and location, with subtotals and a grand total."""
    count_cols = ("payments", "alerts", "flagged")
    sum_cols = ("spend", "alert_spend")
    base_agg = (
        filter_with_event_time(payments.filter(is_finite()))
        .groupBy(
            to_utc_date("paid_at").alias("day"),
            empty_if_null("location").alias("location"),
        )
        .agg(
            count("*").alias("payments"),
            count_if(is_finite_alert()).alias("alerts"),
            count_if(is_flagged()).alias("flagged"),
            sum_spend().alias("spend"),
            sum_spend(is_finite_alert()).alias("alert_spend"),
        )
    )
    # Cube the pre-aggregated rows to avoid expanding every payment once per grouping set.
    cubed = base_agg.cube("day", "location").agg(
        *(F.sum(name).alias(name) for name in count_cols + sum_cols)
    )
    # A cube over empty input has no grand total, so add a row of zeros to guarantee one.
    zero_row = payments.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in count_cols + sum_cols)
    )
    cubed = cubed.unionByName(zero_row, allowMissingColumns=True).groupBy(
        "day", "location"
    )
    level = concat_ws(
        "_", when(isnotnull("day"), "day"), when(isnotnull("location"), "location")
    )
    return cubed.agg(
        *(F.sum(name).alias(name) for name in count_cols + sum_cols)
    ).select(coalesce(null_if_empty(level), lit("total")).alias("level"), "*")


def daily_rule_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment counts, spend and hits of both amount rules by day and location, with subtotals."""
    return build_daily_rollup(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def rank_merchants(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank merchants by confirmed fraud count, then by alert count. Ties share a rank."""
    merchant_stats = materialize(
        with_fraud_labels(payments.filter(is_non_empty("merchant")), labels)
        .groupBy("merchant")
        .agg(
            count("*").alias("payments"),
            count_if(is_finite_alert()).alias("alerts"),
            count("confirmed_fraud").alias("reviewed"),
            count_if("confirmed_fraud").alias("confirmed"),
            try_divide(count_if("confirmed_fraud"), count("confirmed_fraud")).alias(
                "fraud_rate"
            ),
            sum_spend(col("confirmed_fraud")).alias("fraud_spend"),
        )
    )
    rank_cols = ["confirmed", "alerts"]
    ranks = (
        OrderedGroups.of(merchant_stats.groupBy(*rank_cols).count(), [], rank_cols)
        .after(ahead=total("count"))
        .rows
    )
    return lookup_join(merchant_stats, ranks, rank_cols, "inner").select(
        *merchant_stats.columns, (col("ahead") + 1).alias("risk_rank")
    )


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by confirmed fraud, alongside their alert counts."""
    return rank_merchants(*dataset.read_payments_and_labels(spark, data_dir))


def profile_users(payments: DataFrame) -> DataFrame:
    """Build a behavioural profile of each user from payments with a positive amount. All statistics are exact."""
    valid_payments = payments.filter(is_non_empty("user_id") & is_finite_above(0))
    totals = (
        with_event_time(valid_payments)
        .groupBy("user_id")
        .agg(
            count("*").alias("payments"),
            count_if(is_finite_alert()).alias("alerts"),
            F.sum("amount").alias("spend"),
            F.max("amount").alias("max_amount"),
            F.min("paid_at").alias("first_paid"),
            F.max("paid_at").alias("last_paid"),
        )
    )
    medians = (
        value_ranks(valid_payments, ["user_id"], "amount")
        .filter(ceil_div("size", 2).between(col("first"), col("last")))
        .select("user_id", col("amount").alias("median_amount"))
    )
    field = col("field")
    usage_stats = (
        valid_payments.unpivot(
            "user_id", [CARD_COL, "merchant", "location"], "field", "value"
        )
        .filter(is_non_empty("value"))
        .groupBy("user_id", "field", "value")
        .count()
        .groupBy("user_id")
        .agg(
            count_if(field == CARD_COL).alias("cards"),
            count_if(field == "merchant").alias("merchants"),
            F.min(when(field == "location", struct(-col("count"), "value")))[
                "value"
            ].alias("home_location"),
        )
    )
    profiles = (
        totals.join(medians, "user_id")
        .join(usage_stats, "user_id", "left")
        .fillna(0, ["cards", "merchants"])
    )
    return profiles.select(
        *totals.columns[:-2],
        "median_amount",
        *usage_stats.columns[1:],
        "first_paid",
        "last_paid",
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user profile table that analysts use as a baseline when reviewing alerts."""
    workspace = Workspace(spark, data_dir, "user-profiles")
    return workspace.save(
        "user_profiles", profile_users(workspace.read(dataset.PAYMENTS))
    )


def build_daily_review_queue(
    payments: DataFrame, labels: DataFrame, length: int = 20
) -> DataFrame:
    """Return each day's top unreviewed alerts by amount, with the total number pending for that day."""
    alerts = filter_with_event_time(payments.filter(is_finite_alert())).select(
        to_utc_date("paid_at").alias("day"), *ALERT_SCHEMA.names
    )
    unreviewed = materialize(
        alerts.join(labels.filter(isnotnull("confirmed_fraud")), KEY_COL, "left_anti")
    )
    queue = top_n_per_key(
        unreviewed, ["day"], [desc("amount"), asc(KEY_COL)], length, "place"
    )
    return queue.join(
        unreviewed.groupBy("day").agg(count("*").alias("waiting")), "day"
    ).select("day", "place", *ALERT_SCHEMA.names, "waiting")


def top_alerts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's review queue from its 20 largest unreviewed alerts."""
    return build_daily_review_queue(*dataset.read_payments_and_labels(spark, data_dir))


def compute_alert_backlog(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the alerts ``raised``, ``judged`` and still ``open`` at end of day, for each day with activity.

    A label whose review time is null or earlier than its payment is counted on the payment date.
    """
    valid_labels = labels.filter(isnotnull("confirmed_fraud"))
    alerts = (
        filter_with_event_time(payments.filter(is_finite_alert()))
        .select(KEY_COL, "paid_at")
        .join(valid_labels, KEY_COL, "left")
    )
    resolved_at = when(isnotnull("confirmed_fraud"), greatest("paid_at", "reviewed_at"))
    events = alerts.select(
        posexplode(array(to_utc_date("paid_at"), to_utc_date(resolved_at))).alias(
            "step", "day"
        )
    )
    daily_counts = materialize(
        events.filter(isnotnull("day"))
        .groupBy("day")
        .agg(
            count_if(col("step") == 0).alias("raised"),
            count_if(col("step") == 1).alias("judged"),
        )
    )
    net_change = col("raised") - col("judged")
    running_totals = (
        OrderedGroups.of(daily_counts, [], ["day"])
        .before(carried=total(net_change))
        .rows
    )
    return running_totals.select(
        *daily_counts.columns, (col("carried") + net_change).alias("open")
    )


def verdict_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog of unreviewed alerts, for planning review staffing."""
    return compute_alert_backlog(*dataset.read_payments_and_labels(spark, data_dir))


def find_risky_segments(
    payments: DataFrame, labels: DataFrame, min_lift: float = 1.5
) -> DataFrame:
    """Find segments by location, amount bucket and time of day with a significantly elevated fraud rate.

    The lower confidence bound of a segment's rate must be at least ``min_lift`` times the overall rate.
    ``amount_from`` is the lower bound of a power-of-ten amount bucket, and ``from_hour`` is the start
    of a six-hour UTC bucket. A null in any of the three segment columns means all values.
    """
    valid_payments = filter_with_event_time(
        payments.filter(is_finite_above(0) & is_non_empty("location"))
    )
    labeled = valid_payments.join(labels.filter(isnotnull("confirmed_fraud")), KEY_COL)
    amount_buckets = (when(col("amount") >= 10**power, 10**power) for power in range(5))
    segment_cols = ["location", "amount_from", "from_hour"]
    base_agg = materialize(
        labeled.withColumn("amount_from", greatest(lit(0), *amount_buckets))
        .withColumn("from_hour", (floor(hour_of_day() / 6) * 6).cast("int"))
        .groupBy(*segment_cols)
        .agg(count("*").alias("judged"), count_if("confirmed_fraud").alias("frauds"))
    )
    segments = base_agg.cube(*segment_cols).agg(
        F.sum("judged").alias("judged"), F.sum("frauds").alias("frauds")
    )
    sample_size = col("judged")
    fraud_count = col("frauds")
    margin = _Z_SCORE_95 * sqrt(
        fraud_count * (1 - fraud_count / sample_size) + _Z_SCORE_95**2 / 4
    )
    wilson_lower_bound = (fraud_count + _Z_SCORE_95**2 / 2 - margin) / (
        sample_size + _Z_SCORE_95**2
    )
    overall_rate = base_agg.agg(F.sum("frauds") / F.sum("judged")).scalar()
    segment_rates = segments.withColumns(
        {
            "fraud_rate": fraud_count / sample_size,
            "sure_lift": try_divide(wilson_lower_bound, overall_rate),
        }
    )
    return segment_rates.filter(col("sure_lift") >= min_lift)


def risky_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations, times and amounts where confirmed fraud is concentrated, as candidates for new static rules."""
    return find_risky_segments(*dataset.read_payments_and_labels(spark, data_dir))


def backtest_thresholds(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall of ``amount > threshold`` at every labeled amount and both current thresholds."""
    labeled = payments.filter(is_finite()).join(
        labels.filter(isnotnull("confirmed_fraud")), KEY_COL
    )
    current_thresholds = payments.sparkSession.range(1).select(
        explode(lit([ALERT_THRESHOLD, FLAG_THRESHOLD])).alias("threshold")
    )
    label_counts = materialize(
        labeled.select(canonical_amount().alias("threshold"), "confirmed_fraud")
        .unionByName(current_thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            count_if("confirmed_fraud").alias("frauds"),
            count_if(~col("confirmed_fraud")).alias("others"),
        )
    )
    hits = (
        OrderedGroups.of(label_counts, [], ["threshold"])
        .after(true_hits=total("frauds"), false_hits=total("others"))
        .rows
    )
    return hits.withColumn(
        "all_frauds", label_counts.agg(F.sum("frauds")).scalar()
    ).selectExpr(
        "threshold",
        "true_hits",
        "false_hits",
        "all_frauds - true_hits AS missed",
        "try_divide(true_hits, true_hits + false_hits) AS hit_precision",
        "try_divide(true_hits, all_frauds) AS hit_recall",
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every possible amount threshold against the fraud labels."""
    return backtest_thresholds(*dataset.read_payments_and_labels(spark, data_dir))


def draw_stratified_sample(payments: DataFrame, seed: int) -> DataFrame:
    """Sample all flagged payments, 10% of the other alerts and 1% of the rest, with sampling weights."""
    stratum = (
        when(is_flagged(), "flagged")
        .when(is_finite_alert(), "alert")
        .otherwise("other")
    )
    population = payments.filter(is_finite()).select(
        KEY_COL, stratum.alias("stratum"), "amount"
    )
    return stratified_sample(population, KEY_COL, "stratum", SAMPLING_INTERVALS, seed)


def review_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Draw a reproducible, weighted sample of the keyed table for manual review."""
    return draw_stratified_sample(
        dataset.read_table(spark, data_dir, dataset.PAYMENTS), seed
    )
