"""Detection of fraud patterns that span multiple payments, which single-payment amount rules miss."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    inline,
    least,
    lit,
    lower,
    shiftright,
    size,
    sort_array,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    when,
)

from tillstream.functions.amounts import (
    ExactSumColumns,
    is_finite_above,
    is_finite,
    is_finite_alert,
)
from tillstream.functions.common import empty_if_null, is_non_empty, null_if_empty
from tillstream.functions.times import DAY, HOUR, MINUTE, to_utc_date
from tillstream.model import ALERT_THRESHOLD, CARD_COL, FLAG_THRESHOLD, KEY_COL
from tillstream.operators.features import with_card_velocity
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import OrderedGroups, nearest_non_null, total
from tillstream.operators.scoring import (
    confirmed_frauds,
    filter_with_event_time,
    with_fraud_labels,
)
from tillstream.plans.workspace import Workspace
from tillstream.sources import dataset
from tillstream.sources.scratch import materialize

_EVENT_TIME_ORDER = ["paid_us", KEY_COL]


def compute_velocity_features(payments: DataFrame) -> DataFrame:
    """Compute card velocity features for each payment, using only strictly earlier payments."""
    eligible_df = filter_with_event_time(
        payments.filter(is_non_empty(CARD_COL))
    ).select(KEY_COL, CARD_COL, "amount", "paid_us")
    return with_card_velocity(eligible_df).drop(CARD_COL, "amount", "paid_us")


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of each card's payment count and spend in the hour and the day before each payment."""
    workspace = Workspace(spark, data_dir, "card-velocity")
    return workspace.save(
        "card_velocity", compute_velocity_features(workspace.read(dataset.PAYMENTS))
    )


def find_amount_outliers(
    payments: DataFrame, baseline: int = 20, at_least: int = 5, factor: float = 10.0
) -> DataFrame:
    """Return payments above ``factor`` times the median of the user's previous ``baseline`` payments."""
    eligible_df = payments.filter(is_non_empty("user_id") & is_finite_above(0))
    timestamped_df = filter_with_event_time(eligible_df).select(
        KEY_COL, "user_id", "amount", "paid_us"
    )
    with_baseline_df = (
        OrderedGroups.of(
            timestamped_df, ["user_id"], _EVENT_TIME_ORDER, sized_by=eligible_df
        )
        .preceding("recent", "amount", baseline)
        .rows
    )
    baseline_size = size("recent")
    # Prefilter on the baseline minimum, which needs no sort and eliminates most payments.
    candidates_df = with_baseline_df.filter(
        (baseline_size >= at_least) & (col("amount") > factor * array_min("recent"))
    )
    return candidates_df.select(
        KEY_COL,
        "user_id",
        "amount",
        get(sort_array("recent"), shiftright(baseline_size - 1, 1)).alias(
            "usual_amount"
        ),
        baseline_size.alias("baseline_rows"),
        (col("amount") <= ALERT_THRESHOLD).alias("below_alert"),
    ).filter(col("amount") > factor * col("usual_amount"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the user's recent baseline, regardless of the fixed thresholds."""
    return find_amount_outliers(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def find_location_hops(payments: DataFrame, within: int = HOUR) -> DataFrame:
    """Return payments at most ``within`` microseconds after the card's previous one, in a different location."""
    eligible_df = payments.filter(is_non_empty(CARD_COL) & is_non_empty("location"))
    timestamped_df = filter_with_event_time(eligible_df).select(
        KEY_COL, CARD_COL, "location", "paid_us"
    )
    card_groups = OrderedGroups.of(
        timestamped_df, [CARD_COL], _EVENT_TIME_ORDER, sized_by=eligible_df
    ).before(previous=nearest_non_null(struct(KEY_COL, "location", "paid_us")))
    return card_groups.rows.select(
        KEY_COL,
        "location",
        col("previous")[KEY_COL].alias("previous_id"),
        col("previous.location").alias("previous_location"),
        (col("paid_us") - col("previous.paid_us")).alias("gap_us"),
    ).filter(
        (col("gap_us") <= within) & (lower("location") != lower("previous_location"))
    )


def location_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards used in two different locations within an hour."""
    return find_location_hops(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def find_double_charges(payments: DataFrame, within: int = MINUTE) -> DataFrame:
    """Return payments that duplicate a recent card, merchant and amount, each with the original payment's ID."""
    purchase_key = [CARD_COL, "merchant", "amount"]
    eligible_df = payments.filter(
        is_non_empty(CARD_COL) & is_non_empty("merchant") & is_finite_above(0)
    )
    gap_us = col("gap_us")
    purchase_groups = (
        OrderedGroups.of(
            filter_with_event_time(eligible_df).select(
                KEY_COL, *purchase_key, "paid_us"
            ),
            purchase_key,
            _EVENT_TIME_ORDER,
            sized_by=eligible_df,
        )
        .before(previous_us=nearest_non_null("paid_us"))
        .with_columns(gap_us=col("paid_us") - col("previous_us"))
        .before(
            original_id=nearest_non_null(
                when(gap_us.isNull() | (gap_us > within), col(KEY_COL))
            )
        )
    )
    return purchase_groups.rows.filter(gap_us <= within).select(
        KEY_COL, "original_id", "merchant", "amount", "gap_us"
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases charged again under a new transaction ID, which the keyed upsert cannot deduplicate."""
    return find_double_charges(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def find_split_payments(
    payments: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Find payments per card, merchant and day that are each at most ``threshold`` but exceed it in total."""
    eligible_df = payments.filter(
        is_non_empty(CARD_COL)
        & is_non_empty("merchant")
        & (col("amount") > 0)
        & (col("amount") <= threshold)
    )
    return (
        filter_with_event_time(eligible_df)
        .groupBy(CARD_COL, "merchant", to_utc_date("paid_at").alias("day"))
        .agg(
            count("*").alias("payments"),
            F.round(F.sum("amount"), 2).alias("total"),
            F.min("paid_at").alias("first_paid"),
            F.max("paid_at").alias("last_paid"),
        )
        .filter((col("payments") > 1) & (col("total") > threshold))
    )


def split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases split into several payments that each stay within the alert threshold."""
    return find_split_payments(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def find_card_testing(
    payments: DataFrame, tiny: float = 5.0, at_least: int = 3, within: int = HOUR
) -> DataFrame:
    """Return alerts whose card made ``at_least`` payments below ``tiny`` in the prior ``within`` microseconds.

    Joining alerts to these probe payments would be quadratic on a high-volume card. Instead, a
    sweep line turns each probe into events that increment and decrement running counts, and each
    alert reads the counts at its own timestamp.
    """
    is_probe = (col("amount") > 0) & (col("amount") < tiny)
    eligible_df = filter_with_event_time(
        payments.filter(is_non_empty(CARD_COL) & (is_probe | is_finite_alert()))
    )
    eligible_df = materialize(
        eligible_df.select(
            KEY_COL,
            CARD_COL,
            "user_id",
            "amount",
            empty_if_null("merchant").alias("merchant"),
            "paid_us",
        )
    )
    probes_df = (
        OrderedGroups.of(
            eligible_df.filter(is_probe), [CARD_COL, "merchant"], _EVENT_TIME_ORDER
        )
        .after(next_us=nearest_non_null("paid_us"))
        .rows
    )

    def make_event(
        time_us: Column, phase: int, probe_delta: int, merchant_delta: int
    ) -> Column:
        effective_merchant_delta = when(
            col("merchant") != "", merchant_delta
        ).otherwise(0)
        return struct(
            time_us.alias("at"),
            lit(phase).alias("phase"),
            lit(probe_delta).alias("more"),
            effective_merchant_delta.alias("more_merchants"),
        )

    # A probe counts toward distinct merchants until it expires or the same merchant's next probe replaces it.
    # On timestamp ties, alerts (phase 0) sort first, so they include expiring probes but not new ones.
    paid_us = col("paid_us")
    expires_us = col("paid_us") + within
    probe_events = array(
        make_event(paid_us, 1, 1, 1),
        make_event(least(expires_us, "next_us"), 2, 0, -1),
        make_event(expires_us, 3, -1, 0),
    )
    alerts_df = eligible_df.filter(is_finite_alert()).select(
        KEY_COL,
        CARD_COL,
        "user_id",
        "amount",
        paid_us.alias("at"),
        lit(0).alias("phase"),
    )
    events_df = probes_df.select(KEY_COL, CARD_COL, inline(probe_events)).unionByName(
        alerts_df, allowMissingColumns=True
    )
    running_counts = (
        OrderedGroups.of(events_df, [CARD_COL], ["at", "phase", KEY_COL])
        .before(probes=total("more"), probe_merchants=total("more_merchants"))
        .after(next_expiry=nearest_non_null(when(col("phase") == 3, col("at"))))
    )
    first_probe = timestamp_micros(col("next_expiry") - within).alias("first_probe")
    return running_counts.rows.filter(
        (col("phase") == 0) & (col("probes") >= at_least)
    ).select(KEY_COL, "user_id", "amount", "probes", "probe_merchants", first_probe)


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts preceded by a series of very small payments, a sign that a stolen card is being tested."""
    return find_card_testing(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def find_compromised_merchants(
    payments: DataFrame, labels: DataFrame, within: int = 30 * DAY
) -> DataFrame:
    """Compute the share of each merchant's cards that paid there shortly before their first confirmed fraud."""
    eligible_df = payments.filter(is_non_empty(CARD_COL))
    first_frauds_df = (
        filter_with_event_time(confirmed_frauds(eligible_df, labels))
        .groupBy(CARD_COL)
        .agg(F.min("paid_us").alias("fraud_us"))
    )
    with_first_fraud_df = lookup_join(
        filter_with_event_time(eligible_df.filter(is_non_empty("merchant"))).select(
            CARD_COL, "merchant", "paid_us"
        ),
        first_frauds_df,
        [CARD_COL],
    )
    merchant_stats_df = materialize(
        with_first_fraud_df.groupBy("merchant", CARD_COL)
        .agg(
            bool_or((col("fraud_us") - col("paid_us")).between(1, within)).alias("hit")
        )
        .groupBy("merchant")
        .agg(count("*").alias("cards"), count_if("hit").alias("hit_cards"))
    )
    hit_rate = col("hit_cards") / col("cards")
    overall_hit_rate = merchant_stats_df.agg(
        try_divide(F.sum("hit_cards"), F.sum("cards"))
    ).scalar()
    return merchant_stats_df.filter(col("hit_cards") > 0).withColumns(
        {"hit_rate": hit_rate, "lift": hit_rate / overall_hit_rate}
    )


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where unusually many cards paid shortly before their first confirmed fraud."""
    return find_compromised_merchants(
        *dataset.read_payments_and_labels(spark, data_dir)
    )


def find_merchant_spikes(
    payments: DataFrame, at_least: int = 10, factor: int = 3
) -> DataFrame:
    """Return days when a merchant's payment count exceeds ``factor`` times its daily mean for the prior week.

    Merchants need at least seven days of history.
    """
    daily_counts_df = (
        filter_with_event_time(payments.filter(is_non_empty("merchant")))
        .groupBy("merchant", to_utc_date("paid_at").alias("day"))
        .agg(
            count("*").alias("payments"),
            count_distinct(null_if_empty(CARD_COL)).alias("cards"),
        )
    )
    # Each merchant has one row per day, so the date range bounds the window partition size.
    merchant_window = Window.partitionBy("merchant").orderBy(unix_date("day"))
    with_baseline_df = daily_counts_df.withColumns(
        {
            "week_before": coalesce(
                F.sum("payments").over(merchant_window.rangeBetween(-7, -1)), lit(0)
            ),
            "age": datediff("day", F.min("day").over(merchant_window)),
        }
    )
    spikes_df = with_baseline_df.filter(
        f"payments >= {at_least} AND 7 * payments > {factor} * week_before AND age >= 7"
    )
    return spikes_df.select("merchant", "day", "payments", "week_before", "cards")


def merchant_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a merchant's payment count spikes relative to the previous week."""
    return find_merchant_spikes(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


def find_excess_refunds(payments: DataFrame) -> DataFrame:
    """Return refunds (negative amounts) that leave a card's running balance with a merchant below zero."""
    account_key = [CARD_COL, "merchant"]
    eligible_df = payments.filter(
        is_non_empty(CARD_COL) & is_non_empty("merchant") & is_finite()
    )
    refunded_accounts_df = (
        eligible_df.filter(col("amount") < 0).select(*account_key).distinct()
    )
    account_payments_df = filter_with_event_time(
        lookup_join(eligible_df, refunded_accounts_df, account_key, "left_semi")
    )
    account_payments_df = materialize(
        account_payments_df.select(
            KEY_COL, *account_key, "user_id", "amount", "paid_us"
        )
    )
    exact_sum = ExactSumColumns(account_payments_df, col("amount"))
    prior_totals = {name: total(part) for name, part in exact_sum.columns.items()}
    balances_df = (
        OrderedGroups.of(account_payments_df, account_key, _EVENT_TIME_ORDER)
        .before(**prior_totals)
        .rows
    )
    excess = least(
        -col("amount"),
        -exact_sum.restore(lambda name: col(name) + exact_sum.columns[name]),
    )
    return balances_df.filter(excess > 0).select(
        KEY_COL,
        "user_id",
        "merchant",
        "amount",
        exact_sum.restore().alias("balance"),
        excess.alias("excess"),
    )


def excess_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunds not covered by earlier purchases. Neither amount rule checks negative amounts."""
    return find_excess_refunds(dataset.read_table(spark, data_dir, dataset.PAYMENTS))


Rule = Callable[[DataFrame], DataFrame]

# Each rule returns at most one row per matching payment.
RULES: Mapping[str, Rule] = {
    "alert": lambda payments: payments.filter(is_finite_alert()),
    "flag": lambda payments: payments.filter(is_finite_above(FLAG_THRESHOLD)),
    "amount_outlier": find_amount_outliers,
    "location_hop": find_location_hops,
    "double_charge": find_double_charges,
    "card_testing": find_card_testing,
}


def compare_rules(
    payments: DataFrame, labels: DataFrame, rules: Mapping[str, Rule] = RULES
) -> DataFrame:
    """Compute each rule's hit count, precision and recall on labeled payments, and the frauds only it detects."""
    rule_hit_dfs = (
        rule(payments).select(KEY_COL, lit(name).alias("rule"))
        for name, rule in rules.items()
    )
    hits_df = (
        reduce(DataFrame.unionByName, rule_hit_dfs)
        .groupBy(KEY_COL)
        .agg(collect_set("rule").alias("rules"))
    )
    labeled_df = with_fraud_labels(payments.select(KEY_COL), labels).join(
        hits_df, KEY_COL, "left"
    )
    is_fraud = col("confirmed_fraud")

    def build_rule_metrics(name: str) -> Column:
        is_hit = array_contains("rules", name)
        return struct(
            lit(name).alias("rule"),
            count_if(is_hit).alias("hits"),
            count_if(is_hit & is_fraud).alias("frauds"),
            count_if(is_hit & is_fraud & (size("rules") == 1)).alias("sole_frauds"),
            try_divide(
                count_if(is_hit & is_fraud), count_if(is_hit & is_fraud.isNotNull())
            ).alias("hit_precision"),
            try_divide(count_if(is_hit & is_fraud), count_if(is_fraud)).alias(
                "hit_recall"
            ),
        )

    return labeled_df.agg(
        array(*map(build_rule_metrics, rules)).alias("records")
    ).select(inline("records"))


def rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the amount and pattern rules against fraud labels to weigh detections against false positives."""
    return compare_rules(*dataset.read_payments_and_labels(spark, data_dir))
