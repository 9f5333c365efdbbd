"""Unsupervised anomaly scoring of payments against their user and card history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, get, greatest, lit

from tillstream.functions.common import is_non_empty
from tillstream.functions.times import DAY, HOUR
from tillstream.model import CARD_COL, KEY_COL
from tillstream.operators.features import UserProfiles, with_card_velocity, hour_of_day
from tillstream.operators.joins import lookup_join
from tillstream.operators.scoring import with_event_time
from tillstream.sources.scratch import materialize

_HOURS_PER_DAYPART = 4
_DAYPARTS = range(24 // _HOURS_PER_DAYPART)

# Weight, in payments, of the global prior used to smooth each user's time-of-day distribution.
_PRIOR_PAYMENTS = 20

# Lower bound on a card's usage period, so that a single burst does not become its baseline rate.
_MIN_USAGE_SPAN = 7 * DAY


def score_anomalies(payments_df: DataFrame) -> DataFrame:
    """Return ``transaction_id`` and ``score``, the sum of four negative log-likelihoods.

    The terms cover the amount (a heavy-tailed fit per user), the location and the time of day (each
    relative to the user's history), and the card's payment count in the last hour given its baseline
    rate (a Poisson fit). A term that cannot be computed contributes zero.
    """
    timestamped_df = with_event_time(payments_df)
    daypart = floor(hour_of_day() / _HOURS_PER_DAYPART).cast("int")
    df = materialize(
        timestamped_df.select(
            KEY_COL,
            CARD_COL,
            "user_id",
            "amount",
            "location",
            "paid_us",
            daypart.alias("part"),
        )
    )

    daypart_counts = expr(
        "array(" + ", ".join(f"count_if(part = {index})" for index in _DAYPARTS) + ")"
    ).alias("per_part")
    global_counts = df.agg(daypart_counts).first().per_part
    global_shares = lit(
        [
            (count + 1) / (sum(global_counts) + len(global_counts))
            for count in global_counts
        ]
    )
    user_dayparts_df = (
        df.filter(is_non_empty("user_id"))
        .groupBy("user_id")
        .agg(daypart_counts, F.count("part").alias("timed"))
    )
    usage_span = greatest(F.max("paid_us") - F.min("paid_us"), lit(_MIN_USAGE_SPAN))
    card_rates_df = (
        df.filter(is_non_empty(CARD_COL))
        .groupBy(CARD_COL)
        .agg((F.count("paid_us") * HOUR / usage_span).alias("per_hour"))
    )

    features_df = lookup_join(
        lookup_join(with_card_velocity(df, with_day=False), card_rates_df, [CARD_COL]),
        user_dayparts_df,
        ["user_id"],
    )
    features_df = UserProfiles.learn(df).compare(features_df, learned_from_these=True)
    nll_terms = [
        "2.5 * log1p(amount_z * amount_z / 4)",
        "-ln(town_share)",
        f"-ln((get(per_part, part) - 1 + {_PRIOR_PAYMENTS} * common_share) / (timed - 1 + {_PRIOR_PAYMENTS}))",
        "IF(count_1h > per_hour, count_1h * ln(try_divide(count_1h, per_hour)) - count_1h + per_hour, 0)",
    ]
    score = expr(" + ".join(f"coalesce({term}, 0)" for term in nll_terms))
    return features_df.withColumn("common_share", get(global_shares, "part")).select(
        KEY_COL, score.alias("score")
    )
