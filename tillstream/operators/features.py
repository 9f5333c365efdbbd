"""Payment features based on recent card activity and historical user behavior."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    sqrt,
    var_pop,
    when,
)

from tillstream.functions.amounts import (
    ExactSumColumns,
    is_finite_above,
    positive_finite_amount,
)
from tillstream.functions.common import is_non_empty
from tillstream.functions.times import DAY, HOUR
from tillstream.model import CARD_COL, KEY_COL
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import trailing_sums

# Prior variance of a user's log amounts, which dominates while the user has little history,
# and the weight of that prior as a number of payments.
_PRIOR_VARIANCE = 1.0
_PRIOR_PAYMENTS = 4


def with_card_velocity(
    payments_df: DataFrame, row_id_col: str = KEY_COL, with_day: bool = True
) -> DataFrame:
    """Add ``count_1h`` and ``since_previous_us``, plus ``count_24h`` and ``spend_24h`` if ``with_day`` is set.

    All features use only strictly earlier payments by ``paid_us``. A row without a card or a timestamp
    is placed in its own group, so it has no history.
    """
    spend_sum = (
        ExactSumColumns(payments_df, positive_finite_amount()) if with_day else None
    )
    daily_input_cols = {"count_24h": lit(1), **spend_sum.columns} if with_day else {}
    has_card_and_time = is_non_empty(CARD_COL) & isnotnull("paid_us")
    prepared_df = payments_df.withColumns(
        {
            "_alone": when(has_card_and_time, "").otherwise(
                concat(lit("#"), col(row_id_col).cast("string"))
            ),
            "_time": coalesce("paid_us", lit(0)),
            "count_1h": lit(1),
            **daily_input_cols,
        }
    )
    window_durations = {"count_1h": HOUR, **dict.fromkeys(daily_input_cols, DAY)}
    summed_df = trailing_sums(
        prepared_df,
        [CARD_COL, "_alone"],
        "_time",
        row_id_col,
        window_durations,
        previous="_previous",
    )
    daily_output_cols = (
        ["count_24h", spend_sum.restore().alias("spend_24h")] if with_day else []
    )
    since_previous = (col("_time") - col("_previous")).alias("since_previous_us")
    return summed_df.select(
        *payments_df.columns, "count_1h", *daily_output_cols, since_previous
    )


def log_amount() -> Column:
    return when(is_finite_above(0), log("amount"))


def hour_of_day() -> Column:
    """Return the UTC hour of ``paid_us``."""
    return floor(pmod("paid_us", lit(DAY)) / HOUR)


class UserProfiles(NamedTuple):
    """Per-user amount statistics and payment counts by town."""

    users: DataFrame
    places: DataFrame

    @classmethod
    def learn(cls, payments_df: DataFrame) -> UserProfiles:
        user_payments_df = payments_df.filter(is_non_empty("user_id"))
        user_stats_df = user_payments_df.groupBy("user_id").agg(
            count_if(is_non_empty("location")).alias("placed"),
            count(log_amount()).alias("priced"),
            avg(log_amount()).alias("mean_log_amount"),
            var_pop(log_amount()).alias("log_variance"),
        )
        by_user_and_town = user_payments_df.filter(is_non_empty("location")).groupBy(
            "user_id", lower("location").alias("town")
        )
        return cls(user_stats_df, by_user_and_town.agg(count("*").alias("visits")))

    def compare(self, payments_df: DataFrame, learned_from_these: bool) -> DataFrame:
        """Add the z-score ``amount_z`` and ``town_share``, the share of the user's other payments in the same town.

        Each is null when the payment or the user's history lacks the data to compute it.
        """
        self_count = int(learned_from_these)
        enriched_df = lookup_join(
            payments_df.withColumn("town", lower("location")), self.users, ["user_id"]
        )
        enriched_df = lookup_join(enriched_df, self.places, ["user_id", "town"])
        variance_sql = f"(priced * log_variance + {_PRIOR_PAYMENTS * _PRIOR_VARIANCE}) / (priced + {_PRIOR_PAYMENTS})"
        town_share_sql = (
            f"(coalesce(visits - {self_count}, 0) + 0.5D) / (placed - {self_count} + 1)"
        )
        return enriched_df.select(
            *payments_df.columns,
            ((log_amount() - col("mean_log_amount")) / sqrt(expr(variance_sql))).alias(
                "amount_z"
            ),
            when(is_non_empty("town"), expr(town_share_sql)).alias("town_share"),
        )
