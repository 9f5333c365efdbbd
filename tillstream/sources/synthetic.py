"""Synthetic transaction data for load tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    lit,
    pmod,
    split,
    timestamp_micros,
    when,
    xxhash64,
)

from tillstream.functions.cards import passes_luhn
from tillstream.functions.common import deterministic_uuid
from tillstream.functions.json_values import to_json_object
from tillstream.functions.times import DAY, parse_event_time, format_iso_timestamp
from tillstream.model import TRANSACTION_SCHEMA

_SYLLABLES = [
    "bal",
    "dor",
    "fim",
    "gru",
    "hes",
    "kov",
    "lun",
    "mer",
    "nix",
    "pol",
    "ris",
    "tav",
    "vor",
    "zel",
]
_MERCHANT_CATEGORIES = [
    "Bakery",
    "Books",
    "Fuel",
    "Grocers",
    "Hardware",
    "Pharmacy",
    "Travel",
    "Wines",
]
_TOWN_SUFFIXES = ["burg", "dale", "ford", "haven", "ton", "wick"]

# Midnight UTC on 1 March 2025, in microseconds.
_START_TIME_US = 1_740_787_200_000_000


def generate_transactions(
    spark: SparkSession,
    num_rows: int,
    seed: int = 42,
    amounts: tuple[float, float] = (5.0, 1000.0),
) -> DataFrame:
    """Generate ``num_rows`` valid transactions. Each depends only on its ``serial`` and the seed, not on the cluster."""

    def random_int(salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(f"{seed}:{salt}"), "serial"), lit(upper_bound))

    def random_choice(salt: str, words: list[str]) -> Column:
        return get(
            split(lit(" ".join(words)), " "), random_int(salt, len(words)).cast("int")
        )

    def random_name(salt: str, num_syllables: int) -> Column:
        return initcap(
            concat(
                *(random_choice(f"{salt}{i}", _SYLLABLES) for i in range(num_syllables))
            )
        )

    min_cents, max_cents = (round(amount * 100) for amount in amounts)
    # No card network uses the prefix 999. Exactly one check digit passes the Luhn check.
    card_candidates = [concat("_stem", lit(str(digit))) for digit in range(10)]
    base_df = (
        spark.range(num_rows)
        .toDF("serial")
        .withColumn("_stem", (random_int("card", 10**12) + 999 * 10**12).cast("string"))
    )
    return base_df.select(
        "serial",
        deterministic_uuid(lit(seed), col("serial")).alias("transaction_id"),
        coalesce(
            *(when(passes_luhn(number), number) for number in card_candidates)
        ).alias("credit_card_num"),
        concat(lit("U-"), (random_int("user", 9000) + 1000).cast("string")).alias(
            "user_id"
        ),
        ((random_int("amount", max_cents - min_cents + 1) + min_cents) / 100).alias(
            "amount"
        ),
        concat_ws(
            " ",
            random_name("merchant", 3),
            random_choice("trade", _MERCHANT_CATEGORIES),
        ).alias("merchant"),
        concat(random_name("town", 2), random_choice("place", _TOWN_SUFFIXES)).alias(
            "location"
        ),
        format_iso_timestamp(
            timestamp_micros(random_int("time", 30 * DAY) + _START_TIME_US)
        ).alias("timestamp"),
    )


def to_submissions(transactions: DataFrame) -> DataFrame:
    """Convert synthetic transactions to client submissions with a JSON payload."""
    return transactions.select(
        col("serial").alias("submission_id"),
        to_json_object(*TRANSACTION_SCHEMA.names).alias("payload"),
        parse_event_time().alias("received_at"),
    )
