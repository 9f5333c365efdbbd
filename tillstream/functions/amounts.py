"""Flagging and alerting rules for amounts, and aggregations that exclude invalid amounts."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnan, lit, log10, nanvl, when

from tillstream.functions.common import as_column
from tillstream.model import ALERT_THRESHOLD, FLAG_THRESHOLD

AMOUNT = "amount"

# Each magnitude bucket spans _MAGNITUDE_DIGITS powers of ten. Bucket 0 covers 0.001 to 100 billion.
_MAGNITUDE_DIGITS, _DIGITS_BELOW_ONE = 14, 3


def is_finite(amount: Column | str = AMOUNT) -> Column:
    """Check that the amount is not null, NaN or infinite. Spark orders NaN above infinity, so two bounds suffice."""
    amount = as_column(amount)
    return (amount > -math.inf) & (amount < math.inf)


def is_finite_above(threshold: float, amount: Column | str = AMOUNT) -> Column:
    amount = as_column(amount)
    return (amount > threshold) & (amount < math.inf)


def is_flagged(threshold: float = FLAG_THRESHOLD) -> Column:
    """Check whether the amount exceeds the flag threshold. NaN is flagged for manual review; null returns null."""
    return col(AMOUNT) > threshold


def raises_alert(threshold: float = ALERT_THRESHOLD) -> Column:
    """Check whether the amount exceeds the alert threshold. Positive infinity raises an alert; NaN does not."""
    return (col(AMOUNT) > threshold) & ~isnan(AMOUNT)


def is_finite_alert() -> Column:
    """Check whether the amount is finite and above the alert threshold, which is how reports define an alert."""
    return is_finite_above(ALERT_THRESHOLD)


def finite_amount() -> Column:
    return when(is_finite(), col(AMOUNT))


def sum_spend(condition: Column | None = None) -> Column:
    """Sum the positive finite amounts that match ``condition``, returning 0 if there are none."""
    is_included = (
        is_finite_above(0) if condition is None else is_finite_above(0) & condition
    )
    return coalesce(F.sum(when(is_included, col(AMOUNT))), lit(0.0))


def magnitude_bucket(amount: Column) -> Column:
    """Assign a finite amount to one of 46 magnitude buckets. Typical amounts, zero and null map to bucket 0.

    Adding and later subtracting a double leaves a rounding error, and an extreme outlier absorbs
    smaller values. Within one bucket, sums of :func:`to_scaled_decimal` are exact and reversible.
    """
    return coalesce(
        floor((log10(F.abs(amount)) + _DIGITS_BELOW_ONE) / _MAGNITUDE_DIGITS), lit(0)
    )


def to_scaled_decimal(amount: Column) -> Column:
    """Convert a finite amount to a decimal scaled to its :func:`magnitude_bucket`. Null becomes 0."""
    return coalesce(amount / _scale_factor(magnitude_bucket(amount)), lit(0.0)).cast(
        "decimal(30,18)"
    )


def from_scaled_decimal(total: Column, bucket: Column | int) -> Column:
    return total.cast("double") * _scale_factor(lit(bucket))


def _scale_factor(bucket: Column) -> Column:
    return F.pow(10.0, bucket * _MAGNITUDE_DIGITS)


class ExactSumColumns:
    """Splits a finite or null ``amount`` into one decimal column per :func:`magnitude_bucket` present in ``rows``."""

    def __init__(self, rows: DataFrame, amount: Column):
        buckets = {
            0,
            *(
                bucket
                for (bucket,) in rows.select(magnitude_bucket(amount))
                .distinct()
                .collect()
            ),
        }
        self._magnitudes = {
            f"_part{index}": bucket for index, bucket in enumerate(sorted(buckets))
        }
        self.columns = {
            name: to_scaled_decimal(when(magnitude_bucket(amount) == bucket, amount))
            for name, bucket in self._magnitudes.items()
        }

    def restore(self, get_total: Callable[[str], Column] = col) -> Column:
        """Combine the per-bucket sums into a double. ``get_total`` maps each column name to its sum."""
        return sum(
            (
                from_scaled_decimal(get_total(name), bucket)
                for name, bucket in self._magnitudes.items()
            ),
            lit(0.0),
        )


def positive_finite_amount() -> Column:
    """Return the amount if it is positive and finite, otherwise null."""
    return when(is_finite_above(0), col(AMOUNT))


def canonical_amount() -> Column:
    """Normalize zero and NaN to one bit pattern each, so the amount hashes and prints consistently."""
    return nanvl(col(AMOUNT) + 0.0, lit(math.nan))
