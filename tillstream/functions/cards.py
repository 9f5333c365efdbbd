"""Card number validation, masking and tokenization."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    split,
    translate,
    unhex,
    when,
    zip_with,
)

from tillstream.functions.common import is_non_empty

# Matches a maximal run of 13 to 19 digits, with at most one space or hyphen between adjacent digits.
_DIGIT_RUN_PATTERN = r"(?<!\d)(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d)"


def normalize_card_number(card_number: Column | str) -> Column:
    """Remove spaces and hyphens from a card number."""
    return translate(card_number, " -", "")


def passes_luhn(digits: Column) -> Column:
    return call_function("luhn_check", digits)


def validate_card(card_number: Column) -> Column:
    """Return the first validation error for a normalized card number, or ``valid``."""
    return (
        when(~is_non_empty(card_number), "absent")
        .when(card_number.rlike("[^0-9]"), "not_digits")
        .when(~length(card_number).between(12, 19), "bad_length")
        .when(~passes_luhn(card_number), "bad_checksum")
        .otherwise("valid")
    )


def last_four(card_number: Column) -> Column:
    """Return the last four digits of a normalized card number, if it is long enough to expose them safely."""
    return when(card_number.rlike(r"\A[0-9]{12,}\z"), right(card_number, lit(4)))


def card_token(spark: SparkSession, card_number: Column, secret: str) -> Column:
    """Return the HMAC-SHA256 token of a normalized card number, or null if the number is null or empty.

    The digest is encoded with letters only, so it cannot contain or be mistaken for a card number.
    The key is passed as data rather than as a literal to keep it out of query plans and event logs.
    """
    if not secret:
        raise ValueError(
            "card tokens need a secret: unkeyed hashes of card numbers can be guessed"
        )
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    pad_tables = (
        pa.table({"pad": [bytes(byte ^ pad for byte in key)]}) for pad in (0x36, 0x5C)
    )
    inner_pad, outer_pad = (
        spark.createDataFrame(pad_table).scalar() for pad_table in pad_tables
    )
    inner_hash = unhex(sha2(concat(inner_pad, card_number.cast("binary")), 256))
    digest = sha2(concat(outer_pad, inner_hash), 256)
    return when(
        is_non_empty(card_number), translate(digest, "0123456789", "ghijklmnop")
    )


def _extract_digit_runs(text: Column) -> Column:
    return regexp_extract_all(text, lit(_DIGIT_RUN_PATTERN), 0)


def count_cards(text: Column) -> Column:
    """Count the Luhn-valid card numbers in free text."""
    card_numbers = F.filter(
        _extract_digit_runs(text),
        lambda digits: passes_luhn(normalize_card_number(digits)),
    )
    return coalesce(array_size(card_numbers), lit(0)).cast("bigint")


def redact_cards(text: Column) -> Column:
    """Mask all but the last four digits of each card number in free text with asterisks."""

    def mask(digits: Column) -> Column:
        masked = regexp_replace(digits, r"\d(?=(?:[ -]?\d){4})", "*")
        return when(passes_luhn(normalize_card_number(digits)), masked).otherwise(
            digits
        )

    segments = zip_with(
        split(text, _DIGIT_RUN_PATTERN),
        _extract_digit_runs(text),
        lambda prefix, digits: concat_ws("", prefix, mask(digits)),
    )
    return array_join(segments, "")
