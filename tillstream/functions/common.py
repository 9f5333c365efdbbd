"""General-purpose column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    md5,
    nullif,
    pmod,
    regexp_replace,
    try_element_at,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def backticked(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or quotes."""
    return col(backticked(name))


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, regardless of how many downstream filters and columns use it.

    Catalyst inlines an expression into every filter it pushes down past it, which would parse the
    same message several times. Wrapping the value in a single-row generator acts as an
    optimization barrier. Use the result as the top-level expression in ``withColumn``.
    """
    return explode(array(value))


def is_non_empty(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. Supports predicate pushdown."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: Column | str) -> Column:
    return nullif(as_column(text), lit(""))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def join_with_commas(items: Iterable[Column]) -> Column:
    """Join the non-null items with commas, returning null if there are none."""
    return null_if_empty(concat_ws(",", *items))


def translate(mapping: Mapping[str, str], key: Column | str) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is not found."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without converting to double."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column | str, divisor: int) -> Column:
    return floor_div(as_column(value) + (divisor - 1), divisor)


def deterministic_uuid(*parts: Column) -> Column:
    """Derive a UUID in version 4 format from ``parts`` alone, so task retries produce the same value."""
    digest = md5(concat_ws(":", *parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
