"""Helpers for building and reading topic messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    try_element_at,
)

from tillstream.functions.common import as_column
from tillstream.functions.json_values import decode_utf8
from tillstream.model import HEADERS_TYPE, ORDER_COL, POSITION_COLS


def make_message(
    topic: Column | str,
    key: Column | str | None,
    value: Column | str,
    headers: Column | None = None,
) -> Column:
    """Build a message struct of topic, key, value and headers. A ``str`` topic is a literal, not a column name."""
    return struct(
        lit(topic).alias("topic"),
        (lit(None) if key is None else as_column(key).cast("string"))
        .cast("binary")
        .alias("msg_key"),
        as_column(value).cast("binary").alias("msg_value"),
        (lit(None) if headers is None else headers).cast(HEADERS_TYPE).alias("headers"),
    )


def to_messages_at_source_position(df: DataFrame, message: Column) -> DataFrame:
    """Convert each row to a message using a :func:`make_message` struct, keeping the source message's position."""
    return df.select(*get_position_columns(df), inline(array(message)))


def get_position_columns(messages_df: DataFrame) -> list[str]:
    """Return the columns a stage propagates from its input: the position columns, plus the order column if present."""
    return (
        [*POSITION_COLS, ORDER_COL]
        if ORDER_COL in messages_df.columns
        else [*POSITION_COLS]
    )


def log_to_messages(log_df: DataFrame, message: Column) -> DataFrame:
    """Convert each arrival log row to a message using a :func:`make_message` struct, with ``id`` as the offset."""
    return to_messages_at_source_position(
        log_df.withColumns({"msg_partition": lit(0), "msg_offset": col("id")}), message
    )


def make_headers(values: Mapping[str, Column]) -> Column:
    """Build message headers, encoding each value as a UTF-8 string."""
    return array(
        *(
            struct(
                lit(key).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for key, value in values.items()
        )
    )


def get_header(key: str) -> Column:
    """Return the value of the last header named ``key`` as a string, or null if it is missing or not valid UTF-8."""
    matching_headers = F.filter("headers", lambda header: header["key"] == key)
    return decode_utf8(try_element_at(matching_headers, lit(-1))["value"])


def arrival_order(messages_df: DataFrame) -> Column:
    """Return a sort key that orders messages by writer ``epoch``, then source ``offset``, then ``partition``."""
    epoch = lit(0).cast("long")
    offset = col("msg_offset")
    if ORDER_COL in messages_df.columns:
        epoch = coalesce(f"{ORDER_COL}.epoch", epoch)
        offset = coalesce(f"{ORDER_COL}.offset", offset)
    return struct(
        epoch.alias("epoch"),
        offset.alias("offset"),
        col("msg_partition").alias("partition"),
    )
