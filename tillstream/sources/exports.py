"""Export database tables to topics, either in full or incrementally from a stored watermark."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    expr,
    inline,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
)

from tillstream.functions.common import named
from tillstream.functions.json_values import to_json_object
from tillstream.functions.messages import make_headers, make_message
from tillstream.operators import envelopes
from tillstream.operators.joins import small_lookup_join
from tillstream.sources.dataset import FolderDatabase
from tillstream.sources.files import StoragePath, ProgressLog, generate_unique_name
from tillstream.sources.jdbc import JdbcDatabase
from tillstream.sources.topics import Topics

Watermark = Sequence[int | None]


def rows_to_messages(
    df: DataFrame,
    topic: str,
    headers: Mapping[str, Column] | None = None,
    enveloped: bool = False,
) -> DataFrame:
    """Serialize each row as a JSON message keyed by its first column. ``enveloped`` adds the schema for the loader."""
    value = envelopes.encode_envelope(df.schema) if enveloped else to_json_object("*")
    message = make_message(
        topic, named(df.columns[0]), value, make_headers(headers) if headers else None
    )
    return df.select(inline(array(message)))


def export_database(
    database: FolderDatabase | JdbcDatabase,
    topics: Topics,
    prefix: str,
    tables: Sequence[str] | None = None,
    enveloped: bool = False,
) -> list[str]:
    """Publish ``tables`` (default: all current tables) to the topics ``prefix + table`` and return the topic names."""
    tables = database.tables() if tables is None else tables
    if tables:
        message_dfs = (
            rows_to_messages(database.read(table), prefix + table, enveloped=enveloped)
            for table in tables
        )
        topics.publish(reduce(DataFrame.unionByName, message_dfs))
    return [prefix + table for table in tables]


@dataclass(frozen=True)
class Cursor:
    """The row ordering for incremental reads: by ID, or by change time and then ID.

    The change time is the first non-null of the ``changed`` columns. A watermark is a position in this
    ordering: ``[id]`` or ``[microseconds, id]``, where a null ID sorts before all others.
    """

    id: str = "id"
    changed: Sequence[str] = ()

    def place(self) -> Column:
        time_cols = (
            [unix_micros(coalesce(*self.changed)).alias("time")] if self.changed else []
        )
        return struct(*time_cols, col(self.id))

    def after(self, watermark: Watermark | None) -> Column:
        """Build a filter for rows after a watermark, using simple comparisons that push down to Parquet and JDBC."""
        if watermark is None:
            return lit(True)
        has_higher_id = (
            lit(True) if watermark[-1] is None else col(self.id) > watermark[-1]
        )
        if not self.changed:
            return has_higher_id
        watermark_time = timestamp_micros(lit(watermark[0]))
        predicate = lit(False)
        for column in map(col, reversed(self.changed)):
            is_after = column.isNotNull() & (
                (column > watermark_time) | ((column == watermark_time) & has_higher_id)
            )
            predicate = is_after | (column.isNull() & predicate)
        return predicate


class IncrementalExport:
    """Publishes the rows of a table that are past a stored watermark, then advances the watermark.

    Each range is checkpointed before it is published. After a restart, the same range is published
    under the same write ID, so no row is skipped or duplicated even if the table has grown since.

    A transaction that commits late makes a row visible below the watermark. With ``late_polls``, gaps
    between published IDs are rechecked for that many further polls, and a row that appears in one is
    published once. Each poll stores its IDs as a bitmap of 64-bit words, so the gaps are the bits that
    no recent poll has set, and the scan begins at the starting watermark of the oldest of those polls.
    """

    def __init__(
        self,
        spark: SparkSession,
        topics: Topics,
        topic: str,
        marks: str | StoragePath,
        cursor: Cursor,
        enveloped: bool = False,
        late_polls: int = 0,
    ):
        if late_polls and cursor.changed:
            raise ValueError(
                "only a cursor of ids has gaps; use ChangeCapture for late edits"
            )
        self.topics = topics
        self.topic = topic
        self.cursor = cursor
        self.enveloped = enveloped
        self.notes = ProgressLog(StoragePath(spark, marks))
        self.late_polls = late_polls
        self.taken = StoragePath(spark, marks) / "_taken"

    def mark(self) -> Watermark | None:
        return self.notes.read().get("mark")

    def start_at(self, watermark: Watermark) -> None:
        """Set the initial watermark, unless one is already stored."""
        if not self.notes.read():
            self.notes.write(mark=list(watermark))

    def poll(
        self, table_df: DataFrame, headers: Mapping[str, Column] | None = None
    ) -> None:
        if "until" in (state := self.notes.read()):
            state = self._publish(state, table_df, headers)
        # Each recent poll is recorded as its starting watermark and its write ID, if it published anything.
        watermark = state.get("mark")
        recent_polls = state.get("recent", [])
        lower_bound = recent_polls[0][0] if recent_polls else watermark
        write_id = generate_unique_name()
        candidates_df = table_df.filter(self.cursor.after(lower_bound))
        if self.late_polls or recent_polls:
            upper_bound = self._take_open_ids(
                candidates_df, write_id, [name for _, name in recent_polls if name]
            )
        else:
            upper_bound = candidates_df.agg(F.max(self.cursor.place())).first()[0]
        if upper_bound is not None:
            state = {
                "mark": watermark,
                "recent": recent_polls,
                "floor": lower_bound,
                "until": list(upper_bound),
                "delivery": write_id,
            }
            self.notes.write(**state)
            self._publish(state, table_df, headers)
        elif any(name for _, name in recent_polls):
            self.notes.write(
                mark=watermark, recent=self._latest([*recent_polls, [watermark, None]])
            )

    def _take_open_ids(
        self, candidates_df: DataFrame, write_id: str, previous_write_ids: Sequence[str]
    ) -> Watermark | None:
        """Store a bitmap of the IDs that no previous write has published, and return the highest as a watermark."""
        word, bit = self._bit()
        bits_df = candidates_df.select(
            word, bit.alias("bits"), lit(0).cast("long").alias("taken")
        )
        if previous_write_ids:
            bits_df = bits_df.union(
                self._taken_by(*previous_write_ids).selectExpr("word", "0L", "bits")
            )
        bitmap_df = bits_df.groupBy("word").agg(
            expr("bit_or(bits) & ~bit_or(taken) AS bits")
        )
        self.taken.commit(write_id, bitmap_df.filter("bits != 0"))
        last_entry = (
            self._taken_by(write_id).agg(F.max(struct("word", "bits"))).first()[0]
        )
        return last_entry and [
            64 * last_entry.word + (last_entry.bits % 2**64).bit_length() - 1
        ]

    def _publish(
        self, state: dict, table_df: DataFrame, headers: Mapping[str, Column] | None
    ) -> dict:
        watermark = state["mark"]
        upper_bound = state["until"]
        write_id = state["delivery"]
        df = table_df.filter(
            self.cursor.after(state.get("floor", watermark))
            & ~self.cursor.after(upper_bound)
        )
        if (self.taken / write_id).exists():
            (word, bit), bitmap_df = self._bit(), self._taken_by(write_id).toDF(
                "_word", "_bits"
            )
            df = small_lookup_join(
                df.withColumn("_word", word), bitmap_df, ["_word"], "inner"
            )
            df = df.filter(bit.bitwiseAND(col("_bits")) != 0).drop(*bitmap_df.columns)
            upper_bound = _max_watermark(watermark, upper_bound)
        self.topics.publish(
            rows_to_messages(df, self.topic, headers, self.enveloped), write_id
        )
        state = {
            "mark": upper_bound,
            "recent": self._latest([*state.get("recent", []), [watermark, write_id]]),
        }
        self.notes.write(**state)
        return state

    def _bit(self) -> tuple[Column, Column]:
        row_id = col(self.cursor.id).cast("long")
        bit = call_function(
            "shiftleft", lit(1).cast("long"), row_id.bitwiseAND(63).cast("int")
        )
        return shiftright(row_id, 6).alias("word"), bit

    def _taken_by(self, *write_ids: str) -> DataFrame:
        return self.taken.spark.read.schema("word long, bits long").parquet(
            *(f"{self.taken}/{write_id}" for write_id in write_ids)
        )

    def _latest(self, polls: list) -> list:
        return polls[-self.late_polls :] if self.late_polls else []


def _max_watermark(watermark: Watermark | None, other: Watermark) -> Watermark:
    return (
        other if watermark is None or watermark[-1] is None else max(watermark, other)
    )
