"""Parquet-backed and Kafka-backed topics with a common read, stream and publish interface.

Messages have the columns of :data:`tillstream.model.MESSAGE_SCHEMA`. ``publish`` routes each message
by its ``topic`` column, so a job with several outputs still reads and decodes its input once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache, reduce
from itertools import count
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    substring_index,
    when,
)

from tillstream.functions.messages import arrival_order, make_headers
from tillstream.model import (
    HEADERS_TYPE,
    MESSAGE_SCHEMA,
    ORDER_COL,
    ORDERED_MESSAGE_SCHEMA,
    conform_to_schema,
)
from tillstream.session import QUERY_ID_KEY, get_batch_limit_options, configure_session
from tillstream.sources.commits import (
    collect_offsets_if_small,
    is_unread,
    filter_unread,
)
from tillstream.sources.files import WRITE_ID_COLUMN, StoragePath, generate_unique_name

# Header that preserves a message's original offset when the topic has to rebase it.
SOURCE_OFFSET_HEADER = "tillstream.source.offset"

_KAFKA_BATCH_MESSAGES = 10_000_000
# Maximum number of segment groups (one per offset shift) that a resumed read scans separately, each with its own filter.
_MAX_SEPARATE_SCANS = 8
_BOUNDS_EXPRS = (
    "min(msg_offset) AS lowest",
    "max(msg_offset) AS highest",
    "max(msg_partition) AS last_partition",
    f"max({ORDER_COL}.epoch) AS last_epoch",
)


class Topics(Protocol):
    """Interface for topic backends.

    ``after`` is an optional DataFrame of ``topic, msg_partition, next_offset`` that gives the starting offsets.
    """

    def read(self, *topics: str, after: DataFrame | None = None) -> DataFrame:
        """Read all messages currently in the topics as a batch."""

    def stream(self, topic: str, after: DataFrame | None = None) -> DataFrame:
        """Read a topic as a stream, starting from the earliest offset."""

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Append messages. ``write_id`` identifies the write so that duplicates can be detected."""


class _TopicSegment(NamedTuple):
    """Metadata for one write to a topic, encoded in its directory name.

    Effective offsets are the stored offsets plus ``shift``, and range from ``lowest`` to ``highest``.
    Effective epochs are the stored epochs plus ``epoch``, up to ``last_epoch``.
    """

    name: str
    shift: int = 0
    highest: int = 0
    lowest: int = 0
    last_partition: int = 0
    epoch: int = 0
    last_epoch: int = 0

    @classmethod
    def parse(cls, dir_name: str) -> _TopicSegment:
        name, *numeric_fields = dir_name.removeprefix(f"{WRITE_ID_COLUMN}=").split("~")
        return cls(name, *map(int, numeric_fields))

    @classmethod
    def column(cls, field: str) -> Column:
        """Extract a numeric segment field from a row's ``file`` path. Filtering on it prunes whole directories."""
        dir_name = substring_index(substring_index("file", "/", -2), "/", 1)
        # This runs for every message, and ``split_part`` would compile a pattern each time.
        padded_name = concat(dir_name, lit("~" * len(cls._fields)))
        field_position = cls._fields.index(field) + 1
        return substring_index(
            substring_index(padded_name, "~", field_position), "~", -1
        ).try_cast("bigint")

    def __str__(self) -> str:
        return f"{WRITE_ID_COLUMN}=" + "~".join(map(str, self))


def _rebase_segment(
    new_segment: _TopicSegment,
    writer_id: str | None,
    existing_segments: list[_TopicSegment],
) -> _TopicSegment:
    """Rebase the offsets and epochs of ``new_segment`` above those of all other writers' segments.

    A stream keeps its epoch until another writer publishes, and keeps its shift as long as offsets do not collide.
    """
    own_segments, other_segments = [], []
    for segment in existing_segments:
        if segment.name == new_segment.name:
            return segment
        (
            own_segments
            if segment.name.rpartition("-")[0] == writer_id
            else other_segments
        ).append(segment)
    epoch = max((segment.last_epoch + 1 for segment in other_segments), default=0)
    shift = max((segment.shift for segment in own_segments), default=0)
    potential_conflicts = other_segments + [
        segment for segment in own_segments if segment.shift != shift
    ]
    if any(
        new_segment.lowest + shift <= segment.highest for segment in potential_conflicts
    ):
        shift = (
            max(segment.highest for segment in existing_segments)
            + 1
            - new_segment.lowest
        )
    if new_segment.highest + shift >= 1 << 63:
        raise OverflowError(
            f"the topic has no offsets left for delivery {new_segment.name}"
        )
    rebased_bounds = {
        "lowest": new_segment.lowest + shift,
        "highest": new_segment.highest + shift,
        "last_epoch": new_segment.last_epoch + epoch,
    }
    return new_segment._replace(shift=shift, epoch=epoch, **rebased_bounds)


class FolderTopics:
    """Topics stored as Parquet under ``<path>/topic=<name>/delivery=<write>``. Writes are idempotent per write ID.

    Stages propagate the partition and offset of the source message, which preserves per-key order
    without a shuffle; other messages are numbered within their task. Each change of writer starts a new
    epoch, and ``msg_order`` consists of a message's epoch and source offset. Messages appended later by
    another writer therefore sort later, while the batches of one stream, named ``<stream>-<number>``,
    keep their source order regardless of batch boundaries or offset magnitude. To keep offsets
    unique, ``msg_offset`` is rebased above the offsets of earlier writers.

    The offset and epoch shifts are encoded in the directory name and applied on read, so no data is rewritten.
    Two applications must not write to the same topic concurrently.
    """

    def __init__(
        self, spark: SparkSession, path: str | StoragePath, max_files: int | None = None
    ):
        self.spark = configure_session(spark)
        self.root = StoragePath(spark, path)
        self.max_files = max_files

    def read(self, *topics: str, after: DataFrame | None = None) -> DataFrame:
        segments_by_topic = {
            topic: segments for topic in topics if (segments := self._deliveries(topic))
        }
        if not segments_by_topic:
            return conform_to_schema(self.spark.range(0), ORDERED_MESSAGE_SCHEMA).limit(
                0
            )
        reader = self.spark.read.schema(ORDERED_MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        topic_dfs = []
        for topic, segments in segments_by_topic.items():
            is_rebased = any(segment.shift or segment.epoch for segment in segments)
            topic_dfs.append(
                self._messages(
                    reader.parquet(self._folder(topic).path), topic, after, is_rebased
                )
            )
        return reduce(DataFrame.union, topic_dfs)

    def stream(self, topic: str, after: DataFrame | None = None) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            **get_batch_limit_options(self.spark, self.max_files),
        }
        reader = self.spark.readStream.schema(ORDERED_MESSAGE_SCHEMA).options(**options)
        return self._messages(
            reader.parquet(self._folder(topic).create().path),
            topic,
            after,
            is_raised=True,
        )

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        name = write_id or generate_unique_name()
        if not re.fullmatch(r"[A-Za-z0-9._-]+", name):
            raise ValueError(f"not a legal delivery name: {name!r}")
        stream_match = (
            re.fullmatch(r"(.+)-\d+", name)
            if "msg_offset" in messages.columns
            else None
        )
        if "msg_offset" not in messages.columns:
            task_row_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
            messages = messages.withColumns(
                {"msg_partition": spark_partition_id(), "msg_offset": task_row_index}
            )
        if "msg_time" not in messages.columns:
            messages = messages.withColumn("msg_time", current_timestamp())
        messages, observation = (
            conform_to_schema(messages, ORDERED_MESSAGE_SCHEMA),
            None,
        )
        # Collect a micro-batch's bounds during the write. Only do this in the stream's own session: Spark 4.1
        # cannot serialize a session that has used an Observation, and MLlib models keep a reference to theirs.
        if (
            messages.sparkSession is not self.spark
            and self.spark.sparkContext.getLocalProperty(QUERY_ID_KEY)
        ):
            observation = Observation()
            messages = messages.observe(observation, *map(expr, _BOUNDS_EXPRS))

        @cache
        def build_segment(written_path: StoragePath) -> _TopicSegment:
            reader = self.spark.read.schema(ORDERED_MESSAGE_SCHEMA)
            bounds = (
                observation.get
                if observation
                else reader.parquet(written_path.path)
                .selectExpr(*_BOUNDS_EXPRS)
                .first()
                .asDict()
            )
            return _TopicSegment(
                name, **{field: value or 0 for field, value in bounds.items()}
            )

        def get_segment_dir_name(
            written_path: StoragePath, topic_dir: StoragePath
        ) -> str:
            return str(
                _rebase_segment(
                    build_segment(written_path),
                    stream_match and stream_match[1],
                    list(map(_TopicSegment.parse, topic_dir.children())),
                )
            )

        self.root.deliver(name, messages, ["topic"], get_segment_dir_name)

    def _messages(
        self, stored_df: DataFrame, topic: str, after: DataFrame | None, is_raised: bool
    ) -> DataFrame:
        stored_df = stored_df.withColumns(
            {"topic": lit(topic), "file": col("_metadata.file_path")}
        )
        if after is not None and (
            start_offsets := collect_offsets_if_small(
                after.filter(col("topic") == topic)
            )
        ):
            stored_df = self._skip_read(stored_df, topic, start_offsets[topic])
        order = arrival_order(stored_df).dropFields("partition")
        updated_cols = {ORDER_COL: order}
        if is_raised:
            shift, epoch = (
                coalesce(_TopicSegment.column(field), lit(0))
                for field in ("shift", "epoch")
            )
            source_offset_header = make_headers(
                {SOURCE_OFFSET_HEADER: col("msg_offset")}
            )
            extended_headers = concat(
                coalesce("headers", array().cast(HEADERS_TYPE)), source_offset_header
            )
            updated_cols = {
                ORDER_COL: order.withField("epoch", order["epoch"] + epoch),
                "msg_offset": col("msg_offset") + shift,
                "headers": when(shift > 0, extended_headers).otherwise(col("headers")),
            }
        messages = stored_df.withColumns(updated_cols).select(
            *ORDERED_MESSAGE_SCHEMA.names
        )
        return messages if after is None else filter_unread(messages, after)

    def _skip_read(
        self, stored_df: DataFrame, topic: str, start_offsets: Mapping[int, int]
    ) -> DataFrame:
        """Prune fully consumed segments, and translate ``start_offsets`` into stored offsets to filter the rest."""
        first_uncommitted_partition = next(
            partition for partition in count() if partition not in start_offsets
        )
        min_offset = min(
            (
                start_offsets[partition]
                for partition in range(first_uncommitted_partition)
            ),
            default=0,
        )
        is_consumed = (_TopicSegment.column("highest") < min_offset) & (
            _TopicSegment.column("last_partition") < first_uncommitted_partition
        )
        partially_read_shifts = {
            segment.shift
            for segment in self._deliveries(topic)
            if segment.lowest < max(start_offsets.values())
            and (
                segment.highest >= min_offset
                or segment.last_partition >= first_uncommitted_partition
            )
        }
        shifts = sorted(partially_read_shifts)[-_MAX_SEPARATE_SCANS:]
        shift_col = coalesce(_TopicSegment.column("shift"), lit(0))
        remaining_df = stored_df.filter(~is_consumed.eqNullSafe(True))
        filtered_dfs = (
            remaining_df.filter((shift_col == shift) & is_unread(start_offsets, shift))
            for shift in shifts
        )
        return reduce(
            DataFrame.union, filtered_dfs, remaining_df.filter(~shift_col.isin(shifts))
        )

    def _deliveries(self, topic: str) -> list[_TopicSegment]:
        return list(map(_TopicSegment.parse, self._folder(topic).children()))

    def _folder(self, topic: str) -> StoragePath:
        if not re.fullmatch(r"[A-Za-z0-9._-]+", topic):
            raise ValueError(f"not a legal topic name: {topic!r}")
        return self.root / f"topic={topic}"


class KafkaTopics:
    """Kafka-backed topics with at-least-once delivery. Requires Spark's Kafka connector."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = configure_session(spark)
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def read(self, *topics: str, after: DataFrame | None = None) -> DataFrame:
        return self._subscribe(self.spark.read, ",".join(topics), after)

    def stream(self, topic: str, after: DataFrame | None = None) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", _KAFKA_BATCH_MESSAGES
        )
        return self._subscribe(reader, topic, after)

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        to_kafka(messages).write.format("kafka").options(**self.options).save()

    def _subscribe(self, reader, topics: str, after: DataFrame | None) -> DataFrame:
        options = {
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }
        messages = from_kafka(
            reader.format("kafka").options(**options).option("subscribe", topics).load()
        )
        return messages if after is None else filter_unread(messages, after)


_KAFKA_COLUMN_MAPPING = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_time",
}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return conform_to_schema(
        records.withColumnsRenamed(_KAFKA_COLUMN_MAPPING), MESSAGE_SCHEMA
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink. Kafka assigns partitions and offsets itself."""
    return conform_to_schema(messages, MESSAGE_SCHEMA).select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value"), "headers"
    )
