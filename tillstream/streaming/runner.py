"""Starting a stream whose micro-batches can be replayed without harm."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.session import QUERY_ID_KEY, configure_session
from tillstream.sources.files import StoragePath
from tillstream.sources.scratch import scratch_scope

BatchWriter = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Schedule:
    """Where a job keeps its read position and state, and how often it looks for input.

    Each job needs a checkpoint of its own. Without an ``interval`` such as ``"10 seconds"``,
    the job works off what is there and ends; started again, it goes on where it stopped.
    """

    checkpoint: str | StoragePath
    interval: str | None = None


def start(
    stream: DataFrame, write: BatchWriter, schedule: Schedule, mode: str = "append"
) -> StreamingQuery:
    """Call ``write`` with each micro-batch and a delivery name that a replay of the batch repeats.

    The read position moves only after ``write`` has returned, and the job ends if it raises.
    """
    context = configure_session(stream.sparkSession).sparkContext

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write(batch, f"{context.getLocalProperty(QUERY_ID_KEY)}-{batch_id}")

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", str(schedule.checkpoint))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep a batch that feeds several writes. The lineage stays, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
