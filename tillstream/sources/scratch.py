"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.files import StoragePath, TemporaryFolder, generate_unique_name

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """Return the configured checkpoint folder, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not path:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all nodes share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        path = context.getCheckpointDir()
    return StoragePath(spark, path)


def create_workspace(spark: SparkSession, purpose: str) -> StoragePath:
    """Return a unique folder for the topics, tables and checkpoints of one run. It is retained after the run."""
    return get_shared_folder(spark) / f"{purpose}-{generate_unique_name()}"


def create_scratch_folder(spark: SparkSession) -> StoragePath:
    """Create a shared folder that is removed when the enclosing :func:`scratch_scope` or the application ends."""
    folder = TemporaryFolder(get_shared_folder(spark))
    if (scope := _scope.get()) is not None:
        scope.callback(folder.remove)
    return folder


def materialize(
    rows: DataFrame, session: SparkSession | None = None, **options: object
) -> DataFrame:
    """Write ``rows`` to shared storage with Parquet ``options``, and read them back in ``session`` (default: their own).

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size
    statistics. The files are removed when the enclosing :func:`scratch_scope` or the application ends.
    """
    spark = session or rows.sparkSession
    folder = create_scratch_folder(spark)
    rows.write.options(**options).parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up data materialized inside the block on exit, so long-running jobs do not accumulate scratch files."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
