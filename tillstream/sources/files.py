"""Paths and atomic writes on any Hadoop-compatible file system.

Output is written to a hidden staging directory and renamed into place. Committed output is never
overwritten, so writes under the same name are idempotent. This makes every writer safe against
executor loss, crashes and replayed micro-batches, provided that the file system renames
directories atomically, as HDFS and hierarchical object stores do.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WRITE_ID_COLUMN = "delivery"
# A task reads whole row groups, so small ones let Spark split a file across tasks regardless of its size.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 8 << 20}

_STAGING_DIR = "_staging"
# Serializes the naming and moving of staged output across the streams of one application.
_COMMIT_LOCK = threading.Lock()


def generate_unique_name() -> str:
    return uuid.uuid4().hex


class StoragePath:
    """A file or directory that is accessible from every node of the cluster."""

    def __init__(self, spark: SparkSession, path: str | StoragePath):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> StoragePath:
        self._fs.mkdirs(self._path)
        return self

    def size(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding hidden ones."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since a long-running stream produces thousands of them.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = (
            self._java("scala.collection.mutable.ArraySeq").make(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def commit_text(self, name: str, text: str) -> None:
        """Atomically create the small text file ``name`` in this directory, unless it already exists."""
        with TemporaryFolder(self / _STAGING_DIR) as staging:
            staged_file = staging / "text"
            stream = self._fs.create(staged_file._path)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()
            staged_file._move(self / name)

    def commit(self, name: str, rows: DataFrame, **options: object) -> StoragePath:
        """Atomically write ``rows`` as Parquet to the subdirectory ``name``, unless it already exists."""
        return self.commit_folder(
            name,
            lambda output_dir: rows.write.options(**options).parquet(output_dir.path),
        )

    def commit_folder(
        self, name: str, write_fn: Callable[[StoragePath], None]
    ) -> StoragePath:
        """Stage a directory with ``write_fn`` and move it to the subdirectory ``name``, unless that already exists."""
        with TemporaryFolder(self / _STAGING_DIR) as staging:
            write_fn(staging / "rows")
            (staging / "rows")._move(self / name)
        return self / name

    def commit_lines(self, lines_df: DataFrame, suffix: str, **options: object) -> None:
        """Atomically create this directory with text files ending in ``suffix``, unless it already exists."""

        def write_text_files(output_dir: StoragePath) -> None:
            lines_df.write.options(**options).text(output_dir.path)
            for name in output_dir.children():
                (output_dir / name)._move(
                    output_dir / (name.removesuffix(".txt") + suffix)
                )

        parent, _, basename = self.qualified().rpartition("/")
        StoragePath(self.spark, parent).commit_folder(basename, write_text_files)

    def deliver(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        name_fn: Callable[[StoragePath, StoragePath], str] | None = None,
    ) -> None:
        """Append ``rows`` to a partitioned directory, as ``<partition>/delivery=<name>``, in one pass.

        Partitions are committed one at a time. Retrying after an interruption adds only the missing ones.
        ``name_fn``, if given, maps the staged output path and a target partition to the directory name to use there.
        """
        with TemporaryFolder(self / _STAGING_DIR) as staging:
            tagged_df = rows.withColumn(WRITE_ID_COLUMN, lit(name))
            staged_dir = staging / "rows"
            tagged_df.write.options(**SMALL_ROW_GROUP_OPTIONS).partitionBy(
                *partition_by, WRITE_ID_COLUMN
            ).parquet(staged_dir.path)
            with _COMMIT_LOCK:
                staged_dir._merge_into(
                    self, len(partition_by), name_fn and partial(name_fn, staged_dir)
                )

    def _merge_into(
        self,
        target: StoragePath,
        depth: int,
        name_fn: Callable[[StoragePath], str] | None,
    ) -> None:
        """Move the directories ``depth`` levels down into ``target``. Their parents are shared with other writers."""
        target.create()
        for name in self.children():
            if depth:
                (self / name)._merge_into(target / name, depth - 1, name_fn)
            else:
                (self / name)._move(target / (name_fn(target) if name_fn else name))

    def _move(self, target: StoragePath) -> None:
        if not target.exists() and not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class TemporaryFolder(StoragePath):
    """A temporary directory with a random name. The library never deletes any other kind of directory.

    It is deleted at the end of its ``with`` block, on :meth:`remove`, or when the application exits.
    """

    def __init__(self, parent: StoragePath):
        super().__init__(parent.spark, parent / generate_unique_name())
        self.create()._fs.deleteOnExit(self._path)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def outlive(self) -> None:
        """Keep the directory when the application exits, so that a later run can resume the work in it."""
        self._fs.cancelDeleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class ProgressLog:
    """A job's checkpoint log, stored as numbered JSON files. The latest file holds the current state."""

    def __init__(self, log_dir: StoragePath):
        self.folder = log_dir

    def read(self) -> dict:
        names = self.folder.children()
        return json.loads((self.folder / names[-1]).read_text()) if names else {}

    def write(self, **state: object) -> None:
        next_version = (
            int(max(self.folder.children(), default="0.json").removesuffix(".json")) + 1
        )
        self.folder.commit_text(f"{next_version:012d}.json", json.dumps(state))
