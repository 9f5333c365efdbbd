"""Readers for a dataset: a directory with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillstream.model import MESSAGE_SCHEMA, conform_to_schema
from tillstream.session import get_batch_limit_options, configure_session
from tillstream.sources.files import StoragePath
from tillstream.sources.registry import SchemaRegistry

PAYMENTS = "processed_transactions"
LOG = "transaction_log"
LABELS = "fraud_labels"
SUBMISSIONS = "submissions"
RAW = "raw_transactions"
JSON = "json_transactions"
CLEAN = "clean_transactions"
DEAD_LETTERS = "dead_letters"
COMMITS = "reader_offsets"
SCHEMAS = "schema_versions"

_SUFFIX = ".parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}{_SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table, starting with its existing files and picking up new ones as they arrive."""
    return stream_parquet(spark, table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory in micro-batches of bounded size."""
    reader = configure_session(spark).readStream.schema(spark.read.parquet(path).schema)
    reader = reader.options(**get_batch_limit_options(spark, max_files))
    # The file stream source requires a directory or a glob, so use a glob that matches only this path.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def read_payments_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored payments and their fraud labels."""
    return read_table(spark, data_dir, PAYMENTS), read_table(spark, data_dir, LABELS)


def read_registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    return SchemaRegistry(spark, table_path(data_dir, SCHEMAS))


def read_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the messages from every topic in the dataset."""
    topic_dfs = (
        conform_to_schema(read_table(spark, data_dir, name), MESSAGE_SCHEMA)
        for name in (RAW, JSON, CLEAN, DEAD_LETTERS)
    )
    return reduce(DataFrame.unionByName, topic_dfs)


class FolderDatabase:
    """A database-style interface to a dataset. ``include`` restricts which tables are listed."""

    def __init__(
        self, spark: SparkSession, data_dir: str, include: Collection[str] | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.include = include

    def tables(self) -> list[str]:
        files = StoragePath(self.spark, self.data_dir).children()
        names = [name.removesuffix(_SUFFIX) for name in files if name.endswith(_SUFFIX)]
        return [name for name in names if self.include is None or name in self.include]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
