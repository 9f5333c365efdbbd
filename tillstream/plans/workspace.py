"""Inputs and outputs of a single job run over a dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.model import KEY_COL
from tillstream.sources import dataset
from tillstream.sources.registry import SchemaRegistry
from tillstream.sources.scratch import create_workspace
from tillstream.sources.tables import AppendTable, KeyedTable
from tillstream.sources.topics import FolderTopics
from tillstream.streaming.runner import Schedule


class Workspace:
    """Provides read-only access to the dataset and writes all output to a new shared directory."""

    def __init__(self, spark: SparkSession, data_dir: str, job_name: str):
        self.spark, self.data_dir = spark, data_dir
        self.root = create_workspace(spark, job_name)
        self.topics = FolderTopics(spark, self.root / "topics")

    @property
    def registry(self) -> SchemaRegistry:
        return SchemaRegistry(
            self.spark,
            dataset.table_path(self.data_dir, dataset.SCHEMAS),
            self.root / "schemas",
        )

    def read(self, name: str) -> DataFrame:
        return dataset.read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return dataset.stream_table(self.spark, self.data_dir, name)

    def schedule(self, job_name: str) -> Schedule:
        return Schedule(self.root / f"checkpoints/{job_name}")

    def keyed_table(
        self, name: str, key_cols: Sequence[str] = (KEY_COL,)
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.root / f"tables/{name}", key_cols)

    def append_table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.root / f"tables/{name}")

    def copy_of_payments(self) -> KeyedTable:
        table = self.keyed_table("payments")
        table.replace(self.read(dataset.PAYMENTS))
        return table

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a plain Parquet table and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            (self.root / "tables").commit(name, df).path
        )
