"""Declared-schema readers for landing and warehouse tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import TABLES


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the declared schema of ``table``.

    A declared schema skips schema inference and pins the types every operator expects.
    """
    return spark.read.schema(TABLES[table]).parquet(path)


class TableFolder:
    """A folder of ``<name>.parquet`` tables, read with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.path(name), name)
        return self.spark.read.parquet(self.path(name))
