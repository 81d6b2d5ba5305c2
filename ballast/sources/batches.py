"""A table that grows by batches, each of which counts whole or not at all.

A batch is one folder. It counts once Spark has marked its write as finished, so
what a stopped run left behind is never read. Nothing is deleted or rewritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchTable:
    """A Parquet table made of finished batches under one folder."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def batches(self) -> list[str]:
        """Folders of the finished batches."""
        marks = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "batch=*", "_SUCCESS"))
        found = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
        return sorted(mark.getPath().getParent().toString() for mark in found)

    def append(self, rows: DataFrame, *partition_by: str) -> None:
        """Add ``rows`` as one batch."""
        rows.write.partitionBy(*partition_by).parquet(os.path.join(self.path, f"batch={uuid.uuid4().hex}"))

    def read(self) -> DataFrame:
        """All rows of the finished batches."""
        batches = self.batches()
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*batches)
        return rows.drop("batch")
