"""Written intermediate tables and size-checked broadcasts.

Multi-step jobs write what later steps read more than once to the shared
folder of ``spark.checkpoint.dir``. A written table cuts the lineage, so the
loss of an executor never repeats earlier steps, and its exchanges are plain
ones, which adaptive execution can split where one key is hot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.session import checkpoint_root

#: Largest number of rows sent to every executor; narrow rows, so some 250 MB at most.
BROADCAST_ROWS = 4_000_000


class Scratch:
    """Intermediate tables of one run, in a fresh folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self.paths: dict[str, str] = {}
        self.count = 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return it read back."""
        self.count += 1
        path = self.paths[name] = f"{self.folder}/{self.count}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer needs."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it has at most ``most`` rows.

    A larger one is left as it is, and the join shuffles both sides instead.
    """
    return F.broadcast(table) if table.count() <= most else table
