"""A keyed table where the latest load wins, maintained by merges.

A merge writes its load as one batch and touches nothing else. The batch is
named by a hash of its rows, so merging the same load again replaces its own
batch, and a merge that stopped part-way is repaired by repeating it. The table is
read as the winner per key over its base and all batches. The winner is a total
order on rows, so any split into loads, order or repetition gives the same table.

``compact`` folds base and batches into the next base. A small commit record
switches readers to it, so a stop before that leaves the old version whole.
Batches lie in a folder of the version they were merged into, so a load merged
after compaction counts, also if it was merged before. One writer at a time.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.operators.performance import latest_loads
from ballast.sources.feeds import write_table
from ballast.sources.paths import path_exists
from ballast.sources.schemas import TABLE_SCHEMAS


class LatestLoadTable:
    """USD return loads merged by ``(benchmark_id, trade_date)``, latest load winning."""

    schema = TABLE_SCHEMAS["benchmark_returns_fx"]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _base(self, version: int) -> str:
        return os.path.join(self.path, f"base_v{version}")

    def _batches(self, version: int) -> str:
        return os.path.join(self.path, f"batches_v{version}")

    def _version(self) -> int:
        """The committed version; 0 before the first compaction."""
        commits = os.path.join(self.path, "commits")
        if not path_exists(self.spark, commits):
            return 0
        return self.spark.read.schema("version int").json(os.path.join(commits, "*")).agg(F.max("version")).first()[0] or 0

    def merge(self, loads: DataFrame) -> None:
        """Merge one load."""
        loads = loads.select(self.schema.fieldNames())
        rows, code = loads.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*loads.columns).cast("decimal(38,0)"))).first()
        write_table(loads, os.path.join(self._batches(self._version()), f"load={rows}_{code or 0}"))

    def read(self) -> DataFrame:
        """The merged table: one row per key."""
        version = self._version()
        parts = [self.spark.read.schema(self.schema).parquet(p)
                 for p in (self._base(version), os.path.join(self._batches(version), "*"))
                 if path_exists(self.spark, p.removesuffix("/*"))]
        if not parts:
            raise FileNotFoundError(f"nothing merged into {self.path} yet")
        return latest_loads(reduce(DataFrame.unionByName, parts))

    def compact(self) -> int:
        """Fold all merged loads into a new base; returns its version."""
        version = self._version() + 1
        write_table(self.read(), self._base(version))
        record = self.spark.range(1).select(F.lit(version).alias("version"))
        record.write.mode("overwrite").json(os.path.join(self.path, "commits", f"v={version}"))
        return version
