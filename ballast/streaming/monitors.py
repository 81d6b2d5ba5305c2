"""Structured Streaming monitors of incoming returns.

Both monitors keep their running state in Spark's state store and fold each
micro-batch into a small state table. The table has two slots: a micro-batch
reads the newest state before it from one and writes the result to the other.
One that is repeated after a failure thus starts from the same state and
replaces its own result, and a restart with the same checkpoint location resumes
from the last committed offsets: every row counts exactly once.
No watermark is set, so no row is ever dropped for lateness; the state is one
entry per benchmark (or per listed benchmark), bounded by the universe.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballast.functions.columns import null_if_nan
from ballast.operators.monitoring import listed_benchmarks
from ballast.sources.feeds import write_table
from ballast.sources.paths import path_exists
from ballast.sources.schemas import TABLE_SCHEMAS

FRESHNESS = "benchmark_id string, latest_date date, rows_loaded long, last_load timestamp"
LISTINGS = "benchmark_id string, asset_class string"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream of a declared table (new files are new rows)."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path)
    doubles = [f.name for f in TABLE_SCHEMAS[table].fields if f.dataType.typeName() == "double"]
    for c in doubles:
        stream = stream.withColumn(c, null_if_nan(F.col(c)))
    return stream


def _slots(spark: SparkSession, state_path: str, schema: str) -> list[tuple[int, int, DataFrame]]:
    """(last micro-batch, slot, rows) of each slot that has been written and isn't empty, oldest first."""
    found = []
    for slot in (0, 1):
        path = os.path.join(state_path, f"slot_{slot}")
        if path_exists(spark, path):
            rows = spark.read.schema(f"{schema}, batch_id long").parquet(path)
            last = rows.agg(F.max("batch_id")).first()[0]
            if last is not None:
                found.append((last, slot, rows.drop("batch_id")))
    return sorted(found, key=lambda s: s[0])


def read_state(spark: SparkSession, state_path: str, schema: str) -> DataFrame:
    """The state after the newest micro-batch; no rows before the first."""
    slots = _slots(spark, state_path, schema)
    return slots[-1][2] if slots else spark.createDataFrame([], schema)


def state_writer(state_path: str, schema: str, fold: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = [s for s in _slots(spark, state_path, schema) if s[0] < batch_id]
        rows, slot = (before[-1][2].unionByName(batch), 1 - before[-1][1]) if before else (batch, 0)
        write_table(fold(rows).withColumn("batch_id", F.lit(batch_id).cast("long")), os.path.join(state_path, f"slot_{slot}"))
    return write


def run_stream(query_df: DataFrame, output_mode: str, writer_of_batches: Callable[[DataFrame, int], None],
         checkpoint_location: str, available_now: bool) -> StreamingQuery:
    writer = (query_df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint_location)
              .foreachBatch(writer_of_batches))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def freshness_updates(loads: DataFrame) -> DataFrame:
    """Running per-benchmark state: newest trade date, rows loaded, last load."""
    return loads.groupBy("benchmark_id").agg(
        F.max("trade_date").alias("latest_date"), F.count(F.lit(1)).alias("rows_loaded"),
        F.max("load_timestamp").alias("last_load"))


def start_freshness_monitor(loads: DataFrame, state_path: str, checkpoint_location: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start tracking freshness of a stream of USD return loads."""
    return run_stream(freshness_updates(loads), "update", state_writer(state_path, FRESHNESS, newest_counts),
                checkpoint_location, available_now)


def newest_counts(rows: DataFrame) -> DataFrame:
    """Per benchmark its newest running state: the counts only grow."""
    newest = F.max(F.struct("rows_loaded", "latest_date", "last_load")).alias("_s")
    return (rows.groupBy("benchmark_id").agg(newest)
            .select("benchmark_id", "_s.latest_date", "_s.rows_loaded", "_s.last_load"))


def freshness_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Current freshness per benchmark."""
    return read_state(spark, state_path, FRESHNESS)


def seen_listings(returns: DataFrame, universe: DataFrame) -> DataFrame:
    """Listed benchmarks as they are first seen in a stream of monitoring
    returns (a stream-static join, then de-duplication in the state store)."""
    return (returns.select("benchmark_id").join(listed_benchmarks(universe), "benchmark_id", "inner")
            .dropDuplicates(["asset_class", "benchmark_id"]))


def start_coverage_monitor(returns: DataFrame, universe: DataFrame, state_path: str,
                           checkpoint_location: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining which listed benchmarks have delivered returns."""
    return run_stream(seen_listings(returns, universe), "append", state_writer(state_path, LISTINGS, DataFrame.distinct),
                checkpoint_location, available_now)


def coverage_state(spark: SparkSession, universe: DataFrame, state_path: str) -> DataFrame:
    """Coverage per class from the listings seen so far."""
    seen = (read_state(spark, state_path, LISTINGS).groupBy("asset_class").agg(F.count(F.lit(1)).alias("actual")))
    expected = universe.groupBy("asset_class").agg(F.count("benchmark_id").alias("expected"))
    e, a = F.col("expected"), F.coalesce(F.col("actual"), F.lit(0).cast("long"))
    return (expected.join(seen, "asset_class", "left")
            .select("asset_class", e.alias("expected"), a.alias("actual"),
                    F.when(e == 0, F.lit(1.0)).otherwise(a / e).alias("coverage")))
