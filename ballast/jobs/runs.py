"""Published scheduled runs, streams and merges. Each reads a warehouse
folder, writes its outputs under the session's output folder and returns its
summary table.

Each run writes to a folder of its own, which ``ballast.jobs.common.latest_run`` finds. They lie under
``ballast.output.dir`` when that is set on the session, else under ``<spark.checkpoint.dir>/outputs``.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.jobs.common import DEFAULT_AS_OF, new_run, output_root, warehouse_key
from ballast.operators.performance import returns_fx_build as build_usd_rows
from ballast.plans import runs as plans
from ballast.session import checkpoint_root
from ballast.sources.feeds import write_table
from ballast.sources.latest_table import LatestLoadTable
from ballast.sources.paths import path_exists
from ballast.sources.schemas import TABLE_SCHEMAS
from ballast.sources.typed_scan import table_path, typed_scan
from ballast.streaming import monitors as S
from ballast.streaming import silence


def daily_cross_asset_monitoring(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    with new_run(spark, warehouse, "daily_cross_asset_monitoring", as_of) as folder:
        return plans.daily_cross_asset_monitoring(
            spark, typed_scan(spark, "daily_returns", warehouse), typed_scan(spark, "universe", warehouse), as_of, folder, 0.8)


def weekly_factor_review(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The weekly review; a warehouse without USD returns gets an empty drawdown table."""
    if path_exists(spark, table_path(warehouse, "benchmark_returns_fx")):
        returns_fx = typed_scan(spark, "benchmark_returns_fx", warehouse)
    else:
        returns_fx = spark.createDataFrame([], TABLE_SCHEMAS["benchmark_returns_fx"])
    with new_run(spark, warehouse, "weekly_factor_review", as_of) as folder:
        return plans.weekly_factor_review(
            spark, typed_scan(spark, "daily_returns", warehouse), typed_scan(spark, "universe", warehouse), returns_fx, as_of, folder)


def monthly_saa_review(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    with new_run(spark, warehouse, "monthly_saa_review", as_of) as folder:
        return plans.monthly_saa_review(
            spark, typed_scan(spark, "daily_returns", warehouse), typed_scan(spark, "universe", warehouse), as_of, folder)


def benchmark_analytics_library(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    tables = [typed_scan(spark, name, warehouse) for name in (
        "benchmark_master", "benchmark_returns", "benchmark_returns_fx", "benchmark_constituents", "constituent_fundamentals")]
    with new_run(spark, warehouse, "benchmark_analytics_library", as_of) as folder:
        return plans.benchmark_analytics_library(spark, *tables, as_of, folder)


def portfolio_review(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    with new_run(spark, warehouse, "portfolio_review", as_of) as folder:
        return plans.portfolio_review(spark, typed_scan(spark, "holdings", warehouse), as_of, folder)


def returns_fx_build(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fill the stored USD return table anew from the raw returns, every
    row stamped with this run's load time; returns the written table."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    with new_run(spark, warehouse, "returns_fx_build", now.date()) as folder:
        path = os.path.join(folder, "benchmark_returns_fx")
        write_table(build_usd_rows(typed_scan(spark, "benchmark_returns", warehouse), F.lit(now).cast("timestamp")), path)
    return spark.read.parquet(path)


def returns_fx_upsert(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge the USD return load that the warehouse holds now into its merged
    table (latest load wins per benchmark and trade date) and return that.

    The table outlives the run, one per warehouse folder: loads delivered one
    after the other all stay in it, and merging a load again changes nothing.
    """
    table = LatestLoadTable(spark, os.path.join(output_root(spark), "returns_fx_merged", warehouse_key(warehouse)))
    table.merge(typed_scan(spark, "benchmark_returns_fx", warehouse))
    return table.read()


def _table_glob(warehouse: str, table: str) -> str:
    """A glob naming exactly the table's file, since file streams list a pattern or folder."""
    return os.path.join(warehouse, "{" + os.path.basename(table_path(warehouse, table)) + "}")


def _stream_folder(spark: SparkSession, name: str, warehouse: str) -> str:
    """Progress and state of a monitor: one folder per warehouse, so that the next run goes on where this one stops."""
    return os.path.join(checkpoint_root(spark), "streams", name, warehouse_key(warehouse))


def streaming_freshness_monitor(spark: SparkSession, warehouse: str) -> DataFrame:
    """Take in the USD loads that are new since the last run; return the state over all of them."""
    folder = _stream_folder(spark, "freshness", warehouse)
    state = os.path.join(folder, "state")
    loads = S.read_stream(spark, _table_glob(warehouse, "benchmark_returns_fx"), "benchmark_returns_fx")
    S.start_freshness_monitor(loads, state, os.path.join(folder, "checkpoint")).awaitTermination()
    return S.freshness_state(spark, state)


def streaming_coverage_monitor(spark: SparkSession, warehouse: str) -> DataFrame:
    """Take in the monitoring returns that are new since the last run; return the coverage over all of them."""
    folder = _stream_folder(spark, "coverage", warehouse)
    state = os.path.join(folder, "state")
    universe = typed_scan(spark, "universe", warehouse)
    returns = S.read_stream(spark, _table_glob(warehouse, "daily_returns"), "daily_returns")
    S.start_coverage_monitor(returns, universe, state, os.path.join(folder, "checkpoint")).awaitTermination()
    return S.coverage_state(spark, universe, state)


def silence_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Take in the USD loads that are new since the last run; return all alerts for benchmarks that stopped delivering."""
    folder = _stream_folder(spark, "silence", warehouse)
    state = os.path.join(folder, "state")
    loads = S.read_stream(spark, _table_glob(warehouse, "benchmark_returns_fx"), "benchmark_returns_fx")
    silence.start_silence_monitor(loads, typed_scan(spark, "universe", warehouse), state,
                                  os.path.join(folder, "checkpoint")).awaitTermination()
    return silence.silence_alerts(spark, state)
