"""The scheduled runs: daily cross-asset monitoring, weekly factor review,
monthly allocation review, the benchmark analytics library and the portfolio
review.

Each run reads its inputs once, writes every result under
``<output_dir>/<run>/as_of=<date>/`` (a rerun for the same date replaces it)
and returns its summary table read back from what it wrote, so the returned
DataFrame does not recompute the run and its lineage is cut at the write.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.operators import composition as C
from ballast.operators import feeds as FD
from ballast.operators import models as M
from ballast.operators import monitoring as MO
from ballast.operators import performance as PF
from ballast.operators import portfolio as P
from ballast.operators import quality as Q
from ballast.operators import risk as R
from ballast.sources.feeds import run_path, write_dated, write_feeds, write_table


def _day(as_of) -> str:
    return as_of.isoformat() if isinstance(as_of, dt.date) else str(as_of)


def _coverage(spark: SparkSession, daily_returns: DataFrame, universe: DataFrame, as_of,
              path: str) -> DataFrame:
    write_table(MO.universe_coverage(daily_returns, universe, as_of), path)
    return spark.read.parquet(path)


def daily_cross_asset_monitoring(spark: SparkSession, daily_returns: DataFrame, universe: DataFrame,
                                 as_of, output_dir: str,
                                 threshold: float = MO.COVERAGE_THRESHOLD) -> DataFrame:
    """Coverage per class with an alert flag; also writes alerts, summary
    lines, the heatmap and risk tables and the two daily feed documents."""
    day = _day(as_of)
    out = partial(run_path, output_dir, "daily_cross_asset", day)
    coverage = _coverage(spark, daily_returns, universe, as_of, out("coverage"))
    write_table(MO.coverage_alerts(coverage, as_of, threshold), out("coverage_alerts"))
    write_table(MO.coverage_summary(coverage), out("coverage_summary"))
    stats = R.latest_listing_stats(daily_returns, universe, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(R.heatmap_rows(stats), out("cross_asset_heatmap"))
        write_table(R.risk_summary_rows(stats), out("risk_factors_summary"))
    finally:
        stats.unpersist()
    feeds = FD.dashboard_feed(coverage, FD.FEEDS, cadence="daily")
    write_feeds(feeds, out("feeds"))
    return coverage.withColumn("alert", F.col("coverage") < F.lit(float(threshold)))


def weekly_factor_review(spark: SparkSession, daily_returns: DataFrame, universe: DataFrame,
                         returns_fx: DataFrame, as_of, output_dir: str) -> DataFrame:
    """The two weekly feed documents (identical payloads) and the factor-timing
    grid and drawdown tables behind them; raises no alerts."""
    day = _day(as_of)
    out = partial(run_path, output_dir, "weekly_factor_review", day)
    coverage = _coverage(spark, daily_returns, universe, as_of, out("coverage"))
    write_table(M.factor_timing_grid(daily_returns, universe, as_of), out("factor_timing_grid"))
    write_table(PF.drawdown_summary(returns_fx), out("drawdown_summary"))
    feeds = FD.dashboard_feed(coverage, FD.FEEDS, cadence="weekly")
    write_table(feeds, out("feed_rows"))
    written = spark.read.parquet(out("feed_rows"))
    write_feeds(written, out("feeds"))
    return written.select("name", "description", "payload")


def monthly_saa_review(spark: SparkSession, daily_returns: DataFrame, universe: DataFrame, as_of,
                       output_dir: str) -> DataFrame:
    """The monthly allocation feed document and the tilts table; no alerts."""
    day = _day(as_of)
    out = partial(run_path, output_dir, "monthly_saa_review", day)
    coverage = _coverage(spark, daily_returns, universe, as_of, out("coverage"))
    write_table(M.saa_tilts(daily_returns, universe, as_of), out("saa_tilts"))
    feeds = FD.dashboard_feed(coverage, FD.FEEDS, cadence="monthly")
    write_table(feeds, out("feed_rows"))
    written = spark.read.parquet(out("feed_rows"))
    write_feeds(written, out("feeds"))
    return written.select("name", "description", "payload")


LIBRARY_QUERIES = ("benchmark_freshness", "fx_normalized_returns", "monthly_drawdown",
                   "latest_constituents", "weighted_fundamentals", "attribution_fact",
                   "data_quality_checks")


def benchmark_analytics_library(spark: SparkSession, master: DataFrame, returns: DataFrame,
                                returns_fx: DataFrame, constituents: DataFrame,
                                fundamentals: DataFrame, as_of, output_dir: str) -> DataFrame:
    """The seven warehouse analytics for ``as_of``, each written as its own
    table; returns ``query_name, rows`` counted from the written tables."""
    day = _day(as_of)
    results = {
        "benchmark_freshness": Q.benchmark_freshness(returns),
        "fx_normalized_returns": PF.fx_normalized_returns(returns, master, as_of, 12),
        "monthly_drawdown": PF.monthly_drawdown(returns_fx),
        "latest_constituents": C.latest_constituents(constituents, master),
        "weighted_fundamentals": C.weighted_fundamentals(constituents, fundamentals, master),
        "attribution_fact": C.attribution_fact(returns_fx, constituents, fundamentals, master, as_of, 6),
        "data_quality_checks": Q.data_quality_checks(constituents, returns_fx, fundamentals, as_of),
    }
    counts = []
    for name in LIBRARY_QUERIES:
        path = run_path(output_dir, "benchmark_analytics_library", day, name)
        write_table(results[name], path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("query_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def portfolio_review(spark: SparkSession, holdings: DataFrame, as_of, output_dir: str,
                     params: P.PortfolioParams = P.PortfolioParams()) -> DataFrame:
    """Writes the snapshot (partitioned by ``as_of``, replacing only that
    date) and the stress, projection and action tables; returns per portfolio
    its total, position count, concentration index and number of actions.

    The per-portfolio rows are computed once and kept (memory and disk) for
    the five outputs; a lost block is recomputed from its lineage.
    """
    day = _day(as_of)
    out = partial(run_path, output_dir, "portfolio_review", day)
    rows = P.portfolio_rows(holdings, params).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_dated(P.snapshot_rows(rows, as_of, params), f"{output_dir}/portfolio_snapshot", day)
        write_table(P.stress_rows(rows, params), out("stress_test"))
        write_table(P.projection_rows(rows, params.contribution, params.months), out("growth_projection"))
        write_table(P.action_plan_rows(rows), out("action_plan"))
        write_table(rows.select("portfolio_id", F.col("total_value_or_zero").alias("total_value"),
                                F.col("positions").cast("long").alias("positions"), "herfindahl_index",
                                F.size("actions").cast("long").alias("actions")), out("review"))
    finally:
        rows.unpersist()
    return spark.read.parquet(out("review"))
