"""Published monitoring, risk and model queries over the monitoring returns
(``daily_returns``) and the benchmark ``universe`` of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballast.jobs.common import DEFAULT_AS_OF, new_run
from ballast.operators import allocation as A
from ballast.operators import feeds as FD
from ballast.operators import models as M
from ballast.operators import monitoring as MO
from ballast.operators import partners as PA
from ballast.operators import risk as R
from ballast.operators.performance import drawdown_summary
from ballast.operators.factors import return_attribution_factor as return_attribution
from ballast.sources.feeds import run_path, write_csv_feed, write_feeds, write_table
from ballast.sources.typed_scan import typed_scan


def _inputs(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    return typed_scan(spark, "daily_returns", warehouse), typed_scan(spark, "universe", warehouse)


def universe_returns(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return MO.universe_returns(*_inputs(spark, warehouse), as_of)


def standardize_returns(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return MO.standardize_returns(MO.universe_returns(*_inputs(spark, warehouse), as_of))


def universe_coverage(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return MO.universe_coverage(*_inputs(spark, warehouse), as_of)


def coverage_alerts(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return MO.coverage_alerts(MO.universe_coverage(*_inputs(spark, warehouse), as_of), as_of, 0.8)


def coverage_summary(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return MO.coverage_summary(MO.universe_coverage(*_inputs(spark, warehouse), as_of))


def recency_check(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return MO.recency_check(*_inputs(spark, warehouse), as_of)


def class_daily_returns(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return MO.class_daily_returns(*_inputs(spark, warehouse), as_of)


def rolling_volatility(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.rolling_volatility(typed_scan(spark, "daily_returns", warehouse), 252)


def return_zscores(spark: SparkSession, warehouse: str) -> DataFrame:
    return R.return_zscores(typed_scan(spark, "daily_returns", warehouse), 252)


def return_correlation(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return R.return_correlation(typed_scan(spark, "daily_returns", warehouse), as_of, 252)


def correlation_partners(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hedges and substitutes: the ten closest benchmarks or tickers of each benchmark and ticker."""
    return PA.correlation_partners(typed_scan(spark, "daily_returns", warehouse), typed_scan(spark, "prices_snapshots", warehouse), as_of)


def return_attribution_factor(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What the asset-class returns explain of each benchmark's past year."""
    return return_attribution(*_inputs(spark, warehouse), as_of)


def cross_asset_heatmap(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return R.cross_asset_heatmap(*_inputs(spark, warehouse), as_of)


def risk_factors_summary(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return R.risk_factors_summary(*_inputs(spark, warehouse), as_of)


def factor_timing_signals(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return M.factor_timing_signals(*_inputs(spark, warehouse), as_of, M.HORIZONS)


def factor_timing_grid(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return M.factor_timing_grid(*_inputs(spark, warehouse), as_of, M.HORIZONS)


def factor_timing_forecast(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    from ballast.session import checkpoint_root

    checkpoint_root(spark)
    return M.factor_timing_forecast(typed_scan(spark, "daily_returns", warehouse), as_of,
                                    M.HORIZONS, M.MIN_OBS, seed=42)


def factor_timing_backtest(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Walk-forward test of the forecast models, year by year."""
    return M.factor_timing_backtest(typed_scan(spark, "daily_returns", warehouse), as_of)


def saa_tilts(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return M.saa_tilts(*_inputs(spark, warehouse), as_of)


def saa_allocation(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The best fully invested allocation per risk profile."""
    return A.saa_allocation(*_inputs(spark, warehouse), as_of)


def dashboard_feed(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write one JSON document per feed, and return their table."""
    returns, universe = _inputs(spark, warehouse)
    with new_run(spark, warehouse, "dashboard_feed", as_of) as folder:
        table = run_path(folder, "dashboard_feed", as_of, "documents_table")
        write_table(FD.dashboard_feed(MO.universe_coverage(returns, universe, as_of)), table)
        write_feeds(spark.read.parquet(table), run_path(folder, "dashboard_feed", as_of, "documents"))
    return spark.read.parquet(table)


def dashboard_csv_feeds(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the table behind each dashboard feed as one CSV file; return each file's header and number of records."""
    tables = {
        "cross_asset_heatmap": cross_asset_heatmap(spark, warehouse, as_of),
        "risk_factors_summary": risk_factors_summary(spark, warehouse, as_of),
        "factor_timing_grid": factor_timing_grid(spark, warehouse, as_of),
        "drawdown_summary": drawdown_summary(typed_scan(spark, "benchmark_returns_fx", warehouse)),
        "saa_proposals": saa_tilts(spark, warehouse, as_of),
    }
    with new_run(spark, warehouse, "dashboard_csv_feeds", as_of) as folder:
        written = [write_csv_feed(table, run_path(folder, "dashboard_csv_feeds", as_of, "files"), name) for name, table in tables.items()]
    return spark.createDataFrame(written, "name string, header string, records long")
