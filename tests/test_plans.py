"""Shape of the physical plans: no row-at-a-time Python, no cartesian products,
filters and column pruning at the scan, and no unpartitioned window over a
fact table."""

from __future__ import annotations

import pytest

from ballast.jobs import benchmarks, monitoring, portfolio
from tests.support import warehouse

# Jobs whose plans are checked; the correlation and forecast jobs use
# vectorised pandas and MLlib by design and are left out.
JOBS = {
    "position_weights": portfolio.position_weights,
    "top_positions": portfolio.top_positions,
    "stress_test": portfolio.stress_test,
    "action_plan": portfolio.action_plan,
    "portfolio_snapshot": portfolio.portfolio_snapshot,
    "attribution_fact": benchmarks.attribution_fact,
    "valuation_trend": benchmarks.valuation_trend,
    "return_attribution_sector": benchmarks.return_attribution_sector,
    "monthly_drawdown": benchmarks.monthly_drawdown,
    "trailing_returns": benchmarks.trailing_returns,
    "fx_normalized_returns": benchmarks.fx_normalized_returns,
    "rolling_volatility": monitoring.rolling_volatility,
    "universe_coverage": monitoring.universe_coverage,
    "cross_asset_heatmap": monitoring.cross_asset_heatmap,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = plan_text(JOBS[name](spark, warehouse("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_date_filter_reaches_the_scan(spark):
    plan = plan_text(benchmarks.fx_normalized_returns(spark, warehouse("sf0.001")))
    assert "PushedFilters: [IsNotNull(trade_date), GreaterThanOrEqual(trade_date,2025-06-30)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(portfolio.herfindahl_index(spark, warehouse("sf0.001")))
    assert "ReadSchema: struct<portfolio_id:bigint,quantity:double,price:double,asset_class:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_text(portfolio.top_positions(spark, warehouse("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_windows_over_fact_rows_are_partitioned(spark):
    for job in (benchmarks.monthly_drawdown, monitoring.rolling_volatility, benchmarks.ticker_daily_returns):
        df = job(spark, warehouse("sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Window [" in plan or "Window" in plan
        # the only single-partition exchange allowed is the panel date index
        assert plan.count("SinglePartition") <= 1
