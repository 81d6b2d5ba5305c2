"""The allocation optimum and the closest partners, against conditions and all pairs computed plainly."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ballast.jobs import monitoring
from ballast.operators.allocation import best_weights, saa_allocation
from ballast.operators.partners import closest, correlation_partners
from tests.support import warehouse


@pytest.mark.parametrize("seed", range(40))
def test_no_allowed_mix_is_better(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 9))
    factors = rng.normal(0, 0.15, (int(rng.integers(1, n + 3)), n))  # with fewer factors than classes, risk is singular
    mean, covariance, aversion = rng.normal(0.04, 0.05, n), factors.T @ factors, float(rng.choice([0.5, 3, 40]))
    weights = best_weights(mean, covariance, aversion)
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 1e-9
    marginal = mean - aversion * covariance @ weights
    in_use = marginal[weights > 1e-9]
    assert np.ptp(in_use) < 1e-6 and marginal.max() <= in_use.max() + 1e-6


def test_allocation_by_hand(spark):
    """Two classes with opposite moves: the mix that cancels them, pulled towards the better one."""
    days = [dt.date(2025, 1, 1) + dt.timedelta(i) for i in range(252)]
    rows = [(d, b, 0.001 * k + s * (0.01 if i % 2 else -0.01)) for i, d in enumerate(days) for b, k, s in (("X", 2, 1), ("Y", 1, -1))]
    returns = spark.createDataFrame(rows, "as_of_date date, benchmark_id string, daily_return double")
    universe = spark.createDataFrame([("up", "X", "daily", 2), ("down", "Y", "daily", 2)],
                                     "asset_class string, benchmark_id string, frequency string, max_lag_days int")
    got = {(r["profile"], r["asset_class"]): r for r in saa_allocation(returns, universe, "2026-01-01").collect()}
    variance = 252 * 0.0001 * 252 / 251
    for profile, aversion in (("low", 2), ("base", 3), ("high", 4)):
        want = min(1.0, 0.5 + 0.252 / (8 * aversion * variance / 2))
        assert got[profile, "up"]["weight"] == pytest.approx(want, abs=1e-6)
        assert got[profile, "up"]["tilt"] == pytest.approx(want - 0.5, abs=1e-6)
    assert saa_allocation(returns.where("false"), universe, "2026-01-01").count() == 0
    assert saa_allocation(returns.where(F.col("as_of_date") < "2025-03-01"), universe, "2026-01-01").count() == 0


def plain_partners(frame, most):
    table = frame.corr(min_periods=2).round(8)
    out = set()
    for kind, name in table.columns:
        others = table[kind, name].drop((kind, name)).dropna()
        best = sorted((-abs(v), *key, v) for key, v in others.items())[:most]
        out |= {(kind, name, i, k, n, v) for i, (_, k, n, v) in enumerate(best, 1)}
    return out


def test_partners_equal_those_of_all_pairs_in_any_blocks(spark):
    rng = np.random.default_rng(4)
    dates = pd.date_range("2025-01-01", periods=252)
    common = rng.normal(0, 0.01, 252)
    series = {("benchmark", f"B{i}"): common * rng.normal() + rng.normal(0, 0.01, 252) for i in range(40)}
    series["benchmark", "copy"] = series["benchmark", "B3"].copy()
    series["benchmark", "still"] = np.full(252, 0.001)
    series["benchmark", "once"] = np.where(np.arange(252) == 5, 0.5, 0.001)
    frame = pd.DataFrame(series, index=dates)
    frame = frame.mask(rng.random(frame.shape) < 0.05)
    frame.loc[dates[5], ("benchmark", "B7")] = np.nan  # "once" doesn't vary on the dates it shares with B7
    frame["benchmark", "short"] = frame["benchmark", "B1"].where(np.arange(252) < 200)
    rows = [(d.date(), k[1], float(v)) for k in frame.columns for d, v in frame[k].dropna().items()]
    returns = spark.createDataFrame(rows, "as_of_date date, benchmark_id string, daily_return double")
    prices = spark.createDataFrame([], "trade_date date, ticker string, vendor_batch_id string, adjusted_close double")
    want = plain_partners(frame.drop(columns=[("benchmark", "short"), ("benchmark", "still")]), 5)
    want = {r for r in want if {r[1], r[4]} != {"once", "B7"}}
    for block_size in (1000, 10):
        got = set(map(tuple, correlation_partners(returns, prices, "2026-01-01", most=5, block_size=block_size).collect()))
        assert got == want


def test_ranking_takes_the_first_of_equal_partners():
    values = np.tile(np.random.default_rng(0).normal(size=(1, 50)), (30, 1))
    rows, others, found = closest(values, np.arange(30), np.arange(30), 3)
    assert others.reshape(30, 3).tolist() == [[j for j in range(5) if j != i][:3] for i in range(30)] and (found == 1).all()


def test_tickers_and_benchmarks_compete(spark):
    got = monitoring.correlation_partners(spark, warehouse("sf0.01")).toPandas()
    assert set(got["kind"]) == set(got["partner_kind"]) == {"benchmark", "ticker"} and got.groupby(["kind", "id"])["rank"].max().eq(10).all()
