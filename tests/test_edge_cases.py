"""Rows that ordinary tables rarely hold, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ballast.operators import composition as C
from ballast.operators import performance as PF
from ballast.operators import portfolio as P

D = dt.date
HOLDINGS = ("holding_id long, portfolio_id long, symbol string, quantity double, price double, asset_class string, "
            "theme string, beta double, duration double")


def test_weight_drift_of_a_benchmark_with_one_snapshot(spark):
    df = spark.createDataFrame(
        [(D(2026, 1, 1), "A", "X", 0.6), (D(2026, 1, 1), "A", "Y", None), (D(2025, 10, 1), "B", "X", 1.0),
         (D(2026, 1, 1), "B", "Z", 0.9), (D(2025, 7, 1), "B", "OLD", 1.0)],
        "as_of_date date, benchmark_id string, ticker string, weight double")
    got = {(r.benchmark_id, r.ticker): (r.previous_date, r.weight_now, r.weight_prev, r.drift) for r in C.weight_drift(df).collect()}
    assert got == {("A", "X"): (None, 0.6, 0.0, 0.6), ("A", "Y"): (None, 0.0, 0.0, 0.0),
                   ("B", "X"): (D(2025, 10, 1), 0.0, 1.0, -1.0), ("B", "Z"): (D(2025, 10, 1), 0.9, 0.0, 0.9)}


def test_goal_contribution_where_growth_overflows(spark):
    df = spark.createDataFrame([(1, 7, "A", 1.0, 1_000_000.0, "equities", None, None, None),
                                (2, 7, "B", -1.0, 999_999.99, "bonds", None, None, None),
                                (3, 8, "C", 1.0, 1000.0, "equities", None, None, None)], HOLDINGS)
    got = {r.portfolio_id: r.contribution for r in P.goal_contribution(df, 100_000.0, 120).collect()}
    growth = 1.005 ** 120
    assert got[7] == 0.0
    assert math.isclose(got[8], (100_000 - 1000 * growth) * 0.005 / (growth - 1), rel_tol=1e-9)


def test_true_usd_returns(spark):
    df = spark.createDataFrame(
        [(D(2026, 1, 1), "A", 0.01, 1.10, "V1"), (D(2026, 1, 2), "A", 0.02, 1.21, "V1"), (D(2026, 1, 2), "A", 0.10, 1.21, "V2"),
         (D(2026, 1, 5), "A", 0.05, None, "V1"), (D(2026, 1, 6), "A", None, 0.0, "V1"), (D(2026, 1, 7), "A", 0.0, 2.42, "V1")],
        "trade_date date, benchmark_id string, total_return_local double, fx_rate_to_usd double, vendor_batch_id string")
    got = [(r.trade_date.day, r.fx_rate, r.previous_fx_rate, r.true_return_usd and round(r.true_return_usd, 9),
            r.rate_level_return_usd and round(r.rate_level_return_usd, 9)) for r in PF.true_usd_returns(df).orderBy("trade_date").collect()]
    assert got == [(1, 1.10, None, None, 0.011), (2, 1.21, 1.10, 0.21, 0.121), (5, 1.21, 1.21, 0.05, 0.05),
                   (6, 1.21, 1.21, None, None), (7, 2.42, 1.21, 1.0, 0.0)]
