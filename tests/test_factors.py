"""Class returns as factors, and the value history of exported portfolios, against plain computations."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from ballast.operators import exports as E
from ballast.operators import factors as R
from tests.test_blueprint import HELD

DAYS = [dt.date(2026, 1, 1) + dt.timedelta(i) for i in range(40)]
UNIVERSE = [("equity", "E"), ("rates", "G"), ("commodity", "C"), ("credit", "K")]


@pytest.fixture(scope="module")
def inputs(spark):
    rng = random.Random(3)
    factor = {b: [rng.gauss(0, 0.01) for _ in DAYS] for _, b in UNIVERSE}
    mixed = [0.001 + 0.5 * e - 0.2 * g + rng.gauss(0, 0.001) for e, g in zip(factor["E"], factor["G"], strict=True)]
    rows = [(d, b, r) for b, rs in factor.items() if b != "K" for d, r in zip(DAYS, rs, strict=True)]
    rows += [(d, "MIX", r) for d, r in zip(DAYS, mixed, strict=True)] + [(d, "K", 0.1) for d in DAYS[:9]] + [(DAYS[5], "SHORT", 0.1)]
    daily = spark.createDataFrame(rows, "as_of_date date, benchmark_id string, daily_return double")
    universe = spark.createDataFrame([(c, b, "daily", 2) for c, b in UNIVERSE],
                                     "asset_class string, benchmark_id string, frequency string, max_lag_days int")
    return factor, mixed, daily, universe


def test_factor_attribution_equals_least_squares_and_adds_up(inputs):
    factor, mixed, daily, universe = inputs
    got = {(r.benchmark_id, r.factor): r for r in R.return_attribution_factor(daily, universe, DAYS[-1], 40).collect()}
    assert {b for b, _ in got} == {"E", "G", "C", "MIX"}
    x = np.array([factor["C"], factor["E"], factor["G"], [1.0] * 40]).T
    beta = np.linalg.lstsq(x, np.array(mixed), rcond=None)[0]
    assert [got["MIX", f].beta for f in ("commodity", "equity", "rates")] == pytest.approx(list(beta[:3]), abs=1e-7)
    assert got["MIX", R.UNEXPLAINED].beta is None and got["MIX", R.UNEXPLAINED].contribution == pytest.approx(40 * beta[3], abs=1e-7)
    assert sum(r.contribution for (b, _), r in got.items() if b == "MIX") == pytest.approx(sum(mixed), abs=1e-7)


def test_historical_risk_replays_the_days(spark, inputs):
    factor, _, daily, universe = inputs
    held = [(1, 1, "A", 1.0, 600.0, "equities"), (2, 1, "B", 2.0, 100.0, "bonds"), (3, 1, "C", 1.0, 200.0, None), (4, 2, "D", 1.0, None, "bonds")]
    got = {r.portfolio_id: r for r in R.portfolio_historical_risk(spark.createDataFrame(held, HELD), daily, universe, DAYS[-1], 40).collect()}
    pnl = sorted(600 * e + 200 * g for e, g in zip(factor["E"], factor["G"], strict=True))
    assert (got[1].total_value, got[1].days) == (1000.0, 40)
    assert got[1].volatility == pytest.approx(np.std(pnl, ddof=1) / 1000 * math.sqrt(252))
    assert (got[1].var_95, got[1].worst_pnl) == pytest.approx((-pnl[1], pnl[0]))
    assert tuple(got[2]) == (2, 0.0, 40, None, 0.0, 0.0)
    none = R.portfolio_historical_risk(spark.createDataFrame(held, HELD), daily.where("false"), universe, DAYS[-1]).collect()
    assert {tuple(r)[2:] for r in none} == {(0, None, None, None)}


def test_value_history_splits_changes(spark):
    lists = [[("A", 10.0, 5.0), ("B", 1.0, 50.0), ("CASH", 20.0, 1.0)], [("A", 4.0, 6.0), ("A", 8.0, 6.0), ("CASH", 5.0, 1.0), ("N", 1.0, None)],
             [], [("A", 1.0, 7.0)]]
    rows = [(i, 1, dt.date(2026, 1 + i, 28), dt.datetime(2026, 1 + i, 28), [(*p, "x") for p in held]) for i, held in enumerate(lists)]
    exports = spark.createDataFrame(rows + rows[:1], "export_id long, portfolio_id long, as_of_date date, received_at timestamp, positions "
                                    "array<struct<symbol:string,quantity:double,price:double,asset_class:string>>")
    got = [tuple(r)[2:] for r in E.portfolio_pnl_history(exports).orderBy("as_of_date").collect()]
    assert got == [(None, 120.0, None, None), (dt.date(2026, 1, 28), 77.0, 10.0, -53.0), (dt.date(2026, 2, 28), 0.0, 0.0, -77.0),
                   (dt.date(2026, 3, 28), 7.0, 0.0, 7.0)]
