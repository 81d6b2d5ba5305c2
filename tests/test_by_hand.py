"""Small tables whose results are worked out by hand, one for each analytic that has no simpler law to test."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pytest

from ballast.operators import composition as C
from ballast.operators import performance as PF
from ballast.operators import portfolio as P
from ballast.operators import quality as Q
from ballast.operators import risk as R
from ballast.sources.schemas import TABLE_SCHEMAS

D = dt.date
AS_OF = "2026-06-30"


def table(spark, name, rows):
    """Rows of a declared table, given as dictionaries; other columns are NULL."""
    fields = TABLE_SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLE_SCHEMAS[name])


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


@pytest.fixture
def usd(spark):
    returns = [(D(2026, 1, 15), 0.10), (D(2026, 2, 10), -0.05), (D(2026, 6, 10), 0.02)]
    return table(spark, "benchmark_returns_fx", [{"trade_date": d, "benchmark_id": "A", "total_return_usd": r} for d, r in returns])


def test_trailing_returns_and_overview(spark, usd):
    whole = 1.10 * 0.95 * 1.02 - 1
    (got,) = PF.trailing_returns(usd, AS_OF).collect()
    assert tuple(got) == ("A", *map(pytest.approx, (0.02, 0.02, whole, whole)))
    master = table(spark, "benchmark_master", [{"benchmark_id": "A", "benchmark_name": "Alpha"}])
    (got,) = PF.benchmark_overview(usd, master, AS_OF).collect()
    # monthly returns 0.10, -0.05 and 0.02 add up to 0.10, 0.05 and 0.07, against a peak of 0.10
    assert tuple(got) == ("A", "Alpha", *map(pytest.approx, (0.02, 0.02, whole, whole, -0.03, -0.05)))


def test_heatmap_and_risk_summary(spark):
    returns = [0.01, -0.02, 0.03, 0.00, 0.02, 0.05]
    daily = table(spark, "daily_returns", [{"benchmark_id": "E", "as_of_date": D(2026, 6, i + 1), "daily_return": r} for i, r in enumerate(returns)])
    universe = table(spark, "universe", [{"asset_class": "equity", "benchmark_id": "E"}, {"asset_class": "equity", "benchmark_id": "NEVER"}])
    last = ("equity", "E", D(2026, 6, 6), 0.05)
    assert rows(R.cross_asset_heatmap(daily, universe, AS_OF, lookback=4)) == [
        (*last, pytest.approx(statistics.stdev(returns[2:]) * math.sqrt(252)))]
    before = returns[1:5]
    assert rows(R.risk_factors_summary(daily, universe, AS_OF, lookback=4)) == [
        (*last, pytest.approx((0.05 - statistics.mean(before)) / statistics.stdev(before)))]


def test_newest_members(spark):
    data = [("X", 0.5, "tech", "US"), ("Y", 0.3, "tech", "DE"), ("W", 0.3, "oil", "US"), ("Z", None, None, "US")]
    held = [{"as_of_date": D(2026, 4, 1), "benchmark_id": "A", "ticker": t, "weight": w, "sector": s, "country": c} for t, w, s, c in data]
    held.append({"as_of_date": D(2026, 1, 1), "benchmark_id": "A", "ticker": "OLD", "weight": 1.0})
    members, master = table(spark, "benchmark_constituents", held), table(spark, "benchmark_master", [{"benchmark_id": "A"}])
    assert rows(C.top_constituents(members, master, k=3), "rank", "ticker") == [(1, "X"), (2, "W"), (3, "Y")]
    got = {tuple(r)[1:4]: (pytest.approx(r.weight), r.members) for r in C.sector_country_exposure(members, master).collect()}
    assert got == {("total", None, None): (1.1, 4), ("sector", "tech", None): (0.8, 2), ("sector", "oil", None): (0.3, 1),
                   ("sector", None, None): (0.0, 1), ("country", None, "US"): (0.8, 3), ("country", None, "DE"): (0.3, 1),
                   ("sector_country", "tech", "US"): (0.5, 1), ("sector_country", "tech", "DE"): (0.3, 1),
                   ("sector_country", "oil", "US"): (0.3, 1), ("sector_country", None, "US"): (0.0, 1)}


def test_health_of_the_tables(spark):
    raw = table(spark, "benchmark_returns", [{"trade_date": D(2026, 6, d), "benchmark_id": b} for b, d in (("A", 1), ("A", 26), ("B", 30), ("A", 26))])
    usd = table(spark, "benchmark_returns_fx", [{"trade_date": D(2026, 6, 1), "benchmark_id": "A", "total_return_usd": r}
                                                for r in (0.4, -1.0, 0.01, None)])
    members = table(spark, "benchmark_constituents", [{"benchmark_id": "C", "ticker": "X", "weight": w} for w in (0.5, 0.0, None, -0.1)])
    assert rows(Q.benchmark_freshness(raw)) == [("A", D(2026, 6, 26), 3), ("B", D(2026, 6, 30), 1)]
    assert rows(Q.extreme_returns_detail(usd), "total_return_usd") == [(-1.0,), (0.4,)]
    assert rows(Q.data_health_report(raw, usd, members, AS_OF)) == [
        ("A", D(2026, 6, 26), 3, 4, 2, 0), ("B", D(2026, 6, 30), 1, 0, 0, 0), ("C", None, 0, None, 0, 3)]
    assert rows(Q.primary_key_check({"benchmark_returns": raw}, {"benchmark_returns": ("benchmark_id", "trade_date")})) == [
        ("benchmark_returns", ["A", "2026-06-26"], 2, False)]


def test_portfolio_factor_exposure(spark):
    held = [{"portfolio_id": 1, "quantity": 6.0, "price": 100.0, "beta": 1.5}, {"portfolio_id": 1, "quantity": 4.0, "price": 100.0, "duration": 5.0}]
    assert rows(P.portfolio_factor_exposure(table(spark, "holdings", held))) == [(1, *map(pytest.approx, (0.9, 0.6, 2.0, 0.4)))]
