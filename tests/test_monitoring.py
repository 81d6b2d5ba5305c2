"""Monitoring, risk, model and feed operators on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from ballast.operators import feeds as FD
from ballast.operators import monitoring as MO
from ballast.operators import risk as R
from ballast.sources.schemas import TABLE_SCHEMAS

D = dt.date


def returns(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["daily_returns"])


def universe(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["universe"])


def business_days(start: dt.date, n: int) -> list[dt.date]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def test_coverage_means_ever_seen_and_handles_empty_classes(spark):
    r = returns(spark, [(D(2015, 1, 2), "OLD", 0.01), (D(2026, 6, 30), "NEW", 0.0),
                        (D(2026, 7, 1), "LATE", 0.0), (D(2026, 6, 1), "new", None)])
    u = universe(spark, [("equity", "OLD", "daily", 2), ("equity", "NEW", "daily", 2),
                         ("equity", "NEW", "daily", 2), ("rates", "LATE", "daily", 2),
                         ("volatility", None, "daily", 2)])
    cov = {r["asset_class"]: r for r in MO.universe_coverage(r, u, "2026-06-30").collect()}
    assert (cov["equity"]["expected"], cov["equity"]["actual"]) == (3, 2)
    assert cov["equity"]["coverage"] == pytest.approx(2 / 3)
    assert cov["rates"]["coverage"] == 0.0
    assert cov["volatility"]["coverage"] == 1.0
    stale = {r["benchmark_id"]: r["stale"] for r in MO.recency_check(r, u, "2026-06-30").collect()}
    assert stale == {"OLD": True, "NEW": False, "LATE": True}


def test_alert_wording_and_boundary(spark):
    cov = spark.createDataFrame([("credit", 5, 4, 0.8), ("rates", 4, 3, 0.75)],
                                "asset_class string, expected long, actual long, coverage double")
    alerts = MO.coverage_alerts(cov, "2026-06-30").collect()
    assert [a["asset_class"] for a in alerts] == ["rates"]
    assert alerts[0]["title"] == "Data quality alert: rates coverage 75.0% on 2026-06-30"
    assert alerts[0]["body"] == ("Data coverage for rates fell below the threshold on 2026-06-30.\n\n"
                                 "- Coverage: 75.0%\n\nPlease review data ingestion and vendor feeds.")
    lines = {r["asset_class"]: r["line"] for r in MO.coverage_summary(cov).collect()}
    assert lines["credit"] == "- **Credit**: coverage 80.0% (4 of 5 benchmarks)"


def test_standardize_keeps_schema_when_empty(spark):
    r = returns(spark, [])
    u = universe(spark, [("equity", "X", "daily", 2)])
    out = MO.standardize_returns(MO.universe_returns(r, u, "2026-06-30"))
    assert out.columns == ["asset_class", "as_of_date", "benchmark_id", "return"]
    assert out.count() == 0


def _panel(spark, n_dates, series):
    days = business_days(D(2024, 1, 1), n_dates)
    rows = [(d, b, f(i)) for b, f in series.items() for i, d in enumerate(days) if f(i) is not None or b == "GAP"]
    return returns(spark, rows), days


def test_volatility_gate_and_constant_series(spark):
    rnd = random.Random(7)
    noise = [rnd.gauss(0, 0.01) for _ in range(300)]
    r, days = _panel(spark, 300, {"A": lambda i: noise[i], "K": lambda i: 0.001,
                                  "GAP": lambda i: None if i % 10 == 0 else noise[i]})
    vol = {(x["benchmark_id"], x["as_of_date"]): x for x in R.rolling_volatility(r).collect()}
    last = days[-1]
    expected = math.sqrt(252) * _sd(noise[-252:])
    assert vol[("A", last)]["volatility"] == pytest.approx(expected, rel=1e-9)
    assert vol[("A", days[225])]["volatility"] is None
    assert vol[("A", days[226])]["volatility"] is not None
    assert vol[("K", last)]["volatility"] == 0.0
    z = {(x["benchmark_id"], x["as_of_date"]): x["zscore"] for x in R.return_zscores(r).collect()}
    assert z[("K", last)] is None
    assert z[("A", last)] == pytest.approx((noise[-1] - sum(noise[-253:-1]) / 252) / _sd(noise[-253:-1]),
                                           rel=1e-9)
    corr = {(x["benchmark_a"], x["benchmark_b"]): x for x in R.return_correlation(r, last).collect()}
    assert corr[("A", "K")]["correlation"] is None
    assert corr[("A", "GAP")]["correlation"] == pytest.approx(1.0)
    assert corr[("A", "GAP")]["shared_dates"] == sum(1 for i in range(48, 300) if i % 10 != 0)


def _sd(xs):
    m = sum(xs) / len(xs)
    return math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))


def test_correlation_blocks_give_the_same_pairs(spark):
    rnd = random.Random(3)
    ids = [f"S{i:02d}" for i in range(9)]
    days = business_days(D(2025, 1, 1), 260)
    rows = [(d, b, rnd.gauss(0, 0.01)) for b in ids for d in days if rnd.random() > 0.02]
    r = returns(spark, rows)
    one = {(x["benchmark_a"], x["benchmark_b"]): x["correlation"]
           for x in R.return_correlation(r, days[-1], block_size=100).collect()}
    many = {(x["benchmark_a"], x["benchmark_b"]): x["correlation"]
            for x in R.return_correlation(r, days[-1], block_size=2).collect()}
    assert len(one) == 36 and one.keys() == many.keys()
    for k in one:
        assert (one[k] is None and many[k] is None) or one[k] == pytest.approx(many[k], rel=1e-12)


def test_feed_envelope(spark):
    r = returns(spark, [(D(2026, 6, 30), "E1", 0.01)])
    u = universe(spark, [("equity", "E1", "daily", 2), ("volatility", None, "daily", 2)])
    cov = MO.universe_coverage(r, u, "2026-06-30")
    feeds = {x["name"]: x for x in FD.dashboard_feed(cov).collect()}
    assert set(feeds) == {"cross_asset_heatmap", "risk_factors_summary", "factor_timing_grid",
                          "drawdown_summary", "saa_proposals"}
    weekly = json.loads(feeds["factor_timing_grid"]["payload"])
    assert weekly["meta"] == {"description": ""}
    assert weekly["data"]["diagnostics"] == {
        "equity": {"expected": 1, "actual": 1, "coverage": 1.0},
        "volatility": {"expected": 0, "actual": 0, "coverage": 1.0}}
    assert weekly["data"]["factor_timing"] == {
        "config": {"enabled": True, "horizons": [21, 63, 252], "model_type": "hist_gradient_boosting",
                   "min_obs": 500},
        "signals": {"equity": {"dummy_signal": 0.0, "horizons": [21, 63, 252]}}}
    assert weekly["data"]["saa"] == {"base_saa_id": "GLOBAL_MULTI_ASSET",
                                     "risk_aversion": {"base": 3.0, "low": 2.0, "high": 4.0},
                                     "proposed_tilts": []}
    assert json.loads(feeds["drawdown_summary"]["payload"]) == weekly


def test_feed_sections_switched_off_and_cadence(spark):
    r = returns(spark, [(D(2026, 6, 30), "E1", 0.01)])
    u = universe(spark, [("equity", "E1", "daily", 2)])
    cov = MO.universe_coverage(r, u, "2026-06-30")
    out = FD.dashboard_feed(cov, cadence="weekly",
                           factor_timing=False, saa=False).collect()
    assert [x["name"] for x in out] == ["factor_timing_grid", "drawdown_summary"]
    data = json.loads(out[0]["payload"])["data"]
    assert data["factor_timing"] == {} and data["saa"] == {}
