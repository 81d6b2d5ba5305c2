"""Benchmark analytics on small hand-built tables, one case per rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ballast.operators import composition as C
from ballast.operators import performance as PF
from ballast.operators import quality as Q
from ballast.operators.joins import interval_join
from ballast.sources.schemas import TABLE_SCHEMAS

D = dt.date


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table])


def master(spark, ids=("B1", "B2")):
    return frame(spark, "benchmark_master", [(i, f"Name {i}", "USD", "NA", "P", None) for i in ids])


def fx_rows(spark, rows):
    ts = dt.datetime(2026, 7, 1)
    return frame(spark, "benchmark_returns_fx", [(d, b, r, None, ts) for d, b, r in rows])


def test_fx_rate_level_multiplication_and_window_ends(spark):
    raw = frame(spark, "benchmark_returns", [
        (D(2025, 6, 30), "B1", 0.01, 1.2, "V1"),
        (D(2026, 6, 30), "B1", 0.01, None, "V1"),
        (D(2026, 7, 1), "B1", 0.02, 1.0, "V1"),
        (D(2026, 6, 1), "B9", 0.03, 1.0, "V1"),
    ])
    out = {r["trade_date"]: r["total_return_usd"]
           for r in PF.fx_normalized_returns(raw, master(spark), "2026-06-30").collect()}
    assert out == {D(2025, 6, 30): pytest.approx(0.012), D(2026, 6, 30): pytest.approx(0.01)}


def test_monthly_return_through_total_loss(spark):
    out = PF.monthly_returns(fx_rows(spark, [(D(2026, 1, 5), "B1", 0.1), (D(2026, 1, 6), "B1", -1.0),
                                             (D(2026, 2, 2), "B1", None)])).collect()
    got = {r["month"]: r["monthly_return"] for r in out}
    assert got == {D(2026, 1, 1): pytest.approx(-1.0), D(2026, 2, 1): None}


def test_drawdown_is_additive_and_starts_at_first_month(spark):
    rows = [(D(2026, 1, 2), "B1", -0.1), (D(2026, 2, 2), "B1", 0.2), (D(2026, 3, 2), "B1", -0.05)]
    dd = PF.monthly_drawdown(fx_rows(spark, rows)).orderBy("month").collect()
    assert [round(r["cum_return"], 10) for r in dd] == [-0.1, 0.1, 0.05]
    assert [round(r["drawdown"], 10) for r in dd] == [0.0, 0.0, -0.05]
    summary = PF.drawdown_summary(fx_rows(spark, rows)).collect()[0]
    assert summary["worst_drawdown"] == pytest.approx(-0.05)
    assert summary["worst_month"] == D(2026, 3, 1)
    assert summary["current_drawdown"] == pytest.approx(-0.05)


def constituents(spark, rows):
    return frame(spark, "benchmark_constituents",
                 [(a, n, b, t, w, s, c, "USD") for a, n, b, t, w, s, c in rows])


def fundamentals(spark, rows):
    return frame(spark, "constituent_fundamentals",
                 [(t, d, pe, 1.0, 0.01, 0.05, "Tech", "US", src) for t, d, pe, src in rows])


def test_newest_snapshot_is_one_date_for_the_table(spark):
    cons = constituents(spark, [
        (D(2026, 4, 1), None, "B1", "AAA", 0.5, "Tech", "US"),
        (D(2026, 1, 1), None, "B2", "BBB", 0.5, "Tech", "US"),
    ])
    out = C.latest_constituents(cons, master(spark)).collect()
    assert [r["benchmark_id"] for r in out] == ["B1"]


def test_weighted_ratios_are_not_renormalised(spark):
    cons = constituents(spark, [
        (D(2026, 4, 1), None, "B1", "AAA", 0.5, "Tech", "US"),
        (D(2026, 4, 1), None, "B1", "BBB", 0.5, "Tech", "US"),
    ])
    fund = fundamentals(spark, [("AAA", D(2026, 3, 31), 20.0, "vendor_a")])
    out = C.weighted_fundamentals(cons, fund, master(spark)).collect()[0]
    assert out["weighted_pe"] == pytest.approx(10.0)


def test_latest_fundamentals_prefers_restated(spark):
    fund = fundamentals(spark, [("AAA", D(2026, 3, 31), 20.0, "vendor_a"),
                                ("AAA", D(2026, 3, 31), 25.0, "restated"),
                                ("AAA", D(2025, 12, 31), 30.0, "vendor_a"),
                                ("aaa", D(2026, 3, 31), 40.0, "vendor_b")])
    out = {r["ticker"]: (r["pe_ratio"], r["source"]) for r in C.latest_fundamentals(fund).collect()}
    assert out == {"AAA": (25.0, "restated"), "aaa": (40.0, "vendor_b")}


def test_attribution_fact_rebalance_day_matches_both_snapshots(spark):
    cons = constituents(spark, [
        (D(2026, 1, 1), D(2026, 4, 1), "B1", "AAA", 0.6, "Tech", "US"),
        (D(2026, 1, 1), D(2026, 4, 1), "B1", "ZZZ", 0.4, "Tech", "US"),
        (D(2026, 4, 1), None, "B1", "AAA", 0.7, "Tech", "US"),
    ])
    fund = fundamentals(spark, [("AAA", D(2026, 3, 31), 20.0, "vendor_a")])
    days = fx_rows(spark, [(D(2026, 4, 1), "B1", 0.01), (D(2026, 4, 2), "B1", 0.02)])
    out = C.attribution_fact(days, cons, fund, master(spark), "2026-06-30").collect()
    on_rebalance = [r for r in out if r["trade_date"] == D(2026, 4, 1)]
    assert sorted((r["ticker"], r["weight"]) for r in on_rebalance) == [
        ("AAA", 0.6), ("AAA", 0.7), ("ZZZ", 0.4)]
    assert all(r["sector"] is None for r in out if r["ticker"] == "ZZZ")
    assert len([r for r in out if r["trade_date"] == D(2026, 4, 2)]) == 1


def test_quality_checks_on_clean_input_and_boundary(spark):
    cons = constituents(spark, [(D(2026, 4, 1), None, "B1", "AAA", 0.5, "Tech", "US")])
    fx = fx_rows(spark, [(D(2026, 6, 1), "B1", 0.3), (D(2026, 6, 2), "B1", None)])
    fund = fundamentals(spark, [("AAA", D(2026, 3, 31), 20.0, "vendor_a")])
    out = {r["check_name"]: r["issue_count"]
           for r in Q.data_quality_checks(cons, fx, fund, "2026-06-30").collect()}
    assert out == {"missing_constituent_weights": 0, "extreme_returns": 0, "stale_fundamentals": 0}


def test_quality_checks_on_empty_input(spark):
    cons = constituents(spark, [])
    fx = fx_rows(spark, [])
    fund = fundamentals(spark, [])
    out = Q.data_quality_checks(cons, fx, fund, "2026-06-30").collect()
    assert len(out) == 3 and all(r["issue_count"] == 0 for r in out)


def test_calendar_gaps_skip_weekends(spark):
    raw = frame(spark, "benchmark_returns", [
        (D(2026, 6, 5), "B1", 0.0, None, "V"), (D(2026, 6, 8), "B1", 0.0, None, "V"),
        (D(2026, 6, 12), "B1", 0.0, None, "V"), (D(2026, 6, 19), "B1", 0.0, None, "V"),
        (D(2026, 6, 19), "B1", 0.1, None, "V2")])
    out = [(r["gap_start"], r["gap_days"]) for r in Q.calendar_gaps(raw, 4).collect()]
    assert out == [(D(2026, 6, 12), 7)]


def test_return_attribution_uses_new_snapshot_on_rebalance_day(spark):
    cons = constituents(spark, [
        (D(2026, 1, 1), D(2026, 4, 1), "B1", "AAA", 0.6, "Tech", "US"),
        (D(2026, 4, 1), None, "B1", "AAA", 0.7, "Tech", "US"),
    ])
    prices = frame(spark, "prices_snapshots", [
        (D(2026, 3, 31), "AAA", 10.0, 1.0, 10.0, 1.0, "PX1"),
        (D(2026, 4, 1), "AAA", 11.0, 1.0, 11.0, 1.0, "PX1"),
    ])
    out = C.return_attribution(cons, prices, "2026-06-30", "sector").collect()
    assert len(out) == 1
    assert out[0]["contribution"] == pytest.approx(0.7 * 0.1)


def test_valuation_trend_uses_fundamentals_known_then(spark):
    cons = constituents(spark, [
        (D(2026, 1, 1), D(2026, 4, 1), "B1", "AAA", 1.0, "Tech", "US"),
        (D(2026, 4, 1), None, "B1", "AAA", 1.0, "Tech", "US"),
    ])
    fund = fundamentals(spark, [("AAA", D(2025, 12, 31), 10.0, "vendor_a"),
                                ("AAA", D(2026, 3, 31), 20.0, "vendor_a")])
    out = {r["as_of_date"]: r["weighted_pe"] for r in C.valuation_trend(cons, fund, master(spark)).collect()}
    assert out == {D(2026, 1, 1): 10.0, D(2026, 4, 1): 20.0}


def test_replicated_intervals_are_not_sent_whole_to_every_task(spark):
    points = spark.range(3).select("id", F.lit(D(2026, 2, 1)).alias("day"))
    intervals = spark.range(2).select("id", F.lit(D(2026, 1, 1)).alias("since"), F.lit(D(2026, 3, 1)).alias("until"))
    joined = interval_join(points, intervals, ["id"], "day", "since", "until", end_inclusive=False)
    assert joined.count() == 2
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_price_vs_sma_needs_n_rows(spark):
    rows = [(D(2026, 1, 1) + dt.timedelta(days=i), "AAA", 1.0, 1.0, float(i + 1), 1.0, "PX")
            for i in range(5)]
    out = PF.price_vs_sma(frame(spark, "prices_snapshots", rows), "2026-06-30", n=3).collect()[0]
    assert out["sma"] == pytest.approx(4.0)
    assert out["price_vs_sma"] == pytest.approx(5.0 / 4.0 - 1)
    short = PF.price_vs_sma(frame(spark, "prices_snapshots", rows), "2026-06-30", n=6).collect()[0]
    assert short["sma"] is None and short["price_vs_sma"] is None


def test_weight_drift_against_targets_and_previous_snapshot(spark):
    cons = constituents(spark, [
        (D(2026, 1, 1), D(2026, 4, 1), "B1", "AAA", 0.6, "Tech", "US"),
        (D(2026, 1, 1), D(2026, 4, 1), "B1", "BBB", 0.4, "Tech", "US"),
        (D(2026, 4, 1), None, "B1", "AAA", 0.7, "Tech", "US"),
        (D(2026, 4, 1), None, "B1", "CCC", None, "Tech", "US"),
    ])
    prev = {r["ticker"]: (r["weight_now"], r["weight_prev"], r["previous_date"])
            for r in C.weight_drift(cons).collect()}
    assert prev == {"AAA": (0.7, 0.6, D(2026, 1, 1)), "BBB": (0.0, 0.4, D(2026, 1, 1)),
                    "CCC": (0.0, 0.0, D(2026, 1, 1))}
    targets = spark.createDataFrame([("B1", "AAA", 0.5), ("B1", "DDD", 0.5)],
                                    "benchmark_id string, ticker string, weight double")
    tgt = {r["ticker"]: r["drift"] for r in C.weight_drift(cons, targets).collect()}
    assert tgt == pytest.approx({"AAA": 0.2, "CCC": 0.0, "DDD": -0.5})


def test_drawdown_never_positive_on_the_tables(spark):
    from ballast.sources.typed_scan import typed_scan
    from tests.support import warehouse

    fx = typed_scan(spark, "benchmark_returns_fx", warehouse("odd"))
    dd = PF.monthly_drawdown(fx)
    assert dd.where("drawdown > 0").count() == 0
    first = dd.groupBy("benchmark_id").agg({"month": "min"}).withColumnRenamed("min(month)", "month")
    assert dd.join(first, ["benchmark_id", "month"]).where("drawdown <> 0").count() == 0


def test_constituent_turnover_counts_adds_removals_and_half_the_weight_change(spark):
    cons = constituents(spark, [
        (D(2026, 1, 1), D(2026, 4, 1), "B1", "AAA", 0.5, "Tech", "US"),
        (D(2026, 1, 1), D(2026, 4, 1), "B1", "BBB", 0.5, "Tech", "US"),
        (D(2026, 4, 1), None, "B1", "AAA", 0.7, "Tech", "US"),
        (D(2026, 4, 1), None, "B1", "CCC", 0.3, "Tech", "US"),
        (D(2026, 4, 1), None, "B1", "DDD", None, "Tech", "US"),
    ])
    out = C.constituent_turnover(cons).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["as_of_date"], r["previous_date"], r["members"], r["added"], r["removed"]) == (
        D(2026, 4, 1), D(2026, 1, 1), 3, 2, 1)
    assert r["turnover"] == pytest.approx(0.5 * (0.2 + 0.5 + 0.3))


def test_price_resend_conflicts(spark):
    prices = frame(spark, "prices_snapshots", [
        (D(2026, 6, 1), "AAA", 10.0, 1.0, 10.0, 1.0, "PX20260601"),
        (D(2026, 6, 1), "AAA", 10.5, 1.0, 10.5, 1.0, "PX20260601-RESEND"),
        (D(2026, 6, 2), "AAA", 11.0, 1.0, 11.0, 1.0, "PX20260601"),
        (D(2026, 6, 2), "AAA", 11.0, 1.0, 11.0, 1.0, "PX20260601-RESEND"),
        (D(2026, 6, 3), "BBB", None, 1.0, 9.0, 1.0, "PX20260601"),
        (D(2026, 6, 3), "BBB", 9.0, 1.0, 9.0, 1.0, "PX20260601-RESEND"),
    ])
    out = {(r["ticker"], r["trade_date"]): r for r in Q.price_resend_conflicts(prices).collect()}
    assert set(out) == {("AAA", D(2026, 6, 1)), ("BBB", D(2026, 6, 3))}
    assert out[("AAA", D(2026, 6, 1))]["kept_batch"] == "PX20260601-RESEND"
    assert (out[("AAA", D(2026, 6, 1))]["min_close"], out[("AAA", D(2026, 6, 1))]["max_close"]) == (10.0, 10.5)
