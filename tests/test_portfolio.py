"""Portfolio analytics on small hand-built holdings."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballast.operators import portfolio as P
from ballast.sources.schemas import TABLE_SCHEMAS

SCHEMA = TABLE_SCHEMAS["holdings"]

# A five-position sample portfolio whose results are known (portfolio 1).
SAMPLE = [
    (1, 1, "AAPL", 50.0, 190.0, "equities", "us_mega_cap", 1.1, None),
    (2, 1, "VTI", 40.0, 210.0, "equities", "broad_market", 1.0, None),
    (3, 1, "AGG", 80.0, 100.0, "bonds", "core_bond", None, 5.5),
    (4, 1, "GLD", 10.0, 180.0, "real_assets", "gold", None, None),
    (5, 1, "CASH", 1.0, 5000.0, "cash", "cash", None, None),
]


def holdings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_golden_allocation_and_concentration(spark):
    h = holdings(spark, SAMPLE)
    alloc = by_key(P.asset_allocation(h), "asset_class")
    assert {k: round(v["weight"] * 100, 1) for k, v in alloc.items()} == {
        "bonds": 24.5, "cash": 15.3, "equities": 54.7, "real_assets": 5.5}
    hhi = P.herfindahl_index(h).collect()[0]["herfindahl_index"]
    assert hhi == pytest.approx(0.236652, abs=1e-6)
    top = P.top_positions(h).orderBy("rank").collect()
    assert [r["symbol"] for r in top] == ["AAPL", "VTI", "AGG", "CASH", "GLD"]
    assert [round(r["weight"] * 100, 1) for r in top] == [29.1, 25.7, 24.5, 15.3, 5.5]


def test_golden_stress_and_projection(spark):
    h = holdings(spark, SAMPLE)
    stress = by_key(P.stress_test(h), "name")
    assert round(stress["equity_shock"]["pnl"]) == -2435
    assert round(stress["rate_spike"]["pnl"]) == -1141
    assert round(stress["inflation_surprise"]["pnl"]) == -1052
    assert round(stress["equity_shock"]["pnl_pct"] * 100, 1) == -7.4
    proj = [round(r["projected_value"]) for r in P.growth_projection(h).orderBy("month").collect()]
    assert proj == [33567, 34437, 35310, 36186, 37066, 37948, 38834, 39723, 40615, 41510, 42408, 43310]


def test_golden_action_plan(spark):
    plan = P.action_plan(holdings(spark, SAMPLE)).orderBy("seq").collect()
    assert [r["message"] for r in plan] == [
        "Add approximately $3,355 in equities to move toward 65% target.",
        "Trim approximately $3,365 in cash to move toward 5% target.",
        "Reduce AAPL which is 29.1% of the portfolio (above 25% limit).",
        "Reduce VTI which is 25.7% of the portfolio (above 25% limit).",
        "Prioritize tax-advantaged accounts for bond exposure.",
        "Favor low-cost ETFs unless single-name conviction is high.",
    ]
    assert [r["kind"] for r in plan] == ["rebalance", "rebalance", "concentration", "concentration",
                                         "note", "note"]


def test_snapshot_parts_equal_the_named_queries(spark):
    h = holdings(spark, SAMPLE)
    snap = P.portfolio_snapshot(h, "2026-06-30").collect()[0]
    assert snap["total_value"] == pytest.approx(32700.0)
    assert [p["symbol"] for p in snap["top_positions"]] == ["AAPL", "VTI", "AGG", "CASH", "GLD"]
    assert [s["name"] for s in snap["stress"]] == ["equity_shock", "rate_spike", "inflation_surprise"]
    assert len(snap["projection"]) == 12
    plan = [r["message"] for r in P.action_plan(h).orderBy("seq").collect()]
    assert list(snap["actions"]) == plan
    alloc = {r["asset_class"]: r["weight"] for r in P.asset_allocation(h).collect()}
    assert dict(snap["weights"]) == pytest.approx(alloc)


def test_zero_total_and_repeated_symbols(spark):
    rows = [(1, 7, "AAA", 1.0, 10.0, "equities", None, None, None),
            (2, 7, "AAA", -1.0, 10.0, "equities", None, None, None),
            (3, 8, "BBB", 2.0, 5.0, "bonds", None, None, None),
            (4, 8, "BBB", 2.0, 5.0, "bonds", None, None, None)]
    h = holdings(spark, rows)
    pw = P.position_weights(h).collect()
    assert all(r["weight"] is None for r in pw if r["portfolio_id"] == 7)
    assert sorted(r["weight"] for r in pw if r["portfolio_id"] == 8) == [0.5, 0.5]
    stress = P.stress_test(h).where("portfolio_id = 7").collect()
    assert all(r["pnl_pct"] == 0.0 for r in stress)
    assert P.herfindahl_index(h).where("portfolio_id = 7").collect()[0]["herfindahl_index"] is None


def test_projection_without_expected_returns(spark):
    h = holdings(spark, [(1, 3, "ZZZ", 1.0, 100.0, "other", None, None, None)])
    proj = [r["projected_value"] for r in P.growth_projection(h, contribution=10.0, months=3)
            .orderBy("month").collect()]
    assert proj == [110.0, 120.0, 130.0]


def test_rebalance_threshold_in_doubles(spark):
    # Weights 0.27 and 0.23 against a 0.25 target with a 0.02 threshold.
    rows = [(1, 5, "EQ", 27.0, 1.0, "equities", None, None, None),
            (2, 5, "BD", 23.0, 1.0, "bonds", None, None, None),
            (3, 5, "CS", 50.0, 1.0, "cash", None, None, None)]
    out = P.rebalance_actions(holdings(spark, rows), targets=(("equities", 0.25), ("bonds", 0.25)),
                              threshold=0.02).collect()
    drift_eq = 27.0 / 100.0 - 0.25
    drift_bd = 23.0 / 100.0 - 0.25
    expected = {c for c, d in (("equities", drift_eq), ("bonds", drift_bd)) if abs(d) >= 0.02}
    assert {r["asset_class"] for r in out} == expected


def test_concentration_looks_at_top_five_only(spark):
    rows = [(i, 9, f"S{i}", 1.0, 1.0, "equities", None, None, None) for i in range(1, 7)]
    out = P.concentration_actions(holdings(spark, rows), max_single=0.1).collect()
    assert len(out) == 5


def test_stress_default_shock(spark):
    scen = (P.Scenario("s", "d", {"equities": -0.1}, default=0.5), P.Scenario("t", "d", {"equities": -0.1}))
    h = holdings(spark, [(1, 2, "X", 1.0, 100.0, "bonds", None, None, None)])
    out = by_key(P.stress_test(h, scen), "name")
    assert out["s"]["pnl"] == pytest.approx(50.0)
    assert out["t"]["pnl"] == pytest.approx(0.0)


def test_goal_contribution_reaches_goal(spark):
    h = holdings(spark, SAMPLE)
    row = P.goal_contribution(h, goal=100000.0, months=120).collect()[0]
    g, c = row["monthly_rate"], row["contribution"]
    value = 32700.0
    for _ in range(120):
        value = value * (1 + g) + c
    assert value == pytest.approx(100000.0, rel=1e-9)


position = st.tuples(st.floats(0.01, 1e4), st.floats(0.01, 1e3),
                     st.sampled_from(["equities", "bonds", "cash", "real_assets", "other", None]))


@settings(max_examples=5, deadline=None)
@given(st.lists(position, min_size=1, max_size=12), st.floats(-0.01, 0.02))
def test_weights_sum_to_one_and_projection_matches_recurrence(spark, positions, rate):
    rows = [(i, 1, f"S{i}", q, p, c, None, None, None) for i, (q, p, c) in enumerate(positions)]
    h = holdings(spark, rows)
    weights = [r["weight"] for r in P.position_weights(h).collect()]
    assert sum(weights) == pytest.approx(1.0, rel=1e-9)
    rates = {"equities": rate * 12, "bonds": rate * 6}
    proj = [r["projected_value"] for r in P.growth_projection(h, rates, 100.0, 24).orderBy("month").collect()]
    total = sum(q * p for q, p, _ in positions)
    g = sum(q * p / total * rates.get(c, 0.0) / 12 for q, p, c in positions)
    v = total
    for m, got in enumerate(proj, start=1):
        v = v * (1 + g) + 100.0
        assert got == pytest.approx(v, rel=1e-9)


def test_results_do_not_depend_on_other_portfolios_or_partitioning(spark):
    alone = holdings(spark, SAMPLE)
    other = [(10 + i, 2, f"O{i}", 3.0, 7.0, "bonds", None, None, None) for i in range(20)]
    mixed = holdings(spark, SAMPLE + other).repartition(7)
    a = P.portfolio_snapshot(alone, "2026-06-30").collect()[0].asDict(recursive=True)
    b = P.portfolio_snapshot(mixed, "2026-06-30").where("portfolio_id = 1").collect()[0].asDict(recursive=True)
    assert a.keys() == b.keys()
    for k in a:
        if isinstance(a[k], float):
            assert math.isclose(a[k], b[k], rel_tol=1e-12)
        else:
            assert a[k] == b[k] or k in ("weights",)


def test_percent_text_has_no_grouping_and_rounds_half_even(spark):
    from pyspark.sql import functions as F

    from ballast.functions.columns import amount_text, percent_text

    df = spark.createDataFrame([(433.8636088343015,), (0.0625,), (-12.5,), (0.25,)], "x double")
    got = [r[0] for r in df.select(percent_text(F.col("x"), 1)).collect()]
    assert got == [f"{x:.1%}" for x in (433.8636088343015, 0.0625, -12.5, 0.25)]
    amounts = [r[0] for r in df.select(amount_text(F.col("x") * 10000)).collect()]
    assert amounts == [f"{x * 10000:,.0f}" for x in (433.8636088343015, 0.0625, -12.5, 0.25)]


def test_hot_portfolio_salting_gives_the_same_weights(spark):
    rows = [(i, 1, f"S{i % 7}", float(i % 5 + 1), 10.0, "equities", None, None, None) for i in range(300)]
    rows += [(1000 + i, 2, f"T{i}", 1.0, 3.0, "bonds", None, None, None) for i in range(4)]
    h = holdings(spark, rows)
    plain = sorted(map(tuple, P.position_weights(h, rows_per_task=10**9).collect()))
    salted = P.position_weights(h, rows_per_task=50)
    assert sorted(map(tuple, salted.collect())) == plain
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "_salt" in plan


def test_snapshot_equals_named_queries_on_the_odd_tables(spark):
    from ballast.sources.typed_scan import typed_scan
    from tests.support import _close, _norm, warehouse

    h = typed_scan(spark, "holdings", warehouse("odd"))
    snap = {r["portfolio_id"]: r for r in P.portfolio_snapshot(h, "2026-06-30").collect()}

    def grouped(df, key, order, cols):
        out = {}
        for r in sorted(df.collect(), key=lambda r: (r[key], r[order])):
            out.setdefault(r[key], []).append(tuple(r[c] for c in cols))
        return out

    plan = grouped(P.action_plan(h), "portfolio_id", "seq", ["message"])
    top = grouped(P.top_positions(h), "portfolio_id", "rank", ["rank", "symbol", "asset_class", "value", "weight"])
    proj = grouped(P.growth_projection(h), "portfolio_id", "month", ["month", "projected_value"])
    order = {s.name: i for i, s in enumerate(P.STANDARD_SCENARIOS)}
    stress = {}
    for r in sorted(P.stress_test(h).collect(), key=lambda r: (r["portfolio_id"], order[r["name"]])):
        stress.setdefault(r["portfolio_id"], []).append((r["name"], r["pnl"], r["pnl_pct"]))
    alloc = {}
    for r in P.asset_allocation(h).collect():
        alloc.setdefault(r["portfolio_id"], {})[r["asset_class"]] = r["weight"]
    hhi = {r["portfolio_id"]: r["herfindahl_index"] for r in P.herfindahl_index(h).collect()}
    assert len(snap) == h.select("portfolio_id").distinct().count()

    def same(a, b):
        return _close(_norm(a), _norm(b), 1e-12, 1e-12)

    for pid, row in snap.items():
        assert list(row["actions"]) == [m for (m,) in plan[pid]]
        assert same([tuple(t) for t in row["top_positions"]], top.get(pid, []))
        assert same([(p["month"], p["projected_value"]) for p in row["projection"]], proj[pid])
        assert same([(s["name"], s["pnl"], s["pnl_pct"]) for s in row["stress"]], stress[pid])
        assert same(sorted(dict(row["weights"]).items()), sorted(alloc.get(pid, {}).items()))
        assert same(row["herfindahl_index"], hhi[pid])


def test_duplicate_imports_tell_whole_exports_from_single_repeats(spark):
    rows = [(1, 10, "A", 1.0, 1.0, "cash", None, None, None), (2, 10, "B", 1.0, 1.0, "cash", None, None, None)] * 2
    rows += [(3, 11, "C", 1.0, 1.0, "cash", None, None, None)] * 2
    rows += [(4, 11, "D", 1.0, 1.0, "cash", None, None, None), (5, 12, "E", 1.0, 1.0, "cash", None, None, None)]
    out = {r["portfolio_id"]: r for r in P.duplicate_portfolio_imports(holdings(spark, rows)).collect()}
    assert set(out) == {10, 11}
    assert (out[10]["rows"], out[10]["distinct_holdings"], out[10]["repeated_rows"], out[10]["imported_twice"]) == (4, 2, 2, True)
    assert (out[11]["rows"], out[11]["distinct_holdings"], out[11]["repeated_rows"], out[11]["imported_twice"]) == (3, 2, 1, False)
