"""Investor blueprints: the standard snapshot without a plan, the investor's own figures with one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballast.operators import blueprint as B
from ballast.operators import portfolio as P
from ballast.sources.schemas import TABLE_SCHEMAS
from ballast.sources.typed_scan import typed_scan
from tests.support import _close, _norm, warehouse

HELD = "holding_id long, portfolio_id long, symbol string, quantity double, price double, asset_class string"


def test_without_plans_it_is_the_standard_snapshot(spark):
    holdings = typed_scan(spark, "holdings", warehouse("odd"))
    keep = ["portfolio_id", "total_value", "weights", "top_positions", "herfindahl_index", "stress", "projection", "actions"]
    snapshot = {r.portfolio_id: r for r in P.portfolio_snapshot(holdings, "2026-06-30").select(keep).collect()}
    own = B.investor_blueprint(holdings, spark.createDataFrame([], TABLE_SCHEMAS["investor_plans"]), "2026-06-30").select(keep).collect()
    assert len(own) == len(snapshot) > 100
    wrong = [r.portfolio_id for r in own if not _close(_norm(r.asDict(True)), _norm(snapshot[r.portfolio_id].asDict(True)), 1e-7, 1e-5)]
    assert len(wrong) <= len(own) // 1000  # whole-dollar texts may round either way on an exact half


def test_each_investor_gets_the_own_plan(spark):
    held = [(1, p, "A", 6.0, 100.0, "equities") for p in (1, 2, 3)] + [(2, p, "B", 4.0, 100.0, "bonds") for p in (1, 2, 3)]
    scenario = ("crash", None, [("equities", -0.5), ("equities", -0.2), ("default", 0.1), (None, 9.0), ("bonds", None)])
    plans = [(1, "low", 5, "income", [("equities", 0.5), ("bonds", None), ("bonds", 0.5)], [("equities", 0.12)], [scenario, (None, "x", [])],
              0.05, 0.5, 10.0),
             (2, None, None, None, None, None, None, None, None, None)]
    plans = spark.createDataFrame(plans, TABLE_SCHEMAS["investor_plans"])
    got = {r.portfolio_id: r for r in B.investor_blueprint(spark.createDataFrame(held, HELD), plans, "2026-06-30").collect()}
    own, empty, standard = got[1], got[2], got[3]
    assert (own.risk_tolerance, own.investment_horizon_years, own.objective, own.total_value) == ("low", 5, "income", 1000.0)
    assert list(own.actions)[:3] == ["Trim approximately $100 in equities to move toward 50% target.",
                                     "Add approximately $100 in bonds to move toward 50% target.",
                                     "Reduce A which is 60.0% of the portfolio (above 50% limit)."]
    assert [(s.name, s.description, pytest.approx(s.pnl)) for s in own.stress] == [("crash", "", -80.0)]
    assert own.projection[0].projected_value == pytest.approx(1000 * (1 + 0.6 * 0.12 / 12) + 10)
    assert (list(empty.stress), len(empty.actions), empty.projection[11].projected_value) == ([], 2, 1000.0)
    assert len(standard.stress) == 3 and standard.actions[0].startswith("Trim") is False and len(standard.actions) > 2


def test_holdings_of_a_date(spark):
    rows = spark.createDataFrame([(1, "2026-01-30", "2026-02-27", 1, "A", True), (1, "2026-02-27", None, 1, "B", True),
                                  (1, "2026-02-27", None, 2, None, False)],
                                 "portfolio_id long, as_of_date string, valid_to string, position int, symbol string, accepted boolean")
    rows = rows.withColumns({c: F.to_date(c) for c in ("as_of_date", "valid_to")}).withColumns(
        {"quantity": F.lit(1.0), "price": F.lit(1.0), "asset_class": F.lit("cash")})
    for day, held in (("2026-01-29", []), ("2026-01-30", ["A"]), ("2026-02-26", ["A"]), ("2026-02-27", ["B"]), ("2026-12-31", ["B"])):
        assert [r.symbol for r in B.holdings_on(rows, day).collect()] == held
