"""One blueprint per investor: the portfolio analytics under the investor's own plan.

The figures are those of ``portfolio.portfolio_snapshot``; here targets, expected
returns, scenarios and limits are columns of each portfolio's row, not constants.
They are short lists, so all of it is array functions on one row per portfolio.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballast.functions.columns import as_date, null_if_nan
from ballast.operators import portfolio as P


def holdings_on(positions: DataFrame, as_of) -> DataFrame:
    """Accepted positions (``exports.exported_positions``) that apply on a date, as holdings."""
    day = as_date(as_of)
    return positions.where(F.col("accepted") & (F.col("as_of_date") <= day)
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(
        F.col("position").cast("long").alias("holding_id"), "portfolio_id", "symbol", "quantity", "price", "asset_class")


def _entries(entries: Column, key: str, figure: str | None = None) -> Column:
    """A plan's list without incomplete entries; of several with one key the last counts. NULL is an empty list."""
    def complete(x: Column) -> Column:
        return x[key].isNotNull() & (null_if_nan(x[figure]).isNotNull() if figure else F.lit(True))

    kept = F.filter(entries, complete)
    last = F.filter(kept, lambda x, i: ~F.exists(F.slice(kept, i + 2, F.size(kept)), lambda y: y[key] == x[key]))
    return F.coalesce(last, F.slice(entries, 1, 0), F.array())


def _figure(entries: Column, key: str, figure: str, wanted: Column) -> Column:
    """The figure of the entry whose key is ``wanted``, else NULL."""
    return F.try_element_at(F.transform(F.filter(entries, lambda x: x[key] == wanted), lambda x: x[figure]), F.lit(1))


def plans_or_standard(portfolios: DataFrame, plans: DataFrame) -> DataFrame:
    """Join each portfolio's plan; without one the standard parameters of the portfolio analytics apply."""
    shock = lambda c, v: F.struct(F.lit(c).alias("asset_class"), F.lit(float(v)).alias("shock"))
    scenarios = [F.struct(F.lit(s.name).alias("name"), F.lit(s.description).alias("description"),
                          F.array(*[shock(c, v) for c, v in [*s.shocks.items(), ("default", s.default)]]).alias("shocks"))
                 for s in P.STANDARD_SCENARIOS]
    standard = {
        "policy_targets": F.array(*[F.struct(F.lit(c).alias("asset_class"), F.lit(t).alias("target")) for c, t in P.STANDARD_TARGETS]),
        "expected_returns": F.array(*[F.struct(F.lit(c).alias("asset_class"), F.lit(r).alias("annual_return"))
                                       for c, r in P.STANDARD_EXPECTED_RETURNS.items()]),
        "stress_tests": F.array(*scenarios), "rebalance_threshold": F.lit(P.REBALANCE_THRESHOLD),
        "max_single_position": F.lit(P.MAX_SINGLE_POSITION), "monthly_contribution": F.lit(P.MONTHLY_CONTRIBUTION)}
    own = {"policy_targets": _entries(F.col("policy_targets"), "asset_class", "target"),
           "expected_returns": _entries(F.col("expected_returns"), "asset_class", "annual_return"),
           "stress_tests": _entries(F.col("stress_tests"), "name"),
           "rebalance_threshold": F.coalesce(null_if_nan(F.col("rebalance_threshold")), F.lit(0.0)),
           "max_single_position": F.coalesce(null_if_nan(F.col("max_single_position")), F.lit(1.0)),
           "monthly_contribution": F.coalesce(null_if_nan(F.col("monthly_contribution")), F.lit(0.0))}
    joined = portfolios.join(plans.withColumn("_planned", F.lit(True)), "portfolio_id", "left")
    return joined.withColumns({c: F.when(F.col("_planned"), own[c]).otherwise(standard[c]) for c in own}).drop("_planned")


def _planned_rows(holdings: DataFrame, plans: DataFrame, k: int) -> DataFrame:
    """One row per portfolio with its plan, the sums the figures need, and the suggestions that follow from both.

    ``_drifts`` are the planned classes that are off target by the threshold or more, in plan order;
    ``_too_large`` the top positions above the limit, by rank.
    """
    value = F.col("quantity") * F.col("price")
    sums = holdings.groupBy("portfolio_id", "asset_class").agg(F.sum(value).alias("value"), F.sum(value * value).alias("_sq"))
    one = sums.groupBy("portfolio_id").agg(
        F.array_sort(F.collect_list(F.struct("asset_class", "value"))).alias("_sums"), F.sum("value").alias("_total"), F.sum("_sq").alias("_sq"))
    rows = plans_or_standard(one.join(P.top_array(holdings, k), "portfolio_id", "left"), plans)

    zero = F.lit(0.0)
    held = F.transform(F.filter("_sums", lambda x: x["asset_class"].isNotNull()),
                       lambda x: F.struct(x["asset_class"].alias("asset_class"), F.coalesce(x["value"], zero).alias("value")))
    rows = rows.withColumns({
        "_held": held, "_allocated": F.aggregate(held, zero, lambda a, x: a + x["value"]),
        "top_positions": F.transform("_top", lambda x: F.struct(
            x["rank"].alias("rank"), x["symbol"].alias("symbol"), x["asset_class"].alias("asset_class"), x["value"].alias("value"),
            F.try_divide(x["value"], F.col("_total")).alias("weight")))})

    def drift(t: Column) -> Column:
        current = F.when(F.exists("_held", lambda x: x["asset_class"] == t["asset_class"]),
                         F.try_divide(_figure(F.col("_held"), "asset_class", "value", t["asset_class"]), F.col("_allocated"))).otherwise(zero)
        return F.struct(t["asset_class"].alias("asset_class"), t["target"].alias("target"), (current - t["target"]).alias("drift"))

    return rows.withColumns({
        "_drifts": F.filter(F.transform("policy_targets", drift), lambda d: F.abs(d["drift"]) >= F.col("rebalance_threshold")),
        "_too_large": F.filter("top_positions", lambda x: x["weight"] > F.col("max_single_position"))})


def suggestions(holdings: DataFrame, plans: DataFrame, k: int = 5) -> DataFrame:
    """(portfolio_id, kind, subject): classes to ``trim`` or ``add`` and symbols to ``reduce``, each once."""
    def item(kind: Column, subject: Column) -> Column:
        return F.struct(kind.alias("kind"), subject.alias("subject"))

    both = F.concat(F.transform("_drifts", lambda d: item(F.lower(P.direction(d["drift"])), d["asset_class"])),
                    F.transform("_too_large", lambda x: item(F.lit("reduce"), x["symbol"])))
    return _planned_rows(holdings, plans, k).select("portfolio_id", F.inline(F.array_distinct(both)))


def investor_blueprint(holdings: DataFrame, plans: DataFrame, as_of, months: int = 12, k: int = 5) -> DataFrame:
    """One row per portfolio with holdings: the investor's profile and the snapshot under the investor's plan.

    ``holdings`` has holding_id, portfolio_id, symbol, quantity, price and
    asset_class; ``plans`` one row per portfolio. No row depends on other portfolios.
    """
    rows = _planned_rows(holdings, plans, k)
    total, zero = F.coalesce("_total", F.lit(0.0)), F.lit(0.0)
    usable = total != 0

    def over_classes(weight: Callable[[Column], Column]) -> Column:
        """Σ value × weight(class), NULL classes included."""
        return F.aggregate("_sums", zero, lambda a, x: a + F.coalesce(x["value"] * weight(x["asset_class"]), zero))

    rate = F.when(usable, over_classes(lambda c: _figure(F.col("expected_returns"), "asset_class", "annual_return", c)) / total / 12).otherwise(zero)
    rows = rows.withColumn("_rate", rate)

    def stress(s: Column) -> Column:
        shocks = _entries(s["shocks"], "asset_class", "shock")
        pnl = over_classes(lambda c: F.coalesce(_figure(shocks, "asset_class", "shock", c),
                                                _figure(shocks, "asset_class", "shock", F.lit("default")), zero))
        return F.struct(s["name"].alias("name"), F.coalesce(s["description"], F.lit("")).alias("description"), pnl.alias("pnl"),
                        F.when(usable, pnl / total).otherwise(zero).alias("pnl_pct"))

    actions = F.concat(
        F.transform("_drifts", lambda d: P.rebalance_message(d["drift"], F.abs(d["drift"]) * total, d["asset_class"], d["target"])),
        F.transform("_too_large", lambda x: P.concentration_message(x["symbol"], x["weight"], F.col("max_single_position"))),
        F.array(*[F.lit(n) for n in P.STANDARD_NOTES]))
    projection = F.transform(F.sequence(F.lit(1), F.lit(months)), lambda m: F.struct(m.alias("month"), P.projected_value(
        total, F.col("_rate"), F.col("monthly_contribution"), m.cast("double")).alias("projected_value")))
    weights = F.map_from_entries(F.transform("_held", lambda x: F.struct(x["asset_class"], F.try_divide(x["value"], F.col("_allocated")))))
    return rows.select("portfolio_id", as_date(as_of).alias("as_of"), "risk_tolerance", "investment_horizon_years", "objective",
                       total.alias("total_value"), weights.alias("weights"), "top_positions",
                       F.when(usable, F.col("_sq") / total / total).alias("herfindahl_index"),
                       F.transform("stress_tests", stress).alias("stress"), projection.alias("projection"), actions.alias("actions"))
