"""Portfolio analytics for every portfolio at once.

Positions are holdings rows as given: repeated symbols and copies are not
merged, negative quantities are kept and ``asset_class`` compares exactly.
``value = quantity × price``.

Plan shape. Almost every portfolio figure is a sum over rows, so the work is
done on ``class_summary``: one aggregation keyed by ``(portfolio_id,
asset_class)`` that Spark combines map-side before the shuffle. A portfolio
with millions of lots (the omnibus account) therefore never reaches one task
as raw rows. Weights follow algebraically: with ``T`` the portfolio total,
``Σ wᵢ² = Σ vᵢ² / T²`` and ``Σ wᵢ rᵢ = Σ vᵢ rᵢ / T``. Only ``position_weights``
and ``top_positions`` need row-level output: ``position_weights`` salts the
join of very large portfolios with their totals, and ``top_positions`` is a
rank filter that Spark turns into a per-partition top-k before the shuffle.

Scenario, target and expected-return parameters are small Python structures
turned into ``CASE`` expressions and literal arrays, so they add no join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballast.functions.columns import amount_text, percent_text


@dataclass(frozen=True)
class Scenario:
    """A stress scenario: a shock per asset class, else ``default``."""
    name: str
    description: str
    shocks: dict[str, float]
    default: float = 0.0


# The standard portfolio parameters of the app: stress scenarios (shocks for equities,
# bonds, real_assets, cash), policy targets, annual expected returns, the
# rebalance threshold, the single-position limit, the monthly contribution and
# the two standing notes of the action plan.
STANDARD_SCENARIOS = (
    Scenario("equity_shock", "Equities down 15%, bonds up 2%, gold up 5%",
             {"equities": -0.15, "bonds": 0.02, "real_assets": 0.05, "cash": 0.0}),
    Scenario("rate_spike", "Rates +150 bps, bonds fall, equities wobble",
             {"equities": -0.03, "bonds": -0.08, "real_assets": 0.02, "cash": 0.0}),
    Scenario("inflation_surprise", "Inflation surprise boosts commodities and hurts bonds",
             {"equities": -0.04, "bonds": -0.06, "real_assets": 0.08, "cash": 0.0}),
)
STANDARD_TARGETS = (("equities", 0.65), ("bonds", 0.25), ("real_assets", 0.05), ("cash", 0.05))
STANDARD_EXPECTED_RETURNS = {"equities": 0.06, "bonds": 0.025, "real_assets": 0.03, "cash": 0.015}
REBALANCE_THRESHOLD = 0.02
MAX_SINGLE_POSITION = 0.25
MONTHLY_CONTRIBUTION = 750.0
STANDARD_NOTES = (
    "Prioritize tax-advantaged accounts for bond exposure.",
    "Favor low-cost ETFs unless single-name conviction is high.",
)


@dataclass(frozen=True)
class PortfolioParams:
    """Everything the portfolio run needs besides the holdings."""
    scenarios: tuple[Scenario, ...] = STANDARD_SCENARIOS
    targets: tuple[tuple[str, float], ...] = STANDARD_TARGETS
    expected_returns: dict[str, float] = field(default_factory=lambda: dict(STANDARD_EXPECTED_RETURNS))
    threshold: float = REBALANCE_THRESHOLD
    max_single: float = MAX_SINGLE_POSITION
    contribution: float = MONTHLY_CONTRIBUTION
    months: int = 12
    k: int = 5
    notes: tuple[str, ...] = STANDARD_NOTES


def _class_lookup(mapping: dict[str, float], default: float = 0.0, col: str = "asset_class") -> Column:
    """CASE expression mapping an asset class to a number, ``default`` otherwise."""
    expr = None
    for key, val in mapping.items():
        cond = F.col(col) == F.lit(key)
        expr = F.when(cond, F.lit(float(val))) if expr is None else expr.when(cond, F.lit(float(val)))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))


def _with_value(holdings: DataFrame) -> DataFrame:
    return holdings.withColumn("value", F.col("quantity") * F.col("price"))


#: Most lots of one portfolio that meet in one task of the position-weight join, on average.
PORTFOLIO_ROWS_PER_TASK = 1_000_000


def position_weights(holdings: DataFrame, rows_per_task: int = PORTFOLIO_ROWS_PER_TASK) -> DataFrame:
    """Each holdings row with ``value``, its portfolio's ``total_value`` and ``weight``.

    ``total_value`` is NULL when no row of the portfolio has a value; ``weight``
    is NULL when the value is NULL or the total is NULL or 0.

    The totals are a map-side combined aggregate joined back on
    ``portfolio_id``. An omnibus account can hold a third of all lots and would
    put them into one join task, so a portfolio's rows are spread over one salt
    per ``rows_per_task`` of them, by a hash of ``holding_id``, and its total is
    repeated for each. Most portfolios have one salt. Those with more are found
    in the same aggregate and broadcast: there are at most
    ``rows / rows_per_task`` of them.
    """
    valued = _with_value(holdings)
    totals = valued.groupBy("portfolio_id").agg(F.sum("value").alias("total_value"),
                                               F.count(F.lit(1)).alias("_rows"))
    salts = F.ceil(F.col("_rows") / int(rows_per_task)).cast("int")
    hot = totals.where(salts > 1).select("portfolio_id", salts.alias("_salts"))
    salt = F.coalesce(F.pmod(F.xxhash64("holding_id"), F.col("_salts")), F.lit(0))
    rows = valued.join(F.broadcast(hot), "portfolio_id", "left").withColumn("_salt", salt.cast("int"))
    spread = F.sequence(F.lit(0), salts - 1)
    keyed_totals = totals.select("portfolio_id", "total_value", F.explode(spread).alias("_salt"))
    cols = holdings.columns
    return (rows.join(keyed_totals, ["portfolio_id", "_salt"], "left")
            .select(*cols, "value", "total_value",
                    F.try_divide(F.col("value"), F.col("total_value")).alias("weight")))


def duplicate_portfolio_imports(holdings: DataFrame) -> DataFrame:
    """Portfolios holding a ``holding_id`` on more than one row: row and
    distinct-lot counts, the repeated rows, and whether every lot came exactly
    twice (the whole export imported twice). Both aggregations combine
    map-side, so a very large portfolio is never gathered as rows."""
    lots = holdings.groupBy("portfolio_id", "holding_id").agg(F.count(F.lit(1)).alias("_copies"))
    per = lots.groupBy("portfolio_id").agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_holdings"),
        F.min("_copies").alias("_lo"), F.max("_copies").alias("_hi"))
    return (per.where(F.col("rows") > F.col("distinct_holdings"))
            .select("portfolio_id", "rows", "distinct_holdings",
                    (F.col("rows") - F.col("distinct_holdings")).alias("repeated_rows"),
                    ((F.col("_lo") == 2) & (F.col("_hi") == 2)).alias("imported_twice")))


def class_summary(holdings: DataFrame, expected_returns: dict[str, float] | None = None) -> DataFrame:
    """Per ``(portfolio_id, asset_class)``: the sums every portfolio figure needs.

    A NULL asset class is a group of its own here; allocation leaves it out.
    """
    valued = _with_value(holdings)
    v = F.col("value")
    rate = _class_lookup(expected_returns if expected_returns is not None else STANDARD_EXPECTED_RETURNS)
    beta_ok = v.isNotNull() & F.col("beta").isNotNull()
    dur_ok = v.isNotNull() & F.col("duration").isNotNull()
    return valued.groupBy("portfolio_id", "asset_class").agg(
        F.sum(v).alias("value_sum"),
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("valued_rows"),
        F.sum(v * v).alias("value_sq"),
        F.sum(v * rate).alias("value_x_return"),
        F.sum(F.when(beta_ok, v * F.col("beta"))).alias("beta_value"),
        F.sum(F.when(beta_ok, v)).alias("beta_base"),
        F.count(F.when(beta_ok, 1)).alias("beta_rows"),
        F.sum(F.when(dur_ok, v * F.col("duration"))).alias("duration_value"),
        F.sum(F.when(dur_ok, v)).alias("duration_base"),
        F.count(F.when(dur_ok, 1)).alias("duration_rows"),
    )


def _stress_pnl(scenario: Scenario) -> Column:
    return F.sum(F.col("value_sum") * _class_lookup(scenario.shocks, scenario.default))


def portfolio_summary(classes: DataFrame, params: PortfolioParams = PortfolioParams()) -> DataFrame:
    """One row per portfolio rolled up from ``class_summary``.

    ``total_value`` is NULL without any valued row; ``total_value_or_zero`` is
    the same with 0. ``classes`` holds ``(asset_class, value, rows)`` of the
    non-NULL classes, for allocation and rebalancing.
    """
    has_class = F.col("asset_class").isNotNull()
    class_value = F.coalesce(F.col("value_sum"), F.lit(0.0))
    aggs = [
        F.sum("value_sum").alias("total_value"),
        F.sum("rows").alias("positions"),
        F.sum("value_sq").alias("value_sq"),
        F.sum("value_x_return").alias("value_x_return"),
        F.sum("beta_value").alias("beta_value"),
        F.sum("beta_base").alias("beta_base"),
        F.sum("beta_rows").alias("beta_rows"),
        F.sum("duration_value").alias("duration_value"),
        F.sum("duration_base").alias("duration_base"),
        F.sum("duration_rows").alias("duration_rows"),
        F.coalesce(F.sum(F.when(has_class, class_value)), F.lit(0.0)).alias("allocated_value"),
        F.collect_list(F.when(has_class, F.struct(
            F.col("asset_class"), class_value.alias("value"), F.col("rows")))).alias("classes"),
    ]
    aggs += [_stress_pnl(s).alias(f"_pnl_{i}") for i, s in enumerate(params.scenarios)]
    aggs += [F.sum(F.when(F.col("asset_class") == F.lit(c), class_value)).alias(f"_target_value_{i}")
             for i, (c, _) in enumerate(params.targets)]
    out = classes.groupBy("portfolio_id").agg(*aggs)
    total = F.col("total_value")
    usable = total.isNotNull() & (total != 0)
    return (out
            .withColumn("total_value_or_zero", F.coalesce(total, F.lit(0.0)))
            .withColumn("herfindahl_index",
                        F.when(usable, F.col("value_sq") / total / total))
            .withColumn("monthly_rate",
                        F.when(usable, F.col("value_x_return") / total / F.lit(12.0))
                        .otherwise(F.lit(0.0))))


def herfindahl_index(holdings: DataFrame) -> DataFrame:
    """Sum of squared position weights per portfolio; NULL when no row has a weight."""
    return (portfolio_summary(class_summary(holdings))
            .select("portfolio_id", "herfindahl_index"))


def asset_allocation(holdings: DataFrame) -> DataFrame:
    """Value and share of each non-NULL asset class in each portfolio.

    ``value`` is 0 for a class whose rows have no value; ``weight`` is NULL when
    the allocated total is 0. The window runs over the aggregated rows, a handful
    per portfolio.
    """
    alloc = (class_summary(holdings)
             .where(F.col("asset_class").isNotNull())
             .select("portfolio_id", "asset_class",
                     F.coalesce(F.col("value_sum"), F.lit(0.0)).alias("value")))
    per_portfolio = Window.partitionBy("portfolio_id")
    return alloc.withColumn("weight", F.try_divide(F.col("value"),
                                                   F.sum("value").over(per_portfolio)))


def top_positions(holdings: DataFrame, k: int = 5, totals: DataFrame | None = None) -> DataFrame:
    """The ``k`` largest positions per portfolio by value (NULLs last).

    Ties break by symbol, then holding_id. The rank filter becomes a
    per-partition top-k ahead of the shuffle, so at most ``k`` rows per
    portfolio and map task move. ``totals`` (``portfolio_id, total_value``)
    may be passed when already computed, e.g. from ``portfolio_summary``.
    """
    valued = _with_value(holdings)
    order = Window.partitionBy("portfolio_id").orderBy(
        F.col("value").desc_nulls_last(), F.col("symbol").asc_nulls_last(),
        F.col("holding_id").asc_nulls_last())
    ranked = (valued.withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= k))
    if totals is None:
        totals = valued.groupBy("portfolio_id").agg(F.sum("value").alias("total_value"))
    return (ranked.join(totals.select("portfolio_id", "total_value"), "portfolio_id", "left")
            .select("portfolio_id", F.col("rank").cast("int").alias("rank"), "symbol",
                    "asset_class", "value",
                    F.try_divide(F.col("value"), F.col("total_value")).alias("weight")))


def _stress_rows(params: PortfolioParams) -> Column:
    total = F.col("total_value_or_zero")
    rows = []
    for i, s in enumerate(params.scenarios):
        pnl = F.coalesce(F.col(f"_pnl_{i}"), F.lit(0.0))
        rows.append(F.struct(
            F.lit(s.name).alias("name"), F.lit(s.description).alias("description"),
            pnl.alias("pnl"),
            F.when(total == 0, F.lit(0.0)).otherwise(pnl / total).alias("pnl_pct")))
    return F.array(*rows)


def stress_test(holdings: DataFrame, scenarios: tuple[Scenario, ...] = STANDARD_SCENARIOS) -> DataFrame:
    """P&L of each portfolio under each scenario: ``Σ value × shock``.

    A class without a shock takes the scenario's default (0 for the standard
    scenarios), NULL classes included. ``pnl_pct`` is 0 when the total is 0.
    """
    params = PortfolioParams(scenarios=tuple(scenarios))
    return stress_rows(portfolio_summary(class_summary(holdings), params), params)


def stress_rows(summary: DataFrame, params: PortfolioParams) -> DataFrame:
    """``stress_test`` rows from a ``portfolio_summary`` built with ``params``."""
    return (summary.select("portfolio_id", F.inline(_stress_rows(params)))
            .select("portfolio_id", "name", "description", "pnl", "pnl_pct"))


def _growth_factor_minus_one(g: Column, m: Column) -> Column:
    """(1 + g)^m − 1, accurate for small g."""
    return F.when(g > -1, F.expm1(m * F.log1p(g))).otherwise(F.pow(F.lit(1.0) + g, m) - 1)


def projected_value(v0: Column, g: Column, c: Column, m: Column) -> Column:
    """Closed form of ``V_m = V_(m-1)(1 + g) + c`` from ``V_0``."""
    grown = _growth_factor_minus_one(g, m)
    return F.when(g == 0, v0 + c * m).otherwise(v0 * (grown + 1) + c * grown / g)


def growth_projection(holdings: DataFrame, expected_returns: dict[str, float] | None = None,
                      contribution: float = MONTHLY_CONTRIBUTION, months: int = 12) -> DataFrame:
    """Projected value per portfolio and month ``1..months``.

    The monthly rate is ``g = Σ weight × annual_return / 12`` (0 for an unknown
    class), weights fixed; the contribution is added after growth each month.
    """
    params = PortfolioParams(expected_returns=dict(
        STANDARD_EXPECTED_RETURNS if expected_returns is None else expected_returns))
    summary = portfolio_summary(class_summary(holdings, params.expected_returns), params)
    return projection_rows(summary, contribution, months)


def projection_rows(summary: DataFrame, contribution: float, months: int) -> DataFrame:
    """``growth_projection`` rows from a ``portfolio_summary``."""
    if months < 1:
        return summary.select("portfolio_id", F.lit(0).alias("month"),
                              F.lit(0.0).alias("projected_value")).where(F.lit(False))
    month = F.explode(F.sequence(F.lit(1), F.lit(int(months)))).alias("month")
    return (summary.select("portfolio_id", "total_value_or_zero", "monthly_rate", month)
            .select("portfolio_id", F.col("month").cast("int").alias("month"),
                    projected_value(F.col("total_value_or_zero"), F.col("monthly_rate"),
                                    F.lit(float(contribution)), F.col("month").cast("double"))
                    .alias("projected_value")))


def direction(drift: Column) -> Column:
    """What to do about a class's drift from its target."""
    return F.when(drift > 0, F.lit("Trim")).otherwise(F.lit("Add"))


def rebalance_message(drift: Column, amount: Column, asset_class: Column, target: Column) -> Column:
    """Advice on a class whose weight has drifted from its target."""
    return F.concat(direction(drift), F.lit(" approximately $"), amount_text(amount), F.lit(" in "), asset_class,
                    F.lit(" to move toward "), percent_text(target, 0), F.lit(" target."))


def _rebalance_rows(targets: tuple[tuple[str, float], ...], threshold: float) -> Column:
    """Array of rebalance actions from a ``portfolio_summary`` row built with
    the same ``targets`` (its ``_target_value_<i>`` is NULL when not held)."""
    rows = []
    total = F.col("total_value_or_zero")
    for i, (asset_class, target) in enumerate(targets):
        held_value = F.col(f"_target_value_{i}")
        current = F.when(held_value.isNull(), F.lit(0.0)).otherwise(
            F.try_divide(held_value, F.col("allocated_value")))
        drift = current - F.lit(float(target))
        amount = F.abs(drift) * total
        message = rebalance_message(drift, amount, F.lit(asset_class), F.lit(float(target)))
        rows.append(F.when(current.isNotNull() & (F.abs(drift) >= F.lit(float(threshold))),
                           F.struct(F.lit(i + 1).alias("ordinal"),
                                    F.lit(asset_class).alias("asset_class"),
                                    drift.alias("drift"), direction(drift).alias("direction"),
                                    amount.alias("amount"), message.alias("message"))))
    return F.filter(F.array(*rows), lambda x: x.isNotNull())


def rebalance_actions(holdings: DataFrame, targets: tuple[tuple[str, float], ...] = STANDARD_TARGETS,
                      threshold: float = REBALANCE_THRESHOLD) -> DataFrame:
    """Trim or Add where a target class's weight drifts by at least ``threshold``.

    The current weight is the allocation weight, 0 when the class is not held;
    a held class with a NULL weight gets no row. ``amount = |drift| × total``.
    """
    summary = portfolio_summary(class_summary(holdings), PortfolioParams(targets=tuple(targets)))
    return (summary.select("portfolio_id", F.inline(_rebalance_rows(tuple(targets), threshold)))
            .select("portfolio_id", "ordinal", "asset_class", "drift", "direction", "amount",
                    "message"))


def concentration_message(symbol: Column, weight: Column, max_single: Column) -> Column:
    """Advice on a position above the limit ``max_single``."""
    return F.concat(F.lit("Reduce "), symbol, F.lit(" which is "), percent_text(weight, 1),
                    F.lit(" of the portfolio (above "), percent_text(max_single, 0),
                    F.lit(" limit)."))


def concentration_actions(holdings: DataFrame, max_single: float = MAX_SINGLE_POSITION,
                          k: int = 5) -> DataFrame:
    """Top-``k`` positions whose weight is strictly above ``max_single``."""
    top = top_positions(holdings, k)
    return (top.where(F.col("weight") > F.lit(float(max_single)))
            .select("portfolio_id", "rank", "symbol", "weight",
                    concentration_message(F.col("symbol"), F.col("weight"), F.lit(float(max_single)))
                    .alias("message")))


def action_plan(holdings: DataFrame, params: PortfolioParams = PortfolioParams()) -> DataFrame:
    """Rebalance actions by target order, then concentration actions by rank,
    then the standing notes; ``seq`` numbers them from 1 per portfolio."""
    return action_plan_rows(portfolio_rows(holdings, params))


def top_array(holdings: DataFrame, k: int) -> DataFrame:
    """Per portfolio, its top-``k`` positions (rank order) without weights."""
    valued = _with_value(holdings)
    order = Window.partitionBy("portfolio_id").orderBy(
        F.col("value").desc_nulls_last(), F.col("symbol").asc_nulls_last(),
        F.col("holding_id").asc_nulls_last())
    ranked = (valued.withColumn("rank", F.row_number().over(order).cast("int"))
              .where(F.col("rank") <= k))
    return ranked.groupBy("portfolio_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", "symbol", "asset_class", "value"))).alias("_top"))


def portfolio_rows(holdings: DataFrame, params: PortfolioParams = PortfolioParams()) -> DataFrame:
    """``portfolio_summary`` plus, per portfolio, ``top_positions`` (with
    weights) and ``actions`` (kind and message, in plan order).

    Two scans of the holdings (the class aggregate and the top-k) meet in one
    join on ``portfolio_id``; the plan is assembled with array functions on
    the joined row, so no union or window over the plan rows is needed.
    """
    summary = portfolio_summary(class_summary(holdings, params.expected_returns), params)
    joined = summary.join(top_array(holdings, params.k), "portfolio_id", "left")
    top_type = "array<struct<rank:int,symbol:string,asset_class:string,value:double,weight:double>>"
    top = F.coalesce(F.transform(F.col("_top"), lambda x: F.struct(
        x["rank"].alias("rank"), x["symbol"].alias("symbol"), x["asset_class"].alias("asset_class"),
        x["value"].alias("value"),
        F.try_divide(x["value"], F.col("total_value")).alias("weight"))), F.array().cast(top_type))
    rebalance = F.transform(_rebalance_rows(params.targets, params.threshold), lambda x: F.struct(
        F.lit("rebalance").alias("kind"), x["message"].alias("message")))
    concentration = F.transform(
        F.filter(F.col("top_positions"), lambda x: x["weight"] > F.lit(float(params.max_single))),
        lambda x: F.struct(F.lit("concentration").alias("kind"),
                           concentration_message(x["symbol"], x["weight"], F.lit(float(params.max_single)))
                           .alias("message")))
    notes = F.array(*[F.struct(F.lit("note").alias("kind"), F.lit(n).alias("message"))
                      for n in params.notes]).cast("array<struct<kind:string,message:string>>")
    return (joined.withColumn("top_positions", top).drop("_top")
            .withColumn("actions", F.concat(rebalance, concentration, notes)))


def action_plan_rows(rows: DataFrame) -> DataFrame:
    """``action_plan`` rows from ``portfolio_rows``."""
    return (rows.select("portfolio_id", F.posexplode("actions").alias("_pos", "_a"))
            .select("portfolio_id", (F.col("_pos") + 1).cast("int").alias("seq"),
                    F.col("_a.kind").alias("kind"), F.col("_a.message").alias("message")))


def portfolio_factor_exposure(holdings: DataFrame) -> DataFrame:
    """Σ weight × beta and Σ weight × duration, with the weight carrying each.

    Each pair is NULL when no row has both a weight and the figure.
    """
    s = portfolio_summary(class_summary(holdings))
    total = F.col("total_value")
    usable = total.isNotNull() & (total != 0)

    def part(num: str, rows: str) -> Column:
        return F.when(usable & (F.col(rows) > 0), F.col(num) / total)

    return s.select("portfolio_id",
                    part("beta_value", "beta_rows").alias("beta_exposure"),
                    part("beta_base", "beta_rows").alias("beta_weight"),
                    part("duration_value", "duration_rows").alias("duration_exposure"),
                    part("duration_base", "duration_rows").alias("duration_weight"))


def goal_contribution(holdings: DataFrame, goal: float = 100000.0, months: int = 120,
                      expected_returns: dict[str, float] | None = None) -> DataFrame:
    """Monthly contribution that makes the projection reach ``goal`` after
    ``months``, floored at 0: ``g·(goal − V₀) / (F − 1) − V₀·g`` with
    ``F = (1+g)^months``, or ``(goal − V₀) / months`` when ``F = 1``. This form
    stays finite where ``F`` overflows."""
    params = PortfolioParams(expected_returns=dict(
        STANDARD_EXPECTED_RETURNS if expected_returns is None else expected_returns))
    s = portfolio_summary(class_summary(holdings, params.expected_returns), params)
    g, v0, n = F.col("monthly_rate"), F.col("total_value_or_zero"), F.lit(float(months))
    grown = _growth_factor_minus_one(g, n)
    missing = F.lit(float(goal)) - v0
    raw = F.when((g == 0) | (grown == 0), missing / n).otherwise(g * missing / grown - v0 * g)
    return s.select("portfolio_id", g.alias("monthly_rate"), F.lit(float(goal)).alias("goal"),
                    F.lit(int(months)).alias("months"),
                    F.greatest(raw, F.lit(0.0)).alias("contribution"))


def portfolio_snapshot(holdings: DataFrame, as_of, params: PortfolioParams = PortfolioParams()) -> DataFrame:
    """One nested row per portfolio: total, class weights, top positions,
    concentration index, stress results, projection and action messages.

    Built from ``portfolio_rows``; the arrays hold at most a few entries per
    portfolio (classes, ``k`` positions, scenarios, months, actions), so
    nothing unbounded is collected.
    """
    return snapshot_rows(portfolio_rows(holdings, params), as_of, params)


def snapshot_rows(rows: DataFrame, as_of, params: PortfolioParams) -> DataFrame:
    """``portfolio_snapshot`` rows from ``portfolio_rows``."""
    from ballast.functions.columns import as_date

    months = (F.sequence(F.lit(1), F.lit(int(params.months))) if params.months >= 1
              else F.array().cast("array<int>"))
    projection = F.transform(months, lambda m: F.struct(
        m.cast("int").alias("month"),
        projected_value(F.col("total_value_or_zero"), F.col("monthly_rate"),
                        F.lit(float(params.contribution)), m.cast("double")).alias("projected_value")))
    weights = F.map_from_entries(F.transform(F.col("classes"), lambda x: F.struct(
        x["asset_class"], F.try_divide(x["value"], F.col("allocated_value")))))
    return rows.select(
        "portfolio_id", as_date(as_of).alias("as_of"),
        F.col("total_value_or_zero").alias("total_value"), weights.alias("weights"),
        "top_positions", "herfindahl_index", _stress_rows(params).alias("stress"),
        projection.alias("projection"),
        F.transform("actions", lambda a: a["message"]).alias("actions"))
