"""Asset-class returns as risk factors: what they explain of a benchmark, and what a portfolio would have lost.

The factors of a lookback are one short array (a few hundred dates), which each
benchmark or portfolio meets as a whole; no row is repeated per date.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballast.operators.monitoring import benchmark_series, class_daily_returns
from ballast.operators.risk import ANNUALISATION, LOOKBACK, in_lookback, lookback_dates, min_observations

#: The monitored class whose return each class of holdings earns in a replay; others earn nothing.
PROXIES = {"equities": "equity", "bonds": "rates", "real_assets": "commodity"}
UNEXPLAINED = "unexplained"


def class_returns_in_lookback(daily_returns: DataFrame, universe: DataFrame, as_of, lookback: int = LOOKBACK) -> DataFrame:
    """(asset_class, as_of_date, class_return) on the lookback's dates."""
    dates = lookback_dates(daily_returns, as_of, lookback)
    return (class_daily_returns(in_lookback(daily_returns, dates), universe, as_of)
            .join(F.broadcast(dates), "as_of_date").where(F.col("class_return").isNotNull())
            .select("asset_class", "as_of_date", "class_return"))


def _explain(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Least squares of one benchmark's returns on all factors and an intercept."""
    days = [{f["asset_class"]: f["class_return"] for f in day} for day in rows["factors"]]
    names = sorted(days[0])
    x = np.array([[day[n] for n in names] for day in days])
    y, n = rows["ret"].to_numpy(), len(rows)
    centred = x - x.mean(0)
    unique = np.linalg.matrix_rank(centred / np.maximum(np.abs(centred).max(0), 1e-300)) == len(names)
    beta = np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0] if unique else np.full(len(names), np.nan)
    part = beta * x.sum(0)
    out = pd.DataFrame({"benchmark_id": key[0], "factor": [*names, UNEXPLAINED], "beta": [*beta, np.nan],
                        "contribution": [*part, n * (y.mean() - x.mean(0) @ beta)]})
    return out.round({"beta": 8, "contribution": 8})


def return_attribution_factor(daily_returns: DataFrame, universe: DataFrame, as_of, lookback: int = LOOKBACK) -> DataFrame:
    """Each benchmark's summed return over the lookback, split into beta × summed return per class factor and a rest.

    Factors are the classes with a return on 90% of the lookback's dates. A
    benchmark's sample is the dates on which it and all factors have returns;
    with fewer than 90% of the lookback it is left out. ``beta`` and
    ``contribution`` are NULL where the factors don't determine them.
    """
    classes = class_returns_in_lookback(daily_returns, universe, as_of, lookback)
    enough = min_observations(lookback)
    factors = classes.join(classes.groupBy("asset_class").count().where(F.col("count") >= enough), "asset_class", "left_semi")
    n = factors.agg(F.count_distinct("asset_class")).scalar()
    days = (factors.groupBy("as_of_date").agg(F.collect_list(F.struct("asset_class", "class_return")).alias("factors"))
            .where(F.size("factors") == n))
    dates = lookback_dates(daily_returns, as_of, lookback)
    sample = (benchmark_series(in_lookback(daily_returns, dates)).where(F.col("ret").isNotNull())
              .join(F.broadcast(days), "as_of_date").select("benchmark_id", "ret", "factors"))  # at most ``lookback`` rows
    full = sample.groupBy("benchmark_id").count().where(F.col("count") >= enough)
    found = sample.join(full, "benchmark_id", "left_semi").groupBy("benchmark_id").applyInPandas(
        _explain, "benchmark_id string, factor string, beta double, contribution double")
    return found.select("benchmark_id", "factor", *(F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("beta", "contribution")))


def portfolio_historical_risk(holdings: DataFrame, daily_returns: DataFrame, universe: DataFrame, as_of,
                              lookback: int = LOOKBACK, confidence: float = 0.95) -> DataFrame:
    """Replay the lookback's class returns on each portfolio's present holdings.

    Per portfolio: its total value, the number of replayed ``days``, annualised
    ``volatility``, one-day value at risk and the worst day. All days' results are
    one array on the portfolio's row.
    """
    classes = class_returns_in_lookback(daily_returns, universe, as_of, lookback)
    proxies = [F.max(F.when(F.col("asset_class") == p, F.col("class_return"))).alias(c) for c, p in PROXIES.items()]
    days = classes.groupBy("as_of_date").agg(*proxies).dropna().agg(F.collect_list(F.struct(*PROXIES)))
    value = F.col("quantity") * F.col("price")
    held = holdings.groupBy("portfolio_id").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("total_value"),
        *(F.coalesce(F.sum(F.when(F.col("asset_class") == c, value)), F.lit(0.0)).alias(c) for c in PROXIES))
    held = held.withColumn("_days", days.scalar())
    held = held.withColumn("_pnl", F.sort_array(F.transform("_days", lambda d: sum((F.col(c) * d[c] for c in PROXIES), F.lit(0.0)))))
    n = F.size("_pnl")
    zero = F.lit(0.0)
    mean = F.aggregate("_pnl", zero, lambda a, x: a + x) / n
    spread = F.sqrt(F.aggregate("_pnl", zero, lambda a, x: a + (x - F.col("_mean")) * (x - F.col("_mean"))) / (n - 1))
    rank = F.ceil(F.round(n * (1 - confidence), 9)).cast("int")
    return held.withColumn("_mean", F.when(n > 0, mean)).select(
        "portfolio_id", "total_value", n.cast("long").alias("days"),
        F.when((F.col("total_value") != 0) & (n >= 2), spread / F.abs("total_value") * math.sqrt(ANNUALISATION)).alias("volatility"),
        F.when(n > 0, F.greatest(-F.try_element_at("_pnl", F.greatest(rank, F.lit(1))), zero)).alias("var_95"),
        F.try_element_at("_pnl", F.lit(1)).alias("worst_pnl"))
