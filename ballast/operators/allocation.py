"""Strategic allocation: the best mix of asset classes for each risk profile.

The optimum of a mean-variance utility among all mixes that are fully invested and
have no short positions. Asset classes are a short fixed list, so the problem
is small: at most one row per class and lookback date reaches the solver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballast.operators.models import RISK_PROFILES
from ballast.operators.monitoring import class_daily_returns
from ballast.operators.risk import ANNUALISATION, LOOKBACK, in_lookback, lookback_dates, min_observations

ALLOCATION = ("profile string, asset_class string, risk_aversion double, base_weight double, weight double, "
              "tilt double, utility double")
TOLERANCE = 1e-12


def best_weights(mean: np.ndarray, covariance: np.ndarray, risk_aversion: float) -> np.ndarray:
    """The weights that maximise ``mean·w − risk_aversion/2 × w'Σw``, all at least 0 and summing to 1.

    An active-set method. It starts with everything in the best single class. The classes in use move to their
    common optimum; one that would fall below 0 on the way leaves. Once there, the class with the
    greatest marginal utility above theirs joins, until none has any.
    """
    n = len(mean)
    quadratic = risk_aversion * covariance
    quadratic = quadratic + np.eye(n) * TOLERANCE * max(1.0, np.trace(quadratic))  # makes the optimum unique
    weights = np.zeros(n)
    weights[np.argmax(mean - np.diag(quadratic) / 2)] = 1
    used = weights > 0
    while True:
        at = np.flatnonzero(used)
        system = np.block([[quadratic[np.ix_(at, at)], np.ones((len(at), 1))], [np.ones((1, len(at))), np.zeros((1, 1))]])
        solved = np.linalg.solve(system, np.append(mean[at], 1.0))
        target, marginal = solved[:-1], solved[-1]
        falling = np.flatnonzero(target < 0)
        if len(falling):
            start = weights[at]
            reach = start[falling] / (start[falling] - target[falling])
            weights[at] = np.maximum(start + reach.min() * (target - start), 0)
            leaving = at[falling[np.argmin(reach)]]
            weights[leaving], used[leaving] = 0, False
            continue
        weights[at] = target
        gain = np.where(used, -np.inf, mean - quadratic @ weights - marginal)
        if gain.max() <= TOLERANCE * max(1.0, np.abs(mean).max()):
            return weights / weights.sum()
        used[np.argmax(gain)] = True


def _allocate(profiles: tuple[tuple[str, float], ...], need: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        returns = rows.pivot(index="pos", columns="asset_class", values="class_return")
        returns = returns.loc[:, returns.count() >= need]
        shared = returns.dropna()
        if returns.shape[1] == 0 or len(shared) < 2:
            return pd.DataFrame(columns=[c.split()[0] for c in ALLOCATION.split(", ")])
        mean = ANNUALISATION * returns.mean().to_numpy()
        covariance = ANNUALISATION * np.atleast_2d(np.cov(shared.to_numpy(), rowvar=False))
        base, out = 1 / len(mean), []
        for profile, risk_aversion in profiles:
            weights = best_weights(mean, covariance, risk_aversion)
            utility = mean @ weights - risk_aversion / 2 * weights @ covariance @ weights
            out.append(pd.DataFrame({"profile": profile, "asset_class": returns.columns, "risk_aversion": risk_aversion, "base_weight": base,
                                     "weight": weights, "tilt": weights - base, "utility": utility}))
        return pd.concat(out)
    return run


def saa_allocation(daily_returns: DataFrame, universe: DataFrame, as_of,
                   profiles: tuple[tuple[str, float], ...] = RISK_PROFILES, lookback: int = LOOKBACK) -> DataFrame:
    """The best allocation per risk profile over the classes with a return on at least 90% of the lookback.

    Means use each class's own dates, and covariances the dates that all classes share; with fewer than two
    of those there is no allocation.
    """
    dates = lookback_dates(daily_returns, as_of, lookback)
    classes = (class_daily_returns(in_lookback(daily_returns, dates), universe, as_of)
               .join(F.broadcast(dates), "as_of_date").select("asset_class", "pos", "class_return"))
    return classes.groupBy().applyInPandas(_allocate(profiles, min_observations(lookback)), ALLOCATION)
