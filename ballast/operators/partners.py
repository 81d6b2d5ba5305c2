"""The most closely correlated partners of every benchmark and ticker.

Every pair of series competes, but no pair is ever a row. Series are hashed into
blocks of bounded size, and each pair of blocks is compared in one task by a few matrix
products. A task returns only the best partners of each of its series, and the best of those
are the result, so it equals the one from all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballast.functions.columns import as_date
from ballast.operators.monitoring import benchmark_series
from ballast.operators.performance import returns_between
from ballast.operators.risk import LOOKBACK, in_lookback, lookback_dates, min_observations

#: Series of a block, about. A task compares two blocks.
BLOCK = 1024

PARTNERS = "kind string, id string, partner_kind string, partner_id string, correlation double"


def correlations(values: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlation of each pair of series over the dates that both have; NaN with fewer than 2 or a constant side."""
    a, b = values[rows], values[others]
    shared = ~(np.isnan(a) | np.isnan(b))
    n = np.maximum(shared.sum(1), 1)[:, None]
    span = lambda x: np.where(shared, x, -np.inf).max(1) - np.where(shared, x, np.inf).min(1)
    varied = (shared.sum(1) > 1) & (span(a) > 0) & (span(b) > 0)
    a, b = (np.where(shared, x, 0) for x in (a, b))
    a, b = (np.where(shared, x - x.sum(1, keepdims=True) / n, 0) for x in (a, b))
    with np.errstate(all="ignore"):
        return np.where(varied, (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1)), np.nan)


def closest(values: np.ndarray, left: np.ndarray, right: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(series, partner, correlation): for each series of ``left`` its ``most`` closest in ``right``, the first of equals.

    Matrix products rank the partners; twice as many as needed are then computed without rounding errors.
    """
    centre, scale = np.nanmean(values, 1, keepdims=True), np.nanstd(values, 1, keepdims=True)
    held = (~np.isnan(values)).astype(float)
    x = np.nan_to_num((values - centre) / np.where(scale > 0, scale, 1))
    a, b, ha, hb = x[left], x[right], held[left], held[right]
    with np.errstate(all="ignore"):
        n, sa, sb = ha @ hb.T, a @ hb.T, ha @ b.T
        spread = (a**2 @ hb.T - sa**2 / n) * (ha @ (b**2).T - sb**2 / n)
        found = np.abs((a @ b.T - sa * sb / n) / np.sqrt(spread))
    # A side that hardly varies on the shared dates can't be told from a constant one here, so its pairs stay in.
    found = np.where(np.isfinite(found) & (spread > 1e-12), np.minimum(found, 1), np.where(n > 1, 1, -1)).round(8)
    found[left[:, None] == right[None, :]] = -1
    unsure = ((found >= 0) & ~(spread > 1e-12)).sum(1).max(initial=0)
    order = np.argsort(-found, axis=1, kind="stable")[:, :2 * most + unsure]
    rows, others = np.repeat(left, order.shape[1]), right[order.ravel()]
    exact = correlations(values, rows, others).round(8)
    exact[rows == others] = np.nan
    known = ~np.isnan(exact)
    rows, others, exact = rows[known], others[known], exact[known]
    order = np.lexsort((others, -np.abs(exact), rows))
    rows, others, exact = rows[order], others[order], exact[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < most], others[place < most], exact[place < most]


def _compare(most: int):
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        low, high = key
        block = block.sort_values(["kind", "id"], ignore_index=True)
        values = np.stack(block["returns"].to_numpy()).astype(float)
        left, right = (np.flatnonzero(block["block"] == b) for b in (low, high))
        sides = [(left, right)] if low == high else [(left, right), (right, left)]
        rows, others, found = (np.concatenate(x) for x in zip(*(closest(values, a, b, most) for a, b in sides), strict=True))
        names = block[["kind", "id"]]
        return pd.concat([names.iloc[rows].reset_index(drop=True), names.iloc[others].reset_index(drop=True).add_prefix("partner_"),
                          pd.Series(found, name="correlation")], axis=1)
    return run


def return_series(daily_returns: DataFrame, prices: DataFrame, as_of, lookback: int = LOOKBACK) -> DataFrame:
    """(kind, id, returns): benchmarks and tickers with a return on at least 90% of the lookback.

    ``returns`` has one element per lookback date, null where there is none.
    """
    dates = lookback_dates(daily_returns, as_of, lookback)
    first, last = (dates.agg(f("as_of_date")).scalar() for f in (F.min, F.max))
    benchmarks = (benchmark_series(in_lookback(daily_returns, dates).where(F.col("as_of_date") <= as_date(as_of)))
                  .select(F.lit("benchmark").alias("kind"), F.col("benchmark_id").alias("id"), "as_of_date", F.col("ret").alias("value")))
    tickers = (returns_between(prices, first, last)
               .select(F.lit("ticker").alias("kind"), F.col("ticker").alias("id"), F.col("trade_date").alias("as_of_date"),
                       F.col("daily_return").alias("value")))
    placed = benchmarks.unionByName(tickers).where("value is not null").join(F.broadcast(dates), "as_of_date")
    by_date = F.map_from_entries(F.collect_list(F.struct("pos", "value")))
    return (placed.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("n"), by_date.alias("by_date"))
            .where(F.col("n") >= min_observations(lookback))
            .select("kind", "id", F.transform(F.sequence(F.lit(0), F.lit(lookback - 1)), lambda p: F.try_element_at("by_date", p)).alias("returns")))


def correlation_partners(daily_returns: DataFrame, prices: DataFrame, as_of, lookback: int = LOOKBACK, most: int = 10,
                         block_size: int = BLOCK) -> DataFrame:
    """The ``most`` benchmarks or tickers whose returns move most closely with each one, with or against it.

    Equal correlations are ordered by kind, then id. A pair with fewer than two shared dates, or with a
    side that never varies on them, has no correlation.
    """
    series = return_series(daily_returns, prices, as_of, lookback)
    blocks = 1 + series.count() // block_size
    block = F.pmod(F.xxhash64("kind", "id"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = (series.withColumn("block", block).withColumn("other", other)
             .groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    closest_first = Window.partitionBy("kind", "id").orderBy(F.abs("correlation").desc(), "partner_kind", "partner_id")
    return (pairs.applyInPandas(_compare(most), PARTNERS).withColumn("rank", F.row_number().over(closest_first))
            .where(F.col("rank") <= most).select("kind", "id", "rank", "partner_kind", "partner_id", "correlation"))
