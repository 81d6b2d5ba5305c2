"""Risk statistics over the monitoring return panel.

Panel dates are the distinct dates of the monitoring table; a lookback of 252
means 252 panel dates, not 252 rows of one series. The date index is the only
global ordering and it is bounded by the calendar (a few hundred dates a
year); every other window is partitioned by benchmark over at most one row
per benchmark and date.

Correlation is the one all-pairs statistic. Instead of a self-join on date,
which would emit every pair of benchmarks for every date, the benchmarks are
hashed into blocks and each pair of blocks is one group of at most
``2 × block_size`` short series. A vectorised pandas function computes that
block of the correlation matrix with two-pass (centred) moments, matching the
numerics of Spark's own ``covar_samp``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballast.functions.columns import as_date
from ballast.operators.monitoring import benchmark_series, listed_benchmarks

LOOKBACK = 252
MIN_COVERAGE = 0.9
ANNUALISATION = 252


def min_observations(lookback: int = LOOKBACK, coverage: float = MIN_COVERAGE) -> int:
    """Fewest dates with data a series needs in a lookback (227 of 252)."""
    return int(math.ceil(coverage * lookback - 1e-9))


def panel_dates(daily_returns: DataFrame) -> DataFrame:
    """Distinct panel dates with a dense 0-based index ``date_idx``.

    A single ordered window over the distinct dates: one row per calendar day
    with data, so its size is bounded by the calendar, never by the data.
    """
    dates = daily_returns.select("as_of_date").distinct()
    return dates.withColumn("date_idx", F.row_number().over(Window.orderBy("as_of_date")) - 1)


def indexed_series(daily_returns: DataFrame) -> DataFrame:
    """``benchmark_series`` with the panel index of each date.

    The calendar bounds the index to a few hundred rows a year, so it is
    broadcast; joining it otherwise would shuffle the whole series by date.
    """
    return benchmark_series(daily_returns).join(F.broadcast(panel_dates(daily_returns)), "as_of_date", "inner")


def rolling_volatility(daily_returns: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Per benchmark and date with a row: returns over the ``lookback`` panel
    dates ending there, and their annualised sample deviation (NULL below 90%
    of the lookback)."""
    s = indexed_series(daily_returns)
    frame = Window.partitionBy("benchmark_id").orderBy("date_idx").rangeBetween(-(lookback - 1), 0)
    obs = F.count("ret").over(frame)
    vol = F.stddev_samp("ret").over(frame) * F.lit(math.sqrt(ANNUALISATION))
    return s.select("benchmark_id", "as_of_date", obs.alias("observations"),
                    F.when(obs >= min_observations(lookback), vol).alias("volatility"))


def _zscore(ret: Column, mean: Column, sd: Column, n: Column, lookback: int) -> Column:
    ok = (n >= min_observations(lookback)) & (sd != 0) & ret.isNotNull()
    return F.when(ok, (ret - mean) / sd)


def return_zscores(daily_returns: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Each return against the mean and deviation of the benchmark's returns on
    the ``lookback`` panel dates strictly before it."""
    s = indexed_series(daily_returns)
    frame = Window.partitionBy("benchmark_id").orderBy("date_idx").rangeBetween(-lookback, -1)
    z = _zscore(F.col("ret"), F.avg("ret").over(frame), F.stddev_samp("ret").over(frame),
                F.count("ret").over(frame), lookback)
    return s.select("benchmark_id", "as_of_date", F.col("ret").alias("daily_return"), z.alias("zscore"))


def _latest_per_listing(daily_returns: DataFrame, universe: DataFrame, as_of):
    """Indexed series up to ``as_of`` and, per listing, the latest date and its
    return and index."""
    upto = daily_returns.where(F.col("as_of_date") <= as_date(as_of))
    s = indexed_series(upto)
    latest = (s.groupBy("benchmark_id")
              .agg(F.max(F.struct("date_idx", "as_of_date", "ret")).alias("_l"))
              .select("benchmark_id", F.col("_l.date_idx").alias("latest_idx"),
                      F.col("_l.as_of_date").alias("latest_date"),
                      F.col("_l.ret").alias("latest_return")))
    listings = listed_benchmarks(universe).join(latest, "benchmark_id", "inner")
    return s, latest, listings


def latest_listing_stats(daily_returns: DataFrame, universe: DataFrame, as_of,
                         lookback: int = LOOKBACK) -> DataFrame:
    """Per class and listed benchmark with data up to ``as_of``: latest date
    and return, and in one aggregation the statistics of the ``lookback``
    panel dates ending there (``vol_n``, ``vol_sd``) and of the ``lookback``
    dates before it (``prior_n``, ``prior_mean``, ``prior_sd``).

    Only rows within ``lookback`` dates of each benchmark's latest date are
    aggregated, so the cost is one pass over a bounded tail per benchmark.
    """
    s, latest, listings = _latest_per_listing(daily_returns, universe, as_of)
    idx, last = F.col("date_idx"), F.col("latest_idx")
    tail = (s.join(latest.select("benchmark_id", "latest_idx"), "benchmark_id", "inner")
            .where((idx >= last - lookback) & (idx <= last)))
    in_vol = F.when(idx >= last - (lookback - 1), F.col("ret"))
    in_prior = F.when(idx <= last - 1, F.col("ret"))
    stats = tail.groupBy("benchmark_id").agg(
        F.count(in_vol).alias("vol_n"), F.stddev_samp(in_vol).alias("vol_sd"),
        F.count(in_prior).alias("prior_n"), F.avg(in_prior).alias("prior_mean"),
        F.stddev_samp(in_prior).alias("prior_sd"))
    return listings.join(stats, "benchmark_id", "left")


def heatmap_rows(stats: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """``cross_asset_heatmap`` rows from ``latest_listing_stats``."""
    vol = F.when(F.col("vol_n") >= min_observations(lookback),
                 F.col("vol_sd") * F.lit(math.sqrt(ANNUALISATION)))
    return stats.select("asset_class", "benchmark_id", "latest_date", "latest_return",
                        vol.alias("volatility"))


def risk_summary_rows(stats: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """``risk_factors_summary`` rows from ``latest_listing_stats``."""
    z = _zscore(F.col("latest_return"), F.col("prior_mean"), F.col("prior_sd"), F.col("prior_n"),
                lookback)
    return stats.select("asset_class", "benchmark_id", "latest_date", "latest_return",
                        z.alias("zscore"))


def cross_asset_heatmap(daily_returns: DataFrame, universe: DataFrame, as_of,
                        lookback: int = LOOKBACK) -> DataFrame:
    """Per class and listed benchmark with data up to ``as_of``: latest date,
    latest return and the rolling volatility there."""
    return heatmap_rows(latest_listing_stats(daily_returns, universe, as_of, lookback), lookback)


def risk_factors_summary(daily_returns: DataFrame, universe: DataFrame, as_of,
                         lookback: int = LOOKBACK) -> DataFrame:
    """Per class and listed benchmark: the latest move and its z-score against
    the ``lookback`` panel dates before it."""
    return risk_summary_rows(latest_listing_stats(daily_returns, universe, as_of, lookback), lookback)


def lookback_dates(daily_returns: DataFrame, as_of, lookback: int = LOOKBACK) -> DataFrame:
    """The last ``lookback`` panel dates on or before ``as_of`` with their
    position ``pos`` (0 = oldest)."""
    dates = daily_returns.where(F.col("as_of_date") <= as_date(as_of)).select("as_of_date").distinct()
    newest = Window.orderBy(F.col("as_of_date").desc())
    last = dates.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= lookback)
    return last.select("as_of_date", (F.lit(lookback) - F.col("_rn")).cast("int").alias("pos"))


def in_lookback(daily_returns: DataFrame, dates: DataFrame) -> DataFrame:
    """Returns from the first of the lookback's ``dates`` on; the bound reaches the scan, before any shuffle."""
    return daily_returns.where(F.col("as_of_date") >= dates.agg(F.min("as_of_date")).scalar())


PAIR_SCHEMA = ("a string, b string, n_a long, n_b long, shared long, "
               "cov double, sd_a double, sd_b double")


def _pair_block(lookback: int, diagonal: bool):
    """Pandas function computing the pair statistics of one block pair."""

    def compute(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = np.array(sorted(pdf["series"].unique()))
        bi, bj = int(pdf["_bi"].iloc[0]), int(pdf["_bj"].iloc[0])
        col = {k: i for i, k in enumerate(ids)}
        x = np.zeros((lookback, len(ids)))
        m = np.zeros((lookback, len(ids)), dtype=bool)
        ci = pdf["series"].map(col).to_numpy()
        pos = pdf["pos"].to_numpy()
        x[pos, ci] = pdf["value"].to_numpy()
        m[pos, ci] = True
        block = pdf.groupby("series")["_block"].first().reindex(ids).to_numpy()
        counts = m.sum(axis=0)
        out = []
        for a in range(len(ids)):
            if bi != bj:
                partners = np.nonzero((block != block[a]) & (ids > ids[a]))[0]
            else:
                partners = np.nonzero(ids >= ids[a] if diagonal else ids > ids[a])[0]
            if partners.size == 0:
                continue
            both = m[:, [a]] & m[:, partners]
            n = both.sum(axis=0)
            xa = np.where(both, x[:, [a]], 0.0)
            xb = np.where(both, x[:, partners], 0.0)
            with np.errstate(invalid="ignore", divide="ignore"):
                mean_a = xa.sum(axis=0) / n
                mean_b = xb.sum(axis=0) / n
                da = np.where(both, x[:, [a]] - mean_a, 0.0)
                db = np.where(both, x[:, partners] - mean_b, 0.0)
                cov = (da * db).sum(axis=0) / (n - 1)
                sd_a = np.sqrt((da * da).sum(axis=0) / (n - 1))
                sd_b = np.sqrt((db * db).sum(axis=0) / (n - 1))
            lo_a = np.where(both, x[:, [a]], np.inf).min(axis=0)
            hi_a = np.where(both, x[:, [a]], -np.inf).max(axis=0)
            lo_b = np.where(both, x[:, partners], np.inf).min(axis=0)
            hi_b = np.where(both, x[:, partners], -np.inf).max(axis=0)
            valid = n >= 2
            sd_a = np.where(valid, np.where(lo_a == hi_a, 0.0, sd_a), np.nan)
            sd_b = np.where(valid, np.where(lo_b == hi_b, 0.0, sd_b), np.nan)
            cov = np.where(valid, np.where((lo_a == hi_a) | (lo_b == hi_b), 0.0, cov), np.nan)
            out.append(pd.DataFrame({
                "a": ids[a], "b": ids[partners], "n_a": counts[a], "n_b": counts[partners],
                "shared": n, "cov": cov, "sd_a": sd_a, "sd_b": sd_b}))
        if not out:
            return pd.DataFrame({c: pd.Series(dtype=t) for c, t in (
                ("a", object), ("b", object), ("n_a", "int64"), ("n_b", "int64"),
                ("shared", "int64"), ("cov", "float64"), ("sd_a", "float64"), ("sd_b", "float64"))})
        return pd.concat(out, ignore_index=True)

    return compute


def pairwise_moments(series: DataFrame, lookback: int, block_size: int = 256,
                     diagonal: bool = False, blocks: int | None = None) -> DataFrame:
    """Pair statistics of short aligned series.

    ``series`` has ``series`` (id), ``pos`` (0..lookback-1) and ``value``
    (non-NULL). Returns one row per pair ``a < b`` (with ``a = b`` too when
    ``diagonal``) of ids present in ``series``: each side's count, the shared
    count, the sample covariance and both sample deviations over the shared
    positions (NULL below two shared points; exactly 0 for a constant side).
    Series are hashed into ``ceil(ids / block_size)`` blocks; each block pair
    is one group, so the work is spread over ``blocks²/2`` tasks. ``blocks``
    may be given when the number of ids is known to be small; otherwise the
    ids are counted first.
    """
    if blocks is None:
        n_ids = series.select("series").distinct().count()
        blocks = max(1, int(math.ceil(n_ids / float(block_size))))
    tagged = series.withColumn("_block", F.pmod(F.xxhash64("series"), F.lit(blocks)).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    spread = (tagged.select("*", partner)
              .select("series", "pos", "value", "_block",
                      F.least("_block", "_other").alias("_bi"),
                      F.greatest("_block", "_other").alias("_bj")))
    return spread.groupBy("_bi", "_bj").applyInPandas(_pair_block(lookback, diagonal), PAIR_SCHEMA)


def return_correlation(daily_returns: DataFrame, as_of, lookback: int = LOOKBACK,
                       block_size: int = 256, pairs: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of every pair of benchmarks with returns in the
    lookback, over their shared dates; NULL when a side has fewer than 90% of
    the lookback, fewer than two shared dates, or no variation.

    ``pairs`` (``benchmark_a, benchmark_b`` with ``benchmark_a < benchmark_b``)
    restricts the work and the output to those pairs.
    """
    dates = lookback_dates(daily_returns, as_of, lookback)
    s = (benchmark_series(in_lookback(daily_returns, dates).where(F.col("as_of_date") <= as_date(as_of)))
         .where(F.col("ret").isNotNull())
         .join(F.broadcast(dates), "as_of_date", "inner")  # at most ``lookback`` rows
         .select(F.col("benchmark_id").alias("series"), "pos", F.col("ret").alias("value")))
    if pairs is not None:
        wanted = (pairs.select(F.col("benchmark_a").alias("series"))
                  .unionByName(pairs.select(F.col("benchmark_b").alias("series"))).distinct())
        s = s.join(wanted, "series", "left_semi")
    out = pairwise_moments(s, lookback, block_size)
    if pairs is not None:
        out = out.join(pairs.select(F.col("benchmark_a").alias("a"), F.col("benchmark_b").alias("b")),
                       ["a", "b"], "left_semi")
    need = min_observations(lookback)
    ok = ((F.col("n_a") >= need) & (F.col("n_b") >= need) & (F.col("shared") >= 2)
          & (F.col("sd_a") != 0) & (F.col("sd_b") != 0))
    return out.select(F.col("a").alias("benchmark_a"), F.col("b").alias("benchmark_b"),
                      F.col("shared").alias("shared_dates"),
                      F.when(ok, F.col("cov") / (F.col("sd_a") * F.col("sd_b"))).alias("correlation"))
