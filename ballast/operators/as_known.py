"""Monthly returns and drawdowns as they were known at any past time.

Returns have two dates: the day they are for and the time they were loaded. Late
and corrected loads change past months, so each load of a benchmark makes a new
version of the months it can change. The version that was valid at a time is
the report of that time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Loads of a benchmark whose versions are computed together.
LOADS_AT_ONCE = 2048

VERSIONS = "benchmark_id string, month date, known_from long, monthly_return double, cum_return double, drawdown double"


def _compound_latest(known: Column) -> Column:
    """Compounded return over the newest row of each day; ``known`` is sorted by day, then load."""
    newest = F.filter(known, lambda row, i: F.coalesce(F.get(known, i + 1)["trade_date"] != row["trade_date"], F.lit(True)))
    returns = F.filter(F.transform(newest, lambda row: row["total_return_usd"]), lambda r: r.isNotNull())
    return F.when(F.size(returns) > 0, F.aggregate(returns, F.lit(1.0), lambda total, r: total * (1 + r)) - 1)


def monthly_returns_as_known(returns_fx: DataFrame) -> DataFrame:
    """(benchmark_id, month, load, monthly_return) after every load that delivered rows for the month.

    Of rows for one day in one load the greatest return counts, then the greatest rate, NULLs losing.
    The rows of a month known at a load are at most its days and their corrections.
    """
    best = F.max(F.struct("total_return_usd", "fx_rate_to_usd")).alias("best")
    rows = (returns_fx.groupBy("benchmark_id", F.trunc("trade_date", "month").alias("month"), "trade_date",
                               F.unix_micros("load_timestamp").alias("load"))
            .agg(best).select("*", "best.total_return_usd"))
    so_far = Window.partitionBy("benchmark_id", "month").orderBy("load").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.withColumn("known", F.collect_list(F.struct("trade_date", "load", "total_return_usd")).over(so_far))
    one_a_load = known.dropDuplicates(["benchmark_id", "month", "load"]).withColumn("known", F.array_sort("known"))
    return one_a_load.select("benchmark_id", "month", "load", _compound_latest(F.col("known")).alias("monthly_return"))


def drawdown_versions(rows: pd.DataFrame) -> pd.DataFrame:
    """All versions of one benchmark's months, from its monthly returns as known after each load."""
    rows = rows.sort_values("load", kind="stable")
    months, month = np.unique(rows["month"].to_numpy(), return_inverse=True)
    loads, load = np.unique(rows["load"].to_numpy(), return_inverse=True)
    returns = np.concatenate([[np.nan], rows["monthly_return"].to_numpy(float)])
    earliest = np.full(len(loads), len(months))
    np.minimum.at(earliest, load, month)
    last, out = np.zeros(len(months), int), []
    for low in range(0, len(loads), LOADS_AT_ONCE):
        high = min(low + LOADS_AT_ONCE, len(loads))
        first, end = np.searchsorted(load, [low, high])
        row = np.zeros((high - low, len(months)), int)  # 1 + the newest row of each month after each load
        row[0] = last
        row[load[first:end] - low, month[first:end]] = np.arange(first, end) + 1
        row = np.maximum.accumulate(row, axis=0)
        last, monthly = row[-1], returns[row]
        some = np.logical_or.accumulate(~np.isnan(monthly), axis=1)
        cum = np.where(some, np.cumsum(np.nan_to_num(monthly), axis=1), np.nan)
        drawdown = cum - np.fmax.accumulate(cum, axis=1)
        at, m = np.nonzero((row > 0) & (np.arange(len(months)) >= earliest[low:high, None]))
        out.append(pd.DataFrame({"benchmark_id": rows["benchmark_id"].iloc[0], "month": months[m], "known_from": loads[low + at],
                                 "monthly_return": monthly[at, m], "cum_return": cum[at, m], "drawdown": drawdown[at, m]}))
    return pd.concat(out)


def drawdown_as_known(returns_fx: DataFrame) -> DataFrame:
    """Every version of each benchmark's monthly return, running sum and drawdown, with the time it was valid.

    The report known at a time T is the rows with ``known_from`` up to T and ``known_to`` null or after T.
    """
    versions = monthly_returns_as_known(returns_fx).groupBy("benchmark_id").applyInPandas(drawdown_versions, VERSIONS)
    following = F.lead("known_from").over(Window.partitionBy("benchmark_id", "month").orderBy("known_from"))
    figure = lambda name: F.round(F.nanvl(name, F.lit(None).cast("double")), 8).alias(name)
    return versions.select("benchmark_id", "month", F.timestamp_micros("known_from").alias("known_from"),
                           F.timestamp_micros(following).alias("known_to"), *map(figure, ("monthly_return", "cum_return", "drawdown")))
