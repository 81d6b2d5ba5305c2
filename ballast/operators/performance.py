"""Benchmark performance: USD returns, monthly compounding, drawdowns,
trailing returns and ticker price returns.

Time-series windows are always partitioned by an entity (benchmark or ticker)
after the rows are reduced to at most one per entity and date, so a window
partition is bounded by the length of the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballast.functions.columns import as_date, compound, compound_if


def usd_return(local: Column, rate: Column) -> Column:
    """Local return × FX rate, the rate taken as 1 when NULL.

    This multiplies a return by a rate level and is not a currency conversion,
    which would be ``(1 + r) × fx_t / fx_(t−1) − 1``. The warehouse's stored USD
    table is defined this way and downstream figures rely on it.
    """
    return local * F.coalesce(rate, F.lit(1.0))


def returns_fx_build(returns: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Rows of the stored USD return table from raw benchmark returns.

    Every raw row gives one row; ``load_timestamp`` is one value for the run.
    """
    stamp = load_time if load_time is not None else F.current_timestamp()
    return returns.select(
        "trade_date", "benchmark_id",
        usd_return(F.col("total_return_local"), F.col("fx_rate_to_usd")).alias("total_return_usd"),
        "fx_rate_to_usd", stamp.cast("timestamp").alias("load_timestamp"))


def fx_normalized_returns(returns: DataFrame, master: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Raw returns from ``as_of`` − ``months`` to ``as_of`` (both included) of
    benchmarks in the master, with ``total_return_usd`` (see ``usd_return``)."""
    end = as_date(as_of)
    start = F.add_months(end, -months)
    window = returns.where((F.col("trade_date") >= start) & (F.col("trade_date") <= end))
    names = master.select("benchmark_id", "benchmark_name")
    return (window.join(names, "benchmark_id", "inner")
            .select("trade_date", "benchmark_id", "benchmark_name", "total_return_local",
                    "fx_rate_to_usd",
                    usd_return(F.col("total_return_local"), F.col("fx_rate_to_usd"))
                    .alias("total_return_usd")))


def true_usd_returns(returns: DataFrame) -> DataFrame:
    """USD returns by currency conversion, ``(1 + r) × fx_t / fx_(t−1) − 1``, beside the rate-level figure.

    A key that was sent again counts once: the greatest ``vendor_batch_id``,
    then the greatest return and rate, NULLs losing. A rate that is NULL or not
    above 0 is replaced by the benchmark's last usable one. The first row of a
    benchmark has no earlier rate and so no true return.
    """
    best = F.max(F.struct("vendor_batch_id", "total_return_local", "fx_rate_to_usd")).alias("_best")
    kept = returns.groupBy("benchmark_id", "trade_date").agg(best).select("benchmark_id", "trade_date", "_best.*")
    by_date = Window.partitionBy("benchmark_id").orderBy("trade_date")
    usable = F.when(F.col("fx_rate_to_usd") > 0, F.col("fx_rate_to_usd"))
    rated = kept.withColumn("fx_rate", F.last(usable, ignorenulls=True).over(by_date))
    rated = rated.withColumn("previous_fx_rate", F.lag("fx_rate").over(by_date))
    r = F.col("total_return_local")
    return rated.select("trade_date", "benchmark_id", "total_return_local", "fx_rate", "previous_fx_rate",
                        ((1 + r) * F.col("fx_rate") / F.col("previous_fx_rate") - 1).alias("true_return_usd"),
                        usd_return(r, F.col("fx_rate_to_usd")).alias("rate_level_return_usd"))


def latest_loads(returns_fx: DataFrame) -> DataFrame:
    """One row per ``(benchmark_id, trade_date)``: the latest load wins; ties go
    to the greater return, then the greater rate, NULLs losing.

    ``max`` over a struct orders field by field with NULL lowest, which is this
    rule exactly; it is combined map-side like any aggregate. The winner is a
    total order on the row, so merging in any order, split or repetition gives
    the same table.
    """
    best = F.max(F.struct("load_timestamp", "total_return_usd", "fx_rate_to_usd")).alias("_best")
    return (returns_fx.groupBy("benchmark_id", "trade_date").agg(best)
            .select("trade_date", "benchmark_id", "_best.total_return_usd",
                    "_best.fx_rate_to_usd", "_best.load_timestamp"))


def monthly_returns(returns_fx: DataFrame) -> DataFrame:
    """Daily USD returns compounded within each calendar month (first day).

    Every stored row counts; NULL returns are skipped; a month with no return
    is NULL. ``product`` is used instead of exp(sum(log(1 + r))) so that a
    −100% day gives −100% for the month.
    """
    return (returns_fx.groupBy("benchmark_id", F.trunc("trade_date", "month").alias("month"))
            .agg(compound(F.col("total_return_usd")).alias("monthly_return"))
            .select("month", "benchmark_id", "monthly_return"))


def monthly_drawdown(returns_fx: DataFrame) -> DataFrame:
    """Running sum of monthly returns and its distance below the running peak.

    Returns are summed, not compounded, and the peak starts at the first
    month's value, so the first drawdown is 0. Both windows share one
    partitioning and ordering, hence one exchange.
    """
    running = (Window.partitionBy("benchmark_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = monthly_returns(returns_fx).withColumn("cum_return",
                                                 F.sum("monthly_return").over(running))
    return cum.select("month", "benchmark_id", "cum_return",
                      (F.col("cum_return") - F.max("cum_return").over(running)).alias("drawdown"))


def drawdown_summary(returns_fx: DataFrame) -> DataFrame:
    """Per benchmark: worst drawdown and its earliest month; latest month and
    the drawdown there (which may be NULL)."""
    dd = monthly_drawdown(returns_fx)
    worst = F.min(F.when(F.col("drawdown").isNotNull(), F.struct("drawdown", "month")))
    latest = F.max(F.struct("month", "drawdown"))
    return (dd.groupBy("benchmark_id").agg(worst.alias("_w"), latest.alias("_l"))
            .select("benchmark_id", F.col("_w.drawdown").alias("worst_drawdown"),
                    F.col("_w.month").alias("worst_month"), F.col("_l.month").alias("latest_month"),
                    F.col("_l.drawdown").alias("current_drawdown")))


TRAILING_MONTHS = (1, 3, 6, 12)


def trailing_returns(returns_fx: DataFrame, as_of, months: tuple[int, ...] = TRAILING_MONTHS) -> DataFrame:
    """Compounded USD return over ``(as_of − n months, as_of]`` for each n.

    Each (benchmark, date) counts once with its latest load. One aggregation
    computes all horizons with conditional products.
    """
    end = as_date(as_of)
    longest = max(months)
    d = F.col("trade_date")
    window = returns_fx.where((d > F.add_months(end, -longest)) & (d <= end))
    kept = latest_loads(window)
    aggs = [compound_if(d > F.add_months(end, -n), F.col("total_return_usd")).alias(f"return_{n}m")
            for n in months]
    return kept.groupBy("benchmark_id").agg(*aggs)


def benchmark_overview(returns_fx: DataFrame, master: DataFrame, as_of) -> DataFrame:
    """Trailing 1, 3, 6 and 12-month returns with current and worst drawdown,
    one row per benchmark of the USD table, named from the master if listed."""
    dd = drawdown_summary(returns_fx).select("benchmark_id", "current_drawdown", "worst_drawdown")
    trail = trailing_returns(returns_fx, as_of)
    names = master.select("benchmark_id", "benchmark_name")
    return (dd.join(trail, "benchmark_id", "left").join(names, "benchmark_id", "left")
            .select("benchmark_id", "benchmark_name", "return_1m", "return_3m", "return_6m",
                    "return_12m", "current_drawdown", "worst_drawdown"))


def clean_prices(prices: DataFrame) -> DataFrame:
    """One price row per ticker and date with a positive adjusted close.

    A resent key keeps the greatest ``vendor_batch_id``, then the greatest
    adjusted close.
    """
    best = F.max(F.struct("vendor_batch_id", "adjusted_close")).alias("_best")
    return (prices.groupBy("ticker", "trade_date").agg(best)
            .select("ticker", "trade_date", F.col("_best.adjusted_close").alias("adjusted_close"))
            .where(F.col("adjusted_close") > 0))


def ticker_daily_returns(prices: DataFrame) -> DataFrame:
    """Each ticker's daily total return from consecutive clean adjusted closes."""
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    clean = clean_prices(prices)
    return (clean.select("ticker", "trade_date", "adjusted_close",
                         F.lag("trade_date").over(by_date).alias("prev_date"),
                         F.lag("adjusted_close").over(by_date).alias("_prev_close"))
            .where(F.col("prev_date").isNotNull())
            .select("ticker", "trade_date", "prev_date", "adjusted_close",
                    (F.col("adjusted_close") / F.col("_prev_close") - 1).alias("daily_return")))


def returns_between(prices: DataFrame, start: Column, end: Column) -> DataFrame:
    """``ticker_daily_returns`` for the days from ``start`` to ``end``, without shuffling the prices before them.

    The first return needs one earlier price. The newest earlier row of each ticker gives it, and is found
    before the shuffle. Only tickers whose newest earlier price isn't usable have their whole history searched.
    """
    earlier = prices.where(F.col("trade_date") < start)
    newest = (earlier.groupBy("ticker").agg(F.max(F.struct("trade_date", "vendor_batch_id", "adjusted_close")).alias("last"))
              .select("ticker", "last.*"))
    usable = F.coalesce(F.col("adjusted_close") > 0, F.lit(False))
    searched = clean_prices(earlier.join(newest.where(~usable).select("ticker"), "ticker", "left_semi"))
    older = searched.groupBy("ticker").agg(F.max(F.struct("trade_date", "adjusted_close")).alias("last")).select("ticker", "last.*")
    columns = ["ticker", "trade_date", "vendor_batch_id", "adjusted_close"]
    needed = (prices.where(F.col("trade_date").between(start, end)).select(columns).unionByName(newest.where(usable).select(columns))
              .unionByName(older.withColumn("vendor_batch_id", F.lit(None).cast("string")).select(columns)))
    return ticker_daily_returns(needed).where(F.col("trade_date") >= start)


def price_vs_sma(prices: DataFrame, as_of, n: int = 50) -> DataFrame:
    """Latest clean adjusted close up to ``as_of`` against the mean of the
    latest ``n`` closes; both NULL with fewer than ``n`` rows.

    The rank filter becomes a per-partition top-n before the shuffle.
    """
    clean = clean_prices(prices.where(F.col("trade_date") <= as_date(as_of)))
    newest = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    recent = clean.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)
    agg = recent.groupBy("ticker").agg(
        F.max(F.struct("trade_date", "adjusted_close")).alias("_last"),
        F.count(F.lit(1)).alias("_rows"), F.avg("adjusted_close").alias("_mean"))
    sma = F.when(F.col("_rows") >= n, F.col("_mean"))
    return agg.select("ticker", F.col("_last.trade_date").alias("trade_date"),
                      F.col("_last.adjusted_close").alias("adjusted_close"), sma.alias("sma"),
                      (F.col("_last.adjusted_close") / sma - 1).alias("price_vs_sma"))
