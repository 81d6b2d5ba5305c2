"""Trading days that a benchmark's feed skipped, judged by the benchmarks of its market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_trading_days(returns: DataFrame, master: DataFrame) -> DataFrame:
    """Days on which most of a market reported, but an active benchmark of it didn't.

    A benchmark is active from its first to its last reported day. Its market is its currency; those
    without a master row form one market. Days on which half of the market or less reports are taken as its holidays.

    Active benchmarks are counted from their first and last days, and reports by day. Only the days
    of a market are then spread over its benchmarks, within each one's active time.
    """
    reported = returns.select("benchmark_id", "trade_date").distinct()
    markets = master.select("benchmark_id", "currency").dropDuplicates(["benchmark_id"])
    spans = (reported.groupBy("benchmark_id").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
             .join(markets, "benchmark_id", "left").withColumn("market", F.coalesce("currency", F.lit(""))).drop("currency"))
    by_day = (reported.join(spans.select("benchmark_id", "market"), "benchmark_id")
              .groupBy("market", "trade_date").agg(F.count("*").alias("reporting")))
    days = by_day.groupBy("market").agg(F.sort_array(F.collect_list(F.struct("trade_date", "reporting"))).alias("days"))
    active = (spans.join(days, "market").select("benchmark_id", "market", "first", "last", F.explode("days").alias("day"))
              .where(F.col("day.trade_date").between(F.col("first"), F.col("last")))
              .select("benchmark_id", "market", "day.trade_date", "day.reporting"))
    counts = active.groupBy("market", "trade_date").agg(F.count("*").alias("active"))
    return (active.join(counts, ["market", "trade_date"]).where(2 * F.col("reporting") > F.col("active"))
            .join(reported, ["benchmark_id", "trade_date"], "left_anti")
            .select("benchmark_id", "trade_date", "active", "reporting"))
