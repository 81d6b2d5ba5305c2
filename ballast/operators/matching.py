"""Which index a portfolio's shares resemble.

The overlap of a portfolio and an index is the sum, over the tickers both
have, of the smaller of the two weights: 1 for the same mix, 0 without a
common ticker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballast.functions.columns import as_date


def member_weights(constituents: DataFrame, as_of) -> DataFrame:
    """(benchmark_id, ticker, member_weight): the members on a date, with weights that add up to 1 per benchmark."""
    day = as_date(as_of)
    members = (constituents.where((F.col("as_of_date") <= day) & F.col("ticker").isNotNull() & (F.col("weight") > 0)
                                  & (F.col("next_rebalance_date").isNull() | (F.col("next_rebalance_date") > day)))
               .groupBy("benchmark_id", "ticker").agg(F.max("weight").alias("weight")))
    whole = F.sum("weight").over(Window.partitionBy("benchmark_id"))
    return members.select("benchmark_id", "ticker", (F.col("weight") / whole).alias("member_weight"))


def closest_benchmark(holdings: DataFrame, constituents: DataFrame, as_of) -> DataFrame:
    """Per portfolio with shares, the benchmark of greatest overlap; of equal ones that with the smaller id.

    Lots are summed per symbol before anything else, so a very large portfolio
    shuffles no more rows than there are symbols. A ticker that many
    portfolios hold meets its indices in a join on plain shuffles, which
    adaptive execution can split.
    """
    members = member_weights(constituents, as_of)
    held = (holdings.groupBy("portfolio_id", F.col("symbol").alias("ticker")).agg(F.sum(F.col("quantity") * F.col("price")).alias("value"))
            .where("value > 0").join(members.select("ticker").distinct(), "ticker", "left_semi"))
    whole = F.sum("value").over(Window.partitionBy("portfolio_id"))
    shares = held.select("portfolio_id", "ticker", (F.col("value") / whole).alias("share"))
    pairs = shares.join(members, "ticker").groupBy("portfolio_id", "benchmark_id").agg(
        F.round(F.sum(F.least("share", "member_weight")), 8).alias("overlap"), F.count(F.lit(1)).alias("common_tickers"))
    best = F.row_number().over(Window.partitionBy("portfolio_id").orderBy(F.desc("overlap"), "benchmark_id"))
    return (pairs.withColumn("_rank", best).where("_rank = 1")
            .select("portfolio_id", "benchmark_id", "overlap", "common_tickers"))
