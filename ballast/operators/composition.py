"""Benchmark composition: constituents, fundamentals and attribution.

"Newest snapshot" is the single greatest ``as_of_date`` of the whole
constituents table (a benchmark whose last snapshot is older drops out); it is
a scalar subquery, not a value brought to the driver. Constituents are joined
to dated facts through ``interval_join``, which adds a month bucket to the join
key so that long histories do not become a cross product per benchmark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballast.functions.columns import as_date, compound
from ballast.operators.joins import interval_join
from ballast.operators.performance import returns_between

RATIOS = ("pe_ratio", "pb_ratio", "dividend_yield", "revenue_growth")
WEIGHTED = ("weighted_pe", "weighted_pb", "weighted_dividend_yield", "weighted_revenue_growth")


def _fundamentals_preference() -> list[Column]:
    """Among rows of one ticker and period: restated first, then the smallest
    source, then the greatest ratios with NULLs losing."""
    return ([(F.col("source") == "restated").desc_nulls_last(), F.col("source").asc_nulls_last()]
            + [F.col(r).desc_nulls_last() for r in RATIOS])


def latest_fundamentals(fundamentals: DataFrame) -> DataFrame:
    """The newest fundamentals row of each exact ticker text.

    The rank filter runs as a per-partition top-1 before the shuffle.
    """
    order = Window.partitionBy("ticker").orderBy(F.col("period_end_date").desc(),
                                                 *_fundamentals_preference())
    return (fundamentals.withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") == 1).drop("_rn"))


def newest_snapshot(constituents: DataFrame) -> DataFrame:
    """Constituent rows on the greatest snapshot date of the table."""
    newest = constituents.agg(F.max("as_of_date")).scalar()
    return constituents.where(F.col("as_of_date") == newest)


def latest_constituents(constituents: DataFrame, master: DataFrame) -> DataFrame:
    """Members on the newest snapshot of benchmarks in the master, with names,
    presented by benchmark then weight descending (NULLs last)."""
    names = master.select("benchmark_id", "benchmark_name")
    return (newest_snapshot(constituents).join(names, "benchmark_id", "inner")
            .select("as_of_date", "benchmark_id", "benchmark_name", "ticker", "weight", "sector",
                    "country")
            .orderBy("benchmark_id", F.col("weight").desc_nulls_last()))


def _weighted_sums(weight: Column) -> list[Column]:
    return [F.sum(weight * F.col(r)).alias(w) for r, w in zip(RATIOS, WEIGHTED)]


def weighted_fundamentals(constituents: DataFrame, fundamentals: DataFrame,
                          master: DataFrame) -> DataFrame:
    """Σ weight × ratio on the newest snapshot, from members' latest fundamentals.

    Not renormalised: members without fundamentals or with NULL ratios add
    nothing. P/E is an arithmetic weighted sum.
    """
    names = master.select("benchmark_id", "benchmark_name")
    members = newest_snapshot(constituents).join(names, "benchmark_id", "inner")
    facts = latest_fundamentals(fundamentals).select("ticker", *RATIOS)
    return (members.select("benchmark_id", "benchmark_name", "ticker", "weight")
            .join(facts, "ticker", "inner")
            .groupBy("benchmark_id", "benchmark_name").agg(*_weighted_sums(F.col("weight"))))


def top_constituents(constituents: DataFrame, master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest newest-snapshot members per benchmark; ties by ticker,
    sector, country."""
    names = master.select("benchmark_id")
    members = newest_snapshot(constituents).join(names, "benchmark_id", "inner")
    order = Window.partitionBy("benchmark_id").orderBy(
        F.col("weight").desc_nulls_last(), F.col("ticker").asc_nulls_last(),
        F.col("sector").asc_nulls_last(), F.col("country").asc_nulls_last())
    return (members.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("benchmark_id", "rank", "ticker", "weight", "sector", "country"))


def sector_country_exposure(constituents: DataFrame, master: DataFrame) -> DataFrame:
    """Newest-snapshot weight per benchmark by sector, by country, by both and
    in total, as one grouping-sets aggregation."""
    names = master.select("benchmark_id")
    members = newest_snapshot(constituents).join(names, "benchmark_id", "inner")
    b, s, c = F.col("benchmark_id"), F.col("sector"), F.col("country")
    grouped = members.groupingSets([[b, s], [b, c], [b, s, c], [b]], b, s, c).agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"),
        F.count(F.lit(1)).alias("members"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 1, "sector").when(F.col("_gid") == 2, "country")
             .when(F.col("_gid") == 0, "sector_country").otherwise("total"))
    return grouped.select("benchmark_id", level.alias("level"), "sector", "country", "weight",
                          "members")


def weight_drift(constituents: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Per benchmark and ticker: summed weight on the benchmark's newest
    snapshot against a comparison weight, and their difference.

    Without ``targets`` the comparison is the benchmark's previous snapshot
    (``previous_date`` is NULL when there is none). ``targets``
    (``benchmark_id, ticker, weight``) sets explicit comparison weights; then
    ``previous_date`` is NULL. Absence and NULL weights count 0 on either side.
    """
    dates = (constituents.groupBy("benchmark_id")
             .agg(F.slice(F.sort_array(F.collect_set("as_of_date"), asc=False), 1, 2).alias("_d"))
             .select("benchmark_id", F.col("_d")[0].alias("_now"),
                     F.try_element_at("_d", F.lit(2)).alias("_prev")))
    w = F.coalesce(F.col("weight"), F.lit(0.0))
    if targets is not None:
        now = (constituents.join(dates, "benchmark_id", "inner")
               .where(F.col("as_of_date") == F.col("_now"))
               .select("benchmark_id", "ticker", "_now", w.alias("_w"), F.lit(0.0).alias("_t")))
        ref = (targets.join(dates, "benchmark_id", "inner")
               .select("benchmark_id", "ticker", "_now", F.lit(0.0).alias("_w"), w.alias("_t")))
        agg = now.unionByName(ref).groupBy("benchmark_id", "ticker", "_now").agg(
            F.sum("_w").alias("weight_now"), F.sum("_t").alias("weight_prev"))
        return agg.select("benchmark_id", "ticker", F.col("_now").alias("as_of_date"),
                          F.lit(None).cast("date").alias("previous_date"), "weight_now", "weight_prev",
                          (F.col("weight_now") - F.col("weight_prev")).alias("drift"))
    # one row per snapshot that counts, so that the join's key is (benchmark, date) and a benchmark with a long
    # history doesn't meet in one task
    snapshots = dates.select("benchmark_id", "_now", "_prev",
                             F.explode(F.array_compact(F.array("_now", "_prev"))).alias("as_of_date"))
    rows = constituents.join(snapshots, ["benchmark_id", "as_of_date"], "inner")
    agg = rows.groupBy("benchmark_id", "ticker", "_now", "_prev").agg(
        F.sum(F.when(F.col("as_of_date") == F.col("_now"), w).otherwise(0.0)).alias("weight_now"),
        F.sum(F.when(F.col("as_of_date") == F.col("_prev"), w).otherwise(0.0)).alias("weight_prev"))
    return agg.select("benchmark_id", "ticker", F.col("_now").alias("as_of_date"),
                      F.col("_prev").alias("previous_date"), "weight_now", "weight_prev",
                      (F.col("weight_now") - F.col("weight_prev")).alias("drift"))


def constituent_turnover(constituents: DataFrame) -> DataFrame:
    """Per benchmark and snapshot with a previous one: members now, tickers
    added and removed, and one-way turnover ``½ Σ |w_now − w_prev|`` over the
    union of both snapshots' tickers (weights summed per ticker, NULL as 0).

    Snapshot dates per benchmark are few (one per rebalance), so the window
    that pairs each date with the previous one is small; the member rows meet
    their two snapshots through equi-joins on ``(benchmark_id, date)``.
    """
    w = constituents.groupBy("benchmark_id", "as_of_date", "ticker").agg(
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("_w"))
    dates = (constituents.select("benchmark_id", "as_of_date").distinct()
             .withColumn("_prev", F.lag("as_of_date").over(
                 Window.partitionBy("benchmark_id").orderBy("as_of_date")))
             .where(F.col("_prev").isNotNull()))
    now = (w.join(dates, ["benchmark_id", "as_of_date"], "inner")
           .select("benchmark_id", "as_of_date", "_prev", "ticker", F.col("_w").alias("_now_w"),
                   F.lit(0.0).alias("_prev_w"), F.lit(1).alias("_in_now"), F.lit(0).alias("_in_prev")))
    before = (w.join(dates.select("benchmark_id", F.col("as_of_date").alias("_next"),
                                  F.col("_prev").alias("as_of_date")), ["benchmark_id", "as_of_date"], "inner")
              .select("benchmark_id", F.col("_next").alias("as_of_date"),
                      F.col("as_of_date").alias("_prev"), "ticker", F.lit(0.0).alias("_now_w"),
                      F.col("_w").alias("_prev_w"), F.lit(0).alias("_in_now"), F.lit(1).alias("_in_prev")))
    per_ticker = (now.unionByName(before)
                  .groupBy("benchmark_id", "as_of_date", "_prev", "ticker")
                  .agg(F.sum("_now_w").alias("_now_w"), F.sum("_prev_w").alias("_prev_w"),
                       F.max("_in_now").alias("_in_now"), F.max("_in_prev").alias("_in_prev")))
    return (per_ticker.groupBy("benchmark_id", "as_of_date", "_prev").agg(
        F.sum("_in_now").cast("long").alias("members"),
        F.count(F.when((F.col("_in_now") == 1) & (F.col("_in_prev") == 0), 1)).alias("added"),
        F.count(F.when((F.col("_in_now") == 0) & (F.col("_in_prev") == 1), 1)).alias("removed"),
        (F.sum(F.abs(F.col("_now_w") - F.col("_prev_w"))) * 0.5).alias("turnover"))
        .select("benchmark_id", "as_of_date", F.col("_prev").alias("previous_date"), "members",
                "added", "removed", "turnover"))


def fundamentals_intervals(fundamentals: DataFrame) -> DataFrame:
    """One preferred row per ticker and period, valid from its period end until
    the ticker's next period end (open for the last)."""
    pick = Window.partitionBy("ticker", "period_end_date").orderBy(*_fundamentals_preference())
    one = (fundamentals.withColumn("_rn", F.row_number().over(pick))
           .where(F.col("_rn") == 1).drop("_rn"))
    nxt = Window.partitionBy("ticker").orderBy("period_end_date")
    return one.withColumn("valid_until", F.lead("period_end_date").over(nxt))


def valuation_trend(constituents: DataFrame, fundamentals: DataFrame, master: DataFrame) -> DataFrame:
    """The weighted ratios of ``weighted_fundamentals`` on every snapshot date,
    each member using the last fundamentals with period end on or before it.

    An as-of join: fundamentals become validity intervals and meet the
    constituents through ``interval_join``. Period ends are not publication
    dates, so this can look slightly ahead.
    """
    members = (constituents.join(master.select("benchmark_id"), "benchmark_id", "left_semi")
               .select("benchmark_id", "as_of_date", "ticker", "weight"))
    facts = fundamentals_intervals(fundamentals).select("ticker", "period_end_date", "valid_until",
                                                        *RATIOS)
    joined = interval_join(members, facts, ["ticker"], "as_of_date", "period_end_date",
                           "valid_until", end_inclusive=False)
    return joined.groupBy("benchmark_id", "as_of_date").agg(*_weighted_sums(F.col("weight")))


def attribution_fact(returns_fx: DataFrame, constituents: DataFrame, fundamentals: DataFrame,
                     master: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Each USD return day from ``as_of`` − ``months`` on (no upper bound) times
    the members valid that day, with the latest fundamentals of each ticker.

    Membership includes both ends, so a rebalance day matches the old and the
    new snapshot. Fundamentals are the latest overall (all rows tied on the
    newest period), which looks ahead; sector and country come from them. The
    return is the benchmark's, repeated per member.
    """
    start = F.add_months(as_date(as_of), -months)
    days = (returns_fx.where(F.col("trade_date") >= start)
            .join(master.select("benchmark_id", "benchmark_name"), "benchmark_id", "inner")
            .select("benchmark_id", "benchmark_name", "trade_date", "total_return_usd"))
    newest = Window.partitionBy("ticker").orderBy(F.col("period_end_date").desc())
    facts = (fundamentals.withColumn("_rk", F.rank().over(newest)).where(F.col("_rk") == 1)
             .select("ticker", "pe_ratio", "revenue_growth", "sector", "country"))
    # fundamentals meet the members, not the far larger product of days and members
    members = (constituents.select("benchmark_id", "ticker", "weight", "as_of_date", "next_rebalance_date")
               .where(F.col("next_rebalance_date").isNull() | (F.col("next_rebalance_date") >= start))
               .join(facts, "ticker", "left"))
    return (interval_join(days, members, ["benchmark_id"], "trade_date", "as_of_date", "next_rebalance_date",
                          end_inclusive=True, lower=start)
            .select("trade_date", "benchmark_id", "benchmark_name", "ticker", "weight",
                    "total_return_usd", "pe_ratio", "revenue_growth", "sector", "country"))


def member_returns(constituents: DataFrame, prices: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Weight and own price return of each benchmark member and day in ``[as_of − months, as_of]``.

    Membership is half-open, so a rebalance day uses the new snapshot only.
    """
    end = as_date(as_of)
    start = F.add_months(end, -months)
    rets = returns_between(prices, start, end).select("ticker", "trade_date", "daily_return")
    members = constituents.select("benchmark_id", "ticker", "weight", "sector", "country", "as_of_date", "next_rebalance_date")
    return interval_join(rets, members, ["ticker"], "trade_date", "as_of_date",
                         "next_rebalance_date", end_inclusive=False, lower=start, upper=end)


def return_attribution(constituents: DataFrame, prices: DataFrame, as_of, by: str,
                       months: int = 6) -> DataFrame:
    """Daily Σ weight × own price return per benchmark and ``by`` (sector or
    country) over ``[as_of − months, as_of]``.

    NULL ``by`` values form their own group; NULL weights add nothing.
    """
    if by not in ("sector", "country"):
        raise ValueError("by must be 'sector' or 'country'")
    return (member_returns(constituents, prices, as_of, months).groupBy("benchmark_id", "trade_date", by)
            .agg(F.sum(F.col("weight") * F.col("daily_return")).alias("contribution"),
                 F.count(F.lit(1)).alias("members")))


def _linking(x: Column) -> Column:
    """ln(1 + x) / x, which is 1 at 0."""
    return F.when(x == 0, 1.0).otherwise(F.log1p(x) / x)


def linked_attribution(constituents: DataFrame, prices: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Each benchmark's compounded return over the period, split by sector and by country.

    Daily contributions add up within a day, but not over days that compound. Each
    day's are therefore scaled by a logarithmic coefficient, after which those of
    a dimension sum to the total. A day that loses everything has no logarithm: the
    contributions of its benchmark are NULL.
    """
    daily = (member_returns(constituents, prices, as_of, months).groupBy("benchmark_id", "trade_date", "sector", "country")
             .agg(F.coalesce(F.sum(F.col("weight") * F.col("daily_return")), F.lit(0.0)).alias("part")))
    in_day = Window.partitionBy("benchmark_id", "trade_date")
    scaled = (daily.withColumn("day", F.sum("part").over(in_day))
              .withColumn("scaled", F.col("part") * F.when(F.col("day") > -1, _linking(F.col("day")))))
    totals = (scaled.groupBy("benchmark_id", "trade_date").agg(F.first("day").alias("day"))
              .groupBy("benchmark_id").agg(compound(F.col("day")).alias("total"), F.min("day").alias("worst")))
    dimensions = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in ("sector", "country"))))
    by_name = (scaled.groupBy("benchmark_id", "sector", "country").agg(F.sum("scaled").alias("scaled"))
               .select("benchmark_id", dimensions.alias("d"), "scaled").groupBy("benchmark_id", "d.dimension", "d.name").agg(F.sum("scaled").alias("scaled")))
    whole = F.when(F.col("worst") > -1, F.col("scaled") / _linking(F.col("total")))
    return (by_name.join(totals, "benchmark_id")
            .select("benchmark_id", "dimension", "name", F.round(whole, 8).alias("contribution"), F.round("total", 8).alias("total_return")))
