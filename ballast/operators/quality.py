"""Data-quality checks over the warehouse tables.

All checks count over every stored row, repeats included. Each is one
aggregation that Spark combines map-side; the per-benchmark health page unions
its three sources into one shape so that a single shuffle serves all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballast.functions.columns import as_date

EXTREME_RETURN = 0.3
STALE_MONTHS = 18


def is_missing_weight(weight: Column) -> Column:
    """A constituent weight that is NULL or not above 0."""
    return weight.isNull() | (weight <= 0)


def is_extreme(ret: Column, limit: float = EXTREME_RETURN) -> Column:
    """An absolute return strictly above ``limit``; NULL never qualifies."""
    return F.coalesce(F.abs(ret) > F.lit(float(limit)), F.lit(False))


def benchmark_freshness(returns: DataFrame) -> DataFrame:
    """Newest trade date and row count per benchmark, newest first."""
    return (returns.groupBy("benchmark_id")
            .agg(F.max("trade_date").alias("latest_date"), F.count(F.lit(1)).alias("rows_loaded"))
            .orderBy(F.col("latest_date").desc_nulls_last(), F.col("benchmark_id")))


def data_quality_checks(constituents: DataFrame, returns_fx: DataFrame, fundamentals: DataFrame,
                        as_of) -> DataFrame:
    """Always three rows: missing or non-positive weights, extreme USD returns
    and fundamentals rows older than ``as_of`` − 18 months."""
    stale_before = F.add_months(as_date(as_of), -STALE_MONTHS)
    checks = [
        ("missing_constituent_weights", constituents, is_missing_weight(F.col("weight"))),
        ("extreme_returns", returns_fx, is_extreme(F.col("total_return_usd"))),
        ("stale_fundamentals", fundamentals, F.col("period_end_date") < stale_before),
    ]
    parts = [df.agg(F.count(F.when(cond, 1)).alias("issue_count"))
             .select(F.lit(name).alias("check_name"), "issue_count") for name, df, cond in checks]
    return reduce(DataFrame.unionByName, parts)


def extreme_returns_detail(returns_fx: DataFrame) -> DataFrame:
    """The USD return rows behind the extreme-returns count, unchanged."""
    return returns_fx.where(is_extreme(F.col("total_return_usd")))


def primary_key_check(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """Declared-key values that repeat or have a NULL part, per table.

    ``key_values`` is the key as text (dates as yyyy-mm-dd), NULL parts kept.
    """
    parts = []
    for name, df in tables.items():
        cols = list(keys[name])
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        parts.append(df.groupBy(*cols)
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .withColumn("has_null", any_null)
                     .where((F.col("row_count") > 1) | F.col("has_null"))
                     .select(F.lit(name).alias("table_name"),
                             F.array(*[F.col(c).cast("string") for c in cols]).alias("key_values"),
                             "row_count", "has_null"))
    return reduce(DataFrame.unionByName, parts)


def calendar_gaps(returns: DataFrame, max_days: int = 4) -> DataFrame:
    """Consecutive distinct dates of a benchmark more than ``max_days`` apart."""
    dates = returns.select("benchmark_id", "trade_date").where(
        F.col("trade_date").isNotNull()).distinct()
    by_date = Window.partitionBy("benchmark_id").orderBy("trade_date")
    return (dates.select("benchmark_id", F.lag("trade_date").over(by_date).alias("gap_start"),
                         F.col("trade_date").alias("gap_end"))
            .withColumn("gap_days", F.datediff("gap_end", "gap_start").cast("int"))
            .where(F.col("gap_days") > max_days))


def data_health_report(returns: DataFrame, returns_fx: DataFrame, constituents: DataFrame,
                       as_of) -> DataFrame:
    """Per benchmark in any of the three tables: freshness and lag of the raw
    returns, extreme USD returns and missing constituent weights."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    raw = returns.select("benchmark_id", F.col("trade_date").alias("d"), one.alias("r"),
                         zero.alias("x"), zero.alias("m"))
    usd = returns_fx.select("benchmark_id", F.lit(None).cast("date").alias("d"), zero.alias("r"),
                            F.when(is_extreme(F.col("total_return_usd")), one).otherwise(zero)
                            .alias("x"), zero.alias("m"))
    members = constituents.select("benchmark_id", F.lit(None).cast("date").alias("d"),
                                  zero.alias("r"), zero.alias("x"),
                                  F.when(is_missing_weight(F.col("weight")), one).otherwise(zero)
                                  .alias("m"))
    rows = raw.unionByName(usd).unionByName(members)
    return (rows.groupBy("benchmark_id")
            .agg(F.max("d").alias("latest_date"), F.sum("r").alias("rows_loaded"),
                 F.sum("x").alias("extreme_returns"), F.sum("m").alias("missing_weights"))
            .select("benchmark_id", "latest_date", "rows_loaded",
                    F.datediff(as_date(as_of), F.col("latest_date")).cast("int").alias("lag_days"),
                    "extreme_returns", "missing_weights"))


def price_resend_conflicts(prices: DataFrame) -> DataFrame:
    """Price keys ``(ticker, trade_date)`` sent more than once whose closes
    disagree (different values, or a value and a NULL), with the batch the
    clean price series keeps (the greatest ``vendor_batch_id``)."""
    c = F.col("close_price")
    agg = prices.groupBy("ticker", "trade_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("vendor_batch_id").alias("batches"),
        F.count(c).alias("_valued"), F.min(c).alias("min_close"), F.max(c).alias("max_close"),
        F.max("vendor_batch_id").alias("kept_batch"))
    conflict = (F.col("rows") > 1) & ((F.col("min_close") < F.col("max_close"))
                                      | ((F.col("_valued") > 0) & (F.col("_valued") < F.col("rows"))))
    return agg.where(conflict).select("ticker", "trade_date", "rows", "batches", "min_close",
                                      "max_close", "kept_batch")


#: Rows that a history needs before anything is judged by it.
LEAST_HISTORY = 252
#: Size of the quantile sketches; their ranks are off by some 0.3% at most.
SKETCH_SIZE = 1024


def monthly_sketches(returns_fx: DataFrame) -> DataFrame:
    """(benchmark_id, load_month, sketch, rows): a quantile sketch of all returns that a month's loads delivered."""
    return (returns_fx.where("total_return_usd is not null")
            .groupBy("benchmark_id", F.trunc("load_timestamp", "month").alias("load_month"))
            .agg(F.kll_sketch_agg_double("total_return_usd", SKETCH_SIZE).alias("sketch"), F.count(F.lit(1)).alias("rows")))


def return_outliers(loads: DataFrame, sketches: DataFrame, fences: float = 3.0) -> DataFrame:
    """Rows of ``loads`` far outside the quartiles of what was loaded for their benchmark in earlier months.

    ``sketches`` are the monthly ones of the loads and of all earlier months, so no earlier row is read.
    Benchmarks with less than a year of history aren't judged.
    """
    before = Window.partitionBy("benchmark_id").orderBy("load_month").rowsBetween(Window.unboundedPreceding, -1)
    merged = (sketches.withColumn("history", F.sum("rows").over(before)).withColumn("past", F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(before))
              .where(F.col("history") >= LEAST_HISTORY))
    quartile = lambda rank: F.kll_sketch_get_quantile_double("past", F.lit(rank))
    judged = merged.select("benchmark_id", "load_month", "history", quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    margin, r = fences * (F.col("q3") - F.col("q1")), F.col("total_return_usd")
    return (loads.withColumn("load_month", F.trunc("load_timestamp", "month")).join(judged, ["benchmark_id", "load_month"])
            .where((r < F.col("q1") - margin) | (r > F.col("q3") + margin))
            .select("benchmark_id", "trade_date", "load_timestamp", "total_return_usd", "history", "q1", "q3"))
