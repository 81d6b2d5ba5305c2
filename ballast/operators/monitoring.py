"""Cross-asset monitoring: which listed benchmarks deliver returns, coverage
per asset class, alerts, narrative lines, recency and class returns.

The universe is a parameter table (a few rows per listed benchmark). It is
de-duplicated before any join, and the return panel is reduced to distinct
benchmark ids (or one row per benchmark and date) with map-side combining
before it meets the universe, so the large side is never replicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballast.functions.columns import as_date, capitalized, date_text, percent_text

COVERAGE_THRESHOLD = 0.8


def listed_benchmarks(universe: DataFrame) -> DataFrame:
    """Distinct ``(asset_class, benchmark_id)`` listings with an id."""
    return (universe.where(F.col("benchmark_id").isNotNull())
            .select("asset_class", "benchmark_id").distinct())


def universe_returns(daily_returns: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """All monitoring returns on or before ``as_of`` of the benchmarks each
    class lists; a benchmark in two classes appears in both. No lower bound."""
    upto = daily_returns.where(F.col("as_of_date") <= as_date(as_of))
    return (upto.join(listed_benchmarks(universe), "benchmark_id", "inner")
            .select("asset_class", "as_of_date", "benchmark_id", "daily_return"))


def standardize_returns(fetched: DataFrame | dict[str, DataFrame]) -> DataFrame:
    """The standard long shape ``asset_class, as_of_date, benchmark_id, return``.

    Takes the long output of ``universe_returns``, or a mapping of asset class
    to a fetched frame, and only renames ``daily_return`` to ``return``.
    """
    def shape(df: DataFrame, asset_class=None) -> DataFrame:
        cols = {c.lower(): c for c in df.columns}
        ret = cols.get("daily_return", cols.get("return"))
        cls = F.col(cols["asset_class"]) if asset_class is None else F.lit(asset_class)
        return df.select(cls.cast("string").alias("asset_class"),
                         F.col(cols["as_of_date"]).cast("date").alias("as_of_date"),
                         F.col(cols["benchmark_id"]).cast("string").alias("benchmark_id"),
                         F.col(ret).cast("double").alias("return"))

    if isinstance(fetched, DataFrame):
        return shape(fetched)
    frames = [shape(df, name) for name, df in fetched.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def universe_coverage(daily_returns: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Per asset class: ``expected`` listings (repeats included), ``actual``
    distinct listed ids seen on or before ``as_of``, and their ratio (1.0 when
    nothing is listed). Coverage means "ever seen": no lower date bound."""
    seen = (daily_returns.where(F.col("as_of_date") <= as_date(as_of))
            .select("benchmark_id").distinct())
    actual = (listed_benchmarks(universe).join(seen, "benchmark_id", "inner")
              .groupBy("asset_class").agg(F.count(F.lit(1)).alias("actual")))
    expected = universe.groupBy("asset_class").agg(F.count("benchmark_id").alias("expected"))
    e, a = F.col("expected"), F.coalesce(F.col("actual"), F.lit(0).cast("long"))
    return (expected.join(actual, "asset_class", "left")
            .select("asset_class", e.alias("expected"), a.alias("actual"),
                    F.when(e == 0, F.lit(1.0)).otherwise(a / e).alias("coverage")))


def coverage_alerts(coverage: DataFrame, as_of, threshold: float = COVERAGE_THRESHOLD) -> DataFrame:
    """One alert (title and body) per class strictly below ``threshold``."""
    p = percent_text(F.col("coverage"), 1)
    d = date_text(as_date(as_of))
    cls = F.col("asset_class")
    title = F.concat(F.lit("Data quality alert: "), cls, F.lit(" coverage "), p, F.lit(" on "), d)
    body = F.concat(F.lit("Data coverage for "), cls, F.lit(" fell below the threshold on "), d,
                    F.lit(".\n\n- Coverage: "), p,
                    F.lit("\n\nPlease review data ingestion and vendor feeds."))
    return (coverage.where(F.col("coverage") < F.lit(float(threshold)))
            .select("asset_class", "coverage", title.alias("title"), body.alias("body")))


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """``- **Equity**: coverage 100.0% (3 of 3 benchmarks)`` per class."""
    line = F.concat(F.lit("- **"), capitalized(F.col("asset_class")), F.lit("**: coverage "),
                    percent_text(F.col("coverage"), 1), F.lit(" ("), F.col("actual").cast("string"),
                    F.lit(" of "), F.col("expected").cast("string"), F.lit(" benchmarks)"))
    return coverage.select("asset_class", line.alias("line"))


def recency_check(daily_returns: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Per listing: days from the last monitoring row to ``as_of``; stale when
    never seen or beyond the class's allowed lag (the smallest listed)."""
    end = as_date(as_of)
    last = (daily_returns.where(F.col("as_of_date") <= end)
            .groupBy("benchmark_id").agg(F.max("as_of_date").alias("last_date")))
    listings = (universe.where(F.col("benchmark_id").isNotNull())
                .groupBy("asset_class", "benchmark_id")
                .agg(F.min("max_lag_days").alias("max_lag_days")))
    lag = F.datediff(end, F.col("last_date")).cast("int")
    return (listings.join(last, "benchmark_id", "left")
            .select("asset_class", "benchmark_id", F.col("max_lag_days").cast("int").alias("max_lag_days"),
                    "last_date", lag.alias("lag_days"),
                    (F.col("last_date").isNull() | (lag > F.col("max_lag_days"))).alias("stale")))


def benchmark_series(daily_returns: DataFrame) -> DataFrame:
    """One row per ``(benchmark_id, as_of_date)`` that has any row; ``ret`` is
    the mean of its non-NULL returns (so exact copies count once)."""
    return (daily_returns.groupBy("benchmark_id", "as_of_date")
            .agg(F.avg("daily_return").alias("ret")))


def class_daily_returns(daily_returns: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Equal-weight daily return of each class over its listed benchmarks
    that have a return that day; ``benchmarks`` counts them."""
    series = (benchmark_series(daily_returns.where(F.col("as_of_date") <= as_date(as_of)))
              .where(F.col("ret").isNotNull()))
    return (series.join(listed_benchmarks(universe), "benchmark_id", "inner")
            .groupBy("asset_class", "as_of_date")
            .agg(F.avg("ret").alias("class_return"), F.count(F.lit(1)).alias("benchmarks")))
