"""Published benchmark queries: performance, composition and data quality,
read from a warehouse folder with the declared schemas."""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballast.jobs.common import DEFAULT_AS_OF, output_root, warehouse_key
from ballast.operators import as_known as K
from ballast.operators import calendars as CA
from ballast.operators import composition as C
from ballast.operators import performance as PF
from ballast.operators import quality as Q
from ballast.sources.batches import BatchTable
from ballast.sources.schemas import PRIMARY_KEYS
from ballast.sources.typed_scan import typed_scan


def typed_scan_benchmark_returns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Raw benchmark returns with the declared schema, NaN as NULL."""
    return typed_scan(spark, "benchmark_returns", warehouse)


def fx_normalized_returns(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return PF.fx_normalized_returns(typed_scan(spark, "benchmark_returns", warehouse),
                                    typed_scan(spark, "benchmark_master", warehouse), as_of, 12)


def fx_true_usd_returns(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each benchmark's daily USD return by true currency conversion."""
    return PF.true_usd_returns(typed_scan(spark, "benchmark_returns", warehouse))


def monthly_returns(spark: SparkSession, warehouse: str) -> DataFrame:
    return PF.monthly_returns(typed_scan(spark, "benchmark_returns_fx", warehouse))


def monthly_drawdown(spark: SparkSession, warehouse: str) -> DataFrame:
    return PF.monthly_drawdown(typed_scan(spark, "benchmark_returns_fx", warehouse))


def drawdown_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return PF.drawdown_summary(typed_scan(spark, "benchmark_returns_fx", warehouse))


def trailing_returns(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return PF.trailing_returns(typed_scan(spark, "benchmark_returns_fx", warehouse), as_of)


def benchmark_overview(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return PF.benchmark_overview(typed_scan(spark, "benchmark_returns_fx", warehouse),
                                 typed_scan(spark, "benchmark_master", warehouse), as_of)


def ticker_daily_returns(spark: SparkSession, warehouse: str) -> DataFrame:
    return PF.ticker_daily_returns(typed_scan(spark, "prices_snapshots", warehouse))


def price_vs_sma(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return PF.price_vs_sma(typed_scan(spark, "prices_snapshots", warehouse), as_of, 50)


def latest_constituents(spark: SparkSession, warehouse: str) -> DataFrame:
    return C.latest_constituents(typed_scan(spark, "benchmark_constituents", warehouse),
                                 typed_scan(spark, "benchmark_master", warehouse))


def latest_fundamentals(spark: SparkSession, warehouse: str) -> DataFrame:
    return C.latest_fundamentals(typed_scan(spark, "constituent_fundamentals", warehouse))


def weighted_fundamentals(spark: SparkSession, warehouse: str) -> DataFrame:
    return C.weighted_fundamentals(typed_scan(spark, "benchmark_constituents", warehouse),
                                   typed_scan(spark, "constituent_fundamentals", warehouse),
                                   typed_scan(spark, "benchmark_master", warehouse))


def attribution_fact(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return C.attribution_fact(typed_scan(spark, "benchmark_returns_fx", warehouse),
                              typed_scan(spark, "benchmark_constituents", warehouse),
                              typed_scan(spark, "constituent_fundamentals", warehouse),
                              typed_scan(spark, "benchmark_master", warehouse), as_of, 6)


def top_constituents(spark: SparkSession, warehouse: str) -> DataFrame:
    return C.top_constituents(typed_scan(spark, "benchmark_constituents", warehouse),
                              typed_scan(spark, "benchmark_master", warehouse), 10)


def sector_country_exposure(spark: SparkSession, warehouse: str) -> DataFrame:
    return C.sector_country_exposure(typed_scan(spark, "benchmark_constituents", warehouse),
                                     typed_scan(spark, "benchmark_master", warehouse))


def weight_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    return C.weight_drift(typed_scan(spark, "benchmark_constituents", warehouse))


def valuation_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    return C.valuation_trend(typed_scan(spark, "benchmark_constituents", warehouse),
                             typed_scan(spark, "constituent_fundamentals", warehouse),
                             typed_scan(spark, "benchmark_master", warehouse))


def return_attribution_sector(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return C.return_attribution(typed_scan(spark, "benchmark_constituents", warehouse),
                                typed_scan(spark, "prices_snapshots", warehouse), as_of, "sector", 6)


def return_attribution_country(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return C.return_attribution(typed_scan(spark, "benchmark_constituents", warehouse),
                                typed_scan(spark, "prices_snapshots", warehouse), as_of, "country", 6)


def benchmark_freshness(spark: SparkSession, warehouse: str) -> DataFrame:
    return Q.benchmark_freshness(typed_scan(spark, "benchmark_returns", warehouse))


def data_quality_checks(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Q.data_quality_checks(typed_scan(spark, "benchmark_constituents", warehouse),
                                 typed_scan(spark, "benchmark_returns_fx", warehouse),
                                 typed_scan(spark, "constituent_fundamentals", warehouse), as_of)


def extreme_returns_detail(spark: SparkSession, warehouse: str) -> DataFrame:
    return Q.extreme_returns_detail(typed_scan(spark, "benchmark_returns_fx", warehouse))


def primary_key_check(spark: SparkSession, warehouse: str) -> DataFrame:
    tables = {name: typed_scan(spark, name, warehouse) for name in PRIMARY_KEYS}
    return Q.primary_key_check(tables, PRIMARY_KEYS)


def calendar_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    return Q.calendar_gaps(typed_scan(spark, "benchmark_returns", warehouse), 4)


def data_health_report(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return Q.data_health_report(typed_scan(spark, "benchmark_returns", warehouse),
                                typed_scan(spark, "benchmark_returns_fx", warehouse),
                                typed_scan(spark, "benchmark_constituents", warehouse), as_of)


def constituent_turnover(spark: SparkSession, warehouse: str) -> DataFrame:
    return C.constituent_turnover(typed_scan(spark, "benchmark_constituents", warehouse))


def price_resend_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    return Q.price_resend_conflicts(typed_scan(spark, "prices_snapshots", warehouse))


def drawdown_as_known(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every version of the monthly drawdown report, with the loads that changed it."""
    return K.drawdown_as_known(typed_scan(spark, "benchmark_returns_fx", warehouse))


def missing_trading_days(spark: SparkSession, warehouse: str) -> DataFrame:
    return CA.missing_trading_days(typed_scan(spark, "benchmark_returns", warehouse), typed_scan(spark, "benchmark_master", warehouse))


def linked_attribution(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What each sector and each country added to a benchmark's compounded return."""
    return C.linked_attribution(typed_scan(spark, "benchmark_constituents", warehouse),
                                typed_scan(spark, "prices_snapshots", warehouse), as_of, 6)


SKETCHES = "benchmark_id string, load_month date, sketch binary, rows long, run long"
OUTLIERS = ("benchmark_id string, trade_date date, load_timestamp timestamp, total_return_usd double, history long, "
            "q1 double, q3 double, run long")


def return_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Judge the USD returns loaded since the last run, and return the outliers of all runs.

    Kept between runs are a quantile sketch per benchmark and month of loading, and the outliers found. A run
    reads the newest month again, which may have been incomplete, and what came after it. Its results count
    once its sketches are written, so a run that stopped before is simply repeated.
    """
    folder = os.path.join(output_root(spark), "return_outliers", warehouse_key(warehouse))
    history, outliers = BatchTable(spark, f"{folder}/sketches", SKETCHES), BatchTable(spark, f"{folder}/outliers", OUTLIERS)

    def newest(table: BatchTable, month: str) -> DataFrame:
        runs = history.read().groupBy("load_month").agg(F.max("run").alias("run"))
        return table.read().withColumn("load_month", F.expr(month)).join(F.broadcast(runs), ["load_month", "run"])

    since = history.read().agg(F.max("load_month")).first()[0]
    loads = typed_scan(spark, "benchmark_returns_fx", warehouse)
    if since:
        loads = loads.where(F.col("load_timestamp") >= F.lit(since).cast("timestamp"))
    run, sketches = F.lit(time.time_ns()).alias("run"), Q.monthly_sketches(loads)
    earlier = newest(history, "load_month").where(F.col("load_month") < F.lit(since)).select(sketches.columns)
    outliers.append(Q.return_outliers(loads, earlier.unionByName(sketches)).select("*", run))
    history.append(sketches.select("*", run))
    return newest(outliers, "trunc(load_timestamp, 'month')").select(
        "benchmark_id", "trade_date", "load_timestamp", "total_return_usd", "history", "q1", "q3")
