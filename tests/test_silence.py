"""Alerts for benchmarks that stop delivering, from a stream of loads in any order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ballast.sources.schemas import TABLE_SCHEMAS
from ballast.streaming import monitors, silence

UNIVERSE = "asset_class string, benchmark_id string, frequency string, max_lag_days int"


def at(day, hour=20):
    return dt.datetime(2026, 1, day, hour)


@pytest.mark.parametrize("day, lag, due", [(5, 2, 8), (9, 2, 14), (10, 2, 14), (11, 2, 14), (9, 0, 12), (7, 3, 13), (8, 7, 20), (11, 0, 12)])
def test_alert_date_counts_weekdays(spark, day, lag, due):
    (got,) = spark.range(1).select(silence.alert_date(F.lit(at(day, 0)), F.lit(lag))).first()
    assert got == dt.date(2026, 1, due)


def deliver(spark, folder, files):
    for name, loads in files:
        rows = [(None, b, 0.0, 1.0, t) for b, t in loads]
        spark.createDataFrame(rows, TABLE_SCHEMAS["benchmark_returns_fx"]).coalesce(1).write.parquet(f"{folder}/{name}")


def alerts(spark, tmp_path, universe):
    """Take in what is new, one file at a time, and return the alerts."""
    loads = monitors.read_stream(spark, f"{tmp_path}/in/*", "benchmark_returns_fx", max_files_per_trigger=1)
    silence.start_silence_monitor(loads, universe, f"{tmp_path}/state", f"{tmp_path}/progress").awaitTermination()
    return sorted((r[0], r[1].day, r[2].day, r[3] and r[3].day) for r in silence.silence_alerts(spark, f"{tmp_path}/state").collect())


def test_alerts_come_with_other_loads_and_are_settled_later(spark, tmp_path):
    universe = spark.createDataFrame([("equity", "A", "daily", 2), ("rates", "A", "daily", 9), ("equity", "B", "daily", 2),
                                      ("equity", "never", "daily", 2), ("volatility", None, "daily", 2)], UNIVERSE)
    deliver(spark, f"{tmp_path}/in", [("1", [("A", at(5)), ("A", at(5)), ("B", at(5)), ("unlisted", at(7))])])
    assert alerts(spark, tmp_path, universe) == []
    deliver(spark, f"{tmp_path}/in", [("2", [("unlisted", at(8, 0))])])
    assert alerts(spark, tmp_path, universe) == [("A", 5, 8, None), ("B", 5, 8, None)]
    deliver(spark, f"{tmp_path}/in", [("3", [("A", at(16))])])
    assert alerts(spark, tmp_path, universe) == [("A", 5, 8, 16), ("B", 5, 8, None)]
    deliver(spark, f"{tmp_path}/in", [("4", [("A", at(7)), ("B", at(7)), ("B", at(9))])])  # these arrive late
    assert alerts(spark, tmp_path, universe) == [("A", 7, 12, 16), ("B", 9, 14, None)]
    assert alerts(spark, tmp_path, universe) == [("A", 7, 12, 16), ("B", 9, 14, None)]


def test_order_of_arrival_changes_nothing(spark, tmp_path):
    universe = spark.createDataFrame([("equity", "A", "daily", 1)], UNIVERSE)
    parts = [[("A", at(5))], [("A", at(14)), ("other", at(20))], [("A", at(9)), ("A", at(14))]]
    found = []
    for i, order in enumerate([(0, 1, 2), (2, 1, 0)]):
        deliver(spark, f"{tmp_path}/{i}/in", [(str(n), parts[p]) for n, p in enumerate(order)])
        found.append(alerts(spark, tmp_path / str(i), universe))
    assert found == [[("A", 5, 7, 9), ("A", 9, 13, 14), ("A", 14, 16, None)]] * 2
