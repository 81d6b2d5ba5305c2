"""Scheduled runs, streaming monitors, the latest-load merge and typed scans."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ballast.operators import monitoring as MO
from ballast.operators import performance as PF
from ballast.plans import runs as plans
from ballast.sources.latest_table import LatestLoadTable
from ballast.sources.schemas import TABLE_SCHEMAS
from ballast.sources.typed_scan import MissingColumnError, enforce_schema, typed_scan
from ballast.streaming import monitors as S
from tests.support import warehouse


def test_typed_scan_fails_on_missing_column_and_nulls_nan(spark):
    raw = spark.createDataFrame([(dt.date(2026, 1, 2), "B1", float("nan"), "V")],
                                "trade_date date, benchmark_id string, total_return_local double, "
                                "vendor_batch_id string")
    with pytest.raises(MissingColumnError):
        enforce_schema(raw, TABLE_SCHEMAS["benchmark_returns"])
    full = raw.withColumn("fx_rate_to_usd", F.lit(1.0)).withColumn("extra", F.lit(1))
    out = enforce_schema(full, TABLE_SCHEMAS["benchmark_returns"])
    assert out.columns == [f.name for f in TABLE_SCHEMAS["benchmark_returns"].fields]
    assert out.collect()[0]["total_return_local"] is None


def test_typed_scan_keeps_text_as_is(spark):
    h = typed_scan(spark, "holdings", warehouse("odd"))
    classes = {r[0] for r in h.select("asset_class").distinct().collect()}
    assert "equities" in classes
    assert h.count() == spark.read.parquet(os.path.join(warehouse("odd"), "holdings.parquet")).count()


def test_daily_run_writes_outputs_and_rerun_replaces(spark, tmp_path):
    wh = warehouse("sf0.001")
    r, u = typed_scan(spark, "daily_returns", wh), typed_scan(spark, "universe", wh)
    out = str(tmp_path)
    first = plans.daily_cross_asset_monitoring(spark, r, u, "2026-06-30", out).collect()
    again = plans.daily_cross_asset_monitoring(spark, r, u, "2026-06-30", out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    expected = {x["asset_class"]: x["coverage"] for x in MO.universe_coverage(r, u, "2026-06-30").collect()}
    assert {x["asset_class"]: x["coverage"] for x in first} == expected
    assert all(x["alert"] == (x["coverage"] < 0.8) for x in first)
    base = os.path.join(out, "daily_cross_asset", "as_of=2026-06-30")
    feeds = spark.read.text(os.path.join(base, "feeds"))
    names = {x["name"] for x in feeds.select("name").collect()}
    assert names == {"cross_asset_heatmap", "risk_factors_summary"}
    assert feeds.count() == 2
    for x in feeds.collect():
        assert set(json.loads(x["value"])) == {"meta", "data"}
    assert spark.read.parquet(os.path.join(base, "coverage_alerts")).count() == sum(
        1 for v in expected.values() if v < 0.8)


def test_portfolio_review_replaces_only_its_date(spark, tmp_path):
    h = typed_scan(spark, "holdings", warehouse("sf0.001"))
    out = str(tmp_path)
    plans.portfolio_review(spark, h, "2026-05-31", out)
    plans.portfolio_review(spark, h, "2026-06-30", out)
    review = plans.portfolio_review(spark, h, "2026-06-30", out)
    snap = spark.read.parquet(os.path.join(out, "portfolio_snapshot"))
    counts = {r["as_of"]: r["count"] for r in snap.groupBy("as_of").count().collect()}
    n = h.select("portfolio_id").distinct().count()
    assert counts == {dt.date(2026, 5, 31): n, dt.date(2026, 6, 30): n}
    assert review.count() == n
    assert review.where("actions < 2").count() == 0


def test_library_counts_match_written_tables(spark, tmp_path):
    wh = warehouse("sf0.001")
    t = {n: typed_scan(spark, n, wh) for n in ("benchmark_master", "benchmark_returns",
                                                "benchmark_returns_fx", "benchmark_constituents",
                                                "constituent_fundamentals")}
    out = plans.benchmark_analytics_library(
        spark, t["benchmark_master"], t["benchmark_returns"], t["benchmark_returns_fx"],
        t["benchmark_constituents"], t["constituent_fundamentals"], "2026-06-30", str(tmp_path))
    rows = {r["query_name"]: r["rows"] for r in out.collect()}
    assert list(rows) == list(plans.LIBRARY_QUERIES)
    assert rows["data_quality_checks"] == 3
    assert rows["monthly_drawdown"] == PF.monthly_drawdown(t["benchmark_returns_fx"]).count()


def _split_by_load(spark, fx, folder, parts):
    """Write the USD loads as ``parts`` files in load-time order, one folder each."""
    ordered = fx.withColumn("_bucket", F.ntile(parts).over(
        Window.orderBy("load_timestamp", "benchmark_id", "trade_date")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"load_{i}")
        ordered.where(F.col("_bucket") == i).drop("_bucket").write.mode("overwrite").parquet(p)
        paths.append(p)
    return paths


def test_freshness_stream_restarts_exactly_once(spark, tmp_path):
    fx = typed_scan(spark, "benchmark_returns_fx", warehouse("sf0.001"))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    sources = _split_by_load(spark, fx, str(tmp_path / "parts"), 3)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")

    def land(i):
        spark.read.parquet(sources[i]).write.mode("overwrite").parquet(os.path.join(landing, f"part={i}"))

    def run_once():
        stream = S.read_stream(spark, os.path.join(landing, "*"), "benchmark_returns_fx",
                               max_files_per_trigger=1)
        S.start_freshness_monitor(stream, state, ckpt).awaitTermination()

    land(0)
    run_once()
    land(1)
    land(2)
    run_once()
    run_once()
    got = {r["benchmark_id"]: (r["latest_date"], r["rows_loaded"], r["last_load"])
           for r in S.freshness_state(spark, state).collect()}
    expected = {r["benchmark_id"]: (r["d"], r["n"], r["l"]) for r in fx.groupBy("benchmark_id").agg(
        F.max("trade_date").alias("d"), F.count(F.lit(1)).alias("n"), F.max("load_timestamp").alias("l")).collect()}
    assert got == expected


def test_coverage_stream_matches_batch(spark, tmp_path):
    wh = warehouse("sf0.001")
    r, u = typed_scan(spark, "daily_returns", wh), typed_scan(spark, "universe", wh)
    landing = str(tmp_path / "landing")
    r.repartition(4).write.parquet(landing)
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    stream = S.read_stream(spark, landing, "daily_returns", max_files_per_trigger=1)
    S.start_coverage_monitor(stream, u, state, ckpt).awaitTermination()
    got = sorted(map(tuple, S.coverage_state(spark, u, state).collect()))
    expected = sorted(map(tuple, MO.universe_coverage(r, u, "2100-01-01").collect()))
    assert got == expected


def test_latest_load_merge_is_order_and_repeat_independent(spark, tmp_path):
    fx = typed_scan(spark, "benchmark_returns_fx", warehouse("odd"))
    a, b, c = fx.randomSplit([0.3, 0.3, 0.4], seed=1)
    t1 = LatestLoadTable(spark, str(tmp_path / "t1"))
    for part in (a, b, c):
        t1.merge(part)
    t2 = LatestLoadTable(spark, str(tmp_path / "t2"))
    t2.merge(c)
    t2.merge(a)
    t2.merge(a)
    assert t2.compact() == 1
    t2.merge(b)
    t2.merge(a)
    expected = sorted(map(tuple, PF.latest_loads(fx).collect()))
    assert sorted(map(tuple, t1.read().collect())) == expected
    assert sorted(map(tuple, t2.read().collect())) == expected


def test_typed_scan_reads_csv_json_and_catalog_tables(spark, tmp_path):
    src = typed_scan(spark, "benchmark_master", warehouse("odd"))
    expected = sorted(map(tuple, src.collect()), key=str)
    folder = str(tmp_path)
    src.write.option("header", "true").csv(os.path.join(folder, "benchmark_master.csv"))
    src.write.json(os.path.join(folder, "benchmark_master.json"))
    src.createOrReplaceGlobalTempView("benchmark_master")
    for fmt, location in (("csv", folder), ("json", folder), ("table", "global_temp")):
        got = typed_scan(spark, "benchmark_master", location, fmt=fmt)
        assert got.schema == src.schema, fmt
        rows = sorted(map(tuple, got.collect()), key=str)
        if fmt == "csv":
            # CSV cannot tell an empty string from a missing value.
            rows = [tuple(None if v == "" else v for v in r) for r in rows]
            expected_csv = [tuple(None if v == "" else v for v in r) for r in expected]
            assert rows == expected_csv
        else:
            assert rows == expected, fmt
