"""Jobs that keep a table or progress between runs, through their published queries."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from ballast.jobs import monitoring, portfolio, runs
from ballast.jobs.common import latest_run, warehouse_key
from ballast.operators import monitoring as MO
from ballast.operators import performance as PF
from ballast.plans import runs as plans
from ballast.session import checkpoint_root
from ballast.sources.feeds import write_csv_feed
from ballast.sources.latest_table import LatestLoadTable
from ballast.sources.typed_scan import typed_scan
from tests.support import warehouse


@pytest.fixture
def outputs(spark, tmp_path):
    """A fresh output folder for the jobs of one test."""
    spark.conf.set("ballast.output.dir", str(tmp_path / "out"))
    yield str(tmp_path / "out")
    spark.conf.unset("ballast.output.dir")


def deliver(df, folder, table, part):
    """Add a file to a table of a warehouse folder; ``part`` is its name there."""
    df.coalesce(1).write.parquet(os.path.join(folder, "staged", table, part))
    os.makedirs(os.path.join(folder, f"{table}.parquet"), exist_ok=True)
    source = os.path.join(folder, "staged", table, part)
    for name in os.listdir(source):
        if name.endswith(".parquet"):
            os.link(os.path.join(source, name), os.path.join(folder, f"{table}.parquet", f"{part}.parquet"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_loads_delivered_one_after_the_other_all_stay_merged(spark, outputs, tmp_path):
    fx = typed_scan(spark, "benchmark_returns_fx", warehouse("odd"))
    loads = [fx.where(F.pmod(F.xxhash64("benchmark_id", "load_timestamp"), F.lit(3)) == i) for i in range(3)]
    folder, path = str(tmp_path / "wh"), str(tmp_path / "wh" / "benchmark_returns_fx.parquet")
    for i, load in enumerate(loads[:2]):
        load.write.mode("overwrite").parquet(path)  # each delivery replaces the one before
        merged = runs.returns_fx_upsert(spark, folder)
        expected = rows(PF.latest_loads(loads[0] if i == 0 else loads[0].unionByName(loads[1])))
        assert rows(merged) == expected
        assert rows(runs.returns_fx_upsert(spark, folder)) == expected
    (kept,) = os.listdir(os.path.join(outputs, "returns_fx_merged"))
    LatestLoadTable(spark, os.path.join(outputs, "returns_fx_merged", kept)).compact()
    loads[2].write.mode("overwrite").parquet(path)
    assert rows(runs.returns_fx_upsert(spark, folder)) == rows(PF.latest_loads(fx))


def test_damaged_merge_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    table = LatestLoadTable(spark, str(tmp_path / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(typed_scan(spark, "benchmark_returns_fx", warehouse("odd")).limit(5))
    (load,) = os.listdir(tmp_path / "table" / "batches_v0")
    part = next(p for p in (tmp_path / "table" / "batches_v0" / load).iterdir() if p.name.startswith("part"))
    part.write_bytes(b"broken on purpose")
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        table.read().collect()


def test_monitors_go_on_where_the_last_run_stopped(spark, outputs, tmp_path):
    folder = str(tmp_path / "wh")
    fx, daily = (typed_scan(spark, t, warehouse("sf0.001")) for t in ("benchmark_returns_fx", "daily_returns"))
    universe = typed_scan(spark, "universe", warehouse("sf0.001"))
    deliver(universe, folder, "universe", "all")
    for i in range(3):
        part = F.pmod(F.xxhash64("benchmark_id"), F.lit(3))
        deliver(fx.where((part == i) | ((part == 0) & (F.lit(i) == 1))), folder, "benchmark_returns_fx", f"p{i}")
        deliver(daily.where(part == i), folder, "daily_returns", f"p{i}")
        seen = spark.read.parquet(os.path.join(folder, "benchmark_returns_fx.parquet"))
        want = seen.groupBy("benchmark_id").agg(F.max("trade_date"), F.count(F.lit(1)), F.max("load_timestamp"))
        for _ in range(2):
            assert rows(runs.streaming_freshness_monitor(spark, folder)) == rows(want)
        assert rows(runs.streaming_coverage_monitor(spark, folder)) == rows(
            MO.universe_coverage(typed_scan(spark, "daily_returns", folder), universe, "2100-01-01"))
    state = os.path.join(checkpoint_root(spark).removeprefix("file:"), "streams", "freshness", warehouse_key(folder), "state")
    assert sorted(os.listdir(state)) == ["slot_0", "slot_1"]


def test_snapshot_and_feeds_are_written(spark, outputs):
    wh = warehouse("sf0.001")
    snapshot = portfolio.portfolio_snapshot(spark, wh, "2026-06-30")
    table = spark.read.parquet(os.path.join(latest_run(spark, wh, "portfolio_snapshot"), "portfolio_snapshot"))
    assert snapshot.count() == table.count() > 0
    assert [tuple(r) for r in table.select("as_of").distinct().collect()] == [(dt.date(2026, 6, 30),)]
    feeds = {r["name"]: r["payload"] for r in monitoring.dashboard_feed(spark, wh).collect()}
    written = spark.read.text(os.path.join(latest_run(spark, wh, "dashboard_feed"), "dashboard_feed", "as_of=2026-06-30", "documents"))
    assert {r["name"]: r["value"] for r in written.collect()} == feeds
    assert len(feeds) == 5 and all(json.loads(p) for p in feeds.values())


def test_a_rerun_without_rows_replaces_what_was_there(spark, outputs, tmp_path):
    holdings = typed_scan(spark, "holdings", warehouse("sf0.001")).limit(50)
    plans.portfolio_review(spark, holdings, "2026-06-30", outputs)
    plans.portfolio_review(spark, holdings.where("false"), "2026-06-30", outputs)
    assert spark.read.parquet(os.path.join(outputs, "portfolio_snapshot", "as_of=2026-06-30")).count() == 0
    folder = str(tmp_path / "wh")
    for table in ("daily_returns", "universe"):
        typed_scan(spark, table, warehouse("sf0.001")).write.parquet(os.path.join(folder, f"{table}.parquet"))
    for location, some in ((warehouse("sf0.001"), True), (folder, False)):
        runs.weekly_factor_review(spark, location)
        written = os.path.join(latest_run(spark, location, "weekly_factor_review"), "weekly_factor_review")
        assert (spark.read.parquet(os.path.join(written, "as_of=2026-06-30", "drawdown_summary")).count() > 0) == some


def test_results_of_warehouses_and_runs_stay_readable_side_by_side(spark, outputs, tmp_path):
    where = [str(tmp_path / name) for name in ("one", "two")]
    holdings = typed_scan(spark, "holdings", warehouse("sf0.001"))
    holdings.where("portfolio_id % 2 = 0").write.parquet(f"{where[0]}/holdings.parquet")
    holdings.where("portfolio_id % 2 = 1").write.parquet(f"{where[1]}/holdings.parquet")
    assert latest_run(spark, where[0], "portfolio_snapshot") is None
    results = [portfolio.portfolio_snapshot(spark, location) for location in (*where, where[0])]
    reviews = [runs.portfolio_review(spark, location) for location in where]
    ids = [sorted(r["portfolio_id"] for r in df.select("portfolio_id").collect()) for df in (*results, *reviews)]
    assert ids[0] == ids[2] == ids[3] and ids[1] == ids[4] and ids[0] and ids[1] and not set(ids[0]) & set(ids[1])
    assert latest_run(spark, where[0], "portfolio_snapshot") in results[2].inputFiles()[0]
    assert latest_run(spark, where[0], "portfolio_snapshot", "2020-01-01") is None


def test_csv_feeds_read_back_as_their_tables(spark, outputs):
    wh, got = warehouse("sf0.01"), {}
    feeds = {r["name"]: r for r in monitoring.dashboard_csv_feeds(spark, wh).collect()}
    folder = os.path.join(latest_run(spark, wh, "dashboard_csv_feeds").removeprefix("file:"), "dashboard_csv_feeds", "as_of=2026-06-30", "files")
    assert sorted(f for f in os.listdir(folder) if f[0] != ".") == sorted(f"{name}.csv" for name in feeds) and len(feeds) == 5
    for name, query in {"saa_proposals": monitoring.saa_tilts, "cross_asset_heatmap": monitoring.cross_asset_heatmap}.items():
        with open(os.path.join(folder, f"{name}.csv"), newline="") as file:
            header, *records = csv.reader(file)
        table = query(spark, wh)
        assert ",".join(header) == feeds[name]["header"] and header == table.columns and len(records) == feeds[name]["records"]
        got[name] = sorted(tuple(None if v == "" else float(v) if t == "double" else v for v, (_, t) in zip(r, table.dtypes)) for r in records)
        assert got[name] == sorted(tuple(str(v) if isinstance(v, dt.date) else v for v in r) for r in table.collect())


def test_csv_feed_with_text_of_every_kind(spark, tmp_path):
    rows = [('a,"b"', 0.1 + 0.2), ("x\ny ", None), (None, 1e-9), ("", -2.0)]
    name, header, records = write_csv_feed(spark.createDataFrame(rows, "note string, value double"), str(tmp_path), "notes")
    assert (name, header, records) == ("notes", "note,value", 4)
    with open(tmp_path / "notes.csv", newline="") as file:
        assert sorted((r["note"], r["value"] and float(r["value"])) for r in csv.DictReader(file)) == sorted(
            (note or "", "" if value is None else value) for note, value in rows)
    assert write_csv_feed(spark.createDataFrame([], "note string, value double"), str(tmp_path), "none") == ("none", "note,value", 0)


def test_one_file_does_not_mean_one_task_for_the_whole_table(spark, tmp_path):
    table = spark.range(0, 40, 1, 4).select(F.spark_partition_id().alias("task"))
    assert write_csv_feed(table, str(tmp_path), "tasks") == ("tasks", "task", 40)
    assert spark.read.option("header", "true").csv(f"{tmp_path}/tasks.csv").distinct().count() == 4


def test_broker_exports_become_one_holdings_history(spark, outputs, tmp_path):
    day, at = dt.date, dt.datetime
    held = [(" abcd ", 2.0, 10.0, " Equities"), ("CASH", None, 1.0, "cash"), ("  ", 1.0, 1.0, None), ("X", 1.0, float("nan"), "")]
    exports = [(1, 7, day(2026, 1, 30), at(2026, 1, 31), held), (1, 7, day(2026, 1, 30), at(2026, 1, 31), held),
               (2, 7, day(2026, 2, 27), at(2026, 3, 1), [("OLD", 1.0, 1.0, "cash")]), (3, 7, day(2026, 2, 27), at(2026, 3, 9), []),
               (4, 7, day(2026, 3, 31), at(2026, 4, 1), None), (5, 7, day(2026, 4, 30), at(2026, 5, 1), [("B", -1.0, None, "bonds")])]
    folder = str(tmp_path / "wh")
    spark.createDataFrame(exports, "export_id long, portfolio_id long, as_of_date date, received_at timestamp, positions "
                          "array<struct<symbol:string,quantity:double,price:double,asset_class:string>>").write.parquet(
        os.path.join(folder, "broker_exports.parquet"))
    for _ in range(2):
        assert rows(portfolio.broker_holdings_import(spark, folder)) == [
            (7, day(2026, 1, 30), day(2026, 2, 27), 1, 1, "ABCD", 2.0, 10.0, "equities"),
            (7, day(2026, 1, 30), day(2026, 2, 27), 1, 4, "X", 1.0, None, None),
            (7, day(2026, 4, 30), None, 5, 1, "B", -1.0, None, "bonds")]
    tables = os.path.join(outputs, "broker_holdings", warehouse_key(folder))
    assert rows(spark.read.parquet(f"{tables}/quarantine").select("export_id", "position")) == [(1, 2), (1, 3)]
    assert rows(spark.read.parquet(f"{tables}/failed").select("export_id")) == [(4,)]
