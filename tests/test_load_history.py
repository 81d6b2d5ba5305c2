"""Analytics over the history of loads: reports as known at a time, and outliers by what was loaded before."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballast.jobs import benchmarks
from ballast.operators import as_known
from ballast.operators.performance import latest_loads, monthly_drawdown
from ballast.sources.schemas import TABLE_SCHEMAS

SCHEMA = TABLE_SCHEMAS["benchmark_returns_fx"]


@pytest.fixture
def outputs(spark, tmp_path):
    """A fresh output folder for the jobs of one test."""
    spark.conf.set("ballast.output.dir", str(tmp_path / "out"))
    yield tmp_path
    spark.conf.unset("ballast.output.dir")


def loads(seed, days=70):
    """Returns of two benchmarks, some late, missing, corrected or sent twice at one time."""
    rng, rows = random.Random(seed), []
    for benchmark in ("A", "a"):
        for i in range(0, days, 3):
            day = dt.date(2026, 1, 20) + dt.timedelta(i)
            for late in {0, *([rng.randint(1, 60)] if rng.random() < 0.4 else [])}:
                loaded = dt.datetime.combine(day, dt.time(20)) + dt.timedelta(late)
                for _ in range(1 + (rng.random() < 0.2)):
                    value = rng.choice([None, -1.0, *[rng.gauss(0, 0.05)] * 18])
                    rows.append((day, benchmark, value, rng.choice([None, 1.0, 1.1]), loaded))
    rng.shuffle(rows)
    return rows


def test_every_version_is_the_report_of_its_time(spark, monkeypatch):
    monkeypatch.setattr(as_known, "LOADS_AT_ONCE", 7)
    rows = loads(3)
    versions = as_known.drawdown_as_known(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    known = spark.createDataFrame(rows, SCHEMA).persist()
    times = sorted({r[4] for r in rows})
    for at in [times[0], *times[3::9], times[-1]]:
        report = monthly_drawdown(latest_loads(known.where(F.col("load_timestamp") <= F.lit(at)))).collect()
        valid = {(r["benchmark_id"], r["month"]): (r["cum_return"], r["drawdown"]) for r in versions
                 if r["known_from"] <= at and (r["known_to"] is None or r["known_to"] > at)}
        assert len(valid) == len(report)
        for r in report:
            for got, want in zip(valid[r["benchmark_id"], r["month"]], (r["cum_return"], r["drawdown"]), strict=True):
                assert got is want is None or math.isclose(got, want, abs_tol=6e-9)
    first = lambda load, b: min(r[0].replace(day=1) for r in rows if r[4] == load and r[1] == b)
    held = lambda load, b: {r[0].replace(day=1) for r in rows if r[4] <= load and r[1] == b}
    assert sorted((r["benchmark_id"], r["known_from"], r["month"]) for r in versions) == sorted(
        (b, load, m) for b, load in {(r[1], r[4]) for r in rows} for m in held(load, b) if m >= first(load, b))


def test_outliers_of_each_load_are_found_once_and_stay(spark, outputs):
    rng, rows = random.Random(2), []
    for month in range(1, 7):
        for i in range(140):
            value = rng.gauss(0, 0.01) if i % 35 else rng.choice([-1, 1]) * rng.uniform(0.02, 0.2)
            rows.append((dt.date(2026, month, 1 + i % 28), "A", value, 1.0, dt.datetime(2026, month, 1 + i % 28, i % 24)))
            rows.append((dt.date(2026, month, 1), "wild", value * 10, 1.0, dt.datetime(2026, month, 1 + i % 28)))
    rows += [(dt.date(2026, 6, 1), "new", 9.0, 1.0, dt.datetime(2026, 6, 1)), (dt.date(2026, 6, 1), "A", None, 1.0, dt.datetime(2026, 6, 2))]
    path = str(outputs / "wh" / "benchmark_returns_fx.parquet")

    def run(until):
        spark.createDataFrame([r for r in rows if r[4] < until], SCHEMA).write.mode("overwrite").parquet(path)
        return sorted(map(tuple, benchmarks.return_outliers(spark, str(outputs / "wh")).collect()))

    steps = [run(dt.datetime(2026, *until)) for until in ((2, 10), (4, 15), (4, 15), (7, 1))]
    assert steps[0] == [] and steps[1] == steps[2] and steps[1] and set(steps[1]) < set(steps[3])
    listed = {(r[0], r[2], r[3]): r for r in steps[3]}
    for _, benchmark, value, _, loaded in rows:
        past = [r[2] for r in rows if r[1] == benchmark and r[2] is not None and r[4] < loaded.replace(day=1, hour=0)]
        row = listed.pop((benchmark, loaded, value), None)
        if value is None or len(past) < 252:
            assert row is None
            continue
        low, high = np.quantile(past, [0.24, 0.26]), np.quantile(past, [0.74, 0.76])
        fences = [(a - 3 * (b - a), b + 3 * (b - a)) for a in low for b in high]
        if all(value < a or value > b for a, b in fences):
            assert row is not None and row[4] == len(past) and low[0] <= row[5] <= low[1] and high[0] <= row[6] <= high[1]
        elif not any(value < a or value > b for a, b in fences):
            assert row is None
    assert not listed
