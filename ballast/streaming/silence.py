"""Alerts for benchmarks that stop delivering USD return loads.

A benchmark is silent when its next load is dated on or after its alert date: the
weekday that follows its last load by more than its allowed lag. Time is
measured by the loads themselves, so the newest load of any benchmark
raises the alerts of all silent ones; none waits until its own benchmark delivers again.

The state store keeps the load times of each benchmark. A load that
arrives late therefore still lands between its neighbours and splits their gap. The gap after a
load can only shrink, so the smallest one seen is right in whatever order files arrive,
and a micro-batch that is repeated changes nothing. Besides the open gap of
each benchmark, only gaps that raised an alert are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ballast.streaming.monitors import read_state, run_stream, state_writer

#: Times are microseconds since 1970. The row without a benchmark_id holds the newest load of all.
GAPS = "benchmark_id string, last_load long, next_load long, lag int"


def allowed_lags(universe: DataFrame) -> DataFrame:
    """The smallest allowed lag of each listed benchmark."""
    return universe.where("benchmark_id is not null").groupBy("benchmark_id").agg(F.min("max_lag_days").cast("int").alias("lag"))


def alert_date(last_load: Column, lag: Column) -> Column:
    """The (lag + 1)-th weekday after the date of ``last_load``. A weekend counts as its Friday."""
    date = F.to_date(last_load)
    weekday = F.weekday(date)
    monday_to_friday = F.least(weekday, F.lit(4))
    days = lag + 1 + 2 * F.floor((monday_to_friday + lag + 1) / 5).cast("int")
    return F.date_add(date, days - (weekday - monday_to_friday))


def _gap_rows(benchmark_id: str | None, gaps: list[tuple[int, int | None]], lag: int | None) -> pd.DataFrame:
    whole = lambda numbers: pd.array(numbers, "Int64")
    return pd.DataFrame({"benchmark_id": pd.Series([benchmark_id] * len(gaps), dtype="string"), "last_load": whole([a for a, _ in gaps]),
                         "next_load": whole([b for _, b in gaps]), "lag": whole([lag] * len(gaps))})


def _changed_gaps(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The gaps that a benchmark's new loads open, close or split. Benchmarks that aren't watched only tell the time."""
    rows = pd.concat(batches)
    new, lag = set(rows["load"].tolist()), rows["lag"].iloc[0]
    if pd.isna(lag):
        yield _gap_rows(None, [(max(new), None)], None)
        return
    known = set(state.get[0]) if state.exists else set()
    new -= known
    loads = sorted(known | new)
    state.update((loads,))
    gaps = [(a, b) for a, b in zip(loads, [*loads[1:], None], strict=True) if a in new or b in new]
    yield _gap_rows(key[0], gaps, int(lag))


def newest_gaps(rows: DataFrame) -> DataFrame:
    """The gaps to keep out of all versions, and the newest load of all."""
    gaps = (rows.where("benchmark_id is not null").groupBy("benchmark_id", "last_load")
            .agg(F.min("next_load").alias("next_load"), F.min("lag").alias("lag")))
    silent = F.to_date(F.timestamp_micros("next_load")) >= alert_date(F.timestamp_micros("last_load"), F.col("lag"))
    clock = rows.agg(F.max(F.greatest("last_load", "next_load")).alias("last_load")).where("last_load is not null")
    return gaps.where(F.col("next_load").isNull() | silent).unionByName(clock, allowMissingColumns=True)


def start_silence_monitor(loads: DataFrame, universe: DataFrame, state_path: str, checkpoint_location: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start watching a stream of USD return loads."""
    timed = loads.where("load_timestamp is not null").select("benchmark_id", F.unix_micros("load_timestamp").alias("load"))
    gaps = timed.join(allowed_lags(universe), "benchmark_id", "left").groupBy("benchmark_id").applyInPandasWithState(
        _changed_gaps, GAPS, "loads array<long>", "update", GroupStateTimeout.NoTimeout)
    return run_stream(gaps, "update", state_writer(state_path, GAPS, newest_gaps), checkpoint_location, available_now)


def silence_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """All alerts raised so far; ``resumed_at`` is null while a benchmark is silent."""
    gaps = read_state(spark, state_path, GAPS)
    newest = gaps.where("benchmark_id is null").agg(F.max("last_load")).first()[0]
    last, due = F.timestamp_micros("last_load"), alert_date(F.timestamp_micros("last_load"), F.col("lag"))
    seen = F.coalesce("next_load", F.lit(newest).cast("long"))
    return (gaps.where("benchmark_id is not null").where(F.to_date(F.timestamp_micros(seen)) >= due)
            .select("benchmark_id", last.alias("last_load"), due.alias("alert_date"), F.timestamp_micros("next_load").alias("resumed_at")))
