"""Interval and as-of joins built from equi-joins.

Spark plans a join whose only equality is a low-cardinality key (a benchmark
id, a ticker) as that key's full cross product filtered by the range test. To
keep the candidate pairs close to the real matches, both sides get a month
bucket: a point falls in the bucket of its date, an interval is replicated into
each month it overlaps (clipped to the span of the points). The equi-join then
runs on ``keys + bucket`` and the range test removes the few extra pairs. Each
matching pair is produced exactly once, because a point has exactly one bucket.

Both sides are shuffled. Spark judges a table by the size of its compressed files, which says little
about the intervals after their replication, and would send them whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET = "_month_bucket"


def _month(c: Column) -> Column:
    return F.trunc(c, "month")


def interval_join(points: DataFrame, intervals: DataFrame, keys: list[str], point_date: str,
                  start: str, end: str, *, end_inclusive: bool,
                  lower: Column | None = None, upper: Column | None = None) -> DataFrame:
    """Inner join of ``points`` to ``intervals`` sharing ``keys`` whose
    ``[start, end]`` (``end_inclusive``) or ``[start, end)`` holds ``point_date``.

    A NULL ``end`` is open. ``lower`` and ``upper`` bound the point dates
    (scalar Columns); by default they are the points' own minimum and maximum,
    computed by one scalar subquery. Columns of both sides are kept; the key
    columns appear once.
    """
    if lower is None or upper is None:
        bounds = points.agg(F.struct(F.min(point_date).alias("lo"),
                                     F.max(point_date).alias("hi"))).scalar()
    lo = lower if lower is not None else bounds.getField("lo")
    hi = upper if upper is not None else bounds.getField("hi")
    first = _month(F.greatest(F.col(start), lo))
    last = _month(F.least(F.coalesce(F.col(end), hi), hi))
    buckets = F.when(last >= first, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    spread = (intervals
              .where(F.col(end).isNull() | (F.col(end) >= lo))
              .where(F.col(start) <= hi)
              .withColumn(_BUCKET, F.explode(buckets)))
    bucketed = points.withColumn(_BUCKET, _month(F.col(point_date)))
    d = F.col(point_date)
    inside = (d >= F.col(start)) & (F.col(end).isNull() | ((d <= F.col(end)) if end_inclusive
                                                           else (d < F.col(end))))
    return bucketed.join(spread.hint("merge"), keys + [_BUCKET], "inner").where(inside).drop(_BUCKET)
