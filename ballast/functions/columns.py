"""Column helpers shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: "str | _dt.date | Column") -> Column:
    """A date literal from ``yyyy-mm-dd`` text, a ``date`` or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def null_if_nan(col: Column) -> Column:
    """NULL where ``col`` is NaN."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def compound(col: Column) -> Column:
    """Aggregate: product of (1 + r) over non-null r, minus 1; NULL when none.

    Unlike exp(sum(log(1 + r))) this is defined for a return of -100%.
    """
    return F.product(F.lit(1.0) + col) - F.lit(1.0)


def compound_if(cond: Column, col: Column) -> Column:
    """``compound`` restricted to rows where ``cond`` holds."""
    return compound(F.when(cond, col))


def percent_text(x: Column, decimals: int = 1) -> Column:
    """``x`` as a percentage: x × 100 rounded half to even on its exact binary
    value, without digit grouping, then ``%`` (``433.86`` gives ``43386.0%``)."""
    plain = F.regexp_replace(F.format_number(x * F.lit(100.0), decimals), ",", "")
    return F.concat(plain, F.lit("%"))


def amount_text(x: Column) -> Column:
    """``x`` rounded half to even to a whole number, with comma thousands."""
    return F.format_number(x, 0)


def capitalized(s: Column) -> Column:
    """First character upper-cased, the rest lower-cased (``equity`` → ``Equity``)."""
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def sign_int(x: Column) -> Column:
    """1, -1 or 0 by the sign of ``x``; NULL when ``x`` is NULL."""
    return F.when(x > 0, F.lit(1)).when(x < 0, F.lit(-1)).when(x == 0, F.lit(0)).cast("int")


def date_text(d: Column) -> Column:
    """A date as ``yyyy-mm-dd``."""
    return F.date_format(d, "yyyy-MM-dd")
