"""The history of suggestions against the blueprint of every export date, read one by one."""

from __future__ import annotations

import datetime as dt
import random

from ballast.operators import blueprint as B
from ballast.operators import exports as E
from ballast.sources.schemas import TABLE_SCHEMAS

DAYS = [dt.date(2026, 1, 30), dt.date(2026, 2, 27), dt.date(2026, 3, 31), dt.date(2026, 4, 30)]


def read(message):
    """The kind and subject of a suggestion; None for a standing note."""
    words = message.split()
    if words[0] in ("Trim", "Add") and words[1] == "approximately":
        return words[0].lower(), words[4]
    return ("reduce", words[1]) if words[0] == "Reduce" and words[2:4] == ["which", "is"] else None


def day_by_day(spark, exports, plans):
    """Runs of suggestions, from one blueprint per date."""
    positions = E.exported_positions(exports)
    dates, found = {}, {}
    for e in exports.where("positions is not null").select("portfolio_id", "as_of_date").distinct().collect():
        dates.setdefault(e[0], []).append(e[1])
    for day in DAYS:
        for r in B.investor_blueprint(B.holdings_on(positions, day), plans, day).select("portfolio_id", "actions").collect():
            if day in dates[r.portfolio_id]:
                found[r.portfolio_id, day] = {read(m) for m in r.actions} - {None}
    out = set()
    for portfolio, days in dates.items():
        open_since = {}
        for day in sorted(days):
            now = found.get((portfolio, day), set())
            for item in set(open_since) - now:
                opened, n = open_since.pop(item)
                out.add((portfolio, *item, opened, day, n))
            for item in now:
                opened, n = open_since.get(item, (day, 0))
                open_since[item] = (opened, n + 1)
        out |= {(portfolio, *item, opened, None, n) for item, (opened, n) in open_since.items()}
    return out


def test_same_runs_as_from_the_blueprint_of_every_date(spark):
    rng = random.Random(5)
    rows, number = [], 0
    for portfolio in range(40):
        for day in DAYS:
            for received in range(rng.choice([0, 1, 1, 1, 1, 2])):
                number += 1
                positions = rng.choice([None, [], *[[(rng.choice(["AAAA", "bbbb ", "CASH", None]), rng.choice([1.0, 5.0, 20.0, None]), 10.0,
                                                      rng.choice(["equities", "bonds", " Cash", None])) for _ in range(rng.randint(1, 5))]] * 12])
                rows += [(number, portfolio, day, dt.datetime(2026, 5, 1 + received), positions)] * rng.choice([1, 1, 2])
    plans = [(p, None, None, None, [("equities", rng.choice([0.3, 0.6])), ("bonds", 0.4)], None, None, 0.1, 0.5, None) for p in range(0, 40, 2)]
    exports = spark.createDataFrame(rows, TABLE_SCHEMAS["broker_exports"])
    plans = spark.createDataFrame(plans, TABLE_SCHEMAS["investor_plans"])
    columns = ["portfolio_id", "kind", "subject", "opened_on", "closed_on", "exports"]
    got = [tuple(r) for r in E.action_history(exports, plans).select(columns).collect()]
    want = day_by_day(spark, exports, plans)
    assert len(got) == len(set(got)) and set(got) == want
    assert {r[1] for r in want} == {"trim", "add", "reduce"} and max(r[5] for r in want) > 2


def test_no_exports_no_history(spark):
    empty = [spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in ("broker_exports", "investor_plans")]
    assert E.action_history(*empty).collect() == []
