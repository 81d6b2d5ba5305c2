"""First-in, first-out matching against the same done trade by trade."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict, deque

from ballast.operators.lots import cost_basis
from ballast.sources.schemas import TABLE_SCHEMAS

START = dt.datetime(2026, 1, 1)


def one_by_one(trades, until):
    queues, out = defaultdict(deque), {}
    money = lambda units, trade, sign: None if trade is None or trade[6] is None else (
        units / 1000 * trade[6] + sign * units / round(trade[5] * 1000) * (trade[7] or 0))
    for t in sorted(set(trades), key=lambda t: (t[2], t[0])):
        key, units = (t[1], (t[4] or "").strip().upper()), round((t[5] or 0) * 1000)
        if t[2].date() > until or not key[1] or units <= 0:
            continue
        if t[3].strip().lower() == "buy":
            queues[key].append([t, units])
        elif t[3].strip().lower() == "sell":
            while units and queues[key]:
                lot = queues[key][0]
                n = min(units, lot[1])
                out[lot[0][0], t[0]] = (*key, n, money(n, lot[0], 1), money(n, t, -1))
                units, lot[1] = units - n, lot[1] - n
                if not lot[1]:
                    queues[key].popleft()
            if units:
                out[None, t[0]] = (*key, units, None, money(units, t, -1))
    out.update({(t[0], None): (*key, n, money(n, t, 1), None) for key, lots in queues.items() for t, n in lots})
    return out


def test_same_lots_as_trade_by_trade(spark):
    rng = random.Random(8)
    trades = []
    for i in range(900):
        trades.append((i, rng.choice([1, 1, 2]), START + dt.timedelta(hours=rng.randint(0, 3000) // 3), rng.choice(["buy", "sell", "buy ", "SELL", "gift"]),
                       rng.choice(["AAAA", " aaaa", "CASH", "", None]), rng.choice([rng.randint(1, 9) / 1, 0.001, 2.125, 0.0, None]),
                       rng.choice([None, *[round(rng.uniform(1, 90), 2)] * 9]), rng.choice([None, 0.0, 1.5])))
        trades += [trades[-1]] * (rng.random() < 0.05)
    until = dt.date(2026, 2, 5)
    df = spark.createDataFrame(trades, TABLE_SCHEMAS["broker_trades"]).repartition(5)
    got = {(r["buy_id"], r["sell_id"]): r for r in cost_basis(df, until).collect()}
    want = one_by_one(trades, until)
    assert got.keys() == want.keys() and len(want) > 200
    close = lambda a, b: a is b is None or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-4))
    for key, (portfolio, symbol, units, cost, proceeds) in want.items():
        r = got[key]
        gain = None if cost is None or proceeds is None else proceeds - cost
        assert (r["portfolio_id"], r["symbol"], round(r["quantity"] * 1000)) == (portfolio, symbol, units)
        assert close(r["cost"], cost) and close(r["proceeds"], proceeds) and close(r["gain"], gain)
    assert cost_basis(df.where("false"), until).count() == 0


def test_no_trade_is_compared_with_all_later_ones(spark):
    trades = spark.createDataFrame([(1, 1, START, "buy", "AAAA", 1.0, 2.0, 0.0)], TABLE_SCHEMAS["broker_trades"])
    plan = cost_basis(trades, dt.date(2026, 2, 5))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
