"""Performance, risk, past anomalies, sessions and interest against plain Python on small tables.

All bars, holdings, stories and messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics

from marketlake import schemas
from marketlake.operators import corrections, ledger, market, marts, performance, studies
from marketlake.operators import indicators as ind
from marketlake.sources.market import normalize_bars

DAY, FIRST = dt.timedelta(days=1), dt.date(2024, 1, 1)
CLOSES = "symbol string, date date, close double"


def at(day: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour)


def close_to(a, b, places=4):
    return (a is None and b is None) or math.isclose(a, b, abs_tol=0.6 * 10 ** -places)


def test_performance_equals_a_replay_of_every_session(spark):
    rng = random.Random(11)
    closes = {(s, FIRST + n * DAY): rng.choice([0.0, *range(20, 60)]) * 1.0 for s in ("AAA", "BBB", "SPQV")
              for n in range(30) if rng.random() < 0.7 and not (s == "SPQV" and n < 3)}
    log = [(seq, at(FIRST + rng.randrange(28) * DAY), rng.choice(["ann", "bob", "eve"]), rng.choice(["upsert", "upsert", "delete"]),
            rng.choice(["AAA", "BBB", "NONE"]), rng.choice([1.0, 2.5, 10.0]), 5.0) for seq in range(60)]
    log.append((99, at(FIRST), "poor", "upsert", "NONE", 1.0, 1.0))  # never priced
    got = {r.user_id: tuple(r)[1:] for r in performance.portfolio_performance(
        ledger.holding_spans(spark.createDataFrame(log, schemas.HOLDING_LOG)),
        spark.createDataFrame([(*k, c) for k, c in closes.items()], CLOSES), "SPQV").collect()}

    sessions = sorted({d for _, d in closes})

    def price(symbol, day):
        known = [d for s, d in closes if s == symbol and d <= day]
        return closes[symbol, max(known)] if known else None

    want = {}
    for user in ("ann", "bob", "eve", "poor"):
        start, product, peak, fall = None, 1.0, 1.0, 0.0
        for day, following in zip(sessions, [*sessions[1:], None], strict=True):
            state = {}
            for _, ts, who, op, symbol, shares, _ in sorted(log):
                if who == user and ts.date() <= day:
                    state.pop(symbol, None)
                    if op == "upsert":
                        state[symbol] = shares
            priced = {s: n for s, n in state.items() if price(s, day) is not None}
            start = start or (day if priced else None)
            value = sum(price(s, day) * n for s, n in priced.items())
            if following and value:
                product *= sum(price(s, following) * n for s, n in priced.items()) / value
                peak = max(peak, product)
                fall = max(fall, 1 - product / peak)
        if start:
            first, last = price("SPQV", start), price("SPQV", sessions[-1])
            bench = (last - first) / first * 100 if first else None
            earned = (product - 1) * 100
            want[user] = (start, earned, bench, None if bench is None else earned - bench, fall * 100)
    assert got.keys() == want.keys() and "poor" not in want
    for user, row in want.items():
        assert got[user][0] == row[0]
        assert all(close_to(a, b) for a, b in zip(got[user][1:], row[1:], strict=True)), (user, got[user], row)


def test_risk_counts_every_session(spark):
    rng = random.Random(12)
    days = [FIRST + n * DAY for n in range(41)]
    moves = {(s, d): rng.choice([None, *range(-50, 50)]) for s in ("AAA", "BBB", "CCC") for d in days
             if s == "CCC" or rng.random() < 0.6}
    held = [("ann", "AAA", 100.1), ("ann", "BBB", 50.0), ("bob", "AAA", 10.0), ("idle", "ZZZ", 5.0), ("none", "AAA", 0.0)]
    table = [(s, d, None if m is None else m / 10) for (s, d), m in moves.items()]
    got = {r.user_id: r for r in performance.portfolio_risk(
        spark.createDataFrame(held, "user_id string, symbol string, value double"),
        spark.createDataFrame(table, "symbol string, date date, pct_change double")).collect()}
    assert got.keys() == {"ann", "bob", "idle"}
    for user, row in got.items():
        own = {s: v for u, s, v in held if u == user}
        changes = [(round(sum(v * (moves.get((s, d)) or 0) / 1000 for s, v in own.items()), 9), d) for d in days]
        total, ordered = sum(own.values()), sorted(changes)
        assert row.worst_date == ordered[0][1] and math.isclose(row.worst_change, ordered[0][0], abs_tol=1e-9)
        assert math.isclose(row.value_at_risk, -ordered[2][0], abs_tol=1e-9)  # a twentieth of 41, rounded up
        assert math.isclose(row.volatility_pct, statistics.pstdev(c for c, _ in changes) / total * 100, abs_tol=1e-9)


def test_risk_sums_many_sessions_in_one_row(spark):
    positions = spark.createDataFrame([("ann", "A", 5.0)], "user_id string, symbol string, value double")
    table = spark.createDataFrame([("A", FIRST, 1.0)], "symbol string, date date, pct_change double")
    plan = performance.portfolio_risk(positions, table)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[user_id#\d+, span#\d+\]", plan)
    assert not re.search(r"Aggregate \[user_id#\d+, date#\d+\]", plan)  # its groups would fill a task's memory


def _marts(landed, tickers):
    fact = marts.stage_metrics(ind.stamp(ind.indicators(normalize_bars(landed, tickers))))
    return marts.context_mart(fact, tickers)


def test_past_anomalies_equal_a_run_on_every_date(spark):
    rng = random.Random(13)
    rows = []
    for symbol in ("AAA", "BBB"):
        close = 50.0
        for n in range(75):
            day = FIRST + n * DAY
            close = round(close * rng.choice([0.93, 0.98, 0.99, 1.0, 1.01, 1.02, 1.06]), 2)

            def bar(price, landed, symbol=symbol, day=day):
                return (symbol, at(day, 5), day, price, price, price, price, rng.choice([0, *[100] * 20, 900]), price, landed)

            late = rng.random() < 0.12
            rows.append(bar(close, at(day + (rng.randrange(1, 9) if late else 0) * DAY, 22)))
            if rng.random() < 0.12:  # corrected later, or sent again unchanged
                rows.append(bar(close * rng.choice([0.9, 1.1]), at(day + rng.randrange(1, 70) * DAY, 1)))
            elif rng.random() < 0.1:
                rows.append(rows[-1][:-1] + (at(day + 20 * DAY),))
    tickers = spark.createDataFrame([(s, s, "Energy", "large") for s in ("AAA", "BBB")], schemas.TICKERS)
    landed = spark.createDataFrame(rows, schemas.DAILY_BARS)
    runs = corrections.metrics_as_seen(landed, tickers)
    seen = marts.stage_metrics(ind.stamp(runs.where("seen is not null").select("symbol", "date", "seen.*")))
    final = _marts(landed, tickers)
    got = {(r.symbol, r.date): tuple(r)[2:] for r in corrections.revised_anomalies(
        runs.select("symbol", "date"), final, marts.context_mart(seen, tickers)).collect()}

    # Every date gets a copy of all that had landed by its end, under symbols of its own.
    days = sorted({r[2] for r in rows})
    copies = [(f"{r[0]}@{d}", *r[1:]) for d in days for r in rows if r[2] <= d and r[-1] < at(d + DAY, 0)]
    names = spark.createDataFrame([(f"{s}@{d}", s, "Energy", "large") for s in ("AAA", "BBB") for d in days], schemas.TICKERS)
    then = {(r.symbol[:3], r.date): r for r in _marts(spark.createDataFrame(copies, schemas.DAILY_BARS), names).collect()
            if r.symbol[4:] == str(r.date)}
    now = {(r.symbol, r.date): r for r in final.collect()}
    want = {}
    for key in now.keys() | then.keys():
        a, b = then.get(key), now.get(key)
        flags = [tuple(r[c] for c in marts.FLAG_COLUMNS) if r else () for r in (a, b)]
        if flags[0] != flags[1] and (any(flags[0]) or any(flags[1])):
            status = "missed" if not any(flags[0]) else "false" if not any(flags[1]) else "changed"
            want[key] = (status, a and a.close, b and b.close, a and a.pct_change, b and b.pct_change)
    assert got == want and {v[0] for v in want.values()} == {"missed", "false", "changed"}


def test_nothing_is_revised_when_every_bar_lands_on_its_day(spark):
    rows = [("AAA", at(FIRST + n * DAY, 5), None, 9.0, 9.0, 9.0, 9.0 + n % 3, 5, 9.0, at(FIRST + n * DAY, 23)) for n in range(9)]
    tickers = spark.createDataFrame([("AAA", "A", "Energy", "large")], schemas.TICKERS)
    assert corrections.metrics_as_seen(spark.createDataFrame(rows + rows[:2], schemas.DAILY_BARS), tickers).isEmpty()
    assert corrections.metrics_as_seen(spark.createDataFrame([], schemas.DAILY_BARS), tickers).isEmpty()


def test_sector_shifts_need_the_session_just_before(spark):
    rows = [("Energy", 0, 50.0, 0.1), ("Energy", 1, 50.35, None), ("Energy", 3, 40.0, 0.3), (None, 0, 10.0, 1.0), (None, 1, 9.99, 1.3),
            ("energy", 2, 1.0, 1.0), ("energy", 3, None, 0.9)]
    table = spark.createDataFrame([(s, FIRST + n * DAY, *v) for s, n, *v in rows],
                                  "sector string, date date, avg_rsi double, avg_pct_change double")
    got = {(r.sector, (r.date - FIRST).days): (r.rsi_shift, r.change_shift) for r in market.sector_rotation(table).collect()}
    assert got == {("Energy", 0): (None, None), ("Energy", 1): (0.35, None), ("Energy", 3): (None, None), (None, 0): (None, None),
                   (None, 1): (-0.01, 0.3), ("energy", 2): (None, None), ("energy", 3): (None, -0.1)}


def test_interest_counts_people_once_a_day(spark):
    sunday = dt.date(2024, 1, 7)
    asked = spark.createDataFrame([(1, 7, at(FIRST), "AAA"), (2, 7, at(FIRST, 23), "aaa "), (3, 8, at(FIRST), "AAA"),
                                   (4, 8, at(FIRST), " ")], "message_id long, chat_id long, ts timestamp_ntz, symbol string")
    stories = spark.createDataFrame(
        [(1, "primary", 0, "x", "AAA", "2024-01-07"), (1, "fallback", 0, "x", "AAA", "2024-01-07T09:00:00Z"),
         (1, "primary", 1, "y", "AAA", "2 hours ago"), (1, "primary", 2, "bad host", "AAA", "2024-01-07")],
        "request_id long, feed string, arrival long, id string, symbol string, datetime string")
    accepted = stories.selectExpr("request_id", "feed", "arrival", "id <> 'bad host' as accepted")
    watch = spark.createDataFrame([(1, at(sunday), " ", "add", "AAA"), (2, at(sunday), "default", "ADD", "aaa"),
                                   (3, at(sunday), "u", "remove", "AAA"), (4, at(sunday), "u", "add", "")], schemas.WATCH_LOG)
    held = spark.createDataFrame([(1, at(FIRST), "u", "upsert", "BBB", 1.0, 1.0), (2, at(FIRST), "u", "upsert", "BBB", -1.0, 1.0),
                                  (3, at(FIRST), "v", "upsert", "AAA", 0.0, 1.0)], schemas.HOLDING_LOG)
    moves = spark.createDataFrame([("AAA", FIRST, 1.5, 0.2)], "symbol string, date date, pct_change double, volume_zscore double")
    got = {(r.symbol, r.date): tuple(r)[2:] for r in studies.symbol_interest(asked, stories, accepted, watch, held, moves).collect()}
    assert got == {("AAA", FIRST): (3, 2, 0, 0, 0, 1.5, 0.2), ("AAA", sunday): (0, 0, 1, 1, 0, None, None),
                   ("BBB", FIRST): (0, 0, 0, 0, 1, None, None)}
