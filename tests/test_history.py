"""Repairs, portfolio history, as-of joins, backtests and minute bars on small hand-made tables.

All bars, requests, notes and stories are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from marketlake import schemas
from marketlake.operators import indicators as ind
from marketlake.operators import ledger, studies
from marketlake.operators import portfolio as pf
from marketlake.plans.daily_jobs import repair_silver
from marketlake.sources.lake import PartitionedTable
from marketlake.sources.market import normalize_bars

DAY, FIRST = dt.timedelta(days=1), dt.date(2024, 1, 1)
CUTOFF = dt.datetime(2024, 6, 1)


def at(day: dt.date, hour: int = 5, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute)


def bar(symbol, n, close, landed, volume=100):
    day = FIRST + n * DAY
    return (symbol, at(day), day if n % 3 else None, close, close + 1, close - 1, close, volume, close, landed)


def test_repair_equals_a_backfill_and_leaves_other_rows(spark, tmp_path):
    rng = random.Random(2)
    on_time = [bar(s, n, 50 + rng.randrange(900) / 100, at(FIRST + n * DAY, 22), rng.randrange(50, 500))
               for s in ("AAA", "BBB", "CCC") for n in range(70) if (s, n) not in (("BBB", 5), ("AAA", 69))]
    late = [bar(" bbb", 5, 51.5, CUTOFF), bar("AAA", 12, 99.0, CUTOFF), bar("AAA", 69, 55.0, CUTOFF + DAY),
            on_time[20][:-1] + (CUTOFF,),  # lands again unchanged
            bar("XXX", 3, 1.0, CUTOFF)]  # not a known ticker
    tickers = spark.createDataFrame([(s, s, "Energy", "large") for s in ("AAA", "BBB", "CCC")], schemas.TICKERS)
    early, landed = (spark.createDataFrame(rows, schemas.DAILY_BARS) for rows in (on_time, on_time + late))
    path = str(tmp_path / "silver")
    table = PartitionedTable(spark, path)
    before, after = "2024-06-01 00:00:00", "2024-06-03 00:00:00"
    table.replace(ind.stamp(ind.indicators(normalize_bars(early, tickers)), before).select(*schemas.METRICS_COLUMNS))

    repaired = repair_silver(spark, path, landed, tickers, before, run_time=after).collect()
    position = {s: [n for n in range(70)] for s in ("AAA", "BBB", "CCC")}
    want = {("BBB", n) for n in position["BBB"] if 5 <= n <= 54} | {("AAA", n) for n in range(12, 62)} | {("AAA", 69)}
    assert {(r.symbol, (r.date - FIRST).days) for r in repaired} == want
    assert {(r.symbol, (r.date - FIRST).days) for r in repaired if r.is_new} == {("BBB", 5), ("AAA", 69)}

    columns = schemas.METRICS_COLUMNS[:-1]
    full = ind.indicators(normalize_bars(landed, tickers)).select(*columns)
    now = {(r.symbol, r.date): r for r in table.read().collect()}
    assert {k: tuple(r[c] for c in columns) for k, r in now.items()} == {(r.symbol, r.date): tuple(r) for r in full.collect()}
    stamps = {k: r.ingested_at == dt.datetime.fromisoformat(after) for k, r in now.items()}
    assert {(s, (d - FIRST).days) for (s, d), new in stamps.items() if new} == want
    assert repair_silver(spark, path, landed, tickers, before).isEmpty()
    assert {(r.symbol, r.date): r for r in table.read().collect()} == now


def test_portfolio_history_equals_a_replay_of_every_day(spark):
    rng = random.Random(4)
    log = []
    for seq in range(1, 90):
        day = FIRST + rng.randrange(20) * DAY  # the client's clock runs against the order
        log.append((seq, at(day, rng.randrange(24)), rng.choice(["ann", "bob", "", " ann "]), rng.choice(["upsert", "upsert", "delete"]),
                    rng.choice(["AAA", "bbb ", "CCC", "NONE"]), rng.choice([1.5, 3.0, 10.0, -1.0]), rng.choice([20.0, 33.33])))
    log += log[:5]
    closes = [(s, FIRST + n * DAY, 20.0 + n + i / 7) for i, s in enumerate(("AAA", "BBB", "CCC"))
              for n in range(0, 25, 2) if (s, n) != ("BBB", 8)]
    holdings = spark.createDataFrame(log, schemas.HOLDING_LOG)
    got = {(r.user_id, r.date): tuple(r)[2:] for r in pf.portfolio_history(
        ledger.holding_spans(holdings), spark.createDataFrame(closes, "symbol string, date date, close double")).collect()}

    want = {}
    for day in sorted({d for _, d, _ in closes}):
        state = {}
        for seq, ts, user, op, symbol, shares, cost in sorted(log):
            key = (user.strip() or "default", symbol.strip().upper())
            if ts.date() <= day and op == "delete":
                state.pop(key, None)
            elif ts.date() <= day and shares > 0:
                state[key] = (shares, cost)
        price = {s: c for s, d, c in closes if d == day}
        for user in {u for u, _ in state}:
            own = {s: v for (u, s), v in state.items() if u == user}
            priced = [(round(price[s] * n, 2), round(c * n, 2)) for s, (n, c) in own.items() if s in price]
            want[user, day] = (len(priced), len(own) - len(priced), sum(v for v, _ in priced), sum(c for _, c in priced))
    assert got.keys() == want.keys() and len(want) > 20
    for key, (count, unpriced, value, cost) in want.items():
        assert got[key][:2] == (count, unpriced)
        assert all(math.isclose(a, b, abs_tol=0.011) for a, b in zip(got[key][2:5], (value, cost, value - cost), strict=True))

    last = max(d for _, d in want)
    prices = spark.createDataFrame([(s, s, "Energy", c, 0.0, 50.0) for s, d, c in closes if d == last],
                                   "symbol string, company_name string, sector string, close double, pct_change double, rsi_14 double")
    held = ledger.merge_holdings(holdings)
    totals = pf.portfolio_totals(pf.holders(held), pf.positions(held, prices)).collect()
    assert {r.user_id: (r.position_count, *tuple(r)[2:]) for r in totals} == {
        u: (v[0], *v[2:]) for (u, d), v in got.items() if d == last}


def test_news_belongs_to_the_next_session_that_closes(spark):
    # A Friday and a Monday.
    friday, monday = dt.date(2024, 1, 5), dt.date(2024, 1, 8)
    market = spark.createDataFrame([("AAA", friday, 1.0, 0.1), ("AAA", monday, 2.0, 0.2), ("BBB", friday, 3.0, None)],
                                   "symbol string, date date, pct_change double, volume_zscore double")
    times = {"before": "2023-12-01T10:00:00Z", "just before": "2024-01-05T20:59:59Z", "at the close": "2024-01-05T21:00:00Z",
             "weekend": "2024-01-07", "after": "2024-01-08T21:00:00", "relative": "3 hours ago"}
    stories = [(1, "primary", i, name, " aaa", when) for i, (name, when) in enumerate(times.items())]
    stories += [(2, "primary", 0, "weekend", "BBB", "2024-01-01"), (1, "fallback", 0, "weekend", "BBB", "2024-01-01"),
                (1, "primary", 9, "no price", "BBB", "2024-01-08"), (1, "primary", 10, "no symbol", " ", "2024-01-08"),
                (3, "primary", 0, "rejected", "AAA", "2024-01-08")]
    schema = "request_id long, feed string, arrival long, id string, symbol string, datetime string"
    df = spark.createDataFrame(stories, schema)
    accepted = df.selectExpr("request_id", "feed", "arrival", "id <> 'rejected' as accepted")
    got = {r.id: (r.symbol, r.session_date, r.pct_change) for r in studies.news_reactions(df, accepted, market).collect()}
    assert got == {"before": ("AAA", friday, 1.0), "just before": ("AAA", friday, 1.0), "at the close": ("AAA", monday, 2.0),
                   "weekend": ("AAA", monday, 2.0), "after": ("AAA", None, None), "no price": ("BBB", monday, None)}


def test_notes_are_measured_from_the_close_before_they_were_written(spark):
    closes = spark.createDataFrame([("AAA", FIRST, 10.0), ("AAA", FIRST + 2 * DAY, 0.0), ("AAA", FIRST + 9 * DAY, 12.345)],
                                   "symbol string, date date, close double")
    notes = spark.createDataFrame(
        [("u", 1, "AAA", "note", at(FIRST)), ("u", 2, "AAA", "risk", at(FIRST + DAY)), ("u", 3, "AAA", "note", at(FIRST + 2 * DAY, 23)),
         ("u", 4, "AAA", "note", at(FIRST + 3 * DAY, 0)), ("u", 5, "ZZZ", "exit", at(FIRST + 3 * DAY)), ("v", 1, None, "note", None)],
        "user_id string, note_id long, symbol string, note_type string, created_at timestamp_ntz")
    got = {(r.user_id, r.note_id): (r.start_close, r.last_close, r.change_pct) for r in studies.note_outcomes(notes, closes).collect()}
    assert got == {("u", 1): (None, 12.345, None), ("u", 2): (10.0, 12.345, 23.45), ("u", 3): (10.0, 12.345, 23.45),
                   ("u", 4): (0.0, 12.345, None), ("u", 5): (None, None, None), ("v", 1): (None, None, None)}


def test_backtest_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [(s, FIRST + n * DAY, rng.choice([0.0, *range(5, 30)]) * 1.0, *[rng.random() < p for p in (0.3, 0.5, 0.1, 0.9)], False)
            for s in "AB" for n in range(30) if rng.random() < 0.8]
    flagged = spark.createDataFrame(rows, "symbol string, date date, close double, " + ", ".join(f"{s} boolean" for s in studies.SIGNALS))
    got = {(r.signal, r.horizon): (r.event_count, r.avg_change_pct, r.up_share) for r in studies.signal_backtest(flagged).collect()}
    assert len(got) == 18
    for i, signal in enumerate([*studies.SIGNALS, "all"]):
        for h in studies.HORIZONS:
            changes = [(b[2] - a[2]) / a[2] * 100 for s in "AB" for own in [[r for r in rows if r[0] == s]]
                       for a, b in zip(own, own[h:], strict=False) if a[2] and (signal == "all" or a[3 + i])]
            count, mean, up = got[signal, h]
            assert count == len(changes)
            if changes:
                assert math.isclose(mean, sum(changes) / count) and math.isclose(up, sum(c > 0 for c in changes) / count)
            else:
                assert mean is None and up is None
