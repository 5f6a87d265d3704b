"""Dashboard lists, stand-in benchmarks, quote snapshots and news lists on small hand-made tables.

All figures, stories and alerts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from marketlake import schemas
from marketlake.operators import ledger, market, marts
from marketlake.plans import daily_jobs, dashboard_jobs, quote_jobs, user_jobs
from marketlake.sources.lake import VersionedTable

OLD, LAST = dt.date(2024, 1, 4), dt.date(2024, 1, 5)
NOON = dt.datetime(2024, 1, 5, 12)


def test_stand_in_benchmarks_weigh_rows_without_a_change(spark):
    rows = [("mega", 10.0, 1.0), ("large", 20.0, None), ("small", 30.0, 4.0), (None, 45.0, -1.0)]
    got = {r.kind: (r.close, r.pct_change) for r in market.proxy_benchmarks(
        spark.createDataFrame(rows, "market_cap_tier string, close double, pct_change double")).collect()}
    # (3 * 10 + 2 * 20 + 30 + 45) / 7 and (3 * 1 + 4 - 1) / 7
    assert got == {"equal": (26.25, 1.33), "tier_weighted": (20.71, 0.86)}


def test_sector_cards_mark_one_peak(spark):
    rows = [("Energy", LAST, 60.0), ("Technology", LAST, 60.0), (None, LAST, None), ("energy", LAST, 59.0), ("Healthcare", OLD, 99.0)]
    table = spark.createDataFrame([(*r, 0.5, 3, "A", "B") for r in rows],
                                  "sector string, date date, avg_rsi double, avg_pct_change double, ticker_count long, "
                                  "top_gainer_symbol string, top_loser_symbol string")
    got = {r.sector: (r.position, r.is_peak) for r in market.sector_cards(table).collect()}
    assert got == {"Technology": (1, True), "Energy": (3, False), None: (99, False), "energy": (99, False)}


def test_anomaly_movers_list_both_ends(spark):
    rows = [(s, s, c, 10.0) for s, c in [("A", 6.0), ("B", 6.0), ("C", -7.0), ("D", None), ("E", 8.0), ("F", 0.1), ("G", 0.2), ("H", -9.0)]]
    got = {(r.side, r.rank): r.symbol for r in market.anomaly_movers(
        spark.createDataFrame(rows, "symbol string, company_name string, pct_change double, close double")).collect()}
    assert [got["gainer", k] for k in range(1, 6)] == ["E", "A", "B", "G", "F"]
    assert [got["loser", k] for k in range(1, 6)] == ["H", "C", "F", "G", "A"] and len(got) == 10


def test_listings_follow_their_own_order(spark):
    held = spark.createDataFrame([("u", "B"), ("u", "A"), ("v", "C")], "user_id string, symbol string")
    notes = spark.createDataFrame([("u", 1, "A", NOON), ("u", 2, "B", NOON), ("u", 3, "A", NOON - dt.timedelta(1))],
                                  "user_id string, note_id long, symbol string, updated_at timestamp_ntz")
    alerts = spark.createDataFrame(
        [("u", "a", "low", "new", NOON), ("u", "b", "medium", "new", NOON), ("u", "c", "high", "sent", NOON),
         ("u", "d", "medium", "new", NOON + dt.timedelta(1)), ("u", "e", "medium", "new", NOON)],
        "user_id string, alert_id string, severity string, status string, created_at timestamp_ntz")

    def listed(**wanted):
        lists = {}
        for r in sorted(ledger.ordered_listings(held, held.where("user_id = 'u'"), notes, alerts, **wanted).collect(), key=lambda r: r["rank"]):
            lists.setdefault((r["user_id"], r["list"]), []).append(r["item"])
        return lists

    assert listed() == {("u", "holdings"): ["A", "B"], ("v", "holdings"): ["C"], ("u", "watchlist"): ["A", "B"],
                        ("u", "notes"): ["2", "1", "3"], ("u", "alerts"): ["c", "d", "b", "e", "a"]}
    some = listed(note_symbol=" a", alert_status="new")
    assert some["u", "notes"] == ["1", "3"] and some["u", "alerts"] == ["d", "b", "e", "a"]


def test_listings_read_daily_bars_once(spark, sf0001, monkeypatch):
    plans, write = {}, VersionedTable.write

    def noted(table, df):
        plans[table.path.rpartition("/")[2]] = df._jdf.queryExecution().analyzed().toString()
        return write(table, df)

    monkeypatch.setattr(VersionedTable, "write", noted)
    user_jobs.ordered_listings(spark, sf0001)
    assert {"prices", "trends"} < plans.keys()
    assert [name for name, plan in plans.items() if "landed_at" in plan] == ["fct_daily_stock_metrics"]


def test_every_date_gets_a_document(spark):
    flags = {"is_oversold": False, "is_overbought": False, "is_volume_spike": False, "is_large_move": False}
    rows = [{"symbol": s, "company_name": s, "sector": "Energy", "date": d, "close": 1.0, "pct_change": 6.0, "rsi_14": 50.0,
             "volume_zscore": 0.0, **flags, "is_large_move": big} for s, d, big in
            [("B", LAST, True), ("A", LAST, True), ("C", LAST, False), ("A", OLD, False)]]
    mart = spark.createDataFrame(rows, "symbol string, company_name string, sector string, date date, close double, pct_change double, "
                                       "rsi_14 double, volume_zscore double, " + ", ".join(f"{f} boolean" for f in marts.FLAG_COLUMNS))
    got = {r.date: json.loads(r.value) for r in daily_jobs.anomaly_documents(mart).collect()}
    assert got[OLD] == {"date": "2024-01-04", "anomalies": []}
    assert [a["symbol"] for a in got[LAST]["anomalies"]] == ["A", "B"] and got[LAST]["anomalies"][0]["pct_change"] == 6.0


def _quote(batch, hour, symbol, close, status="ok"):
    day = dt.datetime(2024, 1, 5, hour)
    values = {"batch_id": batch, "provider": "quotehub", "fetched_at": day, "requested_symbol": symbol, "symbol": symbol,
              "close": close, "percent_change": "0.5", "datetime": "2024-01-05 10:00:00", "status": status}
    return values if status == "ok" else values | {"close": None, "percent_change": None, "code": "429"}


def test_an_empty_batch_leaves_the_stored_quotes(spark, tmp_path):
    batches = [_quote(1, 9, "SPQV", "100.5"), _quote(1, 9, "QQVX", "50"), _quote(2, 10, "SPQV", "101"),
               _quote(3, 11, "SPQV", None, "error"), _quote(3, 11, "QQVX", None, "error")]

    def stored(name, rows):
        spark.createDataFrame(rows, schemas.QUOTE_FEED).write.parquet(str(tmp_path / name / "quote_feed.parquet"))
        table = quote_jobs.store_quotes(spark, str(tmp_path / name), str(tmp_path / "quotes"))
        return {r.symbol: (r.close, r.fetched_at.hour) for r in table.collect()}

    assert stored("first", batches) == {"SPQV": (101.0, 10)}
    assert stored("errors", batches[3:]) == {"SPQV": (101.0, 10)}  # nothing new, so the old version stays


def test_the_dashboard_and_strip_show_the_latest_date(spark, sf0001):
    strip = quote_jobs.ticker_strip(spark, sf0001).collect()
    changes = {r.symbol: r.close for r in market.last_close_change(
        quote_jobs.Warehouse(spark, sf0001).mart).collect() if r.symbol in market.BENCHMARKS}
    assert {r.symbol: r.close for r in strip} == changes and {r.kind for r in strip} == {"last_close"}
    assert [r.position for r in strip] == sorted(r.position for r in strip)
    row = dashboard_jobs.market_snapshot(spark, sf0001).collect()
    assert len(row) == 1 and len(row[0].leaders) == 4
