"""Portfolio valuation and alert rules on a small portfolio built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import ledger
from marketlake.operators import portfolio as pf

PRICES = ("symbol STRING, company_name STRING, sector STRING, close DOUBLE, pct_change DOUBLE, "
          "rsi_14 DOUBLE")


@pytest.fixture()
def book(spark):
    holdings = spark.createDataFrame(
        [("u", "AAA", 10.0, 100.0), ("u", "BBB", 30.0, 50.0), ("u", "ZZZ", 1.0, 1.0),
         ("w", "ZZZ", 1.0, 1.0)],
        "user_id STRING, symbol STRING, shares DOUBLE, avg_cost DOUBLE")
    prices = spark.createDataFrame([("AAA", "A Co", "Tech", 110.0, 10.0, 70.0),
                                    ("BBB", "B Co", "Energy", 30.0, -2.0, 30.0)], PRICES)
    return holdings, prices


def test_positions_totals_concentration(spark, book):
    holdings, prices = book
    pos = pf.positions(holdings, prices)
    p = {r.symbol: r for r in pos.collect()}
    assert (p["AAA"].value, p["AAA"].cost_basis, p["AAA"].pnl, p["AAA"].pnl_pct) == \
        (1100.0, 1000.0, 100.0, 10.0)
    assert (p["BBB"].value, p["BBB"].pnl_pct, p["AAA"].rank, p["BBB"].rank) == (900.0, -40.0, 1, 2)
    users = pf.holders(holdings)
    tot = {r.user_id: r for r in pf.portfolio_totals(users, pos).collect()}
    assert (tot["u"].total_value, tot["u"].total_cost, tot["u"].total_pnl,
            tot["u"].total_pnl_pct) == (2000.0, 2500.0, -500.0, -20.0)
    assert (tot["w"].position_count, tot["w"].total_value) == (0, 0.0)
    conc = pf.concentration(pos, pf.sector_exposure(pos)).first()
    assert (conc.top_symbol, conc.top_weight_pct, conc.level, conc.top_sector) == \
        ("AAA", 55.0, "High", "Tech")
    wdc = {r.user_id: r.weighted_daily_change for r in pf.weighted_daily_change(users, pos)
           .collect()}
    assert wdc == {"u": 4.6, "w": 0.0}
    ext = pf.portfolio_extremes(pos).first()
    assert (ext.top_symbol, ext.best_symbol, ext.worst_symbol) == ("AAA", "AAA", "BBB")
    unp = {(r.user_id, r.scope, r.symbol) for r in pf.unpriced_symbols(
        holdings, spark.createDataFrame([("w", "AAA")], "user_id STRING, symbol STRING"),
        prices).collect()}
    assert unp == {("u", "portfolio", "ZZZ"), ("w", "portfolio", "ZZZ")}


def test_alert_thresholds_are_inclusive(spark, book):
    holdings, prices = book
    pos = pf.positions(holdings, prices)
    watch = pf.watchlist_snapshot(
        spark.createDataFrame([("u", "AAA")], "user_id STRING, symbol STRING"), prices,
        spark.createDataFrame([], "symbol STRING, closes ARRAY<DOUBLE>"))
    prefs = ledger.effective_preferences(
        spark.createDataFrame([("u",), ("w",)], "user_id STRING"),
        spark.createDataFrame([], "user_id STRING, " + ", ".join(
            f"{c} {'BOOLEAN' if c.endswith('enabled') else 'DOUBLE'}"
            for c in ledger.PREF_FIELDS)))
    rsi = {(r.alert_id, r.severity) for r in al.rsi_alerts(pos, watch, prefs).collect()}
    assert rsi == {("rsi-overbought:AAA", "medium"), ("rsi-oversold:BBB", "medium"),
                   ("watchlist-rsi-overbought:AAA", "low")}
    moves = {(r.alert_id, r.severity) for r in al.move_alerts(pos, watch, prefs).collect()}
    assert moves == {("daily-move:AAA", "high"), ("watchlist-daily-move:AAA", "low")}
    conc = al.concentration_alerts(pf.concentration(pos, pf.sector_exposure(pos)), prefs).collect()
    assert [(r.alert_id, r.severity) for r in conc] == [("concentration:AAA", "high")]


def test_due_deliveries_respect_chicago_clock(spark):
    links = spark.createDataFrame([("u", 1), ("v", 2), ("x", 3)], "user_id STRING, chat_id BIGINT")
    prefs = spark.createDataFrame([("u", True), ("v", True), ("x", False)],
                                  "user_id STRING, telegram_daily_brief_enabled BOOLEAN")
    state = spark.createDataFrame(
        [("v", "telegram_daily_brief", dt.date(2024, 12, 31), dt.datetime(2024, 12, 31, 14))],
        "user_id STRING, delivery_key STRING, last_sent_date DATE, updated_at TIMESTAMP_NTZ")
    # 13:59 UTC is 07:59 in Chicago (CST): nobody is due yet.
    assert al.due_deliveries(links, prefs, state, "2024-12-31 13:59:00").count() == 0
    due = al.due_deliveries(links, prefs, state, "2024-12-31 15:00:00").collect()
    assert [(r.user_id, r.local_date) for r in due] == [("u", dt.date(2024, 12, 31))]
    now = F.lit("2024-12-31 15:00:00").cast("timestamp_ntz")
    after = al.mark_delivered(state, spark.createDataFrame(due), now)
    assert {(r.user_id, r.last_sent_date) for r in after.collect()} == {
        ("u", dt.date(2024, 12, 31)), ("v", dt.date(2024, 12, 31))}
