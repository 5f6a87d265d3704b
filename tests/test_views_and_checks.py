"""Hand-computed cases of quality checks, live views, quotes, alert stores and busy change logs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlake.operators import alerts, ledger, quality, quotes
from marketlake.operators import portfolio as pf
from marketlake.schemas import HOLDING_LOG, NOTE_LOG

DAY = dt.date(2024, 12, 30)
NOON = dt.datetime(2024, 12, 31, 12)


def minutes(n):
    return NOON + dt.timedelta(minutes=n)


# -- checks ------------------------------------------------------------------


def test_audit_lists_weekdays_without_bars_and_counts_nulls(spark):
    bars = spark.createDataFrame(
        [(dt.date(2024, 12, 27), "A", 1.0, 5), (dt.date(2024, 12, 27), "B", None, 5), (dt.date(2024, 12, 31), "A", 1.0, 5)],
        "date date, symbol string, close double, volume long")
    got = [(r.date.day, r.row_count, r.symbol_count, r.null_close, r.passed)
           for r in quality.audit_bronze(bars).orderBy("date").collect()]
    assert got == [(27, 2, 2, 1, False), (30, 0, 0, 0, False), (31, 1, 1, 0, True)]


def test_coverage_equals_set_difference(spark):
    rng = random.Random(3)
    universe = sorted({"".join(rng.choices("ABz", k=rng.randint(1, 4))) for _ in range(60)} | {"É", "A.B"})
    seen = {DAY + dt.timedelta(days=i): set(rng.sample(universe, k)) | {"UNKNOWN"}
            for i, k in enumerate([0, 5, len(universe) - 3, len(universe)])}
    bars = spark.createDataFrame([(d, s) for d, symbols in seen.items() for s in symbols], "date date, symbol string")
    out = quality.universe_coverage(bars, spark.createDataFrame([(s,) for s in universe], "symbol string")).collect()
    assert len(out) == len(seen)
    for r in out:
        missing = [s for s in universe if s not in seen[r.date]]
        assert (r.missing_count, r.missing_sample, r.passed) == (len(missing), missing[:10], len(missing) <= 5)


def test_warehouse_tests_count_and_list_the_same_failures(spark):
    fact = spark.createDataFrame(
        [("A", DAY, 1.0, 0, 50.0), ("A", DAY, 1.0, 7, 101.0), (None, DAY, None, 7, None)],
        "symbol string, date date, close double, volume long, rsi_14 double")
    dim = spark.createDataFrame([("A", "Energy"), ("A", "Utilities"), ("B", None)], "symbol string, sector string")
    sector = spark.createDataFrame([(None, DAY)], "sector string, date date")
    tables = (fact, fact, dim, fact, sector)
    got = {(r.check, r.table_name, r.column): r.failures for r in quality.mart_tests(*tables).collect() if not r.passed}
    fct = "fct_daily_stock_metrics"
    assert got == {("not_null", "silver", "symbol"): 1, ("not_null", "silver", "close"): 1, ("not_null", fct, "symbol"): 1,
                   ("not_null", fct, "close"): 1, ("not_null", fct, "rsi_14"): 1, ("not_null", "dim_tickers", "sector"): 1,
                   ("not_null", "agg_sector_daily", "sector"): 1, ("not_null", "mart_query_context", "symbol"): 1,
                   ("unique", fct, "symbol,date"): 1, ("unique", "dim_tickers", "symbol"): 1, ("range", fct, "volume"): 1,
                   ("range", fct, "rsi_14"): 1, ("accepted_values", "dim_tickers", "sector"): 1}
    listed = quality.mart_test_failures(*tables).groupBy("check", "table_name", "column").count().collect()
    rows = {(r.check, r.table_name, r.column): r["count"] for r in listed}
    # A repeated key is one failure but two offending rows.
    assert rows == {k: n * (1 + (k[0] == "unique")) for k, n in got.items()}


# -- live views --------------------------------------------------------------


# -- quotes ------------------------------------------------------------------


QUOTE_FEED = ("batch_id long, provider string, fetched_at timestamp_ntz, requested_symbol string, close string, "
              "percent_change string, change_percent string, datetime string, timestamp string, code string, status string")


def test_one_bad_value_voids_its_batch(spark):
    feed = spark.createDataFrame(
        [(1, "quotehub", minutes(0), "SPQV", " 10.5 ", "1.5", None, "2024-12-31 12:00:00", None, None, None),
         (1, "quotehub", minutes(0), "QQVX", None, None, None, None, None, None, None),
         (2, "tickfeed", minutes(5), "SPQV", "11", None, "2", None, "1735646400", None, None),
         (2, "tickfeed", minutes(5), "QQVX", "N/A", None, None, None, None, None, None)], QUOTE_FEED)
    rows = quotes.normalize_quotes(feed)
    assert [(r.batch_id, r.symbol, r.close, r.pct_change, r.date_text, r.source) for r in rows.collect()] == [
        (1, "SPQV", 10.5, 1.5, "2024-12-31", "quotehub")]
    for age, count in ((15, 1), (16, 0)):
        assert quotes.fresh_quotes(rows, F.lit(minutes(age)).cast("timestamp_ntz")).count() == count


def test_benchmarks_come_from_the_first_source_with_rows(spark):
    schema = "symbol string, close double, pct_change double"
    none, batch, proxy = (spark.createDataFrame(rows, schema) for rows in ([], [("SPQV", 1.0, 2.0)], [("QQVX", 3.0, 4.0)]))
    change = none.withColumnRenamed("pct_change", "change_pct")
    best = quotes.resolve_benchmarks(none, batch, change, proxy)
    assert [tuple(r) for r in best.collect()] == [(2, "SPQV", 1.0, 2.0)]
    users = spark.createDataFrame([("u", 2.5)], "user_id string, weighted_daily_change double")
    relative = {r.benchmark: r.relative_pct for r in quotes.portfolio_vs_benchmark(users, best).collect()}
    assert relative == {"SPQV": 0.5, "QQVX": 2.5, "DIQV": 2.5, "IWQV": 2.5}


# -- alerts and listings -----------------------------------------------------


def test_alert_store_replaces_refreshed_users_only(spark):
    unpriced = spark.createDataFrame([("u", "portfolio", "A"), ("u", "watchlist", "B"), ("v", "watchlist", "C")],
                                     "user_id string, scope string, symbol string")
    fresh = alerts.stamp_new(alerts.missing_price_alerts(unpriced), F.lit(NOON).cast("timestamp_ntz"))
    assert {(r.user_id, r.alert_id, r.severity) for r in fresh.collect()} == {
        ("u", "missing-price:A", "low"), ("u", "watchlist-missing-price:B", "low"), ("v", "watchlist-missing-price:C", "low")}
    refreshed = spark.createDataFrame([("u",)], "user_id string")
    store = alerts.replace_users(fresh, refreshed, fresh.where("symbol = 'A'"))
    assert {(r.user_id, r.symbol) for r in store.collect()} == {("u", "A"), ("v", "C")}
    scopes = {(r.user_id, r.source_scope): (r.alert_count, r.high_count, r.top_alert_ids)
              for r in alerts.alerts_by_scope(fresh).collect()}
    assert scopes[("u", "portfolio")] == (1, 0, [])
    assert scopes[("u", "watchlist")] == (1, 0, ["watchlist-missing-price:B"])


def test_exposure_screen_and_watch_summary(spark):
    pos = spark.createDataFrame(
        [("u", 1, "A", "Tech", 75.0, 80.0), ("u", 2, "B", None, 15.0, 20.0), ("u", 3, "C", "Tech", 10.0, None)],
        "user_id string, rank int, symbol string, sector string, value double, rsi_14 double")
    assert [(r.sector, r.value, r.pct) for r in pf.sector_exposure(pos).orderBy("rank").collect()] == [
        ("Tech", 85.0, 85.0), (None, 15.0, 15.0)]
    screen = {(r.mode, r["rank"], r.symbol) for r in pf.holdings_rsi_screen(pos).collect()}
    assert screen == {("overbought", 1, "A"), ("oversold", 1, "B"), ("all", 1, "A"), ("all", 2, "B")}
    snap = spark.createDataFrame([("u", 1, "A", -3.0), ("u", 2, "B", 1.0), ("u", 3, "C", None)],
                                 "user_id string, rank int, symbol string, pct_change double")
    out = {r.user_id: tuple(r)[1:] for r in pf.watchlist_summary(
        spark.createDataFrame([("u",), ("w",)], "user_id string"), snap).collect()}
    assert out == {"u": (3, 1, 1, "A"), "w": (0, 0, 0, None)}


# -- busy change logs --------------------------------------------------------


def test_a_busy_key_keeps_its_creation_time(spark):
    """Long histories made up for the test, replayed one change at a time."""
    rng = random.Random(5)
    log, want = [], {}
    for seq in range(1, 3001):
        key = rng.choice(["HOT"] * 8 + ["A", "B"])
        put = rng.random() > 0.01
        log.append((seq, minutes(seq), "u", "upsert" if put else "delete", key, float(seq), 1.0))
        if put:
            want[key] = (float(seq), want.get(key, (0, minutes(seq)))[1], minutes(seq))
        else:
            want.pop(key, None)
    changes = ledger.valid_changes(spark.createDataFrame(log, HOLDING_LOG), ledger.holding_checks())
    for span in (7, 1000, 100_000):
        got = ledger._keyed_merge(changes, "upsert", ["shares"], span).collect()
        assert {r.symbol: (r.shares, r.created_at, r.updated_at) for r in got} == want


def test_note_ids_equal_a_replay(spark):
    """Note changes made up for the test, replayed one change at a time."""
    rng = random.Random(9)
    log, books = [], {}
    for seq in range(1, 1501):
        user = rng.choice(["hot"] * 5 + ["b", "c"])
        book = books.setdefault(user, {})
        op = rng.choice(["upsert", "upsert", "delete"])
        note_id = rng.choice([None, *range(1, 12), max(book, default=1)]) if op == "upsert" else max(book, default=1)
        if op == "upsert" and rng.random() < 0.5:
            note_id = None
        log.append((seq, minutes(seq), user, op, note_id, "A", None, None, f"text {seq}", None))
        if op == "delete":
            book.pop(note_id, None)
        elif note_id is None:
            book[max(book, default=0) + 1] = (f"text {seq}", minutes(seq), minutes(seq))
        elif note_id in book:
            book[note_id] = (f"text {seq}", book[note_id][1], minutes(seq))
    got = ledger.merge_notes(spark.createDataFrame(log + log[:50], NOTE_LOG)).collect()
    want = {(u, i): v for u, book in books.items() for i, v in book.items()}
    assert len(got) == len(want)
    assert {(r.user_id, r.note_id): (r.note_text, r.created_at, r.updated_at) for r in got} == want
