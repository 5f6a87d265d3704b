"""Declared schemas (Spark DDL) of the landed tables and of produced tables.

Times are UTC wall-clock values without a zone (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations


TICKERS = (
    "symbol STRING, name STRING, sector STRING, market_cap_tier STRING")

DAILY_BARS = (
    "symbol STRING, timestamp TIMESTAMP_NTZ, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, vwap DOUBLE, landed_at TIMESTAMP_NTZ")

BAR_FEED = (
    "topic_offset BIGINT, received_at TIMESTAMP_NTZ, payload STRING")

HOLDING_LOG = (
    "seq BIGINT, ts TIMESTAMP_NTZ, user_id STRING, op STRING, symbol STRING, "
    "shares DOUBLE, avg_cost DOUBLE")

WATCH_LOG = (
    "seq BIGINT, ts TIMESTAMP_NTZ, user_id STRING, op STRING, symbol STRING")

NOTE_LOG = (
    "seq BIGINT, ts TIMESTAMP_NTZ, user_id STRING, op STRING, note_id BIGINT, symbol STRING, "
    "note_type STRING, note_title STRING, note_text STRING, review_date STRING")

PREF_SWITCHES = [
    "concentration_alerts_enabled", "rsi_alerts_enabled", "daily_move_alerts_enabled",
    "telegram_daily_brief_enabled", "telegram_alerts_enabled",
]
PREF_THRESHOLDS = [
    "concentration_threshold_pct", "overbought_rsi_threshold", "oversold_rsi_threshold",
    "daily_move_threshold_pct",
]
PREF_FIELDS = PREF_SWITCHES + PREF_THRESHOLDS

PREF_LOG = (
    "seq BIGINT, ts TIMESTAMP_NTZ, user_id STRING, "
    + ", ".join(f"{c} BOOLEAN" for c in PREF_SWITCHES) + ", "
    + ", ".join(f"{c} DOUBLE" for c in PREF_THRESHOLDS))

CHAT_LINKS = ("user_id STRING, chat_id BIGINT, linked_at TIMESTAMP_NTZ")

DELIVERY_STATE = (
    "user_id STRING, delivery_key STRING, last_sent_date DATE, updated_at TIMESTAMP_NTZ")

CHAT_LOG = (
    "message_id BIGINT, chat_id BIGINT, user_id STRING, ts TIMESTAMP_NTZ, text STRING")

QUOTE_FEED = (
    "batch_id BIGINT, provider STRING, fetched_at TIMESTAMP_NTZ, requested_symbol STRING, "
    "symbol STRING, close STRING, percent_change STRING, change_percent STRING, "
    "datetime STRING, timestamp STRING, code STRING, status STRING")

NEWS_RESULTS = (
    "request_id BIGINT, requested_symbol STRING, feed STRING, arrival BIGINT, "
    "fetched_at TIMESTAMP_NTZ, title STRING, description STRING, snippet STRING, url STRING, "
    "page_age STRING, age STRING, published STRING, published_at STRING, date STRING, "
    "extra_snippets ARRAY<STRING>, meta_url STRUCT<hostname: STRING, netloc: STRING>, "
    "provider STRUCT<name: STRING>")

LANDED = {
    "tickers": TICKERS,
    "daily_bars": DAILY_BARS,
    "bar_feed": BAR_FEED,
    "holding_log": HOLDING_LOG,
    "watch_log": WATCH_LOG,
    "note_log": NOTE_LOG,
    "pref_log": PREF_LOG,
    "chat_links": CHAT_LINKS,
    "delivery_state": DELIVERY_STATE,
    "chat_log": CHAT_LOG,
    "quote_feed": QUOTE_FEED,
    "news_results": NEWS_RESULTS,
}

# Produced tables.
BARS = (
    "symbol STRING, date DATE, timestamp TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, vwap DOUBLE")

INDICATOR_COLUMNS = ["sma_20", "sma_50", "rsi_14", "volume_zscore", "vwap_deviation", "pct_change"]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "vwap"]

METRICS_COLUMNS = (["symbol", "date"] + BAR_VALUE_COLUMNS + INDICATOR_COLUMNS
                   + ["ingested_at"])

INTRADAY_BARS = (
    "symbol STRING, timestamp TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume BIGINT, vwap DOUBLE, trade_count INT")

ALERT_COLUMNS = ["user_id", "alert_id", "symbol", "source_scope", "alert_type", "severity",
                 "title", "message", "payload_json"]
