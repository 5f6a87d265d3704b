"""Jobs over the daily-bar warehouse: each takes (spark, data_dir) and
returns the result DataFrame.  The ``*_SQL`` constants restate the same
results in DuckDB SQL over the landed tables and are used as checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import market, marts
from marketlake.plans.warehouse import TABLES, Warehouse
from marketlake.plans.warehouse_sql import sql_round, with_more, with_warehouse
from marketlake.session import new_run_dir


def read_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker dimension (every listing with a usable symbol)."""
    return Warehouse(spark, data_dir).dim


READ_TICKERS_SQL = with_warehouse("SELECT symbol, name, sector, market_cap_tier FROM dim")


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars: one per universe symbol and session date."""
    return Warehouse(spark, data_dir).bars


NORMALIZE_BARS_SQL = with_warehouse(
    "SELECT symbol, date, timestamp, open, high, low, close, volume, vwap FROM bars")


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table: silver rows with a close and positive volume."""
    return Warehouse(spark, data_dir).fact


STAGE_METRICS_SQL = with_warehouse(
    "SELECT symbol, date, open, high, low, close, volume, vwap, sma_20, sma_50, rsi_14, "
    "volume_zscore, vwap_deviation, pct_change, CAST(NULL AS TIMESTAMP) AS ingested_at FROM fact")


def context_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide query mart."""
    return Warehouse(spark, data_dir).mart


CONTEXT_MART_SQL = with_warehouse("SELECT * FROM mart")


def sector_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and date summary of the fact table."""
    return Warehouse(spark, data_dir).sector


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sector's mean RSI and change moved from one session to the next."""
    root = new_run_dir(spark, "sector_rotation")
    return market.sector_rotation(Warehouse(spark, data_dir).store(root, {"sector": TABLES["sector"]}).sector)


SECTOR_DAILY_SQL = with_warehouse(f"""
SELECT d.sector, f.date,
  {sql_round('avg(f.rsi_14)', 2)} AS avg_rsi,
  {sql_round('avg(f.volume_zscore)', 2)} AS avg_volume_zscore,
  {sql_round('avg(f.pct_change)', 2)} AS avg_pct_change,
  {sql_round('max(f.pct_change)', 2)} AS max_pct_change,
  {sql_round('min(f.pct_change)', 2)} AS min_pct_change,
  count(DISTINCT f.symbol) AS ticker_count,
  arg_min(f.symbol, (-f.pct_change, f.symbol)) FILTER (WHERE f.pct_change IS NOT NULL)
    AS top_gainer_symbol,
  arg_min(f.symbol, (f.pct_change, f.symbol)) FILTER (WHERE f.pct_change IS NOT NULL)
    AS top_loser_symbol
FROM fact f JOIN dim d ON f.symbol = d.symbol
GROUP BY d.sector, f.date
""")


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous mart rows on the latest date, by symbol."""
    return marts.anomalies(Warehouse(spark, data_dir).mart)


ANOMALIES_SQL = with_warehouse("""
SELECT symbol, company_name, sector, date, close, pct_change, rsi_14, volume_zscore,
       is_oversold, is_overbought, is_volume_spike, is_large_move
FROM snapshot
WHERE is_oversold OR is_overbought OR is_volume_spike OR is_large_move
ORDER BY symbol
""")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows on the global latest date."""
    return market.latest_snapshot(Warehouse(spark, data_dir).mart)


LATEST_SNAPSHOT_SQL = with_warehouse(
    "SELECT " + ", ".join(market.SNAPSHOT_COLUMNS) + " FROM snapshot")


def latest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest mart row."""
    return market.latest_daily(Warehouse(spark, data_dir).mart)


LATEST_DAILY_SQL = with_warehouse("""
SELECT DISTINCT ON (symbol) symbol, date, close, pct_change, rsi_14, sma_20, sma_50, volume_zscore
FROM mart ORDER BY symbol, date DESC
""")


def recent_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the closes of its last eight rows as a trend."""
    return market.recent_closes(Warehouse(spark, data_dir).mart)


RECENT_CLOSES_SQL = with_more("""
one AS (SELECT DISTINCT symbol, date, close FROM mart),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS r FROM one)
""", """
SELECT symbol, list(close ORDER BY date) AS closes, min(date) AS first_date, max(date) AS last_date
FROM ranked WHERE r <= 8 AND close IS NOT NULL GROUP BY symbol
""")


def last_close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the change between its last two closes."""
    return market.last_close_change(Warehouse(spark, data_dir).mart)


LAST_CLOSE_CHANGE_SQL = with_more("""
one AS (SELECT DISTINCT symbol, date, close FROM mart WHERE close IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS r FROM one),
pairs AS (
  SELECT a.symbol, a.date, a.close, b.close AS prev_close
  FROM ranked a JOIN ranked b ON a.symbol = b.symbol AND a.r = 1 AND b.r = 2
)
""", f"""
SELECT symbol, date, close, prev_close,
  CASE WHEN prev_close = 0 THEN 0.0
       ELSE {sql_round('(close - prev_close) / prev_close * 100', 2)} END AS change_pct
FROM pairs
""")


def warehouse_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest mart date and total row count."""
    return market.warehouse_freshness(Warehouse(spark, data_dir).mart)


WAREHOUSE_FRESHNESS_SQL = with_warehouse(
    "SELECT max(date) AS latest_date, count(*) AS row_count FROM mart")


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-wide mean change and RSI on the latest date."""
    return market.market_summary(market.latest_snapshot(Warehouse(spark, data_dir).mart))


MARKET_SUMMARY_SQL = with_warehouse(f"""
SELECT max(date) AS date,
  coalesce({sql_round('avg(pct_change)', 2)}, 0.0) AS avg_pct_change,
  coalesce({sql_round('avg(rsi_14)', 2)}, 0.0) AS avg_rsi,
  count(*) AS row_count
FROM snapshot
""")


def market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four biggest movers on the latest date."""
    return market.market_leaders(market.latest_snapshot(Warehouse(spark, data_dir).mart))


MARKET_LEADERS_SQL = with_warehouse("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs(pct_change) DESC NULLS LAST,
         abs(volume_zscore) DESC NULLS LAST, symbol, company_name NULLS LAST,
         sector NULLS LAST) AS INTEGER) AS rank,
    symbol, company_name, sector, close, pct_change, rsi_14, volume_zscore
  FROM snapshot
) WHERE rank <= 4
""")


def sector_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sector rows in display order with the peak RSI sector marked."""
    return market.sector_cards(Warehouse(spark, data_dir).sector)


def momentum_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five latest-date momentum candidates."""
    snap = market.latest_snapshot(Warehouse(spark, data_dir).mart, keep_all_columns=True)
    return market.momentum_screen(snap)


MOMENTUM_SCREEN_SQL = with_warehouse("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(volume_zscore, 0) DESC,
         coalesce(pct_change, 0) DESC, coalesce(rsi_14, 0) DESC, symbol,
         company_name NULLS LAST, sector NULLS LAST) AS INTEGER) AS rank,
    symbol, company_name, sector, close, pct_change, rsi_14, volume_zscore
  FROM snapshot
  WHERE is_above_sma50 AND NOT is_overbought AND coalesce(rsi_14, 0) BETWEEN 45 AND 68
) WHERE rank <= 5
""")


def anomaly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top gainers and decliners among the latest date's anomalies."""
    return market.anomaly_movers(marts.anomalies(Warehouse(spark, data_dir).mart))


def above_sma50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols that closed above their 50-day average on the latest date."""
    return market.above_sma50(Warehouse(spark, data_dir).mart)


ABOVE_SMA50_SQL = with_warehouse(
    "SELECT symbol, company_name, sector, close, sma_50 FROM snapshot WHERE is_above_sma50 "
    "ORDER BY symbol")


def highest_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology symbols ranked by their maximum RSI over the last week."""
    return market.highest_rsi(Warehouse(spark, data_dir).mart)


HIGHEST_RSI_SQL = with_warehouse("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY max(rsi_14) DESC, symbol) AS INTEGER) AS rank,
         symbol, min(company_name) AS company_name, max(rsi_14) AS max_rsi
  FROM mart, latest
  WHERE sector = 'Technology' AND rsi_14 IS NOT NULL
    AND date > latest_date - INTERVAL 7 DAY AND date <= latest_date
  GROUP BY symbol
) WHERE rank <= 50
""")


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy volume-spike rows over the last thirty days."""
    return market.volume_spikes(Warehouse(spark, data_dir).mart)


VOLUME_SPIKES_SQL = with_warehouse("""
SELECT DISTINCT symbol, date, close, volume, volume_zscore, pct_change
FROM mart, latest
WHERE sector = 'Energy' AND is_volume_spike
  AND date > latest_date - INTERVAL 30 DAY AND date <= latest_date
ORDER BY date DESC, symbol
""")


def period_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financials' top five by change within the latest month."""
    return market.period_gainers(Warehouse(spark, data_dir).mart)


PERIOD_GAINERS_SQL = with_more("""
rows AS (
  SELECT DISTINCT symbol, date, close FROM mart, latest
  WHERE sector = 'Financials' AND close IS NOT NULL
    AND date_trunc('month', date) = date_trunc('month', latest_date)
),
per AS (
  SELECT symbol, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
         count(*) AS n
  FROM rows GROUP BY symbol
)
""", f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY
      {sql_round('(last_close - first_close) / first_close * 100', 2)} DESC, symbol)
      AS INTEGER) AS rank,
    symbol, first_close, last_close,
    {sql_round('(last_close - first_close) / first_close * 100', 2)} AS period_change_pct
  FROM per WHERE n > 1 AND first_close <> 0
) WHERE rank <= 5
""")


def proxy_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight and tier-weighted stand-in benchmarks."""
    return market.proxy_benchmarks(market.latest_snapshot(Warehouse(spark, data_dir).mart))
