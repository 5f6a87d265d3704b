"""Reference SQL (DuckDB dialect) for the warehouse plan.

These statements restate the warehouse in plain SQL over the landed tables
(registered as views under their names) and serve as independent checks of
the Spark plans in the tests.  ``WAREHOUSE_CTES`` is the common prefix:
clean bars, indicators, the fact table, the dimension and the context mart.
Exact decimal sums keep the moving averages and their rounding identical to
the Spark side, where exact ties are frequent.
"""

from __future__ import annotations

TRIM_RE = r"'^\s+|\s+$'"


def sql_norm_symbol(col: str) -> str:
    return f"upper(regexp_replace({col}, {TRIM_RE}, '', 'g'))"


def sql_round(expr: str, places: int) -> str:
    """Round half away from zero (``+ 0.0`` turns -0.0 into 0.0)."""
    return f"(round({expr}, {places}) + 0.0)"


def sql_round_mean(sum_dec: str, n: str, places: int, scale: int = 8) -> str:
    """Exactly rounded mean of a decimal sum with ``scale`` decimals."""
    unit = 10 ** (scale - places)
    s = f"CAST(({sum_dec}) * {10 ** scale} AS HUGEINT)"
    return (f"(CASE WHEN {n} > 0 THEN sign({s}) * ((abs({s}) * 2 + {n} * {unit}) "
            f"// (2 * {n} * {unit})) / {10 ** places}.0 END + 0.0)")


WAREHOUSE_CTES = f"""
dim AS (
  SELECT {sql_norm_symbol('symbol')} AS symbol, name, sector, market_cap_tier
  FROM tickers WHERE {sql_norm_symbol('symbol')} <> ''
),
universe AS (SELECT DISTINCT symbol FROM dim),
landed AS (
  SELECT {sql_norm_symbol('symbol')} AS symbol, coalesce(date, CAST(timestamp AS DATE)) AS date,
         timestamp, open, high, low, close, volume, vwap, landed_at
  FROM daily_bars
),
bars AS (
  SELECT symbol, date, timestamp, open, high, low, close, volume, vwap FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY
      landed_at DESC NULLS LAST, timestamp DESC NULLS LAST, open DESC NULLS LAST,
      high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
      volume DESC NULLS LAST, vwap DESC NULLS LAST) AS rn
    FROM landed WHERE symbol IN (SELECT symbol FROM universe)
  ) WHERE rn = 1
),
chg AS (
  SELECT *, CASE WHEN prev <> 0 THEN (close - prev) / prev * 100 END AS pct_change
  FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM bars)
),
win AS (
  SELECT *,
    sum(CAST(close AS DECIMAL(24, 8))) OVER w20 AS s20, count(close) OVER w20 AS n20,
    sum(CAST(close AS DECIMAL(24, 8))) OVER w50 AS s50, count(close) OVER w50 AS n50,
    avg(coalesce(greatest(pct_change, 0.0), 0.0)) OVER w14 AS g14,
    avg(coalesce(greatest(-pct_change, 0.0), 0.0)) OVER w14 AS l14,
    avg(volume) OVER w30 AS vmean, stddev_pop(volume) OVER w30 AS vsd
  FROM chg
  WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
),
silver AS (
  SELECT symbol, date, open, high, low, close, volume, vwap,
    CASE WHEN n20 > 0 THEN CAST(s20 AS DOUBLE) / n20 END AS sma_20,
    CASE WHEN n50 > 0 THEN CAST(s50 AS DOUBLE) / n50 END AS sma_50,
    CASE WHEN l14 = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + g14 / l14) END AS rsi_14,
    CASE WHEN vsd <> 0 THEN (volume - vmean) / vsd END AS volume_zscore,
    CASE WHEN vwap <> 0 THEN (close - vwap) / vwap * 100 END AS vwap_deviation,
    pct_change,
    {sql_round_mean('s20', 'n20', 4)} AS sma_20_r,
    {sql_round_mean('s50', 'n50', 4)} AS sma_50_r,
    CASE WHEN n50 > 0 THEN CAST(close AS DECIMAL(24, 8)) * n50 > s50 ELSE false END
      AS above_sma50
  FROM win
),
fact AS (
  SELECT * FROM silver WHERE close IS NOT NULL AND volume IS NOT NULL AND volume > 0
),
mart AS (
  SELECT f.symbol, d.name AS company_name, d.sector, d.market_cap_tier, f.date,
    f.open, f.high, f.low, f.close, f.volume, f.vwap,
    f.sma_20_r AS sma_20, f.sma_50_r AS sma_50,
    {sql_round('f.rsi_14', 2)} AS rsi_14, {sql_round('f.volume_zscore', 2)} AS volume_zscore,
    {sql_round('f.vwap_deviation', 4)} AS vwap_deviation,
    {sql_round('f.pct_change', 4)} AS pct_change,
    coalesce(f.rsi_14 < 30, false) AS is_oversold,
    coalesce(f.rsi_14 > 70, false) AS is_overbought,
    coalesce(f.volume_zscore > 2.5, false) AS is_volume_spike,
    coalesce(f.above_sma50, false) AS is_above_sma50,
    coalesce(abs(f.pct_change) > 5, false) AS is_large_move
  FROM fact f JOIN dim d ON f.symbol = d.symbol
),
latest AS (SELECT max(date) AS latest_date FROM mart),
snapshot AS (SELECT m.* FROM mart m JOIN latest l ON m.date = l.latest_date)
"""


def with_warehouse(body: str) -> str:
    """Prefix a query over the warehouse CTEs (``dim``, ``bars``, ``silver``,
    ``fact``, ``mart``, ``latest``, ``snapshot``)."""
    return f"WITH {WAREHOUSE_CTES.strip()}\n{body}"


def with_more(ctes: str, body: str) -> str:
    """Warehouse CTEs plus further CTEs, then the body."""
    return f"WITH {WAREHOUSE_CTES.strip()},\n{ctes.strip()}\n{body}"
