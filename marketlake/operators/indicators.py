"""Rolling daily indicators per symbol.

Per symbol, rows ordered by date; every frame counts rows (not days) and
includes the current row, and there is no warm-up period:

* ``sma_20``, ``sma_50``: mean close over the last 20 and 50 rows (exact
  decimal mean, NULL closes skipped).
* ``pct_change``: ``(close - prev) / prev * 100`` against the previous row;
  NULL when that close is NULL or 0.
* ``rsi_14``: G and L are the 14-row means of ``max(change, 0)`` and
  ``max(-change, 0)``, a NULL change counting as 0 for both;
  ``100 - 100 / (1 + G / L)``, or 100 when L is 0.  This is a simple-mean RSI,
  so a symbol's first bar and any flat run read 100.
* ``volume_zscore``: ``(volume - mean) / population stddev`` over 30 rows;
  NULL when the deviation is 0 or NULL.
* ``vwap_deviation``: ``(close - vwap) / vwap * 100``; NULL if vwap is NULL or 0.

``indicators`` computes them over whatever rows it is given with one shuffle
and sort on the symbol.  ``lookback_indicators`` computes, for every row at
once, the values the daily job would produce when it only sees the bars of
the trailing lookback window ending on that row's date, also with plain
window aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import PRICE_DECIMAL, safe_div
from marketlake.schemas import BAR_VALUE_COLUMNS, INDICATOR_COLUMNS

SMA_SHORT = 20
SMA_LONG = 50
RSI_ROWS = 14
ZSCORE_ROWS = 30
LOOKBACK_DAYS = 90


def _rsi(avg_gain: Column, avg_loss: Column) -> Column:
    return (F.when(avg_loss == 0, F.lit(100.0))
            .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss)))


def _pct_change(close: Column, prev: Column) -> Column:
    return safe_div(close - prev, prev) * F.lit(100.0)


def _zscore(volume: Column, mean: Column, sd: Column) -> Column:
    return F.when(sd != 0, F.try_divide(volume - mean, sd))


def _vwap_deviation() -> Column:
    return safe_div(F.col("close") - F.col("vwap"), F.col("vwap")) * F.lit(100.0)


def indicators(bars: DataFrame, sma_short: int = SMA_SHORT, sma_long: int = SMA_LONG,
               rsi_rows: int = RSI_ROWS, zscore_rows: int = ZSCORE_ROWS) -> DataFrame:
    """Add the six indicators to clean bars (one row per symbol and date)."""
    w = Window.partitionBy("symbol").orderBy("date")

    def frame(n: int):
        return w.rowsBetween(-(n - 1), Window.currentRow)

    close_dec = F.col("close").cast(PRICE_DECIMAL)
    with_change = (bars
                   .withColumn("pct_change", _pct_change(F.col("close"), F.lag("close").over(w)))
                   .withColumn("sma_20", F.avg(close_dec).over(frame(sma_short)).cast("double"))
                   .withColumn("sma_50", F.avg(close_dec).over(frame(sma_long)).cast("double"))
                   .withColumn("_vmean", F.avg("volume").over(frame(zscore_rows)))
                   .withColumn("_vsd", F.stddev_pop("volume").over(frame(zscore_rows))))
    gain = F.greatest(F.col("pct_change"), F.lit(0.0))
    loss = F.greatest(-F.col("pct_change"), F.lit(0.0))
    out = (with_change
           .withColumn("_g", F.avg(gain).over(frame(rsi_rows)))
           .withColumn("_l", F.avg(loss).over(frame(rsi_rows)))
           .withColumn("rsi_14", _rsi(F.col("_g"), F.col("_l")))
           .withColumn("volume_zscore", _zscore(F.col("volume"), F.col("_vmean"), F.col("_vsd")))
           .withColumn("vwap_deviation", _vwap_deviation()))
    return out.select("symbol", "date", *BAR_VALUE_COLUMNS, *INDICATOR_COLUMNS)


def lookback_indicators(bars: DataFrame, lookback_days: int = LOOKBACK_DAYS,
                        sma_short: int = SMA_SHORT, sma_long: int = SMA_LONG,
                        rsi_rows: int = RSI_ROWS, zscore_rows: int = ZSCORE_ROWS) -> DataFrame:
    """Indicators of every row as seen by a daily run on that row's date.

    A daily run for date D reads only the bars dated in [D - lookback, D].
    With ``n`` such bars, a k-row frame either fits inside them (``n >= k``,
    the full-history value is right) or covers exactly the bars of the
    lookback window, which is a date-range frame.  The change of the oldest
    bar in the window has no previous close in that run, so when the RSI
    frame reaches it (``n <= rsi_rows``) its gain and loss count as 0.  All
    of it is plain window aggregates on one sort by symbol, evaluated for
    every date in one pass.
    """
    # One ordering (days since epoch; one bar per symbol and day) serves both
    # the row frames and the date-range frame, so all windows share a sort.
    day = F.datediff(F.col("date"), F.lit("1970-01-01"))
    w = Window.partitionBy("symbol").orderBy(day)
    span = w.rangeBetween(-lookback_days, 0)

    def frame(n: int):
        return w.rowsBetween(-(n - 1), Window.currentRow)

    close_dec = F.col("close").cast(PRICE_DECIMAL)
    full_change = _pct_change(F.col("close"), F.lag("close").over(w))
    base = (bars
            .withColumn("_n", F.count(F.lit(1)).over(span))
            .withColumn("_chg", full_change))
    gain = F.greatest(F.col("_chg"), F.lit(0.0))
    loss = F.greatest(-F.col("_chg"), F.lit(0.0))

    def pick(n_rows: int, rows_value: Column, span_value: Column) -> Column:
        return F.when(F.col("_n") >= n_rows, rows_value).otherwise(span_value)

    def mean_dec(n_rows: int) -> Column:
        return pick(n_rows, F.avg(close_dec).over(frame(n_rows)),
                    F.avg(close_dec).over(span)).cast("double")

    def rsi_mean(x: Column) -> Column:
        # Inside the window, the oldest bar's change is unknown to the run.
        span_sum = F.sum(x).over(span) - F.first(x).over(span)
        return pick(rsi_rows + 1, F.avg(x).over(frame(rsi_rows)), span_sum / F.col("_n"))

    vmean = pick(zscore_rows, F.avg("volume").over(frame(zscore_rows)),
                 F.avg("volume").over(span))
    vsd = pick(zscore_rows, F.stddev_pop("volume").over(frame(zscore_rows)),
               F.stddev_pop("volume").over(span))
    out = (base
           .withColumn("pct_change", F.when(F.col("_n") >= 2, F.col("_chg")))
           .withColumn("sma_20", mean_dec(sma_short))
           .withColumn("sma_50", mean_dec(sma_long))
           .withColumn("_g", rsi_mean(gain))
           .withColumn("_l", rsi_mean(loss))
           .withColumn("rsi_14", _rsi(F.col("_g"), F.col("_l")))
           .withColumn("volume_zscore", _zscore(F.col("volume"), vmean, vsd))
           .withColumn("vwap_deviation", _vwap_deviation()))
    return out.select("symbol", "date", *BAR_VALUE_COLUMNS, *INDICATOR_COLUMNS)


def in_lookback(bars: DataFrame, target_date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Bars a daily run for ``target_date`` may see: [T - lookback, T]."""
    t = F.to_date(F.lit(str(target_date)))
    return bars.where(F.col("date").between(F.date_sub(t, lookback_days), t))


def daily_indicators(bars: DataFrame, target_date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """The daily run: indicators from the lookback window, rows of T only."""
    t = F.to_date(F.lit(str(target_date)))
    return (indicators(in_lookback(bars, target_date, lookback_days))
            .where(F.col("date") == t))


def stamp(metrics: DataFrame, run_time=None) -> DataFrame:
    """Add ``ingested_at`` (the run time, UTC) in the silver column order."""
    ts = F.localtimestamp() if run_time is None else F.lit(run_time).cast("timestamp_ntz")
    return metrics.withColumn("ingested_at", ts)
