"""Warehouse marts built from silver metrics.

* ``stage_metrics``: the fact table, silver bars with a close and a positive
  volume.  Cleaning follows the indicators, so dropped bars still shaped
  their neighbours' values.
* ``context_mart``: the wide query mart, fact joined to the dimension, with
  rounded indicators and five signal flags computed from unrounded values.
* ``sector_daily``: per sector and date, means and extremes of the unrounded
  fact plus the day's top gainer and loser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import round_half
from marketlake.schemas import METRICS_COLUMNS

OVERSOLD_RSI = 30.0
OVERBOUGHT_RSI = 70.0
SPIKE_ZSCORE = 2.5
LARGE_MOVE_PCT = 5.0

CONTEXT_COLUMNS = [
    "symbol", "company_name", "sector", "market_cap_tier", "date", "open", "high", "low",
    "close", "volume", "vwap", "sma_20", "sma_50", "rsi_14", "volume_zscore",
    "vwap_deviation", "pct_change", "is_oversold", "is_overbought", "is_volume_spike",
    "is_above_sma50", "is_large_move",
]

FLAG_COLUMNS = ["is_oversold", "is_overbought", "is_volume_spike", "is_large_move"]


def stage_metrics(silver: DataFrame) -> DataFrame:
    """Fact rows: silver rows with non-NULL close and volume > 0."""
    return (silver
            .where(F.col("close").isNotNull() & F.col("volume").isNotNull()
                   & (F.col("volume") > 0))
            .select(*METRICS_COLUMNS))


def _flag(predicate) -> F.Column:
    return F.coalesce(predicate, F.lit(False))


def signal_flags(df: DataFrame) -> DataFrame:
    """Strict flags on unrounded values; a NULL input gives false."""
    return (df
            .withColumn("is_oversold", _flag(F.col("rsi_14") < OVERSOLD_RSI))
            .withColumn("is_overbought", _flag(F.col("rsi_14") > OVERBOUGHT_RSI))
            .withColumn("is_volume_spike", _flag(F.col("volume_zscore") > SPIKE_ZSCORE))
            .withColumn("is_above_sma50", _flag(F.col("close") > F.col("sma_50")))
            .withColumn("is_large_move", _flag(F.abs(F.col("pct_change")) > LARGE_MOVE_PCT)))


def context_mart(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact inner-joined to the dimension (a symbol listed n times gives n
    rows), indicators rounded, flags added."""
    joined = fact.join(dim.withColumnRenamed("name", "company_name"), "symbol", "inner")
    flagged = signal_flags(joined)
    rounded = (flagged
               .withColumn("sma_20", round_half("sma_20", 4))
               .withColumn("sma_50", round_half("sma_50", 4))
               .withColumn("vwap_deviation", round_half("vwap_deviation", 4))
               .withColumn("pct_change", round_half("pct_change", 4))
               .withColumn("rsi_14", round_half("rsi_14", 2))
               .withColumn("volume_zscore", round_half("volume_zscore", 2)))
    return rounded.select(*CONTEXT_COLUMNS)


def sector_daily(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per (sector, date) summary; a NULL sector is its own group.

    The top gainer is the largest non-NULL change, ties to the smaller
    symbol; the loser is the smallest, same ties; NULL when no change.
    """
    joined = fact.join(dim.select("symbol", "sector"), "symbol", "inner")
    chg = F.col("pct_change")
    gainer_key = F.when(chg.isNotNull(), F.struct((-chg).alias("k"), F.col("symbol").alias("s")))
    loser_key = F.when(chg.isNotNull(), F.struct(chg.alias("k"), F.col("symbol").alias("s")))
    return (joined.groupBy("sector", "date")
            .agg(round_half(F.avg("rsi_14"), 2).alias("avg_rsi"),
                 round_half(F.avg("volume_zscore"), 2).alias("avg_volume_zscore"),
                 round_half(F.avg(chg), 2).alias("avg_pct_change"),
                 round_half(F.max(chg), 2).alias("max_pct_change"),
                 round_half(F.min(chg), 2).alias("min_pct_change"),
                 F.countDistinct("symbol").alias("ticker_count"),
                 F.min_by("symbol", gainer_key).alias("top_gainer_symbol"),
                 F.min_by("symbol", loser_key).alias("top_loser_symbol")))


def anomalies(mart: DataFrame, date=None) -> DataFrame:
    """Mart rows on ``date`` (default the mart's latest) that are oversold,
    overbought, a volume spike or a large move, ordered by symbol."""
    cols = ["symbol", "company_name", "sector", "date", "close", "pct_change", "rsi_14",
            "volume_zscore", *FLAG_COLUMNS]
    any_flag = F.col("is_oversold") | F.col("is_overbought") | F.col("is_volume_spike") | \
        F.col("is_large_move")
    rows = mart.where(any_flag)
    if date is None:
        latest = mart.agg(F.max("date").alias("_d"))
        rows = rows.join(F.broadcast(latest), F.col("date") == F.col("_d"), "inner")
    else:
        rows = rows.where(F.col("date") == F.to_date(F.lit(str(date))))
    return rows.select(*cols).orderBy("symbol", "company_name", "sector")


def anomalies_all_dates(mart: DataFrame) -> DataFrame:
    """Anomaly rows of every date (flag columns as in ``anomalies``)."""
    cols = ["symbol", "company_name", "sector", "date", "close", "pct_change", "rsi_14",
            "volume_zscore", *FLAG_COLUMNS]
    any_flag = F.col("is_oversold") | F.col("is_overbought") | F.col("is_volume_spike") | \
        F.col("is_large_move")
    return mart.where(any_flag).select(*cols)
