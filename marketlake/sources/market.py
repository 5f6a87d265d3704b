"""Ticker dimension and landed daily bars.

``read_tickers`` normalizes the hand-kept ticker seed; its distinct symbols
are the expected universe.  ``normalize_bars`` turns vendor landings into
one clean bar per universe symbol and session date: symbols are normalized,
a missing ``date`` is derived from the bar's UTC timestamp, and the latest
landing of a (symbol, date) wins, so vendor corrections replace earlier
files and exact re-deliveries collapse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import normalize_symbol

BAR_COLUMNS = ["symbol", "date", "timestamp", "open", "high", "low", "close", "volume", "vwap"]


def read_tickers(tickers: DataFrame) -> DataFrame:
    """Ticker rows with a usable symbol; name, sector and tier as stored.

    A symbol listed more than once keeps every listing, so ``symbol`` is not
    a key of the result.
    """
    return (tickers
            .withColumn("symbol", normalize_symbol("symbol"))
            .where(F.col("symbol") != "")
            .select("symbol", "name", "sector", "market_cap_tier"))


def universe(tickers: DataFrame) -> DataFrame:
    """The expected symbol universe: distinct normalized ticker symbols."""
    return read_tickers(tickers).select("symbol").distinct()


def one_listing(dim: DataFrame) -> DataFrame:
    """One dimension row per symbol (the smallest listing), for lookups that
    must not multiply rows when a symbol is listed twice."""
    listing = F.struct(F.col("name").alias("name"), F.col("sector").alias("sector"),
                       F.col("market_cap_tier").alias("market_cap_tier"))
    return (dim.groupBy("symbol")
            .agg(F.min(listing).alias("l"))
            .select("symbol", "l.name", "l.sector", "l.market_cap_tier"))


def normalize_bars(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """One bar per universe symbol and session date, latest landing winning."""
    bars = (daily_bars
            .withColumn("symbol", normalize_symbol("symbol"))
            .withColumn("date", F.coalesce(F.col("date"), F.to_date("timestamp"))))
    bars = bars.join(universe(tickers), "symbol", "left_semi")
    values = F.struct(*[F.col(c) for c in BAR_COLUMNS[2:]])
    # The latest landing wins; remaining ties are broken by the values so the
    # choice is deterministic.  Partial aggregation collapses re-deliveries
    # before the shuffle.
    order = F.struct(F.col("landed_at"), *[F.col(c) for c in BAR_COLUMNS[2:]])
    return (bars.groupBy("symbol", "date")
            .agg(F.max_by(values, order).alias("b"))
            .select("symbol", "date", *[F.col(f"b.{c}").alias(c) for c in BAR_COLUMNS[2:]]))
