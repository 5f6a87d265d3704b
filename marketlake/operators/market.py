"""Market views over the context mart: latest rows, trends, summaries, screens.

Two notions of "latest" are used on purpose: ``latest_snapshot`` keeps the
mart rows of the table's global latest date (portfolios are priced there,
so a symbol that stopped trading is unpriced), while ``latest_daily`` keeps
each symbol's own newest row (used against live prices).

Every "top k" here is a per-group rank computed with a window and a filter
on the rank, which Spark plans as a group limit; the global top-k lists are
ordered limits (``TakeOrderedAndProject``), never a sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import round_half, safe_div, to_decimal

SNAPSHOT_COLUMNS = ["symbol", "company_name", "sector", "market_cap_tier", "date", "close",
                    "pct_change", "rsi_14", "sma_20", "sma_50", "volume_zscore"]
SECTOR_ORDER = ["Technology", "Financials", "Energy", "Healthcare", "Consumer Discretionary"]
BENCHMARKS = ["SPQV", "QQVX", "DIQV", "IWQV"]


def max_date(df: DataFrame, col: str = "date", alias: str = "_latest") -> DataFrame:
    return df.agg(F.max(col).alias(alias))


def on_latest_date(df: DataFrame, col: str = "date") -> DataFrame:
    """Rows dated on the table's global maximum date (a one-row broadcast)."""
    latest = max_date(df, col)
    return (df.join(F.broadcast(latest), F.col(col) == F.col("_latest"), "inner")
            .drop("_latest"))


def latest_snapshot(mart: DataFrame, keep_all_columns: bool = False) -> DataFrame:
    rows = on_latest_date(mart)
    return rows if keep_all_columns else rows.select(*SNAPSHOT_COLUMNS)


def snapshot_one_listing(snapshot: DataFrame) -> DataFrame:
    """One snapshot row per symbol (a symbol listed twice keeps its smallest
    listing); the market values of the listings are identical."""
    w = Window.partitionBy("symbol").orderBy(F.col("company_name").asc_nulls_last(),
                                             F.col("sector").asc_nulls_last(),
                                             F.col("market_cap_tier").asc_nulls_last())
    return (snapshot.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .drop("_r"))


def latest_daily(mart: DataFrame) -> DataFrame:
    """Each symbol's newest mart row, whatever its date."""
    cols = ["date", "close", "pct_change", "rsi_14", "sma_20", "sma_50", "volume_zscore"]
    row = F.struct(*[F.col(c) for c in cols])
    return (mart.groupBy("symbol")
            .agg(F.max_by(row, F.col("date")).alias("r"))
            .select("symbol", *[F.col(f"r.{c}").alias(c) for c in cols]))


def one_listing_rows(mart: DataFrame) -> DataFrame:
    """Mart rows of one listing per symbol: the market columns only, with
    the duplicate rows of a symbol listed twice collapsed."""
    return mart.select("symbol", "date", "close").dropDuplicates(["symbol", "date"])


def recent_closes(mart: DataFrame, n: int = 8) -> DataFrame:
    """Per symbol, the closes of its ``n`` latest rows, NULLs dropped after
    ranking, ascending by date."""
    rows = one_listing_rows(mart)
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    last_n = (rows.withColumn("_r", F.row_number().over(w))
              .where((F.col("_r") <= n) & F.col("close").isNotNull()))
    pts = F.array_sort(F.collect_list(F.struct(F.col("date").alias("d"), F.col("close").alias("c"))))
    return (last_n.groupBy("symbol").agg(pts.alias("p"))
            .select("symbol", F.col("p.c").alias("closes"),
                    F.col("p")[0]["d"].alias("first_date"),
                    F.element_at(F.col("p"), -1)["d"].alias("last_date")))


def last_close_change(mart: DataFrame) -> DataFrame:
    """Per symbol, change between its last two non-NULL closes."""
    rows = one_listing_rows(mart).where(F.col("close").isNotNull())
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    top2 = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    agg = (top2.groupBy("symbol")
           .agg(F.max_by(F.struct("date", "close"), F.col("date")).alias("last"),
                F.min_by(F.col("close"), F.col("date")).alias("prev_close"),
                F.count("*").alias("_n"))
           .where(F.col("_n") == 2))
    change = F.when(F.col("prev_close") == 0, F.lit(0.0)).otherwise(
        round_half(safe_div(F.col("last.close") - F.col("prev_close"), F.col("prev_close"))
                   * F.lit(100.0), 2))
    return agg.select("symbol", F.col("last.date").alias("date"),
                      F.col("last.close").alias("close"), "prev_close",
                      change.alias("change_pct"))


def warehouse_freshness(mart: DataFrame) -> DataFrame:
    return mart.agg(F.max("date").alias("latest_date"), F.count("*").alias("row_count"))


def market_summary(snapshot: DataFrame) -> DataFrame:
    """Mean change and RSI (2 places, 0 when all NULL) and the row count."""
    return snapshot.agg(
        F.max("date").alias("date"),
        F.coalesce(round_half(F.avg("pct_change"), 2), F.lit(0.0)).alias("avg_pct_change"),
        F.coalesce(round_half(F.avg("rsi_14"), 2), F.lit(0.0)).alias("avg_rsi"),
        F.count("*").alias("row_count"))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """Global top-k with a rank column (an ordered limit, no full sort)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w))


LEADER_COLUMNS = ["rank", "symbol", "company_name", "sector", "close", "pct_change", "rsi_14",
                  "volume_zscore"]


def market_leaders(snapshot: DataFrame, k: int = 4) -> DataFrame:
    order = [F.abs("pct_change").desc_nulls_last(), F.abs("volume_zscore").desc_nulls_last(),
             F.col("symbol").asc(), F.col("company_name").asc_nulls_last(),
             F.col("sector").asc_nulls_last()]
    return _ranked(snapshot, order, k).select(*LEADER_COLUMNS)


def momentum_screen(snapshot_with_flags: DataFrame, k: int = 5,
                    rsi_low: float = 45.0, rsi_high: float = 68.0) -> DataFrame:
    """Latest rows above SMA-50, not overbought, RSI in [rsi_low, rsi_high]."""
    rsi = F.coalesce(F.col("rsi_14"), F.lit(0.0))
    rows = snapshot_with_flags.where(F.col("is_above_sma50") & ~F.col("is_overbought")
                                     & rsi.between(rsi_low, rsi_high))
    order = [F.coalesce("volume_zscore", F.lit(0.0)).desc(),
             F.coalesce("pct_change", F.lit(0.0)).desc(), rsi.desc(), F.col("symbol").asc(),
             F.col("company_name").asc_nulls_last(), F.col("sector").asc_nulls_last()]
    return _ranked(rows, order, k).select(*LEADER_COLUMNS)


def sector_cards(sector_daily: DataFrame) -> DataFrame:
    """Latest sector rows in the fixed display order, with the peak RSI sector."""
    rows = on_latest_date(sector_daily)
    position = F.coalesce(
        F.array_position(F.array(*[F.lit(s) for s in SECTOR_ORDER]), F.col("sector"))
        .cast("int"), F.lit(0))
    position = F.when(position > 0, position).otherwise(F.lit(99))
    rows = rows.withColumn("position", position)
    # One peak among the latest date's sector rows (one row per sector).
    w = Window.orderBy(F.col("avg_rsi").desc_nulls_last(), F.col("position"),
                       F.col("sector").asc_nulls_last())
    is_peak = (F.row_number().over(w) == 1) & F.col("avg_rsi").isNotNull()
    return rows.select("sector", "position", "avg_rsi", "avg_pct_change", "ticker_count",
                       "top_gainer_symbol", "top_loser_symbol", is_peak.alias("is_peak"))


def anomaly_movers(anomaly_rows: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` gainers and bottom ``k`` decliners among anomaly rows."""
    rows = anomaly_rows.where(F.col("pct_change").isNotNull())
    g = _ranked(rows, [F.col("pct_change").desc(), F.col("symbol").asc(),
                       F.col("company_name").asc_nulls_last()], k).withColumn("side", F.lit("gainer"))
    lo = _ranked(rows, [F.col("pct_change").asc(), F.col("symbol").asc(),
                        F.col("company_name").asc_nulls_last()], k).withColumn("side", F.lit("loser"))
    cols = ["side", "rank", "symbol", "pct_change", "close"]
    return g.select(*cols).unionByName(lo.select(*cols))


def above_sma50(mart: DataFrame, date=None) -> DataFrame:
    rows = mart.where(F.col("is_above_sma50"))
    if date is None:
        rows = rows.join(F.broadcast(max_date(mart)), F.col("date") == F.col("_latest"))
    else:
        rows = rows.where(F.col("date") == F.to_date(F.lit(str(date))))
    return (rows.select("symbol", "company_name", "sector", "close", "sma_50")
            .orderBy("symbol", "company_name", "sector"))


def _window_since(mart: DataFrame, days: int) -> DataFrame:
    """Mart rows dated in (L - days, L], L the mart's latest date."""
    latest = max_date(mart)
    return (mart.join(F.broadcast(latest),
                      (F.col("date") > F.date_sub(F.col("_latest"), days))
                      & (F.col("date") <= F.col("_latest")))
            .drop("_latest"))


def highest_rsi(mart: DataFrame, sector: str = "Technology", days: int = 7,
                limit: int = 50) -> DataFrame:
    rows = _window_since(mart, days).where(F.col("sector") == sector)
    per = (rows.where(F.col("rsi_14").isNotNull())
           .groupBy("symbol").agg(F.max("rsi_14").alias("max_rsi"),
                                  F.min("company_name").alias("company_name")))
    order = [F.col("max_rsi").desc(), F.col("symbol").asc()]
    return _ranked(per, order, limit).select("rank", "symbol", "company_name", "max_rsi")


def volume_spikes(mart: DataFrame, sector: str = "Energy", days: int = 30) -> DataFrame:
    rows = _window_since(mart, days).where((F.col("sector") == sector) & F.col("is_volume_spike"))
    return (rows.select("symbol", "date", "close", "volume", "volume_zscore", "pct_change")
            .dropDuplicates(["symbol", "date"])
            .orderBy(F.col("date").desc(), F.col("symbol")))


def period_gainers(mart: DataFrame, sector: str = "Financials", month: str | None = None,
                   k: int = 5) -> DataFrame:
    """Top ``k`` symbols of a sector by first-to-last close change in a month
    (``month`` as 'YYYY-MM', default the month of the latest date)."""
    rows = mart.where((F.col("sector") == sector) & F.col("close").isNotNull())
    if month is None:
        latest = max_date(mart)
        rows = rows.join(F.broadcast(latest),
                         F.trunc("date", "month") == F.trunc(F.col("_latest"), "month"))
    else:
        rows = rows.where(F.trunc("date", "month") == F.to_date(F.lit(f"{month}-01")))
    rows = rows.select("symbol", "date", "close").dropDuplicates(["symbol", "date"])
    per = (rows.groupBy("symbol")
           .agg(F.min_by("close", "date").alias("first_close"),
                F.max_by("close", "date").alias("last_close"),
                F.count("*").alias("_n"))
           .where((F.col("_n") > 1) & (F.col("first_close") != 0)))
    per = per.withColumn("period_change_pct", round_half(
        (F.col("last_close") - F.col("first_close")) / F.col("first_close") * F.lit(100.0), 2))
    order = [F.col("period_change_pct").desc(), F.col("symbol").asc()]
    return _ranked(per, order, k).select("rank", "symbol", "first_close", "last_close",
                                         "period_change_pct")


TIER_WEIGHTS = {"mega": 3, "large": 2}


def proxy_benchmarks(snapshot: DataFrame, equal_symbol: str = "EQW", equal_label: str =
                     "Equal-weight market", tier_symbol: str = "TWM",
                     tier_label: str = "Tier-weighted market") -> DataFrame:
    """Equal-weight and tier-weighted means of close and change."""
    w = F.coalesce(F.when(F.col("market_cap_tier") == "mega", F.lit(3))
                   .when(F.col("market_cap_tier") == "large", F.lit(2)), F.lit(1)).cast("double")
    agg = snapshot.agg(
        F.avg("close").alias("eq_close"), F.avg("pct_change").alias("eq_chg"),
        F.sum(F.col("close") * w).alias("w_close"), F.sum(F.col("pct_change") * w).alias("w_chg"),
        F.sum(w).alias("w_sum"))
    rows = F.array(
        F.struct(F.lit("equal").alias("kind"), F.lit(equal_symbol).alias("symbol"),
                 F.lit(equal_label).alias("label"), round_half("eq_close", 2).alias("close"),
                 round_half("eq_chg", 2).alias("pct_change")),
        F.struct(F.lit("tier_weighted").alias("kind"), F.lit(tier_symbol).alias("symbol"),
                 F.lit(tier_label).alias("label"),
                 round_half(safe_div(F.col("w_close"), F.col("w_sum")), 2).alias("close"),
                 round_half(safe_div(F.col("w_chg"), F.col("w_sum")), 2).alias("pct_change")))
    return agg.select(F.inline(rows))


def sector_rotation(sector_daily: DataFrame) -> DataFrame:
    """How each sector's mean RSI and mean change moved since the session before.

    A sector without a row on that session has no shift; older rows don't stand in.
    """
    calendar = sector_daily.agg(F.array_sort(F.collect_set("date")).alias("sessions"))
    before = calendar.select(F.inline(F.transform(
        "sessions", lambda d, i: F.struct(d.alias("date"), F.get("sessions", i - 1).alias("session_before")))))
    means = ["avg_rsi", "avg_pct_change"]
    last = F.lag(F.struct("date", *means)).over(Window.partitionBy("sector").orderBy("date"))
    rows = sector_daily.select("sector", "date", *means, last.alias("last")).join(F.broadcast(before), "date", "left")

    def shift(mean: str) -> Column:
        return F.when(F.col("last.date") == F.col("session_before"),
                      round_half(to_decimal(mean) - to_decimal(F.col("last")[mean]), 2))

    return rows.select("sector", "date", *means, shift("avg_rsi").alias("rsi_shift"),
                       shift("avg_pct_change").alias("change_shift"))
