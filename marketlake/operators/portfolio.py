"""Portfolio valuation for every user at once.

Holdings are priced at the latest snapshot (the mart's global latest date),
one listing per symbol.  Money is multiplied and summed as decimals and
rounded half away from zero to cents: a position's value, cost, P&L and
P&L percent come from unrounded products, totals add the rounded
positions.  The price table is one row per symbol, so Spark broadcasts it
when it is small and shuffles by symbol otherwise; users are never looped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marketlake.functions.numeric import MONEY_DECIMAL, exact_product, percent_of

CENTS = DecimalType(30, 2)

POSITION_COLUMNS = ["user_id", "rank", "symbol", "company_name", "sector", "shares", "avg_cost",
                    "current_price", "daily_pct_change", "rsi_14", "value", "cost_basis", "pnl",
                    "pnl_pct"]


def _round_dec(c: Column, places: int) -> Column:
    return F.round(c, places).cast("double")


def positions(holdings: DataFrame, prices: DataFrame) -> DataFrame:
    """Priced holdings: value, cost basis, P&L and P&L percent per position."""
    p = prices.select("symbol", "company_name", "sector", "close", "pct_change", "rsi_14")
    joined = holdings.join(p, "symbol", "inner")
    value = exact_product(F.col("close"), F.col("shares"))
    cost = exact_product(F.col("avg_cost"), F.col("shares"))
    pnl = value - cost
    pnl_pct = percent_of(pnl, cost, 2)
    out = joined.select(
        "user_id", "symbol", "company_name", "sector", "shares", "avg_cost",
        F.col("close").alias("current_price"), F.col("pct_change").alias("daily_pct_change"),
        "rsi_14", _round_dec(value, 2).alias("value"), _round_dec(cost, 2).alias("cost_basis"),
        _round_dec(pnl, 2).alias("pnl"), pnl_pct.alias("pnl_pct"))
    w = Window.partitionBy("user_id").orderBy(F.col("value").desc(), F.col("symbol"))
    return out.withColumn("rank", F.row_number().over(w).cast("int")).select(*POSITION_COLUMNS)


def _cents(c: str) -> Column:
    return F.col(c).cast(CENTS)


def holders(holdings: DataFrame) -> DataFrame:
    return holdings.select("user_id").distinct()


def portfolio_totals(users: DataFrame, pos: DataFrame) -> DataFrame:
    """Per user: count, value, cost and P&L summed from rounded positions."""
    agg = pos.groupBy("user_id").agg(F.count("*").alias("position_count"), *_sums("value", "cost_basis"))
    return users.join(agg, "user_id", "left").select(
        "user_id", F.coalesce("position_count", F.lit(0)).cast("long").alias("position_count"), *_totals())


def _sums(value: str, cost: str) -> list[Column]:
    return [F.sum(_cents(value)).alias("_v"), F.sum(_cents(cost)).alias("_c")]


def _totals() -> list[Column]:
    """Value, cost and P&L from :func:`_sums`, zeros where nothing is priced."""
    v, c = (F.coalesce(F.col(x), F.lit(0).cast(CENTS)) for x in ("_v", "_c"))
    return [_round_dec(v, 2).alias("total_value"), _round_dec(c, 2).alias("total_cost"),
            _round_dec(v - c, 2).alias("total_pnl"), percent_of(v - c, c, 2).alias("total_pnl_pct")]


def portfolio_history(spans: DataFrame, closes: DataFrame) -> DataFrame:
    """Per user and session date: what the holdings of that day were worth.

    ``closes`` has one row per symbol and session date.  The session dates are few and
    travel as one array, from which every span takes its own; holdings then meet closes by
    symbol and date, so a symbol that everyone holds is spread over its dates.
    """
    sessions = closes.agg(F.array_sort(F.collect_set("date")).alias("sessions"))
    held = F.filter("sessions", lambda d: (d >= F.col("first_day"))
                    & (F.col("end_day").isNull() | (d < F.col("end_day"))))
    days = spans.join(F.broadcast(sessions)).select(
        "user_id", "symbol", "shares", "avg_cost", F.explode(held).alias("date"))
    priced = days.join(closes.select("symbol", "date", "close"), ["symbol", "date"], "left").withColumns({
        "value": _round_dec(exact_product(F.col("close"), F.col("shares")), 2),
        "cost": F.when(F.col("close").isNotNull(), _round_dec(exact_product(F.col("avg_cost"), F.col("shares")), 2))})
    return (priced.groupBy("user_id", "date")
            .agg(F.count("close").alias("position_count"), F.count_if(F.col("close").isNull()).alias("unpriced_count"),
                 *_sums("value", "cost"))
            .select("user_id", "date", "position_count", "unpriced_count", *_totals()))


def _user_total(pos: DataFrame) -> DataFrame:
    return pos.groupBy("user_id").agg(F.sum(_cents("value")).alias("_total"))


def sector_exposure(pos: DataFrame) -> DataFrame:
    """Per user and sector: summed value and its share of the user's total."""
    per = pos.groupBy("user_id", "sector").agg(F.sum(_cents("value")).alias("_sv"))
    j = per.join(_user_total(pos), "user_id")
    pct = percent_of(F.col("_sv"), F.col("_total"), 1)
    w = Window.partitionBy("user_id").orderBy(F.col("_sv").desc(), F.col("sector").asc_nulls_last())
    return j.select("user_id", "sector", F.row_number().over(w).cast("int").alias("rank"),
                    _round_dec(F.col("_sv"), 2).alias("value"), pct.alias("pct"))


def portfolio_extremes(pos: DataFrame) -> DataFrame:
    """Largest position, best and worst by P&L percent, per user."""
    top_key = F.struct(F.col("value").alias("v"), (F.lit(0) - F.col("rank")).alias("r"))
    best_key = F.struct(F.col("pnl_pct").alias("p"), F.col("value").alias("v"),
                        (F.lit(0) - F.col("rank")).alias("r"))
    worst_key = F.struct((-F.col("pnl_pct")).alias("p"), F.col("value").alias("v"),
                         (F.lit(0) - F.col("rank")).alias("r"))
    item = F.struct("symbol", "value", "pnl_pct")
    agg = pos.groupBy("user_id").agg(F.max_by(item, top_key).alias("t"),
                                     F.max_by(item, best_key).alias("b"),
                                     F.max_by(item, worst_key).alias("w"))
    return agg.select("user_id", F.col("t.symbol").alias("top_symbol"),
                      F.col("t.value").alias("top_value"),
                      F.col("b.symbol").alias("best_symbol"), F.col("b.pnl_pct").alias("best_pnl_pct"),
                      F.col("w.symbol").alias("worst_symbol"),
                      F.col("w.pnl_pct").alias("worst_pnl_pct"))


def concentration(pos: DataFrame, exposure: DataFrame, high: float = 40.0,
                  moderate: float = 25.0) -> DataFrame:
    """Weight of the largest position, its level and the top sector."""
    top = pos.where(F.col("rank") == 1).select("user_id", F.col("symbol").alias("top_symbol"),
                                               _cents("value").alias("_top"))
    j = top.join(_user_total(pos), "user_id").join(
        exposure.where(F.col("rank") == 1).select("user_id", F.col("sector").alias("top_sector")),
        "user_id", "left")
    weight = percent_of(F.col("_top"), F.col("_total"), 1)
    j = j.withColumn("top_weight_pct", weight)
    level = (F.when(F.col("top_weight_pct") >= high, "High")
             .when(F.col("top_weight_pct") >= moderate, "Moderate").otherwise("Balanced"))
    return j.select("user_id", "top_symbol", "top_weight_pct", level.alias("level"), "top_sector")


def weighted_daily_change(users: DataFrame, pos: DataFrame) -> DataFrame:
    """Value-weighted mean daily change of priced positions (NULL change as 0)."""
    chg = F.coalesce(F.col("daily_pct_change"), F.lit(0.0)).cast(MONEY_DECIMAL)
    agg = pos.groupBy("user_id").agg(F.sum(_cents("value") * chg).alias("_vc"),
                                     F.sum(_cents("value")).alias("_total"))
    # A change is a percentage already, hence the hundred.
    wdc = F.coalesce(percent_of(F.col("_vc"), F.col("_total") * 100, 2), F.lit(0.0))
    return users.join(agg, "user_id", "left").select("user_id", wdc.alias("weighted_daily_change"))


def priced_symbols(prices: DataFrame) -> DataFrame:
    return prices.where(F.col("close").isNotNull()).select("symbol").distinct()


def unpriced_symbols(holdings: DataFrame, watchlist: DataFrame, prices: DataFrame) -> DataFrame:
    """Held or watched keys whose symbol has no latest close."""
    keys = (holdings.select("user_id", F.lit("portfolio").alias("scope"), "symbol")
            .unionByName(watchlist.select("user_id", F.lit("watchlist").alias("scope"), "symbol")))
    return keys.join(priced_symbols(prices), "symbol", "left_anti").select("user_id", "scope",
                                                                           "symbol")


def watchlist_snapshot(watchlist: DataFrame, prices: DataFrame, trends: DataFrame) -> DataFrame:
    """Priced watched symbols with change, RSI and the recent-close trend."""
    p = prices.select("symbol", "close", "pct_change", "rsi_14")
    j = (watchlist.select("user_id", "symbol").join(p, "symbol", "inner")
         .join(trends.select("symbol", F.col("closes").alias("trend")), "symbol", "left"))
    w = Window.partitionBy("user_id").orderBy(
        F.abs(F.coalesce(F.col("pct_change"), F.lit(0.0))).desc(), F.col("symbol"))
    return j.select("user_id", F.row_number().over(w).cast("int").alias("rank"), "symbol", "close",
                    "pct_change", "rsi_14", "trend")


def watchlist_summary(watchers: DataFrame, snap: DataFrame) -> DataFrame:
    agg = snap.groupBy("user_id").agg(
        F.count("*").alias("priced_count"),
        F.count_if(F.col("pct_change") > 0).alias("rising_count"),
        F.count_if(F.col("pct_change") < 0).alias("falling_count"),
        F.min_by("symbol", "rank").alias("top_mover"))
    j = watchers.join(agg, "user_id", "left")
    return j.select("user_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                 for c in ["priced_count", "rising_count", "falling_count"]],
                    "top_mover")


RSI_SCREEN_MODES = ("overbought", "oversold", "all")


def holdings_rsi_screen(pos: DataFrame, k: int = 10, overbought: float = 70.0,
                        oversold: float = 30.0) -> DataFrame:
    """Per user and mode, the first ``k`` positions screened by RSI."""
    rsi = F.col("rsi_14")
    screens = {
        "overbought": (rsi >= overbought, rsi.desc()),
        "oversold": (rsi <= oversold, rsi.asc()),
        "all": (rsi.isNotNull(), rsi.desc()),
    }
    out = None
    for mode, (cond, order) in screens.items():
        w = Window.partitionBy("user_id").orderBy(order, F.col("symbol"))
        part = (pos.where(cond)
                .withColumn("rank", F.row_number().over(w).cast("int"))
                .where(F.col("rank") <= k)
                .select(F.lit(mode).alias("mode"), "user_id", "rank", "symbol", "rsi_14", "value"))
        out = part if out is None else out.unionByName(part)
    return out


def portfolio_summary(users: DataFrame, totals: DataFrame, wdc: DataFrame, conc: DataFrame,
                      extremes: DataFrame, unpriced: DataFrame) -> DataFrame:
    """One row per holder combining totals, concentration and extremes."""
    unp = (unpriced.where(F.col("scope") == "portfolio").groupBy("user_id")
           .agg(F.count("*").alias("unpriced_count")))
    return (users.join(totals, "user_id", "left")
            .join(wdc, "user_id", "left")
            .join(conc, "user_id", "left")
            .join(extremes.select("user_id", "best_symbol", "best_pnl_pct", "worst_symbol",
                                  "worst_pnl_pct"), "user_id", "left")
            .join(unp, "user_id", "left")
            .select("user_id", "position_count", "total_value", "total_cost", "total_pnl",
                    "total_pnl_pct", "weighted_daily_change", "top_symbol", "top_weight_pct",
                    "level", "top_sector", "best_symbol", "best_pnl_pct", "worst_symbol",
                    "worst_pnl_pct",
                    F.coalesce("unpriced_count", F.lit(0)).cast("long").alias("unpriced_count")))

