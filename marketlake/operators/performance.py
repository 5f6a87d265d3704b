"""What portfolios have earned over time, and what they might lose.

Both results follow holdings through every session.  A user's sessions end up in one
array, which is as long as the calendar and does not grow with holdings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import exact_product, round_half, safe_div
from marketlake.operators.portfolio import CENTS


def session_prices(closes: DataFrame) -> DataFrame:
    """Each symbol's ``close`` on every session since its first one, and the ``next_close``.

    ``closes`` has one row per symbol and date.  A session without a row keeps the last
    close; on the last session of all, ``next_close`` is the close itself.
    """
    calendar = closes.agg(F.array_sort(F.collect_set("date")).alias("sessions"))
    sessions = calendar.select(F.posexplode("sessions").alias("session", "date"))
    w = Window.partitionBy("symbol").orderBy("session")
    rows = (closes.select("symbol", "date", "close").join(F.broadcast(sessions), "date")
            .select("symbol", "session", "close", F.lead("session").over(w).alias("until"),
                    F.lead("close").over(w).alias("following"))
            .join(F.broadcast(calendar.select(F.size("sessions").alias("session_count")))))
    until = F.coalesce("until", "session_count")
    changes = F.col("session") + 1 == F.col("until")
    return (rows.withColumn("session", F.explode(F.sequence("session", until - 1)))
            .join(F.broadcast(sessions), "session")
            .select("symbol", "date", "close", F.when(changes, F.col("following")).otherwise(F.col("close")).alias("next_close")))


def _follow(growths: str) -> Column:
    """The product of all growths in order, and its deepest fall below its highest value so far."""
    def step(seen: Column, day: Column) -> Column:
        product = seen.product * day.growth
        peak = F.greatest(seen.peak, product)
        return F.struct(product.alias("product"), peak.alias("peak"), F.greatest(seen.fall, 1 - product / peak).alias("fall"))

    start = F.struct(F.lit(1.0).alias("product"), F.lit(1.0).alias("peak"), F.lit(0.0).alias("fall"))
    return F.aggregate(growths, start, step)


def portfolio_performance(spans: DataFrame, closes: DataFrame, benchmark: str) -> DataFrame:
    """Per user: the return since their first priced holding, free of purchases and sales.

    Between two sessions a portfolio grows as the holdings of the earlier one do, so money
    that comes or goes doesn't count.  ``spans`` are the holdings with the days on which
    they stood.  Users who never held anything with a price have no row.
    """
    prices = session_prices(closes)
    sessions = closes.agg(F.array_sort(F.collect_set("date")).alias("sessions"))
    stood = F.filter("sessions", lambda d: (d >= F.col("first_day")) & (F.col("end_day").isNull() | (d < F.col("end_day"))))
    held = spans.join(F.broadcast(sessions)).select("user_id", "symbol", "shares", F.explode(stood).alias("date"))
    value, later = (F.sum(exact_product(c, "shares")).cast("double") for c in ("close", "next_close"))
    days = (held.join(prices, ["symbol", "date"]).groupBy("user_id", "date")
            .agg(F.coalesce(safe_div(later, value), F.lit(1.0)).alias("growth")))
    users = (days.groupBy("user_id")
             .agg(F.min("date").alias("start_date"), F.array_sort(F.collect_list(F.struct("date", "growth"))).alias("growths"))
             .select("user_id", "start_date", _follow("growths").alias("path")))
    market = prices.where(F.col("symbol") == benchmark)
    last = market.agg(F.max_by("close", "date").alias("last_close"))
    market = (market.join(F.broadcast(last))
              .select(F.col("date").alias("start_date"),
                      (safe_div(F.col("last_close") - F.col("close"), F.col("close")) * 100).alias("market_return")))
    earned = (F.col("path.product") - 1) * 100
    return users.join(market, "start_date", "left").select(
        "user_id", "start_date", round_half(earned, 4).alias("return_pct"),
        round_half("market_return", 4).alias("benchmark_return_pct"),
        round_half(earned - F.col("market_return"), 4).alias("excess_pct"),
        round_half(F.col("path.fall") * 100, 4).alias("max_drawdown_pct"))


def _deviation(days: str) -> Column:
    """The population standard deviation of all changes, in one pass over the array."""
    def step(seen: Column, day: Column) -> Column:
        n, off = seen.n + 1, day.change - seen.mean
        mean = seen.mean + off / n
        return F.struct(n.alias("n"), mean.alias("mean"), (seen.squares + off * (day.change - mean)).alias("squares"))

    start = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return F.aggregate(days, start, step, lambda seen: F.sqrt(seen.squares / seen.n))


#: Sessions that are summed side by side in one row, which takes far less memory than a row for each.
SPAN = 16


def portfolio_risk(positions: DataFrame, market: DataFrame, tail: int = 20) -> DataFrame:
    """Per user: what today's positions would have gained or lost on every past session.

    ``market`` has one row per symbol and date; a symbol without one, or without a change,
    stands still that day.  The value at risk is the loss on the worst ``1 / tail`` of
    sessions, negative if even that one gained.
    """
    totals = (positions.groupBy("user_id").agg(F.sum(F.col("value").cast(CENTS)).cast("double").alias("total_value"))
              .where("total_value > 0"))
    calendar = market.agg(F.array_sort(F.collect_set("date")).alias("sessions"))
    sessions = calendar.select(F.posexplode("sessions").alias("session", "date"))
    span, slot = (F.col("session") / SPAN).cast("int").alias("span"), F.col("session") % SPAN
    spans = (market.join(F.broadcast(sessions), "date").groupBy("symbol", span)
             .agg(F.array(*[F.max(F.when(slot == n, F.col("pct_change"))) for n in range(SPAN)]).alias("moves")))
    moved = [F.coalesce(F.sum(F.col("gains")[n]).cast("double") / 100, F.lit(0.0)) for n in range(SPAN)]
    users = (positions.select("user_id", "symbol", "value").join(spans, "symbol")
             .select("user_id", "span", F.transform("moves", lambda move: exact_product("value", move)).alias("gains"))
             .groupBy("user_id", "span").agg(F.array(*moved).alias("changes"))
             .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("span", "changes"))).alias("moved")))

    def day(date: Column, session: Column) -> Column:
        change = F.get(F.try_element_at("moved", (session / SPAN).cast("int")), session % SPAN)
        return F.struct(F.coalesce(change, F.lit(0.0)).alias("change"), date.alias("date"))

    users = (totals.join(users, "user_id", "left").join(F.broadcast(calendar))
             .select("user_id", "total_value", F.array_sort(F.transform("sessions", day)).alias("days"),
                     F.size("sessions").alias("n")))
    kth = F.ceil(F.col("n") / tail).cast("int")
    return users.select(
        "user_id", "total_value", F.col("days")[0].date.alias("worst_date"), F.col("days")[0].change.alias("worst_change"),
        (F.lit(0.0) - F.element_at("days", kth).change).alias("value_at_risk"),
        (_deviation("days") / F.col("total_value") * 100).alias("volatility_pct"))
