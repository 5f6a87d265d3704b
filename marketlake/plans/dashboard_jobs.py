"""Payload jobs: the market dashboard snapshot and the per-user daily brief.

Both gather small, bounded lists (a handful of leaders, sector cards,
benchmarks; a user's top holdings and alerts) into arrays with
``collect_list`` after per-group ranking, so no list grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators import live, market
from marketlake.operators.ledger import alert_listing_order
from marketlake.plans.accounts import Accounts
from marketlake.plans.live_jobs import live_table_batch
from marketlake.plans.quote_jobs import resolve_benchmarks
from marketlake.plans.warehouse import Warehouse


def _as_array(df: DataFrame, order: str, name: str) -> DataFrame:
    """All rows of a small table as one sorted array column ``name``."""
    item = F.struct(*[F.col(c) for c in df.columns])
    return df.agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), item.alias("v"))))
                  .alias("_a")).select(F.transform("_a", lambda x: x["v"]).alias(name))


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: summary, leaders, sector cards, live movers and benchmarks."""
    wh = Warehouse(spark, data_dir)
    snap = market.latest_snapshot(wh.mart)
    summary = market.market_summary(snap).select(F.struct("*").alias("summary"))
    leaders = _as_array(market.market_leaders(snap), "rank", "leaders")
    cards = _as_array(market.sector_cards(wh.sector), "position", "sector_cards")
    movers = _as_array(live.live_movers(live.latest_bar(live_table_batch(spark, data_dir)), snap),
                       "rank", "live_movers")
    bench = _as_array(resolve_benchmarks(spark, data_dir), "symbol", "benchmarks")
    out = summary
    for part in (leaders, cards, movers, bench):
        out = out.join(part)
    return out


NOTHING_PRICED = "No priced positions yet."


def _money(c: Column) -> Column:
    return F.format_number(F.coalesce(c, F.lit(0.0)), 2)


def _signed(c: Column) -> Column:
    v = F.coalesce(c, F.lit(0.0))
    return F.concat(F.when(v >= 0, F.lit("+")).otherwise(F.lit("")), F.format_number(v, 2))


def portfolio_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's daily brief."""
    return briefs(Accounts(spark, data_dir))


def briefs(acc: Accounts, top_holdings: int = 5, top_watch: int = 3, top_alerts: int = 5) -> DataFrame:
    """Per user with holdings or a watchlist: the brief's figures, its lists
    and the rendered text (a short form when nothing is priced)."""
    users = acc.alert_users
    pos = acc.positions
    holdings = (pos.where(F.col("rank") <= top_holdings)
                .groupBy("user_id").agg(F.array_sort(F.collect_list(
                    F.struct("rank", "symbol", "value", "pnl_pct"))).alias("top_holdings")))
    watch = (acc.watch_snapshot.where(F.col("rank") <= top_watch)
             .groupBy("user_id").agg(F.array_sort(F.collect_list(
                 F.struct("rank", "symbol", "close", "pct_change"))).alias("watched")))
    w_alert = Window.partitionBy("user_id").orderBy(*alert_listing_order())
    alerts = (acc.fresh_alerts.withColumn("_r", F.row_number().over(w_alert))
              .where(F.col("_r") <= top_alerts)
              .groupBy("user_id").agg(F.array_sort(F.collect_list(
                  F.struct(F.col("_r").alias("rank"), "alert_id", "severity", "title")))
                  .alias("alerts")))
    j = (users.join(acc.totals, "user_id", "left").join(acc.extremes, "user_id", "left")
         .join(acc.weighted_change, "user_id", "left").join(holdings, "user_id", "left")
         .join(watch, "user_id", "left").join(alerts, "user_id", "left"))
    has_positions = F.coalesce(F.col("position_count"), F.lit(0)) > 0
    listed = [
        F.concat(F.lit("Watching: "), F.array_join(F.transform(
            F.coalesce("watched", F.array()), lambda h: h["symbol"]), ", ")),
        F.concat(F.lit("Alerts: "), F.array_join(F.transform(
            F.coalesce("alerts", F.array()), lambda a: a["title"]), "; "))]
    lines = F.concat_ws(
        "\n",
        F.format_string("Portfolio value %s (P&L %s, %s%%), today %s%%", _money(F.col("total_value")),
                        _signed(F.col("total_pnl")), _signed(F.col("total_pnl_pct")),
                        _signed(F.col("weighted_daily_change"))),
        F.format_string("Largest: %s; winner: %s (%s%%); laggard: %s (%s%%)", F.col("top_symbol"),
                        F.col("best_symbol"), _signed(F.col("best_pnl_pct")),
                        F.col("worst_symbol"), _signed(F.col("worst_pnl_pct"))),
        F.concat(F.lit("Holdings: "), F.array_join(F.transform(
            F.coalesce("top_holdings", F.array()), lambda h: h["symbol"]), ", ")), *listed)
    empty = F.concat_ws("\n", F.lit(NOTHING_PRICED), *listed)
    return j.select("user_id", has_positions.alias("has_positions"), "position_count",
                    "total_value", "total_pnl", "total_pnl_pct", "weighted_daily_change",
                    "top_symbol", "best_symbol", "worst_symbol", "top_holdings", "watched", "alerts",
                    F.when(has_positions, lines).otherwise(empty).alias("brief_text"))
