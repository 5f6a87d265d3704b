"""How markets moved after signals, news and research notes, and what people took an interest in."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import percent_of, safe_div, to_decimal
from marketlake.functions.text import is_blank, normalize_symbol
from marketlake.operators.asof import join_as_of
from marketlake.operators.ledger import holding_checks, valid_changes, watch_checks
from marketlake.operators.news import KEY, parse_story_time

SIGNALS = ["is_oversold", "is_overbought", "is_volume_spike", "is_above_sma50", "is_large_move"]
HORIZONS = [1, 5, 20]
SESSION_CLOSE_HOUR = 21


def signal_backtest(flagged: DataFrame, horizons: list[int] = HORIZONS) -> DataFrame:
    """Per signal and horizon: how often it was raised and how closes moved afterwards.

    ``flagged`` has one row per symbol and date; horizons count a symbol's own rows.
    ``all`` stands for every row.  One sort by symbol and one aggregation serve all pairs.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    changes = flagged.select(*SIGNALS, *[
        (safe_div(F.lead("close", h).over(w) - F.col("close"), F.col("close")) * 100).alias(f"after_{h}")
        for h in horizons])
    results = []
    for signal in [*SIGNALS, "all"]:
        for h in horizons:
            change = F.col(f"after_{h}") if signal == "all" else F.when(F.col(signal), F.col(f"after_{h}"))
            results.append(F.struct(
                F.lit(signal).alias("signal"), F.lit(h).alias("horizon"), F.count(change).alias("event_count"),
                F.avg(change).alias("avg_change_pct"), F.avg((change > 0).cast("int")).alias("up_share")))
    return changes.agg(F.array(*results).alias("results")).select(F.inline("results"))


def news_reactions(stories: DataFrame, accepted: DataFrame, market: DataFrame) -> DataFrame:
    """Each story beside its symbol's move in the first session to close after it.

    ``market`` has one row per symbol and session date.  A story published exactly at a
    close belongs to the next session; one after the last close keeps nulls.
    """
    order = F.struct("request_id", (F.col("feed") != "primary").alias("later_feed"), "arrival")
    told = (stories.join(accepted.where("accepted").select(*KEY), KEY, "left_semi")
            .where(~is_blank("symbol"))
            .withColumn("published_at", parse_story_time(F.col("datetime"))).where("published_at is not null")
            .groupBy("id").agg(F.min_by(F.struct("symbol", "published_at"), order).alias("story"))
            .select("id", normalize_symbol("story.symbol").alias("symbol"), "story.published_at"))
    day = F.to_date(F.col("published_at") + F.expr(f"interval {24 - SESSION_CLOSE_HOUR} hours"))
    sessions = market.select("date").distinct().select(
        F.lit(0).alias("market"), F.col("date").alias("day"), F.col("date").alias("session_date"))
    dated = join_as_of(told.withColumns({"market": F.lit(0), "day": day}), sessions, ["market"], "day", forward=True)
    moves = market.select("symbol", F.col("date").alias("session_date"), "pct_change", "volume_zscore")
    return dated.join(moves, ["symbol", "session_date"], "left").select(
        "id", "symbol", "published_at", "session_date", "pct_change", "volume_zscore")


def note_outcomes(notes: DataFrame, closes: DataFrame) -> DataFrame:
    """Each note with its symbol's close before the day it was written, and the latest one.

    ``closes`` has one row per symbol and date.  Notes on symbols without closes stay.
    """
    before = closes.select("symbol", F.col("date").alias("day"), F.col("date").alias("start_date"),
                           F.col("close").alias("start_close"))
    latest = closes.groupBy("symbol").agg(F.max("date").alias("last_date"), F.max_by("close", "date").alias("last_close"))
    written = notes.select("user_id", "note_id", "symbol", "note_type", F.date_sub(F.to_date("created_at"), 1).alias("day"))
    start, last = to_decimal("start_close"), to_decimal("last_close")
    return (join_as_of(written, before, ["symbol"], "day").join(latest, "symbol", "left")
            .select("user_id", "note_id", "symbol", "note_type", "start_date", "start_close", "last_date", "last_close",
                    F.when(start != 0, percent_of(last - start, start, 2)).alias("change_pct")))


INTEREST_COUNTS = ["question_count", "asker_count", "story_count", "watcher_count", "holder_count"]


def symbol_interest(questions: DataFrame, stories: DataFrame, accepted: DataFrame, watch_log: DataFrame,
                    holding_log: DataFrame, market: DataFrame) -> DataFrame:
    """Per symbol and day: who asked about it, wrote about it, watched or bought it, and its market move.

    ``questions`` has one row per message with the symbol it names; ``market`` one row per
    symbol and date.  Days without a market row stay, with null moves.
    """
    told = (stories.join(accepted.where("accepted").select(*KEY), KEY, "left_semi")
            .withColumn("ts", parse_story_time(F.col("datetime"))))
    adds = valid_changes(watch_log, watch_checks()).where("op = 'add'")
    buys = valid_changes(holding_log, holding_checks()).where("op = 'upsert'")
    sources = [(questions, {"question_count": F.count("*"), "asker_count": F.countDistinct("chat_id")}),
               (told, {"story_count": F.countDistinct("id")}),
               (adds, {"watcher_count": F.countDistinct("user_id")}),
               (buys, {"holder_count": F.countDistinct("user_id")})]
    counted = [rows.where(~is_blank("symbol") & F.col("ts").isNotNull())
               .groupBy(normalize_symbol("symbol").alias("symbol"), F.to_date("ts").alias("date"))
               .agg(*[count.alias(name) for name, count in counts.items()]) for rows, counts in sources]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted).groupBy("symbol", "date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in INTEREST_COUNTS])
    return days.join(market.select("symbol", "date", "pct_change", "volume_zscore"), ["symbol", "date"], "left")
