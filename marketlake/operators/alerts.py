"""Rule-based alerts, alert stores, digests and deliveries for all users.

Each rule is a filter over a per-user table joined with the users'
effective preferences; a rule that fires yields one alert row
``(user_id, alert_id, symbol, source_scope, alert_type, severity, title,
message, payload_json)``.  Watchlist alerts carry a ``watchlist-`` id prefix
and are always low severity.  Rules use the rounded values the user sees
and inclusive thresholds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.ledger import alert_listing_order
from marketlake.schemas import ALERT_COLUMNS

PORTFOLIO = "portfolio"
WATCHLIST = "watchlist"


def _alert(scope: Column | str, alert_type: Column, severity: Column, title: Column,
           message: Column, payload: Column) -> list[Column]:
    scope_c = F.lit(scope) if isinstance(scope, str) else scope
    prefix = F.when(scope_c == WATCHLIST, F.lit("watchlist-")).otherwise(F.lit(""))
    return [
        F.col("user_id"),
        F.concat(prefix, alert_type, F.lit(":"), F.col("symbol")).alias("alert_id"),
        F.col("symbol"),
        scope_c.alias("source_scope"),
        alert_type.alias("alert_type"),
        severity.alias("severity"),
        title.alias("title"),
        message.alias("message"),
        F.to_json(payload).alias("payload_json"),
    ]


def _fmt(c: Column | str, places: int = 1) -> Column:
    return F.format_string(f"%.{places}f", c if isinstance(c, Column) else F.col(c))


def concentration_alerts(conc: DataFrame, prefs: DataFrame) -> DataFrame:
    """High alert when the top position's rounded weight reaches the threshold."""
    j = conc.join(prefs, "user_id").where(
        F.col("concentration_alerts_enabled")
        & (F.col("top_weight_pct") >= F.col("concentration_threshold_pct")))
    j = j.withColumn("symbol", F.col("top_symbol"))
    return j.select(*_alert(
        PORTFOLIO, F.lit("concentration"), F.lit("high"),
        F.concat(F.lit("Concentration: "), F.col("symbol")),
        F.format_string("%s is %s%% of portfolio value (threshold %s%%)", F.col("symbol"),
                        _fmt("top_weight_pct"), _fmt("concentration_threshold_pct")),
        F.struct("symbol", F.col("top_weight_pct").alias("weight_pct"), "top_sector",
                 F.col("concentration_threshold_pct").alias("threshold_pct"))))


def _scoped(pos: DataFrame, watch: DataFrame, change_col: str) -> DataFrame:
    """Held and watched priced symbols in one table with their scope."""
    held = pos.select("user_id", "symbol", "rsi_14", F.col(change_col).alias("change"),
                      F.lit(PORTFOLIO).alias("scope"))
    watched = watch.select("user_id", "symbol", "rsi_14", F.col("pct_change").alias("change"),
                           F.lit(WATCHLIST).alias("scope"))
    return held.unionByName(watched)


def rsi_alerts(pos: DataFrame, watch: DataFrame, prefs: DataFrame) -> DataFrame:
    """Overbought (>=) or else oversold (<=) RSI alerts for held and watched symbols."""
    rows = _scoped(pos, watch, "daily_pct_change").join(prefs, "user_id") \
        .where(F.col("rsi_alerts_enabled") & F.col("rsi_14").isNotNull())
    kind = (F.when(F.col("rsi_14") >= F.col("overbought_rsi_threshold"), F.lit("rsi-overbought"))
            .when(F.col("rsi_14") <= F.col("oversold_rsi_threshold"), F.lit("rsi-oversold")))
    rows = rows.withColumn("_kind", kind).where(F.col("_kind").isNotNull())
    severity = F.when(F.col("scope") == PORTFOLIO, F.lit("medium")).otherwise(F.lit("low"))
    word = F.when(F.col("_kind") == "rsi-overbought", F.lit("overbought")).otherwise("oversold")
    return rows.select(*_alert(
        F.col("scope"), F.col("_kind"), severity,
        F.concat(F.col("symbol"), F.lit(" is "), word),
        F.format_string("%s has RSI %s (%s)", F.col("symbol"), _fmt("rsi_14"), word),
        F.struct("symbol", "rsi_14")))


def move_alerts(pos: DataFrame, watch: DataFrame, prefs: DataFrame,
                high_move: float = 5.0) -> DataFrame:
    """Daily move alerts when abs(change) reaches the user's threshold."""
    rows = (_scoped(pos, watch, "daily_pct_change").join(prefs, "user_id")
            .where(F.col("daily_move_alerts_enabled") & F.col("change").isNotNull()
                   & (F.abs("change") >= F.col("daily_move_threshold_pct"))))
    severity = (F.when(F.col("scope") == WATCHLIST, F.lit("low"))
                .when(F.abs("change") >= high_move, F.lit("high")).otherwise(F.lit("medium")))
    direction = F.when(F.col("change") >= 0, F.lit("up")).otherwise(F.lit("down"))
    return rows.select(*_alert(
        F.col("scope"), F.lit("daily-move"), severity,
        F.concat(F.col("symbol"), F.lit(" moved "), direction),
        F.format_string("%s is %s %s%% today", F.col("symbol"), direction,
                        _fmt(F.abs("change"), 2)),
        F.struct("symbol", F.col("change").alias("pct_change"), direction.alias("direction"))))


def missing_price_alerts(unpriced: DataFrame) -> DataFrame:
    """One low alert per held or watched symbol without a latest close."""
    return unpriced.select(*_alert(
        F.col("scope"), F.lit("missing-price"), F.lit("low"),
        F.concat(F.lit("No price for "), F.col("symbol")),
        F.format_string("%s has no close on the latest market date", F.col("symbol")),
        F.struct("symbol")))


STORE_COLUMNS = ["user_id", "alert_id", "symbol", "source_scope", "alert_type", "severity",
                 "title", "message", "status", "payload_json", "created_at", "updated_at",
                 "sent_to_telegram_at"]


def stamp_new(alerts: DataFrame, run_time: Column) -> DataFrame:
    """Fresh alerts: status 'new', never sent, created and updated now."""
    return alerts.select(*ALERT_COLUMNS, F.lit("new").alias("status"),
                         run_time.alias("created_at"), run_time.alias("updated_at"),
                         F.lit(None).cast("timestamp_ntz").alias("sent_to_telegram_at")) \
        .select(*STORE_COLUMNS)


def replace_users(store: DataFrame, refreshed_users: DataFrame, fresh: DataFrame) -> DataFrame:
    """Store after a refresh: refreshed users' rows replaced wholesale."""
    kept = store.join(refreshed_users, "user_id", "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(fresh.select(*STORE_COLUMNS))


def alerts_by_scope(alerts: DataFrame, top: int = 3) -> DataFrame:
    """Per user and scope: counts and the first watchlist alert ids."""
    w = Window.partitionBy("user_id", "source_scope").orderBy(*alert_listing_order())
    ranked = alerts.withColumn("_r", F.row_number().over(w))
    first = F.when((F.col("source_scope") == WATCHLIST) & (F.col("_r") <= top),
                   F.struct(F.col("_r"), F.col("alert_id")))
    agg = ranked.groupBy("user_id", "source_scope").agg(
        F.count("*").alias("alert_count"),
        F.count_if(F.col("severity") == "high").alias("high_count"),
        F.array_sort(F.collect_list(first)).alias("_top"))
    return agg.select("user_id", "source_scope", "alert_count", "high_count",
                      F.transform("_top", lambda x: x["alert_id"]).alias("top_alert_ids"))


def chicago_now(now_utc: Column) -> Column:
    return F.from_utc_timestamp(now_utc.cast("timestamp"), "America/Chicago")


def due_deliveries(links: DataFrame, prefs: DataFrame, delivery_state: DataFrame, now_utc: str,
                   delivery_key: str = "telegram_daily_brief", send_hour: int = 8) -> DataFrame:
    """Linked users with the brief switched on and not yet sent today
    (Chicago date), once the Chicago clock has passed ``send_hour``."""
    local = F.from_utc_timestamp(F.lit(now_utc).cast("timestamp"), "America/Chicago")
    local_date = F.to_date(local)
    after = F.hour(local) >= send_hour
    on = prefs.where(F.col("telegram_daily_brief_enabled")).select("user_id")
    sent = (delivery_state.where(F.col("delivery_key") == delivery_key)
            .where(F.col("last_sent_date") == local_date).select("user_id"))
    base = (links.select("user_id", "chat_id").dropDuplicates(["user_id"])
            .join(on, "user_id", "left_semi")
            .join(sent, "user_id", "left_anti"))
    return base.where(after).select("user_id", "chat_id", F.lit(delivery_key).alias("delivery_key"),
                                    local_date.alias("local_date"))


def mark_delivered(delivery_state: DataFrame, due: DataFrame, now_ntz: Column) -> DataFrame:
    """delivery_state after recording each delivered user's brief."""
    delivered = due.select("user_id", "delivery_key", F.col("local_date").alias("last_sent_date"),
                           now_ntz.alias("updated_at"))
    kept = delivery_state.dropDuplicates(["user_id", "delivery_key"]).join(
        delivered.select("user_id", "delivery_key"), ["user_id", "delivery_key"], "left_anti")
    return kept.select("user_id", "delivery_key", "last_sent_date", "updated_at") \
        .unionByName(delivered)


def stamp_sent(store: DataFrame, delivered_users: DataFrame, now_ntz: Column) -> DataFrame:
    """Alerts of delivered users stamped as sent now."""
    flag = delivered_users.select("user_id", F.lit(True).alias("_sent"))
    j = store.join(flag, "user_id", "left")
    sent = F.coalesce(F.col("_sent"), F.lit(False))
    return j.select(*[
        F.when(sent, now_ntz).otherwise(F.col(c)).alias(c) if c in ("updated_at",
                                                                    "sent_to_telegram_at")
        else F.col(c) for c in STORE_COLUMNS])


MESSAGE_KEY = ["kind", "recipient", "for_date"]


def brief_messages(due: DataFrame, briefs: DataFrame, alerts: DataFrame, without_brief: str) -> DataFrame:
    """One message per due user, with the number of the user's alerts."""
    counts = alerts.groupBy("user_id").agg(F.count("*").alias("item_count"))
    return (due.join(briefs.select("user_id", "brief_text"), "user_id", "left").join(counts, "user_id", "left")
            .select(F.lit("brief").alias("kind"), F.col("user_id").alias("recipient"), "chat_id",
                    F.col("local_date").alias("for_date"), F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
                    F.coalesce("brief_text", F.lit(without_brief)).alias("message")))


def digest_message(latest: DataFrame, anomaly_rows: DataFrame) -> DataFrame:
    """The signal digest of the latest date as one message to all, also on a quiet day."""
    day = latest.select(F.col("latest_date").alias("date"))
    digest = signal_digest(anomaly_rows.join(F.broadcast(day), "date", "left_semi"))
    more = F.when(F.col("omitted") > 0, F.format_string("and %d more", F.col("omitted")))
    text = F.when(F.col("anomaly_count") > 0, F.concat_ws(
        "\n", F.format_string("%d signals on %s", F.col("anomaly_count"), F.col("date").cast("string")), "message", more))
    return day.join(digest, "date", "left").select(
        F.lit("digest").alias("kind"), F.lit("all").alias("recipient"), F.lit(None).cast("long").alias("chat_id"),
        F.col("date").alias("for_date"), F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("item_count"),
        F.coalesce(text, F.concat(F.lit("No signals on "), F.coalesce(F.col("date").cast("string"), F.lit("any date"))))
        .alias("message"))


def add_messages(outbox: DataFrame, messages: DataFrame) -> DataFrame:
    """The outbox with new messages; one of the same kind, recipient and date is replaced."""
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"m.{c}")) for c in MESSAGE_KEY]
    return outbox.alias("o").join(messages.alias("m"), same, "left_anti").unionByName(messages)


SIGNAL_TAGS = [("is_oversold", "oversold"), ("is_overbought", "overbought"),
               ("is_volume_spike", "volume spike"), ("is_large_move", "large move")]


def signal_digest(anomaly_rows: DataFrame, first: int = 10) -> DataFrame:
    """Per date: count, the first anomalies by symbol with tags, and how many
    were left out."""
    tags = F.array_compact(F.array(*[F.when(F.col(c), F.lit(t)) for c, t in SIGNAL_TAGS]))
    line = F.format_string(
        "%s: %s (close %s, change %s%%, RSI %s, z %s)", F.col("symbol"), F.array_join(tags, ", "),
        _fmt(F.coalesce("close", F.lit(0.0)), 2), _fmt(F.coalesce("pct_change", F.lit(0.0)), 2),
        _fmt(F.coalesce("rsi_14", F.lit(0.0)), 1), _fmt(F.coalesce("volume_zscore", F.lit(0.0)), 2))
    short = F.concat(F.col("symbol"), F.lit(": "), F.array_join(tags, ", "))
    w = Window.partitionBy("date").orderBy("symbol", "company_name", "sector")
    ranked = anomaly_rows.withColumn("_r", F.row_number().over(w))
    listed = F.when(F.col("_r") <= first, F.struct(F.col("_r"), short.alias("l"), line.alias("d")))
    agg = ranked.groupBy("date").agg(F.count("*").alias("anomaly_count"),
                                     F.array_sort(F.collect_list(listed)).alias("_l"))
    return agg.select("date", "anomaly_count", F.transform("_l", lambda x: x["l"]).alias("lines"),
                      F.greatest(F.col("anomaly_count") - F.size("_l"), F.lit(0)).cast("long")
                      .alias("omitted"),
                      F.array_join(F.transform("_l", lambda x: x["d"]), "\n").alias("message"))
