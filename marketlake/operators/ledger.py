"""User tables maintained from change logs.

Change logs carry ``seq`` (the order that counts), ``ts`` (the client clock)
and ``op``.  Every merge here is ``changes -> snapshot`` for all users at
once: a re-delivered request counts once, invalid requests are set aside
with a reason, a blank user id is the anonymous ``default`` user and symbols
are compared trimmed and upper-cased.

Holdings and watchlists reduce to per-key aggregations (the last change
decides), which Spark combines map-side before the shuffle.  Where single
changes are looked at again, a key's history is cut into spans of ``seq``, so
no task holds all of a busy key.  Notes need the user's running maximum id:
their ids stream by in ``seq`` order, and the texts join the result later.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import is_blank, normalize_symbol, normalize_user, strip_ws
from marketlake.schemas import PREF_FIELDS

NOTE_TYPES = ["thesis", "risk", "exit", "review", "note"]

DEFAULT_PREFERENCES = {
    "concentration_alerts_enabled": True,
    "rsi_alerts_enabled": True,
    "daily_move_alerts_enabled": True,
    "telegram_daily_brief_enabled": True,
    "telegram_alerts_enabled": True,
    "concentration_threshold_pct": 40.0,
    "overbought_rsi_threshold": 70.0,
    "oversold_rsi_threshold": 30.0,
    "daily_move_threshold_pct": 3.0,
}

REJECT_COLUMNS = ["source", "seq", "user_id", "reason"]


def _op() -> Column:
    return F.lower(strip_ws("op"))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, cond in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _rejects(log: DataFrame, source: str, checks: list[tuple[str, Column]]) -> DataFrame:
    reason = _first_reason(checks)
    return (log.dropDuplicates()
            .select(F.lit(source).alias("source"), "seq", normalize_user("user_id").alias("user_id"),
                    reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _positive(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) > 0)


def holding_checks() -> list[tuple[str, Column]]:
    upsert = _op() == "upsert"
    return [
        ("bad_op", ~_op().isin("upsert", "delete") | F.col("op").isNull()),
        ("blank_symbol", is_blank("symbol")),
        ("bad_shares", upsert & ~_positive("shares")),
        ("bad_cost", upsert & ~_positive("avg_cost")),
    ]


def watch_checks() -> list[tuple[str, Column]]:
    return [
        ("bad_op", ~_op().isin("add", "remove") | F.col("op").isNull()),
        ("blank_symbol", is_blank("symbol")),
    ]


def _valid_iso_date(c: str) -> Column:
    t = strip_ws(c)
    return t.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_date(t, "yyyy-MM-dd").isNotNull()


def note_checks() -> list[tuple[str, Column]]:
    upsert = _op() == "upsert"
    typ = F.col("note_type")
    type_ok = typ.isNull() | (typ == "") | F.lower(strip_ws(typ)).isin(*NOTE_TYPES)
    return [
        ("bad_op", ~_op().isin("upsert", "delete") | F.col("op").isNull()),
        ("blank_symbol", upsert & is_blank("symbol")),
        ("blank_text", upsert & is_blank("note_text")),
        ("bad_note_type", upsert & ~type_ok),
        ("bad_review_date", upsert & ~is_blank("review_date") & ~_valid_iso_date("review_date")),
    ]


def pref_checks() -> list[tuple[str, Column]]:
    def non_positive(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) <= 0)

    def outside_pct(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).between(0, 100)

    bad = (non_positive("concentration_threshold_pct") | non_positive("daily_move_threshold_pct")
           | outside_pct("overbought_rsi_threshold") | outside_pct("oversold_rsi_threshold"))
    return [("bad_threshold", bad)]


def validate_changes(holding_log: DataFrame, watch_log: DataFrame, note_log: DataFrame,
                     pref_log: DataFrame) -> DataFrame:
    """Invalid change requests of all four logs, first failing reason each."""
    return (_rejects(holding_log, "holding_log", holding_checks())
            .unionByName(_rejects(watch_log, "watch_log", watch_checks()))
            .unionByName(_rejects(note_log, "note_log", note_checks()))
            .unionByName(_rejects(pref_log, "pref_log", pref_checks())))


def valid_changes(log: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Distinct requests that pass every check, with normalized user and op."""
    out = (log.dropDuplicates()
           .where(_first_reason(checks).isNull())
           .withColumn("user_id", normalize_user("user_id")))
    return out.withColumn("op", _op()) if "op" in log.columns else out


def _keyed_merge(changes: DataFrame, put_op: str, value_cols: list[str],
                 span: int = 10_000) -> DataFrame:
    """Last change per (user_id, symbol) decides; created_at is the first
    put after the key's last removal, updated_at the last put.

    The first put is sought among single changes only in the span of ``seq``
    that holds the removal; later spans are known by their own first put.
    """
    key = ["user_id", "symbol"]
    keyed = (changes.withColumn("symbol", normalize_symbol("symbol"))
             .withColumn("span", F.floor(F.col("seq") / span)))
    is_put = F.col("op") == put_op
    put_seq = F.when(is_put, F.col("seq"))
    del_seq = F.when(~is_put, F.col("seq"))
    last = F.struct(F.col("op").alias("op"), *[F.col(c).alias(c) for c in value_cols])
    per_key = (keyed.groupBy("user_id", "symbol")
               .agg(F.max_by(last, F.col("seq")).alias("last"),
                    F.max(del_seq).alias("last_del"),
                    F.max_by(F.col("ts"), put_seq).alias("updated_at"))
               .where(F.col("last.op") == put_op))
    removed = per_key.select(*key, "last_del", F.floor(F.col("last_del") / span).alias("del_span"))
    puts = keyed.where(is_put).select(*key, "span", "seq", "ts")
    same_span = (puts.join(removed.withColumnRenamed("del_span", "span"), [*key, "span"])
                 .where(F.col("seq") > F.col("last_del")).select(*key, "seq", "ts"))
    later_spans = (puts.groupBy(*key, "span").agg(F.min_by("ts", "seq").alias("ts"), F.min("seq").alias("seq"))
                   .join(removed, key)
                   .where(F.col("last_del").isNull() | (F.col("span") > F.col("del_span")))
                   .select(*key, "seq", "ts"))
    first_put = same_span.unionByName(later_spans).groupBy(*key).agg(F.min_by("ts", "seq").alias("created_at"))
    return (per_key.join(first_put, ["user_id", "symbol"])
            .select("user_id", "symbol", *[F.col(f"last.{c}").alias(c) for c in value_cols],
                    "created_at", "updated_at"))


def merge_holdings(holding_log: DataFrame) -> DataFrame:
    """Holdings snapshot from an empty start: upserts replace shares and cost."""
    changes = valid_changes(holding_log, holding_checks())
    return _keyed_merge(changes, "upsert", ["shares", "avg_cost"])


def holding_spans(holding_log: DataFrame) -> DataFrame:
    """Which holdings stood from which day on: ``user_id, symbol, shares, avg_cost, first_day, end_day``.

    On any day the requests made up to then count, and of these the last in ``seq``
    order decides, as in :func:`merge_holdings`.  A day's requests matter only if one
    comes after all of the days before.  ``end_day`` is the first day on which the
    holding no longer stands as it was, null if there is none.
    """
    changes = valid_changes(holding_log, holding_checks())
    state = F.struct("seq", "op", "shares", "avg_cost")
    days = (changes.groupBy("user_id", normalize_symbol("symbol").alias("symbol"), F.to_date("ts").alias("first_day"))
            .agg(F.max_by(state, F.col("seq")).alias("last")))
    w = Window.partitionBy("user_id", "symbol").orderBy("first_day")
    earlier = F.max("last.seq").over(w.rowsBetween(Window.unboundedPreceding, -1))
    deciding = days.withColumn("earlier", earlier).where(F.col("earlier").isNull() | (F.col("last.seq") > F.col("earlier")))
    return (deciding.withColumn("end_day", F.lead("first_day").over(w)).where(F.col("last.op") == "upsert")
            .select("user_id", "symbol", "last.shares", "last.avg_cost", "first_day", "end_day"))


def merge_watchlist(watch_log: DataFrame) -> DataFrame:
    """Watchlist snapshot: adding again only touches updated_at."""
    changes = valid_changes(watch_log, watch_checks())
    return _keyed_merge(changes, "add", [])


NOTE_COLUMNS = ["user_id", "note_id", "symbol", "note_type", "note_title", "note_text",
                "review_date", "created_at", "updated_at"]


def _live_notes(batches: Iterator[pd.DataFrame], batch_rows: int = 10_000) -> Iterator[pd.DataFrame]:
    """Each user's notes at the end of the log: id, creation time, deciding change.

    Changes arrive by user in ``seq`` order.  A new note takes the user's largest
    id plus one, so ``order`` always ends with the largest id once deleted ones
    are taken off.  Most users have few notes, so those of many leave together.
    """
    columns = ["user_id", "note_id", "created_at", "change"]
    user, notes, order, done = None, {}, [], []

    for batch in batches:
        for who, op, is_new, note_id, ts, change in batch.itertuples(index=False):
            if who != user:
                done += [(user, i, *v) for i, v in notes.items()]
                user, notes, order = who, {}, []
                if len(done) >= batch_rows:
                    yield pd.DataFrame(done, columns=columns)
                    done = []
            if op == "delete":
                notes.pop(note_id, None)
            elif is_new:
                while order and order[-1] not in notes:
                    order.pop()
                order.append(order[-1] + 1 if order else 1)
                notes[order[-1]] = (ts, change)
            elif note_id in notes:
                notes[note_id] = (notes[note_id][0], change)
    done += [(user, i, *v) for i, v in notes.items()]
    yield pd.DataFrame(done, columns=columns)


def merge_notes(note_log: DataFrame) -> DataFrame:
    """Notes snapshot: create, edit and delete per user in seq order."""
    # A null and an empty text must not give two changes the same number.
    number = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in note_log.columns])
    changes = valid_changes(note_log.withColumn("change", number), note_checks())
    live = (changes.select("user_id", "op", F.col("note_id").isNull().alias("is_new"),
                           F.coalesce("note_id", F.lit(0)).alias("note_id"),
                           "ts", "change", "seq")
            .repartition("user_id").sortWithinPartitions("user_id", "seq", "change").drop("seq")
            .mapInPandas(_live_notes, "user_id STRING, note_id BIGINT, created_at TIMESTAMP_NTZ, change BIGINT"))
    typ = F.lower(strip_ws("note_type"))
    values = changes.select(
        "user_id", "change", F.col("ts").alias("updated_at"),
        normalize_symbol("symbol").alias("symbol"),
        F.when(F.col("note_type").isNull() | (typ == ""), F.lit("note")).otherwise(typ)
        .alias("note_type"),
        F.when(~is_blank("note_title"), strip_ws("note_title")).alias("note_title"),
        strip_ws("note_text").alias("note_text"),
        F.when(~is_blank("review_date"), F.try_to_date(strip_ws("review_date"), "yyyy-MM-dd"))
        .alias("review_date"))
    return live.join(values, ["user_id", "change"]).select(*NOTE_COLUMNS)


def patch_preferences(pref_log: DataFrame) -> DataFrame:
    """Per user, each field's last non-NULL value among valid patches."""
    changes = valid_changes(pref_log, pref_checks())
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
            for c in PREF_FIELDS]
    return (changes.groupBy("user_id")
            .agg(*aggs, F.max_by("ts", "seq").alias("updated_at"))
            .select("user_id", *PREF_FIELDS, "updated_at"))


def known_users(*logs: DataFrame) -> DataFrame:
    """Distinct normalized user ids of the given tables."""
    out = None
    for log in logs:
        u = log.select(normalize_user("user_id").alias("user_id"))
        out = u if out is None else out.unionByName(u)
    return out.distinct()


def effective_preferences(users: DataFrame, patched: DataFrame) -> DataFrame:
    """Every user's preferences, defaults where nothing was set."""
    joined = users.join(patched, "user_id", "left")
    cols = [F.coalesce(F.col(c), F.lit(DEFAULT_PREFERENCES[c])).alias(c) for c in PREF_FIELDS]
    return joined.select("user_id", *cols)


def notes_digest(notes: DataFrame) -> DataFrame:
    """Per (user, symbol): note count and the latest note text of each type."""
    order = F.struct("updated_at", "note_id")
    aggs = [F.count("*").alias("note_count"),
            F.max_by("note_text", order).alias("_latest_any")]
    for t in NOTE_TYPES:
        aggs.append(F.max_by("note_text", F.when(F.col("note_type") == t, order))
                    .alias(f"latest_{t}"))
    return (notes.groupBy("user_id", "symbol").agg(*aggs)
            .withColumn("latest_thesis", F.coalesce("latest_thesis", "_latest_any"))
            .select("user_id", "symbol", "note_count", *[f"latest_{t}" for t in NOTE_TYPES]))


URGENCY_WORDS = {
    "High": ["p0", "p1", "urgent", "now"],
    "Medium": ["p2", "next", "soon"],
    "Low": ["p3", "p4", "later", "backlog"],
}


def note_urgency(notes: DataFrame) -> DataFrame:
    """High, Medium or Low urgency from the first word of the note title."""
    word = F.regexp_extract(F.lower(strip_ws("note_title")), r"^([a-z0-9_]+)", 1)
    expr = None
    for label, words in URGENCY_WORDS.items():
        cond = word.isin(*words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return notes.select("user_id", "note_id", expr.alias("urgency"))


def _severity_rank() -> Column:
    return F.when(F.col("severity") == "high", 0).when(F.col("severity") == "medium", 1).otherwise(2)


def alert_listing_order() -> list[Column]:
    """Alerts list high, then medium, then the rest; newest first; by id."""
    return [_severity_rank(), F.col("created_at").desc(), F.col("alert_id").asc()]


def ordered_listings(holdings: DataFrame, watchlist: DataFrame, notes: DataFrame,
                     alerts: DataFrame, note_symbol: str | None = None,
                     alert_status: str | None = None) -> DataFrame:
    """Per user, rank of every item in its list's display order."""
    def ranked(df: DataFrame, name: str, item: Column, order: list[Column]) -> DataFrame:
        w = Window.partitionBy("user_id").orderBy(*order)
        return df.select("user_id", F.lit(name).alias("list"),
                         F.row_number().over(w).cast("int").alias("rank"),
                         item.cast("string").alias("item"))

    if note_symbol is not None:
        notes = notes.where(F.col("symbol") == note_symbol.strip().upper())
    if alert_status is not None:
        alerts = alerts.where(F.col("status") == alert_status)
    return (ranked(holdings, "holdings", F.col("symbol"), [F.col("symbol")])
            .unionByName(ranked(watchlist, "watchlist", F.col("symbol"), [F.col("symbol")]))
            .unionByName(ranked(notes, "notes", F.col("note_id"),
                                [F.col("updated_at").desc(), F.col("note_id").desc()]))
            .unionByName(ranked(alerts, "alerts", F.col("alert_id"), alert_listing_order())))
