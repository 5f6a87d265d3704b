"""Jobs over the user ledgers, portfolios and alerts: each takes
(spark, data_dir) and returns the result DataFrame.  ``*_SQL`` constants
restate results in DuckDB SQL over the landed tables, used as checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import ledger
from marketlake.operators import portfolio as pf
from marketlake.plans.accounts import Accounts
from marketlake.plans.warehouse import TABLES
from marketlake.session import new_run_dir
from marketlake.sources.lake import VersionedTable

# -- ledgers -----------------------------------------------------------------


def validate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid change requests with the first failing reason."""
    return Accounts(spark, data_dir).rejects


_TRIM = r"'^\s+|\s+$'"


def _t(c: str) -> str:
    return f"regexp_replace({c}, {_TRIM}, '', 'g')"


def _user(c: str = "user_id") -> str:
    return f"CASE WHEN {c} IS NULL OR {_t(c)} = '' THEN 'default' ELSE {_t(c)} END"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR {_t(c)} = '')"


_HOLDING_REASON = f"""CASE
  WHEN op IS NULL OR lower({_t('op')}) NOT IN ('upsert', 'delete') THEN 'bad_op'
  WHEN {_blank('symbol')} THEN 'blank_symbol'
  WHEN lower({_t('op')}) = 'upsert' AND (shares IS NULL OR shares <= 0) THEN 'bad_shares'
  WHEN lower({_t('op')}) = 'upsert' AND (avg_cost IS NULL OR avg_cost <= 0) THEN 'bad_cost'
END"""

_WATCH_REASON = f"""CASE
  WHEN op IS NULL OR lower({_t('op')}) NOT IN ('add', 'remove') THEN 'bad_op'
  WHEN {_blank('symbol')} THEN 'blank_symbol'
END"""

_NOTE_REASON = f"""CASE
  WHEN op IS NULL OR lower({_t('op')}) NOT IN ('upsert', 'delete') THEN 'bad_op'
  WHEN lower({_t('op')}) = 'upsert' AND {_blank('symbol')} THEN 'blank_symbol'
  WHEN lower({_t('op')}) = 'upsert' AND {_blank('note_text')} THEN 'blank_text'
  WHEN lower({_t('op')}) = 'upsert' AND NOT (note_type IS NULL OR note_type = ''
       OR lower({_t('note_type')}) IN ('thesis', 'risk', 'exit', 'review', 'note'))
       THEN 'bad_note_type'
  WHEN lower({_t('op')}) = 'upsert' AND NOT {_blank('review_date')}
       AND NOT (regexp_full_match({_t('review_date')}, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                AND try_strptime({_t('review_date')}, '%Y-%m-%d') IS NOT NULL)
       THEN 'bad_review_date'
END"""

_PREF_REASON = """CASE
  WHEN (concentration_threshold_pct IS NOT NULL AND concentration_threshold_pct <= 0)
    OR (daily_move_threshold_pct IS NOT NULL AND daily_move_threshold_pct <= 0)
    OR (overbought_rsi_threshold IS NOT NULL AND NOT overbought_rsi_threshold BETWEEN 0 AND 100)
    OR (oversold_rsi_threshold IS NOT NULL AND NOT oversold_rsi_threshold BETWEEN 0 AND 100)
  THEN 'bad_threshold'
END"""

VALIDATE_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT 'holding_log' AS source, seq, {_user()} AS user_id, {_HOLDING_REASON} AS reason
  FROM holding_log
  UNION ALL
  SELECT DISTINCT 'watch_log', seq, {_user()}, {_WATCH_REASON} FROM watch_log
  UNION ALL
  SELECT DISTINCT 'note_log', seq, {_user()}, {_NOTE_REASON} FROM note_log
  UNION ALL
  SELECT DISTINCT 'pref_log', seq, {_user()}, {_PREF_REASON} FROM pref_log
) WHERE reason IS NOT NULL
"""


def _valid_cte(name: str, table: str, reason: str, has_op: bool = True) -> str:
    op = f", lower({_t('op')}) AS op" if has_op else ""
    exclude = "user_id, op" if has_op else "user_id"
    return f"""{name} AS (
  SELECT * EXCLUDE ({exclude}), {_user()} AS user_id{op}
  FROM (SELECT DISTINCT * FROM {table}) WHERE ({reason}) IS NULL
)"""


def _keyed_merge_sql(table: str, reason: str, put: str, values: list[str]) -> str:
    vals = "".join(f", arg_max({v}, seq) AS {v}" for v in values)
    out = "".join(f", k.{v}" for v in values)
    return f"""WITH {_valid_cte('ch', table, reason)},
keyed AS (SELECT *, upper({_t('symbol')}) AS sym FROM ch),
per AS (
  SELECT user_id, sym, arg_max(op, seq) AS last_op{vals},
         max(seq) FILTER (WHERE op <> '{put}') AS last_del,
         arg_max(ts, seq) FILTER (WHERE op = '{put}') AS updated_at
  FROM keyed GROUP BY user_id, sym
),
firsts AS (
  SELECT k.user_id, k.sym, arg_min(k.ts, k.seq) AS created_at
  FROM keyed k JOIN per p ON k.user_id = p.user_id AND k.sym = p.sym
  WHERE k.op = '{put}' AND (p.last_del IS NULL OR k.seq > p.last_del)
  GROUP BY k.user_id, k.sym
)
SELECT k.user_id, k.sym AS symbol{out}, f.created_at, k.updated_at
FROM per k JOIN firsts f ON k.user_id = f.user_id AND k.sym = f.sym
WHERE k.last_op = '{put}'
"""


def merge_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings snapshot, written as a new version; rejects written beside it."""
    acc = Accounts(spark, data_dir)
    root = new_run_dir(spark, "holdings")
    VersionedTable(spark, f"{root}/holding_rejects").write(
        acc.rejects.where(F.col("source") == "holding_log"))
    table = VersionedTable(spark, f"{root}/holdings")
    table.write(acc.holdings)
    return table.read()


MERGE_HOLDINGS_SQL = _keyed_merge_sql("holding_log", _HOLDING_REASON, "upsert",
                                      ["shares", "avg_cost"])


def merge_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist snapshot, written as a new version."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'watchlist')}/watchlist")
    table.write(Accounts(spark, data_dir).watchlist)
    return table.read()


MERGE_WATCHLIST_SQL = _keyed_merge_sql("watch_log", _WATCH_REASON, "add", [])


def merge_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes snapshot, written as a new version."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'notes')}/notes")
    table.write(Accounts(spark, data_dir).notes)
    return table.read()


def patch_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the fold of valid preference patches."""
    return Accounts(spark, data_dir).patched


_PREF_FIELDS = ledger.PREF_FIELDS

PATCH_PREFERENCES_SQL = f"""WITH {_valid_cte('ch', 'pref_log', _PREF_REASON, False)}
SELECT user_id, {', '.join(f'arg_max({c}, seq) FILTER (WHERE {c} IS NOT NULL) AS {c}'
                          for c in _PREF_FIELDS)}, arg_max(ts, seq) AS updated_at
FROM ch GROUP BY user_id
"""


def effective_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known user's preferences with defaults filled in."""
    return Accounts(spark, data_dir).prefs


def _default_sql(c: str) -> str:
    v = ledger.DEFAULT_PREFERENCES[c]
    return "true" if v is True else repr(float(v))


EFFECTIVE_PREFERENCES_SQL = f"""WITH {_valid_cte('ch', 'pref_log', _PREF_REASON, False)},
patched AS (
  SELECT user_id, {', '.join(f'arg_max({c}, seq) FILTER (WHERE {c} IS NOT NULL) AS {c}'
                            for c in _PREF_FIELDS)}
  FROM ch GROUP BY user_id
),
users AS (
  SELECT DISTINCT {_user()} AS user_id FROM (
    SELECT user_id FROM pref_log UNION ALL SELECT user_id FROM holding_log
    UNION ALL SELECT user_id FROM watch_log UNION ALL SELECT user_id FROM note_log
    UNION ALL SELECT user_id FROM chat_links)
)
SELECT u.user_id, {', '.join(f'coalesce(p.{c}, {_default_sql(c)}) AS {c}' for c in _PREF_FIELDS)}
FROM users u LEFT JOIN patched p ON u.user_id = p.user_id
"""


def notes_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and symbol: note count and latest note of each type."""
    return ledger.notes_digest(Accounts(spark, data_dir).notes)


def note_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urgency label of every note from its title's first word."""
    return ledger.note_urgency(Accounts(spark, data_dir).notes)


def ordered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, ranks of holdings, watchlist, notes and alerts."""
    acc = Accounts(spark, data_dir)
    acc.wh.store(acc.root, {"fact": TABLES["fact"]})  # latest prices and trends both start from it
    return ledger.ordered_listings(acc.holdings, acc.watchlist, acc.notes, acc.fresh_alerts)


# -- portfolios --------------------------------------------------------------


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's priced holdings."""
    return Accounts(spark, data_dir).positions


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).totals


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).exposure


def portfolio_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).extremes


def concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).concentration


def weighted_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).weighted_change


def unpriced_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).unpriced


def watchlist_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).watch_snapshot


def watchlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).watch_summary


def holdings_rsi_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.holdings_rsi_screen(Accounts(spark, data_dir).positions)


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio summary of all users, written as a table and read back."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'portfolio_summary')}/portfolio_summary")
    table.write(Accounts(spark, data_dir).summary)
    return table.read()


# -- alerts ------------------------------------------------------------------


def concentration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).concentration_alerts


def rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).rsi_alerts


def move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).move_alerts


def missing_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Accounts(spark, data_dir).missing_price_alerts


def refresh_alerts(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Rebuild all users' alerts and replace the refreshed users' stored rows.

    ``store_path`` names an existing versioned alert store; by default a new
    store is started.  Returns the refreshed users' alerts.
    """
    acc = Accounts(spark, data_dir)
    store = VersionedTable(spark, store_path or f"{new_run_dir(spark, 'alerts')}/alerts")
    current = store.read(schema=_STORE_SCHEMA)
    fresh = acc.fresh_alerts
    store.write(al.replace_users(current, acc.alert_users, fresh))
    return store.read().join(acc.alert_users, "user_id", "left_semi")


_STORE_SCHEMA = ("user_id STRING, alert_id STRING, symbol STRING, source_scope STRING, "
                 "alert_type STRING, severity STRING, title STRING, message STRING, "
                 "status STRING, payload_json STRING, created_at TIMESTAMP_NTZ, "
                 "updated_at TIMESTAMP_NTZ, sent_to_telegram_at TIMESTAMP_NTZ")


def alerts_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.alerts_by_scope(Accounts(spark, data_dir).fresh_alerts)


DEFAULT_NOW = "2024-12-31 15:00:00"


def due_deliveries(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    acc = Accounts(spark, data_dir)
    return al.due_deliveries(acc.landing.chat_links, acc.prefs, acc.landing.delivery_state, now)


def mark_delivered(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Record deliveries at ``now``: stamp the delivered users' alerts as sent
    and upsert their delivery dates.  Returns the new delivery state."""
    acc = Accounts(spark, data_dir)
    root = new_run_dir(spark, "deliveries")
    due = al.due_deliveries(acc.landing.chat_links, acc.prefs, acc.landing.delivery_state, now)
    due_t = VersionedTable(spark, f"{root}/due")
    due_t.write(due)
    due = due_t.read()
    now_c = F.lit(now).cast("timestamp_ntz")
    alerts_t = VersionedTable(spark, f"{root}/alerts")
    alerts_t.write(al.stamp_sent(acc.fresh_alerts, due.select("user_id"), now_c))
    state_t = VersionedTable(spark, f"{root}/delivery_state")
    state_t.write(al.mark_delivered(acc.landing.delivery_state, due, now_c))
    return state_t.read()
