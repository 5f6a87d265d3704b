"""Jobs over the intraday feed: each takes (spark, data_dir) and returns the
result DataFrame.

``intraday_upsert`` runs the streaming job itself.  The read-side views
(latest bar, status, recent bars, live against daily) are built from the
batch form of the same live table, which equals the stream's final table
(``live_table_batch``): the merge keeps the largest offset per key, so it
does not depend on how the feed was split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import live, market
from marketlake.plans.accounts import Accounts
from marketlake.plans.warehouse import Warehouse
from marketlake.session import new_run_dir
from marketlake.sources import feed
from marketlake.sources.lake import VersionedTable
from marketlake.sources.tables import read_table, table_path
from marketlake.streaming.intraday import (BACKLOG_BYTES, LIVE_COLUMNS, LiveTable, MoveAlerts, SessionTables,
                                           keep_last_arrival, latest_bar_stream, session_bars, start_intraday_upsert,
                                           start_stream, status_view)

SESSION_DATE = "2024-12-31"


def live_table_batch(spark: SparkSession, data_dir: str,
                     session_date: str = SESSION_DATE) -> DataFrame:
    """The live table as the stream leaves it, computed in one batch pass."""
    bars, _ = feed.decode_bars(read_table(spark, data_dir, "bar_feed"))
    return keep_last_arrival(session_bars(bars, session_date)).select(*LIVE_COLUMNS)


def decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars of every well-formed message; the rest written as rejects."""
    bars, rejects = feed.decode_bars(read_table(spark, data_dir, "bar_feed"))
    root = new_run_dir(spark, "decode_bars")
    VersionedTable(spark, f"{root}/rejects").write(rejects)
    out = VersionedTable(spark, f"{root}/bars")
    out.write(bars)
    return out.read()


def intraday_upsert(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE,
                    root: str | None = None) -> DataFrame:
    """Run the live-table stream over the whole feed and return the table.

    ``root`` holds the table, its rejects and the stream checkpoint; running
    again with the same root resumes from the checkpoint.
    """
    root = root or new_run_dir(spark, "intraday")
    query, table = start_intraday_upsert(spark, table_path(data_dir, "bar_feed"), root,
                                         session_date, batch_bytes=BACKLOG_BYTES)
    query.awaitTermination()
    return table.read()


def intraday_history(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE,
                     root: str | None = None) -> DataFrame:
    """Run the live table across all sessions up to ``session_date`` and return the finished ones' bars."""
    tables = SessionTables(spark, root or new_run_dir(spark, "sessions"))
    start_stream(tables, table_path(data_dir, "bar_feed"), session_date, batch_bytes=BACKLOG_BYTES).awaitTermination()
    return tables.read_history()


def live_move_alerts(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE,
                     root: str | None = None) -> DataFrame:
    """Run the live table with alerts for held and watched symbols that move by the user's threshold."""
    root = root or new_run_dir(spark, "move_alerts")
    alerts = MoveAlerts(spark, f"{root}/alerts", Accounts(spark, data_dir).move_watchers)
    table = LiveTable(spark, root, views=[alerts])
    start_stream(table, table_path(data_dir, "bar_feed"), session_date, batch_bytes=BACKLOG_BYTES).awaitTermination()
    return alerts.read()


def live_views(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE,
               root: str | None = None) -> dict[str, DataFrame]:
    """The streaming forms of ``latest_bar``, ``stream_status`` and ``live_vs_daily``, by those names."""
    root, feed_path = root or new_run_dir(spark, "live_views"), table_path(data_dir, "bar_feed")
    view, update = status_view(spark, f"{root}/status")
    queries = [start_stream(LiveTable(spark, f"{root}/table", views=[update]), feed_path, session_date)]
    views = {"stream_status": view}
    daily = market.latest_daily(Warehouse(spark, data_dir).mart)
    for name, static in (("latest_bar", None), ("live_vs_daily", daily)):
        query, views[name] = latest_bar_stream(spark, feed_path, session_date, f"{root}/{name}", static)
        queries.append(query)
    for query in queries:
        query.awaitTermination()
    return {name: view.read() for name, view in views.items()}


def encode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON messages of the live table, also written to a folder as JSON lines."""
    messages = feed.encode_bars(live_table_batch(spark, data_dir))
    out = VersionedTable(spark, f"{new_run_dir(spark, 'encode_bars')}/messages")
    out.write(messages)
    return out.read()


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.latest_bar(live_table_batch(spark, data_dir))


def stream_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.stream_status(live_table_batch(spark, data_dir))


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.recent_bars(live_table_batch(spark, data_dir))


def intraday_bars_by_minute(spark: SparkSession, data_dir: str, session_date: str = SESSION_DATE) -> DataFrame:
    """The session's bars minute by minute, for charts."""
    return live.bars_by_minute(live_table_batch(spark, data_dir, session_date), session_date)


def rolled_up_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole intraday feed as daily bars, marking those that the daily vendor delivered too."""
    bars, _ = feed.decode_bars(read_table(spark, data_dir, "bar_feed"))
    return live.roll_up_sessions(keep_last_arrival(bars), Warehouse(spark, data_dir).bars)


def live_vs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    bar = live.latest_bar(live_table_batch(spark, data_dir))
    return live.live_vs_daily(bar, market.latest_daily(Warehouse(spark, data_dir).mart))


def technical_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    bar = live.latest_bar(live_table_batch(spark, data_dir))
    return live.technical_stance(market.latest_daily(Warehouse(spark, data_dir).mart), bar)


def live_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    bar = live.latest_bar(live_table_batch(spark, data_dir))
    return live.live_movers(bar, market.latest_snapshot(Warehouse(spark, data_dir).mart))
