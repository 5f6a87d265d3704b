"""Small hand-made cases of results that are easy to get wrong, and of the day's messages.

All messages, bars and chats are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from marketlake import schemas
from marketlake.operators import portfolio as pf
from marketlake.plans.delivery_jobs import deliver_messages
from marketlake.plans.text_jobs import apply_chat_changes
from marketlake.sources.lake import VersionedTable


def test_weighted_change_is_rounded_once(spark):
    pos = spark.createDataFrame([("a", 100.0, 0.124999), ("a", 0.02, 0.124999), ("b", 1100.0, 10.0), ("b", 900.0, -2.0), ("c", 5.0, None),
                                 ("d", 1.0, 0.125), ("d", 3.0, 0.125), ("e", 4000000.0, 0.124999), ("e", 96000000.0, 0.125)],
                                "user_id string, value double, daily_pct_change double")
    users = spark.createDataFrame([(u,) for u in "abcdef"], "user_id string")
    got = {r.user_id: r.weighted_daily_change for r in pf.weighted_daily_change(users, pos).collect()}
    assert got == {"a": 0.12, "b": 4.6, "c": 0.0, "d": 0.13, "e": 0.12, "f": 0.0}


def test_chat_changes_start_an_empty_log(spark, tmp_path):
    def land(name, rows):
        spark.createDataFrame(rows, schemas.LANDED[name]).write.parquet(str(tmp_path / f"{name}.parquet"))

    for name in ("holding_log", "watch_log", "note_log"):
        land(name, [])
    land("tickers", [("AAA", "Abc", "Energy", "large")])
    land("chat_log", [(i, 1, "u", dt.datetime(2024, 1, 1), t) for i, t in enumerate(
        ["buy AAA 2 at 3", "add AAA to my watchlist", "note on AAA: cheap"])])
    got = {r.table_name: (r.chat_changes, r.keys_before, r.keys_after) for r in apply_chat_changes(spark, str(tmp_path)).collect()}
    assert got == dict.fromkeys(["holdings", "watchlist", "notes"], (1, 0, 1))


def test_no_brief_is_written_twice(spark, sf0001, tmp_path):
    root = str(tmp_path)
    first = deliver_messages(spark, sf0001, root=root).collect()
    briefs = [r for r in first if r.kind == "brief"]
    assert briefs and all(r.message and r.chat_id is not None for r in briefs)
    assert [(r.recipient, r.chat_id) for r in first if r.kind == "digest"] == [("all", None)]
    again = deliver_messages(spark, sf0001, root=root).collect()
    assert [r.kind for r in again] == ["digest"]
    outbox = VersionedTable(spark, f"{root}/outbox").read().collect()
    assert sorted(map(repr, outbox)) == sorted(map(repr, first))
    alerts = VersionedTable(spark, f"{root}/alerts").read()
    stamped = {r.user_id for r in alerts.where("sent_to_telegram_at is not null").collect()}
    assert stamped <= {r.recipient for r in briefs} and sum(r.item_count for r in briefs) >= len(stamped)
