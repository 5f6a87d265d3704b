"""Change-log merges on small logs built here, against direct replays."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from marketlake.operators import ledger
from marketlake.schemas import HOLDING_LOG, NOTE_LOG, PREF_LOG

T0 = dt.datetime(2024, 1, 1)


def ts(i):
    return T0 + dt.timedelta(hours=i)


def test_upsert_delete_upsert_keeps_last_values(spark):
    rows = [(1, ts(1), "u1", "upsert", "aaa", 5.0, 10.0),
            (2, ts(2), "u1", "delete", "AAA ", None, None),
            (3, ts(3), "u1", "UPSERT", " aaa", 7.0, 12.0),
            (3, ts(3), "u1", "UPSERT", " aaa", 7.0, 12.0),  # a re-delivered request
            (4, ts(4), "", "upsert", "bbb", 1.0, 1.0),
            (5, ts(5), "u1", "upsert", "ccc", -1.0, 1.0),  # invalid: negative shares
            (6, ts(0), "u1", "upsert", "ddd", 2.0, 3.0),
            (7, ts(9), "u1", "upsert", "ddd", 4.0, 5.0)]
    out = {(r.user_id, r.symbol): r for r in
           ledger.merge_holdings(spark.createDataFrame(rows, HOLDING_LOG)).collect()}
    assert set(out) == {("u1", "AAA"), ("default", "BBB"), ("u1", "DDD")}
    a = out[("u1", "AAA")]
    assert (a.shares, a.avg_cost, a.created_at, a.updated_at) == (7.0, 12.0, ts(3), ts(3))
    d = out[("u1", "DDD")]
    assert (d.shares, d.created_at, d.updated_at) == (4.0, ts(0), ts(9))


def test_validate_reasons_in_order(spark):
    rows = [(1, ts(1), "u", "buy", "", 1.0, 1.0), (2, ts(1), "u", "upsert", " ", 1.0, 1.0),
            (3, ts(1), "u", "upsert", "A", None, 1.0), (4, ts(1), "u", "upsert", "A", 1.0, 0.0),
            (5, ts(1), "u", "delete", "A", None, None)]
    rej = {r.seq: r.reason for r in ledger.validate_changes(
        spark.createDataFrame(rows, HOLDING_LOG),
        spark.createDataFrame([], "seq BIGINT, ts TIMESTAMP_NTZ, user_id STRING, op STRING, "
                                  "symbol STRING"),
        spark.createDataFrame([], NOTE_LOG), spark.createDataFrame([], PREF_LOG)).collect()}
    assert rej == {1: "bad_op", 2: "blank_symbol", 3: "bad_shares", 4: "bad_cost"}


def replay_notes(rows):
    """Straightforward replay of a note log, one request at a time."""
    notes = {}
    for seq, t, user, op, nid, sym, typ, title, text, review in sorted(rows, key=lambda r: r[0]):
        book = notes.setdefault(user, {})
        if op == "delete":
            book.pop(nid, None)
        elif nid is None:
            book[max(book) + 1 if book else 1] = (sym, text, t, t)
        elif nid in book:
            book[nid] = (sym, text, book[nid][2], t)
    return {(u, i): v for u, b in notes.items() for i, v in b.items()}


def test_note_ids_follow_the_running_maximum(spark):
    rows = [(1, ts(1), "u", "upsert", None, "A", "thesis", None, "one", None),
            (2, ts(2), "u", "upsert", None, "B", None, "p1 fix", "two", "2025-01-02"),
            (3, ts(3), "u", "delete", 2, None, None, None, None, None),
            (4, ts(4), "u", "upsert", None, "C", "RISK ", None, "three", ""),
            (5, ts(5), "u", "upsert", 1, "A", "note", None, "one edited", None),
            (6, ts(6), "u", "upsert", 9, "A", "note", None, "unknown id", None),
            (7, ts(7), "v", "upsert", None, "A", "idea", None, "bad type", None),
            (8, ts(8), "v", "upsert", None, "A", "exit", None, "  kept  ", "2025-13-40")]
    got = ledger.merge_notes(spark.createDataFrame(rows, NOTE_LOG)).collect()
    got = {(r.user_id, r.note_id): (r.symbol, r.note_text, r.created_at, r.updated_at) for r in got}
    valid = [r for r in rows if r[0] not in (7, 8)]
    want = replay_notes(valid)
    assert got == want
    assert ("u", 2) in got and got[("u", 2)][1] == "three"


def test_patch_preferences_takes_last_non_null(spark):
    rows = [(1, ts(1), "u", True, None, None, None, None, 50.0, None, None, None),
            (2, ts(2), "u", False, None, None, None, None, None, 80.0, None, None),
            (3, ts(3), "u", None, None, None, None, None, -5.0, None, None, None)]
    out = ledger.patch_preferences(spark.createDataFrame(rows, PREF_LOG)).first()
    assert out.concentration_alerts_enabled is False
    assert out.concentration_threshold_pct == 50.0
    assert out.overbought_rsi_threshold == 80.0
    assert out.rsi_alerts_enabled is None
    assert out.updated_at == ts(2)


def test_effective_preferences_fill_defaults(spark):
    users = spark.createDataFrame([("u",), ("w",)], "user_id STRING")
    patched = ledger.patch_preferences(spark.createDataFrame(
        [(1, ts(1), "u", None, False, None, None, None, None, None, 20.0, None)], PREF_LOG))
    out = {r.user_id: r for r in ledger.effective_preferences(users, patched).collect()}
    assert out["w"].concentration_threshold_pct == 40.0 and out["w"].rsi_alerts_enabled is True
    assert out["u"].rsi_alerts_enabled is False and out["u"].oversold_rsi_threshold == 20.0


@pytest.mark.parametrize("title,urgency", [("urgent: stop", "High"), ("p1-fix", "High"),
                                           ("urgentish", None), ("now_x", None),
                                           ("  Soon we add", "Medium"), ("backlog", "Low"),
                                           ("", None), (None, None)])
def test_note_urgency(spark, title, urgency):
    df = spark.createDataFrame([("u", 1, title)], "user_id STRING, note_id BIGINT, "
                                                  "note_title STRING")
    assert ledger.note_urgency(df).first().urgency == urgency


def test_notes_digest_falls_back_to_any_type(spark):
    df = spark.createDataFrame(
        [("u", 1, "A", "risk", "r1", ts(1)), ("u", 2, "A", "note", "n1", ts(2)),
         ("u", 3, "A", "thesis", "t1", ts(0)), ("u", 4, "B", "exit", "e1", ts(1))],
        "user_id STRING, note_id BIGINT, symbol STRING, note_type STRING, note_text STRING, "
        "updated_at TIMESTAMP_NTZ")
    out = {r.symbol: r for r in ledger.notes_digest(df).collect()}
    assert out["A"].note_count == 3 and out["A"].latest_thesis == "t1"
    assert out["B"].latest_thesis == "e1" and out["B"].latest_exit == "e1"


def test_notes_of_many_users_leave_together():
    changes = pd.DataFrame([(f"u{i}", "upsert", True, 0, ts(i), i) for i in range(50)],
                           columns=["user_id", "op", "is_new", "note_id", "ts", "change"])
    assert [len(frame) for frame in ledger._live_notes(iter([changes]))] == [50]
    assert [len(frame) for frame in ledger._live_notes(iter([changes]), batch_rows=20)] == [20, 20, 10]
