"""Tables and views that follow the intraday stream, against a replay of the whole feed.

Messages arrive in many small files, the stream is restarted in between, and a batch
is repeated as after a failure.  All messages are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pandas as pd
import pytest
from marketlake.plans import live_jobs

SESSION = "2024-12-31"


def messages(count=240):
    rng = random.Random(8)
    start, rows = dt.datetime(2024, 12, 27, 14, 30), []
    for offset in range(count):
        day = 4 if offset > count * 0.6 else rng.choice([0, 3]) if offset > count * 0.3 else 0
        late = -3 if rng.random() < 0.1 else 0
        when = start + dt.timedelta(days=max(0, day + late), minutes=rng.randrange(0, 300, 7))
        price = None if rng.random() < 0.05 else rng.choice([0, *range(90, 112)])
        rows.append((offset, dt.datetime(2025, 1, 1), {
            "symbol": rng.choice("ABC"), "timestamp": when.isoformat() + "Z", "open": rng.choice([0, 100, None, 101]), "high": 120,
            "low": 1, "close": price, "volume": offset, "vwap": None, "trade_count": 1}))
    rows.append((count, dt.datetime(2025, 1, 1), {"symbol": "A", "timestamp": "2025-01-01T15:00:00Z", "close": 5}))
    return rows


def land(folder, rows, name):
    frame = pd.DataFrame([(o, r, json.dumps(p)) for o, r, p in rows], columns=["topic_offset", "received_at", "payload"])
    frame["received_at"] = frame["received_at"].astype("datetime64[us]")
    frame.to_parquet(os.path.join(folder, f"{name:03}.parquet"))


def last_bars(rows, keep):
    found = {}
    for offset, _, p in rows:
        when = dt.datetime.fromisoformat(p["timestamp"][:-1])
        if keep(when.date().isoformat()):
            found[p["symbol"], when] = (p.get("open"), p.get("close"), offset)
    return found


@pytest.fixture
def feed(tmp_path):
    """The folder, and a function that runs a stream over it in three goes."""
    folder, rows = tmp_path / "feed", messages()
    folder.mkdir()
    files = [rows[i:i + 20] for i in range(0, len(rows), 20)]

    def run(start):
        for part in (range(4), range(4, 9), range(9, len(files))):
            for i in part:
                if not os.path.exists(folder / f"{i:03}.parquet"):
                    land(folder, files[i], i)
            result = start(str(folder))
        return result

    return rows, run


def test_a_waiting_feed_is_merged_in_batches_of_many_files(spark, tmp_path):
    rows = messages()
    os.makedirs(tmp_path / "bar_feed.parquet")
    for i in range(0, len(rows), 20):
        land(tmp_path / "bar_feed.parquet", rows[i:i + 20], i)
    jobs = {"history": (live_jobs.intraday_history, lambda d: d < SESSION), "live": (live_jobs.intraday_upsert, lambda d: d == SESSION)}
    for name, (job, keep) in jobs.items():
        found = job(spark, str(tmp_path), SESSION, str(tmp_path / name)).collect()
        assert {(r.symbol, r.timestamp): (r.open, r.close, r.volume) for r in found} == last_bars(rows, keep)
        assert len(os.listdir(tmp_path / name / "rejects")) == 1
