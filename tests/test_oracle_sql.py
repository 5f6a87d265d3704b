"""Each job with reference SQL matches it on the sf0.01 tables and on the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from marketlake.plans import market_jobs, user_jobs
from oracle import assert_same, duck

CASES = [
    (market_jobs, n) for n in [
        "read_tickers", "normalize_bars", "stage_metrics", "context_mart", "sector_daily",
        "anomalies", "latest_snapshot", "latest_daily", "recent_closes", "last_close_change",
        "warehouse_freshness", "market_summary", "market_leaders", "momentum_screen",
        "above_sma50", "highest_rsi", "volume_spikes", "period_gainers"]
] + [
    (user_jobs, n) for n in [
        "validate_changes", "merge_holdings", "merge_watchlist", "patch_preferences",
        "effective_preferences"]
]


@pytest.fixture(scope="module")
def cons(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, cons, data, module, name):
    folder, con = cons[data]
    df = getattr(module, name)(spark, folder)
    sql = getattr(module, f"{name.upper()}_SQL")
    cols = [c for c in df.columns if c != "ingested_at"]
    assert_same(df, con, sql, cols)
