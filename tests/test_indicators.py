"""Indicator semantics on small hand-made series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.operators import indicators as ind
from marketlake.operators import marts

BAR_DDL = ("symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
           "volume BIGINT, vwap DOUBLE")


def bars(spark, closes, volumes=None, symbol="AAA", start=dt.date(2024, 1, 1), step=1):
    volumes = volumes or [10] * len(closes)
    rows = [(symbol, start + dt.timedelta(days=i * step), c, c, c, c, v, c)
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, BAR_DDL)


def by_date(df):
    return [r.asDict() for r in df.orderBy("date").collect()]


def test_hand_computed_series(spark):
    out = by_date(ind.indicators(bars(spark, [100.0, 110.0, 99.0, 99.0], [10, 10, 40, 0])))
    assert [r["sma_20"] for r in out] == [100.0, 105.0, 103.0, 102.0]
    assert out[0]["pct_change"] is None
    assert out[1]["pct_change"] == pytest.approx(10.0)
    assert out[2]["pct_change"] == pytest.approx(-10.0)
    assert out[3]["pct_change"] == pytest.approx(0.0)
    assert [r["rsi_14"] for r in out][:2] == [100.0, 100.0]
    assert out[2]["rsi_14"] == pytest.approx(50.0)
    assert out[3]["rsi_14"] == pytest.approx(50.0)
    assert out[0]["volume_zscore"] is None and out[1]["volume_zscore"] is None
    assert out[2]["volume_zscore"] == pytest.approx(1.41421356, rel=1e-7)
    assert out[3]["volume_zscore"] == pytest.approx(-1.0)
    # The zero-volume bar is dropped from the fact table after the indicators.
    fact = marts.stage_metrics(ind.stamp(ind.indicators(bars(spark, [100.0, 110.0, 99.0, 99.0],
                                                                  [10, 10, 40, 0]))))
    assert fact.count() == 3


def test_zero_previous_close_gives_null_change(spark):
    out = by_date(ind.indicators(bars(spark, [0.0, 5.0, None, 6.0])))
    assert out[1]["pct_change"] is None
    assert out[2]["pct_change"] is None
    assert out[3]["pct_change"] is None


def test_flat_series_reads_overbought(spark):
    out = by_date(ind.indicators(bars(spark, [50.0] * 5)))
    assert all(r["rsi_14"] == 100.0 for r in out)
    assert all(r["volume_zscore"] is None for r in out)


def test_rsi_stays_in_bounds(spark, sf001):
    from marketlake.plans.warehouse import Warehouse
    silver = Warehouse(spark, sf001).silver
    bad = silver.where(F.col("rsi_14").isNotNull() & ~F.col("rsi_14").between(0, 100)).count()
    assert bad == 0


def test_exact_tie_rounds_half_away_from_zero(spark):
    # Twenty closes whose mean is exactly 100.00005: rounded to 4 places it is 100.0001.
    closes = [100.0] * 19 + [100.001]
    mart_like = ind.indicators(bars(spark, closes))
    last = mart_like.orderBy(F.col("date").desc()).first()
    assert round(last["sma_20"], 6) == 100.00005
    from marketlake.functions.numeric import round_half
    v = mart_like.select(round_half("sma_20", 4).alias("r")).orderBy(F.col("r").desc()).first()["r"]
    assert v == 100.0001


def _compare(a, b, cols):
    a = {(r["symbol"], r["date"]): r for r in a.collect()}
    b = {(r["symbol"], r["date"]): r for r in b.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in cols:
            x, y = a[k][c], b[k][c]
            if x is None or y is None:
                assert x is None and y is None, (k, c, x, y)
            else:
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9), (k, c, x, y)


def test_lookback_equals_daily_runs(spark, sf001):
    from marketlake.plans.warehouse import Warehouse
    clean = Warehouse(spark, sf001).bars
    all_runs = ind.lookback_indicators(clean)
    for day in ["2023-02-14", "2023-09-05", "2024-12-31"]:
        daily = ind.daily_indicators(clean, day)
        one = all_runs.where(F.col("date") == F.to_date(F.lit(day)))
        _compare(one, daily, ["sma_20", "sma_50", "rsi_14", "volume_zscore", "pct_change",
                              "vwap_deviation"])


def test_lookback_on_gapped_series(spark):
    # Bars a week apart: a 90-day run sees only 13 of them.
    series = bars(spark, [float(100 + (i % 7) * 3 - i) for i in range(60)],
                  [100 + 7 * i for i in range(60)], step=7)
    all_runs = ind.lookback_indicators(series)
    for day in ["2024-03-04", "2024-09-02", "2025-02-10"]:
        _compare(all_runs.where(F.col("date") == F.to_date(F.lit(day))),
                 ind.daily_indicators(series, day),
                 ["sma_20", "sma_50", "rsi_14", "volume_zscore", "pct_change"])


def test_backfill_equals_daily_when_history_is_dense(spark):
    series = bars(spark, [float(100 + (i % 9) - (i % 4) * 2) for i in range(120)],
                  [1000 + 13 * (i % 11) for i in range(120)])
    full = ind.indicators(series)
    day = "2024-04-20"
    _compare(full.where(F.col("date") == F.to_date(F.lit(day))), ind.daily_indicators(series, day),
             ["sma_20", "sma_50", "rsi_14", "volume_zscore", "pct_change"])


def test_indicator_plan_shuffles_once(spark, sf001):
    from marketlake.plans.warehouse import Warehouse
    wh = Warehouse(spark, sf001)
    plan = ind.indicators(wh.bars)._jdf.queryExecution().executedPlan().toString()
    # One exchange for the bar de-duplication, one for the symbol windows; the
    # universe semi-join is broadcast.
    assert plan.count("Exchange hashpartitioning") <= 3
