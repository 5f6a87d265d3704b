"""Hand-computed cases at the edges: market holidays, extreme amounts, rounding, odd messages."""

import datetime as dt
import time
from decimal import ROUND_HALF_UP, Decimal

import pytest

from marketlake.functions.numeric import exact_product, percent_of
from marketlake.plans import daily_jobs, quote_jobs


def test_a_market_holiday_writes_nothing_and_changes_nothing(spark, sf0001, tmp_path):
    assert daily_jobs.write_bronze(spark, sf0001, dates=["2024-12-25"]).count() == 0
    path = str(tmp_path / "bronze")
    before = daily_jobs.write_bronze(spark, sf0001, ["2024-12-24"], path).collect()
    assert before and daily_jobs.write_bronze(spark, sf0001, ["2024-12-25"], path).count() == 0
    assert daily_jobs.write_bronze(spark, sf0001, ["2024-12-24"], path).collect() == before
    assert daily_jobs.daily_metrics(spark, sf0001, target_date="2024-12-25").count() == 0
    steps = {r.step: r.status for r in daily_jobs.daily_market_run(spark, sf0001, today="2024-12-26").collect()}
    assert steps.pop("land") == "failed" and set(steps.values()) == {"skipped"}


def test_products_of_any_size_come_through(spark):
    df = spark.createDataFrame([(4e-7, 1e6, 0.4), (1e12, 250.0, 2.5e14), (3.0, 0.1, 0.3), (None, 1.0, None)],
                               "a double, b double, want double")
    for r in df.select(exact_product("a", "b").cast("double").alias("got"), "want").collect():
        assert r.got == r.want


def test_percentages_are_rounded_once(spark):
    pairs = [("-5655.4999", "9999.99"), ("-56.554999", "100"), ("1", "800"), ("-1", "800"), ("0.005", "100"),
             ("7", "0"), ("12345.67", "0.03")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in pairs], "a decimal(38,12), b decimal(38,12)")
    got = [r[0] for r in df.select(percent_of(df.a, df.b, 2)).collect()]
    want = [float((Decimal(a) * 100 / Decimal(b)).quantize(Decimal("0.01"), ROUND_HALF_UP)) if float(b) else 0.0
            for a, b in pairs]
    assert got == want


VOCAB = [("AAA",), ("BBB",)]


def test_quotes_are_fresh_in_any_time_zone(spark, sf0001, monkeypatch):
    want = quote_jobs.fresh_quotes(spark, sf0001).count()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert want and quote_jobs.fresh_quotes(spark, sf0001).count() == want
    finally:
        monkeypatch.undo()
        time.tzset()
