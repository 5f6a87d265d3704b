"""The daily batch's saved results: digest messages and strict warehouse tests."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.plans import daily_jobs
from marketlake.plans.accounts import Accounts


def test_digest_messages_are_saved(spark, sf0001, tmp_path):
    path = str(tmp_path / "messages")
    shown = {r.date: r for r in daily_jobs.signal_digest(spark, sf0001, path).collect()}
    saved = {r.date: r for r in spark.read.parquet(path).collect()}
    assert shown and shown.keys() == saved.keys()
    for date, row in saved.items():
        listed = row.message.split("\n")
        assert len(listed) == len(row.lines) == min(row.anomaly_count, 10)
        assert all(full.startswith(short) for full, short in zip(listed, row.lines, strict=True))
        assert shown[date].omitted == row.anomaly_count - len(row.lines)


def test_strict_warehouse_tests_save_results_then_raise(spark, sf0001, tmp_path):
    path = str(tmp_path / "results")
    failed = daily_jobs.mart_tests(spark, sf0001).where("not passed").count()
    if failed:
        with pytest.raises(RuntimeError, match="warehouse tests failed"):
            daily_jobs.mart_tests(spark, sf0001, strict=True, path=path)
    else:
        daily_jobs.mart_tests(spark, sf0001, strict=True, path=path)
    assert spark.read.parquet(path).where("not passed").count() == failed


def test_the_daily_run_builds_marts_from_the_loaded_day(spark, sf0001, tmp_path):
    root = str(tmp_path / "run")
    steps = {r.step: r for r in daily_jobs.daily_market_run(spark, sf0001, today="2025-01-01", root=root).collect()}
    loaded = spark.read.parquet(f"{root}/warehouse")
    assert steps["load"].rows == loaded.count() > 0
    fact = spark.table("fct_daily_stock_metrics")
    assert fact.count() == loaded.count()
    assert {r[0] for r in fact.select("date").distinct().collect()} == {dt.date(2024, 12, 31)}


def test_a_job_scans_each_landed_log_once(spark, sf0001):
    """Stored ledgers and prices keep the landed tables out of the later plan."""
    accounts = Accounts(spark, sf0001)
    files = accounts.summary.inputFiles() + accounts.fresh_alerts.inputFiles()
    assert files and not [f for f in files if "holding_log" in f or "watch_log" in f or "daily_bars" in f]
