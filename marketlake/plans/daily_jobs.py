"""The daily batch: bronze landing and gate, silver metrics, warehouse load,
marts, tests, anomaly export and digest.

Storage jobs write under a fresh run folder of the shared lake folder
(``marketlake.session.new_run_dir``) unless a location is passed, and
return what they wrote, read back.  Bronze, silver and the warehouse copy
are partitioned by date; writes replace only the dates they carry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import indicators as ind
from marketlake.operators import marts, quality
from marketlake.operators.corrections import changed_bars, repaired_metrics
from marketlake.plans.warehouse import TABLES, Warehouse
from marketlake.schemas import METRICS_COLUMNS
from marketlake.session import new_run_dir
from marketlake.sources.lake import PartitionedTable, VersionedTable
from marketlake.sources.market import normalize_bars, universe

TARGET_DATE = "2024-12-31"
REPLAY_FIRST = "2023-01-03"
REPLAY_LAST = "2024-12-31"


def _dates_filter(df: DataFrame, dates: list[str] | None) -> DataFrame:
    if dates is None:
        return df
    return df.where(F.col("date").isin(*[F.to_date(F.lit(d)) for d in dates]))


def land_bronze(bars: DataFrame, path: str, dates: list[str] | None = None) -> DataFrame:
    """Write clean bars as bronze (one partition per date, touched dates
    replaced) and report the rows and symbols written per date."""
    rows = _dates_filter(bars, dates).select("symbol", "timestamp", "open", "high", "low", "close",
                                             "volume", "vwap", "date")
    table = PartitionedTable(bars.sparkSession, path)
    table.replace(rows)
    bronze = table.read()
    # Nothing is there yet when none of the dates ever had a bar.
    written = rows.limit(0) if bronze is None else _dates_filter(bronze, dates)
    return written.groupBy("date").agg(F.count("*").alias("rows_written"),
                                       F.countDistinct("symbol").alias("symbols"))


def write_bronze(spark: SparkSession, data_dir: str, dates: list[str] | None = None,
                 path: str | None = None) -> DataFrame:
    """Land clean bars of the requested dates (default all) as bronze."""
    path = path or f"{new_run_dir(spark, 'bronze')}/bronze"
    return land_bronze(Warehouse(spark, data_dir).bars, path, dates)


def audit_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate every weekday between the first and last bar date."""
    return quality.audit_bronze(Warehouse(spark, data_dir).bars)


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir)
    return quality.universe_coverage(wh.bars, universe(wh.landing.tickers))


def _read_bronze(spark: SparkSession, path: str, target_date: str,
                 lookback_days: int = ind.LOOKBACK_DAYS) -> DataFrame:
    """Bronze rows of [T - lookback, T] only; the date filter prunes partitions."""
    bronze = PartitionedTable(spark, path).read()
    if bronze is None:
        raise RuntimeError(f"no bronze data under {path}")
    return ind.in_lookback(bronze, target_date, lookback_days)


def compute_daily(spark: SparkSession, bronze_path: str, silver_path: str, target_date: str,
                  run_time=None) -> DataFrame:
    """One daily run: indicators for T from the lookback, replacing date T in
    silver (created if absent); no rows for T writes nothing."""
    bars = _read_bronze(spark, bronze_path, target_date)
    metrics = ind.stamp(ind.daily_indicators(bars, target_date), run_time)
    PartitionedTable(spark, silver_path).replace(metrics.select(*METRICS_COLUMNS))
    silver = PartitionedTable(spark, silver_path).read()
    t = F.to_date(F.lit(target_date))
    if silver is None:
        return spark.createDataFrame([], metrics.schema).select(*METRICS_COLUMNS)
    return silver.where(F.col("date") == t).select(*METRICS_COLUMNS)


def daily_metrics(spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE) -> DataFrame:
    """Land the bars that the day's indicators look back on, then compute them."""
    root = new_run_dir(spark, "daily_metrics")
    land_bronze(ind.in_lookback(Warehouse(spark, data_dir).bars, target_date), f"{root}/bronze")
    return compute_daily(spark, f"{root}/bronze", f"{root}/silver", target_date)


def backfill_metrics(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Indicators of every clean bar over full history, written as silver."""
    path = path or f"{new_run_dir(spark, 'backfill')}/silver"
    silver = Warehouse(spark, data_dir).silver
    PartitionedTable(spark, path).replace(silver.select(*METRICS_COLUMNS))
    return PartitionedTable(spark, path).read().select(*METRICS_COLUMNS)


def repair_silver(spark: SparkSession, silver_path: str, landed: DataFrame, tickers: DataFrame,
                  since: str, run_time=None) -> DataFrame:
    """Bring stored silver up to date with bars that landed at or after ``since``.

    Affected rows are replaced or added; all others, also those of the same dates, stay
    as they are, with the time of their own run.  A run that finds nothing new writes
    nothing.  Returns the affected rows.
    """
    table, work = PartitionedTable(spark, silver_path), new_run_dir(spark, "repair")
    silver = table.read()
    changes = VersionedTable(spark, f"{work}/changed_bars")
    changes.write(changed_bars(silver, landed, tickers, since))
    repairs = VersionedTable(spark, f"{work}/repaired_metrics")
    repairs.write(ind.stamp(repaired_metrics(silver, changes.read()), run_time))
    repaired = repairs.read()
    if repaired.isEmpty():
        return repaired
    rows = repaired.select(*METRICS_COLUMNS)
    kept = (silver.join(repaired.select("date").distinct(), "date", "left_semi")
            .join(repaired, ["symbol", "date"], "left_anti").select(*METRICS_COLUMNS))
    # Written aside first: the dates to be replaced are being read here.
    dates = VersionedTable(spark, f"{work}/dates")
    dates.write(kept.unionByName(rows))
    table.replace(dates.read())
    return repaired


def repair_late_bars(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-02 00:00:00",
                     path: str | None = None) -> DataFrame:
    """Silver as of ``cutoff``, repaired with all that landed since: the rows that changed.

    With a ``path`` that holds silver already, only the repair runs.
    """
    path = path or f"{new_run_dir(spark, 'repair')}/silver"
    landing = Warehouse(spark, data_dir).landing
    table = PartitionedTable(spark, path)
    if not table.exists():
        known = landing.daily_bars.where(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"))
        table.replace(ind.stamp(ind.indicators(normalize_bars(known, landing.tickers))).select(*METRICS_COLUMNS))
    return repair_silver(spark, path, landing.daily_bars, landing.tickers, cutoff).select(
        "symbol", "date", "is_new", "close", "volume", *ind.INDICATOR_COLUMNS)


def replay_daily_runs(spark: SparkSession, data_dir: str, first: str = REPLAY_FIRST,
                      last: str = REPLAY_LAST, path: str | None = None) -> DataFrame:
    """Silver as the daily job leaves it after running every date in
    [first, last]: each row's indicators see only its own lookback window.

    All runs are evaluated in one pass and written with one dynamic
    overwrite, which replaces each date's partition once; rerunning the
    range, or any date, rewrites the same partitions (idempotent).
    """
    path = path or f"{new_run_dir(spark, 'replay')}/silver"
    lo, hi = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    bars = Warehouse(spark, data_dir).bars.where(
        F.col("date").between(F.date_sub(lo, ind.LOOKBACK_DAYS), hi))
    metrics = ind.stamp(ind.lookback_indicators(bars)).where(F.col("date").between(lo, hi))
    PartitionedTable(spark, path).replace(metrics.select(*METRICS_COLUMNS))
    return PartitionedTable(spark, path).read().where(
        F.col("date").between(lo, hi)).select(*METRICS_COLUMNS)


def load_into_warehouse(spark: SparkSession, silver: DataFrame, warehouse_path: str,
                        target_date: str) -> DataFrame:
    """Replace date T of the warehouse copy with silver's rows for T.

    Fails, changing nothing, when silver has no rows for T."""
    t = F.to_date(F.lit(target_date))
    rows = silver.where(F.col("date") == t).select(*METRICS_COLUMNS)
    n = rows.count()
    if n == 0:
        raise RuntimeError(f"silver has no rows for {target_date}; warehouse left unchanged")
    PartitionedTable(spark, warehouse_path).replace(rows)
    return spark.createDataFrame([(dt.date.fromisoformat(target_date), n)],
                                 "date DATE, rows_loaded BIGINT")


def load_date(spark: SparkSession, data_dir: str, target_date: str = TARGET_DATE) -> DataFrame:
    root = new_run_dir(spark, "load_date")
    silver = backfill_metrics(spark, data_dir, f"{root}/silver")
    return load_into_warehouse(spark, silver, f"{root}/warehouse", target_date)


MART_TABLES = ["stg_stock_metrics", "fct_daily_stock_metrics", "dim_tickers",
               "mart_query_context", "agg_sector_daily"]


def publish(spark: SparkSession, wh: Warehouse, root: str) -> DataFrame:
    """Rebuild the marts as tables under ``root`` and register them (and the
    staging view) for SQL by name; report each table's row count."""
    marts_only = {k: v for k, v in TABLES.items() if k != "silver"}
    wh.store(root, marts_only)
    for attribute, name in marts_only.items():
        getattr(wh, attribute).createOrReplaceTempView(name)
    spark.table("fct_daily_stock_metrics").createOrReplaceTempView("stg_stock_metrics")
    counts = None
    for name in MART_TABLES:
        c = spark.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(spark, Warehouse(spark, data_dir), new_run_dir(spark, "marts"))


def mart_tests(spark: SparkSession, data_dir: str, strict: bool = False,
               path: str | None = None) -> DataFrame:
    """All warehouse tests, one row each.

    With ``strict`` the results are written to ``path`` first, then a failed
    test ends the job with an error that names it, so a scheduler stops there.
    """
    wh = Warehouse(spark, data_dir).store(new_run_dir(spark, "tested_marts"))
    tests = quality.mart_tests(wh.silver, wh.fact, wh.dim, wh.mart, wh.sector)
    if not strict:
        return tests
    path = path or f"{new_run_dir(spark, 'mart_tests')}/results"
    tests.write.mode("overwrite").parquet(path)
    saved = spark.read.schema(tests.schema).parquet(path)
    failed = [f"{r['check']}:{r['table_name']}.{r['column']}" for r in saved.where("not passed").collect()]
    if failed:
        raise RuntimeError(f"warehouse tests failed: {', '.join(sorted(failed))} (results in {path})")
    return saved


def mart_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, data_dir).store(new_run_dir(spark, "tested_marts"))
    return quality.mart_test_failures(wh.silver, wh.fact, wh.dim, wh.mart, wh.sector)


def anomaly_documents(mart: DataFrame) -> DataFrame:
    """Per mart date: ``{date, anomalies: [...]}`` as JSON text (empty list
    on a date without anomalies), anomalies ordered by symbol."""
    rows = marts.anomalies_all_dates(mart)
    item = F.struct(*[F.col(c) for c in rows.columns if c != "date"])
    per = rows.groupBy("date").agg(F.array_sort(F.collect_list(item)).alias("anomalies"))
    dates = mart.select("date").distinct()
    j = dates.join(per, "date", "left").withColumn(
        "anomalies", F.coalesce("anomalies", F.array().cast(per.schema["anomalies"].dataType)))
    doc = F.to_json(F.struct(F.col("date").cast("string").alias("date"), "anomalies"))
    return j.select("date", doc.alias("value"), F.size("anomalies").alias("anomaly_count"),
                    F.transform("anomalies", lambda a: a["symbol"]).alias("symbols"))


def export_anomalies(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write one JSON document per date (a rerun overwrites that date's
    document) and return the dates that have anomalies."""
    path = path or f"{new_run_dir(spark, 'anomalies')}/documents"
    docs = anomaly_documents(Warehouse(spark, data_dir).mart)
    (docs.select("value", "date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date").text(path))
    return (docs.where(F.col("anomaly_count") > 0)
            .select("date", F.col("anomaly_count").cast("long").alias("anomaly_count"), "symbols"))


def signal_digest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write each date's digest with its message text, ready for delivery, and
    return the digests without the text."""
    path = path or f"{new_run_dir(spark, 'digest')}/messages"
    digest = al.signal_digest(marts.anomalies_all_dates(Warehouse(spark, data_dir).mart))
    digest.write.mode("overwrite").parquet(path)
    return spark.read.schema(digest.schema).parquet(path).select("date", "anomaly_count", "lines", "omitted")


def previous_weekday(day: dt.date) -> dt.date:
    d = day - dt.timedelta(days=1)
    while d.weekday() >= 5:
        d -= dt.timedelta(days=1)
    return d


def daily_market_run(spark: SparkSession, data_dir: str, today: str = "2025-01-01",
                     stop_on_failure: bool = False, root: str | None = None) -> DataFrame:
    """The whole daily flow for the previous weekday of ``today``.

    Steps: land bronze, gate it, compute the day's metrics into silver, load
    the warehouse copy, publish the marts from it, test them, export the
    day's anomalies and build the digest.  Each step works on what the one
    before it stored; pass the same ``root`` every day to let the warehouse
    copy grow by a date a day.  A failed gate or test stops the
    flow when ``stop_on_failure`` is set (later steps are reported as
    skipped); by default every step runs and failures are reported.
    Returns one row per step: step, status, rows, detail.
    """
    target = previous_weekday(dt.date.fromisoformat(today)).isoformat()
    root = root or new_run_dir(spark, "daily_run")
    wh = Warehouse(spark, data_dir)
    report: list[tuple[str, str, int, str]] = []
    t = F.to_date(F.lit(target))

    def step(name: str, status: str, rows: int, detail: str) -> bool:
        report.append((name, status, rows, detail))
        return status == "ok" or not stop_on_failure

    landed = land_bronze(wh.bars, f"{root}/bronze", [target]).collect()
    n = landed[0]["rows_written"] if landed else 0
    go = step("land", "ok" if n else "failed", n, f"bronze bars for {target}")
    if not n:
        go = False  # a market holiday: there is no day to compute
    if go:
        bronze_day = PartitionedTable(spark, f"{root}/bronze").read().where(F.col("date") == t)
        gate = quality.audit_bronze(bronze_day, spark.createDataFrame(
            [(dt.date.fromisoformat(target),)], "date DATE")).collect()[0]
        cov = quality.universe_coverage(bronze_day, universe(wh.landing.tickers)).collect()
        ok = gate["passed"] and all(r["passed"] for r in cov)
        go = step("validate", "ok" if ok else "failed", gate["row_count"],
                  f"null close {gate['null_close']}, null volume {gate['null_volume']}, "
                  f"missing symbols {cov[0]['missing_count'] if cov else 'all'}")
    if go:
        land_bronze(ind.in_lookback(wh.bars, target), f"{root}/bronze")
        day = compute_daily(spark, f"{root}/bronze", f"{root}/silver", target)
        go = step("compute", "ok", day.count(), f"silver rows for {target}")
    if go:
        loaded = load_into_warehouse(spark, PartitionedTable(spark, f"{root}/silver").read(),
                                     f"{root}/warehouse", target).collect()[0]
        go = step("load", "ok", loaded["rows_loaded"], "warehouse rows replaced")
    if go:
        loaded_table = PartitionedTable(spark, f"{root}/warehouse").read()
        wh = Warehouse(spark, data_dir, silver=loaded_table.select(*METRICS_COLUMNS))
        counts = publish(spark, wh, f"{root}/marts").collect()
        go = step("publish", "ok", len(counts), "marts rebuilt")
    if go:
        tests = quality.mart_tests(wh.silver, wh.fact, wh.dim, wh.mart, wh.sector).collect()
        failed = [f"{r['check']}:{r['table_name']}.{r['column']}" for r in tests if not r["passed"]]
        go = step("test", "failed" if failed else "ok", len(tests),
                  ", ".join(failed) or "all tests passed")
    if go:
        docs = anomaly_documents(wh.mart).where(F.col("date") == t)
        docs.select("value", "date").write.mode("overwrite").partitionBy("date") \
            .text(f"{root}/anomalies")
        digest = al.signal_digest(marts.anomalies_all_dates(wh.mart).where(F.col("date") == t))
        msgs = digest.select("date", "anomaly_count", "message")
        msgs.write.mode("overwrite").parquet(f"{root}/digest")
        step("detect", "ok", docs.count(), f"anomaly document and digest for {target}")
    done = {r[0] for r in report}
    for name in ["land", "validate", "compute", "load", "publish", "test", "detect"]:
        if name not in done:
            report.append((name, "skipped", 0, "an earlier step failed" if n else f"no bars for {target}"))
    return spark.createDataFrame(report, "step STRING, status STRING, rows BIGINT, detail STRING")
