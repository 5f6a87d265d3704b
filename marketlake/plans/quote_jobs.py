"""Jobs over benchmark quotes: each takes (spark, data_dir) and returns the
result DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import live, market
from marketlake.operators import quotes as qt
from marketlake.plans.accounts import Accounts
from marketlake.plans.live_jobs import live_table_batch
from marketlake.plans.warehouse import Warehouse
from marketlake.session import new_run_dir
from marketlake.sources.lake import VersionedTable
from marketlake.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_feed")


def normalize_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.normalize_quotes(_feed(spark, data_dir)).select(*qt.QUOTE_COLUMNS)


def store_quotes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The stored snapshot after replaying every batch; written as a new
    version only when the replay yields rows."""
    snap = qt.snapshot_as_of(qt.normalize_quotes(_feed(spark, data_dir)))
    table = VersionedTable(spark, path or f"{new_run_dir(spark, 'quotes')}/quote_snapshot")
    snap = snap.cache()
    if not snap.isEmpty():
        table.write(snap)
    snap.unpersist()
    return table.read() if table.latest_path() else snap


def _as_of_value(feed: DataFrame) -> Column:
    """The default clock: the feed's greatest fetch time (one scalar).

    It travels as text, so the time zone of the machine that plans the job
    doesn't shift it.
    """
    latest = feed.agg(F.max("fetched_at").cast("string")).first()[0]
    return F.lit(latest).cast(feed.schema["fetched_at"].dataType)


def fresh_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return qt.fresh_quotes(qt.normalize_quotes(feed), _as_of_value(feed))


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    as_of = _as_of_value(feed)
    quotes = qt.normalize_quotes(feed)
    fresh, batch = qt.fresh_quotes(quotes, as_of), qt.latest_batch_quotes(feed, quotes, as_of)
    mart = Warehouse(spark, data_dir).mart
    changes, proxies = market.last_close_change(mart), market.proxy_benchmarks(market.latest_snapshot(mart))
    # The few quotes usually answer; only without them is the warehouse read.
    quoted = qt.resolve_benchmarks(fresh, batch, changes.limit(0), proxies.limit(0))
    return quoted if not quoted.isEmpty() else qt.resolve_benchmarks(fresh, batch, changes, proxies)


def resolve_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolved(spark, data_dir)


def portfolio_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    wdc = Accounts(spark, data_dir).weighted_change
    return qt.portfolio_vs_benchmark(wdc, _resolved(spark, data_dir))


def ticker_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header strip: the benchmarks' last-close changes when there are any,
    else the resolved benchmarks followed by the two biggest live movers."""
    mart = Warehouse(spark, data_dir).mart
    changes = (market.last_close_change(mart).where(F.col("symbol").isin(*qt.BENCHMARK_ORDER))
               .select(F.lit("last_close").alias("kind"), "symbol", "close",
                       F.col("change_pct").alias("pct_change")))
    bench = _resolved(spark, data_dir).select(F.lit("benchmark").alias("kind"), "symbol", "close",
                                              "pct_change")
    movers = (live.live_movers(live.latest_bar(live_table_batch(spark, data_dir)),
                               market.latest_snapshot(mart))
              .where(F.col("rank") <= 2)
              .select(F.lit("mover").alias("kind"), "symbol", F.col("live_close").alias("close"),
                      F.col("change_pct").alias("pct_change")))
    has_changes = changes.agg((F.count("*") > 0).alias("_has"))
    fallback = bench.unionByName(movers)
    both = (changes.withColumn("_use", F.lit(True))
            .unionByName(fallback.withColumn("_use", F.lit(False))))
    order = F.when(F.col("kind") == "mover", 2).otherwise(1)
    return (both.join(F.broadcast(has_changes), F.col("_use") == F.col("_has"))
            .select(qt.position(F.col("symbol")).alias("position"), "kind", "symbol", "close",
                    "pct_change", order.alias("_o"))
            .orderBy("_o", "position", "symbol").drop("_o"))
