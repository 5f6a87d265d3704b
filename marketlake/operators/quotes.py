"""Benchmark quotes: payload normalization, the stored snapshot and the
choice of benchmark source.

A fetch batch is all-or-nothing: one error row or one unreadable value
voids the whole batch.  The stored snapshot is replaced by each batch that
yields rows, in fetch order, so the snapshot at any time is simply the last
non-empty batch fetched by then; it is found with one aggregate instead of
replaying batches one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.text import non_blank, strip_ws

BENCHMARK_ORDER = ["SPQV", "QQVX", "DIQV", "IWQV"]
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
QUOTE_COLUMNS = ["batch_id", "symbol", "close", "pct_change", "date_text", "source", "fetched_at"]


def _not_plain(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(PLAIN_NUMBER)


def _first_word(c: str) -> Column:
    return F.split(non_blank(c), " ", 2)[0]


def normalize_quotes(feed: DataFrame) -> DataFrame:
    """Quotes of the valid fetch batches, one per row with a close."""
    close = non_blank("close")
    change = F.coalesce(non_blank("percent_change"), non_blank("change_percent"))
    bad = (non_blank("code").isNotNull()
           | F.coalesce(F.lower(strip_ws("status")) == "error", F.lit(False))
           | _not_plain(close) | _not_plain(change))
    rows = feed.select("*", close.alias("_close"), change.alias("_chg"), bad.alias("_bad"))
    void = rows.groupBy("batch_id").agg(F.bool_or("_bad").alias("_void"))
    return (rows.join(void, "batch_id")
            .where(~F.col("_void") & F.col("_close").isNotNull())
            .select("batch_id", F.col("requested_symbol").alias("symbol"),
                    F.col("_close").cast("double").alias("close"),
                    F.coalesce(F.col("_chg").cast("double"), F.lit(0.0)).alias("pct_change"),
                    F.coalesce(_first_word("datetime"), _first_word("timestamp")).alias("date_text"),
                    F.col("provider").alias("source"), "fetched_at"))


def snapshot_as_of(quotes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The stored snapshot after applying every batch fetched by ``as_of``:
    the rows of the last non-empty batch in (fetched_at, batch_id) order."""
    q = quotes if as_of is None else quotes.where(F.col("fetched_at") <= as_of)
    last = q.agg(F.max(F.struct("fetched_at", "batch_id")).alias("_k")).select(
        F.col("_k.batch_id").alias("_bid"))
    return (q.join(F.broadcast(last), F.col("batch_id") == F.col("_bid"))
            .select("symbol", "close", "pct_change", "date_text", "source", "fetched_at"))


def position(symbol: Column) -> Column:
    p = F.array_position(F.array(*[F.lit(s) for s in BENCHMARK_ORDER]), symbol).cast("int")
    return F.when(p > 0, p).otherwise(F.lit(99))


def fresh_quotes(quotes: DataFrame, as_of: Column, max_age_minutes: int = 15) -> DataFrame:
    snap = snapshot_as_of(quotes, as_of)
    fresh = snap.where(F.col("fetched_at") >= as_of - F.expr(f"INTERVAL {max_age_minutes} MINUTES"))
    return fresh.select(position(F.col("symbol")).alias("position"), "symbol", "close",
                        F.coalesce("pct_change", F.lit(0.0)).alias("pct_change"), "date_text",
                        "source", "fetched_at")


def latest_batch_quotes(feed: DataFrame, quotes: DataFrame, as_of: Column) -> DataFrame:
    """Normalized rows of the latest batch fetched by ``as_of`` (none when
    that batch is void)."""
    last = (feed.where(F.col("fetched_at") <= as_of)
            .agg(F.max(F.struct("fetched_at", "batch_id")).alias("_k"))
            .select(F.col("_k.batch_id").alias("_bid")))
    return quotes.join(F.broadcast(last), F.col("batch_id") == F.col("_bid")).drop("_bid")


def resolve_benchmarks(fresh: DataFrame, batch: DataFrame, last_change: DataFrame,
                       proxies: DataFrame, benchmarks: list[str] | None = None) -> DataFrame:
    """Rows of the first non-empty source; sources never mix."""
    benchmarks = benchmarks or BENCHMARK_ORDER
    cands = (fresh.select(F.lit(1).alias("source_rank"), "symbol", "close", "pct_change")
             .unionByName(batch.select(F.lit(2).alias("source_rank"), "symbol", "close",
                                       "pct_change"))
             .unionByName(last_change.where(F.col("symbol").isin(*benchmarks))
                          .select(F.lit(3).alias("source_rank"), "symbol", "close",
                                  F.col("change_pct").alias("pct_change")))
             .unionByName(proxies.select(F.lit(4).alias("source_rank"), "symbol", "close",
                                         "pct_change")))
    best = cands.agg(F.min("source_rank").alias("_best"))
    return (cands.join(F.broadcast(best), F.col("source_rank") == F.col("_best"))
            .drop("_best"))


def portfolio_vs_benchmark(wdc: DataFrame, resolved: DataFrame,
                           benchmarks: list[str] | None = None) -> DataFrame:
    """Each user's weighted daily change minus each benchmark's change
    (a benchmark the sources lack counts as 0)."""
    benchmarks = benchmarks or BENCHMARK_ORDER
    per_user = wdc.select("user_id", "weighted_daily_change",
                          F.explode(F.array(*[F.lit(b) for b in benchmarks])).alias("benchmark"))
    changes = (resolved.select(F.col("symbol").alias("benchmark"),
                               F.col("pct_change").alias("_chg"))
               .where(F.col("benchmark").isin(*benchmarks))
               .groupBy("benchmark").agg(F.max("_chg").alias("_chg")))
    j = per_user.join(F.broadcast(changes), "benchmark", "left")
    chg = F.coalesce(F.col("_chg"), F.lit(0.0))
    return j.select("user_id", "benchmark", chg.alias("benchmark_change"),
                    F.round(F.col("weighted_daily_change") - chg, 2).cast("double")
                    .alias("relative_pct"))
