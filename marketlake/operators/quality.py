"""Data-quality checks: the bronze gate and the warehouse tests.

Every check runs as one aggregation pass over its table (``count_if`` per
test) and returns one result row per test; the companion ``*_failures``
functions return the offending rows for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCEPTED_SECTORS = ["Technology", "Financials", "Energy", "Healthcare", "Consumer Discretionary"]


def weekdays(first: Column, last: Column) -> Column:
    """Array of Monday-to-Friday dates from ``first`` to ``last``."""
    days = F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
    return F.filter(days, lambda d: F.dayofweek(d).between(2, 6))


def audit_bronze(bars: DataFrame, expected_dates: DataFrame | None = None) -> DataFrame:
    """Per expected date: bar and symbol counts, NULL close and volume
    counts, and whether the date passes (bars present, no NULLs)."""
    per_date = bars.groupBy("date").agg(
        F.count("*").alias("row_count"), F.countDistinct("symbol").alias("symbol_count"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(F.col("volume").isNull()).alias("null_volume"))
    if expected_dates is None:
        bounds = bars.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        expected_dates = bounds.select(F.explode(weekdays(F.col("lo"), F.col("hi"))).alias("date"))
    j = expected_dates.join(per_date, "date", "left")
    counts = ["row_count", "symbol_count", "null_close", "null_volume"]
    j = j.select("date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    return j.withColumn("passed", (F.col("row_count") > 0) & (F.col("null_close") == 0)
                        & (F.col("null_volume") == 0))


def _numbered(universe: DataFrame) -> DataFrame:
    """``symbol, r``: symbols numbered from 1 in code-point order.

    Symbols are numbered within their first two characters and moved up by the
    number of symbols before those, so that only counts meet in one task.
    """
    named = universe.select("symbol").distinct().withColumn("head", F.substring("symbol", 1, 2))
    heads = named.groupBy("head").agg(F.count("*").alias("n"))
    before = heads.select("head", (F.sum("n").over(Window.orderBy("head")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("head").orderBy("symbol"))
    return named.withColumn("i", within).join(before, "head").select(
        "symbol", (F.col("i") + F.col("before")).alias("r"))


def universe_coverage(bars: DataFrame, universe: DataFrame, max_missing: int = 5,
                      sample: int = 10) -> DataFrame:
    """Per date with bars: expected symbols missing, a sorted sample, pass flag.

    No date-by-symbol grid is built.  Universe symbols are numbered in
    code-point order; per date the observed numbers are sorted and the gaps
    between neighbours are the missing ones.  Only the gaps holding the first
    ``sample`` missing numbers are expanded, so the work per date is the
    observed bars plus ``sample`` rows.
    """
    ranked = _numbered(universe)
    size = ranked.agg(F.count("*").alias("u"))
    observed = bars.select("date", "symbol").distinct().join(ranked, "symbol")
    dates = bars.select("date").distinct()
    sentinel = dates.crossJoin(F.broadcast(size)).select(
        "date", F.lit(None).cast("string").alias("symbol"), (F.col("u") + 1).alias("r"))
    points = observed.select("date", "symbol", "r").unionByName(sentinel)
    w = Window.partitionBy("date").orderBy("r")
    gaps = (points.withColumn("prev", F.lag("r", 1, 0).over(w))
            .withColumn("i", F.row_number().over(w))
            .withColumn("before", F.col("prev") - (F.col("i") - 1))
            .withColumn("gap", F.col("r") - F.col("prev") - 1))
    counts = gaps.groupBy("date").agg(F.sum("gap").alias("missing_count"))
    take = F.least(F.col("gap"), F.lit(sample) - F.col("before"))
    firsts = (gaps.where((F.col("gap") > 0) & (F.col("before") < sample))
              .select("date", F.explode(F.sequence(F.col("prev") + 1, F.col("prev") + take))
                      .alias("r"))
              .join(ranked, "r")
              .groupBy("date").agg(F.sort_array(F.collect_list("symbol")).alias("_s")))
    j = counts.join(firsts, "date", "left")
    cnt = F.col("missing_count").cast("long")
    return j.select("date", cnt.alias("missing_count"),
                    F.coalesce(F.slice(F.col("_s"), 1, sample),
                               F.array().cast("array<string>")).alias("missing_sample"),
                    (cnt <= max_missing).alias("passed"))


def _test(check: str, table: str, column: str, failures: Column) -> Column:
    return F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                    F.lit(column).alias("column"), failures.cast("long").alias("failures"))


def _not_null_tests(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    tests = [_test("not_null", table, c, F.count_if(F.col(c).isNull())) for c in cols]
    return df.agg(F.array(*tests).alias("t")).select(F.inline("t"))


def _unique_test(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    return dup.agg(F.array(_test("unique", table, ",".join(keys), F.count("*"))).alias("t")) \
        .select(F.inline("t"))


def mart_tests(silver: DataFrame, fact: DataFrame, dim: DataFrame, mart: DataFrame,
               sector: DataFrame) -> DataFrame:
    """All warehouse tests, one row each: check, table, column, failures, passed."""
    parts = [
        _not_null_tests(silver, "silver", ["symbol", "date", "close", "volume"]),
        _not_null_tests(fact, "fct_daily_stock_metrics",
                        ["symbol", "date", "close", "volume", "rsi_14"]),
        _not_null_tests(dim, "dim_tickers", ["symbol", "sector"]),
        _not_null_tests(sector, "agg_sector_daily", ["sector", "date"]),
        _not_null_tests(mart, "mart_query_context", ["symbol", "date"]),
        _unique_test(fact, "fct_daily_stock_metrics", ["symbol", "date"]),
        _unique_test(dim, "dim_tickers", ["symbol"]),
        fact.agg(F.array(
            _test("range", "fct_daily_stock_metrics", "volume",
                  F.count_if(F.col("volume").isNotNull() & (F.col("volume") < 1))),
            _test("range", "fct_daily_stock_metrics", "rsi_14",
                  F.count_if(F.col("rsi_14").isNotNull() & ~F.col("rsi_14").between(0, 100))))
            .alias("t")).select(F.inline("t")),
        dim.agg(F.array(_test("accepted_values", "dim_tickers", "sector",
                              F.count_if(F.col("sector").isNotNull()
                                         & ~F.col("sector").isin(*ACCEPTED_SECTORS))))
                .alias("t")).select(F.inline("t")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def _rows(df: DataFrame, check: str, table: str, column: str, cond: Column, value: Column,
          has_date: bool = True) -> DataFrame:
    return df.where(cond).select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column"),
        F.col("symbol").cast("string").alias("symbol"),
        (F.col("date") if has_date else F.lit(None).cast("date")).alias("date"),
        value.cast("string").alias("value"))


def mart_test_failures(silver: DataFrame, fact: DataFrame, dim: DataFrame, mart: DataFrame,
                       sector: DataFrame) -> DataFrame:
    """Every row failing a warehouse test, with the tested value as text."""
    parts = []
    for df, table, cols, has_date in [
        (silver, "silver", ["symbol", "date", "close", "volume"], True),
        (fact, "fct_daily_stock_metrics", ["symbol", "date", "close", "volume", "rsi_14"], True),
        (dim, "dim_tickers", ["symbol", "sector"], False),
        (mart, "mart_query_context", ["symbol", "date"], True),
    ]:
        for c in cols:
            parts.append(_rows(df, "not_null", table, c, F.col(c).isNull(), F.col(c), has_date))
    sec = sector.withColumn("symbol", F.lit(None).cast("string"))
    for c in ["sector", "date"]:
        parts.append(_rows(sec, "not_null", "agg_sector_daily", c, F.col(c).isNull(), F.col(c)))
    fact_dups = fact.join(fact.groupBy("symbol", "date").count().where(F.col("count") > 1)
                          .select("symbol", "date"), ["symbol", "date"], "left_semi")
    parts.append(_rows(fact_dups, "unique", "fct_daily_stock_metrics", "symbol,date", F.lit(True),
                       F.concat_ws(",", F.col("symbol"), F.col("date").cast("string"))))
    dim_dups = dim.join(dim.groupBy("symbol").count().where(F.col("count") > 1).select("symbol"),
                        "symbol", "left_semi")
    parts.append(_rows(dim_dups, "unique", "dim_tickers", "symbol", F.lit(True), F.col("symbol"),
                       has_date=False))
    parts.append(_rows(fact, "range", "fct_daily_stock_metrics", "volume",
                       F.col("volume").isNotNull() & (F.col("volume") < 1), F.col("volume")))
    parts.append(_rows(fact, "range", "fct_daily_stock_metrics", "rsi_14",
                       F.col("rsi_14").isNotNull() & ~F.col("rsi_14").between(0, 100),
                       F.col("rsi_14")))
    parts.append(_rows(dim, "accepted_values", "dim_tickers", "sector",
                       F.col("sector").isNotNull() & ~F.col("sector").isin(*ACCEPTED_SECTORS),
                       F.col("sector"), has_date=False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
