"""Repair of stored metrics after daily bars land late or are corrected.

A changed bar shapes the indicators of its own row and of the next 49 rows of its
symbol, as the longest frame covers 50 rows.  Only those rows are computed anew,
from the bars that lie in their frames.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import normalize_symbol
from marketlake.operators.indicators import SMA_LONG, indicators
from marketlake.operators.marts import FLAG_COLUMNS
from marketlake.schemas import BAR_VALUE_COLUMNS
from marketlake.sources.market import BAR_COLUMNS, normalize_bars, universe


def changed_bars(silver: DataFrame, landed: DataFrame, tickers: DataFrame, since: str) -> DataFrame:
    """Clean bars that rows landed at or after ``since`` added to or changed in ``silver``.

    Only keys with such rows are looked at; all landings of these keys are read,
    as the latest one counts.  Returns the bar and ``is_new``.
    """
    symbol, date = normalize_symbol("symbol"), F.coalesce(F.col("date"), F.to_date("timestamp"))
    late = (landed.where(F.col("landed_at") >= F.lit(since).cast("timestamp_ntz"))
            .select(symbol.alias("late_symbol"), date.alias("late_date")).distinct())
    rows = landed.join(late, (symbol == F.col("late_symbol")) & (date == F.col("late_date")), "left_semi")
    before = silver.select("symbol", "date", F.struct(*BAR_VALUE_COLUMNS).alias("before"))
    bars = (normalize_bars(rows, tickers).select("symbol", "date", *BAR_VALUE_COLUMNS)
            .join(before, ["symbol", "date"], "left"))
    same = F.col("before").isNotNull()
    for c in BAR_VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("before")[c])
    return bars.where(~same).select("symbol", "date", *BAR_VALUE_COLUMNS, F.col("before").isNull().alias("is_new"))


def repaired_metrics(silver: DataFrame, changed: DataFrame, rows: int = SMA_LONG) -> DataFrame:
    """Indicators of every row with a changed bar among its last ``rows``, and ``is_new``."""
    kept = (silver.join(changed.select("symbol").distinct(), "symbol", "left_semi")
            .join(changed, ["symbol", "date"], "left_anti")
            .select("symbol", "date", *BAR_VALUE_COLUMNS, F.lit(False).alias("is_new"), F.lit(False).alias("touched")))
    w = Window.partitionBy("symbol").orderBy("date")
    # A row is needed if it lies in the frame of an affected one; those frames stay whole.
    series = (kept.unionByName(changed.withColumn("touched", F.lit(True)))
              .withColumn("affected", F.max("touched").over(w.rowsBetween(1 - rows, 0)))
              .withColumn("needed", F.max("affected").over(w.rowsBetween(0, rows - 1)))
              .where("needed"))
    affected = series.where("affected").select("symbol", "date", "is_new")
    return indicators(series).join(affected, ["symbol", "date"])


def _bar_versions(landed: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per clean bar: its place in the symbol's series, and the winning landing of each day it landed on."""
    fields = ["landed_at", *BAR_COLUMNS[2:]]
    known = (landed.withColumns({"symbol": normalize_symbol("symbol"), "date": F.coalesce(F.col("date"), F.to_date("timestamp"))})
             .join(universe(tickers), "symbol", "left_semi"))
    days = known.groupBy("symbol", "date", F.to_date("landed_at").alias("day")).agg(F.max(F.struct(*fields)).alias("bar"))
    return (days.groupBy("symbol", "date").agg(F.array_sort(F.collect_list(F.struct("day", "bar"))).alias("versions"))
            .withColumn("place", F.row_number().over(Window.partitionBy("symbol").orderBy("date"))))


def metrics_as_seen(landed: DataFrame, tickers: DataFrame, rows: int = SMA_LONG) -> DataFrame:
    """Metrics that the run of a date could compute, wherever they may differ from today's.

    That run knows only what had landed by the end of its date.  Returns ``symbol, date``
    and ``seen``, the metrics, null if the date's own bar was still missing.  Dates whose
    last ``rows`` bars have not changed since are left out, as they look the same today.
    """
    bars = _bar_versions(landed, tickers)
    final = F.element_at("versions", -1)

    def equal(version: Column) -> Column:
        return reduce(and_, [version.bar[c].eqNullSafe(final.bar[c]) for c in BAR_COLUMNS[2:]])

    other = F.try_element_at(F.filter("versions", lambda v: ~equal(v)), F.lit(-1)).day
    settled = F.filter("versions", lambda v: F.col("other").isNull() | (v.day > F.col("other")))[0].day
    late = (bars.withColumn("other", other)
            .select("symbol", "date", "place", F.col("versions")[0].day.alias("first_day"), settled.alias("settled"))
            .where(F.col("settled") > F.col("date")))
    # The runs between a bar's date and the day it settled saw another bar, or none.
    calendar = bars.agg(F.array_sort(F.collect_set("date")).alias("sessions"))
    runs = (late.join(F.broadcast(calendar))
            .withColumn("run", F.explode(F.filter("sessions", lambda d: (d >= F.col("date")) & (d < F.col("settled")))))
            .groupBy("symbol", F.col("run").alias("date"))
            .agg(F.max("place").alias("last_late"), F.count_if(F.col("first_day") > F.col("run")).alias("missing"))
            .join(bars.select("symbol", "date", "place"), ["symbol", "date"])
            .where(F.col("place") - F.col("last_late") < rows + F.col("missing")))
    # As many more bars as were missing, so that the longest frame is full.
    first = F.greatest(F.lit(1), F.col("place") - rows - F.col("missing") + 1)
    frames = runs.select("symbol", F.col("date").alias("run"), F.explode(F.sequence(first, F.col("place").cast("long"))).alias("place"))
    known = F.try_element_at(F.filter("versions", lambda v: v.day <= F.col("run")), F.lit(-1)).bar
    series = (frames.join(bars, ["symbol", "place"]).withColumn("bar", known).where("bar is not null")
              .select(F.struct("symbol", "run").alias("symbol"), "date", *[F.col("bar")[c].alias(c) for c in BAR_VALUE_COLUMNS]))
    metrics = indicators(series).where(F.col("date") == F.col("symbol.run")).withColumn("symbol", F.col("symbol.symbol"))
    return runs.select("symbol", "date").join(
        metrics.select("symbol", "date", F.struct(*[c for c in metrics.columns if c not in ("symbol", "date")]).alias("seen")),
        ["symbol", "date"], "left")


def revised_anomalies(runs: DataFrame, final: DataFrame, seen: DataFrame) -> DataFrame:
    """Anomalies that a date's run missed, raised falsely or described otherwise than today's data.

    ``final`` and ``seen`` are context marts with one row per symbol and date; only the
    symbols and dates in ``runs`` are compared.
    """
    def view(mart: DataFrame, name: str) -> DataFrame:
        return mart.select("symbol", "date", F.struct("close", "pct_change", F.struct(*FLAG_COLUMNS).alias("flags"),
                                                      F.greatest(*FLAG_COLUMNS).alias("raised")).alias(name))

    sessions = final.select("date").distinct()
    both = (runs.join(sessions, "date", "left_semi").join(view(final, "final"), ["symbol", "date"], "left")
            .join(view(seen, "seen"), ["symbol", "date"], "left"))
    now, then = (F.coalesce(f"{name}.raised", F.lit(False)) for name in ("final", "seen"))
    status = (F.when(now & ~then, "missed").when(then & ~now, "false")
              .when(now & then & (F.col("final.flags") != F.col("seen.flags")), "changed"))
    return both.withColumn("status", status).where("status is not null").select(
        "date", "symbol", "status", F.col("seen.close").alias("seen_close"), F.col("final.close").alias("final_close"),
        F.col("seen.pct_change").alias("seen_pct_change"), F.col("final.pct_change").alias("final_pct_change"))
