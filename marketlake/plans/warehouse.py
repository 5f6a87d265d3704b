"""The daily-bar warehouse as one lazily built plan over a landing folder.

``Warehouse`` wires the sources and operators together: landed bars become
clean bars, silver metrics (one pass over full history), the fact table,
the dimension and the marts.  Nothing is computed until a result is used,
so each job pays only for the part of the plan it reads and Catalyst prunes
the rest.  Jobs that need several tables call ``store`` first, which writes
each table once and builds the next ones on what was written.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import indicators as ind
from marketlake.operators import marts
from marketlake.sources.lake import VersionedTable
from marketlake.sources.market import normalize_bars, one_listing, read_tickers
from marketlake.sources.tables import Landing


#: Names under which ``Warehouse.store`` writes its tables, in building order.
TABLES = {"silver": "silver_metrics", "fact": "fct_daily_stock_metrics", "dim": "dim_tickers",
          "mart": "mart_query_context", "sector": "agg_sector_daily"}


class Warehouse:
    """``silver``, if given, is a stored metrics table to build the marts on."""

    def __init__(self, spark: SparkSession, data_dir: str, run_time=None, silver: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.landing = Landing(spark, data_dir)
        self.run_time = run_time
        if silver is not None:
            self.silver = silver

    def store(self, root: str, tables: dict[str, str] = TABLES) -> Warehouse:
        """Write the tables under ``root``; from then on they are read from there."""
        for attribute, name in tables.items():
            table = VersionedTable(self.spark, f"{root}/{name}")
            table.write(getattr(self, attribute))
            setattr(self, attribute, table.read())
        return self

    @cached_property
    def dim(self) -> DataFrame:
        return read_tickers(self.landing.tickers)

    @cached_property
    def bars(self) -> DataFrame:
        return normalize_bars(self.landing.daily_bars, self.landing.tickers)

    @cached_property
    def silver(self) -> DataFrame:
        return ind.stamp(ind.indicators(self.bars), self.run_time)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.stage_metrics(self.silver)

    @cached_property
    def mart(self) -> DataFrame:
        return marts.context_mart(self.fact, self.dim)

    @cached_property
    def single_mart(self) -> DataFrame:
        """The context mart with one row per symbol and date, also for symbols listed twice."""
        return marts.context_mart(self.fact, one_listing(self.dim))

    @cached_property
    def sector(self) -> DataFrame:
        return marts.sector_daily(self.fact, self.dim)

    @cached_property
    def latest_date(self) -> DataFrame:
        """One row, column ``latest_date``: the mart's global maximum date."""
        return self.mart.agg(F.max("date").alias("latest_date"))
