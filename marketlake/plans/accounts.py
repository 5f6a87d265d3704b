"""User-side plan: ledgers, valuations and alerts over one landing folder.

``Accounts`` builds the user tables from their change logs and values them
against the warehouse's latest snapshot.  Each job builds only the tables its
result needs.  Those that many others start from (ledgers, preferences, prices,
trends and positions) are written once on first use and read back, so a job
scans every landed table about once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import ledger, market
from marketlake.operators import portfolio as pf
from marketlake.plans.warehouse import Warehouse
from marketlake.session import new_run_dir
from marketlake.sources.lake import VersionedTable


class Accounts:
    def __init__(self, spark: SparkSession, data_dir: str, run_time=None):
        self.spark = spark
        self.wh = Warehouse(spark, data_dir, run_time)
        self.landing = self.wh.landing
        self.run_time = run_time

    @cached_property
    def root(self) -> str:
        return new_run_dir(self.spark, "accounts")

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(self.spark, f"{self.root}/{name}")
        table.write(df)
        return table.read()

    # ledgers
    @cached_property
    def holdings(self) -> DataFrame:
        return self._stored("holdings", ledger.merge_holdings(self.landing.holding_log))

    @cached_property
    def watchlist(self) -> DataFrame:
        return self._stored("watchlist", ledger.merge_watchlist(self.landing.watch_log))

    @cached_property
    def notes(self) -> DataFrame:
        return ledger.merge_notes(self.landing.note_log)

    @cached_property
    def patched(self) -> DataFrame:
        return ledger.patch_preferences(self.landing.pref_log)

    @cached_property
    def users(self) -> DataFrame:
        lg = self.landing
        return ledger.known_users(lg.pref_log, lg.holding_log, lg.watch_log, lg.note_log,
                                  lg.chat_links)

    @cached_property
    def prefs(self) -> DataFrame:
        return self._stored("preferences", ledger.effective_preferences(self.users, self.patched))

    @cached_property
    def rejects(self) -> DataFrame:
        lg = self.landing
        return ledger.validate_changes(lg.holding_log, lg.watch_log, lg.note_log, lg.pref_log)

    # prices
    @cached_property
    def prices(self) -> DataFrame:
        """Latest snapshot, one listing per symbol."""
        return self._stored("prices", market.snapshot_one_listing(market.latest_snapshot(self.wh.mart)))

    @cached_property
    def trends(self) -> DataFrame:
        """Recent-close trends, one row per symbol."""
        return self._stored("trends", market.recent_closes(self.wh.mart))

    # valuations
    @cached_property
    def holders(self) -> DataFrame:
        return pf.holders(self.holdings)

    @cached_property
    def positions(self) -> DataFrame:
        return self._stored("positions", pf.positions(self.holdings, self.prices))

    @cached_property
    def totals(self) -> DataFrame:
        return pf.portfolio_totals(self.holders, self.positions)

    @cached_property
    def exposure(self) -> DataFrame:
        return pf.sector_exposure(self.positions)

    @cached_property
    def extremes(self) -> DataFrame:
        return pf.portfolio_extremes(self.positions)

    @cached_property
    def concentration(self) -> DataFrame:
        return pf.concentration(self.positions, self.exposure)

    @cached_property
    def weighted_change(self) -> DataFrame:
        return pf.weighted_daily_change(self.holders, self.positions)

    @cached_property
    def unpriced(self) -> DataFrame:
        return pf.unpriced_symbols(self.holdings, self.watchlist, self.prices)

    @cached_property
    def watch_snapshot(self) -> DataFrame:
        return pf.watchlist_snapshot(self.watchlist, self.prices, self.trends)

    @cached_property
    def watch_summary(self) -> DataFrame:
        return pf.watchlist_summary(self.watchlist.select("user_id").distinct(),
                                    self.watch_snapshot)

    @cached_property
    def summary(self) -> DataFrame:
        return pf.portfolio_summary(self.holders, self.totals, self.weighted_change,
                                    self.concentration, self.extremes, self.unpriced)

    # alerts
    @cached_property
    def concentration_alerts(self) -> DataFrame:
        return al.concentration_alerts(self.concentration, self.prefs)

    @cached_property
    def rsi_alerts(self) -> DataFrame:
        return al.rsi_alerts(self.positions, self.watch_snapshot, self.prefs)

    @cached_property
    def move_alerts(self) -> DataFrame:
        return al.move_alerts(self.positions, self.watch_snapshot, self.prefs)

    @cached_property
    def missing_price_alerts(self) -> DataFrame:
        return al.missing_price_alerts(self.unpriced)

    @cached_property
    def alert_users(self) -> DataFrame:
        """Users refreshed by an alert run: everyone with holdings or a watchlist."""
        return (self.holdings.select("user_id").unionByName(self.watchlist.select("user_id"))
                .distinct())

    @cached_property
    def move_watchers(self) -> DataFrame:
        """Who wants to hear of which symbol's moves, and from what size on."""
        keys = (self.holdings.select("user_id", F.lit(al.PORTFOLIO).alias("source_scope"), "symbol")
                .unionByName(self.watchlist.select("user_id", F.lit(al.WATCHLIST).alias("source_scope"), "symbol")))
        wanted = self.prefs.where("daily_move_alerts_enabled").select(
            "user_id", F.col("daily_move_threshold_pct").alias("threshold"))
        return self._stored("move_watchers", keys.join(wanted, "user_id"))

    def run_time_col(self):
        if self.run_time is None:
            return F.localtimestamp()
        return F.lit(self.run_time).cast("timestamp_ntz")

    @cached_property
    def fresh_alerts(self) -> DataFrame:
        """All rules' alerts of the refreshed users, stamped as new."""
        raised = (self.concentration_alerts.unionByName(self.rsi_alerts)
                  .unionByName(self.move_alerts).unionByName(self.missing_price_alerts))
        raised = raised.join(self.alert_users, "user_id", "left_semi")
        return al.stamp_new(raised, self.run_time_col())
