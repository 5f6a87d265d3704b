"""Jobs that look back over all history: each takes (spark, data_dir) and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import corrections, ledger, marts, performance, studies, text
from marketlake.operators import indicators as ind
from marketlake.operators import portfolio as pf
from marketlake.plans.accounts import Accounts
from marketlake.plans.text_jobs import Newsroom
from marketlake.plans.warehouse import TABLES, Warehouse
from marketlake.session import new_run_dir
from marketlake.sources.lake import VersionedTable
from marketlake.sources.market import one_listing


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closes moved 1, 5 and 20 bars after each signal, against all bars."""
    return studies.signal_backtest(marts.signal_flags(Warehouse(spark, data_dir).fact))


def news_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every story beside its symbol's change in the next session to close."""
    room = Newsroom(spark, data_dir)
    return studies.news_reactions(room.stories, room.accepted, Warehouse(spark, data_dir).single_mart)


def note_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every research note with its symbol's close before it was written and the latest one."""
    wh = Warehouse(spark, data_dir)
    return studies.note_outcomes(ledger.merge_notes(wh.landing.note_log), wh.fact)


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's portfolio on each session date, from the holdings as they stood that day."""
    wh = Warehouse(spark, data_dir)
    return pf.portfolio_history(ledger.holding_spans(wh.landing.holding_log), wh.fact)


def _stored_fact(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    """The warehouse with its fact table written once, for jobs that read it several times."""
    return Warehouse(spark, data_dir).store(new_run_dir(spark, job), {"fact": TABLES["fact"]})


def portfolio_performance(spark: SparkSession, data_dir: str, benchmark: str = "SPQV") -> DataFrame:
    """What every user has earned since they began, against a benchmark, with the deepest fall."""
    wh = _stored_fact(spark, data_dir, "performance")
    return performance.portfolio_performance(ledger.holding_spans(wh.landing.holding_log), wh.fact, benchmark)


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every user's present positions would have gained or lost on each past session."""
    accounts = Accounts(spark, data_dir)
    accounts.wh = _stored_fact(spark, data_dir, "risk")
    return performance.portfolio_risk(accounts.positions, accounts.wh.single_mart)


def revised_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies that past runs missed or misjudged because bars landed late or were corrected."""
    wh = Warehouse(spark, data_dir)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'revised_anomalies')}/seen_metrics")
    table.write(corrections.metrics_as_seen(wh.landing.daily_bars, wh.landing.tickers))
    runs = table.read()
    seen = marts.stage_metrics(ind.stamp(runs.where("seen is not null").select("symbol", "date", "seen.*")))
    return corrections.revised_anomalies(runs.select("symbol", "date"), wh.single_mart,
                                         marts.context_mart(seen, one_listing(wh.dim)))


def symbol_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who asked about, wrote about, watched or bought each symbol on each day."""
    room = Newsroom(spark, data_dir)
    messages = room.landing.chat_log.dropDuplicates(["message_id"])
    named = text.tag_symbols(messages, room.vocab).where("symbol is not null").select("message_id", "symbol")
    return studies.symbol_interest(messages.join(named, "message_id"), room.stories, room.accepted, room.landing.watch_log,
                                   room.landing.holding_log, Warehouse(spark, data_dir).single_mart)
