"""The day's messages: who is due one, what it says, and the record that it was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import alerts as al
from marketlake.operators import marts
from marketlake.plans.accounts import Accounts
from marketlake.plans.dashboard_jobs import NOTHING_PRICED, briefs
from marketlake.plans.user_jobs import DEFAULT_NOW
from marketlake.session import new_run_dir
from marketlake.sources.lake import VersionedTable


def deliver_messages(spark: SparkSession, data_dir: str, now: str = DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Write a brief for every due user and the signal digest to the outbox, then record it.

    ``root`` holds the outbox, the alert store and the delivery state, which starts as the
    landed one.  The outbox is written first and by key, and the state last: a run that
    failed in between repeats the same messages in place, and after a finished one nobody is
    due again that day.  Returns this run's messages.
    """
    root = root or new_run_dir(spark, "messages")
    acc = Accounts(spark, data_dir)
    outbox, store, state = (VersionedTable(spark, f"{root}/{name}") for name in ("outbox", "alerts", "delivery_state"))
    sent = state.read()
    sent = acc.landing.delivery_state if sent is None else sent

    def saved(name: str, df: DataFrame) -> DataFrame:
        table = VersionedTable(spark, f"{root}/{name}")
        table.write(df)
        return table.read()

    due = saved("due", al.due_deliveries(acc.landing.chat_links, acc.prefs, sent, now))
    acc.fresh_alerts = saved("fresh_alerts", acc.fresh_alerts)
    mart = acc.wh.mart
    messages = saved("new_messages", al.brief_messages(due, briefs(acc), acc.fresh_alerts, NOTHING_PRICED).unionByName(
        al.digest_message(acc.wh.latest_date, marts.anomalies_all_dates(mart))))

    earlier = outbox.read()
    outbox.write(messages if earlier is None else al.add_messages(earlier, messages))
    at = F.lit(now).cast("timestamp_ntz")
    stamped = al.stamp_sent(acc.fresh_alerts, due.select("user_id"), at)
    if due.isEmpty() and store.read() is not None:
        return messages
    store.write(stamped)
    state.write(al.mark_delivered(sent, due, at))
    return messages
