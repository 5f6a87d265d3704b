"""Jobs over news results and chat messages: each takes (spark, data_dir)
and returns the result DataFrame."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import ledger, news, text
from marketlake.operators.search import search_tickers as search
from marketlake.session import new_run_dir
from marketlake.sources.lake import VersionedTable
from marketlake.sources.market import read_tickers, universe
from marketlake.sources.tables import Landing


class Newsroom:
    """Lazily built news plan over one landing folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.landing = Landing(spark, data_dir)

    @cached_property
    def vocab(self) -> DataFrame:
        return universe(self.landing.tickers)

    @cached_property
    def items(self) -> DataFrame:
        return news.read_news(self.landing.news_results)

    @cached_property
    def sources(self) -> DataFrame:
        return news.story_source(self.items)

    @cached_property
    def accepted(self) -> DataFrame:
        return news.filter_sources(self.sources)

    @cached_property
    def tagged(self) -> DataFrame:
        # Stories of a symbol request carry that symbol; only the general
        # feed's stories need tagging.
        texts = news.story_text(self.items.where(F.col("requested_symbol").isNull()))
        tags = text.tag_symbols(texts, self.vocab, id_col="_key", text_col="text")
        return texts.select(*news.KEY, "_key").join(tags, "_key").drop("_key")

    @cached_property
    def stories(self) -> DataFrame:
        return news.normalize_stories(self.items, self.tagged, self.sources)

    @cached_property
    def feed(self) -> DataFrame:
        return news.news_feed(self.stories, self.accepted)


def read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return Newsroom(spark, data_dir).items


def story_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return Newsroom(spark, data_dir).sources


def filter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return Newsroom(spark, data_dir).accepted


def normalize_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return Newsroom(spark, data_dir).stories


def dedupe_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.dedupe_stories(Newsroom(spark, data_dir).stories)


def news_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Newsroom(spark, data_dir).feed


def symbol_news(spark: SparkSession, data_dir: str) -> DataFrame:
    room = Newsroom(spark, data_dir)
    return news.symbol_news(room.feed, room.landing.news_results)


def segment_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.segment_articles(Newsroom(spark, data_dir).stories)


def _chat(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lg = Landing(spark, data_dir)
    return lg.chat_log, universe(lg.tickers)


def tag_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    chat, vocab = _chat(spark, data_dir)
    return text.tag_symbols(chat, vocab)


def fuzzy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    chat, _ = _chat(spark, data_dir)
    return text.fuzzy_symbols(chat.dropDuplicates(["message_id"]))


def label_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    chat, vocab = _chat(spark, data_dir)
    return text.label_intents(chat, vocab)


def extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    chat, vocab = _chat(spark, data_dir)
    return text.extract_changes(chat, vocab).select(*text.CHANGE_COLUMNS)


def search_tickers(spark: SparkSession, data_dir: str, max_term: int = 12, k: int = 8) -> DataFrame:
    lg = Landing(spark, data_dir)
    terms = (lg.chat_log.select(F.regexp_replace("text", r"(?U)^\s+|\s+$", "").alias("term"))
             .where((F.length("term") >= 1) & (F.length("term") <= max_term)).distinct())
    return search(terms, read_tickers(lg.tickers), k)


def apply_chat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes requested in chat into the user tables.

    Chat changes are appended to the change logs after their last entry (in
    message order) and the holdings, watchlist and notes snapshots are
    rebuilt and written as new versions.  Returns per table the number of
    chat changes applied and the keys before and after.
    """
    lg = Landing(spark, data_dir)
    root = new_run_dir(spark, "chat_changes")
    found = VersionedTable(spark, f"{root}/changes")
    found.write(text.extract_changes(lg.chat_log, universe(lg.tickers)))
    changes = found.read()

    def appended(log: DataFrame, rows: DataFrame) -> DataFrame:
        top = log.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_top"))
        seq = F.col("_top") + F.col("message_id")
        return log.unionByName(rows.join(F.broadcast(top)).withColumn("seq", seq).drop("_top"),
                               allowMissingColumns=True)

    hold = changes.where(F.col("target") == "holding").select(
        "message_id", "ts", "user_id", "op", "symbol", "shares", "avg_cost")
    watch = changes.where(F.col("target") == "watchlist").select(
        "message_id", "ts", "user_id", "op", "symbol")
    note = changes.where(F.col("target") == "note").select(
        "message_id", "ts", "user_id", F.lit("upsert").alias("op"), "symbol", "note_text",
        F.lit(None).cast("bigint").alias("note_id"))
    results = []
    for name, log, rows, merge in [
        ("holdings", lg.holding_log, hold, ledger.merge_holdings),
        ("watchlist", lg.watch_log, watch, ledger.merge_watchlist),
        ("notes", lg.note_log, note, ledger.merge_notes),
    ]:
        new_log = appended(log, rows).drop("message_id")
        table = VersionedTable(spark, f"{root}/{name}")
        table.write(merge(new_log))
        before = merge(log).count()
        results.append((name, rows.count(), before, table.read().count()))
    return spark.createDataFrame(results, "table_name STRING, chat_changes BIGINT, "
                                          "keys_before BIGINT, keys_after BIGINT")
