"""Exact deduplication with a separate path for very frequent texts.

A few texts may have a large share of all copies.  A frequent-items sketch
(Misra-Gries counters, which miss no value above the chosen support) names
candidates; an exact count verifies them and finds which copy stays.  That short
list is broadcast, so copies of frequent texts are settled where they are read.
All other texts are grouped by digest with an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import materialize, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalized_digest(text: Column) -> Column:
    """SHA-256, in hex, of the text without ASCII white space."""
    return F.sha2(F.translate(text, WHITE_SPACE, ""), 256)


def _best() -> Column:
    """The copy that stays: longest original text, then smallest id (null last)."""
    return F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"),
                          F.col("doc_id"), F.col("row"))).alias("best")


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_or_empty(text_col)
    return materialize(docs.select(
        F.col(id_col).alias("doc_id"), normalized_digest(text).alias("digest"),
        F.length(text).cast("long").alias("n_chars"),
        F.monotonically_increasing_id().alias("row")), "digests")


def _frequent(rows: DataFrame, support: float) -> DataFrame:
    """Digests of at least ``support`` of all rows with their size and best copy.

    At most ``1 / support`` rows, whatever the input's size.
    """
    candidates = (rows.stat.freqItems(["digest"], support)
                  .select(F.explode("digest_freqItems").alias("digest")))
    counted = (rows.join(F.broadcast(candidates), "digest", "left_semi")
               .groupBy("digest").agg(F.count("*").alias("group_size"), _best()))
    return materialize(counted.where(F.col("group_size") >= max(2.0, support * rows.count())),
                       "frequent-digests")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = 0.001) -> DataFrame:
    """For every document, which copy of its text stays and how many there are.

    Texts are equal when identical after deleting ASCII white space; a null text
    counts as empty, and all blank texts are one group.  The longest original
    text stays, then the smallest id; of rows repeated with one id a single row
    is marked as kept.  Extra columns are not carried; an empty table gives no rows.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    rows = _digests(docs, id_col, text_col)
    frequent = _frequent(rows, support)
    common = rows.join(F.broadcast(frequent), "digest")
    rare = rows.join(F.broadcast(frequent), "digest", "left_anti").repartition("digest")
    groups = rare.groupBy("digest").agg(F.count("*").alias("group_size"), _best())
    return common.unionByName(rare.join(groups, "digest")).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                support: float = 0.001) -> DataFrame:
    """The documents without their copies, by the rules of :func:`copy_groups`.

    All columns are carried, whatever their names.  Copies of frequent texts go
    before the shuffle, so no digest brings more than about ``support`` of all
    rows to one task.
    """
    frequent = _frequent(_digests(docs, id_col, text_col), support)
    text = text_or_empty(F.col("doc")[text_col])
    rows = (docs.select(F.struct("*").alias("doc"))
            .select("doc", normalized_digest(text).alias("digest"),
                    F.length(text).alias("n_chars"), F.col("doc")[id_col].alias("doc_id")))
    best = frequent.select("digest", (-F.col("best.shortness")).alias("best_chars"),
                           F.col("best.doc_id").alias("best_id"))
    left = (rows.join(F.broadcast(best), "digest", "left")
            .where(F.col("best_chars").isNull()
                   | ((F.col("n_chars") == F.col("best_chars"))
                      & F.col("doc_id").eqNullSafe(F.col("best_id")))))
    first = Window.partitionBy("digest").orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    return (left.withColumn("nth", F.row_number().over(first)).where("nth = 1")
            .select("doc.*"))
