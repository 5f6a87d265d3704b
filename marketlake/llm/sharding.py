"""Contiguous shards of nearly equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import materialize, text_or_empty


def byte_balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Cut the documents, in id order, into ``shards`` runs of nearly equal bytes.

    A row's size is its text's UTF-8 bytes plus one; a null text counts as empty.
    The rows are range-partitioned by id, each partition's total gives the next
    one its starting offset, and a running sum inside the partition gives every
    row its global byte position.  The position of a row's middle decides its
    shard, so a shard misses its target by less than one row at either end.

    Rows with a null id come first; rows that share an id keep a fixed order
    among themselves and may straddle a cut.  An empty table gives no rows, and
    with fewer rows than shards some shards stay empty.  Other columns are not
    carried.  Returns ``doc_id, size, text_crc32, law, shard, slot``.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("tie"))
    # The partition number is stored with the row: it orders the ranges.
    ranged = materialize(rows.repartitionByRange("doc_id", "tie")
                         .withColumn("part", F.spark_partition_id()), "shard-rows")

    # One row per partition, so this window and its broadcast stay small.
    order = Window.orderBy("part")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = (ranged.groupBy("part").agg(F.sum("size").alias("part_bytes"),
                                          F.count("*").alias("part_rows"))
               .select("part",
                       F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                       F.sum("part_bytes").over(everything).alias("total")))

    running = (Window.partitionBy("part").orderBy("doc_id", "tie")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.col("bytes_before") + F.sum("size").over(running)
    placed = (ranged.join(F.broadcast(offsets), "part")
              .withColumn("end", end)
              .withColumn("position", F.col("rows_before") + F.count("*").over(running) - 1)
              .withColumn("shard", F.expr(
                  f"cast(((2 * end - size) * cast({int(shards)} as decimal(10, 0)))"
                  " div (2 * total) as int)")))
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("position") - F.col("first")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
