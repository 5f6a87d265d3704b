"""Merkle trees over archive files, to find where a replica is damaged.

A file's records are hashed in place.  Nodes cover ranges of byte offsets: the
lowest ones hash the records that start in their range, each level above hashes
the digests of a fixed number of neighbouring nodes, up to one root per file.
Two replicas agree when their roots do; where they don't, only the children of
differing nodes are compared, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import materialize


def record_digests(records: DataFrame, file_col: str = "file", offset_col: str = "offset",
                   data_col: str = "data") -> DataFrame:
    """``file, offset, length, digest`` of every record; null data counts as empty."""
    data = F.coalesce(F.col(data_col).cast("binary"), F.lit(b""))
    return records.select(F.col(file_col).alias("file"), F.col(offset_col).alias("offset"),
                          F.octet_length(data).alias("length"), F.sha2(data, 256).alias("digest"))


class FixityTree:
    """The levels of a replica's trees, from records (level 0) to file roots.

    ``range_bytes`` bounds the records under a lowest node, ``fanout`` the nodes
    under any other, so no group grows with the archive.  Records that share a
    file and an offset are hashed together in the order of their digests.
    """

    def __init__(self, records: DataFrame, depth: int, range_bytes: int = 1 << 18, fanout: int = 16):
        key = F.floor(F.coalesce("offset", F.lit(0)) / range_bytes).cast("long")
        leaves = record_digests(records)
        self.levels = [materialize(leaves.withColumn("parent", key), "fixity-records")]
        for _ in range(depth):
            below = self.levels[-1]
            order = F.col("offset") if len(self.levels) == 1 else F.col("node")
            child = F.struct(order.alias("at"), "digest")
            nodes = (below.groupBy("file", F.col("parent").alias("node"))
                     .agg(F.array_sort(F.collect_list(child)).alias("children"))
                     .select("file", "node", F.floor(F.col("node") / fanout).alias("parent"),
                             F.sha2(F.to_json("children"), 256).alias("digest")))
            self.levels.append(materialize(nodes, f"fixity-level-{len(self.levels)}"))


def tree_depth(*replicas: DataFrame, range_bytes: int, fanout: int) -> int:
    """Levels above the records until the longest file of any replica has one root."""
    last = max((r.agg(F.max("offset")).first()[0] or 0) for r in replicas) // range_bytes
    depth = 1
    while last:
        last //= fanout
        depth += 1
    return depth


def damaged_records(primary: DataFrame, replica: DataFrame, range_bytes: int = 1 << 18,
                    fanout: int = 16) -> DataFrame:
    """The records in which two replicas of an archive differ.

    Both hold ``file, offset, data``, with the offsets of the archive's index.
    Returns ``file, offset, fault, primary_length, replica_length,
    primary_digest, replica_digest``, the fault being ``changed``, ``missing``
    (from the replica) or ``extra``.  Equal replicas, empty ones too, give no
    rows; other columns are ignored.  Null files or offsets match each other.
    Of repeated records both sides' copies are compared as sorted lists.
    """
    depth = tree_depth(primary, replica, range_bytes=range_bytes, fanout=fanout)
    ours, theirs = (FixityTree(r, depth, range_bytes, fanout).levels for r in (primary, replica))

    def differing(level: int, suspects: DataFrame | None) -> DataFrame:
        """Nodes of a level, below the suspects, whose digests differ or lack a partner."""
        place = "node" if level else "offset"
        sides = []
        for side, levels in (("primary", ours), ("replica", theirs)):
            nodes = levels[level]
            if suspects is not None:
                nodes = nodes.join(suspects, nodes["file"].eqNullSafe(suspects["bad_file"])
                                   & (nodes["parent"] == suspects["bad_node"]), "left_semi")
            if not level:
                nodes = nodes.groupBy("file", "offset").agg(
                    F.sum("length").alias("length"),
                    F.concat_ws("+", F.array_sort(F.collect_list("digest"))).alias("digest"))
            sides.append(nodes.select(F.struct("file", place).alias(f"{side}_at"), F.col("digest").alias(
                f"{side}_digest"), *([] if level else [F.col("length").alias(f"{side}_length")])))
        left, right = sides
        at = F.coalesce("primary_at", "replica_at")
        return (left.join(right, F.to_json("primary_at") == F.to_json("replica_at"), "full")
                .where(~F.col("primary_digest").eqNullSafe(F.col("replica_digest")))
                .select(at["file"].alias("bad_file"), at[place].alias("bad_node"),
                        *[c for c in left.columns + right.columns if not c.endswith("_at")]))

    suspects = None
    for level in range(depth, 0, -1):
        suspects = materialize(differing(level, suspects).select("bad_file", "bad_node"), "fixity-suspects")
    fault = (F.when(F.col("replica_digest").isNull(), "missing")
             .when(F.col("primary_digest").isNull(), "extra").otherwise("changed"))
    return differing(0, suspects).select(
        F.col("bad_file").alias("file"), F.col("bad_node").alias("offset"), fault.alias("fault"),
        "primary_length", "replica_length", "primary_digest", "replica_digest")
