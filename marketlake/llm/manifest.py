"""A Merkle manifest of a dataset: one root for all records, and a proof for each.

Every group of records (a language, say) has a tree over its records in order, and
one more tree stands over the groups' roots.  A node carries the interval of leaf
ranks that it covers, so a node's ancestors are the nodes whose intervals contain
its own, and its sibling is what its parent covers besides.  Levels are built and
joined a few at a time, in buckets that hold one node of the level above them: no
group of rows grows with the data, however large one language is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import materialize

#: Levels built by one shuffle; a bucket holds at most 2 ** BAND nodes of the lowest one.
BAND = 7
PATH = "array<struct<on_left: boolean, digest: string>>"
RESULT = ["subroot", "root", "path"]


def record_digest(*columns: str | Column) -> Column:
    """SHA-256, in hex, of a record's values, each with its length in bytes; null differs from empty."""
    parts = []
    for c in columns:
        value = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, sibling: F.sha2(F.when(
        sibling["on_left"], F.concat(sibling["digest"], digest)).otherwise(F.concat(digest, sibling["digest"])), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256, in hex, of a path's siblings from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda sibling: sibling["digest"]), ""), 256)


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (``tree, place, digest, ...``) with their rank ``lo`` in their tree and its ``height``.

    Rows are range-partitioned, and the sizes of the partitions before it give each
    one its first rank, so a large tree is ranked by many tasks.
    """
    order = ["place", "digest", "tie"]
    ranged = materialize(rows.withColumn("tie", F.monotonically_increasing_id())
                         .repartitionByRange("tree", *order)
                         .withColumn("part", F.spark_partition_id()), "manifest-leaves")
    # One row per tree and partition.
    parts = Window.partitionBy("tree").orderBy("part")
    sizes = ranged.groupBy("tree", "part").agg(F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(parts) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("tree")).alias("leaves"))
    rank = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*[F.asc_nulls_first(c) for c in order]))
    height = F.when(F.col("leaves") > 1, F.length(F.bin(F.col("leaves") - 1))).otherwise(0)
    return (ranged.join(sizes, ["tree", "part"])
            .withColumns({"lo": F.col("before") + rank - 1, "height": height})
            .drop("part", "tie", "before", "leaves", "place"))


def hashed_pairs(below: Column) -> Column:
    """The digests of every two neighbours of an array together, of a last single one alone."""
    return F.transform(F.sequence(F.lit(0), F.size(below) - 1, F.lit(2)), lambda i: F.sha2(
        F.concat(F.get(below, i), F.coalesce(F.get(below, i + 1), F.lit(""))), 256))


def parents(nodes: DataFrame, base: int) -> DataFrame:
    """The next ``BAND`` levels above the nodes of level ``base``.

    Returns ``tree, height, bucket, level, lo, hi, digest, left, right``: the interval
    of leaf ranks from ``lo`` to before ``hi``, and the digests of the two children,
    ``right`` being empty where the last child is alone.
    """
    child = F.struct("lo", "digest")
    levels = nodes.groupBy("tree", "height", F.shiftright("lo", base + BAND).alias("bucket")).agg(
        F.array_sort(F.collect_list(child)).alias("nodes")).withColumn("level_0", F.col("nodes.digest"))
    for level in range(1, BAND + 1):
        levels = levels.withColumn(f"level_{level}", hashed_pairs(F.col(f"level_{level - 1}")))
    bands = F.array(*[F.struct(F.lit(base + i).alias("level"), F.col(f"level_{i}").alias("own"),
                               F.col(f"level_{i - 1}").alias("below")) for i in range(1, BAND + 1)])
    lo = F.expr(f"shiftleft(bucket, {base + BAND}) + shiftleft(cast(nth as bigint), level)")
    return (levels.select("tree", "height", "bucket", F.explode(bands).alias("band"))
            .select("tree", "height", "bucket", "band.level", "band.below", F.posexplode("band.own").alias("nth", "digest"))
            .where("level <= height")
            .select("tree", "height", "bucket", "level", lo.alias("lo"),
                    (lo + F.expr("shiftleft(1L, level)")).alias("hi"), "digest",
                    F.get("below", F.col("nth") * 2).alias("left"),
                    F.coalesce(F.get("below", F.col("nth") * 2 + 1), F.lit("")).alias("right")))


def with_paths(nodes: DataFrame, above: DataFrame, base: int, higher: DataFrame | None) -> DataFrame:
    """Nodes of level ``base`` with the siblings on their way up.

    ``above`` holds the next levels, ``higher`` the finished paths of the nodes on
    top of those.
    """
    at, middle = F.col("node.lo"), F.expr("lo + shiftleft(1L, level - 1)")
    sibling = F.struct("level", (at >= middle).alias("on_left"),
                       F.when(at >= middle, F.col("left")).otherwise(F.col("right")).alias("digest"))
    keyed = nodes.select("tree", F.shiftright("lo", base + BAND).alias("bucket"), F.struct("*").alias("node"))
    ancestors = above.select("tree", "bucket", "level", "lo", "hi", "left", "right")
    contains = ((keyed["tree"] == ancestors["tree"]) & (keyed["bucket"] == ancestors["bucket"])
                & (ancestors["lo"] <= at) & (at < ancestors["hi"]))
    paths = (keyed.join(ancestors, contains, "left")
             .groupBy(keyed["tree"], keyed["bucket"], at.alias("at"))
             .agg(F.any_value("node").alias("node"),
                  F.array_sort(F.collect_list(F.when(F.col("level").isNotNull(), sibling))).alias("siblings")))
    path = F.transform("siblings", lambda s: F.struct(s["on_left"].alias("on_left"), s["digest"].alias("digest"))).cast(PATH)
    if higher is None:
        return paths.select("node.*", path.alias("path"))
    rest = higher.select("tree", F.shiftright("lo", base + BAND).alias("bucket"), F.col("path").alias("rest"))
    return (paths.join(rest, ["tree", "bucket"], "left")
            .select("node.*", F.concat(path, F.coalesce("rest", F.array().cast(PATH))).alias("path")))


def forest(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves with their paths, and ``tree, digest`` of every tree's root."""
    leaves = materialize(ranked(leaves), "manifest-ranks")
    height = leaves.agg(F.max("height")).first()[0] or 0
    nodes, bands = leaves, []
    for base in range(0, height, BAND):
        bands.append(materialize(parents(nodes, base), "manifest-nodes"))
        nodes = bands[-1].where(F.col("level") == base + BAND)
    roots = leaves.where("height = 0").select("tree", "digest")
    for band in bands:
        roots = roots.unionByName(band.where("level = height").select("tree", "digest"))
    paths = None
    for i, band in reversed(list(enumerate(bands))):
        below = bands[i - 1].where(F.col("level") == i * BAND).select("tree", "lo") if i else leaves
        paths = with_paths(below, band, i * BAND, paths)
        if i:
            paths = materialize(paths, "manifest-paths")
    if paths is None:
        paths = leaves.withColumn("path", F.array().cast(PATH))
    return paths, materialize(roots, "manifest-roots")


def build_manifest(records: DataFrame, group_col: str = "lang", id_col: str = "doc_id",
                   digest_col: str = "leaf") -> DataFrame:
    """Every record with its group's root, the dataset's root and the path between.

    ``records`` holds each record's digest (see :func:`record_digest`).  In a group,
    records are ordered by id, null first, then by digest.  While a level has several
    nodes, every two neighbours are hashed to one, a last single one alone; a lone
    record is its group's root.  Group roots are ordered by group, null first, and
    joined in the same way.

    All columns are carried; ``subroot``, ``root`` and ``path`` are added and replace
    columns of those names.  :func:`fold` leads from a digest along ``path`` to a root,
    which equals ``root`` only for an unchanged record.  Repeated rows are leaves of
    their own, and an empty table gives no rows.
    """
    carried = [c for c in records.columns if c.lower() not in RESULT]
    # Null groups sort before all others, an empty name included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves, subroots = forest(records.select(
        tree.alias("tree"), F.col(id_col).alias("place"), F.col(digest_col).alias("digest"),
        F.struct(*carried).alias("record")))
    groups, root = forest(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest",
                                          F.col("tree").alias("group")))
    groups = materialize(groups.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"),
                                       F.col("path").alias("rest"))
                         .crossJoin(F.broadcast(root.select(F.col("digest").alias("root")))), "manifest-groups")
    return leaves.join(groups, "tree").select("record.*", "subroot", "root", F.concat("path", "rest").alias("path"))
