"""Near-duplicate documents by MinHash banding and sequential Bayesian verification.

1. Each document's set of word shingles gets a MinHash signature.  Documents with
   equal sets stand behind one of them.
2. Signatures are cut into bands; documents that agree on a band share a bucket.
   The first pivot of a bucket, a document in the middle of its near copies, is
   compared with all others there.  What they share with it bounds what they share
   with each other, which rules out most other pairs (see :func:`pivot_bound`).
   Then a few more pivots at a time are paired with the documents not yet connected
   to them, until no possible link is left.
3. These pairs compare their signatures batch by batch.  A pair is dropped as soon
   as the posterior chance that it reaches the threshold is below a miss probability.
4. Survivors are verified on their full texts, and links become components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import materialize, small_batches, text_or_empty
from marketlake.llm.components import connect
from marketlake.llm.words import mix, shingle_hashes

BANDS, ROWS = 28, 5
HASHES = BANDS * ROWS
MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
BATCH = 20
#: Shingles in more than this share of a pivot's group count as the pivot's own.
COMMON = 0.1
#: Candidate pairs, as ids, that are broadcast to the texts; more are shuffled with them.
BROADCAST_ROWS = 1_000_000
#: Members of one pivot's group that are verified by one task.
GROUP_ROWS = 500


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over the shingles."""
    least = np.full(HASHES, 2 ** 64 - 1, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (MULTIPLIERS[:, None] * shingles[None, i:i + 1024]).min(axis=1), out=least)
    return mix(least)


def sign_documents(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_shingles, set_digest, signature`` of every document.

    The digest is null for a document without words.  The signature keeps 16 bits
    of every hash, which confuses different values once in 65,536 times.
    """
    @F.pandas_udf("n_shingles long, set_digest binary, signature binary")
    def run(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            shingles = shingle_hashes(text, shingle_words)
            if not len(shingles):
                out.append((0, None, None))
                continue
            out.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                        signature(shingles).astype(np.uint16).tobytes()))
        return pd.DataFrame(out, columns=["n_shingles", "set_digest", "signature"])

    return materialize(small_batches(docs).select(F.col(id_col).alias("doc_id"), run(text_or_empty(text_col)).alias("signed"))
                       .select("doc_id", "signed.*"), "signatures")


def needed_matches(threshold: float, miss: float) -> dict[int, int]:
    """After how many hashes a pair must have how many matches to stay a candidate.

    With a uniform prior, the posterior chance that the similarity reaches the
    threshold after m matches in n hashes is that of at most m successes in n + 1
    draws at the threshold.
    """
    needed = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        needed[n] = m
    return needed


def plausible(a: Column, b: Column, threshold: float, miss: float) -> Column:
    """Whether two signatures stay above the posterior bound in every batch."""
    needed = needed_matches(threshold, miss)

    @F.pandas_udf("boolean")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, HASHES) for s in (left, right))
        alive, matches = np.arange(len(x)), np.zeros(len(x), np.int64)
        for n, least in needed.items():
            part = slice(n - BATCH, n)
            matches[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        kept = np.zeros(len(x), bool)
        kept[alive] = True
        return pd.Series(kept)

    return run(a, b)


def luck() -> Column:
    """A number in [0, 1) that a node has in all its buckets."""
    return F.pmod(F.xxhash64("node"), F.lit(1 << 53)) / float(1 << 53)


def buckets(nodes: DataFrame) -> DataFrame:
    """``bucket, node, luck, size, first`` for all buckets of two or more nodes.

    A bucket is a band's number and its part of the signature, hashed.  ``first``
    is the node that meets the most others in all its buckets.  It has the least
    edits of its near copies, so most that have a link at all are linked with it.
    """
    width = 2 * ROWS
    bands = [F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)]
    places = nodes.select("node", F.explode(F.array(*bands)).alias("bucket"))
    shared = materialize(places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "shared-buckets")
    members = materialize(places.join(shared, "bucket").withColumn("luck", luck()), "shared-places")
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    firsts = (members.join(met, "node").groupBy("bucket")
              .agg(F.max(F.struct("met", "luck", "node"))["node"].alias("first")))
    return materialize(members.join(firsts, "bucket"), "bucket-members")


def pivot_bound(both: Column, sizes: Column, percent: int) -> Column:
    """Whether two nodes can be linked by shingles of their bucket's first pivot alone.

    ``both`` is the number of shingles the nodes share with the pivot (the lesser
    of the two), ``sizes`` the sum of their set sizes.  If it is false, a link needs
    a shingle in common that the pivot lacks; buckets of such shingles find those
    pairs (see :func:`add_measures`).  True where a node was not measured.
    """
    return F.coalesce((100 + percent) * both >= percent * sizes, F.lit(True))


def add_measures(members: DataFrame, measures: DataFrame, percent: int) -> DataFrame:
    """Buckets with what each node shares with the first pivot, and buckets of rare shingles.

    The pivot is edited too and lacks shingles that most of its group has, so those
    count as the pivot's.  A bucket of the second kind holds the nodes that share
    one of the others.  It has no ``first``, as none of them has met the rest yet.

    Nodes that :func:`pivot_bound` rules out even with the smallest of their bucket
    are left out, if all others there were measured.  A node that needs k of the
    rare shingles for a link is not placed by its k - 1 most frequent ones: nodes
    that share k of them also share one of the rest.
    """
    groups = (measures.groupBy("pivot").agg(F.count("*").alias("measured"), F.min("n").alias("least_n"),
                                            F.every("linked").alias("settled"))
              .where("not settled").drop("settled"))
    extra = materialize(measures.join(groups, "pivot").select(
        "pivot", "node", "linked", "measured", F.explode("extra").alias("shingle")), "extra-shingles")
    counts = (extra.groupBy("pivot", "shingle").agg(
        F.count("*").alias("size"), (F.count("*") > COMMON * F.max("measured")).alias("common"),
        F.every("linked").alias("settled")).where("size > 1 and (common or not settled)"))
    shared = materialize(extra.drop("linked", "measured").join(counts, ["pivot", "shingle"]), "shared-shingles")
    common = shared.where("common").groupBy("pivot", "node").agg(F.count("*").alias("more"))
    known = materialize(measures.join(common, ["pivot", "node"], "left").groupBy("pivot", "node").agg(
        F.min("n").alias("n"), F.max(F.col("both") + F.coalesce("more", F.lit(0))).alias("both")), "known-overlaps")

    of_node = Window.partitionBy("pivot", "node")
    lacking = F.ceil(percent * (F.col("n") + F.col("least_n")) / (100 + percent)) - F.col("both")
    by_shingle = (shared.where("not common").join(known, ["pivot", "node"]).join(groups, "pivot")
                  .withColumn("rare", F.count("*").over(of_node))
                  .withColumn("place", F.row_number().over(of_node.orderBy("size", "shingle")))
                  .where(F.col("place") <= F.col("rare") - F.greatest(lacking, F.lit(1)) + 1)
                  .select(F.xxhash64("pivot", "shingle").alias("bucket"), "node", luck().alias("luck"), "size",
                          "n", (F.col("both") + F.col("rare")).alias("both")))

    placed = members.where("node <> first").join(known.withColumnRenamed("pivot", "first"), ["first", "node"], "left")
    least = placed.groupBy("bucket").agg(F.when(F.every(F.col("n").isNotNull()), F.min("n")).alias("least_n"))
    open_members = placed.join(least, "bucket").where(
        pivot_bound(F.col("both"), F.col("n") + F.col("least_n"), percent)).drop("least_n")
    return materialize(open_members.unionByName(by_shingle, allowMissingColumns=True), "measured-members")


def later_pairs(members: DataFrame, stars: DataFrame, done: int, upto: int, percent: int) -> DataFrame:
    """Pairs of the next pivots with the nodes not connected to them.

    In a bucket of n nodes, those with a luck below ``upto / n`` become pivots,
    about ``upto`` of them; those below ``done / n`` already were, and have met
    all others.  Once ``upto`` reaches n, all pairs across groups that
    :func:`pivot_bound` leaves open are tested.

    Most nodes of a bucket soon belong to one component.  They only meet the nodes
    outside it, and only stay if their sizes allow a link with one of those.
    """
    is_first = F.coalesce(F.col("node") == F.col("first"), F.lit(False))
    # Room is the size of the largest set that the node can be linked with, see pivot_bound.
    # A node that was not measured can be linked with any.
    room = F.coalesce((100 + percent) * F.col("both") / percent - F.col("n"), F.lit(float("inf")))
    waiting = materialize(
        members.where((F.col("luck") >= done / F.col("size")) & ~is_first).join(stars, "node", "left").select(
            "bucket", "node", "n", "both", F.coalesce("root", "node").alias("root"),
            (F.col("luck") < upto / F.col("size")).alias("is_pivot"), room.alias("room"),
            F.coalesce("n", F.lit(float("-inf"))).alias("least")), "waiting-members")
    held = waiting.groupBy("bucket", "root").agg(
        F.count("*").alias("held"), F.max("room").alias("room"), F.min("least").alias("least"))
    outside = F.col("place") > 1
    mixed = (held.withColumn("place", F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("held"), "root")))
             .groupBy("bucket").agg(F.max(F.when(~outside, F.col("root"))).alias("main"),
                                    F.max(F.when(outside, F.col("room"))).alias("most_room"),
                                    F.min(F.when(outside, F.col("least"))).alias("least_n"))
             .where("most_room is not null"))
    fits = (F.col("least") <= F.col("most_room")) & (F.col("room") >= F.col("least_n"))
    side = F.when(F.col("root") == F.col("main"), "main").when(F.col("is_pivot"), "pivot").otherwise("other")
    left = waiting.join(mixed, "bucket").withColumn("side", side).where((F.col("side") != "main") | fits)
    meets = F.when(F.col("side") == "main", F.array(F.lit("other"))).otherwise(
        F.array(F.lit("main"), F.lit("pivot"), F.lit("other")))
    pivots = left.where("is_pivot").select("bucket", F.explode(meets).alias("side"), F.col("node").alias("pivot"),
                                           F.col("root").alias("pivot_root"), F.col("n").alias("pivot_n"),
                                           F.col("both").alias("pivot_both"))
    return (pivots.join(left, ["bucket", "side"])
            .where((F.col("root") != F.col("pivot_root"))
                   & ((F.col("side") != "pivot") | (F.col("pivot") < F.col("node")))
                   & pivot_bound(F.least("both", "pivot_both"), F.col("n") + F.col("pivot_n"), percent))
            .select("pivot", "node").distinct())


def compared(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``node, pivot, n, both, linked, extra`` of every pair, from the full shingle sets.

    ``n`` is the size of the node's set, ``both`` that of the intersection, and
    ``extra`` holds hashes of the node's shingles that the pivot lacks.

    A pivot's text goes once to every task that checks a part of its group.  There
    rows stream by with the pivot first, so a task holds two texts at a time.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def shingles(text: str) -> set:
            words = text.encode("utf-8", "surrogatepass").lower().split()
            size = min(shingle_words, len(words))
            return set(zip(*(words[i:len(words) - size + 1 + i] for i in range(size)), strict=True))

        pivot, known = None, set()
        for batch in batches:
            rows = []
            for node, of, text in zip(batch["doc_id"], batch["pivot"], batch["text"], strict=True):
                if node == of:
                    pivot, known = of, shingles(text)
                    continue
                own = shingles(text)
                extra = own - known if pivot == of else own
                both = len(own) - len(extra)
                linked = pivot == of and 100 * both >= percent * (len(known) + len(extra))
                rows.append((node, of, len(own), both, linked,
                             [xxhash.xxh3_64_intdigest(b" ".join(words)) >> 1 for words in extra]))
            yield pd.DataFrame(rows, columns=["node", "pivot", "n", "both", "linked", "extra"])

    parts = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("parts"))
    members = pairs.join(parts, "pivot").select(
        F.col("node").alias("doc_id"), "pivot", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"))
    heads = parts.select(F.col("pivot").alias("doc_id"), "pivot",
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    wanted = materialize(members.unionByName(heads), "texts-to-verify")
    small = wanted.count() <= BROADCAST_ROWS
    kind = wanted.schema["pivot"].dataType.simpleString()
    return (texts.join(F.broadcast(wanted) if small else wanted, "doc_id").repartition("pivot", "part")
            .sortWithinPartitions("pivot", "part", F.col("doc_id") != F.col("pivot"), "doc_id")
            .select("doc_id", "pivot", "text")
            .mapInPandas(run, f"node {kind}, pivot {kind}, n long, both long, linked boolean, extra array<long>"))


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-6,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the smallest id it is linked to, directly or through others.

    Texts are lower-cased (A-Z) and cut at ASCII white space; a document's set
    holds its distinct runs of ``shingle_words`` words, or all its words as one run
    if there are fewer.  Documents are linked when the intersection of their sets
    is at least ``percent`` of the union.  ``miss`` bounds the chance that a
    signature batch drops a true pair; a pair exactly at 80 % shares no band about
    once in 65,000 times.

    A null, empty or blank text is linked with nothing.  Rows that share an id
    count as one document, rows with a null id are each on their own and come back
    with a null component.  An empty table gives no rows; other columns are not
    carried.  Returns ``doc_id, n_shingles, component_id, kept``.
    """
    signatures = sign_documents(docs, shingle_words, id_col, text_col)
    with_words = signatures.where("set_digest is not null and doc_id is not null")
    classes = materialize(with_words.groupBy("set_digest").agg(
        F.min(F.struct(F.col("doc_id").alias("node"), "signature")).alias("first")).select("set_digest", "first.*"),
                          "equal-sets")
    nodes = classes.select("node", "signature")
    members = buckets(nodes)
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))

    def likely(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs, "candidate-pairs")

        def signed(side: str) -> DataFrame:
            """Signatures of the pairs' nodes only, so that the others stay out of the joins."""
            return nodes.toDF(side, f"{side}_signature").join(pairs.select(side).distinct(), side, "left_semi")

        return materialize(pairs.join(signed("pivot"), "pivot").join(signed("node"), "node")
                           .where(plausible(F.col("pivot_signature"), F.col("node_signature"), percent / 100, miss))
                           .select("pivot", "node"), "likely-pairs")

    def links(comparisons: DataFrame) -> DataFrame:
        return comparisons.where("linked").select("node", F.col("pivot").alias("root"))

    first_pairs = materialize(members.where("node <> first").select(F.col("first").alias("pivot"), "node").distinct(),
                              "first-pairs")
    measures = materialize(compared(first_pairs, texts, shingle_words, percent), "measures")
    stars = connect(links(measures))
    members = add_measures(members, measures, percent)
    largest = members.agg(F.max("size")).first()[0] or 0
    done, upto = 0, 4
    while done < largest:
        pairs = likely(later_pairs(members, stars, done, upto, percent))
        if not pairs.isEmpty():
            found = materialize(links(compared(pairs, texts, shingle_words, percent)), "links")
            if not found.isEmpty():
                stars = connect(stars.unionByName(found))
        done, upto = upto, upto * 32

    roots = classes.join(stars, "node", "left").select("set_digest", F.coalesce("root", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signatures.join(roots, "set_digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every group of :func:`near_groups`, with all columns.

    The dropped ids are written first, so that Spark knows their size: it
    broadcasts few and shuffles with many.  Rows that share an id share their fate.
    """
    groups = near_groups(docs, shingle_words, percent, id_col=id_col, text_col=text_col)
    dropped = materialize(groups.where(~F.col("kept")).select(F.col("doc_id").alias("dropped")).distinct(),
                          "near-copies")
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(dropped, F.col("doc")[id_col] == F.col("dropped"), "left_anti").select("doc.*")
