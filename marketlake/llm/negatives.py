"""Hard negatives for embedding training, found by Fagin's threshold algorithm.

Candidates lie in blocks.  Each block has one list per dimension that orders its
rows by their component.  An anchor reads all lists at once, from the end that its
own component's sign favours, and scores every row it meets.  No row further down
can score more than the threshold, the sum over dimensions of the anchor's component
times the last one read.  An anchor is done with a block once the threshold lies
strictly below the last place of everything it looks for there.

Anchors are the stated queries and meet all blocks, in blocks of their own.  A block
gives its best rows only, and Spark ranks those of all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import materialize

CANDIDATES, ANCHORS = 8192, 512
#: Rows read from every list before the threshold is looked at; doubled each time.
FIRST_DEPTH = 64
LEAST, MOST = -2 ** 62, 2 ** 62
BLOCK = "ids binary, labels binary, vectors binary"


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` of the rows with an id, a label and finite components only."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                           vector.alias("vector"), finite.alias("finite"))
            .where("id is not null and label is not null and finite")
            .select("id", F.xxhash64("label").alias("label"), "vector"))


def as_block(rows: pd.DataFrame, dims: int, scale: int) -> list[bytes]:
    """Ids, labels and scaled integer vectors; shorter vectors are filled up with zeros."""
    vectors = np.zeros((len(rows), dims), np.int64)
    for row, vector in zip(vectors, rows["vector"], strict=True):
        row[:len(vector)] = np.floor(scale * np.asarray(vector, float))
    return [rows["id"].to_numpy(np.int64).tobytes(), rows["label"].to_numpy(np.int64).tobytes(), vectors.tobytes()]


def candidate_blocks(rows: DataFrame, dims: int, scale: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CANDIDATES):
                yield pd.DataFrame([as_block(batch.iloc[start:start + CANDIDATES], dims, scale)],
                                   columns=["ids", "labels", "vectors"])

    return rows.mapInPandas(run, BLOCK)


def anchor_blocks(rows: DataFrame, dims: int, scale: int) -> DataFrame:
    """Anchors with what they look for: ``goals`` holds an anchor's place in the block,
    a positive's id and its score for every element of ``positives``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ANCHORS):
                part = batch.iloc[start:start + ANCHORS]
                goals = [(i, p, s) for i, (ids, scores) in enumerate(
                    zip(part["positive_ids"], part["positive_scores"], strict=True))
                         for p, s in zip(ids, scores, strict=True)]
                yield pd.DataFrame([[*as_block(part, dims, scale), np.array(goals, np.int64).tobytes()]],
                                   columns=["anchor_ids", "anchor_labels", "anchor_vectors", "goals"])

    return rows.mapInPandas(run, "anchor_ids binary, anchor_labels binary, anchor_vectors binary, goals binary")


class SortedLists:
    """A block of candidates with its rows in the order of every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable").T
        self.falling = self.rising[:, ::-1]

    def best(self, anchor: np.ndarray, eligible: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``k`` eligible rows between each ``low`` and ``high`` score."""
        dims = np.flatnonzero(anchor) if anchor.any() else np.arange(1)
        upward = (anchor[dims] < 0)[:, None]
        seen = np.zeros(len(self.ids), bool)
        rows = scores = np.empty(0, np.int64)
        depth, upto = 0, FIRST_DEPTH
        while True:
            met = np.where(upward, self.rising[dims, depth:upto], self.falling[dims, depth:upto])
            before, seen = seen, seen.copy()
            seen[met] = True
            new = np.flatnonzero(seen & ~before & eligible)
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ anchor])
            order = np.lexsort((self.ids[rows], -scores))
            rows, scores = rows[order], scores[order]
            first = np.searchsorted(-scores, -high, "left")
            end = np.minimum(np.searchsorted(-scores, -low, "right"), first + k)
            threshold = self.vectors[met[:, -1], dims] @ anchor[dims]
            last = np.array([scores[b - 1] if b - a == k else least
                             for a, b, least in zip(first, end, low, strict=True)])
            if upto >= len(self.ids) or (threshold < last).all():
                return [(self.ids[rows[a:b]], scores[a:b]) for a, b in zip(first, end, strict=True)]
            depth, upto = upto, 2 * upto


def search(candidates: DataFrame, anchors: DataFrame, k: int, percent: int | None = None) -> DataFrame:
    """The first ``k`` rows of every block for each goal of every anchor.

    Rows of the anchor's own label count, but not the anchor.  With ``percent`` it is
    rows of other labels that score at least that much of the goal's positive, and
    no more than it.
    """
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed, lists = None, None
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            if packed != row.ids:
                packed = row.ids
                ids, labels, vectors = (np.frombuffer(x, np.int64) for x in (row.ids, row.labels, row.vectors))
                lists = SortedLists(ids, labels, vectors.reshape(len(ids), -1))
            ids, labels = np.frombuffer(row.anchor_ids, np.int64), np.frombuffer(row.anchor_labels, np.int64)
            vectors = np.frombuffer(row.anchor_vectors, np.int64).reshape(len(ids), -1)
            goals = np.frombuffer(row.goals, np.int64).reshape(-1, 3)
            out = [np.empty((0, 5), np.int64)]
            for i, (anchor, label) in enumerate(zip(ids, labels, strict=True)):
                own = goals[goals[:, 0] == i]
                high = own[:, 2]
                if percent is None:
                    eligible, low = (lists.labels == label) & (lists.ids != anchor), np.full(len(own), LEAST)
                else:
                    eligible, low = lists.labels != label, -(-percent * high // 100)
                best = lists.best(vectors[i], eligible, low, high, k)
                for (_, positive, score), (found, scores) in zip(own, best, strict=True):
                    out.append(np.column_stack([np.tile([anchor, positive, score], (len(found), 1)), found, scores]))
            yield pd.DataFrame(np.concatenate(out), columns=names)

    return candidates.crossJoin(anchors).mapInPandas(run, ", ".join(f"{name} long" for name in names))


def _ranked(found: DataFrame, *goal: str) -> DataFrame:
    order = Window.partitionBy(*goal).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order))


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For every anchor and each of its best positives, the hardest acceptable negatives.

    Components are multiplied by ``scale`` and rounded down; a score is the integer
    inner product with the anchor, ties going to the smaller id.  An anchor's positives
    are its first ``positives`` other rows of the same label.  A positive's negatives are
    the first rows of other labels that score from ``percent`` to 100 % of it.
    ``is_anchor`` is a condition on the columns of ``vectors``.

    Rows with a null id, label, vector or component, or one that is not finite, take no
    part.  A vector of fewer dimensions counts as filled up with zeros.  Repeated rows
    all count, except that an anchor never meets its own id.  Empty tables give no rows; other
    columns are ignored.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    rows = materialize(usable(vectors, id_col, vector_col, label_col), "vectors")
    dims = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    candidates = materialize(candidate_blocks(rows, dims, scale), "candidate-blocks")
    anchors = usable(vectors.where(is_anchor), id_col, vector_col, label_col).dropDuplicates(["id"])

    anyone = anchors.withColumns({"positive_ids": F.array(F.lit(0).cast("long")),
                                  "positive_scores": F.array(F.lit(MOST))})
    best = _ranked(search(candidates, materialize(anchor_blocks(anyone, dims, scale), "anchor-blocks"), positives),
                   "anchor_id").where(F.col("rank") <= positives)
    wanted = (best.groupBy(F.col("anchor_id").alias("id"))
              .agg(F.array_sort(F.collect_list(F.struct(F.col("found_id").alias("id"), "score"))).alias("best"))
              .select("id", F.col("best.id").alias("positive_ids"), F.col("best.score").alias("positive_scores")))
    goals = materialize(anchor_blocks(anchors.join(wanted, "id"), dims, scale), "anchor-blocks")
    return (_ranked(search(candidates, goals, negatives, percent), "anchor_id", "positive_id")
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
