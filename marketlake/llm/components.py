"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import materialize


#: Graphs of at most so many edges, some ten MB, are finished by one task.
FEW_EDGES = 200_000


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link all nodes of a small graph to the smallest they reach."""
    above = {}

    def top(node):
        while above.setdefault(node, node) != node:
            above[node] = node = above[above[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["node"].tolist(), batch["root"].tolist(), strict=True):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    stars = [(node, top(node)) for node in list(above)]
    yield pd.DataFrame([s for s in stars if s[0] != s[1]], columns=["node", "root"])


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("x")).first()
    return row["n"], row["x"]


def connect(edges: DataFrame) -> DataFrame:
    """Link every node to the smallest node it reaches.

    Takes and returns ``node, root`` rows; a component's smallest node has none.
    Each pass hangs all larger neighbours of a node, then all smaller ones, onto
    its smallest neighbour, until every component is a star.  Passes grow with
    the logarithm of the graph's size, and no node's neighbours are ever
    collected.  A graph of few edges, counted first, takes a single task instead.
    """
    wide, near = F.greatest("node", "root"), F.least("node", "root")
    edges = materialize(edges.select(wide.alias("node"), near.alias("root"))
                        .where("node <> root").distinct(), "edges")
    before = _state(edges)
    if 0 < before[0] <= FEW_EDGES:
        kind = edges.schema["node"].dataType.simpleString()
        return materialize(edges.repartition(1).mapInPandas(_finish, f"node {kind}, root {kind}"), "edges")
    while before[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").where("root <> least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = materialize(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct(), "edges")
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges
