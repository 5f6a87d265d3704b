"""Mixing a corpus to target shares of sources, languages and topics.

Iterative proportional fitting ("raking") finds one factor per source, language
and topic so that the weighted tokens meet all three target distributions at
once; documents are then sampled with probabilities in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import materialize, text_or_empty

#: Surface topics in order of precedence: the first whose pattern occurs is the text's.
TOPIC_PATTERNS = (
    ("licensing", r"(?i)licen[cs]ed? under|copyright|all rights reserved"),
    ("contacts", r"[\w.+-]+@[\w-]+\.\w|\+\d[\d ()-]{7}"),
    ("tables", r"\|[^|\n]*\|[^|\n]*\|"),
)
OTHER_TOPIC = "prose"


def surface_topic(text: Column, patterns: Sequence[tuple[str, str]] = TOPIC_PATTERNS) -> Column:
    """The first topic whose pattern the text contains, else ``prose``."""
    topic = F.lit(OTHER_TOPIC)
    for name, pattern in reversed(patterns):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def count_tokens(text: Column) -> Column:
    """White-space separated words, at least one, so that no text is weightless."""
    return F.greatest(F.size(F.split(F.trim(text), r"\s+")), F.lit(1)).cast("long")


def target_shares(cells: DataFrame, dim: str, flatten: float,
                  wanted: Mapping[str, float] | None) -> DataFrame:
    """``dim, target`` with target shares that sum to one.

    ``wanted`` gives relative weights by value; a value it does not name gets
    none.  Without it each share is the observed one to the power ``flatten``:
    1 keeps the corpus's own mix and 0 makes all values equal.
    """
    seen = cells.groupBy(dim).agg(F.sum("tokens").alias("tokens"))
    if wanted is None:
        raw = F.pow(F.col("tokens").cast("double"), F.lit(flatten))
    else:
        raw = F.lit(0.0)
        for value, weight in wanted.items():
            raw = F.when(F.col(dim) == value, float(weight)).otherwise(raw)
    shares = seen.select(dim, raw.alias("raw"))
    return shares.join(F.broadcast(shares.agg(F.sum("raw").alias("all"))), F.lit(True)).select(
        dim, F.when(F.col("all") > 0, F.col("raw") / F.col("all")).otherwise(0.0).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], tolerance: float = 0.001,
         max_sweeps: int = 25) -> DataFrame:
    """``cells`` with a ``weight`` per token that meets every target distribution.

    ``cells`` holds one row per combination of the dimensions with its
    ``tokens``.  Each step rescales one dimension's factors to its targets while
    the others stand still; it stops once a sweep finds no share of the first
    dimension off by more than ``tolerance`` of its target.  Only factor tables
    are rewritten, one row per value, so a step is one small aggregation.
    """
    dims = list(targets)
    factors = {d: targets[d].select(d, F.lit(1.0).alias(f"{d}_factor")) for d in dims}

    def weighted(skip: str | None = None) -> DataFrame:
        out, weight = cells, F.lit(1.0)
        for d in dims:
            if d != skip:
                out, weight = out.join(factors[d], d), weight * F.col(f"{d}_factor")
        return out.withColumn("weight", weight)

    for sweep in range(max_sweeps):
        for d in dims:
            fitted = (weighted(skip=d).groupBy(d)
                      .agg(F.sum(F.col("tokens") * F.col("weight")).alias("mass"))
                      .join(targets[d], d).join(factors[d].withColumnRenamed(f"{d}_factor", "old"), d)
                      .select(d, F.when(F.col("mass") > 0, F.col("target") / F.col("mass"))
                              .otherwise(0.0).alias(f"{d}_factor"),
                              F.when(F.col("target") > 0, F.abs(F.col("mass") * F.col("old") / F.col("target") - 1))
                              .alias("off")))
            fitted = materialize(fitted, f"{d}-factors")
            if d == dims[0]:
                off = fitted.agg(F.max("off")).first()[0] or 0.0
            factors[d] = fitted.drop("off")
        if sweep and off <= tolerance:
            break
    return weighted()


def sampling_scale(cells: DataFrame, keep: float, max_steps: int = 30) -> float:
    """The factor by which weights become probabilities that keep ``keep`` of all tokens.

    Probabilities stop at one; each step gives the tokens still missing to the
    cells below one, until no further cell reaches it.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    scale, full_before = 0.0, -1
    for _ in range(max_steps):
        full = F.col("weight") * scale >= 1
        row = cells.agg(F.sum(F.when(full, F.col("tokens")).otherwise(0)).alias("full"),
                        F.sum(F.when(full, 0.0).otherwise(F.col("tokens") * F.col("weight")))
                        .alias("mass")).first()
        if not row["mass"] or row["full"] == full_before:
            break
        full_before = row["full"]
        scale = max(scale, (keep * total - row["full"]) / row["mass"])
    return scale


class Mix:
    """The columns that decide a document's place in the mix, and its draw.

    The draw depends on the seed, the id and the text alone: a rerun draws the
    same documents, and repeated rows share their fate.
    """

    dims = ("source", "lang", "topic")

    def __init__(self, id_col: Column, text: Column, source: Column, lang: Column, seed: int):
        self.source = F.coalesce(source, F.lit("(none)"))
        self.lang = F.coalesce(lang, F.lit("(none)"))
        self.topic = surface_topic(text_or_empty(text))
        self.tokens = count_tokens(text_or_empty(text))
        # 2**53 values, all exact as doubles, give a uniform draw in [0, 1).
        self.draw = (F.pmod(F.xxhash64(F.lit(seed), id_col, text_or_empty(text)), F.lit(2 ** 53))
                     / float(2 ** 53))


def sampling_chances(rows: DataFrame, keep: float, flatten: float,
                     wanted: Mapping[str, Mapping[str, float]] | None) -> DataFrame:
    """``source, lang, topic, probability`` for rows with those columns and ``tokens``."""
    dims = list(Mix.dims)
    cells = materialize(rows.groupBy(dims).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    targets = {d: materialize(target_shares(cells, d, flatten, (wanted or {}).get(d)), f"{d}-targets")
               for d in dims}
    weights = materialize(rake(cells, targets), "mixing-weights")
    scale = sampling_scale(weights, keep)
    return weights.select(*dims, F.least(F.lit(1.0), F.col("weight") * scale).alias("probability"))


def mix_to_targets(docs: DataFrame, keep: float = 0.7, flatten: float = 0.8,
                   wanted: Mapping[str, Mapping[str, float]] | None = None, seed: int = 17,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   lang_col: str = "lang") -> DataFrame:
    """Every document with its calibrated probability and whether it is drawn.

    ``keep`` is the share of tokens the sample should hold, ``wanted`` may give
    target weights under ``source``, ``lang`` and ``topic`` (see
    :func:`target_shares` for the default).  A null source or language is a
    value of its own, a null text counts as empty, an empty table gives no rows;
    other columns are not carried.
    Returns ``doc_id, source, lang, topic, tokens, probability, sampled``.
    """
    mix = Mix(F.col(id_col), F.col(text_col), F.col(source_col), F.col(lang_col), seed)
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), mix.source.alias("source"), mix.lang.alias("lang"),
        mix.topic.alias("topic"), mix.tokens.alias("tokens"), mix.draw.alias("draw")), "mixing-rows")
    chances = sampling_chances(rows, keep, flatten, wanted)
    return rows.join(chances, list(Mix.dims)).select(
        "doc_id", *Mix.dims, "tokens", "probability",
        (F.col("draw") < F.col("probability")).alias("sampled"))


def sample_to_targets(docs: DataFrame, keep: float = 0.7, flatten: float = 0.8,
                      wanted: Mapping[str, Mapping[str, float]] | None = None, seed: int = 17,
                      id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                      lang_col: str = "lang") -> DataFrame:
    """The documents that :func:`mix_to_targets` draws, with all their columns."""
    def of(name: str) -> Column:
        return F.col("doc")[name]

    mix = Mix(of(id_col), of(text_col), of(source_col), of(lang_col), seed)
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", mix.source.alias("source"), mix.lang.alias("lang"), mix.topic.alias("topic"))
    chances = sampling_chances(rows.withColumn("tokens", mix.tokens), keep, flatten, wanted)
    return (rows.join(chances, list(Mix.dims)).where(mix.draw < F.col("probability"))
            .select("doc.*"))
