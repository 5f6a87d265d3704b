"""Document quality by hierarchical empirical Bayes.

A classifier judges each text alone.  Sites differ in how much of what they
publish is good, so its evidence is combined with a prior from the document's
host and path.  Those priors are posteriors themselves: a path with few documents
is drawn towards its host, a host with few towards all documents, and the data
say how strongly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import materialize, small_batches, text_or_empty

FEATURES = ("upper", "digit", "symbol", "space", "other", "repeated", "distinct", "word_length",
            "log_words")
#: Evidence of one text is held within these odds, so that no feature value is proof.
MAX_LOGIT = 12.0

_KIND = np.full(256, 3)  # other punctuation and control characters count as symbols
_KIND[[c for c in range(256) if chr(c).islower() or c >= 128]] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[9, 10, 11, 12, 13, 32]] = 4
_KIND[[ord(c) for c in ".,;:'\"-()?"]] = 5


def text_features(text: str) -> list[float]:
    """Shares of character kinds, repetition and word statistics of a whole text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=6) / len(data)
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False)) / len(words)
    return [kinds[1], kinds[2], kinds[3], kinds[4], kinds[5], repeated,
            len(set(words)) / len(words), min(len(data) / len(words), 50.0), float(np.log(len(words)))]


def fit_logistic(features: np.ndarray, good: np.ndarray, ridge: float = 1.0,
                 steps: int = 30) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression by Newton steps: weights and intercept.

    With labels of one kind or none at all, the weights are zero and the
    intercept gives the smoothed share of good labels.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    start = float(np.log(share / (1 - share)))
    if not 0 < good.sum() < len(good):
        return np.zeros(len(FEATURES)), start
    mean, spread = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    penalty = np.diag([ridge] * len(FEATURES) + [0.0])
    beta = np.zeros(x.shape[1])
    beta[-1] = start
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty,
                               x.T @ (good - p) - penalty @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    weights = beta[:-1] / spread
    return weights, float(beta[-1] - weights @ mean)


def train_text_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                          id_col: str = "doc_id", text_col: str = "text",
                          label_col: str = "quality") -> tuple[np.ndarray, float]:
    """Fit the text classifier on at most ``max_rows`` labelled documents.

    The sample is the lowest hashes of the ids, the same at every run.  Rows with
    a null id or label are left out.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # Texts stay on the executors; only the features of the sample come here.
    texts = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "doc_id")
            .select(feature_column(F.col("text")).alias("features"), "good").toPandas())
    features = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit_logistic(features, rows["good"].to_numpy(float))


def feature_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return run(text)


def evidence_column(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """The classifier's log odds that a text is good."""
    weights, intercept = model

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))
        return pd.Series(np.clip(features @ weights + intercept, -MAX_LOGIT, MAX_LOGIT))

    return run(text)


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def prior_strength(groups: DataFrame, parent_mean: Column) -> float:
    """How many documents a group's parent counts for, from the spread of the groups.

    Method of moments for a beta distribution: the less groups differ beyond what
    their sizes explain, the stronger the pull towards the parent.
    """
    row = groups.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - parent_mean, 2)).alias("between"),
        F.sum(F.col("n") * parent_mean * (1 - parent_mean)).alias("noise")).first()
    if not row["n"] or row["groups"] < 2:
        return 1000.0
    noise = row["noise"] / row["n"]
    spare = row["between"] - row["groups"] * noise
    variance = spare / (row["n"] - row["squares"] / row["n"]) if row["n"] ** 2 > row["squares"] else 0.0
    return float(min(max(noise / variance - 1, 1.0), 1000.0)) if variance > 0 else 1000.0


def site_priors(scores: DataFrame) -> DataFrame:
    """``host, path, global_prior, host_prior, path_prior`` from ``host, path, chance`` rows."""
    paths = materialize(scores.groupBy("host", "path").agg(
        F.sum("chance").alias("good"), F.count("*").cast("double").alias("n")), "path-totals")
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = ((total["good"] or 0.0) + 0.5) / ((total["n"] or 0.0) + 1)
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    pull = prior_strength(hosts, F.lit(overall))
    hosts = materialize(hosts.select(
        "host", ((F.col("good") + pull * overall) / (F.col("n") + pull)).alias("host_prior")), "host-priors")
    joined = paths.join(hosts, "host")
    pull = prior_strength(joined, F.col("host_prior"))
    return materialize(joined.select(
        "host", "path", F.lit(overall).alias("global_prior"), "host_prior",
        ((F.col("good") + pull * F.col("host_prior")) / (F.col("n") + pull)).alias("path_prior")),
        "site-priors")


def _judged(docs: DataFrame, labels: DataFrame, max_rows: int, id_col: str, text_col: str,
            host_col: str, path_col: str) -> DataFrame:
    """``doc, host, path, evidence`` rows, the evidence being log odds of the text alone."""
    model = train_text_classifier(small_batches(docs), labels, max_rows, id_col, text_col)
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.select(
        "doc", F.coalesce(F.col("doc")[host_col].cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.col("doc")[path_col].cast("string"), F.lit("")).alias("path"),
        evidence_column(text_or_empty(F.col("doc")[text_col]), model).alias("evidence"))


def _combined() -> Column:
    """The text's evidence with the global prior in it replaced by the path's."""
    odds = F.col("evidence") - logit(F.col("global_prior")) + logit(F.col("path_prior"))
    return 1 / (1 + F.exp(-odds))


def _chance() -> Column:
    return (1 / (1 + F.exp(-F.col("evidence")))).alias("chance")


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                    max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """The probability that each document is good, and whether it is kept.

    ``labels`` has ``quality`` 0 or 1 for some ids.  The host may be any column
    that names a site, the path any that names a section of it.  Null hosts and
    paths form a site and a section of their own; a null or blank text has no
    features, so the classifier's intercept and the site decide.  Repeated rows
    each count and get the same score.  Without labels every document is kept.
    Returns ``doc_id, host, path, text_score, host_prior, path_prior, quality, kept``.
    """
    judged = _judged(docs, labels, max_rows, id_col, text_col, host_col, path_col)
    scores = materialize(judged.select(F.col("doc")[id_col].alias("doc_id"), "host", "path",
                                       "evidence", _chance()), "text-scores")
    return (scores.join(site_priors(scores), ["host", "path"])
            .select("doc_id", "host", "path", F.col("chance").alias("text_score"), "host_prior",
                    "path_prior", _combined().alias("quality"))
            .withColumn("kept", F.col("quality") >= threshold))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, max_rows: int = 20_000,
              id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
              path_col: str = "lang") -> DataFrame:
    """The documents that :func:`score_documents` keeps, with all their columns.

    Texts are read twice rather than shuffled: once for the sites' totals, once
    for the verdicts.
    """
    judged = _judged(docs, labels, max_rows, id_col, text_col, host_col, path_col)
    priors = site_priors(judged.select("host", "path", _chance()))
    return judged.join(priors, ["host", "path"]).where(_combined() >= threshold).select("doc.*")
