"""I-Match fingerprints over randomised lexicon subsets.

The lexicon holds the terms within a band of inverse document frequency: neither
so common that every text has them nor so rare that they may be noise.  A text's
distinct lexicon terms are sorted and hashed once for each of several random
subsets of the lexicon; texts that share many terms agree on many subsets.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import materialize, text_or_empty
from marketlake.llm.words import mix, word_hashes

SUBSETS = 24
#: Neighbouring lexicon densities in each fingerprint, from one or two terms a subset down.
DEPTHS = 3
#: Random multipliers' seeds, one per subset.
SEEDS = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64))
EMPTY = "0000"
WIDTH = len(EMPTY)


def lexicon(docs: DataFrame, low_idf: float = 1.6, high_idf: float = 7.0,
            text_col: str = "text") -> np.ndarray:
    """Sorted hashes of the terms whose ``ln(documents / frequency)`` lies in the band.

    Frequencies count all documents.  A term in the band is in at least
    ``exp(-high_idf)`` of them, so the lexicon holds at most the mean number of
    distinct terms per document times ``exp(high_idf)``, however large the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(np.unique(word_hashes(text)).tolist())
                if len(seen) > 1_000_000:
                    yield frame(seen)
                    seen.clear()
        yield frame(seen)

    def frame(seen: Counter[int]) -> pd.DataFrame:
        terms = np.fromiter(seen.keys(), np.uint64, len(seen)).view(np.int64)
        return pd.DataFrame({"term": terms, "n": np.fromiter(seen.values(), np.int64, len(seen))})

    total = docs.count()
    counts = (docs.select(text_or_empty(text_col).alias("text"))
              .mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")))
    band = materialize(counts.where(F.col("n").between(total * math.exp(-high_idf),
                                                       total * math.exp(-low_idf))).select("term"),
                       "lexicon")
    return np.sort(band.toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint(text: str, terms: np.ndarray) -> str:
    """A text's level and its subset hashes at that level and the two after it.

    At level n a subset keeps each lexicon term with chance 2**-n.  The level
    follows the number of the text's terms, so that a subset holds one or two of
    them: one changed term then spoils few hashes.  Texts have a level in common unless
    one has several times the other's terms.  A text without lexicon terms is taken with all its terms,
    one without words gets only empty hashes.
    """
    words = np.unique(word_hashes(text))
    if len(terms):
        known = words[terms[np.minimum(np.searchsorted(terms, words), len(terms) - 1)] == words]
        words = known if len(known) else words
    level = max(len(words), 1).bit_length() - 1
    hashes = []
    draws = mix(words[None, :] ^ SEEDS[:, None])
    for depth in range(level, level + DEPTHS):
        chosen = draws < np.uint64(min(2 ** (64 - depth), 2 ** 64 - 1))
        for subset in chosen:
            picked = words[subset]
            hashes.append(f"{xxhash.xxh64_intdigest(picked.tobytes()) % 65535 + 1:04x}"
                          if len(picked) else EMPTY)
    return f"{level:02x}" + "".join(hashes)


def likeness(a: str | None, b: str | None) -> float:
    """Share of equal subset hashes, 0 to 1, where either text has terms in the subset."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    same = either = 0
    levels = int(a[:2], 16), int(b[:2], 16)
    for depth in range(max(levels), min(levels) + DEPTHS):
        parts = [text[2 + (depth - level) * SUBSETS * WIDTH:][:SUBSETS * WIDTH]
                 for text, level in zip((a, b), levels, strict=True)]
        for i in range(0, SUBSETS * WIDTH, WIDTH):
            x, y = parts[0][i:i + WIDTH], parts[1][i:i + WIDTH]
            either += x != EMPTY or y != EMPTY
            same += x == y != EMPTY
    return same / either if either else 0.0


def fingerprint_column(docs: DataFrame, terms: np.ndarray, text: Column) -> Column:
    """Fingerprints of a text column of ``docs``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shared.value) for t in texts], dtype=object)

    return run(text_or_empty(text))


def likeness_column(a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(left, right, strict=True)], dtype=float)

    return run(a, b)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          low_idf: float = 1.6, high_idf: float = 7.0) -> DataFrame:
    """``doc_id, fingerprint`` of every whole text, with a lexicon from all of them.

    Equal texts get equal fingerprints.  Rows stand alone, so nulls and repeats
    pass through; an empty table gives no rows; other columns are not carried.
    """
    terms = lexicon(docs, low_idf, high_idf, text_col)
    return docs.select(F.col(id_col).alias("doc_id"),
                       fingerprint_column(docs, terms, F.col(text_col)).alias("fingerprint"))
