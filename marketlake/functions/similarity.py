"""String similarity for misspelt names: the gestalt pattern-matching ratio
``2M / (len(a) + len(b))`` of :class:`difflib.SequenceMatcher`, where M
counts the characters matched by repeatedly taking the longest common block.

It is evaluated as an Arrow-batched pandas UDF on *distinct* tokens only;
callers join the scores back to their rows.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b).ratio()


def best_match(token: str, candidates: list[str]) -> tuple[int, float]:
    """Index and score of the best candidate; ties go to the earlier one."""
    best_i, best_s = -1, -1.0
    for i, c in enumerate(candidates):
        s = ratio(token, c)
        if s > best_s:
            best_i, best_s = i, s
    return best_i, best_s


def best_match_column(tokens: Column, candidates: list[str]) -> Column:
    """Struct ``(idx, score)`` of each token's best candidate (1-based idx)."""
    cands = list(candidates)

    @F.pandas_udf("idx INT, score DOUBLE")
    def _score(s: pd.Series) -> pd.DataFrame:
        out = [best_match(t, cands) if isinstance(t, str) and cands else (-1, 0.0) for t in s]
        return pd.DataFrame({"idx": [i + 1 for i, _ in out], "score": [v for _, v in out]})

    return _score(tokens)
