"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import small_batches, text_or_empty

#: How the vocabulary's training split text into pieces before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Longer texts are cut before the split pattern runs over them.
SEGMENT_CHARS = 50_000

#: Unicode's White_Space characters, which the split pattern calls \\s.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: White space always starts a new piece after a character that is none.
SAFE_CUT = re.compile(f"(?<=[^{WHITE}])(?=[{WHITE}])")

#: One piece of very much white space, on which the library's matcher runs out of stack.
LONG_WHITE = re.compile(f"[{WHITE}]{{5000,}}(?![^{WHITE}])")

ENCODINGS: dict[str, tuple[tiktoken.Encoding, tiktoken.Encoding]] = {}


def read_rank_file(path: str) -> bytes:
    """The rank file's bytes, read on the driver and sent along with the tasks."""
    return Path(path).read_bytes()


def build_encoding(rank_file: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The rank file's encoding, and one that takes any text as a single piece.

    Both are built once per Python process.
    """
    name = hashlib.sha256(rank_file).hexdigest()
    if name not in ENCODINGS:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        ENCODINGS[name] = tuple(
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for pattern in (SPLIT_PATTERN, r"(?s:.+)"))
    return ENCODINGS[name]


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a text where the split pattern always ends a piece.

    A stretch without such a boundary stays whole, however long it is.
    """
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tuple[tiktoken.Encoding, tiktoken.Encoding], text: str) -> np.ndarray:
    """Token ids of a text; control strings in it are ordinary text."""
    pieces, whole = encoding
    ids, start = [], 0
    for white in LONG_WHITE.finditer(text):
        ids += [pieces.encode_ordinary(part) for part in segments(text[start:white.start()])]
        ids.append(whole.encode_ordinary(white.group()))
        start = white.end()
    ids += [pieces.encode_ordinary(part) for part in segments(text[start:])]
    return np.concatenate([np.asarray(part, dtype="<u4") for part in ids])


def decode(encoding: tuple[tiktoken.Encoding, tiktoken.Encoding], ids: np.ndarray) -> bytes:
    """The raw bytes of the ids; they need not be valid UTF-8 on their own."""
    return encoding[0].decode_bytes(ids.tolist())


def encode_texts(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, ids`` with the token ids of every whole text.

    A null text counts as empty and has no ids.  Each row stands alone: nulls
    and repeats in ``id_col`` pass through.  Other columns are not carried.
    """
    @F.pandas_udf("array<int>")
    def run(texts: pd.Series) -> pd.Series:
        encoding = build_encoding(rank_file)
        return pd.Series([encode(encoding, text).astype("int32") for text in texts], dtype=object)

    return small_batches(docs).select(F.col(id_col).alias("doc_id"), run(text_or_empty(text_col)).alias("ids"))


def decode_tokens(tokens: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id, data`` with the bytes that each row's ``ids`` stand for."""
    @F.pandas_udf("binary")
    def run(rows: pd.Series) -> pd.Series:
        encoding = build_encoding(rank_file)
        return pd.Series([decode(encoding, ids) for ids in rows], dtype=object)

    return tokens.select("doc_id", run("ids").alias("data"))


def round_trip_digests(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return digests of both results.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the decoded bytes.  Nulls and repeats as in
    :func:`encode_texts`.  Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(texts: pd.Series) -> pd.DataFrame:
        encoding = build_encoding(rank_file)
        out = []
        for text in texts:
            ids = encode(encoding, text)
            out.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                        hashlib.sha256(decode(encoding, ids)).hexdigest()))
        return pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return (small_batches(docs).select(F.col(id_col).alias("doc_id"), run(text_or_empty(text_col)).alias("digests"))
            .select("doc_id", "digests.*"))
