"""String helpers: white-space trimming, blank tests and symbol normalization.

Spark's ``trim`` removes spaces only; user input also carries tabs, new
lines and other Unicode white space, so trimming here is regex based.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.numeric import col_

# Unicode white space plus the ASCII separators (0x1c-0x1f) that
# Python's str.strip also removes.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text (never NULL)."""
    c = col_(c)
    return c.isNull() | (strip_ws(c) == "")


def non_blank(c: Column | str) -> Column:
    """The trimmed text, NULL when it is blank."""
    t = strip_ws(c)
    return F.when(t != "", t)


def normalize_symbol(c: Column | str) -> Column:
    """Ticker symbols are compared trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def normalize_user(c: Column | str, default: str = "default") -> Column:
    """A blank user id stands for the anonymous user, stored under ``default``."""
    t = strip_ws(c)
    return F.when(c_is_blank(t), F.lit(default)).otherwise(t)


def c_is_blank(t: Column) -> Column:
    return t.isNull() | (t == "")


def collapse_ws(c: Column | str) -> Column:
    """Trim and collapse every run of white space to one space."""
    return strip_ws(F.regexp_replace(col_(c), rf"(?U){_WS}+", " "))


# Punctuation stripped from both ends of a token (Python's string.punctuation).
EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PUNCT_CLASS = "[" + "".join("\\" + ch for ch in EDGE_PUNCTUATION) + "]"


def tokens(c: Column | str) -> Column:
    """Split on white space and strip edge punctuation; empty tokens dropped.

    Edge punctuation is removed from the whole text in one regex pass (runs
    of punctuation touching white space or the ends), then the text is split.
    """
    edges = (rf"(?U)(?:^|(?<={_WS})){_PUNCT_CLASS}+|{_PUNCT_CLASS}+(?=(?:{_WS}|$))")
    stripped = F.regexp_replace(strip_ws(col_(c)), edges, "")
    return F.filter(F.split(stripped, rf"(?U){_WS}+"), lambda t: t != "")
