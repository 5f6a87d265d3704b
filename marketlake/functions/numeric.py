"""Numeric helpers shared by the operators.

Rounding is half away from zero on the decimal value a user sees: Spark's
``round`` turns a double into its shortest decimal form and rounds that
half-up, and rounds decimals exactly, so ``round_half(2.675, 2)`` is 2.68.
Means of prices and money products are computed as decimals so that exact
ties (frequent for means of cent prices) round the same way everywhere.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Prices carry at most a handful of decimals; 24 digits with 8 decimals keep
# sums of thousands of them exact, and leave room for Spark's avg (+4 digits).
PRICE_DECIMAL = DecimalType(24, 8)
# Money factors (price, shares, cost) as decimal(18, 6): a product keeps all
# 12 decimals within Spark's 38-digit limit, so it is exact before rounding.
MONEY_DECIMAL = DecimalType(18, 6)
PRODUCT_DECIMAL = DecimalType(38, 12)
# Leaves room to count a ratio's last place without losing decimals.
RATIO_DECIMAL = DecimalType(31, 12)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as a double."""
    return F.round(col_(c), places).cast("double")


NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def plain_number(c: Column | str) -> Column:
    """The text if it writes a plain number; casts alone also take ``3D``, ``1.5f`` or ``nan``."""
    return F.when(col_(c).rlike(NUMBER), col_(c))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is NULL or 0 (never raises)."""
    return F.when(den != 0, F.try_divide(num, den))


def to_decimal(c: Column | str, dtype: DecimalType = PRICE_DECIMAL) -> Column:
    return col_(c).cast(dtype)


def exact_product(a: Column | str, b: Column | str) -> Column:
    """``a * b`` for money: exact when both factors fit MONEY_DECIMAL.

    Finer or larger factors (fractions of a share, very large holdings) are
    multiplied as doubles, so none is cut and none stops a job.
    """
    a, b = col_(a), col_(b)
    exact = [c.try_cast(MONEY_DECIMAL) for c in (a, b)]
    fits = F.lit(True)
    for c, d in zip((a, b), exact, strict=True):
        fits = fits & F.coalesce(d.cast("double") == c.cast("double"), F.lit(False))
    return F.when(fits, (exact[0] * exact[1]).try_cast(PRODUCT_DECIMAL)).otherwise(
        (a.cast("double") * b.cast("double")).try_cast(PRODUCT_DECIMAL))


def percent_of(part: Column, whole: Column, places: int) -> Column:
    """``part / whole * 100`` rounded half away from zero once; 0 for a zero whole.

    Whole units of the last place are counted exactly, as a decimal quotient is
    itself rounded and would be rounded twice.
    """
    n, d = (F.abs(c).try_cast(RATIO_DECIMAL) for c in (part, whole))
    ratio = F.try_divide(part.cast("double"), whole.cast("double")) * 100
    steps = 10 ** places
    units = F.call_function("div", n * F.lit(Decimal(200 * steps)) + d, d * F.lit(Decimal(2)))
    exact = F.signum(part.cast("double")) * F.signum(whole.cast("double")) * units / F.lit(float(steps))
    return (F.when(whole == 0, F.lit(0.0))
            .when(n.isNotNull() & d.isNotNull() & (F.abs(ratio) < 1e12), exact)
            .otherwise(F.round(ratio, places)))
