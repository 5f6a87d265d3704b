"""As-of joins by day: each row with the nearest row of a table before or after it.

Rows are first reduced to their distinct keys and days.  Only these are sorted
together with the table, so a key that very many rows share costs no more than its
days, and the rows then find their answer by an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, table: DataFrame, keys: list[str], day: str, forward: bool = False) -> DataFrame:
    """``rows`` with the other columns of ``table``'s last row on or before their day.

    With ``forward`` it is the first row on or after it.  Both sides name ``keys`` and
    ``day`` alike, and ``table`` has one row for each.  Rows without a match, or with a null
    among these columns, stay and get nulls.
    """
    place = [*keys, day]
    values = [c for c in table.columns if c not in place]
    known = table.select(*place, F.struct(*values).alias("found"))
    asked = rows.select(*place).distinct()
    order = Window.partitionBy(*keys).orderBy(day)
    nearest = (F.first("found", ignorenulls=True).over(order.rangeBetween(Window.currentRow, Window.unboundedFollowing))
               if forward else
               F.last("found", ignorenulls=True).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    found = (asked.withColumn("asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
             .withColumn("found", nearest).where("asked").select(*place, *[F.col(f"found.{c}").alias(c) for c in values]))
    return rows.join(found, place, "left")
