"""Tables the jobs write: versioned snapshots and date-partitioned tables.

No table format (Delta, Iceberg) is assumed, only Parquet on a shared file
system, so replacing a table never overwrites the files a reader may be
reading:

* ``VersionedTable``: each write is a new ``v=<n>`` folder; readers take the
  newest complete one (Spark writes ``_SUCCESS`` last).
* ``PartitionedTable``: one folder per date; a write replaces exactly the
  dates present in the written rows (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import prepare
from marketlake.sources.tables import list_children, path_exists


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = prepare(spark)
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    out.append(int(name[2:]))
        return sorted(out)

    def latest_path(self) -> str | None:
        v = self.versions()
        return f"{self.path}/v={v[-1]}" if v else None

    def read(self, schema: str | None = None) -> DataFrame | None:
        p = self.latest_path()
        if p is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(p)

    def write(self, df: DataFrame) -> str:
        v = self.versions()
        target = f"{self.path}/v={(v[-1] + 1) if v else 0}"
        df.write.mode("overwrite").parquet(target)
        return target


class PartitionedTable:
    def __init__(self, spark: SparkSession, path: str, partition_col: str = "date"):
        self.spark = prepare(spark)
        self.path = path.rstrip("/")
        self.partition_col = partition_col

    def exists(self) -> bool:
        """Whether any partition is there; an empty write leaves only a folder."""
        return bool(self.partitions())

    def read(self) -> DataFrame | None:
        if not self.exists():
            return None
        return self.spark.read.parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df``; others stay as they are.
        An empty ``df`` writes nothing."""
        # The row hash splits a date that is large for one task; small dates
        # next to each other still share one.
        (df.repartitionByRange(self.partition_col, F.xxhash64(*df.columns)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partition_col).parquet(self.path))

    def partitions(self) -> list[str]:
        prefix = f"{self.partition_col}="
        return [n[len(prefix):] for n in list_children(self.spark, self.path)
                if n.startswith(prefix)]
