"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(col: str | Column) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, with at most 500 rows a batch going to Python from now on.

    Whole texts are long, and Spark's default of 10,000 a batch would have every
    Python worker hold some dozen MB several times over.
    """
    conf = df.sparkSession.conf
    size = int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    if not 0 < size <= 500:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return df


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path never used before, in the shared folder of ``spark.checkpoint.dir``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/marketlake-llm/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a recomputation,
    and gives the planner the table's true size for its choice of joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
