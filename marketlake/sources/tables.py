"""Reading landed tables and small storage utilities.

Landed tables are Parquet, one dataset per name under a data folder
(``{folder}/{name}.parquet``), read with their declared schema so a drifting
file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas
from marketlake.session import prepare


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name with its declared schema."""
    prepare(spark)
    reader = spark.read
    schema = schemas.LANDED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


class Landing:
    """The landed tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file (overwriting it)."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rename_path(spark: SparkSession, path: str, to: str) -> None:
    fs, hpath = _fs(spark, path)
    if not fs.rename(hpath, _fs(spark, to)[1]):
        raise OSError(f"could not rename {path} to {to}")


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder.  Callers pass only what they wrote themselves."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
