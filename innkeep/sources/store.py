"""Writing job outputs as Parquet tables below the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.session import new_output_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", options: dict | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path`` and return the path.

    The default mode refuses to overwrite, so a job never replaces a table
    that it may still be reading.  ``options`` are those of the Parquet writer.
    """
    df.write.mode(mode).options(**options or {}).parquet(path)
    return path


def publish(df: DataFrame, name: str, path: str | None = None, options: dict | None = None) -> DataFrame:
    """Write ``df`` as a new table (a fresh folder unless ``path`` is given)
    and return the written table, read back."""
    spark = df.sparkSession
    path = path or new_output_dir(spark, name)
    write_table(df, path, options=options)
    return spark.read.parquet(path)


def _located(spark: SparkSession, path: str):
    """The file system that a path names, and the path as it takes it."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    store, p = _located(spark, path)
    return store.exists(p)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of a table's files, as the file system reports it."""
    store, p = _located(spark, path)
    return store.getContentSummary(p).getLength()
