"""Snapshots, copies and physical layouts of table sets.

A snapshot is a folder with one Parquet table per name plus a manifest
table recording each table's row count and schema, so a restore can be
checked against the snapshot's own record.  Copies between "databases" are
folder-to-folder writes done parents first.  Layout writes sort data by key
so that Parquet statistics let a key lookup skip all files but one.
"""

from __future__ import annotations

import json
import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.sources.store import exists, stored_bytes

MANIFEST = "_manifest"


def export_tables(tables: dict[str, DataFrame], folder: str, schema_only: bool = False) -> DataFrame:
    """Write each table to ``folder/<name>`` (no rows when ``schema_only``)
    and a manifest; returns (table_name, rows_written) read back from the
    written files."""
    spark = next(iter(tables.values())).sparkSession
    written = []
    for name, df in tables.items():
        (df.limit(0) if schema_only else df).write.mode("errorifexists").parquet(f"{folder}/{name}")
        back = spark.read.parquet(f"{folder}/{name}")
        written.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), F.col("rows_written").cast("bigint"),
            F.lit(df.schema.json()).alias("schema_json")))
    report = written[0]
    for w in written[1:]:
        report = report.unionByName(w)
    report.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}").select("table_name", "rows_written")


def same_schema(a, b) -> bool:
    """Column names and types equal, in order (nullability ignored)."""
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def restore_tables(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Copy every table of a snapshot to ``target`` and check each restored
    table's row count and schema against the manifest."""
    from pyspark.sql.types import StructType

    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    rows = []
    # The manifest has one row per table of the snapshot (a handful).
    for rec in manifest.collect():
        spark.read.parquet(f"{folder}/{rec.table_name}").write.mode("errorifexists").parquet(
            f"{target}/{rec.table_name}")
        back = spark.read.parquet(f"{target}/{rec.table_name}")
        n = back.count()
        ok = n == rec.rows_written and same_schema(back.schema, StructType.fromJson(json.loads(rec.schema_json)))
        rows.append((rec.table_name, rec.rows_written, n, ok))
    return spark.createDataFrame(rows, "table_name string, rows_expected bigint, rows_restored bigint, "
                                       "restored_ok boolean")


def clustered_write(df: DataFrame, path: str, key: str, files: int | None = None) -> str:
    """Write ``df`` range-partitioned and sorted by ``key``: every file holds
    one contiguous, non-overlapping key range, so a lookup of one key reads
    one file (min/max statistics prune the rest)."""
    n = files or max(1, df.rdd.getNumPartitions())
    df.repartitionByRange(n, key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
    return path


def write_lookup(path: str, spark: SparkSession, key: str) -> None:
    """Write which files of the table at ``path``/rows hold each value of ``key``, sorted by it, to ``path``/files."""
    rows = spark.read.parquet(f"{path}/rows").where(F.col(key).isNotNull())
    clustered_write(rows.select(key, F.col("_metadata.file_name").alias("file")).distinct(), f"{path}/files", key)


def files_with(spark: SparkSession, path: str, key: str, values: list) -> list[str]:
    """The files that hold one of the values.  There are at most as many as the table has."""
    found = spark.read.parquet(f"{path}/files").where(F.col(key).isin(values)).select("file").distinct().collect()
    return sorted(f"{path}/rows/{row.file}" for row in found)


def look_up(spark: SparkSession, path: str, key: str, values: list) -> DataFrame:
    """All rows with one of the values, read from the files that have any."""
    values = [v for v in values if v is not None]
    files = files_with(spark, path, key, values)
    rows = spark.read.parquet(*files) if files else spark.read.parquet(f"{path}/rows").limit(0)
    return rows.where(F.col(key).isin(values))


def bucketed_write(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` in buckets by ``key``.  Tables with equally many buckets are joined
    by this key where they lie."""
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay; only the catalog forgets them
    return table


def partitioned_write(df: DataFrame, path: str, column: str, sort_by: str | None = None) -> str:
    """Write ``df`` into one folder per value of ``column`` (partition
    pruning skips whole folders), each sorted by ``sort_by``.

    Rows are range-partitioned on ``(column, sort_by)``, so each task writes
    a contiguous run of folders and a value holding many rows (a busy month)
    is split over several tasks instead of landing in one.
    """
    keys = [column] + ([sort_by] if sort_by else [])
    w = df.repartitionByRange(max(1, df.rdd.getNumPartitions()), *keys).sortWithinPartitions(*keys)
    w.write.mode("errorifexists").partitionBy(column).parquet(path)
    return path


def compact(spark: SparkSession, source: str, target: str, target_bytes: int = 128 * 1024 * 1024) -> str:
    """Rewrite the table at ``source`` as ``ceil(size / target_bytes)`` files
    at ``target``; the source stays readable until the copy is complete.
    Neighbouring files are read by one task, so rows are neither shuffled nor reordered."""
    total = stored_bytes(spark, source)
    n = max(1, math.ceil(total / target_bytes))
    spark.read.parquet(source).coalesce(n).write.mode("errorifexists").parquet(target)
    return target


def time_lookup(spark: SparkSession, path: str, key: str, value) -> float:
    """Seconds to fetch the rows of one key from the table at ``path``."""
    start = time.perf_counter()
    spark.read.parquet(path).where(F.col(key) == value).count()
    return time.perf_counter() - start


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if there is anything at ``path``."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def drop_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (used to roll back a failed copy)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)
