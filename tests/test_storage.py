import collections

import pytest
from pyspark.sql import functions as F
from innkeep.plans.reports import booking_revenue
from tests.oracle import rows_of


def test_reconcile_catches_planted_change(spark, odd):
    from innkeep.operators.quality import multiset_difference
    b = spark.read.parquet(f"{odd}/bookings.parquet")
    assert multiset_difference(b, b).count() == 0
    changed = b.withColumn("country_id", F.when(F.col("booking_id") == 1087, F.lit(-1)).otherwise(F.col("country_id")))
    d = multiset_difference(b, changed).collect()
    assert {r.side for r in d} == {"source", "target"}


def test_compaction_packs_files(spark, tmp_path):
    from innkeep.sources import snapshots, store
    source, target = str(tmp_path / "many"), str(tmp_path / "few")
    spark.range(0, 20_000, 1, 20).write.parquet(source)
    half = store.stored_bytes(spark, source) // 2 + 1
    snapshots.compact(spark, source, target, half)
    files = spark.read.parquet(target).select("_metadata.file_path").distinct().count()
    assert files == 2 and rows_of(spark.read.parquet(target)) == rows_of(spark.range(20_000))


def test_partitioned_write_splits_a_busy_month(spark, tmp_path):
    import datetime as dt
    import os

    from innkeep.sources.snapshots import partitioned_write
    # made-up stays: most of them arrive in one month
    rows = [(i, dt.datetime(2026, 6, 1) + dt.timedelta(minutes=i) if i % 10 else dt.datetime(2026, 1 + i % 12, 3))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "booking_id bigint, arrival timestamp_ntz").repartition(4)
    df = df.withColumn("arrival_month", F.date_format("arrival", "yyyy-MM"))
    path = str(tmp_path / "by_month")
    partitioned_write(df, path, "arrival_month", "arrival")
    june = [f for f in os.listdir(os.path.join(path, "arrival_month=2026-06")) if f.endswith(".parquet")]
    assert len(june) > 1
    back = spark.read.parquet(path)
    assert back.count() == len(rows)
    assert rows_of(back.select("booking_id", "arrival")) == rows_of(df.select("booking_id", "arrival"))
