"""A key that most rows share is spread over several tasks when its rows are joined."""

import pytest
from pyspark.sql import functions as F

from innkeep.operators import changes as CH
from innkeep.operators import quality as Q

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def skew(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


JOBS = {
    "repaired references": lambda rows, keys: Q.null_dangling(rows, [("ref", keys, "id")]),
    "remapped references": lambda rows, keys: Q.remap_refs(rows, "ref", keys.select(F.col("id").alias("_old"), F.lit(7).alias("_new"))),
    "cascading delete": lambda rows, keys: CH.cascade_delete(rows, "ref", keys.where("id != 7"), "id"),
    "references set to null": lambda rows, keys: CH.cascade_set_null(rows, "ref", keys, "id"),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_rows_of_a_hot_key_lie_in_several_tasks(skew, job):
    rows = skew.range(0, 200_000, 1, 16).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("ref"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    keys = skew.range(0, 200_000, 1, 4)
    tasks = job(rows, keys).groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.max("text")).collect()
    assert max(row.n for row in tasks) < 100_000
