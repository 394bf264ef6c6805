"""Session helpers: where jobs may write, and the settings they expect."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry.  ANSI mode stays on (Spark's default),
# timestamps are interpreted in UTC, AQE re-plans joins and coalesces
# partitions at run time, and skewed sort-merge joins are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them below this
    folder, which on a cluster must be visible to every executor.  Only a
    session that runs in a single process may leave the setting out; it gets a
    temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir() or path
    if not path and re.fullmatch(r"local(\[.*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="innkeep-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/innkeep/{name}-{uuid.uuid4().hex[:12]}"
