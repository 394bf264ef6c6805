"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.store import publish


# No part of a node's rows is larger than about this share of all rows.
PARTS = 200


def with_group(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """The rows (node, other) with the columns of their node's row in ``groups``, which has
    its number of rows in ``n``.

    The rows of a large node are dealt to several parts.  Of ``total`` rows, at most ``PARTS``
    nodes can have more than one part, so these are broadcast."""
    parts = F.floor(F.col("n") * PARTS / F.lit(total)) + 1
    large = groups.select("node", parts.alias("parts")).where("parts > 1")
    dealt = rows.join(F.broadcast(large), "node", "left").select(
        "node", "other", F.pmod(F.xxhash64("other"), F.coalesce("parts", F.lit(1))).alias("part"))
    copies = groups.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("n")
    return dealt.join(copies, ["node", "part"]).drop("part")


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (node, other), the smallest node that it is connected with.

    In each round all neighbours above a node are linked to the smallest one,
    then all below; both keep what is connected.  Stars remain when nothing
    changes, after a number of rounds that grows with the logarithm of the
    longest path.  Rows with a null end are left out; a node linked only with
    itself isn't returned.
    """
    high, low = F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    links = publish(links.where("node != other").select(high, low).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        state = now
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n")).withColumn(
            "least", F.least("node", "least"))
        larger = (with_group(both, least, 2 * now[0]).where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")))
        tops = larger.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n"))
        smaller = (with_group(larger, tops, now[0]).where("other != least")
                   .select(F.col("other").alias("node"), F.col("least").alias("other"))
                   .unionByName(tops.select("node", F.col("least").alias("other"))).distinct())
        links = publish(smaller, "links")
