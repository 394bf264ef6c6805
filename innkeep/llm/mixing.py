"""Mixing sources to target weights by repeating documents at random.

Each source has a target share of the mix.  Its share over its size gives the
mean number of times its documents are repeated.  A document's own number is
drawn from the Poisson distribution with that mean, by inverting it at a value
hashed from the document's id, so a repeated run draws the same mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.sources.store import publish
from innkeep.sources.tables import read_table


def poisson_cdf(rate: float) -> np.ndarray:
    """The chances of at most 0, 1, 2, ... events, up to where they reach 1."""
    counts = np.arange(int(rate + 12 * rate**0.5) + 30)
    logs = counts * np.log(rate) - rate - np.cumsum(np.log(np.maximum(counts, 1)))
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def cdf_of(rates: pd.Series) -> pd.Series:
    return rates.map(poisson_cdf)


def source_rates(docs: DataFrame, weight: Column | None = None, factor: float = 1.0,
                 source: str = "source", text: str = "text") -> DataFrame:
    """The table of sources: name, size in characters, target share and mean repetitions.

    ``weight`` is an expression over ``name`` and ``size``, by default the square
    root of the size; shares are weights over their sum.  The mix has ``factor``
    times the characters of ``docs``.  Rows without a source form one of their
    own; a source with no characters keeps one copy of each document on average.
    """
    sizes = publish(
        docs.groupBy(F.col(source).alias("name")).agg(F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("size"))
        .withColumn("weight", F.sqrt("size") if weight is None else weight), "source-sizes")
    size, weights = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(float(weights or 1))
    return sizes.select("name", "size", share.alias("share"),
                        F.when(F.col("size") > 0, share * float(size or 0) * factor / F.col("size"))
                        .otherwise(1.0).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, key: str = "doc_id",
                source: str = "source") -> DataFrame:
    """Repeat each document by its Poisson number and shuffle all copies.

    Returns the columns of ``docs`` and ``copy_no``, counted from 1, in random
    order over all partitions.  ``rates`` has name and rate; a source that it
    lacks, or with a rate of 0 or less, is left out.  Rows with equal ids draw
    the same number, as do all rows without an id.  A column of ``docs`` that is
    named copy_no is replaced.
    """
    chances = rates.where("rate > 0").select("name", cdf_of(F.col("rate").cast("double")).alias("cdf"))
    drawn = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("own"), F.col(key).alias("key"),
                       drawn.alias("drawn"),
                       # Documents without an id are shuffled by where they stand.
                       F.when(F.col(key).isNull(), F.monotonically_increasing_id()).alias("row"))
    number = F.size(F.filter("cdf", lambda chance: chance <= F.col("drawn")))
    copies = (rows.join(chances, F.col("own").eqNullSafe(F.col("name"))).withColumn("number", number)
              .where("number > 0").withColumn("copy_no", F.explode(F.sequence(F.lit(1), "number")))
              .withColumn("place", F.xxhash64("key", "row", "copy_no", F.lit(seed + 1))))
    return copies.repartition("place").sortWithinPartitions("place").select(
        *(F.col("doc").getField(c).alias(c) for c in docs.columns if c != "copy_no"), "copy_no")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus with its sources mixed by the square roots of their sizes."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, source_rates(docs))
