"""Data-quality operators: orphans, duplicates, deduplication with key
remapping, secret hashing and table statistics.

Every check is a join or an aggregate, so it runs as a distributed plan:
orphan checks are anti joins against the distinct parent keys, duplicate
checks are map-side combined aggregates, and remapping joins a key map that
has one row per old key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators.ordering import with_group_min
from innkeep.sources.store import publish


def find_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str,
                 exempt: Iterable = ()) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no ``pk`` in ``parent``.

    Values in ``exempt`` (an "unset" marker such as 0) are never orphans.
    The parent's keys may repeat: an anti join needs no distinct ones, and
    Spark can split a skewed join only if they come straight from a shuffle.
    """
    keys = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    c = child.where(F.col(fk).isNotNull())
    exempt = list(exempt)
    if exempt:
        c = c.where(~F.col(fk).isin(exempt))
    return c.join(keys, c[fk] == keys["_pk"], "left_anti")


def null_dangling(child: DataFrame, refs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Next state of ``child``: each reference ``fk`` with no parent becomes NULL.

    ``refs`` lists ``(fk, parent, pk)``.  Each parent contributes its
    distinct keys with a marker; a left join keeps every child row exactly
    once, repeats included.  The keys are written as a table first: Spark
    then knows whether they are few enough to broadcast, and can otherwise split the rows
    of a key that many children share.
    """
    out = child
    cols = child.columns
    for n, (fk, parent, pk) in enumerate(refs):
        mark = f"_hit{n}"
        keys = publish(parent.select(F.col(pk).alias(f"_k{n}")).where(F.col(f"_k{n}").isNotNull()).distinct(), "keys") \
            .withColumn(mark, F.lit(True))
        out = out.join(keys, out[fk] == keys[f"_k{n}"], "left")
        out = out.withColumn(fk, F.when(F.col(mark), F.col(fk)).otherwise(F.lit(None).cast(child.schema[fk].dataType)))
        out = out.drop(f"_k{n}", mark)
    return out.select(*cols)


def duplicate_keys(df: DataFrame, key: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by two or more rows, with their number of rows."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def duplicate_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Fully identical rows occurring more than once, with their count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def survivors(df: DataFrame, natural_key: Sequence[str], id_col: str) -> DataFrame:
    """One row per natural key (NULL equal to NULL) with its smallest id."""
    return df.groupBy(*natural_key).agg(F.min(id_col).alias("_survivor"))


def remap_map(df: DataFrame, natural_key: Sequence[str], id_col: str) -> DataFrame:
    """Map ``old id -> surviving id`` for every id that is not a survivor.

    An id held by rows of several natural keys maps to the smallest of those
    keys' survivors.  The map has one row per old id.  Each row learns its
    key's survivor through ``with_group_min``, so a natural key shared by a
    large share of the rows (one address copied many times) is spread over
    several tasks instead of being joined in one.
    """
    rows = with_group_min(df.select(id_col, *natural_key), list(natural_key), id_col, "_survivor")
    m = rows.groupBy(F.col(id_col).alias("_old")).agg(F.min("_survivor").alias("_new"))
    return m.where(F.col("_old") != F.col("_new"))


def remap_refs(child: DataFrame, fk: str, mapping: DataFrame) -> DataFrame:
    """Point ``child.fk`` at the surviving id; other values stay.  The mapping is
    written first, as in ``null_dangling``."""
    cols, mapping = child.columns, publish(mapping, "key-map")
    j = child.join(mapping, child[fk] == mapping["_old"], "left")
    return j.withColumn(fk, F.coalesce(F.col("_new"), F.col(fk))).select(*cols)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per ``key`` (NULL equal to NULL) by the ascending ``order``.

    ``min`` over a struct is a map-side combined aggregate, so a key holding
    many rows never has to be gathered in one task.
    """
    rest = [c for c in df.columns if c not in key]
    ordered = list(order) + [c for c in rest if c not in order]
    agg = df.groupBy(*key).agg(F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first"))
    return agg.select(*key, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def is_unhashed(password: Column) -> Column:
    """NULL, or shorter than a 64-character hex digest in UTF-8 bytes."""
    return password.isNull() | (F.octet_length(password) < 64)


def hash_plaintext(df: DataFrame, secret: str, touched: str | None = None, now: Column | None = None) -> DataFrame:
    """Replace plain-text secrets (non-empty, under 64 bytes) by their SHA-256
    hex digest; refresh ``touched`` on those rows.  Idempotent: digests are
    64 bytes long and are left alone."""
    plain = F.col(secret).isNotNull() & (F.col(secret) != "") & (F.octet_length(F.col(secret)) < 64)
    out = df.withColumn("_plain", plain)
    if touched is not None:
        now = now if now is not None else F.current_timestamp()
        out = out.withColumn(touched, F.when(F.col("_plain"), now.cast(df.schema[touched].dataType)).otherwise(F.col(touched)))
    out = out.withColumn(secret, F.when(F.col("_plain"), F.sha2(F.col(secret), 256)).otherwise(F.col(secret)))
    return out.select(*df.columns)


def multiset_difference(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between two tables.

    Copies are counted per side with one aggregate over the union, so the
    comparison is a single shuffle; NULL equals NULL.
    """
    cols = source.columns
    u = source.withColumn("_side", F.lit(1)).unionByName(target.select(*cols).withColumn("_side", F.lit(-1)))
    g = u.groupBy(*cols).agg(F.sum("_side").alias("_d")).where(F.col("_d") != 0)
    return g.select(
        F.when(F.col("_d") > 0, F.lit("source")).otherwise(F.lit("target")).alias("side"),
        *cols,
        F.abs("_d").cast("bigint").alias("copies"),
    )
