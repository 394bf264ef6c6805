"""Global order numbers without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These helpers instead sort with a range-partitioned ``orderBy``, tag each row
with its partition and its index inside the partition
(``monotonically_increasing_id`` keeps both, in order), cut the lineage with
``checkpoint`` so the tags are stable, and add each partition's offset from
a table with one row per partition.  Rank, ntile and running totals are all
built from these positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def _tagged(df: DataFrame, order: list[Column]) -> DataFrame:
    shared_dir(df.sparkSession)  # make sure the checkpoint folder is known
    s = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    s = s.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_loc", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    ).drop("_mid")
    return s.checkpoint(eager=True)


def spread_ties(df: DataFrame, key: list[str]) -> list[Column]:
    """Order by the key, then by a hash of the whole row, so that the rows of a
    hot key can be parted into several ranges."""
    return [*(F.col(c).asc_nulls_first() for c in key), F.xxhash64(*(F.col(c) for c in df.columns)).asc()]


def _offsets(tagged: DataFrame, value: Column | None = None) -> DataFrame:
    """One row per partition: rows (and value sum) before it.

    The table has at most one row per partition of the sorted data, so it is
    small by construction and is broadcast.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    if value is not None:
        aggs.append(F.sum(value).alias("_s"))
    per = tagged.groupBy("_pid").agg(*aggs)
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_row_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    if value is not None:
        per = per.withColumn("_sum_off", F.sum("_s").over(w))
    tot = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per = per.withColumn("_total", F.sum("_n").over(tot))
    return F.broadcast(per.drop("_n", *(["_s"] if value is not None else [])))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in the total order ``order``.

    ``order`` should be a total order (end it with a unique key); rows that
    tie completely are interchangeable and take consecutive positions.
    """
    tagged = _tagged(df, order)
    off = _offsets(tagged)
    out = tagged.join(off, "_pid").withColumn(name, (F.col("_row_off") + F.col("_loc") + 1).cast("bigint"))
    return out.drop("_pid", "_loc", "_row_off", "_total")


def with_rank_and_tile(
    df: DataFrame,
    order: list[Column],
    rank_by: list[str],
    tiles: int | None = None,
    rank_name: str = "rank",
    tile_name: str = "tile",
) -> DataFrame:
    """Add ``rank`` (1 + rows strictly before in ``rank_by``) and optionally
    an ``ntile(tiles)`` number over the total order ``order``.

    Rank is the smallest position among rows with equal ``rank_by`` values.
    It is taken per (partition, value) first, then over the partitions of a
    value in a table with one row per (partition, value), and joined back on
    (partition, value): a value shared by a large share of the rows (many
    bookings with the same amount) is spread over the partitions it spans
    instead of meeting one row in a single join task.
    """
    tagged = _tagged(df, order)
    off = _offsets(tagged)
    pos = tagged.join(off, "_pid").withColumn("_pos", F.col("_row_off") + F.col("_loc") + 1)
    local = pos.groupBy("_pid", *rank_by).agg(F.min("_pos").alias("_lf"))
    firsts = local.select(F.col("_pid").alias("_f_pid"), *[F.col(c).alias(f"_f_{c}") for c in rank_by],
                          F.min("_lf").over(Window.partitionBy(*rank_by)).alias(rank_name))
    cond = [pos["_pid"] == firsts["_f_pid"]] + [pos[c].eqNullSafe(firsts[f"_f_{c}"]) for c in rank_by]
    out = pos.join(firsts, cond).drop("_f_pid", *[f"_f_{c}" for c in rank_by])
    out = out.withColumn(rank_name, F.col(rank_name).cast("bigint"))
    if tiles:
        n = F.col("_total")
        q = F.floor(n / tiles)
        r = n % tiles
        big = r * (q + 1)
        p = F.col("_pos")
        out = out.withColumn(
            tile_name,
            F.when(p <= big, F.floor((p - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((p - 1 - big) / F.greatest(q, F.lit(1))) + 1)
            .cast("int"),
        )
    return out.drop("_pid", "_loc", "_row_off", "_total", "_pos")


def running_total(df: DataFrame, order_col: str, value: str, name: str = "running_total") -> DataFrame:
    """Add the sum of ``value`` over all rows whose ``order_col`` is at or
    before this row's (NULL first; equal values share one total).

    The rows are range-sorted by ``order_col``, so equal values are
    contiguous and a value held by very many rows spans several partitions.
    Inside a partition a RANGE window sums the rows up to and including the
    row's value.  A table with one row per partition adds the total of the
    partitions before it and, for a partition's last value, the rows of that
    value that continue at the start of the following partitions.  No row
    is joined on its order value, so a hot value never meets one task.
    """
    k = F.col(order_col)
    tagged = _tagged(df, spread_ties(df, [order_col]))
    per = tagged.groupBy("_pid").agg(F.sum(value).alias("_s"), F.min_by(k, "_loc").alias("_first"),
                                     F.max_by(k, "_loc").alias("_last"))
    firsts = F.broadcast(per.select("_pid", "_first"))
    lead = tagged.join(firsts, "_pid").where(k.eqNullSafe(F.col("_first"))).groupBy("_pid").agg(
        F.sum(value).alias("_fs"))
    p = per.join(lead, "_pid", "left").withColumn("_fs", F.coalesce("_fs", F.lit(0)))
    # Partitions that start with the same value are consecutive.  A
    # partition made of one value finds its ties in the later members of
    # that group; otherwise its last value continues only into the group
    # that starts with the next partition.
    group = Window.partitionBy("_first")
    upto = Window.partitionBy("_first").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    seq = Window.orderBy("_pid")
    before = seq.rowsBetween(Window.unboundedPreceding, -1)
    p = p.select("_pid", "_first", "_last", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off"),
                 F.sum("_fs").over(group).alias("_gt"), F.sum("_fs").over(upto).alias("_ri"))
    nxt_first, nxt_gt = F.lead("_first").over(seq), F.lead("_gt").over(seq)
    p = p.select("_pid", "_last", "_off", F.when(
        F.col("_first").eqNullSafe(F.col("_last")), F.col("_gt") - F.col("_ri")).when(
        nxt_first.eqNullSafe(F.col("_last")), nxt_gt).otherwise(F.lit(0)).alias("_fwd"))
    local = Window.partitionBy("_pid").orderBy(k.asc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(p), "_pid").withColumn(
        name, F.col("_off") + F.coalesce(F.sum(value).over(local), F.lit(0))
        + F.when(k.eqNullSafe(F.col("_last")), F.col("_fwd")).otherwise(F.lit(0)))
    return out.drop("_pid", "_loc", "_last", "_off", "_fwd")


def with_previous(df: DataFrame, key: list[str], order: list[str], values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add, for each row, the ``values`` of the previous row with the same
    ``key`` in ``order`` (NULL for a key's first row), as ``prefix + name``.

    A per-key window would send a key holding a large share of the rows to
    one task.  Instead the rows are range-sorted by (key, order) so a hot
    key is spread over several partitions, the previous row is taken inside
    each partition, and each partition's first row takes the last row of
    the partition before it from a table with one row per partition.
    """
    tagged = _tagged(df, [F.col(c).asc() for c in key + order])
    w = Window.partitionBy("_pid").orderBy("_loc")
    carried = key + values
    out = tagged
    for c in carried:
        out = out.withColumn(f"_lag_{c}", F.lag(c).over(w))
    out = out.withColumn("_first", F.lag("_loc").over(w).isNull())
    last = tagged.groupBy("_pid").agg(F.max_by(F.struct(*carried), "_loc").alias("_last"))
    wb = Window.orderBy("_pid")
    bound = F.broadcast(last.select("_pid", F.lag("_last").over(wb).alias("_before")))
    out = out.join(bound, "_pid", "left")
    same = F.lit(True)
    for c in key:
        same = same & F.when(F.col("_first"), F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")).eqNullSafe(F.col(c))
    # the previous row exists only when the key of the row before is the same
    for c in values:
        prev = F.when(F.col("_first"), F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}"))
        out = out.withColumn(prefix + c, F.when(same, prev))
    out = out.withColumn(prefix + "exists", same & (~F.col("_first") | F.col("_before").isNotNull()))
    return out.drop("_pid", "_loc", "_first", "_before", *[f"_lag_{c}" for c in carried])


def running_sum_by_key(df: DataFrame, key: list[str], order: list[str], value: str,
                       name: str = "running_sum") -> DataFrame:
    """Add the inclusive running sum of ``value`` per ``key`` in ``order``
    (see ``running_by_key``)."""
    return running_by_key(df, key, order, value, name, "sum")


def running_by_key(df: DataFrame, key: list[str], order: list[str], value: str, name: str,
                   how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add the running ``how`` (``"sum"``, ``"min"`` or ``"max"``) of ``value`` per
    ``key`` in ``order``, over the rows up to this one (``inclusive``) or
    before it.  A running sum over no rows is 0, a running min or max NULL.

    ``order`` should be unique within a key.  A per-key window would sort a
    key holding a large share of the rows in one task.  Instead the rows are
    range-sorted by (key, order), so such a key is spread over several
    partitions, each partition aggregates locally, and a key's rows in one
    partition combine with the key's aggregate over the partitions before
    it.  Those come from a table with one row per (partition, key), in which
    a key has at most one row per partition.
    """
    agg = {"sum": F.sum, "min": F.min, "max": F.max}[how]
    tagged = _tagged(df, [F.col(c).asc() for c in key + order])
    per = tagged.groupBy("_pid", *key).agg(agg(value).alias("_pa"))
    before = Window.partitionBy(*key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(F.col("_pid").alias("_k_pid"), *[F.col(c).alias(f"_k_{c}") for c in key],
                     agg("_pa").over(before).alias("_off"))
    cond = [tagged["_pid"] == per["_k_pid"]] + [tagged[c].eqNullSafe(per[f"_k_{c}"]) for c in key]
    last = 0 if inclusive else -1
    local = Window.partitionBy("_pid", *key).orderBy("_loc").rowsBetween(Window.unboundedPreceding, last)
    here = agg(value).over(local)
    if how == "sum":
        total = F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(here, F.lit(0))
    elif how == "max":
        total = F.greatest(F.col("_off"), here)
    else:
        total = F.least(F.col("_off"), here)
    out = tagged.join(per, cond).withColumn(name, total)
    return out.drop("_pid", "_loc", "_k_pid", "_off", *[f"_k_{c}" for c in key])


def with_group_min(df: DataFrame, key: list[str], value: str, name: str) -> DataFrame:
    """Add the minimum of ``value`` over all rows with the same ``key``
    (NULL equal to NULL) to every row.

    A join of the rows to one row per key, or a window per key, would put a
    key holding a large share of the rows in one task.  The rows are
    range-sorted by the key instead, so such a key spans several
    partitions; the minimum is taken per (partition, key), then over a
    key's partitions in a table with one row per (partition, key), and
    joined back on (partition, key).
    """
    tagged = _tagged(df, spread_ties(df, key))
    local = tagged.groupBy("_pid", *key).agg(F.min(value).alias("_lm"))
    firsts = local.select(F.col("_pid").alias("_g_pid"), *[F.col(c).alias(f"_g_{c}") for c in key],
                          F.min("_lm").over(Window.partitionBy(*key)).alias(name))
    cond = [tagged["_pid"] == firsts["_g_pid"]] + [tagged[c].eqNullSafe(firsts[f"_g_{c}"]) for c in key]
    out = tagged.join(firsts, cond)
    return out.drop("_pid", "_loc", "_g_pid", *[f"_g_{c}" for c in key])
