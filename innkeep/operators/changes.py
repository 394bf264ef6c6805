"""Row changes as next states.

Parquet files are immutable and a table cannot be overwritten while it is
read, so every change operator returns the next state of the table as a
DataFrame; the caller writes it to a new location.  Cascades follow the
foreign keys parents first and are computed as joins against the changed
keys, never row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators.ordering import running_by_key, running_sum_by_key, with_position
from innkeep.sources.store import publish


def with_defaults(rows: DataFrame, schema_columns: Sequence[tuple[str, str]], defaults: dict) -> DataFrame:
    """Complete ``rows`` to the full column list; omitted columns take their
    default (or NULL).  A supplied NULL stays NULL."""
    out = []
    for name, spark_type in schema_columns:
        if name in rows.columns:
            out.append(F.col(name).cast(spark_type).alias(name))
        else:
            v = defaults.get(name)
            out.append(F.lit(v).cast(spark_type).alias(name))
    return rows.select(*out)


def assign_ids(new_rows: DataFrame, existing: DataFrame, id_col: str, order: Sequence[str], start: int = 1) -> DataFrame:
    """Give new rows consecutive ids after the largest existing one.

    The first id is ``max(start, max(existing id) + 1)``; rows are numbered
    in ``order`` with a distributed position, so no task sees all rows.
    """
    top = existing.agg(F.max(id_col).alias("_max"))
    first = F.greatest(F.lit(start).cast("bigint"), F.coalesce(F.col("_max") + 1, F.lit(start).cast("bigint")))
    pos = with_position(new_rows, [F.col(c).asc() for c in order], "_pos")
    return pos.crossJoin(F.broadcast(top)).withColumn(id_col, (first + F.col("_pos") - 1).cast("bigint")) \
        .drop("_pos", "_max")


def first_per_key_by(rows: DataFrame, key: str, order: Sequence[str], last: bool = False) -> DataFrame:
    """The first (or last) row per ``key`` by ``order``, as an aggregate.

    ``min``/``max`` over a struct is combined map-side, so a key repeated
    many times costs one row per task before the shuffle.
    """
    others = [c for c in rows.columns if c != key]
    ordered = list(order) + [c for c in others if c not in order]
    agg = F.max if last else F.min
    g = rows.groupBy(key).agg(agg(F.struct(*[F.col(c) for c in ordered])).alias("_r"))
    return g.select(key, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*rows.columns)


def insert_ignore(table: DataFrame, batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Batch rows whose key is new; for a key repeated in the batch the first
    row by ``order`` wins.  Returns the rows to append.

    The table's keys are first reduced to those of the batch, which is written before, so
    that a task holds few of them: keys take little room in a shuffle and much more in memory."""
    firsts = publish(first_per_key_by(batch, key, order), "first-rows")
    known = table.select(key).join(firsts.select(key), key, "left_semi").distinct()
    return firsts.join(known, key, "left_anti").select(*batch.columns)


def upsert(table: DataFrame, batch: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Next state: rows with a batch key take the batch's ``values`` (a NULL
    overwrites), other rows stay, and new keys add one row each.

    ``batch`` must hold one row per key.
    """
    b = batch.select(key, *[F.col(c).alias(f"_new_{c}") for c in values]).withColumn("_hit", F.lit(True))
    j = table.join(b, key, "left")
    kept = j.select(*[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                      if c in values else F.col(c) for c in table.columns])
    known = table.select(key).distinct()
    new = batch.join(known, key, "left_anti").select(*table.columns)
    return kept.unionByName(new)


def update_where(table: DataFrame, predicate: Column, assignments: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Next state with ``assignments`` applied where ``predicate`` holds (a
    NULL predicate does not match), and a one-row (matched, changed) count."""
    hit = F.coalesce(predicate, F.lit(False))
    nxt = table.select(*[F.when(hit, assignments[c].cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                         if c in assignments else F.col(c) for c in table.columns])
    changed = F.lit(False)
    for c, v in assignments.items():
        changed = changed | ~F.col(c).eqNullSafe(v.cast(table.schema[c].dataType))
    counts = table.agg(F.count_if(hit).cast("bigint").alias("matched"),
                       F.count_if(hit & changed).cast("bigint").alias("changed"))
    return nxt, counts


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Next state without the rows where ``predicate`` is true; a NULL
    predicate keeps the row."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def deleted_keys(table: DataFrame, predicate: Column, key: str) -> DataFrame:
    """Keys of removed rows that no remaining row shares."""
    hit = F.coalesce(predicate, F.lit(False))
    gone = table.where(hit).select(key).distinct()
    stay = table.where(~hit).select(key).distinct()
    return gone.join(stay, key, "left_anti")


def cascade_delete(child: DataFrame, fk: str, keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose reference is a deleted key are removed too.

    The keys are written as a table first, so that Spark can split the rows of
    one that many children share."""
    k = publish(keys.select(F.col(key).alias("_dk")), "deleted-keys")
    return child.join(k, child[fk] == k["_dk"], "left_anti")


def cascade_set_null(child: DataFrame, fk: str, keys: DataFrame, key: str) -> DataFrame:
    """Child references to deleted keys become NULL; all else stays.  The keys are
    written first, as in ``cascade_delete``."""
    k = publish(keys.select(F.col(key).alias("_dk")), "deleted-keys").withColumn("_hit", F.lit(True))
    j = child.join(k, child[fk] == k["_dk"], "left")
    return j.select(*[F.when(F.col("_hit"), F.lit(None).cast(child.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                      if c == fk else F.col(c) for c in child.columns])


def restrict_blockers(parents_to_delete: DataFrame, key: str, child: DataFrame, fk: str,
                      count_name: str = "referring_rows") -> DataFrame:
    """Requested parent keys that child rows still refer to, with the number
    of referring child rows.  Empty means the delete may proceed."""
    refs = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias(key)).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name))
    req = parents_to_delete.select(key).distinct()
    return req.join(refs, key)


def cascade_update(child: DataFrame, fk: str, key_map: DataFrame) -> DataFrame:
    """Child references follow a changed parent key; ``key_map`` has one row
    per old key with columns ``_old`` and ``_new``."""
    j = child.join(key_map.withColumn("_hit", F.lit(True)), child[fk] == key_map["_old"], "left")
    return j.select(*[F.when(F.col("_hit"), F.col("_new").cast(child.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                      if c == fk else F.col(c) for c in child.columns])


def guarded_debits(debits: DataFrame) -> DataFrame:
    """Decide which debits move their amount: ``debits`` holds
    ``(seq, source, target, amount, _r)`` with ``_r`` the source's opening
    balance; the result is ``(seq, source, target, moved)``.

    Per source in ``seq`` order (unique per source), a debit applies when the
    balance left covers it.  NULL, zero and negative amounts move nothing.
    This is decided in rounds.  Let k be the largest power of two, in units of
    the last decimal, that the balance left covers:

    * debits below k apply as long as their running sum leaves k or more;
    * larger ones are refused as long as the balance left doesn't cover them;
    * the first debit that ends either state still applies, and leaves less
      than k.  The debits after it start the next round.

    So the balance at least drops below the next power of two in each round,
    and the rounds are as many as the balance has bits at most.  Running sums,
    and the running minimum that carries the first such debit to those after
    it, are taken with the distributed per-key helper, so an account with a
    large share of all debits is spread over many tasks.
    """
    amount_type = debits.schema["amount"].dataType
    unit = F.lit(10 ** getattr(amount_type, "scale", 0))
    open_ = debits.withColumn("_a", (F.col("amount") * unit).cast("long")).withColumn(
        "_b", (F.col("_r") * unit).cast("long"))
    result = ["seq", "source", "target", "amount", "_a", F.col("_applies")]
    hopeless = ~F.coalesce((F.col("_a") > 0) & (F.col("_a") <= F.col("_b")), F.lit(False))
    decided = []
    while True:
        decided.append(open_.where(hopeless).withColumn("_applies", F.lit(False)).select(*result))
        open_ = open_.where(~hopeless)
        if open_.isEmpty():
            break
        k = F.expr("shiftleft(1L, length(bin(_b)) - 1)")
        small = F.col("_a") < k
        c = running_sum_by_key(open_.withColumn("_small", F.when(small, F.col("_a")).otherwise(F.lit(0))),
                               ["source"], ["seq"], "_small", "_c")
        left = F.col("_b") - F.col("_c") - F.when(small, F.lit(0)).otherwise(F.col("_a"))
        ends = F.when(small, left < k).otherwise(left >= 0)
        j = running_by_key(c.withColumn("_end", F.when(ends, F.struct("seq", left.alias("left")))),
                           ["source"], ["seq"], "_end", "_first", how="min", inclusive=False).checkpoint()
        decided.append(j.where(F.col("_first").isNull()).withColumn(
            "_applies", small | F.col("_end").isNotNull()).select(*result))
        open_ = j.where(F.col("_first").isNotNull()).withColumn("_b", F.col("_first.left")).select(*open_.columns)
    out = decided[0]
    for d in decided[1:]:
        out = out.unionByName(d)
    moved = F.when(F.col("_applies"), F.col("amount")).otherwise(F.lit(0).cast(amount_type))
    return out.select("seq", "source", "target", moved.alias("moved"))


def guarded_transfers(accounts: DataFrame, transfers: DataFrame, key: str, balance: str,
                      balance_type: str = "decimal(14,2)") -> DataFrame:
    """Apply a batch of transfers ``(seq, source, target, amount)``.

    Per source account, debits are taken in ``seq`` order; a debit applies
    in full while the opening balance minus the debits already applied
    covers it, otherwise it moves nothing and credits nothing.  Credits
    land after all debits, so they never fund a debit of the same batch.
    Returns one row per account with its final balance.

    Which debits apply is decided by ``guarded_debits``; debit and credit
    totals are then plain aggregates (map-side combined) joined back to the
    accounts.
    """
    amount_type = transfers.schema["amount"].dataType.simpleString()
    t = transfers.join(accounts.select(F.col(key).alias("source"), F.col(balance).cast(amount_type).alias("_r")),
                       "source")
    moved = guarded_debits(t.select("seq", "source", "target", "amount", "_r"))
    debits = moved.groupBy(F.col("source").alias(key)).agg(F.sum("moved").alias("_out"))
    credits = moved.groupBy(F.col("target").alias(key)).agg(F.sum("moved").alias("_in"))
    out = accounts.join(debits, key, "left").join(credits, key, "left")
    return out.select(key, (F.col(balance) - F.coalesce("_out", F.lit(0)) + F.coalesce("_in", F.lit(0)))
                      .cast(balance_type).alias("balance"))