"""Booking change stream jobs: write-time validation and change audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import constraints as C
from innkeep.operators.ordering import with_previous
from innkeep.session import new_output_dir
from innkeep.sources.tables import Tables
from innkeep.streaming.runner import read_stream, run_available

VALUES = ["guest_id", "arrival", "departure", "country_id"]


def validate_changes(changes: DataFrame, guests: DataFrame, countries: DataFrame) -> DataFrame:
    """Each change with ``accepted`` and its failed write-time rules.

    I and U changes must have departure after arrival (when both are set)
    and known guest and country references; D changes always pass.  The
    reference lookups are left joins against distinct static keys, so the
    same function serves a batch and a stream.
    """
    g = guests.select(F.col("guest_id").alias("_g")).distinct()
    c = countries.select(F.col("country_id").alias("_c")).distinct()
    j = changes.join(g, changes["guest_id"] == g["_g"], "left").join(c, changes["country_id"] == c["_c"], "left")
    write = F.col("op").isin("I", "U")
    rules = {
        "date_order": write & C.date_order_fails(),
        "guest_missing": write & F.col("guest_id").isNotNull() & F.col("_g").isNull(),
        "country_missing": write & F.col("country_id").isNotNull() & F.col("_c").isNull(),
    }
    failed = C.failed_rules(rules)
    return j.select("change_seq", "booking_id", "op", *VALUES, "changed_at",
                    (F.size(failed) == 0).alias("accepted"), failed.alias("failed_rules"))


def booking_change_stream_validate(spark: SparkSession, folder: str, out: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Route the booking change stream into accepted and rejected sinks.

    A change delivered twice counts once (streaming deduplication on
    ``change_seq``).  Each micro-batch is written under its batch id, so a
    batch replayed after a failure overwrites its own output instead of
    adding to it.  Returns both sinks combined.
    """
    t = Tables(spark, folder)
    stream = read_stream(spark, folder, "booking_changes", files_per_batch).dropDuplicates(["change_seq"])
    checked = validate_changes(stream, t.guests, t.countries)
    out = out or new_output_dir(spark, "booking-change-validate")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            df.where("accepted").drop("failed_rules").write.mode("overwrite").parquet(
                f"{out}/accepted/batch_id={batch_id}")
            df.where("not accepted").write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
        finally:
            df.unpersist()

    run_available(checked.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    cols = ["change_seq", "booking_id", "op", "accepted", "failed_rules"]
    acc = spark.read.parquet(f"{out}/accepted").withColumn("failed_rules", F.array().cast("array<string>"))
    rej = spark.read.parquet(f"{out}/rejected")
    return acc.select(*cols).unionByName(rej.select(*cols))


def snapshot_state(bookings: DataFrame) -> DataFrame:
    """One starting row per booking: the first distinct row by arrival (NULL
    first), found with a map-side combined ``min`` over a struct."""
    b = bookings.distinct()
    first = b.groupBy("booking_id").agg(F.min(F.struct(
        F.col("arrival").isNotNull().alias("_a_set"), "arrival", "departure", "guest_id", "country_id")).alias("_s"))
    return first.select("booking_id", *[F.col(f"_s.{c}").alias(c) for c in VALUES])


AUDIT_OUTPUT = "change_seq long, booking_id long, op string, changed_at timestamp"


def audit_batch(batch: DataFrame, prior: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve one micro-batch of booking changes without per-key Python.

    ``prior`` holds the states that earlier batches left ``(booking_id,
    exists, last_seq, <values>, batch_id)``; ``bookings`` the starting rows.
    Both are reduced to the batch's bookings before they are aggregated.  A
    booking's starting state is its latest prior state, else its starting
    row, else "absent".  Changes not newer than the last sequence seen are
    dropped; each remaining change is compared with the change before it
    (found with the distributed previous-row helper, so a booking with many
    changes is not one task) or with the starting state.  Returns the
    emitted changes and the new state of every booking in the batch.
    """
    b = batch.dropDuplicates(["change_seq"])
    ids = b.select("booking_id").distinct()
    pr = fold_state(prior.join(ids, "booking_id", "left_semi")).select(
        "booking_id", F.col("exists").alias("_p_exists"), F.col("last_seq").alias("_p_seq"),
        *[F.col(c).alias(f"_p_{c}") for c in VALUES])
    sn = snapshot_state(bookings.join(ids, "booking_id", "left_semi")).select(
        "booking_id", F.lit(True).alias("_s_exists"), *[F.col(c).alias(f"_s_{c}") for c in VALUES])
    init = ids.join(pr, "booking_id", "left").join(sn, "booking_id", "left")
    has_prior = F.col("_p_exists").isNotNull()
    init = init.select(
        "booking_id",
        F.when(has_prior, F.col("_p_exists")).otherwise(F.coalesce("_s_exists", F.lit(False))).alias("_i_exists"),
        F.col("_p_seq").alias("_i_seq"),
        *[F.when(has_prior, F.col(f"_p_{c}")).otherwise(F.col(f"_s_{c}")).alias(f"_i_{c}") for c in VALUES])
    j = b.join(init, "booking_id").where(F.col("_i_seq").isNull() | (F.col("change_seq") > F.col("_i_seq")))
    j = with_previous(j, ["booking_id"], ["change_seq"], ["op", *VALUES])
    before_exists = F.when(F.col("prev_exists"), F.col("prev_op") != "D").otherwise(F.col("_i_exists"))
    differs = F.lit(False)
    for c in VALUES:
        before = F.when(F.col("prev_exists"), F.col(f"prev_{c}")).otherwise(F.col(f"_i_{c}"))
        differs = differs | ~F.col(c).eqNullSafe(before)
    emit = F.when(F.col("op") == "D", before_exists).otherwise(~before_exists | differs)
    emitted = j.where(emit).select("change_seq", "booking_id", "op", "changed_at")
    last = j.groupBy("booking_id").agg(F.max_by(F.struct("change_seq", "op", *VALUES), "change_seq").alias("_l"))
    state = last.select(
        "booking_id", (F.col("_l.op") != "D").alias("exists"), F.col("_l.change_seq").alias("last_seq"),
        *[F.when(F.col("_l.op") != "D", F.col(f"_l.{c}")).alias(c) for c in VALUES])
    return emitted, state


def fold_state(rows: DataFrame) -> DataFrame:
    """Latest state per booking: the row of the highest ``batch_id``."""
    cols = [c for c in rows.columns if c not in ("booking_id", "batch_id")]
    return rows.groupBy("booking_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("_s")).select(
        "booking_id", *[F.col(f"_s.{c}").alias(c) for c in cols])


def state_rows(spark: SparkSession, root: str, base: int, upto: int) -> DataFrame:
    """State rows of the base written at batch ``base`` (all batches before
    it; none when ``base`` is 0) and the deltas of batches ``base`` to
    ``upto - 1``, each tagged with the batch it stands for.

    Only those delta folders are read (with the empty seed under batch -1
    when there is no base), so listing files costs at most
    ``compact_every`` folders however long the stream has run.
    """
    first = -1 if base == 0 else base
    paths = [f"{root}/deltas/batch_id={i}" for i in range(first, upto)]
    parts = []
    if paths:
        parts.append(spark.read.option("basePath", f"{root}/deltas").parquet(*paths))
    if base > 0:
        parts.append(spark.read.parquet(f"{root}/base/upto={base}").withColumn("batch_id", F.lit(base - 1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def booking_change_stream_audit(spark: SparkSession, folder: str, out: str | None = None,
                                files_per_batch: int | None = None, compact_every: int = 16) -> DataFrame:
    """Emit only booking changes that really alter a booking, keeping each
    booking's last state across micro-batches and restarts; emitted rows
    are appended to an audit table.

    Each micro-batch is resolved with joins, and the state is kept as
    per-batch delta tables (written under the batch id, so a replayed batch
    overwrites its own output); the work stays in the JVM.
    Every ``compact_every`` batches the previous base and the deltas since
    are folded into a new base table, so a batch reads one base and fewer
    than ``compact_every`` deltas, not the whole history.
    """
    t = Tables(spark, folder)
    stream = read_stream(spark, folder, "booking_changes", files_per_batch)
    out = out or new_output_dir(spark, "booking-change-audit")
    state_root = f"{out}/state"
    state_schema = ("booking_id bigint, exists boolean, last_seq bigint, guest_id bigint, arrival timestamp_ntz, "
                    "departure timestamp_ntz, country_id int")
    # An empty delta under batch -1 gives the state table its schema before
    # the first batch; rewriting it on a restart changes nothing.
    spark.createDataFrame([], state_schema).write.mode("overwrite").parquet(f"{state_root}/deltas/batch_id=-1")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        # Micro-batch ids are consecutive, so the batch at each multiple of
        # compact_every runs after all batches before it and writes the base.
        base = batch_id // compact_every * compact_every
        if base > 0 and batch_id == base:
            folded = fold_state(state_rows(spark, state_root, base - compact_every, base))
            folded.write.mode("overwrite").parquet(f"{state_root}/base/upto={base}")
        emitted, state = audit_batch(df, state_rows(spark, state_root, base, batch_id), t.bookings)
        emitted.write.mode("overwrite").parquet(f"{out}/audit/batch_id={batch_id}")
        state.write.mode("overwrite").parquet(f"{state_root}/deltas/batch_id={batch_id}")

    spark.createDataFrame([], AUDIT_OUTPUT).write.mode("overwrite").parquet(f"{out}/audit/batch_id=-1")
    run_available(stream.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/audit").select("change_seq", "booking_id", "op", "changed_at")
