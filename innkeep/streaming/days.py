"""Arrivals and departures per day, kept current while bookings change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.session import new_output_dir
from innkeep.sources.store import exists
from innkeep.sources.tables import Tables
from innkeep.streaming.bookings import fold_state, state_rows
from innkeep.streaming.runner import read_stream, run_available

SIDES = {"arrivals": "arrival", "departures": "departure"}


def day_figures(stays: DataFrame, sign: int = 1) -> DataFrame:
    """(day, arrivals, departures), counted with the given sign.  A booking with
    several rows counts once per day and side."""
    parts = [stays.select("booking_id", F.to_date(column).alias("day"), F.lit(side).alias("side")) for side, column in SIDES.items()]
    moves = parts[0].unionByName(parts[1]).where("day is not null").distinct()
    return moves.groupBy("day").agg(*(F.count_if(F.col("side") == side).alias(side) for side in SIDES)).select(
        "day", *((F.col(side) * sign).alias(side) for side in SIDES))


def add_figures(parts: list[DataFrame]) -> DataFrame:
    """The sum of several tables of daily figures, without days on which nobody moves."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("day").agg(*(F.sum(side).alias(side) for side in SIDES)).where("arrivals != 0 or departures != 0")


def moved_days(batch: DataFrame, prior: DataFrame, bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a micro-batch adds to the daily figures and takes from them, and the new state of its bookings.

    ``prior`` holds the states that earlier batches left, ``bookings`` the starting rows.
    A change that isn't newer than the last one seen of its booking is left out.
    """
    last = batch.groupBy("booking_id").agg(F.max_by(F.struct("change_seq", "op", *SIDES.values()), "change_seq").alias("_c"))
    seen = fold_state(prior.join(last, "booking_id", "left_semi"))
    new = last.join(seen.select("booking_id", "last_seq"), "booking_id", "left").where(
        "last_seq is null or _c.change_seq > last_seq")
    state = new.select("booking_id", F.col("_c.change_seq").alias("last_seq"),
                       *(F.when(F.col("_c.op") != "D", F.col(f"_c.{c}")).alias(c) for c in SIDES.values()))
    columns = ["booking_id", *SIDES.values()]
    before = seen.join(new, "booking_id", "left_semi").select(*columns).unionByName(
        bookings.join(new.where("last_seq is null"), "booking_id", "left_semi").select(*columns))
    return add_figures([day_figures(state), day_figures(before, -1)]), state


def arrivals_by_day_stream(spark: SparkSession, folder: str, out: str | None = None,
                           files_per_batch: int | None = None, compact_every: int = 16) -> DataFrame:
    """Keep the number of bookings that arrive and depart on each day current.

    The stored bookings are the start; the change log is read as a stream.  Each
    micro-batch looks up what its bookings counted for so far, takes that from the old days
    and adds the new ones.  It writes all daily figures under its own batch id, so a batch
    that is repeated after a failure gives the same figures.  Returns the latest ones.
    """
    bookings = Tables(spark, folder).bookings
    stream = read_stream(spark, folder, "booking_changes", files_per_batch)
    out = out or new_output_dir(spark, "arrivals-by-day")
    root, days = f"{out}/state", lambda batch_id: f"{out}/days/batch_id={batch_id}"
    if not exists(spark, f"{days(-1)}/_SUCCESS"):
        spark.createDataFrame([], "booking_id bigint, last_seq bigint, arrival timestamp_ntz, departure timestamp_ntz").write.mode(
            "overwrite").parquet(f"{root}/deltas/batch_id=-1")
        add_figures([day_figures(bookings)]).write.mode("overwrite").parquet(days(-1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        base = batch_id // compact_every * compact_every
        if base > 0 and batch_id == base:
            fold_state(state_rows(spark, root, base - compact_every, base)).write.mode("overwrite").parquet(f"{root}/base/upto={base}")
        moved, state = moved_days(batch, state_rows(spark, root, base, batch_id), bookings)
        state.write.mode("overwrite").parquet(f"{root}/deltas/batch_id={batch_id}")
        add_figures([spark.read.parquet(days(batch_id - 1)), moved]).write.mode("overwrite").parquet(days(batch_id))

    run_available(stream.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    latest = spark.read.parquet(f"{out}/days").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(days(latest))
