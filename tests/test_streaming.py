import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F
from innkeep.streaming.bookings import (booking_change_stream_audit, booking_change_stream_validate,
                                        snapshot_state, validate_changes)
from innkeep.plans.changes_sql import ARRIVALS_BY_DAY_SQL
from innkeep.streaming.days import arrivals_by_day_stream
from tests.oracle import assert_same, rows_of


@pytest.fixture(scope="module")
def split_folder(spark, odd, tmp_path_factory):
    """A copy of the tables where the change log and request log arrive as
    several files, first only half of them."""
    root = str(tmp_path_factory.mktemp("stream"))
    for t in ["bookings", "guests", "countries", "staff"]:
        spark.read.parquet(f"{odd}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    ch = spark.read.parquet(f"{odd}/booking_changes.parquet")
    bounds = ch.approxQuantile("change_seq", [0.25, 0.5, 0.75], 0.0)
    edges = [None] + bounds + [None]
    parts = []
    for i in range(4):
        p = ch
        if edges[i] is not None:
            p = p.where(F.col("change_seq") > edges[i])
        if edges[i + 1] is not None:
            p = p.where(F.col("change_seq") <= edges[i + 1])
        parts.append(p)
    return root, parts, ch


def _brute_force_audit(spark, odd):
    b = spark.read.parquet(f"{odd}/bookings.parquet")
    snap = {r.booking_id: (True, [None if v is None else str(v) for v in
                                  (r.guest_id, r.arrival, r.departure, r.country_id)])
            for r in snapshot_state(b).select(
                "booking_id", F.col("guest_id").cast("string").alias("guest_id"),
                F.col("arrival").cast("string").alias("arrival"), F.col("departure").cast("string").alias("departure"),
                F.col("country_id").cast("string").alias("country_id")).collect()}
    ch = spark.read.parquet(f"{odd}/booking_changes.parquet").select(
        "change_seq", "booking_id", "op", "changed_at", *[F.col(c).cast("string").alias(c) for c in
                                                          ["guest_id", "arrival", "departure", "country_id"]])
    by = collections.defaultdict(list)
    for r in ch.collect():
        by[r.booking_id].append(r)
    out = set()
    for bid, rows in by.items():
        exists, cur = snap.get(bid, (False, [None] * 4))
        last = None
        for r in sorted(rows, key=lambda r: r.change_seq):
            if last is not None and r.change_seq <= last:
                continue
            last = r.change_seq
            if r.op == "D":
                if exists:
                    out.add((r.change_seq, bid, r.op))
                exists, cur = False, [None] * 4
            else:
                new = [r.guest_id, r.arrival, r.departure, r.country_id]
                if not exists or new != cur:
                    out.add((r.change_seq, bid, r.op))
                exists, cur = True, new
    return out


def test_validate_stream_survives_restart(spark, odd, split_folder, tmp_path):
    root, parts, ch = split_folder
    path = f"{root}/booking_changes.parquet"
    for p in parts[:2]:
        p.write.mode("append").parquet(path)
    out = str(tmp_path / "v")
    booking_change_stream_validate(spark, root, out=out, files_per_batch=1)
    for p in parts[2:]:
        p.write.mode("append").parquet(path)
    got = booking_change_stream_validate(spark, root, out=out, files_per_batch=1)
    guests = spark.read.parquet(f"{odd}/guests.parquet")
    countries = spark.read.parquet(f"{odd}/countries.parquet")
    want = validate_changes(ch.dropDuplicates(["change_seq"]), guests, countries).select(
        "change_seq", "booking_id", "op", "accepted", "failed_rules")
    assert rows_of(got) == rows_of(want)
    assert got.select("change_seq").distinct().count() == got.count()


def test_write_time_rules_on_single_changes(spark):
    # made-up changes, one per rule
    day = lambda n: dt.datetime(2026, 7, n)
    guests = spark.createDataFrame([(1,), (1,)], "guest_id long")
    countries = spark.createDataFrame([(5,)], "country_id int")
    rows = [
        (1, "I", 1, day(1), day(2), 5, []),
        (2, "U", 1, day(2), day(2), 5, ["date_order"]),
        (3, "U", 9, day(3), day(2), 6, ["country_missing", "date_order", "guest_missing"]),
        (4, "I", None, day(3), None, None, []),
        (5, "D", 9, day(3), day(2), 6, []),
    ]
    changes = spark.createDataFrame([(r[0], 7, *r[1:6], day(9)) for r in rows],
                                    "change_seq long, booking_id long, op string, guest_id long, arrival timestamp_ntz, "
                                    "departure timestamp_ntz, country_id int, changed_at timestamp")
    got = {r.change_seq: (r.accepted, r.failed_rules) for r in validate_changes(changes, guests, countries).collect()}
    assert got == {r[0]: (not r[6], r[6]) for r in rows}


def test_audit_stream_equals_brute_force(spark, odd, tmp_path):
    got = booking_change_stream_audit(spark, odd, out=str(tmp_path / "x")).collect()
    assert len(got) == len({r.change_seq for r in got})
    assert {(r.change_seq, r.booking_id, r.op) for r in got} == _brute_force_audit(spark, odd)


def test_audit_stream_survives_restart(spark, odd, tmp_path):
    root = str(tmp_path / "tables")
    spark.read.parquet(f"{odd}/bookings.parquet").write.parquet(f"{root}/bookings.parquet")
    ch = spark.read.parquet(f"{odd}/booking_changes.parquet")
    mid = ch.approxQuantile("change_seq", [0.5], 0.0)[0]
    path = f"{root}/booking_changes.parquet"
    ch.where(F.col("change_seq") <= mid).write.parquet(path)
    out = str(tmp_path / "audit")
    booking_change_stream_audit(spark, root, out=out)
    ch.where(F.col("change_seq") > mid).write.mode("append").parquet(path)
    got = booking_change_stream_audit(spark, root, out=out, files_per_batch=1).collect()
    assert len(got) == len({r.change_seq for r in got})
    assert {(r.change_seq, r.booking_id, r.op) for r in got} == _brute_force_audit(spark, odd)


def test_audit_stream_compacts_state_across_many_batches(spark, odd, tmp_path):
    import time

    root = str(tmp_path / "tables")
    spark.read.parquet(f"{odd}/bookings.parquet").write.parquet(f"{root}/bookings.parquet")
    ch = spark.read.parquet(f"{odd}/booking_changes.parquet")
    cuts = [None, *ch.approxQuantile("change_seq", [i / 7 for i in range(1, 7)], 0.0), None]
    ranges = []
    for lo, hi in zip(cuts, cuts[1:]):
        r = ch
        if lo is not None:
            r = r.where(F.col("change_seq") > lo)
        if hi is not None:
            r = r.where(F.col("change_seq") <= hi)
        ranges.append(r.coalesce(1))
    path = f"{root}/booking_changes.parquet"
    out = str(tmp_path / "audit")

    def deliver(parts):
        # one file per write, in change order: the file source takes files
        # in the order they were written
        for r in parts:
            r.write.mode("append").parquet(path)
            time.sleep(0.05)

    # seven ranges and a repeated copy of the first, one micro-batch each,
    # with a restart after four: bases are folded at batches 2, 4 and 6
    deliver(ranges[:4])
    booking_change_stream_audit(spark, root, out=out, files_per_batch=1, compact_every=2)
    deliver(ranges[4:] + ranges[:1])
    got = booking_change_stream_audit(spark, root, out=out, files_per_batch=1, compact_every=2).collect()
    assert len(got) == len({r.change_seq for r in got})
    assert {(r.change_seq, r.booking_id, r.op) for r in got} == _brute_force_audit(spark, odd)
    bases = spark.read.parquet(f"{out}/state/base").select("upto").distinct().collect()
    assert sorted(r.upto for r in bases) == [2, 4, 6]


def test_daily_figures_follow_changes_over_restarts(spark, odd, split_folder, tmp_path):
    root, parts, _ = split_folder
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.read.parquet(f"{root}/bookings.parquet").write.parquet(f"{folder}/bookings.parquet")
    for part in [*parts[:2], *parts]:  # half of the changes arrive twice
        part.coalesce(2).write.mode("append").parquet(f"{folder}/booking_changes.parquet")
        arrivals_by_day_stream(spark, folder, out, files_per_batch=1, compact_every=3)
    assert_same(arrivals_by_day_stream(spark, folder, out), odd, ARRIVALS_BY_DAY_SQL, ["day", "arrivals", "departures"])
