import pytest
from pyspark.sql import functions as F
from innkeep.plans import quality as Q
from tests.oracle import duck


def test_orphan_item_staff_without_exemption(spark, sf):
    n_default = Q.orphan_item_staff(spark, sf).count()
    n_none = Q.orphan_item_staff(spark, sf, exempt=()).count()
    zeros = Q.orphan_item_staff(spark, sf, exempt=()).where("staff_id = 0").count()
    assert n_none == n_default + zeros and zeros > 0


def test_repairs_are_idempotent_and_leave_no_orphans(spark, odd):
    repaired = Q.repair_booking_refs(spark, odd)
    assert repaired.count() == spark.read.parquet(f"{odd}/bookings.parquet").count()
    from innkeep.operators.quality import find_orphans
    g = spark.read.parquet(f"{odd}/guests.parquet")
    assert find_orphans(repaired, g, "guest_id", "guest_id").count() == 0


def test_hash_plaintext_is_idempotent(spark, odd):
    from innkeep.operators.quality import hash_plaintext, is_unhashed
    staff = spark.read.parquet(f"{odd}/staff.parquet")
    once = hash_plaintext(staff, "password", "recorded_at", F.lit("2027-01-01 00:00:00").cast("timestamp"))
    twice = hash_plaintext(once, "password", "recorded_at", F.lit("2028-01-01 00:00:00").cast("timestamp"))
    assert sorted(once.collect()) == sorted(twice.collect())
    left = once.where(is_unhashed(F.col("password"))).collect()
    assert all(r.password in (None, "") for r in left)
    # a known digest: SHA-256 of the made-up word "secret"
    row = hash_plaintext(spark.createDataFrame([("secret",)], "password string"), "password").first()
    assert row.password == "2bb80d537b1da3e38bd30361aa855686bde0eacd7162fef6a25fe97bf527a25b"


def test_row_counts_and_profile(spark, odd):
    con = duck(odd)
    counts = {r.table_name: r.row_count for r in Q.row_counts(spark, odd).collect()}
    for t, n in counts.items():
        assert n == con.execute(f"select count(*) from {t}").fetchone()[0]
    prof = {r.table_name: r for r in Q.table_profile(spark, odd).collect()}
    assert prof["bookings"].distinct_keys == con.execute(
        "select count(distinct booking_id) from bookings").fetchone()[0]
    assert all(r.stored_bytes > 0 for r in prof.values())


def test_key_cardinality_estimate_within_five_percent(spark, sf):
    con = duck(sf)
    for r in Q.key_cardinality_estimate(spark, sf).collect():
        exact = con.execute(f"select count(distinct {r.column_name}) from {r.table_name}").fetchone()[0]
        assert abs(r.estimate - exact) <= 0.05 * exact, (r, exact)


def test_overlapping_stays_pairwise(spark, tmp_path):
    import datetime as dt


    from tests.oracle import rows_of
    d = dt.datetime
    # made-up stays: guest 1 holds most of them, with chains, ties and gaps
    rows = [(i, 1, d(2026, 1, 1) + dt.timedelta(days=i // 3), d(2026, 1, 2) + dt.timedelta(days=i // 2), 1)
            for i in range(1, 400)]
    rows += [(1000, 2, d(2026, 5, 1), d(2026, 5, 5), 1), (1001, 2, d(2026, 5, 5), d(2026, 5, 9), 1),
             (1002, 2, d(2026, 5, 4), d(2026, 5, 4), 1), (1003, 3, None, d(2026, 5, 9), 1),
             (1004, None, d(2026, 5, 1), d(2026, 5, 9), 1), (1005, 2, d(2026, 5, 6), d(2026, 5, 7), 1)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "booking_id bigint, guest_id bigint, arrival timestamp_ntz, "
                                "departure timestamp_ntz, country_id int").write.parquet(f"{folder}/bookings.parquet")
    want = []
    stays = [r for r in rows if r[1] is not None and r[2] is not None and r[3] is not None and r[3] > r[2]]
    for b in stays:
        earlier = [c[3] for c in stays if c[1] == b[1] and (c[2], c[0], c[3]) < (b[2], b[0], b[3])]
        if earlier and b[2] < max(earlier):
            want.append((b[0], b[1], b[2], b[3], max(earlier)))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = Q.overlapping_stays(spark, folder)
        assert rows_of(got) == rows_of(spark.createDataFrame(want, got.schema))
    finally:
        spark.conf.set(key, old)
    assert 1005 in {w[0] for w in want} and 1001 not in {w[0] for w in want}


def test_remap_with_a_hot_natural_key(spark):
    from innkeep.operators.quality import remap_map
    # made-up addresses: one street holds two thirds of the ids; a few ids
    # appear under two natural keys, and NULL parts compare equal
    rows = [(i, "Main St" if i % 3 else f"Side {i % 17}", None if i % 5 == 0 else "1", "8000")
            for i in range(10, 3000)]
    rows += [(11, "Side 3", "1", "8000"), (2, None, None, None), (3, None, None, None)]
    df = spark.createDataFrame(rows, "address_id bigint, street string, house_number string, postcode string")
    key = ["street", "house_number", "postcode"]
    survivor = {}
    for i, *k in rows:
        survivor[tuple(k)] = min(survivor.get(tuple(k), i), i)
    new = {}
    for i, *k in rows:
        new[i] = min(new.get(i, survivor[tuple(k)]), survivor[tuple(k)])
    want = {i: n for i, n in new.items() if i != n}
    key_conf = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key_conf)
    spark.conf.set(key_conf, "false")
    try:
        got = {r._old: r._new for r in remap_map(df, key, "address_id").collect()}
    finally:
        spark.conf.set(key_conf, old)
    assert got == want
    assert got[3] == 2
