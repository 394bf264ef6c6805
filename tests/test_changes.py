import contextlib
import datetime as dt
import decimal

import pytest

from innkeep.operators.changes import insert_ignore
from innkeep.plans import changes as CH
from innkeep.plans import changes_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (CH.update_discount_where, S.UPDATE_DISCOUNT_WHERE_SQL, ["matched", "changed"]),
    (CH.delete_old_bookings, S.DELETE_OLD_BOOKINGS_SQL, None),
    (CH.booking_delete_cascade, S.BOOKING_DELETE_CASCADE_SQL, ["table_name", "rows_deleted", "rows_remaining"]),
    (CH.delete_guests_set_null, S.DELETE_GUESTS_SET_NULL_SQL, None),
    (CH.delete_staff_restrict, S.DELETE_STAFF_RESTRICT_SQL, ["staff_id", "referring_items"]),
    (CH.renumber_countries_cascade, S.RENUMBER_COUNTRIES_CASCADE_SQL, None),
    (CH.bookings_as_of, S.BOOKINGS_AS_OF_SQL, None),
    (CH.password_audit, S.PASSWORD_AUDIT_SQL, None),
    (CH.booking_history, S.BOOKING_HISTORY_SQL, None),
    (CH.strict_booking_writes, S.STRICT_BOOKING_WRITES_SQL, ["write_hour", "changes", "violations", "applied", "code"]),
    (CH.audit_log_append, S.AUDIT_LOG_APPEND_SQL, None),
    (CH.staff_apply_changes, S.STAFF_APPLY_CHANGES_SQL, None),
]


@pytest.mark.parametrize("fn,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_change_matches_sql(spark, request, which, fn, sql, cols):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql, cols)


def test_as_of_whole_log_equals_full_replay(spark, odd):
    late = CH.bookings_as_of(spark, odd, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    sql = S.BOOKINGS_AS_OF_SQL.replace("2026-10-01", "2030-01-01")
    assert_same(late, odd, sql)


def _brute_force_transfers(rows):
    keys = sorted(k for k, _ in rows)
    bal = dict(rows)
    n = len(keys)
    out = dict(bal)
    for i, k in enumerate(keys):
        left = bal[k]
        for amount, target in ((decimal.Decimal("1000.00"), keys[(i + 1) % n]),
                               (decimal.Decimal("500.00"), keys[(i - 1) % n])):
            if left >= amount:
                left -= amount
                out[k] -= amount
                out[target] += amount
    return out


def test_guarded_transfers_brute_force(spark, sf):
    con = duck(sf)
    rows = [(k, b) for k, b in con.execute(
        "select c_custkey, cast(c_acctbal as decimal(12,2)) from customer").fetchall()]
    got = {r.c_custkey: r.balance for r in CH.guarded_transfers(spark, sf).collect()}
    assert got == _brute_force_transfers(rows)
    assert sum(got.values()) == sum(b for _, b in rows)


def test_transfer_law_two_accounts(spark):
    from innkeep.operators.changes import guarded_transfers
    acc = spark.createDataFrame([(1, decimal.Decimal("10000.00")), (2, decimal.Decimal("0.00"))],
                                "k bigint, balance decimal(12,2)")
    tr = spark.createDataFrame([(0, 1, 2, decimal.Decimal("1000.00")), (1, 2, 1, decimal.Decimal("1000.00"))],
                               "seq bigint, source bigint, target bigint, amount decimal(12,2)")
    got = {r.k: r.balance for r in guarded_transfers(acc, tr, "k", "balance").collect()}
    assert got == {1: decimal.Decimal("9000.00"), 2: decimal.Decimal("1000.00")}


@contextlib.contextmanager
def _ranges_kept_apart(spark):
    """Stop AQE from merging small sorted ranges, as they would stay apart at
    scale, so a hot key spans several partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _sequential_debits(debits, opening):
    """Debits folded one by one per source in seq order, the definition itself."""
    moved = {}
    left = dict(opening)
    for seq, src, _, amount in sorted(debits, key=lambda d: (d[1], d[0])):
        ok = left[src] is not None and amount is not None and left[src] >= amount >= 0
        moved[seq] = amount if ok else decimal.Decimal("0.00")
        if ok:
            left[src] -= amount
    return moved


def _debit_rows():
    import random
    rnd = random.Random(7)
    opening = {1: decimal.Decimal("5000.00"), 2: decimal.Decimal("120.00"), 3: decimal.Decimal("0.00"),
               4: decimal.Decimal("900.00"), 5: None, 6: decimal.Decimal("-50.00")}
    debits = []
    seq = 0
    # account 1 holds most debits, in a pattern that refuses one debit per round
    for i in range(240):
        amount = decimal.Decimal(rnd.choice(["1.00", "25.00", "40.00", "333.33", "4999.99"]))
        debits.append((seq, 1, 2, amount))
        seq += 1
    for src in (2, 3, 4, 5, 6):
        for i in range(12):
            amount = decimal.Decimal(rnd.choice(["10.00", "35.50", "100.00", "0.00"]))
            debits.append((seq, src, 1, amount))
            seq += 1
    debits.append((seq, 4, 1, decimal.Decimal("-300.00")))  # invalid, so it moves nothing
    debits.append((seq + 1, 4, 1, decimal.Decimal("1000.00")))
    debits.append((seq + 2, 2, 1, None))
    return debits, opening


def test_guarded_debits_equal_sequential_fold(spark):
    from innkeep.operators.changes import guarded_debits
    debits, opening = _debit_rows()
    rows = [(s, src, t, a, opening[src]) for s, src, t, a in debits]
    df = spark.createDataFrame(rows, "seq bigint, source bigint, target bigint, amount decimal(12,2), "
                                     "_r decimal(12,2)").repartition(5)
    with _ranges_kept_apart(spark):
        got = {r.seq: r.moved for r in guarded_debits(df).collect()}
    assert len(got) == len(debits)
    assert got == _sequential_debits(debits, opening)


def test_running_sum_by_key_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F

    from innkeep.operators.ordering import running_sum_by_key
    rows = [(1 if i % 3 else (i % 7) + 2, i, i % 11) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    want, acc = {}, {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        acc[k] = acc.get(k, 0) + v
        want[(k, o)] = acc[k]
    with _ranges_kept_apart(spark):
        parts = df.orderBy("k", "o").select(F.spark_partition_id().alias("p"), "k").where("k = 1")
        assert parts.select("p").distinct().count() > 1
        got = running_sum_by_key(df, ["k"], ["o"], "v", "rs")
        assert got.columns == ["k", "o", "v", "rs"]
        assert {(r.k, r.o): r.rs for r in got.collect()} == want


def test_rank_with_a_hot_value_spanning_partitions(spark):
    from pyspark.sql import functions as F

    from innkeep.operators.ordering import with_rank_and_tile
    # two thirds of the rows share one amount; a few NULL amounts rank together
    rows = [(i, 25 if i % 3 else i % 50, ) for i in range(3000)] + [(5000 + i, None) for i in range(4)]
    df = spark.createDataFrame(rows, "id int, amount int")
    ordered = sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))
    want = {}
    first = {}
    for p, (i, a) in enumerate(ordered, start=1):
        first.setdefault(a, p)
        want[i] = first[a]
    with _ranges_kept_apart(spark):
        got = with_rank_and_tile(df, [F.col("amount").desc_nulls_first(), F.col("id").asc()], ["amount"], tiles=3)
        res = {r.id: r["rank"] for r in got.collect()}
    assert res == want


def test_running_total_with_a_hot_value_spanning_partitions(spark):
    from innkeep.operators.ordering import running_total
    # two thirds of the rows share one order value; NULL orders come first
    rows = [(i, 7 if i % 3 else i % 40, i % 13) for i in range(3000)] + [(9000 + i, None, 5) for i in range(3)]
    df = spark.createDataFrame(rows, "id int, k int, v int")
    total = {}
    for _, k, v in rows:
        total[k] = total.get(k, 0) + v
    keys = sorted(total, key=lambda x: (x is not None, x if x is not None else 0))
    cum, acc = {}, 0
    for x in keys:
        acc += total[x]
        cum[x] = acc
    with _ranges_kept_apart(spark):
        got = running_total(df, "k", "v", "rt")
        assert got.columns == ["id", "k", "v", "rt"]
        res = {r.id: r.rt for r in got.collect()}
    assert res == {i: cum[k] for i, k, _ in rows}


def test_running_min_before_each_row(spark):
    from innkeep.operators.ordering import running_by_key
    # one hot key; values with NULLs, which the minimum skips
    rows = [(1 if i % 4 else 2, i, None if i % 7 == 0 else (i * 37) % 101) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, o int, v int")
    want, low = {}, {}
    for k, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        want[(k, o)] = low.get(k)
        if v is not None:
            low[k] = v if low.get(k) is None else min(low[k], v)
    with _ranges_kept_apart(spark):
        got = running_by_key(df, ["k"], ["o"], "v", "m", how="min", inclusive=False)
        assert {(r.k, r.o): r.m for r in got.collect()} == want


def test_hot_value_spans_partitions_in_totals_and_group_minimum(spark):
    from pyspark.sql import functions as F

    from innkeep.operators.ordering import running_total, with_group_min
    df = spark.range(4000).select("id", F.when(F.col("id") % 5 < 3, 7).otherwise(F.col("id") % 20).alias("k"))
    want = {k: sum(i for i, o in rows if o <= k) for rows in [[(r.id, r.k) for r in df.collect()]] for k in {k for _, k in rows}}
    with _ranges_kept_apart(spark):
        total = running_total(df, "k", "id", "t").withColumn("part", F.spark_partition_id())
        assert {(r.k, r.t) for r in total.collect()} == set(want.items())
        least = with_group_min(df, ["k"], "id", "m")
        assert {(r.k, r.m) for r in least.collect()} == {(r.k, r.m) for r in df.groupBy("k").agg(F.min("id").alias("m")).collect()}
        from innkeep.operators import ordering
        spread = ordering._tagged(df, ordering.spread_ties(df, ["k"])).where("k = 7")
        assert spread.select("_pid").distinct().count() > 2


def test_aborted_writes_leave_nothing_in_the_next_state(spark, odd, tmp_path):
    writes = CH.strict_booking_writes(spark, odd, f"{tmp_path}/out")
    assert {r.applied for r in writes.collect()} == {True, False}
    assert_same(spark.read.parquet(f"{tmp_path}/out/bookings"), odd, S.STRICT_BOOKING_STATE_SQL)


def test_finished_audit_runs_add_nothing(spark, odd, tmp_path):
    path = f"{tmp_path}/log"
    first = CH.audit_log_append(spark, odd, path).collect()
    assert sorted(CH.audit_log_append(spark, odd, path).collect()) == sorted(first)


def test_insert_ignore_gathers_only_keys_of_the_batch(spark):
    table = spark.range(1000).selectExpr("id", "0L AS n").union(spark.createDataFrame([(7, 1), (None, 1)], "id long, n long"))
    batch = spark.createDataFrame([(7, 1), (2000, 3), (2000, 2), (None, 5), (None, 4)], "id long, n long")
    got = insert_ignore(table, batch, "id", ["n"])
    assert sorted(map(tuple, got.collect()), key=str) == [(2000, 2), (None, 4)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi") < plan.index("Range")
