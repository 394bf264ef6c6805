import collections
import decimal
import os

import pytest

from innkeep.plans import loads as L
from innkeep.plans.reports import revenue_by_month
from tests.oracle import duck


def test_insert_ignore_first_line_wins(spark, sf):
    rows = L.insert_ignore_items(spark, sf).collect()
    ids = [r.item_id for r in rows]
    assert len(ids) == len(set(ids))
    stored = {r.item_id for r in spark.read.parquet(f"{sf}/booking_items.parquet").select("item_id").collect()}
    assert not set(ids) & stored
    batch = L.item_batch(spark, sf).collect()
    first = {}
    for r in sorted(batch, key=lambda r: (r.file_name, r.line_no)):
        first.setdefault(r.item_id, r)
    want = {k: tuple(v)[2:] for k, v in first.items() if k not in stored}
    assert {r.item_id: tuple(r) for r in rows} == want


def test_assign_booking_ids_has_no_gaps(spark, sf):
    rows = L.assign_booking_ids(spark, sf).orderBy("file_name", "line_no").collect()
    top = spark.read.parquet(f"{sf}/bookings.parquet").agg({"booking_id": "max"}).first()[0]
    first = max(1087, top + 1)
    assert [r.booking_id for r in rows] == list(range(first, first + len(rows)))
    assert len(rows) == L.booking_batch(spark, sf).count()


def test_validate_item_batch_rules(spark, odd):
    res = L.validate_item_batch(spark, odd).collect()
    assert all(r.accepted == (len(r.failed_rules) == 0) for r in res)
    assert all(list(r.failed_rules) == sorted(r.failed_rules) for r in res)
    atomic = L.apply_item_batch_atomic(spark, odd).first()
    rejected = sum(1 for r in res if not r.accepted)
    assert atomic.rejected_rows == rejected
    assert atomic.applied == (rejected == 0)
    assert atomic.rows_after == atomic.rows_before + (len(res) if atomic.applied else 0)


def test_upsert_last_line_wins(spark, sf):
    nxt = L.upsert_bookings(spark, sf)
    stored = spark.read.parquet(f"{sf}/bookings.parquet")
    batch = L.booking_batch(spark, sf).collect()
    last = {}
    for r in sorted(batch, key=lambda r: (r.file_name, r.line_no)):
        last[r.booking_id] = r
    known = {r.booking_id for r in stored.select("booking_id").collect()}
    new_ids = set(last) - known
    assert nxt.count() == stored.count() + len(new_ids)
    for r in nxt.collect():
        if r.booking_id in last:
            b = last[r.booking_id]
            assert (r.guest_id, r.arrival, r.departure, r.country_id) == (b.guest_id, b.arrival, b.departure,
                                                                          b.country_id)


def test_booking_import_counts(spark, odd):
    res = {r.table_name: r.row_count for r in L.booking_import(spark, odd).collect()}
    b = spark.read.parquet(f"{odd}/bookings.parquet").distinct()
    ids = {r.booking_id for r in b.select("booking_id").collect()}
    new = {r.booking_id for r in L.booking_batch(spark, odd).collect()} - ids
    assert res["bookings"] == b.count() + len(new)


def test_insert_item_defaults_fills_only_omitted_columns(spark, odd):
    import datetime as dt
    import decimal

    given = ["item_id", "booking_id", "quantity", "price", "service_text"]
    batch = L.item_batch(spark, odd).select(*given).collect()
    got = L.insert_item_defaults(spark, odd).collect()
    assert len(got) == len(batch)
    defaults = {"account": 0, "discount": decimal.Decimal("0.00"), "staff_id": 0,
                "recorded_at": dt.datetime(2000, 1, 1), "service_id": None}
    for r in got:
        assert {c: r[c] for c in defaults} == defaults
    # supplied values, NULLs included, arrive unchanged
    assert collections.Counter(tuple(r[c] for c in given) for r in got) == collections.Counter(tuple(r) for r in batch)


def test_items_with_batch_keeps_every_row(spark, odd):
    got = L.items_with_batch(spark, odd)
    assert got.columns == ["source"] + L.ITEM_COLUMNS
    rows = got.collect()
    stored = spark.read.parquet(f"{odd}/booking_items.parquet").select(*L.ITEM_COLUMNS).collect()
    batch = L.item_batch(spark, odd).select(*L.ITEM_COLUMNS).collect()
    table_rows = collections.Counter(tuple(r)[1:] for r in rows if r.source == "table")
    batch_rows = collections.Counter(tuple(r)[1:] for r in rows if r.source == "batch")
    assert table_rows == collections.Counter(tuple(r) for r in stored)
    assert batch_rows == collections.Counter(tuple(r) for r in batch)
    assert len(rows) == len(stored) + len(batch)


def test_booking_date_rule_on_write_brute_force(spark, odd):
    known = {r.booking_id for r in spark.read.parquet(f"{odd}/bookings.parquet").select("booking_id").collect()}
    want = {}
    for r in L.booking_batch(spark, odd).collect():
        refused = r.arrival is not None and r.departure is not None and r.departure <= r.arrival
        want[(r.file_name, r.line_no)] = (r.booking_id, r.booking_id in known, not refused, 1644 if refused else None)
    got = {(r.file_name, r.line_no): (r.booking_id, r.is_update, r.accepted, r.code)
           for r in L.booking_date_rule_on_write(spark, odd).collect()}
    assert got == want
    assert any(not v[2] for v in want.values()) and any(v[2] for v in want.values())


@pytest.mark.parametrize("append,key,written", [
    (L.insert_ignore_items, "item_id", True), (L.assign_booking_ids, "booking_id", False), (L.validate_item_batch, "item_id", True)])
def test_appending_twice_leaves_no_id_twice(spark, odd, tmp_path, append, key, written):
    path = f"{tmp_path}/target"
    append(spark, odd, out=path)
    once = spark.read.parquet(path).count()
    append(spark, odd, out=path)
    twice = spark.read.parquet(path)
    assert twice.count() == twice.select(key).distinct().count() == (once if written else 2 * once)


def test_refresh_equals_its_steps_one_by_one(spark, odd, tmp_path):
    folder, out = str(tmp_path / "stepwise"), str(tmp_path / "out")
    con = duck(odd)
    last = """(SELECT * FROM booking_changes QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY change_seq DESC) = 1)"""
    steps = {
        "bookings": f"""SELECT DISTINCT * FROM bookings WHERE booking_id NOT IN (SELECT booking_id FROM {last})
                        UNION ALL SELECT booking_id, guest_id, arrival, departure, country_id FROM {last} WHERE op <> 'D'""",
        "booking_items": f"""SELECT * FROM booking_items WHERE booking_id IS NULL
                             OR booking_id NOT IN (SELECT booking_id FROM {last} WHERE op = 'D')"""}
    os.makedirs(folder)
    for name in ("guests", "countries", "services", "staff", "import_lines"):
        steps[name] = f"SELECT * FROM {name}"
    for name, sql in steps.items():
        con.execute(f"COPY ({sql}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    L.booking_import(spark, folder, f"{folder}/imported")
    for name in ("bookings", "booking_items"):
        spark.read.parquet(f"{folder}/imported/{name}").write.parquet(f"{folder}/after/{name}.parquet")
    before, after = ({r.month: (r.bookings, r.net) for r in revenue_by_month(spark, f).collect()} for f in (odd, f"{folder}/after"))
    got = {r.month: ((r.bookings_before, r.net_before), (r.bookings_after, r.net_after))
           for r in L.hostel_refresh(spark, odd, out).collect()}
    none = (0, decimal.Decimal("0.00"))
    assert got == {m: (before.get(m, none), after.get(m, none)) for m in {*before, *after}}
    assert before != after
