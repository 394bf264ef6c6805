"""Jobs on a few made-up bookings whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from innkeep.plans import changes, loads, reports
from innkeep.sources import tables as T

DAY = dt.datetime(2026, 5, 1)
ITEM = dict(item_id=1, booking_id=1, account=0, quantity=1, price=Decimal("10.00"), discount=Decimal("0.00"),
            staff_id=28, recorded_at=DAY, service_text="Bed", service_id=3)


@pytest.fixture()
def hostel(spark, tmp_path):
    """Four bookings with nets of 94.50, 44.00, 253.28 and 186.00, one without items, and two staff changes."""
    def write(spec, rows):
        spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in rows], spec.schema).write.parquet(
            f"{tmp_path}/{spec.name}.parquet")

    write(T.COUNTRIES, [dict(country_id=1, country="Schweiz")])
    write(T.SERVICES, [dict(service_id=3, description="Bed")])
    write(T.STAFF, [dict(staff_id=28, username="anna", password="a", active=1)])
    write(T.GUESTS, [dict(guest_id=n, first_name="Guest", last_name=str(n)) for n in range(1, 6)])
    write(T.BOOKINGS, [dict(booking_id=n, guest_id=n, arrival=DAY, departure=DAY + dt.timedelta(n), country_id=1)
                       for n in range(1, 6)])
    write(T.BOOKING_ITEMS, [ITEM | r for r in (
        dict(item_id=1, booking_id=1, quantity=3, price=Decimal("35.00"), discount=Decimal("10.00")),
        dict(item_id=2, booking_id=2, quantity=2, price=Decimal("22.00")),
        dict(item_id=3, booking_id=3, price=Decimal("253.28")),
        dict(item_id=4, booking_id=4, price=Decimal("200.00"), discount=Decimal("7.00")))])
    spark.createDataFrame([(1, 28, "anna", "b", 1, DAY), (2, 28, "anna", "b", 1, DAY), (3, 28, "anna", None, 1, DAY)],
                          "change_seq long, staff_id int, username string, password string, active byte, "
                          "changed_at timestamp").write.parquet(f"{tmp_path}/staff_changes.parquet")
    spark.createDataFrame([("bookings_1.csv", 1, "booking_id;guest_id;arrival;departure;country_id"),
                           ("bookings_1.csv", 2, "1;2;2026-06-01 10:00:00;2026-06-02 10:00:00;1"),
                           ("bookings_1.csv", 3, "9;3;2026-06-01 10:00:00;2026-06-02 10:00:00;1"),
                           ("items_1.csv", 1, "header"),
                           ("items_1.csv", 2, '7;1;0;1;5.00;0.00;28;2026-06-01 10:00:00;"Bed";3'),
                           ("items_1.csv", 3, '8;99;0;1;5.00;0.00;28;2026-06-01 10:00:00;"Bed";3')],
                          "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/import_lines.parquet")
    return str(tmp_path)


def test_above_average_bookings(spark, hostel):
    got = {r.booking_id: (r.net, r.above_by) for r in reports.above_average_bookings(spark, hostel).collect()}
    assert got == {3: (Decimal("253.28"), Decimal("108.84")), 4: (Decimal("186.00"), Decimal("41.56"))}


def test_reports_answer_sql(spark, hostel):
    assert "booking_revenue" in reports.register_report_views(spark, hostel)
    nets = {r.booking_id: str(r.net) for r in spark.sql("SELECT booking_id, net FROM booking_net").collect()}
    assert nets == {1: "94.50", 2: "44.00", 3: "253.28", 4: "186.00", 5: "0.00"}
    assert [tuple(r) for r in reports.booking_net(spark, hostel, booking_id=4).collect()] == [(4, Decimal("186.00"))]
    assert spark.sql("SELECT sum(nights) FROM booking_revenue WHERE country = 'Schweiz'").first()[0] == 1 + 2 + 3 + 4


def test_each_item_rule(spark, hostel):
    cases = {
        (): {},
        ("duplicate_key",): dict(item_id=1),
        ("booking_missing",): dict(booking_id=99),
        ("staff_missing",): dict(staff_id=0),
        ("service_missing",): dict(service_id=9),
        ("service_text_required",): dict(service_text=None),
        ("price_nonnegative",): dict(price=Decimal("-0.01")),
        ("quantity_nonnegative",): dict(quantity=-1),
        ("discount_range",): dict(discount=Decimal("100.01")),
        ("booking_missing", "discount_range"): dict(booking_id=0, discount=Decimal("-1.00")),
    }
    rows = [ITEM | dict(item_id=100 + n) | change for n, change in enumerate(cases.values())]
    batch = spark.createDataFrame([("items_1.csv", n, *(r[c] for c in T.BOOKING_ITEMS.columns)) for n, r in enumerate(rows)],
                                  loads.item_batch(spark, hostel).schema)
    got = {r.line_no: (tuple(r.failed_rules), r.accepted) for r in loads.item_rules(batch, T.Tables(spark, hostel)).collect()}
    assert got == {n: (rules, not rules) for n, rules in enumerate(cases)}


def test_new_bookings_are_appended_with_continuing_ids(spark, hostel):
    target = f"{hostel}/bookings.parquet"
    first = loads.assign_booking_ids(spark, hostel, out=target).collect()
    second = loads.assign_booking_ids(spark, hostel, out=target).collect()
    assert sorted(r.booking_id for r in first + second) == [1087, 1088, 1089, 1090]
    stored = [r.booking_id for r in spark.read.parquet(target).collect()]
    assert sorted(stored) == [1, 2, 3, 4, 5, 1087, 1088, 1089, 1090]


def test_accepted_items_are_appended_once(spark, hostel):
    target, rejected = f"{hostel}/booking_items.parquet", f"{hostel}/rejected"
    for expected in ({7: [], 8: ["booking_missing"]}, {7: ["duplicate_key"], 8: ["booking_missing"]}):
        got = loads.validate_item_batch(spark, hostel, out=target, rejected=rejected).collect()
        assert {r.item_id: r.failed_rules for r in got} == expected
    assert sorted(r.item_id for r in spark.read.parquet(target).collect()) == [1, 2, 3, 4, 7]
    assert spark.read.parquet(rejected).count() == 3


def test_password_log_grows(spark, hostel):
    log = f"{hostel}/log"
    for _ in range(2):
        assert sorted(r.change_seq for r in changes.password_audit(spark, hostel, out=log).collect()) == [1, 3]
    assert sorted((r.log_id, r.change_seq) for r in spark.read.parquet(log).collect()) == [(1, 1), (2, 3), (3, 1), (4, 3)]
