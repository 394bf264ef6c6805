"""Jobs across several tables, against reference SQL or plain computations."""

import collections
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from innkeep.plans import changes, loads, quality
from innkeep.sources.tables import Tables
from tests.oracle import duck


def test_an_empty_period_recovers_nothing(spark, odd):
    day = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    assert changes.undo_mistaken_deletes(spark, odd, day, day).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_key_statistics_are_close_and_count_a_delivery_once(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    found = quality.key_statistics_by_delivery(spark, folder, f"{tmp_path}/s").collect()
    got = {(r.delivery, r.column_name): (r.estimate, r.total_estimate) for r in found}
    seen = collections.defaultdict(set)
    rows = duck(folder).execute("""
        SELECT 'snapshot' AS d, booking_id, guest_id, country_id FROM bookings
        UNION ALL SELECT strftime(changed_at, '%Y-%m'), booking_id, guest_id, country_id FROM booking_changes""").fetchall()
    by_delivery = collections.defaultdict(list)
    for delivery, *values in rows:
        by_delivery[delivery].append(values)
    for delivery in sorted(by_delivery, key=lambda d: (d != "snapshot", d)):
        for name, values in zip(("booking_id", "guest_id", "country_id"), zip(*by_delivery[delivery], strict=True), strict=True):
            own = {v for v in values if v is not None}
            seen[name] |= own
            assert got.pop((delivery, name)) == (pytest.approx(len(own), rel=0.05), pytest.approx(len(seen[name]), rel=0.05))
    assert not got
    quality.add_key_statistics(spark.read.parquet(f"{folder}/bookings.parquet"), F.lit("snapshot"), f"{tmp_path}/s")
    assert sorted(quality.key_statistics(spark, f"{tmp_path}/s").collect()) == sorted(found)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_revenue_corrections_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    stored = collections.defaultdict(list)
    for r in spark.read.parquet(f"{folder}/booking_items.parquet").distinct().collect():
        stored[r.item_id].append(r)
    last = {}
    for r in sorted(loads.item_batch(spark, folder).collect(), key=lambda r: (r.file_name, r.line_no)):
        last[r.item_id] = r
    sums = collections.defaultdict(lambda: [decimal.Decimal(0), decimal.Decimal(0)])
    for key, rows in stored.items():
        for side, own in enumerate((rows, [last[key]] if key in last else rows)):
            for r in own:
                values = (r.quantity, r.price, r.discount)
                net = 0 if None in values else r.quantity * r.price * (100 - r.discount) / 100
                sums[r.recorded_at and r.recorded_at.strftime("%Y-%m"), r.account][side] += net
    rounded = lambda x: x.quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
    want = {key: (rounded(a), rounded(b), rounded(b - a)) for key, (a, b) in sums.items() if a != b}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in loads.revenue_corrections(spark, folder).collect()} == want
    assert want
