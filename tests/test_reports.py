import pytest

from innkeep.plans import reports as R
from innkeep.plans import reports_sql as Q
from tests.oracle import assert_same

REV = ["booking_id", "guest", "country", "arrival", "departure", "nights", "net"]

CASES = [
    (R.booking_revenue, Q.BOOKING_REVENUE_SQL, REV),
    (R.monthly_report, Q.MONTHLY_REPORT_SQL, REV),
    (R.revenue_in_period, Q.REVENUE_IN_PERIOD_SQL, REV),
    (R.booking_overview, Q.BOOKING_OVERVIEW_SQL,
     ["booking_id", "guest", "country", "arrival", "departure", "nights", "item_count"]),
    (R.top_services, Q.TOP_SERVICES_SQL, ["service_id", "service", "item_count", "units", "net"]),
    (R.booking_net, Q.BOOKING_NET_SQL, ["booking_id", "net"]),
    (R.revenue_summary, Q.REVENUE_SUMMARY_SQL, ["bookings_total", "unique_guests", "total_net", "avg_nights"]),
    (R.revenue_by_month, Q.REVENUE_BY_MONTH_SQL, ["month", "bookings", "net"]),
    (R.top_guests, Q.TOP_GUESTS_SQL, ["position", "guest_id", "guest", "country", "stays", "spend"]),
    (R.revenue_rank_tiers, Q.REVENUE_RANK_TIERS_SQL, ["booking_id", "guest", "net", "revenue_rank", "tier"]),
    (R.revenue_running_total, Q.REVENUE_RUNNING_TOTAL_SQL,
     ["booking_id", "guest", "arrival", "net", "revenue_rank", "running_total"]),
    (R.above_average_bookings, Q.ABOVE_AVERAGE_BOOKINGS_SQL, ["booking_id", "guest", "net", "above_by"]),
    (R.above_average_by_country, Q.ABOVE_AVERAGE_BY_COUNTRY_SQL,
     ["booking_id", "guest", "country", "net", "above_by"]),
    (R.latest_bookings, Q.LATEST_BOOKINGS_SQL,
     ["position", "booking_id", "guest_id", "arrival", "departure", "country_id"]),
    (R.expensive_items, Q.EXPENSIVE_ITEMS_SQL, None),
    (R.active_staff, Q.ACTIVE_STAFF_SQL, None),
    (R.staff_active_first, Q.STAFF_ACTIVE_FIRST_SQL, None),
    (R.occupancy_by_night, Q.OCCUPANCY_BY_NIGHT_SQL, ["night", "occupied_beds"]),
    (R.revenue_by_staff, Q.REVENUE_BY_STAFF_SQL, ["staff_id", "username", "item_count", "net"]),
    (R.guest_stay_history, Q.GUEST_STAY_HISTORY_SQL,
     ["guest_id", "stays", "nights", "first_arrival", "last_departure", "net"]),
    (R.reports_by_sql, Q.REPORTS_BY_SQL_SQL, ["report", "row_count", "net"]),
    (R.front_desk_day_list, Q.FRONT_DESK_DAY_LIST_SQL, ["movement", "at", "booking_id", "guest", "country", "nights"]),
]


@pytest.mark.parametrize("fn,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_report_matches_sql(spark, request, which, fn, sql, cols):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql, cols)


def test_add_days_keeps_the_time(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from innkeep.functions.dates import add_days
    df = spark.createDataFrame([(dt.datetime(2026, 2, 28, 23, 30, 5),), (None,)], "ts timestamp_ntz")
    got = [r.x for r in df.select(add_days("ts", 1).alias("x")).collect()]
    assert got == [dt.datetime(2026, 3, 1, 23, 30, 5), None]
    back = df.select(add_days(F.col("ts"), -29).alias("x")).first().x
    assert back == dt.datetime(2026, 1, 30, 23, 30, 5)


def test_report_functions_take_arguments_from_sql(spark, odd):
    R.publish_reports(spark, odd)
    got = spark.sql("SELECT * FROM monthly_report(2026, 6)")
    assert_same(got, odd, Q.MONTHLY_REPORT_SQL, REV)
    assert_same(spark.sql("SELECT booking_id, booking_net(booking_id) AS net FROM booking_net"), odd, Q.BOOKING_NET_SQL)
    assert str(spark.sql("SELECT booking_net(-1)").first()[0]) == "0.00"
