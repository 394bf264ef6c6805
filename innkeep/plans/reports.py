"""Revenue and booking reports.

All reports share one shape: booking items are reduced to one row per
booking (item count and exact net-times-100 sum) before they meet the other
tables.  That aggregate is map-side combined, so a booking holding a large
share of all items (the house account) costs one row per task instead of a
skewed join, and every later join is one row per booking.  Small lookup
tables (countries) are broadcast by Spark's size check.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import add_days, month_bounds, nights, ntz
from innkeep.functions.money import MONEY, money, net_x100
from innkeep.functions.text import ci_key, full_name
from innkeep.operators.ordering import running_total as _running_total
from innkeep.operators.ordering import with_position, with_rank_and_tile
from innkeep.sources.tables import Tables

REVENUE_COLUMNS = ["booking_id", "guest", "country", "arrival", "departure", "nights", "net"]


def item_sums(items: DataFrame) -> DataFrame:
    """One row per booking id: number of item rows and exact net sum x100.

    Items with a NULL booking id form no group that any join can match.
    """
    return items.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum(net_x100()).alias("net_x100")
    )


def revenue_base(t: Tables, bookings: DataFrame | None = None) -> DataFrame:
    """Distinct bookings joined to distinct guests, countries and item sums.

    For given bookings, only their items are deduplicated and summed."""
    b = bookings if bookings is not None else t.distinct("bookings")
    g = t.distinct("guests")
    g = g.select("guest_id", F.struct(*[c for c in g.columns if c != "guest_id"]).alias("_g"))
    c = t.distinct("countries")
    items = t.booking_items
    if bookings is not None:
        items = items.join(b.select("booking_id"), "booking_id", "left_semi")
    s = item_sums(items.distinct())
    return b.join(s, "booking_id").join(g, "guest_id").join(c, "country_id")


def booking_revenue_frame(t: Tables, bookings: DataFrame | None = None) -> DataFrame:
    base = revenue_base(t, bookings)
    return base.select(
        "booking_id",
        full_name("_g.first_name", "_g.last_name").alias("guest"),
        "country",
        "arrival",
        "departure",
        nights().alias("nights"),
        money(F.col("net_x100")).alias("net"),
    )


def booking_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per booking with guest, country and nights.

    Bookings without a known guest, a known country or any item are absent.
    """
    return booking_revenue_frame(Tables(spark, folder))


def revenue_in_period(spark: SparkSession, folder: str, start: _dt.datetime = _dt.datetime(2026, 1, 1),
                      end: _dt.datetime = _dt.datetime(2027, 1, 1)) -> DataFrame:
    """``booking_revenue`` for arrivals in the half-open period [start, end).

    The range is applied to the bookings scan, where Parquet statistics can
    skip row groups, before any join.
    """
    t = Tables(spark, folder)
    b = t.distinct("bookings").where((F.col("arrival") >= ntz(start)) & (F.col("arrival") < ntz(end)))
    return booking_revenue_frame(t, b)


def monthly_report(spark: SparkSession, folder: str, year: int = 2026, month: int = 6) -> DataFrame:
    """``booking_revenue`` for bookings arriving in one calendar month."""
    start, end = month_bounds(year, month)
    return revenue_in_period(spark, folder, start, end)


def booking_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Every booking with guest, country, stay dates, nights and item count
    (0 when it has none); unknown references give NULL names."""
    t = Tables(spark, folder)
    b = t.distinct("bookings")
    g = t.distinct("guests")
    g = g.select("guest_id", F.struct(*[c for c in g.columns if c != "guest_id"]).alias("_g"))
    c = t.distinct("countries")
    s = item_sums(t.distinct("booking_items")).select("booking_id", "item_count")
    out = b.join(g, "guest_id", "left").join(c, "country_id", "left").join(s, "booking_id", "left")
    return out.select(
        "booking_id",
        full_name("_g.first_name", "_g.last_name").alias("guest"),
        "country",
        "arrival",
        "departure",
        nights().alias("nights"),
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
    )


def top_services(spark: SparkSession, folder: str) -> DataFrame:
    """Item count, units and net per (service id, label); the label is the
    catalogue description, or the item's own text when there is none."""
    t = Tables(spark, folder)
    i = t.distinct("booking_items")
    s = t.distinct("services")
    j = i.join(s, "service_id", "left")
    label = F.coalesce(F.col("description"), F.col("service_text"))
    return j.groupBy("service_id", label.alias("service")).agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        money(F.sum(net_x100())).alias("net"),
    )


def booking_net(spark: SparkSession, folder: str, booking_id: int | None = None) -> DataFrame:
    """Net amount of every booking id, or of the given one; 0.00 when it has no items."""
    t = Tables(spark, folder)
    wanted = F.lit(True) if booking_id is None else F.col("booking_id") == booking_id
    ids = t.bookings.where(wanted).select("booking_id").distinct()
    s = item_sums(t.booking_items.where(wanted).distinct())
    return ids.join(s, "booking_id", "left").select(
        "booking_id", F.coalesce(money(F.col("net_x100")), F.lit(0).cast(MONEY)).alias("net")
    )


def _with_items(t: Tables) -> DataFrame:
    """Distinct bookings that have items, with their item count and sum."""
    return t.distinct("bookings").join(item_sums(t.distinct("booking_items")), "booking_id")


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: bookings with items, their distinct guests, total net and
    the mean nights over joined item rows (weighted by item count)."""
    t = Tables(spark, folder)
    j = _with_items(t).withColumn("_n", nights())
    agg = j.agg(
        F.count_distinct("booking_id").alias("bookings_total"),
        F.count_distinct("guest_id").alias("unique_guests"),
        F.sum("net_x100").alias("_x100"),
        F.sum(F.col("_n").cast("decimal(38,0)") * F.col("item_count")).alias("_ns"),
        F.sum(F.when(F.col("_n").isNotNull(), F.col("item_count"))).alias("_nc"),
    )
    tenths = F.signum("_ns") * F.expr("(abs(_ns) * 20 + _nc) div (_nc * 2)")
    return agg.select(
        F.col("bookings_total").cast("bigint"),
        F.col("unique_guests").cast("bigint"),
        F.coalesce(money(F.col("_x100")), F.lit(0).cast(MONEY)).alias("total_net"),
        (tenths.cast("decimal(38,0)") / 10).cast("decimal(12,1)").alias("avg_nights"),
    )


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bookings and net per arrival month (YYYY-MM) for bookings with items."""
    return revenue_by_month_frame(Tables(spark, folder))


def revenue_by_month_frame(t: Tables) -> DataFrame:
    j = _with_items(t)
    return j.groupBy(F.date_format("arrival", "yyyy-MM").alias("month")).agg(
        F.count_distinct("booking_id").alias("bookings"), money(F.sum("net_x100")).alias("net")
    )


def top_guests(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` biggest spenders by (guest, country), with their stays.

    ``orderBy().limit()`` is planned as a per-task top-n merged once, so no
    task sorts all groups.
    """
    t = Tables(spark, folder)
    g = t.distinct("guests").select("guest_id", "first_name", "last_name")
    c = t.distinct("countries")
    j = _with_items(t).join(g, "guest_id").join(c, "country_id")
    grp = j.groupBy("guest_id", "first_name", "last_name", "country").agg(
        F.count_distinct("booking_id").alias("stays"), F.sum("net_x100").alias("_x100")
    )
    top = grp.orderBy(F.col("_x100").desc(), F.col("guest_id").asc(), F.col("country").asc(),
                      "first_name", "last_name").limit(n)
    w = Window.orderBy(F.col("_x100").desc(), F.col("guest_id").asc(), F.col("country").asc(),
                       "first_name", "last_name")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "guest_id",
        full_name().alias("guest"),
        "country",
        F.col("stays").cast("bigint"),
        money(F.col("_x100")).alias("spend"),
    )


def _guest_booking_rows(t: Tables, extra: list[str]) -> DataFrame:
    g = t.distinct("guests").select("guest_id", "first_name", "last_name")
    j = _with_items(t).join(g, "guest_id")
    return j.groupBy("booking_id", "first_name", "last_name", *extra).agg(F.sum("net_x100").alias("_x100"))


def revenue_rank_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by revenue (ties share the rank) and revenue tercile per booking
    with a known guest and items."""
    t = Tables(spark, folder)
    rows = _guest_booking_rows(t, [])
    order = [F.col("_x100").desc(), F.col("booking_id").asc(), F.col("first_name").asc(),
             F.col("last_name").asc()]
    ranked = with_rank_and_tile(rows, order, ["_x100"], tiles=3, rank_name="revenue_rank", tile_name="tier")
    return ranked.select(
        "booking_id", full_name().alias("guest"), money(F.col("_x100")).alias("net"), "revenue_rank", "tier"
    )


def revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Rank by revenue and the running revenue total by arrival date."""
    t = Tables(spark, folder)
    rows = _guest_booking_rows(t, ["arrival"])
    order = [F.col("_x100").desc(), F.col("booking_id").asc(), F.col("first_name").asc(),
             F.col("last_name").asc(), F.col("arrival").asc()]
    ranked = with_rank_and_tile(rows, order, ["_x100"], rank_name="revenue_rank")
    run = _running_total(ranked, "arrival", "_x100", name="_run")
    return run.select(
        "booking_id", full_name().alias("guest"), "arrival", money(F.col("_x100")).alias("net"),
        "revenue_rank", money(F.col("_run")).alias("running_total"),
    )


def _above_average(base: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose rounded net exceeds the exact mean of all rounded nets.

    Work in integer cents: with n rows and total T, a row is above when
    ``cents * n > T`` and exceeds by ``cents - T / n``, rounded half-up
    with integer division.  The mean is a one-row aggregate, joined to every
    row as a broadcast.
    """
    rows = base.withColumn("_cents", (money(F.col("_x100")) * 100).cast("decimal(38,0)"))
    stats = F.broadcast(rows.agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("_cnt"),
                                 F.sum("_cents").alias("_tot")))
    j = rows.crossJoin(stats).where(F.col("_cents") * F.col("_cnt") > F.col("_tot"))
    above = F.expr("(cast((_cents * _cnt - _tot) * 2 + _cnt as decimal(38,0))) div (_cnt * 2)")
    return j.select(*keys, money(F.col("_x100")).alias("net"),
                    (above.cast("decimal(38,0)") / 100).cast(MONEY).alias("above_by"))


def above_average_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose rounded net exceeds the mean rounded net, and by how much."""
    t = Tables(spark, folder)
    base = _guest_booking_rows(t, []).withColumn("guest", full_name())
    return _above_average(base, ["booking_id", "guest"])


def above_average_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """As ``above_average_bookings`` with the country in the base rows."""
    t = Tables(spark, folder)
    g = t.distinct("guests").select("guest_id", "first_name", "last_name")
    c = t.distinct("countries")
    j = _with_items(t).join(g, "guest_id").join(c, "country_id")
    base = j.groupBy("booking_id", "first_name", "last_name", "country").agg(
        F.sum("net_x100").alias("_x100")).withColumn("guest", full_name())
    return _above_average(base, ["booking_id", "guest", "country"])


def latest_bookings(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest booking ids (ties by arrival, NULL last)."""
    t = Tables(spark, folder)
    b = t.distinct("bookings")
    order = [F.col("booking_id").desc(), F.col("arrival").asc_nulls_last(), F.col("departure").asc_nulls_last(),
             F.col("guest_id").asc_nulls_last(), F.col("country_id").asc_nulls_last()]
    top = b.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), *b.columns)


def expensive_items(spark: SparkSession, folder: str, threshold: str = "100.00") -> DataFrame:
    """Items priced above ``threshold``, most expensive first, numbered."""
    t = Tables(spark, folder)
    i = t.booking_items.where(F.col("price") > F.lit(threshold).cast("decimal(10,2)"))
    cols = i.columns
    order = [F.col("price").desc(), F.col("item_id").asc()] + [F.col(c).asc() for c in cols if c not in ("price", "item_id")]
    return with_position(i, order).select("position", *cols)


def active_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Active staff logins (no password), numbered by login ignoring case,
    accents and trailing blanks, then by staff id."""
    t = Tables(spark, folder)
    s = t.staff.where(F.col("active") == 1).drop("password", "recorded_at", "user_group")
    order = [ci_key("username").asc(), F.col("staff_id").asc(), F.col("username").asc()]
    return with_position(s, order).select(
        "position", "staff_id", "username", "first_name", "last_name", "deactivated", "active")


def staff_active_first(spark: SparkSession, folder: str) -> DataFrame:
    """All staff logins (no password): active first, then by login."""
    t = Tables(spark, folder)
    s = t.staff.drop("password", "recorded_at", "user_group")
    order = [F.col("active").desc_nulls_last(), ci_key("username").asc(), F.col("staff_id").asc(),
             F.col("username").asc()]
    return with_position(s, order).select(
        "position", "staff_id", "username", "first_name", "last_name", "deactivated", "active")


def occupancy_by_night(spark: SparkSession, folder: str) -> DataFrame:
    """Beds occupied per calendar night: a stay occupies the nights from its
    arrival date up to the day before its departure date, times ignored.

    Each stay is expanded into its nights where the row is read (the work
    grows with the nights booked, not with any global range), and the
    distinct bookings per night are counted; Spark plans the distinct count
    as an aggregate per (night, booking) followed by partial counts per
    night, so a busy night is combined in every task before it is shuffled.  Stays without both dates,
    or whose departure date is not after the arrival date, occupy no night.
    """
    b = Tables(spark, folder).bookings.select(
        "booking_id", F.to_date("arrival").alias("_a"), F.to_date("departure").alias("_d")
    ).where(F.col("_d") > F.col("_a"))
    stays = b.select("booking_id", F.explode(F.sequence("_a", F.date_sub("_d", 1))).alias("night"))
    per = stays.groupBy("night").agg(F.count_distinct("booking_id").alias("occupied_beds"))
    return per.select("night", F.col("occupied_beds").cast("bigint"))


def revenue_by_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Item count and net revenue per staff id that recorded the items, with
    the staff login; the unset id 0 and unknown ids are their own groups
    with no login.

    Items are summed per staff id before the join (map-side combined, so a
    member of staff who recorded a large share of all items costs one row
    per task), and the staff table is joined to one row per staff id.
    """
    t = Tables(spark, folder)
    per = t.distinct("booking_items").groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.sum(net_x100()).alias("_x100"))
    s = t.distinct("staff").select("staff_id", "username")
    return per.join(s, "staff_id", "left").select(
        "staff_id", "username", F.col("item_count").cast("bigint"), money(F.col("_x100")).alias("net"))


def guest_stay_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per guest id found in bookings: distinct stays, nights booked
    (stays whose departure date is after the arrival date), first arrival,
    last departure and net spend over the items of the guest's bookings
    (0.00 without items).

    Items are reduced to one row per booking before they meet the
    (guest, booking) pairs, and the per-guest figures are map-side combined
    aggregates, so a guest or booking holding a large share of the rows
    never makes a skewed join.
    """
    t = Tables(spark, folder)
    b = t.distinct("bookings").where(F.col("guest_id").isNotNull())
    n = nights()
    h = b.groupBy("guest_id").agg(
        F.count_distinct("booking_id").alias("stays"),
        F.coalesce(F.sum(F.when(n > 0, n)), F.lit(0)).alias("nights"),
        F.min("arrival").alias("first_arrival"), F.max("departure").alias("last_departure"))
    pairs = b.select("guest_id", "booking_id").distinct()
    spend = pairs.join(item_sums(t.distinct("booking_items")), "booking_id").groupBy("guest_id").agg(
        F.sum("net_x100").alias("_x100"))
    return h.join(spend, "guest_id", "left").select(
        "guest_id", F.col("stays").cast("bigint"), F.col("nights").cast("bigint"), "first_arrival",
        "last_departure", F.coalesce(money(F.col("_x100")), F.lit(0).cast(MONEY)).alias("net"))


def front_desk_day_list(spark: SparkSession, folder: str, day: _dt.date = _dt.date(2026, 6, 15)) -> DataFrame:
    """The front desk's list for one calendar day: every booking arriving or
    departing that day, with guest name, country and nights.

    ``movement`` is ``arrival`` or ``departure`` (a booking arriving and
    leaving the same day is listed twice) and ``at`` its time.  Each side is
    a half-open range on the raw column, pushed to the Parquet scan; guests
    and countries are left-joined, so unknown references list with NULL
    names, one row per matching guest and country row.
    """
    t = Tables(spark, folder)
    start = ntz(_dt.datetime(day.year, day.month, day.day))
    end = add_days(start, 1)
    b = t.distinct("bookings")
    moves = None
    for side in ("arrival", "departure"):
        m = b.where((F.col(side) >= start) & (F.col(side) < end)).select(
            F.lit(side).alias("movement"), F.col(side).alias("at"), "booking_id", "guest_id", "country_id",
            nights().alias("nights"))
        moves = m if moves is None else moves.unionByName(m)
    g = t.distinct("guests").select("guest_id", "first_name", "last_name")
    c = t.distinct("countries").select("country_id", "country")
    j = moves.join(g, "guest_id", "left").join(c, "country_id", "left")
    return j.select("movement", "at", "booking_id", full_name().alias("guest"), "country", "nights")


def register_report_views(spark: SparkSession, folder: str) -> list[str]:
    """Make the reports over the tables in ``folder`` available to SQL as
    temporary views, and return their names.

    Nothing is computed until a view is queried; conditions such as one
    booking id or an arrival period reach the table scans.
    """
    reports = [booking_overview, booking_revenue, booking_net, top_services, revenue_summary, revenue_by_month,
               top_guests, above_average_bookings, occupancy_by_night, revenue_by_staff, guest_stay_history]
    for report in reports:
        report(spark, folder).createOrReplaceTempView(report.__name__)
    return [report.__name__ for report in reports]


REPORT_FUNCTIONS = {
    "monthly_report": """(year INT, month INT) RETURNS TABLE (booking_id BIGINT, guest STRING, country STRING,
        arrival TIMESTAMP_NTZ, departure TIMESTAMP_NTZ, nights INT, net DECIMAL(20,2))
        RETURN SELECT * FROM booking_revenue
        WHERE arrival >= make_timestamp_ntz(monthly_report.year, monthly_report.month, 1, 0, 0, 0)
          AND arrival < make_timestamp_ntz(monthly_report.year, monthly_report.month, 1, 0, 0, 0) + INTERVAL 1 MONTH""",
    "revenue_summary": """() RETURNS TABLE (bookings_total BIGINT, unique_guests BIGINT, total_net DECIMAL(20,2),
        avg_nights DECIMAL(12,1)) RETURN SELECT * FROM revenue_summary""",
    "booking_net": """(id BIGINT) RETURNS DECIMAL(20,2)
        RETURN SELECT CAST(coalesce(max(net), 0) AS DECIMAL(20,2)) FROM booking_net WHERE booking_id = booking_net.id""",
}


def publish_reports(spark: SparkSession, folder: str) -> list[str]:
    """Make all reports over the tables in ``folder`` available to SQL users of the
    session, and return their names.

    Besides the views of ``register_report_views``, there are the functions
    ``monthly_report(year, month)`` and ``revenue_summary()``, which return rows, and
    ``booking_net(id)``, which returns one amount, 0.00 for a booking without items.
    Spark plans a call within another query as a join, not as a query per row.
    """
    views = register_report_views(spark, folder)
    for name, definition in REPORT_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name} {definition}")
    return sorted({*views, *REPORT_FUNCTIONS})


def reports_by_sql(spark: SparkSession, folder: str, year: int = 2026, month: int = 6) -> DataFrame:
    """Publish the reports, call each of the six main ones from SQL, and return its number of
    rows and the sum of its net amounts; ``booking_net`` is called for every booking."""
    publish_reports(spark, folder)
    return spark.sql("""
        SELECT 'booking_overview' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20,2)) AS net FROM booking_overview
        UNION ALL SELECT 'booking_revenue', count(*), CAST(sum(net) AS DECIMAL(20,2)) FROM booking_revenue
        UNION ALL SELECT 'top_services', count(*), CAST(sum(net) AS DECIMAL(20,2)) FROM top_services
        UNION ALL SELECT 'monthly_report', count(*), CAST(sum(net) AS DECIMAL(20,2)) FROM monthly_report(:year, :month)
        UNION ALL SELECT 'revenue_summary', count(*), CAST(sum(total_net) AS DECIMAL(20,2)) FROM revenue_summary()
        UNION ALL SELECT 'booking_net', count(*), CAST(sum(booking_net(booking_id)) AS DECIMAL(20,2))
                  FROM (SELECT DISTINCT booking_id FROM booking_overview)
        """, args={"year": year, "month": month})
