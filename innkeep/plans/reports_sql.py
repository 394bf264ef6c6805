"""Reference SQL (DuckDB dialect) stating what each report returns.

Each constant runs over views named like the stored tables and is used by
the tests to check the Spark job row for row.  Amounts are computed as
``quantity * price * (100 - discount)`` and scaled by 0.01 once, because
DuckDB would divide decimals in floating point.
"""

_DISTINCT = """
b AS (SELECT DISTINCT * FROM bookings),
g AS (SELECT DISTINCT * FROM guests),
c AS (SELECT DISTINCT * FROM countries),
i AS (SELECT DISTINCT * FROM booking_items)
"""

_NET_X100 = "CAST(i.quantity AS DECIMAL(10,0)) * i.price * (100 - i.discount)"


def _money(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(30,4)) * 0.01, 2) AS DECIMAL(20,2))"


_NIGHTS = "CAST(date_diff('day', CAST(b.arrival AS DATE), CAST(b.departure AS DATE)) AS INTEGER)"
_GUEST_ROW = "g.guest_id, g.title, g.first_name, g.last_name, g.street, g.postcode, g.city, g.salutation, g.phone, g.recorded_at, g.language"

BOOKING_REVENUE_SQL = f"""
WITH {_DISTINCT}
SELECT b.booking_id, g.first_name || ' ' || g.last_name AS guest, c.country, b.arrival, b.departure,
       {_NIGHTS} AS nights, {_money('sum(' + _NET_X100 + ')')} AS net
FROM b JOIN g ON b.guest_id = g.guest_id JOIN c ON b.country_id = c.country_id
JOIN i ON i.booking_id = b.booking_id
GROUP BY b.booking_id, b.guest_id, b.arrival, b.departure, b.country_id, {_GUEST_ROW}, c.country_id, c.country
"""

MONTHLY_REPORT_SQL = f"""
SELECT * FROM ({BOOKING_REVENUE_SQL}) r
WHERE r.arrival >= TIMESTAMP '2026-06-01 00:00:00' AND r.arrival < TIMESTAMP '2026-07-01 00:00:00'
"""

REVENUE_IN_PERIOD_SQL = f"""
SELECT * FROM ({BOOKING_REVENUE_SQL}) r
WHERE r.arrival >= TIMESTAMP '2026-01-01 00:00:00' AND r.arrival < TIMESTAMP '2027-01-01 00:00:00'
"""

BOOKING_OVERVIEW_SQL = f"""
WITH {_DISTINCT},
n AS (SELECT booking_id, count(*) AS item_count FROM i GROUP BY booking_id)
SELECT b.booking_id, g.first_name || ' ' || g.last_name AS guest, c.country, b.arrival, b.departure,
       {_NIGHTS} AS nights, CAST(coalesce(n.item_count, 0) AS BIGINT) AS item_count
FROM b LEFT JOIN g ON b.guest_id = g.guest_id LEFT JOIN c ON b.country_id = c.country_id
LEFT JOIN n ON n.booking_id = b.booking_id
"""

TOP_SERVICES_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM booking_items), s AS (SELECT DISTINCT * FROM services)
SELECT i.service_id, coalesce(s.description, i.service_text) AS service,
       count(*) AS item_count, CAST(sum(i.quantity) AS BIGINT) AS units,
       {_money('sum(' + _NET_X100 + ')')} AS net
FROM i LEFT JOIN s ON i.service_id = s.service_id
GROUP BY i.service_id, coalesce(s.description, i.service_text)
"""

BOOKING_NET_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM booking_items)
SELECT b.booking_id, coalesce({_money('sum(' + _NET_X100 + ')')}, CAST(0 AS DECIMAL(20,2))) AS net
FROM (SELECT DISTINCT booking_id FROM bookings) b LEFT JOIN i ON i.booking_id = b.booking_id
GROUP BY b.booking_id
"""

REVENUE_SUMMARY_SQL = f"""
WITH {_DISTINCT},
j AS (SELECT b.booking_id, b.guest_id, {_NIGHTS} AS nights, {_NET_X100} AS x FROM b JOIN i ON i.booking_id = b.booking_id)
SELECT count(DISTINCT booking_id) AS bookings_total, count(DISTINCT guest_id) AS unique_guests,
       {_money('sum(x)')} AS total_net,
       CAST(round(CAST(sum(nights) AS DECIMAL(38,10)) / count(nights), 1) AS DECIMAL(12,1)) AS avg_nights
FROM j
"""

REVENUE_BY_MONTH_SQL = f"""
WITH {_DISTINCT}
SELECT strftime(b.arrival, '%Y-%m') AS month, count(DISTINCT b.booking_id) AS bookings,
       {_money('sum(' + _NET_X100 + ')')} AS net
FROM b JOIN i ON i.booking_id = b.booking_id
GROUP BY strftime(b.arrival, '%Y-%m')
"""

TOP_GUESTS_SQL = f"""
WITH {_DISTINCT},
grp AS (
  SELECT g.guest_id, g.first_name, g.last_name, c.country, count(DISTINCT b.booking_id) AS stays,
         sum({_NET_X100}) AS x
  FROM g JOIN b ON b.guest_id = g.guest_id JOIN c ON c.country_id = b.country_id
  JOIN i ON i.booking_id = b.booking_id
  GROUP BY g.guest_id, g.first_name, g.last_name, c.country)
SELECT CAST(row_number() OVER (ORDER BY x DESC, guest_id, country, first_name, last_name) AS INTEGER) AS position,
       guest_id, first_name || ' ' || last_name AS guest, country, stays, {_money('x')} AS spend
FROM grp ORDER BY x DESC, guest_id, country, first_name, last_name LIMIT 5
"""

_RANK_ROWS = f"""
WITH {_DISTINCT},
r AS (SELECT b.booking_id, g.first_name, g.last_name, sum({_NET_X100}) AS x
      FROM b JOIN g ON b.guest_id = g.guest_id JOIN i ON i.booking_id = b.booking_id
      GROUP BY b.booking_id, g.first_name, g.last_name)
"""

REVENUE_RANK_TIERS_SQL = f"""
{_RANK_ROWS}
SELECT booking_id, first_name || ' ' || last_name AS guest, {_money('x')} AS net,
       rank() OVER (ORDER BY x DESC) AS revenue_rank,
       CAST(ntile(3) OVER (ORDER BY x DESC, booking_id, first_name, last_name) AS INTEGER) AS tier
FROM r
"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT b.booking_id, g.first_name, g.last_name, b.arrival, sum({_NET_X100}) AS x
      FROM b JOIN g ON b.guest_id = g.guest_id JOIN i ON i.booking_id = b.booking_id
      GROUP BY b.booking_id, g.first_name, g.last_name, b.arrival)
SELECT booking_id, first_name || ' ' || last_name AS guest, arrival, {_money('x')} AS net,
       rank() OVER (ORDER BY x DESC) AS revenue_rank,
       {_money('sum(x) OVER (ORDER BY arrival ASC NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS running_total
FROM r
"""

_ABOVE = """
, m AS (SELECT sum(CAST(net * 100 AS HUGEINT)) AS tot, CAST(count(*) AS HUGEINT) AS n FROM base)
SELECT {keys}, net,
       CAST(CAST(((CAST(net * 100 AS HUGEINT) * n - tot) * 2 + n) // (2 * n) AS DECIMAL(38,0)) * 0.01
            AS DECIMAL(20,2)) AS above_by
FROM base, m WHERE CAST(net * 100 AS HUGEINT) * n > tot
"""

ABOVE_AVERAGE_BOOKINGS_SQL = f"""
{_RANK_ROWS},
base AS (SELECT booking_id, first_name || ' ' || last_name AS guest, {_money('x')} AS net FROM r)
""" + _ABOVE.format(keys="booking_id, guest")

ABOVE_AVERAGE_BY_COUNTRY_SQL = f"""
WITH {_DISTINCT},
r AS (SELECT b.booking_id, g.first_name, g.last_name, c.country, sum({_NET_X100}) AS x
      FROM b JOIN g ON b.guest_id = g.guest_id JOIN c ON b.country_id = c.country_id
      JOIN i ON i.booking_id = b.booking_id
      GROUP BY b.booking_id, g.first_name, g.last_name, c.country),
base AS (SELECT booking_id, first_name || ' ' || last_name AS guest, country, {_money('x')} AS net FROM r)
""" + _ABOVE.format(keys="booking_id, guest, country")

LATEST_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT row_number() OVER (ORDER BY booking_id DESC, arrival ASC NULLS LAST, departure ASC NULLS LAST,
                          guest_id ASC NULLS LAST, country_id ASC NULLS LAST) AS position, *
FROM b ORDER BY position LIMIT 10
"""

EXPENSIVE_ITEMS_SQL = """
SELECT row_number() OVER (ORDER BY price DESC, item_id, booking_id, account, quantity, discount, staff_id,
                          recorded_at, service_text, service_id) AS position, *
FROM booking_items WHERE price > 100.00
"""

_CI = "rtrim(strip_accents(lower({c})))"

ACTIVE_STAFF_SQL = f"""
SELECT row_number() OVER (ORDER BY {_CI.format(c='username')}, staff_id, username) AS position,
       staff_id, username, first_name, last_name, deactivated, active
FROM staff WHERE active = 1
"""

STAFF_ACTIVE_FIRST_SQL = f"""
SELECT row_number() OVER (ORDER BY active DESC NULLS LAST, {_CI.format(c='username')}, staff_id, username) AS position,
       staff_id, username, first_name, last_name, deactivated, active
FROM staff
"""

OCCUPANCY_BY_NIGHT_SQL = """
WITH b AS (SELECT booking_id, CAST(arrival AS DATE) AS a, CAST(departure AS DATE) AS d FROM bookings),
n AS (SELECT booking_id,
             CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(d AS TIMESTAMP) - INTERVAL 1 DAY,
                                         INTERVAL 1 DAY)) AS DATE) AS night
      FROM b WHERE d > a)
SELECT night, count(DISTINCT booking_id) AS occupied_beds FROM n GROUP BY night
"""

REVENUE_BY_STAFF_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM booking_items),
s AS (SELECT DISTINCT * FROM staff),
per AS (SELECT i.staff_id, count(*) AS item_count, sum({_NET_X100}) AS x FROM i GROUP BY i.staff_id)
SELECT per.staff_id, s.username, per.item_count, {_money('per.x')} AS net
FROM per LEFT JOIN s ON per.staff_id = s.staff_id
"""

GUEST_STAY_HISTORY_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM bookings WHERE guest_id IS NOT NULL),
i AS (SELECT DISTINCT * FROM booking_items),
s AS (SELECT i.booking_id, sum({_NET_X100}) AS x FROM i GROUP BY i.booking_id),
p AS (SELECT DISTINCT guest_id, booking_id FROM b),
n AS (SELECT p.guest_id, sum(s.x) AS x FROM p JOIN s ON p.booking_id = s.booking_id GROUP BY p.guest_id),
h AS (SELECT guest_id, count(DISTINCT booking_id) AS stays,
             coalesce(sum(CASE WHEN {_NIGHTS} > 0 THEN {_NIGHTS} END), 0) AS nights,
             min(arrival) AS first_arrival, max(departure) AS last_departure
      FROM b GROUP BY guest_id)
SELECT h.guest_id, h.stays, CAST(h.nights AS BIGINT) AS nights, h.first_arrival, h.last_departure,
       coalesce({_money('n.x')}, CAST(0 AS DECIMAL(20,2))) AS net
FROM h LEFT JOIN n ON h.guest_id = n.guest_id
"""

FRONT_DESK_DAY_LIST_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
g AS (SELECT DISTINCT guest_id, first_name, last_name FROM guests),
c AS (SELECT DISTINCT country_id, country FROM countries),
m AS (SELECT 'arrival' AS movement, arrival AS at, booking_id, guest_id, country_id, arrival, departure FROM b
      WHERE arrival >= TIMESTAMP '2026-06-15 00:00:00' AND arrival < TIMESTAMP '2026-06-16 00:00:00'
      UNION ALL
      SELECT 'departure', departure, booking_id, guest_id, country_id, arrival, departure FROM b
      WHERE departure >= TIMESTAMP '2026-06-15 00:00:00' AND departure < TIMESTAMP '2026-06-16 00:00:00')
SELECT m.movement, m.at, m.booking_id, g.first_name || ' ' || g.last_name AS guest, c.country,
       CAST(date_diff('day', CAST(m.arrival AS DATE), CAST(m.departure AS DATE)) AS INTEGER) AS nights
FROM m LEFT JOIN g ON m.guest_id = g.guest_id LEFT JOIN c ON m.country_id = c.country_id
"""

REPORTS_BY_SQL_SQL = f"""
SELECT 'booking_overview' AS report, count(*) AS row_count, CAST(NULL AS DECIMAL(20,2)) AS net FROM ({BOOKING_OVERVIEW_SQL})
UNION ALL SELECT 'booking_revenue', count(*), sum(net) FROM ({BOOKING_REVENUE_SQL})
UNION ALL SELECT 'top_services', count(*), sum(net) FROM ({TOP_SERVICES_SQL})
UNION ALL SELECT 'monthly_report', count(*), sum(net) FROM ({MONTHLY_REPORT_SQL})
UNION ALL SELECT 'revenue_summary', count(*), sum(total_net) FROM ({REVENUE_SUMMARY_SQL})
UNION ALL SELECT 'booking_net', count(*), sum(net) FROM ({BOOKING_NET_SQL})
"""
