"""Reference SQL (DuckDB dialect) for the quality and constraint jobs."""

ORPHAN_ITEMS_SQL = """
SELECT item_id, booking_id FROM (SELECT DISTINCT * FROM booking_items) i
WHERE booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)
"""

ORPHAN_ITEM_STAFF_SQL = """
SELECT item_id, staff_id FROM (SELECT DISTINCT * FROM booking_items) i
WHERE staff_id IS NOT NULL AND staff_id <> 0 AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
"""

ORPHAN_BOOKING_REFS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings)
SELECT booking_id, 'guest' AS reference, CAST(guest_id AS BIGINT) AS ref_value FROM b
WHERE guest_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM guests g WHERE g.guest_id = b.guest_id)
UNION ALL
SELECT booking_id, 'country', CAST(country_id AS BIGINT) FROM b
WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM countries c WHERE c.country_id = b.country_id)
"""

REPAIR_BOOKING_REFS_SQL = """
SELECT booking_id,
       CASE WHEN EXISTS (SELECT 1 FROM guests g WHERE g.guest_id = b.guest_id) THEN guest_id END AS guest_id,
       arrival, departure,
       CASE WHEN EXISTS (SELECT 1 FROM countries c WHERE c.country_id = b.country_id) THEN country_id END AS country_id
FROM bookings b
"""

REPAIR_ITEM_SERVICES_SQL = """
SELECT item_id, booking_id, account, quantity, price, discount, staff_id, recorded_at, service_text,
       CASE WHEN EXISTS (SELECT 1 FROM services s WHERE s.service_id = i.service_id) THEN service_id END AS service_id
FROM booking_items i
"""

DUPLICATE_ADDRESS_IDS_SQL = """
SELECT address_id, count(*) AS row_count FROM addresses GROUP BY address_id HAVING count(*) > 1
"""

DUPLICATE_ADDRESS_ROWS_SQL = """
SELECT address_id, street, house_number, postcode, city, state, count(*) AS copies
FROM addresses GROUP BY ALL HAVING count(*) > 1
"""

PERSON_ADDRESS_REMAP_SQL = """
WITH s AS (SELECT street, house_number, postcode, city, state, min(address_id) AS survivor
           FROM addresses GROUP BY street, house_number, postcode, city, state),
m AS (SELECT a.address_id AS old, min(s.survivor) AS new FROM addresses a JOIN s
      ON a.street IS NOT DISTINCT FROM s.street AND a.house_number IS NOT DISTINCT FROM s.house_number
     AND a.postcode IS NOT DISTINCT FROM s.postcode AND a.city IS NOT DISTINCT FROM s.city
     AND a.state IS NOT DISTINCT FROM s.state GROUP BY a.address_id)
SELECT p.person_id, p.first_name, p.last_name, p.email, coalesce(m.new, p.address_id) AS address_id
FROM persons p LEFT JOIN m ON p.address_id = m.old
"""

ADDRESS_DEDUP_BY_STREET_SQL = """
WITH a AS (SELECT DISTINCT * FROM addresses)
SELECT address_id, street, house_number, postcode, city, state FROM (
  SELECT *, row_number() OVER (PARTITION BY street, house_number, postcode
                               ORDER BY address_id, city ASC NULLS FIRST, state ASC NULLS FIRST) AS rn FROM a)
WHERE rn = 1
"""

DUPLICATE_USERNAMES_SQL = """
SELECT min(username) AS username, count(*) AS row_count FROM staff
GROUP BY rtrim(strip_accents(lower(username))) HAVING count(*) > 1
"""

FIND_UNHASHED_SQL = """
SELECT count(*) FILTER (WHERE password IS NULL OR octet_length(encode(password)) < 64) AS plaintext_passwords FROM staff
"""

RANGE_CHECKS_SQL = """
SELECT count(*) FILTER (WHERE price < 0) AS negative_prices, count(*) FILTER (WHERE quantity < 0) AS negative_quantities,
       count(*) FILTER (WHERE discount < 0 OR discount > 100) AS bad_discounts FROM booking_items
"""

FORMAT_CHECKS_SQL = """
SELECT 'email_format' AS rule, person_id AS record_id, email AS value FROM (SELECT DISTINCT * FROM persons)
WHERE email IS NOT NULL AND email NOT LIKE '%@%.%'
UNION ALL
SELECT 'postcode_leading_zero', address_id, postcode FROM (SELECT DISTINCT * FROM addresses) WHERE postcode LIKE '0%'
"""

GUESTS_WITHOUT_BOOKINGS_SQL = """
SELECT guest_id, first_name, last_name FROM (SELECT DISTINCT * FROM guests) g
WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.guest_id = g.guest_id)
"""

GUESTS_NOT_IN_BOOKINGS_SQL = """
SELECT guest_id, first_name, last_name FROM (SELECT DISTINCT * FROM guests) g
WHERE guest_id NOT IN (SELECT guest_id FROM bookings)
"""

CHECK_PRIMARY_KEY_SQL = """
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'primary_key' AS rule, 1062 AS code, CAST({k} AS VARCHAR) AS record_key, count(*) AS rows "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1\nUNION ALL\n"
    f"SELECT '{t}', 'primary_key', 1048, NULL, 1 FROM {t} WHERE {k} IS NULL"
    for t, k in [("countries", "country_id"), ("services", "service_id"), ("staff", "staff_id"),
                 ("guests", "guest_id"), ("bookings", "booking_id"), ("booking_items", "item_id"),
                 ("addresses", "address_id"), ("persons", "person_id")])

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{c}.{fk}' AS rule, 1452 AS code, CAST({cid} AS VARCHAR) AS record_key, "
    f"CAST({fk} AS BIGINT) AS ref_value FROM (SELECT DISTINCT * FROM {c}) x "
    f"WHERE {fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{fk})"
    for c, cid, fk, p, pk in [
        ("bookings", "booking_id", "guest_id", "guests", "guest_id"),
        ("bookings", "booking_id", "country_id", "countries", "country_id"),
        ("booking_items", "item_id", "booking_id", "bookings", "booking_id"),
        ("booking_items", "item_id", "service_id", "services", "service_id"),
        ("booking_items", "item_id", "staff_id", "staff", "staff_id"),
        ("persons", "person_id", "address_id", "addresses", "address_id")])

CHECK_NOT_NULL_SQL = """
SELECT 'persons' AS table_name, 'email' AS rule, 1048 AS code, CAST(person_id AS VARCHAR) AS record_key
FROM (SELECT DISTINCT * FROM persons) WHERE email IS NULL
UNION ALL
SELECT 'addresses', 'postcode', 1048, CAST(address_id AS VARCHAR) FROM (SELECT DISTINCT * FROM addresses) WHERE postcode IS NULL
"""

CHECK_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS rule, 1406 AS code, CAST({i} AS VARCHAR) AS record_key, "
    f"CAST(length({c}) AS INTEGER) AS length FROM (SELECT DISTINCT * FROM {t}) WHERE length({c}) > {n}"
    for t, i, c, n in [("staff", "staff_id", "username", 20), ("staff", "staff_id", "first_name", 20),
                       ("services", "service_id", "description", 70), ("addresses", "address_id", "house_number", 10),
                       ("addresses", "address_id", "postcode", 10), ("addresses", "address_id", "state", 10)])

CHECK_EXPRESSION_SQL = """
WITH i AS (SELECT DISTINCT * FROM booking_items)
SELECT 'booking_items' AS table_name, 'price_nonnegative' AS rule, 4025 AS code, CAST(item_id AS VARCHAR) AS record_key FROM i WHERE NOT (price >= 0)
UNION ALL SELECT 'booking_items', 'quantity_nonnegative', 4025, CAST(item_id AS VARCHAR) FROM i WHERE NOT (quantity >= 0)
UNION ALL SELECT 'booking_items', 'discount_range', 4025, CAST(item_id AS VARCHAR) FROM i WHERE NOT (discount BETWEEN 0 AND 100)
UNION ALL SELECT 'persons', 'email_shape', 4025, CAST(person_id AS VARCHAR) FROM (SELECT DISTINCT * FROM persons) WHERE NOT (email LIKE '%@%.%')
"""

CHECK_DATE_ORDER_SQL = """
SELECT booking_id, arrival, departure, 1644 AS code FROM (SELECT DISTINCT * FROM bookings)
WHERE arrival IS NOT NULL AND departure IS NOT NULL AND departure <= arrival
"""

OVERLAPPING_STAYS_SQL = """
WITH s AS (SELECT DISTINCT booking_id, guest_id, arrival, departure FROM bookings
           WHERE guest_id IS NOT NULL AND departure > arrival),
r AS (SELECT *, max(departure) OVER (PARTITION BY guest_id ORDER BY arrival, booking_id, departure
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overlaps_until
      FROM s)
SELECT booking_id, guest_id, arrival, departure, overlaps_until FROM r WHERE arrival < overlaps_until
"""

HOUSEHOLD_MAILING_SQL = """
SELECT street, house_number, postcode, city, state, count(DISTINCT person_id) AS persons, list_sort(list(DISTINCT person_id)) AS person_ids
FROM persons JOIN addresses USING (address_id) GROUP BY ALL
"""

BOOKINGS_BY_GUEST_LOOKUP_SQL = """
SELECT * FROM bookings WHERE guest_id IN (
  SELECT guest_id FROM bookings WHERE guest_id IS NOT NULL GROUP BY 1 ORDER BY count(DISTINCT booking_id) DESC, guest_id LIMIT 10)
"""
