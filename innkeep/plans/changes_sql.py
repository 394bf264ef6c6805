"""Reference SQL (DuckDB dialect) for the change jobs."""

UPDATE_DISCOUNT_WHERE_SQL = """
SELECT count(*) FILTER (WHERE service_id = 5 AND recorded_at >= TIMESTAMP '2026-01-01 00:00:00') AS matched,
       count(*) FILTER (WHERE service_id = 5 AND recorded_at >= TIMESTAMP '2026-01-01 00:00:00'
                        AND discount IS DISTINCT FROM 10.00) AS changed
FROM booking_items
"""

DELETE_OLD_BOOKINGS_SQL = """
SELECT * FROM bookings WHERE NOT coalesce(departure < TIMESTAMP '2024-01-01 00:00:00', false)
"""

BOOKING_DELETE_CASCADE_SQL = """
WITH keep AS (SELECT * FROM bookings WHERE NOT coalesce(departure < TIMESTAMP '2024-01-01 00:00:00', false)),
gone AS (SELECT DISTINCT booking_id FROM bookings WHERE departure < TIMESTAMP '2024-01-01 00:00:00'
         AND booking_id NOT IN (SELECT booking_id FROM keep)),
items_keep AS (SELECT * FROM booking_items i WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.booking_id = i.booking_id))
SELECT 'bookings' AS table_name, (SELECT count(*) FROM bookings) - (SELECT count(*) FROM keep) AS rows_deleted,
       (SELECT count(*) FROM keep) AS rows_remaining
UNION ALL
SELECT 'booking_items', (SELECT count(*) FROM booking_items) - (SELECT count(*) FROM items_keep),
       (SELECT count(*) FROM items_keep)
"""

DELETE_GUESTS_SET_NULL_SQL = """
WITH gone AS (SELECT DISTINCT guest_id FROM guests WHERE recorded_at < TIMESTAMP '2023-07-01 00:00:00'
              AND guest_id NOT IN (SELECT guest_id FROM guests
                                   WHERE NOT coalesce(recorded_at < TIMESTAMP '2023-07-01 00:00:00', false)))
SELECT booking_id, CASE WHEN guest_id IN (SELECT guest_id FROM gone) THEN NULL ELSE guest_id END AS guest_id,
       arrival, departure, country_id
FROM bookings
"""

DELETE_STAFF_RESTRICT_SQL = """
SELECT s.staff_id, count(*) AS referring_items
FROM (SELECT DISTINCT staff_id FROM staff WHERE active = 0) s JOIN booking_items i ON i.staff_id = s.staff_id
GROUP BY s.staff_id
"""

RENUMBER_COUNTRIES_CASCADE_SQL = """
SELECT booking_id, guest_id, arrival, departure,
       CASE WHEN country_id IN (SELECT country_id FROM countries) THEN country_id + 1000 ELSE country_id END AS country_id
FROM bookings
"""

BOOKINGS_AS_OF_SQL = """
WITH ch AS (SELECT DISTINCT * FROM booking_changes),
stop AS (SELECT min(change_seq) AS s FROM ch WHERE changed_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00'),
rep AS (SELECT ch.* FROM ch, stop WHERE stop.s IS NULL OR ch.change_seq < stop.s),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY change_seq DESC) AS rn FROM rep) WHERE rn = 1)
SELECT b.* FROM (SELECT DISTINCT * FROM bookings) b WHERE b.booking_id NOT IN (SELECT booking_id FROM last)
UNION ALL
SELECT booking_id, guest_id, arrival, departure, country_id FROM last WHERE op IN ('I', 'U')
"""

_STAFF_CHANGES_WITH_PREVIOUS = """
WITH ch AS (SELECT DISTINCT c.* FROM staff_changes c WHERE c.staff_id IN (SELECT staff_id FROM staff)),
p AS (
  SELECT ch.*,
         CASE WHEN lag(change_seq) OVER w IS NULL THEN s.username ELSE lag(ch.username) OVER w END AS prev_username,
         CASE WHEN lag(change_seq) OVER w IS NULL THEN s.password ELSE lag(ch.password) OVER w END AS prev_password,
         CASE WHEN lag(change_seq) OVER w IS NULL THEN s.active ELSE lag(ch.active) OVER w END AS prev_active
  FROM ch JOIN staff s ON s.staff_id = ch.staff_id
  WINDOW w AS (PARTITION BY ch.staff_id ORDER BY ch.change_seq))
"""

PASSWORD_AUDIT_SQL = _STAFF_CHANGES_WITH_PREVIOUS + """
SELECT change_seq, 'staff' AS table_name, CAST(staff_id AS BIGINT) AS record_id, 'PASSWORD_CHANGED' AS action,
       CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value, changed_at
FROM p WHERE password IS DISTINCT FROM prev_password
"""

STAFF_APPLY_CHANGES_SQL = _STAFF_CHANGES_WITH_PREVIOUS + """,
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY change_seq DESC) AS rn FROM p) WHERE rn = 1),
touched AS (SELECT staff_id, arg_max(changed_at, change_seq) AS t FROM p
            WHERE username IS DISTINCT FROM prev_username OR password IS DISTINCT FROM prev_password
               OR active IS DISTINCT FROM prev_active GROUP BY staff_id)
SELECT s.staff_id, coalesce2.username, coalesce2.password, s.first_name, s.last_name, s.user_group,
       coalesce(touched.t, s.recorded_at) AS recorded_at, s.deactivated, coalesce2.active
FROM staff s LEFT JOIN last ON last.staff_id = s.staff_id LEFT JOIN touched ON touched.staff_id = s.staff_id,
LATERAL (SELECT CASE WHEN last.staff_id IS NULL THEN s.username ELSE last.username END AS username,
                CASE WHEN last.staff_id IS NULL THEN s.password ELSE last.password END AS password,
                CASE WHEN last.staff_id IS NULL THEN s.active ELSE last.active END AS active) coalesce2
"""

BOOKING_HISTORY_SQL = """
WITH log AS (SELECT DISTINCT * FROM booking_changes),
ended AS (
  SELECT *, lead(change_seq) OVER w AS until_seq, lead(changed_at) OVER w AS valid_until
  FROM log WINDOW w AS (PARTITION BY booking_id ORDER BY change_seq)),
firsts AS (SELECT booking_id, min(change_seq) AS until_seq, arg_min(changed_at, change_seq) AS valid_until
           FROM log GROUP BY booking_id)
SELECT b.booking_id, guest_id, arrival, departure, country_id, NULL::BIGINT AS from_seq, until_seq,
       NULL::TIMESTAMPTZ AS valid_from, valid_until
FROM (SELECT DISTINCT * FROM bookings) b LEFT JOIN firsts USING (booking_id)
UNION ALL
SELECT booking_id, guest_id, arrival, departure, country_id, change_seq, until_seq, changed_at, valid_until
FROM ended WHERE op <> 'D'
"""

STRICT_BOOKING_WRITES_SQL = """
SELECT date_trunc('hour', changed_at) AS write_hour, count(*) AS changes,
       count(*) FILTER (WHERE op <> 'D' AND departure <= arrival) AS violations,
       violations = 0 AS applied, CASE WHEN violations > 0 THEN 1644 END AS code
FROM (SELECT DISTINCT * FROM booking_changes) GROUP BY 1
"""

STRICT_BOOKING_STATE_SQL = """
WITH log AS (SELECT DISTINCT *, date_trunc('hour', changed_at) AS write_hour FROM booking_changes),
aborted AS (SELECT write_hour FROM log WHERE op <> 'D' AND departure <= arrival),
applied AS (SELECT * FROM log WHERE write_hour NOT IN (FROM aborted)),
last AS (SELECT * FROM applied QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY change_seq DESC) = 1)
SELECT * FROM bookings WHERE booking_id NOT IN (SELECT booking_id FROM last)
UNION ALL SELECT booking_id, guest_id, arrival, departure, country_id FROM last WHERE op <> 'D'
"""

AUDIT_LOG_APPEND_SQL = f"""
SELECT row_number() OVER (ORDER BY date_trunc('month', changed_at), change_seq) AS log_id, *
FROM ({PASSWORD_AUDIT_SQL.strip().rstrip(';')})
"""

ARRIVALS_BY_DAY_SQL = """
WITH last AS (SELECT * FROM booking_changes QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY change_seq DESC) = 1),
state AS (SELECT booking_id, arrival, departure FROM bookings WHERE booking_id NOT IN (SELECT booking_id FROM last)
          UNION ALL SELECT booking_id, arrival, departure FROM last WHERE op <> 'D'),
moves AS (SELECT booking_id, CAST(arrival AS DATE) AS day, 'a' AS side FROM state
          UNION ALL SELECT booking_id, CAST(departure AS DATE), 'd' FROM state)
SELECT day, count(DISTINCT booking_id) FILTER (WHERE side = 'a') AS arrivals,
       count(DISTINCT booking_id) FILTER (WHERE side = 'd') AS departures
FROM moves WHERE day IS NOT NULL GROUP BY day
"""

UNDO_MISTAKEN_DELETES_SQL = """
WITH log AS (SELECT DISTINCT *, op = 'D' AND changed_at >= '2026-09-01 00:00:00+00' AND changed_at < '2026-10-01 00:00:00+00' AS mistaken
             FROM booking_changes),
last AS (SELECT * FROM log WHERE NOT mistaken QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY change_seq DESC) = 1),
state AS (SELECT DISTINCT * FROM bookings WHERE booking_id NOT IN (SELECT booking_id FROM last)
          UNION ALL SELECT booking_id, guest_id, arrival, departure, country_id FROM last WHERE op <> 'D')
SELECT s.*, CASE WHEN s.booking_id IN (SELECT booking_id FROM log WHERE op = 'D' AND NOT mistaken) THEN 0
            ELSE (SELECT count(*) FROM (SELECT DISTINCT * FROM booking_items) i WHERE i.booking_id = s.booking_id) END AS items
FROM state s WHERE s.booking_id IN (SELECT booking_id FROM log GROUP BY 1 HAVING arg_max(mistaken, change_seq))
"""
