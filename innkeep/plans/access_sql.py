"""Reference SQL (DuckDB dialect) for the access and name jobs."""

_CI = "rtrim(strip_accents(lower({c})))"
_PB = ("rtrim(strip_accents(lower(replace(replace(replace(replace(lower({c}), 'ä', 'ae'), 'ö', 'oe'), "
       "'ü', 'ue'), 'ß', 'ss'))))")

STAFF_FRONT_DESK_VIEW_SQL = """
SELECT staff_id, username, first_name, last_name, user_group, recorded_at, deactivated, active FROM staff
"""

ACCOUNT_AUDIT_SQL = """
SELECT DISTINCT * FROM (
  SELECT username AS account_name, 'anonymous' AS flag FROM staff WHERE trim(username) = ''
  UNION ALL SELECT account_name, 'anonymous' FROM access_requests WHERE account_name = ''
  UNION ALL SELECT username, 'passwordless' FROM staff WHERE password IS NULL OR password = ''
  UNION ALL SELECT account_name, 'remote_root' FROM access_requests
            WHERE account_name = 'root' AND client_host NOT IN ('localhost', '127.0.0.1', '::1'))
"""

GUESTS_BY_NAME_CI_SQL = f"""
SELECT row_number() OVER (ORDER BY {_CI.format(c='last_name')} NULLS FIRST, {_CI.format(c='first_name')} NULLS FIRST,
                          guest_id, last_name, first_name) AS position, guest_id, last_name, first_name
FROM (SELECT DISTINCT * FROM guests)
"""

GUESTS_PHONEBOOK_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY {_PB.format(c='last_name')} NULLS FIRST, last_name, guest_id) AS position,
       guest_id, last_name
FROM (SELECT DISTINCT * FROM guests)
"""

NAME_GROUPS_CI_SQL = f"""
SELECT min(last_name) AS name, count(DISTINCT last_name) AS spellings, count(DISTINCT guest_id) AS guests
FROM (SELECT DISTINCT * FROM guests) WHERE last_name IS NOT NULL GROUP BY {_CI.format(c='last_name')}
"""

PHONEBOOK_NAME_GROUPS_SQL = f"""
SELECT min(last_name) AS name, count(DISTINCT last_name) AS spellings, count(DISTINCT guest_id) AS guests
FROM (SELECT DISTINCT * FROM guests) WHERE last_name IS NOT NULL GROUP BY {_PB.format(c='last_name')}
"""

INACTIVE_LOGIN_REQUESTS_SQL = """
WITH pairs AS (
  SELECT r.request_id, r.account_name, r.client_host, r.requested_at, s.active AS start,
         (SELECT max({'changed_at': c.changed_at, 'change_seq': c.change_seq, 'active': c.active}) FROM staff_changes c
          WHERE c.staff_id = s.staff_id AND c.changed_at <= r.requested_at) AS last
  FROM access_requests r JOIN staff s ON s.username = r.account_name WHERE r.account_name <> '')
SELECT request_id, account_name, client_host, requested_at, max(last.changed_at) AS last_change_at FROM pairs
GROUP BY ALL HAVING NOT bool_or(coalesce(CASE WHEN last IS NULL THEN start ELSE last.active END = 1, false))
"""

COLLATION_CHANGE_IMPACT_SQL = """
WITH names AS (SELECT last_name, count(DISTINCT guest_id) AS guests, rtrim(strip_accents(lower(last_name))) AS old,
                      rtrim(strip_accents(replace(replace(replace(replace(nfc_normalize(lower(last_name)),
                            'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'))) AS new
               FROM guests WHERE last_name IS NOT NULL GROUP BY last_name)
SELECT a.last_name, count(*) FILTER (WHERE a.new = b.new AND a.old <> b.old) AS gained,
       count(*) FILTER (WHERE a.old = b.old AND a.new <> b.new) AS lost, any_value(a.guests) AS guests
FROM names a JOIN names b ON a.old = b.old OR a.new = b.new GROUP BY a.last_name HAVING gained > 0 OR lost > 0
"""
