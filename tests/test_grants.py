import itertools

from innkeep.operators.grants import LOG_SCHEMA, expand_grant_log


def _brute(log):
    """Replay the statements one by one."""
    privs, members, defaults = set(), set(), {}
    for seq, group in itertools.groupby(sorted(log, key=lambda r: r[0]), key=lambda r: r[0]):
        group = list(group)
        for _, kind, grantee, host, priv, level, db, obj, col, role in group:
            key = (grantee, host, level, db, obj, col, priv)
            if kind == "GRANT":
                privs.add(key)
            elif kind == "REVOKE":
                privs.discard(key)
            elif kind == "GRANT_ROLE":
                members.add((grantee, host, role))
            elif kind == "REVOKE_ROLE":
                members.discard((grantee, host, role))
        dr = [r for r in group if r[1] == "DEFAULT_ROLE"]
        if dr:
            defaults[(dr[0][2], dr[0][3])] = {r[9] for r in dr if r[9] is not None}
    out = set()
    for g, h, level, db, obj, col, priv in privs:
        if h is not None:
            out.add((g, h, None, level, db, obj, col, priv))
    for user, host, role in members:
        if role in defaults.get((user, host), set()):
            for g, h, level, db, obj, col, priv in privs:
                if g == role and h is None:
                    out.add((user, host, role, level, db, obj, col, priv))
    return out


def test_revoke_cancels_only_its_own_level(spark):
    # made-up accounts and grants for the test
    log = [
        (1, "GRANT", "alice", "%", "SELECT", "database", "hostel", None, None, None),
        (2, "GRANT", "alice", "%", "SELECT", "table", "hostel", "guests", None, None),
        (3, "REVOKE", "alice", "%", "SELECT", "table", "hostel", "guests", None, None),
        (4, "GRANT", "desk", None, "UPDATE", "table", "hostel", "guests", None, None),
        (5, "GRANT_ROLE", "bob", "%", None, None, None, None, None, "desk"),
        (6, "GRANT_ROLE", "carol", "%", None, None, None, None, None, "desk"),
        (7, "DEFAULT_ROLE", "bob", "%", None, None, None, None, None, "desk"),
        (8, "DEFAULT_ROLE", "carol", "%", None, None, None, None, None, "desk"),
        (9, "DEFAULT_ROLE", "carol", "%", None, None, None, None, None, None),
        (10, "REVOKE", "alice", "%", "DELETE", "table", "hostel", "guests", None, None),
    ]
    got = {tuple(r) for r in expand_grant_log(spark.createDataFrame(log, LOG_SCHEMA)).collect()}
    assert got == _brute(log)
    assert ("alice", "%", None, "database", "hostel", None, None, "SELECT") in got
    assert not any(r[0] == "carol" for r in got)
