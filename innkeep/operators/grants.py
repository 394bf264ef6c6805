"""Expand a log of privilege statements into effective privileges.

The log is a table of structured statements (not SQL text), one row each,
ordered by ``seq``:

* ``GRANT`` / ``REVOKE``: a privilege at one level (global, database,
  table, column or routine) on a target, to or from a user or a role;
* ``GRANT_ROLE`` / ``REVOKE_ROLE``: a role to or from a user@host;
* ``DEFAULT_ROLE``: the roles a user@host has active after login; one
  statement may list several roles (rows sharing a ``seq``), and a row
  with a NULL role means none.

A revoke cancels only the grant at its own level and target: revoking a
table privilege leaves a database-wide grant of the same privilege in
place.  The latest statement per grant key wins, which is a ``max_by``
aggregate, so the expansion is a few aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_SCHEMA = ("seq bigint, kind string, grantee string, host string, privilege string, level string, "
              "db_name string, object_name string, column_name string, role string")

TARGET = ["level", "db_name", "object_name", "column_name", "privilege"]


def _net(rows: DataFrame, key: list[str], grant_kind: str) -> DataFrame:
    """Keys whose latest statement is the grant (not the revoke)."""
    last = rows.groupBy(*key).agg(F.max_by("kind", "seq").alias("_last"))
    return last.where(F.col("_last") == grant_kind).drop("_last")


def expand_grant_log(log: DataFrame) -> DataFrame:
    """Effective privileges per (user, host): direct grants, plus the grants
    of roles that are both granted and active by default.  ``role`` names
    the role a privilege comes through (NULL for a direct grant)."""
    privs = _net(log.where(F.col("kind").isin("GRANT", "REVOKE")), ["grantee", "host", *TARGET], "GRANT")
    members = _net(log.where(F.col("kind").isin("GRANT_ROLE", "REVOKE_ROLE")), ["grantee", "host", "role"],
                   "GRANT_ROLE")
    defaults = log.where(F.col("kind") == "DEFAULT_ROLE")
    latest = defaults.groupBy("grantee", "host").agg(F.max("seq").alias("seq"))
    active = defaults.join(latest, ["grantee", "host", "seq"]).where(F.col("role").isNotNull()) \
        .select("grantee", "host", "role")
    roles = members.join(active, ["grantee", "host", "role"])
    role_privs = privs.where(F.col("host").isNull()).select(F.col("grantee").alias("role"), *TARGET)
    via_roles = roles.join(role_privs, "role").select(
        F.col("grantee").alias("user_name"), "host", "role", *TARGET)
    direct = privs.where(F.col("host").isNotNull()).select(
        F.col("grantee").alias("user_name"), "host", F.lit(None).cast("string").alias("role"), *TARGET)
    return direct.unionByName(via_roles).distinct()
