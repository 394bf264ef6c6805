"""Change jobs on the hostel tables: updates, deletes with their cascades,
key renumbering, change-log replay and account transfers.  Each job writes
the next state of the tables it changes to a new folder and returns the
result its callers need."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.dates import clock_hour, ntz, utc_month
from innkeep.operators import changes as CH
from innkeep.operators import constraints as C
from innkeep.operators.ordering import with_position, with_previous
from innkeep.session import new_output_dir
from innkeep.sources.store import exists, publish, write_table
from innkeep.sources.tables import Tables

BOOKING_VALUES = ["guest_id", "arrival", "departure", "country_id"]


def update_discount_where(spark: SparkSession, folder: str, service_id: int = 5,
                          since: _dt.datetime = _dt.datetime(2026, 1, 1), discount: str = "10.00",
                          out: str | None = None) -> DataFrame:
    """Set ``discount`` on items of ``service_id`` recorded at or after
    ``since``; write the next state and report matched and changed rows."""
    items = Tables(spark, folder).booking_items
    pred = (F.col("service_id") == service_id) & (F.col("recorded_at") >= ntz(since))
    nxt, counts = CH.update_where(items, pred, {"discount": F.lit(discount).cast("decimal(5,2)")})
    publish(nxt, "items-discounted", out)
    return counts


def delete_old_bookings(spark: SparkSession, folder: str, cutoff: _dt.datetime = _dt.datetime(2024, 1, 1),
                        out: str | None = None) -> DataFrame:
    """Next state of bookings without those that departed before ``cutoff``;
    a NULL departure keeps the row."""
    b = Tables(spark, folder).bookings
    return publish(CH.delete_where(b, F.col("departure") < ntz(cutoff)), "bookings-next", out)


def booking_delete_cascade(spark: SparkSession, folder: str, cutoff: _dt.datetime = _dt.datetime(2024, 1, 1),
                           out: str | None = None) -> DataFrame:
    """Delete bookings that departed before ``cutoff`` and, in the same run,
    their items; write both next states and report deleted and remaining
    rows per table."""
    t = Tables(spark, folder)
    b, i = t.bookings, t.booking_items
    pred = F.col("departure") < ntz(cutoff)
    gone = CH.deleted_keys(b, pred, "booking_id")
    out = out or new_output_dir(spark, "booking-delete")
    write_table(CH.delete_where(b, pred), out + "/bookings")
    write_table(CH.cascade_delete(i, "booking_id", gone, "booking_id"), out + "/booking_items")
    nb, ni = spark.read.parquet(out + "/bookings"), spark.read.parquet(out + "/booking_items")

    def report(name, before, after):
        return before.agg(F.count(F.lit(1)).alias("_b")).crossJoin(after.agg(F.count(F.lit(1)).alias("_a"))).select(
            F.lit(name).alias("table_name"), (F.col("_b") - F.col("_a")).cast("bigint").alias("rows_deleted"),
            F.col("_a").cast("bigint").alias("rows_remaining"))

    return report("bookings", b, nb).unionByName(report("booking_items", i, ni))


def delete_guests_set_null(spark: SparkSession, folder: str, before: _dt.datetime = _dt.datetime(2023, 7, 1),
                           out: str | None = None) -> DataFrame:
    """Delete guests recorded before ``before``; bookings that referred to a
    deleted guest id keep existing with no guest."""
    t = Tables(spark, folder)
    g = t.guests
    pred = F.col("recorded_at") < ntz(before)
    gone = CH.deleted_keys(g, pred, "guest_id")
    out = out or new_output_dir(spark, "guest-delete")
    write_table(CH.delete_where(g, pred), out + "/guests")
    return publish(CH.cascade_set_null(t.bookings, "guest_id", gone, "guest_id"), "bookings-next", out + "/bookings")


def delete_staff_restrict(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Request to delete inactive staff; refused as a whole while items still
    refer to any of them.  Returns the blocking staff ids with their number
    of referring items; when there are none the next state is written."""
    t = Tables(spark, folder)
    staff = t.staff
    requested = staff.where(F.col("active") == 0)
    blockers = CH.restrict_blockers(requested, "staff_id", t.booking_items, "staff_id", "referring_items")
    blockers = publish(blockers, "staff-delete-blockers", None if out is None else out + "/blockers")
    if blockers.isEmpty():
        write_table(CH.delete_where(staff, F.col("active") == 0), (out or new_output_dir(spark, "staff-next")) + "/staff")
    return blockers


def renumber_countries_cascade(spark: SparkSession, folder: str, offset: int = 1000,
                               out: str | None = None) -> DataFrame:
    """Renumber country keys (old id + ``offset``) and carry the new keys into
    every booking that refers to them; NULL and unknown ids stay."""
    t = Tables(spark, folder)
    c = t.countries
    key_map = c.select(F.col("country_id").alias("_old"), (F.col("country_id") + offset).alias("_new")).distinct()
    out = out or new_output_dir(spark, "country-renumber")
    write_table(c.withColumn("country_id", (F.col("country_id") + offset).cast("int")), out + "/countries")
    return publish(CH.cascade_update(t.bookings, "country_id", key_map), "bookings-next", out + "/bookings")


def last_changes(changes: DataFrame) -> DataFrame:
    """The change with the largest ``change_seq`` of each booking: its op and values, in ``_c``."""
    return changes.groupBy("booking_id").agg(F.max_by(F.struct("op", *BOOKING_VALUES), "change_seq").alias("_c"))


def apply_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """The bookings after all changes.  A booking's last change decides: I or U leaves
    one row with its values, D none; bookings without a change keep their rows."""
    last = last_changes(changes)
    untouched = bookings.join(last.select("booking_id"), "booking_id", "left_anti")
    changed = last.where(F.col("_c.op").isin("I", "U")).select(
        "booking_id", *[F.col(f"_c.{c}").alias(c) for c in BOOKING_VALUES])
    return untouched.unionByName(changed.select(*bookings.columns))


def replay_bookings(snapshot: DataFrame, changes: DataFrame, cutoff) -> DataFrame:
    """The bookings table as it stood at ``cutoff``.

    Changes are replayed in ``change_seq`` order up to the first change
    stamped at or after the cut-off.  Per booking the last replayed change
    decides: I or U sets one row, D removes it.  Finding the stop point is a
    one-row aggregate; the last change per booking is a map-side combined
    ``max_by``.
    """
    ch = changes.distinct()
    stop = F.broadcast(ch.where(F.col("changed_at") >= cutoff).agg(F.min("change_seq").alias("_stop")))
    replayed = ch.crossJoin(stop).where(F.col("_stop").isNull() | (F.col("change_seq") < F.col("_stop")))
    return apply_changes(snapshot.distinct(), replayed)


def bookings_as_of(spark: SparkSession, folder: str,
                   cutoff: _dt.datetime = _dt.datetime(2026, 10, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Rebuild bookings as they stood at ``cutoff`` (an instant) from the
    snapshot and the change log."""
    t = Tables(spark, folder)
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=_dt.timezone.utc)
    return replay_bookings(t.bookings, t.booking_changes, F.lit(cutoff))


def strict_booking_writes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the booking change log write by write, under the rule that a booking
    departs after it arrives.

    The changes of one clock hour are one write.  If any of them breaks the rule, none of
    them applies.  The next state of bookings is written to ``out``; bookings that
    are stored already aren't checked.  Returns a row per write with its number of
    changes and violations, whether it applied, and the error number if it didn't.
    """
    t = Tables(spark, folder)
    out = out or new_output_dir(spark, "strict-writes")
    log = t.booking_changes.dropDuplicates(["change_seq"]).withColumn("write_hour", clock_hour("changed_at"))
    breaks = F.col("op").isin("I", "U") & C.date_order_fails()
    writes = publish(log.groupBy("write_hour").agg(F.count("*").alias("changes"), F.count_if(breaks).alias("violations")).select(
        "*", (F.col("violations") == 0).alias("applied"), F.when(F.col("violations") > 0, C.DATE_ORDER).alias("code")),
        "writes", f"{out}/writes")
    applied = log.join(writes.where("not applied").select("write_hour"), "write_hour", "left_anti")
    write_table(apply_changes(t.bookings, applied), f"{out}/bookings")
    return writes


def undo_mistaken_deletes(spark: SparkSession, folder: str,
                          start: _dt.datetime = _dt.datetime(2026, 9, 1, tzinfo=_dt.timezone.utc),
                          end: _dt.datetime = _dt.datetime(2026, 10, 1, tzinfo=_dt.timezone.utc),
                          out: str | None = None) -> DataFrame:
    """Take back all deletes of bookings from ``start`` up to ``end``, and keep all other work.

    The change log is replayed without these deletes.  Items return with their booking,
    unless another delete had removed them.  Writes the recovered bookings and booking_items to
    ``out`` and returns the bookings that would still be gone, with their number of items.
    """
    t = Tables(spark, folder)
    out = out or new_output_dir(spark, "undone-deletes")
    log = t.booking_changes.distinct()
    mistaken = (F.col("op") == "D") & (F.col("changed_at") >= F.lit(start)) & (F.col("changed_at") < F.lit(end))
    state = publish(apply_changes(t.distinct("bookings"), log.where(~mistaken)), "bookings", f"{out}/bookings")
    rightly = log.where((F.col("op") == "D") & ~mistaken).select("booking_id").distinct()
    items = publish(CH.cascade_delete(t.distinct("booking_items"), "booking_id", rightly, "booking_id"),
                    "booking-items", f"{out}/booking_items")
    last = log.groupBy("booking_id").agg(F.max_by(mistaken, "change_seq").alias("_undone")).where("_undone")
    recovered = state.join(last, "booking_id", "left_semi")
    counts = items.groupBy("booking_id").agg(F.count("*").alias("items"))
    return recovered.join(counts, "booking_id", "left").select(*state.columns, F.coalesce("items", F.lit(0)).alias("items"))


def booking_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every version of every booking, and from which change to which it held.

    A snapshot row holds up to the booking's first change, an inserted or
    updated version up to the next change of any kind; both ends are NULL
    where open.  Written as a table, so that any past state can be selected
    without a replay.
    """
    t = Tables(spark, folder)
    log = t.booking_changes.distinct()
    first = log.groupBy("booking_id").agg(F.min(F.struct("change_seq", "changed_at")).alias("_end"))
    start = t.bookings.distinct().join(first, "booking_id", "left").select(
        "booking_id", *BOOKING_VALUES, F.lit(None).cast("bigint").alias("from_seq"),
        F.col("_end.change_seq").alias("until_seq"), F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("_end.changed_at").alias("valid_until"))
    # The previous row in descending order is the next change.
    ended = with_previous(log.withColumn("_back", -F.col("change_seq")), ["booking_id"], ["_back"], ["change_seq", "changed_at"])
    later = ended.where("op != 'D'").select(
        "booking_id", *BOOKING_VALUES, F.col("change_seq").alias("from_seq"), F.col("prev_change_seq").alias("until_seq"),
        F.col("changed_at").alias("valid_from"), F.col("prev_changed_at").alias("valid_until"))
    return publish(start.unionByName(later), "booking-history", out)


def _known_changes(t: Tables) -> DataFrame:
    """Staff changes counted once per ``change_seq``, for known staff only."""
    ids = t.staff.select("staff_id").distinct()
    return t.staff_changes.distinct().join(ids, "staff_id")


def _with_previous_values(t: Tables, values: list[str]) -> DataFrame:
    """Each known staff change with the values before it: the preceding
    change's, or the staff row's for the first change."""
    ch = with_previous(_known_changes(t), ["staff_id"], ["change_seq"], values)
    base = t.staff.select("staff_id", *[F.col(v).alias(f"_row_{v}") for v in values])
    j = ch.join(base, "staff_id", "left")
    for v in values:
        j = j.withColumn(f"prev_{v}", F.when(F.col("prev_exists"), F.col(f"prev_{v}")).otherwise(F.col(f"_row_{v}")))
    return j.drop(*[f"_row_{v}" for v in values], "prev_exists")


def staff_apply_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply the staff change log: login, password and active take each
    change's values in sequence; the row's timestamp moves only with a
    change that really alters one of them (byte for byte, NULL-safe)."""
    t = Tables(spark, folder)
    vals = ["username", "password", "active"]
    ch = _with_previous_values(t, vals)
    altered = F.lit(False)
    for v in vals:
        altered = altered | ~F.col(v).eqNullSafe(F.col(f"prev_{v}"))
    per = ch.groupBy("staff_id").agg(
        F.max_by(F.struct(*vals), "change_seq").alias("_last"),
        F.max_by(F.when(altered, F.col("changed_at")), F.when(altered, F.col("change_seq"))).alias("_touched"))
    s = t.staff
    j = s.join(per, "staff_id", "left")
    nxt = j.select(*[
        F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) if c in vals
        else F.coalesce(F.col("_touched"), F.col(c)).alias(c) if c == "recorded_at"
        else F.col(c) for c in s.columns])
    return publish(nxt, "staff-next", out)


def password_changes(t: Tables) -> DataFrame:
    """An audit row for each staff change that changes, sets or clears a password
    (byte for byte, NULL counting as a value), without any password value."""
    ch = _with_previous_values(t, ["password"])
    return ch.where(~F.col("password").eqNullSafe(F.col("prev_password"))).select(
        "change_seq", F.lit("staff").alias("table_name"), F.col("staff_id").cast("bigint").alias("record_id"),
        F.lit("PASSWORD_CHANGED").alias("action"), F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"), "changed_at")


def append_to_log(rows: DataFrame, path: str, repeatable: bool = False) -> DataFrame:
    """Append audit rows to the log at ``path`` and return them.

    They take log ids after the largest one, without gaps, in the order of ``change_seq``.
    Rows in the log are never touched.  A ``repeatable`` run leaves out changes that the log has already.
    """
    spark = rows.sparkSession
    log = spark.read.parquet(path) if exists(spark, path) else spark.createDataFrame([], "log_id bigint, change_seq bigint")
    if repeatable:
        rows = rows.join(log.select("change_seq"), "change_seq", "left_anti")
    # Written apart first: the log can't be read while it is appended to.
    new = publish(CH.assign_ids(rows, log, "log_id", ["change_seq"]), "audit-rows")
    write_table(new, path, mode="append")
    return new


def password_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Audit all password changes; they are appended to the audit log ``out``, by default a new one."""
    return append_to_log(password_changes(Tables(spark, folder)), out or new_output_dir(spark, "audit-log")).select(
        "change_seq", "table_name", "record_id", "action", "old_value", "new_value", "changed_at")


def audit_log_append(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fill the audit log ``out`` month by month and return the whole log.

    A month's password changes are one run.  The password before a change may
    come from an earlier month.  Months that the log has already add nothing.
    """
    out = out or new_output_dir(spark, "audit-log")
    changes = publish(password_changes(Tables(spark, folder)).withColumn("month", utc_month("changed_at")), "password-changes")
    # One row per calendar month comes to the driver.
    for month in sorted(row.month for row in changes.select("month").distinct().collect()) or [""]:
        append_to_log(changes.where(F.col("month") == month).drop("month"), out, repeatable=True)
    return spark.read.parquet(out).select("log_id", *changes.drop("month").columns)


def transfer_batch(accounts: DataFrame, key: str) -> DataFrame:
    """The test batch: account k (0-based, in key order) sends 1000.00 to the
    next larger key (transfer 2k) and 500.00 to the next smaller key
    (transfer 2k + 1), wrapping around at both ends."""
    pos = with_position(accounts.select(key), [F.col(key).asc()], "_p")
    n = F.broadcast(pos.agg(F.count(F.lit(1)).alias("_n")))
    p = pos.crossJoin(n)
    nxt = p.select(F.col(key).alias("_nk"), F.col("_p").alias("_np"))
    a = p.withColumn("_next", F.col("_p") % F.col("_n") + 1).withColumn(
        "_prev", (F.col("_p") + F.col("_n") - 2) % F.col("_n") + 1)
    up = a.join(nxt, a["_next"] == nxt["_np"]).select(
        ((F.col("_p") - 1) * 2).alias("seq"), F.col(key).alias("source"), F.col("_nk").alias("target"),
        F.lit("1000.00").cast("decimal(12,2)").alias("amount"))
    down = a.join(nxt, a["_prev"] == nxt["_np"]).select(
        ((F.col("_p") - 1) * 2 + 1).alias("seq"), F.col(key).alias("source"), F.col("_nk").alias("target"),
        F.lit("500.00").cast("decimal(12,2)").alias("amount"))
    return up.unionByName(down)


def guarded_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the transfer batch to the customer accounts; a debit moves its
    amount only if the source still covers it, else nothing."""
    cust = Tables(spark, folder).customer
    acc = cust.select("c_custkey", F.col("c_acctbal").cast("decimal(12,2)").alias("balance"))
    return CH.guarded_transfers(acc, transfer_batch(acc, "c_custkey"), "c_custkey", "balance")
