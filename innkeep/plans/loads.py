"""Load delivered files into the booking tables.

The delivered files arrive as the ``import_lines`` table (one row per line).
Each load parses them with a declared layout (``innkeep.sources.delimited``),
writes the typed rows and the quarantined lines as tables, and returns the
typed rows.  Batch jobs then check the rows against the stored tables with
joins, so reference checks are deferred until after loading.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import MONEY, money, net_x100
from innkeep.operators import changes as CH
from innkeep.operators import constraints as C
from innkeep.operators import quality as Q
from innkeep.plans.changes import apply_changes, last_changes
from innkeep.plans.constraints import item_check_rules
from innkeep.plans.reports import revenue_by_month_frame
from innkeep.session import new_output_dir
from innkeep.sources.delimited import ADDRESS_FILES, BOOKING_FILES, ITEM_FILES, FileLayout, Parsed, parse_lines
from innkeep.sources.store import exists, publish, write_table
from innkeep.sources.tables import BOOKING_ITEMS, Tables

ITEM_COLUMNS = BOOKING_ITEMS.columns


def parsed(spark: SparkSession, folder: str, layout: FileLayout) -> Parsed:
    return parse_lines(Tables(spark, folder).import_lines, layout)


def _load(spark: SparkSession, folder: str, layout: FileLayout, name: str, out: str | None) -> DataFrame:
    p = parsed(spark, folder, layout)
    out = out or new_output_dir(spark, name)
    # Both tables come from one parse: the checked lines are kept (memory,
    # then local disk) while the two are written.  Blocks lost with an
    # executor are recomputed from the lines.
    p.checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(p.quarantine, out + "/quarantine")
        return publish(p.rows, name, out + "/rows")
    finally:
        p.checked.unpersist()


def bookings_file_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed booking rows from the delivered ``bookings_*.csv`` files; lines
    that do not parse go to the quarantine table with a reason."""
    return _load(spark, folder, BOOKING_FILES, "bookings-load", out)


def items_file_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed booking item rows (exact decimals) from ``items_*.csv``."""
    return _load(spark, folder, ITEM_FILES, "items-load", out)


def addresses_file_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed address rows from the comma-separated, fully quoted, CR LF
    ``addresses_*.csv`` files, read by position."""
    return _load(spark, folder, ADDRESS_FILES, "addresses-load", out)


def item_batch(spark: SparkSession, folder: str) -> DataFrame:
    return parsed(spark, folder, ITEM_FILES).rows


def booking_batch(spark: SparkSession, folder: str) -> DataFrame:
    return parsed(spark, folder, BOOKING_FILES).rows


def items_with_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stored items followed by the parsed item batch, every row kept."""
    t = Tables(spark, folder)
    stored = t.booking_items.select(F.lit("table").alias("source"), *ITEM_COLUMNS)
    batch = item_batch(spark, folder).select(F.lit("batch").alias("source"), *ITEM_COLUMNS)
    return stored.unionByName(batch)


def known_rows(t: Tables, name: str, target: str | None) -> DataFrame:
    """The rows that an append must not repeat: the stored table and, if it is another one, the target."""
    stored = t.table(name)
    if target and exists(t.spark, target):
        return stored.unionByName(t.spark.read.parquet(target).select(*stored.columns))
    return stored


def append_rows(rows: DataFrame, name: str, target: str | None) -> DataFrame:
    """Write the rows and return them; with a target, append them to that table too."""
    written = publish(rows, name)
    if target:
        write_table(written, target, mode="append")
    return written


def insert_item_defaults(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append items given only id, booking, quantity, price and text; the
    other columns take their declared defaults (a supplied NULL stays)."""
    given = item_batch(spark, folder).select("item_id", "booking_id", "quantity", "price", "service_text")
    cols = [(f.name, f.dataType.simpleString()) for f in BOOKING_ITEMS.schema.fields]
    rows = CH.with_defaults(given, cols, BOOKING_ITEMS.defaults)
    return append_rows(rows, "items-appended", out)


def insert_ignore_items(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append only batch items whose id neither the stored items nor the target
    have; the first line per id wins."""
    batch = item_batch(spark, folder)
    known = known_rows(Tables(spark, folder), "booking_items", out)
    rows = CH.insert_ignore(known, batch, "item_id", ["file_name", "line_no"]).select(*ITEM_COLUMNS)
    return append_rows(rows, "items-appended", out)


def assign_booking_ids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Give the parsed new bookings consecutive ids after the largest stored
    id (at least 1087), in file and line order; with ``out``, append them to
    that bookings table, after its largest id too."""
    t = Tables(spark, folder)
    new = booking_batch(spark, folder).drop("booking_id")
    rows = CH.assign_ids(new, known_rows(t, "bookings", out), "booking_id", ["file_name", "line_no"], start=1087)
    assigned = publish(rows, "bookings-assigned")
    if out:
        write_table(assigned.select(*t.bookings.columns), out, mode="append")
    return assigned.select("file_name", "line_no", "booking_id")


def upsert_bookings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the booking files into bookings: the last line per id wins; known
    ids take its four values, new ids add one row."""
    t = Tables(spark, folder)
    last = CH.first_per_key_by(booking_batch(spark, folder), "booking_id", ["file_name", "line_no"], last=True)
    nxt = CH.upsert(t.bookings, last.drop("file_name", "line_no"), "booking_id",
                    ["guest_id", "arrival", "departure", "country_id"])
    return publish(nxt, "bookings-upserted", out)


def item_rules(batch: DataFrame, t: Tables) -> DataFrame:
    """``batch`` with ``failed_rules`` (sorted names) and ``accepted``.

    The keys of the parents are written as tables first, so that Spark can split the rows of
    a booking, login or service that many items name."""
    first = batch.groupBy("item_id").agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    stored = t.booking_items.select("item_id").distinct().withColumn("_stored", F.lit(True))
    bk, st, sv = (publish(parent.select(F.col(key).alias(name)).distinct(), "keys") for parent, key, name in (
        (t.bookings, "booking_id", "_bk"), (t.staff, "staff_id", "_st"), (t.services, "service_id", "_sv")))
    j = (batch.join(first, "item_id", "left").join(stored, "item_id", "left")
         .join(bk, batch["booking_id"] == bk["_bk"], "left")
         .join(st, batch["staff_id"] == st["_st"], "left")
         .join(sv, batch["service_id"] == sv["_sv"], "left"))
    later = F.struct("file_name", "line_no") > F.col("_first")
    rules = {
        "duplicate_key": F.coalesce(F.col("_stored"), F.lit(False)) | later,
        "booking_missing": F.col("booking_id").isNotNull() & F.col("_bk").isNull(),
        "staff_missing": F.col("_st").isNull(),
        "service_missing": F.col("service_id").isNotNull() & F.col("_sv").isNull(),
        "service_text_required": F.col("service_text").isNull(),
    }
    for name, ok in item_check_rules().items():
        rules[name] = ~F.coalesce(ok, F.lit(True))
    out = j.withColumn("failed_rules", C.failed_rules(rules))
    return out.withColumn("accepted", F.size("failed_rules") == 0).select(*batch.columns, "failed_rules", "accepted")


def validate_item_batch(spark: SparkSession, folder: str, out: str | None = None,
                        rejected: str | None = None) -> DataFrame:
    """Check every parsed item line against all item rules.  Accepted rows are
    appended to the items table ``out``, if given, whose ids count as taken; rejected rows are appended
    to the quarantine table ``rejected`` (a new one by default) with their rules."""
    t = Tables(spark, folder)
    known = Tables(spark, folder, booking_items=known_rows(t, "booking_items", out))
    result = publish(item_rules(item_batch(spark, folder), known), "items-validated")
    if out:
        write_table(result.where("accepted").select(*ITEM_COLUMNS), out, mode="append")
    write_table(result.where("not accepted"), rejected or new_output_dir(spark, "items-rejected"), mode="append")
    return result.select("file_name", "line_no", "item_id", "accepted", "failed_rules")


def apply_item_batch_atomic(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Append the parsed item batch entirely or not at all: if any row breaks
    a rule, the next state is the old table unchanged."""
    t = Tables(spark, folder)
    checked = item_rules(item_batch(spark, folder), t)
    stats = checked.agg(F.count(F.lit(1)).alias("batch_rows"), F.count_if(~F.col("accepted")).alias("rejected"))
    before = t.booking_items.count()
    s = stats.first()
    applied = s.rejected == 0
    if applied:
        # The old table stays readable: the next state is written elsewhere.
        nxt = t.booking_items.unionByName(checked.select(*ITEM_COLUMNS))
        publish(nxt, "items-next", out)
    after = before + (s.batch_rows if applied else 0)
    return spark.createDataFrame([(applied, before, after, s.rejected)],
                                 "applied boolean, rows_before bigint, rows_after bigint, rejected_rows bigint")


def booking_date_rule_on_write(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Refuse incoming bookings whose departure is not after arrival (1644);
    accepted rows are applied as inserts or updates, refused rows written
    with their code."""
    t = Tables(spark, folder)
    batch = booking_batch(spark, folder)
    known = t.bookings.select("booking_id").distinct().withColumn("is_update", F.lit(True))
    fails = C.date_order_fails()
    checked = batch.join(known, "booking_id", "left").select(
        "file_name", "line_no", "booking_id", "guest_id", "arrival", "departure", "country_id",
        F.coalesce("is_update", F.lit(False)).alias("is_update"),
        (~fails).alias("accepted"),
        F.when(fails, F.lit(C.DATE_ORDER)).cast("int").alias("code"))
    out = out or new_output_dir(spark, "bookings-date-rule")
    result = publish(checked, "bookings-date-rule", out + "/checked")
    accepted = CH.first_per_key_by(result.where("accepted"), "booking_id", ["file_name", "line_no"], last=True)
    nxt = CH.upsert(t.bookings, accepted.select("booking_id", "guest_id", "arrival", "departure", "country_id"),
                    "booking_id", ["guest_id", "arrival", "departure", "country_id"])
    write_table(nxt, out + "/bookings")
    write_table(result.where("not accepted"), out + "/refused")
    return result.select("file_name", "line_no", "booking_id", "is_update", "accepted", "code")


def booking_import(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole import: load booking and item files with reference checks
    deferred, add lines with new ids (lowest line wins), repair dangling
    references, write the tables and the side reports, and return the row
    count of each table after import and repair."""
    return import_bookings(Tables(spark, folder), out or new_output_dir(spark, "booking-import"))


def import_bookings(t: Tables, out: str) -> DataFrame:
    """``booking_import`` over the given tables."""
    spark = t.spark
    pb, pi = parse_lines(t.import_lines, BOOKING_FILES), parse_lines(t.import_lines, ITEM_FILES)
    write_table(pb.quarantine.unionByName(pi.quarantine), out + "/quarantine")
    bookings = t.distinct("bookings")
    items = t.distinct("booking_items")
    new_b = CH.insert_ignore(bookings, pb.rows, "booking_id", ["file_name", "line_no"]).select(*bookings.columns)
    new_i = CH.insert_ignore(items, pi.rows, "item_id", ["file_name", "line_no"]).select(*ITEM_COLUMNS)
    all_b = bookings.unionByName(new_b)
    all_i = items.unionByName(new_i)
    rep_b = Q.null_dangling(all_b, [("guest_id", t.guests, "guest_id"), ("country_id", t.countries, "country_id")])
    rep_i = Q.null_dangling(all_i, [("service_id", t.services, "service_id")])
    write_table(rep_b, out + "/bookings")
    write_table(rep_i, out + "/booking_items")
    b2, i2 = spark.read.parquet(out + "/bookings"), spark.read.parquet(out + "/booking_items")
    orphans = (Q.find_orphans(i2, b2, "booking_id", "booking_id").select("item_id", F.lit("booking").alias("reference"),
                                                                       F.col("booking_id").alias("ref_value"))
               .unionByName(Q.find_orphans(i2, t.staff, "staff_id", "staff_id", exempt=[0])
                            .select("item_id", F.lit("staff").alias("reference"),
                                    F.col("staff_id").cast("bigint").alias("ref_value"))))
    write_table(orphans, out + "/orphan_items")
    write_table(i2.agg(F.count_if(F.col("price") < 0).alias("negative_prices"),
                       F.count_if(F.col("quantity") < 0).alias("negative_quantities"),
                       F.count_if((F.col("discount") < 0) | (F.col("discount") > 100)).alias("bad_discounts")),
                out + "/range_checks")
    return (b2.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("bookings").alias("table_name"), "row_count")
            .unionByName(i2.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit("booking_items").alias("table_name"), "row_count")))


def hostel_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole refresh: replay the booking change log, import the delivered files
    into the result, and set the monthly revenue before and after side by side.

    Items of bookings that the log deletes go with them, and come back only if they are
    delivered again.  The refreshed tables, the quarantined lines and the items left without a
    booking or staff member are written to ``out``; the stored tables stay as they are.
    A month that only one side has counts 0 bookings and 0.00 on the other.
    """
    t = Tables(spark, folder)
    out = out or new_output_dir(spark, "hostel-refresh")
    log = t.distinct("booking_changes")
    deleted = last_changes(log).where("_c.op = 'D'")
    # Written first, since the import reads each of them several times.
    replayed = Tables(spark, folder,
                      bookings=publish(apply_changes(t.distinct("bookings"), log), "bookings", f"{out}/replayed/bookings"),
                      booking_items=publish(CH.cascade_delete(t.booking_items, "booking_id", deleted, "booking_id"),
                                            "booking-items", f"{out}/replayed/booking_items"))
    import_bookings(replayed, out)
    refreshed = Tables(spark, folder, bookings=spark.read.parquet(f"{out}/bookings"),
                       booking_items=spark.read.parquet(f"{out}/booking_items"))
    sides = []
    for when, tables in (("before", t), ("after", refreshed)):
        other = "after" if when == "before" else "before"
        sides.append(revenue_by_month_frame(tables).select(
            "month", F.col("bookings").alias(f"bookings_{when}"), F.col("net").alias(f"net_{when}"),
            F.lit(0).cast("bigint").alias(f"bookings_{other}"), F.lit(0).cast(MONEY).alias(f"net_{other}")))
    return sides[0].unionByName(sides[1]).groupBy("month").agg(
        *(F.sum(c).cast("bigint" if c.startswith("b") else MONEY).alias(c)
          for c in ("bookings_before", "net_before", "bookings_after", "net_after")))


def revenue_corrections(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What delivered items with known ids correct in each month and revenue account.

    The last line of each id counts, and replaces all stored rows of that id.  An item belongs to
    the month in which it was recorded and to its account, so either may change too.
    Returns the groups whose revenue changes, before and after, rounded once.  Lines that don't parse are
    written to ``out``; the stored items stay as they are.
    """
    t = Tables(spark, folder)
    lines = parse_lines(t.import_lines, ITEM_FILES)
    write_table(lines.quarantine, (out or new_output_dir(spark, "revenue-corrections")) + "/quarantine")
    stored = t.distinct("booking_items")
    delivered = CH.first_per_key_by(lines.rows, "item_id", ["file_name", "line_no"], last=True).select(*ITEM_COLUMNS)
    delivered = publish(delivered.join(stored.select("item_id"), "item_id", "left_semi"), "known-items")
    net = F.coalesce(net_x100(), F.lit(0))
    sides = [stored.select("*", net.alias("_before"), F.lit(0).alias("_after")),
             stored.join(delivered, "item_id", "left_anti").select("*", F.lit(0).alias("_before"), net.alias("_after")),
             delivered.select("*", F.lit(0).alias("_before"), net.alias("_after"))]
    groups = sides[0].unionByName(sides[1]).unionByName(sides[2]).groupBy(
        F.date_format("recorded_at", "yyyy-MM").alias("month"), "account").agg(
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    return groups.where("_before != _after").select(
        "month", "account", money(F.col("_before")).alias("net_before"), money(F.col("_after")).alias("net_after"),
        money(F.col("_after") - F.col("_before")).alias("correction"))
