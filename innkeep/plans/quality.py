"""Quality jobs on the hostel tables: orphans, repairs, duplicates,
deduplication, password hygiene, range and format checks, and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.dates import utc_month
from innkeep.functions.text import ci_key
from innkeep.operators import quality as Q
from innkeep.operators.constraints import email_shape
from innkeep.operators.ordering import running_by_key
from innkeep.session import new_output_dir
from innkeep.sources.store import publish, stored_bytes, write_table
from innkeep.sources.tables import ALL_TABLES, SPECS, Tables, table_path

ADDRESS_KEY = ["street", "house_number", "postcode", "city", "state"]


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose non-NULL booking reference has no booking."""
    t = Tables(spark, folder)
    return Q.find_orphans(t.booking_items, t.bookings, "booking_id", "booking_id").distinct() \
        .select("item_id", "booking_id")


def orphan_item_staff(spark: SparkSession, folder: str, exempt=(0,)) -> DataFrame:
    """Items recorded by an unknown staff id; ids in ``exempt`` (the unset 0) pass."""
    t = Tables(spark, folder)
    return Q.find_orphans(t.booking_items, t.staff, "staff_id", "staff_id", exempt).distinct() \
        .select("item_id", "staff_id")


def orphan_booking_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose guest or country reference points nowhere; one row per
    booking row and dangling reference."""
    t = Tables(spark, folder)
    b = t.distinct("bookings")
    g = Q.find_orphans(b, t.guests, "guest_id", "guest_id").select(
        "booking_id", F.lit("guest").alias("reference"), F.col("guest_id").cast("bigint").alias("ref_value"))
    c = Q.find_orphans(b, t.countries, "country_id", "country_id").select(
        "booking_id", F.lit("country").alias("reference"), F.col("country_id").cast("bigint").alias("ref_value"))
    return g.unionByName(c)


def repaired_bookings(t: Tables) -> DataFrame:
    return Q.null_dangling(t.bookings, [("guest_id", t.guests, "guest_id"),
                                        ("country_id", t.countries, "country_id")])


def repair_booking_refs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Next state of bookings with dangling guest and country references set
    to NULL, written as a new table."""
    return publish(repaired_bookings(Tables(spark, folder)), "bookings-repaired", out)


def repair_item_services(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Next state of items with unknown service references set to NULL."""
    t = Tables(spark, folder)
    nxt = Q.null_dangling(t.booking_items, [("service_id", t.services, "service_id")])
    return publish(nxt, "items-repaired", out)


def duplicate_address_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Address ids held by more than one stored row."""
    return Q.duplicate_keys(Tables(spark, folder).addresses, ["address_id"], "row_count")


def duplicate_address_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Address rows stored more than once, with their number of copies."""
    return Q.duplicate_rows(Tables(spark, folder).addresses, "copies")


def person_address_remap(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Persons pointed from duplicate addresses to the surviving smallest id.

    Writes the next state of persons and the surviving addresses (one row
    per natural key) and returns the persons.
    """
    t = Tables(spark, folder)
    a = t.addresses
    mapping = Q.remap_map(a, ADDRESS_KEY, "address_id")
    persons = Q.remap_refs(t.persons, "address_id", mapping)
    out = out or None
    result = publish(persons, "persons-remapped", out)
    surv = Q.survivors(a.distinct(), ADDRESS_KEY, "address_id").withColumnRenamed("_survivor", "address_id")
    publish(surv.select("address_id", *ADDRESS_KEY), "addresses-surviving", None if out is None else out + "_addresses")
    return result


def address_dedup_by_street(spark: SparkSession, folder: str) -> DataFrame:
    """First address per (street, house number, postcode) by smallest id,
    then by (city, state); nothing is repointed."""
    a = Tables(spark, folder).distinct("addresses")
    return Q.first_per_key(a, ["street", "house_number", "postcode"], ["address_id", "city", "state"])


def duplicate_usernames(spark: SparkSession, folder: str) -> DataFrame:
    """Logins occurring more than once when compared without regard to case,
    accents or trailing blanks; named by their byte-wise smallest spelling."""
    s = Tables(spark, folder).staff
    g = s.groupBy(ci_key("username").alias("_k")).agg(
        F.min("username").alias("username"), F.count(F.lit(1)).alias("row_count"))
    return g.where(F.col("row_count") > 1).select("username", "row_count")


def find_unhashed(spark: SparkSession, folder: str) -> DataFrame:
    """Number of staff passwords that are NULL or shorter than a digest."""
    s = Tables(spark, folder).staff
    return s.agg(F.count_if(Q.is_unhashed(F.col("password"))).cast("bigint").alias("plaintext_passwords"))


def hashed_staff(t: Tables, now=None) -> DataFrame:
    return Q.hash_plaintext(t.staff, "password", "recorded_at", now)


def hash_plaintext(spark: SparkSession, folder: str, now=None, out: str | None = None) -> DataFrame:
    """Next state of staff with plain-text passwords replaced by their SHA-256
    digest and the row's timestamp set to ``now`` (the run time by default)."""
    return publish(hashed_staff(Tables(spark, folder), now), "staff-hashed", out)


def range_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of negative prices, negative quantities and discounts outside 0-100."""
    i = Tables(spark, folder).booking_items
    return i.agg(
        F.count_if(F.col("price") < 0).cast("bigint").alias("negative_prices"),
        F.count_if(F.col("quantity") < 0).cast("bigint").alias("negative_quantities"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 100)).cast("bigint").alias("bad_discounts"),
    )


def format_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed e-mails and postcodes with a leading zero, one row per
    distinct row and rule."""
    t = Tables(spark, folder)
    p = t.distinct("persons").where(F.col("email").isNotNull() & ~email_shape("email")).select(
        F.lit("email_format").alias("rule"), F.col("person_id").alias("record_id"), F.col("email").alias("value"))
    a = t.distinct("addresses").where(F.col("postcode").startswith("0")).select(
        F.lit("postcode_leading_zero").alias("rule"), F.col("address_id").alias("record_id"),
        F.col("postcode").alias("value"))
    return p.unionByName(a)


def row_counts(spark: SparkSession, folder: str, tables=tuple(ALL_TABLES)) -> DataFrame:
    """One (table_name, row_count) line per table, repeats counted."""
    t = Tables(spark, folder)
    parts = [t.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_profile(spark: SparkSession, folder: str, tables=tuple(ALL_TABLES)) -> DataFrame:
    """Rows, exact distinct non-NULL values of the first column, and stored bytes per table."""
    t = Tables(spark, folder)
    parts = []
    for n in tables:
        df = t.table(n)
        first = SPECS[n].columns[0] if n in SPECS else df.columns[0]
        stats = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                       F.count_distinct(first).cast("bigint").alias("distinct_keys"))
        size = F.lit(stored_bytes(spark, table_path(folder, n))).cast("bigint").alias("stored_bytes")
        parts.append(stats.select(F.lit(n).alias("table_name"), "row_count", "distinct_keys", size))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Id columns whose cardinality is estimated, per table.
ID_COLUMNS = {
    "bookings": ["booking_id", "guest_id", "country_id"],
    "booking_items": ["item_id", "booking_id", "staff_id", "service_id"],
    "booking_changes": ["booking_id", "guest_id", "country_id"],
    "guests": ["guest_id"],
    "persons": ["person_id", "address_id"],
    "addresses": ["address_id"],
    "staff_changes": ["staff_id"],
}


def key_cardinality_estimate(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per id column.

    One scan per table computes every column's sketch at once; the relative
    standard deviation ``rsd`` of 1 % keeps the error far inside 5 %.
    """
    t = Tables(spark, folder)
    parts = []
    for n, cols in ID_COLUMNS.items():
        est = t.table(n).agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in cols)
        parts.append(est.selectExpr(f"'{n}' as table_name", f"stack({len(cols)}, {stack}) as (column_name, estimate)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def guests_without_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Guests that no booking refers to (NULL references are ignored)."""
    t = Tables(spark, folder)
    ids = t.bookings.select("guest_id").where(F.col("guest_id").isNotNull()).distinct()
    return t.distinct("guests").join(ids, "guest_id", "left_anti").select("guest_id", "first_name", "last_name")


def guests_not_in_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Guests whose id is NOT IN the bookings' guest ids, null-aware.

    One NULL among the bookings' guest ids makes every comparison unknown,
    so the result is empty.  The NULL test is a one-row aggregate joined as
    a broadcast, so the anti join itself stays a partitioned join.
    """
    t = Tables(spark, folder)
    b = t.bookings.select("guest_id")
    flag = F.broadcast(b.agg(F.max(F.col("guest_id").isNull()).alias("_has_null")))
    ids = b.where(F.col("guest_id").isNotNull()).distinct()
    g = t.distinct("guests").where(F.col("guest_id").isNotNull())
    out = g.join(ids, "guest_id", "left_anti").crossJoin(flag).where(~F.coalesce(F.col("_has_null"), F.lit(False)))
    return out.select("guest_id", "first_name", "last_name")


def overlapping_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stays that begin before an earlier stay of the same guest has ended:
    double bookings of one guest.

    Stays are the distinct (booking, guest, arrival, departure) of bookings
    with a guest and both dates, departure after arrival, ordered per guest
    by arrival, booking id and departure.  A stay is reported when its
    arrival is before the latest departure among the guest's earlier stays;
    ``overlaps_until`` is that departure.  The latest earlier departure is a
    running maximum per guest over the range-sorted stays, so no pairs are
    formed and a guest with very many stays is spread over many tasks.
    """
    stays = Tables(spark, folder).bookings.select("booking_id", "guest_id", "arrival", "departure").where(
        F.col("guest_id").isNotNull() & (F.col("departure") > F.col("arrival"))).distinct()
    run = running_by_key(stays, ["guest_id"], ["arrival", "booking_id", "departure"], "departure",
                         "overlaps_until", how="max", inclusive=False)
    return run.where(F.col("arrival") < F.col("overlaps_until")).select(
        "booking_id", "guest_id", "arrival", "departure", "overlaps_until")


# Up to 2^14 distinct values are counted exactly; beyond that, estimates are off by about 0.8 %.
SKETCH_SIZE = 14


def add_key_statistics(rows: DataFrame, delivery: Column, path: str) -> None:
    """Append a theta sketch of the distinct values of each booking id column, per delivery, to the statistics at ``path``."""
    names = ID_COLUMNS["bookings"]
    sketches = rows.groupBy(delivery.alias("delivery")).agg(*(F.theta_sketch_agg(F.col(c).cast("bigint"), SKETCH_SIZE).alias(c) for c in names))
    write_table(sketches.unpivot("delivery", names, "column_name", "sketch"), path, mode="append")


def key_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct values of each column, per delivery and together with all
    earlier ones, from the stored sketches alone.  A delivery added twice counts once."""
    merged = spark.read.parquet(path).groupBy("delivery", "column_name").agg(F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch"))
    # The table has a row per delivery and column.
    upto = Window.partitionBy("column_name").orderBy(F.col("delivery") != "snapshot", "delivery").rowsBetween(Window.unboundedPreceding, 0)
    return merged.select("delivery", "column_name", F.theta_sketch_estimate("sketch").cast("double").alias("estimate"),
                         F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_SIZE).over(upto)).cast("double").alias("total_estimate"))


def key_statistics_by_delivery(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep the key statistics of bookings current: the stored table is the first
    delivery, each month of the change log a later one.  Every delivery is read once."""
    t = Tables(spark, folder)
    out = out or new_output_dir(spark, "key-statistics")
    add_key_statistics(t.bookings, F.lit("snapshot"), out)
    add_key_statistics(t.booking_changes, utc_month("changed_at"), out)
    return key_statistics(spark, out)
