"""The hostel booking schema as declared table specs, and a lazy loader.

A ``TableSpec`` holds what the database would enforce on write: column
types, primary key, foreign keys with their delete actions, length rules,
required columns and defaults.  Parquet enforces none of it, so the
constraint jobs in ``innkeep.operators.constraints`` check these specs
after loading.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str = "restrict"  # restrict | cascade | set_null
    on_update: str = "cascade"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    max_length: dict = field(default_factory=dict)
    required: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, B, S = T.LongType(), T.IntegerType(), T.ByteType(), T.StringType()
NTZ, TS, D = T.TimestampNTZType(), T.TimestampType(), T.DateType()
PRICE, DISCOUNT = T.DecimalType(10, 2), T.DecimalType(5, 2)

COUNTRIES = TableSpec("countries", _s(("country_id", I), ("country", S)), ("country_id",),
                      required=("country",))
SERVICES = TableSpec("services", _s(("service_id", I), ("description", S)), ("service_id",),
                     max_length={"description": 70})
STAFF = TableSpec(
    "staff",
    _s(("staff_id", I), ("username", S), ("password", S), ("first_name", S), ("last_name", S),
       ("user_group", B), ("recorded_at", TS), ("deactivated", D), ("active", B)),
    ("staff_id",),
    max_length={"username": 20, "first_name": 20},
    required=("username", "recorded_at"),
    defaults={"username": "", "user_group": 1, "deactivated": _dt.date(1000, 1, 1), "active": 1},
)
GUESTS = TableSpec(
    "guests",
    _s(("guest_id", L), ("title", S), ("first_name", S), ("last_name", S), ("street", S),
       ("postcode", S), ("city", S), ("salutation", S), ("phone", S), ("recorded_at", NTZ),
       ("language", S)),
    ("guest_id",),
)
BOOKINGS = TableSpec(
    "bookings",
    _s(("booking_id", L), ("guest_id", L), ("arrival", NTZ), ("departure", NTZ), ("country_id", I)),
    ("booking_id",),
    foreign_keys=(
        ForeignKey("guest_id", "guests", "guest_id", on_delete="set_null"),
        ForeignKey("country_id", "countries", "country_id", on_delete="set_null"),
    ),
)
BOOKING_ITEMS = TableSpec(
    "booking_items",
    _s(("item_id", L), ("booking_id", L), ("account", I), ("quantity", I), ("price", PRICE),
       ("discount", DISCOUNT), ("staff_id", I), ("recorded_at", NTZ), ("service_text", S),
       ("service_id", I)),
    ("item_id",),
    foreign_keys=(
        ForeignKey("booking_id", "bookings", "booking_id", on_delete="cascade"),
        ForeignKey("service_id", "services", "service_id", on_delete="set_null"),
        ForeignKey("staff_id", "staff", "staff_id", on_delete="restrict"),
    ),
    required=("account", "quantity", "price", "discount", "staff_id", "recorded_at", "service_text"),
    defaults={"account": 0, "quantity": 0, "price": 0, "discount": 0, "staff_id": 0,
              "recorded_at": _dt.datetime(2000, 1, 1)},
)
BOOKING_CHANGES = TableSpec(
    "booking_changes",
    _s(("change_seq", L), ("booking_id", L), ("op", S), ("guest_id", L), ("arrival", NTZ),
       ("departure", NTZ), ("country_id", I), ("changed_at", TS)),
    ("change_seq",),
)
STAFF_CHANGES = TableSpec(
    "staff_changes",
    _s(("change_seq", L), ("staff_id", I), ("username", S), ("password", S), ("active", B),
       ("changed_at", TS)),
    ("change_seq",),
)
ADDRESSES = TableSpec(
    "addresses",
    _s(("address_id", L), ("street", S), ("house_number", S), ("postcode", S), ("city", S),
       ("state", S)),
    ("address_id",),
    max_length={"house_number": 10, "postcode": 10, "state": 10},
    required=("postcode",),
)
PERSONS = TableSpec(
    "persons",
    _s(("person_id", L), ("first_name", S), ("last_name", S), ("email", S), ("address_id", L)),
    ("person_id",),
    foreign_keys=(ForeignKey("address_id", "addresses", "address_id"),),
    required=("email",),
)
IMPORT_LINES = TableSpec(
    "import_lines", _s(("file_name", S), ("line_no", L), ("line", S)), ("file_name", "line_no"))
ACCESS_REQUESTS = TableSpec(
    "access_requests",
    _s(("request_id", L), ("account_name", S), ("client_host", S), ("action", S), ("db_name", S),
       ("object_name", S), ("column_name", S), ("requested_at", TS)),
    ("request_id",),
)

SPECS = {s.name: s for s in (
    COUNTRIES, SERVICES, STAFF, GUESTS, BOOKINGS, BOOKING_ITEMS, BOOKING_CHANGES, STAFF_CHANGES,
    ADDRESSES, PERSONS, IMPORT_LINES, ACCESS_REQUESTS)}

# The six tables of the booking database proper, parents before children.
BOOKING_TABLES = ["countries", "services", "staff", "guests", "bookings", "booking_items"]

# Every stored table of the hostel data set.
ALL_TABLES = ["countries", "services", "staff", "guests", "bookings", "booking_items",
              "booking_changes", "staff_changes", "addresses", "persons", "import_lines",
              "access_requests"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``t.bookings``, ``t.distinct('bookings')``.

    Tables given by name take the place of the stored ones, so that a job can run
    on what another one has computed."""

    def __init__(self, spark: SparkSession, folder: str, **given: DataFrame):
        self.spark = spark
        self.folder = folder
        self._given = given

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self._given[name] if name in self._given else read_table(self.spark, self.folder, name)

    def distinct(self, name: str) -> DataFrame:
        """The table reduced to its distinct rows (identical repeats count once).

        The rows are dealt to tasks first.  Most are distinct already, so that looking for repeats
        in each file part before would hold all its rows in memory and drop hardly any."""
        rows = self.table(name)
        return rows.repartition(*rows.columns).distinct()
