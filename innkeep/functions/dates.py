"""Date helpers for stays and reporting periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def nights(arrival="arrival", departure="departure") -> Column:
    """Calendar days from the arrival date to the departure date, times ignored.

    NULL when either side is NULL; negative when departure is earlier.
    """
    a = F.col(arrival) if isinstance(arrival, str) else arrival
    d = F.col(departure) if isinstance(departure, str) else departure
    return F.datediff(F.to_date(d), F.to_date(a)).cast("int")


def month_bounds(year: int, month: int) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open bounds [first day 00:00, first day of next month 00:00).

    A half-open range on the raw column is pushed to the Parquet scan, which
    ``year(c) = y AND month(c) = m`` is not.
    """
    start = _dt.datetime(year, month, 1)
    end = _dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def ntz(value: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def add_days(ts, days) -> Column:
    """``ts`` moved by ``days`` whole days, keeping the time of day.

    Spark's ``date_add`` returns a DATE and drops the time; adding a
    day-time interval keeps it.  On literals Catalyst folds the sum into a
    constant, so a range bound built with it still reaches the Parquet scan.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    n = days if isinstance(days, Column) else F.lit(days)
    return t + F.make_dt_interval(days=n)


def utc_month(ts: str) -> Column:
    """The calendar month of an instant in UTC as yyyy-MM, whatever the session's time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM")


def clock_hour(ts: str) -> Column:
    """The start of the clock hour of an instant in UTC."""
    return F.timestamp_seconds(F.floor(F.unix_timestamp(F.col(ts)) / 3600) * 3600)
