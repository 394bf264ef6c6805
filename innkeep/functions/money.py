"""Exact decimal money arithmetic.

The net amount of a booking item is ``quantity * price * (100 - discount) / 100``
where the discount is a percentage.  To keep every intermediate exact, the
per-item value is carried as ``quantity * price * (100 - discount)`` (the net
times 100, a DECIMAL with scale 4) and divided by 100 only when a sum is
rounded.  Rounding is half-up to two places, Spark's ``round`` on decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def net_x100(quantity="quantity", price="price", discount="discount") -> Column:
    """Net amount of one item times 100, exact (DECIMAL scale 4)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    d = F.col(discount) if isinstance(discount, str) else discount
    return q.cast("decimal(10,0)") * p.cast("decimal(10,2)") * (F.lit(100).cast("decimal(3,0)") - d.cast("decimal(5,2)"))


def round_money(x100: Column, scale: int = 2) -> Column:
    """Turn a (summed) net-times-100 value into money, rounded half-up once."""
    return F.round(x100 * F.lit(0.01).cast("decimal(2,2)"), scale)


def money(x100: Column) -> Column:
    """``round_money`` cast to the report type DECIMAL(20,2)."""
    return round_money(x100).cast(MONEY)
