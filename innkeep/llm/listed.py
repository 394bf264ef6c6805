"""Tell rows that a join can't match from the others, so that it needn't shuffle them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's bitmaps have 4 KB each.
BITMAP_BITS = 32768
BITS_PER_ID = 16
MOST_BITMAPS = 4096


def with_listed(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows with ``listed``, which is false only if their key isn't in ``ids``.

    ``ids`` has one column of the key's type and is read twice.  Each id sets one bit, and a
    row is listed if its own bit is set: few others are, unless there are so many ids
    that the bits have to be shared by more of them."""
    bitmaps = min(ids.count() * BITS_PER_ID // BITMAP_BITS + 1, MOST_BITMAPS)

    def place(of: Column) -> tuple[Column, Column]:
        number = F.pmod(F.xxhash64(of), F.lit(bitmaps * BITMAP_BITS))
        return F.floor(number / BITMAP_BITS), number % BITMAP_BITS

    bitmap, bit = place(F.col(ids.columns[0]))
    bits = ids.select(bitmap.alias("bitmap"), bit.alias("bit")).groupBy("bitmap").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    bitmap, bit = place(F.col(key))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bitmap", bitmap).join(F.broadcast(bits), "bitmap", "left")
            .withColumn("listed", F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False)))
            .drop("bitmap", "bits"))
