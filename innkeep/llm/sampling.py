"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(key: str = "doc_id") -> Column:
    """Whether a row belongs to the third that models never learn from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def place_in_order(key: str, seed: int) -> Column:
    """A number from 0 to 1 hashed from the key."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / F.lit(float(1 << 53))


def sample_per_label(rows: DataFrame, label: str, key: str, size: int, seed: int = 0) -> DataFrame:
    """About ``size`` rows of each label, or all if it has fewer, chosen by a hash of the key.

    Only the number of rows per label is collected, so there must be few labels.
    Rows without a label are left out.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    chosen = F.lit(False)
    for name, count in counts:
        chosen |= (F.col(label) == F.lit(name)) & (place_in_order(key, seed) < F.lit(size / count))
    return rows.where(chosen)
