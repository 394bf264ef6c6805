"""Whitening of embeddings, with exact covariances from bit planes.

Entries become whole numbers.  In each task, every bit of every dimension is
packed across the rows into 64-bit words.  The number of ones that two such bit
planes share, weighted by the values of their bits, adds up to the cross-products
of the dimensions, exactly and whatever the order of the rows.  They are centred as
whole numbers before the eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.sources.store import publish
from innkeep.sources.tables import read_table

SCALE, SHIFT = 1024, 100_000
# Larger entries can't be told from damage, and their squares would need more digits than a decimal has.
LARGEST = float(1 << 36)
ROWS = 8192


def whole_numbers(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of the column are usable, and these as rows of floor(1024 c) + 100000."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    usable = (np.abs(values) < LARGEST).all(axis=1)  # not true of nan, which also stands for null
    return usable, np.floor(values[usable] * SCALE).astype(np.int64) + SHIFT


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The planes with any bit set, packed along the rows, with the column and the bit of each."""
    columns = np.zeros((values.shape[1], -(-len(values) // 64) * 64), np.int64)
    columns[:, :len(values)] = values.T
    planes, owners, bits = [], [], []
    for bit in range(int(values.max(initial=0)).bit_length()):
        packed = np.packbits((columns >> bit & 1).astype(np.uint8), axis=1).view(np.uint64)
        used = np.flatnonzero(packed.any(axis=1))
        planes.append(packed[used])
        owners.append(used)
        bits.append(np.full(len(used), bit))
    if not planes:
        return np.zeros((0, 0), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(planes), np.concatenate(owners), np.concatenate(bits)


def cross_products(values: np.ndarray) -> np.ndarray:
    """The sum of x y over the rows for each pair of columns of numbers from 0 on."""
    planes, owners, bits = bit_planes(values)
    # Sums that could leave 64 bits are taken as Python's unbounded integers.
    wide = 2 * int(bits.max(initial=0)) + 2 + len(values).bit_length() > 62
    kind = object if wide else np.int64
    weights = np.array([1 << int(b) for b in bits], kind)
    total, alone = np.zeros((values.shape[1], values.shape[1]), kind), np.zeros(values.shape[1], kind)
    for i in range(len(planes)):
        shared = np.bitwise_count(planes[i] & planes[i:]).sum(axis=1, dtype=np.int64).astype(kind)
        products = shared * weights[i:] * weights[i]
        alone[owners[i]] += products[0]
        np.add.at(total[owners[i]], owners[i + 1:], products[1:])
    return total + total.T + np.diag(alone)


def vector_width(rows: DataFrame, vector: str) -> int:
    """The length that most vectors have, the larger one in a tie; 0 without any vector."""
    sizes = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("size")).count()
    return sizes.agg(F.max_by("size", F.struct("count", "size"))).first()[0] or 0


def moments(rows: DataFrame, vector: str, width: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The number of usable vectors, the least entry of each dimension, and the sums and
    cross-products of the entries above these, as unbounded integers.

    Each task sends the products of all pairs of dimensions, however many rows it has.
    """
    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.full(width, np.iinfo(np.int64).max)
        for batch in batches:
            found = np.minimum(found, whole_numbers(batch.column(0), width)[1].min(axis=0, initial=found.max()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(found)], names=["place", "least"])

    vectors = rows.select(vector)
    lows = vectors.mapInArrow(least, "place long, least long").groupBy("place").agg(F.min("least")).collect()
    low = np.zeros(width, np.int64)
    for place, value in lows:
        low[place] = value

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            values = whole_numbers(batch.column(0), width)[1] - low
            for start in range(0, len(values), ROWS):
                part = values[start:start + ROWS]
                # A column of ones makes sums and the number of rows out of products.
                total += cross_products(np.column_stack([part, np.ones(len(part), np.int64)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array([int(x) for x in total.ravel()], pa.decimal128(38, 0))],
            names=["place", "product"])

    sums = vectors.mapInArrow(multiply, "place long, product decimal(38,0)").groupBy("place").agg(
        F.sum("product")).collect()
    total = np.zeros((width + 1) ** 2, object)
    for place, value in sums:
        total[place] = int(value or 0)
    total = total.reshape(width + 1, width + 1)
    return total[-1, -1], low, total[-1, :-1], total[:-1, :-1]


def principal_axes(n: int, sums: np.ndarray, products: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` axes with any variance: columns that whiten centred rows, and each one's share of the variance."""
    covariance = np.array((n * products - np.outer(sums, sums)) / (n * n), np.float64)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:most]
    order = order[values[order] > len(values) * np.finfo(float).eps * max(values.max(initial=0), 0)]
    return axes[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance)


def whiten(rows: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project vectors on their principal components, scaled to unit variance.

    Returns per usable row: the key, ``n`` (the number of usable rows), ``deviation``
    (the exact sum of (n x - S)^2 over the dimensions, S being their sums), ``whitened``
    and ``explained``, with an entry for each of the first ``components`` that has
    any variance, and ``identity_error``, how far the covariance of all whitened rows is
    from the identity.  Null vectors and those with an entry that is null, not finite or
    at least 2^36 in size are left out, as are vectors of another length than most.
    Null and repeated keys keep their rows; other columns are ignored.
    """
    vectors = rows.select(F.col(key).alias(key), F.col(vector).alias("vector"))
    width = vector_width(vectors, "vector")
    # Without any vector of a length the table is empty, and so is the result.
    vectors = vectors.where((F.size("vector") == width) & F.lit(width > 0))
    n, low, sums, products = moments(vectors, "vector", width) if width else (0, *np.zeros((2, 0), int), np.zeros((0, 0), int))
    axes, explained = principal_axes(n, sums, products, components) if n else (np.zeros((width, 0)), np.zeros(0))
    mean = np.array([s / n for s in sums]) if n else np.zeros(width)
    square = int((sums * sums).sum()) if width else 0

    def times(values: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Exact sums of products along the rows, in 64 bits where these are enough."""
        fits = int(values.max(initial=0)) * int(others.max(initial=0)) * width < 1 << 62
        kind = np.int64 if fits else object
        return (values.astype(kind) * others.astype(kind)).sum(axis=1).astype(object)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, values = whole_numbers(batch.column(1), width)
            values = values - low
            deviations = n * n * times(values, values) - 2 * n * times(values, sums) + square
            white = (values - mean) @ axes
            ends = np.arange(len(white) + 1, dtype=np.int32) * axes.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(usable)), pa.array([int(x) for x in deviations], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                names=[key, "deviation", "whitened"])

    kind = vectors.schema[0].dataType.simpleString()
    projected = publish(vectors.mapInArrow(project, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>"),
                        "whitened")
    pairs = [(i, j) for i in range(axes.shape[1]) for j in range(i + 1)]
    entry = lambda i: F.element_at("whitened", i + 1)
    found = projected.agg(F.count("*"), *(F.avg(entry(i) * entry(j)) for i, j in pairs)).first()[1:] if n else []
    error = max((abs(value - (i == j)) for (i, j), value in zip(pairs, found, strict=True)), default=0.0)
    return projected.select(
        key, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained.tolist())).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, a row each.

    A deviation that a long can't hold is null here; ``whiten`` has it in full.
    """
    rows = whiten(read_table(spark, sf_dir, "embeddings"))
    return rows.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "explained", "identity_error",
                       F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.element_at("explained", F.col("place") + 1).alias("explained"), "identity_error")
