"""Exact deduplication against an index of every text seen before.

The index is a minimal perfect hash over the distinct digests of the texts: it
gives each digest a slot of its own, without gaps.  Since it also gives a slot
to a digest that it was not built from, the slot holds the full digest, which is
compared byte by byte, and the row that stays.  Digests that are not in the
index are grouped among themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.listed import with_listed
from innkeep.sources.store import publish
from innkeep.sources.tables import read_table

SHARD_DIGESTS = 200_000
PART_ROWS = 1_000_000


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each digest, another one at each level."""
    mixed = words[:, level % 4] ^ (words[:, (level + 1) % 4] * np.uint64(2 * level + 0x9E3779B97F4A7C15))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def build_levels(words: np.ndarray) -> list[np.ndarray]:
    """A bit array per level.  A digest that is alone at its place there keeps it;
    the others go on to the next level."""
    levels = []
    while len(words):
        size = 2 * len(words)
        places = _places(words, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(alone)
        words = words[~alone[places]]
    return levels


def slots_of(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest: the number of kept places before its own.  -1 if no level has one."""
    slots, before = np.full(len(words), -1), 0
    for level, alone in enumerate(levels):
        rest = np.flatnonzero(slots < 0)
        places = _places(words[rest], level, len(alone))
        found = alone[places]
        ranks = np.cumsum(alone)
        slots[rest[found]] = before + ranks[places[found]] - 1
        before += int(ranks[-1])
    return slots


def _words(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def shard_index(groups: pa.Table) -> pa.Table:
    """One row with the perfect hash of a shard's digests and its slots."""
    words = _words(groups["digest"])
    levels = build_levels(words)
    order = np.argsort(slots_of(words, levels))
    keep, sizes = (groups[c].to_numpy()[order].astype("<i8") for c in ("keep_id", "group_size"))
    return pa.table({
        "shard": groups["shard"][:1], "n_rows": pa.array([int(sizes.sum())], pa.int64()),
        "bits": pa.array([[len(level) for level in levels]], pa.list_(pa.int64())),
        "levels": [np.packbits(np.concatenate(levels)).tobytes()], "digests": [words[order].tobytes()],
        "keep_ids": [keep.tobytes()], "sizes": [sizes.tobytes()]})


def look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    """The rows with keep_id and group_size of their digest, null if the index lacks it."""
    if not rows.num_rows:
        return pa.table({"id": pa.array([], pa.int64()), "digest": pa.array([], pa.binary()),
                         "keep_id": pa.array([], pa.int64()), "group_size": pa.array([], pa.int64())})
    words, known = _words(rows["digest"]), np.zeros(rows.num_rows, bool)
    keep, size = np.zeros((2, rows.num_rows), np.int64)
    for own in index.to_pylist():
        bits = np.unpackbits(np.frombuffer(own["levels"], np.uint8))[:sum(own["bits"])].astype(bool)
        slots = slots_of(words, np.split(bits, np.cumsum(own["bits"])[:-1]))
        stored = np.frombuffer(own["digests"], "<u8").reshape(-1, 4)
        known = (slots >= 0) & (stored[slots] == words).all(axis=1)
        keep, size = (np.frombuffer(own[c], "<i8")[slots] for c in ("keep_ids", "sizes"))
    return pa.table({"id": rows["id"], "digest": rows["digest"],
                     "keep_id": pa.array(keep, mask=~known), "group_size": pa.array(size, mask=~known)})


def text_digest(text: str = "text") -> Column:
    """The SHA-256 digest of a text; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256))


def digests_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The table of ids and SHA-256 digests of the texts."""
    return publish(docs.select(F.col(key).cast("long").alias("id"), text_digest(text).alias("digest")), "digests")


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))


def build_index(digests: DataFrame) -> DataFrame:
    """Write the index of the given digests: one row per shard of about 200,000 distinct ones."""
    groups = publish(_groups(digests), "digest-groups")
    shards = groups.count() // SHARD_DIGESTS + 1
    # Without any id in a group, 0 fills its slot; its rows have no id to compare with either.
    return publish(
        groups.select(F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"), "digest",
                      F.coalesce("keep_id", F.lit(0)).alias("keep_id"), "group_size")
        .groupBy("shard").applyInArrow(shard_index, "shard long, n_rows long, bits array<long>, levels binary, "
                                                    "digests binary, keep_ids binary, sizes binary")
        .withColumn("shards", F.lit(shards)), "digest-index")


def find_repeats(digests: DataFrame, index: DataFrame) -> DataFrame:
    """For each row, the id that stays of its group of equal texts, and the group's size.

    The group of a digest in the index is the one that the index was built from;
    the rows of other digests form groups among themselves, of which the largest
    id stays.  A shard that meets many rows is looked up in several parts.
    """
    shards = (index.agg(F.max("shards")).first()[0] or 1)
    parts = F.floor(F.col("n_rows") / PART_ROWS) + 1
    rows = (digests.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
            .join(F.broadcast(index.select("shard", parts.alias("parts"))), "shard", "left")
            .withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))))
            .select("shard", "part", "id", "digest"))
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    found = publish(rows.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInArrow(
        look_up, "id long, digest binary, keep_id long, group_size long"), "repeats")
    new = found.where("group_size is null").select("id", "digest")
    return found.where("group_size is not null").unionByName(new.join(_groups(new), "digest"))


def keep_chosen(docs: DataFrame, rows: DataFrame, own_id: Column, own_digest: Column) -> DataFrame:
    """The rows of ``docs`` whose id and digest are chosen, one of each.

    ``rows`` has id, digest and stays for every row of ``docs`` that isn't alone in its
    group; the other rows of ``docs`` stay.
    """
    pairs = publish(rows.groupBy("id", "digest").agg(F.max("stays").alias("stays"), F.count("*").alias("n"))
                    .where("not stays or n > 1").select(F.col("id").alias("other_id"), F.col("digest").alias("other_digest"),
                                                        "stays"), "rows-to-drop")
    # Rows that repeat a whole id and text are few as a rule: written apart, they can be broadcast.
    repeated = publish(pairs.where("stays"), "repeated-rows")
    # The caller's columns stay apart in one, whatever their names.
    every = with_listed(docs.select(F.struct("*").alias("row"), own_id.alias("own_id"), own_digest.alias("own_digest")),
                        "own_id", pairs.select("other_id"))
    # Most rows have no pair.  They stay where they are, and only the others are joined.
    marked = every.where("listed")
    same = (F.col("own_id") == F.col("other_id")) & (F.col("own_digest") == F.col("other_digest"))
    single = marked.join(pairs, same, "left_anti")
    firsts = marked.join(repeated, same, "left_semi").dropDuplicates(["own_id", "own_digest"])
    return every.where("not listed").select("row.*").unionByName(single.unionByName(firsts).select("row.*"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text: the one with the largest doc_id.

    A row without a doc_id stays only if no equal text has one.
    """
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63))
    digests = digests_of(docs.withColumn("doc_id", own_id))
    rows = find_repeats(digests, build_index(digests)).where("group_size > 1")
    return keep_chosen(docs, rows.withColumn("stays", F.col("id") == F.col("keep_id")), own_id, text_digest())


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which one of the documents with the same text stays."""
    digests = digests_of(read_table(spark, sf_dir, "documents"))
    return find_repeats(digests, build_index(digests)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
