"""Near-duplicate texts: a similarity join on word shingles.

MinHash bands find the candidates: each text has a label in each band, made of
several least hashes of its shingles, and similar texts share some labels.  A
label has as many hashes as still let the wanted share of the similar pairs meet.
Texts that meet are then compared exactly, shingle by shingle: all that are connected
by labels at once while they are few, else those of each label, so that a long
chain of texts that only meet in turn isn't compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.components import components, with_group
from innkeep.llm.exact import keep_chosen
from innkeep.llm.listed import with_listed
from innkeep.llm.repetition import in_portions
from innkeep.llm.workers import sparing
from innkeep.sources.store import publish
from innkeep.sources.tables import read_table

SHINGLE = 5
BANDS = 32
MOST_HASHES = 12
# Texts compared at once; a larger set of texts that meet is compared block by block.
BLOCK = 1000
CACHED_WORDS = 100_000
ODD = np.random.default_rng(5).integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """A 64-bit hash of each word."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode())
        return value


def shingles(texts: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts in a row, repeated ones included, and their number per text.

    A text of one to four words has a single shingle of all its words."""
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    words = [text.split() for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = np.fromiter((hashes[w] for own in words for w in own), np.uint64, int(counts.sum()))
    flat = np.concatenate([flat, np.zeros(SHINGLE - 1, np.uint64)])
    left = np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())  # words from here to the text's end
    made = np.zeros(len(left), np.uint64)
    for k in range(SHINGLE):
        made += np.where(left > k, flat[k:k + len(left)] * ODD[k], np.uint64(0))
        made ^= made >> np.uint64(29)
    first = np.arange(counts.sum()) == np.repeat(np.cumsum(counts) - counts, counts)
    numbers = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    made = made[(left >= SHINGLE) | first]
    made *= np.uint64(0xD6E8FEB86659FD93)
    return made ^ (made >> np.uint64(32)), numbers


def label_length(threshold: float, recall: float) -> int:
    """The most hashes a label may have for pairs at the threshold to meet with the wanted chance."""
    length = MOST_HASHES
    while length > 1 and 1 - (1 - threshold**length) ** BANDS < recall:
        length -= 1
    return length


def labels(made: np.ndarray, numbers: np.ndarray, length: int) -> np.ndarray:
    """For each text with shingles, its label in each band, hashed."""
    starts = (np.cumsum(numbers) - numbers)[numbers > 0]
    random = np.random.default_rng(7)
    short, found = made.astype(np.uint32), np.tile(np.arange(BANDS, dtype=np.uint64), (len(starts), 1))
    for band in range(BANDS if len(starts) else 0):
        for _ in range(length):
            mask, factor = random.integers(0, 1 << 32, 2, np.uint32)
            least = np.minimum.reduceat((short ^ mask) * (factor | np.uint32(1)), starts)
            found[:, band] = (found[:, band] ^ least) * np.uint64(0x9E3779B97F4A7C15)
            found[:, band] ^= found[:, band] >> np.uint64(31)
    return found


def label_texts(docs: DataFrame, length: int) -> DataFrame:
    """Replace each text by its labels, of which a text without a word has none."""
    @sparing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            start = 0
            for part in in_portions(batch.column(2).to_pylist(), 1_000_000):
                made, numbers = shingles(part, hashes)
                own = batch.slice(start, len(part))
                start += len(part)
                ends = pa.array(np.concatenate([[0], np.cumsum(numbers > 0) * BANDS]), pa.int32())
                found = labels(made, numbers, length).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.ListArray.from_arrays(ends, pa.array(found))],
                    names=["id", "digest", "labels"])

    return docs.mapInArrow(
        run, "id long, digest binary, labels array<long>")


def in_common(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` owners share; values are sorted, and no owner has one twice."""
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    value = np.cumsum(new) - 1
    shared = np.bincount(value)[value] > 1
    column, owner = np.unique(value[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((n, column[b - 1] - start + 1), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    return common


def links_within(texts: list[str], copies: np.ndarray, sides: np.ndarray, earlier: pa.ListArray,
                 threshold: float, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the first text that it is connected with and the number of rows similar to it.

    With sides other than 0, only pairs across them count.  Pairs that have one of their
    ``earlier`` sets in common don't count, since they are compared there."""
    made, numbers = shingles(texts, hashes)
    owner = np.repeat(np.arange(len(texts)), numbers)
    order = np.lexsort((owner, made))
    made, owner = made[order], owner[order]
    new = np.ones(len(made), bool)
    new[1:] = (made[1:] != made[:-1]) | (owner[1:] != owner[:-1])
    made, owner = made[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts)).astype(np.float32)
    common = in_common(made, owner, len(texts))
    similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(similar, False)
    if sides.any():
        similar &= sides[:, None] != sides
    if len(earlier.flatten()):
        sets, owner = earlier.flatten().to_numpy(), pc.list_parent_indices(earlier).to_numpy()
        order = np.argsort(sets)
        similar &= in_common(sets[order], owner[order], len(texts)) == 0
    roots = np.arange(len(texts))
    while True:
        least = np.minimum(roots, np.where(similar, roots, len(texts)).min(axis=1))
        if (least == roots).all():
            return roots, similar @ copies
        roots = least


def compare(rows: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts of each pair of blocks: (node, root, n_similar) per text.

    ``rows`` has task, side, earlier, node, copies and text, and holds the rows of a task together."""
    @sparing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def found(rows: pa.Table) -> pa.RecordBatch:
            nodes, first = np.unique(rows["node"].to_numpy(), return_index=True)
            rows = rows.take(first)
            roots, similar = links_within(rows["text"].to_pylist(), rows["copies"].to_numpy(),
                                          rows["side"].to_numpy(), pa.concat_arrays(rows["earlier"].chunks),
                                          threshold, hashes)
            return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[roots]), pa.array(similar)],
                                              names=["node", "root", "n_similar"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            tasks = table["task"].to_numpy()
            edges = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
            for a, b in zip(edges[:-2], edges[1:-1], strict=True):
                yield found(table.slice(a, b - a))
            rest = table.slice(edges[-2])
        if rest is not None and rest.num_rows:
            yield found(rest)

    return rows.mapInArrow(run, "node long, root long, n_similar long")


def sets_to_compare(meeting: DataFrame, met: DataFrame) -> DataFrame:
    """The sets of texts to compare, as (node, set, n, earlier) for each text of each set.

    ``meeting`` has the sets of ``n`` texts that share a label, as (node, other, set, n) with one
    ``other`` for all texts of a set; ``met`` has the component of each of these nodes.  A
    component is compared as one set if it fits in a block, or if its labels would have more
    texts sent to tasks, as with many copies of one text.  Else the texts of each label are
    a set, and ``earlier`` has the node's sets that come before this one."""
    def sent(n: str) -> Column:
        return F.col(n) * F.ceil(F.col(n) / BLOCK)

    labelled = (meeting.where("node = other").select("node", "set", "n").distinct().join(met, "node")
                .groupBy("component").agg(F.sum(sent("n")).alias("sent")))
    sizes = met.groupBy("component").agg(F.count("*").alias("n")).join(labelled, "component").select(
        F.col("component").alias("node"), F.col("component"), "n", F.col("n").alias("size"),
        (F.col("sent") < sent("n")).alias("by_label"))
    sized = with_group(met.select(F.col("component").alias("node"), F.col("node").alias("other")), sizes, met.count() or 1)
    own = (meeting.select("node", "set", "n").join(sized.where("by_label").select(F.col("other").alias("node")), "node")
           .groupBy("node").agg(F.collect_set(F.struct("set", "n")).alias("sets")))
    return (own.select("node", "sets.set", F.explode("sets").alias("one"))
            .select("node", "one.set", "one.n", F.filter("set", lambda other: other < F.col("one.set")).alias("earlier"))
            .unionByName(sized.where("not by_label").select(
                F.col("other").alias("node"), F.col("component").alias("set"), F.col("size").alias("n"),
                F.array().cast("array<long>").alias("earlier"))))


def text_digest(text: str = "text") -> Column:
    """The MD5 digest of a text; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose sets of five-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns per row with an id: the id, class_id, the smallest id among all texts
    connected by such links, and n_links, the number of other rows that are
    similar to this one.  Equal texts are always linked; others without a word never
    are.  ``recall`` is the expected share of the pairs
    at the threshold that are found; more similar ones are found more surely.
    """
    return similar_rows(docs, threshold, recall, key, text).select(F.col("id").alias(key), "class_id", "n_links")


def similar_rows(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """The result of ``near_duplicates`` with id, digest, and stays: whether a row has the
    smallest id of its class and, if several texts have that id, the chosen one of them."""
    rows = docs.select(F.col(key).cast("long").alias("id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where("id is not null")
    digest = text_digest().alias("digest")
    labelled = publish(label_texts(rows.select("id", digest, "text"), label_length(threshold, recall)), "shingle-labels")
    texts = publish(labelled.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                   F.first("labels").alias("labels"))
                    .withColumn("node", F.xxhash64("digest")), "distinct-texts")

    places = texts.select("node", F.explode("labels").alias("label"))
    # Labels of the same texts are one set.
    shared = places.groupBy("label").agg(
        F.min("node").alias("other"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("nodes")).where(
        "n > 1").select("label", "other", F.xxhash64("nodes", "n").alias("set"), "n")
    meeting = publish(places.join(shared, "label").drop("label"), "texts-that-meet")
    met = components(meeting.select("node", "other"))
    met = publish(met.unionByName(met.select(F.col("component").alias("node"), "component").distinct()), "met-texts")
    # Each block of a set of texts is compared with itself and with every other one.
    tasks = (sets_to_compare(meeting, met).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
             .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", "earlier", F.xxhash64("set", F.least("own", "with"), F.greatest("own", "with")).alias("task"),
                     F.when(F.col("own") == F.col("with"), 0).when(F.col("own") < F.col("with"), 1).otherwise(2).alias("side")))
    chosen = tasks.join(texts.select("id", "digest", "node", "copies"), "node")
    ids = publish(texts.select("id", "node").join(met, "node").select("id"), "ids-to-compare")
    found = publish(compare(
        with_listed(rows, "id", ids).where("listed").select("id", digest, "text").join(chosen, ["id", "digest"])
        .repartition("task").sortWithinPartitions("task")
        .select("task", "side", "earlier", "node", "copies", "text"), threshold), "similar-texts")

    classes = components(found.select("node", F.col("root").alias("other")))
    links = found.groupBy("node").agg(F.sum("n_similar").alias("n_similar"))
    named = texts.select("digest", "id", "node", "copies").join(classes, "node", "left").join(links, "node", "left").select(
        "digest", "id", "node", F.coalesce("component", "node").alias("component"),
        (F.coalesce("n_similar", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    least = named.groupBy("component").agg(F.min("id").alias("class_id"), F.min_by("node", "id").alias("first"))
    return (labelled.select("id", "digest").join(named.join(least, "component").drop("id"), "digest")
            .select("id", "digest", "class_id", "n_links",
                    ((F.col("id") == F.col("class_id")) & (F.col("node") == F.col("first"))).alias("stays")))


def without_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class: the one with the smallest doc_id, or any if none has one."""
    own_id = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    rows = similar_rows(docs.withColumn("doc_id", own_id), threshold)
    return keep_chosen(docs, rows, own_id, text_digest())


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of similar documents."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
