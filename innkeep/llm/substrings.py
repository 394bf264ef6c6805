"""Removing long strings that occur more than once in a corpus.

The strings at all places of all texts are compared as a suffix array by
difference cover would compare them, up to a fixed length.  Any two places have a
place of the cover at the same distance ahead.  So first only the strings at the
cover's places are named, from the names of their halves, and sorted; strings
with a name of their own are discarded.  The remaining places are those with a
shared name close ahead.  They are named in full, merged and sorted, and
neighbours with equal names are repeats.

Texts are held in batches, spread over a bucketed table, so each step reads them
in place and only names are shuffled.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.session import new_output_dir
from innkeep.sources.store import publish
from innkeep.sources.tables import read_table

LENGTH = 400
# Steps between the places of a difference cover of 16 places in every 181.
COVER = np.cumsum([0, 1, 1, 3, 5, 5, 11, 11, 11, 11, 11, 6, 6, 6, 1, 1])
PERIOD = 181
SHORT = LENGTH - PERIOD + 1
BATCH_BYTES = 1_000_000
BUCKET_BYTES = 64_000_000
RANGE_BYTES = 32_000_000
REPEATED, FIRST = 1, 2


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of strings from the names of their two, perhaps overlapping, parts."""
    names = left * np.uint64(0x9E3779B97F4A7C15)
    names ^= names >> np.uint64(31)
    names += right
    names *= np.uint64(0xD6E8FEB86659FD93)
    names ^= names >> np.uint64(32)
    return names


def prefix_names(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each of the ascending sizes, names of the strings of so many bytes at each place where they fit."""
    names, width, made = data.astype(np.uint64) + np.uint64(1), 1, []
    for size in sizes:
        while 2 * width <= size:
            names, width = _join(names[:-width], names[width:]), 2 * width
        made.append(_join(names[:width - size], names[size - width:]))
    return made


class Batch:
    """Texts as bytes, and what the steps so far have found out about them."""

    def __init__(self, texts: list[bytes], answers: list[np.ndarray]):
        self.texts = texts
        sizes = np.array([len(t) for t in texts], np.int64)
        whole = np.array([int.from_bytes(hashlib.sha1(t).digest()[:8]) for t in texts], np.uint64)
        self.open_names = whole
        if not answers:
            return
        found = self._answered(answers[0])
        self.copied = ((found & REPEATED) > 0) & (sizes >= LENGTH)
        self.compared = np.flatnonzero((sizes >= LENGTH) & (~self.copied | ((found & FIRST) > 0)))
        sizes = sizes[self.compared]
        self.ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(texts[i] for i in self.compared), np.uint8)
        self.repeated = np.zeros(len(data), bool)
        self.open_names = np.zeros(0, np.uint64)
        if not len(data):
            return
        left = np.repeat(self.ends, sizes) - np.arange(len(data))
        short, *full = prefix_names(data, (SHORT, LENGTH) if len(answers) > 1 else (SHORT,))
        sampled = np.zeros(len(data) + PERIOD, bool)
        sampled[(np.arange(0, len(data), PERIOD)[:, None] + COVER).ravel()] = True
        sampled = np.flatnonzero(sampled[:len(short)] & (left[:len(short)] >= SHORT))
        self.open_names = short[sampled]
        if len(answers) == 1:
            return
        full = full[0]
        ahead = np.zeros(len(data) + PERIOD + 1, np.int64)
        ahead[sampled[(self._answered(answers[1]) & REPEATED) > 0] + 1] = 1
        ahead = np.cumsum(ahead)
        near = ahead[PERIOD:PERIOD + len(full)] > ahead[:len(full)]
        starts = np.flatnonzero(near & (left[:len(full)] >= LENGTH))
        self.open_names = full[starts]
        if len(answers) == 2:
            return
        starts = starts[(self._answered(answers[2]) & REPEATED) > 0]
        change = np.zeros(len(data) + 1, np.int64)
        change[starts] += 1
        change[starts + LENGTH] -= 1
        self.repeated = np.cumsum(change)[:-1] > 0

    def questions(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct open names in order, with the last bit telling whether one occurs
        twice here, and the place of each open name among them."""
        names, places, counts = np.unique(self.open_names | np.uint64(1), return_inverse=True, return_counts=True)
        return names - (counts == 1).astype(np.uint64), places

    def _answered(self, answer: np.ndarray) -> np.ndarray:
        return answer[self.questions()[1]]

    def results(self) -> tuple[list[list[dict]], list[bytes]]:
        """The removed spans of each text and the bytes that stay."""
        spans, kept = [[] for _ in self.texts], [*self.texts]
        for i, end in zip(self.compared, self.ends, strict=True):
            own = np.concatenate([[False], self.repeated[end - len(self.texts[i]):end], [False]])
            edges = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2).tolist()
            if edges:
                spans[i] = [{"start": a, "end": b} for a, b in edges]
                stays = zip([0, *(b for _, b in edges)], [*(a for a, _ in edges), len(self.texts[i])], strict=True)
                kept[i] = b"".join(self.texts[i][a:b] for a, b in stays)
        for i in np.flatnonzero(self.copied):
            spans[i], kept[i] = [{"start": 0, "end": len(self.texts[i])}], b""
        return spans, kept


def batch_texts(docs: DataFrame, total: int) -> DataFrame:
    """Hold ids and texts in a bucketed table with a row per batch of about a megabyte.

    A bucket is read by one task, so ``total``, the bytes of all texts, decides how many there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, number = [], [], 0, TaskContext.get().partitionId() << 32

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([size], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int64())), pa.array([b"".join(texts)])],
                names=["batch", "size", "ids", "sizes", "data"])

        for batch in batches:
            for key, text in zip(*batch.columns, strict=True):
                ids.append(key.as_py())
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield made()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield made()

    spark, name = docs.sparkSession, f"text_batches_{uuid.uuid4().hex}"
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_BYTES)
    (docs.mapInArrow(run, "batch long, size long, ids array<long>, sizes array<long>, data binary")
     .write.option("parquet.enable.dictionary", "false").bucketBy(buckets, "batch")
     .option("path", new_output_dir(spark, "text-batches")).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay; only the catalog forgets them
    return table


def each_batch(function: Callable[[int, list, Batch], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(rows.num_rows):
                number, ids, sizes, data, *answers = (column[i].as_py() for column in rows.columns)
                ends = np.cumsum(sizes).tolist()
                texts = [data[end - size:end] for end, size in zip(ends, sizes, strict=True)]
                answers = [np.frombuffer(b"".join(x["flags"] for x in a or []), np.uint8) for a in answers]
                yield function(number, ids, Batch(texts, answers))
    return run


def compare_names(rows: pa.Table) -> pa.Table:
    """Sort the names of one range and tell each batch which of its own are repeated."""
    parts = [np.frombuffer(x, "<u8") for x in rows["names"].to_pylist()]
    names = np.concatenate(parts)
    order = np.argsort(names | np.uint64(1), kind="stable")
    names = names[order]
    equal = (names[1:] | np.uint64(1)) == (names[:-1] | np.uint64(1))
    flags = (names & np.uint64(1)).astype(np.uint8) * REPEATED
    flags[1:] |= equal * np.uint8(REPEATED)
    flags[:-1] |= equal * np.uint8(REPEATED)
    flags |= np.concatenate([[True], ~equal]) * np.uint8(FIRST)
    answers = np.empty_like(flags)
    answers[order] = flags
    ends = np.cumsum([len(p) for p in parts])
    return pa.table({"batch": rows["batch"], "range": rows["range"],
                     "flags": [answers[e - len(p):e].tobytes() for e, p in zip(ends, parts, strict=True)]})


def ask(texts: DataFrame, bits: int, step: int) -> DataFrame:
    """Compare the open names of all batches; returns a row of answers per batch."""
    def run(number: int, ids: list, batch: Batch) -> pa.RecordBatch:
        names = batch.questions()[0]
        ranges = (names >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(ranges, prepend=-1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(starts), number)), pa.array(ranges[starts]),
             pa.array([part.tobytes() for part in np.split(names, starts[1:])] if len(starts) else [], pa.binary())],
            names=["batch", "range", "names"])

    asked = texts.drop("size").mapInArrow(each_batch(run), "batch long, range long, names binary")
    answers = asked.groupBy("range").applyInArrow(compare_names, "batch long, range long, flags binary")
    return publish(answers.groupBy("batch").agg(F.array_sort(F.collect_list(F.struct("range", "flags"))).alias(f"step{step}")),
                   "answers")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of 400 bytes that also starts elsewhere.

    Returns per row: the key (long), n_bytes, spans (start and end of each removed
    run, in bytes) and kept, the remaining bytes.  A null text counts as empty;
    strings never reach over the end of a text.  Of repeated strings no copy stays.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    texts = batch_texts(rows, total)
    bits = total // RANGE_BYTES
    for step in range(3):
        answers = ask(texts, bits.bit_length(), step)
        texts = texts.join(answers.hint("shuffle_hash"), "batch", "left")

    def run(number: int, ids: list, batch: Batch) -> pa.RecordBatch:
        spans, kept = batch.results()
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(t) for t in batch.texts], pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            names=[key, "n_bytes", "spans", "kept"])

    return texts.drop("size").mapInArrow(
        each_batch(run), f"`{key}` long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the strings that it shares or repeats."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
