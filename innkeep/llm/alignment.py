"""Aligning the tokens of two tokenizers, and counting which ids go together.

Tokens of both are placed in the text's bytes.  Where a token of each ends at the
same byte, the text is cut, so that each group between two cuts is spelt by whole
tokens of both.

A range of bytes gives a fragment: an open prefix, closed groups and an open
suffix.  Fragments that follow each other are composed by joining the suffix of
one with the prefix of the next.  How they are bracketed makes no difference, so words
are aligned once and composed to texts, and the ranges of a very long text are
aligned in different tasks and composed in a tree.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from innkeep.llm.bpe import byte_letters
from innkeep.llm.repetition import in_portions
from innkeep.sources.store import publish
from innkeep.sources.tables import read_table

# Neither tokenizer joins what stands on both sides of a single blank.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
BLANK_AFTER = regex.compile(rb"(?<=[!-~]) (?=[!-~])")
BLANK_BEFORE = regex.compile(rb"(?r)(?<=[!-~]) (?=[!-~])")
CACHED_WORDS = 200_000
# Characters of the texts whose pairs of ids are counted together before they are shuffled.
PORTION = 2_000_000
# Portions that are read from their table at once.
ROW_GROUP = 8
# Bytes of a range of a long text.
RANGE = 1 << 19
FRAGMENTS = 16
ID = np.dtype("<u4")


class Fragment(NamedTuple):
    """Ids of both tokenizers, and how many of each lie in each part between cuts.

    The first part is the open prefix and the last one the open suffix; without a
    cut, the only part is both."""

    first: np.ndarray
    second: np.ndarray
    sizes: np.ndarray


def compose(fragments: list[Fragment]) -> Fragment:
    """The fragment of all ranges together, in their order."""
    lengths = np.array([len(f.sizes) for f in fragments])
    starts = np.ones(lengths.sum(), bool)
    starts[np.cumsum(lengths)[:-1]] = False  # a prefix goes on with the suffix before it
    return Fragment(np.concatenate([f.first for f in fragments]), np.concatenate([f.second for f in fragments]),
                    np.add.reduceat(np.concatenate([f.sizes for f in fragments]), np.flatnonzero(starts)))


class TokenPair:
    """Two tokenizers that see a text after a blank: a byte-level one that is given
    the blank, and one with word pieces that adds it."""

    def __init__(self, first: str, second: str):
        self.coder = Tokenizer.from_file(first)
        self.coder.no_truncation()
        self.coder.no_padding()
        self.coder.encode_special_tokens = True
        byte_of = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        with open(first, encoding="utf-8") as f:
            added = {t["content"] for t in json.load(f).get("added_tokens", [])}
        names = {i: token.encode() if token in added else b"".join(map(byte_of.__getitem__, token))
                 for token, i in self.coder.get_vocab().items()}
        self.pieces = SentencePieceProcessor(model_file=second)
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{second} has pieces that join words")
        self.spelt = [[names.get(i, b"") for i in range(max(names) + 1)],
                      [bytes([int(p[3:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]]
        self.widths = [np.array([*map(len, own)]) for own in self.spelt]
        self.words: dict[str, tuple[bytes, bytes, bytes] | None] = {}

    def tokens(self, text: str) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """The ids of both tokenizers and the bytes where they end in the text, which starts
        with a blank; nothing if they don't spell the text."""
        data, found = text.encode(), []
        ids = self.coder.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.pieces.encode(text[1:])
        for own, spelt, widths in zip(ids, self.spelt, self.widths, strict=True):
            if b"".join(map(spelt.__getitem__, own)) != data:
                return None
            own = np.array(own, ID)
            found.append((own, np.cumsum(widths[own])))
        return found

    def fragment(self, text: str, start: int, end: int) -> Fragment | None:
        """The fragment of the tokens that end after byte ``start`` and up to byte ``end``."""
        if not (found := self.tokens(text)):
            return None
        inside = [(ids[a:b], ends[a:b]) for ids, ends in found for a, b in [np.searchsorted(ends, [start, end], "right")]]
        cuts = np.intersect1d(inside[0][1], inside[1][1], assume_unique=True)
        places = [np.concatenate([[0], np.searchsorted(ends, cuts, "right"), [len(ends)]]) for _, ends in inside]
        return Fragment(inside[0][0], inside[1][0], np.diff(places).T.astype(ID))

    def learn(self, words: list[str]) -> None:
        """Align new words, all as one text if they can stand next to each other."""
        found = self.fragment(text := " " + " ".join(words), 0, len(text) * 4)
        if not found and len(words) > 1:
            middle = len(words) // 2
            self.learn(words[:middle])
            self.learn(words[middle:])
        elif not found:
            self.words[words[0]] = None
        else:
            counts = np.cumsum(found.sizes, axis=0)
            ends = np.cumsum([len(word.encode()) + 1 for word in words])
            spelt = np.cumsum(self.widths[0][found.first])
            firsts = np.searchsorted(spelt, ends) + 1
            groups = np.searchsorted(counts[:, 0], firsts) + 1
            seconds = counts[groups - 1, 1]
            data, edges = [x.tobytes() for x in found], [4 * firsts, 4 * seconds, 8 * groups]
            parts = [map(d.__getitem__, map(slice, [0, *e[:-1].tolist()], e.tolist())) for d, e in zip(data, edges, strict=True)]
            self.words.update(zip(words, zip(*parts, strict=True), strict=True))

    def align(self, texts: list[str]) -> list[tuple[bytes, bytes, bytes] | None]:
        """For each text, its ids by both tokenizers and the sizes of its groups, as
        bytes; nothing if it is empty or they don't spell it."""
        parted = [BETWEEN_WORDS.split(text) for text in texts]
        needed = set().union(*parted)
        if len(self.words) > CACHED_WORDS:
            self.words = {word: self.words[word] for word in needed if word in self.words}
        new = needed.difference(self.words)
        # Only at an edge of a text can a word be empty or have blanks around it.
        outer = {word for words in parted for word in (words[0], words[-1]) if word in new and (not word or word != word.strip())}
        inner = [*new.difference(outer)]
        for start in range(0, len(inner), 10_000):
            self.learn(inner[start:start + 10_000])
        for word in outer:
            self.learn([word])
        found, unspelt = [], {word for word in needed if self.words[word] is None}
        for text, words in zip(texts, parted, strict=True):
            own = map(self.words.__getitem__, words)
            found.append(tuple(map(b"".join, zip(*own, strict=True))) if text and unspelt.isdisjoint(words) else None)
        return found


@functools.lru_cache(maxsize=1)
def load_pair(first: str, second: str) -> TokenPair:
    return TokenPair(first, second)


@functools.cache
def decimals(digits: int) -> np.ndarray:
    """All numbers of so many digits at most, as right-aligned characters and a blank."""
    return np.array([f"{i:>{digits}} " for i in range(10 ** digits)], f"S{digits + 1}").view(np.uint8).reshape(-1, digits + 1)


def spell_groups(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``groups`` has their number per text."""
    before = np.cumsum(sizes, axis=0)
    ids, marks = np.zeros((2, len(first) + len(second)), np.int64)
    ids[np.arange(len(first)) + np.repeat(before[:, 1] - sizes[:, 1], sizes[:, 0])] = first
    ids[np.arange(len(second)) + np.repeat(before[:, 0], sizes[:, 1])] = second
    marks[:] = ord(",")
    ends = before.sum(axis=1)
    marks[ends - sizes[:, 1] - 1] = ord("|")
    marks[ends - 1] = ord(";")
    letters = decimals(len(str(ids.max(initial=0))))[ids]
    letters[:, -1] = marks
    used = letters != ord(" ")
    data, places = letters[used].tobytes(), np.concatenate([[0], np.cumsum(used.sum(axis=1))])
    edges = places[np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(groups)])]].tolist()
    return [data[a:max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:], strict=True)]


DOCUMENT = pa.struct([("key", pa.int64()), ("n_first", pa.int64()), ("n_second", pa.int64()), ("n_groups", pa.int64()),
                      ("n_links", pa.int64()), ("groups", pa.string()), ("n_pairs", pa.int64())])
SUMMARY = pa.schema([("portion", pa.int64()), ("documents", pa.list_(DOCUMENT)), ("pairs", pa.list_(pa.int64())),
                     ("holders", pa.list_(pa.int64())), ("places", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
SUMMARY_TYPE = ("portion long, documents array<struct<key: long, n_first: long, n_second: long, n_groups: long, n_links: long, "
                "groups: string, n_pairs: long>>, pairs array<long>, holders array<long>, places array<int>, times array<int>")


def summarise(keys: list[int], aligned: list[tuple[bytes, bytes, bytes] | None], digests: bool) -> pa.RecordBatch:
    """One row for a portion of texts: figures per text, the distinct pairs of linked ids with the
    number of texts that hold each, and for each text the places of its pairs and how often it has them."""
    first, second, sizes = ([np.frombuffer(x[i] if x else b"", ID) for x in aligned] for i in range(3))
    counts = np.array([[len(a), len(b), len(s) // 2] for a, b, s in zip(first, second, sizes, strict=True)], np.int64).reshape(-1, 3)
    first, second, sizes = (np.concatenate([np.zeros(0, ID), *x]).astype(np.int64) for x in (first, second, sizes))
    sizes = sizes.reshape(-1, 2)
    spelt = [x.decode() for x in spell_groups(first, second, sizes, counts[:, 2])]
    if digests:
        spelt = [x and hashlib.sha256(x.encode()).hexdigest() for x in spelt]

    links = sizes.prod(axis=1)
    starts = np.cumsum(sizes, axis=0) - sizes
    inner = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
    per = np.repeat(sizes[:, 1], links)
    pairs = (first[np.repeat(starts[:, 0], links) + inner // per] << 32) | second[np.repeat(starts[:, 1], links) + inner % per]
    owners = np.repeat(np.repeat(np.arange(len(keys)), counts[:, 2]), links)
    pairs, places = np.unique(pairs, return_inverse=True)
    held, times = np.unique(owners * max(len(pairs), 1) + places, return_counts=True)
    owners_held, places = np.divmod(held, max(len(pairs), 1))
    documents = [dict(zip(DOCUMENT.names, row, strict=True)) for row in zip(
        keys, *counts.T.tolist(), np.bincount(owners, minlength=len(keys)).tolist(), spelt,
        np.bincount(owners_held, minlength=len(keys)).tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array([uuid.uuid4().int >> 65]), pa.array([documents], SUMMARY.field("documents").type),
         *(pa.array([x], pa.list_(kind)) for x, kind in (
             (pairs, pa.int64()), (np.bincount(places, minlength=len(pairs)), pa.int64()),
             (places, pa.int32()), (times, pa.int32())))], schema=SUMMARY)


def byte_ranges(data: bytes, size: int) -> Iterator[tuple[bytes, int, int]]:
    """Ranges of about ``size`` bytes, each with the whole words around it and its start and end in these.

    Where no blank is near, a range goes on."""
    edges = [(0, 0, 0)]
    for place in range(size, len(data) - size // 2, size):
        before = BLANK_BEFORE.search(data, place - size // 2, place)
        after = BLANK_AFTER.search(data, place, place + size // 2)
        if before and after:
            edges.append((before.start(), place, after.start()))
    edges.append((len(data), len(data), len(data)))
    for (low, start, _), (_, end, high) in zip(edges[:-1], edges[1:], strict=True):
        yield data[low:high], start - low, end - low


def align_long_texts(rows: DataFrame, first: str, second: str, size: int) -> DataFrame:
    """Align each text by ranges of bytes in different tasks: (key, first, second, sizes), null if the tokenizers don't spell it."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                name = uuid.uuid4().hex
                for number, (data, start, end) in enumerate(byte_ranges(b" " + text.encode(), size)):
                    yield pa.RecordBatch.from_pydict({"row": [name], "key": pa.array([key], pa.int64()), "number": [number],
                                                      "data": [data], "start": [start], "end": [end]})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(first, second)
        for batch in batches:
            for i in range(batch.num_rows):
                row, key, number, data, start, end = (column.slice(i, 1) for column in batch.columns)
                found = pair.fragment(data[0].as_py().decode(), start[0].as_py(), end[0].as_py())
                yield pa.RecordBatch.from_arrays(
                    [row, key, number, *(pa.array([x.tobytes() if found else None], pa.binary()) for x in found or [b""] * 3)],
                    names=["row", "key", "number", "first", "second", "sizes"])

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        parts = [rows[c].to_pylist() for c in ("first", "second", "sizes")]
        found = None if None in parts[0] else compose(
            [Fragment(np.frombuffer(a, ID), np.frombuffer(b, ID), np.frombuffer(s, ID).reshape(-1, 2)) for a, b, s in zip(*parts, strict=True)])
        return pa.table({"row": rows["row"][:1], "key": rows["key"][:1], "number": pa.array([rows["number"][0].as_py() // FRAGMENTS]),
                         **{c: pa.array([x.astype(ID).tobytes() if found else None], pa.binary())
                            for c, x in zip(("first", "second", "sizes"), found or [None] * 3, strict=True)}})

    kinds = "row string, key long, number long, first binary, second binary, sizes binary"
    ranges = publish(rows.mapInArrow(split, "row string, key long, number long, data binary, start long, end long"), "text-ranges")
    last = ranges.agg(F.max("number")).first()[0] or 0
    fragments = ranges.repartition("row", "number").mapInArrow(align, kinds)
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("number") / FRAGMENTS)).applyInArrow(join, kinds)
        last //= FRAGMENTS
    # A whole text ends with a cut, so that its last part is empty.
    return fragments.select("key", "first", "second", F.expr("substring(sizes, 1, length(sizes) - 8)").alias("sizes"))


def align_tokenizers(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text",
                     digests: bool = False, long_text: int = 2 * RANGE) -> DataFrame:
    """Align the tokens of two tokenizers in each text, after a blank.

    ``first`` is the path of a byte-level BPE file, ``second`` that of a model with word
    pieces, which adds the blank itself; every executor must be able to read them.
    Ids are linked if they stand in the same group of a text.

    Returns per row the key, n_first and n_second (tokens), n_groups, n_links, ``groups``
    (ids as ``a1,a2|b1;a3|b2,b3``, or the SHA-256 digest of this if ``digests`` is set), n_best (links whose
    pair of ids occurs in as many texts as any pair with the same first id) and count_sum (the
    number of texts with the pair, summed over all links).  Null and empty texts, and those
    that either tokenizer doesn't spell as they are, have zeros and empty groups.
    Null and repeated keys keep their rows; other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = load_pair(first, second)
        for batch in batches:
            start = 0
            for part in in_portions(batch.column(1).to_pylist(), PORTION):
                yield summarise(batch.column(0).slice(start, len(part)).to_pylist(), pair.align(part), digests)
                start += len(part)

    def long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, *found in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                yield summarise([key], [tuple(found) if None not in found else None], digests)

    is_long = F.octet_length("text") > long_text
    summaries = publish(rows.where(~is_long).mapInArrow(short, SUMMARY_TYPE).unionByName(
        align_long_texts(rows.where(is_long), first, second, long_text // 2).mapInArrow(long, SUMMARY_TYPE)), "alignments",
        options={"parquet.block.row.count.limit": ROW_GROUP})

    held = summaries.select("portion", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "own")).select(
        "portion", "place", F.col("own.pairs").alias("pair"), F.col("own.holders").alias("holders"))
    counts = held.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("id", F.shiftright("pair", 32))
    # An id has at most as many pairs as the other vocabulary has ids.
    most = counts.groupBy("id").agg(F.max("count").alias("most"))
    counts = publish(counts.join(most, "id").select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "pair-counts")
    answers = held.select("portion", "place", "pair").join(counts, "pair").select(F.col("portion").alias("of"), "place", "count", "best")

    def count(portion: pa.Table, answers: pa.Table) -> pa.Table:
        documents, places, times = (pa.concat_arrays(portion[c].chunks).flatten() for c in ("documents", "places", "times"))
        values = np.zeros((2, answers.num_rows), np.int64)
        values[:, answers["place"].to_numpy()] = answers["best"].to_numpy(), answers["count"].to_numpy()
        sums = np.cumsum(values[:, places.to_numpy()] * times.to_numpy(), axis=1)
        fields = documents.flatten()
        edges = np.concatenate([[0], np.cumsum(fields[-1].to_numpy())])
        sums = np.concatenate([np.zeros((2, 1), np.int64), sums], axis=1)[:, edges]
        return pa.Table.from_arrays([*fields[:-1], *map(pa.array, np.diff(sums))], names=names)

    # A portion is large, so that a task gets one at a time.
    names = [key, "n_first", "n_second", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    return summaries.select("portion", "documents", "places", "times").groupBy("portion").cogroup(
        answers.groupBy("of")).applyInArrow(count, ", ".join(f"`{n}` {'string' if n == 'groups' else 'long'}" for n in names))


def document_alignments(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How the byte-level tokens of every document line up with its word pieces."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, sf_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"), digests=True).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))
