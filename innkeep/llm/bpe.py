"""Byte-level byte-pair encoding of texts, and decoding back.

A text is cut into pieces by the tokenizer's pattern.  Each piece starts as a
doubly linked list of its bytes; a priority queue holds the ranks of possible
merges, and entries whose symbols have changed meanwhile are skipped.  Decoding
joins the byte strings that the vocabulary has for the ids.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.workers import sparing
from innkeep.sources.tables import read_table

# The pattern byte-level tokenizers of this kind split texts with.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_CHUNKS = 400_000
ID = np.dtype("<u4")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file: printable
    bytes stand for themselves, the others are numbered from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class _Chunks(dict):
    """Ids of each chunk between two blanks, its leading blank included."""

    def __init__(self, coder: BytePairCoder):
        self.coder = coder

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace():
            raise KeyError(chunk)  # how a run of white space splits depends on its neighbours
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        self[chunk] = ids = self.coder.encode_pieces(" " + chunk)
        return ids


class BytePairCoder:
    """Encodes texts to ids and back by a tokenizer file's vocabulary and merges."""

    def __init__(self, spec: dict):
        vocab, letters = spec["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.first = [vocab[x] for x in letters]
        self.merged = [vocab[a + b] for a, b in merges]
        self.sides = [(vocab[a], vocab[b]) for a, b in merges]
        self.rank = {pair: rank for rank, pair in reversed([*enumerate(self.sides)])}
        byte_of = {x: b for b, x in enumerate(letters)}
        self.strings = {i: bytes(byte_of[x] for x in token) for token, i in vocab.items()
                        if all(x in byte_of for x in token)}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings |= {i: content.encode() for content, i in self.added.items()}
        self.added_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.chunks = _Chunks(self)
        self.pieces: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges in the order of rank, then of position."""
        n, rank, sides = len(symbols), self.rank, self.sides
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        queue = [(r, i) for i in range(n - 1)
                 if (r := rank.get((symbols[i], symbols[i + 1]))) is not None]
        heapify(queue)
        while queue:
            r, i = heappop(queue)
            j = after[i]
            if j >= n or (symbols[i], symbols[j]) != sides[r]:
                continue  # stale: one of the two symbols has been merged meanwhile
            symbols[i], symbols[j] = self.merged[r], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get((symbols[i], symbols[k]))) is not None:
                    heappush(queue, (r, i))
            if (h := before[i]) >= 0 and (r := rank.get((symbols[h], symbols[i]))) is not None:
                heappush(queue, (r, h))
        return [s for s in symbols if s >= 0]

    def encode_pieces(self, text: str) -> bytes:
        out = []
        for piece in PIECES.findall(text):
            ids = self.pieces.get(piece)
            if ids is None:
                if len(self.pieces) >= CACHED_CHUNKS:
                    self.pieces.clear()
                ids = np.array(self.merge([self.first[b] for b in piece.encode()]), ID).tobytes()
                if len(piece) < 100:
                    self.pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(content in text for content in self.added):
            return b"".join(np.array([self.added[part]], ID).tobytes() if part in self.added
                            else self._encode_plain(part) for part in self.added_pattern.split(text))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        head, *rest = text.split(" ")
        try:
            return self.encode_pieces(head) + b"".join(map(self.chunks.__getitem__, rest))
        except KeyError:
            return self.encode_pieces(text)

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, ID).tolist())).decode(errors="replace")


@functools.lru_cache(maxsize=2)
def load_coder(path: str) -> BytePairCoder:
    with open(path, encoding="utf-8") as f:
        return BytePairCoder(json.load(f))


def encode_and_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text and decode its ids again.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read.  Returns one row per input row: the key, ``ids`` (little-endian
    unsigned 32-bit integers), ``n_tokens`` and ``decoded``.  A null text counts
    as empty and has no ids; null and repeated keys keep their rows; other
    columns are ignored, whatever their names.
    """
    @sparing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(tokenizer)
        for batch in batches:
            ids = [coder.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()),
                 pa.array([len(x) // ID.itemsize for x in ids], pa.int64()),
                 pa.array([coder.decode(x) for x in ids], pa.string())],
                names=[key, "ids", "n_tokens", "decoded"])

    rows = docs.select(F.col(key).alias(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, ids binary, n_tokens bigint, decoded string")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens per document, and digests of its ids and of the decoded text."""
    return encode_and_decode(docs, tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document with the byte-level tokenizer."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip_digests(read_table(spark, sf_dir, "documents"), tokenizer)
