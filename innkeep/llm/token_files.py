"""Token ids of a corpus in compressed binary files, in document order.

A file is a sequence of frames of whole documents.  Within a frame the ids are
cut into blocks.  Each block is stored as the differences from its smallest id,
packed at the width that fits most of them (patched frame of reference); the
few larger differences stand in a list of exceptions.  Each frame indexes the
byte where each block starts, so a block can be unpacked on its own.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innkeep.llm.bpe import byte_letters
from innkeep.llm.files import new_file, open_input, open_output
from innkeep.session import new_output_dir
from innkeep.sources.tables import read_table

BLOCK = 256
# Share of a block's ids, in percent, that its width must fit.
FITTING = 90
CACHED_WORDS = 1_000_000
CACHED_PIECES = 1_500_000
# The pattern by which word-end tokenizers of this kind split words into pieces, and the blanks between words.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+| ")
# Words of ASCII and Latin letters, whose lower case and normal form are beyond doubt.
PLAIN = re.compile(r"[\n!-~\u00c0-\u024f]*")
FRAME_DOCS = 500


def pack_ids(ids: np.ndarray) -> list[np.ndarray]:
    """The sections of a frame: minima, widths, block starts, places and
    differences of the exceptions, and the packed bits."""
    blocks = -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    values[:len(ids)] = ids
    values = values.reshape(blocks, BLOCK)
    least = values.min(axis=1) if blocks else np.zeros(0, np.uint32)
    values = values - least[:, None]
    rank = BLOCK * FITTING // 100
    fitting = np.partition(values, rank, axis=1)[:, rank] if blocks else least
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    large = values.astype(np.uint64) >> widths.astype(np.uint64)[:, None] != 0
    places = np.flatnonzero(large)
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        bits = np.unpackbits(values[own].astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width:]
        packed[starts[own][:, None] + np.arange(sizes[own[0]])] = np.packbits(bits).reshape(len(own), -1)
    return [least.astype("<u4"), widths, starts.astype("<i8"), places.astype("<i8"),
            values.ravel()[places].astype("<u4"), packed]


def unpack_ids(sections: list[np.ndarray], count: int) -> np.ndarray:
    """The first ``count`` ids of a frame, from the sections that ``pack_ids`` made."""
    least, widths, starts, places, differences, packed = sections
    values = np.zeros((len(least), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        size = int(width) * (BLOCK // 8)
        bits = np.zeros((len(own) * BLOCK, 32), np.uint8)
        bits[:, 32 - width:] = np.unpackbits(packed[starts[own][:, None] + np.arange(size)]).reshape(-1, width)
        values[own] = np.packbits(bits, axis=1).view(">u4").reshape(-1, BLOCK)
    values.ravel()[places] = differences
    return (values + least[:, None]).ravel()[:count]


KINDS = ["<i8", "<i8", "<u4", "u1", "<i8", "<i8", "<u4", "u1"]


def write_frame(out, keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
    sections = [keys.astype("<i8"), lengths.astype("<i8"), *pack_ids(ids)]
    out.write(np.array([len(s) for s in sections], "<i8").tobytes())
    for section in sections:
        out.write(section.tobytes())


def read_frames(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The keys, lengths and ids of each frame; one frame is held at a time."""
    while head := source.read(8 * len(KINDS)):
        keys, lengths, *sections = [np.frombuffer(source.read(int(n) * np.dtype(kind).itemsize), kind)
                                    for n, kind in zip(np.frombuffer(head, "<i8"), KINDS, strict=True)]
        yield keys, lengths, unpack_ids(sections, int(lengths.sum()))


class WordCache:
    """Ids of each word between two blanks.  The tokenizer drops white space and
    never joins across it, so a text's ids are those of its words in turn.  A word
    of common letters and marks has the ids of its pieces in lower case, which
    many words share."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocab.values()) + 1, bool)
        self.ends_piece[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        # Ids ascend in the order of the merges.  A line feed, which no piece has, stands for the end of a piece.
        byte_of = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        added = self.tokenizer.get_added_tokens_decoder()
        ranks = {b"".join(map(byte_of.__getitem__, token.removesuffix("</w>"))) + b"\n" * token.endswith("</w>"): i
                 for token, i in vocab.items() if i not in added}
        self.for_pieces = tiktoken.Encoding("pieces", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {" ": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        parted = [text.split(" ") for text in texts]
        ends = np.cumsum([*map(len, parted)]).tolist()
        words = [*chain.from_iterable(parted)]
        ids = [*map(self.words.get, words)]
        if None in ids:
            places = [i for i, known in enumerate(ids) if known is None]
            new = self.encode_words([*{words[i] for i in places}])
            for i in places:
                ids[i] = new[words[i]]
            if len(self.words) > CACHED_WORDS:  # the words of the texts at hand are likely to come again
                self.words = dict(zip(words, ids, strict=True))
            self.words |= new
        return [b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        plain = [word for word in words if PLAIN.fullmatch(word) and "<|" not in word]
        others = [*set(words).difference(plain)]
        codes = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        found = {word: np.array(code.ids, "<u4").tobytes() for word, code in zip(others, codes, strict=True)}
        pieces = PIECES.findall("".join(word.lower() + " " for word in plain))
        ids = self.encode_pieces(pieces)
        ends = np.cumsum([*map(len, ids)])[[i for i, piece in enumerate(pieces) if piece == " "]].tolist() if plain else []
        data = b"".join(ids)
        return found | {word: data[a:b] for word, a, b in zip(plain, [0, *ends], ends)}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Encode new pieces as one text; the last id of each is one that ends a piece."""
        new = [*set(pieces).difference(self.pieces)]
        if len(self.pieces) + len(new) > CACHED_PIECES:
            self.pieces = {piece: self.pieces[piece] for piece in {" ", *pieces} if piece in self.pieces}
        ids = np.array(self.for_pieces.encode_ordinary("".join(piece + "\n" for piece in new)), "<u4")
        ends, data = (4 * np.flatnonzero(self.ends_piece[ids]) + 4).tolist(), ids.tobytes()
        self.pieces |= {piece: data[a:b] for piece, a, b in zip(new, [0, *ends], ends)}
        return [*map(self.pieces.__getitem__, pieces)]


@functools.lru_cache(maxsize=2)
def load_words(path: str) -> WordCache:
    return WordCache(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, append ``end_id`` and write the ids in ascending key order.

    ``tokenizer`` is the path of a tokenizer file that every executor can read;
    it must drop white space.  Returns the manifest, written below ``folder``:
    for each file its place in the order, path, number of documents and of ids.
    A null text counts as empty, so its document has the end id alone; rows
    without a key are left out, since they have no place in the order; repeated
    keys keep all their rows, next to each other.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = load_words(tokenizer), np.array([end_id], "<u4").tobytes()
        path, rows, total = None, 0, 0
        for batch in batches:
            if not path:
                path = new_file(f"{folder}/ids", ".ids")
                out = open_output(path)
            for start in range(0, batch.num_rows, FRAME_DOCS):
                part = batch.slice(start, FRAME_DOCS)
                ids = [x + end for x in words.encode([t or "" for t in part.column(1).to_pylist()])]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                write_frame(out, part.column(0).to_numpy(), lengths, np.frombuffer(b"".join(ids), "<u4"))
                rows, total = rows + len(ids), total + int(lengths.sum())
        if path:
            out.close()
            yield pa.RecordBatch.from_pydict({
                "part": [TaskContext.get().partitionId()], "path": [path], "n_docs": [rows], "n_ids": [total]},
                pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    rows = (docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
            .where("key is not null").repartitionByRange("key").sortWithinPartitions("key"))
    manifest = f"{folder}/manifest"
    rows.mapInArrow(run, "part int, path string, n_docs bigint, n_ids bigint").write.parquet(manifest)
    return spark.read.parquet(manifest)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the listed files back: for each document its key, ``start`` (the
    number of ids before it in the whole corpus), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers)."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with open_input(path) as source:
                    for keys, lengths, ids in read_frames(source):
                        ends = np.cumsum(lengths)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys), pa.array(start + ends - lengths), pa.array(lengths),
                             pa.array([ids[e - n:e].astype("<u4").tobytes() for e, n in zip(ends, lengths, strict=True)],
                                      pa.binary())],
                            names=["key", "start", "n_tokens", "ids"])
                        start += int(ends[-1])

    return files.repartition(max(1, manifest.count())).mapInArrow(
        run, "key bigint, start bigint, n_tokens bigint, ids binary")


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every document to token files, read them back and
    return where each document stands, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(read_table(spark, sf_dir, "documents"), new_output_dir(spark, "token-files"),
                                 tokenizer, end_id=2)
    return read_token_files(manifest).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
