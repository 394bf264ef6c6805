"""Language identification by compression.

For each language some of its texts serve as a raw-content dictionary of the
zstandard compressor.  A text is taken to be in the language whose dictionary
compresses it to the fewest bytes, and rejected if another comes close.  A
dictionary only helps until the compressor has seen enough of the text itself, so
a text is compressed in pieces, each afresh: the lead doesn't shrink with length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.sampling import is_held_out, place_in_order, sample_per_label
from innkeep.llm.workers import sparing
from innkeep.sources.tables import read_table

UNKNOWN = "und"
PIECE_BYTES = 16_000


@dataclass(frozen=True)
class LanguageDictionaries:
    """Sample text per language, in lower case, and the compression level."""

    samples: dict[str, bytes]
    level: int = 6

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        made = {}
        for name, sample in self.samples.items():
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=self.level)
            made[name] = zstandard.ZstdCompressor(dict_data=content, level=self.level, write_content_size=False,
                                                  write_checksum=False, write_dict_id=False)
        return made


def learn_languages(docs: DataFrame, size: int = 100_000, texts: int = 200, lang: str = "lang",
                    text: str = "text", key: str = "doc_id", level: int = 6) -> LanguageDictionaries:
    """Gather about ``texts`` texts of each language into a dictionary of at most ``size`` bytes.

    Rows without a language or text are left out.  Languages must be few, since
    the driver and every task hold all dictionaries.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(lang).cast("string").alias("lang"),
                           F.col(text).cast("string").alias("text")).where("lang is not null and text is not null")
    chosen = sample_per_label(labelled, "lang", "key", texts).select(
        "lang", F.lower(F.substring("text", 1, size)).alias("text"), place_in_order("key", 1).alias("place"))
    samples: dict[str, bytes] = {}
    for row in sorted(chosen.collect(), key=lambda row: (row.place, row.text)):
        samples[row.lang] = (samples.get(row.lang, b"") + row.text.encode() + b"\n")[:size]
    return LanguageDictionaries(dict(sorted(samples.items())), level)


def judge(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, float]:
    """The language, its share of the likelihood, and the lead over the second best
    language in compressed bytes per hundred bytes of compressed text."""
    if not text or not compressors or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, 0.0
    data = text.lower().encode()
    pieces = [data[start:start + PIECE_BYTES] for start in range(0, len(data), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), name) for name, c in compressors.items())
    best, name = sizes[0]
    lead = 100 * (sizes[1][0] - best) / best if len(sizes) > 1 else 100.0
    return name, 1 / sum(math.exp(max(best - size, -50) / 2) for size, _ in sizes), lead


def identify(docs: DataFrame, languages: LanguageDictionaries, min_lead: float = 0.5,
             key: str = "doc_id", text: str = "text") -> DataFrame:
    """Name the language of each text.

    Returns per row: the key, lang_pred, score (0 to 1), lead and rejected, which
    is true if the lead is below ``min_lead`` percent or the language is unknown.
    It is ``und`` for a null text or one without a letter.  Of languages that
    compress a text equally well, the first in the alphabet is named.
    """
    @sparing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = languages.compressors()
        for batch in batches:
            found = [judge(t.as_py(), compressors) for t in batch.column(1)]
            names, scores, leads = zip(*found, strict=True) if found else [[]] * 3
            rejected = [name == UNKNOWN or lead < min_lead for name, lead in zip(names, leads, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(leads, pa.float64()), pa.array(rejected, pa.bool_())],
                names=[key, "lang_pred", "score", "lead", "rejected"])

    rows = docs.select(F.col(key).alias(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double, lead double, rejected boolean")


def without_rejected(docs: DataFrame, languages: LanguageDictionaries, min_lead: float = 0.5,
                     text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language ``identify`` wouldn't reject.

    Null and empty texts and those without a letter have no language, so they go too."""
    place = docs.columns.index(text)

    @sparing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = languages.compressors()
        for batch in batches:
            found = (judge(t.as_py(), compressors) for t in batch.column(place))
            yield batch.filter(pa.array([name != UNKNOWN and lead >= min_lead for name, _, lead in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    found = identify(docs, learn_languages(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lead", "rejected")
