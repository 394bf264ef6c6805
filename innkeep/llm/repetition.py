"""Rules on repetition within a text, found with suffix arrays of its words.

The suffixes of a batch of texts are sorted by prefix doubling.  The longest
common prefixes of neighbours give the maximal repeated passages; the union of
their places and the longest of them decide whether a text is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.sources.tables import read_table

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Words sorted at once; a longer text is sorted on its own.
SORTED_WORDS = 200_000
CACHED_WORDS = 2_000_000


class WordNumbers(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def first_of_equals(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the place of the first key equal to each."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest passage that starts there and
    also starts at another place."""
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    ranks = np.full(n + 1, -1, np.int64)
    ranks[order] = first_of_equals(symbols[order])
    levels, step = [ranks], 1
    while True:
        sizes = np.bincount(ranks[:n], minlength=n)
        open_slots = np.flatnonzero(sizes[ranks[order]] > 1)  # suffixes not told apart by ``step`` symbols
        if not len(open_slots):
            break
        own = order[open_slots]
        keys = ranks[own] * (n + 1) + ranks[np.minimum(own + step, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        own = own[by_key]
        order[open_slots] = own
        ranks = ranks.copy()
        ranks[own] = open_slots[first_of_equals(keys[by_key])]
        levels.append(ranks)
        step *= 2
    left, right = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = (levels[level][np.minimum(side + common, n)] for side in (left, right))
        common += ((a == b) & (a >= 0)).astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def repeated_places(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which places lie in a repeated passage of at least ``least`` symbols."""
    starts = np.flatnonzero(lengths >= least)
    change = np.bincount(starts, minlength=len(lengths) + 1) - np.bincount(
        starts + lengths[starts], minlength=len(lengths) + 1)
    return np.cumsum(change)[:-1] > 0


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    totals = np.concatenate([[0], np.cumsum(values)])
    return np.diff(totals[np.concatenate([[0], ends])])


def measure(texts: list[str], numbers: WordNumbers, least: int, short: int) -> list[np.ndarray]:
    """For each text: words, words in repeated passages of at least ``least`` words
    and of at least ``short`` words, and the longest repeated passage."""
    words = [text.encode().split() for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(counts)
    symbols = np.fromiter((numbers[w] for own in words for w in own), np.int64, int(ends[-1]))
    symbols += np.repeat(np.arange(len(texts)), counts) << 32  # no passage is shared by two texts
    lengths = repeat_lengths(symbols)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.repeat(np.arange(len(texts)), counts), lengths)
    return [counts, *(_sums(repeated_places(lengths, x), ends) for x in (least, short)), longest]


def in_portions(texts: list[str], size: int) -> Iterator[list[str]]:
    """Consecutive texts with about ``size`` characters together."""
    part, total = [], 0
    for text in texts:
        part.append(text)
        total += len(text)
        if total >= size:
            yield part
            part, total = [], 0
    if part:
        yield part


def text_counts(text: str) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines with a word that repeat an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)))


def repetition(docs: DataFrame, least: int = 8, short: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure the repeated passages of each text.

    Returns per row: the key, n_words, word_chars, n_symbols, n_dup_lines, the
    words in repeated passages of at least ``least`` words (n_repeat_words) and of
    at least ``short`` words (n_echo_words), and the length of the longest repeated
    passage (longest_repeat).  Words are parted by ASCII white space.  A null text
    counts as empty; rows with null or equal keys are all kept.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words",
             "longest_repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            found = []
            for part in in_portions(texts, 6 * SORTED_WORDS):
                if len(numbers) > CACHED_WORDS:
                    numbers.clear()
                found.append(measure(part, numbers, least, short))
            words, repeated, echoes, longest = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [[]] * 4
            chars, symbols, lines = zip(*map(text_counts, texts), strict=True) if texts else [[]] * 3
            columns = [words, chars, symbols, lines, repeated, echoes, longest]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                                             names=[key, *names])

    rows = docs.select(F.col(key).alias(key), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, " + ", ".join(f"{n} bigint" for n in names))


def repetition_verdicts(docs: DataFrame, max_share: float = 0.3, max_longest: int = 100) -> DataFrame:
    """Apply the rules to each document.

    A document fails the base rule with fewer than 20 words or with more than
    30 % of them in repeated passages of eight words or more.  Of the others,
    those are kept whose repeated passages of five words or more cover at most
    ``max_share`` of the words, the longest having at most ``max_longest`` words.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    clean = (F.col("n_echo_words") <= max_share * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return repetition(docs).withColumn("base_failed", failed).withColumn("kept", ~failed & clean)


def document_repetition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The repetition rules applied to every document."""
    return repetition_verdicts(read_table(spark, sf_dir, "documents"))
