"""Quality scores from a factorisation machine.

Features are a text's hashed words, statistics of its structure and numbers
known about it.  Besides a weight, each feature has a short vector; the product
of two features' vectors weighs their interaction.  The sum over all pairs is
half the difference between the squared sum of the vectors and the sum of their
squares, so a text is scored in time linear in its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.repetition import in_portions
from innkeep.llm.sampling import is_held_out, sample_per_label
from innkeep.sources.tables import read_table

BUCKETS = 1 << 15
FACTORS = 6
CACHED_WORDS = 1_000_000
STATISTICS = ("length", "word length", "symbols", "bars", "capitals", "exclamations", "digits", "new words",
              "new lines", "stutter")


class WordBuckets(dict):
    """The bucket of each word."""

    def __missing__(self, word: str) -> int:
        self[word] = bucket = zlib.crc32(word.encode()) % BUCKETS
        return bucket


def structure(text: str, words: list[str]) -> list[float]:
    """The statistics of a text, each about 0 to 1."""
    size, lines = max(1, len(text)), [line for line in text.split("\n") if line]
    share = lambda marks: min(1.0, 5 * sum(map(text.count, marks)) / size)
    capitals = sum(w.isupper() for w in words)
    return [np.log1p(len(words)) / 10, min(1.0, size / max(1, len(words)) / 20), share("#*$%&<>"), share("|"),
            capitals / max(1, len(words)), share("!"), share("0123456789"),
            len(set(words)) / max(1, len(words)), len(set(lines)) / max(1, len(lines)),
            sum(map(str.__eq__, words, words[1:])) / max(1, len(words))]


def features(texts: list[str], known: np.ndarray, buckets: WordBuckets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words in a row, words per text, and a row of other features per text."""
    if len(buckets) > CACHED_WORDS:
        buckets.clear()
    words = [text.split() for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = np.fromiter((buckets[w] for own in words for w in own), np.int64, int(counts.sum()))
    known = np.nan_to_num(np.sign(known) * np.log1p(np.abs(known)) / 20)
    return flat, counts, np.hstack([[structure(t, w) for t, w in zip(texts, words, strict=True)], known])


def words_per_text(counts: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The number of words of each text, from its number of buckets and how often each occurs."""
    return np.bincount(np.repeat(np.arange(len(counts)), counts), times, len(counts))


@dataclass
class FactorisationMachine:
    """``words`` and ``others`` have a row per feature: its weight, then its vector."""

    bias: float
    words: np.ndarray
    others: np.ndarray

    def parts(self, flat: np.ndarray, counts: np.ndarray, others: np.ndarray,
              times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Sums over each text's features: of weight and vector, and of the squared vectors.
        A word counts with the inverse of the number of words, and as often as ``times`` says."""
        rows = np.hstack([self.words, (self.words[:, 1:] ** 2).sum(1, keepdims=True)]).astype(np.float32)[flat]
        size = np.maximum(counts if times is None else words_per_text(counts, times), 1)
        if times is not None:
            rows *= times[:, None]
        sums = np.zeros((len(counts), rows.shape[1]))
        if len(flat):
            filled = counts > 0
            sums[filled] = np.add.reduceat(rows, (np.cumsum(counts) - counts)[filled], axis=0)
        squares = sums[:, -1] / size**2 + others**2 @ (self.others[:, 1:] ** 2).sum(1)
        return sums[:, :-1] / size[:, None] + others @ self.others, squares

    def scores(self, flat: np.ndarray, counts: np.ndarray, others: np.ndarray,
               times: np.ndarray | None = None) -> np.ndarray:
        sums, squares = self.parts(flat, counts, others, times)
        return 1 / (1 + np.exp(-(self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2)))


def fit(flat: np.ndarray, times: np.ndarray, counts: np.ndarray, others: np.ndarray, labels: np.ndarray,
        rounds: int = 30, rate: float = 0.02, size: int = 128, seed: int = 0) -> FactorisationMachine:
    """Fit by stochastic gradient descent with Adam's step sizes; both labels weigh the same in total.

    ``flat`` has each text's distinct buckets, ``times`` how often they occur in it."""
    random = np.random.default_rng(seed)
    values = [np.zeros(1), random.normal(0, 0.05, (BUCKETS, 1 + FACTORS)),
              random.normal(0, 0.05, (others.shape[1], 1 + FACTORS))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    ends, step = np.cumsum(counts), 0
    both = len(np.unique(labels)) > 1
    weights = np.where(labels > 0, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) if both else labels + 1
    for _ in range(rounds):
        order = random.permutation(len(counts))
        for chosen in np.split(order, range(size, len(order), size)):
            own = np.concatenate([np.arange(ends[i] - counts[i], ends[i]) for i in chosen])
            n, words, often, rest = counts[chosen], flat[own], times[own], others[chosen]
            model = FactorisationMachine(values[0][0], *values[1:])
            error = (model.scores(words, n, rest, often) - labels[chosen]) * weights[chosen] / len(chosen)
            sums = model.parts(words, n, rest, often)[0]
            sums[:, 0] = 1  # the slope of a feature's weight
            part, share = np.repeat(np.arange(len(n)), n), 1 / np.maximum(words_per_text(n, often), 1)
            # A word's slope is its share times (sum - own vector times share), and so for the other features.
            slope_words = np.stack([np.bincount(words, (error * share * sums[:, f])[part] * often, BUCKETS)
                                    for f in range(1 + FACTORS)], axis=1)
            slope_words[:, 1:] -= values[1][:, 1:] * np.bincount(words, (error * share**2)[part] * often, BUCKETS)[:, None]
            slope_rest = rest.T @ (error[:, None] * sums)
            slope_rest[:, 1:] -= values[2][:, 1:] * (error @ rest**2)[:, None]
            step += 1
            for v, a, b, slope in zip(values, first, second, [error.sum(keepdims=True), slope_words, slope_rest], strict=True):
                a += 0.1 * (slope - a)
                b += 0.001 * (slope**2 - b)
                v -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(values[0][0]), *values[1:])


def _known(docs: DataFrame, key: str, text: str, known: Sequence[str]) -> DataFrame:
    return docs.select(F.col(key).alias(key), F.col(text).cast("string").alias("text"),
                       F.array(*(F.col(c).cast("double") for c in known)).cast("array<double>").alias("known"))


def learn_quality(docs: DataFrame, labels: DataFrame, texts: int = 1500, known: Sequence[str] = ("n_chars",),
                  label: str = "quality", key: str = "doc_id", text: str = "text") -> FactorisationMachine:
    """Fit on about ``texts`` labelled texts of each of the labels 0 and 1.

    ``known`` names numeric columns of ``docs`` to use as features.  Whole texts are
    learned from, of which only the features are collected.  Without any labelled
    text, every score is 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = WordBuckets()
        for batch in batches:
            start = 0
            for part in in_portions([t or "" for t in batch.column(1).to_pylist()], 1_000_000):
                own = batch.slice(start, len(part))
                start += len(part)
                flat, counts, others = features(
                    part, np.array(own.column(2).to_pylist(), float).reshape(len(part), -1), buckets)
                found = [np.unique(w, return_counts=True) for w in np.split(flat, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(3), pa.array([w.astype("<i4").tobytes() for w, _ in found], pa.binary()),
                     pa.array([n.astype("<i4").tobytes() for _, n in found], pa.binary()),
                     pa.array(others.tolist(), pa.list_(pa.float64()))], names=["key", "label", "words", "times", "others"])

    chosen = sample_per_label(labels.where(F.col(label).isin(0, 1)), label, key, texts)
    rows = _known(docs, key, text, known).join(
        F.broadcast(chosen.select(key, F.col(label).cast("int").alias("label"))), key).select(
        F.col(key).cast("string").alias("key"), "text", "known", "label").mapInArrow(
        run, "key string, label int, words binary, times binary, others array<double>").collect()
    rows.sort(key=lambda r: (r.key, r.words, r.times, r.others))
    if not rows:
        return FactorisationMachine(0.0, np.zeros((BUCKETS, 1 + FACTORS)),
                                    np.zeros((len(STATISTICS) + len(known), 1 + FACTORS)))
    flat, times = (np.frombuffer(b"".join(r[c] for r in rows), "<i4") for c in ("words", "times"))
    return fit(flat, times, np.array([len(r.words) // 4 for r in rows]), np.array([r.others for r in rows]),
               np.array([r.label for r in rows], float))


def score_quality(docs: DataFrame, model: FactorisationMachine, known: Sequence[str] = ("n_chars",),
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and score (0 to 1, higher: label 1 likelier) of each row.

    A null text counts as empty and is scored like any other; a null in a known
    column counts as 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = WordBuckets()
        for batch in batches:
            start, found = 0, []
            for part in in_portions([t or "" for t in batch.column(1).to_pylist()], 1_000_000):
                rows = np.array(batch.column(2).slice(start, len(part)).to_pylist(), float).reshape(len(part), -1)
                found.append(model.scores(*features(part, rows, buckets)))
                start += len(part)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([[], *found]))],
                                             names=[key, "score"])

    rows = _known(docs, key, text, known)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels of two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn_quality(docs, read_table(spark, sf_dir, "labels").where(~is_held_out()))
    return score_quality(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
