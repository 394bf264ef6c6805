"""Prepares a corpus for training, from raw documents to token ids.

Each stage takes (spark, docs, sf_dir), with docs as the stage before left them,
and returns what the next one works on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from innkeep.llm.bpe import encode_and_decode
from innkeep.llm.exact import without_repeats
from innkeep.llm.language import learn_languages, without_rejected
from innkeep.llm.mixing import mix_sources, source_rates
from innkeep.llm.near import without_near_duplicates
from innkeep.sources.store import publish
from innkeep.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, among them those without a letter."""
    return without_rejected(docs, learn_languages(docs))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return without_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh as the square roots of their sizes, and shuffle them."""
    return mix_sources(docs, source_rates(docs)).select(docs.columns)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document, and decode its ids as a proof."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("equal texts", drop_equal_texts),
    ("near duplicates", drop_near_duplicates),
    ("mix", mix_to_weights),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each one returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
