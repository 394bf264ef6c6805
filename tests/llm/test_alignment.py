"""Alignment against tokens placed one by one; all texts are made up."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from innkeep.llm import alignment
from innkeep.llm.alignment import Fragment, align_tokenizers, byte_ranges, compose, load_pair
from innkeep.llm.bpe import byte_letters
from innkeep.sources.store import publish
from tests.llm.test_corpus import odd_texts, prose

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain_groups():
    """The groups of a text, found token by token."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}

    def groups(text):
        if not text:
            return []
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
             for i in second.encode(text) for p in [second.id_to_piece(i)]]
        if {b"".join(x for _, x in side) for side in (a, b)} != {(" " + text).encode()}:
            return []
        found, left, right, sizes = [], [], [], [0, 0]
        while a or b:
            side = 0 if sizes[0] <= sizes[1] else 1
            token, data = (a, b)[side].pop(0)
            (left, right)[side].append(token)
            sizes[side] += len(data)
            if sizes[0] == sizes[1]:
                found.append((left, right))
                left, right = [], []
        return found
    return groups


def texts():
    return {**odd_texts(), 20: " a", 21: "a ", 22: "x▁y", 23: "a  b   c \n d", 24: "<s> </s> <|endoftext|>",
            25: "漢字漢字 漢。字", 26: "don't we'll 12,345.67 e-mail", 27: " ", 28: "naïve é é \U0001f600 ok"}


@pytest.mark.parametrize("long_text", [1 << 20, 600])
def test_alignment_matches_brute_force(spark, plain_groups, long_text):
    own = texts()
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in own.items()], "doc_id long, text string, groups string, n_best int")
    got = {r.doc_id: r for r in align_tokenizers(rows.repartition(3), *PATHS, long_text=long_text).collect()}
    want = {k: plain_groups(t) for k, t in own.items()}
    links = {k: [(a, b) for left, right in groups for a in left for b in right] for k, groups in want.items()}
    held, most = Counter(pair for pairs in links.values() for pair in set(pairs)), defaultdict(int)
    for (a, _), count in held.items():
        most[a] = max(most[a], count)
    assert got.keys() == own.keys()
    for k, r in got.items():
        spelt = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in want[k])
        assert (k, r.groups) == (k, spelt)
        assert (r.n_first, r.n_second) == tuple(sum(len(g[i]) for g in want[k]) for i in (0, 1))
        assert (r.n_groups, r.n_links) == (len(want[k]), len(links[k]))
        assert r.count_sum == sum(held[pair] for pair in links[k])
        assert r.n_best == sum(held[pair] == most[pair[0]] for pair in links[k])


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    got = align_tokenizers(rows, *PATHS)
    assert sorted((r.n_first, r.n_best, r.count_sum) for r in got.collect()) == [(0, 0, 0), (2, 2, 4), (2, 2, 4)]
    assert align_tokenizers(rows.where("doc_id > 1"), *PATHS).count() == 0


def test_fragments_compose_in_any_order():
    pair, text = load_pair(*PATHS), " " + prose(5, 400) + " unbelievably straightforwardness"
    whole = pair.fragment(text, 0, len(text))
    parts = [pair.fragment(data.decode(), start, end) for data, start, end in byte_ranges(text.encode(), 64)]
    assert len(parts) > 20
    none = Fragment(whole.first[:0], whole.second[:0], np.zeros((1, 2), int))
    tree = [compose(parts[i:i + 3]) for i in range(0, len(parts), 3)]
    for found in (compose(parts), compose([none, *tree]), compose([compose([parts[0], none]), *parts[1:]])):
        assert all((x == y).all() for x, y in zip(found, whole, strict=True))


def test_few_portions_are_read_at_once(spark, monkeypatch):
    stored = []

    def keep(rows, name, **others):
        written = publish(rows, name, **others)
        if name == "alignments":
            stored.extend(written.inputFiles())
        return written

    monkeypatch.setattr(alignment, "publish", keep)
    monkeypatch.setattr(alignment, "PORTION", 100)
    rows = spark.range(100).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 20) AS text").coalesce(1)
    got = align_tokenizers(rows, *PATHS).collect()
    assert len(got) == 100 and all(r.n_links for r in got)
    groups = [own.row_group(i).num_rows for path in stored for own in [pq.ParquetFile(path.removeprefix("file://")).metadata]
              for i in range(own.num_row_groups)]
    assert sum(groups) == 100 and max(groups) <= alignment.ROW_GROUP
