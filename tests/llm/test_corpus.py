"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

import gzip
import hashlib
import io
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from innkeep.llm import (bpe, components, exact, language, listed, mixing, near, quality, repetition, substrings,
                         token_files, warc)
from innkeep.session import new_output_dir

WORDS = "river stone lamp garden quiet winter paper cloud market letter window bread silver horse music".split()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", "s", "ing", "."]) for _ in range(n))


def odd_texts():
    long = prose(1, 4000)
    return {1: None, 2: "", 3: " \n\t", 4: "One.", 5: prose(2, 300), 6: prose(2, 300), 7: prose(2, 299) + " other",
            8: long, 9: "é ß 漢字 x <|endoftext|> 'll\n\n  end  ", 10: "la " * 500, 11: prose(3, 90) + "\n" + prose(3, 90),
            12: "12345 67! ***", 13: "", 14: long[500:3000] + " tail"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "x", "a" if k < 9 else None, 7, 1.5) for k, t in odd_texts().items()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, copy_no int, number double").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def test_byte_pairs_match_the_tokenizer_and_decode_back(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.encode_and_decode(docs, path).collect():
        text = odd_texts()[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text
    assert bpe.encode_and_decode(none, path).count() == 0


def test_token_files_keep_order_and_ids(docs, none, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    read = lambda rows: token_files.read_token_files(
        token_files.write_token_files(rows, new_output_dir(spark, "ids"), path, end_id=2)).orderBy("key").collect()
    for row in read(docs):
        ids = library.encode(odd_texts()[row.key] or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert read(none) == []


@pytest.mark.parametrize("ids", [[], [7], [5] * 1000, [*range(300), 2**32 - 1, 0], [2**31] * 255 + [0]])
def test_packed_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert token_files.unpack_ids(token_files.pack_ids(ids), len(ids)).tolist() == ids.tolist()


def test_archives_round_trip_and_revisit_equal_pages(spark):
    pages = {1: "<p>a</p>", 2: None, 3: "<p>a</p>", 4: "", 5: "x\r\n\r\nWARC/1.1\r\n" * 9, 6: "<p>a</p>"}
    rows = spark.createDataFrame([(k, "http://made.up/ x", h) for k, h in pages.items()], "page_id long, url string, html string")
    archives = warc.write_archives(rows, new_output_dir(spark, "warc"))
    with open(archives.first().path.removeprefix("file:"), "rb") as f:
        assert gzip.decompress(f.read()).startswith(b"WARC/1.1\r\n")
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: 6, 2: 4, 3: 6, 4: None, 5: None, 6: None}
    for key, row in got.items():
        data = (pages[key] or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), warc.sha1_base32(data))
        assert row.payload == (data if row.record_type == "response" else None)


def test_damaged_archive_is_refused():
    record = warc.record_of(1, "http://made.up/", b"text", None)
    plain = gzip.decompress(record)
    assert len(list(warc.read_records(io.BytesIO(record * 2)))) == 2
    for damaged in (record[:-9], gzip.compress(plain.replace(b"\r\n\r\ntext", b"\r\n\r\nnext")),
                    gzip.compress(plain.replace(b"text\r\n", b"longer text\r\n"))):
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(damaged)))


def test_equal_ids_keep_their_own_pages(spark):
    rows = spark.createDataFrame([(1, "A"), (1, "B"), (5, "A"), (None, "B")], "page_id long, html string").withColumn("url", F.lit("u"))
    got = warc.read_archives(warc.write_archives(rows, new_output_dir(spark, "warc"))).collect()
    assert sorted((r.page_id, r.refers_to or 0, r.payload or b"") for r in got) == [(1, 0, b"B"), (1, 5, b""), (5, 0, b"A")]


def test_archives_from_elsewhere_are_read(spark):
    record = lambda fields, block: gzip.compress(
        ("WARC/1.0\r\n" + fields + f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n")
    path = new_output_dir(spark, "elsewhere").removeprefix("file:")
    os.makedirs(path)
    with open(f"{path}/made-up.warc.gz", "wb") as f:  # records made up for this test
        f.write(record("WARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\n", b"software: x\r\n\r\nmore"))
        f.write(record("WARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\n", b"HTTP/1.1 200 OK\r\n\r\npage"))
        f.write(record("WARC-Type: revisit\r\nContent-Type: application/http\r\n", b"HTTP/1.1 200 OK\r\n\r\n"))
    got = warc.read_archives(spark.createDataFrame([(f"{path}/made-up.warc.gz", 3)], "path string, n_records long")).collect()
    assert [(r.record_type, r.page_id, r.payload_bytes, r.payload) for r in got] == [
        ("warcinfo", None, 19, b"software: x\r\n\r\nmore"), ("response", None, 4, b"page"), ("revisit", None, None, None)]


@pytest.mark.parametrize("drop", [exact.without_repeats, near.without_near_duplicates])
def test_working_columns_do_not_touch_the_tables_own(spark, drop):
    rows = spark.createDataFrame([(i, "same text here", i, "d", 7, b"x", True) for i in (1, 1, 2)],
                                 "doc_id long, text string, own_id long, own_digest string, other_id int, other_digest binary, row boolean")
    assert [tuple(r)[2:] for r in drop(rows).collect()] in ([(1, "d", 7, b"x", True)], [(2, "d", 7, b"x", True)])


def test_repetition_counts(docs, none):
    for row in repetition.repetition(docs).collect():
        words = (odd_texts()[row.doc_id] or "").encode().split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(repeated))
        assert row.word_chars == sum(len(w.decode()) for w in words)
    assert repetition.repetition(none).count() == 0
    kept = {r.doc_id: r.kept for r in repetition.repetition_verdicts(docs).collect()}
    assert kept[5] and kept[8] and not kept[10] and not kept[11] and not kept[1]


@pytest.mark.parametrize("text,chars,symbols,lines", [
    ("a\nb\na\n\n\n \na", 4, 0, 2),
    ("a\na \n a\ra\n", 4, 0, 0),
    ("#*$%&|<> x#\xa0é漢", 13, 9, 0),
    (" \t\v\f\r\n", 0, 0, 0),
])
def test_characters_symbols_and_repeated_lines(text, chars, symbols, lines):
    assert repetition.text_counts(text) == (chars, symbols, lines)


def test_longest_repeat_matches_brute_force():
    for seed in range(30):
        data = np.random.default_rng(seed).integers(0, 2 + seed % 4, 40)
        want = [max((next((n for n in range(40) if max(i, j) + n >= 40 or data[i + n] != data[j + n]), 40))
                    for j in range(40) if j != i) for i in range(40)]
        assert repetition.repeat_lengths(data).tolist() == want


def test_repeated_strings_are_removed(docs, none):
    texts = {k: (t or "").encode() for k, t in odd_texts().items()}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    for row in substrings.remove_repeats(docs).collect():
        text = texts[row.doc_id]
        gone = {j for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1 for j in range(i, i + 400)}
        assert row.kept == bytes(b for i, b in enumerate(text) if i not in gone)
        assert sum(s.end - s.start for s in row.spans) == len(gone)
    assert substrings.remove_repeats(none).count() == 0


def test_planted_passages_are_removed_from_all_their_documents(spark, tmp_path):
    shared, rows = prose(40, 90), {}
    assert len(shared) >= 400
    for i in range(6):
        rows[i] = prose(50 + i, 60) + (" " + shared + " " if i < 3 else "") + prose(60 + i, 60)
    spark.createDataFrame([*rows.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in substrings.documents_without_repeats(spark, str(tmp_path)).collect()}
    for i, text in rows.items():
        kept = text.replace(" " + shared + " ", "")
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), len(text) - len(kept), int(i < 3))
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_a_node_with_many_links_is_dealt_to_parts(spark):
    rows = spark.range(1, 5000).select(F.lit(0).cast("long").alias("node"), F.col("id").alias("other"))
    sizes = rows.groupBy("node").agg(F.min("other").alias("least"), F.count("*").alias("n"))
    placed = components.with_group(rows, sizes, 5000)
    assert placed.agg(F.count("*"), F.min("least"), F.max("least")).first() == (4999, 1, 1)
    assert components.components(rows).where("component = 0").count() == 4999


def test_cover_has_every_distance():
    assert {int(b - a) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER} == {*range(substrings.PERIOD)}


def test_equal_texts_and_texts_new_to_the_index(docs, none):
    digests = exact.digests_of(docs)
    groups = defaultdict(list)
    for key, text in odd_texts().items():
        groups[text or ""].append(key)
    want = {k: (max(g), len(g)) for g in groups.values() for k in g}
    half = digests.where("id % 2 = 0")
    assert {r.id: (r.keep_id, r.group_size) for r in exact.find_repeats(digests, exact.build_index(digests)).collect()} == want
    assert {r.id: r.keep_id for r in exact.find_repeats(digests, exact.build_index(half)).collect()}[5] == 6
    assert {r.id: r.keep_id for r in exact.find_repeats(digests, exact.build_index(digests.limit(0))).collect()} == {
        k: v[0] for k, v in want.items()}
    assert exact.without_repeats(none).count() == 0


def test_one_row_stays_of_each_text(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (3, "c"), (3, "d"), (4, "c"), (None, "e"), (None, "e"), (None, "a"),
            (None, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = sorted((r.text or "", r.doc_id) for r in exact.without_repeats(docs).collect())
    assert kept == [("", 5), ("a", 1), ("b", 2), ("c", 4), ("d", 3), ("e", None)]


def test_one_row_stays_of_each_class(spark):
    texts = [prose(k, 400) for k in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[0] + " end"), (1, texts[1]), (2, texts[1] + " end"), (2, texts[2]),
            (None, texts[2] + " end"), (None, texts[3]), (None, texts[3] + " end"), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = [(texts.index(r.text.removesuffix(" end")), r.doc_id) for r in near.without_near_duplicates(docs).collect()]
    assert sorted(kept) == [(0, 1), (1, 1), (2, 2), (3, None)]


def test_rows_that_a_join_cannot_match_are_told_apart(spark, monkeypatch):
    rows = spark.range(20_000).withColumn("id", F.when(F.col("id") > 0, F.col("id") - 10_000))
    ids = rows.where("id % 10 = 0 or id is null").select(F.col("id").alias("other"))
    for most, fewest in ((4096, 16_000), (0, 0)):
        monkeypatch.setattr(listed, "MOST_BITMAPS", max(most, 1))
        monkeypatch.setattr(listed, "BITS_PER_ID", 16 if most else 1)
        got = listed.with_listed(rows, "id", ids)
        assert got.count() == 20_000
        assert got.join(ids, F.col("id").eqNullSafe(F.col("other"))).where("not listed").isEmpty()
        assert got.where("not listed").count() >= fewest
    assert listed.with_listed(rows, "id", ids.where("false")).where("listed").isEmpty()


@pytest.mark.parametrize("deduplicate", [exact.without_repeats, near.without_near_duplicates])
def test_texts_without_a_copy_are_not_shuffled(spark, deduplicate):
    rows = spark.createDataFrame([(i, prose(i // 2 if i < 4 else i, 60)) for i in range(50)], "doc_id long, text string")
    plan = deduplicate(rows)._jdf.queryExecution().optimizedPlan().toString()
    alone = plan[:plan.index("LeftAnti")]
    assert "NOT coalesce" in alone and "strategy=broadcast" in alone


def test_perfect_hash_has_no_gaps():
    words = np.random.default_rng(0).integers(0, 1 << 63, (5000, 4), np.uint64)
    assert sorted(exact.slots_of(words, exact.build_levels(words))) == [*range(5000)]


class Caught:
    """Stands in for a table, to get at the function that its tasks would run."""

    columns, schema = ["id", "digest", "text"], None

    def mapInArrow(self, function, schema):
        return function


@pytest.mark.parametrize("made", [
    lambda: near.label_texts(Caught(), 7),
    lambda: language.without_rejected(Caught(), language.LanguageDictionaries({"x": prose(1, 900).encode()}))])
def test_a_task_holds_few_texts_at_once(made):
    batch = pa.record_batch({"id": [*range(1700)], "digest": [b""] * 1700, "text": [prose(k, 9) for k in range(1700)]})
    found = [*made()(iter([batch, batch.slice(0, 0), batch.slice(5, 3)]))]
    assert [key for part in found for key in part.column(0).to_pylist()] == [*range(1700), 5, 6, 7]
    assert max(part.num_rows for part in found) <= 500


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 7)  # so that groups are compared in several blocks
    texts = {k: prose(k // 12, 400).split() for k in range(60)}
    for key, words in texts.items():
        for i in range(key % 12):
            words[(i * 71 + key) % 400] = f"other{key}"
    texts = {k: " ".join(w) for k, w in texts.items()} | {100: "", 101: None, 102: "a b", 103: "a b", 104: "a b c"}
    sets = {k: frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := (t or "").split()) else k
            for k, t in texts.items()}
    similar = lambda a, b: (texts[a] or "") == (texts[b] or "") or (
        isinstance(sets[a], frozenset) and isinstance(sets[b], frozenset) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    links = {a: [b for b in texts if b != a and similar(a, b)] for a in texts}
    root = {k: k for k in texts}
    for _ in texts:
        root = {k: min([root[k], *(root[o] for o in links[k])]) for k in texts}
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near.near_duplicates(rows).collect()}
    assert got == {k: (root[k], len(links[k])) for k in texts}
    assert near.near_duplicates(rows.limit(0)).count() == 0


def test_chain_of_texts_is_compared_by_label(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 7)
    words = " ".join(prose(k, 400) for k in range(5)).split()
    rows = [(k, " ".join(words[20 * k:20 * k + 400])) for k in range(60)]  # similar to the next two on either side
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.class_id, r.n_links) for r in near.near_duplicates(docs).collect()}
    assert got == {k: (0, min(k, 2) + min(59 - k, 2)) for k in range(60)}


def test_sets_to_compare(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 10)
    chain = [(k + side, k, k, 2) for k in range(99) for side in (0, 1)] * 2  # two labels for each two neighbours
    copies = [(k, 200, 2000, 30) for k in range(200, 230)] * 32
    pair = [(300, 300, 3000, 2), (301, 300, 3000, 2)]
    meeting = spark.createDataFrame(chain + copies + pair, "node long, other long, set long, n long")
    met = spark.createDataFrame([(k, k // 100 * 100) for k in [*range(100), *range(200, 230), 300, 301]],
                                "node long, component long")
    found = near.sets_to_compare(meeting, met).collect()
    sets = {}
    for r in found:
        sets.setdefault(r.set, []).append(r.node)
        assert r.n == (2 if r.node < 100 or r.node >= 300 else 30)
    assert sorted(map(sorted, sets.values())) == [*([k, k + 1] for k in range(99)), [*range(200, 230)], [300, 301]]
    assert sum(len(r.earlier) for r in found) == 98  # each inner text of the chain is in two sets


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).select(F.col("id").alias("node"), (F.col("id") - 1).alias("other"))
    assert {(r.node, r.component) for r in components.components(links).collect()} == {(i, 0) for i in range(1, 200)}


def test_sources_reach_their_target_share(spark):
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.lit(1).alias("copy_no"),
                                      F.when(F.col("id") % 3 > 0, "big").alias("source"))
    rates = mixing.source_rates(rows, weight=F.lit(1.0))
    mixed = mixing.mix_sources(rows, rates)
    assert mixed.columns == ["doc_id", "text", "source", "copy_no"]
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(15_000, rel=0.05) and counts[None] == pytest.approx(15_000, rel=0.05)
    assert mixing.mix_sources(rows.limit(0), mixing.source_rates(rows.limit(0))).count() == 0


def test_poisson_chances():
    for rate in (0.01, 1.0, 900.0):
        chances = np.diff(mixing.poisson_cdf(rate), prepend=0)
        assert chances @ np.arange(len(chances)) == pytest.approx(rate)


def test_language_of_held_out_documents(spark, sf, docs):
    found = language.document_languages(spark, sf).join(
        spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language.identify(docs, language.learn_languages(docs)).collect()}
    assert odd[1].lang_pred == odd[2].lang_pred == "und" and odd[1].rejected and odd[5].lang_pred == "x"


def test_long_texts_keep_their_language(spark):
    draw, texts = random.Random(4), {}
    for lang, letters in (("x", "abcdefghij"), ("y", "klmnopqrst")):
        words = ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(3000)]
        texts[lang] = [" ".join(draw.choices(words, k=n)) for n in (15_000, 600_000)]
    rows = [(k, lang, text) for k, (lang, (text, _)) in enumerate(texts.items())]
    languages = language.learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    long = spark.createDataFrame([(lang, text) for lang, (_, text) in texts.items()], "doc_id string, text string")
    assert long.agg(F.min(F.length("text"))).first()[0] > 3_000_000
    assert {r.doc_id: r.lang_pred for r in language.identify(long, languages).collect()} == {"x": "x", "y": "y"}
    assert language.without_rejected(long, languages).count() == 2


def test_quality_of_held_out_documents(spark, sf, docs):
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    rows = quality.document_quality(spark, sf).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([[a > b for b in bad] for a in good]) > 0.97
    model = quality.learn_quality(docs, labels.limit(0), known=("number",))
    assert {r.score for r in quality.score_quality(docs, model, known=("number",)).collect()} == {0.5}


def test_quality_is_learned_from_whole_texts(spark):
    clean = prose(5, 20_000)
    assert len(clean) > 100_000
    rows = [(k, clean + (" #$%" * 20_000 if k % 2 else ""), 1.0, 1 - k % 2) for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number double, quality int")
    model = quality.learn_quality(docs.drop("quality"), docs.select("doc_id", "quality"), known=("number",))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model, known=("number",)).collect()}
    assert min(scores[k] for k in range(0, 8, 2)) > 0.5 > max(scores[k] for k in range(1, 8, 2)), scores


def test_interactions_equal_the_sum_over_pairs():
    draw = np.random.default_rng(3)
    model = quality.FactorisationMachine(0.3, draw.normal(size=(quality.BUCKETS, 1 + quality.FACTORS)),
                                         draw.normal(size=(2, 1 + quality.FACTORS)))
    words, others = np.array([5, 9, 5]), np.array([[0.5, 2.0]])
    features = [(model.words[w], 1 / 3) for w in words] + [*zip(model.others, others[0], strict=True)]
    total = 0.3 + sum(v[0] * x for v, x in features)
    total += sum(a[1:] @ b[1:] * x * y for i, (a, x) in enumerate(features) for b, y in features[:i])
    assert model.scores(words, np.array([3]), others)[0] == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-4)


def test_digest_columns(spark, sf):
    row = exact.document_repeats(spark, sf).where("doc_id = 5").first()
    text = spark.read.parquet(f"{sf}/documents.parquet").where("doc_id = 5").first().text
    assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
