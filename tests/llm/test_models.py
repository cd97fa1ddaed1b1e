"""Encoding, packing, archive, search and learned scores on small rows."""

import math
import os
import random
import zlib
from decimal import Decimal

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from vitrina.llm.language import LanguageModel, identify_language, train_language, word_log_likelihood
from vitrina.llm.neighbours import nearest
from vitrina.llm.packing import best_fit, pack, packed_sequences, token_pieces
from vitrina.llm.pieces import PieceModel, encode_and_decode
from vitrina.llm.quality import score_quality, train_quality
from vitrina.llm.warc import read_archive, write_archive

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabularies = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
TEXTS = [None, "", " ", "a  b ", "Ünïcode \n\t tabs.", "日本語 text 🙂", "x" * 5000, "The cat's hat, isn't it?", "▁ under ▁▁",
         "word " * 3000, "\x00 nul", "<s> </s> <0x41>"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "null id", 1)],
                                 "doc_id long, text string, ids int")


@needs_vocabularies
def test_pieces_equal_the_library(odd_docs):
    library = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    for row in encode_and_decode(odd_docs, f"{FOLDER}/piece_bpe_32k.model").filter("doc_id is not null").collect():
        ids = library.encode(TEXTS[row.doc_id] or "")
        assert (row.ids, row.decoded) == (ids, library.decode(ids))


@needs_vocabularies
def test_any_text_encodes_like_the_library():
    model = PieceModel(f"{FOLDER}/piece_bpe_32k.model")

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.one_of(st.sampled_from("aethn  ▁'"), st.characters(codec="utf-8")), max_size=40))
    def check(text):
        ids = [i for unit in model.units(text) for i in model.encode_unit(unit)]
        assert ids == model.library.encode(text)
        assert model.decode(ids) == model.library.decode(ids)

    check()


@needs_vocabularies
def test_packing(odd_docs):
    file = f"{FOLDER}/word_bpe_49k.json"
    rows = pack(token_pieces(odd_docs, file, with_ids=True), cell_rows=4)
    found = rows.orderBy("doc_id", "piece").collect()
    library = tokenizers.Tokenizer.from_file(file)
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = [r for r in found if r.doc_id == i]
        assert [x for r in own for x in r.ids] == ids
        assert [r.ids_crc32 for r in own] == [
            zlib.crc32(np.array(ids[k:k + 2048], "<u4").tobytes()) for k in range(0, len(ids), 2048)]
    sequences = {r.sequence_id: r.ids for r in packed_sequences(rows).collect()}
    assert all(len(ids) <= 2048 for ids in sequences.values())
    for r in found:
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == r.ids
    assert sum(map(len, sequences.values())) == sum(r.length for r in found)
    assert pack(token_pieces(odd_docs.limit(0), file)).count() == 0


@needs_vocabularies
def test_pipeline_returns_token_ids(spark, odd_docs):
    rows = corpus_pipeline.pack_sequences(spark, odd_docs, "")
    library = tokenizers.Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    found = rows.filter("doc_id is not null").orderBy("doc_id", "piece").collect()
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [x for r in found if r.doc_id == i for x in r.ids] == ids
    sequences = {r.sequence_id: r.ids for r in packed_sequences(rows).collect()}
    assert all(sequences[r.sequence_id][r.offset:r.offset + r.length] == r.ids for r in found)


def test_best_fit_fills_the_fullest_bin():
    bins, offsets = best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_archive_round_trip(spark, tmp_path):
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "other", 6: "<p>é</p>"}
    pages = spark.createDataFrame([(i, None if i == 5 else f"http://x/{i}\r\nbad", h, "d") for i, h in html.items()],
                                  "page_id long, url string, html string, digest string")
    write_archive(pages, str(tmp_path / "archive"))
    rows = {r.page_id: r for r in read_archive(spark, str(tmp_path / "archive")).collect()}
    assert {i: bytes(r.payload).decode() for i, r in rows.items()} == {i: h or "" for i, h in html.items()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None, 6: 1}
    for i, row in rows.items():
        head, _, block = bytes(row.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert fields["WARC-Type"] == row.record_type == ("revisit" if row.refers_to else "response")
        assert int(fields["Content-Length"]) == len(block) - 4
        assert ("WARC-Target-URI" in fields) == (i != 5)
    write_archive(pages, str(tmp_path / "large-only"), min_revisit_bytes=100)
    assert read_archive(spark, str(tmp_path / "large-only")).filter("record_type = 'revisit'").count() == 0


def test_nearest_equals_brute_force(spark):
    made = random.Random(3)
    vectors = {i: [made.choice([-1.0, 0.5, 2.0]) for _ in range(4)] for i in range(300)}  # many ties
    odd = [(1000, None), (1001, [0.0] * 4), (1002, [1.0, None, 0.0, 0.0]), (1003, [math.nan] * 4), (None, [1.0] * 4), (1004, [])]
    table = spark.createDataFrame([*vectors.items(), (0, vectors[0]), *odd], "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, k=7, block_rows=64).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 20):
        scores = {i: sum(a * b for a, b in zip(vectors[q], v)) for i, v in vectors.items() if i != q}
        assert found[q] == sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:7]
    assert len(found) == 15


def test_word_likelihood_sums_all_segmentations():
    model = LanguageModel(("x",), {"▁": (0.1,), "a": (0.2,), "b": (0.3,), "ab": (0.05,), "▁a": (0.01,)}, 2)
    expected = 0.1 * 0.2 * 0.3 + 0.1 * 0.05 + 0.01 * 0.3
    assert word_log_likelihood("ab", model)[0] == pytest.approx(math.log(expected), rel=1e-4)


@needs_vocabularies
def test_long_words_are_scored_whole():
    """Every word is long enough for its probability to need scaling."""
    pieces = {"a": (0.1, 0.1), "aaa": (1e-3, 1e-3), "xyz": (1e-2, 1e-9), "▁": (0.5, 0.5)}
    model = LanguageModel(("l", "m"), pieces, 3)
    for before in (0, 36, 37, 38, 39, 40, 2000):
        word = "a" * before + "xyz" + "a" * 700
        total = [[Decimal(1)], [Decimal(1)]]
        for end in range(1, len(word) + 2):
            text = "▁" + word
            for k, own in enumerate(total):
                own.append(own[-1] * Decimal("1e-7") + sum(
                    (own[start] * Decimal(pieces[text[start:end]][k]) for start in range(max(0, end - 3), end)
                     if text[start:end] in pieces), Decimal(0)))
        found = word_log_likelihood(word, model)
        assert found == pytest.approx([float(own[-1].ln()) for own in total], rel=1e-9)
        assert found[0] - found[1] > 10


def test_language(spark, odd_docs):
    words = {"en": "the house is small and the dog is old", "de": "das haus ist klein und der hund ist alt"}
    made = random.Random(2)
    rows = [(i, " ".join(made.choices(text.split(), k=12)), lang) for i in range(60) for lang, text in words.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language(docs.filter("doc_id < 40"), f"{FOLDER}/piece_bpe_32k.model")
    told = identify_language(docs.withColumn("doc_id", F.struct("doc_id", "lang").cast("string")), model).collect()
    assert all(r.lang_pred in r.doc_id and r.score > 0.5 for r in told)
    odd = {r.doc_id: r.lang_pred for r in identify_language(odd_docs, model).collect()}
    assert [odd[i] for i in (0, 1, 2)] == ["und"] * 3 and odd[3] in ("en", "de")


def test_quality(spark, odd_docs):
    made = random.Random(4)
    word = lambda: "".join(made.choices(["ka", "lo", "mi", "ne", "tu"], k=3))  # noise is made up for the test
    rows = [(i, " ".join(word() + ("###" if i % 2 else "") for _ in range(60)), 1 - i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs.filter("doc_id < 200"))).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 0) for i in range(200, 300))
    one_class = train_quality(docs.filter("quality = 1"))
    assert all(0 <= r.score <= 1 for r in score_quality(odd_docs, one_class).collect())


def test_copies_do_not_change_the_quality_model(spark):
    made = random.Random(6)
    rows = [(" ".join(made.choices(["ka", "lo", "mi", "ne", "tu"], k=60)), i % 2) for i in range(300)]
    docs, copies = (spark.createDataFrame(r, "text string, quality int") for r in (rows, rows + rows[:1] * 600))
    assert train_quality(copies, max_texts=100) == train_quality(docs, max_texts=100)


def test_quality_learns_from_whole_texts(spark):
    made = random.Random(7)
    start = "An opening that all texts share. " * 1000
    text = lambda i, n: " ".join("".join(made.choices("kalomine" if i % 2 else "trugsbop", k=6)) for _ in range(n))
    docs = spark.createDataFrame([(start + text(i, 3000), i % 2) for i in range(60)], "text string, quality int")
    short = spark.createDataFrame([(i, text(i, 300)) for i in range(20)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_quality(short, train_quality(docs)).collect()}
    assert min(scores[i] for i in range(1, 20, 2)) > max(scores[i] for i in range(0, 20, 2))
