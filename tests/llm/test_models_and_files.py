"""Packing, code search, archives, personal data and the trained models, on small rows made up here."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from genesieve.llm import codes, language, packing, personal, quality, tokens, warc
from genesieve.llm.text import slices
from genesieve.llm.tokens import WordEncoder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_words_encoded_apart_give_the_tokenizers_ids():
    with open(TOKENIZER, encoding="utf-8") as file:
        encode = WordEncoder(file.read())
    rng = random.Random(2)
    parts = ["it's", "'s", ".", "...", "é", "́", " ", "\n", "\t", "　", "Σας", "ΟΔΟΣ", "İ", "a1", "word.", "don't,", "ß", "😀", "’s", "\x1c", "ª."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(3000)]
    texts += [f"a {encode.mark} b{encode.mark}. {encode.mark.upper()}", encode.mark, "", " "]
    for some in (texts, texts[::-1]):  # the second time, words are known
        for text, ids in zip(some, encode(pa.array(some))):
            assert np.frombuffer(ids, "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert encode(pa.array([None, "a"]))[0] == b"" and encode(pa.array([], pa.string())) == []


def test_text_without_spaces_is_not_remembered(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as file:
        encode = WordEncoder(file.read())
    rng = random.Random(5)
    for _ in range(5):
        texts = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(1500)) for _ in range(20)]
        assert np.frombuffer(encode(pa.array(texts))[3], "<u4").tolist() == encode.tokenizer.encode(texts[3], add_special_tokens=False).ids
    assert not len(encode.known.words)
    monkeypatch.setattr(tokens, "REMEMBERED", 2000)
    for n in range(50):
        encode(pa.array([" ".join(f"w{n}x{i}" for i in range(20))]))
    assert encode.known.words.nbytes + encode.known.ids.nbytes < 4000


def test_text_operators_start_without_memory_of_earlier_tasks():
    def held():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    blocks = [b"x" * 50_000 for _ in range(4000)]
    blocks = blocks[-1:]  # the last one keeps the heap from shrinking
    before = held()
    assert len(list(slices(iter([pa.record_batch({"text": ["a", None]})])))) == 1
    assert before - held() > 100_000_000 and blocks


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(1)
    texts = [None, "", *(" ".join(rng.choice(["word", "tok.", "é", "12"]) for _ in range(rng.choice([3, 50, 900, 9000]))) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert [t for r in pieces for t in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert r["offset"] == sequences.get(r["sequence_id"], 0)
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= packing.SEQUENCE


def test_plan_holds_exactly_the_histogram():
    rng = np.random.default_rng(0)
    for _ in range(5):
        histogram = np.zeros(257, int)
        histogram[rng.integers(1, 257, 120)] = rng.integers(1, 3000)
        held = np.zeros(257, int)
        for lengths, times in packing.plan(histogram):
            assert sum(lengths) <= 256
            np.add.at(held, lengths, times)
        assert (held == histogram).all()


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 40))
    vectors = [(i, (centres[i % 8] + rng.standard_normal(40) * (i % 3)).tolist()) for i in range(700)]
    vectors += [(i, [1.0] * 40) for i in range(700, 760)] + [(800, None), (820, []), (840, [float("nan"), None, 1.0])]
    table = spark.createDataFrame([(*v, "clash") for v in vectors], "vec_id long, embedding array<double>, code string")
    found = {}
    for r in codes.nearest_codes(table, table.where("vec_id % 20 = 0"), 5).orderBy("vec_id", "rank").collect():
        found.setdefault(r["vec_id"], []).append((r["distance"], r["neighbour_id"]))
    bits = {i: np.array([(x or 0) > 0 for x in v] + [False] * (40 - len(v))) for i, v in vectors if v is not None}
    want = {i: sorted((int((bits[i] != b).sum()), j) for j, b in bits.items() if j != i)[:5] for i in bits if i % 20 == 0}
    assert found == want


def test_archives_round_trip_and_filters(spark, tmp_path):
    html = ["<p>é</p>", "a\r\n\r\nWARC/1.1\r\n", None, "", "<p>é</p>", "x" * 3_000_000, "a\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}%0A\n", h, 0) for i, h in enumerate(html)], "page_id long, url string, html string, digest int")
    path = f"file://{tmp_path}/archives"
    warc.write_archives(pages, path)
    rows = {r["record_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(html)
    for i, h in enumerate(html):
        r, data = rows[f"<urn:page:{i}>"], (h or "").encode()
        first = next(k for k, other in enumerate(html) if (other or "") == (h or ""))
        assert (r["record_type"], r["payload_length"]) == ("response" if first == i else "revisit", len(data))
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r["refers_to"] == (None if first == i else f"<urn:page:{first}>")
        assert first != i or bytes(r["payload"]) == data
        assert r["target_uri"] == (None if i == 2 else f"http://a/{i}%0A\n")
    again = warc.read_archives(spark, path).where("record_type = 'revisit' and refers_to is not null")
    assert again.count() == 3


def test_personal_data(spark):
    # addresses, numbers and keys made up for the test
    text = "mail a.b@c.example.org or call +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.300 10.1.2.3 password=b7db7aa4a5fcc78305 in version 20240101"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "plain words", "x")], "doc_id long, text string, spans string")
    hidden = {r["doc_id"]: r["text"] for r in personal.masked(docs).collect()}
    assert hidden[1] == "mail [EMAIL] or call [PHONE], card [CARD], host 10.0.0.300 [IP] password=[SECRET] in version 20240101"
    assert (hidden[2], hidden[3], hidden[4]) == (None, "", "plain words")


def test_masking_sends_no_text_to_other_tasks(corpus):
    hidden = personal.masked(corpus)
    assert "Exchange" not in hidden._jdf.queryExecution().executedPlan().toString()
    text = {r["doc_id"]: r["text"] for r in corpus.select("doc_id", "text").collect()}
    spans = personal.personal_spans(corpus).where("size(spans) > 0").collect()
    want = text | {r["doc_id"]: personal.mask(text[r["doc_id"]], [tuple(s) for s in r["spans"]]) for r in spans}
    assert {r["doc_id"]: r["text"] for r in hidden.collect()} == want


def test_patterns_match_plain_regular_expressions():
    rng = random.Random(1)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(5000):
        text = "".join(rng.choice(["a", "@", ".", "-", " ", "1", "256", "x.y", "é", "10.0.0.1", "a@b.c"]) for _ in range(rng.randint(0, 14)))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in personal.pattern_spans(text) if s[1] < 2] == sorted(want)


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").cache()


def test_languages_of_documents_not_learnt_from(corpus):
    kept = language.held_out(4, 2)
    found = language.identify_languages(corpus, corpus.where(~kept)).join(corpus.where(kept), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(spark, corpus):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {tuple(r) for r in language.identify_languages(odd, corpus).select("lang_pred", "score").collect()} == {("und", 0.0)}
    assert language.identify_languages(odd, corpus.where("false")).where("lang_pred = 'und'").count() == 3


def test_documents_without_labels_keep_their_place(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "12 !?", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_a_text_in_all_languages_at_once_has_none(spark, corpus):
    texts = [r["text"] for r in corpus.where("length(text) > 600").groupBy("lang").agg(F.min_by("text", "doc_id").alias("text")).collect()]
    mixed = "".join(t.encode("ascii", "ignore").decode()[:512] for t in texts)
    docs = spark.createDataFrame([(1, mixed), *((i, t) for i, t in enumerate(texts, 2))], "doc_id long, text string")
    assert [r["doc_id"] for r in language.without_language(docs, corpus).collect()] == [1]


def test_quality_of_documents_not_learnt_from(spark, corpus, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality is not null")
    kept = language.held_out(3, 1)
    found = quality.score_quality(corpus, labels.where((F.col("quality") == 1) & ~kept)).join(labels.where(kept), "doc_id")
    right = ((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("double")
    assert found.groupBy("quality").agg(F.avg(right).alias("r")).agg(F.min("r")).first()[0] > 0.9


def test_long_strings_are_judged_whole():
    # a made-up key behind a long run of letters
    (found,) = personal.candidates("k" * 400 + "1a2b3c4d", [])
    (start,) = personal.candidates("k" * 400 + "1", [])
    assert (found["start"], found["end"]) == (0, 408)
    assert found["votes"] != start["votes"]
