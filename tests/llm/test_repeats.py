"""Repeated text, near duplicates and benchmark passages against brute force on texts made up here."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from genesieve.llm import decontaminate, neardup, passages, substrings
from genesieve.llm.runindex import RunIndex
from genesieve.llm.storage import saved

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed=4):
    """Sources, exact copies, edited copies, quotes of one another, and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    sources = [[word() for _ in range(rng.randint(60, 160))] for _ in range(6)]
    texts = [None, "", "  \n", "one", "one two", "x" * 200, "x" * 49, "ab " * 400, "A\0b " * 60]
    for s in sources:
        texts += [" ".join(s)] * 3
        for _ in range(6):
            edited = list(s)
            for _ in range(rng.randint(1, 4)):
                edited[rng.randrange(len(edited))] = word()
            texts.append(rng.choice([" ", "\n"]).join(edited))
        texts.append(" ".join(rng.choice(sources)[10:60] + [word() for _ in range(30)]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 - 5, t, "clash", 1, 2) for i, t in enumerate(made_up_texts())]
    # columns with names that the operators use themselves
    return spark.createDataFrame(rows, "doc_id long, text string, key string, block int, part int").repartition(3).cache()


def as_dict(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_run_index_finds_the_smallest_owner():
    rng = random.Random(3)
    for _ in range(100):
        strings = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 14))) for _ in range(rng.randint(1, 12))]
        owners, length = np.array([rng.randint(0, 99) for _ in strings]), rng.randint(2, 6)
        want = [[min(o for t, o in zip(strings, owners.tolist()) if s[i : i + length] in t) for i in range(len(s) - length + 1)] for s in strings]
        assert [f.tolist() for f in RunIndex(strings, owners, length).smallest_owners()] == want


@pytest.mark.parametrize("crowded", [substrings.CROWDED, 4])
def test_repeated_bytes(docs, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    seen, want = {}, {}
    for r in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        data = (r["text"] or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 49):
            if seen.setdefault(data[i : i + 50], r["doc_id"]) < r["doc_id"]:
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[r["doc_id"]] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    got = as_dict(substrings.remove_repeated_bytes(docs), "n_bytes", "n_removed", "n_spans", "kept")
    assert {k: (*v[:3], bytes(v[3])) for k, v in got.items()} == want


def test_anchors_do_not_depend_on_the_parts_that_are_hashed_at_a_time(monkeypatch):
    data = np.random.default_rng(5).integers(97, 101, 3000, dtype=np.uint8).tobytes().decode()
    table = pa.table({"doc_id": [1, 2, 3], "text": [data[:1200], data[1200:], data[:70]]})
    found = []
    for size in (1 << 14, 64, 1):
        monkeypatch.setattr(substrings, "IN_CACHE", size)
        block = substrings._Block(table, pa.table({"copy": pa.array([], pa.int64())}))
        found.append([x.tolist() for x in (block.key, block.owner, block.begin, block.end)])
    assert found[0] == found[1] == found[2] and set(found[0][1]) == {0, 1, 2}


def test_surroundings_of_a_common_passage_are_not_compared_in_one_place(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWDED", 20)
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = letters(300)
    docs = substrings.in_blocks(spark.createDataFrame([(i, letters(60) + passage + letters(60)) for i in range(200)], "doc_id long, text string"))
    around = substrings.shared_surroundings(docs, saved(substrings.whole_copies(docs), "copies"))
    assert 0 < around.groupBy("key").agg(F.countDistinct(F.coalesce("bytes", F.lit(b""))).alias("n")).agg(F.max("n")).first()[0] <= 20


def test_repeated_passages(docs):
    words = {r["doc_id"]: WORD.findall(r["text"] or "") for r in docs.collect()}
    count = {}
    for w in words.values():
        for i in range(len(w) - 34):
            count[tuple(w[i : i + 35])] = count.get(tuple(w[i : i + 35]), 0) + 1
    want = {}
    for doc, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if count[tuple(w[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        want[doc] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    assert as_dict(passages.remove_repeated_passages(docs), "n_words", "n_removed", "kept_text") == want


@pytest.mark.parametrize(("words", "percent", "part"), [(3, 85, 400), (5, 80, 400), (3, 85, 4)])
def test_near_duplicates(docs, monkeypatch, words, percent, part):
    """Also with parts so small that regions are crowded."""
    monkeypatch.setattr(neardup, "PART", part)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for r in docs.collect():
        w = WORD.findall((r["text"] or "").translate(lower))
        sets[r["doc_id"]] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = as_dict(neardup.near_duplicates(docs, neardup.Rule(words, percent)), "n_shingles", "component_id")
    assert {d: n for d, (n, _) in got.items()} == {d: len(s) for d, s in sets.items()}
    assert {d: c for d, (_, c) in got.items()} == group


def test_near_duplicates_within_a_family_of_one_template(spark, monkeypatch):
    """Pairs of similar texts among many that share most of their words, but too few to be similar."""
    monkeypatch.setattr(neardup, "PART", 4)
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, rows = words(165), []
    for i in range(150):
        text = template + words(35)
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(text[:-15] + words(15)))]
    found = as_dict(neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), neardup.Rule(3, 85)), "component_id")
    assert found == {d: (d // 2 * 2,) for d, _ in rows}


def test_benchmark_passages_in_one_and_several_passes(spark, docs, monkeypatch):
    quotes = [" ".join(WORD.findall(t)[5:30]).upper() for t in made_up_texts()[9::10]]
    items = spark.createDataFrame([(i, q, "clash") for i, q in enumerate([*quotes, "one", None, "", "one"])], "item_id long, text string, n_words string")
    split = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    strings = {}
    for r in items.collect():
        w = split(r["text"])
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            strings.setdefault(tuple(w[i : i + n]), set()).add(str(r["item_id"]))
    want = {}
    for r in docs.collect():
        w, hit, found = split(r["text"]), set(), set()
        for n in {len(s) for s in strings}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in strings:
                    hit |= set(range(i, i + n))
                    found |= strings[tuple(w[i : i + n])]
        want[r["doc_id"]] = (len(w), len(hit), sorted(found))
    assert any(v[1] for v in want.values())
    for most in (50_000, 3):
        monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", most)
        assert as_dict(decontaminate.contamination(docs, items), "n_words", "n_hit", "items") == want


def test_empty_tables_give_empty_results(docs):
    none = docs.where(F.lit(False))
    for operator in (substrings.remove_repeated_bytes, passages.remove_repeated_passages, neardup.near_duplicates):
        assert operator(none).count() == 0
