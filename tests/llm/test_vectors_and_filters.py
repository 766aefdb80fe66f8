"""Vector search, whitening and the filter audit against brute force. All vectors, texts and labels are made up."""

import itertools
import re

import numpy as np
import pytest

from genesieve.llm import filter_audit, multi_index, whitening
from genesieve.llm.vectors import usable_vectors

VECTORS = "label int, vec_id long, embedding array<float>, score double, cells string"


def _table(spark, vectors, odd=()):
    """Rows with columns whose names the operators use themselves."""
    rows = [(0, i, None if v is None else [float(c) for c in v], 0.5, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows + [(1, 10_000 + i, v, None, None) for i, v in enumerate(odd)], VECTORS)


#: Null, empty, short, zero, and with a null or non-finite component.
ODD = [None, [], [1.0, 2.0], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] + [1.0] * 7, [float("inf")] + [1.0] * 7]


def test_usable_vectors(spark):
    found = usable_vectors(_table(spark, np.ones((3, 8)), ODD))
    assert sorted(r.vec_id for r in found.collect()) == [0, 1, 2, 10_003]
    assert usable_vectors(_table(spark, [])).count() == 0


@pytest.mark.parametrize("clustered", [False, True])
def test_multi_index_recall(spark, clustered):
    rng = np.random.default_rng(1)
    v = rng.standard_normal((1500, 8))
    if clustered:
        v = 6 * rng.standard_normal((20, 8))[rng.integers(0, 20, len(v))] + v
    v = (v * rng.uniform(0.1, 9, (len(v), 1))).astype(np.float32)
    v[700:] = np.where(np.arange(800)[:, None] < 500, v[7], v[700:])  # a third of all rows are copies
    table = _table(spark, v, ODD)
    found = multi_index.nearest_vectors(table, table.where("vec_id % 10 = 7 or vec_id >= 10000")).collect()
    v = v.astype(float)
    u = v / np.linalg.norm(v, axis=1)[:, None]
    met = 0
    by_query = {q: sorted(rows) for q, rows in itertools.groupby(sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found), lambda r: r[0])}
    assert set(by_query) == set(range(7, 1500, 10))
    for q, rows in by_query.items():
        score = u @ u[q]
        score[q] = -9
        assert [r[1] for r in rows] == [1, 2, 3, 4, 5] and q not in {r[2] for r in rows}
        assert np.allclose([r[3] for r in rows], score[[r[2] for r in rows]], atol=1e-14, rtol=0)
        met += (np.array([r[3] for r in rows]) >= np.sort(score)[-5] - 1e-9).sum()
    assert met >= 0.9 * 5 * len(by_query)
    # copies tie, and the smallest ids win
    assert [r[2] for r in by_query[7]] == [700, 701, 702, 703, 704]


def test_multi_index_crosses_shards(spark, monkeypatch):
    """Few vectors to a shard and few queries to a block change nothing: all cells are visited here."""
    monkeypatch.setattr(multi_index, "MET", 1.0)
    v = np.random.default_rng(2).standard_normal((120, 4)).astype(np.float32)
    v[40:80] = v[0]
    table = _table(spark, v)
    rows = lambda: sorted(map(tuple, multi_index.nearest_vectors(table, table, 3).collect()))
    whole = rows()
    monkeypatch.setattr(multi_index, "SHARD", 7)
    monkeypatch.setattr(multi_index, "QUERIES", 50)
    assert len(whole) == 360 and rows() == whole


def test_multi_index_small_tables(spark):
    assert multi_index.nearest_vectors(_table(spark, [], ODD[:2]), _table(spark, [])).count() == 0
    few = _table(spark, np.eye(8)[:3] + 1)
    found = multi_index.nearest_vectors(few, few).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    twice = few.unionByName(few)
    assert sorted(r.vec_id for r in multi_index.nearest_vectors(twice, twice).where("query_id = 0").collect()) == [1, 1, 2, 2]


def test_visits_cells_by_distance():
    rng = np.random.default_rng(3)
    first, second, size = rng.uniform(size=9), rng.uniform(size=7), rng.integers(0, 4, 63)
    order = [c for c in np.argsort((first[:, None] + second).ravel()) if size[c]]
    for least in (1, 20, 1000):
        stop = next((n + 1 for n in range(len(order)) if size[order[: n + 1]].sum() >= least), len(order))
        assert multi_index.visit(first, second, size, least) == order[:stop]


def test_whitening(spark):
    rng = np.random.default_rng(4)
    v = rng.standard_normal((400, 8)) @ rng.standard_normal((8, 8))
    v[:, 7] = v[:, 0]  # one direction without variance
    v[100:250] = v[3]
    table = whitening.on_grid(_table(spark, v.astype(np.float32), ODD))
    model = whitening.fit_whitening(table, 16)
    rows = sorted(whitening.whiten(table, model).collect())
    x = np.floor(64 * v.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    x = np.vstack([x, np.full(8, 1_000_000)])  # the zero vector takes part
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    value, vector = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    assert model.n == n and (model.total == total).all() and model.components.shape == (8, 7)
    assert np.allclose(model.variance, value[:7], rtol=1e-10)
    assert np.allclose(model.explained, value[:7] / np.trace(covariance), rtol=1e-10) and model.identity_error < 1e-9
    expected = ((n * x - total) / n) @ vector[:, :7] / np.sqrt(value[:7])
    found = np.array([r.whitened for r in rows])
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-8)
    assert [r.deviation for r in rows] == np.square(n * x - total).sum(1).tolist()


def test_whitening_without_variance(spark):
    assert whitening.fit_whitening(whitening.on_grid(_table(spark, []))) is None
    same = whitening.on_grid(_table(spark, np.ones((5, 8))))
    model = whitening.fit_whitening(same)
    assert model.n == 1 and not len(model.variance)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, model).collect()] == [(0, [])] * 5


def test_deviation_beyond_64_bits_is_null(spark):
    table = whitening.on_grid(_table(spark, [[3e7, 0.0], [-3e7, 0.0]]))
    assert {r.deviation for r in whitening.whiten(table, whitening.fit_whitening(table)).collect()} == {None}


@pytest.mark.parametrize("size,k", [(40, 6), (3, 16), (150, 16)])
def test_eigenpairs(size, k):
    a = np.random.default_rng(size).standard_normal((2 * size, size)) * 0.95 ** np.arange(size)
    a = a.T @ a
    value, vector = whitening.leading_eigenpairs(lambda block: a @ block, size, k)
    assert np.allclose(value, np.linalg.eigvalsh(a)[::-1][:k], rtol=1e-11)
    assert np.abs(a @ vector - vector * value).max() < 1e-12 * value[0]


def _audit(docs, labels):
    """Every order of the filters, run one after the other."""
    texts = {i: text or "" for i, text, _ in docs}
    fails = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(t == text and j < i for j, t in texts.items()),
        }
        fails[i] = {letter for letter, failed in tests.items() if failed}
    good, toxic = ({i for i, *flags in labels if flags[at] == 1} for at in (0, 1))
    rows = {}
    for part in {source or "" for *_, source in docs}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = {i for i, _, source in docs if (source or "") == part}
            whole = set(left)
            for step, letter in enumerate(order, 1):
                failing = {i for i in whole if letter in fails[i]}
                removed = failing & left
                only = sum(fails[i] == {letter} for i in whole)
                left -= removed
                shapley[letter] += len(removed)
                rows[part, order, step] = [len(left), len(removed), len(failing) - len(removed), only, len(removed & good), len(removed & toxic)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


def test_filter_audit(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", " \t\x0b\n", long, long + " #", "HELLO " * 250, "é" * 30, long + " x y", long.upper(), "A" + "b" * 49, "A" + "b" * 48, long + " |" * 300, "a" * 100_000, long]
    docs = [(i, text, [None, "", "web", "books"][i % 4]) for i, text in enumerate(texts * 3)]
    labels = [(i, i % 2, (i // 2) % 3 - 1 if i % 5 else None) for i in range(0, 40, 3)]
    table = spark.createDataFrame([(*d, 1, b"x") for d in docs], "doc_id long, text string, source string, mask int, digest binary").repartition(5)
    cells = filter_audit.failure_cells(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {tuple(r[:3]): list(r[3:]) for r in filter_audit.interactions(cells).collect()}
    assert found == _audit(docs, labels)
    assert filter_audit.interactions(filter_audit.failure_cells(table.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int"))).count() == 0
