"""Text quality by positive-unlabelled learning.

Only documents marked as good are trusted. All other text counts as an unlabelled mix of good and bad, in which the
share of good documents (the class prior) is estimated. A small network is then fitted by the non-negative unbiased
risk: the loss that unlabelled text would have as bad, less what its good part accounts for, but never below zero.

The features describe a whole text: word lengths, repetition, kinds of characters. They depend on the text alone.
Null and empty texts have the features of a text without words and are scored like any other. If no document is
marked as good, every score is 0. Columns that the functions don't name are ignored."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.llm.language import held_out
from genesieve.llm.storage import saved
from genesieve.llm.text import as_bytes, id_and_text, run_hashes, slices, split_words

#: About so many documents at most are drawn for training as trusted good text and as unlabelled text.
TRUSTED = 5_000
UNLABELLED = 15_000
HIDDEN = 16
STEPS = 1_500

_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
_KINDS = np.stack([
    np.array([65 <= b < 91 for b in range(256)]),
    np.array([48 <= b < 58 for b in range(256)]),
    np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)]),
    np.arange(256) == 10,
    np.arange(256) >= 128,
])


def _sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return (total[end] - total[start]).astype(float)


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct keys of each of n owners."""
    order = np.argsort(keys ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), kind="stable")
    keys, owner = keys[order], owner[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=n).astype(float)


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row of features per text."""
    words = split_words(texts)
    n, count, owner = len(texts), np.maximum(words.counts, 1), words.document
    hashes = words.hashes()
    length = (words.end - words.start).astype(float)
    sizes = np.array([len(t) if t else 0 for t in texts])
    begin = 1 + np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
    pairs = run_hashes(hashes, 2)
    inner = owner[1:] == owner[:-1]
    same = inner & (hashes[1:] == hashes[:-1])
    letters = _sums(_LETTER[words.data], words.start, words.end)
    last, before = words.data[words.end - 1], words.data[np.maximum(words.end - 2, 0)]
    mean = lambda x: np.bincount(owner, x, minlength=n) / count
    kinds = [_sums(k[words.data], begin, begin + sizes) / np.maximum(sizes, 1) for k in _KINDS]
    average = mean(length)
    return np.stack([
        np.log1p(words.counts), average, np.sqrt(np.maximum(mean(length**2) - average**2, 0)), mean(letters == 0),
        mean(~_LETTER[last] & ~_LETTER[before]), mean(letters / length),
        np.bincount(owner[1:][same], minlength=n) / count,
        _distinct(hashes, owner, n) / count, _distinct(pairs[inner], owner[1:][inner], n) / count, *kinds,
    ], 1).astype(np.float32)


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = text_features(as_bytes(batch.column("text")))
        values = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], pa.array(rows.ravel()))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "features": values})


@dataclass
class Scorer:
    """Standardisation and weights of a network with one hidden layer."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(np.clip((x - self.centre) / self.scale, -6, 6) @ w1 + b1) @ w2 + b2


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float | None, seed: int = 5) -> Scorer:
    """Minimise the non-negative risk for a class prior; without one, separate trusted from unlabelled text.

    When the estimated risk of bad text falls below zero, the step goes the other way to undo the overfitting."""
    rng = np.random.default_rng(seed)
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    d = trusted.shape[1]
    model = Scorer(centre, scale, [rng.standard_normal((d, HIDDEN)) / np.sqrt(d), np.zeros(HIDDEN), rng.standard_normal(HIDDEN) / 4, np.zeros(1)])
    p, u = (np.clip((x - centre) / scale, -6, 6) for x in (trusted, unlabelled))
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights]
    for step in range(1, STEPS + 1):
        x = np.concatenate([p[rng.integers(0, len(p), 256)], u[rng.integers(0, len(u), 512)]])
        w1, b1, w2, b2 = model.weights
        hidden = np.tanh(x @ w1 + b1)
        good = _sigmoid(hidden @ w2 + b2)
        slope = np.zeros(len(x))  # of the risk by the score; the logistic loss has slope good - 1 as good, good as bad
        if prior is None:
            slope[:256], slope[256:] = (good[:256] - 1) / 256, good[256:] / 512
        else:
            loss_as_bad = -np.log1p(-np.minimum(good, 1 - 1e-9))
            risk = loss_as_bad[256:].mean() - prior * loss_as_bad[:256].mean()
            if risk >= 0:
                slope[:256], slope[256:] = (prior * (good[:256] - 1) - prior * good[:256]) / 256, good[256:] / 512
            else:
                slope[:256], slope[256:] = prior * good[:256] / 256, -good[256:] / 512
        into = slope[:, None] * w2 * (1 - hidden**2)
        for w, g, (m, v) in zip(model.weights, (x.T @ into, into.sum(0), hidden.T @ slope, slope.sum(keepdims=True)), moments):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good text in the unlabelled sample.

    A scorer is fitted on one half of both samples. Over the other half, the share of unlabelled text above a score,
    divided by that of trusted text, is smallest where hardly anything but good text scores so high; there it is the
    prior. A margin for chance keeps thresholds with few documents from deciding."""
    model = fit(trusted[::2], unlabelled[::2], None)
    p, u = np.sort(model(trusted[1::2])), np.sort(model(unlabelled[1::2]))
    if not len(p) or not len(u):
        return 0.5
    above = lambda scores: 1 - np.searchsorted(scores, p) / len(scores)
    margin = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(p)) + 1 / np.sqrt(len(u)))
    at = np.argmin((above(u) + margin) / np.maximum(above(p), 1e-9))
    return float(np.clip(above(u)[at] / max(above(p)[at], 1e-9), 0.02, 0.98))


def _sample(rows: DataFrame, most: int) -> np.ndarray:
    n = rows.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_003)) / 1_000_003
    found = sorted(rows.where(draw < min(1.0, most / max(n, 1))).collect(), key=lambda r: r["doc_id"])
    return np.array([r["features"] for r in found], float)


def _score_batches(model: Scorer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": _sigmoid(model(values)).astype(float)})

    return run


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Probability that each document is good, learnt from the ids in ``trusted`` and from all of ``docs``."""
    features = saved(id_and_text(docs).mapInArrow(_feature_batches, "doc_id long, features array<float>"), "text_features")
    good = _sample(features.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi"), TRUSTED)
    if len(good) < 2:
        return features.select("doc_id", F.lit(0.0).alias("score"))
    mixed = _sample(features, UNLABELLED)
    return features.mapInArrow(_score_batches(fit(good, mixed, estimate_prior(good, mixed))), "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; the labels of a third of the documents are never used."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where((F.col("quality") == 1) & ~held_out(3, 1))
    scored = score_quality(spark.read.parquet(f"{base_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
