"""Language identification with a small byte-level convolutional network.

The network reads fixed windows of bytes. Filters of several widths slide over byte embeddings, each keeps its
largest response in the window, and a softmax layer turns these into one probability per language. It is trained
here, in numpy, on a bounded sample of labelled text. A document's prediction averages all of its windows, so the
whole text counts.

Texts that are null or hold no letter get the language ``und`` with score 0. So does every text if there is nothing
to learn from. Columns other than ``doc_id``, ``text`` and (for training) ``lang`` are ignored."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.llm.text import as_bytes, id_and_text, slices

WINDOW = 256
#: Bytes that the filters span; at most four.
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 8
#: About so many labelled documents of each language are read for training, and so many characters of each.
DOCUMENTS_PER_LANGUAGE = 800
CHARACTERS_PER_DOCUMENT = 512
EPOCHS = 5
UNDETERMINED = "und"
#: How far a score must be on the way from an even guess to certainty for a text to have a language. Low enough to keep
#: all of 2,499 held-out texts in four languages: the limit is 0.2875 there, and their least score was 0.326.
CERTAINTY = 0.05

#: ASCII letters count the same in either case.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


@dataclass
class ByteNetwork:
    """Weights: byte embeddings, one filter bank per width, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    banks: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    offset: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.banks, *self.biases, self.dense, self.offset]

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Largest response of each filter in each window; per width also the unfolded input and where it was largest."""
        x = self.embedding[padded(windows)]
        pooled, trace = [], []
        for width, bank, bias in zip(WIDTHS, self.banks, self.biases):
            spread = np.concatenate([x[:, k : k + windows.shape[1]] for k in range(width)], axis=2)
            out = (spread.reshape(-1, bank.shape[0]) @ bank).reshape(*windows.shape, -1)
            at = out.argmax(1)
            pooled.append(np.maximum(np.take_along_axis(out, at[:, None], 1)[:, 0] + bias, 0))
            trace.append((spread, at))
        return np.concatenate(pooled, 1), trace

    def predictor(self) -> Callable[[np.ndarray], np.ndarray]:
        """The same network as a function from windows to probabilities. The responses of all filters to each pair of
        bytes are worked out beforehand, so a position costs two look-ups and one addition."""
        reach = max(WIDTHS)
        kernel = np.concatenate([np.pad(b.reshape(w, EMBEDDING, -1), ((0, reach - w), (0, 0), (0, 0))) for w, b in zip(WIDTHS, self.banks)], 2)
        byte = [self.embedding @ k for k in kernel]
        near, far = ((byte[k][:, None] + byte[k + 1][None]).reshape(1 << 16, -1) for k in (0, 2))
        bias = np.concatenate(self.biases)

        def probabilities(windows: np.ndarray, batch: int = 16) -> np.ndarray:
            pooled = np.empty((len(windows), len(bias)), np.float32)
            for i in range(0, len(windows), batch):
                x = padded(windows[i : i + batch]).astype(np.int64)
                pair = (x[:, :-1] << 8) | x[:, 1:]
                out = near.take(pair[:, :-2], 0)
                out += far.take(pair[:, 2:], 0)
                pooled[i : i + batch] = out.max(1)
            return softmax(np.maximum(pooled + bias, 0) @ self.dense + self.offset)

        return probabilities


def padded(windows: np.ndarray) -> np.ndarray:
    """Windows with case folded and zeros behind, so that every filter has a response at every byte."""
    return np.pad(_FOLD[windows], ((0, 0), (0, max(WIDTHS) - 1)))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of WINDOW bytes, and the text each row is from. The last row of a text ends with it; a text
    shorter than a window is padded with zeros."""
    length = np.array([len(t) for t in texts], np.int64)
    rows = np.maximum(1, -(-length // WINDOW))
    owner = np.repeat(np.arange(len(texts)), rows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    padded = np.maximum(length, WINDOW)
    begin = np.cumsum(padded) - padded
    data = np.frombuffer(b"".join(t.ljust(WINDOW, b"\0") for t in texts), np.uint8)
    start = begin[owner] + np.minimum(nth * WINDOW, padded[owner] - WINDOW)
    return data[start[:, None] + np.arange(WINDOW)], owner


def train(texts: list[bytes], languages: list[str], seed: int = 7) -> ByteNetwork:
    """Fit a network by minibatch gradient descent (Adam) on cross-entropy, each language weighing the same."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    windows, owner = cut_windows(texts)
    label = np.searchsorted(names, languages)[owner]
    weight = (len(label) / (len(names) * np.bincount(label, minlength=len(names))))[label].astype(np.float32)
    init = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    net = ByteNetwork(
        names, init(256, EMBEDDING) * 8, [init(w * EMBEDDING, FILTERS) for w in WIDTHS],
        [np.zeros(FILTERS, np.float32) for _ in WIDTHS], init(len(WIDTHS) * FILTERS, len(names)), np.zeros(len(names), np.float32),
    )
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    step, size = 0, 64
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), size):
            pick = order[i : i + size]
            step += 1
            for p, g, (m, v) in zip(net.parameters(), gradients(net, windows[pick], label[pick], weight[pick]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def gradients(net: ByteNetwork, windows: np.ndarray, label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    pooled, trace = net.responses(windows)
    error = softmax(pooled @ net.dense + net.offset)
    error[np.arange(len(label)), label] -= 1
    error *= weight[:, None] / len(label)
    back = (error @ net.dense.T) * (pooled > 0)
    embedding = np.zeros_like(net.embedding)
    banks, biases = [], []
    row, seen = np.arange(len(label))[:, None], padded(windows)
    for k, (width, bank) in enumerate(zip(WIDTHS, net.banks)):
        spread, at = trace[k]
        own = back[:, k * FILTERS : (k + 1) * FILTERS]
        banks.append(np.einsum("bf,bfd->df", own, spread[row, at]))
        biases.append(own.sum(0))
        into = own[:, :, None] * bank.T[None]
        for j in range(width):
            np.add.at(embedding, seen[row, at + j], into[:, :, j * EMBEDDING : (j + 1) * EMBEDDING])
    return [embedding, *banks, *biases, pooled.T @ error, error.sum(0)]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def training_sample(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> tuple[list[bytes], list[str]]:
    """A stretch of each of about ``per_language`` documents in each language, chosen by a hash of the id."""
    labelled = id_and_text(labelled, F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])[F.col("lang")]
    draw = lambda seed: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    begin = 1 + F.floor(draw(2) * F.greatest(F.lit(0), F.length("text") - CHARACTERS_PER_DOCUMENT)).cast("int")
    rows = labelled.where(draw(1) < share).select("lang", F.col("text").substr(begin, F.lit(CHARACTERS_PER_DOCUMENT)).alias("text"), "doc_id")
    rows = sorted(rows.collect(), key=lambda r: r["doc_id"])
    return [r["text"].encode() for r in rows], [r["lang"] for r in rows]


def _predict(net: ByteNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probabilities = net.predictor()
        for batch in slices(batches, limit=1 << 20):
            known = np.array(batch.column("has_letter").to_pylist(), bool)
            texts = as_bytes(batch.column("text"))
            best, score = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            if known.any():
                windows, owner = cut_windows([t for t, k in zip(texts, known) if k])
                cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                mean = np.add.reduceat(probabilities(windows).astype(float), cuts) / np.bincount(owner)[:, None]
                best[known] = np.array(net.languages, object)[mean.argmax(1)]
                score[known] = np.minimum(mean.max(1), 1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(best, pa.string()), "score": score})

    return run


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every document with a network trained on ``labelled`` (doc_id, text, lang)."""
    return _identified(docs, *training_sample(labelled))


def without_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The ids of documents in which no language can be told: those without a letter, and those whose score is hardly
    better than an even guess. If there is nothing to learn from, only the former."""
    texts, languages = training_sample(labelled)
    if not texts:
        return id_and_text(docs).where(~has_letter(F.col("text"))).select("doc_id")
    even = 1 / len(set(languages))
    return _identified(docs, texts, languages).where(F.col("score") < even + CERTAINTY * (1 - even)).select("doc_id")


def _identified(docs: DataFrame, texts: list[bytes], languages: list[str]) -> DataFrame:
    docs = id_and_text(docs, has_letter(F.col("text").cast("string")).alias("has_letter"))
    if not texts:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.mapInArrow(_predict(train(texts, languages)), "doc_id long, lang_pred string, score double")


def held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training: a fixed share, by the CRC-32 of its id in decimal."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is never trained on."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = identify_languages(docs, docs.where(~held_out(4, 2)))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
