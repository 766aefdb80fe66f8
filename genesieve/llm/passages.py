"""Removal of passages that occur more than once in a corpus.

Every run of 35 words that occurs anywhere else is removed, wherever its copies are. Hashing all such runs would cost
several times the text, so a difference cover thins them out first: only runs of 15 words at certain positions modulo
21 are hashed. The positions are chosen so that two equal runs of 35 words, wherever they start, have such an anchor
at the same place within them. Only around anchors that occur twice are the full runs hashed and compared.

Documents are handled in blocks. A block names each of its anchors or runs once, however often it occurs there, so one
that most documents share is still one row per block.

Words are what lies between white space, unchanged. Null and empty texts have none. Only ``doc_id`` and ``text`` are
read."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genesieve.llm.text import Words, as_bytes, id_and_text, mix, run_hashes, split_words

RUN = 35
#: Any two residues modulo PERIOD have a common shift that moves both into COVER.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
ANCHOR = RUN - PERIOD + 1
DOCUMENTS_PER_BLOCK = 1_000

KEYS = "block int, key long, check long, n int"


def _block_words(table: pa.Table) -> tuple[Words, np.ndarray]:
    words = split_words(as_bytes(table.column("text").combine_chunks()))
    return words, words.hashes()


def _runs_within(words: Words, length: int) -> np.ndarray:
    """Which runs of ``length`` words stay within one document."""
    n = max(0, int(words.first[-1]) - length + 1)
    return words.document[:n] == words.document[length - 1 :][:n]


def _named_once(block: int, key: np.ndarray, check: np.ndarray) -> pa.Table:
    """Distinct keys of a block; n tells only whether there is one or more than one."""
    order = np.argsort(key, kind="stable")
    key, check = key[order], check[order]
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (check[1:] != check[:-1])])) if len(key) else np.zeros(0, np.int64)
    count = np.minimum(np.diff(np.append(first, len(key))), 2).astype(np.int32)
    return pa.table({
        "block": np.full(len(first), block, np.int32), "key": key[first].view(np.int64), "check": check[first].view(np.int64), "n": count,
    })


def _anchor_places(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every anchor."""
    anchors = run_hashes(hashes, ANCHOR)
    within = np.arange(len(anchors)) - words.first[words.document[: len(anchors)]]
    at = np.flatnonzero(np.isin(within % PERIOD, COVER) & _runs_within(words, ANCHOR))
    return at, anchors[at]


def _name_anchors(table: pa.Table) -> pa.Table:
    words, hashes = _block_words(table)
    _, keys = _anchor_places(words, hashes)
    return _named_once(table.column("block")[0].as_py(), keys, np.zeros(len(keys), np.uint64))


def _name_runs(table: pa.Table, repeated: pa.Table) -> pa.Table:
    """The runs around the anchors of this block that occur twice."""
    if not table.num_rows or not repeated.num_rows:
        return _named_once(0, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    words, hashes = _block_words(table)
    at, keys = _anchor_places(words, hashes)
    at = at[np.isin(keys, repeated.column("key").to_numpy().view(np.uint64))]
    runs = run_hashes(hashes, RUN)
    edge = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(edge, np.maximum(at - (PERIOD - 1), 0), 1)
    np.add.at(edge, at + 1, -1)
    near = (np.cumsum(edge)[: len(runs)] > 0) & _runs_within(words, RUN)
    return _named_once(table.column("block")[0].as_py(), runs[near], run_hashes(mix(hashes ^ np.uint64(0x2545F4914F6CDD1D)), RUN)[near])


def _remove_runs(table: pa.Table, repeated: pa.Table) -> pa.Table:
    if not table.num_rows:
        return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()), "kept_text": pa.array([], pa.string())})
    words, hashes = _block_words(table)
    edge = np.zeros(len(hashes) + 1, np.int32)
    if repeated.num_rows:
        runs = run_hashes(hashes, RUN)
        at = np.flatnonzero(np.isin(runs, repeated.column("key").to_numpy().view(np.uint64)) & _runs_within(words, RUN))
        np.add.at(edge, at, 1)
        np.add.at(edge, at + RUN, -1)
    kept = np.cumsum(edge[:-1]) == 0
    # the byte behind a word is white space; it becomes the space before the next kept word
    data = words.data.copy()
    data[words.end] = 32
    inside = np.zeros(len(data) + 1, np.int32)
    np.add.at(inside, words.start[kept], 1)
    np.add.at(inside, words.end[kept] + 1, -1)
    text = data[np.cumsum(inside[:-1]) > 0].tobytes()
    size = np.concatenate([[0], np.cumsum(np.where(kept, words.end - words.start + 1, 0))])[words.first]
    left = np.concatenate([[0], np.cumsum(kept)])[words.first]
    return pa.table({
        "doc_id": table.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(words.counts - np.diff(left), pa.int64()),
        "kept_text": pa.array([text[a : max(a, b - 1)].decode() for a, b in zip(size, size[1:])], pa.string()),
    })


def _repeated(keys: DataFrame) -> DataFrame:
    """Keys that occur more than once in all, for each block that has them."""
    everywhere = Window.partitionBy("key", "check")
    return keys.withColumn("total", F.sum("n").over(everywhere)).where("total > 1").select("block", "key")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: its number of words, how many were removed, and the words left, joined by spaces."""
    docs = id_and_text(docs)
    blocks = 1 + docs.count() // DOCUMENTS_PER_BLOCK
    # all three steps read the documents dealt out in the same way, which Spark does once
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).groupBy("block")
    anchors = _repeated(dealt.applyInArrow(_name_anchors, KEYS))
    runs = _repeated(dealt.cogroup(anchors.groupBy("block")).applyInArrow(_name_runs, KEYS))
    return dealt.cogroup(runs.groupBy("block")).applyInArrow(_remove_runs, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, with a digest of the words that are left."""
    found = remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
