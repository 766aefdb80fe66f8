"""Benchmark decontamination: find the words of each document that repeat a passage of a benchmark.

Every run of 13 words of a benchmark item is a test string. Documents are searched for all of them at once by the
Wu-Manber method, with words in place of characters: a table says, for the last two words read, how far the next
possible match is, so most positions are never looked at. Where the shift is zero, a bucket keyed by the hash of the
whole run names the test strings, which are then compared word by word.

Null or word-less texts have no hits. Repeated items each count. Columns other than ``doc_id`` and ``text``
(``item_id`` and ``text``) are ignored."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.llm.text import NOT_ALPHANUMERIC, Words, as_bytes, id_and_text, mix, run_hashes, slices, split_words

#: Words of a test string; an item with fewer words is one test string.
WINDOW = 13
#: Benchmark items whose tables one task holds at a time. More items are searched in further passes.
ITEMS_PER_PASS = 50_000
#: Documents are searched in stretches of so many words side by side.
STRETCH = 256

HITS = "doc_id long, n_words long, run_start array<int>, run_end array<int>, items array<string>"


@dataclass
class TestStrings:
    """Search tables for all test strings of one length."""

    length: int
    block: int  # words that the shift depends on
    shift: np.ndarray
    bucket: np.ndarray  # sorted hashes of the test strings
    words: np.ndarray  # their word hashes, in the order of ``bucket``
    items: list[list[str]]


def _block_keys(words: np.ndarray, at: np.ndarray, block: int, bits: int) -> np.ndarray:
    key = words[at] if block == 1 else words[at] * np.uint64(3) + words[at - 1]
    return (mix(key) >> np.uint64(64 - bits)).astype(np.int64)


def build_tables(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[TestStrings]:
    """One set of tables for each length of test string."""
    words = split_words([None if text is None else text.encode() for _, text in items], NOT_ALPHANUMERIC)
    hashes = words.hashes(fold_case=True)
    strings: dict[int, dict[bytes, set[str]]] = {}
    for k, (item, _) in enumerate(items):
        own = hashes[words.first[k] : words.first[k + 1]]
        length = min(window, len(own))
        for i in range(len(own) - length + 1 if length else 0):
            strings.setdefault(length, {}).setdefault(own[i : i + length].tobytes(), set()).update([] if item is None else [item])
    tables = []
    for length, found in sorted(strings.items()):
        patterns = np.frombuffer(b"".join(found), np.uint64).reshape(-1, length)
        block, bits = min(2, length), max(12, (4 * patterns.size).bit_length())
        shift = np.full(1 << bits, length - block + 1, np.int32)
        for end in range(block - 1, length):
            keys = _block_keys(patterns[:, end - block + 1 : end + 1].reshape(-1), np.arange(len(patterns)) * block + block - 1, block, bits)
            np.minimum.at(shift, keys, length - 1 - end)
        whole = np.concatenate([run_hashes(p, length) for p in patterns])
        order = np.argsort(whole)
        owners = list(found.values())
        tables.append(TestStrings(length, block, shift, whole[order], patterns[order], [sorted(owners[i]) for i in order]))
    return tables


def search(words: Words, hashes: np.ndarray, table: TestStrings) -> tuple[np.ndarray, np.ndarray]:
    """Last words of all occurrences of the table's strings, and which string each is."""
    m, bits = table.length, len(table.shift).bit_length() - 1
    counts = words.counts
    lanes = np.maximum(0, -(-(counts - m + 1) // STRETCH))
    document = np.repeat(np.arange(len(counts)), lanes)
    nth = np.arange(len(document)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = words.first[document] + nth * STRETCH + m - 1
    stop = np.minimum(at + STRETCH, words.first[document + 1])
    whole = run_hashes(hashes, m)
    places, strings = [], []
    while len(at):
        step = table.shift[_block_keys(hashes, at, table.block, bits)]
        here = at[step == 0]
        if len(here):
            slot = np.minimum(np.searchsorted(table.bucket, whole[here - m + 1]), len(table.bucket) - 1)
            likely = table.bucket[slot] == whole[here - m + 1]
            here, slot = here[likely], slot[likely]
            same = (hashes[here[:, None] + np.arange(1 - m, 1)] == table.words[slot]).all(1)
            places.append(here[same])
            strings.append(slot[same])
        at = at + np.maximum(step, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *places]), np.concatenate([empty, *strings])


def _runs(words: Words, spans: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of hit words, from the last words of occurrences; no run crosses a document."""
    edge = np.zeros(words.first[-1] + 1, np.int32)
    for last, length in spans:
        np.add.at(edge, last - length + 1, 1)
        np.add.at(edge, last + 1, -1)
    hit = np.cumsum(edge[:-1]) > 0
    before = np.concatenate([[False], hit[:-1]])
    before[words.first[:-1][words.first[:-1] < len(hit)]] = False
    start = np.flatnonzero(hit & ~before)
    after = np.concatenate([hit[1:], [False]])
    last = words.first[1:] - 1
    after[last[last >= 0]] = False
    return start, np.flatnonzero(hit & ~after) + 1


def _search_batches(tables: list[TestStrings]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(as_bytes(batch.column("text")), NOT_ALPHANUMERIC)
            hashes = words.hashes(fold_case=True)
            found = [(t, *search(words, hashes, t)) for t in tables]
            start, end = _runs(words, [(last, t.length) for t, last, _ in found])
            items: dict[int, set[str]] = {}
            for table, last, string in found:
                owner = np.searchsorted(words.first, last, "right") - 1
                for d, s in np.unique(np.stack([owner, string], 1), axis=0).tolist():
                    items.setdefault(d, set()).update(table.items[s])
            cuts = np.searchsorted(start, words.first).astype(np.int32)
            base = words.first[np.searchsorted(words.first, start, "right") - 1]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(words.counts, pa.int64()),
                "run_start": pa.ListArray.from_arrays(cuts, pa.array((start - base).astype(np.int32))),
                "run_end": pa.ListArray.from_arrays(cuts, pa.array((end - base).astype(np.int32))),
                "items": pa.array([sorted(items.get(d, ())) for d in range(batch.num_rows)], pa.list_(pa.string())),
            })

    return run


def _joined_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join runs that several passes found in one document."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            runs: list[list[int]] = []
            for a, b in sorted(zip(row["run_start"], row["run_end"])):
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(b, runs[-1][1])
                else:
                    runs.append([a, b])
            row["run_start"], row["run_end"] = [a for a, _ in runs], [b for _, b in runs]
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its number of words, the runs of words that repeat a test string, and the items these are from.

    The benchmark's size decides the number of passes over the documents: a task never holds the tables of more than
    ``ITEMS_PER_PASS`` items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    docs = id_and_text(docs)
    found = None
    for k in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        tables = build_tables([(r.item_id, r.text) for r in part.toLocalIterator()], window)
        hits = docs.mapInArrow(_search_batches(tables), HITS)
        found = hits if found is None else found.unionByName(hits)
    if passes > 1:
        found = found.groupBy("doc_id").agg(
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_list("run_start")).alias("run_start"),
            F.flatten(F.collect_list("run_end")).alias("run_end"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        ).mapInArrow(_joined_runs, HITS)
    return found


def _is_contaminated() -> F.Column:
    """At least one hit, and hits make up a twentieth of the words or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, hit words, items found, and whether it counts as contaminated."""
    length = F.zip_with("run_start", "run_end", lambda a, b: (b - a).cast("long"))
    return (
        benchmark_passages(docs, benchmark)
        .withColumn("n_hit", F.aggregate(length, F.lit(0).cast("long"), lambda total, n: total + n))
        .withColumn("contaminated", _is_contaminated())
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, with a digest of the items found."""
    found = contamination(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
