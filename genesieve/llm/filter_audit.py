"""How text filters interact: what each removes, by the order in which they run.

Five filters fail documents that are short, repeat few words, shout, hold symbols of code or tables, or copy an earlier
document. A document's failures form a mask of five bits, and only masks are counted per part of the corpus. A recursive
query then builds every order of the filters, letter by letter: each level extends the prefixes so far by an unused
letter, carries the bits already applied, and says for every mask whether that step keeps or removes it. Joined with the
counts, this gives the metrics of each step in all 120 orders, without running a filter more than once.

A null text is empty. A null source is the part with the empty name. ``doc_id`` should be unique: rows that repeat an id and
its text count as copies of the first. Labels are optional per document; of repeated ones, any that is 1 counts."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.llm.storage import saved
from genesieve.llm.text import as_bytes, id_and_text, slices, split_words

#: The filters in order of their bits.
LETTERS = "ABCDE"
LEAST_WORDS = 200
#: Least share of distinct words, most share of capital letters, both in percent.
LEAST_DISTINCT, MOST_CAPITALS = 50, 2
SYMBOLS = "#$%&*|"

#: Every order of the letters as it grows. A row says what the step that adds ``letter`` does to the documents of one mask.
STEPS = """
WITH RECURSIVE walk(prefix, step, bit, applied, mask) AS (
    SELECT '', 0, 0, 0, mask FROM {masks}
    UNION ALL
    SELECT concat(prefix, substr('ABCDE', place + 1, 1)), step + 1, shiftleft(1, place), applied | shiftleft(1, place), mask
    FROM walk LATERAL VIEW explode(filter(array(0, 1, 2, 3, 4), p -> applied & shiftleft(1, p) = 0)) AS place
)
SELECT prefix, step, mask,
       mask & applied = 0 AS kept,
       mask & bit <> 0 AND mask & (applied ^ bit) = 0 AS removed,
       mask & bit <> 0 AND mask & (applied ^ bit) <> 0 AS redundant,
       mask = bit AS unique_fail
FROM walk WHERE step > 0
"""


def failure_masks(texts: list[bytes]) -> np.ndarray:
    """Per UTF-8 text, the filters A to D that it fails: A is the lowest bit."""
    words = split_words(texts)
    size = np.array([len(t) for t in texts])
    # a separator stands before, between and behind the texts
    end = np.cumsum(size + 1)
    in_text = lambda test: np.diff(np.concatenate([[0], np.cumsum(test)])[np.concatenate([[0], end])])
    hashes, owner = words.hashes(), words.document
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    distinct = np.bincount(owner[new], minlength=len(texts))
    capitals = in_text((words.data[1:] >= ord("A")) & (words.data[1:] <= ord("Z")))
    characters = in_text(words.data[1:] & 0xC0 != 0x80) - 1
    return (
        (words.counts < LEAST_WORDS)
        | (100 * distinct < LEAST_DISTINCT * words.counts) << 1
        | (100 * capitals > MOST_CAPITALS * characters) << 2
        | (in_text(np.isin(words.data[1:], list(SYMBOLS.encode()))) > 0) << 3
    )


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=1 << 20):
        texts = [t or b"" for t in as_bytes(batch.column("text"))]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "part": batch.column("part"), "mask": pa.array(failure_masks(texts), pa.int32()),
            "digest": pa.array([sha256(t).digest() for t in texts], pa.binary()),
        })


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` and ``mask``: ``n``, and how many are labelled ``good`` or ``toxic``.

    The first document of equal texts passes filter E and all others fail. So it is enough to find one row per distinct
    text, by its digest, and to subtract these from all; no copy has to be told of its group."""
    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    marked = id_and_text(docs, part).mapInArrow(_marked, "doc_id long, part string, mask int, digest binary")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    count = lambda column: F.coalesce(column.cast("long"), F.lit(0))
    marked = marked.join(known, "doc_id", "left").select("doc_id", "part", "mask", "digest", count(F.col("good")).alias("good"), count(F.col("toxic")).alias("toxic"))
    # per text and part first: both results come from these few rows
    first = F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first")
    texts = marked.groupBy("digest", "part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), first)
    texts = saved(texts, "distinct_texts")
    counts = lambda sign: (F.lit(sign).cast("long").alias("n"), (sign * F.col("first.good")).alias("good"), (sign * F.col("first.toxic")).alias("toxic"))
    firsts = texts.groupBy("digest").agg(F.min("first").alias("first"))
    copy = 1 << LETTERS.index("E")
    cells = texts.select("part", (F.col("mask") + copy).alias("mask"), "n", "good", "toxic")
    moved = firsts.select(F.explode(F.array(
        F.struct(F.col("first.part").alias("part"), F.col("first.mask").alias("mask"), *counts(1)),
        F.struct(F.col("first.part").alias("part"), (F.col("first.mask") + copy).alias("mask"), *counts(-1)),
    )).alias("cell")).select("cell.*")
    total = cells.unionByName(moved).groupBy("part", "mask")
    return total.agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))


def interactions(cells: DataFrame) -> DataFrame:
    """What each step of each order keeps and removes, per part. ``cells`` are counts as :func:`failure_cells` gives them.

    The recursion runs over the distinct masks, 32 at most, and so never grows with the corpus or its parts."""
    spark = cells.sparkSession
    steps = saved(spark.sql(STEPS, masks=cells.select("mask").distinct()), "filter_steps")
    total = lambda test, what="n": F.sum(F.when(F.col(test), F.col(what)).otherwise(0))
    metrics = cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step").agg(
        total("kept").alias("kept"), total("removed").alias("removed"), total("redundant").alias("redundant"),
        total("unique_fail").alias("unique_fails"), total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"),
    )
    # a prefix of s letters is step s of every order that begins with it
    orders = steps.where(F.col("step") == len(LETTERS)).select(F.col("prefix").alias("filter_order")).distinct()
    orders = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))).alias("step"))
    orders = orders.withColumn("prefix", F.expr("left(filter_order, step)"))
    letter = F.substring("prefix", -1, 1)
    rows = metrics.join(F.broadcast(orders), ["prefix", "step"]).withColumn("letter", letter)
    share = rows.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return rows.join(share, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of all documents by source: a row per source, order of the filters and step."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return interactions(saved(failure_cells(docs, labels), "failure_cells"))
