"""Packing of tokenised documents into training sequences of one length.

A document longer than a sequence is cut into full sequences and a rest. How the rests share sequences is planned on
their length histogram alone, which stays small whatever the corpus: all combinations of up to three lengths that fill
a sequence are listed, non-negative least squares says how often to use each, the counts are rounded down, and what
remains is packed greedily, longest first, each into the tightest gap. Each piece then finds its place from its rank
among the pieces of its length.

Every document ends with an end token, so a null or empty text is one piece of one token. Other columns than ``doc_id``
and ``text`` are ignored."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genesieve.llm.storage import saved
from genesieve.llm.text import id_and_text, slices
from genesieve.llm.tokens import encoder

SEQUENCE = 4096
END_TOKEN = 2
#: Lengths are planned in steps of so many tokens; a piece leaves less than one step unused.
STEP = 16
#: Ranks are counted in blocks of about so many pieces.
BLOCK = 100_000

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, bin int"


def combinations(slots: int) -> list[tuple[int, ...]]:
    """All multisets of one to three lengths (in steps) that add up to ``slots``."""
    pairs = [(a, slots - a) for a in range(1, slots // 2 + 1)]
    triples = [(a, b, slots - a - b) for a in range(1, slots // 3 + 1) for b in range(a, (slots - a) // 2 + 1)]
    return [(slots,), *pairs, *triples]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, most_steps: int = 2000) -> np.ndarray:
    """The x >= 0 that minimises ``|ax - b|``, by the active-set method of Lawson and Hanson."""
    x, free = np.zeros(a.shape[1]), []
    for _ in range(most_steps):
        gain = a.T @ (b - a @ x)
        gain[free] = 0
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, b.max()):
            break
        free.append(best)
        while True:
            part = a[:, free]
            solved = np.linalg.solve(part.T @ part + 1e-10 * np.eye(len(free)), part.T @ b)
            if solved.min() > 0:
                break
            now = x[free]
            down = solved <= 0
            x[free] = now + (now[down] / np.maximum(now[down] - solved[down], 1e-300)).min() * (solved - now)
            keep = x[free] > 1e-12
            keep[-1] &= not down[-1]
            x[[f for f, k in zip(free, keep) if not k]] = 0
            free = [f for f, k in zip(free, keep) if k]
            if not free:
                solved = np.zeros(0)
                break
        x[free] = solved
    return x


def plan(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequences that hold all pieces: lists of lengths (in steps), each with how often it is used.

    ``histogram[k]`` is the number of pieces that need k steps; the last entry is a full sequence."""
    slots, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    planned = [([slots], int(left[slots]))] if left[slots] else []
    left[slots] = 0
    if left.sum():
        fills = [c for c in combinations(slots)[1:] if all(left[k] for k in c)]
        if fills:
            uses = np.zeros((slots, len(fills)))
            for j, fill in enumerate(fills):
                for k in fill:
                    uses[k, j] += 1
            wanted = nonnegative_least_squares(uses, left[:slots] / left.max()) * left.max()
            for j in np.argsort(-wanted):
                times = min(int(wanted[j] + 1e-6), *(int(left[k]) // int(uses[k, j]) for k in set(fills[j])))
                if times > 0:
                    planned.append((list(fills[j]), times))
                    left[:slots] -= times * uses[:, j].astype(np.int64)
    return planned + pack_greedily(left)


def pack_greedily(left: np.ndarray) -> list[tuple[list[int], int]]:
    """Best fit, longest first, for all pieces of a length at once."""
    slots = len(left) - 1
    open_by_gap: list[list[tuple[list[int], int]]] = [[] for _ in range(slots + 1)]
    for length in range(slots, 0, -1):
        n = int(left[length])
        gap = length
        while n:
            while gap <= slots and not open_by_gap[gap]:
                gap += 1
            if gap > slots:  # new sequences, each with as many pieces of this length as fit
                fit = slots // length
                for times, each in ((n // fit, fit), (1, n % fit)):
                    if times and each:
                        open_by_gap[slots - each * length].append(([length] * each, times))
                break
            held, times = open_by_gap[gap].pop()
            each = min(gap // length, max(1, n // times))
            used = min(times, n // each)
            if used < times:
                open_by_gap[gap].append((held, times - used))
            open_by_gap[gap - each * length].append((held + [length] * each, used))
            n -= used * each
            gap = length
    return [group for groups in open_by_gap for group in groups]


def _cut(definition, with_ids: bool):
    """Tokenise and cut documents; the checksum lets a reader verify a piece without its neighbours."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        end = np.array([END_TOKEN], "<u4").tobytes()
        for batch in slices(batches, limit=2 << 20):
            rows, ids = [], []
            for doc, tokens in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                tokens += end
                for at in range(0, len(tokens), 4 * SEQUENCE):
                    piece = tokens[at : at + 4 * SEQUENCE]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(tokens) // 4, -(-len(piece) // (4 * STEP))))
                    ids.append(piece)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 5 + (pa.int32(),))]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "bin"]
            if with_ids:
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                columns.append(pa.ListArray.from_arrays(np.cumsum([0, *(len(p) // 4 for p in ids)], dtype=np.int32), values))
                names.append("ids")
            yield pa.record_batch(columns, names)

    return run


def _places(planned: list[tuple[list[int], int]]):
    """Give each piece its sequence, from its rank among the pieces of its length."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for lengths, times in planned:
        for slot, length in enumerate(lengths):
            slots.setdefault(length, []).append((ranks.get(length, 0), sequence, slot))
            ranks[length] = ranks.get(length, 0) + times
        sequence += times
    tables = {length: np.array(rows, np.int64).T for length, rows in slots.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, rank = batch.column("bin").to_numpy(), batch.column("rank").to_numpy()
            found = np.zeros((2, len(bins)), np.int64)
            for length in np.unique(bins):
                first, sequence, slot = tables[int(length)]
                own = np.flatnonzero(bins == length)
                at = np.searchsorted(first, rank[own], "right") - 1
                found[0, own], found[1, own] = sequence[at] + rank[own] - first[at], slot[at]
            kept = [c for c in batch.schema.names if c not in ("bin", "rank")]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(found[0]), pa.array(found[1])], [*kept, "sequence_id", "slot"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """One row per piece: where it is in its document and in its sequence, and its token ids if asked for.

    ``tokenizer`` is a tokenizer file that the driver can read."""
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    schema = PIECE + ", ids array<int>" * with_ids
    stored = saved(id_and_text(docs).mapInArrow(_cut(definition, with_ids), schema), "pieces")
    pieces = stored.drop("ids")
    counts = {r["bin"]: r["count"] for r in pieces.groupBy("bin").count().collect()}
    planned = plan(np.array([counts.get(k, 0) for k in range(SEQUENCE // STEP + 1)]))
    blocks = 1 + sum(counts.values()) // BLOCK
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    earlier = Window.partitionBy("bin").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("block", "bin").count().select("block", "bin", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("block", "bin").orderBy("doc_id", "start")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(before, ["block", "bin"])
    ranked = ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "bin", (F.col("rank") + F.col("before")).cast("long").alias("rank"))
    placed = ranked.mapInArrow(_places(planned), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, slot long")
    previous = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(previous), F.lit(0))).drop("slot")
    return placed.join(stored.select("doc_id", "start", "ids"), ["doc_id", "start"]) if with_ids else placed


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 4096. The tokenizer defaults to the file
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer, with_ids=False)
