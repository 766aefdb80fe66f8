"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors are scaled to length one and cut into two halves. Each half has its own small set of centroids, so a pair of
centroids names one of very many cells, and every vector lies in one. A search goes through the cells in order of their
distance, the sum of the two halves' distances, with a heap that always holds the next candidates. What lies in the cells
that it visits is then compared exactly, on the original vectors.

How far a search has to go depends on the data: little where vectors form clusters, much where they are spread evenly.
That is measured when the index is fitted, as the share of all vectors that a search must see to meet nearly all true
neighbours, and holds for every search. Only the centroids and this share come from a sample; all vectors are indexed.

Cells are laid out one after the other and cut into shards of equal size. So a crowded cell lies on several shards, and a
shard's vectors always fit in memory. Queries are sent to the shards that hold cells they visit."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genesieve.llm.storage import saved
from genesieve.llm.vectors import as_matrix, usable_vectors

NEIGHBOURS = 5
CENTROIDS = 64
#: Distinct vectors that the index is fitted on at most, and those whose neighbours are looked up to set the share.
SAMPLE, TRIALS = 20_000, 1_000
#: Share of true neighbours, within the sample, that a search must meet.
MET = 0.96
#: Vectors of a shard, queries that one task answers there, and queries answered at once.
SHARD, QUERIES, TOGETHER = 10_000, 20_000, 500
#: Scores this close may be equal when computed exactly.
CLOSE = 1e-12


def even_scale(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, so that its square neither overflows nor vanishes. Cosines stay the same."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, initial=0))[1][:, None])


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = even_scale(vectors)
    return vectors / np.sqrt(np.square(vectors).sum(1))[:, None]


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(np.square(x).sum(1)[:, None] + np.square(centroids).sum(1) - 2 * x @ centroids.T, 0)


def centroids_of(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """k-means centroids; fewer where there are fewer vectors."""
    centroids = x[np.random.default_rng(3).choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(1)
        size = np.bincount(nearest, minlength=len(centroids))
        order = np.argsort(nearest, kind="stable")
        some = np.flatnonzero(size)
        centroids = centroids.copy()
        centroids[some] = np.add.reduceat(x[order], (np.cumsum(size) - size)[some]) / size[some, None]
    return centroids


def visit(first: np.ndarray, second: np.ndarray, size: np.ndarray, least: int) -> list[int]:
    """Cells in order of ``first[i] + second[j]``, until they hold ``least`` vectors or all. Cell (i, j) is number i * columns + j.

    Both halves are sorted. A pair enters the heap once its neighbours with a smaller i and with a smaller j have left it,
    so the heap holds one pair per row at most."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    near, far = first[rows].tolist(), second[columns].tolist()
    heap, done, seen, cells = [(near[0] + far[0], 0, 0)], [0] * (len(near) + 1), 0, []
    while heap and seen < least:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(far) + int(columns[j])
        if size[cell]:
            cells.append(cell)
            seen += int(size[cell])
        done[i] = j + 1
        if i + 1 < len(near) and done[i + 1] == j:
            heapq.heappush(heap, (near[i + 1] + far[j], i + 1, j))
        if j + 1 < len(far) and (i == 0 or done[i - 1] > j + 1):
            heapq.heappush(heap, (near[i] + far[j + 1], i, j + 1))
    return cells


@dataclass(frozen=True)
class MultiIndex:
    """The centroids of both halves, and the share of all vectors that a search sees at least."""

    first: np.ndarray
    second: np.ndarray
    share: float

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half of each vector from its centroids."""
        x, middle = unit(vectors), self.first.shape[1]
        return _distances(x[:, :middle], self.first), _distances(x[:, middle:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.halves(vectors)
        return first.argmin(1) * len(self.second) + second.argmin(1)


def fit_index(vectors: np.ndarray, k: int = NEIGHBOURS) -> MultiIndex:
    """Learn the index from some vectors, none of them zero."""
    x = np.unique(unit(vectors), axis=0)
    x = x[np.random.default_rng(4).permutation(len(x))]
    middle = x.shape[1] // 2
    index = MultiIndex(centroids_of(x[:, :middle], CENTROIDS), centroids_of(x[:, middle:], CENTROIDS), 1.0)
    cell, asking = index.cells(x), x[:TRIALS]
    first, second = index.halves(asking)
    scores = asking @ x.T
    np.fill_diagonal(scores, -2)
    found = min(k, len(x) - 1)
    if not found:
        return index
    neighbours = np.argpartition(-scores, found - 1, axis=1)[:, :found]
    distance = first[:, cell // len(index.second)] + second[:, cell % len(index.second)]
    before = [np.searchsorted(np.sort(d), d[n], "right") for d, n in zip(distance, neighbours)]
    return MultiIndex(index.first, index.second, float(np.quantile(np.concatenate(before), MET)) / len(x))


def _routes(index: MultiIndex, size: np.ndarray, least: int):
    """Per query and shard, which cells the query visits there. ``kind`` 1 sorts queries behind the vectors."""
    end = np.cumsum(size)
    first_shard, last_shard = (end - size) // SHARD, np.maximum(end - 1, 0) // SHARD

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(begin, TOGETHER)
                owner, shard, cells = [], [], []
                for q, halves in enumerate(zip(*index.halves(as_matrix(part.column("embedding"))))):
                    visited = np.array(visit(*halves, size, least), np.int64)
                    width = last_shard[visited] - first_shard[visited] + 1
                    at = np.repeat(first_shard[visited], width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                    order = np.argsort(at, kind="stable")
                    at, here = at[order], np.repeat(visited, width)[order]
                    for s, c in zip(*(np.unique(at).tolist(), np.split(here, np.flatnonzero(np.diff(at)) + 1))):
                        owner.append(q), shard.append(s), cells.append(c)
                yield pa.record_batch({
                    "shard": pa.array(shard, pa.int64()), "kind": pa.array([1] * len(owner), pa.int32()),
                    "vec_id": part.column("vec_id").take(pa.array(owner, pa.int32())),
                    "embedding": part.column("embedding").take(pa.array(owner, pa.int32())), "cells": pa.array(cells, pa.list_(pa.int64())),
                })

    return run


def _placed(index: MultiIndex, size: np.ndarray):
    """The shard and cell of each vector. ``place``, a number spread evenly over the cell's vectors, chooses among its shards."""
    begin = np.cumsum(size) - size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = index.cells(as_matrix(batch.column("embedding")))
                at = begin[cell] + np.floor(batch.column("place").to_numpy() * size[cell]).astype(np.int64)
                yield pa.record_batch({
                    "shard": at // SHARD, "kind": np.zeros(len(cell), np.int32), "vec_id": batch.column("vec_id"), "embedding": batch.column("embedding"),
                    "cells": pa.ListArray.from_arrays(np.arange(len(cell) + 1, dtype=np.int32), pa.array(cell)),
                })

    return run


class _Shard:
    """The vectors of one shard by cell."""

    def __init__(self, table: pa.Table):
        cell = table.column("cells").combine_chunks().flatten().to_numpy()
        order = np.argsort(cell, kind="stable")
        self.ids = table.column("vec_id").to_numpy()[order]
        self.vectors = even_scale(as_matrix(table.column("embedding"))[order])
        self.length = np.sqrt(np.square(self.vectors).sum(1))
        self.unit = self.vectors / self.length[:, None]
        self.cell, self.begin = np.unique(cell[order], return_index=True)
        self.end = np.append(self.begin[1:], len(cell))

    def nearest(self, asking: pa.Table, k: int) -> Iterator[tuple[int, int, float]]:
        """Query, vector and score of the nearest ``k`` in the cells that each query visits."""
        ids, vectors = asking.column("vec_id").to_numpy(), even_scale(as_matrix(asking.column("embedding")))
        length = np.sqrt(np.square(vectors).sum(1))
        visited = asking.column("cells").combine_chunks()
        owner = np.repeat(np.arange(len(ids)), visited.value_lengths().to_numpy())
        cells = visited.flatten().to_numpy()
        order = np.argsort(cells, kind="stable")
        owner, cells = owner[order], cells[order]
        scores, unit_ = np.full((len(ids), len(self.ids)), -np.inf), vectors / length[:, None]
        for cell, begin, end in zip(self.cell, self.begin, self.end):
            here = owner[np.searchsorted(cells, cell) : np.searchsorted(cells, cell, "right")]
            scores[here, begin:end] = unit_[here] @ self.unit[begin:end].T
        scores[ids[:, None] == self.ids] = -np.inf
        last = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(ids), -2.0)
        for q, bound in enumerate(last):
            near = np.flatnonzero(scores[q] >= max(bound - CLOSE, -2))
            exact = (self.vectors[near] * vectors[q]).sum(1) / (self.length[near] * length[q])
            for i in np.lexsort((self.ids[near], -exact))[:k]:
                yield int(ids[q]), int(self.ids[near[i]]), float(exact[i])


def _searched(k: int):
    """Searches the shards of one sorted partition: first come a shard's vectors, which are kept, then its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("shard", "block", "kind")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(keys)]):
                if begin == end:
                    continue
                *here, kind = keys[begin].tolist()
                if here != key:
                    key, held, shard = here, [], None
                if not kind:
                    held.append(batch.slice(begin, end - begin))
                elif held:
                    shard = shard or _Shard(pa.Table.from_batches(held))
                    for at in range(begin, end, TOGETHER):
                        rows = list(shard.nearest(pa.Table.from_batches([batch.slice(at, min(TOGETHER, end - at))]), k))
                        yield pa.record_batch([pa.array([r[c] for r in rows], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query never finds rows with its own id. Ties go to the smaller id. Vectors that are null or zero, or that hold null
    or non-finite components, take no part (see :func:`usable_vectors`); neither does a query of another length. Where fewer than
    ``k`` others exist, all are found. Each row is a vector of its own, so repeated rows are found as often as they occur; a query
    that occurs again is answered once."""
    nonzero = F.exists("embedding", lambda c: c != 0)
    vectors, queries = usable_vectors(vectors).where(nonzero), usable_vectors(queries).where(nonzero)
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    columns = "query_id long, rank int, vec_id long, score double"
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], columns)
    known = as_matrix(sample.column("embedding"))
    index, length = fit_index(known, k), known.shape[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell, n = np.unique(index.cells(as_matrix(batch.column("embedding"))), return_counts=True)
                yield pa.record_batch({"cell": cell, "n": n})

    counted = vectors.select("embedding").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    size = np.zeros(len(index.first) * len(index.second), np.int64)
    size[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    least = max(int(np.ceil(index.share * size.sum())), k + 1)

    fields = f"shard long, kind int, vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, cells array<long>"
    asked = queries.where(F.size("embedding") == length).select("vec_id", F.col("embedding").cast(vectors.schema["embedding"].dataType).alias("embedding"))
    asked = saved(asked, "queries")
    blocks = 1 + asked.count() // QUERIES
    place = (F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(1 << 40)) / F.lit(float(1 << 40))).alias("place")
    left = vectors.select("vec_id", "embedding", place).mapInArrow(_placed(index, size), fields)
    left = left.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = asked.mapInArrow(_routes(index, size, least), fields).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    dealt = left.unionByName(right).repartition("shard", "block").sortWithinPartitions("shard", "block", "kind")
    near = dealt.mapInArrow(_searched(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every one whose id is a multiple of 50."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
