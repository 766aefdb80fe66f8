"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector's code holds the sign of each component. Codes are cut into segments of 16 bits, and codes that differ in few
bits agree, or nearly so, in at least one segment. A search therefore looks up ever more distant values of each
segment in turn and compares what it finds in full. It stops once as many neighbours as asked for lie within the
distance up to which nothing can have been missed, so the result is exact.

Vectors are dealt into shards and queries into blocks, and each task searches one block in one shard. Equal codes are
stored once with their smallest ids. Null vectors have no code: they have and are no neighbours. Missing, null and
not-a-number components count as negative. Ties go to the smaller id. Only ``vec_id`` and ``embedding`` are read."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genesieve.llm.storage import saved

NEIGHBOURS = 10
SEGMENT_BITS = 16
#: Codes that one task holds, and queries that it answers.
SHARD = 200_000
QUERIES = 500
#: Candidates that are compared at once.
COMPARED = 1 << 20

_MASKS = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
_WEIGHT = np.bitwise_count(_MASKS)


class SegmentIndex:
    """Codes (n rows of 16-bit segments) with, per segment, their order by value and where each value begins."""

    def __init__(self, codes: np.ndarray, copies: np.ndarray):
        self.codes, self.copies = codes, copies
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.begin = [np.searchsorted(column[o], np.arange((1 << SEGMENT_BITS) + 1)) for column, o in zip(codes.T, self.order)]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, code and distance of every code no farther than the k-th nearest vector."""
        n, m = self.codes.shape
        counts = np.zeros((len(queries), m * SEGMENT_BITS + 1), np.int64)
        going, found = np.arange(len(queries)), []
        for radius in range(SEGMENT_BITS + 1):
            masks = _MASKS[radius == _WEIGHT]
            if len(masks) * m > n:  # as many look-ups as codes: compare with all of those not yet seen
                self._verify(queries, going, np.repeat(going, n), np.tile(np.arange(n), len(going)), radius, None, counts, found)
                break
            for segment in range(m):
                value = queries[going, segment][:, None] ^ masks
                begin, end = self.begin[segment][value], self.begin[segment][value.astype(np.int64) + 1]
                size = (end - begin).ravel()
                query = np.repeat(np.repeat(going, len(masks)), size)
                within = np.arange(len(query)) - np.repeat(np.cumsum(size) - size, size)
                self._verify(queries, going, query, self.order[segment][np.repeat(begin.ravel(), size) + within], radius, segment, counts, found)
                covered = m * radius + segment
                going = going[counts[going, : covered + 1].sum(1) < k]
                if not len(going):
                    break
            if not len(going):
                break
        query, code, distance = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), (), ())))
        last = (np.cumsum(counts, 1) < k).sum(1)
        near = distance <= last[query]
        return query[near], code[near], distance[near]

    def _verify(self, queries, going, query, code, radius, segment, counts, found) -> None:
        """Compare in full, and count each code only where the search meets it first."""
        for i in range(0, len(query), COMPARED):
            q, c = query[i : i + COMPARED], code[i : i + COMPARED]
            apart = np.bitwise_count(queries[q] ^ self.codes[c])
            new = (apart[:, : segment or 0] > radius).all(1) & (apart[:, segment or 0 :] >= radius).all(1)
            q, c, distance = q[new], c[new], apart[new].sum(1, dtype=np.int64)
            np.add.at(counts, (q, distance), self.copies[c])
            found.append((q, c, distance))


def sign_codes(vectors: pa.Array, segments: int) -> pa.Array:
    """Codes as binary strings of two bytes per segment."""
    length = vectors.value_lengths().to_numpy()
    bits = np.zeros((len(vectors), segments * SEGMENT_BITS), bool)
    row = np.repeat(np.arange(len(vectors)), length)
    bits[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = np.nan_to_num(vectors.flatten().to_numpy(zero_copy_only=False)) > 0
    return pa.array([r.tobytes() for r in np.packbits(bits, 1)], pa.binary())


def _search_shard(k: int):
    def run(queries: pa.Table, codes: pa.Table) -> pa.Table:
        unpack = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)
        out = {"vec_id": [], "neighbour_id": [], "distance": []}
        if queries.num_rows and codes.num_rows:
            owners, asking = codes.column("ids").to_pylist(), queries.column("vec_id").to_numpy()
            # a query meets itself, so one more is looked for
            query, code, distance = SegmentIndex(unpack(codes.column("code")), np.array([len(i) for i in owners])).search(unpack(queries.column("code")), k + 1)
            near: dict[int, list[tuple[int, int]]] = {}
            for q, c, d in zip(query.tolist(), code.tolist(), distance.tolist()):
                near.setdefault(q, []).extend((d, i) for i in owners[c] if i != asking[q])
            for q, rows in near.items():
                for d, i in sorted(rows)[:k]:
                    out["vec_id"].append(asking[q]), out["neighbour_id"].append(i), out["distance"].append(d)
        return pa.table({c: pa.array(v, pa.int64()) for c, v in out.items()})

    return run


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors nearest to each query by Hamming distance of their codes, itself left out."""
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    vectors, queries = (df.select(*columns).where("embedding is not null") for df in (vectors, queries))
    segments = max(1, -(-(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0) // SEGMENT_BITS))

    def encode(batches):
        for batch in batches:
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "code": sign_codes(batch.column("embedding"), segments)})

    coded = vectors.mapInArrow(encode, "vec_id long, code binary")
    few = lambda ids: F.slice(F.array_sort(ids), 1, k + 1)
    # a code that very many vectors share is first cut down in parts
    parts = 1 + vectors.count() // 10_000
    part = coded.groupBy("code", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).agg(few(F.collect_list("vec_id")).alias("ids"))
    codes = saved(part.groupBy("code").agg(few(F.flatten(F.collect_list("ids"))).alias("ids")), "codes")
    asked = saved(queries.mapInArrow(encode, "vec_id long, code binary"), "queries")
    shards, blocks = 1 + codes.count() // SHARD, 1 + asked.count() // QUERIES
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("vec_id", "code", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), everywhere(shards).alias("shard"))
    right = codes.select("code", "ids", F.pmod(F.xxhash64("code"), F.lit(shards)).cast("int").alias("shard"), everywhere(blocks).alias("block"))
    near = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInArrow(_search_shard(k), "vec_id long, neighbour_id long, distance long")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("vec_id").orderBy("distance", "neighbour_id")))
    return ranked.where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest codes, among all vectors, of every vector whose id is a multiple of 20."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_codes(vectors, vectors.where(F.col("vec_id") % 20 == 0))
