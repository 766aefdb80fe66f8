"""Near-duplicate documents: groups whose sets of word shingles overlap almost entirely.

Candidates come from an LSH forest. A document's MinHash values are read in several orders, one per tree, and documents
that begin alike in an order lie next to each other in that tree. How many leading values must agree depends on the
region: where many documents agree, more values are compared until a part is small enough for one task. The most
central documents of such a crowded region are added to all of its parts, because copies of one text differ from each
other more than from their common source.

Within a part, the full shingle sets of its members are compared, so every link is exact. Only the links that hold the
part together are passed on. Documents with equal sets are one member from the start. The first trees already join most
groups; in the others, parts whose members are all in one group have nothing to add and are left out.

The parts of a crowded region can separate two similar documents. If its members are still in several groups, they are
therefore searched once more, by shingle: two similar sets always share one among the rarest of each. All that hold such
a shingle are compared, unless they are in one group.

ASCII letters count the same in either case. A text with fewer words than a shingle has them all as its one shingle.
Null and word-less texts have no shingles and no links. Columns other than ``doc_id`` and ``text`` are ignored."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genesieve.llm.storage import dealt_by, saved
from genesieve.llm.text import as_bytes, id_and_text, mix, slices, span_hashes, split_words, whole_groups
from genesieve.operators.components import component_stars

TREES = 16
#: Trees that are searched first.
FIRST_TREES = 4
#: Leading values that documents share at least, and at most.
SHALLOW, DEEP = 4, 16
HASHES = TREES * SHALLOW
#: Members of a part, and central documents that are added to it.
PART = 400
CENTRAL = 8
#: Cells of the table that tells common shingles from rare ones.
RARITY = 1 << 20
#: Cells of the member-by-shingle table that are multiplied at once.
CELLS = 8 << 20


@dataclass(frozen=True)
class Rule:
    """Words per shingle, and the least similarity in percent."""

    words: int = 5
    percent: int = 80


_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Each tree starts with values of its own and goes on with those of the others, in an order of its own.
_ORDERS = [np.concatenate([(own := np.arange(t * SHALLOW, (t + 1) * SHALLOW)), _rng.permutation(np.setdiff1d(np.arange(HASHES), own))])[:DEEP] for t in range(TREES)]


def shingle_sets(texts: list[bytes | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, each text's sorted, and where each text's begin."""
    split = split_words(texts)
    hashes = mix(split.hashes(fold_case=True))
    count = split.counts
    runs = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    owner = np.repeat(np.arange(len(texts)), runs)
    start = split.first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    shingles = span_hashes(hashes, start, start + np.minimum(words, count)[owner])
    order = np.argsort(shingles, kind="stable")
    order = order[np.argsort(owner[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signatures(words: int):
    """Size, identity and MinHash values of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            shingles, first = shingle_sets(as_bytes(batch.column("text")), words)
            size = np.diff(first)
            some = np.flatnonzero(size)
            keys = np.zeros((2, len(size)), np.uint64)
            values = np.zeros((len(size), HASHES), np.uint64)
            if len(some):
                keys[0, some] = np.add.reduceat(mix(shingles), first[some])
                keys[1, some] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), first[some])
                for k, factor in enumerate(_FACTORS):
                    values[some, k] = np.minimum.reduceat(shingles * factor, first[some])
            paths = np.stack([np.cumsum(mix(values[:, order] + np.arange(DEEP, dtype=np.uint64)), 1)[:, SHALLOW - 1 :: 4] for order in _ORDERS], 1)
            width = paths.shape[1] * paths.shape[2]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(size, pa.int64()),
                "set_a": pa.array(keys[0].view(np.int64)), "set_b": pa.array(keys[1].view(np.int64)),
                "paths": pa.ListArray.from_arrays(np.arange(len(size) + 1, dtype=np.int32) * width, pa.array(paths.reshape(-1).view(np.int64))),
            })

    return run


LEVELS = (DEEP - SHALLOW) // 4 + 1


def forest_parts(members: DataFrame, first: int, last: int, deal_out: bool) -> tuple[DataFrame, DataFrame | None]:
    """Which documents to compare: (part, doc_id), from the paths of one document per distinct set in some of the trees.
    Then the crowded regions, whole, in the same form; None if there are none. Only if ``deal_out`` is set are these also
    dealt to parts. Regions whose members all have the same ``joined``, the group that they are in so far, are left out.

    A path holds hashes of the first 4, 8, 12 and 16 values of a tree's order, so equal hashes mean equal beginnings."""
    tree = F.posexplode(F.transform(F.sequence(F.lit(first), F.lit(last)), lambda t: F.slice("paths", t * LEVELS + 1, LEVELS)))
    nodes = members.select("doc_id", "joined", tree.alias("tree", "path"))
    nodes = saved(nodes.select("doc_id", "joined", *(F.xxhash64("tree", F.col("path")[k]).alias(f"p{k}") for k in range(LEVELS))), "forest")
    # a region with the same members as one in another tree needs no second look
    who = F.expr("bit_xor(xxhash64(doc_id))").alias("who")
    regions = saved(nodes.groupBy("p0").agg(F.count("*").alias("n"), who, F.min("doc_id").alias("least"), F.expr("min(joined) < max(joined)").alias("open")).where("open"), "regions")
    small = regions.where(F.col("n") <= PART).groupBy("n", "who", "least").agg(F.min("p0").alias("p0"))
    parts = nodes.join(small.select("p0"), "p0").select(F.col("p0").alias("part"), "doc_id")
    large = regions.where(F.col("n") > PART).select("p0", "n")
    if large.isEmpty():
        return parts, None
    if not deal_out:
        return parts, nodes.join(large.select("p0"), "p0").select(F.col("p0").alias("part"), "doc_id")
    crowded = nodes.join(large, "p0")
    for k in range(1, LEVELS):
        crowded = crowded.join(crowded.groupBy(f"p{k}").agg(F.count("*").alias(f"n{k}")), f"p{k}")
    # Each level deals the next one's regions to parts, whole if they are small enough. Those alike to the last value
    # are dealt out one by one.
    size = lambda k: F.col(f"n{k}") if k else F.col("n")
    deal = lambda k, key: F.xxhash64(f"p{k}", F.pmod(key, F.ceil(2 * size(k) / PART)))
    part = deal(LEVELS - 1, F.xxhash64("doc_id"))
    for k in range(LEVELS - 1, 0, -1):
        part = F.when(size(k) <= PART, deal(k - 1, F.col(f"p{k}"))).otherwise(part)
    # a text that many were copied from keeps to the most travelled paths
    centrality = sum(F.col(f"n{k}") for k in range(1, LEVELS))
    crowded = saved(crowded.select("p0", part.alias("part"), "doc_id", centrality.alias("centrality")), "crowded")
    central = crowded.groupBy("p0", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(CENTRAL))).agg(F.max_by("doc_id", "centrality").alias("doc_id"))
    joined = crowded.select("p0", "part").distinct().join(central, "p0").select("part", "doc_id")
    return parts.unionByName(crowded.select("part", "doc_id")).unionByName(joined), crowded.select(F.col("p0").alias("part"), "doc_id")


def _shingle_counts(words: int):
    """How many sets of a task hold the shingles of each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(RARITY, np.int64)
        for batch in slices(batches):
            shingles, _ = shingle_sets(as_bytes(batch.column("text")), words)
            count += np.bincount((shingles % np.uint64(RARITY)).astype(np.int64), minlength=RARITY)
        cell = np.flatnonzero(count)
        yield pa.record_batch({"cell": cell, "n": count[cell]})

    return run


def _rarest_shingles(rule: Rule, count: np.ndarray):
    """So many of each set's rarest shingles that any similar set has one of them among its own. Of two similar sets,
    the smaller one needs fewer; these are marked ``few``. Any order that is the same for all sets will do, so it is no
    harm that shingles share the cells of ``count``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(as_bytes(batch.column("text")), rule.words)
            size = np.diff(first)
            owner = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((shingles, count[(shingles % np.uint64(RARITY)).astype(np.int64)], owner))
            nth = np.arange(len(owner)) - first[owner]
            # size - ceil(least overlap) + 1, with a partner of any size and with one that is no smaller
            most = size + 1 + -rule.percent * size // 100
            few = size + 1 + -2 * rule.percent * size // (100 + rule.percent)
            taken = np.flatnonzero(nth < most[owner])
            own = pa.array(owner[taken])
            yield pa.record_batch({
                "shingle": shingles[order[taken]].view(np.int64), "doc_id": batch.column("doc_id").take(own),
                "joined": batch.column("joined").take(own), "few": pa.array(nth[taken] < few[owner[taken]]),
            })

    return run


def shingle_parts(docs: DataFrame, rule: Rule) -> DataFrame:
    """Which documents to compare, (part, doc_id), so that no two similar ones with different ``joined`` are missed.

    Where many hold a shingle, they are dealt out to blocks, and each two blocks are a part. The blocks of the largest
    group need no comparison with each other."""
    counted = docs.select("text").mapInArrow(_shingle_counts(rule.words), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros(RARITY, np.int64)
    count[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    held = saved(docs.mapInArrow(_rarest_shingles(rule, count), "shingle long, doc_id long, joined long, few boolean"), "rarest")
    groups = held.groupBy("shingle", "joined").agg(F.count("*").alias("n"), F.max("few").alias("few"), F.expr("bit_xor(xxhash64(doc_id))").alias("who"))
    shared = groups.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.max("n").alias("largest"), F.max_by("joined", "n").alias("main"), F.expr("bit_xor(who)").alias("who"),
        F.min("joined").alias("least"), F.max("joined").alias("most"), F.max("few").alias("few"),
    ).where("few and least < most")
    # shingles with the same holders need one look
    shared = shared.groupBy("n", "who", "least").agg(F.min(F.struct("shingle", "largest", "main")).alias("one")).select("n", "one.*")
    many = F.col("n") > PART
    shared = shared.withColumn("others", F.when(many, F.ceil(2 * (F.col("n") - F.col("largest")) / PART)).otherwise(1))
    shared = shared.withColumn("blocks", F.col("others") + F.when(many, F.ceil(2 * F.col("largest") / PART)).otherwise(0))
    of_main = (F.col("joined") == F.col("main")) & (F.col("blocks") > F.col("others"))
    deal = lambda n: F.pmod(F.xxhash64("doc_id"), n)
    block = F.when(of_main, F.col("others") + deal(F.col("blocks") - F.col("others"))).otherwise(deal(F.col("others")))
    dealt = held.join(shared, "shingle").select("shingle", "doc_id", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.when(of_main, F.col("others")).otherwise(F.col("blocks")) - 1)).alias("other"))
    return dealt.select(F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")).alias("part"), "doc_id")


def _part_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, first = shingle_sets(as_bytes(batch.column("text")), words)
            sets = pa.array([shingles[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.record_batch({"part": batch.column("part"), "doc_id": batch.column("doc_id"), "shingles": sets})

    return run


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each pair of sets, whether their intersection is at least ``percent`` of their union."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True)) * np.array([[0, 1], [1, 0]])
    else:
        value, column = np.unique(np.concatenate(sets), return_inverse=True)
        common = np.bincount(column, minlength=len(value)) > 1
        place, row = np.cumsum(common) - 1, np.repeat(np.arange(len(sets)), size)
        row, column = row[common[column]], place[column[common[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared, width = np.zeros((len(sets), len(sets)), np.float32), max(1, CELLS // len(sets))
        for begin in range(0, int(common.sum()), width):
            a, b = np.searchsorted(column, [begin, begin + width])
            table = np.zeros((len(sets), min(width, int(common.sum()) - begin)), np.float32)
            table[row[a:b], column[a:b] - begin] = 1
            shared += table @ table.T
        shared = shared.astype(np.int64)
    return 100 * shared >= percent * (size[:, None] + size - shared)


def spanning_links(linked: np.ndarray) -> np.ndarray:
    """For each row, the smallest row that it is linked to, directly or through others."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label, len(linked)).min(1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _part_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "part"):
            ids, sets = table.column("doc_id").to_numpy(), table.column("shingles")
            links = []
            for a, b in zip(cuts, cuts[1:]):
                if b - a > 1:
                    own = ids[a:b]
                    root = spanning_links(similar([np.frombuffer(s, np.uint64) for s in sets.slice(a, b - a).to_pylist()], percent))
                    links.append(np.stack([own, own[root]])[:, root != np.arange(len(root))])
            if links:
                a, b = np.concatenate(links, 1)
                yield pa.record_batch({"a": a, "b": b})

    return run


def unsettled(parts: DataFrame, stars: DataFrame) -> DataFrame:
    """The parts whose members are not all in one group yet, with all their members."""
    group = F.coalesce("b", "doc_id")
    grouped = parts.join(stars, F.col("doc_id") == F.col("a"), "left").groupBy("part").agg(F.min(group).alias("least"), F.max(group).alias("most"))
    return parts.join(grouped.where("least < most").select("part"), "part", "left_semi")


def with_groups(members: DataFrame, stars: DataFrame | None) -> DataFrame:
    """``members`` with ``joined``, the group that each is in so far."""
    if stars is None:
        return members.withColumn("joined", F.col("doc_id"))
    return members.join(stars, F.col("doc_id") == F.col("a"), "left").withColumn("joined", F.coalesce("b", "doc_id")).drop("a", "b")


def part_links(docs: DataFrame, parts: DataFrame, rule: Rule, stars: DataFrame | None) -> DataFrame:
    """The links within the parts, and those found before."""
    sets = docs.join(parts, "doc_id").select("part", "doc_id", "text").mapInArrow(_part_sets(rule.words), "part long, doc_id long, shingles binary")
    found = sets.repartition("part").sortWithinPartitions("part").mapInArrow(_part_links(rule.percent), "a long, b long")
    return found if stars is None else found.unionByName(stars)


def near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Per document: the size of its shingle set and the smallest id in its group (``component_id``)."""
    docs = id_and_text(docs)
    schema = "doc_id long, n_shingles long, set_a long, set_b long, paths array<long>"
    signed = saved(docs.mapInArrow(_signatures(rule.words), schema), "signatures")
    equal = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"))
    members = signed.join(equal.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    docs = dealt_by(docs, "doc_id", "texts")
    stars, crowded = None, []
    for first, last in ((0, FIRST_TREES - 1), (FIRST_TREES, TREES - 1)):
        # what the first trees leave apart in a crowded region is a few stragglers: the search by shingle finds their links
        parts, regions = forest_parts(with_groups(members, stars), first, last, deal_out=stars is None)
        if regions is not None:
            crowded.append(regions)
        if stars is not None:
            parts = unsettled(saved(parts, "parts"), stars)
        stars = component_stars(part_links(docs, parts, rule, stars))
    if crowded:
        apart = saved(unsettled(reduce(DataFrame.unionByName, crowded), stars).select("doc_id").distinct(), "apart")
        if not apart.isEmpty():
            parts = shingle_parts(docs.join(with_groups(apart, stars), "doc_id").select("doc_id", "text", "joined"), rule)
            stars = component_stars(part_links(docs, parts, rule, stars))
    stars = stars.select(F.col("a").alias("first_id"), F.col("b").alias("smallest"))
    first = equal.join(stars, "first_id", "left").select("set_a", "set_b", F.coalesce("smallest", "first_id").alias("component"))
    found = signed.drop("paths").join(first, ["set_a", "set_b"], "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles; the smallest id of each is kept."""
    found = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), Rule(3, 85))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
