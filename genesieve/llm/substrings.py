"""Removal of byte strings that an earlier document already holds.

Each byte that lies in a string of 50 bytes which also starts in a document with a smaller id is removed; the first
document to hold a string keeps it. The corpus is split by content, not by document. Each string of 50 bytes has an
anchor, its 20 bytes with the least hash, which is the same wherever the string occurs. Neighbouring strings with the same
anchor form one stretch of text, the anchor's surroundings. Only anchors that several documents share matter, and their
surroundings are sent to the task that the anchor's hash names. If they differ, that task builds a run-length compressed
Burrows-Wheeler index of them and streams each through it, to find the smallest document for every string.

Around an anchor near the end of a widely copied passage, nearly every document goes on differently. Where an anchor has
too many places for one index, each string that holds it is sent by its own hash instead.

Whole copies are settled first: of equal texts, only that of the smallest document is searched.

Documents are handled in blocks of about the same size in bytes. A block names an anchor or its surroundings once, however many of its documents have
them. Null and empty texts have no bytes. Only ``doc_id`` and ``text`` are read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genesieve.llm.runindex import RunIndex
from genesieve.llm.storage import saved
from genesieve.llm.text import as_bytes, byte_values, id_and_text, span_hashes, whole_groups

LENGTH = 50
ANCHOR = 20
#: Places that an anchor may have in a string of LENGTH bytes.
REACH = LENGTH - ANCHOR + 1
#: Average size of a block; a longer document makes a longer block.
BYTES_PER_BLOCK = 3 << 19
#: Bytes whose hashes are found at a time, so that they stay in the processor's cache.
IN_CACHE = 1 << 14
#: Bytes of surroundings in one index; those of one anchor may take more, up to CROWDED places.
INDEXED = 1 << 17
#: Places of an anchor whose surroundings still go to one index, which has at most 1 MB then.
CROWDED = (1 << 20) // (2 * LENGTH - ANCHOR)

_ODD = np.random.default_rng(3).integers(1 << 62, 1 << 63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _sliding(values: np.ndarray, width: int, least) -> np.ndarray:
    """least(values[i : i + width]) for each i, in a few passes."""
    span = 1
    while 2 * span <= width:
        values = least(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return least(values[:-rest], values[rest:]) if rest else values


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each place on. It only has to choose alike everywhere: what two anchors have in
    common is compared by their surroundings."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _ODD[0]  # eight bytes from each place on
    words ^= words >> np.uint64(32)
    n = len(data) - ANCHOR + 1
    found = words[:n] * _ODD[1]
    found += words[8 : 8 + n] * _ODD[2]
    found += words[ANCHOR - 8 :]
    found ^= found >> np.uint64(32)
    found *= _ODD[3]
    return found


def _repeated(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as ``count`` says, and how often it came before."""
    row = np.repeat(np.arange(len(count)), count)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)


def _content(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return span_hashes(byte_values(data, 2), begin, end).view(np.int64)


class _Block:
    """The bytes of a block's documents, its anchors and what surrounds them."""

    def __init__(self, table: pa.Table, known: pa.Table):
        """``known`` names the whole copies, whose text counts as empty here."""
        self.docs = table.column("doc_id").to_numpy()
        self.copy = np.isin(self.docs, known.column("copy").drop_null().to_numpy()) if known.num_rows else np.zeros(len(self.docs), bool)
        texts = [b"" if c else t or b"" for t, c in zip(as_bytes(table.column("text").combine_chunks()), self.copy)]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.key = self.owner = self.begin = self.end = np.zeros(0, np.int64)
        if len(self.data) >= LENGTH:
            self._find_anchors()

    def _find_anchors(self) -> None:
        least = np.empty(len(self.data) - LENGTH + 1, np.uint64)
        for at in range(0, len(least), IN_CACHE):
            least[at : at + IN_CACHE] = _sliding(_anchor_hashes(self.data[at : at + IN_CACHE + LENGTH - 1]), REACH, np.minimum)
        # strings begin[i] .. begin[i + 1] - 1 have the same anchor and document
        changes = np.concatenate([[True], least[1:] != least[:-1]])
        changes[self.first[self.first < len(least)]] = True
        begin = np.flatnonzero(changes)
        owner = np.searchsorted(self.first + self.sizes, begin, "right")
        count = np.minimum(np.append(begin[1:], len(least)), (self.first + self.sizes)[owner] - LENGTH + 1) - begin
        inside = count > 0
        begin, owner, count = begin[inside], owner[inside], count[inside]
        # text that repeats itself keeps its anchor for long, so it is cut
        row, nth = _repeated(-(-count // REACH))
        self.owner, self.begin = owner[row], begin[row] + nth * REACH
        self.end = self.begin + np.minimum(count[row] - nth * REACH, REACH) + LENGTH - 1
        self.key = least[self.begin].view(np.int64)

    def keep(self, shared: np.ndarray) -> None:
        chosen = np.isin(self.key, shared)
        self.key, self.owner, self.begin, self.end = (x[chosen] for x in (self.key, self.owner, self.begin, self.end))

    def split(self, crowded: np.ndarray) -> np.ndarray:
        """From now on, each string around the anchors ``crowded`` has surroundings of its own. Tells which have."""
        single = np.isin(self.key, crowded)
        row, nth = _repeated(np.where(single, self.end - self.begin - LENGTH + 1, 1))
        self.key, self.owner, self.begin, self.end, single = (x[row] for x in (self.key, self.owner, self.begin, self.end, single))
        self.begin = self.begin + nth
        self.end = np.where(single, self.begin + LENGTH, self.end)
        return single

    def surroundings(self) -> np.ndarray:
        """A hash of the bytes around each anchor."""
        return _content(self.data, self.begin, self.end)

    def named_once(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One place for each distinct key, and the smallest and greatest document that has it."""
        docs = self.docs[self.owner]
        order = np.lexsort((docs, key))
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        last = np.append(first, len(key))[1:] - 1
        return order[first], docs[order[first]], docs[order[last]]


def _number(table: pa.Table) -> int:
    return table.column("block")[0].as_py() if table.num_rows else 0


def _name_anchors(table: pa.Table, known: pa.Table) -> pa.Table:
    """Distinct anchors of a block, their number of places, and whether several of its documents have them."""
    block = _Block(table, known)
    place, least, greatest = block.named_once(block.key)
    places = np.unique(block.key, return_counts=True)[1]  # in the same order
    return pa.table({"block": np.full(len(place), _number(table), np.int32), "key": block.key[place], "places": places, "several": least < greatest})


SURROUNDINGS = "block int, key long, crowded long, least long, greatest long, bytes binary"


def _name_surroundings(table: pa.Table, known: pa.Table) -> pa.Table:
    block = _Block(table, known)
    named = known.filter(pc.is_valid(known.column("key")))
    block.keep(named.column("key").to_numpy())
    single = block.split(named.filter(named.column("crowded")).column("key").to_numpy())
    around = block.surroundings()
    place, least, greatest = block.named_once(around)
    data = block.data.tobytes()
    # a string sent by its own hash has nothing to be compared with
    strings = [None if s else data[a:b] for s, a, b in zip(single[place].tolist(), block.begin[place].tolist(), block.end[place].tolist())]
    return pa.table({
        "block": np.full(len(place), _number(table), np.int32), "key": np.where(single, around, block.key)[place],
        "crowded": pa.array(block.key[place], mask=~single[place]), "least": least, "greatest": greatest,
        "bytes": pa.array(strings, pa.binary()),
    })


def _first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the surroundings that a block has, the smallest document of each string in them: one number if that is the
    same for all. Only those that concern the block are returned."""
    for table, cuts in whole_groups(batches, "key", 4 << 20):
        block, key, least, greatest = (table.column(name).to_numpy() for name in ("block", "key", "least", "greatest"))
        size = pc.fill_null(pc.binary_length(table.column("bytes")), 0).to_numpy().astype(np.int64)
        end = np.cumsum(size)
        data = np.frombuffer(b"".join(table.column("bytes").drop_null().to_pylist()), np.uint8)
        around = np.where(size > 0, _content(data, end - size, end), key)
        order = np.lexsort((around, np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))))
        variant = np.flatnonzero(np.concatenate([[True], around[order][1:] != around[order][:-1]]))
        owner = np.minimum.reduceat(least[order], variant)
        number = np.empty(len(order), np.int64)  # variant of each row
        number[order] = np.repeat(np.arange(len(variant)), np.diff(np.append(variant, len(order))))
        group = np.searchsorted(cuts, order[variant], "right") - 1
        alone = np.bincount(group)[group] == 1
        found: list = [[o] for o in owner.tolist()]
        mixed = np.flatnonzero(~alone)
        strings = table.column("bytes").take(pa.array(order[variant[mixed]])).to_pylist()
        filled = np.cumsum([len(s) for s in strings]) // INDEXED
        begin = 0
        while begin < len(mixed):  # whole groups to each index
            end = int(np.searchsorted(filled, filled[begin], "right"))
            end = int(np.searchsorted(group[mixed], group[mixed[end - 1]], "right"))
            for v, smallest in zip(mixed[begin:end].tolist(), RunIndex(strings[begin:end], owner[mixed[begin:end]], LENGTH).smallest_owners()):
                found[v] = smallest.tolist()
            begin = end
        concerned = np.array([min(f) for f in found])[number] < greatest
        yield pa.record_batch({
            "block": pa.array(block[concerned]), "crowded": table.column("crowded").combine_chunks().filter(pa.array(concerned)), "around": pa.array(around[concerned]),
            "first_docs": pa.array([found[v] for v in number[concerned].tolist()], pa.list_(pa.int64())),
        })


def _remove(table: pa.Table, known: pa.Table) -> pa.Table:
    block = _Block(table, known)
    shared = known.filter(pc.is_valid(known.column("around")))
    edge = np.zeros(len(block.data) + 1, np.int64)
    if shared.num_rows and len(block.key):
        block.split(shared.column("crowded").drop_null().to_numpy())
        around, listed = block.surroundings(), shared.column("around").to_numpy()
        order = np.argsort(listed)
        slot = order[np.minimum(np.searchsorted(listed, around, sorter=order), len(order) - 1)]
        place = np.flatnonzero(listed[slot] == around)
        lists = shared.column("first_docs").combine_chunks()
        length, values = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy()
        start = np.cumsum(length) - length
        row, nth = _repeated(block.end[place] - block.begin[place] - LENGTH + 1)
        own = slot[place][row]
        earlier = values[start[own] + np.where(length[own] > 1, nth, 0)] < block.docs[block.owner[place]][row]
        string = (block.begin[place][row] + nth)[earlier]
        np.add.at(edge, string, 1)
        np.add.at(edge, string + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    total = np.concatenate([[0], np.cumsum(gone)])
    starts = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
    head = block.first[(block.sizes > 0)]
    starts[head] = gone[head]
    runs = np.concatenate([[0], np.cumsum(starts)])
    a, b = block.first, block.first + block.sizes
    size = pc.fill_null(pc.binary_length(table.column("text")), 0).to_numpy().astype(np.int64)
    return pa.table({
        "doc_id": table.column("doc_id"), "n_bytes": size, "n_removed": np.where(block.copy, size, total[b] - total[a]),
        "n_spans": np.where(block.copy, 1, runs[b] - runs[a]),
        "kept": pa.array([block.data[i:j][~gone[i:j]].tobytes() for i, j in zip(a, b)], pa.binary()),
    })


def whole_copies(docs: DataFrame) -> DataFrame:
    """Documents of LENGTH bytes or more whose whole text a smaller document has."""
    named = docs.where(F.octet_length("text") >= LENGTH).select("block", "doc_id", F.md5(F.col("text").cast("binary")).alias("name"))
    first = named.groupBy("name").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return named.join(first, "name").where("doc_id > first_id").select("block", F.col("doc_id").alias("copy"))


def _beside(docs: DataFrame, rows: DataFrame, copies: DataFrame):
    """Each block's documents with what is known of the block."""
    return docs.groupBy("block").cogroup(rows.unionByName(copies, allowMissingColumns=True).groupBy("block"))


def shared_surroundings(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """What surrounds the anchors that several documents have; rows with the same ``key`` are to be compared."""
    everywhere = Window.partitionBy("key")
    anchors = docs.groupBy("block").cogroup(copies.groupBy("block")).applyInArrow(_name_anchors, "block int, key long, places long, several boolean")
    shared = anchors.select(
        "block", "key", (F.sum("places").over(everywhere) > CROWDED).alias("crowded"),
        ((F.count("*").over(everywhere) > 1) | F.max("several").over(everywhere)).alias("shared"),
    )
    return _beside(docs, shared.where("shared").drop("shared"), copies).applyInArrow(_name_surroundings, SURROUNDINGS)


def in_blocks(docs: DataFrame) -> DataFrame:
    docs = id_and_text(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BYTES_PER_BLOCK
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per document: its size, the bytes and stretches removed, and the bytes that are left."""
    # all steps read the documents dealt out in the same way, which Spark does once
    docs = in_blocks(docs)
    copies = saved(whole_copies(docs), "copies")
    around = shared_surroundings(docs, copies)
    first = around.repartition("key").sortWithinPartitions("key").mapInArrow(_first_documents, "block int, crowded long, around long, first_docs array<long>")
    return _beside(docs, first, copies).applyInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document an earlier one already holds, with a digest of the rest."""
    found = remove_repeated_bytes(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
